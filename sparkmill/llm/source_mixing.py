"""Mixing document sources to target weights by Poisson replication.

Every source gets a mean repetition rate: its target share of the mixture over
the rows it has.  Each document draws how often it occurs by inverting the
Poisson distribution with that mean at a uniform number hashed from its id, is
repeated that often, and all copies are shuffled globally by another hash.  The
same seed gives the same mixture on any cluster.

A null source is a source of its own.  Rows with equal ids draw alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.sources.tables import read_table

TEMPERATURE = 0.5
SEED = 17
STEP = 16.0
BROADCAST_SOURCES = 20_000


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) with 53 random bits, determined by the keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11).cast("double") / float(2 ** 53)


def distribution(mean: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... as far as 53 random bits can tell them from one."""
    none = F.exp(-mean)
    most = F.ceil(mean + 12 * F.sqrt(mean) + 30).cast("int")
    start = F.struct(none.alias("p"), F.array(none).alias("total"))

    def add(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(acc["total"], F.array(F.element_at(acc["total"], -1) + p)).alias("total"))

    return F.aggregate(F.sequence(F.lit(1), most), start, add, lambda acc: acc["total"])


def repetition_rates(docs: DataFrame, source: str, weights: dict[str, float] | None, rows: int | None,
                     temperature: float) -> DataFrame:
    """Per source, how often each of its documents should occur on average (``__rate``)."""
    counts = docs.groupBy(F.col(source).alias("__source")).agg(F.count("*").alias("n"))
    if weights is None:
        weight = F.pow("n", F.lit(temperature))
    else:
        pairs = [x for name, value in weights.items() for x in (F.lit(name), F.lit(float(value)))]
        weight = F.coalesce(F.create_map(*pairs)[F.col("__source")], F.lit(0.0)) if pairs else F.lit(0.0)
    counts = counts.withColumn("weight", weight)
    total, present = counts.agg(F.sum("weight"), F.sum("n")).first()
    wanted = (present or 0) if rows is None else rows
    return counts.select("__source", (F.col("weight") * (wanted / (total or 1.0)) / F.col("n")).alias("__rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, rows: int | None = None,
                id_column: str = "doc_id", source: str = "source", temperature: float = TEMPERATURE,
                seed: int = SEED) -> DataFrame:
    """Repeat and shuffle documents so that sources have shares of the result in proportion to ``weights``.

    A source without a weight is left out.  Without ``weights`` each source weighs
    its row count to the power of ``temperature``, which lifts small sources.
    ``rows`` is the expected size of the result, by default that of the input.
    Adds ``copy``, counted from 1 for each document.
    """
    rates = repetition_rates(docs, source, weights, rows, temperature)
    draws = F.greatest(F.ceil(F.col("__rate") / STEP), F.lit(1)).cast("int")
    rates = rates.select("__source", draws.alias("__draws"), distribution(F.col("__rate") / draws).alias("__total"))
    if rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)

    def drawn(so_far: Column, k: Column) -> Column:
        u = uniform(F.lit(seed), F.col(id_column), k)
        return so_far + F.size(F.filter("__total", lambda p: p <= u))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("__draws")), F.lit(0), drawn)
    docs = docs.drop("copy")
    names = [F.col(f"`{c}`") for c in docs.columns]
    repeated = (docs.join(rates, F.col(source).eqNullSafe(F.col("__source"))).withColumn("__copies", copies)
                .where("__copies > 0").select(*names, F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("copy")))
    place = F.xxhash64(F.lit(seed + 1), F.col(id_column), F.col("copy"))
    return repeated.withColumn("__place", place).repartition("__place").sortWithinPartitions("__place").drop("__place")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, small sources repeated and large ones thinned, in random order."""
    return mix_sources(read_table(spark, data_dir, "documents"))
