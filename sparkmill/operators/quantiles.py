"""Exact quantiles and five-number summaries that never gather a group's values in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.operators.ordering import null_safe_join
from sparkmill.sources.tables import materialize

QUARTILES = (0.25, 0.5, 0.75)
RANGES = 128


def quantiles(df: DataFrame, by: Sequence[str], value: Column | str, probs: Sequence[float] = QUARTILES,
              name: str = "q", count: str | None = None) -> DataFrame:
    """Per group, an array of exact quantiles, interpolated linearly between order statistics.

    Nulls are left out, NaN counts as the largest value, and a group without values gives no row.
    With ``count``, a row stands for that many equal ones.
    """
    return values_at(df, by, value, [lambda n, p=p: F.lit(float(p)) * (n - 1) for p in probs], name, count)


def values_at(df: DataFrame, by: Sequence[str], value: Column | str, positions: Sequence[Callable[[Column], Column]],
              name: str, count: str | None = None) -> DataFrame:
    """Per group, an array of the sorted values at ``positions``, each worked out from the group's number of values.

    Positions count from 0; between two of them the values are interpolated, and
    outside the group the result is null.  Rows are first counted per distinct value.  Approximate quantiles of the
    distinct values cut each group into ``RANGES`` ranges; they only balance
    the work.  Running counts inside the ranges then give the two order
    statistics around every position.
    """
    by = list(by)
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    counts = df.select(*by, v.alias("__v"), (F.col(count) if count else F.lit(1)).cast("long").alias("__c")) \
        .where(F.col("__v").isNotNull()).groupBy(*by, "__v").agg(F.sum("__c").alias("__c"))
    counts = materialize(counts, "value_counts")
    cuts = counts.groupBy(*by).agg(
        F.percentile_approx("__v", [i / RANGES for i in range(1, RANGES)], 10 * RANGES).alias("__cuts"),
        F.sum("__c").alias("__n"))
    # Stored, the table has a known size, so Spark broadcasts it only when it is small.
    cuts = materialize(cuts, "value_ranges")
    placed = null_safe_join(counts, cuts, by).select(
        *by, "__v", "__c", "__n", F.size(F.filter("__cuts", lambda c: c < F.col("__v"))).alias("__range"))
    before = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*by, "__range").agg(F.sum("__c").alias("__t")).select(
        *by, "__range", F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy(*by, "__range").orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = null_safe_join(placed, offsets, [*by, "__range"]) \
        .withColumn("__end", F.col("__offset") + F.sum("__c").over(inside))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("__end")) & (rank >= F.col("__end") - F.col("__c")), F.col("__v")))

    places = [position(F.col("__n")) for position in positions]
    found = ranked.groupBy(*by).agg(F.max("__n").alias("__n"),
                                    *[at(F.floor(x)).alias(f"__lo{i}") for i, x in enumerate(places)],
                                    *[at(F.ceil(x)).alias(f"__hi{i}") for i, x in enumerate(places)])
    out = []
    for i, x in enumerate(places):
        lo, hi, part = F.col(f"__lo{i}"), F.col(f"__hi{i}"), x - F.floor(x)
        out.append(F.when(lo == hi, lo).otherwise((1 - part) * lo + part * hi))
    return found.select(*by, F.array(*out).alias(name))


def five_numbers(df: DataFrame, value: Column | str, by: Sequence[str] = ()) -> DataFrame:
    """Per group: n, min, q1, median, mean, q3, max and sample standard deviation of the non-null values."""
    by = list(by)
    v = F.col(value) if isinstance(value, str) else value
    rows = df.select(*by, v.cast("double").alias("__x"))
    stats = rows.groupBy(*by).agg(
        F.count("__x").alias("n"), F.min("__x").alias("min"), F.avg("__x").alias("mean"), F.max("__x").alias("max"),
        F.stddev_samp("__x").alias("st_dev"))
    q = F.col("__q")
    return null_safe_join(stats, quantiles(rows, by, "__x", name="__q"), by, "left").select(
        *by, "n", "min", q[0].alias("q1"), q[1].alias("median"), "mean", q[2].alias("q3"), "max", "st_dev")
