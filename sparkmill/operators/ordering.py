"""Order-dependent operators that stay balanced when one group is huge.

A window partitioned by a key sends every row of that key to one task.  When
one member, station or case holds a large share of the data, that task
becomes the whole job.  The operators here split each group into *chunks* --
ranges of a coarse, order-preserving key such as ``floor(claim_seq / 1024)``
or the month of a timestamp -- number rows inside each chunk, and add the row
counts of the earlier chunks, which come from a small per-chunk count table.
Neighbouring rows are then read inside blocks of consecutive positions, which
hash evenly no matter how large a group is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.functions.exprs import col
from sparkmill.sources.tables import materialize


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    cond = None
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])


FANOUT = 1024
BLOCK = 65536


def _prior_over_chunks(per_chunk: DataFrame, by: Sequence[str], value: str, how: str, name: str) -> DataFrame:
    """Per (group, chunk): ``how`` ('sum' or 'max') of ``value`` over the group's earlier chunks (NULL if none).

    Two levels keep every window small even when one group has a huge number
    of chunks: chunks are folded into super-chunks of ``FANOUT``; a window
    over each group's super-chunk totals gives the super-chunk offsets, and a
    window inside each super-chunk (at most ``FANOUT`` rows) adds the rest.
    """
    fn = F.max if how == "max" else F.sum
    staged = per_chunk.withColumn("__super", F.floor(F.col("__chunk") / F.lit(FANOUT)))
    supers = staged.groupBy(*by, "__super").agg(fn(value).alias("__st"))
    before_super = Window.partitionBy(*by).orderBy("__super").rowsBetween(Window.unboundedPreceding, -1)
    super_prior = supers.select(*by, "__super", fn("__st").over(before_super).alias("__sp"))
    before_chunk = Window.partitionBy(*by, "__super").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    within = staged.select(*by, "__super", "__chunk", fn(value).over(before_chunk).alias("__wp"))
    joined = null_safe_join(within, super_prior, [*by, "__super"])
    a, b = F.col("__sp"), F.col("__wp")
    if how == "max":
        prior = F.greatest(a, b)
    else:
        prior = F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
    return joined.select(*by, "__chunk", prior.alias(name))


def ordered_index(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], chunk: Column,
                  name: str = "position", few_chunks: bool = False) -> DataFrame:
    """Add a 1-based row number within each ``by`` group following ``order``.

    ``chunk`` must be non-decreasing along ``order`` within a group (rows with a
    larger chunk never sort before rows with a smaller one).  ``order`` must be
    a total order inside each group, so that positions are repeatable.
    With ``few_chunks`` the chunks' row counts go to all tasks, and the rows
    themselves are never broadcast, however small Spark takes them to be.
    """
    by = list(by)
    order_cols = [col(o) for o in order]
    staged = df.withColumn("__chunk", chunk)
    counts = staged.groupBy(*by, "__chunk").agg(F.count(F.lit(1)).alias("__n"))
    offsets = _prior_over_chunks(counts, by, "__n", "sum", "__offset") \
        .withColumn("__offset", F.coalesce(F.col("__offset"), F.lit(0)))
    joined = null_safe_join(staged, F.broadcast(offsets) if few_chunks else offsets, [*by, "__chunk"])
    within = Window.partitionBy(*by, "__chunk").orderBy(*order_cols)
    return (joined.withColumn(name, (F.row_number().over(within) + F.col("__offset")).cast("long"))
            .drop("__chunk", "__offset"))


def following_values(indexed: DataFrame, by: Sequence[str], position: str, columns: Sequence[str],
                     n: int) -> DataFrame:
    """Attach ``<column>_next<k>`` and ``has_next<k>`` for k = 1..n: the values ``k`` rows later in the group.

    Positions must run from 1 without gaps.  Each group is cut into blocks of
    ``BLOCK`` positions, the first ``n`` rows of a block also go to the block
    before it, and a window inside each block does the rest: one shuffle, and
    no window holds more than ``BLOCK + n`` rows.  Missing followers give NULL.
    """
    w = Window.partitionBy(*by, "__block").orderBy(position)
    found = {}
    for k in range(1, n + 1):
        found |= {f"{c}_next{k}": F.lead(c, k).over(w) for c in columns}
        found[f"has_next{k}"] = F.lead(F.lit(1), k).over(w).isNotNull()
    return _within_blocks(indexed, position, (F.col(position) - 1) % BLOCK < n, -1, found)


def previous_values(indexed: DataFrame, by: Sequence[str], position: str, columns: Sequence[str]) -> DataFrame:
    """Attach ``<column>_prev``: the values one row earlier in the group (NULL for the first row)."""
    w = Window.partitionBy(*by, "__block").orderBy(position)
    found = {f"{c}_prev": F.lag(c).over(w) for c in columns}
    return _within_blocks(indexed, position, F.col(position) % BLOCK == 0, 1, found)


def _within_blocks(indexed: DataFrame, position: str, at_edge: Column, neighbour: int,
                   found: dict[str, Column]) -> DataFrame:
    """Evaluate window columns per block, lending each block's edge rows to the ``neighbour`` block."""
    home = F.floor((F.col(position) - 1) / BLOCK)
    blocks = F.when(at_edge, F.array(home, home + neighbour)).otherwise(F.array(home))
    placed = indexed.withColumn("__block", F.explode(blocks)).withColumns(found)
    return placed.where(F.col("__block") == home).drop("__block")


def running_sum_by_range(df: DataFrame, value: str, order: str, bucket: Column, name: str) -> DataFrame:
    """Running total of ``value`` in ascending ``order`` over the whole table, without a one-task window.

    ``bucket`` is a non-decreasing coarse version of ``order``.  Bucket totals
    (a small table) give offsets; each bucket runs its own window.
    """
    staged = df.withColumn("__bucket", bucket)
    totals = staged.groupBy("__bucket").agg(F.sum(value).alias("__t"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__bucket", F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("__bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = staged.join(F.broadcast(offsets), "__bucket")
    return out.withColumn(name, F.sum(value).over(within) + F.col("__offset")).drop("__bucket", "__offset")


def nearest_known(df: DataFrame, by: Sequence[str], order: Sequence[str], chunk: Column, values: Mapping[str, Column]
                  ) -> DataFrame:
    """Per row and value, the nearest non-null values before and after it in ``order``: ``<name>_before``, ``<name>_after``.

    ``chunk`` is as in :func:`ordered_index`.  Values are looked up inside the chunks first; what a chunk lacks comes
    from the nearest chunk that has one, through a table with one row per chunk.
    """
    by, place = list(by), F.struct(*order)
    staged = df.withColumn("__chunk", chunk).withColumns({f"__{k}": v for k, v in values.items()})
    ends = staged.groupBy(*by, "__chunk").agg(*(
        pick(f"__{k}", F.when(F.col(f"__{k}").isNotNull(), place)).alias(f"__{k}_{name}")
        for k in values for pick, name in ((F.min_by, "first"), (F.max_by, "last"))))

    def nearest(column: str, keys: Sequence[str], *along: Column) -> Column:
        return F.last(column, True).over(Window.partitionBy(*keys).orderBy(*along).rowsBetween(Window.unboundedPreceding, -1))

    sides = (("before", "last", lambda c: F.col(c).asc()), ("after", "first", lambda c: F.col(c).desc()))
    outside = ends.select(*by, "__chunk", *(nearest(f"__{k}_{end}", by, way("__chunk")).alias(f"__{k}_{side}")
                                            for k in values for side, end, way in sides))
    inside = staged.withColumns({f"{k}_{side}": nearest(f"__{k}", [*by, "__chunk"], *map(way, order))
                                 for side, _, way in sides for k in values})
    joined = null_safe_join(inside, outside, [*by, "__chunk"])
    return joined.select(*df.columns, *(F.coalesce(f"{k}_{side}", f"__{k}_{side}").alias(f"{k}_{side}")
                                        for k in values for side, _, _ in sides))


def global_order(df: DataFrame, order: Sequence[Column], sums: Mapping[str, str] | None = None, name: str = "position"
                 ) -> DataFrame:
    """Number the rows of a whole table from 1 in ``order``, with running totals: ``sums`` maps new names to columns.

    The table is stored in order, in ranges that each fit a task.  Only the number of rows and the totals of every range
    go through the driver, one row per range.  ``order`` must be a total order for the numbers to be repeatable.
    """
    sums = dict(sums or {})
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__id", F.monotonically_increasing_id())
    placed = materialize(placed, "ordered").withColumn("__range", F.shiftright("__id", 33))
    ranges = placed.groupBy("__range").agg(F.count(F.lit(1)), *map(F.sum, sums.values())).collect()
    before, offsets = [0] * (1 + len(sums)), []
    for r, *totals in sorted(ranges, key=lambda row: row[0]):
        offsets.append((r, *before))
        before = [x + (t or 0) for x, t in zip(before, totals)]
    kinds = "__range long, __rows long" + "".join(f", `__{new}` {'double' if isinstance(x, float) else 'long'}"
                                                   for new, x in zip(sums, before[1:]))
    offsets = df.sparkSession.createDataFrame(offsets, kinds)
    so_far = Window.partitionBy("__range").orderBy("__id").rowsBetween(Window.unboundedPreceding, 0)
    out = placed.join(F.broadcast(offsets), "__range").withColumns(
        {name: F.col("__rows") + F.col("__id").bitwiseAND(F.lit((1 << 33) - 1)) + 1}
        | {new: F.col(f"__{new}") + F.coalesce(F.sum(c).over(so_far), F.lit(0)) for new, c in sums.items()})
    return out.select(*df.columns, name, *sums)


def running_total(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], chunk: Column, value: Column,
                  how: str, name: str, include_current: bool = True) -> DataFrame:
    """Running ``max`` or ``sum`` of ``value`` within ``by`` groups along ``order``, chunked like
    :func:`ordered_index`.  With ``include_current=False`` the current row is left out (NULL for the first)."""
    by = list(by)
    fn = F.max if how == "max" else F.sum
    staged = df.withColumn("__chunk", chunk).withColumn("__v", value)
    per_chunk = staged.groupBy(*by, "__chunk").agg(fn("__v").alias("__cv"))
    prior = _prior_over_chunks(per_chunk, by, "__cv", how, "__prior")
    joined = null_safe_join(staged, prior, [*by, "__chunk"])
    end = 0 if include_current else -1
    within = Window.partitionBy(*by, "__chunk").orderBy(*[col(o) for o in order]) \
        .rowsBetween(Window.unboundedPreceding, end)
    run = fn("__v").over(within)
    if how == "max":
        total = F.greatest(run, F.col("__prior"))
    else:
        total = F.when(run.isNull() & F.col("__prior").isNull(), F.lit(None)) \
            .otherwise(F.coalesce(run, F.lit(0)) + F.coalesce(F.col("__prior"), F.lit(0)))
    return joined.withColumn(name, total).drop("__chunk", "__v", "__prior")
