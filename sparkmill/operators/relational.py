"""Broadcasts of checked size, recoded values and pages of sorted tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def checked_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``small`` for broadcast only if it has at most ``max_rows`` rows and ``max_bytes`` of text form.

    The check is one job over at most ``max_rows + 1`` rows.  Beyond the bounds
    the frame is returned unmarked and Spark plans a shuffle join instead.
    """
    width = F.length(F.to_json(F.struct("*")))
    size = small.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("b")).first()
    if size.n <= max_rows and (size.b or 0) <= max_bytes:
        return F.broadcast(small)
    return small


def spread_groups(df: DataFrame, key: str, tasks_per_core: int = 4) -> DataFrame:
    """Deal groups out over all cores, for grouped work that takes long over few bytes.

    Spark merges partitions by their size alone, so that a few tasks would get all groups.
    """
    return df.repartition(tasks_per_core * df.sparkSession.sparkContext.defaultParallelism, key)


def recode(column: str, labels: Mapping[str, str]) -> Column:
    """Replace the listed values of a text column; every other value, null included, stays as it is."""
    out = F.col(column)
    for old, new in labels.items():
        out = F.when(F.col(column) == F.lit(old), F.lit(new)).otherwise(out)
    return out.alias(column)


def among(columns: Sequence[str], combinations: Sequence[Sequence]) -> Column:
    """Whether the columns together hold one of the listed combinations of values; a null only matches a listed null."""
    rows = (reduce(and_, (F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(columns, values))) for values in combinations)
    return reduce(or_, rows, F.lit(False))


# Copies that one task writes out at a time.
COPIES_AT_ONCE = 1 << 20


def uncount(counts: DataFrame, n: str, copy: str = "copy") -> DataFrame:
    """Turn counted rows back into single ones: each row ``n`` times, numbered from 1 in ``copy``; none where n is 0 or null.

    A row with a very large count is first cut into blocks of copies, which are dealt out over the tasks.
    """
    blocks = F.sequence(F.lit(0).cast("long"), F.floor((F.col(n) - 1) / COPIES_AT_ONCE).cast("long"))
    dealt = counts.where(F.col(n) > 0).withColumn("__block", F.explode(blocks)).repartition(*counts.columns, "__block")
    first = F.col("__block") * COPIES_AT_ONCE + 1
    copies = F.sequence(first, F.least(F.col(n).cast("long"), first + COPIES_AT_ONCE - 1))
    return dealt.withColumn(copy, F.explode(copies)).drop("__block", n)


def page_rows(df: DataFrame, order: Sequence[Column], page: int, page_size: int = 10) -> DataFrame:
    """One page of a sorted table with each row's position and the total row count.

    The total is a global count and the page is a top-k of ``page * page_size``
    rows, so neither sorts the whole table into one task.
    """
    total = df.agg(F.count(F.lit(1)).alias("n_total"))
    head = df.orderBy(*order).limit(page * page_size)
    w = Window.orderBy(*order)
    paged = head.withColumn("position", F.row_number().over(w).cast("bigint")) \
        .filter(F.col("position") > (page - 1) * page_size)
    return paged.crossJoin(F.broadcast(total))
