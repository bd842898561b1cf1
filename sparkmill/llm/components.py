"""Connected components of a link table, and exact comparison inside groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every id that occurs in ``links`` (``a``, ``b``) with the smallest id it is linked to: ``id``, ``component``.

    Each round hangs every node's neighbours on the smallest of them, first the
    larger neighbours and then the smaller ones, until every component is a star.
    Rounds are written to the shared folder, so a lost executor costs one round.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = materialize(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = links.where("a <> b").distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
                 .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        links = materialize(links, "links")
    return (links.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))


def by_group(batches: Iterator[pa.RecordBatch], work: Callable[[pa.Table], list[pa.RecordBatch]],
             enough: int = 0) -> Iterator[pa.RecordBatch]:
    """Call ``work`` with whole groups of rows that share the first column; the rows come sorted by it.

    Each call gets one group, or as many as it takes to reach ``enough`` bytes.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cuts = [0, *(i for i in (keys[1:] != keys[:-1]).nonzero()[0] + 1), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and b > a and held[-1].column(0)[0].as_py() != keys[a] and (
                    not enough or sum(x.get_total_buffer_size() for x in held) >= enough):
                yield from work(pa.Table.from_batches(held))
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield from work(pa.Table.from_batches(held))
