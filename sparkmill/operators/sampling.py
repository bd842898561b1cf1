"""Repeatable sampling: exact-size samples, train/test splits, weighted splits and balanced folds.

Every row gets a keyed hash draw ``u(seed, key)``.  Exact sizes come from the
rank of ``u`` over the whole table, computed with range chunks of ``u`` (it
is uniform, so chunks are balanced) instead of a one-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.functions.hashing import hash_uniform
from sparkmill.operators.ordering import ordered_index

# Ranges of the draw.  Their row counts are broadcast, so their number doesn't grow with the table.
CHUNKS = 1 << 12


def random_rank(df: DataFrame, key: str, seed: int, name: str = "rank", by: Sequence[str] = ()) -> DataFrame:
    """1-based rank of each row by its hash draw (ties broken by key), overall or within ``by`` groups."""
    u = hash_uniform(seed, key)
    staged = df.withColumn("__u", u)
    out = ordered_index(staged, list(by), [F.col("__u"), F.col(key)], F.floor(F.col("__u") * CHUNKS), name,
                        few_chunks=not by)
    return out.drop("__u")


def sample_rows(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, chosen by the smallest hash draws."""
    return df.withColumn("__u", hash_uniform(seed, key)).orderBy("__u", key).limit(n).drop("__u")


def train_test_split(df: DataFrame, key: str, prop: float = 0.75, seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ``floor(prop * n)`` rows are 'train', the rest 'test'."""
    n = df.agg(F.count(F.lit(1)).alias("__n"))
    ranked = random_rank(df, key, seed, "__rank").crossJoin(n)
    split = F.when(F.col("__rank") <= F.floor(F.lit(prop) * F.col("__n")), F.lit("train")).otherwise(F.lit("test"))
    return ranked.withColumn("split", split).drop("__rank", "__n")


def weighted_split(df: DataFrame, key: str, weights: Sequence[float], labels: Sequence[str], seed: int = 42
                   ) -> DataFrame:
    """Independent assignment of each row to a label with the given probabilities."""
    u = hash_uniform(seed, key)
    total = float(sum(weights))
    expr = None
    cum = 0.0
    for w, lab in zip(weights, labels):
        cum += w / total
        expr = F.when(u < cum, F.lit(lab)) if expr is None else expr.when(u < cum, F.lit(lab))
    return df.withColumn("split", expr.otherwise(F.lit(labels[-1])))


def kfold(df: DataFrame, key: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` 1..k; fold sizes differ by at most one."""
    ranked = random_rank(df, key, seed, "__rank")
    return ranked.withColumn("fold", (F.pmod(F.col("__rank") - 1, F.lit(k)) + 1).cast("int")).drop("__rank")
