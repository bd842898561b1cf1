"""Runs of words that repeat with a fixed period, such as a line printed over and over.

A run with period q is a stretch of words in which words q apart are equal; it
counts from four periods and six words on.  Seeds are equal k-grams of one text.
k is what every run of the periods in question must have in common with itself
one period later, so each run has a seed, and no k-gram is paired with more than
its next occurrence.  A seed is extended word by word.  A table of how far each
lag has been covered keeps later seeds from repeating that work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmill.llm.text_bytes import EXACT, GOLDEN, column_bytes, mix, powers, slices, word_hashes, word_spans

PERIODS = 4
LEAST_WORDS = 6
RUN = ("start", "length", "period")
ADDED = T.StructType([T.StructField("runs", T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in RUN]))),
                      T.StructField("collapsed", T.StringType())])


def seeds(words: np.ndarray, at: np.ndarray, k: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose k-gram occurs next in the same text between ``low`` and ``high`` words later, and that lag.

    Of neighbouring positions with one lag only the first is given.
    """
    power, inverse = powers(len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[:len(words)], out=total[1:])
    sizes = np.diff(at)
    text = np.repeat(np.arange(len(sizes)), np.where(sizes >= PERIODS * low, np.maximum(sizes - k + 1, 0), 0))
    begin = np.flatnonzero(np.diff(text, prepend=-1))
    where = at[text] + np.arange(len(text)) - np.repeat(begin, np.diff(np.append(begin, len(text))))
    grams = mix((total[where + k] - total[where]) * inverse[where] + text.astype(np.uint64) * GOLDEN)
    order = np.argsort(grams, kind="stable")
    grams, where = grams[order], where[order]
    lag = np.diff(where)
    found = (grams[1:] == grams[:-1]) & (lag >= low) & (lag <= high)
    where, lag = where[:-1][found], lag[found]
    order = np.lexsort((where, lag))
    where, lag = where[order], lag[order]
    first = (np.diff(where, prepend=-2) != 1) | (np.diff(lag, prepend=0) != 0)
    return where[first], lag[first]


def equal_for(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two arrays have in common from their start on."""
    n, step, at = min(len(a), len(b)), 64, 0
    while at < n:
        same = a[at:min(n, at + step)] == b[at:min(n, at + step)]
        if not same.all():
            return at + int(same.argmin())
        at, step = at + step, step * 2
    return n


def find_runs(words: np.ndarray, at: np.ndarray) -> list[tuple[int, int, int, int]]:
    """All runs as text, start within the text, length and period, in that order; ``at`` says where each text's words start."""
    runs, low, k = [], 1, LEAST_WORDS - 1
    longest = int(np.diff(at).max(initial=0))
    while max(LEAST_WORDS, PERIODS * low) <= longest:
        covered: dict[int, int] = {}
        where, lags = seeds(words, at, k, low, high=k)
        owner = np.searchsorted(at, where, "right") - 1
        for i, q, text in zip(where.tolist(), lags.tolist(), owner.tolist()):
            if i < covered.get(q, 0):
                continue
            begin, end = int(at[text]), int(at[text + 1])
            start = i - equal_for(words[begin:i][::-1], words[begin + q:i + q][::-1])
            covered[q] = i + equal_for(words[i:end - q], words[i + q:end])
            length = covered[q] + q - start
            if length >= max(LEAST_WORDS, PERIODS * q):
                runs.append((text, start - begin, length, q))
        low, k = k + 1, (PERIODS - 1) * (k + 1)
    return sorted(runs)


def collapse(data: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of a text joined by single spaces, each run cut down to its first period."""
    words = data.split()
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[k] for k in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
    return b" ".join(words)


def _described(column: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of each value of a text column."""
    data, at = column_bytes(column)
    found: list[list[tuple[int, int, int]]] = [[] for _ in column]
    short = []
    for row, part, starts in slices(data, at):
        first, last, words_at = word_spans(part, starts)
        for text, *run in find_runs(word_hashes(part, first, last, EXACT), words_at):
            found[row + text].append(tuple(run))
        whole = part.tobytes()
        short += [collapse(whole[a:b], found[row + k]) for k, (a, b) in enumerate(zip(starts, starts[1:]))]
    flat = np.array([run for runs in found for run in runs], np.int64).reshape(-1, 3)
    ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
    runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(c) for c in flat.T], RUN))
    return runs, pa.array(short, pa.binary()).cast(pa.string())


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with the periodic runs of their text and the text without the repetitions.

    ``runs`` lists ``start`` (number of the first word, from 0), ``length`` and ``period`` in words, by start and
    then period; ``collapsed`` has the other words and each run's first period, joined by single spaces.  Columns of
    these names are replaced.  Words are told apart by case.  A null text is handled as an empty one: no runs, and an
    empty ``collapsed``.  Rows are independent, so ids may be null or repeated.
    """
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            described = _described(pc.struct_field(batch["row"], kept.index(text)))
            yield pa.RecordBatch.from_arrays([batch["row"], *described], ["row", "runs", "collapsed"])

    return rows.mapInArrow(work, T.StructType([*rows.schema, *ADDED])).select("row.*", "runs", "collapsed")


def run_digest(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per text: the number of runs, the longest one (ties: the first, then the shortest period), and digests of all runs
    and of the collapsed text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    length, period = best["length"], -best["period"]

    def line(r: Column) -> Column:
        return F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))

    return found.select(
        id_column, F.size("runs").cast("long").alias("n_runs"), (-best["start"]).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
