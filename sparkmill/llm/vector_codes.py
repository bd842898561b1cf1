"""Compressing vectors to one byte per part: each part is replaced by the nearest entry of its codebook.

Components become whole numbers, so assignments, errors and codebooks are exact
and the same on any cluster.  The search for the nearest entry remembers grid
cells: all parts inside one coarse cell share a list of entries, those that are
not further from every point of the cell than some other entry is at most.
Only these are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmill.llm.vectors import finite, width
from sparkmill.operators.relational import checked_broadcast
from sparkmill.sources.tables import materialize, read_table

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
# Beyond this, squared distances might not fit 64 bits.
LARGEST = 1 << 27
AT_ONCE = 512
MOST_CELLS = 100_000


def whole_parts(column: pa.Array, parts: int, size: int) -> np.ndarray:
    """Vectors as whole numbers, cut into ``parts`` of ``size`` components; short vectors are filled up with zeros."""
    lists = column.cast(pa.large_list(pa.float64()))
    lengths = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), parts * size))
    out[np.arange(parts * size) < lengths[:, None]] = np.floor(lists.flatten().to_numpy() * SCALE)
    if np.abs(out).max(initial=0) >= LARGEST:
        raise ValueError(f"vector components must be below {LARGEST // SCALE} in size")
    return out.astype(np.int64).reshape(len(lists), parts, size)


class Codebook:
    """Finds the nearest of some entries (ties: the first), remembering which of them matter in each grid cell."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, None] - entries) ** 2).sum(axis=2)
        apart[np.diag_indices(len(entries))] = apart.max(initial=0)
        typical = np.median(apart.min(axis=1)) / entries.shape[1] if len(entries) else 0
        self.step = max(1, int(np.sqrt(typical) / 2))
        self.cells: dict[bytes, np.ndarray] = {}

    def remember(self, cells: np.ndarray, keys: list[bytes]) -> None:
        """Store the entries that can be nearest somewhere in each cell."""
        nearest = np.zeros((len(cells), len(self.entries)), np.int64)
        furthest = np.zeros_like(nearest)
        for along, entry in zip(cells.T, self.entries.T):  # few distinct positions along each axis
            position, at = np.unique(along, return_inverse=True)
            low = position[:, None] * self.step
            below, above = low - entry, entry - (low + self.step - 1)
            nearest += (np.maximum(np.maximum(below, above), 0) ** 2)[at]
            furthest += (np.maximum(np.abs(below), np.abs(above)) ** 2)[at]
        for key, possible in zip(keys, nearest <= furthest.min(axis=1, keepdims=True)):
            self.cells[key] = np.flatnonzero(possible).astype(np.uint8)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's entry and its squared distance."""
        found = [self._nearest(points[k:k + AT_ONCE]) for k in range(0, len(points), AT_ONCE)]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))

    def _nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(self.cells) > MOST_CELLS:
            self.cells.clear()
        cells = points // self.step
        keys = [cell.tobytes() for cell in cells]
        new = {key: k for k, key in enumerate(keys) if key not in self.cells}
        if new:
            self.remember(cells[list(new.values())], list(new))
        possible = [self.cells[key] for key in keys]
        n = np.array([len(x) for x in possible])
        entry, start = np.concatenate(possible), np.cumsum(n) - n
        distance = ((np.repeat(points, n, axis=0) - self.entries[entry]) ** 2).sum(axis=1)
        best = np.minimum.reduceat(distance, start)
        hits = np.flatnonzero(distance == np.repeat(best, n))
        return entry[hits[np.searchsorted(hits, start)]], best


def first_codebooks(vectors: DataFrame, id_column: str, vector: str, size: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids (ties: the smaller vector), as entries by part."""
    first = vectors.orderBy(F.col(id_column).asc_nulls_last(), vector).limit(ENTRIES).select(vector).toArrow()
    return whole_parts(first[vector].combine_chunks(), PARTS, size).transpose(1, 0, 2)


def improved(vectors: DataFrame, vector: str, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts that are nearest to them; unused entries stay."""
    parts, entries, size = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(c) for c in codebooks]
        count, total = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, size), np.int64)
        for batch in batches:
            points = whole_parts(batch.column(0), parts, size)
            for p, book in enumerate(books):
                code, _ = book.nearest(points[:, p])
                np.add.at(count[p], code, 1)
                np.add.at(total[p], code, points[:, p])
        part, entry = np.nonzero(count)
        values = pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(count[part, entry]), values],
                                         ["part", "entry", "n", "total"])

    found = vectors.select(vector).mapInArrow(sums, "part long, entry long, n long, total array<long>")
    found = found.groupBy("part", "entry").agg(F.sum("n"), *(F.sum(F.col("total")[i]) for i in range(size)))
    out = codebooks.copy()
    for part, entry, n, *total in found.collect():
        out[part, entry] = [x // n for x in total]
    return out


def train(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks learned from all vectors, as an array by part, entry and component.

    There are as many entries as vectors, up to 256.  Vectors that are null or hold null or non-finite components
    take no part.
    """
    vectors = vectors.where(finite(vector))
    codebooks = first_codebooks(vectors, id_column, vector, -(-width(vectors, vector) // PARTS))
    for _ in range(rounds if codebooks.shape[1] else 0):
        codebooks = improved(vectors, vector, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray, vector: str = "embedding") -> DataFrame:
    """The rows with a finite vector, with its ``code`` (binary, a byte per part) and ``error`` (squared distance).

    Other columns may be null and rows may repeat.  Columns named ``code`` or ``error`` are replaced.
    """
    kept = [c for c in vectors.columns if c not in ("code", "error")]
    rows = vectors.where(finite(f"`{vector}`")).select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"))
    parts, _, size = codebooks.shape

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(c) for c in codebooks]
        for batch in batches:
            points = whole_parts(batch["row"].field(kept.index(vector)), parts, size)
            codes, errors = zip(*(book.nearest(points[:, p]) for p, book in enumerate(books)))
            codes = np.stack(codes, axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(errors))], ["row", "code", "error"])

    schema = T.StructType([*rows.schema, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    return rows.mapInArrow(work, schema).select("row.*", "code", "error")


def decode(coded: DataFrame, codebooks: np.ndarray, code: str = "code", vector: str = "decoded") -> DataFrame:
    """The rows with the vector that each code stands for, as an array of doubles."""
    parts, _, size = codebooks.shape
    books = F.array(*(F.array(*(F.lit((entry / SCALE).tolist()) for entry in book)) for book in codebooks))
    byte = [F.conv(F.substring(F.hex(code), 2 * p + 1, 2), 16, 10).cast("int") for p in range(parts)]
    return coded.withColumn(vector, F.concat(*(books[p][byte[p]] for p in range(parts))))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn codebooks from all embeddings, and give each its code, its error and the total error of its label."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    codebooks = train(vectors)
    coded = materialize(encode(vectors, codebooks).select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"), "codes")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    entries = F.sha2(F.lit(",".join(map(str, codebooks.ravel().tolist()))), 256)
    return coded.join(checked_broadcast(by_label), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", entries.alias("codebooks_sha256"))
