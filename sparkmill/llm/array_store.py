"""Sorted numpy arrays in the shared folder, written by Spark tasks and memory-mapped by others.

Lookup tables that may outgrow a task's memory live as plain ``.npy`` files
below the session's shared folder.  Tasks map them instead of loading them, so
the operating system keeps one copy per machine and reads only what is used.
The folder must be mounted on every machine (``file:`` or a plain path).
"""

from __future__ import annotations

import functools
import os
import uuid
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.session import shared_dir

SHARD_BYTES = 24_000_000


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for arrays that every machine sees at the same path."""
    place = urlparse(shared_dir(spark))
    if place.scheme not in ("", "file"):
        raise ValueError(f"{place.geturl()}: memory-mapped arrays need a shared folder that is mounted as files")
    path = os.path.join(place.path, "arrays", f"{name}-{uuid.uuid4().hex}")
    os.makedirs(path)
    return path


def shard_count(df: DataFrame, text: str) -> int:
    """How many shards keep each at about ``SHARD_BYTES`` of the text they are counted from."""
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return 1 + size // SHARD_BYTES


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array under its final name in one step, so that a repeated task replaces it whole."""
    path = os.path.join(folder, f"{name}.npy")
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as out:
        np.save(out, array)
    os.replace(part, path)


@functools.lru_cache(maxsize=4096)
def load(folder: str, name: str) -> np.ndarray:
    """Map a stored array read-only; an empty one is loaded."""
    path = os.path.join(folder, f"{name}.npy")
    try:
        return np.load(path, mmap_mode="r")
    except ValueError:
        return np.load(path)


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each wanted value in sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def totals(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with how often each occurs or with the sum of its counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    if counts is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(counts, first)


def pack(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as differences, byte plane by byte plane, which shuffle compression shrinks well."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype("<u8")
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


class Counter:
    """Counts keys inside one task and hands them out as one packed block per shard."""

    TYPE = "shard int, keys binary, counts binary"
    SCHEMA = pa.schema([("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
    MOST = 6_000_000

    def __init__(self, shards: int):
        self.shards, self.parts, self.held = shards, [], 0

    def add(self, keys: np.ndarray) -> list[pa.RecordBatch]:
        """Take more keys; gives back blocks when so many are held that they should leave memory."""
        keys, counts = totals(keys)
        self.parts.append((keys, counts))
        self.held += len(keys)
        return self.flush() if self.held >= self.MOST else []

    def flush(self) -> list[pa.RecordBatch]:
        if not self.parts:
            return []
        keys, counts = totals(np.concatenate([k for k, _ in self.parts]), np.concatenate([c for _, c in self.parts]))
        self.parts, self.held = [], 0
        shard = shard_of(keys, self.shards)
        out = []
        for s in range(self.shards):
            mine = shard == s
            if mine.any():
                row = [[s], [pack(keys[mine])], [counts[mine].astype("<u4").tobytes()]]
                out.append(pa.record_batch([pa.array(x, t) for x, t in zip(row, self.SCHEMA.types)], schema=self.SCHEMA))
        return out


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """An even spread of any keys over the shards."""
    mixed = (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return ((mixed * np.uint64(shards)) >> np.uint64(32)).astype(np.uint16 if shards < 65536 else np.int64)


def merge(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All blocks of one shard as distinct keys with their summed counts."""
    keys = [unpack(x.as_buffer()) for x in table["keys"]]
    counts = [np.frombuffer(x.as_buffer(), "<u4").astype(np.int64) for x in table["counts"]]
    return totals(np.concatenate(keys), np.concatenate(counts))


def write_table(df: DataFrame, name: str) -> str:
    """Store whole-number columns, sorted by the first, as arrays; returns their folder.

    Rows are dealt out by ranges of the first column, so equal keys stay in one file.
    """
    folder, columns = new_folder(df.sparkSession, name), df.columns

    def store(batches):
        from pyspark import TaskContext

        parts = list(batches)
        table = pa.Table.from_batches(parts) if parts else None
        if table is not None and table.num_rows:
            part = f"part{TaskContext.get().partitionId():06d}"
            rows = np.stack([table[c].to_numpy() for c in columns]).astype(np.int64)
            save(folder, part, rows)
            yield pa.record_batch([pa.array([part]), pa.array([int(rows[0, 0])], pa.int64())], ["part", "first"])

    kinds = df.select(*(F.col(c).cast("long") for c in columns)).repartitionByRange(columns[0])
    index = kinds.sortWithinPartitions(columns[0]).mapInArrow(store, "part string, first long").collect()
    index = sorted((r.first, r.part) for r in index)
    save(folder, "firsts", np.array([f for f, _ in index], np.int64))
    save(folder, "parts", np.array([int(p[4:]) for _, p in index], np.int64))
    return folder


def look_up(folder: str, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a stored table whose first column is among ``wanted``: position in ``wanted``, and the row's columns."""
    firsts, parts = load(folder, "firsts"), load(folder, "parts")
    positions, rows = [np.zeros(0, np.int64)], []
    if len(firsts) and len(wanted):
        order = np.argsort(wanted)
        edges = np.searchsorted(wanted[order], firsts)
        for part, a, b in zip(parts, edges, np.append(edges[1:], len(wanted))):
            if b > a:
                table, mine = load(folder, f"part{part:06d}"), order[a:b]
                left, right = (np.searchsorted(table[0], wanted[mine], side) for side in ("left", "right"))
                n = right - left
                if n.any():
                    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(left, n)
                    positions.append(np.repeat(mine, n))
                    rows.append(table[:, at])
    return np.concatenate(positions), np.concatenate(rows, axis=1) if rows else np.zeros((1, 0), np.int64)
