"""Near-duplicate documents by a chosen-path set similarity join on word shingles.

A document's set is its distinct runs of five lower-cased words (a shorter text
is one run; a text without words has no set and links with nothing).  Equal sets
form one class.  Independent trees branch the classes: at each node a few
minwise tokens are chosen by the node's own hash, the same for every document
there, and each leads to a child shared by the documents that hold it.  A node
chooses 1/threshold tokens on average, so two sets at the threshold keep meeting
at any depth.  Classes that meet at a leaf are candidates; groups of candidates
are then compared exhaustively on their full sets.

Rows with a null id or equal ids are not expected; ids are whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.llm import array_store as store
from sparkmill.llm.components import by_group, connected_components
from sparkmill.llm.text_bytes import GOLDEN, column_bytes, mix, slices, word_hashes, word_spans
from sparkmill.sources.tables import materialize, read_table

WORDS = 5
THRESHOLD = 85
TREES = 20
DEPTH = 8
COORDINATES = 128
GROUP_SHINGLES = 4_000_000
_FACTORS = np.random.default_rng(11).integers(1, 2 ** 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(column: pa.Array, words: int = WORDS):
    """Hashes of all word runs, slice by slice: first row, hashes, where each text's runs start."""
    data, at = column_bytes(column)
    for row, part, starts in slices(data, at):
        first, last, edge = word_spans(part, starts)
        hashes, n = word_hashes(part, first, last), np.diff(edge)
        runs = hashes.copy()
        for k in range(1, words):
            runs[:-k] = mix(runs[:-k]) + hashes[k:]
        for i in np.flatnonzero((n > 0) & (n < words)):
            short = hashes[edge[i]]
            for h in hashes[edge[i] + 1:edge[i + 1]]:
                short = mix(short[None])[0] + h
            runs[edge[i]] = short + GOLDEN * np.uint64(n[i])
        keep = np.zeros(len(hashes) + 1, np.int64)
        size = np.where(n >= words, n - words + 1, np.minimum(n, 1))
        np.add.at(keep, edge[:-1][n > 0], 1)
        np.add.at(keep, (edge[:-1] + size)[n > 0], -1)
        yield row, mix(runs[np.cumsum(keep[:-1]) > 0]), np.concatenate(([0], np.cumsum(size)))


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def leaves(minima: np.ndarray, threshold: int, trees: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of every tree leaf that documents with these minwise tokens reach."""
    rows = np.tile(np.arange(len(minima)), trees)
    keys = np.repeat(mix(np.arange(1, trees + 1, dtype=np.uint64)), len(minima))
    second = np.uint64((100 / threshold - 1) * 2 ** 32)
    many = np.uint64(minima.shape[1])
    for _ in range(depth):
        draw = mix(keys + GOLDEN)
        more = (draw >> np.uint64(32)) < second
        rows, keys = np.concatenate([rows, rows[more]]), np.concatenate([keys, keys[more] ^ GOLDEN])
        draw = np.concatenate([draw % many, mix(draw[more]) % many]).astype(np.int64)
        keys = mix(keys * np.uint64(3) + minima[rows, draw])
    return rows, keys


def describe_sets(docs: DataFrame, threshold: int, trees: int, depth: int) -> DataFrame:
    """Per document: its set's size, a 128-bit fingerprint of the set, and the tree leaves it reaches."""
    def run(batches):
        for batch in batches:
            ids = batch.column(0)
            for row, runs, at in shingles(batch.column(1)):
                n = len(at) - 1
                sizes, one, two = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
                for i in np.flatnonzero(np.diff(at)):
                    own = distinct(runs[at[i]:at[i + 1]])
                    sizes[i], one[i], two[i] = len(own), own.sum(), mix(own ^ GOLDEN).sum()
                full = np.flatnonzero(sizes)
                minima = np.stack([np.minimum.reduceat(runs * f, at[full]) for f in _FACTORS], axis=1) if len(full) \
                    else np.zeros((0, COORDINATES), np.uint64)
                rows, keys = leaves(minima, threshold, trees, depth)
                order = np.argsort(rows, kind="stable")
                count = np.zeros(n + 1, np.int64)
                count[full + 1] = np.bincount(rows, minlength=len(full))
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum(count), pa.int32()), pa.array(keys[order].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, n), pa.array(sizes), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), lists],
                    ["id", "size", "one", "two", "leaves"])

    return docs.mapInArrow(run, "id long, size long, one long, two long, leaves array<long>")


def linked(sets: list[np.ndarray], threshold: int) -> list[tuple[int, int]]:
    """Links that connect every set of a group with those at least ``threshold`` percent similar, a spanning forest.

    Walks from set to set; each step counts the common members with all sets not
    yet reached, so a tight group takes a few steps and no pair is listed twice.
    """
    sizes = np.array([len(s) for s in sets])
    members = np.concatenate(sets)
    _, members = np.unique(members, return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    mark = np.zeros(members.max() + 1, bool)
    left = np.ones(len(sets), bool)
    out = []
    for seed in range(len(sets)):
        todo = [seed] if left[seed] else []
        left[seed] = False
        while todo:
            x = todo.pop()
            mark[:] = False
            mark[np.searchsorted(_, sets[x])] = True
            keep = left[owner]
            owner, members = owner[keep], members[keep]
            common = np.bincount(owner[mark[members]], minlength=len(sets))
            near = np.flatnonzero(left & (100 * common >= threshold * (sizes[x] + sizes - common)))
            left[near] = False
            todo.extend(near.tolist())
            out.extend((x, int(y)) for y in near)
        if not left.any():
            break
    return out


def confirm(docs: DataFrame, groups: DataFrame, threshold: int) -> DataFrame:
    """Exact links among the documents of each candidate group (``id``, ``component``, ``parts``).

    A group whose sets would not fit one task is cut into parts, and every pair
    of parts is compared in a task of its own.
    """
    folder = store.write_table(groups.select("id", "component", "parts"), "candidates")

    def sets(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            at, rows = store.look_up(folder, ids)
            order = np.argsort(at)
            texts = batch.column(1).take(pa.array(at[order]))
            for row, runs, cut in shingles(texts):
                found: dict[str, list] = {"pair": [], "id": [], "members": []}
                for i in range(len(cut) - 1):
                    me, component, parts = (int(x) for x in rows[:, order[row + i]])
                    own, mine = distinct(runs[cut[i]:cut[i + 1]]).tobytes(), hash(me) % parts
                    for other in range(parts):
                        key = np.array([component, min(mine, other), max(mine, other)], np.int64).view(np.uint64)
                        found["pair"].append(int(mix(mix(mix(key[:1]) + key[1:2]) + key[2:]).view(np.int64)[0]))
                        found["id"].append(me)
                        found["members"].append(own)
                yield pa.RecordBatch.from_arrays([pa.array(found["pair"], pa.int64()), pa.array(found["id"], pa.int64()),
                                                  pa.array(found["members"], pa.binary())], ["pair", "id", "members"])

    def compare(batches):
        def work(table):
            ids = table["id"].to_numpy()
            links = linked([np.frombuffer(x.as_buffer(), np.uint64) for x in table["members"]], threshold)
            a, b = (np.array(x, np.int64) for x in zip(*links)) if links else (np.zeros(0, np.int64),) * 2
            return [pa.record_batch([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])] if links else []

        yield from by_group(batches, work)

    rows = docs.mapInArrow(sets, "pair long, id long, members binary")
    return rows.repartition("pair").sortWithinPartitions("pair").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", threshold: int = THRESHOLD,
                    trees: int = TREES, depth: int = DEPTH) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (smallest id it is linked to, itself included) and ``kept``.

    Two documents are linked when their sets' intersection is at least
    ``threshold`` percent of their union.  More ``trees`` find more of the links
    that lie right at the threshold; by default fewer than one in a thousand of
    those is missed, and hardly any above it.  Every reported link is exact.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    described = materialize(describe_sets(docs, threshold, trees, depth), "sets")
    classes = materialize(described.where("size > 0").groupBy("one", "two")
                          .agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("leaves").alias("leaves")),
                          "classes")
    meeting = classes.select("id", F.explode("leaves").alias("leaf"))
    lowest = meeting.groupBy("leaf").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = connected_components(meeting.join(lowest, "leaf").select(F.col("id").alias("a"), "b"))
    sized = candidates.join(classes.select("id", "size"), "id")
    parts = sized.groupBy("component").agg((1 + F.floor(F.sum("size") / GROUP_SHINGLES)).alias("parts"))
    links = confirm(docs, candidates.join(parts, "component"), threshold)
    found = connected_components(links)
    classes = (classes.join(found, "id", "left")
               .select("one", "two", F.coalesce("component", "id").alias("component")))
    return (described.join(classes, ["one", "two"], "left")
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose five-word shingles are at least 85 percent alike."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
