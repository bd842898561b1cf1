"""Scoring texts with an interpolated modified Kneser-Ney bigram model counted by Spark.

Tokens are lower-cased words, then one end token per text.  Spark counts words
and word pairs in packed blocks; the counts are stored as sorted arrays in the
shared folder and memory-mapped by the scoring tasks, so neither the driver nor
a task ever holds the model.  Texts may be null (scored as empty).  A table
without training texts gives every token the same probability.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.llm import array_store as store
from sparkmill.llm.text_bytes import column_bytes, slices, word_hashes, word_spans
from sparkmill.sources.tables import read_table

END = np.uint64(1)
BASE_ADD = 0.1


@dataclass(frozen=True)
class BigramModel:
    """Where the arrays lie, and the few totals that all texts share."""

    folder: str
    shards: int
    words: int
    tokens: int
    texts: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    pairs: int
    floor: float


def tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Token hashes of a text column, slice by slice: first row, hashes, where each text's tokens start."""
    data, at = column_bytes(column)
    for row, part, starts in slices(data, at):
        first, last, words = word_spans(part, starts)
        texts = len(starts) - 1
        out = np.empty(len(first) + texts, np.uint64)
        ends = words[1:] + np.arange(texts)
        is_end = np.zeros(len(out), bool)
        is_end[ends] = True
        out[is_end], out[~is_end] = END, word_hashes(part, first, last)
        yield row, out, np.concatenate(([0], ends + 1))


def word_ids(folder: str, hashes: np.ndarray) -> np.ndarray:
    """Position of each token in the stored vocabulary, -1 where it is unknown."""
    distinct, back = np.unique(hashes, return_inverse=True)
    at, known = store.find(store.load(folder, "words"), distinct)
    return np.where(known, at, -1)[back]


def pair_keys(ids: np.ndarray, starts: np.ndarray, start_id: int) -> np.ndarray:
    """Each token with the one before it, as one number; a text's first token follows ``start_id``."""
    before = np.empty_like(ids)
    before[1:] = ids[:-1]
    before[starts[:-1]] = start_id
    return (before.astype(np.uint64) << np.uint64(32)) | ids.astype(np.uint64)


def discounts(n: list[int]) -> tuple[float, float, float]:
    """Discounts for counts of one, two and more, from how many entries occur one to four times.

    A corpus too small to show every one of these counts gets half a count off.
    """
    if min(n) <= 0:
        return 0.5, 0.5, 0.5
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0.0), k + 1.0) for k in range(3))


def _each(values: np.ndarray, by: tuple[float, float, float]) -> np.ndarray:
    return np.array((0.0, *by))[np.minimum(values, 3)]


def train(docs: DataFrame, text: str = "text") -> BigramModel:
    """Count a bigram model over every whole text of ``docs`` and store it in the shared folder."""
    spark = docs.sparkSession
    docs = docs.select(F.col(text).alias("text"))
    folder, shards = store.new_folder(spark, "bigrams"), store.shard_count(docs, "text")

    def count_words(batches):
        counter = store.Counter(shards)
        for batch in batches:
            for _, hashes, _ in tokens(batch.column(0)):
                yield from counter.add(hashes)
        yield from counter.flush()

    def store_words(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        keys, counts = store.merge(table)
        store.save(folder, f"words-{shard}", keys)
        store.save(folder, f"counts-{shard}", counts)
        ends = counts[keys == END].sum()
        return pa.table({"shard": [shard], "n": [len(keys)], "tokens": [int(counts.sum())], "texts": [int(ends)]})

    parts = (docs.mapInArrow(count_words, store.Counter.TYPE).groupBy("shard")
             .applyInArrow(store_words, "shard long, n long, tokens long, texts long").collect())
    sizes = {r.shard: r.n for r in parts}
    words, total, texts = (sum(r[k] for r in parts) for k in ("n", "tokens", "texts"))
    if words >= 2 ** 32 - 1:
        raise ValueError("the vocabulary has more than 2**32 - 2 distinct words")
    _sort_words(spark, folder, sizes, words)

    def count_pairs(batches):
        counter = store.Counter(shards)
        for batch in batches:
            for _, hashes, starts in tokens(batch.column(0)):
                yield from counter.add(pair_keys(word_ids(folder, hashes), starts, words))
        yield from counter.flush()

    span = 1 + words // shards

    def store_pairs(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        keys, counts = store.merge(table)
        store.save(folder, f"pairs-{shard}", keys)
        store.save(folder, f"pair_counts-{shard}", counts.astype(np.uint32))
        before, after = keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)
        rows = {"span": [], "column": [], "ids": [], "counts": []}
        for column, ids in enumerate((after, before[counts == 1], before[counts == 2], before[counts >= 3])):
            ids, n = store.totals(ids)
            edges = np.searchsorted(ids, np.arange(0, words + span, span, dtype=np.uint64))
            for s, (a, b) in enumerate(zip(edges, np.append(edges[1:], len(ids)))):
                if b > a:
                    for name, value in (("span", s), ("column", column), ("ids", store.pack(ids[a:b])),
                                        ("counts", n[a:b].astype("<u4").tobytes())):
                        rows[name].append(value)
        levels = [int((counts == k).sum()) for k in range(1, 5)]
        rows["span"].append(-1 - shard)
        rows["column"].append(0)
        rows["ids"].append(b"")
        rows["counts"].append(np.array([*levels, len(keys)], "<i8").tobytes())
        return pa.table(rows, schema=pa.schema([("span", pa.int32()), ("column", pa.int32()), ("ids", pa.binary()),
                                                ("counts", pa.binary())]))

    np.lib.format.open_memmap(os.path.join(folder, "uses.npy"), "w+", np.uint32, (words + 1, 4)).flush()

    def store_uses(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """Per word: how many words precede it, and how many follow it once, twice and more often."""
        s = key[0].as_py()
        if s < 0:
            levels = np.sum([np.frombuffer(x.as_buffer(), "<i8") for x in table["counts"]], axis=0)
            return pa.table({"kind": ["pairs"], "levels": [levels.tolist()]})
        from_id, to_id = s * span, min((s + 1) * span, words + 1)
        uses = np.zeros((to_id - from_id, 4), np.uint32)
        for column, ids, counts in zip(*(table[c] for c in ("column", "ids", "counts"))):
            at = store.unpack(ids.as_buffer()).astype(np.int64) - from_id
            uses[at, column.as_py()] += np.frombuffer(counts.as_buffer(), "<u4")
        out = np.load(os.path.join(folder, "uses.npy"), mmap_mode="r+")
        out[from_id:to_id] = uses
        out.flush()
        return pa.table({"kind": ["words"], "levels": [[int((uses[:, 0] == k).sum()) for k in range(1, 5)]
                                                       + [int((uses[:, 0] > 0).sum())]]})

    levels = (docs.mapInArrow(count_pairs, store.Counter.TYPE).groupBy("shard")
              .applyInArrow(store_pairs, "span int, column int, ids binary, counts binary").groupBy("span")
              .applyInArrow(store_uses, "kind string, levels array<long>").groupBy("kind")
              .agg(*(F.sum(F.col("levels")[k]).alias(str(k)) for k in range(5))).collect())
    by = {r.kind: [r[str(k)] for k in range(5)] for r in levels}
    pair_levels, word_levels = by.get("pairs", [0] * 5), by.get("words", [0] * 5)
    off = discounts(word_levels[:4])
    pairs = pair_levels[4]
    spare = off[0] * word_levels[0] + off[1] * word_levels[1] + off[2] * (word_levels[4] - sum(word_levels[:2]))
    return BigramModel(folder, shards, words, total, texts, discounts(pair_levels[:4]), off, pairs,
                       spare / pairs / (words + 1) if pairs else 1 / (words + 1))


def _sort_words(spark: SparkSession, folder: str, sizes: dict[int, int], words: int) -> None:
    """Merge the shards' words into one sorted array by ranges of the hash, each range in a task of its own."""
    for name in ("words", "counts"):
        np.lib.format.open_memmap(os.path.join(folder, f"{name}.npy"), "w+", np.uint64, (words,)).flush()
    if not words:
        return
    shards = sorted(sizes)
    edges = [(k << 64) // len(shards) for k in range(len(shards))]
    cuts = np.array([[*np.searchsorted(store.load(folder, f"words-{s}"), np.array(edges, np.uint64)), sizes[s]]
                     for s in shards])
    starts = cuts.sum(axis=0)

    def place(batches):
        for batch in batches:
            for k in batch.column(0).to_pylist():
                keys, counts = (np.concatenate([store.load(folder, f"{name}-{s}")[row[k]:row[k + 1]]
                                                for s, row in zip(shards, cuts)]) for name in ("words", "counts"))
                order = np.argsort(keys)
                for name, values in (("words", keys), ("counts", counts)):
                    out = np.load(os.path.join(folder, f"{name}.npy"), mmap_mode="r+")
                    out[starts[k]:starts[k + 1]] = values[order]
                    out.flush()
                yield pa.record_batch([pa.array([k], pa.int64())], ["id"])

    spark.range(len(shards)).repartition("id").mapInArrow(place, "id long").agg(F.count("*")).collect()


def _pair_counts(model: BigramModel, keys: np.ndarray) -> np.ndarray:
    out = np.zeros(len(keys), np.int64)
    shard = store.shard_of(keys, model.shards)
    order = np.argsort(shard, kind="stable")
    edges = np.searchsorted(shard[order], np.arange(model.shards + 1))
    for s in range(model.shards):
        mine = order[edges[s]:edges[s + 1]]
        if len(mine):
            at, there = store.find(store.load(model.folder, f"pairs-{s}"), keys[mine])
            out[mine[there]] = store.load(model.folder, f"pair_counts-{s}")[at[there]]
    return out


def token_scores(model: BigramModel, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per token: its count in training, and the model's probability after the token before it."""
    if not model.tokens:
        return np.zeros(len(ids), np.int64), np.full(len(ids), model.floor)
    uses, counts = store.load(model.folder, "uses"), store.load(model.folder, "counts")
    distinct, back = np.unique(ids, return_inverse=True)
    known = distinct >= 0
    seen = np.where(known, counts[np.maximum(distinct, 0)].astype(np.int64), 0)
    mine = np.asarray(uses[np.maximum(distinct, 0)], np.int64) * known[:, None]
    single = np.maximum(mine[:, 0] - _each(mine[:, 0], model.word_discounts), 0) / model.pairs + model.floor
    spare = np.where(known, (mine[:, 1:] @ np.array(model.pair_discounts)) / np.maximum(seen, 1), 1.0)
    start_spare = float(np.asarray(uses[model.words, 1:], float) @ np.array(model.pair_discounts)) / model.texts

    def before(values, first):
        out = np.empty(len(ids), values.dtype)
        out[1:] = values[back][:-1]
        out[starts[:-1]] = first
        return out

    pairs = np.zeros(len(ids), np.int64)
    both = (ids >= 0) & before(known, True)
    pairs[both] = _pair_counts(model, pair_keys(ids, starts, model.words)[both])
    total = before(np.maximum(seen, 1), model.texts)
    return seen[back], ((pairs - _each(pairs, model.pair_discounts)) / total
                        + before(spare, start_spare) * single[back])


def score(docs: DataFrame, model: BigramModel, text: str = "text") -> DataFrame:
    """Add to each row ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the log10 probability of the whole text, ``base_score`` that of
    an additively smoothed word model.  A null text is scored as an empty one.
    The text itself does not return.
    """
    keep = [f for f in docs.schema.fields if f.name != text]
    added = {"n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double",
             "perplexity": "double"}
    keep = [f for f in keep if f.name not in added]
    base_total = model.tokens + BASE_ADD * (model.words + 1)

    def run(batches):
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            found = {name: np.zeros(len(column), float if kind == "double" else np.int64) for name, kind in added.items()}
            for row, hashes, starts in tokens(column):
                counts, chance = token_scores(model, word_ids(model.folder, hashes), starts)
                rows, first = slice(row, row + len(starts) - 1), starts[:-1]
                found["n_tokens"][rows] = np.diff(starts)
                found["n_known"][rows] = np.add.reduceat((counts > 0).astype(np.int64), first)
                found["base_score"][rows] = np.add.reduceat(np.log10((counts + BASE_ADD) / base_total), first)
                found["score"][rows] = np.add.reduceat(np.log10(chance), first)
            found["train_tokens"][:] = model.tokens
            found["perplexity"] = np.power(10, np.minimum(-found["score"] / np.maximum(found["n_tokens"], 1), 300))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(x) for x in found.values())],
                                             [*(f.name for f in keep), *added])

    kinds = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in keep), *(f"{k} {v}" for k, v in added.items())])
    return docs.select(*(F.col(f"`{f.name}`") for f in keep), F.col(text)).mapInArrow(run, kinds)


def held_out(doc_id: Column, parts: int, remainder: int) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == remainder


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", held_out(F.col("doc_id"), 10, 0))
    return score(docs, train(docs.where(~F.col("held_out"))))
