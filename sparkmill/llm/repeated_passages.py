"""Removing long passages that occur more than once, by prefix-free parsing of all texts.

Rolling hashes pick a trigger in every window of ``LENGTH`` bytes: the smallest
hash there.  Neighbouring windows with the same trigger make a phrase, so equal
passages are parsed alike wherever they stand, and each phrase carries the whole
of its windows.  Spark counts the parse.  Phrases that occur twice are repeated
throughout.  Different phrases around equal triggers enter the dictionary, whose
suffixes are ranked by prefix doubling; windows of equal rank are equal strings.
A trigger that stands in very many different phrases would make its part of the
dictionary too large for one task; there Spark counts the windows by their hashes.
Parse and dictionary together give what a suffix array of the corpus would: every
place whose next ``LENGTH`` bytes occur elsewhere.

Texts are UTF-8 bytes; a null text is empty.  Ids are whole numbers, each once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.llm import array_store as store
from sparkmill.llm.components import by_group
from sparkmill.llm.text_bytes import GOLDEN, column_bytes, mix, powers, slices
from sparkmill.sources.tables import materialize, read_table

LENGTH = 400
GRAM = 32
SEGMENT = 1 << 23
DICTIONARY_BYTES = 3_000_000
CROWD = 4096
_PLACE = np.uint64((1 << 24) - 1)
_VALUES = np.random.default_rng(5).integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def segments(column: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """A column's bytes in runs of whole texts; a very long text comes in pieces that share ``length - 1`` bytes."""
    data, at = column_bytes(column)
    for row, part, starts in slices(data, at):
        for begin in range(0, max(len(part) - length + 1, 1), SEGMENT):
            piece = part[begin:begin + SEGMENT + length - 1]
            yield row, begin, piece, np.minimum(np.maximum(starts - begin, 0), len(piece))


def parse(data: np.ndarray, at: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Phrases of a run of texts: text number, first window, number of windows, trigger hash, content hash."""
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    power, inverse = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * power[:len(data)], out=total[1:])
    grams = mix((total[gram:] - total[:-gram]) * inverse[:len(total) - gram])
    low = (grams & ~_PLACE) | (_PLACE - np.arange(len(grams), dtype=np.uint64))
    span, width = length - gram + 1, 1
    while width < span:
        step = min(width, span - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    text = np.searchsorted(at, np.arange(0, n, 1 << 8), "right") - 1
    text = np.repeat(text, 1 << 8)[:n]
    for edge in at[(at > 0) & (at < n)]:
        block = slice(edge, min((edge | 255) + 1, n))
        text[block] = np.searchsorted(at, np.arange(block.start, block.stop), "right") - 1
    whole = np.arange(n) + length <= at[text + 1]
    new = np.ones(n, bool)
    new[1:] = (low[1:] != low[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, n))
    first, count = first[whole[first]], count[whole[first]]
    trigger = grams[(_PLACE - (low[first] & _PLACE)).astype(np.int64)]
    end = first + count + length - 1
    content = mix((total[end] - total[first]) * inverse[first] + count.astype(np.uint64) * GOLDEN)
    return text[first], first, count, trigger, content


def rank_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Order every suffix by its first ``length`` bytes, by doubling the compared prefix; equal ones share a rank.

    The result has a rank for each of the ``len(data) - length + 1`` whole windows.
    """
    rank, width = data.astype(np.uint64), 1
    while width < length:
        step = min(width, length - width)
        if width < 8:
            rank = (rank[:-step] << np.uint64(8 * step)) | (rank[step:] & np.uint64((1 << 8 * step) - 1))
        else:
            if width == 8:
                rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
            rank = np.unique((rank[:-step] << np.uint64(32)) | rank[step:], return_inverse=True)[1].astype(np.uint64)
        width += step
    return rank


def windows_of(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Of strings laid end to end: which string each whole window belongs to, and where it starts."""
    owner = np.repeat(np.arange(len(sizes)), sizes - length + 1)
    return owner, np.arange(len(owner)) + owner * (length - 1)


def window_hashes(data: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` bytes from each place on."""
    power, inverse = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * power[:len(data)], out=total[1:])
    return mix((total[places + length] - total[places]) * inverse[places]).view(np.int64)


def covered(strings: dict[str, np.ndarray], owner: np.ndarray, places: np.ndarray, again: np.ndarray,
            length: int) -> pa.RecordBatch:
    """Byte ranges of the runs of windows that occur ``again``, in the texts that the strings (``id``, ``start``) are from."""
    edge = np.diff(np.concatenate(([0], again, [0])).astype(np.int8))
    same = np.flatnonzero(again[1:] & again[:-1] & (owner[1:] != owner[:-1])) + 1
    first = np.sort(np.concatenate([np.flatnonzero(edge == 1), same]))
    last = np.sort(np.concatenate([np.flatnonzero(edge == -1), same]))
    mine = owner[first]
    start = strings["start"][mine] + places[first] - places[np.searchsorted(owner, mine)]
    return pa.record_batch([pa.array(strings["id"][mine]), pa.array(start), pa.array(start + last - first + length - 1)],
                           ["id", "start", "stop"])


def repeated_ranges(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Byte ranges (``id``, ``start``, ``stop``) whose every ``length``-byte string also starts somewhere else."""
    def phrases(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, begin, data, at in segments(batch.column(1), length):
                text, first, count, trigger, content = parse(data, at, length, gram)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (ids[row + text], first - at[text] + begin, count, trigger.view(np.int64),
                                           content.view(np.int64))], ["id", "start", "windows", "trigger", "content"])

    parse_table = materialize(docs.mapInArrow(phrases, "id long, start long, windows long, trigger long, content long"),
                              "parse")
    distinct = parse_table.groupBy("content").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "start", "windows", "trigger")).alias("at"))
    distinct = materialize(distinct.select("content", "copies", "at.*"), "phrases")
    unsure = materialize(distinct.groupBy("trigger").agg(F.count("*").alias("n")).where("n > 1"), "triggers")
    entries = store.write_table(distinct.join(unsure, "trigger")
                                .select("id", "start", "windows", "trigger", "copies", (F.col("n") > CROWD).alias("crowded")),
                                "dictionary")

    def strings(batch: pa.RecordBatch, crowded: bool) -> Iterator[tuple[dict[str, np.ndarray], list[bytes]]]:
        """The dictionary's phrases that a batch of texts provides, some thousand at a time."""
        data, at = column_bytes(batch.column(1))
        where, rows = store.look_up(entries, batch.column(0).to_numpy())
        mine = np.flatnonzero(rows[-1] == crowded)
        for a in range(0, len(mine), 4096):
            some = mine[a:a + 4096]
            ids, start, windows, trigger, copies, _ = rows[:, some]
            begin = at[where[some]] + start
            yield ({"trigger": trigger, "id": ids, "start": start, "copies": copies},
                   [data[b:b + n].tobytes() for b, n in zip(begin, windows + length - 1)])

    def dictionary(batches):
        for batch in batches:
            for rows, found in strings(batch, False):
                yield pa.RecordBatch.from_arrays([*(pa.array(x) for x in rows.values()), pa.array(found, pa.binary())],
                                                 [*rows, "string"])

    def compare(batches):
        def work(table):
            sizes = np.array([len(x.as_buffer()) for x in table["string"]])
            data = np.frombuffer(b"".join(x.as_buffer() for x in table["string"]), np.uint8)
            rank = rank_windows(data, length).astype(np.int64)
            owner, places = windows_of(sizes, length)
            again = np.bincount(rank[places], minlength=len(data))[rank[places]] > 1
            again &= table["copies"].to_numpy()[owner] == 1
            return [covered({c: table[c].to_numpy() for c in ("id", "start")}, owner, places, again, length)]

        yield from by_group(batches, work, DICTIONARY_BYTES)

    def crowded_windows(batches):
        for batch in batches:
            for rows, found in strings(batch, True):
                owner, places = windows_of(np.array([len(x) for x in found]), length)
                yield rows, owner, places, window_hashes(np.frombuffer(b"".join(found), np.uint8), places, length)

    def count_windows(batches):
        for _, _, _, hashes in crowded_windows(batches):
            yield pa.record_batch([pa.array(x) for x in store.totals(hashes)], ["window", "n"])

    partly = (docs.mapInArrow(dictionary, "trigger long, id long, start long, copies long, string binary")
              .repartition("trigger").sortWithinPartitions("trigger")
              .mapInArrow(compare, "id long, start long, stop long"))
    if not unsure.where(F.col("n") > CROWD).isEmpty():
        windows = docs.mapInArrow(count_windows, "window long, n long").groupBy("window").agg(F.sum("n").alias("n"))
        twice = store.write_table(windows.where("n > 1").select("window"), "windows")

        def look_again(batches):
            for rows, owner, places, hashes in crowded_windows(batches):
                again = np.zeros(len(hashes), bool)
                again[store.look_up(twice, hashes)[0]] = True
                yield covered(rows, owner, places, again & (rows["copies"][owner] == 1), length)

        partly = partly.unionByName(docs.mapInArrow(look_again, "id long, start long, stop long"))
    repeated = store.write_table(distinct.where("copies > 1").select("content"), "contents")

    def whole_phrases(batches):
        for batch in batches:
            ids, start, windows, content = (c.to_numpy() for c in batch.columns)
            mine = np.sort(store.look_up(repeated, content)[0])
            yield pa.record_batch([pa.array(ids[mine]), pa.array(start[mine]), pa.array((start + windows)[mine] + length - 1)],
                                  ["id", "start", "stop"])

    fully = parse_table.select("id", "start", "windows", "content").mapInArrow(whole_phrases, "id long, start long, stop long")
    return materialize(partly.unionByName(fully), "ranges")


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = LENGTH,
                   gram: int = GRAM) -> DataFrame:
    """Take out every byte covered by a ``length``-byte string that occurs more than once in the corpus.

    Per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept`` (the remaining bytes) and ``kept_sha256``.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    ranges = store.write_table(repeated_ranges(docs, length, gram), "repeats")

    def cut(batches):
        for batch in batches:
            data, at = column_bytes(batch.column(1))
            where, rows = store.look_up(ranges, batch.column(0).to_numpy())
            order = np.lexsort((rows[1], where)) if len(where) else where
            edges = np.searchsorted(where[order], np.arange(len(batch) + 1))
            out: list[list] = [[], [], [], [], []]
            for i in range(len(batch)):
                own, spans, kept, done = data[at[i]:at[i + 1]], 0, [], 0
                stop = 0
                for k in order[edges[i]:edges[i + 1]]:
                    start, end = int(rows[1, k]), int(rows[2, k])
                    if start > stop or not spans:
                        kept.append(own[stop:start])
                        spans += 1
                        done += end - start
                    else:
                        done += max(end - stop, 0)
                    stop = max(stop, end)
                left = b"".join([*(x.tobytes() for x in kept), own[stop:].tobytes()])
                for values, value in zip(out, (len(own), done, spans, left, hashlib.sha256(left).hexdigest())):
                    values.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, k) for x, k in zip(out, kinds))],
                                             ["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    kinds = "id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return docs.mapInArrow(cut, kinds).withColumnRenamed("id", id_column)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 400 bytes that occur twice are gone, as sizes and a digest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")
