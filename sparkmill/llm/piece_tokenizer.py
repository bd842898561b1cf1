"""SentencePiece encoding and decoding of whole text columns by suffix-array matching.

The distinct words of a batch (each with the spaces before it) are laid end to
end and their suffixes sorted.  Every vocabulary piece is found by binary search
as a range of that order; the ranges are the edges of the words' lattices.  Sorted
by position, the edges are relaxed from left to right: an edge extends the
encoding of what lies before it exactly if the merging procedure keeps the two
pieces apart.  That gives the same ids as merging by score, without merging.

Characters without a piece, and the space symbol itself where a text contains it,
become byte pieces, so decoding returns every text unchanged.  A null text gives
no ids; an empty one an empty list.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.llm.array_store import find
from sparkmill.llm.text_bytes import GOLDEN, column_bytes, mix, powers, slices
from sparkmill.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
NEW_BYTES = 1 << 18
_VALUES = np.random.default_rng(9).integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + size`` of every range, end to end."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)


@dataclass
class Vocabulary:
    """Pieces as bytes with a plain space for the space symbol, their ranks for merging, and the byte pieces' ids."""

    pieces: list[bytes]
    ranks: dict[bytes, float]
    byte_ids: np.ndarray
    met: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    apart: np.ndarray = field(default_factory=lambda: np.zeros(0, bool))

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces, ranks, byte_ids = [], {}, np.zeros(256, np.int64)
        for i in range(model.get_piece_size()):
            text = model.id_to_piece(i)
            plain = not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
            if model.is_byte(i):
                byte_ids[int(text[3:5], 16)] = i
                pieces.append(bytes([int(text[3:5], 16)]))
            else:
                pieces.append(text.replace(SPACE, " ").encode() if plain else b"")
            if plain:
                ranks[pieces[-1]] = -model.get_score(i)
        return cls(pieces, ranks, byte_ids)

    def merge(self, text: bytes) -> list[bytes]:
        """Encode a short text by joining, again and again, the neighbours with the best joint piece."""
        parts = [c.encode() for c in text.decode()]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == np.inf:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging keeps each two neighbouring pieces as they are; remembered for every pair met."""
        size = len(self.pieces)
        keys, back = np.unique(left * size + right, return_inverse=True)
        new = keys[~find(self.met, keys)[1]]
        if len(new):
            pairs = [(self.pieces[k // size], self.pieces[k % size]) for k in new.tolist()]
            place = np.searchsorted(self.met, new)
            self.apart = np.insert(self.apart, place, [self.merge(a + b) == [a, b] for a, b in pairs])
            self.met = np.insert(self.met, place, new)
        return self.apart[np.searchsorted(self.met, keys)][back]


class Encoder:
    """Encodes words against one vocabulary and remembers them for the rest of the task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        plain = [i for i, p in enumerate(vocabulary.pieces) if p in vocabulary.ranks and i not in set(vocabulary.byte_ids)
                 and vocabulary.merge(p) == [p]]
        self.ids = np.array(plain)
        self.sizes = np.array([len(vocabulary.pieces[i]) for i in plain])
        self.levels = -(-int(self.sizes.max()) // 8)
        self.low, self.high = (np.array([[int.from_bytes(vocabulary.pieces[i].ljust(8 * self.levels, fill)[8 * k:8 * k + 8], "big")
                                          for i in plain] for k in range(self.levels)], np.uint64) for fill in (b"\0", b"\xff"))
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.counts, self.tokens = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def edges(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, size and piece of every occurrence of a piece within the words; ``ends``: where each byte's word ends."""
        n, wide = len(data), np.concatenate([data, np.zeros(8 * self.levels, np.uint8)]).astype(np.uint64)
        place = np.arange(n)
        words = []
        for k in range(self.levels):
            word = np.zeros(n, np.uint64)
            for j in range(8 * k, 8 * k + 8):
                word |= np.where(place + j < ends, wide[j:j + n], 0) << np.uint64(56 - 8 * (j % 8))
            words.append(word)
        order = np.lexsort(words[::-1])
        words = [w[order] for w in words]
        first, last = np.searchsorted(words[0], self.low[0], "left"), np.searchsorted(words[0], self.high[0], "right")
        for i in np.flatnonzero((self.sizes > 8) & (last > first)):
            a, b = first[i], last[i]
            for k in range(1, -(-self.sizes[i] // 8)):
                part = words[k][a:b]
                a, b = a + np.searchsorted(part, self.low[k, i], "left"), a + np.searchsorted(part, self.high[k, i], "right")
            first[i], last[i] = a, b
        found = np.maximum(last - first, 0)
        return order[ranges(first, found)], np.repeat(self.sizes, found), np.repeat(self.ids, found)

    def encode_words(self, data: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words that lie end to end in ``data``: ids per word end to end, and how many each has."""
        stop = np.append(begin[1:], len(data))
        ends = np.repeat(stop, stop - begin)
        start, size, piece = self.edges(data, ends)
        inside = start + size <= ends[start]
        start, size, piece = start[inside], size[inside], piece[inside]
        letter = np.flatnonzero((data & 0xC0) != 0x80)
        width = np.diff(np.append(letter, len(data)))
        width_at = np.zeros(len(data) + 1, np.int64)
        width_at[letter] = width
        known = np.zeros(len(data) + 1, bool)
        known[start[size == width_at[start]]] = True
        alone = letter[~known[letter]]
        barrier = len(self.vocabulary.pieces)
        start = np.concatenate([start, alone])
        size = np.concatenate([size, width_at[alone]])
        piece = np.concatenate([piece, np.full(len(alone), barrier)])
        word_begin = np.repeat(begin, stop - begin)
        reach = start + size - word_begin[start]
        order = np.lexsort((-size, reach))
        start, size, piece, reach = start[order], size[order], piece[order], reach[order]
        best, length = np.full(len(data) + 1, -1), np.zeros(len(data) + 1, np.int64)
        groups = np.flatnonzero(np.concatenate(([True], (reach[1:] != reach[:-1]) | (size[1:] != size[:-1])))) \
            if len(reach) else np.zeros(0, np.int64)
        for a, b in zip(groups, np.append(groups[1:], len(reach))):
            s, p, end = start[a:b], piece[a:b], start[a:b] + size[a]
            open_end = best[end - 1] < 0
            s, p, end = s[open_end], p[open_end], end[open_end]
            head = s == word_begin[s]
            before = np.where(head, barrier, best[np.maximum(s - 1, 0)])
            free = (before == barrier) | (p == barrier)
            fits = free.copy()
            ask = ~free & (before >= 0)
            if ask.any():
                fits[ask] = self.vocabulary.stay_apart(before[ask], p[ask])
            best[end[fits] - 1], length[end[fits] - 1] = p[fits], size[a]
        word, at, out = np.arange(len(begin)), stop.copy(), []
        step = 0
        while len(word):
            token, n = best[at - 1], length[at - 1]
            out.append(np.stack([word, np.full(len(word), -step), token, at - n, n]))
            at, step = at - n, step + 1
            more = at > begin[word]
            word, at = word[more], at[more]
        word, step, token, at, n = np.concatenate(out, axis=1) if out else np.zeros((5, 0), np.int64)
        order = np.lexsort((step, word))
        word, token, at, n = word[order], token[order], at[order], n[order]
        spelled = token == barrier
        n = np.where(spelled, n, 1)
        tokens = np.repeat(token, n)
        letters = np.repeat(spelled, n)
        tokens[letters] = self.vocabulary.byte_ids[data[ranges(at[spelled], n[spelled])]]
        return tokens.astype(np.int32), np.bincount(word, n, len(begin)).astype(np.int64)

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts end to end, and how many each has."""
        full = np.flatnonzero(np.diff(at))
        if not len(full):
            return np.zeros(0, np.int64), np.zeros(len(at) - 1, np.int64)
        data = np.insert(data, at[full], 0x20)
        at = at + np.concatenate(([0], np.cumsum(np.diff(at) > 0)))
        space = data == 0x20
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut[at[full]] = True
        begin = np.flatnonzero(cut)
        stop = np.append(begin[1:], len(data))
        power, inverse = powers(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * power[:len(data)], out=total[1:])
        hashes = mix((total[stop] - total[begin]) * inverse[begin] + (stop - begin).astype(np.uint64) * GOLDEN)
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        new = ~find(self.hashes, distinct)[1]
        if new.any():
            some = first[new]
            sizes = stop[some] - begin[some]
            chunks = np.cumsum(sizes) // NEW_BYTES
            done = [self.encode_words(data[ranges(begin[some[c]], sizes[c])], np.cumsum(sizes[c]) - sizes[c])
                    for c in (chunks == k for k in np.unique(chunks))]
            tokens, counts = (np.concatenate(x) for x in zip(*done))
            hashes = np.concatenate([self.hashes, distinct[new]])
            starts = np.concatenate([self.starts, len(self.tokens) + np.cumsum(counts) - counts])
            order = np.argsort(hashes)
            self.hashes, self.starts = hashes[order], starts[order]
            self.counts, self.tokens = np.concatenate([self.counts, counts])[order], np.concatenate([self.tokens, tokens])
        place = np.searchsorted(self.hashes, distinct)[back]
        counts = self.counts[place]
        text = np.searchsorted(at, begin, "right") - 1
        return self.tokens[ranges(self.starts[place], counts)], np.bincount(text, counts, len(at) - 1).astype(np.int64)


def default_model() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Decoder:
    """Puts the bytes of pieces back together."""

    def __init__(self, pieces: list[bytes]):
        self.sizes = np.array([len(p) for p in pieces])
        self.letters, self.begin = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(self.sizes) - self.sizes

    def decode(self, tokens: np.ndarray) -> np.ndarray:
        """The text's bytes, without the space that encoding puts before it."""
        return self.letters[ranges(self.begin[tokens], self.sizes[tokens])][1:]


def encode(docs: DataFrame, text: str = "text", model_file: str | None = None, output: str = "ids") -> DataFrame:
    """Replace the text column by its token ids (``array<int>``).

    Adds ``n_tokens``, and ``round_trip``: whether decoding the ids gives the text back.
    """
    rows = docs.drop(output, "n_tokens", "round_trip")
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file or default_model()))
    keep = [f for f in rows.schema if f.name != text]

    def run(batches):
        encoder = decoder = None
        for batch in batches:
            encoder, decoder = encoder or Encoder(shared.value), decoder or Decoder(shared.value.pieces)
            column = batch.column(batch.num_columns - 1)
            data, at = column_bytes(column)
            for row, part, starts in slices(data, at):
                own = batch.slice(row, len(starts) - 1)
                tokens, counts = encoder.encode(part, starts)
                ids = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()),
                                               pa.array(tokens, pa.int32()), mask=column.slice(row, len(own)).is_null())
                edges = np.concatenate(([0], np.cumsum(counts)))
                same = [np.array_equal(decoder.decode(tokens[edges[i]:edges[i + 1]]), part[starts[i]:starts[i + 1]])
                        for i in range(len(own))]
                yield pa.RecordBatch.from_arrays([*own.columns[:-1], ids, pa.array(counts), pa.array(same)],
                                                 [*(f.name for f in keep), output, "n_tokens", "round_trip"])

    kinds = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in keep), f"`{output}` array<int>, n_tokens long, round_trip boolean"])
    return rows.select(*(F.col(f"`{f.name}`") for f in keep), F.col(text)).mapInArrow(run, kinds)


def decode(rows: DataFrame, ids: str = "ids", model_file: str | None = None, output: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for; null ids give null."""
    rows = rows.drop(output)
    shared = rows.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file or default_model()).pieces)

    def run(batches):
        decoder = Decoder(shared.value)
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            tokens, counts = column.flatten().to_numpy(), pc.fill_null(pc.list_value_length(column), 0).to_numpy()
            edges, texts = np.concatenate(([0], np.cumsum(counts))), []
            for i, missing in enumerate(pc.is_null(column).to_pylist()):
                own = decoder.decode(tokens[edges[i]:edges[i + 1]])
                texts.append(None if missing else own.tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*batch.schema.names[:-1], output])

    kinds = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), f"`{output}` string"])
    return rows.select("*", F.col(ids).alias("__ids")).mapInArrow(run, kinds)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, each checked by decoding it."""
    return encode(read_table(spark, data_dir, "documents").select("doc_id", "text"))
