"""Language identification with a linear-chain conditional random field over words.

Each word is scored by its character pairs and triples, those at its edges being
its affixes, and by a lexicon of whole words.  Transition weights between the
languages of neighbouring words are learned with them, on passages of different
languages strung together, so that code-switched text is labelled word by word.
Forward-backward gives every word's language probabilities; a text takes the
language with the highest mean.

Learned from at most ``SAMPLE_ROWS`` labelled texts, one passage of each.  A text
that is null or has no letter is ``und`` with score 0, as is every text if there
is nothing to learn from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.llm.language_model import held_out
from sparkmill.llm.text_bytes import column_bytes, slices, word_hashes, word_spans
from sparkmill.sources.tables import read_table

SAMPLE_ROWS = 3000
PASSAGE = 600
EPOCHS = 8
UNKNOWN = "und"
TRIPLES = 1 << 17
LEXICON = 1 << 17
BLOCK = 64
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOWER[9:14] = 32


@dataclass(frozen=True)
class LanguageModel:
    """Languages, feature weights (one column per language) and transition weights."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Feature numbers of every byte (pair, triple) and word, each word's first byte, and where texts' words start."""
    first, last, words = word_spans(data, at)
    here = _LOWER[data]
    before, after = np.empty_like(here), np.empty_like(here)
    before[1:], after[:-1] = here[:-1], here[1:]
    inner = at[(at > 0) & (at < len(data))]
    before[:1], after[-1:], before[inner], after[inner - 1] = 32, 32, 32, 32
    pair = (before << 8) | here
    triple = 65536 + ((((pair << 8) | after) * np.uint32(2654435761)) >> np.uint32(15))
    lexicon = 65536 + TRIPLES + (word_hashes(data, first, last) % np.uint64(LEXICON)).astype(np.int64)
    return pair, triple, lexicon, first, last, words


def emissions(data: np.ndarray, at: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's score per language, and where texts' words start."""
    pair, triple, lexicon, first, last, words = features(data, at)
    out = weights[lexicon].astype(np.float64)
    for k in range(weights.shape[1]):
        column = np.ascontiguousarray(weights[:, k])
        total = np.concatenate(([0.0], np.cumsum(column[pair] + column[triple], dtype=np.float64)))
        out[:, k] += total[last] - total[first]
    return out, words


def posteriors(scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray,
               count: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once: word probabilities and, to ``count``, expected transition counts.

    Texts are cut into blocks whose transfer matrices carry the forward and
    backward messages exactly, so a long text takes few steps.
    """
    n, width = scores.shape
    move = np.exp(transitions)
    sizes = np.diff(starts)
    blocks = -(-sizes // BLOCK)
    first_block = np.concatenate(([0], np.cumsum(blocks)))
    text = np.repeat(np.arange(len(sizes)), blocks)
    begin = starts[text] + (np.arange(len(text)) - first_block[text]) * BLOCK
    index = begin[:, None] + np.arange(BLOCK)
    real = index < starts[text + 1][:, None]
    chance = np.exp(scores - scores.max(axis=1, keepdims=True))[np.minimum(index, n - 1)]
    transfer = np.broadcast_to(np.eye(width), (len(text), width, width)).copy()
    for t in range(BLOCK):
        mine = real[:, t]
        step = (transfer[mine].reshape(-1, width) @ move).reshape(-1, width, width) * chance[mine, t][:, None, :]
        transfer[mine] = step / step.max(axis=(1, 2), keepdims=True) if t % 8 == 7 else step
    ahead, back = np.full((len(text), width), 1 / width), np.ones((len(text), width))
    for k in range(1, blocks.max(initial=0)):
        now = first_block[:-1][blocks > k] + k
        ahead[now] = np.einsum("bi,bij->bj", ahead[now - 1], transfer[now - 1])
        ahead[now] /= ahead[now].sum(axis=1, keepdims=True)
    for k in range(blocks.max(initial=0) - 1, 0, -1):
        now = first_block[:-1][blocks > k] + k
        back[now - 1] = np.einsum("bij,bj->bi", transfer[now], back[now])
        back[now - 1] /= back[now - 1].sum(axis=1, keepdims=True)
    forward, expected = np.empty((BLOCK, len(text), width)), np.zeros((width, width))
    state = ahead
    for t in range(BLOCK):
        new = (state @ move) * chance[:, t]
        state = np.where(real[:, t, None], new / new.sum(axis=1, keepdims=True), state)
        forward[t] = state
    out, state = np.empty((n, width)), back
    for t in range(BLOCK - 1, -1, -1):
        mine = real[:, t]
        both = forward[t] * state
        out[index[mine, t]] = (both / both.sum(axis=1, keepdims=True))[mine]
        arrive = chance[:, t] * state
        if count:
            joint = (forward[t - 1] if t else ahead)[mine][:, :, None] * move * arrive[mine][:, None, :]
            expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        new = arrive @ move.T
        state = np.where(mine[:, None], new / new.sum(axis=1, keepdims=True), state)
    return out, expected


def learn(texts: list[str], labels: list[str], epochs: int = EPOCHS) -> LanguageModel:
    """Fit the field to labelled passages, strung together at random so that languages change within a sequence."""
    languages = sorted(set(labels))
    weights = np.zeros((65536 + TRIPLES + LEXICON, len(languages)), np.float32)
    transitions = np.zeros((len(languages), len(languages)))
    model = LanguageModel(languages, weights, transitions)
    if len(languages) < 2:
        return model
    data, at = column_bytes(pa.array(texts, pa.string()))
    pair, triple, lexicon, first, last, words = features(data, at)
    gold = np.repeat([languages.index(x) for x in labels], np.diff(words))
    squares, move_squares = np.full(weights.shape, 1e-2, np.float32), np.full(transitions.shape, 1.0)
    random = np.random.default_rng(2)
    for _ in range(epochs):
        for some in np.array_split(random.permutation(len(texts)), max(1, len(texts) // 100)):
            mine = np.concatenate([np.arange(words[i], words[i + 1]) for i in some])
            if not len(mine):
                continue
            size = last[mine] - first[mine]
            owner = np.repeat(np.arange(len(mine)), size)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first[mine], size)
            number = np.concatenate([pair[place], triple[place], lexicon[mine]])
            owner = np.concatenate([owner, owner, np.arange(len(mine))])
            scores = np.stack([np.bincount(owner, weights[number, k], len(mine)) for k in range(len(languages))], axis=1)
            cuts = np.append(np.arange(0, len(mine), 256), len(mine))
            chance, expected = posteriors(scores, cuts, transitions, count=True)
            goal = np.eye(len(languages))[gold[mine]]
            slope = (goal - chance)[owner]
            used, number = np.unique(number, return_inverse=True)
            step = np.stack([np.bincount(number, slope[:, k], len(used)) for k in range(len(languages))], axis=1)
            squares[used] += step ** 2
            weights[used] += 0.1 * step / np.sqrt(squares[used])
            step = goal[:-1].T @ goal[1:] - expected
            move_squares += step ** 2
            transitions += 0.1 * step / np.sqrt(move_squares)
    return model


def train(docs: DataFrame, text: str = "text", language: str = "lang", rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from one passage of each of at most ``rows`` labelled texts, drawn by a hash of the text."""
    labelled = docs.where(F.col(language).isNotNull())
    share = min(1.0, 2 * rows / max(labelled.count(), 1))
    drawn = labelled.select(F.xxhash64(text).alias("draw"), F.col(language).alias("language"), F.col(text).alias("text"))
    drawn = drawn.where((F.col("draw") / float(2 ** 63) <= 2 * share - 1) & F.col("text").rlike(r"\p{L}"))
    place = 1 + F.pmod("draw", F.greatest(F.length("text") - PASSAGE, F.lit(1)))
    sample = (drawn.select("draw", "language", F.substring("text", place.cast("int"), F.lit(PASSAGE)).alias("text"))
              .orderBy("draw", "language").limit(rows).collect())
    return learn([r.text for r in sample], [r.language for r in sample])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (mean probability of that language over the words) to every row."""
    rows = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        names = np.array(model.languages or [UNKNOWN], object)
        for batch in batches:
            letters = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            column = batch.column(batch.num_columns - 2)
            best, score = np.full(len(column), UNKNOWN, object), np.zeros(len(column))
            data, at = column_bytes(column)
            for row, part, starts in slices(data, at) if model.languages else ():
                values, words = emissions(part, starts, model.weights)
                full = np.flatnonzero(np.diff(words) > 0)
                if len(full):
                    chance, _ = posteriors(values, np.append(words[full], len(values)), model.transitions)
                    mean = np.add.reduceat(chance, words[full]) / np.diff(words)[full, None]
                    best[row + full], score[row + full] = names[mean.argmax(axis=1)], np.minimum(mean.max(axis=1), 1)
            best[~letters], score[~letters] = UNKNOWN, 0
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(best, pa.string()), pa.array(score)],
                                             [*batch.schema.names[:-2], "lang_pred", "score"])

    kinds = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), "lang_pred string, score double"])
    return rows.select("*", F.col(text).alias("__text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
                       .alias("__letters")).mapInArrow(run, kinds)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, learning from two thirds of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 3, 1))
    model = train(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).drop("text")
