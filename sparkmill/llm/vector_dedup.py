"""Near-duplicate embeddings through randomised-rotation binary codes.

Every distinct vector is rotated at random and stored as the signs of its
coordinates, with the factor that makes the code's inner product with another
rotated vector an unbiased estimate of the true one.  Vectors meet where a few
of their code bits agree, in many independent choices of bits.  There the
estimate and its confidence bound decide which pairs need their exact cosine;
a pair is looked at only in the first choice of bits that brings it together.
Groups too large for one task are compared part against part, each pair of parts
in a task of its own, and only counts and a spanning forest leave a task.

Vectors that are null, zero or hold null or non-finite components link with
nothing.  Vectors of different length are compared as if filled up with zeros.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.llm import array_store as store
from sparkmill.llm.components import by_group, connected_components
from sparkmill.llm.vectors import matrix, usable, width
from sparkmill.sources.tables import materialize, read_table

THRESHOLD = 0.95
CODE_BITS = 256
MISSED = 1e-4
BAND_ROWS = 200
BOUND = 4.0
GROUP = 4096
TILE = 1024


def rotation(dimensions: int, bits: int) -> np.ndarray:
    """A random rotation into ``bits`` dimensions, the same on every machine."""
    return np.linalg.qr(np.random.default_rng(3).standard_normal((bits, dimensions)))[0]


def bands(rows: int, threshold: float) -> tuple[int, int]:
    """How many code bits bring vectors together, and in how many choices of bits.

    More rows take more bits, which keeps about ``BAND_ROWS`` vectors together;
    the choices are as many as leave a pair at the threshold apart in all of
    them with probability ``MISSED``.
    """
    bits = max(1, round(math.log2(max(rows / BAND_ROWS, 2))))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - agree))


def estimate(signs: np.ndarray, factors: np.ndarray, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products estimated from the codes of some vectors and the rotated others, and how far off they may be."""
    bits = signs.shape[1]
    error = np.sqrt(np.maximum(1 - factors ** 2, 0) / (bits - 1)) / factors
    return signs @ rotated.T / np.sqrt(bits) / factors[:, None], BOUND * error[:, None]


def link(left: dict, right: dict, same: bool, band: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of two tiles that are linked and meet in no earlier band."""
    guess, error = estimate(left["signs"], left["factors"], right["rotated"])
    a, b = np.nonzero(guess + error >= threshold)
    if same:
        a, b = a[a < b], b[a < b]
    first = np.argmax(left["bands"][a] == right["bands"][b], axis=1) == band
    a, b = a[first], b[first]
    near = np.zeros(len(a), bool)
    for i in range(0, len(a), 1 << 16):
        part = slice(i, i + (1 << 16))
        near[part] = np.einsum("ij,ij->i", left["exact"][a[part]], right["exact"][b[part]]) >= threshold
    return a[near], b[near]


def forest(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked rows in place; a group's label is its first row."""
    while True:
        one, two = labels[a], labels[b]
        apart = one != two
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(one, two)[apart], np.minimum(one, two)[apart])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
                 threshold: float = THRESHOLD) -> DataFrame:
    """Per vector: ``n_links`` (others with a cosine of at least ``threshold``), ``component_id`` and ``kept``."""
    spark = vectors.sparkSession
    vectors = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("v"))
    good = vectors.where(usable("v"))
    size = width(good, "v")
    bits = 64 * -(-max(CODE_BITS, size) // 64)
    classes = materialize(good.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    folder = store.new_folder(spark, "codes")
    band_bits, choices = bands(classes.count(), threshold)
    picks = np.stack([np.random.default_rng(100 + k).choice(bits, band_bits, replace=False) for k in range(choices)])

    def encode(batches):
        task, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            exact = matrix(batch.column(2), size)
            rotated = exact @ rotation(size, bits).T
            positive = rotated > 0
            values = np.stack([positive[:, p] @ (1 << np.arange(band_bits)) for p in picks], axis=1)
            for name, array in (("exact", exact), ("rotated", rotated.astype(np.float32)), ("bands", values.astype(np.int32)),
                                 ("factors", np.abs(rotated).sum(axis=1) / np.sqrt(bits)), ("codes", np.packbits(positive, axis=1)),
                                 ("rows", np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1))):
                store.save(folder, f"{name}-{task}-{n}", array)
            place = (np.int64(task) << 40) + (np.int64(n) << 20) + np.arange(len(exact))
            for k in range(choices):
                yield pa.RecordBatch.from_arrays([pa.array((values[:, k] * choices + k).astype(np.int64)), pa.array(place)],
                                                 ["band", "place"])
            n += 1

    def fetch(places: np.ndarray) -> dict:
        """What is stored of some vectors, read from the mapped arrays."""
        out: dict = {}
        blocks, back = np.unique(places >> 20, return_inverse=True)
        for i, block in enumerate(blocks):
            mine = np.flatnonzero(back == i)
            for name in ("exact", "rotated", "bands", "factors", "codes", "rows"):
                values = store.load(folder, f"{name}-{block >> 20}-{block & 0xFFFFF}")[places[mine] & 0xFFFFF]
                if name not in out:
                    out[name] = np.empty((len(places), *values.shape[1:]), values.dtype)
                out[name][mine] = values
        out["signs"] = np.unpackbits(out["codes"], axis=1).astype(np.float32) * 2 - 1
        return out

    def compare(batches):
        def work(table):
            band = table["band"][0].as_py() % choices
            order = np.lexsort((table["place"].to_numpy(), table["part"].to_numpy()))
            places, part = table["place"].to_numpy()[order], table["part"].to_numpy()[order]
            two = part[0] != part[-1] if len(part) else False
            tiles = [fetch(places[i:i + TILE]) for i in range(0, len(places), TILE)]
            rows = np.concatenate([t["rows"] for t in tiles])
            links, labels = np.zeros(len(rows), np.int64), np.arange(len(rows))
            once = table["alone"][0].as_py()
            for i, left in enumerate(tiles):
                for j in range(i, len(tiles)):
                    a, b = link(left, tiles[j], i == j, band, threshold)
                    a, b = a + i * TILE, b + j * TILE
                    if not once:
                        apart = part[a] != part[b] if two else np.ones(len(a), bool)
                        a, b = a[apart], b[apart]
                    np.add.at(links, a, rows[b, 1])
                    np.add.at(links, b, rows[a, 1])
                    forest(labels, a, b)
            some = np.flatnonzero(links)
            return [pa.record_batch([pa.array(rows[some, 0]), pa.array(rows[labels[some], 0]), pa.array(links[some])],
                                    ["a", "b", "links"])] if len(some) else []

        yield from by_group(batches, work)

    coded = materialize(classes.select("id", "copies", "v").mapInArrow(encode, "band long, place long"), "bands")
    parts = (coded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
             .select("band", (1 + F.floor(F.col("n") / GROUP)).cast("int").alias("parts")))
    coded = coded.join(parts, "band").withColumn("part", F.pmod(F.xxhash64("place"), "parts").cast("int"))
    coded = coded.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    coded = coded.select(F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")).alias("pair"), "band",
                         "place", "part", (F.least("part", "other") == F.greatest("part", "other")).alias("alone"))
    found = materialize(coded.repartition("pair").sortWithinPartitions("pair")
                        .mapInArrow(compare, "a long, b long, links long"), "links")
    groups = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    classes = (classes.join(links, "id", "left").join(groups, "id", "left")
               .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return (vectors.join(classes, "v", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings whose cosine is at least 0.95, whatever their labels."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
