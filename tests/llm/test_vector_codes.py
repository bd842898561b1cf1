"""Codebooks and codes against a plain search of all entries, on vectors made up here."""

import math

import numpy as np
import pytest

from sparkmill.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, `more.columns` string, code int"


def make_rows():
    draw = np.random.default_rng(5)
    points = np.concatenate([draw.normal(size=(700, 12)), np.round(draw.normal(size=(200, 12))), np.full((80, 12), 0.25)])
    rows = [(i, v.tolist(), None if i % 3 else "x", 1) for i, v in enumerate(points.astype("f4"))]
    odd = [(-1, None, "a", 1), (-2, [1.0, None] * 6, "b", 1), (-3, [math.nan] * 12, "c", 1), (-4, [math.inf] * 12, None, 1)]
    return [*rows[::-1], *odd, *rows[:30], (None, [0.0] * 12, None, None), (2000, [1.0] * 7, None, None), (2001, [], None, None)]


def whole(vector):
    return np.floor(1024 * np.array([*vector, *[0.0] * (12 - len(vector))])).astype(int).reshape(4, 3)


def nearest(points, entries):
    distance = ((points[:, None] - entries) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


def test_codes_match_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "MOST_CELLS", 300)
    rows = make_rows()
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    codebooks = vector_codes.train(vectors)
    kept = [r for r in rows if r[0] is None or r[0] >= 0]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    points = np.array([whole(r[1]) for r in kept])
    codes, errors = [], 0
    for part in range(4):
        entries = points[:256, part].copy()
        for _ in range(4):
            code, _ = nearest(points[:, part], entries)
            for k in set(code.tolist()):
                entries[k] = points[code == k, part].sum(axis=0) // (code == k).sum()
        assert (codebooks[part] == entries).all()
        code, error = nearest(points[:, part], entries)
        codes.append(code)
        errors = errors + error
    found = vector_codes.encode(vectors, codebooks)
    assert found.columns == ["vec_id", "embedding", "more.columns", "code", "error"]
    got = sorted((-1 if r.vec_id is None else r.vec_id, bytes(r.code), r.error) for r in found.collect())
    assert got == sorted((-1 if r[0] is None else r[0], bytes(c), e) for r, c, e in zip(kept, np.array(codes).T.tolist(), errors))

    one = vector_codes.decode(found.where("vec_id = 5"), codebooks).first()
    entry = np.concatenate([codebooks[p][one.code[p]] for p in range(4)])
    assert one.decoded == (entry / 1024).tolist() and ((whole(one.embedding).ravel() - entry) ** 2).sum() == one.error


def test_few_equal_or_no_vectors(spark):
    same = spark.createDataFrame([(i, [0.5, -0.5, 1.5, 2.5], None, None) for i in range(3)], SCHEMA)
    codebooks = vector_codes.train(same)
    assert codebooks.shape == (4, 3, 1)
    assert [(bytes(r.code), r.error) for r in vector_codes.encode(same, codebooks).collect()] == [(b"\0\0\0\0", 0)] * 3
    none = same.where("vec_id < 0")
    assert vector_codes.encode(none, vector_codes.train(none)).count() == 0


def test_huge_components_are_refused():
    with pytest.raises(ValueError, match="below"):
        vector_codes.whole_parts(vector_codes.pa.array([[1e30]]), 4, 1)
