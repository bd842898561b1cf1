import numpy as np
import pytest

from sparkmill.operators import quantiles as Q
from sparkmill.operators.describe import profile_table


@pytest.mark.parametrize("ranges", [3, 128])
def test_quantiles_equal_numpy(spark, monkeypatch, ranges):
    monkeypatch.setattr(Q, "RANGES", ranges)
    rng = np.random.default_rng(5)
    groups = {"many": rng.normal(size=501).tolist(), "ties": [float(x) for x in rng.integers(0, 4, 200)],
              "one": [2.5], "two": [1.0, 4.0], None: [3.0, 3.0, 8.0, -1.0]}
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [("ties", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 1.0)
    got = {r.g: r.q for r in Q.quantiles(df, ["g"], "v", probs).collect()}
    assert got.keys() == groups.keys()
    for g, vs in groups.items():
        assert got[g] == pytest.approx(np.quantile(vs, probs).tolist(), rel=1e-12)


def test_a_profile_reads_its_table_once(spark, tmp_path):
    rows = [(1.0, "a"), (1.0, "b"), (1.0, None), (4.0, "b"), (float("nan"), "b"), (None, "b")]
    spark.createDataFrame(rows, "x double, t string").write.parquet(str(tmp_path / "rows"))
    table = spark.read.parquet(str(tmp_path / "rows"))
    profile = profile_table(table)
    got = {r.column_name: tuple(r)[2:] for r in profile.collect()}
    assert got == {"x": (2, 3, 1.0, 1.0, 1.0, 1.75, 1.75, 4.0), "t": (1, 2, *[None] * 6)}
    assert not set(table.inputFiles()) & set(profile.inputFiles())


def test_five_numbers_of_a_whole_table(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)] + [(None,)], "v double")
    r = Q.five_numbers(df, "v").first()
    assert (r.n, r.min, r.q1, r.median, r.mean, r.q3, r.max) == (5, 1.0, 2.0, 3.0, 22.0, 4.0, 100.0)
    empty = Q.five_numbers(df.where("v > 1000"), "v").first()
    assert empty.n == 0 and empty.median is None
