import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkmill.operators import ordering as O


@pytest.fixture
def small_fanout(monkeypatch):
    monkeypatch.setattr(O, "FANOUT", 2)


def _rows(spark):
    # One heavy group spread over many chunks, a light group, and a NULL group key.
    data = [("big", i, float(i % 7) if i % 5 else None) for i in range(1, 301)]
    data += [("small", i, float(i)) for i in range(1, 4)] + [(None, i, 1.0) for i in range(1, 6)]
    return spark.createDataFrame(data, "g string, seq int, v double")


def test_ordered_index_matches_row_number(spark, small_fanout):
    df = _rows(spark)
    got = O.ordered_index(df, ["g"], ["seq"], F.floor(F.col("seq") / 10), "pos")
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("seq")).cast("long"))
    assert got.select("g", "seq", "pos").exceptAll(want.select("g", "seq", "pos")).count() == 0
    assert got.count() == df.count()


@pytest.mark.parametrize("how", ["sum", "max"])
def test_running_total_matches_window(spark, small_fanout, how):
    df = _rows(spark)
    got = O.running_total(df, ["g"], ["seq"], F.floor(F.col("seq") / 10), F.col("v"), how, "run")
    fn = F.sum if how == "sum" else F.max
    w = Window.partitionBy("g").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", fn("v").over(w))
    a = {(r.g, r.seq): r.run for r in got.collect()}
    b = {(r.g, r.seq): r.run for r in want.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k])


def test_neighbours_across_block_edges_match_windows(spark, monkeypatch):
    monkeypatch.setattr(O, "BLOCK", 4)
    df = _rows(spark).withColumn("pos", F.col("seq").cast("long"))
    w = Window.partitionBy("g").orderBy("pos")
    got = O.previous_values(O.following_values(df, ["g"], "pos", ["v"], 3), ["g"], "pos", ["v"])
    want = df.select("*", *[c for k in (1, 2, 3) for c in (F.lead("v", k).over(w).alias(f"v_next{k}"),
                                                          F.lead(F.lit(1), k).over(w).isNotNull().alias(f"has_next{k}"))],
                     F.lag("v").over(w).alias("v_prev"))
    assert sorted(got.columns) == sorted(want.columns)
    assert got.count() == df.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_a_whole_table_is_numbered_with_running_totals(spark):
    rows = [(i, (i * 37) % 11, None if i % 5 == 0 else i) for i in range(200)]
    df = spark.createDataFrame(rows, "i long, g long, v long")
    got = O.global_order(df, [F.col("g").desc(), F.col("i")], {"so_far": "v"}).orderBy("position").collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(r.i, r.g, r.v) for r in got] == want and [r.position for r in got] == [*range(1, 201)]
    assert [r.so_far for r in got] == [sum(r[2] or 0 for r in want[:k + 1]) for k in range(200)]
    assert O.global_order(df.limit(0), [F.col("i")], {"so_far": "v"}).count() == 0


def test_nearest_known_values_cross_chunks(spark):
    """Positions made up with long gaps, so that neighbours lie several chunks away."""
    rows = [("g" if i % 2 else None, i, i if i % 17 in (0, 3) else None) for i in range(150)]
    df = spark.createDataFrame(rows, "g string, t long, v long")
    got = O.nearest_known(df, ["g"], ["t"], F.floor(F.col("t") / 5), {"v": F.col("v")}).collect()
    for r in got:
        known = [v for g, t, v in rows if g == r.g and v is not None and t != r.t]
        assert r.v_before == max((v for v in known if v < r.t), default=None)
        assert r.v_after == min((v for v in known if v > r.t), default=None)
    assert len(got) == 150
