"""Stored tables: batches count once, and changes are seen whole or not at all."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sparkmill.plans.demand import update_demand
from sparkmill.sources.stored import StoredTable

SALES = ("series_id long, region string, product string, week date, units long, price double, recorded_at timestamp")


def values(df):
    return sorted(r.i for r in df.collect())


def test_a_batch_counts_once_even_if_its_load_breaks_off(spark, tmp_path):
    table = StoredTable.create(spark, str(tmp_path / "t"), "i long, t string")
    assert table.read().count() == 0 and table.version() == 0
    rows = spark.range(100).select(F.col("id").alias("i"), F.lit("x").alias("t"))
    assert table.append("a", rows)
    failing = rows.withColumn("t", F.when(F.col("i") == 60, F.raise_error(F.lit("stop"))).cast("string"))
    with pytest.raises(PySparkException):
        table.append("b", failing.repartition(4))
    assert values(table.read()) == list(range(100)) and not table.has("b")
    assert table.append("b", rows) and not table.append("b", rows) and not table.append("a", rows)
    again = StoredTable.create(spark, str(tmp_path / "t"), "i long, t string")
    assert values(again.read()) == sorted([*range(100)] * 2) and values(again.read(version=1)) == list(range(100))


def test_two_loads_of_a_batch_at_once_count_once(spark, tmp_path, monkeypatch):
    table = StoredTable.create(spark, str(tmp_path / "t"), "i long")
    rows = spark.range(5).withColumnRenamed("id", "i")
    monkeypatch.setattr(StoredTable, "has", lambda self, batch: False)  # as if neither had seen the other
    table.append("a", rows)
    table.append("a", rows)
    assert values(table.read()) == list(range(5))


def sale(series, week, units, day):
    return series, "north", "hi", week, units, 1.5, dt.datetime(2014, 9, day)


def test_a_restated_week_changes_one_part(spark, tmp_path):
    table = StoredTable.create(spark, str(tmp_path / "t"), SALES)
    weeks = [dt.date(2014, 1, 19) + dt.timedelta(7 * k) for k in range(12)]
    first = [sale(s, w, 10, 1) for s in range(3) for w in weeks]
    assert update_demand(table, "first", spark.createDataFrame(first, SALES))
    before = table.parts()
    assert set(before) == {"2014-01", "2014-02", "2014-03", "2014-04"}
    change = spark.createDataFrame([sale(1, weeks[3], 77, 5), sale(1, weeks[3], 66, 3), sale(9, weeks[3], None, 2)], SALES)
    assert update_demand(table, "second", change) and not update_demand(table, "second", change)
    after = table.parts()
    assert {k for k in after if after[k] != before.get(k)} == {"2014-02"}
    got = {(r.series_id, r.week): r.units for r in table.read().collect()}
    assert got == {(s, w): 10 for s in range(3) for w in weeks} | {(1, weeks[3]): 77, (9, weeks[3]): None}
    assert {r.units for r in table.read(version=1).collect()} == {10}
    assert update_demand(table, "late", spark.createDataFrame([sale(1, weeks[3], 5, 4)], SALES))
    assert {r.units for r in table.read().where("series_id = 1").collect()} == {10, 77}
    with pytest.raises(ValueError, match="part"):
        table.upsert("bad", change, F.lit("a/b"), lambda both: both)
