import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmill.plans import claims as P
from sparkmill.sources import csv_files as C

# Texts made up to be hard to write as CSV.
ODD_TEXTS = ["", " ", "  both ends  ", "a,b", 'say "hi"', '"', '""', "back\\slash", "\\", '\\"', "line\nbreak", "cr\rlf\r\n",
             "\ttab", "null", " NULL", "NULL ", "N/A", "#no comment", "Grüße 東京 🙂", "'single'", "\n", "\r", None, "plain"]


@pytest.mark.parametrize("header", [True, False])
def test_odd_texts_survive(spark, tmp_path, header):
    schema = T.StructType.fromDDL("id int, t string, x double, u string, n bigint")
    rows = [(i, t, [0.1, None, -0.0, 1e300, 5e-324][i % 5], t, None if i % 3 else 2 ** 62 + i)
            for i, t in enumerate(ODD_TEXTS)]
    path = C.write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "odd"), "NULL", header)
    back = C.read_csv(spark, path, schema, "NULL", header)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_token_becomes_null_and_wrong_names_fail(spark, tmp_path):
    df = spark.createDataFrame([("NA", 1), ("na", 2)], "t string, i int")
    path = C.write_csv(df, str(tmp_path / "token"), "NA")
    back = C.read_csv(spark, path, df.schema, "NA")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == [(None, 1), ("na", 2)]
    assert C.same_rows(C.with_token_as_null(df, "NA"), back) and not C.same_rows(df, back)
    with pytest.raises(Exception, match="(?i)header"):
        C.read_csv(spark, path, T.StructType.fromDDL("i string, t int"), "NA").collect()


def test_claim_tables_survive(spark, odd_dir):
    source = P._claims(spark, odd_dir)
    back = P.claims_csv_round_trip(spark, odd_dir)
    assert back.schema.simpleString() == source.schema.simpleString()
    assert C.with_token_as_null(source, "NULL").exceptAll(back).count() == 0
    assert back.count() == source.count()


def test_columns_are_found_by_name_and_short_rows_filled(spark, tmp_path):
    schema = T.StructType.fromDDL("t string, n int, x double")
    rows = [("a,\"b\"\n", "1", "0.1", "skipped"), ("", None, None, None), (" 7 ", "-3", "1e300", None), ("NULL", "5", None, None)]
    for k, order in enumerate((["t", "n", "x", "more"], ["more", "x", "n", "t"], ["n", "t", "more", "x"])):
        df = spark.createDataFrame(rows, "t string, n string, x string, more string").select(*order)
        path = C.write_csv(df, str(tmp_path / str(k)))
        back = C.read_csv_columns(spark, path, schema)
        want = [(None if t == "NULL" else t, n and int(n), x and float(x)) for t, n, x, _ in rows]
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(want, key=repr) and back.schema == schema
        assert C.read_csv_columns(spark, path, ["x", "t", "n"]).dtypes == [("x", "double"), ("t", "string"), ("n", "bigint")]
    (tmp_path / "short").mkdir()
    (tmp_path / "short" / "a.csv").write_text('n,t,x\n1,"two",3.5\n4\n5,\"\"\nNULL,"six"\n')
    got = C.read_csv_columns(spark, str(tmp_path / "short"), schema).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([("two", 1, 3.5), (None, 4, None), ("", 5, None), ("six", None, None)], key=repr)
    with pytest.raises(Exception, match="t is no int"):
        C.read_csv_columns(spark, str(tmp_path / "short"), T.StructType.fromDDL("t int")).collect()


def test_the_narrowest_type_is_found(spark):
    columns = {
        "whole": (["1", " -20 ", None, str(2 ** 63 - 1)], (1, 0, "bigint")), "big": ([str(2 ** 63), "1", "2", "3"], (0, 0, "double")),
        "real": (["1.5", "2e3", "-0.1E-4", "7"], (0, 0, "double")), "none": ([None] * 4, (4, 0, None)),
        "text": (["0131", "+5", ".5", "1."], (0, 4, "string")), "mixed": (["1", "", None, "N/A"], (1, 2, "string")),
        "nan": (["NaN", "1", "Infinity", "1 2"], (0, 3, "string"))}
    df = spark.createDataFrame([*zip(*(v for v, _ in columns.values()))], ", ".join(f"{c} string" for c in columns))
    got = {r.field: tuple(r)[1:] for r in C.column_types(df).collect()}
    assert got == {c: want for c, (_, want) in columns.items()}
    halves = C.column_types(df.unionByName(df).withColumn("half", F.col("whole").isNull()), ["half"])
    assert {(r.half, r.data_type) for r in halves.where("field = 'mixed'").collect()} == {(False, "string"), (True, None)}
