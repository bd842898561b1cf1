import pytest
from pyspark.sql import functions as F

from oracle import assert_matches, duck
from sparkmill.operators import claims as C
from sparkmill.plans import claims as P

CASES = [
    ("clean_claims", P.clean_claims, P.CLEAN_CLAIMS_SQL),
    ("claim_code_lines", P.claim_code_lines, P.CLAIM_CODE_LINES_SQL),
    ("classify_diagnosis_codes", P.classify_diagnosis_codes, P.CLASSIFY_DIAGNOSIS_CODES_SQL),
    ("condition_onset", P.condition_onset, P.CONDITION_ONSET_SQL),
    ("claim_condition_flags", P.claim_condition_flags, P.CLAIM_CONDITION_FLAGS_SQL),
    ("claim_code_categories", P.claim_code_categories, P.CLAIM_CODE_CATEGORIES_SQL),
    ("ed_next_three_label", P.ed_next_three_label, P.ED_NEXT_THREE_LABEL_SQL),
    ("claims_model_dataset", P.claims_model_dataset, P.CLAIMS_MODEL_DATASET_SQL),
    ("diagnosis_mart", P.diagnosis_mart, P.DIAGNOSIS_MART_SQL),
    ("primary_code_stats", P.primary_code_stats, P.PRIMARY_CODE_STATS_SQL),
    ("secondary_code_stats", P.secondary_code_stats, P.SECONDARY_CODE_STATS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_claim_jobs_match_sql(spark, sf_dir, odd_dir, name, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    n = assert_matches(job(spark, d), duck(d), sql)
    assert n > 0


def test_clean_drops_every_row_of_a_repeated_claim(spark):
    rows = [("c1", "ER"), ("c1", "OFFICE"), ("c2", "OFFICE"), ("c2", "OFFICE"), ("c3", None),
            ("c4", "EMERGENCY ROOM - HOSPITAL"), ("c4", "OFFICE")]
    df = spark.createDataFrame(rows, "claim_num string, place_of_service_desc string")
    out = C.clean_claims(df, columns=["claim_num", "place_of_service_desc"])
    assert sorted(r.claim_num for r in out.collect()) == ["c3", "c4"]


def test_code_version_and_conditions(spark):
    codes = ["250.00", "E849.0", "V58.69", "E11.9", "V43.52XA", "V58", " e11.9 "]
    df = spark.createDataFrame([(c,) for c in codes], "code_1 string")
    for i in range(2, 8):
        df = df.withColumn(f"code_{i}", F.lit(None).cast("string"))
    df = df.withColumn("claim_num", df.code_1).withColumn("mrn_alias", df.code_1).withColumn("year", df.code_1)
    got = {r.claim_num: r.icd_version for r in C.code_lines(df).collect()}
    assert got == {"250.00": 9, "E849.0": 9, "V58.69": 9, "E11.9": 10, "V43.52XA": 10, "V58": 10, " e11.9 ": 10}
    labels = spark.createDataFrame([(c,) for c in ["F329", "4930", "4940", "F17210", "F1010", "5711", "XN186",
                                                   "433X1"]], "diag_code string")
    got = {r.diag_code: r.condition for r in C.classify_codes(labels).collect()}
    assert got == {"F329": "MoodDisorder", "4930": "Asthma", "4940": "COPD", "F17210": "NicotineDependance",
                   "F1010": None, "5711": None, "XN186": "ESRD", "433X1": "TIA"}


def test_one_search_finds_every_code_with_a_condition(spark):
    from sparkmill.functions.codes import CONDITION_RULES, condition_of, expand_prefixes, has_condition

    prefixes = [p for _, spec in CONDITION_RULES for p in expand_prefixes(spec)]
    codes = [*prefixes, *[p + "9" for p in prefixes], *["X" + p for p in prefixes], *[p[:-1] for p in prefixes],
             "XN186", "0I251", "A\n250", None]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    found = df.select("code", has_condition("code").alias("found"), condition_of("code").alias("condition")).collect()
    assert [r for r in found if bool(r.found) != (r.condition is not None)] == []


def test_chronic_rows_of_the_diagnosis_table(spark, tmp_path):
    # Claims made up for the test: repeated numbers, empty and odd codes, and nulls in every other field.
    codes = [("E11.9", "Z00.0", " i50.1 ", "250.00"), ("Z00.0", None, None, None), (None, "E11.9", "", "E11.9"),
             (".", "N18.6", "V11.3", None), (None, None, None, None), ("250.00", "401.9", "Q1", "  "), ("e119", "-", "4", "I10")]
    rows = [(f"c{i % 40}" if i % 9 else f"d{i}", ["ED", "OTPT", "INPT", None][i % 4], None if i % 5 == 0 else i * 10.01,
             None if i % 7 == 0 else i, ["F", "M", None][i % 3], [None, 0.25, 1.0][i % 3],
             ["OFFICE", None, "EMERGENCY ROOM - HOSPITAL"][i % 11 % 3], *codes[i % len(codes)]) for i in range(70)]
    claims = spark.createDataFrame(rows, "claim_num string, service_type string, approved_amt double, member_age int, "
                                   "member_sex string, preventability double, place_of_service_desc string, "
                                   "code_1 string, code_2 string, code_3 string, code_4 string")
    types = C.CLAIM_NUMERIC_TYPES | {"year": "int"}
    missing = {c: F.lit(None).cast(types.get(c, "string")) for c in C.CLEAN_CLAIM_COLUMNS if c not in claims.columns}
    claims.withColumns(missing).write.parquet(f"{tmp_path}/claim_history.parquet")
    spark.createDataFrame([("E119", 10, "Diabetes", 49, "Diabetes"), ("I10", 10, "Pressure", 98, "Pressure")],
                          "diag_code string, icd_version int, diag_code_desc string, ccs_category int, "
                          "ccs_category_desc string").write.parquet(f"{tmp_path}/dx_crosswalk.parquet")
    whole = P.diagnosis_mart_rows(spark, str(tmp_path)).filter("condition IS NOT NULL").orderBy("diag_code", "icd_version")
    chronic = P.diagnosis_mart_rows(spark, str(tmp_path), chronic_only=True).orderBy("diag_code", "icd_version")
    assert chronic.collect() == whole.collect() and chronic.count() > 5


def test_age_bands(spark):
    df = spark.createDataFrame([(2,), (3,), (78,), (79,), (None,)], "member_age int")
    got = [r.b for r in df.select(C.age_band("member_age").alias("b")).collect()]
    assert got == ["Baby", "PreSchool", "Senior", "Very Senior", None]


def test_next_visit_label_example(spark):
    rows = [("m", i, f"c{i}", 2015, s) for i, s in enumerate(["OTPT", "ED", "OTPT", "OTPT", "OTPT"], start=1)]
    df = spark.createDataFrame(rows, "mrn_alias string, claim_seq int, claim_num string, year int, service_type string")
    out = C.add_next_visit_label(df, chunk_width=2).orderBy("claim_seq").collect()
    assert [r.ed_next_3 for r in out] == [True, False, None, None, None]


def test_allocated_amount_rounds_half_even(spark):
    rows = [(100.0, "a", "b", "c"), (0.25, "a", "b", None), (5.0, None, None, None), (0.35, "a", "b", None)]
    df = spark.createDataFrame(rows, "approved_amt double, code_1 string, code_2 string, code_3 string")
    for i in range(4, 8):
        df = df.withColumn(f"code_{i}", F.lit(None).cast("string"))
    got = [None if r.a is None else float(r.a) for r in df.select(C.allocated_amount().alias("a")).collect()]
    assert got == [33.33, 0.12, None, 0.18]


def test_feed_fields_of_both_layouts_are_repaired(spark):
    # Claim rows made up for the test; the first has a physician and a practice name in two fields.
    from sparkmill.operators.claims import CLAIM_FIELDS, repair_claim_feed

    rows = []
    for physician in ("77", "NULL"):
        row = ["NULL"] * 43
        days = CLAIM_FIELDS.index("approved_days") + (physician != "NULL")
        row[10], row[11], row[days] = physician, "North", "334.56"
        row[12] = "Clinic" if physician != "NULL" else row[12]
        row[41], row[42] = ("NULL", "pain") if physician != "NULL" else ("chest", "pain")
        rows.append(("fy15_claim_header.csv", *row))
    columns = ", ".join(["source_file string", *(f"x{i} string" for i in range(1, 44))])
    got = repair_claim_feed(spark.createDataFrame(rows, columns)).collect()
    assert [r[CLAIM_FIELDS[11]] for r in got] == ["North_Clinic", "North"]
    assert [r.approved_days for r in got] == [334, 334] and {r.year for r in got} == {2015}
    assert [r[CLAIM_FIELDS[41]] for r in got] == ["pain", "chest_pain"]
