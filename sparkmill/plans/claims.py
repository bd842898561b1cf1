"""Claims jobs: ingest, clean, code lines, condition features, model and diagnosis tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmill.functions.codes import condition_sql
from sparkmill.functions.hashing import hash_uniform
from sparkmill.operators import claims as C
from sparkmill.operators.metrics import roc_auc
from sparkmill.session import new_table_path
from sparkmill.sources.csv_files import (KINDS, column_types, read_csv, read_csv_columns, same_rows, with_token_as_null,
                                         write_csv)
from sparkmill.sources.stored import StoredTable
from sparkmill.sources.tables import materialize, read_table


def _claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claim_history")


def _crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dx_crosswalk")


def clean_claim_rows(spark: SparkSession, data_dir: str, columns: Sequence[str | Column] = C.CLEAN_CLAIM_COLUMNS
                     ) -> DataFrame:
    """Clean claims, not written (the building block of the other claim jobs)."""
    return C.clean_claims(_claims(spark, data_dir), columns=columns)


def ingest_claim_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the raw yearly extracts into the typed claim table and write it, partitioned by year."""
    repaired = C.repair_claim_feed(read_table(spark, data_dir, "claim_feed"))
    return materialize(repaired, "claim_table", partition_by=["year"])


def claim_extract_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of every field of each yearly extract, beside the type that fits all extracts.

    An extract whose type is wider or narrower than before has changed its format.
    """
    text = C.repair_claim_text(read_table(spark, data_dir, "claim_feed"))
    types = column_types(text, ["source_file"])
    kinds = F.array(*map(F.lit, KINDS))
    widest = F.max(F.array_position(kinds, F.col("data_type"))).over(Window.partitionBy("field"))
    return types.withColumn("feed_type", F.get(kinds, (widest - 1).cast("int")))


# The columns of the stored claim table and their types.
STORED_CLAIMS = ", ".join(f"{c} {C.CLAIM_NUMERIC_TYPES.get(c, 'int' if c == 'year' else 'string')}"
                          for c in C.CLEAN_CLAIM_COLUMNS)


def append_claim_file(table: StoredTable, name: str, path: str) -> bool:
    """Append a claim file with a header line to the stored claim table, unless the file of that name is in it already."""
    return table.append(name, read_csv_columns(table.spark, path, T.StructType.fromDDL(STORED_CLAIMS)))


def clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean claim table: unambiguous claims outside the ER place of service."""
    return materialize(clean_claim_rows(spark, data_dir), "clean_claims")


def claim_code_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per filled diagnosis slot of the clean claims."""
    return C.code_lines(clean_claim_rows(spark, data_dir))


def classify_diagnosis_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronic-condition label of every distinct normalised code on clean claims."""
    return C.distinct_code_conditions(claim_code_lines(spark, data_dir))


def condition_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest year per member and chronic condition."""
    return C.condition_onset(claim_code_lines(spark, data_dir), _crosswalk(spark, data_dir))


def claim_condition_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition flags per clean claim of members with a condition."""
    clean = clean_claim_rows(spark, data_dir)
    onset = C.condition_onset(C.code_lines(clean), _crosswalk(spark, data_dir))
    flagged = C.add_condition_flags(clean.select("claim_num", "mrn_alias", "year"), onset, how="inner")
    return flagged.select("claim_num", "mrn_alias", "year", *C.FLAG_COLUMNS)


def claim_code_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosswalk category of each of a clean claim's seven slots."""
    clean = clean_claim_rows(spark, data_dir)
    cats = C.add_code_categories(clean.select("claim_num", *[f"code_{i}" for i in range(1, 8)]),
                                 _crosswalk(spark, data_dir))
    return cats.select("claim_num", *[f"ccs_{i}" for i in range(1, 8)])


def ed_next_three_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether an ED visit is among each clean claim's next three claims of the member."""
    clean = clean_claim_rows(spark, data_dir).select("claim_num", "mrn_alias", "year", "claim_seq", "service_type")
    labelled = C.add_next_visit_label(clean)
    return labelled.select("claim_num", "mrn_alias", "year", "year_next_service3", "ed_next_3")


MODEL_COLUMNS = ["claim_num", "mrn_alias", "member_sex", "age_group", "claim_seq", "episode_seq", "service_type",
                 "year", "approved_amt", "approved_days", *C.FLAG_COLUMNS, *[f"ccs_{i}" for i in range(1, 8)],
                 "ed_next_3", "year_next_service3"]


def model_dataset_rows(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """The claim-level feature table, not written.

    The ordering work (next-three label) and the member-level condition flags
    run on a five-column projection of the clean claims; the wide claim rows
    take their code categories through broadcast lookups in place and meet
    the per-claim results in one join on the (unique) claim number.
    """
    clean = clean if clean is not None else clean_claim_rows(spark, data_dir)
    xw = _crosswalk(spark, data_dir)
    onset = C.condition_onset(C.code_lines(clean), xw)
    keys = clean.select("claim_num", "mrn_alias", "year", "claim_seq", "service_type")
    per_claim = C.add_condition_flags(C.add_next_visit_label(keys), onset, how="left")
    per_claim = per_claim.select("claim_num", *C.FLAG_COLUMNS, "ed_next_3", "year_next_service3")
    base = C.add_code_categories(clean.withColumn("age_group", C.age_band("member_age")), xw)
    return base.join(per_claim, "claim_num", "left").select(*MODEL_COLUMNS)


def claims_model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the claim-level model dataset.

    The clean claims are written first, so the de-duplication shuffle runs
    once and every branch of the feature plan scans the written table.
    """
    clean = materialize(clean_claim_rows(spark, data_dir), "clean_claims")
    return materialize(model_dataset_rows(spark, data_dir, clean), "claims_model_dataset", partition_by=["year"])


def claims_csv_round_trip(spark: SparkSession, data_dir: str, null_token: str = "NULL") -> DataFrame:
    """Write both claim tables as CSV, read them back, check them against their sources and return the history.

    The history has a header line; the raw feed has none and one folder of files per extract.
    """
    history = _claims(spark, data_dir)
    path = write_csv(history, new_table_path(spark, "claim_history_csv"), null_token)
    back = read_csv(spark, path, history.schema, null_token)
    feed = read_table(spark, data_dir, "claim_feed")
    fields = [c for c in feed.columns if c != "source_file"]
    feed = feed.select(*fields, "source_file")
    path = write_csv(feed, new_table_path(spark, "claim_feed_csv"), null_token, header=False,
                     partition_by=["source_file"])
    feed_back = read_csv(spark, path, feed.schema, null_token, header=False)
    for name, source, result in (("claim_history", history, back), ("claim_feed", feed, feed_back)):
        if not same_rows(with_token_as_null(source, null_token), result):
            raise ValueError(f"{name} changed on its way through CSV")
    return back


def ed_visit_risk(spark: SparkSession, data_dir: str, held_out: float = 0.25, features: int = 1 << 14, seed: int = 42
                  ) -> DataFrame:
    """Every member's risk of an emergency visit among the next three claims, as of the latest claim.

    A logistic model learns from all labelled claims.  Text and codes are
    hashed to ``features`` columns and a null adds nothing, so no row is lost.
    ``test_auc`` comes from a second model that saw no claim of a random
    ``held_out`` share of the members.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher
    from pyspark.ml.functions import vector_to_array

    clean = materialize(clean_claim_rows(spark, data_dir), "clean_claims")
    rows = model_dataset_rows(spark, data_dir, clean)
    codes = [f"ccs_{i}" for i in range(1, 8)]
    predictors = [c for c in MODEL_COLUMNS if c not in ("claim_num", "mrn_alias", "year_next_service3", "ed_next_3")]
    # Amounts span many orders of magnitude; their signed logarithm keeps a huge one from ruling the model.
    scaled = {c: F.signum(c) * F.log1p(F.abs(c)) for c in ("approved_amt", "approved_days")}
    hashed = FeatureHasher(inputCols=predictors, categoricalCols=codes, outputCol="features", numFeatures=features) \
        .transform(rows.withColumns(scaled))
    data = materialize(hashed.select("mrn_alias", "claim_num", "claim_seq", "year", "features",
                                     F.col("ed_next_3").cast("double").alias("label")), "risk_rows")
    labelled = data.where("label IS NOT NULL")
    aside = hash_uniform(seed, "mrn_alias") < held_out
    learner = LogisticRegression(maxIter=60, regParam=0.001)

    def scored(model, df):
        return model.transform(df).withColumn("risk", vector_to_array("probability")[1])

    auc = roc_auc(scored(learner.fit(labelled.where(~aside)), labelled.where(aside)), F.col("label") == 1, "risk")
    latest = scored(learner.fit(labelled), data).groupBy("mrn_alias").agg(
        F.max_by(F.struct("claim_num", "year", "risk"), F.struct("claim_seq", "claim_num")).alias("l"))
    return latest.select("mrn_alias", "l.*").crossJoin(auc.withColumnRenamed("auc", "test_auc"))


def diagnosis_mart_rows(spark: SparkSession, data_dir: str, chronic_only: bool = False) -> DataFrame:
    """The per-code diagnosis table, not written; with ``chronic_only`` just its codes that have a chronic condition.

    The other codes are then dropped before the claims are shuffled by number, so they are neither sent nor grouped.
    """
    if chronic_only:
        lines = C.diagnosis_lines(clean_claim_rows(spark, data_dir, C.chronic_code_columns()), F.col("n_slots"))
    else:
        lines = C.diagnosis_lines(clean_claim_rows(spark, data_dir))
    return C.diagnosis_table(lines, _crosswalk(spark, data_dir))


def diagnosis_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-code diagnosis table for dashboards."""
    return materialize(diagnosis_mart_rows(spark, data_dir), "diagnosis_mart")


def _role_out():
    return ["diag_code", F.col("icd_version").cast("int").alias("icd_version"), "n_claims", "n_ed", "n_otpt",
            "n_inpt", "mean_age", F.col("mean_female").alias("pct_female"),
            F.col("amount").cast("double").alias("amount"), F.col("ed_amount").cast("double").alias("ed_amount")]


def primary_code_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code in the first diagnosis slot: claim counts by service type, demographics, amounts and ED scores.

    Claims without a code there form a group of their own, with a NULL code.
    """
    stats = C.role_stats(C.primary_lines(clean_claim_rows(spark, data_dir)))
    return stats.select(*_role_out(), F.col("prv").alias("preventability"), F.col("nn").alias("ed_not_needed_prop"),
                        F.col("unclassified").alias("unclassified_ed"))


def secondary_code_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same per code over the other slots, counting code occurrences (a claim may count twice)."""
    lines = C.diagnosis_lines(clean_claim_rows(spark, data_dir))
    return C.role_stats(lines).filter(F.col("role") == "S").select(*_role_out())


# ---------------------------------------------------------------- DuckDB statements of the same results

CLEAN_CLAIMS_CTE = """
clean AS (
  SELECT * EXCLUDE (n_rows) FROM (
    SELECT claim_num, mrn_alias, member_sex, member_age, claim_seq, episode_seq, year, service_type,
           place_of_service_desc, code_1, code_2, code_3, code_4, code_5, code_6, code_7, ed_discharge_dx_desc,
           preventability, ed_not_needed_prop, unclassified_ed, pcp_id, vendor_prov_id, claim_type, tob_category,
           approved_days, approved_amt,
           count(*) OVER (PARTITION BY claim_num) AS n_rows
    FROM claim_history
    WHERE place_of_service_desc IS DISTINCT FROM 'EMERGENCY ROOM - HOSPITAL')
  WHERE n_rows = 1)"""

_SLOT_UNION = " UNION ALL ".join(
    f"SELECT claim_num, mrn_alias, year, {i} AS slot, nullif(upper(trim(code_{i})), '') AS code FROM clean"
    for i in range(1, 8))

CODE_LINES_CTE = CLEAN_CLAIMS_CTE + """,
slots AS (""" + _SLOT_UNION + """),
lines AS (
  SELECT claim_num, mrn_alias, year, slot,
         regexp_replace(code, '[[:punct:]]', '', 'g') AS diag_code,
         CASE WHEN regexp_matches(code, '^[0-9]') OR regexp_matches(code, 'E[0-9]{3}')
                   OR (regexp_matches(code, 'V[0-9]{2}\\.') AND NOT contains(code, 'X')) THEN 9 ELSE 10 END
           AS icd_version
  FROM slots WHERE code IS NOT NULL)"""

CLEAN_CLAIMS_SQL = "WITH " + CLEAN_CLAIMS_CTE + " SELECT * FROM clean"

CLAIM_CODE_LINES_SQL = "WITH " + CODE_LINES_CTE + " SELECT * FROM lines"

CLASSIFY_DIAGNOSIS_CODES_SQL = "WITH " + CODE_LINES_CTE + f"""
SELECT diag_code, icd_version, {condition_sql('diag_code')} AS condition
FROM (SELECT DISTINCT diag_code, icd_version FROM lines)"""

ONSET_CTE = CODE_LINES_CTE + f""",
xw AS (SELECT DISTINCT diag_code, icd_version, {condition_sql('diag_code')} AS condition FROM dx_crosswalk),
onset AS (
  SELECT l.mrn_alias, x.condition, min(l.year)::INTEGER AS onset_year
  FROM lines l JOIN xw x USING (diag_code, icd_version)
  WHERE x.condition IS NOT NULL
  GROUP BY ALL)"""

CONDITION_ONSET_SQL = "WITH " + ONSET_CTE + " SELECT * FROM onset"

_FLAG_SQL = ",\n".join(
    f"  CASE WHEN min(o.onset_year) FILTER (WHERE o.condition = '{label}') <= c.year THEN 1 END::INTEGER AS "
    f"{label.lower()}" for label in C.CONDITION_LABELS)

CLAIM_CONDITION_FLAGS_SQL = "WITH " + ONSET_CTE + f"""
SELECT c.claim_num, c.mrn_alias, c.year,
{_FLAG_SQL}
FROM clean c JOIN onset o ON o.mrn_alias = c.mrn_alias
GROUP BY c.claim_num, c.mrn_alias, c.year"""

_CCS_SQL = ",\n".join(
    f"  max(x.ccs_category) FILTER (WHERE l.slot = {i})::INTEGER AS ccs_{i}" for i in range(1, 8))

CLAIM_CODE_CATEGORIES_SQL = "WITH " + CODE_LINES_CTE + f"""
SELECT c.claim_num,
{_CCS_SQL}
FROM clean c
LEFT JOIN lines l ON l.claim_num = c.claim_num
LEFT JOIN (SELECT DISTINCT diag_code, icd_version, ccs_category FROM dx_crosswalk) x
  ON x.diag_code = l.diag_code AND x.icd_version = l.icd_version
GROUP BY c.claim_num"""

NEXT3_FRAGMENT = """
nexts AS (
  SELECT claim_num, mrn_alias, year,
    lead(service_type, 1) OVER w AS s1, lead(service_type, 2) OVER w AS s2, lead(service_type, 3) OVER w AS s3,
    lead(year, 3) OVER w AS y3, lead(claim_num, 3) OVER w AS c3
  FROM clean WINDOW w AS (PARTITION BY mrn_alias ORDER BY claim_seq ASC NULLS LAST, claim_num)),
label AS (
  SELECT claim_num, mrn_alias, year, y3::INTEGER AS year_next_service3,
    CASE WHEN c3 IS NOT NULL THEN (s1 = 'ED' OR s2 = 'ED' OR s3 = 'ED') AND (year >= y3 - 1) END AS ed_next_3
  FROM nexts)"""

NEXT3_CTE = CLEAN_CLAIMS_CTE + "," + NEXT3_FRAGMENT

ED_NEXT_THREE_LABEL_SQL = "WITH " + NEXT3_CTE + " SELECT * FROM label"

_AGE_SQL = ("CASE WHEN member_age IS NULL THEN NULL " + " ".join(
    f"WHEN member_age <= {u} THEN '{lab}'" for lab, u in C.AGE_BANDS) + f" ELSE '{C.OLDEST_BAND}' END")

_FLAGS_WIDE = ",\n".join(
    f"  min(onset_year) FILTER (WHERE condition = '{label}') AS o_{label.lower()}" for label in C.CONDITION_LABELS)

CLAIMS_MODEL_DATASET_SQL = "WITH " + ONSET_CTE + "," + NEXT3_FRAGMENT + f""",
wide AS (SELECT mrn_alias,
{_FLAGS_WIDE}
  FROM onset GROUP BY mrn_alias),
cats AS (
  SELECT c.claim_num,
{_CCS_SQL}
  FROM clean c
  LEFT JOIN lines l ON l.claim_num = c.claim_num
  LEFT JOIN (SELECT DISTINCT diag_code, icd_version, ccs_category FROM dx_crosswalk) x
    ON x.diag_code = l.diag_code AND x.icd_version = l.icd_version
  GROUP BY c.claim_num)
SELECT c.claim_num, c.mrn_alias, c.member_sex, {_AGE_SQL} AS age_group, c.claim_seq, c.episode_seq,
  c.service_type, c.year, c.approved_amt, c.approved_days,
""" + ",\n".join(f"  CASE WHEN w.o_{n} <= c.year THEN 1 END::INTEGER AS {n}" for n in C.FLAG_COLUMNS) + """,
""" + ",\n".join(f"  k.ccs_{i}" for i in range(1, 8)) + """,
  lb.ed_next_3, lb.year_next_service3
FROM clean c
LEFT JOIN wide w ON w.mrn_alias = c.mrn_alias
LEFT JOIN cats k ON k.claim_num = c.claim_num
LEFT JOIN label lb ON lb.claim_num = c.claim_num"""

ROLE_STATS_CTE = CLEAN_CLAIMS_CTE + """,
alloc AS (
  SELECT *,
    CASE WHEN n_slots > 0 THEN sign(a) * (abs(a) // (n_slots * 100000000)
      + CASE WHEN 2 * (abs(a) % (n_slots * 100000000)) > n_slots * 100000000 THEN 1
             WHEN 2 * (abs(a) % (n_slots * 100000000)) = n_slots * 100000000
                  AND (abs(a) // (n_slots * 100000000)) % 2 = 1 THEN 1 ELSE 0 END) END AS alloc_cents
  FROM (SELECT *, CAST(CAST(approved_amt AS DECIMAL(38,10)) * 10000000000 AS HUGEINT) AS a,
    """ + " + ".join(f"(CASE WHEN nullif(upper(trim(code_{i})), '') IS NOT NULL THEN 1 ELSE 0 END)"
                     for i in range(1, 8)) + """ AS n_slots
  FROM clean)),
slots AS (""" + " UNION ALL ".join(
    f"SELECT claim_num, service_type, member_age, member_sex, alloc_cents, preventability, ed_not_needed_prop, unclassified_ed, "
    f"{i} AS slot, nullif(upper(trim(code_{i})), '') AS code FROM alloc" for i in range(1, 8)) + """),
lines AS (
  SELECT *, regexp_replace(code, '[[:punct:]]', '', 'g') AS diag_code,
         CASE WHEN code IS NULL THEN NULL
              WHEN regexp_matches(code, '^[0-9]') OR regexp_matches(code, 'E[0-9]{3}')
                   OR (regexp_matches(code, 'V[0-9]{2}\\.') AND NOT contains(code, 'X')) THEN 9 ELSE 10 END
           AS icd_version,
         CASE WHEN slot = 1 THEN 'P' ELSE 'S' END AS role
  FROM slots WHERE code IS NOT NULL OR slot = 1),
per_role AS (
  SELECT diag_code, icd_version, role, count(*) AS n_claims,
    count(*) FILTER (WHERE service_type = 'ED') AS n_ed,
    count(*) FILTER (WHERE service_type = 'OTPT') AS n_otpt,
    count(*) FILTER (WHERE service_type = 'INPT') AS n_inpt,
    avg(member_age) AS mean_age,
    avg(CASE WHEN member_sex IS NOT NULL THEN (member_sex = 'F')::DOUBLE END) AS mean_female,
    sum(alloc_cents) AS amount,
    sum(alloc_cents) FILTER (WHERE service_type = 'ED') AS ed_amount,
    avg(preventability) FILTER (WHERE service_type = 'ED') AS prv,
    avg(ed_not_needed_prop) FILTER (WHERE service_type = 'ED') AS nn,
    avg(unclassified_ed) FILTER (WHERE service_type = 'ED') AS unclassified
  FROM lines GROUP BY ALL)"""

DIAGNOSIS_MART_SQL = "WITH " + ROLE_STATS_CTE + """,
folded AS (
  SELECT diag_code, icd_version,
    max(n_claims) FILTER (WHERE role = 'P') AS p_number_of_claims,
    max(n_ed) FILTER (WHERE role = 'P') AS p_number_of_ed,
    max(n_otpt) FILTER (WHERE role = 'P') AS p_number_of_otpt,
    max(n_inpt) FILTER (WHERE role = 'P') AS p_number_of_inpt,
    max(n_claims) FILTER (WHERE role = 'S') AS s_number_of_claims,
    max(n_ed) FILTER (WHERE role = 'S') AS s_number_of_ed,
    max(n_otpt) FILTER (WHERE role = 'S') AS s_number_of_otpt,
    max(n_inpt) FILTER (WHERE role = 'S') AS s_number_of_inpt,
    sum(n_claims) AS number_of_claims, sum(n_ed) AS number_of_ed, sum(n_otpt) AS number_of_otpt,
    sum(n_inpt) AS number_of_inpt,
    avg(mean_age) AS avg_age, avg(mean_female) AS pct_female,
    sum(amount) AS amount_sum, avg(amount) AS amount_mean, sum(ed_amount) AS ed_amount,
    max(prv) FILTER (WHERE role = 'P') AS preventability,
    max(nn) FILTER (WHERE role = 'P') AS ed_not_needed_prop
  FROM per_role WHERE diag_code IS NOT NULL GROUP BY ALL)
SELECT f.diag_code, f.icd_version::INTEGER AS icd_version, x.diag_code_desc, x.ccs_category::INTEGER AS ccs_category,
  x.ccs_category_desc, """ + condition_sql("f.diag_code") + """ AS condition,
  number_of_claims::BIGINT AS number_of_claims, number_of_ed::BIGINT AS number_of_ed,
  number_of_otpt::BIGINT AS number_of_otpt, number_of_inpt::BIGINT AS number_of_inpt,
  p_number_of_claims::BIGINT AS p_number_of_claims, p_number_of_ed::BIGINT AS p_number_of_ed,
  p_number_of_otpt::BIGINT AS p_number_of_otpt, p_number_of_inpt::BIGINT AS p_number_of_inpt,
  s_number_of_claims::BIGINT AS s_number_of_claims, s_number_of_ed::BIGINT AS s_number_of_ed,
  s_number_of_otpt::BIGINT AS s_number_of_otpt, s_number_of_inpt::BIGINT AS s_number_of_inpt,
  avg_age::DOUBLE AS avg_age, pct_female::DOUBLE AS pct_female, amount_sum / 100.0 AS amount_sum,
  amount_mean / 100.0 AS amount_mean, ed_amount / 100.0 AS ed_amount,
  preventability::DOUBLE AS preventability, ed_not_needed_prop::DOUBLE AS ed_not_needed_prop,
  (round_even(preventability, 2) * p_number_of_ed)::DOUBLE AS ed_prv,
  (round_even(ed_not_needed_prop, 2) * p_number_of_ed)::DOUBLE AS ed_nn
FROM folded f
LEFT JOIN (SELECT DISTINCT diag_code, icd_version, diag_code_desc, ccs_category, ccs_category_desc
           FROM dx_crosswalk) x ON x.diag_code = f.diag_code AND x.icd_version = f.icd_version"""

_ROLE_COLUMNS = """diag_code, icd_version::INTEGER AS icd_version, n_claims::BIGINT AS n_claims, n_ed::BIGINT AS n_ed,
  n_otpt::BIGINT AS n_otpt, n_inpt::BIGINT AS n_inpt, mean_age::DOUBLE AS mean_age,
  mean_female::DOUBLE AS pct_female, amount / 100.0 AS amount, ed_amount / 100.0 AS ed_amount"""

PRIMARY_CODE_STATS_SQL = "WITH " + ROLE_STATS_CTE + " SELECT " + _ROLE_COLUMNS + """,
  prv::DOUBLE AS preventability, nn::DOUBLE AS ed_not_needed_prop, unclassified::DOUBLE AS unclassified_ed
FROM per_role WHERE role = 'P'"""

SECONDARY_CODE_STATS_SQL = "WITH " + ROLE_STATS_CTE + " SELECT " + _ROLE_COLUMNS + \
    " FROM per_role WHERE role = 'S'"
