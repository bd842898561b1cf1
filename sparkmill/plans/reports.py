"""Claims reports: member and cost distributions, avoidable ED visits, condition dashboards, profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmill.operators import claims as C
from sparkmill.operators.describe import profile_table
from sparkmill.operators.ordering import ordered_index
from sparkmill.operators.relational import among, checked_broadcast
from sparkmill.plans.claims import (CLEAN_CLAIMS_CTE, CODE_LINES_CTE, DIAGNOSIS_MART_SQL, ONSET_CTE, _crosswalk,
                                    clean_claim_rows, diagnosis_mart_rows)
from sparkmill.sources.tables import read_table

def is_ed():
    return F.col("service_type") == F.lit("ED")


def avoidable_claims(clean: DataFrame) -> DataFrame:
    """ED claims scored fully preventable or fully not needed."""
    return clean.filter(is_ed() & ((F.col("preventability") == 1) | (F.col("ed_not_needed_prop") == 1)))


def member_age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members by their highest recorded age and sex."""
    per_member = clean_claim_rows(spark, data_dir).groupBy("mrn_alias", "member_sex").agg(
        F.max("member_age").alias("max_age")).filter(F.col("max_age").isNotNull())
    return per_member.groupBy("member_sex", "max_age").agg(F.count(F.lit(1)).alias("n_members"))


def avoidable_age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """ED claims scored exactly 1, by score, age and sex, in one pass over the claims."""
    ed = clean_claim_rows(spark, data_dir).filter(is_ed())
    scores = F.array_compact(F.array(
        F.when(F.col("preventability") == 1, F.lit("preventability")),
        F.when(F.col("ed_not_needed_prop") == 1, F.lit("ed_not_needed_prop"))))
    tagged = ed.select(F.explode(scores).alias("score"), "member_sex", "member_age")
    return tagged.groupBy("score", "member_sex", "member_age").agg(F.count(F.lit(1)).alias("n_claims"))


def own_provider_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with claims billed by their own primary physician, and how many."""
    own = clean_claim_rows(spark, data_dir).filter(F.col("vendor_prov_id") == F.col("pcp_id"))
    return own.groupBy("mrn_alias").agg(F.count(F.lit(1)).alias("n_claims"))


def heavy_users(spark: SparkSession, data_dir: str, threshold: int = 100) -> DataFrame:
    """Members whose highest claim sequence exceeds ``threshold``."""
    per_member = clean_claim_rows(spark, data_dir).groupBy("mrn_alias").agg(
        F.max("claim_seq").cast("int").alias("max_claim_seq"))
    return per_member.filter(F.col("max_claim_seq") > threshold)


def avoidable_cost_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly approved amount and count of avoidable ED claims."""
    return avoidable_claims(clean_claim_rows(spark, data_dir)).groupBy("year").agg(
        F.sum("approved_amt").alias("avoidable_amount"), F.count(F.lit(1)).alias("n_claims"))


def repeat_avoidable_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with avoidable ED claims per year, and how many of them have such claims again in the next year."""
    clean = clean_claim_rows(spark, data_dir)
    visits = avoidable_claims(clean).select("year", "mrn_alias").distinct()
    again = visits.select((F.col("year") - 1).alias("year"), "mrn_alias", F.lit(True).alias("again"))
    latest = clean.agg(F.max("year").alias("latest"))
    found = visits.join(again, ["year", "mrn_alias"], "left").groupBy("year").agg(
        F.count(F.lit(1)).alias("n_members"), F.count("again").alias("n_again")).crossJoin(F.broadcast(latest))
    known = F.when(F.col("year") < F.col("latest"), F.col("n_again"))
    return found.select("year", "n_members", known.alias("n_again"), (known / F.col("n_members")).alias("share_again"))


# Service type and claim type that go together by the plan's rules.
ACCEPTED_CLAIM_TYPES = (("ED", "INSTITUTIONAL"), ("INPT", "INSTITUTIONAL"), ("INPT", "PROFESSIONAL"),
                        ("OTPT", "INSTITUTIONAL"), ("OTPT", "PROFESSIONAL"))


def unexpected_claim_types(spark: SparkSession, data_dir: str,
                           accepted: Sequence[tuple[str | None, str]] = ACCEPTED_CLAIM_TYPES) -> DataFrame:
    """Clean claims whose service and claim type are no accepted pair, or that lack the bill category of an institution."""
    kinds = ["service_type", "claim_type", "tob_category"]
    counts = clean_claim_rows(spark, data_dir).groupBy(*kinds).agg(F.count(F.lit(1)).alias("n_claims"))
    share = F.col("n_claims") / F.sum("n_claims").over(Window.partitionBy("service_type"))
    uncategorised = F.col("claim_type").eqNullSafe("INSTITUTIONAL") & F.col("tob_category").isNull()
    return counts.withColumn("share", share).where(~among(kinds[:2], accepted) | uncategorised)


def top_avoidable_diagnoses(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Commonest discharge descriptions (preventable) and primary codes (not needed) among ED claims."""
    ed = clean_claim_rows(spark, data_dir).filter(is_ed())
    pairs = F.array_compact(F.array(
        F.when((F.col("preventability") == 1) & F.col("ed_discharge_dx_desc").isNotNull(),
               F.struct(F.lit("preventable").alias("list"), F.col("ed_discharge_dx_desc").alias("value"))),
        F.when((F.col("ed_not_needed_prop") == 1) & F.col("code_1").isNotNull(),
               F.struct(F.lit("not_needed").alias("list"), F.col("code_1").alias("value")))))
    counts = ed.select(F.inline(pairs)).groupBy("list", "value").agg(F.count(F.lit(1)).alias("n_claims"))
    w = Window.partitionBy("list").orderBy(F.col("n_claims").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("list", "rank", "value", "n_claims")


def _avoidable_members(clean: DataFrame) -> DataFrame:
    return avoidable_claims(clean).groupBy("mrn_alias").agg(
        F.count(F.lit(1)).alias("n_visits"), F.coalesce(F.sum("approved_amt"), F.lit(0.0)).alias("cost"))


def top_avoidable_members(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Top members by avoidable ED visits and by their cost.

    The rank filter lets Spark keep only each task's top ``k`` per list before
    the shuffle (window group limit), so the sort never sees all members.
    """
    members = _avoidable_members(clean_claim_rows(spark, data_dir))
    lists = members.select(F.explode(F.array(F.lit("visits"), F.lit("cost"))).alias("list"), "*")
    metric = F.when(F.col("list") == "visits", F.col("n_visits").cast("double")).otherwise(F.col("cost"))
    w = Window.partitionBy("list").orderBy(metric.desc(), F.col("mrn_alias").asc())
    ranked = lists.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("list", "rank", "mrn_alias", "n_visits", "cost")


def member_claim_history(spark: SparkSession, data_dir: str, member: str | None = None) -> DataFrame:
    """One member's avoidable ED claims in sequence order.

    Without ``member``, the member with the most avoidable visits (ties by id)
    is shown; the choice is made inside the plan, not on the driver.
    """
    avoid = avoidable_claims(clean_claim_rows(spark, data_dir))
    if member is not None:
        chosen = avoid.filter(F.col("mrn_alias") == F.lit(member))
    else:
        top = _avoidable_members(avoid).orderBy(F.col("n_visits").desc(), "mrn_alias").limit(1).select("mrn_alias")
        chosen = avoid.join(F.broadcast(top), "mrn_alias", "left_semi")
    indexed = ordered_index(chosen, ["mrn_alias"], [F.col("claim_seq").asc_nulls_last(), "claim_num"],
                            F.coalesce(F.floor(F.col("claim_seq") / 1024), F.lit(2 ** 40)), "position")
    return indexed.select(F.col("position").cast("int").alias("position"), "claim_num", "claim_seq", "year", "code_1",
                          "ed_discharge_dx_desc", "preventability", "ed_not_needed_prop", "approved_amt")


def _chronic_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_claim_rows(spark, data_dir)
    onset = C.condition_onset(C.code_lines(clean), _crosswalk(spark, data_dir))
    flagged = C.add_condition_flags(clean.select("claim_num", "mrn_alias", "year", "service_type", "approved_amt"),
                                    onset, how="left")
    flagged = flagged.filter(~F.col("service_type").eqNullSafe(F.lit("INPT")))
    return flagged.withColumn("chronic", F.coalesce(*[F.col(c) for c in C.FLAG_COLUMNS]).isNotNull())


def cost_by_chronic_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean claim amount with and without a chronic flag, by service type, outside inpatient care."""
    return _chronic_claims(spark, data_dir).groupBy("chronic", "service_type").agg(
        F.avg("approved_amt").alias("mean_amount"), F.count(F.lit(1)).alias("n_claims"))


def members_by_chronic_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct members with claims of each chronic status, outside inpatient care."""
    return _chronic_claims(spark, data_dir).groupBy("chronic").agg(
        F.count_distinct("mrn_alias").alias("n_members"))


def _mart_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnosis_mart_rows(spark, data_dir, chronic_only=True)


def ed_cost_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """ED and total amounts and claim counts per chronic condition."""
    return _mart_conditions(spark, data_dir).groupBy("condition").agg(
        *[F.sum(c).alias(c) for c in ["ed_amount", "amount_sum", "number_of_claims", "number_of_ed",
                                      "number_of_otpt", "number_of_inpt"]])


def ed_visits_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary and secondary ED counts per condition, with ED ratios overall and per role."""
    g = _mart_conditions(spark, data_dir).groupBy("condition").agg(
        F.sum("p_number_of_ed").alias("p_ed"), F.sum("s_number_of_ed").alias("s_ed"),
        F.sum("number_of_ed").alias("__ed"), F.sum("number_of_claims").alias("__n"),
        F.sum("p_number_of_claims").alias("__pn"), F.sum("s_number_of_claims").alias("__sn"))
    ratio = lambda a, b: F.try_divide(F.col(a).cast("double"), F.when(F.col(b) != 0, F.col(b)).cast("double"))
    return g.select("condition", "p_ed", "s_ed", ratio("__ed", "__n").alias("ed_ratio"),
                    ratio("p_ed", "__pn").alias("p_ratio"), ratio("s_ed", "__sn").alias("s_ratio"))


def primary_share_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each condition's code occurrences in the primary (and secondary) slots."""
    g = _mart_conditions(spark, data_dir).groupBy("condition").agg(
        F.sum("p_number_of_claims").alias("__p"), F.sum("s_number_of_claims").alias("__s"),
        F.sum("number_of_claims").alias("__n"))
    den = F.when(F.col("__n") != 0, F.col("__n")).cast("double")
    return g.select("condition", F.try_divide(F.col("__p").cast("double"), den).alias("primary_share"),
                    F.try_divide(F.col("__s").cast("double"), den).alias("secondary_share"))


def secondary_ed_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secondary-slot ED counts per diagnosis category, largest first."""
    g = diagnosis_mart_rows(spark, data_dir).filter(F.col("ccs_category").isNotNull()) \
        .groupBy("ccs_category", "ccs_category_desc").agg(
            F.coalesce(F.sum("s_number_of_ed"), F.lit(0)).cast("bigint").alias("s_ed"))
    w = Window.orderBy(F.col("s_ed").desc(), F.col("ccs_category").asc(), F.col("ccs_category_desc").asc())
    return g.withColumn("rank", F.row_number().over(w).cast("int"))


def avoidable_by_category(spark: SparkSession, data_dir: str, categories: list[int] | None = None,
                          n_categories: int = 13) -> DataFrame:
    """Preventable and unneeded ED visit counts for chosen diagnosis categories.

    Counts are the diagnosis table's ``ed_prv`` and ``ed_nn`` summed per
    category.  Without an explicit list, the ``n_categories`` categories with
    the most ED visits are chosen (ties by category number).
    """
    mart = diagnosis_mart_rows(spark, data_dir).filter(F.col("ccs_category").isNotNull())
    g = mart.groupBy("ccs_category").agg(
        F.first("ccs_category_desc", ignorenulls=True).alias("ccs_category_desc"),
        F.coalesce(F.sum("number_of_ed"), F.lit(0)).cast("bigint").alias("n_ed"),
        F.sum("ed_prv").alias("ed_preventable"), F.sum("ed_nn").alias("ed_not_needed"))
    if categories is not None:
        g = g.filter(F.col("ccs_category").isin(list(categories)))
    w = Window.orderBy(F.col("n_ed").desc(), F.col("ccs_category").asc())
    ranked = g.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= (len(categories) if categories is not None else n_categories))


def claims_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the claim history: type, nulls, distinct values, range and quartiles."""
    return profile_table(read_table(spark, data_dir, "claim_history"))


def claim_code_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean code lines and distinct codes per coding version and slot."""
    lines = C.code_lines(clean_claim_rows(spark, data_dir))
    return lines.groupBy("icd_version", "slot").agg(F.count(F.lit(1)).alias("n_lines"),
                                                    F.count_distinct("diag_code").alias("n_codes"))


def uncoded_claim_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised claim codes absent from the crosswalk, with line and member counts."""
    lines = C.code_lines(clean_claim_rows(spark, data_dir))
    xw = C.crosswalk_keys(_crosswalk(spark, data_dir)).select("diag_code", "icd_version")
    missing = lines.join(checked_broadcast(xw), ["diag_code", "icd_version"], "left_anti")
    return missing.groupBy("diag_code", "icd_version").agg(F.count(F.lit(1)).alias("n_lines"),
                                                           F.count_distinct("mrn_alias").alias("n_members"))


# ---------------------------------------------------------------- DuckDB statements of the same results

_AVOID = "service_type = 'ED' AND (preventability = 1 OR ed_not_needed_prop = 1)"

MEMBER_AGE_DISTRIBUTION_SQL = "WITH " + CLEAN_CLAIMS_CTE + """
SELECT member_sex, max_age, count(*) AS n_members FROM (
  SELECT mrn_alias, member_sex, max(member_age) AS max_age FROM clean GROUP BY ALL)
WHERE max_age IS NOT NULL GROUP BY ALL"""

AVOIDABLE_AGE_DISTRIBUTION_SQL = "WITH " + CLEAN_CLAIMS_CTE + """
SELECT score, member_sex, member_age, count(*) AS n_claims FROM (
  SELECT 'preventability' AS score, member_sex, member_age FROM clean
  WHERE service_type = 'ED' AND preventability = 1
  UNION ALL
  SELECT 'ed_not_needed_prop', member_sex, member_age FROM clean
  WHERE service_type = 'ED' AND ed_not_needed_prop = 1)
GROUP BY ALL"""

OWN_PROVIDER_VISITS_SQL = "WITH " + CLEAN_CLAIMS_CTE + """
SELECT mrn_alias, count(*) AS n_claims FROM clean WHERE vendor_prov_id = pcp_id GROUP BY ALL"""

HEAVY_USERS_SQL = "WITH " + CLEAN_CLAIMS_CTE + """
SELECT mrn_alias, max(claim_seq)::INTEGER AS max_claim_seq FROM clean GROUP BY ALL HAVING max(claim_seq) > 100"""

AVOIDABLE_COST_BY_YEAR_SQL = "WITH " + CLEAN_CLAIMS_CTE + f"""
SELECT year, sum(approved_amt) AS avoidable_amount, count(*) AS n_claims FROM clean WHERE {_AVOID} GROUP BY ALL"""

REPEAT_AVOIDABLE_VISITORS_SQL = "WITH " + CLEAN_CLAIMS_CTE + f""",
v AS (SELECT DISTINCT year, mrn_alias FROM clean WHERE {_AVOID})
SELECT v.year, count(*) AS n_members, CASE WHEN v.year < (SELECT max(year) FROM clean) THEN count(w.year) END AS n_again,
  CASE WHEN v.year < (SELECT max(year) FROM clean) THEN count(w.year) / count(*) END AS share_again
FROM v LEFT JOIN v w ON w.mrn_alias = v.mrn_alias AND w.year = v.year + 1 GROUP BY v.year"""

UNEXPECTED_CLAIM_TYPES_SQL = "WITH " + CLEAN_CLAIMS_CTE + """
SELECT service_type, claim_type, tob_category, count(*) AS n_claims, count(*) / any_value(whole) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY service_type) AS whole FROM clean)
GROUP BY service_type, claim_type, tob_category HAVING (claim_type = 'INSTITUTIONAL' AND tob_category IS NULL)
  OR NOT coalesce(claim_type = 'INSTITUTIONAL' AND service_type IN ('ED', 'INPT', 'OTPT')
                  OR claim_type = 'PROFESSIONAL' AND service_type IN ('INPT', 'OTPT'), false)"""

TOP_AVOIDABLE_DIAGNOSES_SQL = "WITH " + CLEAN_CLAIMS_CTE + """
SELECT list, rank::INTEGER AS rank, value, n_claims FROM (
  SELECT *, row_number() OVER (PARTITION BY list ORDER BY n_claims DESC, value) AS rank FROM (
    SELECT list, value, count(*) AS n_claims FROM (
      SELECT 'preventable' AS list, ed_discharge_dx_desc AS value FROM clean
      WHERE service_type = 'ED' AND preventability = 1 AND ed_discharge_dx_desc IS NOT NULL
      UNION ALL
      SELECT 'not_needed', code_1 FROM clean
      WHERE service_type = 'ED' AND ed_not_needed_prop = 1 AND code_1 IS NOT NULL)
    GROUP BY ALL))
WHERE rank <= 25"""

TOP_AVOIDABLE_MEMBERS_SQL = "WITH " + CLEAN_CLAIMS_CTE + f""",
m AS (SELECT mrn_alias, count(*) AS n_visits, coalesce(sum(approved_amt), 0.0) AS cost
      FROM clean WHERE {_AVOID} GROUP BY ALL)
SELECT list, rank::INTEGER AS rank, mrn_alias, n_visits, cost FROM (
  SELECT 'visits' AS list, row_number() OVER (ORDER BY n_visits DESC, mrn_alias) AS rank, * FROM m
  UNION ALL
  SELECT 'cost', row_number() OVER (ORDER BY cost DESC, mrn_alias), * FROM m)
WHERE rank <= 50"""

MEMBER_CLAIM_HISTORY_SQL = "WITH " + CLEAN_CLAIMS_CTE + f""",
a AS (SELECT * FROM clean WHERE {_AVOID}),
top AS (SELECT mrn_alias FROM a GROUP BY ALL ORDER BY count(*) DESC, mrn_alias LIMIT 1)
SELECT row_number() OVER (ORDER BY claim_seq NULLS LAST, claim_num)::INTEGER AS position, claim_num, claim_seq,
  year, code_1, ed_discharge_dx_desc, preventability, ed_not_needed_prop, approved_amt
FROM a WHERE mrn_alias = (SELECT mrn_alias FROM top)"""

_CHRONIC_CTE = ONSET_CTE + """,
chronic AS (
  SELECT c.claim_num, c.mrn_alias, c.service_type, c.approved_amt,
    EXISTS (SELECT 1 FROM onset o WHERE o.mrn_alias = c.mrn_alias AND o.onset_year <= c.year) AS chronic
  FROM clean c WHERE c.service_type IS DISTINCT FROM 'INPT')"""

COST_BY_CHRONIC_STATUS_SQL = "WITH " + _CHRONIC_CTE + """
SELECT chronic, service_type, avg(approved_amt) AS mean_amount, count(*) AS n_claims FROM chronic GROUP BY ALL"""

MEMBERS_BY_CHRONIC_STATUS_SQL = "WITH " + _CHRONIC_CTE + """
SELECT chronic, count(DISTINCT mrn_alias) AS n_members FROM chronic GROUP BY ALL"""

_MART_CTE = DIAGNOSIS_MART_SQL.split("\nSELECT f.diag_code", 1)[0] + """,
mart AS (SELECT f.diag_code""" + DIAGNOSIS_MART_SQL.split("\nSELECT f.diag_code", 1)[1] + ")"

ED_COST_BY_CONDITION_SQL = _MART_CTE + """
SELECT condition, sum(ed_amount) AS ed_amount, sum(amount_sum) AS amount_sum,
  sum(number_of_claims)::BIGINT AS number_of_claims, sum(number_of_ed)::BIGINT AS number_of_ed,
  sum(number_of_otpt)::BIGINT AS number_of_otpt, sum(number_of_inpt)::BIGINT AS number_of_inpt
FROM mart WHERE condition IS NOT NULL GROUP BY ALL"""

ED_VISITS_BY_ROLE_SQL = _MART_CTE + """
SELECT condition, sum(p_number_of_ed)::BIGINT AS p_ed, sum(s_number_of_ed)::BIGINT AS s_ed,
  sum(number_of_ed)::DOUBLE / nullif(sum(number_of_claims), 0) AS ed_ratio,
  sum(p_number_of_ed)::DOUBLE / nullif(sum(p_number_of_claims), 0) AS p_ratio,
  sum(s_number_of_ed)::DOUBLE / nullif(sum(s_number_of_claims), 0) AS s_ratio
FROM mart WHERE condition IS NOT NULL GROUP BY ALL"""

PRIMARY_SHARE_BY_CONDITION_SQL = _MART_CTE + """
SELECT condition, sum(p_number_of_claims)::DOUBLE / nullif(sum(number_of_claims), 0) AS primary_share,
  sum(s_number_of_claims)::DOUBLE / nullif(sum(number_of_claims), 0) AS secondary_share
FROM mart WHERE condition IS NOT NULL GROUP BY ALL"""

SECONDARY_ED_BY_CATEGORY_SQL = _MART_CTE + """
SELECT *, row_number() OVER (ORDER BY s_ed DESC, ccs_category, ccs_category_desc)::INTEGER AS rank FROM (
  SELECT ccs_category, ccs_category_desc, coalesce(sum(s_number_of_ed), 0)::BIGINT AS s_ed
  FROM mart WHERE ccs_category IS NOT NULL GROUP BY ALL)"""

CLAIM_CODE_VERSIONS_SQL = "WITH " + CODE_LINES_CTE + """
SELECT icd_version, slot, count(*) AS n_lines, count(DISTINCT diag_code) AS n_codes FROM lines GROUP BY ALL"""

UNCODED_CLAIM_CODES_SQL = "WITH " + CODE_LINES_CTE + """
SELECT diag_code, icd_version, count(*) AS n_lines, count(DISTINCT mrn_alias) AS n_members
FROM lines l WHERE NOT EXISTS (
  SELECT 1 FROM dx_crosswalk x WHERE x.diag_code = l.diag_code AND x.icd_version = l.icd_version)
GROUP BY ALL"""
