"""Survey and election jobs: shares with intervals, resampling tests, chi-squared tests, Benford digits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.operators import inference as INF
from sparkmill.operators.relational import recode, uncount
from sparkmill.sources.tables import read_table

BY = ["year"]


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_responses")


def _votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Election returns with exact repeated rows counted once."""
    return read_table(spark, data_dir, "county_votes").distinct()


def proportion_ci_normal(spark: SparkSession, data_dir: str, response: str = "cappun", success: str = "FAVOR"
                         ) -> DataFrame:
    return INF.proportion_ci_normal(INF.success_counts(_survey(spark, data_dir), response, success, BY), BY)


def proportion_ci_bootstrap(spark: SparkSession, data_dir: str, response: str = "cappun", success: str = "FAVOR",
                            reps: int = 500, seed: int = 42) -> DataFrame:
    counts = INF.success_counts(_survey(spark, data_dir), response, success, BY)
    return INF.proportion_ci_bootstrap(counts, BY, reps, seed)


def proportion_test(spark: SparkSession, data_dir: str, response: str = "cappun", success: str = "FAVOR",
                    p0: float = 0.5, reps: int = 500, direction: str = "two-sided", seed: int = 42) -> DataFrame:
    counts = INF.success_counts(_survey(spark, data_dir), response, success, BY)
    return INF.proportion_test(counts, BY, p0, reps, seed, direction)


def diff_in_proportions_test(spark: SparkSession, data_dir: str, response: str = "postlife", success: str = "YES",
                             group: str = "sex", levels: Sequence[str] = ("FEMALE", "MALE"), reps: int = 500,
                             direction: str = "two-sided", seed: int = 42) -> DataFrame:
    counts = INF.two_group_counts(_survey(spark, data_dir), response, success, group, levels, BY)
    return INF.diff_permutation_test(counts, BY, reps, seed, direction)


def diff_ci_bootstrap(spark: SparkSession, data_dir: str, response: str = "postlife", success: str = "YES",
                      group: str = "sex", levels: Sequence[str] = ("FEMALE", "MALE"), reps: int = 500,
                      seed: int = 42) -> DataFrame:
    counts = INF.two_group_counts(_survey(spark, data_dir), response, success, group, levels, BY)
    return INF.diff_ci_bootstrap(counts, BY, reps, seed)


def chisq_independence(spark: SparkSession, data_dir: str, row: str = "partyid", column: str = "natspac"
                       ) -> DataFrame:
    cells = INF.contingency(_survey(spark, data_dir), row, column, BY)
    return INF.chisq_from_cells(cells, BY, correct=True).select("year", "n", "statistic", "df", "p_value")


def chisq_permutation_test(spark: SparkSession, data_dir: str, row: str = "partyid", column: str = "natspac",
                           reps: int = 500, seed: int = 42) -> DataFrame:
    cells = INF.contingency(_survey(spark, data_dir), row, column, BY)
    return INF.chisq_permutation_test(cells, BY, reps, seed)


def chisq_goodness_of_fit(spark: SparkSession, data_dir: str, column: str = "happy", shares: dict | None = None
                          ) -> DataFrame:
    return INF.chisq_goodness_of_fit(_survey(spark, data_dir), column, BY, shares).select(
        "year", "n", "statistic", "df", "p_value")


RECODED_LABELS = {
    "consci": {"A GREAT DEAL": "High", "ONLY SOME": "Low", "HARDLY ANY": "Low"},
    "partyid": {"STRONG DEMOCRAT": "D", "NOT STR DEMOCRAT": "D", "IND,NEAR DEM": "I", "INDEPENDENT": "I",
                "IND,NEAR REP": "I", "NOT STR REPUBLICAN": "R", "STRONG REPUBLICAN": "R", "OTHER PARTY": "O"},
    "happy": {"VERY HAPPY": "HAPPY", "PRETTY HAPPY": "HAPPY", "NOT TOO HAPPY": "NOT HAPPY"},
}


def recoded_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every survey answer row with party, confidence in science and happiness folded to a few levels."""
    survey = _survey(spark, data_dir).select("respondent_id", "year", "sex", "region", "partyid", "happy", "postlife",
                                             "cappun", "natspac", "natarms", "consci")
    return survey.select(*[recode(c, RECODED_LABELS.get(c, {})) for c in survey.columns])


def party_spending_views(spark: SparkSession, data_dir: str, questions: Sequence[str] = ("natspac", "natarms")
                         ) -> DataFrame:
    """Answers on spending per party with the party's shares, and a test of independence per year and question."""
    rows = recoded_survey(spark, data_dir).where("partyid <> 'O'").select("year", "partyid", F.inline(F.array(*[
        F.struct(F.lit(q).alias("question"), F.col(q).alias("answer")) for q in questions])))
    by = ["year", "question"]
    cells = INF.contingency(rows, "partyid", "answer", by)
    tests = INF.chisq_from_cells(cells, by, correct=True)
    party = cells.groupBy(*by, "r").agg(F.sum("o").alias("__party"))
    return cells.join(party, [*by, "r"]).join(tests, by).select(
        *by, F.col("r").alias("party"), F.col("c").alias("answer"), F.col("o").alias("n"),
        (F.col("o") / F.col("__party")).alias("share"), F.when(F.col("df") > 0, F.col("statistic")).alias("statistic"),
        "df", "p_value")


def respondents_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spending views as one row per respondent again, for tests that need single answers."""
    return uncount(party_spending_views(spark, data_dir).select("year", "question", "party", "answer", "n"), "n")


def benford_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return INF.benford_test(_votes(spark, data_dir), "votes", ["candidate"])


def vote_totals_and_leads(spark: SparkSession, data_dir: str, a: str = "Varga", b: str = "Moreau") -> DataFrame:
    """Per province: totals for candidates a and b, all votes, and whether a leads b."""
    votes = _votes(spark, data_dir)
    g = votes.groupBy("province").agg(
        F.sum(F.when(F.col("candidate") == a, F.col("votes"))).alias("votes_a"),
        F.sum(F.when(F.col("candidate") == b, F.col("votes"))).alias("votes_b"),
        F.sum("votes").alias("all_votes"))
    return g.withColumn("a_leads", F.col("votes_a") > F.col("votes_b"))


# ---------------------------------------------------------------- DuckDB statements of the same results

PROPORTION_CI_NORMAL_SQL = """
SELECT year, n, p, se, p - 2 * se AS lower, p + 2 * se AS upper, n * p >= 10 AND n * (1 - p) >= 10 AS valid FROM (
  SELECT year, n, p, sqrt(p * (1 - p) / n) AS se FROM (
    SELECT year, count(*) AS n, count(*) FILTER (WHERE cappun = 'FAVOR') / count(*) AS p
    FROM survey_responses WHERE cappun IS NOT NULL GROUP BY year))"""

_CELLS = """
cells AS (
  SELECT g.year, g.r, g.c, coalesce(o.o, 0) AS o FROM (
    SELECT DISTINCT a.year, a.r, b.c FROM
      (SELECT DISTINCT year, partyid AS r FROM survey_responses WHERE partyid IS NOT NULL AND natspac IS NOT NULL) a
      JOIN (SELECT DISTINCT year, natspac AS c FROM survey_responses WHERE partyid IS NOT NULL AND natspac IS NOT NULL) b
      USING (year)) g
  LEFT JOIN (SELECT year, partyid AS r, natspac AS c, count(*) AS o FROM survey_responses
             WHERE partyid IS NOT NULL AND natspac IS NOT NULL GROUP BY ALL) o USING (year, r, c)),
e AS (SELECT *, sum(o) OVER (PARTITION BY year, r) * sum(o) OVER (PARTITION BY year, c)
               / sum(o) OVER (PARTITION BY year) AS e,
        count(DISTINCT r) OVER (PARTITION BY year) AS nr, count(DISTINCT c) OVER (PARTITION BY year) AS nc
      FROM cells)"""

CHISQ_INDEPENDENCE_STATISTIC_SQL = "WITH " + _CELLS + """,
y AS (SELECT *, CASE WHEN nr = 2 AND nc = 2 THEN least(0.5, min(abs(o - e)) OVER (PARTITION BY year)) ELSE 0 END
        AS corr FROM e)
SELECT year, sum(o) AS n, sum((abs(o - e) - corr) ^ 2 / e) AS statistic, ((max(nr) - 1) * (max(nc) - 1))::INTEGER AS df
FROM y GROUP BY year"""

CHISQ_GOODNESS_OF_FIT_STATISTIC_SQL = """
WITH lv AS (SELECT DISTINCT happy AS level FROM survey_responses WHERE happy IS NOT NULL),
g AS (SELECT year, count(*) AS n FROM survey_responses WHERE happy IS NOT NULL GROUP BY year),
o AS (SELECT year, happy AS level, count(*) AS o FROM survey_responses WHERE happy IS NOT NULL GROUP BY ALL)
SELECT g.year, g.n, sum((coalesce(o.o, 0) - g.n / (SELECT count(*) FROM lv)) ^ 2 / (g.n / (SELECT count(*) FROM lv)))
  AS statistic, (count(*) - 1)::INTEGER AS df
FROM g CROSS JOIN lv LEFT JOIN o ON o.year = g.year AND o.level = lv.level GROUP BY g.year, g.n"""

BENFORD_DIGITS_STATISTIC_SQL = """
WITH v AS (SELECT DISTINCT * FROM county_votes),
d AS (SELECT candidate, CAST(substr(CAST(votes AS VARCHAR), 1, 1) AS INTEGER) AS digit FROM v WHERE votes > 0),
t AS (SELECT candidate, count(*) AS total FROM d GROUP BY candidate),
g AS (SELECT t.candidate, t.total, i AS digit, log10(1 + 1 / i) AS expected FROM t CROSS JOIN range(1, 10) r(i)),
c AS (SELECT candidate, digit, count(*) AS n FROM d GROUP BY ALL)
SELECT g.candidate, g.digit::INTEGER AS digit, coalesce(c.n, 0) AS n, coalesce(c.n, 0) / g.total AS share, g.expected,
  sum((coalesce(c.n, 0) - g.total * g.expected) ^ 2 / (g.total * g.expected)) OVER (PARTITION BY g.candidate)
    AS statistic
FROM g LEFT JOIN c ON c.candidate = g.candidate AND c.digit = g.digit"""

VOTE_TOTALS_AND_LEADS_SQL = """
WITH v AS (SELECT DISTINCT * FROM county_votes)
SELECT province, sum(votes) FILTER (WHERE candidate = 'Varga') AS votes_a,
  sum(votes) FILTER (WHERE candidate = 'Moreau') AS votes_b, sum(votes) AS all_votes,
  sum(votes) FILTER (WHERE candidate = 'Varga') > sum(votes) FILTER (WHERE candidate = 'Moreau') AS a_leads
FROM v GROUP BY province"""
