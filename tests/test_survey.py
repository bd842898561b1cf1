import math

import pytest
from pyspark.sql import functions as F
from sparkmill.operators import inference as INF
from sparkmill.operators import relational as REL
from sparkmill.plans import survey as P


def test_yates_example(spark):
    cells = spark.createDataFrame([(1, "a", "x", 10), (1, "a", "y", 0), (1, "b", "x", 0), (1, "b", "y", 10)],
                                  "g int, r string, c string, o long")
    with_corr = INF.chisq_from_cells(cells, ["g"], correct=True).first()
    without = INF.chisq_from_cells(cells, ["g"], correct=False).first()
    assert with_corr.statistic == pytest.approx(16.2)
    assert without.statistic == pytest.approx(20.0)


def _exact_bootstrap_se(n, s):
    p = s / n
    return math.sqrt(p * (1 - p) / n)


def test_bootstrap_se_close_to_exact(spark, sf_dir):
    boot = {r.year: r for r in P.proportion_ci_bootstrap(spark, sf_dir).collect()}
    norm = {r.year: r for r in P.proportion_ci_normal(spark, sf_dir).collect()}
    for y, r in boot.items():
        if r.n >= 100:
            assert r.se == pytest.approx(norm[y].se, rel=0.2)
            assert r.lower == pytest.approx(r.p - 2 * r.se)


def test_resampling_is_repeatable(spark, sf_dir):
    a = P.proportion_test(spark, sf_dir).orderBy("year").collect()
    b = P.proportion_test(spark, sf_dir).orderBy("year").collect()
    assert a == b


def _permutation_exact_p(n1, s1, n2, s2):
    """Exact two-sided p-value of the permutation test from the hypergeometric distribution."""
    total = s1 + s2
    n = n1 + n2
    d_hat = s1 / n1 - s2 / n2
    lo = max(0, total - n2)
    hi = min(total, n1)
    logc = lambda a, b: math.lgamma(a + 1) - math.lgamma(b + 1) - math.lgamma(a - b + 1)
    upper = lower = 0.0
    for x in range(lo, hi + 1):
        pr = math.exp(logc(total, x) + logc(n - total, n1 - x) - logc(n, n1))
        d = x / n1 - (total - x) / n2
        if d > d_hat + 1e-12:
            upper += pr
        if d < d_hat - 1e-12:
            lower += pr
    return min(1.0, 2 * min(upper, lower))


def test_permutation_p_value_near_exact(spark, sf_dir):
    counts = INF.two_group_counts(spark.read.parquet(f"{sf_dir}/survey_responses.parquet"), "postlife", "YES", "sex",
                                  ("FEMALE", "MALE"), ["year"]).collect()
    got = {r.year: r for r in P.diff_in_proportions_test(spark, sf_dir).collect()}
    for c in counts:
        exact = _permutation_exact_p(c.n1, c.s1, c.n2, c.s2)
        assert got[c.year].p_value == pytest.approx(exact, abs=0.05)
        assert got[c.year].d_hat == pytest.approx(c.s1 / c.n1 - c.s2 / c.n2)


def test_proportion_test_near_exact(spark, sf_dir):
    counts = {r.year: r for r in INF.success_counts(spark.read.parquet(f"{sf_dir}/survey_responses.parquet"),
                                                     "cappun", "FAVOR", ["year"]).collect()}
    for r in P.proportion_test(spark, sf_dir, p0=0.5).collect():
        n, s = counts[r.year].n, counts[r.year].s
        pmf = [math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + n * math.log(0.5))
               for k in range(n + 1)]
        up = sum(p for k, p in enumerate(pmf) if k > s)
        lo = sum(p for k, p in enumerate(pmf) if k < s)
        assert r.p_value == pytest.approx(min(1, 2 * min(up, lo)), abs=0.05)


def test_chisq_permutation_and_diff_bootstrap(spark, sf_dir):
    perm = {r.year: r for r in P.chisq_permutation_test(spark, sf_dir).collect()}
    chi = {r.year: r for r in INF.chisq_from_cells(
        INF.contingency(spark.read.parquet(f"{sf_dir}/survey_responses.parquet"), "partyid", "natspac", ["year"]),
        ["year"], correct=False).collect()}
    for y, r in perm.items():
        assert r.statistic == pytest.approx(chi[y].statistic)
        assert r.p_value == pytest.approx(chi[y].p_value, abs=0.1)
    boot = P.diff_ci_bootstrap(spark, sf_dir).collect()
    assert all(b.se > 0 for b in boot)


def test_benford_shares_sum_to_one(spark, sf_dir):
    out = P.benford_digits(spark, sf_dir)
    sums = out.groupBy("candidate").agg(F.sum("share").alias("s"), F.count(F.lit(1)).alias("k")).collect()
    assert all(r.k == 9 and r.s == pytest.approx(1.0) for r in sums)


def test_recoded_survey_folds_listed_labels_only(spark, odd_dir):
    before = {r.respondent_id: r for r in P._survey(spark, odd_dir).collect()}
    after = P.recoded_survey(spark, odd_dir).collect()
    assert len(after) == len(before)
    for r in after:
        old = before[r.respondent_id]
        for c, labels in P.RECODED_LABELS.items():
            assert r[c] == labels.get(old[c], old[c])
        assert (r.year, r.sex, r.natspac) == (old.year, old.sex, old.natspac)


def test_party_spending_views_sum_up(spark, sf_dir):
    rows = P.party_spending_views(spark, sf_dir).collect()
    shares, tests = {}, {}
    for r in rows:
        shares[r.year, r.question, r.party] = shares.get((r.year, r.question, r.party), 0) + r.share
        tests.setdefault((r.year, r.question), set()).add((r.statistic, r.df, r.p_value))
    assert {k[1] for k in tests} == {"natspac", "natarms"} and {k[2] for k in shares} <= {"D", "I", "R"}
    assert all(s == pytest.approx(1) for s in shares.values())
    assert all(len(t) == 1 for t in tests.values())


def test_counts_turn_back_into_respondents(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(REL, "COPIES_AT_ONCE", 7)
    counts = {tuple(r)[:4]: r.n for r in P.party_spending_views(spark, sf_dir).select("year", "question", "party", "answer", "n").collect()}
    got = {}
    for r in P.respondents_from_counts(spark, sf_dir).collect():
        got.setdefault(tuple(r)[:4], []).append(r.copy)
    assert {k: sorted(v) for k, v in got.items()} == {k: [*range(1, n + 1)] for k, n in counts.items() if n}


def test_combinations_match_nulls_only_where_listed(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 1), (None, None)], "x string, y int")
    assert df.where(REL.among(["x", "y"], [("a", 1), (None, 1)])).count() == 2
    assert df.where(~REL.among(["x", "y"], [("a", None)])).count() == 3 and df.where(REL.among(["x"], [])).count() == 0
