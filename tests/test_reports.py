import math

import pytest

from oracle import assert_matches, duck
from sparkmill.plans import reports as R

CASES = [
    ("repeat_avoidable_visitors", R.repeat_avoidable_visitors, R.REPEAT_AVOIDABLE_VISITORS_SQL),
    ("unexpected_claim_types", R.unexpected_claim_types, R.UNEXPECTED_CLAIM_TYPES_SQL),
    ("member_age_distribution", R.member_age_distribution, R.MEMBER_AGE_DISTRIBUTION_SQL),
    ("avoidable_age_distribution", R.avoidable_age_distribution, R.AVOIDABLE_AGE_DISTRIBUTION_SQL),
    ("own_provider_visits", R.own_provider_visits, R.OWN_PROVIDER_VISITS_SQL),
    ("heavy_users", R.heavy_users, R.HEAVY_USERS_SQL),
    ("avoidable_cost_by_year", R.avoidable_cost_by_year, R.AVOIDABLE_COST_BY_YEAR_SQL),
    ("top_avoidable_diagnoses", R.top_avoidable_diagnoses, R.TOP_AVOIDABLE_DIAGNOSES_SQL),
    ("top_avoidable_members", R.top_avoidable_members, R.TOP_AVOIDABLE_MEMBERS_SQL),
    ("member_claim_history", R.member_claim_history, R.MEMBER_CLAIM_HISTORY_SQL),
    ("cost_by_chronic_status", R.cost_by_chronic_status, R.COST_BY_CHRONIC_STATUS_SQL),
    ("members_by_chronic_status", R.members_by_chronic_status, R.MEMBERS_BY_CHRONIC_STATUS_SQL),
    ("ed_cost_by_condition", R.ed_cost_by_condition, R.ED_COST_BY_CONDITION_SQL),
    ("ed_visits_by_role", R.ed_visits_by_role, R.ED_VISITS_BY_ROLE_SQL),
    ("primary_share_by_condition", R.primary_share_by_condition, R.PRIMARY_SHARE_BY_CONDITION_SQL),
    ("secondary_ed_by_category", R.secondary_ed_by_category, R.SECONDARY_ED_BY_CATEGORY_SQL),
    ("claim_code_versions", R.claim_code_versions, R.CLAIM_CODE_VERSIONS_SQL),
    ("uncoded_claim_codes", R.uncoded_claim_codes, R.UNCODED_CLAIM_CODES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_report_jobs_match_sql(spark, sf_dir, odd_dir, name, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert assert_matches(job(spark, d), duck(d), sql, rel=1e-9, abs_tol=1e-6) > 0


@pytest.mark.parametrize("job", [R.ed_visits_by_role, R.primary_share_by_condition, R.ed_cost_by_condition])
def test_codes_without_a_condition_are_dropped_before_the_shuffle(spark, sf_dir, job):
    plan = job(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in plan.split("Window [", 1)[1]


def test_claims_profile_against_pandas(spark, sf_dir):
    import pandas as pd
    got = {r.column_name: r for r in R.claims_profile(spark, sf_dir).collect()}
    raw = pd.read_parquet(f"{sf_dir}/claim_history.parquet")
    assert set(got) == set(raw.columns)
    for name in ["approved_amt", "member_age", "claim_seq"]:
        s = raw[name].dropna()
        row = got[name]
        assert row.n_null == raw[name].isna().sum()
        assert row.n_distinct == s.nunique()
        assert math.isclose(row.q1, s.quantile(0.25), rel_tol=1e-9)
        assert math.isclose(row.median, s.median(), rel_tol=1e-9)
        assert math.isclose(row.mean, s.mean(), rel_tol=1e-9)
    assert got["mrn_alias"].min is None and got["mrn_alias"].n_distinct == raw["mrn_alias"].nunique()


def test_avoidable_by_category_keeps_thirteen(spark, sf_dir):
    out = R.avoidable_by_category(spark, sf_dir).collect()
    assert len(out) == 13
    assert [r.rank for r in out] == list(range(1, 14)) or sorted(r.rank for r in out) == list(range(1, 14))
    assert all(r.n_ed >= 0 for r in out)
