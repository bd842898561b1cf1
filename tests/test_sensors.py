import pytest
from pyspark.sql import functions as F

from oracle import assert_matches, duck
from sparkmill.operators import missing as M
from sparkmill.plans import sensors as P

CASES = [
    ("fill_reading_gaps", P.fill_reading_gaps, P.FILL_READING_GAPS_SQL),
    ("missing_dependence", P.missing_dependence, P.MISSING_DEPENDENCE_SQL),
    ("missing_by_column", P.missing_by_column, P.MISSING_BY_COLUMN_SQL),
    ("missing_by_row", P.missing_by_row, P.MISSING_BY_ROW_SQL),
    ("missing_column_table", P.missing_column_table, P.MISSING_COLUMN_TABLE_SQL),
    ("missing_row_table", P.missing_row_table, P.MISSING_ROW_TABLE_SQL),
    ("missing_runs", P.missing_runs, P.MISSING_RUNS_SQL),
    ("missing_spans", P.missing_spans, P.MISSING_SPANS_SQL),
    ("missing_patterns", P.missing_patterns, P.MISSING_PATTERNS_SQL),
    ("missing_by_factor", P.missing_by_factor, P.MISSING_BY_FACTOR_SQL),
    ("bind_shadow", P.bind_shadow, P.BIND_SHADOW_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_sensor_jobs_match_sql(spark, sf_dir, odd_dir, name, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert assert_matches(job(spark, d), duck(d), sql, rel=1e-9, abs_tol=1e-9) > 0


def test_readings_profile(spark, sf_dir):
    got = P.readings_profile(spark, sf_dir).drop("data_type")
    assert assert_matches(got, duck(sf_dir), P.READINGS_PROFILE_SQL, rel=1e-9, abs_tol=1e-9) == 12


def test_best_worst_models(spark, sf_dir):
    out = P.best_worst_models(spark, sf_dir)
    lists = {r.list: set() for r in out.select("list").distinct().collect()}
    for r in out.select("list", "station_id").distinct().collect():
        lists[r.list].add(r.station_id)
    assert set(lists) == {"best", "worst"} and all(len(v) <= 4 for v in lists.values())
    fits = {r.station_id: r.r_squared for r in P.model_fit_stats(spark, sf_dir).collect() if r.r_squared is not None}
    ranked = sorted(fits, key=lambda s: (-fits[s], s))
    assert lists["best"] == set(ranked[:4])
    r = out.first()
    assert r.fitted + r.residual == pytest.approx(r.sea_temp_c)


def test_missing_runs_example(spark):
    rows = [(1, "s", 1, 1.0), (2, "s", 2, None), (3, "s", 3, float("nan")), (4, "s", 4, 4.0)]
    df = spark.createDataFrame(rows, "reading_id long, station_id string, t long, v double")
    out = M.missing_runs(df, "v", ["station_id"], ["t", "reading_id"], F.floor(F.col("t") / 2))
    got = [(r.run, r.run_type, r.run_length) for r in out.orderBy("run").collect()]
    assert got == [(1, "complete", 1), (2, "missing", 2), (3, "complete", 1)]


def test_missing_clusters_cover_every_reading(spark, sf_dir):
    out = P.missing_clusters(spark, sf_dir)
    n = spark.read.parquet(f"{sf_dir}/sensor_readings.parquet").count()
    assert out.count() == n
    same = out.groupBy("missing_columns").agg(F.count_distinct("cluster").alias("k")).filter("k > 1").count()
    assert same == 0


EXTRA_CASES = [
    ("shadow_matrix", P.shadow_matrix, P.SHADOW_MATRIX_SQL),
    ("missing_totals", P.missing_totals, P.MISSING_TOTALS_SQL),
    ("missing_map", P.missing_map, P.MISSING_MAP_SQL),
    ("model_augment", P.model_augment, P.MODEL_AUGMENT_SQL),
]


@pytest.mark.parametrize("name,job,sql", EXTRA_CASES, ids=[c[0] for c in EXTRA_CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_missing_views_match_sql(spark, sf_dir, odd_dir, name, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert assert_matches(job(spark, d), duck(d), sql, rel=1e-9, abs_tol=1e-9) > 0


def _complete_model_rows(spark, d):
    import numpy as np

    pdf = P._model_rows(spark, d).select("station_id", "reading_id", "sea_temp_c", *P.MULTI_PREDICTORS).toPandas()
    pdf = pdf.dropna()
    return np, pdf


def test_multiple_ols_against_lstsq(spark, sf_dir):
    """Brute force: numpy least squares per station on the same complete rows."""
    np, pdf = _complete_model_rows(spark, sf_dir)
    got = {(r.station_id, r.term): r for r in P.multiple_ols(spark, sf_dir).collect()}
    for station, g in pdf.groupby("station_id"):
        x = np.column_stack([np.ones(len(g)), g[P.MULTI_PREDICTORS].to_numpy(float)])
        b, *_ = np.linalg.lstsq(x, g.sea_temp_c.to_numpy(float), rcond=None)
        for term, est in zip(["(Intercept)", *P.MULTI_PREDICTORS], b):
            assert got[(station, term)].estimate == pytest.approx(est, rel=1e-6, abs=1e-8)


def test_cross_validate_against_numpy(spark, sf_dir):
    """Brute force: refit each station on the other folds with numpy and score the held-out fold."""
    from sparkmill.operators import sampling as S

    np, _ = _complete_model_rows(spark, sf_dir)
    rows = P._model_rows(spark, sf_dir)
    for c in ["sea_temp_c", *P.MULTI_PREDICTORS]:
        rows = rows.filter(F.col(c).isNotNull())
    ranked = S.random_rank(rows, "reading_id", 42, "__rank", by=["station_id"])
    pdf = ranked.withColumn("fold", (F.pmod(F.col("__rank") - 1, F.lit(5)) + 1).cast("int")) \
        .select("station_id", "fold", "sea_temp_c", *P.MULTI_PREDICTORS).toPandas()
    got = {(r.station_id, r.fold): r for r in P.cross_validate(spark, sf_dir).collect()}
    for station, g in pdf.groupby("station_id"):
        errors = []
        for fold in range(1, 6):
            tr, te = g[g.fold != fold], g[g.fold == fold]
            xt = np.column_stack([np.ones(len(tr)), tr[P.MULTI_PREDICTORS].to_numpy(float)])
            b, *_ = np.linalg.lstsq(xt, tr.sea_temp_c.to_numpy(float), rcond=None)
            xe = np.column_stack([np.ones(len(te)), te[P.MULTI_PREDICTORS].to_numpy(float)])
            e = te.sea_temp_c.to_numpy(float) - xe @ b
            errors.append(e)
            assert got[(station, str(fold))].mae == pytest.approx(np.abs(e).mean(), rel=1e-6)
        all_e = np.concatenate(errors)
        assert got[(station, "all")].n == len(g)
        assert got[(station, "all")].rmse == pytest.approx(np.sqrt((all_e ** 2).mean()), rel=1e-6)


def test_regression_metrics_in_sample(spark, sf_dir):
    np, pdf = _complete_model_rows(spark, sf_dir)
    got = {r.station_id: r for r in P.regression_metrics(spark, sf_dir).collect()}
    for station, g in pdf.groupby("station_id"):
        x = np.column_stack([np.ones(len(g)), g[P.MULTI_PREDICTORS].to_numpy(float)])
        y = g.sea_temp_c.to_numpy(float)
        b, *_ = np.linalg.lstsq(x, y, rcond=None)
        assert got[station].n == len(g)
        assert got[station].mae == pytest.approx(np.abs(y - x @ b).mean(), rel=1e-6)
