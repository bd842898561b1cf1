import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import assert_matches, duck
from sparkmill.operators import forecast as FC
from sparkmill.plans import demand as P

CASES = [
    ("weekly_demand_series", P.weekly_demand_series, P.WEEKLY_DEMAND_SERIES_SQL),
    ("regional_total_series", P.regional_total_series, P.REGIONAL_TOTAL_SERIES_SQL),
    ("event_indicators", P.event_indicators, P.EVENT_INDICATORS_SQL),
    ("price_elasticity", P.price_elasticity, P.PRICE_ELASTICITY_SQL),
    ("time_split", P.time_split, P.TIME_SPLIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_demand_jobs_match_sql(spark, sf_dir, odd_dir, name, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert assert_matches(job(spark, d), duck(d), sql, rel=1e-9, abs_tol=1e-9) > 0


def test_restatements_merge_in_any_order(spark):
    rows = [(1, dt.date(2014, 1, 19), 10, dt.datetime(2014, 2, 1)), (1, dt.date(2014, 1, 19), 12, dt.datetime(2014, 3, 1)),
            (1, dt.date(2014, 1, 26), 5, dt.datetime(2014, 2, 1)), (1, dt.date(2014, 1, 26), 7, dt.datetime(2014, 2, 1))]
    df = spark.createDataFrame(rows, "series_id long, week date, units long, recorded_at timestamp")

    def merged(*batches):
        current = df.limit(0)
        for batch in batches:
            current = FC.latest_versions(current.unionByName(batch), ["series_id", "week"], "recorded_at", "units")
        return current

    first = merged(df.filter("units < 11"), df.filter("units >= 11"))
    second = merged(df.filter("units >= 11"), df)
    want = {(dt.date(2014, 1, 19), 12), (dt.date(2014, 1, 26), 7)}
    assert {(r.week, r.units) for r in first.collect()} == want
    assert {(r.week, r.units) for r in second.collect()} == want


def _regression_by_numpy(spark, d):
    """Brute force: numpy least squares per series on the collected training rows."""
    series = P.series_rows(spark, d)
    ind = P._indicators(spark, d)
    rows = P._training(series.join(ind, ["region", "week"], "left")).toPandas()
    out = {}
    for sid, g in rows.groupby("series_id"):
        cols = [np.ones(len(g))]
        names = ["b_intercept"]
        for c in P.PREDICTORS:
            v = g[c].to_numpy(dtype=float)
            if np.ptp(v) > 0:
                cols.append(v)
                names.append(f"b_{c}")
        x = np.column_stack(cols)
        beta, *_ = np.linalg.lstsq(x, g["log_units"].to_numpy(dtype=float), rcond=None)
        out[sid] = dict(zip(names, beta))
    return out


def test_demand_regression_against_numpy(spark, sf_dir):
    want = _regression_by_numpy(spark, sf_dir)
    got = P.demand_regression(spark, sf_dir).dropDuplicates(["series_id"]).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r.series_id]
        for name in ["b_intercept", "b_log_price", "b_holiday", "b_promotion"]:
            if name in w:
                assert getattr(r, name) == pytest.approx(w[name], rel=1e-6, abs=1e-8)
            else:
                assert getattr(r, name) is None


def test_forecasts_and_accuracy(spark, sf_dir):
    reg = P.regression_forecast(spark, sf_dir)
    assert reg.filter(F.col("week") < F.lit(P.VALIDATION_START)).count() == 0
    acc = P.forecast_accuracy(spark, sf_dir).collect()
    pdf = reg.toPandas().dropna(subset=["actual"])
    for r in acc:
        g = pdf[pdf.series_id == r.series_id]
        assert r.n == len(g)
        assert r.mae == pytest.approx(np.mean(np.abs(g.actual - g.forecast)))
    bu = P.bottom_up_forecast(spark, sf_dir).agg(F.sum("forecast")).first()[0]
    assert bu == pytest.approx(reg.agg(F.sum("forecast")).first()[0])
    # Brute force of the two share rules from the regional totals.
    totals = P.regional_total_series(spark, sf_dir).toPandas()
    totals = totals[totals.week < P.VALIDATION_START]
    region = totals[totals["product"] == "all"][["region", "week", "units"]].rename(columns={"units": "total"})
    child = totals[totals["product"] != "all"].merge(region, on=["region", "week"])
    child = child[child.units.notna() & (child.total > 0)]
    shares = {}
    for (reg_name, prod), g in child.groupby(["region", "product"]):
        shares[(reg_name, prod)] = ((g.units / g.total).mean(), g.units.mean() / g.total.mean())
    parent = {(r.region, r.week): r.forecast for r in P.bottom_up_forecast(spark, sf_dir).collect()}
    rows = P.top_down_forecast(spark, sf_dir).collect()
    assert len(rows) == sum(1 for (rg, _w) in parent for (r2, _p) in shares if r2 == rg)
    for r in rows:
        mos, som = shares[(r.region, r.product)]
        assert r.forecast_mean_of_shares == pytest.approx(parent[(r.region, r.week)] * mos, rel=1e-9)
        assert r.forecast_share_of_means == pytest.approx(parent[(r.region, r.week)] * som, rel=1e-9)


def test_top_down_shares_example(spark):
    rows = [("r", "c", 1, 1, 2), ("r", "c", 2, 9, 10)]
    df = spark.createDataFrame(rows, "region string, product string, week int, units long, total long")
    got = FC.top_down_shares(df, ["region"], "product", "week", "units", "total").first()
    assert got.mean_of_shares == pytest.approx(0.7)
    assert got.share_of_means == pytest.approx(10 / 12)


def test_arima_forecast_shape(spark, sf_dir):
    out = P.arima_forecast(spark, sf_dir)
    n_series = spark.read.parquet(f"{sf_dir}/weekly_demand.parquet").select("series_id").distinct().count()
    assert out.count() == n_series * P.HORIZON
    bad = out.filter((F.col("lo95") > F.col("lo80")) | (F.col("lo80") > F.col("forecast")) |
                     (F.col("forecast") > F.col("hi80")) | (F.col("hi80") > F.col("hi95"))).count()
    assert bad == 0
    ens = P.ensemble_forecast(spark, sf_dir)
    assert ens.filter((F.col("n_models") < 1) | (F.col("n_models") > 3)).count() == 0
    reg_weeks = P.regression_forecast(spark, sf_dir).select("series_id", "week")
    assert ens.join(reg_weeks, ["series_id", "week"]).filter(F.col("n_models") != 3).count() == 0


def test_auto_arima_matches_forecast_models(spark, sf_dir):
    chosen = {r.series_id: r.model for r in P.auto_arima(spark, sf_dir).collect()}
    used = {r.series_id: r.model for r in P.arima_forecast(spark, sf_dir).select("series_id", "model")
            .distinct().collect()}
    assert chosen == used and all(m.startswith("ARIMA") for m in chosen.values())


def test_a_five_week_series_is_forecast_by_its_mean(spark):
    import datetime

    from sparkmill.operators.forecast import arima_forecasts

    start = datetime.date(2018, 1, 7)
    rows = [(1, start + datetime.timedelta(weeks=k), float(v)) for k, v in enumerate([10, 12, 14, 12, 12])]
    got = arima_forecasts(spark.createDataFrame(rows, "series_id long, week date, units double"), "series_id", "week", "units",
                          horizon=3).collect()
    assert [r.forecast for r in got] == [12.0] * 3 and all(r.lo95 < 12 < r.hi95 for r in got)


def test_event_effects_match_separate_fits(spark, sf_dir):
    series = P._training(P.series_rows(spark, sf_dir)).toPandas()
    events = spark.read.parquet(f"{sf_dir}/promo_calendar.parquet").toPandas().drop_duplicates()
    got = {(r.series_id, r.event_kind, r.event_name): r for r in P.event_effects(spark, sf_dir).collect()}
    seen = 0
    for s, rows in series.groupby("series_id"):
        week = pd.to_datetime(rows.week)
        for (kind, name), dates in events.groupby(["event_kind", "event_name"]):
            own = dates if kind == "holiday" else dates[dates.region.isna() | (dates.region == rows.region.iloc[0])]
            hit = np.any([(pd.Timestamp(d) >= week) & (pd.Timestamp(d) < week + pd.Timedelta(days=7)) for d in own.event_date] or
                         [np.zeros(len(rows), bool)], axis=0)
            if not hit.any():
                assert (s, kind, name) not in got
                continue
            seen += 1
            r = got[s, kind, name]
            x = np.column_stack([np.ones(len(rows)), rows.log_price, hit])
            assert (r.n, r.n_weeks) == (len(rows), hit.sum())
            if np.linalg.matrix_rank(x) < 3:
                continue
            b, sse, *_ = np.linalg.lstsq(x, rows.log_units, rcond=None)
            error = np.sqrt(sse[0] / (len(rows) - 3) * np.linalg.inv(x.T @ x)[2, 2])
            assert (r.estimate, r.std_error, r.statistic) == pytest.approx((b[2], error, b[2] / error), rel=1e-6)
            assert 0 <= r.p_value <= 1
    assert seen == len(got) > 0


def test_outlook_follows_recent_sales(spark, sf_dir):
    got = P.demand_outlook(spark, sf_dir).toPandas()
    series = P.series_rows(spark, sf_dir).toPandas()
    assert len(got) == 22 * series.series_id.nunique() and str(got.week.min()) == "2017-06-04" and str(got.week.max()) == "2017-10-29"
    recent = series[series.week > dt.date(2016, 5, 29)].groupby("series_id").units.mean()
    sold = series.groupby("series_id").units.count()
    ratio = (got.groupby("series_id").forecast.mean() / recent)[sold >= 52]
    assert np.isfinite(got.forecast.dropna()).all() and ratio.between(0.5, 2).mean() >= 0.9
    best = {r.series_id: r.method for r in P.forecast_comparison(spark, sf_dir).where("best").collect()}
    assert {r.series_id: r.method for r in got.itertuples() if r.method} == best
