"""Weekly demand jobs: valid series, totals, event indicators, regression and ARIMA forecasts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmill.operators import forecast as FC
from sparkmill.operators import regression as REG
from sparkmill.operators.relational import checked_broadcast
from sparkmill.session import new_table_path
from sparkmill.sources.stored import StoredTable
from sparkmill.sources.tables import materialize, read_table

# The weekly calendar of the sales series: Sundays from its first week, 176 weeks.
FIRST_WEEK = dt.date(2014, 1, 19)
N_WEEKS = 176
# Weeks from this date on are held out for validation (the last 22 weeks).
VALIDATION_START = dt.date(2017, 1, 1)
HORIZON = 22

PREDICTORS = ["log_price", "holiday", "promotion"]
METHODS = ["regression", "arima", "residual_arima", "ensemble"]


def _calendar(spark: SparkSession) -> DataFrame:
    return FC.week_calendar(spark, FIRST_WEEK, N_WEEKS)


def series_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid weekly series (latest recording per series and week), on the full calendar; not written."""
    return _full_series(read_table(spark, data_dir, "weekly_demand"))


def _full_series(raw: DataFrame) -> DataFrame:
    latest = FC.latest_versions(raw, ["series_id", "week"], "recorded_at", "units")
    attrs = FC.latest_versions(raw.select("series_id", "region", "product", "recorded_at", "week"),
                               ["series_id"], "recorded_at", "week").select("series_id", "region", "product")
    laid = FC.lay_on_calendar(latest.select("series_id", "week", "units", "price", "recorded_at"), attrs,
                              _calendar(raw.sparkSession), "series_id")
    return laid.select("series_id", "region", "product", "week", "units", "price", "recorded_at")


def update_demand(table: StoredTable, batch: str, rows: DataFrame) -> bool:
    """Merge newly recorded and restated weeks into the stored sales table; only the months they belong to are rewritten."""
    return table.upsert(batch, rows, F.date_format("week", "yyyy-MM"),
                        lambda both: FC.latest_versions(both, ["series_id", "week"], "recorded_at", "units"))


def weekly_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the sales table up to date and lay its series on the full calendar.

    What was recorded in the latest month arrives as a batch of its own, after everything before it.
    """
    raw = read_table(spark, data_dir, "weekly_demand")
    table = StoredTable.create(spark, new_table_path(spark, "weekly_demand"), raw.schema)
    latest = raw.agg(F.date_trunc("month", F.max("recorded_at"))).first()[0]
    update_demand(table, "history", raw.where(F.col("recorded_at") < F.lit(latest)))
    update_demand(table, "latest month", raw.where(F.col("recorded_at") >= F.lit(latest)))
    return materialize(_full_series(table.read()), "weekly_demand_series")


def _totals(series: DataFrame) -> DataFrame:
    tiers = F.explode(F.array(F.col("product"), F.lit("all"))).alias("product")
    return series.select("region", tiers, "week", "units").groupBy("region", "product", "week").agg(
        F.sum("units").cast("bigint").alias("units"), F.count("units").alias("n_series"))


def regional_total_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _totals(series_rows(spark, data_dir))


def _regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weekly_demand").select("region").distinct()


def _indicators(spark: SparkSession, data_dir: str, weeks: int = N_WEEKS) -> DataFrame:
    events = read_table(spark, data_dir, "promo_calendar")
    return FC.event_week_indicators(events, _regions(spark, data_dir), FC.week_calendar(spark, FIRST_WEEK, weeks), FIRST_WEEK)


def event_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return _indicators(spark, data_dir)


def _training(series: DataFrame, until: dt.date = VALIDATION_START) -> DataFrame:
    return series.filter((F.col("week") < F.lit(until)) & (F.col("units") > 0) & (F.col("price") > 0)) \
        .withColumn("log_units", F.log(F.col("units").cast("double"))) \
        .withColumn("log_price", F.log(F.col("price")))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, slope of log units on log price over the training weeks."""
    train = _training(series_rows(spark, data_dir))
    g = train.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("log_units", "log_price").alias("__slope"),
        F.regr_intercept("log_units", "log_price").alias("__icpt"), F.regr_sxx("log_units", "log_price").alias("__sxx"))
    ok = (F.col("n") >= 3) & (F.col("__sxx") > 0)
    return g.select("series_id", "n", F.when(ok, F.col("__icpt")).alias("intercept"),
                    F.when(ok, F.col("__slope")).alias("elasticity"))


def event_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each named holiday or promotion shifts the demand of every series it reaches, and how surely."""
    weeks = FC.event_weeks(read_table(spark, data_dir, "promo_calendar"), _regions(spark, data_dir), FIRST_WEEK)
    return FC.event_effects(_training(series_rows(spark, data_dir)), weeks, "series_id", "log_units", "log_price")


def _regression_inputs(spark: SparkSession, data_dir: str):
    series = series_rows(spark, data_dir)
    ind = _indicators(spark, data_dir)
    with_ind = series.join(ind, ["region", "week"], "left")
    return series, with_ind


def _fits(train: DataFrame) -> DataFrame:
    return REG.fit_ols(train, "log_units", PREDICTORS, ["series_id"])


def demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series OLS of log units on log price and event indicators, with dated residuals."""
    _, with_ind = _regression_inputs(spark, data_dir)
    train = _training(with_ind)
    fits = _fits(train)
    fitted = REG.predict_linear(train, fits, PREDICTORS, ["series_id"])
    out = fitted.join(fits.select("series_id", "b_intercept", *[f"b_{x}" for x in PREDICTORS]), "series_id")
    return out.select("series_id", "week", "fitted", (F.col("log_units") - F.col("fitted")).alias("residual"),
                      "b_intercept", "b_log_price", "b_holiday", "b_promotion")


def _regression_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    _, with_ind = _regression_inputs(spark, data_dir)
    fits = _fits(_training(with_ind))
    valid = with_ind.filter((F.col("week") >= F.lit(VALIDATION_START)) & (F.col("price") > 0)) \
        .withColumn("log_price", F.log("price"))
    pred = REG.predict_linear(valid, fits, PREDICTORS, ["series_id"], "__lp")
    return pred.select("series_id", "region", "product", "week", F.exp("__lp").alias("forecast"),
                       F.col("units").alias("actual"))


def regression_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation-week forecasts from known prices and indicators (no bias correction)."""
    return _regression_forecast(spark, data_dir).select("series_id", "week", "forecast", "actual")


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.forecast_accuracy(_regression_forecast(spark, data_dir), ["series_id"])


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series automatic ARIMA of weekly units on the training weeks, 22 weeks ahead with intervals."""
    series = series_rows(spark, data_dir)
    history = series.filter(F.col("week") < F.lit(VALIDATION_START)).withColumn("units", F.col("units").cast("double"))
    fc = FC.arima_forecasts(history, "series_id", "week", "units", HORIZON)
    actual = series.select("series_id", "week", F.col("units").alias("actual"))
    return fc.join(actual, ["series_id", "week"], "left")


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series week marked 'train' before the validation start date and 'validate' from it on."""
    series = series_rows(spark, data_dir)
    split = F.when(F.col("week") < F.lit(VALIDATION_START), F.lit("train")).otherwise(F.lit("validate"))
    return series.select("series_id", "week", "units", split.alias("split"))


def auto_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ARIMA model chosen for each series on its training weeks (orders and drift, as text)."""
    series = series_rows(spark, data_dir)
    history = series.filter(F.col("week") < F.lit(VALIDATION_START)).withColumn("units", F.col("units").cast("double"))
    fc = FC.arima_forecasts(history, "series_id", "week", "units", 1)
    return fc.select("series_id", "model")


def residual_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression forecast times exp of an ARIMA forecast of the regression's log residuals."""
    resid = demand_regression(spark, data_dir).select("series_id", "week", "residual")
    series = series_rows(spark, data_dir).filter(F.col("week") < F.lit(VALIDATION_START)).select("series_id", "week")
    history = series.join(resid, ["series_id", "week"], "left")
    fc = FC.arima_forecasts(history, "series_id", "week", "residual", HORIZON)
    reg = _regression_forecast(spark, data_dir)
    out = reg.join(fc.select("series_id", "week", F.col("forecast").alias("__r")), ["series_id", "week"])
    return out.select("series_id", "week", (F.col("forecast") * F.exp("__r")).alias("forecast"),
                      F.col("forecast").alias("regression_forecast"), F.exp("__r").alias("residual_factor"),
                      "actual")


def ensemble_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight mean of the regression, ARIMA and residual-ARIMA forecasts per series and week.

    ``forecast`` is null where one of the three is missing; ``n_models`` tells how many there are.
    """
    reg = regression_forecast(spark, data_dir).select("series_id", "week", "forecast", "actual")
    ari = arima_forecast(spark, data_dir).select("series_id", "week", "forecast", "actual")
    res = residual_arima_forecast(spark, data_dir).select("series_id", "week", "forecast", "actual")
    tagged = reg.withColumn("model", F.lit("regression")).unionByName(ari.withColumn("model", F.lit("arima"))) \
        .unionByName(res.withColumn("model", F.lit("residual_arima")))
    return tagged.groupBy("series_id", "week").agg(
        F.when(F.count("forecast") == 3, F.avg("forecast")).alias("forecast"), F.count("forecast").alias("n_models"),
        F.max("actual").alias("actual"))


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of every forecasting method per series on the same validation weeks, with the best one marked.

    Only weeks with sales and a forecast from all three single methods are scored.
    """
    key = ["series_id", "week"]
    reg = regression_forecast(spark, data_dir).select(*key, F.col("forecast").alias("regression"), "actual")
    ari = arima_forecast(spark, data_dir).select(*key, F.col("forecast").alias("arima"))
    res = residual_arima_forecast(spark, data_dir).select(*key, F.col("forecast").alias("residual_arima"))
    single = METHODS[:3]
    weeks = reg.join(ari, key).join(res, key).where("actual > 0").dropna(subset=single)
    weeks = weeks.withColumn("ensemble", (F.col(single[0]) + F.col(single[1]) + F.col(single[2])) / 3)
    error = F.abs(F.col("actual") - F.col("forecast"))
    scores = weeks.select("series_id", "actual", F.inline(F.array(*[
        F.struct(F.lit(m).alias("method"), F.col(m).alias("forecast")) for m in METHODS]))) \
        .groupBy("series_id", "method").agg(F.count(F.lit(1)).alias("n"), F.avg(error).alias("mae"),
                                            (100 * F.avg(error / F.col("actual"))).alias("mape"))
    series = read_table(spark, data_dir, "weekly_demand").select("series_id").distinct()
    every = series.select("series_id", F.explode(F.array(*[F.lit(m) for m in METHODS])).alias("method"))
    first = F.row_number().over(Window.partitionBy("series_id").orderBy(F.col("mape").asc_nulls_last(), "method")) == 1
    return every.join(scores, ["series_id", "method"], "left").select(
        "series_id", "method", F.coalesce("n", F.lit(0)).alias("n"), "mae", "mape",
        (first & F.col("mape").isNotNull()).alias("best"))


def demand_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every series for the weeks after the data end, by the method that proved best for it, fitted to all weeks.

    The latest price is taken to last, and coming events are those of the calendar.
    """
    key, end = ["series_id", "week"], FIRST_WEEK + dt.timedelta(7 * N_WEEKS)
    best = forecast_comparison(spark, data_dir).where("best").select("series_id", "method")
    best = checked_broadcast(materialize(best, "best_methods"))
    series = materialize(series_rows(spark, data_dir), "series")
    indicators = _indicators(spark, data_dir, N_WEEKS + HORIZON)
    latest = series.groupBy("series_id", "region").agg(F.max_by("price", F.when(F.col("price") > 0, F.col("week"))).alias("price"))
    future = latest.crossJoin(F.broadcast(FC.week_calendar(spark, end, HORIZON)))

    train = _training(series.join(indicators, ["region", "week"], "left"), end)
    fits = materialize(_fits(train), "demand_fits")
    coming = future.join(indicators, ["region", "week"], "left").withColumn("log_price", F.log("price"))
    regression = REG.predict_linear(coming, fits, PREDICTORS, ["series_id"], "lp").select(*key, F.exp("lp").alias("regression"))
    residuals = REG.predict_linear(train, fits, PREDICTORS, ["series_id"]).select(
        *key, (F.col("log_units") - F.col("fitted")).alias("residual"))
    history = series.select(*key, F.col("units").cast("double").alias("units")).join(residuals, key, "left")
    # A series needs its own method's models only; the ensemble needs both.
    history = history.join(best, "series_id").withColumn("only", F.regexp_replace("method", "ensemble", ""))
    arima, factor = (FC.arima_forecasts(history.where(F.col("only").isin("", name)), "series_id", "week", value, HORIZON)
                     .select(*key, F.col("forecast").alias(name))
                     for name, value in (("arima", "units"), ("residual_arima", "residual")))
    found = future.join(best, "series_id", "left").join(regression, key, "left").join(arima, key, "left").join(factor, key, "left")
    found = found.withColumn("residual_arima", F.col("regression") * F.exp("residual_arima"))
    found = found.withColumn("ensemble", (F.col("regression") + F.col("arima") + F.col("residual_arima")) / 3)
    forecast = reduce(lambda c, m: c.when(F.col("method") == m, F.col(m)), METHODS, F)
    return found.select(*key, "method", "price", F.when(F.abs(forecast) < float("inf"), forecast).alias("forecast"))


def _bottom_up(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = _regression_forecast(spark, data_dir)
    return reg.groupBy("region", "week").agg(F.sum("forecast").alias("forecast"),
                                             F.count(F.lit(1)).alias("n_series"))


def bottom_up_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bottom_up(spark, data_dir)


def top_down_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each region's forecast to its product tiers by historical shares (two rules)."""
    totals = _totals(series_rows(spark, data_dir)).filter(F.col("week") < F.lit(VALIDATION_START))
    region_total = totals.filter(F.col("product") == "all").select("region", "week", F.col("units").alias("__total"))
    child = totals.filter(F.col("product") != "all").join(region_total, ["region", "week"])
    shares = FC.top_down_shares(child, ["region"], "product", "week", "units", "__total")
    parent = _bottom_up(spark, data_dir)
    out = parent.join(shares, "region")
    return out.select("region", "product", "week",
                      (F.col("forecast") * F.col("mean_of_shares")).alias("forecast_mean_of_shares"),
                      (F.col("forecast") * F.col("share_of_means")).alias("forecast_share_of_means"))


# ---------------------------------------------------------------- DuckDB statements of the same results

SERIES_CTE = """
latest AS (
  SELECT series_id, week, arg_max(units, (recorded_at, coalesce(units, -9223372036854775807))) AS units,
    arg_max(price, (recorded_at, coalesce(units, -9223372036854775807))) AS price, max(recorded_at) AS recorded_at
  FROM weekly_demand GROUP BY ALL),
attrs AS (SELECT series_id, arg_max(region, (recorded_at, week)) AS region, arg_max(product, (recorded_at, week))
          AS product FROM weekly_demand GROUP BY series_id),
cal AS (SELECT CAST(DATE '2014-01-19' + INTERVAL (7 * i) DAY AS DATE) AS week FROM range(176) t(i)),
series AS (
  SELECT a.series_id, a.region, a.product, c.week, l.units, l.price, l.recorded_at
  FROM attrs a CROSS JOIN cal c LEFT JOIN latest l ON l.series_id = a.series_id AND l.week = c.week)"""

WEEKLY_DEMAND_SERIES_SQL = "WITH " + SERIES_CTE + " SELECT * FROM series"

REGIONAL_TOTAL_SERIES_SQL = "WITH " + SERIES_CTE + """
SELECT region, product, week, sum(units)::BIGINT AS units, count(units) AS n_series FROM (
  SELECT region, product, week, units FROM series UNION ALL SELECT region, 'all', week, units FROM series)
GROUP BY ALL"""

IND_CTE = """
cal AS (SELECT CAST(DATE '2014-01-19' + INTERVAL (7 * i) DAY AS DATE) AS week FROM range(176) t(i)),
regions AS (SELECT DISTINCT region FROM weekly_demand),
ind AS (
  SELECT r.region, c.week,
    CASE WHEN EXISTS (SELECT 1 FROM promo_calendar p WHERE p.event_kind = 'holiday'
                      AND p.event_date BETWEEN c.week AND c.week + 6) THEN 1 ELSE 0 END AS holiday,
    CASE WHEN EXISTS (SELECT 1 FROM promo_calendar p WHERE p.event_kind = 'promotion'
                      AND (p.region IS NULL OR p.region = r.region)
                      AND p.event_date BETWEEN c.week AND c.week + 6) THEN 1 ELSE 0 END AS promotion
  FROM regions r CROSS JOIN cal c)"""

EVENT_INDICATORS_SQL = "WITH " + IND_CTE + " SELECT region, week, holiday, promotion FROM ind"

PRICE_ELASTICITY_SQL = "WITH " + SERIES_CTE + """,
t AS (SELECT series_id, ln(units) AS y, ln(price) AS x FROM series
      WHERE week < DATE '2017-01-01' AND units > 0 AND price > 0)
SELECT series_id, count(*) AS n,
  CASE WHEN count(*) >= 3 AND regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN count(*) >= 3 AND regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS elasticity
FROM t GROUP BY series_id"""

BOTTOM_UP_INPUT_CTE = SERIES_CTE

TIME_SPLIT_SQL = "WITH " + SERIES_CTE + """
SELECT series_id, week, units, CASE WHEN week < DATE '2017-01-01' THEN 'train' ELSE 'validate' END AS split
FROM series"""
