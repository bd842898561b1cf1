"""Weekly demand: series maintenance, calendars, indicators, regression and ARIMA forecasts, hierarchies.

Series are long tables ``(series keys, week, value)``; every operator works
on all series at once.  Regression forecasts are aggregations plus a join;
ARIMA runs per series in a grouped Arrow function.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmill.functions.distributions import t_p_value
from sparkmill.operators import arima as A
from sparkmill.operators.relational import checked_broadcast, spread_groups


def week_calendar(spark, start: dt.date, weeks: int) -> DataFrame:
    """One row per week start: ``start`` and every 7 days after, ``weeks`` rows (a bounded literal range)."""
    return spark.range(weeks).select(F.date_add(F.lit(start), (F.col("id") * 7).cast("int")).alias("week"))


def latest_versions(rows: DataFrame, keys: Sequence[str], version: str, tie: str) -> DataFrame:
    """Per key, the row with the latest ``version``; ties keep the larger ``tie``.

    Taking a maximum is associative, commutative and idempotent, so applying
    batches in any order, or one batch twice, gives the same table: this is
    the merge rule for restated rows.
    """
    payload = [c for c in rows.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(F.col(version), F.col(tie)))
    return rows.groupBy(*keys).agg(best.alias("__row")).select(*keys, "__row.*")


def lay_on_calendar(values: DataFrame, series: DataFrame, calendar: DataFrame, key: str, week: str = "week"
                    ) -> DataFrame:
    """Every series on every calendar week; weeks without a value keep NULL measures.

    ``series`` holds one row per series with its attributes; the calendar is
    a small literal table, broadcast into the product.
    """
    grid = series.crossJoin(F.broadcast(calendar))
    measures = values.drop(*[c for c in series.columns if c != key])
    return grid.join(measures, [key, week], "left")


def event_weeks(events: DataFrame, regions: DataFrame, start: dt.date, regional: Sequence[str] = ("promotion",)) -> DataFrame:
    """The weeks of each named event in every region it reaches: ``region``, ``week``, ``event_kind``, ``event_name``.

    Kinds in ``regional`` reach only their own region, or all if the event's region is NULL; other kinds reach all.
    """
    week = F.date_add(F.lit(start), (F.floor(F.datediff("event_date", F.lit(start)) / 7) * 7).cast("int"))
    named = events.select("event_kind", "event_name", F.col("region").alias("own"), week.alias("week")).distinct()
    reaches = ~F.col("event_kind").isin(list(regional)) | F.col("own").isNull() | (F.col("own") == F.col("region"))
    return regions.join(checked_broadcast(named), reaches).select("region", "week", "event_kind", "event_name").distinct()


def event_effects(rows: DataFrame, weeks: DataFrame, key: str, y: str, x: str) -> DataFrame:
    """Per series and event, the effect of the event's weeks on ``y`` beside that of ``x``, with its t test.

    Each is a least-squares fit of its own on an intercept, ``x`` and a 0/1 indicator.  The sums of a series are taken
    once, and each event only adds the sums over its weeks.  A constant ``x`` is left out; the estimate is null where
    the indicator depends linearly on the other terms.
    """
    whole = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
                                  F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"))
    centred = rows.join(whole, key).withColumn("dx", F.col(x) - F.col("mx")).withColumn("dy", F.col(y) - F.col("my"))
    event = ["event_kind", "event_name"]
    found = centred.join(checked_broadcast(weeks), ["region", "week"]).groupBy(key, *event, "n", "sxx", "syy", "sxy").agg(
        F.count(F.lit(1)).alias("n_weeks"), F.sum("dx").alias("sdx"), F.sum("dy").alias("sdy"))
    n, sxx = F.col("n"), F.col("sxx")
    sdd = F.col("n_weeks") * (1 - F.col("n_weeks") / n)
    moves = sxx > 1e-12 * n  # otherwise x is constant
    slope = F.when(moves, F.col("sdx") / sxx).otherwise(0.0)  # of the indicator on x
    free = sdd - slope * F.col("sdx")
    estimate = F.when(free > 1e-9 * F.greatest(sdd, F.lit(1e-9)), (F.col("sdy") - slope * F.col("sxy")) / free)
    left = F.col("syy") - F.when(moves, F.col("sxy") ** 2 / sxx).otherwise(0.0) - estimate ** 2 * free
    df = n - 2 - moves.cast("int")
    error = F.when(df > 0, F.sqrt(F.greatest(left, F.lit(0.0)) / df / free))
    found = found.withColumns({"estimate": estimate, "std_error": F.when(estimate.isNotNull(), error), "df": df})
    found = found.withColumn("statistic", F.try_divide("estimate", "std_error"))
    return found.withColumn("p_value", t_p_value(F.col("statistic"), F.col("df"))).select(
        key, *event, "n", "n_weeks", "estimate", "std_error", "statistic", "p_value")


def event_week_indicators(events: DataFrame, regions: DataFrame, calendar: DataFrame, start: dt.date,
                          kinds: Sequence[str] = ("holiday", "promotion"), regional: Sequence[str] = ("promotion",)
                          ) -> DataFrame:
    """0/1 indicators per region and week: an event of each kind on one of the week's seven days.

    Kinds in ``regional`` count only for their own region (or all regions
    when the event's region is NULL); other kinds count everywhere.
    """
    weeks_since = F.floor(F.datediff(F.col("event_date"), F.lit(start)) / 7)
    ev = events.select("event_kind", "region", F.date_add(F.lit(start), (weeks_since * 7).cast("int")).alias("week"))
    ev = ev.filter(F.col("event_kind").isin(list(kinds))).distinct()
    grid = regions.crossJoin(F.broadcast(calendar))
    ev_b = checked_broadcast(ev.withColumnRenamed("region", "__ev_region"))
    joined = grid.join(ev_b, "week", "left")
    out = []
    for kind in kinds:
        applies = F.col("event_kind") == kind
        if kind in regional:
            applies = applies & (F.col("__ev_region").isNull() | (F.col("__ev_region") == F.col("region")))
        out.append(F.max(F.when(applies, 1).otherwise(0)).cast("int").alias(kind))
    return joined.groupBy("region", "week").agg(*out)


def arima_forecasts(history: DataFrame, key: str, time: str, value: str, horizon: int, step_days: int = 7,
                    max_order: int = 3) -> DataFrame:
    """Per series: automatic ARIMA on ``value`` ordered by ``time`` and ``horizon`` dated forecasts.

    Gaps (NULL values) inside a series are filled by linear interpolation
    before fitting; leading gaps are dropped, and trailing gaps are
    forecast through so that ``h = 1`` is the step after the history's last
    time.  Output columns:
    key, ``week``, ``h``, ``forecast``, ``lo80``, ``hi80``, ``lo95``,
    ``hi95``, ``model``.  A series with fewer than eight values is forecast by
    its mean.  One series is one task's worth of work.
    """
    key_type = history.schema[key].dataType
    schema = T.StructType([
        T.StructField(key, key_type), T.StructField("week", T.DateType()), T.StructField("h", T.IntegerType()),
        T.StructField("forecast", T.DoubleType()), T.StructField("lo80", T.DoubleType()),
        T.StructField("hi80", T.DoubleType()), T.StructField("lo95", T.DoubleType()),
        T.StructField("hi95", T.DoubleType()), T.StructField("model", T.StringType())])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time)
        y = pd.to_numeric(pdf[value], errors="coerce").astype(float)
        y.index = range(len(y))
        y = y.interpolate(limit_area="inside")
        keep = y.notna()
        times = pd.to_datetime(pdf[time]).reset_index(drop=True)[keep]
        # Steps from the last observed value to the end of the history, which the forecast must also cover.
        trailing = int(len(keep) - 1 - np.flatnonzero(keep.to_numpy())[-1]) if keep.any() else 0
        y = y[keep].to_numpy()
        if not len(y):
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        model = A.auto_arima(y, max_order=max_order) if len(y) >= A.LEAST_VALUES else A.mean_model(y)
        steps = horizon + trailing
        mean, se = A.forecast(y, model, steps)
        mean, se = mean[trailing:], se[trailing:]
        last = times.iloc[-1]
        weeks = [(last + pd.Timedelta(days=step_days * (trailing + i + 1))).date() for i in range(horizon)]
        return pd.DataFrame({
            key: pdf[key].iloc[0], "week": weeks, "h": np.arange(1, horizon + 1, dtype="int32"),
            "forecast": mean, "lo80": mean - A.Z80 * se, "hi80": mean + A.Z80 * se,
            "lo95": mean - A.Z95 * se, "hi95": mean + A.Z95 * se, "model": A.describe(model)})

    return spread_groups(history.select(key, time, value), key).groupBy(key).applyInPandas(fit, schema)


def forecast_accuracy(forecasts: DataFrame, by: Sequence[str], actual: str = "actual", forecast: str = "forecast"
                      ) -> DataFrame:
    """MAE and MAPE (percent of the actual, over positive actuals) per group."""
    err = F.abs(F.col(actual) - F.col(forecast))
    rows = forecasts.filter(F.col(actual).isNotNull())
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(err).alias("mae"),
        (F.lit(100.0) * F.avg(F.when(F.col(actual) > 0, err / F.col(actual)))).alias("mape"))


def top_down_shares(child: DataFrame, parent_keys: Sequence[str], child_key: str, time: str, value: str,
                    total_value: str) -> DataFrame:
    """Historical split of a parent into children: mean of shares and share of means per child."""
    ok = child.filter(F.col(value).isNotNull() & (F.col(total_value) > 0))
    return ok.groupBy(*parent_keys, child_key).agg(
        F.avg(F.col(value) / F.col(total_value)).alias("mean_of_shares"),
        (F.avg(value) / F.avg(total_value)).alias("share_of_means"))
