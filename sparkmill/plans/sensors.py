"""Buoy reading jobs: missing-data summaries, column profile, and per-station regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmill.operators import metrics as MET
from sparkmill.operators import missing as M
from sparkmill.operators import regression as REG
from sparkmill.operators import sampling as S
from sparkmill.operators.describe import profile_table
from sparkmill.sources.tables import materialize, read_table

SHADOW_COLUMNS = ["wind_ew", "wind_ns", "air_temp_c", "sea_temp_c", "humidity", "longitude"]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def _month(ts="ts"):
    return F.unix_date(F.trunc(F.to_date(ts), "month"))


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.missing_by_column(_readings(spark, data_dir))


def missing_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.missing_by_row(_readings(spark, data_dir), "reading_id")


def missing_column_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.missing_column_table(M.missing_by_column(_readings(spark, data_dir)))


def missing_row_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.missing_row_table(M.missing_by_row(_readings(spark, data_dir), "reading_id"))


def missing_runs(spark: SparkSession, data_dir: str, column: str = "air_temp_c") -> DataFrame:
    return M.missing_runs(_readings(spark, data_dir), column, ["station_id"], ["ts", "reading_id"], _month())


def missing_spans(spark: SparkSession, data_dir: str, column: str = "air_temp_c", span_every: int = 100
                  ) -> DataFrame:
    return M.missing_spans(_readings(spark, data_dir), column, ["station_id"], ["ts", "reading_id"], _month(),
                           span_every)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.missing_patterns(_readings(spark, data_dir))


def missing_by_factor(spark: SparkSession, data_dir: str, factor: str = "year") -> DataFrame:
    return M.missing_by_factor(_readings(spark, data_dir), factor)


def bind_shadow(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.bind_shadow(_readings(spark, data_dir), SHADOW_COLUMNS)


GAP_COLUMNS = ["longitude", "wind_ew", "wind_ns", "air_temp_c", "sea_temp_c", "humidity"]


def fill_reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with their gaps filled from the readings before and after, and a label for each value that was missing."""
    readings = M.bind_shadow(_readings(spark, data_dir).select("reading_id", "station_id", "ts", *GAP_COLUMNS), GAP_COLUMNS)
    return M.fill_between(readings, GAP_COLUMNS, ["station_id"], "ts", ["ts", "reading_id"], _month())


def missing_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether gaps in one measurement go with high or low values of another."""
    return M.gap_dependence(_readings(spark, data_dir), GAP_COLUMNS, ["latitude", *GAP_COLUMNS])


def missing_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Readings grouped by which columns they miss, clusters numbered by size."""
    return M.missing_clusters(_readings(spark, data_dir), "reading_id", k=k)


def readings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = profile_table(_readings(spark, data_dir), nan_is_missing=True, distinct=False)
    return prof.withColumnRenamed("n_null", "n_miss")


def _fits(spark: SparkSession, data_dir: str) -> DataFrame:
    return REG.simple_ols(_readings(spark, data_dir), "sea_temp_c", "air_temp_c", ["station_id"])


def grouped_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    return REG.simple_ols_terms(_fits(spark, data_dir), ["station_id"], "air_temp_c")


def model_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fits(spark, data_dir).select("station_id", "n", "r_squared", "adj_r_squared", "sigma", "f_statistic",
                                         F.col("f_p_value").alias("p_value"), "df_residual")


def best_worst_models(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Rows of the ``k`` best- and worst-fitting stations with fitted values and residuals.

    Stations are few compared with readings, so ranking them uses one small window.
    """
    fits = _fits(spark, data_dir).filter(F.col("r_squared").isNotNull())
    best = fits.withColumn("__r", F.row_number().over(Window.orderBy(F.col("r_squared").desc(), "station_id")))
    worst = fits.withColumn("__r", F.row_number().over(Window.orderBy(F.col("r_squared").asc(), "station_id")))
    chosen = best.filter(F.col("__r") <= k).withColumn("list", F.lit("best")).unionByName(
        worst.filter(F.col("__r") <= k).withColumn("list", F.lit("worst"))).select(
        "list", "station_id", "intercept", "slope")
    ok = (F.col("air_temp_c").isNotNull() & F.col("sea_temp_c").isNotNull() & ~F.isnan("air_temp_c")
          & ~F.isnan("sea_temp_c"))
    rows = _readings(spark, data_dir).filter(ok).select("station_id", "reading_id", "air_temp_c", "sea_temp_c")
    out = rows.join(F.broadcast(chosen), "station_id")
    fitted = F.col("intercept") + F.col("slope") * F.col("air_temp_c")
    return out.select("list", "station_id", "reading_id", "air_temp_c", "sea_temp_c", fitted.alias("fitted"),
                      (F.col("sea_temp_c") - fitted).alias("residual"))


def model_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading of the station lines: fitted value, residual, leverage, standardised residual, Cook's distance.

    The per-station sums (n, means, Sxx, Sxy, Syy) are one grouped
    aggregation; they are joined back to the readings, so every statistic is
    a row expression.  Stations with fewer than three complete readings or a
    constant air temperature have no line and are left out.
    """
    ok = (F.col("air_temp_c").isNotNull() & F.col("sea_temp_c").isNotNull() & ~F.isnan("air_temp_c")
          & ~F.isnan("sea_temp_c"))
    rows = _readings(spark, data_dir).filter(ok).select("station_id", "reading_id", F.col("air_temp_c").alias("x"),
                                                        F.col("sea_temp_c").alias("y"))
    sums = rows.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("xbar"), F.avg("y").alias("ybar"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_sxy("y", "x").alias("sxy"), F.regr_syy("y", "x").alias("syy"))
    fits = sums.filter((F.col("n") >= 3) & (F.col("sxx") > 0)).select(
        "station_id", "n", "xbar", "sxx", (F.col("sxy") / F.col("sxx")).alias("b1"),
        (F.col("ybar") - F.col("sxy") / F.col("sxx") * F.col("xbar")).alias("b0"),
        F.sqrt(F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
               / (F.col("n") - 2)).alias("sigma"))
    joined = rows.join(materialize(fits, "station_lines"), "station_id")
    fitted = F.col("b0") + F.col("b1") * F.col("x")
    hat = 1.0 / F.col("n") + (F.col("x") - F.col("xbar")) ** 2 / F.col("sxx")
    out = joined.select("station_id", "reading_id", F.col("x").alias("air_temp_c"), F.col("y").alias("sea_temp_c"),
                        fitted.alias("fitted"), (F.col("y") - fitted).alias("residual"), hat.alias("hat"), "sigma")
    std = F.try_divide(F.col("residual"), F.col("sigma") * F.sqrt(1 - F.col("hat")))
    out = out.withColumn("std_residual", std)
    cooks = F.try_divide(F.col("std_residual") ** 2 * F.col("hat"), 2 * (1 - F.col("hat")))
    return out.withColumn("cooks_distance", cooks).drop("sigma")


MULTI_PREDICTORS = ["air_temp_c", "humidity", "wind_ew", "wind_ns"]


def _model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with NaN read as missing in the model columns (the NaN blocks are gaps, not values)."""
    cols = ["sea_temp_c", *MULTI_PREDICTORS]
    return _readings(spark, data_dir).withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in cols})


def _multi_fits(rows: DataFrame, by: list[str]) -> DataFrame:
    return REG.fit_ols(rows, "sea_temp_c", MULTI_PREDICTORS, by)


def multiple_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, least squares of sea temperature on air temperature, humidity and both wind components.

    Each station's fit comes from cross-product sums that Spark aggregates
    map-side; only one small moment row per station reaches the solver.
    """
    fits = _multi_fits(_model_rows(spark, data_dir), ["station_id"])
    return REG.ols_terms(fits, MULTI_PREDICTORS, ["station_id"])


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample mean absolute error and root mean squared error of each station's multiple regression."""
    rows = _model_rows(spark, data_dir)
    fitted = REG.predict_linear(rows, _multi_fits(rows, ["station_id"]), MULTI_PREDICTORS, ["station_id"])
    complete = fitted.filter(F.col("sea_temp_c").isNotNull())
    for c in MULTI_PREDICTORS:
        complete = complete.filter(F.col(c).isNotNull())
    return MET.regression_metrics(complete, "sea_temp_c", "fitted", ["station_id"])


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """K-fold cross-validated error of each station's multiple regression.

    Readings get balanced folds within their station.  Every reading joins
    the training sets of the ``k - 1`` folds it is not in, so all ``k``
    fits per station come out of one moment aggregation grouped by
    (station, fold); each held-out reading is then scored by its fold's fit.
    Output: per station and fold the held-out n, MAE and RMSE, plus an
    ``all`` row per station over every held-out reading.
    """
    rows = _model_rows(spark, data_dir)
    for c in ["sea_temp_c", *MULTI_PREDICTORS]:
        rows = rows.filter(F.col(c).isNotNull())
    ranked = S.random_rank(rows, "reading_id", seed, "__rank", by=["station_id"])
    folded = ranked.withColumn("fold", (F.pmod(F.col("__rank") - 1, F.lit(k)) + 1).cast("int")).drop("__rank")
    others = F.filter(F.sequence(F.lit(1), F.lit(k)), lambda f: f != F.col("fold"))
    train = folded.select("station_id", "sea_temp_c", *MULTI_PREDICTORS, F.explode(others).alias("cv_fold"))
    fits = _multi_fits(train, ["station_id", "cv_fold"]).withColumnRenamed("cv_fold", "fold")
    scored = REG.predict_linear(folded, fits, MULTI_PREDICTORS, ["station_id", "fold"])
    per_fold = MET.regression_metrics(scored, "sea_temp_c", "fitted", ["station_id", "fold"]) \
        .withColumn("fold", F.col("fold").cast("string"))
    overall = MET.regression_metrics(scored, "sea_temp_c", "fitted", ["station_id"]).withColumn("fold", F.lit("all"))
    return per_fold.unionByName(overall).select("station_id", "fold", "n", "mae", "rmse")


def shadow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's id with an 'NA' / '!NA' label per measurement column."""
    r = _readings(spark, data_dir)
    return M.shadow_matrix(r, SHADOW_COLUMNS, keep=["reading_id"])


def missing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and complete cell counts and shares over the whole reading table, and its complete rows."""
    return M.missing_totals(_readings(spark, data_dir))


def missing_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values per column and calendar month, the data behind a missingness map over time."""
    r = _readings(spark, data_dir)
    return M.missing_map(r, F.col("ts"), F.to_date(F.date_trunc("month", "ts")), SHADOW_COLUMNS)


# ---------------------------------------------------------------- DuckDB statements of the same results

_COLS = ["reading_id", "station_id", "ts", "year", "latitude", "longitude", "wind_ew", "wind_ns", "air_temp_c",
         "sea_temp_c", "humidity", "status_flag"]
_FLOATS = {"latitude", "longitude", "wind_ew", "wind_ns", "air_temp_c", "sea_temp_c", "humidity"}


def _nan(c: str) -> str:
    # Text comparison: DuckDB may fold isnan() to false from Parquet statistics that ignore NaN.
    return f"(lower(CAST({c} AS VARCHAR)) = 'nan')"


def _miss(c: str) -> str:
    return f"({c} IS NULL OR {_nan(c)})" if c in _FLOATS else f"({c} IS NULL)"


MISSING_BY_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS variable, count(*) FILTER (WHERE {_miss(c)}) AS n_miss, "
    f"100.0 * count(*) FILTER (WHERE {_miss(c)}) / count(*) AS pct_miss FROM sensor_readings" for c in _COLS)

_NMISS = " + ".join(f"CASE WHEN {_miss(c)} THEN 1 ELSE 0 END" for c in _COLS)

MISSING_BY_ROW_SQL = f"""
SELECT reading_id, ({_NMISS})::INTEGER AS n_miss, 100.0 * ({_NMISS}) / {len(_COLS)} AS pct_miss
FROM sensor_readings"""

MISSING_COLUMN_TABLE_SQL = f"""
SELECT n_miss AS n_miss_in_var, count(*) AS n_vars, 100.0 * count(*) / {len(_COLS)} AS pct_vars
FROM ({MISSING_BY_COLUMN_SQL}) GROUP BY n_miss"""

MISSING_ROW_TABLE_SQL = f"""
SELECT ({_NMISS})::INTEGER AS n_miss_in_case, count(*) AS n_cases,
  100.0 * count(*) / (SELECT count(*) FROM sensor_readings) AS pct_cases
FROM sensor_readings GROUP BY ALL"""

MISSING_RUNS_SQL = f"""
WITH o AS (SELECT station_id, {_miss('air_temp_c')} AS m,
             row_number() OVER (PARTITION BY station_id ORDER BY ts, reading_id) AS pos FROM sensor_readings),
s AS (SELECT *, CASE WHEN lag(m) OVER (PARTITION BY station_id ORDER BY pos) IS DISTINCT FROM m THEN 1 ELSE 0 END
        AS start FROM o),
r AS (SELECT *, sum(start) OVER (PARTITION BY station_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT station_id, run::INTEGER AS run, CASE WHEN any_value(m) THEN 'missing' ELSE 'complete' END AS run_type,
  count(*) AS run_length
FROM r GROUP BY station_id, run"""

MISSING_SPANS_SQL = f"""
WITH o AS (SELECT station_id, {_miss('air_temp_c')} AS m,
             row_number() OVER (PARTITION BY station_id ORDER BY ts, reading_id) AS pos FROM sensor_readings)
SELECT station_id, ((pos - 1) // 100 + 1)::INTEGER AS span, count(*) FILTER (WHERE m) AS n_miss,
  count(*) FILTER (WHERE NOT m) AS n_complete, count(*) FILTER (WHERE m) / count(*) AS prop_miss
FROM o GROUP BY ALL"""

MISSING_PATTERNS_SQL = f"""
SELECT missing_columns, count(*) AS n_rows FROM (
  SELECT list_sort(list_filter([{", ".join(f"CASE WHEN {_miss(c)} THEN '{c}' END" for c in _COLS)}],
                               lambda x: x IS NOT NULL)) AS missing_columns
  FROM sensor_readings) WHERE len(missing_columns) > 0 GROUP BY ALL"""

MISSING_BY_FACTOR_SQL = " UNION ALL ".join(
    f"SELECT CAST(year AS VARCHAR) AS level, '{c}' AS variable, count(*) FILTER (WHERE {_miss(c)}) AS n_miss, "
    f"100.0 * count(*) FILTER (WHERE {_miss(c)}) / count(*) AS pct_miss FROM sensor_readings GROUP BY year"
    for c in _COLS if c != "year")

BIND_SHADOW_SQL = "SELECT *, " + ", ".join(
    f"CASE WHEN {_miss(c)} THEN 'NA' ELSE '!NA' END AS {c}_na" for c in _COLS if c in SHADOW_COLUMNS) + \
    " FROM sensor_readings"

READINGS_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_miss(c)}) AS n_miss, "
    + (f"min({c}) FILTER (WHERE NOT {_nan(c)})::DOUBLE AS min, "
       f"quantile_cont({c}, 0.25) FILTER (WHERE NOT {_nan(c)}) AS q1, "
       f"quantile_cont({c}, 0.5) FILTER (WHERE NOT {_nan(c)}) AS median, "
       f"quantile_cont({c}, 0.75) FILTER (WHERE NOT {_nan(c)}) AS q3, "
       f"avg({c}) FILTER (WHERE NOT {_nan(c)}) AS mean, max({c}) FILTER (WHERE NOT {_nan(c)})::DOUBLE AS max"
       if c in _FLOATS else
       (f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25)::DOUBLE AS q1, quantile_cont({c}, 0.5)::DOUBLE AS median, "
        f"quantile_cont({c}, 0.75)::DOUBLE AS q3, avg({c}) AS mean, max({c})::DOUBLE AS max"
        if c in ("reading_id", "year") else
        "NULL::DOUBLE AS min, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3, "
        "NULL::DOUBLE AS mean, NULL::DOUBLE AS max"))
    + " FROM sensor_readings" for c in _COLS)

_FIT_CTE = """
WITH d AS (SELECT * FROM sensor_readings WHERE air_temp_c IS NOT NULL AND sea_temp_c IS NOT NULL
             AND NOT isnan(air_temp_c) AND NOT isnan(sea_temp_c)),
m AS (SELECT station_id, count(*) AS n, regr_slope(sea_temp_c, air_temp_c) AS slope,
        regr_intercept(sea_temp_c, air_temp_c) AS intercept, regr_sxx(sea_temp_c, air_temp_c) AS sxx,
        regr_syy(sea_temp_c, air_temp_c) AS syy, regr_sxy(sea_temp_c, air_temp_c) AS sxy,
        avg(air_temp_c) AS xbar
      FROM d GROUP BY station_id HAVING count(*) >= 3),
f AS (SELECT *, greatest(syy - slope * sxy, 0) AS sse, n - 2 AS dfr FROM m)"""

GROUPED_OLS_ESTIMATES_SQL = _FIT_CTE + """
SELECT station_id, term, estimate, std_error, estimate / std_error AS statistic FROM (
  SELECT station_id, '(Intercept)' AS term, intercept AS estimate,
    sqrt(sse / dfr * (1.0 / n + xbar * xbar / sxx)) AS std_error FROM f
  UNION ALL
  SELECT station_id, 'air_temp_c', slope, sqrt(sse / dfr / sxx) FROM f)"""

MODEL_FIT_STATS_ESTIMATES_SQL = _FIT_CTE + """
SELECT station_id, n, 1 - sse / syy AS r_squared, 1 - (sse / syy) * (n - 1) / dfr AS adj_r_squared,
  sqrt(sse / dfr) AS sigma, (syy - sse) / (sse / dfr) AS f_statistic, dfr AS df_residual FROM f"""

SHADOW_MATRIX_SQL = "SELECT reading_id, " + ", ".join(
    f"CASE WHEN {_miss(c)} THEN 'NA' ELSE '!NA' END AS {c}_na" for c in SHADOW_COLUMNS) + " FROM sensor_readings"

_ANY_MISS = " OR ".join(_miss(c) for c in _COLS)
_CELLS_MISS = " + ".join(f"count_if({_miss(c)})" for c in _COLS)

MISSING_TOTALS_SQL = f"""
SELECT CAST({_CELLS_MISS} AS BIGINT) AS n_miss, CAST(count(*) * {len(_COLS)} - ({_CELLS_MISS}) AS BIGINT) AS n_complete,
  ({_CELLS_MISS}) / (count(*) * {len(_COLS)}) AS prop_miss,
  (count(*) * {len(_COLS)} - ({_CELLS_MISS})) / (count(*) * {len(_COLS)}) AS prop_complete,
  CAST(count_if(NOT ({_ANY_MISS})) AS BIGINT) AS n_complete_rows
FROM sensor_readings"""

MISSING_MAP_SQL = " UNION ALL ".join(
    f"SELECT CAST(date_trunc('month', ts) AS DATE) AS bucket, '{c}' AS variable, "
    f"avg(CASE WHEN {_miss(c)} THEN 1.0 ELSE 0.0 END) AS prop_miss, count(*) AS n "
    f"FROM sensor_readings GROUP BY 1" for c in SHADOW_COLUMNS)

MODEL_AUGMENT_SQL = """
WITH r AS (
  SELECT station_id, reading_id, air_temp_c AS x, sea_temp_c AS y FROM sensor_readings
  WHERE air_temp_c IS NOT NULL AND sea_temp_c IS NOT NULL AND NOT """ + _nan("air_temp_c") + """
    AND NOT """ + _nan("sea_temp_c") + """),
s AS (
  SELECT station_id, count(*) AS n, avg(x) AS xbar, avg(y) AS ybar, regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy,
    regr_syy(y, x) AS syy FROM r GROUP BY station_id),
f AS (
  SELECT station_id, n, xbar, sxx, sxy / sxx AS b1, ybar - sxy / sxx * xbar AS b0,
    sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) AS sigma FROM s WHERE n >= 3 AND sxx > 0),
a AS (
  SELECT r.station_id, r.reading_id, r.x AS air_temp_c, r.y AS sea_temp_c, b0 + b1 * x AS fitted,
    y - (b0 + b1 * x) AS residual, 1.0 / n + (x - xbar) ^ 2 / sxx AS hat, sigma
  FROM r JOIN f USING (station_id)),
b AS (
  SELECT *, CASE WHEN sigma * sqrt(1 - hat) <> 0 THEN residual / (sigma * sqrt(1 - hat)) END AS std_residual FROM a)
SELECT station_id, reading_id, air_temp_c, sea_temp_c, fitted, residual, hat, std_residual,
  CASE WHEN 1 - hat <> 0 THEN std_residual ^ 2 * hat / (2 * (1 - hat)) END AS cooks_distance
FROM b"""

_GAPS = ["longitude", "wind_ew", "wind_ns", "air_temp_c", "sea_temp_c", "humidity"]


def _filled_sql(c: str) -> str:
    known = f"CASE WHEN {c} IS NOT NULL AND {c}::VARCHAR NOT IN ('nan', 'inf', '-inf') THEN {{v: {c}::DOUBLE, t: epoch_us(ts)}} END"
    a, b = (f"last_value({known} IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY ts {way}, reading_id {way} "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)" for way in ("ASC", "DESC"))
    return f"{a} AS {c}_a, {b} AS {c}_b"


FILL_READING_GAPS_SQL = f"""
WITH near AS (SELECT *, {", ".join(map(_filled_sql, _GAPS))} FROM sensor_readings)
SELECT reading_id, station_id, ts,
  {", ".join(f"""CASE WHEN {c} IS NOT NULL AND {c}::VARCHAR <> 'nan' THEN {c}
    WHEN {c}_a.t = {c}_b.t THEN ({c}_a.v + {c}_b.v) / 2
    ELSE {c}_a.v + ({c}_b.v - {c}_a.v) * (epoch_us(ts) - {c}_a.t) / ({c}_b.t - {c}_a.t) END AS {c}""" for c in _GAPS)},
  {", ".join(f"CASE WHEN {c} IS NULL OR {c}::VARCHAR = 'nan' THEN 'NA' ELSE '!NA' END AS {c}_na" for c in _GAPS)}
FROM near"""

MISSING_DEPENDENCE_SQL = " UNION ALL ".join(f"""
SELECT '{g}' AS gap_column, '{v}' AS value_column, n_gap, mean_gap, n_full, mean_full,
  CASE WHEN n_gap > 1 AND n_full > 1 AND v_gap + v_full > 0
       THEN (mean_gap - mean_full) / sqrt(v_gap / n_gap + v_full / n_full) END AS statistic
FROM (SELECT count(*) FILTER (WHERE gap) AS n_gap, avg(x) FILTER (WHERE gap) AS mean_gap, var_samp(x) FILTER (WHERE gap) AS v_gap,
        count(*) FILTER (WHERE NOT gap) AS n_full, avg(x) FILTER (WHERE NOT gap) AS mean_full,
        var_samp(x) FILTER (WHERE NOT gap) AS v_full
      FROM (SELECT {g} IS NULL OR {g}::VARCHAR = 'nan' AS gap, {v} AS x FROM sensor_readings WHERE {v} IS NOT NULL AND {v}::VARCHAR <> 'nan'))"""
    for g in _GAPS for v in ["latitude", *_GAPS] if g != v)
