"""Care-process jobs over the care event log: instances, traces, maps, timing and resources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.operators import process as PM
from sparkmill.operators.quantiles import five_numbers
from sparkmill.session import new_table_path
from sparkmill.sources.tables import materialize, read_table
from sparkmill.streaming.care_events import read_instances, run_instance_stream


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "care_events")


def _instances(spark: SparkSession, data_dir: str) -> DataFrame:
    return PM.event_instances(_events(spark, data_dir))


def _positioned(spark: SparkSession, data_dir: str) -> DataFrame:
    return PM.positioned(_instances(spark, data_dir))


def care_event_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the care events into the instance table and return the written table.

    The stream and its checkpoint get fresh folders under the session's
    output root; a production job passes fixed folders to
    :func:`sparkmill.streaming.care_events.run_instance_stream` so that a
    restart resumes from its checkpoint.
    """
    schema = _events(spark, data_dir).schema
    out = new_table_path(spark, "care_event_instances")
    # A one-character class turns the file name into a glob, which the file stream source accepts.
    source = f"{data_dir.rstrip('/')}/care_events.parque[t]"
    query = run_instance_stream(spark, source, schema, out + "/partials",
                                out + "/checkpoint")
    query.awaitTermination()
    return read_instances(spark, out + "/partials")


def log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and time span of the care event log."""
    events = _events(spark, data_dir)
    return PM.log_summary(events, PM.positioned(PM.event_instances(events)))


def activity_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return PM.activity_frequency(_instances(spark, data_dir))


def trace_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return PM.trace_variants(_positioned(spark, data_dir))


def trace_coverage(spark: SparkSession, data_dir: str, coverage: float = 0.9) -> DataFrame:
    return PM.trace_coverage(PM.trace_variants(_positioned(spark, data_dir)), coverage)


def happy_path_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where visits leave the most common course of care, what happens instead, and how long such visits take."""
    pos = materialize(_positioned(spark, data_dir), "care_traces")
    common = PM.trace_variants(pos).orderBy(*PM.commonest_first()).first()
    return PM.departures(pos, common.trace if common else [])


def process_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return PM.process_map(_positioned(spark, data_dir))


def performance_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return PM.performance_map(_positioned(spark, data_dir))


def resource_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return PM.resource_frequency(_instances(spark, data_dir))


def activity_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many staff perform each activity, and how unevenly."""
    return PM.activity_staffing(_instances(spark, data_dir))


def resource_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many activity executions each staff member carries, absolutely and as a share of all."""
    return PM.resource_workload(_instances(spark, data_dir))


def resource_involvement(spark: SparkSession, data_dir: str) -> DataFrame:
    return PM.share_of_cases(_instances(spark, data_dir), PM.RESOURCE, drop_null=True)


def activity_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return PM.share_of_cases(_instances(spark, data_dir), PM.ACTIVITY)


def trace_length(spark: SparkSession, data_dir: str) -> DataFrame:
    per_case = _instances(spark, data_dir).groupBy(PM.CASE).agg(F.count(F.lit(1)).alias("n"))
    return five_numbers(per_case, "n").drop("n")


def activity_repetitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return PM.activity_repetitions(_positioned(spark, data_dir))


def processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    inst = _instances(spark, data_dir).filter(F.col("end_ts").isNotNull())
    d = PM.duration("end_ts", "start_ts", "mins")
    return five_numbers(inst, d, [PM.ACTIVITY])


def throughput_time(spark: SparkSession, data_dir: str) -> DataFrame:
    per_case = _instances(spark, data_dir).groupBy(PM.CASE).agg(
        PM.duration(F.greatest(F.max("end_ts"), F.max("start_ts")), F.min("start_ts"), "hours").alias("t"))
    return five_numbers(per_case, "t").drop("n")


def idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return PM.idle_time(_instances(spark, data_dir), "hours")


def dotted_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return PM.dotted_timeline(_instances(spark, data_dir))


def slice_cases(spark: SparkSession, data_dir: str, first: int = 1, last: int = 10) -> DataFrame:
    out = PM.slice_cases(_events(spark, data_dir), first, last)
    return out.select("event_row_id", "case_id", "activity", "activity_instance", "lifecycle", "resource", "ts",
                      "logged_at", "case_rank")


def late_event_report(spark: SparkSession, data_dir: str, lag_hours: float = 24.0) -> DataFrame:
    return PM.late_events(_events(spark, data_dir), lag_hours)


# ---------------------------------------------------------------- DuckDB statements of the same results

INSTANCES_CTE = """
inst AS (
  SELECT activity_instance, min(case_id) AS case_id, min(activity) AS activity,
    coalesce(max(resource) FILTER (WHERE lifecycle = 'start'), max(resource) FILTER (WHERE lifecycle = 'complete'))
      AS resource,
    min(ts) FILTER (WHERE lifecycle = 'start') AS start_ts,
    max(ts) FILTER (WHERE lifecycle = 'complete') AS end_ts
  FROM care_events GROUP BY activity_instance),
pos AS (
  SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY start_ts NULLS LAST, activity_instance) AS position
  FROM inst),
traces AS (
  SELECT case_id, list(activity ORDER BY position) AS trace FROM pos GROUP BY case_id)"""

CARE_EVENT_INSTANCES_SQL = "WITH " + INSTANCES_CTE + " SELECT * FROM inst"

LOG_SUMMARY_SQL = "WITH " + INSTANCES_CTE + """
SELECT count(DISTINCT event_row_id) AS n_events, count(DISTINCT case_id) AS n_cases,
  count(DISTINCT activity) AS n_activities, count(DISTINCT activity_instance) AS n_instances,
  (SELECT count(DISTINCT trace) FROM traces) AS n_traces, count(DISTINCT resource) AS n_resources,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM care_events"""

ACTIVITY_FREQUENCY_SQL = "WITH " + INSTANCES_CTE + """
SELECT activity, count(*) AS n_instances, count(*) / (SELECT count(*) FROM inst) AS relative
FROM inst GROUP BY activity"""

TRACE_VARIANTS_SQL = "WITH " + INSTANCES_CTE + """
SELECT trace, count(*) AS n_cases, count(*) / (SELECT count(*) FROM traces) AS relative
FROM traces GROUP BY trace"""

TRACE_COVERAGE_SQL = "WITH " + INSTANCES_CTE + """,
v AS (SELECT trace, count(*) AS n_cases, count(*) / (SELECT count(*) FROM traces) AS relative
      FROM traces GROUP BY trace),
r AS (SELECT row_number() OVER w AS rank, trace, n_cases, sum(relative) OVER w AS cum_relative
      FROM v WINDOW w AS (ORDER BY n_cases DESC, array_to_string(trace, ',') ROWS UNBOUNDED PRECEDING))
SELECT rank::INTEGER AS rank, trace, n_cases, cum_relative FROM r
WHERE coalesce((SELECT max(cum_relative) FROM r r2 WHERE r2.rank < r.rank), 0) < 0.9 - 1e-12"""

HAPPY_PATH_DEPARTURES_SQL = "WITH " + INSTANCES_CTE + """,
happy AS (SELECT trace AS h FROM traces GROUP BY trace ORDER BY count(*) DESC, array_to_string(trace, ',') LIMIT 1),
hours AS (SELECT case_id, (epoch_us(greatest(max(end_ts), max(start_ts))) - epoch_us(min(start_ts))) / 3600000000.0 AS t
          FROM inst GROUP BY case_id),
c AS (SELECT case_id, trace, h, list_min(list_filter(range(1, greatest(len(trace), len(h)) + 1),
        lambda i: trace[i] IS DISTINCT FROM h[i])) AS step FROM traces, happy)
SELECT step::INTEGER AS step, CASE WHEN step IS NOT NULL THEN h[step] END AS expected,
  CASE WHEN step IS NOT NULL THEN trace[step] END AS actual, count(*) AS n_cases,
  count(*) / (SELECT count(*) FROM traces) AS relative, avg(t) AS mean_hours
FROM c JOIN hours USING (case_id) GROUP BY ALL"""

_PAIRS = """
pairs AS (
  SELECT coalesce(lag(activity) OVER w, 'Start') AS from_activity, activity AS to_activity,
         lag(end_ts) OVER w AS from_end, start_ts, lag(activity) OVER w IS NULL AS first
  FROM pos WINDOW w AS (PARTITION BY case_id ORDER BY position)
  UNION ALL
  SELECT activity, 'End', NULL, NULL, false FROM (
    SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY position DESC) AS back FROM pos) WHERE back = 1)"""

ACTIVITY_STAFFING_SQL = "WITH " + INSTANCES_CTE + """,
c AS (SELECT activity, resource, count(*) AS c FROM inst WHERE resource IS NOT NULL GROUP BY ALL)
SELECT activity, count(*) AS n_resources, sum(c)::BIGINT AS total, min(c)::DOUBLE AS min, quantile_cont(c, 0.25) AS q1,
  quantile_cont(c, 0.5) AS median, avg(c) AS mean, quantile_cont(c, 0.75) AS q3, max(c)::DOUBLE AS max,
  stddev_samp(c) AS st_dev
FROM c GROUP BY activity"""

RESOURCE_WORKLOAD_SQL = "WITH " + INSTANCES_CTE + """
SELECT resource, count(*) AS n, count(*) / (SELECT count(resource) FROM inst) AS relative
FROM inst WHERE resource IS NOT NULL GROUP BY resource"""

PROCESS_MAP_SQL = "WITH " + INSTANCES_CTE + "," + _PAIRS + """
SELECT from_activity, to_activity, count(*) AS n FROM pairs GROUP BY ALL"""

PERFORMANCE_MAP_SQL = "WITH " + INSTANCES_CTE + "," + _PAIRS + """
SELECT from_activity, to_activity, count(*) AS n_pairs,
  avg((epoch_us(start_ts) - epoch_us(from_end)) / 60000000.0) AS mean_wait_minutes
FROM pairs WHERE NOT first AND to_activity <> 'End' AND from_end IS NOT NULL GROUP BY ALL"""

RESOURCE_FREQUENCY_SQL = "WITH " + INSTANCES_CTE + """,
c AS (SELECT resource, activity, count(*) AS n FROM inst WHERE resource IS NOT NULL GROUP BY ALL)
SELECT resource, activity, n, n / sum(n) OVER (PARTITION BY resource) AS share_of_resource,
  n / sum(n) OVER (PARTITION BY activity) AS share_of_activity FROM c"""

RESOURCE_INVOLVEMENT_SQL = "WITH " + INSTANCES_CTE + """
SELECT resource, count(DISTINCT case_id) AS n_cases,
  count(DISTINCT case_id) / (SELECT count(DISTINCT case_id) FROM inst) AS relative
FROM inst WHERE resource IS NOT NULL GROUP BY resource"""

ACTIVITY_PRESENCE_SQL = "WITH " + INSTANCES_CTE + """
SELECT activity, count(DISTINCT case_id) AS n_cases,
  count(DISTINCT case_id) / (SELECT count(DISTINCT case_id) FROM inst) AS relative
FROM inst GROUP BY activity"""

_STATS = """min(x)::DOUBLE AS min, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, avg(x) AS mean,
  quantile_cont(x, 0.75) AS q3, max(x)::DOUBLE AS max, stddev_samp(x) AS st_dev"""

TRACE_LENGTH_SQL = "WITH " + INSTANCES_CTE + f"""
SELECT {_STATS} FROM (SELECT count(*) AS x FROM inst GROUP BY case_id)"""

ACTIVITY_REPETITIONS_SQL = "WITH " + INSTANCES_CTE + """,
t AS (SELECT case_id, activity, position, lag(activity) OVER (PARTITION BY case_id ORDER BY position) AS prev,
        min(position) OVER (PARTITION BY case_id, activity) AS first_pos FROM pos),
per_case AS (
  SELECT activity, case_id, count(*) FILTER (WHERE prev = activity) AS loops,
    count(*) FILTER (WHERE position > first_pos AND prev IS DISTINCT FROM activity) AS reps
  FROM t GROUP BY ALL)
SELECT activity, sum(loops)::BIGINT AS n_self_loops, sum(reps)::BIGINT AS n_repetitions,
  count(*) FILTER (WHERE reps > 0) AS n_cases_with_repetition
FROM per_case GROUP BY activity"""

PROCESSING_TIME_SQL = "WITH " + INSTANCES_CTE + f"""
SELECT activity, count(x) AS n, {_STATS} FROM (
  SELECT activity, (epoch_us(end_ts) - epoch_us(start_ts)) / 60000000.0 AS x FROM inst WHERE end_ts IS NOT NULL)
GROUP BY activity"""

THROUGHPUT_TIME_SQL = "WITH " + INSTANCES_CTE + f"""
SELECT {_STATS} FROM (
  SELECT (epoch_us(greatest(max(end_ts), max(start_ts))) - epoch_us(min(start_ts))) / 3600000000.0 AS x
  FROM inst GROUP BY case_id)"""

IDLE_TIME_SQL = "WITH " + INSTANCES_CTE + """,
d AS (SELECT case_id, start_ts, max(end_ts) OVER (PARTITION BY case_id ORDER BY start_ts, activity_instance
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
      FROM inst WHERE end_ts IS NOT NULL AND start_ts IS NOT NULL)
SELECT case_id, coalesce(sum(epoch_us(start_ts) - epoch_us(prev_end))
  FILTER (WHERE start_ts > prev_end), 0) / 3600000000.0 AS idle_hours
FROM d GROUP BY case_id"""

DOTTED_TIMELINE_SQL = "WITH " + INSTANCES_CTE + """,
f AS (SELECT case_id, min(start_ts) AS first FROM inst GROUP BY case_id),
r AS (SELECT case_id, first, row_number() OVER (ORDER BY
        (epoch_us(first) - epoch_us(date_trunc('day', first))) / 1e6 NULLS LAST, case_id) AS case_rank FROM f)
SELECT activity_instance, i.case_id, activity, (epoch_us(start_ts) - epoch_us(first)) / 86400000000.0 AS relative_days,
  (epoch_us(start_ts) - epoch_us(date_trunc('day', start_ts))) / 1e6 AS time_of_day, case_rank::INTEGER AS case_rank
FROM inst i JOIN r USING (case_id)"""

SLICE_CASES_SQL = """
WITH r AS (SELECT case_id, row_number() OVER (ORDER BY min(ts) NULLS LAST, case_id) AS case_rank
           FROM care_events GROUP BY case_id),
e AS (SELECT DISTINCT ON (event_row_id) * FROM care_events)
SELECT event_row_id, case_id, activity, activity_instance, lifecycle, resource, ts, logged_at,
  case_rank::INTEGER AS case_rank
FROM e JOIN r USING (case_id) WHERE case_rank BETWEEN 1 AND 10"""

LATE_EVENT_REPORT_SQL = """
WITH e AS (SELECT DISTINCT ON (event_row_id) *, (epoch_us(logged_at) - epoch_us(ts)) / 3600000000.0 AS lag
           FROM care_events)
SELECT CAST(logged_at AS DATE) AS logged_date, count(*) AS n_late, max(lag) AS max_lag_hours
FROM e WHERE lag > 24 GROUP BY ALL"""
