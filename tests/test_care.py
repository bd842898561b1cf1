import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches, duck
from sparkmill.operators import process as PM
from sparkmill.plans import care as P
from sparkmill.streaming.care_events import read_instances, run_instance_stream

CASES = [
    ("care_event_instances", P.care_event_instances, P.CARE_EVENT_INSTANCES_SQL),
    ("log_summary", P.log_summary, P.LOG_SUMMARY_SQL),
    ("activity_frequency", P.activity_frequency, P.ACTIVITY_FREQUENCY_SQL),
    ("trace_variants", P.trace_variants, P.TRACE_VARIANTS_SQL),
    ("trace_coverage", P.trace_coverage, P.TRACE_COVERAGE_SQL),
    ("happy_path_departures", P.happy_path_departures, P.HAPPY_PATH_DEPARTURES_SQL),
    ("activity_staffing", P.activity_staffing, P.ACTIVITY_STAFFING_SQL),
    ("resource_workload", P.resource_workload, P.RESOURCE_WORKLOAD_SQL),
    ("process_map", P.process_map, P.PROCESS_MAP_SQL),
    ("performance_map", P.performance_map, P.PERFORMANCE_MAP_SQL),
    ("resource_frequency", P.resource_frequency, P.RESOURCE_FREQUENCY_SQL),
    ("resource_involvement", P.resource_involvement, P.RESOURCE_INVOLVEMENT_SQL),
    ("activity_presence", P.activity_presence, P.ACTIVITY_PRESENCE_SQL),
    ("trace_length", P.trace_length, P.TRACE_LENGTH_SQL),
    ("activity_repetitions", P.activity_repetitions, P.ACTIVITY_REPETITIONS_SQL),
    ("processing_time", P.processing_time, P.PROCESSING_TIME_SQL),
    ("throughput_time", P.throughput_time, P.THROUGHPUT_TIME_SQL),
    ("idle_time", P.idle_time, P.IDLE_TIME_SQL),
    ("dotted_timeline", P.dotted_timeline, P.DOTTED_TIMELINE_SQL),
    ("slice_cases", P.slice_cases, P.SLICE_CASES_SQL),
    ("late_event_report", P.late_event_report, P.LATE_EVENT_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_care_jobs_match_sql(spark, sf_dir, odd_dir, name, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert assert_matches(job(spark, d), duck(d), sql, rel=1e-9, abs_tol=1e-6) > 0


def _events(spark, rows):
    schema = ("event_row_id long, case_id string, activity string, activity_instance long, lifecycle string, "
              "resource string, ts timestamp, logged_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_repetitions_and_self_loops(spark):
    import datetime as dt
    t0 = dt.datetime(2018, 1, 1, 8)
    acts = ["A", "A", "B", "A"]
    rows = [(i, "c", a, i, "start", "r", t0 + dt.timedelta(minutes=10 * i), t0) for i, a in enumerate(acts)]
    out = {r.activity: r for r in PM.activity_repetitions(PM.positioned(PM.event_instances(_events(spark, rows))))
           .collect()}
    assert (out["A"].n_self_loops, out["A"].n_repetitions, out["A"].n_cases_with_repetition) == (1, 1, 1)
    assert (out["B"].n_self_loops, out["B"].n_repetitions) == (0, 0)


def test_idle_time_handles_overlap(spark):
    import datetime as dt
    t0 = dt.datetime(2018, 1, 1)
    spans = [(0, 10), (2, 4), (12, 13)]
    rows = []
    for i, (a, b) in enumerate(spans):
        rows.append((2 * i, "c", "X", i, "start", None, t0 + dt.timedelta(hours=a), t0))
        rows.append((2 * i + 1, "c", "X", i, "complete", None, t0 + dt.timedelta(hours=b), t0))
    out = PM.idle_time(PM.event_instances(_events(spark, rows))).collect()
    assert out[0].idle_hours == pytest.approx(2.0)


def test_stream_resumes_without_loss_or_double_counting(spark, sf_dir):
    events = spark.read.parquet(f"{sf_dir}/care_events.parquet")
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(scratch, "src")
    # Two arrivals: the second repeats some rows of the first and brings the rest, including late rows.
    first = events.filter(F.col("event_row_id") % 2 == 0)
    second = events.filter((F.col("event_row_id") % 2 == 1) | (F.col("event_row_id") % 10 == 0))
    first.write.parquet(os.path.join(src, "part1"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    glob = os.path.join(src, "*")
    q = run_instance_stream(spark, src + "/*/*.parquet", events.schema, out, ckpt)
    q.awaitTermination()
    second.write.parquet(os.path.join(src, "part2"))
    q = run_instance_stream(spark, src + "/*/*.parquet", events.schema, out, ckpt)
    q.awaitTermination()
    q = run_instance_stream(spark, src + "/*/*.parquet", events.schema, out, ckpt)
    q.awaitTermination()
    got = read_instances(spark, out)
    want = PM.event_instances(events)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_long_traces_are_told_apart_exactly(spark, monkeypatch):
    """Traces made up to differ in one place only, or to repeat, in pieces of three activities."""
    monkeypatch.setattr(PM, "PIECE", 3)
    traces = ["a" * 40, "a" * 41, "a" * 39 + "b", "b" + "a" * 39, "a" * 40, "ab", "ba", "ab", "abc", "abcabcabcabc", "abcabcabcabd"]
    rows = [(f"c{i}", p, a) for i, t in enumerate(traces) for p, a in enumerate(t, 1)]
    pos = spark.createDataFrame(rows, "case_id string, position long, activity string")
    got = {"".join(r.trace): (r.n_cases, r.relative) for r in PM.trace_variants(pos).collect()}
    assert got == {t: (traces.count(t), pytest.approx(traces.count(t) / len(traces))) for t in set(traces)}
