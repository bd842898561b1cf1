"""Process mining over event logs: instances, traces, directly-follows graphs and timing statistics.

An event log has one row per lifecycle event (start, complete) of an
activity *instance*; instances belong to *cases* (visits).  Events are
collapsed to instances once (one aggregation by instance id, which also
absorbs repeated and late rows because min/max are insensitive to
duplicates).  A case's *trace* is its activities ordered by start time, then
instance id.

Per-case order is computed with the chunked operators of
:mod:`sparkmill.operators.ordering` (chunks are calendar days of the start
time), so neighbours are joined by (case, position) and no case has to fit
in one task.  Distinct traces are told apart exactly, piece by piece
(:func:`trace_names`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.operators.ordering import global_order, ordered_index, previous_values, running_total
from sparkmill.operators.quantiles import five_numbers
from sparkmill.operators.relational import checked_broadcast
from sparkmill.sources.tables import materialize

CASE, ACTIVITY, INSTANCE, RESOURCE = "case_id", "activity", "activity_instance", "resource"
# Traces are compared in pieces of this many activities.
PIECE = 64
MICROS_PER = {"secs": 1e6, "mins": 6e7, "hours": 3.6e9, "days": 8.64e10}


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a time-zone-free timestamp (no session time zone involved)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c.cast("timestamp_ntz"))


def duration(end: Column | str, start: Column | str, units: str = "mins") -> Column:
    """``end - start`` in ``units`` (secs, mins, hours or days)."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(MICROS_PER[units])


def time_of_day(c: Column | str) -> Column:
    """Seconds since midnight."""
    c = F.col(c) if isinstance(c, str) else c
    return (epoch_micros(c) - epoch_micros(F.to_date(c))) / F.lit(1e6)


def event_instances(events: DataFrame) -> DataFrame:
    """One row per activity instance with start, end and resource.

    ``start_ts`` is the earliest 'start' event, ``end_ts`` the latest
    'complete' event (NULL if none); the resource is the start event's, else
    the complete event's.  Repeated events change nothing.
    """
    is_start = F.col("lifecycle") == "start"
    is_complete = F.col("lifecycle") == "complete"
    return events.groupBy(INSTANCE).agg(
        F.min(CASE).alias(CASE), F.min(ACTIVITY).alias(ACTIVITY),
        F.coalesce(F.max(F.when(is_start, F.col(RESOURCE))), F.max(F.when(is_complete, F.col(RESOURCE))))
        .alias(RESOURCE),
        F.min(F.when(is_start, F.col("ts"))).alias("start_ts"),
        F.max(F.when(is_complete, F.col("ts"))).alias("end_ts"),
    ).select(INSTANCE, CASE, ACTIVITY, RESOURCE, "start_ts", "end_ts")


def positioned(instances: DataFrame) -> DataFrame:
    """Instances with ``position``: 1-based place in the case's trace."""
    chunk = F.coalesce(F.unix_date(F.to_date("start_ts")), F.lit(2 ** 30))
    return ordered_index(instances, [CASE], [F.col("start_ts").asc_nulls_last(), F.col(INSTANCE)], chunk, "position")


def trace_names(pos: DataFrame) -> tuple[DataFrame, bool]:
    """Per case a ``name``, an array that two cases share exactly if their traces are equal; and whether it is the trace.

    Traces of up to ``PIECE`` activities are their own names.  If there are
    longer ones, all traces are cut into pieces of that length, the distinct
    pieces are numbered, and the numbers take the place of the activities
    until every case has a single piece.
    """
    items = pos.select(CASE, "position", F.col(ACTIVITY).alias("value"))
    longest = items.agg(F.max("position")).first()[0] or 0
    whole = longest <= PIECE
    while True:
        ordered = F.array_sort(F.collect_list(F.struct("position", "value")))
        pieces = items.groupBy(CASE, F.ceil(F.col("position") / PIECE).alias("piece")).agg(ordered.alias("name"))
        pieces = pieces.select(CASE, F.col("piece").alias("position"), F.transform("name", lambda x: x["value"]).alias("name"))
        if longest <= PIECE:
            return pieces.select(CASE, "name"), whole
        pieces = materialize(pieces, "trace_pieces")
        numbers = pieces.select("name").distinct().withColumn("value", F.monotonically_increasing_id())
        items = pieces.join(materialize(numbers, "trace_pieces"), "name").select(CASE, "position", "value")
        longest = -(-longest // PIECE)


def trace_variants(pos: DataFrame) -> DataFrame:
    """Distinct traces with the number and share of cases following each."""
    pos = materialize(pos.select(CASE, "position", ACTIVITY), "traces")
    names, whole = trace_names(pos)
    names = materialize(names, "trace_names")
    variants = names.groupBy("name").agg(F.count(F.lit(1)).alias("n_cases"), F.min(CASE).alias(CASE))
    if whole:
        traces = variants.withColumnRenamed("name", "trace")
    else:
        examples = pos.join(variants.select(CASE), CASE, "left_semi").groupBy(CASE).agg(
            F.array_sort(F.collect_list(F.struct("position", ACTIVITY))).alias("t"))
        traces = variants.join(examples, CASE).withColumn("trace", F.transform("t", lambda x: x[ACTIVITY]))
    return traces.select("trace", "n_cases", (F.col("n_cases") / F.lit(names.count())).alias("relative"))


def commonest_first() -> list[Column]:
    """The order of variants: most cases first, ties by the trace as text."""
    return [F.col("n_cases").desc(), F.array_join("trace", ",").asc()]


def trace_coverage(variants: DataFrame, coverage: float = 0.9) -> DataFrame:
    """The fewest most common variants whose cumulative share reaches ``coverage``."""
    ranked = global_order(variants, commonest_first(), {"so_far": "n_cases"}, "rank")
    total = F.lit(variants.agg(F.sum("n_cases")).first()[0])
    return ranked.where((F.col("so_far") - F.col("n_cases")) / total < coverage - 1e-12).select(
        F.col("rank").cast("int"), "trace", "n_cases", (F.col("so_far") / total).alias("cum_relative"))


def departures(pos: DataFrame, path: Sequence[str]) -> DataFrame:
    """Where cases first leave a given path: per ``step``, ``expected`` and ``actual`` activity the number and share of
    cases and their mean duration in hours.

    An activity is null where that trace has ended; all three are null for cases that follow the path to its end.
    """
    steps = pos.sparkSession.createDataFrame([*enumerate(path, 1)], "position long, expected string")
    compared = pos.join(checked_broadcast(steps), "position", "left")
    differs = ~F.col(ACTIVITY).eqNullSafe(F.col("expected"))
    per_case = compared.groupBy(CASE).agg(
        F.min(F.when(differs, F.struct("position", "expected", F.col(ACTIVITY).alias("actual")))).alias("first"),
        F.max("position").alias("n"), duration(F.greatest(F.max("end_ts"), F.max("start_ts")), F.min("start_ts"), "hours").alias("hours"))
    early = F.when(F.col("n") < len(path), F.struct(
        (F.col("n") + 1).alias("position"), F.get(F.lit(list(path)), F.col("n").cast("int")).alias("expected"),
        F.lit(None).cast("string").alias("actual")))
    per_case = per_case.select(F.coalesce("first", early).alias("at"), "hours")
    found = per_case.groupBy(F.col("at.position").cast("int").alias("step"), "at.expected", "at.actual").agg(
        F.count(F.lit(1)).alias("n_cases"), F.avg("hours").alias("mean_hours"))
    total = found.agg(F.sum("n_cases").alias("all"))
    return found.crossJoin(F.broadcast(total)).select(
        "step", "expected", "actual", "n_cases", (F.col("n_cases") / F.col("all")).alias("relative"), "mean_hours")


def directly_follows(pos: DataFrame, with_ends: bool = True) -> DataFrame:
    """Consecutive pairs (from, to) of each case's trace; with Start and End markers when ``with_ends``."""
    prev = previous_values(pos, [CASE], "position", [ACTIVITY, "end_ts"])
    pairs = prev.filter(F.col(f"{ACTIVITY}_prev").isNotNull() | F.lit(with_ends)).select(
        CASE, F.coalesce(F.col(f"{ACTIVITY}_prev"), F.lit("Start")).alias("from_activity"),
        F.col(ACTIVITY).alias("to_activity"), F.col("end_ts_prev").alias("from_end"), "start_ts",
        F.col(f"{ACTIVITY}_prev").isNull().alias("__first"))
    if not with_ends:
        return pairs.filter(~F.col("__first")).drop("__first")
    lengths = pos.groupBy(CASE).agg(F.max("position").alias("__len"))
    last = pos.join(lengths, CASE).filter(F.col("position") == F.col("__len")).select(
        CASE, F.col(ACTIVITY).alias("from_activity"), F.lit("End").alias("to_activity"),
        F.lit(None).cast("timestamp").alias("from_end"), F.lit(None).cast("timestamp").alias("start_ts"),
        F.lit(False).alias("__first"))
    return pairs.unionByName(last).drop("__first")


def process_map(pos: DataFrame) -> DataFrame:
    """Directly-follows edge counts, including Start and End."""
    return directly_follows(pos).groupBy("from_activity", "to_activity").agg(F.count(F.lit(1)).alias("n"))


def performance_map(pos: DataFrame, units: str = "mins") -> DataFrame:
    """Waiting time on each directly-follows edge: next start minus this end (negative on overlap)."""
    pairs = directly_follows(pos, with_ends=False).filter(F.col("from_end").isNotNull())
    wait = duration("start_ts", "from_end", units)
    return pairs.groupBy("from_activity", "to_activity").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg(wait).alias(f"mean_wait_{'minutes' if units == 'mins' else units}"))


def activity_repetitions(pos: DataFrame) -> DataFrame:
    """Per activity: immediate repeats (self-loops) and returns after another activity (repetitions)."""
    prev = previous_values(pos, [CASE], "position", [ACTIVITY])
    first = pos.groupBy(CASE, ACTIVITY).agg(F.min("position").alias("__first"))
    tagged = prev.join(first, [CASE, ACTIVITY])
    self_loop = F.col(f"{ACTIVITY}_prev") == F.col(ACTIVITY)
    repetition = (F.col("position") > F.col("__first")) & ~F.coalesce(self_loop, F.lit(False))
    per_case = tagged.groupBy(ACTIVITY, CASE).agg(F.count_if(self_loop).alias("__loops"),
                                                  F.count_if(repetition).alias("__reps"))
    return per_case.groupBy(ACTIVITY).agg(
        F.sum("__loops").cast("bigint").alias("n_self_loops"), F.sum("__reps").cast("bigint").alias("n_repetitions"),
        F.count_if(F.col("__reps") > 0).cast("bigint").alias("n_cases_with_repetition"))


def idle_time(instances: DataFrame, units: str = "hours") -> DataFrame:
    """Per case: time between first start and last end when no instance runs.

    Sorted by start, each instance's gap is its start minus the latest end of
    the instances before it; the idle time is the sum of positive gaps (the
    span minus the length of the union of intervals).
    """
    done = instances.filter(F.col("end_ts").isNotNull() & F.col("start_ts").isNotNull())
    chunk = F.unix_date(F.to_date("start_ts"))
    run = running_total(done, [CASE], [F.col("start_ts"), F.col(INSTANCE)], chunk, epoch_micros("end_ts"), "max",
                        "__prev_end", include_current=False)
    gap = F.col("__gap")
    run = run.withColumn("__gap", epoch_micros("start_ts") - F.col("__prev_end"))
    return run.groupBy(CASE).agg(
        (F.coalesce(F.sum(F.when(gap > 0, gap)), F.lit(0)) / F.lit(MICROS_PER[units])).alias(f"idle_{units}"))


def case_ranks(per_case: DataFrame, key: Column, bucket: Column, name: str = "case_rank") -> DataFrame:
    """Rank cases globally by ``key`` then case id, with a coarse ``bucket`` of the key for balance."""
    return ordered_index(per_case.withColumn("__all", F.lit(1)), ["__all"], [key, F.col(CASE)], bucket, name) \
        .drop("__all")


def dotted_timeline(instances: DataFrame) -> DataFrame:
    """Per instance: days since its case's first start and time of day; cases ranked by start time of day."""
    first = instances.groupBy(CASE).agg(F.min("start_ts").alias("__first"))
    first = first.withColumn("__tod", time_of_day("__first"))
    ranked = case_ranks(first, F.col("__tod").asc_nulls_last(),
                        F.coalesce(F.floor(F.col("__tod") / 60), F.lit(10 ** 6)))
    out = instances.join(ranked, CASE)
    return out.select(INSTANCE, CASE, ACTIVITY, (duration("start_ts", "__first", "days")).alias("relative_days"),
                      time_of_day("start_ts").alias("time_of_day"), F.col("case_rank").cast("int").alias("case_rank"))


def log_summary(events: DataFrame, pos: DataFrame) -> DataFrame:
    """Counts of events, cases, activities, instances, traces and resources, and the time span."""
    # One distinct count at a time: several in one aggregation would multiply the rows.
    counts = [events.agg(F.count_distinct(c).alias(name)) for name, c in (
        ("n_events", "event_row_id"), ("n_cases", CASE), ("n_activities", ACTIVITY), ("n_instances", INSTANCE),
        ("n_resources", RESOURCE))]
    counts.append(trace_names(pos)[0].agg(F.count_distinct("name").alias("n_traces")))
    span = events.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return reduce(DataFrame.crossJoin, counts, span).select(
        "n_events", "n_cases", "n_activities", "n_instances", "n_traces", "n_resources", "first_ts", "last_ts")


def resource_frequency(instances: DataFrame) -> DataFrame:
    """Instances per (resource, activity) with shares of the resource's and the activity's totals."""
    counts = instances.filter(F.col(RESOURCE).isNotNull()).groupBy(RESOURCE, ACTIVITY).agg(
        F.count(F.lit(1)).alias("n"))
    by_res = counts.groupBy(RESOURCE).agg(F.sum("n").alias("__r"))
    by_act = counts.groupBy(ACTIVITY).agg(F.sum("n").alias("__a"))
    out = counts.join(by_res, RESOURCE).join(by_act, ACTIVITY)
    return out.select(RESOURCE, ACTIVITY, "n", (F.col("n") / F.col("__r")).alias("share_of_resource"),
                      (F.col("n") / F.col("__a")).alias("share_of_activity"))


def share_of_cases(instances: DataFrame, key: str, drop_null: bool = False) -> DataFrame:
    """Distinct cases per value of ``key`` and their share of all cases."""
    total = instances.agg(F.count_distinct(CASE).alias("__cases"))
    base = instances.filter(F.col(key).isNotNull()) if drop_null else instances
    counts = base.groupBy(key).agg(F.count_distinct(CASE).alias("n_cases"))
    return counts.crossJoin(total).select(key, "n_cases", (F.col("n_cases") / F.col("__cases")).alias("relative"))


def activity_frequency(instances: DataFrame) -> DataFrame:
    counts = instances.groupBy(ACTIVITY).agg(F.count(F.lit(1)).alias("n_instances"))
    total = instances.agg(F.count(F.lit(1)).alias("__n"))
    return counts.crossJoin(total).select(ACTIVITY, "n_instances",
                                          (F.col("n_instances") / F.col("__n")).alias("relative"))


def activity_staffing(instances: DataFrame) -> DataFrame:
    """Per activity: how many resources perform it and how its instances spread over them."""
    counts = instances.where(F.col(RESOURCE).isNotNull()).groupBy(ACTIVITY, RESOURCE).agg(F.count(F.lit(1)).alias("c"))
    totals = counts.groupBy(ACTIVITY).agg(F.sum("c").alias("total"))
    return five_numbers(counts, "c", [ACTIVITY]).join(totals, ACTIVITY).select(
        ACTIVITY, F.col("n").alias("n_resources"), "total", "min", "q1", "median", "mean", "q3", "max", "st_dev")


def resource_workload(instances: DataFrame) -> DataFrame:
    """Instances per resource and their share of all instances that name a resource."""
    counts = instances.where(F.col(RESOURCE).isNotNull()).groupBy(RESOURCE).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("__all"))
    return counts.crossJoin(total).select(RESOURCE, "n", (F.col("n") / F.col("__all")).alias("relative"))


def slice_cases(events: DataFrame, first: int, last: int) -> DataFrame:
    """All distinct events of the cases ranked ``first`` to ``last`` by their earliest event time.

    Only the top ``last`` cases are kept from the ranking (a bounded top-k),
    then their events are fetched with a semi join.
    """
    starts = events.groupBy(CASE).agg(F.min("ts").alias("__t"))
    top = starts.orderBy(F.col("__t").asc_nulls_last(), F.col(CASE)).limit(last)
    ranked = top.withColumn("case_rank", F.row_number().over(Window.orderBy(F.col("__t").asc_nulls_last(),
                                                                            F.col(CASE))).cast("int")) \
        .filter(F.col("case_rank") >= first).select(CASE, "case_rank")
    return events.join(F.broadcast(ranked), CASE).dropDuplicates(["event_row_id"])


def late_events(events: DataFrame, lag_hours: float = 24.0) -> DataFrame:
    """Per logging date: events recorded more than ``lag_hours`` after they happened, and the longest lag."""
    lag = duration("logged_at", "ts", "hours")
    late = events.withColumn("__lag", lag).filter(F.col("__lag") > lag_hours).dropDuplicates(["event_row_id"])
    return late.groupBy(F.to_date("logged_at").alias("logged_date")).agg(
        F.count(F.lit(1)).alias("n_late"), F.max("__lag").alias("max_lag_hours"))
