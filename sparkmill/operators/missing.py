"""Missing-data analysis: where values are absent, how often, in which combinations and in what runs.

A value is missing when it is NULL, or NaN in a floating-point column; text
such as '.' or '' is a value.  Column summaries are one aggregation over the
table; row summaries are narrow (no shuffle); ordered summaries per series
use the chunked ordering helpers so one long series is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmill.functions.exprs import missing_flag_exprs
from sparkmill.operators.ordering import nearest_known, ordered_index, previous_values, running_total
from sparkmill.operators.process import epoch_micros


def missing_flags(df: DataFrame, columns: Sequence[str] | None = None, suffix: str = "_miss") -> DataFrame:
    """Add a boolean ``<col><suffix>`` per column."""
    return df.withColumns({f"{c}{suffix}": e for c, e in missing_flag_exprs(df, columns).items()})


def missing_totals(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Table-level missing and complete counts and proportions (over all cells of the columns)."""
    flags = missing_flag_exprs(df, columns)
    n_miss = sum((F.count_if(e) for e in flags.values()), F.lit(0))
    rows = F.count(F.lit(1))
    cells = rows * F.lit(len(flags))
    complete_rows = F.count_if(~F.coalesce(*[F.when(e, F.lit(True)) for e in flags.values()]).isNotNull())
    return df.agg(n_miss.cast("bigint").alias("n_miss"), (cells - n_miss).cast("bigint").alias("n_complete"),
                  (n_miss / cells).alias("prop_miss"), ((cells - n_miss) / cells).alias("prop_complete"),
                  complete_rows.cast("bigint").alias("n_complete_rows"))


def missing_by_column(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(variable, n_miss, pct_miss)`` for each column, from one aggregation."""
    flags = missing_flag_exprs(df, columns)
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(e).cast("bigint").alias(f"m{i}") for i, e in enumerate(flags.values())])
    pairs = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(f"m{i}").alias("n_miss"))
                      for i, c in enumerate(flags)])
    return wide.select("__rows", F.inline(pairs)).select(
        "variable", "n_miss", (F.lit(100.0) * F.col("n_miss") / F.col("__rows")).alias("pct_miss"))


def missing_count(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    flags = missing_flag_exprs(df, columns)
    return sum((F.when(e, 1).otherwise(0) for e in flags.values()), F.lit(0)).cast("int")


def missing_by_row(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """``(key, n_miss, pct_miss)`` per row; no shuffle."""
    names = list(columns) if columns is not None else df.columns
    n = missing_count(df, names)
    return df.select(key, n.alias("n_miss"), (F.lit(100.0) * n / F.lit(len(names))).alias("pct_miss"))


def missing_column_table(by_column: DataFrame) -> DataFrame:
    """How many columns have each missing count."""
    total = by_column.agg(F.count(F.lit(1)).alias("__vars"))
    g = by_column.groupBy(F.col("n_miss").cast("bigint").alias("n_miss_in_var")).agg(
        F.count(F.lit(1)).alias("n_vars"))
    return g.crossJoin(total).select("n_miss_in_var", "n_vars",
                                     (F.lit(100.0) * F.col("n_vars") / F.col("__vars")).alias("pct_vars"))


def missing_row_table(by_row: DataFrame) -> DataFrame:
    """How many rows have each missing count."""
    total = by_row.agg(F.count(F.lit(1)).alias("__rows"))
    g = by_row.groupBy(F.col("n_miss").cast("int").alias("n_miss_in_case")).agg(F.count(F.lit(1)).alias("n_cases"))
    return g.crossJoin(total).select("n_miss_in_case", "n_cases",
                                     (F.lit(100.0) * F.col("n_cases") / F.col("__rows")).alias("pct_cases"))


def missing_runs(df: DataFrame, column: str, by: Sequence[str], order: Sequence[Column | str], chunk: Column
                 ) -> DataFrame:
    """Maximal streaks of missing or present values of ``column`` along ``order`` within ``by``.

    A run starts where the missing flag differs from the previous row's; the
    running count of starts numbers the runs.  Both steps are chunked, so a
    very long series does not fall into one task.
    """
    by = list(by)
    flag = missing_flag_exprs(df, [column])[column]
    staged = df.select(*by, *[o for o in order if isinstance(o, str)], flag.alias("__m"), chunk.alias("__c"))
    idx = ordered_index(staged, by, order, F.col("__c"), "__pos")
    prev = previous_values(idx, by, "__pos", ["__m"])
    starts = prev.withColumn("__start", F.when(F.col("__m_prev").isNull() | (F.col("__m_prev") != F.col("__m")), 1)
                             .otherwise(0))
    numbered = running_total(starts, by, [F.col("__pos")], F.col("__c"), F.col("__start"), "sum", "run")
    return numbered.groupBy(*by, "run").agg(
        F.first(F.when(F.col("__m"), F.lit("missing")).otherwise(F.lit("complete"))).alias("run_type"),
        F.count(F.lit(1)).alias("run_length")).select(*by, F.col("run").cast("int").alias("run"), "run_type",
                                                       "run_length")


def missing_spans(df: DataFrame, column: str, by: Sequence[str], order: Sequence[Column | str], chunk: Column,
                  span_every: int = 100) -> DataFrame:
    """Missing and present counts of ``column`` per block of ``span_every`` consecutive rows per group.

    The last block may be shorter; its proportion divides by its real size.
    """
    by = list(by)
    flag = missing_flag_exprs(df, [column])[column]
    staged = df.select(*by, *[o for o in order if isinstance(o, str)], flag.alias("__m"))
    idx = ordered_index(staged, by, order, chunk, "__pos")
    span = (F.floor((F.col("__pos") - 1) / span_every) + 1).cast("int")
    return idx.groupBy(*by, span.alias("span")).agg(
        F.count_if("__m").cast("bigint").alias("n_miss"), F.count_if(~F.col("__m")).cast("bigint").alias("n_complete"),
        (F.count_if("__m") / F.count(F.lit(1))).alias("prop_miss"))


def missing_pattern_column(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Sorted array of the names of the row's missing columns."""
    flags = missing_flag_exprs(df, columns)
    return F.array_sort(F.array_compact(F.array(*[F.when(e, F.lit(c)) for c, e in flags.items()])))


def missing_patterns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows per combination of columns missing together (rows with no gap are left out)."""
    pattern = missing_pattern_column(df, columns)
    return df.select(pattern.alias("missing_columns")).filter(F.size("missing_columns") > 0) \
        .groupBy("missing_columns").agg(F.count(F.lit(1)).alias("n_rows"))


def missing_by_factor(df: DataFrame, factor: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing count and percent per level of ``factor`` and column; a NULL level is its own group."""
    names = [c for c in (columns if columns is not None else df.columns) if c != factor]
    flags = missing_flag_exprs(df, names)
    long = df.select(F.col(factor).cast("string").alias("level"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("variable"), e.alias("__m")) for c, e in flags.items()])))
    return long.groupBy("level", "variable").agg(
        F.count_if("__m").cast("bigint").alias("n_miss"),
        (F.lit(100.0) * F.count_if("__m") / F.count(F.lit(1))).alias("pct_miss"))


def shadow_matrix(df: DataFrame, columns: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """``<col>_na`` columns holding 'NA' or '!NA', after the ``keep`` columns (such as a row key)."""
    flags = missing_flag_exprs(df, columns)
    return df.select(*keep, *[F.when(e, F.lit("NA")).otherwise(F.lit("!NA")).alias(f"{c}_na")
                              for c, e in flags.items()])


def bind_shadow(df: DataFrame, columns: Sequence[str] | None = None, only_missing: bool = False) -> DataFrame:
    """The data plus shadow columns (in table order); ``only_missing`` keeps shadows of columns with gaps.

    ``only_missing`` needs one aggregation first to learn which columns have
    gaps (a list bounded by the number of columns).
    """
    names = [c for c in df.columns if columns is None or c in set(columns)]
    if only_missing:
        counts = missing_by_column(df, names).filter(F.col("n_miss") > 0).select("variable").collect()
        keep = {r.variable for r in counts}
        names = [c for c in names if c in keep]
    flags = missing_flag_exprs(df, names)
    return df.withColumns({f"{c}_na": F.when(e, F.lit("NA")).otherwise(F.lit("!NA")) for c, e in flags.items()})


def fill_between(df: DataFrame, columns: Sequence[str], by: Sequence[str], time: str, order: Sequence[str], chunk: Column
                 ) -> DataFrame:
    """Replace missing values by the straight line in time between the nearest known ones of the same series.

    Neighbours at the same time give their mean.  A value without a known one on either side becomes NULL.  Infinite
    values stay as they are, but no line is drawn to them.
    """
    missing = missing_flag_exprs(df, columns)
    known = {c: F.when(~missing[c] & (F.abs(c) < float("inf")), F.struct(epoch_micros(time).alias("t"), F.col(c).alias("v")))
             for c in columns}
    near = nearest_known(df, by, order, chunk, known)

    def line(c: str) -> Column:
        a, b = F.col(f"{c}_before"), F.col(f"{c}_after")
        part = F.coalesce(F.try_divide(epoch_micros(time) - a["t"], b["t"] - a["t"]), F.lit(0.5))
        value = a["v"] * (1 - part) + b["v"] * part
        between = F.greatest(F.least(value, F.greatest(a["v"], b["v"])), F.least(a["v"], b["v"]))
        return F.when(a.isNotNull() & b.isNotNull(), between)

    return near.select(*(F.when(missing[c], line(c)).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
                         for c in df.columns))


def gap_dependence(df: DataFrame, gaps: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For each pair of different columns, compare one's values where the other is missing with those where it is not.

    Counts and means of both groups and Welch's t statistic, all from one aggregation.
    """
    missing = missing_flag_exprs(df, list(dict.fromkeys([*gaps, *values])))
    pairs = []
    for gap in gaps:
        for value in values:
            if gap != value:
                with_gap, full = (F.when(~missing[value] & rows, F.col(value).cast("double")) for rows in (missing[gap], ~missing[gap]))
                pairs.append(F.struct(
                    F.lit(gap).alias("gap_column"), F.lit(value).alias("value_column"),
                    F.count(with_gap).alias("n_gap"), F.avg(with_gap).alias("mean_gap"), F.var_samp(with_gap).alias("v_gap"),
                    F.count(full).alias("n_full"), F.avg(full).alias("mean_full"), F.var_samp(full).alias("v_full")))
    found = df.agg(*(p.alias(f"p{i}") for i, p in enumerate(pairs)))
    spread = F.sqrt(F.col("v_gap") / F.col("n_gap") + F.col("v_full") / F.col("n_full"))
    return found.select(F.inline(F.array(*found.columns))).withColumn(
        "statistic", F.try_divide(F.col("mean_gap") - F.col("mean_full"), spread)).drop("v_gap", "v_full")


def missing_map(df: DataFrame, order: Column, bucket_rows: Column, columns: Sequence[str] | None = None
                ) -> DataFrame:
    """Share of missing values per column in buckets along an ordering (the data behind a missingness map)."""
    flags = missing_flag_exprs(df, columns)
    long = df.select(bucket_rows.alias("bucket"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("variable"), e.alias("__m")) for c, e in flags.items()])))
    return long.groupBy("bucket", "variable").agg(F.avg(F.col("__m").cast("double")).alias("prop_miss"),
                                                  F.count(F.lit(1)).alias("n"))


def missing_clusters(df: DataFrame, key: str, columns: Sequence[str] | None = None, k: int = 4, seed: int = 1
                     ) -> DataFrame:
    """Cluster rows by which columns are missing, to order a missingness map.

    Rows are reduced to their distinct missingness patterns with counts (at
    most 2^columns, in practice a handful), a weighted bisecting k-means
    groups the patterns, and each row takes its pattern's cluster.  Clusters
    are numbered by size (largest first); ``map_order`` sorts rows by cluster,
    then pattern, then key.
    """
    from pyspark.ml.clustering import BisectingKMeans
    from pyspark.ml.functions import array_to_vector

    names = [c for c in (columns if columns is not None else df.columns) if c != key]
    flags = missing_flag_exprs(df, names)
    vec = F.array(*[e.cast("double") for e in flags.values()])
    rows = df.select(key, vec.alias("__v"), missing_pattern_column(df, names).alias("missing_columns"))
    patterns = rows.groupBy("__v", "missing_columns").agg(F.count(F.lit(1)).cast("double").alias("__w"))
    patterns = patterns.withColumn("features", array_to_vector("__v")).cache()
    n_patterns = patterns.count()
    if n_patterns >= 2:
        model = BisectingKMeans(k=min(k, n_patterns), seed=seed, weightCol="__w", featuresCol="features",
                                predictionCol="__cluster").fit(patterns)
        labelled = model.transform(patterns)
    else:
        labelled = patterns.withColumn("__cluster", F.lit(0))
    sizes = labelled.groupBy("__cluster").agg(F.sum("__w").alias("__size"))
    from pyspark.sql import Window
    ranked = sizes.withColumn("cluster", F.row_number().over(Window.orderBy(F.col("__size").desc(), "__cluster"))
                              .cast("int"))
    lab = labelled.join(ranked, "__cluster").select("__v", "cluster")
    out = rows.join(F.broadcast(lab), "__v").select(key, "missing_columns", "cluster",
                                                    F.size("missing_columns").alias("n_miss"))
    return out
