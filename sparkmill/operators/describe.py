"""Descriptive summaries: column profiles, histograms, box statistics, densities and shares.

Quartiles are exact and interpolate linearly between order statistics; they
come from :mod:`sparkmill.operators.quantiles`.  The other figures are
aggregations with partial (map-side) combining; nothing is collected to the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmill.functions.exprs import FLOAT_TYPES, is_missing
from sparkmill.operators.ordering import null_safe_join
from sparkmill.operators.quantiles import quantiles
from sparkmill.operators.relational import checked_broadcast
from sparkmill.sources.tables import materialize


def profile_table(df: DataFrame, nan_is_missing: bool = True, distinct: bool = True,
                  nan_in_stats: bool = False) -> DataFrame:
    """One row per column: type, missing count, distinct count and numeric summary.

    The table is turned into long form ``(column, missing, number, text)`` with
    one ``inline`` per row and counted once per distinct value, so all columns
    share a single pass; every figure comes from these counts.  ``n_null`` counts NULL, and NaN too in float columns when
    ``nan_is_missing``; numeric statistics use present values only (NaN
    excluded unless ``nan_in_stats``).
    """
    fields = df.schema.fields
    entries = []
    for f in fields:
        c = F.col(f"`{f.name}`")
        numeric = isinstance(f.dataType, T.NumericType)
        missing = is_missing(c, f.dataType) if nan_is_missing else c.isNull()
        number = c.cast("double") if numeric else F.lit(None).cast("double")
        if numeric and isinstance(f.dataType, FLOAT_TYPES) and not nan_in_stats:
            number = F.when(~F.isnan(c), number)
        # Adding 0.0 turns -0.0 into 0.0, so the two zeros count as one distinct value.
        text = (c + F.lit(0.0)).cast("string") if isinstance(f.dataType, FLOAT_TYPES) else c.cast("string")
        entries.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                                missing.alias("missing"), number.alias("number"), text.alias("text")))
    cell = ["column_name", "data_type", "missing", "number", *(["text"] if distinct else [])]
    counts = df.select(F.inline(F.array(*entries))).groupBy(*cell).agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts, "profile_counts")
    known = F.when(F.col("number").isNotNull(), F.col("n"))
    aggs = [F.first("data_type").alias("data_type"),
            F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).cast("bigint").alias("n_null")]
    if distinct:
        aggs.append(F.count("text").cast("bigint").alias("n_distinct"))
    aggs += [F.min("number").alias("min"), F.try_divide(F.sum(F.col("number") * F.col("n")), F.sum(known)).alias("mean"),
             F.max("number").alias("max")]
    out = counts.groupBy("column_name").agg(*aggs).join(
        quantiles(counts, ["column_name"], "number", count="n"), "column_name", "left")
    cols = ["column_name", "data_type", "n_null"] + (["n_distinct"] if distinct else []) + [
        F.col("min"), F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
        "mean", "max"]
    return out.select(*cols)


def histogram(df: DataFrame, value: str, binwidth: float, by: Sequence[str] = (), log10: bool = False) -> DataFrame:
    """Counts per bin ``[k w, (k+1) w)`` of ``value`` (optionally of its log10), per group; empty bins omitted."""
    v = F.log10(F.col(value)) if log10 else F.col(value)
    k = F.floor(v / F.lit(binwidth))
    return (df.filter(v.isNotNull() & ~F.isnan(v)).groupBy(*by, k.alias("__k")).agg(F.count(F.lit(1)).alias("n"))
            .select(*by, (F.col("__k") * F.lit(binwidth)).cast("double").alias("bin_start"), "n"))


def box_stats(df: DataFrame, value: Column, by: Sequence[str]) -> DataFrame:
    """Box-plot statistics per group: quartiles, whiskers within 1.5 IQR, outlier count.

    Quartiles come from one aggregation; the whiskers and outliers from a
    second pass over the rows joined to their group's quartiles.
    """
    staged = df.select(*by, value.alias("__x")).filter(F.col("__x").isNotNull())
    q = null_safe_join(staged.groupBy(*by).agg(F.count(F.lit(1)).alias("n")), quantiles(staged, by, "__x", name="__q"),
                       by)
    q = q.select(*by, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"))
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    # Stored, the quartiles have a known size and are broadcast when small, so the rows stay in place.
    joined = null_safe_join(staged, materialize(q, "box_quartiles"), by)
    inside = (F.col("__x") >= lo) & (F.col("__x") <= hi)
    return joined.groupBy(*by, "n", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("__x"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("__x"))).alias("whisker_high"),
        F.count_if(~inside).cast("bigint").alias("n_outliers"))


def group_shares(df: DataFrame, group: Sequence[str], category: str, name: str = "share") -> DataFrame:
    """Count per (group, category) and its share within the group."""
    counts = df.groupBy(*group, category).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(*group).agg(F.sum("n").alias("__total"))
    return counts.join(totals, list(group)).withColumn(name, F.col("n") / F.col("__total")).drop("__total")


# Cells per bandwidth, powers kept per cell, and bandwidths beyond which a value adds nothing (below 1e-22).
KERNEL_CELLS, KERNEL_POWERS, KERNEL_REACH = 64, 6, 10.0


def kernel_density(df: DataFrame, value: str, by: Sequence[str], points: int = 512, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density per group on ``points`` evenly spaced points.

    Bandwidth is ``0.9 min(sd, IQR / 1.34) n^-0.2`` (sample sd, interpolated
    quartiles); the grid runs from ``min - cut*bw`` to ``max + cut*bw``.
    Values are first summed up in cells a 64th of a bandwidth wide, as powers of
    their distance d from the middle.  A cell then adds phi(t) He_j(t) d^j / j!,
    j = 0 to 5, to a grid point t bandwidths away, which is the kernel's series
    around the middle.  So the work depends on the cells and the grid, not on
    the number of values, and what the series leaves out is below 2e-15 per
    value, in units of 1 / bandwidth.  Groups with fewer than two values or zero
    spread are left out.
    """
    by = list(by)
    vals = df.select(*by, F.col(value).cast("double").alias("__x")).filter(
        F.col("__x").isNotNull() & ~F.isnan("__x"))
    stats = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("__n"), F.stddev_samp("__x").alias("__sd"), F.min("__x").alias("__min"),
        F.max("__x").alias("__max"))
    stats = stats.join(quantiles(vals, by, "__x", (0.25, 0.75), "__q"), by)
    iqr = (F.col("__q")[1] - F.col("__q")[0]) / 1.34
    spread = F.when(iqr > 0, F.least(F.col("__sd"), iqr)).otherwise(F.col("__sd"))
    stats = stats.withColumn("__bw", 0.9 * spread * F.pow(F.col("__n").cast("double"), -0.2)) \
        .filter((F.col("__n") >= 2) & (F.col("__bw") > 0))
    stats = stats.withColumn("__lo", F.col("__min") - cut * F.col("__bw")) \
        .withColumn("__gap", (F.col("__max") + cut * F.col("__bw") - F.col("__lo")) / (points - 1))
    stats = checked_broadcast(materialize(stats.select(*by, "__n", "__bw", "__lo", "__gap"), "density_grids"))

    # Places are counted in bandwidths from the first grid point.
    place = (F.col("__x") - F.col("__lo")) / F.col("__bw")
    cell = F.round(place * KERNEL_CELLS).cast("long")
    cells = vals.join(stats, by).select(*by, cell.alias("__k"), (place - cell / KERNEL_CELLS).alias("__d"))
    cells = cells.groupBy(*by, "__k").agg(F.count(F.lit(1)).alias("__m0"), *(
        F.sum(reduce(mul, [F.col("__d")] * j)).alias(f"__m{j}") for j in range(1, KERNEL_POWERS)))
    cells = cells.join(stats, by).withColumn("__z", F.col("__k") / KERNEL_CELLS)
    per_gap = F.col("__bw") / F.col("__gap")
    first = F.greatest(F.lit(0), F.ceil((F.col("__z") - KERNEL_REACH) * per_gap))
    last = F.least(F.lit(points - 1), F.floor((F.col("__z") + KERNEL_REACH) * per_gap))
    near = cells.where(first <= last).withColumn("__i", F.explode(F.sequence(first, last)))
    near = near.withColumn("__t", F.col("__i") / per_gap - F.col("__z"))
    t, hermite = F.col("__t"), [F.lit(1.0), F.col("__t")]
    for j in range(2, KERNEL_POWERS):
        hermite.append(t * hermite[-1] - (j - 1) * hermite[-2])
    series = reduce(add, (he * F.col(f"__m{j}") / math.factorial(j) for j, he in enumerate(hermite)))
    sums = near.groupBy(*by, "__i").agg(F.sum(F.exp(-0.5 * t * t) * series).alias("__s"))

    grid = stats.withColumn("__i", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(points - 1).cast("long"))))
    height = F.coalesce("__s", F.lit(0.0)) / (F.col("__n") * F.col("__bw") * math.sqrt(2 * math.pi))
    return grid.join(sums, [*by, "__i"], "left").select(
        *by, (F.col("__i") + 1).cast("int").alias("point"),
        (F.col("__lo") + F.col("__gap") * F.col("__i")).alias("x"), height.alias("density"))
