"""Inference for categorical data: proportions, differences, chi-squared tests and resampling.

Every statistic here depends on the data only through cell counts, so the
data is aggregated once in Spark (a tiny table per group), and resampling
draws whole replicate tables from the exact sampling distributions of those
counts: binomial for a bootstrap of a proportion, multinomial for a
bootstrap of several cells, hypergeometric (fixed margins) for permutations.
This gives the same null and bootstrap distributions as resampling rows,
with work proportional to the number of replicates rather than rows times
replicates.  Draws are seeded from ``(seed, group key)``, so results do not
depend on partitioning.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmill.functions.distributions import chisq_upper_tail
from sparkmill.operators.relational import checked_broadcast

DIRECTIONS = ("greater", "less", "two-sided")


def _rng(seed: int, key) -> np.random.Generator:
    return np.random.default_rng([int(seed), zlib.crc32(str(key).encode())])


def _lchoose(n: float, k: np.ndarray) -> np.ndarray:
    lg = np.vectorize(math.lgamma)
    return math.lgamma(n + 1) - lg(k + 1) - lg(n - k + 1)


def _window(mean: float, sd: float, lo: int, hi: int) -> np.ndarray:
    """Support points within 12 standard deviations of the mean (the rest has negligible mass)."""
    span = 12 * sd + 10
    return np.arange(max(lo, int(math.floor(mean - span))), min(hi, int(math.ceil(mean + span))) + 1)


def binomial_support(n: int, p: float) -> tuple[np.ndarray, np.ndarray]:
    if p <= 0 or p >= 1:
        k = np.array([0 if p <= 0 else n])
        return k, np.array([1.0])
    k = _window(n * p, math.sqrt(n * p * (1 - p)), 0, n)
    logp = _lchoose(n, k) + k * math.log(p) + (n - k) * math.log1p(-p)
    w = np.exp(logp - logp.max())
    return k, w / w.sum()


def hypergeometric_support(good: int, bad: int, sample: int) -> tuple[np.ndarray, np.ndarray]:
    n = good + bad
    lo, hi = max(0, sample - bad), min(good, sample)
    if n <= 1 or lo == hi:
        return np.array([lo]), np.array([1.0])
    mean = sample * good / n
    var = sample * good / n * bad / n * (n - sample) / (n - 1)
    k = _window(mean, math.sqrt(max(var, 0.0)), lo, hi)
    logp = _lchoose(good, k) + _lchoose(bad, sample - k) - math.lgamma(n + 1) + math.lgamma(sample + 1) + \
        math.lgamma(n - sample + 1)
    w = np.exp(logp - logp.max())
    return k, w / w.sum()


def stratified_draws(support: np.ndarray, probs: np.ndarray, reps: int, rng: np.random.Generator) -> np.ndarray:
    """``reps`` draws from a discrete distribution, one per equal-probability stratum.

    Each draw inverts the distribution function at ``(i + U_i) / reps``; the
    draws still follow the distribution exactly, but their empirical
    distribution is much closer to it than independent draws, which shrinks
    the simulation error of tail shares.
    """
    u = (np.arange(reps) + rng.random(reps)) / reps
    idx = np.minimum(np.searchsorted(np.cumsum(probs), u, side="right"), len(support) - 1)
    return support[idx]


def empirical_p_value(null: np.ndarray, observed: float, direction: str, tol: float = 1e-12) -> float:
    """Share of null statistics strictly beyond ``observed``; two-sided doubles the smaller tail (at most 1)."""
    null = null[~np.isnan(null)]
    if len(null) == 0 or observed is None or np.isnan(observed):
        return float("nan")
    upper = float(np.mean(null > observed + tol))
    lower = float(np.mean(null < observed - tol))
    if direction == "greater":
        return upper
    if direction == "less":
        return lower
    return min(1.0, 2.0 * min(upper, lower))


def success_counts(df: DataFrame, response: str, success: str, by: Sequence[str]) -> DataFrame:
    """Per group: rows with a response (``n``) and successes (``s``)."""
    rows = df.filter(F.col(response).isNotNull())
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                 F.count_if(F.col(response) == F.lit(success)).alias("s"))


def proportion_ci_normal(counts: DataFrame, by: Sequence[str], multiplier: float = 2.0) -> DataFrame:
    """Share with a normal-approximation interval ``p -/+ multiplier * se`` and the np >= 10 checks."""
    p = F.col("s") / F.col("n")
    se = F.sqrt(F.col("p") * (1 - F.col("p")) / F.col("n"))
    out = counts.withColumn("p", p).withColumn("se", se)
    return out.select(*by, "n", "p", "se", (F.col("p") - multiplier * F.col("se")).alias("lower"),
                      (F.col("p") + multiplier * F.col("se")).alias("upper"),
                      ((F.col("n") * F.col("p") >= 10) & (F.col("n") * (1 - F.col("p")) >= 10)).alias("valid"))


def _per_group(counts: DataFrame, by: Sequence[str], fields: list[T.StructField], fn) -> DataFrame:
    key_fields = [f for f in counts.schema.fields if f.name in by]
    schema = T.StructType(key_fields + fields)

    def run(batches):
        for pdf in batches:
            out = [fn(row) for _, row in pdf.iterrows()]
            yield pd.DataFrame([[row[k.name] for k in key_fields] + list(vals)
                                for (_, row), vals in zip(pdf.iterrows(), out)],
                               columns=[f.name for f in schema.fields])

    return counts.mapInPandas(run, schema)


def proportion_ci_bootstrap(counts: DataFrame, by: Sequence[str], reps: int = 500, seed: int = 42,
                            multiplier: float = 2.0) -> DataFrame:
    """Bootstrap SE of a share (sd of ``reps`` binomial resamples of size n) and ``p -/+ 2 se``."""
    def fn(row):
        n, s = int(row["n"]), int(row["s"])
        p = s / n
        draws = _rng(seed, tuple(row[b] for b in by)).binomial(n, p, size=reps) / n
        se = float(np.std(draws, ddof=1))
        return n, p, se, p - multiplier * se, p + multiplier * se

    fields = [T.StructField("n", T.LongType()), T.StructField("p", T.DoubleType()),
              T.StructField("se", T.DoubleType()), T.StructField("lower", T.DoubleType()),
              T.StructField("upper", T.DoubleType())]
    return _per_group(counts.filter(F.col("n") > 0), by, fields, fn)


def proportion_test(counts: DataFrame, by: Sequence[str], p0: float = 0.5, reps: int = 500, seed: int = 42,
                    direction: str = "two-sided") -> DataFrame:
    """Simulation test of ``share == p0``: null shares from ``reps`` binomial(n, p0) draws (stratified)."""
    def fn(row):
        n, s = int(row["n"]), int(row["s"])
        p_hat = s / n
        support, probs = binomial_support(n, p0)
        null = stratified_draws(support, probs, reps, _rng(seed, tuple(row[b] for b in by))) / n
        return n, p_hat, empirical_p_value(null, p_hat, direction)

    fields = [T.StructField("n", T.LongType()), T.StructField("p_hat", T.DoubleType()),
              T.StructField("p_value", T.DoubleType())]
    return _per_group(counts.filter(F.col("n") > 0), by, fields, fn)


def two_group_counts(df: DataFrame, response: str, success: str, group: str, levels: Sequence[str],
                     by: Sequence[str]) -> DataFrame:
    """Per group: size and successes of each of the two explanatory levels (rows missing either are dropped)."""
    rows = df.filter(F.col(response).isNotNull() & F.col(group).isNotNull() & F.col(group).isin(list(levels)))
    ok = F.col(response) == F.lit(success)
    g1, g2 = F.col(group) == F.lit(levels[0]), F.col(group) == F.lit(levels[1])
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(g1).alias("n1"), F.count_if(g1 & ok).alias("s1"),
        F.count_if(g2).alias("n2"), F.count_if(g2 & ok).alias("s2"))


def _diff(s1, n1, s2, n2):
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.asarray(s1, float) / np.asarray(n1, float) - np.asarray(s2, float) / np.asarray(n2, float)


def diff_in_proportions(counts: DataFrame) -> Column:
    return F.try_divide(F.col("s1"), F.col("n1")) - F.try_divide(F.col("s2"), F.col("n2"))


def diff_permutation_test(counts: DataFrame, by: Sequence[str], reps: int = 500, seed: int = 42,
                          direction: str = "two-sided") -> DataFrame:
    """Permutation test of a difference in shares.

    Shuffling the response keeps both margins, so group 1's success count is
    hypergeometric under the null; ``reps`` stratified draws of it give the
    null differences.
    """
    def fn(row):
        n1, n2, s1, s2 = (int(row[c]) for c in ("n1", "n2", "s1", "s2"))
        d_hat = float(_diff(s1, n1, s2, n2)) if n1 and n2 else float("nan")
        total = s1 + s2
        if n1 and n2:
            support, probs = hypergeometric_support(total, n1 + n2 - total, n1)
            x = stratified_draws(support, probs, reps, _rng(seed, tuple(row[b] for b in by))).astype(float)
        else:
            x = np.full(reps, np.nan)
        null = _diff(x, n1, total - x, n2)
        return int(row["n"]), d_hat, empirical_p_value(null, d_hat, direction)

    fields = [T.StructField("n", T.LongType()), T.StructField("d_hat", T.DoubleType()),
              T.StructField("p_value", T.DoubleType())]
    return _per_group(counts, by, fields, fn)


def diff_ci_bootstrap(counts: DataFrame, by: Sequence[str], reps: int = 500, seed: int = 42,
                      multiplier: float = 2.0) -> DataFrame:
    """Bootstrap interval of a difference in shares; rows are resampled, so group sizes vary (multinomial)."""
    def fn(row):
        n1, n2, s1, s2 = (int(row[c]) for c in ("n1", "n2", "s1", "s2"))
        n = n1 + n2
        d_hat = float(_diff(s1, n1, s2, n2)) if n1 and n2 else float("nan")
        probs = np.array([s1, n1 - s1, s2, n2 - s2], dtype=float) / n
        cells = _rng(seed, tuple(row[b] for b in by)).multinomial(n, probs, size=reps)
        d = _diff(cells[:, 0], cells[:, 0] + cells[:, 1], cells[:, 2], cells[:, 2] + cells[:, 3])
        d = d[np.isfinite(d)]
        se = float(np.std(d, ddof=1)) if len(d) > 1 else float("nan")
        return n, d_hat, se, d_hat - multiplier * se, d_hat + multiplier * se

    fields = [T.StructField("n", T.LongType()), T.StructField("d_hat", T.DoubleType()),
              T.StructField("se", T.DoubleType()), T.StructField("lower", T.DoubleType()),
              T.StructField("upper", T.DoubleType())]
    return _per_group(counts.filter(F.col("n") > 0), by, fields, fn)


def contingency(df: DataFrame, row: str, column: str, by: Sequence[str]) -> DataFrame:
    """Long table (by, row level, column level, n) of complete rows, with zero cells for levels seen in the group."""
    complete = df.filter(F.col(row).isNotNull() & F.col(column).isNotNull())
    counts = complete.groupBy(*by, F.col(row).alias("r"), F.col(column).alias("c")).agg(
        F.count(F.lit(1)).alias("o"))
    rows = counts.select(*by, "r").distinct()
    cols = counts.select(*by, "c").distinct()
    grid = rows.join(cols, list(by))
    return grid.join(counts, [*by, "r", "c"], "left").withColumn("o", F.coalesce("o", F.lit(0)))


def chisq_from_cells(cells: DataFrame, by: Sequence[str], correct: bool = True) -> DataFrame:
    """Pearson chi-squared per group from long cells ``(by, r, c, o)``: statistic, df, p-value.

    Yates' correction ``min(0.5, min |O - E|)`` applies to 2 x 2 tables when ``correct``.
    """
    by = list(by)
    margins_r = cells.groupBy(*by, "r").agg(F.sum("o").alias("rt"))
    margins_c = cells.groupBy(*by, "c").agg(F.sum("o").alias("ct"))
    sizes = cells.groupBy(*by).agg(F.sum("o").alias("n"), F.count_distinct("r").alias("nr"),
                                   F.count_distinct("c").alias("nc"))
    full = cells.join(margins_r, [*by, "r"]).join(margins_c, [*by, "c"]).join(sizes, by)
    full = full.withColumn("e", F.col("rt") * F.col("ct") / F.col("n"))
    yates = F.min(F.abs(F.col("o") - F.col("e"))).over(Window.partitionBy(*by)) if by else \
        F.min(F.abs(F.col("o") - F.col("e"))).over(Window.partitionBy())
    two_by_two = (F.col("nr") == 2) & (F.col("nc") == 2)
    corr = F.when(two_by_two & F.lit(correct), F.least(F.lit(0.5), yates)).otherwise(F.lit(0.0))
    full = full.withColumn("__corr", corr)
    term = (F.abs(F.col("o") - F.col("e")) - F.col("__corr")) ** 2 / F.col("e")
    stats = full.groupBy(*by).agg(F.first("n").alias("n"), F.sum(term).alias("statistic"),
                                  ((F.first("nr") - 1) * (F.first("nc") - 1)).cast("int").alias("df"))
    return stats.withColumn("p_value", F.when(F.col("df") > 0, chisq_upper_tail("statistic", "df")))


def _chisq(table: np.ndarray) -> float:
    n = table.sum()
    e = np.outer(table.sum(axis=1), table.sum(axis=0)) / n
    with np.errstate(divide="ignore", invalid="ignore"):
        return float(np.nansum((table - e) ** 2 / e))


def chisq_permutation_test(cells: DataFrame, by: Sequence[str], reps: int = 500, seed: int = 42) -> DataFrame:
    """Permutation p-value of the uncorrected chi-squared statistic.

    Shuffling one column among a group's rows keeps both margins, so each
    replicate table is drawn row by row from a multivariate hypergeometric
    distribution of the remaining column totals.  The p-value is the share
    of null statistics at least the observed one.
    """
    by = list(by)
    packed = cells.groupBy(*by).agg(F.collect_list(F.struct("r", "c", "o")).alias("cells"))

    def fn(row):
        cs = row["cells"]
        rl = sorted({c["r"] for c in cs})
        cl = sorted({c["c"] for c in cs})
        table = np.zeros((len(rl), len(cl)), dtype=np.int64)
        for c in cs:
            table[rl.index(c["r"]), cl.index(c["c"])] = c["o"]
        obs = _chisq(table)
        rng = _rng(seed, tuple(row[b] for b in by))
        rt, ct = table.sum(axis=1), table.sum(axis=0)
        null = np.empty(reps)
        for k in range(reps):
            remaining = ct.copy()
            sim = np.zeros_like(table)
            for i in range(len(rt) - 1):
                sim[i] = rng.multivariate_hypergeometric(remaining, int(rt[i]))
                remaining = remaining - sim[i]
            sim[-1] = remaining
            null[k] = _chisq(sim)
        p = float(np.mean(null >= obs - 1e-9 * max(1.0, abs(obs))))
        return int(table.sum()), obs, p

    fields = [T.StructField("n", T.LongType()), T.StructField("statistic", T.DoubleType()),
              T.StructField("p_value", T.DoubleType())]
    return _per_group(packed, by, fields, fn)


def chisq_goodness_of_fit(df: DataFrame, column: str, by: Sequence[str], shares: dict | None = None) -> DataFrame:
    """Test observed level counts against stated shares (equal over the listed levels by default).

    Without ``shares`` the levels are the column's distinct values over the
    whole table (a short list), each with an equal share.
    """
    by = list(by)
    rows = df.filter(F.col(column).isNotNull())
    if shares is None:
        levels = rows.select(F.col(column).alias("level")).distinct()
        k = levels.count()
        levels = levels.withColumn("share", F.lit(1.0 / k))
    else:
        spark = df.sparkSession
        levels = spark.createDataFrame([(str(k), float(v)) for k, v in shares.items()], "level string, share double")
    counts = rows.groupBy(*by, F.col(column).alias("level")).agg(F.count(F.lit(1)).alias("o"))
    groups = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    grid = groups.crossJoin(checked_broadcast(levels))
    full = grid.join(counts, [*by, "level"], "left").withColumn("o", F.coalesce("o", F.lit(0)))
    e = F.col("n") * F.col("share")
    stats = full.groupBy(*by).agg(F.first("n").alias("n"), F.sum((F.col("o") - e) ** 2 / e).alias("statistic"),
                                  (F.count(F.lit(1)) - 1).cast("int").alias("df"))
    return stats.withColumn("p_value", chisq_upper_tail("statistic", "df"))


def first_digit(c) -> Column:
    """First significant digit (1-9) of a number; NULL for zero, negative or missing values."""
    c = F.col(c) if isinstance(c, str) else c
    d = F.regexp_extract(F.abs(c).cast("decimal(38,10)").cast("string"), "[1-9]", 0)
    return F.when(c > 0, d.cast("int"))


def benford_test(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """First-digit counts per group against Benford shares ``log10(1 + 1/d)``, with a chi-squared test (8 df)."""
    by = list(by)
    spark = df.sparkSession
    digits = spark.range(1, 10).select(F.col("id").cast("int").alias("digit"),
                                       F.log10(1 + 1 / F.col("id")).alias("expected"))
    rows = df.select(*by, first_digit(value).alias("digit")).filter(F.col("digit").isNotNull())
    counts = rows.groupBy(*by, "digit").agg(F.count(F.lit(1)).alias("n"))
    groups = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("__total"))
    full = groups.crossJoin(F.broadcast(digits)).join(counts, [*by, "digit"], "left") \
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    term = (F.col("n") - F.col("__total") * F.col("expected")) ** 2 / (F.col("__total") * F.col("expected"))
    w = Window.partitionBy(*by)
    full = full.withColumn("statistic", F.sum(term).over(w))
    return full.select(*by, "digit", "n", (F.col("n") / F.col("__total")).alias("share"), "expected", "statistic",
                       chisq_upper_tail("statistic", F.lit(8)).alias("p_value"))
