"""Film release and question-tag jobs: medians by decade, a paged browser, box stats, densities, shares, trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmill.operators.describe import box_stats, group_shares, histogram, kernel_density
from sparkmill.operators.ordering import global_order, null_safe_join
from sparkmill.operators.quantiles import five_numbers
from sparkmill.operators.relational import checked_broadcast, page_rows
from sparkmill.sources.tables import read_table

MEASURES = ["production_budget", "domestic_gross", "worldwide_gross"]


def _films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_releases")


def release_date(c: str = "release_date"):
    """Month/day/year text as a date; any other text gives NULL."""
    return F.to_date(F.try_to_timestamp(F.col(c), F.lit("M/d/yyyy")))


def film_profit_by_decade(spark: SparkSession, data_dir: str, since: int = 1970) -> DataFrame:
    """Median budget and grosses per release decade and genre, in long form."""
    films = _films(spark, data_dir).withColumn("__d", release_date())
    kept = films.filter(F.col("__d").isNotNull() & (F.year("__d") >= since) & (F.col("worldwide_gross") > 0))
    kept = kept.withColumn("decade", (F.floor(F.year("__d") / 10) * 10).cast("int"))
    long = kept.select("decade", "genre", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES])))
    return five_numbers(long, "value", ["decade", "genre", "measure"]).select("decade", "genre", "measure", "median", "n")


def film_browser_page(spark: SparkSession, data_dir: str, title_types: Sequence[str] = ("Feature Film",),
                      rating_range: tuple[float, float] = (0.0, 10.0), page: int = 1, page_size: int = 10
                      ) -> DataFrame:
    """One page of films of the chosen title types and rating range, best rated first, with the total count."""
    films = _films(spark, data_dir)
    chosen = films.filter(F.col("title_type").isin(list(title_types))
                          & F.col("imdb_rating").between(rating_range[0], rating_range[1]))
    order = [F.col("imdb_rating").desc(), F.col("film_id").asc()]
    out = page_rows(chosen, order, page, page_size)
    return out.select("position", "film_id", "title", "title_type", "genre", "imdb_rating", "imdb_num_votes",
                      F.col("critics_score").cast("int").alias("critics_score"),
                      F.col("audience_score").cast("int").alias("audience_score"),
                      F.col("runtime").cast("int").alias("runtime"), "n_total")


def budget_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    films = _films(spark, data_dir).filter(F.col("production_budget") > 0)
    out = box_stats(films, F.log10("production_budget"), ["genre"])
    return out.select("genre", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def rating_histogram(spark: SparkSession, data_dir: str, binwidth: float = 0.5) -> DataFrame:
    return histogram(_films(spark, data_dir), "imdb_rating", binwidth, ["genre"])


def genre_shares_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_shares(_films(spark, data_dir), ["title_type"], "genre").select("title_type", "genre", "n", "share")


def score_density(spark: SparkSession, data_dir: str, points: int = 512) -> DataFrame:
    return kernel_density(_films(spark, data_dir), "audience_score", ["genre"], points=points)


def lump_levels(df: DataFrame, column: str, n: int, other: str = "Other") -> DataFrame:
    """Keep levels whose count is at least the n-th largest count (ties kept); others become ``other``.

    A missing level stays missing.  Level counts are a small table; the kept
    list is broadcast into the row scan.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    # The n-th largest count; with fewer than n levels every level is kept.
    largest = counts.orderBy(F.col("__n").desc()).limit(n).agg(F.count(F.lit(1)).alias("k"), F.min("__n").alias("__t"))
    threshold = largest.select(F.when(F.col("k") == n, F.col("__t")).otherwise(0).alias("__t"))
    flag = counts.crossJoin(threshold).filter(F.col("__n") >= F.col("__t")).select(column) \
        .withColumn("__keep", F.lit(True))
    out = df.join(checked_broadcast(flag), column, "left")
    lumped = F.when(F.col(column).isNull(), F.lit(None).cast("string")) \
        .when(F.col("__keep"), F.col(column)).otherwise(F.lit(other))
    return out.withColumn(column, lumped).drop("__keep")


def distributor_lump_and_order(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Commonest distributors (others folded into 'Other'), ordered by median profit."""
    films = lump_levels(_films(spark, data_dir), "distributor", n)
    medians = five_numbers(films, F.col("worldwide_gross") - F.col("production_budget"), ["distributor"])
    g = null_safe_join(films.groupBy("distributor").agg(F.count(F.lit(1)).alias("n")),
                       medians.select("distributor", F.col("median").alias("median_profit")), ["distributor"])
    ranked = global_order(g, [F.col("median_profit").asc_nulls_last(), F.col("distributor").asc_nulls_last()])
    return ranked.select(*g.columns, F.col("position").cast("int").alias("order_rank"))


SCATTER_MEASURES = ("imdb_rating", "imdb_num_votes", "critics_score", "audience_score", "runtime")


def film_scatter(spark: SparkSession, data_dir: str, x: str = "critics_score", y: str = "audience_score",
                 title_types: Sequence[str] = ("Feature Film",)) -> DataFrame:
    """Points of a scatter plot of two film measures, with its axis labels and caption on every row."""
    if unknown := {x, y} - {*SCATTER_MEASURES}:
        raise ValueError(f"not a measure of films: {', '.join(sorted(unknown))}")
    films = _films(spark, data_dir).where(F.col("title_type").isin(list(title_types)))
    x_label, y_label = (c.replace("_", " ").title() for c in (x, y))
    caption = F.format_string(f"The plot above shows the relationship between {x_label} and {y_label} for %d movies.",
                              F.count(F.lit(1))).alias("caption")
    points = films.select("film_id", F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    return points.dropna(subset=["x", "y"]).withColumns({"x_label": F.lit(x_label), "y_label": F.lit(y_label)}) \
        .crossJoin(F.broadcast(films.agg(caption)))


def _tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag counts with repeated rows counted once."""
    return read_table(spark, data_dir, "tag_counts").dropDuplicates(["tag", "year"])


def tag_share_trend(spark: SparkSession, data_dir: str, tags: Sequence[str] | None = None) -> DataFrame:
    """Yearly share of questions for chosen tags (all tags when none are given)."""
    t = _tags(spark, data_dir)
    if tags is not None:
        t = t.filter(F.col("tag").isin(list(tags)))
    return t.select("tag", "year", "number", F.try_divide(F.col("number"), F.col("year_total")).alias("share"))


def top_tag_trends(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Share history of the ``k`` tags with the largest all-time count."""
    t = _tags(spark, data_dir)
    totals = t.groupBy("tag").agg(F.sum("number").alias("__total"))
    order = [F.col("__total").desc(), F.col("tag")]
    top = totals.orderBy(*order).limit(k).select("tag", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))
    out = t.join(F.broadcast(top), "tag")
    return out.select("tag", "rank", "year", F.try_divide(F.col("number"), F.col("year_total")).alias("share"))


# ---------------------------------------------------------------- DuckDB statements of the same results

FILM_PROFIT_BY_DECADE_SQL = """
WITH f AS (SELECT *, CAST(try_strptime(release_date, '%m/%d/%Y') AS DATE) AS d FROM film_releases),
k AS (SELECT (year(d) // 10 * 10)::INTEGER AS decade, genre, production_budget, domestic_gross, worldwide_gross
      FROM f WHERE d IS NOT NULL AND year(d) >= 1970 AND worldwide_gross > 0)
SELECT decade, genre, measure, median(value) AS median, count(value) AS n FROM (
  SELECT decade, genre, 'production_budget' AS measure, production_budget AS value FROM k UNION ALL
  SELECT decade, genre, 'domestic_gross', domestic_gross FROM k UNION ALL
  SELECT decade, genre, 'worldwide_gross', worldwide_gross FROM k)
GROUP BY ALL"""

FILM_BROWSER_PAGE_SQL = """
WITH m AS (SELECT * FROM film_releases WHERE title_type IN ('Feature Film') AND imdb_rating BETWEEN 0 AND 10),
r AS (SELECT row_number() OVER (ORDER BY imdb_rating DESC, film_id) AS position, * FROM m)
SELECT position, film_id, title, title_type, genre, imdb_rating, imdb_num_votes, critics_score::INTEGER AS critics_score,
  audience_score::INTEGER AS audience_score, runtime::INTEGER AS runtime, (SELECT count(*) FROM m) AS n_total
FROM r WHERE position BETWEEN 1 AND 10"""

BUDGET_BOX_STATS_SQL = """
WITH x AS (SELECT genre, log10(production_budget) AS x FROM film_releases WHERE production_budget > 0),
q AS (SELECT genre, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3 FROM x GROUP BY genre)
SELECT q.genre, n, q1, median, q3,
  min(x) FILTER (WHERE x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_low,
  max(x) FILTER (WHERE x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE NOT x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN x USING (genre) GROUP BY q.genre, n, q1, median, q3"""

RATING_HISTOGRAM_SQL = """
SELECT genre, floor(imdb_rating / 0.5) * 0.5 AS bin_start, count(*) AS n
FROM film_releases WHERE imdb_rating IS NOT NULL AND NOT isnan(imdb_rating) GROUP BY ALL"""

GENRE_SHARES_BY_TYPE_SQL = """
SELECT title_type, genre, n, n / sum(n) OVER (PARTITION BY title_type) AS share
FROM (SELECT title_type, genre, count(*) AS n FROM film_releases GROUP BY title_type, genre)"""

DISTRIBUTOR_LUMP_AND_ORDER_SQL = """
WITH c AS (SELECT distributor, count(*) AS n FROM film_releases WHERE distributor IS NOT NULL GROUP BY 1),
t AS (SELECT coalesce((SELECT n FROM c ORDER BY n DESC, distributor LIMIT 1 OFFSET 5), 0) AS t),
l AS (SELECT CASE WHEN f.distributor IS NULL THEN NULL
                  WHEN c.n >= (SELECT t FROM t) THEN f.distributor ELSE 'Other' END AS distributor,
        worldwide_gross - production_budget AS profit
      FROM film_releases f LEFT JOIN c USING (distributor)),
g AS (SELECT distributor, count(*) AS n, median(profit) AS median_profit FROM l GROUP BY 1)
SELECT *, row_number() OVER (ORDER BY median_profit NULLS LAST, distributor NULLS LAST)::INTEGER AS order_rank FROM g"""

TAG_SHARE_TREND_SQL = """
SELECT tag, year, number, number / year_total AS share FROM (SELECT DISTINCT ON (tag, year) * FROM tag_counts)"""

TOP_TAG_TRENDS_SQL = """
WITH t AS (SELECT DISTINCT ON (tag, year) * FROM tag_counts),
r AS (SELECT tag, row_number() OVER (ORDER BY sum(number) DESC, tag) AS rank FROM t GROUP BY tag)
SELECT tag, rank::INTEGER AS rank, year, number / year_total AS share FROM t JOIN r USING (tag) WHERE rank <= 6"""

FILM_SCATTER_SQL = """
SELECT film_id, critics_score::DOUBLE AS x, audience_score::DOUBLE AS y, 'Critics Score' AS x_label,
  'Audience Score' AS y_label, 'The plot above shows the relationship between Critics Score and Audience Score for '
    || (SELECT count(*) FROM film_releases WHERE title_type = 'Feature Film') || ' movies.' AS caption
FROM film_releases WHERE title_type = 'Feature Film' AND critics_score IS NOT NULL AND audience_score IS NOT NULL"""
