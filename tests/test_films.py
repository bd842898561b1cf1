import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_matches, duck
from sparkmill.operators.describe import kernel_density
from sparkmill.plans import films as P

CASES = [
    ("film_scatter", P.film_scatter, P.FILM_SCATTER_SQL),
    ("film_profit_by_decade", P.film_profit_by_decade, P.FILM_PROFIT_BY_DECADE_SQL),
    ("film_browser_page", P.film_browser_page, P.FILM_BROWSER_PAGE_SQL),
    ("budget_box_stats", P.budget_box_stats, P.BUDGET_BOX_STATS_SQL),
    ("rating_histogram", P.rating_histogram, P.RATING_HISTOGRAM_SQL),
    ("genre_shares_by_type", P.genre_shares_by_type, P.GENRE_SHARES_BY_TYPE_SQL),
    ("distributor_lump_and_order", P.distributor_lump_and_order, P.DISTRIBUTOR_LUMP_AND_ORDER_SQL),
    ("tag_share_trend", P.tag_share_trend, P.TAG_SHARE_TREND_SQL),
    ("top_tag_trends", P.top_tag_trends, P.TOP_TAG_TRENDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_film_jobs_match_sql(spark, sf_dir, odd_dir, name, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert assert_matches(job(spark, d), duck(d), sql, rel=1e-9, abs_tol=1e-9) > 0


def test_score_density_against_numpy(spark, sf_dir):
    import pandas as pd
    films = pd.read_parquet(f"{sf_dir}/film_releases.parquet")
    got = P.score_density(spark, sf_dir).toPandas()
    for genre, g in films.groupby("genre"):
        x = g.audience_score.dropna().to_numpy(dtype=float)
        if len(x) < 2:
            assert genre not in set(got.genre)
            continue
        q1, q3 = np.quantile(x, [0.25, 0.75])
        spread = min(np.std(x, ddof=1), (q3 - q1) / 1.34) if q3 > q1 else np.std(x, ddof=1)
        bw = 0.9 * spread * len(x) ** -0.2
        grid = np.linspace(x.min() - 3 * bw, x.max() + 3 * bw, 512)
        dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / bw) ** 2).sum(axis=1) / (len(x) * bw * math.sqrt(2 * math.pi))
        mine = got[got.genre == genre].sort_values("point")
        assert len(mine) == 512
        assert np.allclose(mine.x.to_numpy(), grid)
        assert np.allclose(mine.density.to_numpy(), dens, rtol=1e-9, atol=1e-12)


def test_density_of_uneven_values_against_every_kernel(spark):
    """Continuous values made up with an outlier, a gap wider than the kernel and many repeats."""
    draw = np.random.default_rng(8)
    x = np.r_[draw.normal(size=3000), 40 + draw.gamma(2.0, size=500), np.full(200, 0.3), 900.0]
    df = spark.createDataFrame([("a", float(v)) for v in x] + [("b", 1.0)], "g string, v double")
    got = kernel_density(df, "v", ["g"], points=2000).orderBy("point").toPandas()
    q1, q3 = np.percentile(x, [25, 75])
    width = 0.9 * min(x.std(ddof=1), (q3 - q1) / 1.34) * len(x) ** -0.2
    grid = np.linspace(x.min() - 3 * width, x.max() + 3 * width, 2000)
    want = np.exp(-0.5 * ((grid[:, None] - x) / width) ** 2).sum(1) / (len(x) * width * np.sqrt(2 * np.pi))
    assert np.allclose(got.x, grid) and np.allclose(got.density, want, rtol=1e-9, atol=1e-13)
