import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmill.functions.hashing import hash_uniform, hash_uniforms
from sparkmill.operators import sampling as S
from sparkmill.plans import loans as P


def test_split_sizes_and_repeatability(spark, sf_dir):
    split = P.train_test_split(spark, sf_dir)
    n = split.count()
    assert split.filter("split = 'train'").count() == math.floor(0.75 * n)
    again = P.train_test_split(spark, sf_dir)
    assert split.exceptAll(again).count() == 0
    ids = [r.application_id for r in split.filter("split = 'train'").orderBy("application_id").collect()]
    assert ids != list(range(1, len(ids) + 1))


def test_folds_balanced(spark, sf_dir):
    folds = P.kfold_assignment(spark, sf_dir)
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    train = P.train_test_split(spark, sf_dir).filter("split = 'train'")
    assert folds.count() == train.count()


def test_logistic_against_newton(spark, sf_dir):
    """Brute force: Newton-Raphson on the same design matrix in numpy."""
    got = {r.term: r for r in P.default_logistic_model(spark, sf_dir).collect()}
    rows = P.complete_rows(spark.read.parquet(f"{sf_dir}/loan_applications.parquet"))
    levels = {c: P._levels(rows, c) for c in P.CATEGORICAL}
    design, feats = P._design(rows, levels)
    pdf = design.select(*feats, (F.col("default") == "yes").cast("double").alias("y")).toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf[feats].to_numpy(float)])
    y = pdf.y.to_numpy()
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        h = x.T @ (x * (p * (1 - p))[:, None])
        b = b + np.linalg.solve(h, x.T @ (y - p))
    se = np.sqrt(np.diag(np.linalg.inv(h)))
    for t, bb, ss in zip(["(Intercept)"] + feats, b, se):
        assert got[t].estimate == pytest.approx(bb, rel=1e-4, abs=1e-6)
        assert got[t].std_error == pytest.approx(ss, rel=1e-3)


def test_classification_metrics_laws(spark, sf_dir):
    r = P.default_classification_metrics(spark, sf_dir).first()
    test = P.complete_rows(P.split_table(spark, sf_dir).filter("split = 'test'"))
    assert r.tp + r.fp + r.tn + r.fn == r.n == test.count()
    pos = (r.tp + r.fn) / r.n
    assert r.accuracy >= max(pos, 1 - pos) - 0.02
    assert r.auc >= 0.70


def test_tree_node_laws(spark, sf_dir):
    nodes = {r.node: r for r in P.default_tree(spark, sf_dir).collect()}
    train_n = P.complete_rows(P.split_table(spark, sf_dir).filter("split = 'train'")).count()
    assert nodes[1].n == train_n
    assert sum(r.n for r in nodes.values() if r.is_leaf) == train_n
    for k, r in nodes.items():
        if not r.is_leaf:
            assert nodes[2 * k].n + nodes[2 * k + 1].n == r.n
            assert r.n >= 20
        assert r.predicted == ("yes" if 2 * r.n_default > r.n else "no")


def test_forest_laws(spark, sf_dir):
    out = P.default_random_forest(spark, sf_dir, trees=60).orderBy("n_trees").collect()
    assert [r.n_trees for r in out] == list(range(1, 61))
    assert out[-1].oob_error <= 0.35
    test = P.complete_rows(P.split_table(spark, sf_dir).filter("split = 'test'"))
    pos = test.filter("default = 'yes'").count() / test.count()
    assert out[0].test_accuracy >= max(pos, 1 - pos) - 0.02


def test_weighted_split_shares_and_repeatability(spark, sf_dir):
    split = P.weighted_split(spark, sf_dir)
    n = split.count()
    shares = {r.split: r["count"] / n for r in split.groupBy("split").count().collect()}
    assert set(shares) == {"train", "validate", "test"}
    assert shares["train"] == pytest.approx(0.7, abs=0.06)
    assert split.exceptAll(P.weighted_split(spark, sf_dir)).count() == 0


def test_sample_rows_exact_and_repeatable(spark, sf_dir):
    a = P.sample_rows(spark, sf_dir, n=50)
    assert a.count() == 50
    assert a.exceptAll(P.sample_rows(spark, sf_dir, n=50)).count() == 0
    ids = sorted(r.application_id for r in a.collect())
    assert ids != list(range(ids[0], ids[0] + 50))


def test_grid_search_holdout_picks_lowest_error(spark, sf_dir):
    rows = P.grid_search_holdout(spark, sf_dir, depths=(1, 3), min_sizes=(1, 4)).collect()
    assert len(rows) == 4
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].test_error is not None
    assert chosen[0].validation_error == min(r.validation_error for r in rows)


def test_bagged_trees_beat_majority(spark, sf_dir):
    r = P.bagged_trees(spark, sf_dir, trees=20).first()
    test = P.complete_rows(P.split_table(spark, sf_dir).filter("split = 'test'"))
    assert r.n == test.count()
    pos = test.filter("default = 'yes'").count() / r.n
    assert r.test_accuracy >= max(pos, 1 - pos) - 0.05
    assert 0.5 <= r.test_auc <= 1.0


def test_confusion_matrix_agrees_with_metrics(spark, sf_dir):
    cells = {(r.actual, r.predicted): r.n for r in P.confusion_matrix(spark, sf_dir).collect()}
    assert len(cells) == 4
    m = P.default_classification_metrics(spark, sf_dir).first()
    assert cells[("yes", "yes")] == m.tp and cells[("no", "yes")] == m.fp
    assert cells[("no", "no")] == m.tn and cells[("yes", "no")] == m.fn
    assert P.predict_class(spark, sf_dir).count() == m.n


def test_design_matrix_columns_are_model_terms(spark, sf_dir):
    dm = P.design_matrix(spark, sf_dir)
    terms = [r.term for r in P.default_logistic_model(spark, sf_dir).collect()]
    assert dm.columns[2:] == terms[1:]
    raw = P.complete_rows(spark.read.parquet(f"{sf_dir}/loan_applications.parquet"))
    assert dm.count() == raw.count()


def test_regression_tree_node_laws(spark, sf_dir):
    nodes = {r.node: r for r in P.regression_tree(spark, sf_dir).collect()}
    train_n = P.complete_rows(P.split_table(spark, sf_dir).filter("split = 'train'")).count()
    assert nodes[1].n == train_n
    assert sum(r.n for r in nodes.values() if r.is_leaf) == train_n
    for k, r in nodes.items():
        if not r.is_leaf:
            left, right = nodes[2 * k], nodes[2 * k + 1]
            assert left.n + right.n == r.n
            assert left.mean * left.n + right.mean * right.n == pytest.approx(r.mean * r.n)
            assert left.deviance + right.deviance <= r.deviance + 1e-6


def test_forest_and_cv_auc_ranges(spark, sf_dir):
    r = P.random_forest(spark, sf_dir, trees=30).first()
    test = P.complete_rows(P.split_table(spark, sf_dir).filter("split = 'test'"))
    pos = test.filter("default = 'yes'").count() / test.count()
    assert r.n == test.count() and r.test_accuracy >= max(pos, 1 - pos) - 0.05
    rows = {x.fold: x.auc for x in P.cv_auc(spark, sf_dir, k=3, trees=10).collect()}
    assert set(rows) == {"1", "2", "3", "test"}
    assert all(0.5 <= a <= 1.0 for a in rows.values())


def test_prune_tree_laws(spark, sf_dir):
    rows = P.prune_tree(spark, sf_dir).orderBy("cp", F.col("n_splits").desc()).collect()
    assert rows[-1].n_splits == 0 and rows[-1].rel_error == pytest.approx(1.0)
    assert [r.n_splits for r in rows] == sorted((r.n_splits for r in rows), reverse=True)
    assert all(a.rel_error <= b.rel_error + 1e-12 for a, b in zip(rows, rows[1:]))
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].cv_error == min(r.cv_error for r in rows)
    assert [r.test_error is not None for r in rows] == [r.chosen for r in rows]


def test_test_rows_do_not_choose_the_pruned_tree(spark, sf_dir, monkeypatch):
    before = P.prune_tree(spark, sf_dir).collect()
    whole = P.split_table

    def flipped(*args, **kwargs):
        other = F.when(F.col("default") == "yes", "no").otherwise("yes")
        return whole(*args, **kwargs).withColumn(
            "default", F.when(F.col("split") == "test", other).otherwise(F.col("default")))

    monkeypatch.setattr(P, "split_table", flipped)
    after = P.prune_tree(spark, sf_dir).collect()
    assert [(r.n_splits, r.cv_error, r.chosen) for r in after] == [(r.n_splits, r.cv_error, r.chosen) for r in before]
    assert [r.test_error for r in after if r.chosen] == pytest.approx([1 - r.test_error for r in before if r.chosen])


def test_draws_of_many_keys_equal_those_of_columns(spark):
    keys = [0, 7, -12, 123456789012, 9223372036854775807]
    df = spark.createDataFrame([(k,) for k in keys], "id long")
    expected = {r.id: r.u for r in df.select("id", hash_uniform(42, F.lit("bag"), F.lit(3), "id").alias("u")).collect()}
    assert hash_uniforms("42:bag:3:", np.array(keys).astype("S20")).tolist() == [expected[k] for k in keys]


def test_forest_grid_is_scored_on_rows_left_out(spark, sf_dir):
    rows = P.forest_grid_search_cv(spark, sf_dir, grid=(1, 3), num_trees=10, k=3).collect()
    chosen = [r for r in rows if r.chosen]
    assert [r.mtry for r in rows] == [1, 3] and len(chosen) == 1 and chosen[0].cv_error == min(r.cv_error for r in rows)
    assert 0.0 < chosen[0].test_error < 0.4 and chosen[0].test_auc > 0.55


def test_tune_mtry_path(spark, sf_dir):
    rows = P.tune_mtry(spark, sf_dir, ntree_try=10).collect()
    values = [r.mtry for r in rows]
    assert 3 in values and all(1 <= v <= 12 for v in values)
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].oob_error == min(r.oob_error for r in rows)
    assert all(0.0 <= r.oob_error <= 0.5 for r in rows)


def test_grid_search_oob_laws(spark, sf_dir):
    rows = P.grid_search_oob(spark, sf_dir, mtry_grid=(1, 3), node_sizes=(1,), sample_rates=(1.0,), ntree=8).collect()
    assert [(r.mtry, r.node_size) for r in rows] == [(1, 1), (3, 1)]
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].oob_error == min(r.oob_error for r in rows)


def test_every_application_gets_a_risk(spark, sf_dir):
    got = P.score_all_applications(spark, sf_dir, trees=30).toPandas().set_index("application_id")
    loans = P._loans(spark, sf_dir).toPandas().set_index("application_id")
    assert len(got) == len(loans) and got.risk.between(0, 1).all()
    assert (got.n_missing == loans[P.NUMERIC + P.CATEGORICAL].isna().sum(axis=1).reindex(got.index)).all()
    bad = loans.default.reindex(got.index) == "yes"
    ranks = got.risk.rank()
    auc = (ranks[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / (bad.sum() * (~bad).sum())
    assert auc >= 0.7


def test_ranking_rows_never_broadcasts_them(spark):
    rows = spark.range(200).withColumn("text", F.lit("x" * 50))
    ranked = S.random_rank(rows, "id", 7)
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, 201))
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan and S.CHUNKS < 1 << 16


def test_forests_learn_from_one_partition_per_core(spark):
    rows = spark.createDataFrame([(1.0, "yes"), (2.0, "no")], "age double, default string").repartition(50)
    assert P._assembled(rows, ["age"]).rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
