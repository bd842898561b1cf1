"""Loan default jobs: repeatable splits and folds, logistic model, metrics, tree, forest and grid search."""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.functions.distributions import normal_two_sided
from sparkmill.session import ensure_checkpoint_dir
from sparkmill.operators import metrics as MET
from sparkmill.operators import sampling as S
from sparkmill.operators import trees as TR
from sparkmill.sources.tables import materialize, read_table

KEY = "application_id"
NUMERIC = ["months_loan_duration", "percent_of_income", "years_at_residence", "age", "amount"]
CATEGORICAL = ["checking_balance", "credit_history"]
POSITIVE = "yes"
# Trees of MLlib's forests are grown to this depth unless told otherwise; it allows up to 30.
FOREST_DEPTH = 12


def _loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_applications")


def _label():
    return F.col("default") == F.lit(POSITIVE)


def complete_rows(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in NUMERIC + CATEGORICAL + ["default"]:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def _levels(df: DataFrame, column: str) -> list[str]:
    """Distinct levels of a categorical predictor, alphabetically (a short list)."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def with_dummies(df: DataFrame, levels: dict[str, list[str]]) -> tuple[DataFrame, list[str]]:
    """Add 0/1 columns ``<column>_<level>`` for every level but the alphabetically first (the base)."""
    names, exprs = [], {}
    for c, lv in levels.items():
        for level in lv[1:]:
            name = f"{c}_{level}"
            exprs[name] = (F.col(c) == F.lit(level)).cast("double")
            names.append(name)
    return df.withColumns(exprs), names


def with_codes(df: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """Replace each categorical predictor by its alphabetical level number (for tree splits)."""
    out = df
    for c, lv in levels.items():
        arr = F.array(*[F.lit(v) for v in lv])
        out = out.withColumn(c, (F.array_position(arr, F.col(c)) - 1).cast("double"))
    return out


def split_table(spark: SparkSession, data_dir: str, prop: float = 0.75, seed: int = 42) -> DataFrame:
    return S.train_test_split(_loans(spark, data_dir), KEY, prop, seed)


def train_test_split(spark: SparkSession, data_dir: str, prop: float = 0.75, seed: int = 42) -> DataFrame:
    """Every application marked 'train' or 'test'; exactly floor(prop * n) are train."""
    return split_table(spark, data_dir, prop, seed).select(KEY, "split")


def kfold_assignment(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Balanced folds 1..k over the training applications."""
    train = split_table(spark, data_dir, seed=seed).filter(F.col("split") == "train")
    return S.kfold(train, KEY, k, seed + 1).select(KEY, "fold")


def _design(df: DataFrame, levels):
    with_d, dummy_names = with_dummies(df, levels)
    return with_d, NUMERIC + dummy_names


def fit_logistic(train: DataFrame, features: list[str]):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    data = VectorAssembler(inputCols=features, outputCol="features").transform(
        train.withColumn("label", _label().cast("double")))
    glr = GeneralizedLinearRegression(family="binomial", link="logit", maxIter=50, regParam=0.0, tol=1e-10)
    return glr.fit(data)


def default_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood logistic regression of default on the application features, as a term table."""
    rows = complete_rows(_loans(spark, data_dir))
    levels = {c: _levels(rows, c) for c in CATEGORICAL}
    design, features = _design(rows, levels)
    model = fit_logistic(design, features)
    summary = model.summary
    estimates = [model.intercept] + list(model.coefficients)
    se = list(summary.coefficientStandardErrors)
    se = [se[-1]] + se[:-1]
    terms = ["(Intercept)"] + features
    out = []
    for t, b, s in zip(terms, estimates, se):
        z = b / s if s else float("nan")
        out.append((t, float(b), float(s), float(z), normal_two_sided(z)))
    return spark.createDataFrame(out, "term string, estimate double, std_error double, statistic double, "
                                      "p_value double")


def default_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, metrics and AUC of the logistic model on the test split."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    split = complete_rows(split_table(spark, data_dir))
    levels = {c: _levels(split.filter(F.col("split") == "train"), c) for c in CATEGORICAL}
    design, features = _design(split, levels)
    model = fit_logistic(design.filter(F.col("split") == "train"), features)
    test = VectorAssembler(inputCols=features, outputCol="features").transform(
        design.filter(F.col("split") == "test"))
    scored = model.transform(test).withColumn("prob", F.col("prediction"))
    counts = MET.confusion_counts(scored, _label(), F.col("prob") > 0.5)
    metrics = MET.classification_metrics(counts)
    auc = MET.roc_auc(scored, _label(), "prob")
    return metrics.crossJoin(auc).select("n", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall",
                                         "specificity", "kappa", "auc")


def _tree_design(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Complete applications with their split and every predictor as a number."""
    split = complete_rows(split_table(spark, data_dir))
    return _design(split, {c: _levels(split.filter(F.col("split") == "train"), c) for c in CATEGORICAL})


def _fit_tree(train: DataFrame, features: list[str], max_depth: int = 5, impurity: str = "gini", seed: int = 42):
    from pyspark.ml.classification import DecisionTreeClassifier

    return DecisionTreeClassifier(maxDepth=max_depth, impurity=impurity, minInstancesPerNode=7, maxBins=64,
                                  seed=seed).fit(_assembled(train, features))


def _tree_model(spark: SparkSession, data_dir: str, max_depth: int = 5, impurity: str = "gini"):
    design, features = _tree_design(spark, data_dir)
    train = design.filter(F.col("split") == "train")
    return _fit_tree(train, features, max_depth, impurity), design, features, train


def default_tree(spark: SparkSession, data_dir: str, max_depth: int = 5, min_split: int = 20) -> DataFrame:
    """Classification tree for default as a node table (heap ids, rules, sizes, predictions)."""
    model, _, features, train = _tree_model(spark, data_dir, max_depth)
    nodes = TR.tree_nodes(TR.parse_tree(model.toDebugString), features)
    return TR.node_table(train, nodes, _label(), min_split=min_split)


def _default_forest(spark: SparkSession, data_dir: str, trees: int, mtry: int | None, seed: int):
    """Grow the forest: its out-of-bag error curve, and the votes of all trees on the test rows."""
    ensure_checkpoint_dir(spark)
    coded, features = _tree_design(spark, data_dir)
    mtry = mtry or int(math.floor(math.sqrt(len(features))))
    coded = coded.checkpoint()
    train, test = (coded.filter(F.col("split") == part) for part in ("train", "test"))
    bags = TR.grow_forest(train, KEY, _label(), features, trees, mtry, seed, unseen=test, in_bag=False)[2].where("vote IS NOT NULL")
    return TR.oob_error_curve(bags.where("w = 0"), trees).checkpoint(), bags.where("w < 0")


def default_random_forest(spark: SparkSession, data_dir: str, trees: int = 500, mtry: int | None = None,
                          seed: int = 42) -> DataFrame:
    """Bagged forest with out-of-bag error for every forest size and the test accuracy."""
    curve, test_votes = _default_forest(spark, data_dir, trees, mtry, seed)
    per_row = test_votes.groupBy("id", "y").agg(F.sum("vote").alias("yes"), F.count(F.lit(1)).alias("all"))
    acc = per_row.agg(F.avg(((2 * F.col("yes") > F.col("all")).cast("int") == F.col("y")).cast("double"))
                      .alias("test_accuracy"))
    return curve.select("n_trees", "oob_error").crossJoin(acc.checkpoint())


def forest_class_error(spark: SparkSession, data_dir: str, trees: int = 500, mtry: int | None = None, seed: int = 42
                       ) -> DataFrame:
    """Out-of-bag error of the same forest for each class as trees are added."""
    return _default_forest(spark, data_dir, trees, mtry, seed)[0]


def score_all_applications(spark: SparkSession, data_dir: str, trees: int = 100, max_depth: int = 8, surrogates: int = 5,
                           seed: int = 42) -> DataFrame:
    """Default risk of every application, also of those with missing answers, which take surrogate splits.

    An application's risk is the mean over the trees of a forest that did not learn from it.
    """
    loans = _loans(spark, data_dir)
    design, features = _design(loans, {c: _levels(loans, c) for c in CATEGORICAL})
    risk = TR.forest_votes(design, KEY, _label(), features, trees, int(math.sqrt(len(features))), seed, max_depth=max_depth,
                           min_node=5.0, surrogates=surrogates).select("id", F.col("share").alias("risk"))
    missing = reduce(add, (F.col(c).isNull().cast("int") for c in NUMERIC + CATEGORICAL))
    return loans.select(KEY, missing.alias("n_missing")).join(risk, F.col(KEY) == F.col("id"), "left") \
        .select(KEY, "n_missing", F.coalesce("risk", F.lit(0.5)).alias("risk"))


def tree_split_rules(spark: SparkSession, data_dir: str, min_split: int = 20) -> DataFrame:
    """Test error of two default trees that differ only in the impurity their splits lower."""
    out = []
    for criterion, impurity in (("gini", "gini"), ("information", "entropy")):
        model, design, features, train = _tree_model(spark, data_dir, impurity=impurity)
        nodes = TR.tree_nodes(TR.parse_tree(model.toDebugString), features)
        table = TR.node_table(train, nodes, _label(), min_split=min_split).collect()
        wrong = (TR.leaf_expression(table, nodes) > 0.5) != _label()
        out.append(design.filter(F.col("split") == "test").agg(F.count(F.lit(1)).alias("n"),
                                                               F.count_if(wrong).alias("n_wrong"))
                   .select(F.lit(criterion).alias("criterion"), "n", "n_wrong",
                           F.try_divide(F.col("n_wrong"), F.col("n")).alias("error")))
    return out[0].unionByName(out[1])


def gradient_boosted_default(spark: SparkSession, data_dir: str, rounds: int = 60, trees: int = 500,
                             forest_depth: int = 12, seed: int = 42) -> DataFrame:
    """Test AUC of boosted trees for loan default beside a random forest and a single tree."""
    from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
    from pyspark.ml.functions import vector_to_array

    tree, design, features, _ = _tree_model(spark, data_dir)
    data = _assembled(design, features)
    train, test = data.filter(F.col("split") == "train").cache(), data.filter(F.col("split") == "test")
    mtry = int(math.floor(math.sqrt(len(features))))
    models = {
        "boosted_trees": GBTClassifier(maxIter=rounds, maxDepth=3, stepSize=0.1, minInstancesPerNode=7, maxBins=64,
                                       seed=seed).fit(train),
        "random_forest": RandomForestClassifier(numTrees=trees, featureSubsetStrategy=str(mtry), maxDepth=forest_depth,
                                                seed=seed).fit(train),
        "tree": tree,
    }
    train.unpersist()
    out = None
    for name, model in models.items():
        scored = model.transform(test).withColumn("score", vector_to_array("probability")[1])
        row = scored.agg(F.count(F.lit(1)).alias("n")).crossJoin(MET.roc_auc(scored, _label(), "score")) \
            .select(F.lit(name).alias("model"), "n", "auc")
        out = row if out is None else out.unionByName(row)
    return out


def forest_grid_search_cv(spark: SparkSession, data_dir: str, grid: tuple[int, ...] = (1, 2, 3, 4),
                          num_trees: int = 100, k: int = 5, seed: int = 42, max_depth: int = FOREST_DEPTH) -> DataFrame:
    """Choose ``mtry`` by k-fold cross-validated error, refit on all training rows, score the test split once.

    Folds come from :func:`kfold_assignment`.  The forests of all grid values learn from the same bags.  One row per
    grid value: mean CV error, whether it was chosen, and (on the chosen row) the test error and AUC of the refit forest.
    """
    coded, features = _tree_design(spark, data_dir)
    coded = materialize(coded, "forest_grid_rows")
    folds = materialize(S.kfold(coded.filter(F.col("split") == "train"), KEY, k, seed + 1), "forest_grid_folds")
    mtry = F.element_at(F.array(*[F.lit(m) for m in grid]), F.floor(F.col("tree") / num_trees).cast("int") + 1)
    found, thresholds = [], TR.feature_thresholds(folds, features)
    for fold in range(1, k + 1):
        votes = TR.forest_votes(folds.filter(F.col("fold") != fold), KEY, _label(), features, num_trees * len(grid), mtry, seed,
                                max_depth, unseen=folds.filter(F.col("fold") == fold), size=num_trees, same_bags=True,
                                thresholds=thresholds)
        found.append({r.forest: r.error for r in votes.groupBy("forest").agg(_share_error().alias("error")).collect()})
    errors = [sum(errors[i] for errors in found) / k for i in range(len(grid))]
    best = min(range(len(grid)), key=lambda i: (errors[i], grid[i]))
    votes = _test_votes(coded, features, num_trees, grid[best], seed, max_depth)
    test_error = votes.agg(_share_error()).first()[0]
    auc = MET.roc_auc(votes, F.col("y") == 1, "share").first()[0]
    rows = [(int(m), float(e), i == best, test_error if i == best else None, auc if i == best else None)
            for i, (m, e) in enumerate(zip(grid, errors))]
    return spark.createDataFrame(rows, "mtry int, cv_error double, chosen boolean, test_error double, "
                                       "test_auc double")


def _share_error() -> Column:
    """Share of rows whose mean share of positives points to the wrong class."""
    return F.avg(((F.col("share") > 0.5).cast("int") != F.col("y")).cast("double"))


def _test_votes(design: DataFrame, features: list[str], trees: int, mtry: int, seed: int, max_depth: int) -> DataFrame:
    """What a forest grown from the train rows says about every test row."""
    train, test = (design.filter(F.col("split") == part) for part in ("train", "test"))
    return materialize(TR.forest_votes(train, KEY, _label(), features, trees, mtry, seed, max_depth, unseen=test), "forest_votes")


def weighted_split(spark: SparkSession, data_dir: str, weights: tuple[float, ...] = (0.7, 0.15, 0.15),
                   labels: tuple[str, ...] = ("train", "validate", "test"), seed: int = 42) -> DataFrame:
    """Independent assignment of every application to train, validate or test with the given probabilities."""
    return S.weighted_split(_loans(spark, data_dir), KEY, weights, labels, seed).select(KEY, "split")


def sample_rows(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """Exactly ``n`` applications (or all, if fewer), the same ones for the same seed and data."""
    return S.sample_rows(_loans(spark, data_dir), KEY, n, seed)


def _assembled(df: DataFrame, features: list[str]) -> DataFrame:
    """Rows as MLlib's models take them, in one partition per core.

    MLlib's forests sum up the statistics of all open nodes in every partition, so more partitions are more work.
    """
    from pyspark.ml.feature import VectorAssembler

    rows = df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
    return VectorAssembler(inputCols=features, outputCol="features").transform(
        rows.withColumn("label", _label().cast("double")))


def bagged_trees(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = 42,
                 max_depth: int = FOREST_DEPTH) -> DataFrame:
    """Bagged classification trees (every predictor tried at every split) scored once on the test split.

    One row: the number of trees, test rows, test accuracy and test AUC from
    the positive-class probability.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import vector_to_array

    coded, features = _tree_design(spark, data_dir)
    train = _assembled(coded.filter(F.col("split") == "train"), features)
    test = _assembled(coded.filter(F.col("split") == "test"), features)
    model = RandomForestClassifier(numTrees=trees, featureSubsetStrategy="all", bootstrap=True,
                                   subsamplingRate=1.0, maxDepth=max_depth, seed=seed).fit(train)
    scored = model.transform(test).withColumn("score", vector_to_array("probability")[1])
    counts = MET.confusion_counts(scored, _label(), F.col("prediction") == 1.0)
    acc = counts.select("n", ((F.col("tp") + F.col("tn")) / F.col("n")).alias("test_accuracy"))
    auc = MET.roc_auc(scored, _label(), "score").withColumnRenamed("auc", "test_auc")
    return acc.crossJoin(auc).select(F.lit(trees).alias("n_trees"), "n", "test_accuracy", "test_auc")


def grid_search_holdout(spark: SparkSession, data_dir: str, depths: tuple[int, ...] = (1, 2, 3, 4, 5, 6),
                        min_sizes: tuple[int, ...] = (1, 2, 3, 4), seed: int = 42) -> DataFrame:
    """Choose a tree's depth and minimum node size by validation error, then score the choice on test rows.

    Rows are split 70/15/15 by :func:`weighted_split`.  One row per grid pair
    with its validation error; the chosen pair (lowest error, then shallower,
    then smaller nodes) also carries its test error.
    """
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.tuning import ParamGridBuilder

    ensure_checkpoint_dir(spark)
    split = complete_rows(S.weighted_split(_loans(spark, data_dir), KEY, (0.7, 0.15, 0.15),
                                           ("train", "validate", "test"), seed))
    levels = {c: _levels(split.filter(F.col("split") == "train"), c) for c in CATEGORICAL}
    coded = with_codes(split, levels)
    features = NUMERIC + CATEGORICAL
    parts = {name: _assembled(coded.filter(F.col("split") == name), features).cache()
             for name in ("train", "validate", "test")}
    tree = DecisionTreeClassifier(impurity="gini", maxBins=64, seed=seed)
    grid = ParamGridBuilder().addGrid(tree.maxDepth, list(depths)) \
        .addGrid(tree.minInstancesPerNode, list(min_sizes)).build()
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    results = []
    models = {}
    for index, model in tree.fitMultiple(parts["train"], grid):
        err = 1.0 - evaluator.evaluate(model.transform(parts["validate"]))
        pm = grid[index]
        depth, size = pm[tree.maxDepth], pm[tree.minInstancesPerNode]
        results.append((depth, size, err))
        models[(depth, size)] = model
    best = min(results, key=lambda r: (r[2], r[0], r[1]))
    test_error = 1.0 - evaluator.evaluate(models[best[:2]].transform(parts["test"]))
    for df in parts.values():
        df.unpersist()
    rows = [(int(d), int(m), float(e), (d, m) == best[:2], float(test_error) if (d, m) == best[:2] else None)
            for d, m, e in sorted(results)]
    return spark.createDataFrame(rows, "max_depth int, min_node_size int, validation_error double, "
                                       "chosen boolean, test_error double")


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows as numbers: the 0/1 label, numeric predictors and one 0/1 column per non-base level.

    Rows with a missing predictor are dropped; the alphabetically first level
    of each categorical predictor is the base and gets no column.
    """
    rows = complete_rows(_loans(spark, data_dir))
    levels = {c: _levels(rows, c) for c in CATEGORICAL}
    design, features = _design(rows, levels)
    return design.select(KEY, _label().cast("int").alias("y"), *[F.col(f"`{f}`") for f in features])


def _logistic_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    split = complete_rows(split_table(spark, data_dir))
    levels = {c: _levels(split.filter(F.col("split") == "train"), c) for c in CATEGORICAL}
    design, features = _design(split, levels)
    model = fit_logistic(design.filter(F.col("split") == "train"), features)
    test = VectorAssembler(inputCols=features, outputCol="features").transform(
        design.filter(F.col("split") == "test"))
    return model.transform(test).withColumnRenamed("prediction", "probability")


def predict_class(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per test application: the logistic model's default probability, predicted class and actual class."""
    scored = _logistic_test_scores(spark, data_dir)
    predicted = F.when(F.col("probability") > threshold, F.lit(POSITIVE)).otherwise(F.lit("no"))
    return scored.select(KEY, "probability", predicted.alias("predicted"), F.col("default").alias("actual"))


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Counts of test applications per actual and predicted class, with empty cells as zero."""
    pred = predict_class(spark, data_dir, threshold)
    classes = spark.createDataFrame([("no",), (POSITIVE,)], "c string")
    grid = classes.select(F.col("c").alias("actual")).crossJoin(classes.select(F.col("c").alias("predicted")))
    counts = pred.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def _forest_test_scores(spark: SparkSession, data_dir: str, trees: int, strategy: str, seed: int,
                        max_depth: int) -> DataFrame:
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import vector_to_array

    coded, features = _tree_design(spark, data_dir)
    train = _assembled(coded.filter(F.col("split") == "train"), features)
    test = _assembled(coded.filter(F.col("split") == "test"), features)
    model = RandomForestClassifier(numTrees=trees, featureSubsetStrategy=strategy, bootstrap=True,
                                   subsamplingRate=1.0, maxDepth=max_depth, seed=seed).fit(train)
    scored = model.transform(test).withColumn("score", vector_to_array("probability")[1])
    counts = MET.confusion_counts(scored, _label(), F.col("prediction") == 1.0)
    acc = counts.select("n", ((F.col("tp") + F.col("tn")) / F.col("n")).alias("test_accuracy"))
    auc = MET.roc_auc(scored, _label(), "score").withColumnRenamed("auc", "test_auc")
    return acc.crossJoin(auc)


def random_forest(spark: SparkSession, data_dir: str, trees: int = 100, mtry: int = 3, seed: int = 42,
                  max_depth: int = FOREST_DEPTH) -> DataFrame:
    """MLlib random forest for default trying ``mtry`` predictors per split, scored once on the test split."""
    out = _forest_test_scores(spark, data_dir, trees, str(mtry), seed, max_depth)
    return out.select(F.lit(trees).alias("n_trees"), F.lit(mtry).alias("mtry"), "n", "test_accuracy", "test_auc")


def cv_auc(spark: SparkSession, data_dir: str, k: int = 5, trees: int = 50, seed: int = 42,
           max_depth: int = FOREST_DEPTH) -> DataFrame:
    """Cross-validated AUC of bagged trees over ``k`` folds of the training rows, against the test AUC.

    One row per fold with its held-out AUC (ties count half), and a ``test``
    row from the model refit on all training rows.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import vector_to_array

    ensure_checkpoint_dir(spark)
    coded, features = _tree_design(spark, data_dir)
    folds = S.kfold(coded.filter(F.col("split") == "train"), KEY, k, seed + 1)
    data = _assembled(folds, features).cache()
    rf = RandomForestClassifier(numTrees=trees, featureSubsetStrategy="all", bootstrap=True, subsamplingRate=1.0,
                                maxDepth=max_depth, seed=seed)
    parts = []
    for fold in range(1, k + 1):
        model = rf.fit(data.filter(F.col("fold") != fold))
        held = model.transform(data.filter(F.col("fold") == fold)).withColumn("score", vector_to_array("probability")[1])
        parts.append(MET.roc_auc(held, _label(), "score").select(F.lit(str(fold)).alias("fold"), "auc"))
    test = _assembled(coded.filter(F.col("split") == "test"), features)
    scored = rf.fit(data).transform(test).withColumn("score", vector_to_array("probability")[1])
    parts.append(MET.roc_auc(scored, _label(), "score").select(F.lit("test").alias("fold"), "auc"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.checkpoint()
    data.unpersist()
    return out


def regression_tree(spark: SparkSession, data_dir: str, max_depth: int = 4, seed: int = 42) -> DataFrame:
    """Regression tree of the loan amount on the other predictors, as a node table with mean amounts.

    Trained on the train split with squared-error splits; one row per node
    with its rule, training rows, mean amount and leaf flag, and the test
    RMSE of the tree repeated on every row.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import DecisionTreeRegressor

    split = complete_rows(split_table(spark, data_dir))
    levels = {c: _levels(split.filter(F.col("split") == "train"), c) for c in CATEGORICAL}
    coded = with_codes(split, levels)
    features = [c for c in NUMERIC if c != "amount"] + CATEGORICAL
    assemble = VectorAssembler(inputCols=features, outputCol="features")
    train = assemble.transform(coded.filter(F.col("split") == "train").withColumn("label", F.col("amount")))
    test = assemble.transform(coded.filter(F.col("split") == "test").withColumn("label", F.col("amount")))
    model = DecisionTreeRegressor(maxDepth=max_depth, minInstancesPerNode=5, maxBins=64, seed=seed).fit(train)
    nodes = TR.tree_nodes(TR.parse_tree(model.toDebugString), features)
    table = TR.regression_node_table(train, nodes, F.col("amount"))
    rmse = MET.regression_metrics(model.transform(test), "label", "prediction").select(
        F.col("rmse").alias("test_rmse"))
    return table.crossJoin(rmse)


def _counted_tree(train: DataFrame, features: list[str], max_depth: int, min_split: int):
    """Grow a default tree; its nodes, their (rows, positives) in training and the ids of its split nodes."""
    nodes = TR.tree_nodes(TR.parse_tree(_fit_tree(train, features, max_depth).toDebugString), features)
    counts = TR.node_counts(train, nodes, _label())
    split = {nd["node"] for nd in nodes if not nd["is_leaf"] and counts[nd["node"]][0] >= min_split}
    reached = {i for i in split if all(i >> up in split for up in range(1, i.bit_length()))}
    return nodes, counts, reached


def prune_tree(spark: SparkSession, data_dir: str, max_depth: int = 5, min_split: int = 20, k: int = 5, seed: int = 42
               ) -> DataFrame:
    """Cost-complexity pruning of the tree of :func:`default_tree`, chosen by cross-validation.

    One row per subtree of the weakest-link sequence: complexity ``cp``
    (error increase per removed leaf, relative to the root's error), splits
    kept, relative training error, cross-validated error rate over ``k``
    folds of the training rows, and whether it is the chosen subtree (lowest
    cross-validated error, then fewest splits).  Only the chosen subtree is
    scored on the test rows.
    """
    design, features = _tree_design(spark, data_dir)
    train = S.kfold(design.filter(F.col("split") == "train"), KEY, k, seed + 1).cache()

    def majority(counts):
        return {i: 2 * p > n for i, (n, p) in counts.items()}

    nodes, counts, split = _counted_tree(train, features, max_depth, min_split)
    sequence = TR.pruning_sequence(counts, split)
    n_train = counts[1][0]
    # Each subtree stands for the complexities up to the next one's; folds are pruned at the middle of that range.
    alphas = [alpha / n_train for alpha, _ in sequence]
    middles = [math.sqrt(lo * hi) for lo, hi in zip(alphas, alphas[1:])] + [math.inf]
    wrong = [0] * len(sequence)
    for fold in range(1, k + 1):
        fold_nodes, fold_counts, fold_split = _counted_tree(train.filter(F.col("fold") != fold), features, max_depth,
                                                            min_split)
        held = TR.node_counts(train.filter(F.col("fold") == fold), fold_nodes, _label())
        fold_sequence = TR.pruning_sequence(fold_counts, fold_split)
        for i, middle in enumerate(middles):
            kept = [kept for alpha, kept in fold_sequence if alpha / fold_counts[1][0] <= middle][-1]
            wrong[i] += TR.subtree_error(held, majority(fold_counts), kept)
    train.unpersist()
    best = min(range(len(sequence)), key=lambda i: (wrong[i], len(sequence[i][1])))
    test = TR.node_counts(design.filter(F.col("split") == "test"), nodes, _label())
    root_error = min(counts[1][1], n_train - counts[1][1]) or 1
    rows = []
    for i, (alpha, kept) in enumerate(sequence):
        test_error = TR.subtree_error(test, majority(counts), kept) / test[1][0] if i == best and test[1][0] else None
        rows.append((float(alpha / root_error), len(kept),
                     TR.subtree_error(counts, majority(counts), kept) / root_error, wrong[i] / n_train, test_error,
                     i == best))
    return spark.createDataFrame(rows, "cp double, n_splits int, rel_error double, cv_error double, "
                                       "test_error double, chosen boolean")


def _vote_errors(votes: DataFrame) -> dict[int, float]:
    """Error of each forest on the rows it did not learn from, by the majority of its trees."""
    wrong = ((2 * F.col("yes") > F.col("trees")).cast("int") != F.col("y")).cast("double")
    return {r.forest: r.err for r in votes.groupBy("forest").agg(F.avg(wrong).alias("err")).collect()}


def tune_mtry(spark: SparkSession, data_dir: str, ntree_try: int = 50, step_factor: float = 2.0,
              improve: float = 0.05, seed: int = 42) -> DataFrame:
    """Search the number of predictors tried per split by out-of-bag error.

    Starting from the square root of the predictor count, the search steps
    down (divide by ``step_factor``, rounding up) and up (multiply, rounding
    down) while each step lowers the out-of-bag error by at least the share
    ``improve``.  Every value the search could visit is bounded by the
    predictor count, so all candidate forests of ``ntree_try`` trees are
    grown together in one level-by-level pass (tree ids carry their forest's
    setting); the search path is then read off their errors.  One row per
    value tried, with its error and whether it is chosen (lowest error, then
    smaller value).
    """
    ensure_checkpoint_dir(spark)
    coded, features = _tree_design(spark, data_dir)
    train = coded.filter(F.col("split") == "train").checkpoint()
    p = len(features)
    start = max(1, int(math.floor(math.sqrt(p))))
    candidates, m = {start}, start
    while m > 1:
        m = max(1, math.ceil(m / step_factor))
        candidates.add(m)
    m = start
    while m < p:
        m = min(p, int(math.floor(m * step_factor)))
        candidates.add(m)
    values = sorted(candidates)
    forest = (F.col("tree") / F.lit(ntree_try)).cast("int")
    mtry = F.element_at(F.array(*[F.lit(v) for v in values]), forest + 1)
    errors = _vote_errors(TR.forest_votes(train, KEY, _label(), features, ntree_try * len(values), mtry, seed, size=ntree_try))
    err = {values[i]: errors.get(i) for i in range(len(values))}
    tried = [start]
    for direction in (-1, 1):
        old, old_err = start, err[start]
        while True:
            cur = max(1, math.ceil(old / step_factor)) if direction < 0 else min(p, int(math.floor(old * step_factor)))
            if cur == old:
                break
            tried.append(cur)
            gain = None if not old_err or err[cur] is None else 1 - err[cur] / old_err
            if gain is None or gain < improve:
                break
            old, old_err = cur, err[cur]
    best = min(tried, key=lambda v: (err[v] if err[v] is not None else 2.0, v))
    rows = [(int(v), err[v], v == best) for v in sorted(set(tried))]
    return spark.createDataFrame(rows, "mtry int, oob_error double, chosen boolean")


def grid_search_oob(spark: SparkSession, data_dir: str, mtry_grid: tuple[int, ...] = (1, 2, 3),
                    node_sizes: tuple[int, ...] = (1, 5), sample_rates: tuple[float, ...] = (0.632, 1.0),
                    ntree: int = 50, seed: int = 42) -> DataFrame:
    """Choose forest settings by out-of-bag error over a grid of mtry, node size and sample size.

    Sample size is a rate of the training rows: each tree draws Poisson(rate)
    copies of every row.  Node size is the least number of (weighted) rows in
    a leaf.  All grid forests of ``ntree`` trees grow together in one
    level-by-level pass; one row per grid point with its out-of-bag error,
    and the lowest (first in grid order on ties) is chosen.
    """
    import itertools

    ensure_checkpoint_dir(spark)
    coded, features = _tree_design(spark, data_dir)
    train = coded.filter(F.col("split") == "train").checkpoint()
    grid = list(itertools.product(mtry_grid, node_sizes, sample_rates))
    forest = (F.col("tree") / F.lit(ntree)).cast("int")

    def per_forest(values):
        return F.element_at(F.array(*[F.lit(v) for v in values]), forest + 1)

    errors = _vote_errors(TR.forest_votes(
        train, KEY, _label(), features, ntree * len(grid), per_forest([g[0] for g in grid]), seed,
        min_node=per_forest([float(g[1]) for g in grid]), rate=per_forest([g[2] for g in grid]), size=ntree))
    best = min(range(len(grid)), key=lambda j: (errors.get(j, 2.0), j))
    rows = [(int(m), int(n), float(r), errors.get(j), j == best) for j, (m, n, r) in enumerate(grid)]
    return spark.createDataFrame(rows, "mtry int, node_size int, sample_rate double, oob_error double, "
                                       "chosen boolean")
