"""Tests for training sets, cross-validation, and per-group models."""

import re
import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tabwright.learning import calibration, training_set
from tabwright.learning.concurrency import map_concurrently
from tabwright.learning.ensembles import transform_with_first_trees
from tabwright.learning.fitting import fit_model
from tabwright.learning.grouped_ridge import GroupedRidge
from tabwright.learning.groves import forest_importances
from tabwright.learning.training_set import (
    MAX_PARTITION_ROWS,
    PARTITION_SETTING,
    TrainingSet,
    feature_vector,
    choose_num_partitions,
)
from tabwright.learning.tuning import grid_search, predict_out_of_fold
from tabwright.session import session_settings
from tabwright.sources.tables import create_small_dataframe
from tests.helpers import to_pandas, get_physical_plan, records, collect_tuples


@pytest.fixture(scope="module")
def points(spark):
    """Return synthetic data where ``y`` and ``label`` depend on ``a`` but not on ``b``."""
    rng = np.random.default_rng(3)
    a, b, noise = rng.normal(size=(3, 600))
    rows = zip(a, b, 3 * a + noise, (a + noise > 0).astype(float))
    return create_small_dataframe(
        spark, list(rows), "a double, b double, y double, label double"
    )


def make_training_set(df, folds=1):
    return TrainingSet.lay_out(
        df, [*df.columns, feature_vector(["a", "b"]).alias("features")], folds=folds
    )


@pytest.fixture(scope="module")
def training(points):
    return make_training_set(points, folds=3)


def test_layout_is_independent_of_input_partitioning(spark):
    df = spark.range(50_000).select(
        F.sin("id").alias("a"), (F.col("id") % 7).alias("b")
    )
    first_df, second_df = (
        make_training_set(input_df, folds=3).rows.select(
            "a", "b", "fold", F.spark_partition_id().alias("partition")
        )
        for input_df in (df, df.repartition(5, "b"))
    )
    assert collect_tuples(first_df) == collect_tuples(second_df)


def test_heavily_duplicated_rows_are_preserved_and_spread_across_folds_and_partitions(
    spark,
):
    skewed_df = spark.range(150_000).select(
        F.least("id", F.lit(59_900)).alias("a"), F.lit(0).alias("b")
    )
    training = make_training_set(skewed_df, folds=3)
    pdf = to_pandas(
        training.rows.select("a", "fold", F.spark_partition_id().alias("partition"))
    )
    assert training.size == len(pdf) == 150_000
    assert pdf.a.value_counts().max() == 90_100
    assert pdf.fold.value_counts().between(45_000, 55_000).all()
    assert pdf.partition.value_counts().max() < 90_000


def test_training_set_is_shuffled_and_materialized_once(monkeypatch, points):
    materialized_plans = []
    monkeypatch.setattr(
        training_set,
        "materialize",
        lambda df: materialized_plans.append(get_physical_plan(df)),
    )
    make_training_set(points, folds=3)
    (plan,) = materialized_plans
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_small_duplicate_groups_share_a_fold(points):
    pdf = to_pandas(
        make_training_set(points.union(points), folds=3).rows.select("a", "fold")
    )
    assert (pdf.groupby("a").fold.nunique() == 1).all()
    assert pdf.fold.value_counts().tolist() == [400] * 3


def test_partition_setting_increases_partition_count(spark, points):
    with session_settings(spark, {PARTITION_SETTING: "100"}):
        sizes = collect_tuples(
            make_training_set(points)
            .rows.groupBy(F.spark_partition_id())
            .count()
            .select("count")
        )
    assert len(sizes) == 6
    assert max(sizes) < (150,)


def test_repartitioning_preserves_folds_and_is_deterministic(
    spark, points, monkeypatch
):
    monkeypatch.setattr(training_set, "ROWS_WORTH_A_TASK", 20)
    duplicated_df = points.union(points)
    first_set, second_set = (
        make_training_set(df, folds=3)
        for df in (duplicated_df, duplicated_df.repartition(5, "b"))
    )
    first_df, second_df = (
        dataset.regrouped(["a", "label"], [F.col("label")], 8).rows
        for dataset in (first_set, second_set)
    )
    assert (first_set.rows.rdd.getNumPartitions(), first_df.rdd.getNumPartitions()) == (
        5,
        2,
    )
    assert sorted(collect_tuples(first_df)) == sorted(
        collect_tuples(first_set.rows.select("a", "label", "fold"))
    )
    assert collect_tuples(first_df) == collect_tuples(second_df)
    partition_labels = collect_tuples(first_df.select(F.spark_partition_id(), "label"))
    assert partition_labels == sorted(partition_labels)


def test_repartitioning_spreads_duplicates_and_respects_max_partition_size(
    spark, monkeypatch
):
    monkeypatch.setattr(training_set, "ROWS_WORTH_A_TASK", 20)
    skewed_set = make_training_set(
        spark.range(2_000).select(F.lit(1).alias("a"), F.lit(0).alias("b"))
    )
    with session_settings(spark, {PARTITION_SETTING: "500"}):
        repartitioned_df = skewed_set.regrouped(["a"], [F.col("a")], 100).rows
        assert skewed_set.regrouped(["a"], [F.col("a")], 1) is skewed_set
    sizes = [
        size
        for _, size in collect_tuples(
            repartitioned_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert (len(sizes), sum(sizes)) == (4, 2_000)
    assert max(sizes) < 600


def test_partition_size_stays_bounded_as_data_grows():
    assert all(
        size / choose_num_partitions(size) <= MAX_PARTITION_ROWS
        for size in (1, 10**6, 10**9, 10**12)
    )


def test_empty_training_set_raises_descriptive_error(points):
    empty_set = make_training_set(points.limit(0), folds=3)
    with pytest.raises(ValueError, match="no rows"):
        fit_model(LinearRegression(), empty_set)
    with pytest.raises(ValueError, match="cross-validate"):
        predict_out_of_fold(LinearRegression(), empty_set)


def test_model_transforms_after_session_uses_observation(spark, points):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    training = make_training_set(session.createDataFrame(points.toArrow()))
    assert (
        len(
            fit_model(RandomForestClassifier(numTrees=2), training)
            .transform(training.rows)
            .collect()
        )
        == 600
    )


def test_threads_inherit_job_group_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert (
            map_concurrently(
                spark, lambda _: sc.getLocalProperty("spark.jobGroup.id"), range(3)
            )
            == ["nightly"] * 3
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda x: 1 / x, [1, 0])


@pytest.mark.parametrize("heap_per_row, at_once", [(100, 2), (3_000, 3), (100_000, 6)])
def test_fit_concurrency_is_limited_by_heap_size(spark, points, heap_per_row, at_once):
    active_fits, concurrency_samples = [], []

    class ConcurrencyTrackingEstimator(LinearRegression):
        def _fit(self, _):
            active_fits.append(self)
            time.sleep(1)
            concurrency_samples.append(len(active_fits))
            active_fits.pop()

    num_rows = spark.sparkContext._jvm.Runtime.getRuntime().maxMemory() // heap_per_row
    datasets = [replace(make_training_set(points), size=num_rows) for _ in range(2)]
    map_concurrently(
        spark, lambda dataset: dataset.fit(ConcurrencyTrackingEstimator()), datasets * 3
    )
    assert (len(concurrency_samples), max(concurrency_samples)) == (6, at_once)


def test_forest_trained_in_batches_predicts_mean_of_all_trees(training):
    forest = fit_model(
        RandomForestRegressor(labelCol="y", numTrees=9, maxDepth=10, seed=1), training
    )
    trees = [tree for subforest in forest.stages[:-1] for tree in subforest.trees]
    predictions_df = forest.transform(training.rows)
    assert predictions_df.columns == [*training.rows.columns, "prediction"]
    assert len({tree.toDebugString.partition("\n")[2] for tree in trees}) == 9
    for row in predictions_df.take(5):
        assert row.prediction == pytest.approx(
            np.mean([tree.predict(row.features) for tree in trees])
        )
    importance_a, importance_b = forest_importances(forest)
    assert importance_a > importance_b
    assert importance_a + importance_b == pytest.approx(1)


def collect_predictions(model, training):
    return [
        value
        for (value,) in collect_tuples(
            model.transform(training.rows).select("prediction")
        )
    ]


@pytest.mark.parametrize("size", [600, 10**6, 10**10])
def test_gbt_matches_mllib_regardless_of_training_size(training, size):
    estimator = GBTRegressor(labelCol="y", maxIter=3, maxDepth=3, seed=1)
    model = fit_model(estimator, replace(training, size=size))
    assert collect_predictions(model, training) == collect_predictions(
        estimator.fit(training.rows), training
    )


@pytest.mark.parametrize(
    "size, given, trees",
    [(600, {}, 3), (10**8, {}, 25), (10**8, {"checkpointInterval": 7}, 7)],
)
def test_gbt_checkpoint_interval_grows_with_training_size_unless_overridden(
    training, size, given, trees
):
    model = fit_model(
        GBTRegressor(labelCol="y", maxIter=1, maxDepth=1, **given),
        replace(training, size=size),
    )
    assert model.getCheckpointInterval() == trees


def test_deep_forest_predictions_are_independent_of_training_size(training):
    estimator = RandomForestRegressor(labelCol="y", numTrees=4, maxDepth=10, seed=1)
    small_model, large_model = (
        fit_model(estimator, replace(training, size=size)) for size in (600, 10**10)
    )
    assert collect_predictions(small_model, training) == collect_predictions(
        large_model, training
    )


def test_truncated_gbt_matches_model_with_fewer_iterations(training):
    full_model, short_model = (
        fit_model(GBTClassifier(maxIter=max_iter, maxDepth=2, seed=1), training)
        for max_iter in (5, 3)
    )
    output_cols = [vector_to_array("probability")[1], "prediction"]
    actual_df = transform_with_first_trees(full_model, training.rows, 3).select(
        *output_cols
    )
    assert np.allclose(
        collect_tuples(actual_df),
        collect_tuples(short_model.transform(training.rows).select(*output_cols)),
    )


@pytest.mark.parametrize(
    "learner, size", [(GBTClassifier, "maxIter"), (RandomForestClassifier, "numTrees")]
)
def test_grid_search_scores_match_mllib_cross_validator(training, learner, size):
    estimator = learner(seed=1)
    evaluator = MulticlassClassificationEvaluator()
    search = grid_search(
        estimator, {size: (1, 4), "maxDepth": (1, 3)}, evaluator, training
    )
    grid = (
        ParamGridBuilder()
        .addGrid(estimator.getParam(size), [1, 4])
        .addGrid(estimator.maxDepth, [1, 3])
        .build()
    )
    validator = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        foldCol="fold",
        parallelism=4,
    )
    expected = validator.fit(training.rows).avgMetrics
    assert [trial.mean_score for trial in search.trials] == pytest.approx(expected)
    assert search.best.mean_score == pytest.approx(max(expected))


def test_grid_search_minimizes_error_metric(training):
    search = grid_search(
        DecisionTreeRegressor(labelCol="y"),
        {"maxDepth": (0, 4)},
        RegressionEvaluator(labelCol="y"),
        training,
    )
    assert search.best.settings == {"maxDepth": 4}
    assert all(len(trial.fold_scores) == 3 for trial in search.trials)


def test_out_of_fold_predictions_use_models_trained_on_other_folds(training):
    oof_pdf = to_pandas(
        predict_out_of_fold(
            DecisionTreeRegressor(labelCol="y", maxDepth=0), training
        ).drop("features")
    )
    assert len(oof_pdf) == 600
    for fold, fold_pdf in oof_pdf.groupby("fold"):
        assert fold_pdf.prediction.to_numpy() == pytest.approx(
            oof_pdf.y[oof_pdf.fold != fold].mean()
        )


def test_grouped_ridge_matches_closed_form_solution(spark):
    # The two large keys are consecutive integers that would collide if cast to double.
    rng = np.random.default_rng(5)
    keys = [2**60] * 300 + [2**60 + 1] * 20 + [3] * 19 + [None] * 25
    x = rng.normal(size=len(keys))
    y = x * [1 if key == 2**60 else -2 for key in keys] + rng.normal(size=len(keys))
    df = create_small_dataframe(
        spark,
        list(zip(range(len(keys)), keys, x, y)),
        "id int, g bigint, x double, y double",
    )
    models = GroupedRidge.fit(
        df.repartition(5), "g", [F.col("x")], "y", fewest_rows=20, penalty=2.0
    )
    predictions_pdf = to_pandas(models.transform(df)).sort_values("id")

    design = np.column_stack([np.ones(len(x)), x])
    for key, has_group_model in {
        2**60: True,
        2**60 + 1: True,
        3: False,
        None: False,
    }.items():
        group_mask = np.array([row_key == key for row_key in keys])
        fit_mask = group_mask if has_group_model else np.ones(len(keys), bool)
        weights = np.linalg.solve(
            design[fit_mask].T @ design[fit_mask] + np.diag([0, 2.0]),
            design[fit_mask].T @ y[fit_mask],
        )
        assert predictions_pdf.prediction.to_numpy()[group_mask] == pytest.approx(
            design[group_mask] @ weights
        )
        assert (
            predictions_pdf.own_model.to_numpy()[group_mask] == has_group_model
        ).all()


@pytest.mark.parametrize(
    "bins", [calibration.HISTOGRAM_BINS, 2], ids=["close start", "poor start"]
)
def test_calibration_converges_for_every_group(spark, monkeypatch, bins):
    monkeypatch.setattr(calibration, "HISTOGRAM_BINS", bins)
    rng = np.random.default_rng(9)
    scores = rng.random(20_000)
    groups = {
        "ordinary": (scores, rng.random(len(scores)) < scores**2),
        "separable": (scores, scores > 0.9),
        "misleading": (
            np.r_[0.499 + scores / 500, 0.0, 1.0],
            np.r_[scores > 0.5, True, False],
        ),
        "constant": (np.full(500, 0.4), np.arange(500) < 100),
        "one class": (scores[:3000], np.ones(3000, bool)),
        "single": (np.zeros(1), np.zeros(1, bool)),
    }
    rows = [
        (name, score, int(label))
        for name, data in groups.items()
        for score, label in zip(*data)
    ]
    df = create_small_dataframe(spark, rows, "g string, score double, label int")
    curves = records(calibration.fit_logistic_curves(df, ["g"], "label", "score"))
    assert sorted(curve["g"] for curve in curves) == sorted(groups)
    for curve in curves:
        x, y = groups[curve["g"]]
        logit = curve["slope"] * x + curve["intercept"]
        residual = 1 / (1 + np.exp(-logit)) - y
        # The objective is 1-strongly convex, so the gradient norm bounds the distance to the minimum.
        assert (
            np.hypot(residual @ x + curve["slope"], residual.sum() + curve["intercept"])
            < 1e-7
        )
        assert curve["log_loss"] == pytest.approx(
            np.mean(np.logaddexp(0, logit) - y * logit), rel=1e-9
        )
        assert curve["members"] == len(x)
