"""Tests for the demand job and its evaluations. They check invariants and accuracy rather than exact fitted values."""

import json

import numpy as np
import pandas as pd
import pytest
from tabwright.plans.demand.city_models import city_demand_models
from tabwright.plans.demand.model import (
    DEPTH_GRIDS,
    FOREST_WEIGHT_PERCENT,
    DEFAULT_HYPERPARAMETERS,
    TUNING_FOLDS,
    DemandModel,
    EnsembleMember,
)
from tabwright.plans.demand.records import CONDITION_COLUMNS, COUNT_COLUMNS
from tabwright.plans.demand.sql import DEMAND_FEATURE_VECTORS_SQL
from tabwright.sources.tables import read_table
from tests.helpers import (
    FAST_DEMAND_HYPERPARAMETERS,
    assert_same_rows,
    to_pandas,
    get_physical_plan,
    root_mean_square,
    query_pandas,
    collect_tuples,
)
from tests.table_variants import write_modified_tables

COMPLETE_REPORTS_SQL = f"""
FROM rental_train
WHERE {" AND ".join(f"isfinite({name}::DOUBLE)" for name in CONDITION_COLUMNS)}
    AND casual >= 0 AND registered >= 0 AND "count" >= 0
"""


def query_valid_records(tables):
    return query_pandas(tables, f"SELECT DISTINCT * {COMPLETE_REPORTS_SQL}").astype(
        dict.fromkeys(COUNT_COLUMNS, float)
    )


def split_by_day_of_month(tables):
    valid_pdf = query_valid_records(tables)
    return (
        valid_pdf[valid_pdf.datetime.dt.day < 20],
        valid_pdf[valid_pdf.datetime.dt.day >= 20],
    )


def get_scorable_request_ids(tables):
    return sorted(
        query_pandas(
            tables,
            f"SELECT row_id FROM ({DEMAND_FEATURE_VECTORS_SQL}) WHERE side = 'score'",
        ).row_id
    )


def write_perturbed_counts(source_dir, target_dir, predicate):
    """Copy the tables, giving the reports that match the predicate different but still valid counts."""

    def perturb(row):
        return (
            {
                **row,
                **{
                    name: 3 * row[name] + 1
                    for name in COUNT_COLUMNS
                    if (row[name] or 0) > 0
                },
            }
            if predicate(row)
            else row
        )

    return write_modified_tables(
        source_dir,
        target_dir,
        {"rental_train": lambda rows: list(map(perturb, reversed(rows)))},
    )


def test_default_hyperparameters_match_documentation(spark):
    forest, boosted = (
        EnsembleMember(family, "casual").estimator(DEFAULT_HYPERPARAMETERS)
        for family in ("forest", "boosted")
    )
    assert (
        forest.getNumTrees(),
        forest.getMaxDepth(),
        forest.getMinInstancesPerNode(),
    ) == (20, 15, 5)
    assert (boosted.getMaxIter(), boosted.getMaxDepth(), boosted.getStepSize()) == (
        100,
        5,
        0.1,
    )
    assert (forest.getMaxBins(), boosted.getMaxBins(), boosted.getLossType()) == (
        32,
        32,
        "squared",
    )
    assert DEPTH_GRIDS == {
        "forest": {"maxDepth": (12, 15)},
        "boosted": {"maxDepth": (7, 10)},
    }
    assert (TUNING_FOLDS, FOREST_WEIGHT_PERCENT) == (3, 20)


def test_save_and_load_preserve_predictions_on_edge_cases(spark, hostile, folder):
    model = DemandModel.fit(
        read_table(spark, hostile, "rental_train"), FAST_DEMAND_HYPERPARAMETERS
    )
    model.save(spark, str(folder / "model"))
    requests_df = read_table(spark, hostile, "rental_score")
    original_df, reloaded_df = (
        demand_model.predict(requests_df).select(
            "request_id", "forest_count", "boosted_count", "forecast"
        )
        for demand_model in (model, DemandModel.load(spark, str(folder / "model")))
    )
    predictions = collect_tuples(original_df)
    assert sorted(row[0] for row in predictions) == get_scorable_request_ids(hostile)
    assert min(map(min, predictions)) >= 0
    assert_same_rows(collect_tuples(reloaded_df), predictions)
    assert "hashpartitioning" not in get_physical_plan(original_df)


@pytest.mark.parametrize("size", ["small", "typical"])
def test_city_models_outperform_mean_baseline(spark, request, size):
    tables = request.getfixturevalue(size)
    train_pdf, holdout_pdf = split_by_day_of_month(tables)
    scored_pdf = to_pandas(city_demand_models(spark, tables))
    assert sorted(scored_pdf.record_id) == sorted(holdout_pdf.record_id)
    assert (
        scored_pdf.own_model
        == (scored_pdf.city_id.map(train_pdf.city_id.value_counts()) >= 100)
    ).all()
    baseline_rmse = root_mean_square(
        scored_pdf.count_log - np.log1p(train_pdf["count"]).mean()
    )
    assert (
        root_mean_square(scored_pdf.count_log - scored_pdf.prediction)
        < 0.8 * baseline_rmse
    )


def test_city_model_predictions_are_finite_on_edge_cases(spark, hostile):
    scored_pdf = to_pandas(city_demand_models(spark, hostile))
    assert len(scored_pdf) == len(split_by_day_of_month(hostile)[1])
    assert np.isfinite(scored_pdf.prediction).all()
