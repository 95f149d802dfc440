"""Tests that compare sketch-based and iterative reports with exact results."""

import numpy as np
import pytest

from tabwright.plans.monitoring.classifiers import (
    classifier_roc_auc_approx,
    score_calibration,
)
from tabwright.plans.monitoring.forecasts import forecast_error_quantiles
from tabwright.plans.monitoring.inputs import column_cardinalities, feature_bin_edges
from tabwright.plans.monitoring.sql import (
    FORECASTS_WITH_ACTUALS_SQL,
    CLASSIFIER_ROC_AUC_SQL,
    LABELLED_ENTRIES_SQL,
)
from tests.helpers import to_pandas, records, query_pandas, query_tuples, collect_tuples


@pytest.fixture(params=["typical", "hostile", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def get_non_missing_values(tables, table, column):
    values = [
        value
        for (value,) in query_tuples(
            tables, f'SELECT "{column}" FROM {table} WHERE "{column}" IS NOT NULL'
        )
    ]
    return [
        value for value in values if not isinstance(value, float) or np.isfinite(value)
    ]


def assert_is_quantile(estimate, values, probability):
    rank_tolerance = 0.001 * len(values) + 1
    assert estimate in values
    assert (values < estimate).sum() <= probability * len(values) + rank_tolerance
    assert (values <= estimate).sum() >= probability * len(values) - rank_tolerance


def test_cardinalities_are_within_five_percent(spark, tables):
    estimates = collect_tuples(column_cardinalities(spark, tables))
    assert len(estimates) == 28
    for table, column, non_missing_count, estimate in estimates:
        values = get_non_missing_values(tables, table, column)
        assert non_missing_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05)


def test_bin_edges_are_quantiles(spark, tables):
    edges = to_pandas(feature_bin_edges(spark, tables)).sort_values("edge_no")
    table_by_feature = dict.fromkeys(
        ["temp", "atemp", "humidity", "windspeed"], "rental_train"
    )
    for feature, table in {
        **table_by_feature,
        "age": "passenger_train",
        "fare": "passenger_train",
    }.items():
        values = np.array(get_non_missing_values(tables, table, feature))
        feature_edges = edges[edges.feature == feature]
        assert feature_edges.edge_no.tolist() == (
            list(range(1, 32)) if len(values) else []
        )
        assert feature_edges.edge.is_monotonic_increasing
        assert (feature_edges.value_count == len(values)).all()
        for edge_no, edge in zip(feature_edges.edge_no, feature_edges.edge):
            assert_is_quantile(edge, values, edge_no / 32)


def test_error_quantiles_are_within_tolerance_per_city(spark, tables):
    abs_errors = query_pandas(
        tables,
        f"SELECT city_id, abs(forecast - actual) AS miss FROM ({FORECASTS_WITH_ACTUALS_SQL})",
    )
    quantiles = collect_tuples(forecast_error_quantiles(spark, tables))
    expected_keys = [
        (city_id, percentile)
        for city_id in sorted(set(abs_errors.city_id))
        for percentile in (50, 90, 99)
    ]
    assert sorted(row[:2] for row in quantiles) == expected_keys
    for city_id, percentile, num_hours, estimate in quantiles:
        values = abs_errors.miss[abs_errors.city_id == city_id].to_numpy()
        assert num_hours == len(values)
        assert_is_quantile(estimate, values, percentile / 100)


def test_approximate_roc_auc_is_close_to_exact(spark, tables):
    estimates = sorted(collect_tuples(classifier_roc_auc_approx(spark, tables)))
    for estimate, exact in zip(
        estimates, sorted(query_tuples(tables, CLASSIFIER_ROC_AUC_SQL)), strict=True
    ):
        assert estimate == pytest.approx(exact, abs=0.005)


def test_calibration_converges_to_zero_gradient(spark, tables):
    entries = query_pandas(
        tables, f"FROM ({LABELLED_ENTRIES_SQL}) WHERE score BETWEEN 0 AND 1"
    )
    curves = records(score_calibration(spark, tables))
    assert sorted(curve["model_name"] for curve in curves) == sorted(
        set(entries.model_name)
    )
    for curve in curves:
        model_entries = entries[entries.model_name == curve["model_name"]]
        residual = (
            1
            / (1 + np.exp(-(curve["slope"] * model_entries.score + curve["intercept"])))
            - model_entries.survived
        )
        assert curve["passengers"] == len(model_entries)
        assert (
            np.hypot(
                residual @ model_entries.score + curve["slope"],
                residual.sum() + curve["intercept"],
            )
            < 1e-7
        )
