"""Tests for physical plans: column pruning, predicate pushdown, shuffle counts, and JVM-only execution."""

import re

import pytest

from tabwright.plans.demand import features as demand
from tabwright.plans.monitoring import classifiers, forecasts
from tabwright.plans.survival import features as survival
from tabwright.session import session_settings
from tests.helpers import get_physical_plan

EXPECTED_SHUFFLES = {
    demand.calendar_features: 0,
    demand.city_calendar_overrides: 0,
    demand.demand_train_features: 0,
    demand.demand_feature_vectors: 0,
    demand.override_date_audit: 1,
    survival.passenger_features: 0,
    survival.survival_feature_vectors: 0,
    survival.dropped_passenger_audit: 0,
    survival.survival_rates_by_category: 1,
    forecasts.forecast_component_sum: 1,
    forecasts.forecast_blend: 1,
    forecasts.forecast_error_quantiles: 3,
    classifiers.classifier_weighted_f1: 2,
    classifiers.classifier_roc_auc_approx: 2,
}


@pytest.fixture(autouse=True)
def no_broadcast_by_estimate(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def parse_plan_nodes(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES, ids=lambda query: query.__name__)
def test_plan_has_no_extra_shuffles_python_udfs_or_cross_joins(spark, small, query):
    operators = parse_plan_nodes(get_physical_plan(query(spark, small)))
    assert operators.count("Exchange") == EXPECTED_SHUFFLES[query]
    assert not [
        name
        for name in operators
        if re.search("Python|Pandas|Cartesian|NestedLoop", name)
    ]


def test_scan_prunes_unused_columns(spark, small):
    plan = get_physical_plan(demand.calendar_features(spark, small))
    assert "ReadSchema: struct<record_id:bigint,datetime:timestamp_ntz>" in plan


def test_forecast_log_filters_are_pushed_down(spark, small):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", get_physical_plan(forecasts.forecast_blend(spark, small))
    )
    assert "LessThanOrEqual(log_prediction,20.0)" in pushed_filters
    assert "In(family" in pushed_filters


def test_audit_dates_are_pushed_down_as_range_filters(spark, small):
    assert "GreaterThanOrEqual(datetime,2011-04-15T00:00)" in get_physical_plan(
        demand.override_date_audit(spark, small)
    )


def test_feature_vectors_avoid_redundant_name_regex_evaluation(spark, small):
    assert (
        get_physical_plan(survival.survival_feature_vectors(spark, small)).count(
            "regexp_extract_all"
        )
        <= 2
    )


def test_worst_stations_applies_window_group_limit_before_shuffle(spark, small):
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_physical_plan(forecasts.worst_forecast_stations(spark, small)),
    )


@pytest.mark.parametrize(
    "query", [forecasts.forecast_blend, forecasts.forecast_component_sum]
)
def test_forecast_log_is_aggregated_without_sorting(spark, small, query):
    assert not {"Sort", "SortAggregate"} & set(
        parse_plan_nodes(get_physical_plan(query(spark, small)))
    )
