"""Boundary-value tests for the column expressions."""

import math

import pytest
from pyspark.sql import functions as F

from tabwright.functions import calendar, counts, csv_text, values
from tabwright.operators.calendar import with_calendar_features
from tabwright.plans.demand.features import with_corrected_day_flags, with_hour_features
from tabwright.plans.survival.features import with_passenger_features
from tabwright.sources.tables import create_small_dataframe
from tests.helpers import records, collect_tuples

DEFAULT_HOUR = {
    "workingday": 1,
    "holiday": 0,
    "temp": 20.0,
    "windspeed": 5.0,
    "humidity": 50,
}
DEFAULT_PASSENGER = {
    "pclass": 3,
    "name": "Doe, Mr. A",
    "sex": "male",
    "age": 20.0,
    "sibsp": 0,
    "parch": 0,
}


@pytest.fixture
def check(spark):
    """Return a function that asserts an expression's result for each ``(*inputs, expected)`` case."""

    def assert_cases(schema, cases, expression, transform=lambda rows: rows):
        df = create_small_dataframe(spark, [case[:-1] for case in cases], schema)
        if "datetime" in df.columns:
            df = df.withColumn("datetime", F.col("datetime").cast("timestamp_ntz"))
        assert [row[0] for row in collect_tuples(transform(df).select(expression))] == [
            case[-1] for case in cases
        ]

    return assert_cases


def with_default_columns(rows, defaults):
    return rows.withColumns(
        {
            name: F.lit(value)
            for name, value in defaults.items()
            if name not in rows.columns
        }
    )


def hour_features(rows):
    return with_hour_features(
        with_default_columns(
            rows, {**DEFAULT_HOUR, "datetime": F.expr("TIMESTAMP_NTZ '2011-06-01'")}
        )
    )


def passenger_features(rows):
    return with_passenger_features(
        with_default_columns(
            rows, {**DEFAULT_PASSENGER, "cabin": "C1", "embarked": "Q"}
        )
    )


def test_day_of_week_maps_sunday_to_zero_or_seven(check):
    days = ["2011-01-03", "2011-01-08", "2011-01-09", None]
    check(
        "datetime string",
        list(zip(days, [1, 6, 0, None])),
        calendar.day_of_week(F.col("datetime")),
    )
    check(
        "datetime string",
        list(zip(days, [1, 6, 7, None])),
        calendar.day_of_week(F.col("datetime"), True),
    )


@pytest.mark.parametrize("data_type", ["timestamp", "timestamp_ntz"])
def test_calendar_features_work_on_any_timestamp_column(spark, data_type):
    df = spark.range(1).select(
        F.lit("2011-01-01 23:30:00").cast(data_type).alias("sold_at")
    )
    assert collect_tuples(with_calendar_features(df, "sold_at").drop("sold_at")) == [
        (1, 23, 6, 1, 52, "2011-01-01", 2011, "Saturday")
    ]


def test_format_timestamp_preserves_time_in_dst_gap(check):
    cases = [
        ("2011-03-13 02:00:59.999", "2011-03-13 02:00:59"),
        ("2011-03-13 02:00:00", "2011-03-13 02:00:00"),
    ]
    check("datetime string", cases, calendar.format_timestamp(F.col("datetime")))


def test_period_start_rejects_unknown_period(spark):
    with pytest.raises(ValueError, match="fortnight"):
        calendar.period_start(F.col("datetime"), "fortnight")


def test_working_day_overrides(check):
    cases = [
        ("2011-04-15", 0, 1),
        ("2012-04-16", 0, 1),
        ("2011-11-25", 1, 0),
        ("2012-11-23", 1, 0),
        ("2015-12-24", 1, 0),
        ("2012-12-31", 1, 0),
        ("2012-12-26", 1, 1),
        ("2012-10-30", 1, 1),
        ("2012-04-15", 0, 0),
        ("2012-04-15", 2, 2),
        ("2011-04-15", None, None),
    ]
    for transform in (
        hour_features,
        lambda rows: with_corrected_day_flags(hour_features(rows)),
    ):
        check("datetime string, workingday int", cases, "workingday", transform)


def test_holiday_overrides(check):
    holidays = "2011-11-25 2012-11-23 2012-05-21 2012-06-01 2012-10-30 2011-12-24 2012-12-26 2015-12-31".split()
    cases = [
        ("2011-04-15", 1, 0),
        ("2012-04-16", 1, 0),
        ("2012-12-25", 0, 0),
        *[(day, 0, 1) for day in holidays],
    ]
    check("datetime string, holiday int", cases, "holiday", hour_features)


def test_yearly_override_does_not_match_year_and_month(check):
    flag = calendar.override_flag(
        F.lit(0), F.col("datetime"), [calendar.DateOverride(1, yearly=("12-01",))]
    )
    check("datetime string", [("2011-12-01", 1), ("2012-01-15", 0)], flag)


def test_peak_hours_use_corrected_working_day(check):
    hour_cases = [
        (8, 1, 1),
        (9, 1, 0),
        (12, 1, 1),
        (17, 1, 1),
        (18, 1, 1),
        (19, 1, 0),
        (9, 0, 0),
        (10, 0, 1),
        (19, 0, 1),
    ]
    hour_cases += [(20, 0, 0), (12, 2, 0), (3, None, None)]
    cases = [(f"2011-06-01 {hour:02d}:00:00", *rest) for hour, *rest in hour_cases] + [
        ("2011-04-15 08:00:00", 0, 1)
    ]
    check("datetime string, workingday int", cases, "peak", hour_features)


def test_ideal_weather_has_exclusive_bounds(check):
    cases = [
        (27.0, 10.0, 0),
        (27.1, 29.9, 1),
        (28.0, 30.0, 0),
        (5.0, None, None),
        (math.nan, 1.0, None),
    ]
    check("temp double, windspeed double", cases, "ideal", hour_features)


def test_sticky_weather_has_inclusive_bound(check):
    check(
        "humidity int, workingday int",
        [(60, 1, 1), (59, 1, 0), (90, 0, 0), (None, 0, None)],
        "sticky",
        hour_features,
    )


def test_component_sum_truncates_before_adding(check):
    cases = [
        (10.9, 20.9, 30),
        (-0.7, 5.2, 5),
        (None, 1.0, None),
        (2e9, 2e9, counts.MAX_COUNT),
    ]
    check("a double, b double", cases, counts.component_sum(F.col("a"), F.col("b")))


def test_weighted_blend_rounds_half_up(check):
    cases = [
        (100, 200, 20, 180),
        (2, 0, 20, 0),
        (3, 0, 20, 1),
        (0, 1, 20, 1),
        (45, 0, 70, 32),
        (-1, 0, 50, 0),
    ]
    cases += [
        (counts.MAX_COUNT, counts.MAX_COUNT, 20, counts.MAX_COUNT),
        (None, 1, 20, None),
    ]
    check(
        "a int, b int, percent int",
        cases,
        counts.weighted_blend(F.col("a"), F.col("b"), F.col("percent")),
    )


def test_to_log_scale_returns_null_for_negative_counts(check):
    check(
        "n int",
        [(0, 0.0), (1, math.log(2)), (-1, None), (None, None)],
        counts.to_log_scale(F.col("n")),
    )


def test_fixed_width_bin_supports_values_beyond_int64(check):
    cases = [
        (4.9, 0.0),
        (5.0, 1.0),
        (-0.1, -1.0),
        (5e300, 1e300),
        (math.nan, None),
        (-math.inf, None),
    ]
    check("x double", cases, values.fixed_width_bin(F.col("x"), 5))


def test_extracts_and_normalizes_titles(check):
    cases = [
        ("Doe, Mlle. A", "female", "Miss"),
        ("Doe, Capt. A", "male", "Col"),
        ("Doe, Dr. A", "female", "Dr"),
        ("Doe, Don. A", "female", "Mr"),
        ("Doe, Dona. A", "female", "Mrs"),
        ("Doe, Mr. A", "female", "Mrs"),
        ("Doe, Dr. A, Jr. B", "male", "Mr"),
        ("Doe, miss. A", "female", "Mrs"),
        ("No title", "male", "Mr"),
        (None, None, "Mrs"),
        ("a, " * 500_000, "male", "Mr"),
    ]
    check("name string, sex string", cases, "title", passenger_features)


def test_age_bands(check):
    ages = [-1.0, 0.17, 12.9, 13.0, 30.9, 31.0, 60.5, 61.0, math.inf, None]
    bands = [
        "child",
        "child",
        "child",
        "adult",
        "adult",
        "senior",
        "senior",
        "aged",
        None,
        None,
    ]
    check("age double", list(zip(ages, bands)), "age_band", passenger_features)


def test_family_size_pclass_sex_cabin_and_embarked_features(check):
    check(
        "sibsp int, parch int",
        [(0, 0, 0), (1, 9, 10), (None, 1, None)],
        "family_size",
        passenger_features,
    )
    check(
        "pclass int, sex string",
        [(3, "male", "3male"), (1, None, None)],
        "pclass_sex",
        passenger_features,
    )
    check(
        "cabin string",
        [(None, "NO"), ("", "YES"), ("B4", "YES")],
        "cabin",
        passenger_features,
    )
    check(
        "embarked string", [(None, "S"), ("c ", "c ")], "embarked", passenger_features
    )


def test_parses_csv_fields(check):
    # The malformed lines are synthetic.
    cases = [
        ("a,,b ", ["a", None, "b "]),
        ('"a,b","say ""hi""",""', ["a,b", 'say "hi"', None]),
        ('"\\",', ["\\", None]),
        (",".join(['"x"'] * 50_000), ["x"] * 50_000),
        *[(line, None) for line in (None, "", 'a"b', '"a"b', '"a', ' "a"')],
    ]
    check(
        "line string",
        cases,
        F.transform(csv_text.split_fields(F.col("line")), csv_text.field_text),
    )


def test_parse_value_returns_null_for_trailing_newline(spark):
    parsed_columns = [
        csv_text.parse_value(F.lit(text), "int").alias(repr(text))
        for text in ("1", "1\n")
    ]
    assert list(records(spark.range(1).select(*parsed_columns))[0].values()) == [
        1,
        None,
    ]
