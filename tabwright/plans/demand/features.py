"""Demand model features: calendar fields, corrected day flags, comfort flags and season totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.calendar import DateOverride, format_date, is_on_dates
from tabwright.functions.counts import to_log_scale
from tabwright.functions.rules import ideal_weather_flag, peak_flag, humid_workday_flag
from tabwright.functions.values import feature_array, is_finite
from tabwright.operators.calendar import (
    CALENDAR_COLUMNS,
    apply_calendar_rules,
    apply_date_overrides,
    with_calendar_features,
)
from tabwright.operators.correlation import compute_correlations
from tabwright.operators.lookup import LookupTable
from tabwright.operators.records import (
    union_train_and_score,
    union_all,
    with_finite_numbers,
)
from tabwright.plans.demand.records import (
    COMPONENT_COLUMNS,
    CONDITION_COLUMNS,
    COUNT_COLUMNS,
    STATION_HOUR_KEY,
    has_valid_conditions,
)
from tabwright.sources.storage import materialize
from tabwright.sources.tables import read_table

# Dates on which ridership did not follow the official calendar.
WORKED_HOLIDAYS = ("2011-04-15", "2012-04-16")
BRIDGE_DAYS = ("2011-11-25", "2012-11-23")
STORM_DAYS = ("2012-05-21", "2012-06-01", "2012-10-30")
# The two flags are not complementary: storm days and 26 December keep their working-day flag.
DAY_FLAG_OVERRIDES = {
    "workingday": (
        DateOverride(1, WORKED_HOLIDAYS),
        DateOverride(0, BRIDGE_DAYS, yearly=("12-24", "12-31")),
    ),
    "holiday": (
        DateOverride(0, WORKED_HOLIDAYS),
        DateOverride(1, BRIDGE_DAYS + STORM_DAYS, yearly=("12-24", "12-26", "12-31")),
    ),
}
DAY_FLAGS = tuple(DAY_FLAG_OVERRIDES)

# Peak hours, and the thresholds for ideal riding weather and uncomfortably humid commutes.
WORKING_DAY_PEAK_HOURS = (8, 12, 17, 18)
NON_WORKING_DAY_PEAK_HOURS = range(10, 20)
IDEAL_TEMP_THRESHOLD_CELSIUS = 27
IDEAL_WINDSPEED_THRESHOLD = 30
STICKY_HUMIDITY_THRESHOLD = 60
HOUR_FLAGS = ("peak", "ideal", "sticky")

# The feature columns of each model family, in vector order.
FAMILY_FEATURES = {
    "forest": tuple(
        "weather temp atemp windspeed workingday season holiday sticky hour dow woy peak".split()
    ),
    "boosted": tuple(
        "weather temp atemp humidity windspeed holiday workingday season hour dow year ideal count_season".split()
    ),
}
MODEL_FAMILIES = tuple(FAMILY_FEATURES)
ALL_FEATURES = tuple(
    dict.fromkeys(name for names in FAMILY_FEATURES.values() for name in names)
)


def with_corrected_day_flags(
    df: DataFrame, timestamp_col: str = "datetime"
) -> DataFrame:
    """Apply the ``DAY_FLAG_OVERRIDES``. This is idempotent."""
    return apply_date_overrides(df, DAY_FLAG_OVERRIDES, timestamp_col)


def with_hour_features(df: DataFrame) -> DataFrame:
    """Add all row-level features. The ``HOUR_FLAGS`` are computed from the corrected day flags."""
    corrected_df = with_corrected_day_flags(
        with_calendar_features(with_finite_numbers(df))
    )
    workingday = F.col("workingday")
    return corrected_df.withColumns(
        {
            "peak": peak_flag(
                F.col("hour"),
                workingday,
                WORKING_DAY_PEAK_HOURS,
                NON_WORKING_DAY_PEAK_HOURS,
            ),
            "ideal": ideal_weather_flag(
                F.col("temp"),
                F.col("windspeed"),
                IDEAL_TEMP_THRESHOLD_CELSIUS,
                IDEAL_WINDSPEED_THRESHOLD,
            ),
            "sticky": humid_workday_flag(
                F.col("humidity"), workingday, STICKY_HUMIDITY_THRESHOLD
            ),
        }
    )


def with_log_targets(reports_df: DataFrame) -> DataFrame:
    """Add ``<count>_log`` for the three count columns. On the log scale, model error is relative."""
    return reports_df.withColumns(
        {f"{name}_log": to_log_scale(F.col(name)) for name in COUNT_COLUMNS}
    )


def totals_by_season(reports_df: DataFrame) -> DataFrame:
    """Return ``row_count`` and total rides (``count_season``) per season, across all years and cities."""
    return (
        reports_df.filter(F.col("season").isNotNull())
        .groupBy("season")
        .agg(F.count("*").alias("row_count"), F.sum("count").alias("count_season"))
    )


def build_season_lookup(reports_df: DataFrame) -> LookupTable:
    """Build a ``count_season`` lookup from the training reports, for joining to training or scoring data."""
    return LookupTable(
        totals_by_season(reports_df).select("season", "count_season"), ["season"]
    )


def with_demand_features(
    df: DataFrame, season_lookup: LookupTable, keep_unseen: bool = False
) -> DataFrame:
    """Add all demand features. Rows with a null or unseen season are dropped unless ``keep_unseen`` is set."""
    return with_hour_features(
        season_lookup.attach(df, "left" if keep_unseen else "inner")
    )


def prepare_model_inputs(df: DataFrame, season_lookup: LookupTable | None) -> DataFrame:
    """Add the model features and drop incomplete rows. The season total is omitted if ``season_lookup`` is ``None``."""
    valid_df = df.filter(has_valid_conditions())
    if season_lookup is None:
        return with_hour_features(valid_df)
    return with_demand_features(valid_df, season_lookup).filter(
        F.col("count_season").isNotNull()
    )


def _read_train_and_score(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the training and scoring tables, renaming their ID columns to ``row_id``."""
    return (
        read_table(spark, sf_dir, "rental_train").withColumnRenamed(
            "record_id", "row_id"
        ),
        read_table(spark, sf_dir, "rental_score").withColumnRenamed(
            "request_id", "row_id"
        ),
    )


def calendar_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the calendar features of every rental report."""
    reports_df = with_calendar_features(read_table(spark, sf_dir, "rental_train"))
    return reports_df.select("record_id", *CALENDAR_COLUMNS, "weekday_name")


def day_flag_overrides(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the day flags of every rental report, corrected by the built-in date overrides."""
    reports_df = with_corrected_day_flags(read_table(spark, sf_dir, "rental_train"))
    return reports_df.select(
        "record_id", format_date(F.col("datetime")).alias("date"), *DAY_FLAGS
    )


def city_calendar_overrides(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the day flags of every rental report, corrected by the manually maintained rules table instead."""
    reports_df = read_table(spark, sf_dir, "rental_train")
    rules_df = read_table(spark, sf_dir, "calendar_rules")
    corrected_df = apply_calendar_rules(
        reports_df, rules_df, DAY_FLAGS, place="city_id"
    )
    return corrected_df.select(
        "record_id", "city_id", *DAY_FLAGS, *[f"{flag}_rule_id" for flag in DAY_FLAGS]
    )


def override_date_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the day flags before and after correction, for the non-recurring dates where both are overridden."""
    timestamp = F.col("datetime")
    original_flags_df = (
        read_table(spark, sf_dir, "rental_train")
        .filter(is_on_dates(timestamp, WORKED_HOLIDAYS + BRIDGE_DAYS))
        .groupBy(timestamp.cast("date").alias("date"), *DAY_FLAGS)
        .agg(F.count("*").alias("row_count"))
        .withColumns({f"{flag}_before": F.col(flag) for flag in DAY_FLAGS})
    )
    return with_corrected_day_flags(original_flags_df, "date").select(
        format_date(F.col("date")).alias("date"),
        *[f"{flag}_before" for flag in DAY_FLAGS],
        *[F.col(flag).alias(f"{flag}_after") for flag in DAY_FLAGS],
        "row_count",
    )


def calendar_rule_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the reports each calendar rule is applied to and changes, per flag, to find rules that have no effect."""
    reports_df = read_table(spark, sf_dir, "rental_train")
    rules_df = read_table(spark, sf_dir, "calendar_rules")
    # Rules depend only on a report's city, date and flags, so apply them once per distinct combination.
    daily_counts_df = reports_df.groupBy(
        "city_id", F.col("datetime").cast("date").alias("datetime"), *DAY_FLAGS
    ).count()
    original_flags_df = daily_counts_df.withColumns(
        {f"given_{flag}": F.col(flag) for flag in DAY_FLAGS}
    )

    def build_rule_outcome(flag: str) -> Column:
        changed_count = F.when(F.col(flag) != F.col(f"given_{flag}"), F.col("count"))
        return F.struct(
            F.col(f"{flag}_rule_id").alias("rule_id"),
            F.lit(flag).alias("flag"),
            changed_count.alias("changed"),
        )

    corrected_df = apply_calendar_rules(
        original_flags_df, rules_df, DAY_FLAGS, place="city_id"
    )
    outcomes_df = corrected_df.select(
        "count", F.inline(F.array(*map(build_rule_outcome, DAY_FLAGS)))
    ).dropna(subset="rule_id")
    rule_flags_df = rules_df.unpivot(
        "rule_id", list(DAY_FLAGS), "flag", "value"
    ).dropna(subset="value")
    metric_cols = {"decided_reports": "count", "changed_reports": "changed"}
    return (
        union_all([outcomes_df, rule_flags_df])
        .groupBy("rule_id", "flag")
        .agg(
            *[
                F.zeroifnull(F.sum(column)).alias(name)
                for name, column in metric_cols.items()
            ]
        )
    )


def season_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the report count and total rides per season, as used by the boosted models."""
    return totals_by_season(read_table(spark, sf_dir, "rental_train"))


def dropped_request_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the requests that the demand job would drop, with one row per missing or unseen feature value."""
    season_lookup = build_season_lookup(read_table(spark, sf_dir, "rental_train"))

    def build_drop_reason(name: str) -> Column:
        reason = F.when(~is_finite(F.col(name)), "missing")
        if name == "season":
            reason = reason.when(F.col("count_season").isNull(), "unseen")
        return F.struct(F.lit(name).alias("feature"), reason.alias("reason"))

    requests_df = season_lookup.attach(read_table(spark, sf_dir, "rental_score"))
    return requests_df.select(
        "request_id", F.inline(F.array(*map(build_drop_reason, CONDITION_COLUMNS)))
    ).dropna(subset="reason")


def demand_train_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the demand training table: every report with a non-null season, with all features and log targets."""
    reports_df = read_table(spark, sf_dir, "rental_train")
    target_cols = [f"{name}_log" for name in COUNT_COLUMNS]
    return with_log_targets(
        with_demand_features(reports_df, build_season_lookup(reports_df))
    ).select(
        "record_id",
        *STATION_HOUR_KEY,
        *CONDITION_COLUMNS,
        *CALENDAR_COLUMNS,
        *target_cols,
        "count_season",
        *HOUR_FLAGS,
    )


def demand_score_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the features for the hours to forecast, using season totals from the training data."""
    season_lookup = build_season_lookup(read_table(spark, sf_dir, "rental_train"))
    return with_demand_features(
        read_table(spark, sf_dir, "rental_score"), season_lookup
    ).select(
        "request_id",
        *STATION_HOUR_KEY,
        *CONDITION_COLUMNS,
        *CALENDAR_COLUMNS,
        "count_season",
        *HOUR_FLAGS,
    )


def demand_feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the feature vectors of both model families for every complete training and scoring row."""
    train_df, score_df = _read_train_and_score(spark, sf_dir)
    vectors = [
        feature_array(names).alias(f"{family}_features")
        for family, names in FAMILY_FEATURES.items()
    ]
    return prepare_model_inputs(
        union_train_and_score(train_df, score_df), build_season_lookup(train_df)
    ).select("side", "row_id", *vectors)


def demand_feature_preview(
    spark: SparkSession, sf_dir: str, num_rows: int = 10
) -> DataFrame:
    """Preview the earliest ``num_rows`` rows of the training and scoring feature tables."""
    train_df, score_df = _read_train_and_score(spark, sf_dir)
    season_lookup = build_season_lookup(train_df)
    order_by = ("datetime", "row_id")
    # Sort with limit runs as a top-N per task, and features are computed only for the selected rows.
    earliest_dfs = [
        materialize(
            season_lookup.attach(df, "inner").orderBy(*order_by).limit(num_rows)
        )
        for df in (train_df, score_df)
    ]
    position = (
        F.row_number()
        .over(Window.partitionBy("side").orderBy(*order_by))
        .alias("position")
    )
    return with_hour_features(union_train_and_score(*earliest_dfs)).select(
        "side",
        position,
        "row_id",
        "datetime",
        "hour",
        "dow",
        *DAY_FLAGS,
        "count_season",
        *HOUR_FLAGS,
    )


def feature_target_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the Pearson correlation of each demand feature with each of the two log targets."""
    return compute_correlations(
        demand_train_features(spark, sf_dir),
        ALL_FEATURES,
        [f"{name}_log" for name in COMPONENT_COLUMNS],
    )
