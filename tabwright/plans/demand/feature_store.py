"""A persisted demand feature table that supports upserts of late-arriving and corrected reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.plans.demand.features import (
    DAY_FLAGS,
    HOUR_FLAGS,
    build_season_lookup,
    with_hour_features,
    with_log_targets,
)
from tabwright.plans.demand.records import (
    ARRIVAL_ORDER,
    COMPONENT_COLUMNS,
    STATION_HOUR_KEY,
    current_reports,
)
from tabwright.sources.storage import new_work_folder
from tabwright.sources.tables import read_table
from tabwright.sources.versioned_table import VersionedTable

LATE_ARRIVAL_THRESHOLD = "INTERVAL 2 HOURS"


def _with_features(reports: DataFrame) -> DataFrame:
    return with_log_targets(with_hour_features(reports))


class FeatureStore:
    """A directory-backed store of the features of the current report for each station hour.

    A single correction changes the season total for every row of that season, so the total is
    aggregated and joined at read time rather than stored on the rows. A merge therefore computes
    and writes features only for the incoming batch, without reading any stored data.
    """

    def __init__(self, spark: SparkSession, base_dir: str, period: str = "day") -> None:
        self.table = VersionedTable(
            spark,
            f"{base_dir}/station_hours",
            "datetime",
            period,
            current_reports,
            _with_features,
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of rental reports. Idempotent, so retries and accidental replays are safe."""
        self.table.upsert(batch_df)

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return all station hours with their features, log targets and current ``count_season``.

        Passing ``columns`` is cheaper than selecting them afterwards, as the rest are pruned before the shuffle.
        """
        season_lookup = build_season_lookup(self._current(["count"]))
        if columns is None:
            return season_lookup.attach(self.table.read())
        return season_lookup.attach(
            self._current([name for name in columns if name != "count_season"])
        ).select(*columns)

    def _current(self, columns: Sequence[str]) -> DataFrame:
        return self.table.read(
            columns=list(
                dict.fromkeys([*STATION_HOUR_KEY, *ARRIVAL_ORDER, "season", *columns])
            )
        )


def feature_table_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the on-time reports into a feature store, upsert the late-arriving ones, and return the table."""
    reports_df = read_table(spark, sf_dir, "rental_train")
    is_on_time = F.col("received_at") <= F.col("datetime") + F.expr(
        LATE_ARRIVAL_THRESHOLD
    )
    store = FeatureStore(spark, new_work_folder(spark, "feature-store"), period="month")
    store.merge(reports_df.filter(is_on_time))
    store.merge(reports_df.filter(~is_on_time))
    target_cols = [f"{name}_log" for name in COMPONENT_COLUMNS]
    return store.read(
        [
            *STATION_HOUR_KEY,
            "record_id",
            "season",
            *DAY_FLAGS,
            *HOUR_FLAGS,
            *target_cols,
            "count_season",
        ]
    )
