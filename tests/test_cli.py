"""Tests for the command-line interface."""

import pandas as pd
import pytest

from tabwright import catalog
from tabwright.cli import COMMANDS, main
from tabwright.plans.demand.sql import SEASON_TOTALS_SQL
from tabwright.plans.monitoring.sql import FORECAST_BLEND_SQL
from tabwright.sources.tables import read_table
from tabwright.streaming.rentals import SeasonTotals
from tests.helpers import assert_matches_sql, collect_tuples


def run(*args):
    main([str(arg) for arg in args])


@pytest.mark.parametrize(
    "command", [command.__name__.replace("_", "-") for command in COMMANDS]
)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        run(command, "--help")
    assert exc_info.value.code == 0
    assert f"usage: tabwright {command}" in capsys.readouterr().out


def test_every_report_declares_dataframe_return_type():
    assert {
        report.__annotations__["return"] for report in catalog.reports().values()
    } == {"DataFrame"}


def test_report_command_writes_parquet_output(spark, small, folder):
    run("report", "forecast_blend", small, "--output", folder / "out")
    assert_matches_sql(
        spark.read.parquet(str(folder / "out")), small, FORECAST_BLEND_SQL
    )


def test_ingests_raw_files_and_adds_calendar_features(spark, folder):
    (folder / "in.csv").write_text(
        "datetime,station_id\n2011-01-02 03:00:00,4\nsoon,4\n"
    )
    run("ingest", "rentals", folder / "in.csv", folder / "typed")
    run("add-calendar", folder / "typed/load=0/outcome=accepted", folder / "dated")
    enriched_df = spark.read.parquet(str(folder / "dated"))
    assert collect_tuples(enriched_df.select("station_id", "hour", "weekday_name")) == [
        (4, 3, "Sunday")
    ]
    with pytest.raises(SystemExit, match="will not be overwritten"):
        run("ingest", "rentals", folder / "in.csv", folder / "typed")


def test_stream_processes_available_data_and_stops(spark, small, folder):
    read_table(spark, small, "rental_train").write.parquet(str(folder / "landing"))
    run("stream-seasons", folder / "landing", folder / "job")
    assert_matches_sql(
        SeasonTotals(spark, str(folder / "job")).read(), small, SEASON_TOTALS_SQL
    )


def test_compacts_feature_table_and_lists_superseded_layers(
    spark, small, folder, capsys
):
    read_table(spark, small, "rental_train").limit(1).write.parquet(
        str(folder / "reports")
    )
    for _ in range(2):
        run("refresh-features", folder / "reports", folder / "store")
    run("compact", "features", folder / "store")
    run("list-superseded", folder / "store/station_hours")
    assert len(capsys.readouterr().out.splitlines()) == 2
