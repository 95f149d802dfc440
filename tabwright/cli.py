"""Command-line interface. Each subcommand is a function whose parameters define its CLI arguments."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tabwright import catalog
from tabwright.operators.calendar import with_calendar_features
from tabwright.plans.demand.feature_store import FeatureStore
from tabwright.plans.demand.forecast import run_demand_job
from tabwright.plans.demand.intervals import forecast_with_ranges
from tabwright.plans.demand.model import DEPTH_GRIDS, DemandModel
from tabwright.plans.demand.records import validate_rentals
from tabwright.plans.feeds.export import export_hourly_counts, export_passengers
from tabwright.plans.feeds.ingest import LineLoader, read_lines
from tabwright.plans.feeds.layouts import FEEDS, MANIFEST_HEADERS
from tabwright.plans.monitoring.forecasts import blend_logged_forecasts
from tabwright.plans.survival.model import GRIDS, SurvivalModel
from tabwright.plans.survival.prediction import (
    fit_and_store,
    read_manifest,
    run_survival_job,
    score_from_store,
)
from tabwright.session import build_session
from tabwright.sources.csv_files import write_csv
from tabwright.sources.tables import stream_table
from tabwright.sources.versioned_table import VersionedTable
from tabwright.streaming.file_ingest import FileIngest, stream_file_lines
from tabwright.streaming.forecasts import DemandScoring, ErrorMonitor, ForecastBlending
from tabwright.streaming.job import StreamJob
from tabwright.streaming.rentals import CurrentCounts, SeasonTotals
from tabwright.streaming.retraining import DemandRetraining

_LAYERED_JOBS = {
    "features": FeatureStore,
    "counts": CurrentCounts,
    "blend": ForecastBlending,
    "errors": ErrorMonitor,
    "retraining": DemandRetraining,
}
_CHOICES = {"family": list(GRIDS), "feed": list(FEEDS), "job": list(_LAYERED_JOBS)}
_OPTION_HELP = {
    "tune": "choose each model's depth by cross-validation",
    "single_file": "write one file instead of one per task; for small results",
    "verbatim": 'allow line breaks inside quotes, and keep "" as an empty text',
    "every": 'keep running, with a batch at this interval, such as "5 minutes"; by default catch up and stop',
    "output": "a new folder to write Parquet to; by default the first rows are shown",
}


def forecast_demand(
    spark: SparkSession,
    train_csv: str,
    score_csv: str,
    output_csv: str,
    *,
    tune: bool = False,
    single_file: bool = False,
) -> None:
    """Fit the demand model on historical hourly counts and forecast the requested hours."""
    grids = DEPTH_GRIDS if tune else None
    result = run_demand_job(
        spark, train_csv, score_csv, output_csv, grids=grids, single_file=single_file
    )
    print(json.dumps({"rows": result.rows.count(), "chosen": result.chosen}))


def predict_survival(
    spark: SparkSession,
    train_csv: str,
    score_csv: str,
    output_csv: str,
    *,
    family: str = "forest",
    single_file: bool = False,
    verbatim: bool = False,
) -> None:
    """Tune a survival classifier on labelled passengers and score the unlabelled ones."""
    result = run_survival_job(
        spark,
        train_csv,
        score_csv,
        output_csv,
        family=family,
        single_file=single_file,
        verbatim=verbatim,
    )
    print(json.dumps({"rows": result.rows.count(), "chosen": result.chosen}))


def fit_demand(
    spark: SparkSession, reports: str, model_folder: str, *, tune: bool = False
) -> None:
    """Fit the demand model on a table of rental reports and save it."""
    DemandModel.fit(
        spark.read.parquet(reports), grids=DEPTH_GRIDS if tune else None
    ).save(spark, model_folder)


def fit_survival(
    spark: SparkSession, train_csv: str, model_folder: str, *, verbatim: bool = False
) -> None:
    """Fit the default survival model and save it with its preprocessing steps."""
    fit_and_store(
        read_manifest(spark, train_csv, labelled=True, verbatim=verbatim), model_folder
    )


def score_survival(
    spark: SparkSession,
    model_folder: str,
    score_csv: str,
    output_csv: str,
    *,
    verbatim: bool = False,
) -> None:
    """Score passengers with a saved survival model."""
    passengers_df = read_manifest(spark, score_csv, labelled=False, verbatim=verbatim)
    write_csv(
        score_from_store(passengers_df, model_folder).withColumnsRenamed(
            MANIFEST_HEADERS
        ),
        output_csv,
    )


def explain_survival(
    spark: SparkSession,
    model_folder: str,
    score_csv: str,
    output_table: str,
    *,
    verbatim: bool = False,
) -> None:
    """Compute feature contributions to each passenger's survival probability using a saved model."""
    passengers_df = read_manifest(spark, score_csv, labelled=False, verbatim=verbatim)
    SurvivalModel.load(spark, model_folder).explain(passengers_df).write.parquet(
        output_table
    )


def forecast_ranges(
    spark: SparkSession, reports: str, requests: str, output_table: str
) -> None:
    """Forecast rides for the requested hours with 90 percent prediction intervals."""
    forecast_with_ranges(
        spark.read.parquet(reports), spark.read.parquet(requests), output_table
    )


def add_calendar(
    spark: SparkSession, table: str, output_table: str, *, timestamp: str = "datetime"
) -> None:
    """Add calendar features to any table with a timestamp column."""
    with_calendar_features(spark.read.parquet(table), timestamp).write.parquet(
        output_table
    )


def ingest(spark: SparkSession, feed: str, csv_files: str, output_table: str) -> None:
    """Load raw CSV files into a typed table and quarantine invalid records."""
    LineLoader(spark, output_table, FEEDS[feed]).load(read_lines(spark, csv_files))


def validate(spark: SparkSession, reports: str, cities: str, output_table: str) -> None:
    """Split rental reports into valid and quarantined records."""
    validate_rentals(
        spark.read.parquet(reports), spark.read.parquet(cities), output_table
    )


def refresh_features(spark: SparkSession, reports: str, store_folder: str) -> None:
    """Merge a batch of rental reports into the feature store."""
    FeatureStore(spark, store_folder).merge(spark.read.parquet(reports))


def export_counts(
    spark: SparkSession, reports: str, output_csv: str, *, single_file: bool = False
) -> None:
    """Export the hourly counts as CSV in chronological order."""
    export_hourly_counts(spark.read.parquet(reports), output_csv, single_file)


def export_manifest(
    spark: SparkSession,
    train: str,
    score: str,
    output_csv: str,
    *,
    single_file: bool = False,
) -> None:
    """Export the union of labelled and unlabelled passengers as CSV."""
    export_passengers(
        spark.read.parquet(train), spark.read.parquet(score), output_csv, single_file
    )


def _follow(job: StreamJob, landing: str, table: str, every: str | None) -> None:
    job.start(stream_table(job.spark, landing, table), every).awaitTermination()


def stream_files(
    spark: SparkSession,
    feed: str,
    landing: str,
    job_folder: str,
    *,
    every: str | None = None,
) -> None:
    """Ingest raw CSV files as they arrive in the landing directory."""
    FileIngest(spark, job_folder, FEEDS[feed]).run(
        lambda: stream_file_lines(spark, landing), every
    )


def stream_counts(
    spark: SparkSession, landing: str, job_folder: str, *, every: str | None = None
) -> None:
    """Maintain the latest counts per station and hour from a stream of rental reports."""
    _follow(CurrentCounts(spark, job_folder), landing, "rental_train", every)


def stream_seasons(
    spark: SparkSession, landing: str, job_folder: str, *, every: str | None = None
) -> None:
    """Maintain season totals from a stream of rental reports."""
    _follow(SeasonTotals(spark, job_folder), landing, "rental_train", every)


def stream_requests(
    spark: SparkSession,
    model_folder: str,
    landing: str,
    job_folder: str,
    *,
    every: str | None = None,
) -> None:
    """Score a stream of forecast requests with a saved demand model."""
    _follow(
        DemandScoring(spark, job_folder, model_folder), landing, "rental_score", every
    )


def stream_blend(
    spark: SparkSession, landing: str, job_folder: str, *, every: str | None = None
) -> None:
    """Blend forecast log entries as they arrive."""
    _follow(ForecastBlending(spark, job_folder), landing, "forecast_log", every)


def stream_errors(
    spark: SparkSession,
    forecast_log: str,
    landing: str,
    job_folder: str,
    *,
    every: str | None = None,
) -> None:
    """Track the daily error of logged forecasts per city against a stream of rental reports."""
    monitor = ErrorMonitor(spark, job_folder)
    monitor.expect(blend_logged_forecasts(spark.read.parquet(forecast_log)))
    _follow(monitor, landing, "rental_train", every)


def stream_retraining(
    spark: SparkSession, landing: str, job_folder: str, *, every: str | None = None
) -> None:
    """Retrain the demand model as rental reports arrive and promote versions that perform better."""
    _follow(DemandRetraining(spark, job_folder), landing, "rental_train", every)


def compact(spark: SparkSession, job: str, job_folder: str) -> None:
    """Compact a stopped job's table by merging its layers, so that reads become a plain scan."""
    _LAYERED_JOBS[job](spark, job_folder).table.compact()


def list_superseded(spark: SparkSession, table_folder: str) -> None:
    """Print the directories that a table's current version no longer references, for use by a retention job."""
    for path in VersionedTable(spark, table_folder).superseded_folders():
        print(path)


def report(
    spark: SparkSession, name: str, tables_folder: str, *, output: str | None = None
) -> None:
    """Run a named report on a directory of input tables."""
    report_df = catalog.reports()[name](spark, tables_folder)
    if output:
        report_df.write.parquet(output)
    else:
        report_df.show(truncate=False)


COMMANDS = (
    forecast_demand,
    predict_survival,
    fit_demand,
    fit_survival,
    score_survival,
    explain_survival,
    forecast_ranges,
    add_calendar,
    ingest,
    validate,
    refresh_features,
    export_counts,
    export_manifest,
    stream_files,
    stream_counts,
    stream_seasons,
    stream_requests,
    stream_blend,
    stream_errors,
    stream_retraining,
    compact,
    list_superseded,
    report,
)


def _add_arguments(
    parser: argparse.ArgumentParser, command: Callable, choices: dict[str, list[str]]
) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        name = parameter.name
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(name, choices=choices.get(name), metavar=name.upper())
        elif parameter.default is False:
            parser.add_argument(
                option, action="store_true", help=_OPTION_HELP.get(name)
            )
        else:
            parser.add_argument(
                option,
                default=parameter.default,
                choices=choices.get(name),
                help=_OPTION_HELP.get(name),
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    reports = catalog.reports()
    reports_help = "\n".join(
        f"{name}\n    {catalog.get_docstring_summary(func)}"
        for name, func in reports.items()
    )
    parser = argparse.ArgumentParser(
        "tabwright", description="Tables are Parquet unless a command speaks of CSV."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=catalog.get_docstring_summary(command),
            description=catalog.get_docstring_summary(command),
            epilog=reports_help if command is report else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        _add_arguments(subparser, command, {**_CHOICES, "name": list(reports)})
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating a session if there is none."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    try:
        command(SparkSession.getActiveSession() or build_session(), **options)
    except FileExistsError as exc:
        raise SystemExit(f"tabwright: {exc}") from None
