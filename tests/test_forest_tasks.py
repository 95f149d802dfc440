"""Tests that demand random forests and concurrently fitted boosted trees train on all rows using few tasks."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tabwright.learning import training_set
from tabwright.learning.training_set import TrainingSet
from tabwright.plans.demand import model
from tabwright.sources.tables import read_table
from tests.helpers import collect_tuples

NUM_REPORTS = 1_400
HYPERPARAMETERS = {
    "boosted": {"maxIter": 1, "maxDepth": 1},
    "forest": {"numTrees": 2, "maxDepth": 1},
}
GRIDS = dict.fromkeys(HYPERPARAMETERS, {"maxDepth": (1, 2)})


@pytest.fixture
def tables(folder):
    """Write synthetic reports, 12.5 hours apart and each with a unique count, and return their directory."""
    index = np.arange(NUM_REPORTS)
    timestamps = (
        pd.Timestamp("2011-01-01") + pd.to_timedelta(index * 12.5, "h")
    ).astype("datetime64[us]")
    id_columns = {
        "record_id": index,
        "station_id": index % 3,
        "datetime": timestamps,
        "received_at": timestamps,
    }
    code_columns = {
        "city_id": index % 2,
        "season": 1 + index % 4,
        "holiday": index % 9 // 8,
        "workingday": index % 2,
    }
    int_columns = {
        **code_columns,
        "weather": 1 + index % 3,
        "humidity": index % 100,
        "casual": index,
        "registered": index,
        "count": 2 * index,
    }
    float_columns = {
        "temp": index % 31 / 1,
        "atemp": index % 37 / 1,
        "windspeed": index % 41 / 1,
    }
    reports_pdf = pd.DataFrame({**id_columns, **int_columns, **float_columns}).astype(
        dict.fromkeys(int_columns, "int32")
    )
    reports_pdf.to_parquet(folder / "rental_train.parquet")
    return str(folder)


def collect_labels(training):
    return sorted(collect_tuples(training.rows.select("count_log")))


@pytest.fixture
def fits(monkeypatch):
    """Record each fit's task count and sorted labels by model family, lowering rows per task to force many tasks."""
    monkeypatch.setattr(training_set, "ROWS_WORTH_A_TASK", 20)
    calls_by_family = defaultdict(list)
    original_fit = TrainingSet.fit

    def spy_fit(training, estimator):
        family = estimator.getFeaturesCol().removesuffix("_features")
        calls_by_family[family].append(
            (training.rows.rdd.getNumPartitions(), collect_labels(training))
        )
        return original_fit(training, estimator)

    monkeypatch.setattr(TrainingSet, "fit", spy_fit)
    return calls_by_family


def test_grid_search_uses_fewer_tasks_than_boosted_refit(spark, tables, fits):
    tuned_model = model.DemandModel.fit(
        read_table(spark, tables, "rental_train"), HYPERPARAMETERS, GRIDS
    )
    assert [num_tasks for num_tasks, _ in fits["boosted"]] == [2] * 12 + [5] * 2
    assert [num_tasks for num_tasks, _ in fits["forest"][:12]] == [2] * 12
    assert [
        len(labels) for family in HYPERPARAMETERS for _, labels in fits[family][12:]
    ] == [NUM_REPORTS] * 4
    assert tuned_model.chosen == {
        member.output: {"maxDepth": fitted.getMaxDepth()}
        for member, fitted in tuned_model.members.items()
    }


def test_forests_train_on_same_rows_as_boosted_trees_with_fewer_tasks(
    spark, tables, fits
):
    model.DemandModel.fit(read_table(spark, tables, "rental_train"), HYPERPARAMETERS)
    _, labels = fits["boosted"][0]
    assert len(set(labels)) == NUM_REPORTS
    assert fits == {"boosted": [(9, labels)] * 2, "forest": [(3, labels)] * 2}
