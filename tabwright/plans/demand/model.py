"""Demand model: a weighted ensemble of random forests and gradient-boosted trees.

Casual and registered users ride at different hours, so each group has its own models, fitted on the log scale.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.counts import component_sum, from_log_scale, weighted_blend
from tabwright.learning.concurrency import Result, map_concurrently
from tabwright.learning.fitting import NUM_SUBFORESTS, SEED, fit_model
from tabwright.learning.training_set import TrainingSet, feature_vector
from tabwright.learning.tuning import (
    ParamGrid,
    SearchResult,
    grid_search,
    copy_with_params,
)
from tabwright.operators.lookup import LookupTable
from tabwright.plans.demand.features import (
    MODEL_FAMILIES,
    FAMILY_FEATURES,
    prepare_model_inputs,
    build_season_lookup,
    with_log_targets,
)
from tabwright.plans.demand.records import (
    COMPONENT_COLUMNS,
    COUNT_COLUMNS,
    has_valid_counts,
)
from tabwright.sources.storage import HadoopFiles, cached

# MLlib parameters per model family. Omitted families are not fitted.
Hyperparameters = Mapping[str, Mapping[str, Any]]

# Default hyperparameters, tree depth grids for tuning, and the forest weight in the blend.
DEFAULT_HYPERPARAMETERS: Hyperparameters = {
    "boosted": {"maxIter": 100, "maxDepth": 5, "stepSize": 0.1, "lossType": "squared"},
    "forest": {"numTrees": 20, "maxDepth": 15, "minInstancesPerNode": 5},
}
DEPTH_GRIDS: Mapping[str, ParamGrid] = {
    "forest": {"maxDepth": (12, 15)},
    "boosted": {"maxDepth": (7, 10)},
}
TUNING_FOLDS = 3
FOREST_WEIGHT_PERCENT = 20

_ESTIMATORS = {"forest": RandomForestRegressor, "boosted": GBTRegressor}
_TOP_FEATURES = ("hour", "workingday", "season", "temp")
_LABEL_COLUMNS = tuple(f"{name}_log" for name in COUNT_COLUMNS)


class EnsembleMember(NamedTuple):
    """One model in the ensemble, identified by its model family and target count."""

    family: str
    target: str

    @property
    def label(self) -> str:
        """Name of the label column."""
        return f"{self.target}_log"

    @property
    def output(self) -> str:
        """Name of the log-scale prediction column."""
        return f"{self.family}_{self.target}"

    def estimator(self, settings: Hyperparameters) -> Estimator:
        """Create the MLlib estimator, configured for the columns from ``build_training_set``."""
        column_params = {
            "featuresCol": f"{self.family}_features",
            "labelCol": self.label,
            "predictionCol": self.output,
        }
        return _ESTIMATORS[self.family](
            **{"seed": SEED, **settings[self.family], **column_params}
        )


def get_ensemble_members(families: Sequence[str]) -> list[EnsembleMember]:
    """Return the casual and registered members of each family."""
    return [
        EnsembleMember(family, target)
        for family in families
        for target in COMPONENT_COLUMNS
    ]


def with_family_counts(
    rows: DataFrame, families: Sequence[str] = MODEL_FAMILIES
) -> DataFrame:
    """Convert the members' log predictions into an integer ride count per family, ``<family>_count``."""

    def sum_predictions(family: str) -> Column:
        return component_sum(
            *[
                from_log_scale(F.col(member.output))
                for member in get_ensemble_members([family])
            ]
        )

    return rows.withColumns(
        {f"{family}_count": sum_predictions(family) for family in families}
    )


def blended_count(forest_percent: Column | int = FOREST_WEIGHT_PERCENT) -> Column:
    """Blend the columns added by ``with_family_counts`` into the final forecast."""
    return weighted_blend(F.col("forest_count"), F.col("boosted_count"), forest_percent)


def build_feature_vectors(families: Sequence[str]) -> dict[str, Column]:
    """Return each family's feature vector expression, keyed by column name."""
    return {
        f"{family}_features": feature_vector(FAMILY_FEATURES[family])
        for family in families
    }


def build_training_set(
    reports: DataFrame, families: Sequence[str], folds: int = 1
) -> tuple[TrainingSet, LookupTable | None]:
    """Build a training set from all complete reports, duplicates included, and the season lookup if a family needs it."""
    feature_columns = dict.fromkeys(
        name for family in families for name in FAMILY_FEATURES[family]
    )
    season_lookup = (
        build_season_lookup(reports) if "count_season" in feature_columns else None
    )
    rows = with_log_targets(
        prepare_model_inputs(reports.filter(has_valid_counts()), season_lookup)
    )
    vectors = [
        vector.alias(name) for name, vector in build_feature_vectors(families).items()
    ]
    # Cache the input, because ``lay_out`` scans it twice: once to count rows and once to partition them.
    with cached(rows.select(*feature_columns, *_LABEL_COLUMNS)) as cached_df:
        return (
            TrainingSet.lay_out(
                cached_df, [*_LABEL_COLUMNS, *vectors], _TOP_FEATURES, folds
            ),
            season_lookup,
        )


def build_family_training_set(
    training: TrainingSet, family: str, concurrent_fits: int
) -> TrainingSet:
    """Select a family's columns and repartition for ``concurrent_fits`` fits per fold, keeping the same rows and folds.

    Every task builds and shuffles a histogram for every open tree node, regardless of its row count. When
    concurrent fits already saturate the cores, each therefore runs best with a few large partitions.
    """
    features_col = f"{family}_features"
    clustering_keys = [
        vector_to_array(F.col(features_col))[FAMILY_FEATURES[family].index(name)]
        for name in _TOP_FEATURES
    ]
    return training.regrouped(
        [*_LABEL_COLUMNS, features_col], clustering_keys, concurrent_fits
    )


def map_members(
    action: Callable[[EnsembleMember, TrainingSet], Result],
    training: TrainingSet,
    fits_by_family: Mapping[str, int],
) -> dict[EnsembleMember, Result]:
    """Apply ``action`` concurrently to each member of the families in ``fits_by_family``, with its family's training set."""
    spark = training.rows.sparkSession

    def map_family(family: str) -> list[Result]:
        family_training = build_family_training_set(
            training, family, fits_by_family[family]
        )
        return map_concurrently(
            spark,
            lambda member: action(member, family_training),
            get_ensemble_members([family]),
        )

    results = [
        result
        for family_results in map_concurrently(spark, map_family, fits_by_family)
        for result in family_results
    ]
    return dict(zip(get_ensemble_members(list(fits_by_family)), results))


def search_member(
    member: EnsembleMember,
    training: TrainingSet,
    settings: Hyperparameters,
    grids: Mapping[str, ParamGrid],
) -> SearchResult:
    """Cross-validate a member over its family's parameter grid, using RMSE on the log scale."""
    evaluator = RegressionEvaluator(
        labelCol=member.label, predictionCol=member.output, metricName="rmse"
    )
    return grid_search(
        member.estimator(settings), grids[member.family], evaluator, training
    )


def cross_validate_members(
    training: TrainingSet, settings: Hyperparameters, grids: Mapping[str, ParamGrid]
) -> dict[EnsembleMember, SearchResult]:
    """Cross-validate all members concurrently on the same folds."""
    num_candidates = sum(
        math.prod(map(len, grids[member.family].values()))
        for member in get_ensemble_members(list(settings))
    )
    search = partial(search_member, settings=settings, grids=grids)
    return map_members(search, training, dict.fromkeys(settings, num_candidates))


@dataclass(frozen=True)
class DemandModel:
    """Fitted ensemble members, with the season totals used in training and the tuned hyperparameters."""

    members: Mapping[EnsembleMember, Transformer]
    seasons: LookupTable | None
    chosen: Mapping[str, Mapping[str, Any]]

    @classmethod
    def fit(
        cls,
        reports: DataFrame,
        settings: Hyperparameters = DEFAULT_HYPERPARAMETERS,
        grids: Mapping[str, ParamGrid] | None = None,
        side_by_side: int = 1,
    ) -> DemandModel:
        """Fit all members concurrently. If ``grids`` is given, first tune each member over its family's grid.

        ``side_by_side`` is the number of demand models the caller fits concurrently, so that each uses fewer tasks.
        """
        families = list(settings)
        training, season_lookup = build_training_set(
            reports, families, TUNING_FOLDS if grids else 1
        )
        search_results = (
            cross_validate_members(training, settings, grids) if grids else {}
        )
        best_params = {
            member.output: result.best.settings
            for member, result in search_results.items()
            if result.best.settings
        }

        def fit_member(member: EnsembleMember, rows: TrainingSet) -> Transformer:
            return fit_model(
                copy_with_params(
                    member.estimator(settings), best_params.get(member.output, {})
                ),
                rows,
            )

        fits_by_family = dict.fromkeys(families, side_by_side)
        if len(families) > 1:
            # Boosting needs the high partition count of the shared training set, so the subforests get their own copy.
            fits_by_family["forest"] *= len(COMPONENT_COLUMNS) * NUM_SUBFORESTS
        return cls(
            map_members(fit_member, training, fits_by_family),
            season_lookup,
            best_params,
        )

    @property
    def families(self) -> list[str]:
        """Names of the fitted model families."""
        return list(dict.fromkeys(member.family for member in self.members))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add each member's log prediction, each family's count, and the ``forecast`` to a batch or streaming DataFrame.

        Rows with a missing model input are dropped. All members score the same row in one pass, so
        there is no join in which duplicate hours could fan out.
        """
        families = self.families
        rows = prepare_model_inputs(df, self.seasons)
        if not rows.isStreaming:
            # Similar rows follow similar paths through the deep trees, so sorting improves CPU cache locality.
            rows = rows.sortWithinPartitions(*_TOP_FEATURES)
        rows = rows.withColumns(build_feature_vectors(families))
        for model in self.members.values():
            rows = model.transform(rows)
        forecast = (
            blended_count() if len(families) > 1 else F.col(f"{families[0]}_count")
        )
        return with_family_counts(rows, families).withColumn("forecast", forecast)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save everything ``predict`` needs to a new folder. The metadata file is written last as a completion marker."""
        fs = HadoopFiles(spark)
        fs.require_absent(folder)
        # Wrap each member in a PipelineModel so it can be loaded without knowing its class.
        pipelines_by_path = {
            f"{folder}/{member.output}": PipelineModel([model])
            for member, model in self.members.items()
        }
        map_concurrently(
            spark, lambda path: pipelines_by_path[path].save(path), pipelines_by_path
        )
        if self.seasons:
            self.seasons.table.write.parquet(f"{folder}/season_totals")
        fs.write_json(
            f"{folder}/model.json", {"families": self.families, "chosen": self.chosen}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DemandModel:
        """Load a model written by ``save``."""
        fs = HadoopFiles(spark)
        metadata = fs.read_json(f"{folder}/model.json")
        members = get_ensemble_members(metadata["families"])
        models = map_concurrently(
            spark,
            lambda member: PipelineModel.load(f"{folder}/{member.output}").stages[0],
            members,
        )
        totals_path = f"{folder}/season_totals"
        season_lookup = (
            LookupTable(spark.read.parquet(totals_path), ["season"])
            if fs.exists(totals_path)
            else None
        )
        return cls(dict(zip(members, models)), season_lookup, metadata["chosen"])
