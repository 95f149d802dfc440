"""Feature engineering for the survival classifier: titles, age bands, feature crosses and vector encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.names import extract_honorific, map_values
from tabwright.functions.rules import (
    bucketize,
    category_cross,
    presence_flag,
    sum_as_bigint,
)
from tabwright.operators.encoding import (
    FeatureEncoder,
    SlotIndexer,
    category_frequencies,
    vocabularies,
)
from tabwright.operators.group_means import fill_with_mean
from tabwright.operators.lookup import LookupTable
from tabwright.operators.profiling import rates_by_category
from tabwright.operators.records import (
    union_train_and_score,
    unpivot_categories,
    with_finite_numbers,
)
from tabwright.sources.tables import read_table

# Maps each honorific to a normalized title. Unmapped honorifics default to Mr or Mrs based on sex.
TITLE_MAPPING = {
    "Mrs": "Mrs",
    "Lady": "Mrs",
    "Mme": "Mrs",
    "Ms": "Ms",
    "Miss": "Miss",
    "Mlle": "Miss",
    "Master": "Master",
    "Rev": "Rev",
    "Don": "Mr",
    "Sir": "Sir",
    "Dr": "Dr",
    "Col": "Col",
    "Capt": "Col",
    "Major": "Col",
}
# Exclusive upper bound of each age band, the open-ended last band, and the default for a missing port.
AGE_BANDS = {"child": 13, "adult": 31, "senior": 61}
OLDEST_AGE_BAND = "aged"
DEFAULT_PORT = "S"

# The classifier's features, in vector order.
CATEGORICAL_FEATURES = ("pclass", "sex", "cabin", "title", "pclass_sex", "age_band")
NUMERIC_FEATURES = ("age", "sibsp", "parch", "fare", "family_size")
# Columns that are never imputed, and the maximum cardinality for a vector slot to be treated as categorical.
NON_IMPUTED_COLUMNS = ("pclass", "sex", "sibsp", "parch")
MAX_SLOT_CATEGORIES = 10


def is_labelled() -> Column:
    """Return a predicate that is true for passengers with a valid ``survived`` label."""
    return F.col("survived").isin(0, 1)


def with_title(passengers: DataFrame) -> DataFrame:
    """Add the extracted honorific as ``raw_title`` and its normalized form as ``title``, which is never null."""
    default_title = F.when(F.col("sex") == "male", "Mr").otherwise("Mrs")
    raw_title_df = passengers.withColumn("raw_title", extract_honorific(F.col("name")))
    return raw_title_df.withColumn(
        "title",
        F.coalesce(map_values(F.col("raw_title"), TITLE_MAPPING), default_title),
    )


def with_passenger_features(passengers: DataFrame) -> DataFrame:
    """Add all row-level features. Fares and ages are not imputed."""
    return with_title(with_finite_numbers(passengers)).withColumns(
        {
            "cabin": presence_flag(F.col("cabin")),
            "embarked": F.coalesce("embarked", F.lit(DEFAULT_PORT)),
            "age_band": bucketize(F.col("age"), AGE_BANDS, OLDEST_AGE_BAND),
            "family_size": sum_as_bigint(F.col("sibsp"), F.col("parch")),
            "pclass_sex": category_cross(F.col("pclass"), F.col("sex")),
        }
    )


def read_passengers(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the passenger training and scoring tables."""
    return read_table(spark, input_dir, "passenger_train"), read_table(
        spark, input_dir, "passenger_score"
    )


def _build_feature_tables(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    """Build the training and scoring features, imputing fares with each split's own mean. Ages are not imputed."""
    return [
        with_passenger_features(fill_with_mean(split_df, "fare"))
        for split_df in read_passengers(spark, sf_dir)
    ]


def passenger_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each passenger's raw honorific and normalized title."""
    return with_title(union_train_and_score(*read_passengers(spark, sf_dir))).select(
        "side", "passenger_id", "raw_title", "title"
    )


def passenger_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the feature table for all passengers, before age imputation."""
    base_columns = (
        "pclass",
        "sex",
        "age",
        "sibsp",
        "parch",
        "fare",
        "cabin",
        "embarked",
    )
    derived_columns = ("title", "age_band", "family_size", "pclass_sex")
    return union_train_and_score(*_build_feature_tables(spark, sf_dir)).select(
        "side", "passenger_id", *base_columns, *derived_columns
    )


def category_vocabularies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the vocabularies of the six categorical features, indexed by descending training frequency."""
    return vocabularies(
        with_passenger_features(read_table(spark, sf_dir, "passenger_train")),
        CATEGORICAL_FEATURES,
    )


def survival_feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the training and scoring rows as feature vectors, using the training vocabularies."""
    train_df, score_df = _build_feature_tables(spark, sf_dir)
    encoded_df = FeatureEncoder.fit(
        train_df, CATEGORICAL_FEATURES, NUMERIC_FEATURES
    ).transform(union_train_and_score(train_df, score_df))
    return encoded_df.select("side", "passenger_id", "category_indexes", "features")


def vector_slot_indexing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recode the feature vector slots that have low cardinality in the training data as category indexes."""
    train_df, score_df = _build_feature_tables(spark, sf_dir)
    encoder = FeatureEncoder.fit(train_df, CATEGORICAL_FEATURES, NUMERIC_FEATURES)
    indexer = SlotIndexer.fit(
        encoder.transform(train_df), "features", encoder.width, MAX_SLOT_CATEGORIES
    )
    return indexer.transform(
        encoder.transform(union_train_and_score(train_df, score_df)), "indexed_features"
    ).select(
        "side",
        "passenger_id",
        "indexed_features",
        F.lit(len(indexer.values)).alias("categorical_slots"),
    )


def dropped_passenger_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the passengers that scoring would drop, with one row per missing or unseen feature value."""
    train_df, score_df = map(with_passenger_features, read_passengers(spark, sf_dir))
    frequency_lookup = LookupTable(
        category_frequencies(train_df, CATEGORICAL_FEATURES), ["feature", "value"]
    )
    unpivoted_df = unpivot_categories(
        score_df,
        list(dict.fromkeys([*CATEGORICAL_FEATURES, *NON_IMPUTED_COLUMNS])),
        keep=["passenger_id"],
    )
    feature = F.col("feature")
    is_null = F.col("value").isNull()
    is_missing = is_null & feature.isin(*NON_IMPUTED_COLUMNS)
    is_unseen = (
        ~is_null & feature.isin(*CATEGORICAL_FEATURES) & F.col("frequency").isNull()
    )
    reason = F.when(is_missing, "missing").otherwise("unseen").alias("reason")
    return (
        frequency_lookup.attach(unpivoted_df)
        .filter(is_missing | is_unseen)
        .select("passenger_id", "feature", reason, "value")
    )


def survival_rates_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the survival rate for each value of each categorical feature, to show which are predictive."""
    labelled_df = with_passenger_features(
        read_table(spark, sf_dir, "passenger_train").filter(is_labelled())
    )
    rates_df = rates_by_category(
        labelled_df, [*CATEGORICAL_FEATURES, "embarked", "family_size"], "survived"
    )
    return rates_df.withColumnsRenamed(
        {"members": "passengers", "positives": "survivors", "rate": "survival_rate"}
    )
