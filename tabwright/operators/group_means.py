"""Group means for imputation, target encoding and baseline forecasts.

Each operator aggregates the large table once into sums and counts, rolls those up further, and
joins the result back through a ``LookupTable``. No window functions are used.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.values import all_of, finite_or_null
from tabwright.operators.lookup import LookupTable
from tabwright.sources.storage import materialize


def column_mean(df: DataFrame, column: str) -> float | None:
    """Return the mean of a column's finite values, or ``None`` if it has none."""
    return df.agg(F.avg(finite_or_null(F.col(column)))).first()[0]


def fill_with_constant(df: DataFrame, column: str, value: float | None) -> DataFrame:
    """Replace null, NaN and infinite values with ``value``. The column becomes a double."""
    return df.withColumn(
        column, F.coalesce(finite_or_null(F.col(column)), F.lit(value).cast("double"))
    )


def fill_with_mean(df: DataFrame, column: str) -> DataFrame:
    """Impute a column's null, NaN and infinite values with its mean over the same table."""
    return fill_with_constant(df, column, column_mean(df, column))


def fill_with_group_mean(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Impute each column's nulls with its group mean, falling back to the global mean."""
    group_totals = LookupTable(
        df.groupBy(*group_cols).agg(
            *[F.sum(name).alias(f"_{name}_sum") for name in columns],
            *[F.count(name).alias(f"_{name}_count") for name in columns],
        ),
        group_cols,
    )
    global_means = group_totals.table.agg(
        *[
            F.try_divide(F.sum(f"_{name}_sum"), F.sum(f"_{name}_count")).alias(name)
            for name in columns
        ]
    ).first()
    imputed_exprs = {
        name: F.coalesce(
            F.col(name),
            F.try_divide(f"_{name}_sum", f"_{name}_count"),
            F.lit(global_means[name]),
        )
        for name in columns
    }
    return group_totals.attach(df).withColumns(imputed_exprs).select(*df.columns)


class GroupMeans:
    """The count and mean of a target's non-null values for several named groupings.

    A grouping with no columns aggregates the whole table. A null key matches no group.
    """

    def __init__(
        self, evidence: DataFrame, target: str, groupings: Mapping[str, Sequence[str]]
    ) -> None:
        self._groupings = groupings
        all_keys = dict.fromkeys(key for keys in groupings.values() for key in keys)
        self._totals = materialize(
            evidence.groupBy(*all_keys).agg(
                F.sum(target).alias("_sum"), F.count(target).alias("_count")
            )
        )

    def attach(self, df: DataFrame, leave_out: Column | None = None) -> DataFrame:
        """Add ``<grouping>_records`` and ``<grouping>_mean``, which are 0 and null for groups with no observations.

        ``leave_out`` is the target value the row itself contributed to ``evidence``, or null if none.
        Excluding it (leave-one-out) keeps a training row's label from leaking into its features.
        """
        own_target = F.lit(None).cast("int") if leave_out is None else leave_out
        for name, keys in self._groupings.items():
            is_in_group = own_target.isNotNull() & all_of(
                F.col(key).isNotNull() for key in keys
            )
            record_count = F.coalesce("_count", F.lit(0)) - is_in_group.cast("int")
            mean = F.try_divide(
                F.col("_sum") - F.coalesce(own_target, F.lit(0)), record_count
            )
            df = self._with_totals(df, keys).withColumns(
                {f"{name}_records": record_count, f"{name}_mean": mean}
            )
            df = df.drop("_sum", "_count")
        return df

    def _with_totals(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        totals_df = self._totals.groupBy(*keys).agg(
            F.sum("_sum").alias("_sum"), F.sum("_count").alias("_count")
        )
        if keys:
            return LookupTable(totals_df, keys).attach(df)
        return df.withColumns(
            {
                name: F.lit(value or 0)
                for name, value in totals_df.first().asDict().items()
            }
        )


def first_nonempty_grouping(groupings: Iterable[str]) -> Column:
    """Return ``basis``, ``records`` and ``mean`` of the first non-empty attached grouping, falling back to the last."""

    def build_summary(name: str) -> Column:
        record_count = F.col(f"{name}_records").cast("bigint")
        return F.struct(
            F.lit(name).alias("basis"),
            record_count.alias("records"),
            F.col(f"{name}_mean").alias("mean"),
        )

    *preferred, fallback = groupings
    return F.coalesce(
        *[
            F.when(F.col(f"{name}_records") > 0, build_summary(name))
            for name in preferred
        ],
        build_summary(fallback),
    )
