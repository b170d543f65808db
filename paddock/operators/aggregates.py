"""Aggregations.  Spark plans each as a partial (map-side) and a final
aggregate, so a hot key is combined inside every task before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def agg_grouped(df: DataFrame, keys: Sequence[str], total: str, distinct: str,
                total_alias: str = "total_points", distinct_alias: str = "number_of_races") -> DataFrame:
    """Sum of one column and distinct count of another, per group."""
    return df.groupBy(*keys).agg(
        F.sum(total).alias(total_alias),
        F.count_distinct(distinct).alias(distinct_alias),
    )


def count_where(condition: Column) -> Column:
    """Rows meeting a condition; 0, never NULL, when none do."""
    return F.count_if(condition)


def dominance_measures(df: DataFrame, keys: Sequence[str], score: str = "calculated_points") -> DataFrame:
    """Count, integer total and mean of a score per group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum(score).cast("bigint").alias("total_points"),
        F.avg(score).alias("avg_points"),
    )


def agg_having(df: DataFrame, count_column: str, minimum: int | None) -> DataFrame:
    """Groups with at least ``minimum`` rows (no filter when None)."""
    return df if minimum is None else df.filter(F.col(count_column) >= minimum)
