"""Rankings with ``rank()``: ties share a rank and the next one skips (1, 1, 3);
descending order puts NULL last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, by: Sequence[str], measures: Sequence[str],
                alias: str = "rank") -> DataFrame:
    """Rank rows within each ``by`` group by the measures, all descending.

    One measure gives a plain ranking; more measures break ties in order.
    """
    order = [F.col(m).desc_nulls_last() for m in measures]
    return df.withColumn(alias, F.rank().over(Window.partitionBy(*by).orderBy(*order)))


def rank_global(df: DataFrame, measure: str, alias: str) -> DataFrame:
    """Rank all rows by one measure, descending.

    A window without partition keys runs in one task, so call this only on
    aggregated input (one row per entity), never on raw facts.
    """
    return df.withColumn(alias, F.rank().over(Window.orderBy(F.col(measure).desc_nulls_last())))


def top_k_with_ties(df: DataFrame, rank_column: str, k: int) -> DataFrame:
    """Rows ranked k or better; ties at k can return more than k rows.

    Catalyst turns a rank filter over a window into a per-task group limit,
    so only candidate rows reach the single ranking task.
    """
    return df.filter(F.col(rank_column) <= k)
