"""Equi-joins.  The physical strategy is left to Catalyst and adaptive execution,
which broadcast a side only after measuring it; nothing here forces a broadcast
of an input that grows with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_star(fact: DataFrame, dimensions: Sequence[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Inner-join a fact to several dimensions; facts without a match drop out.

    Repeated dimension keys multiply rows, as any inner join does.
    """
    out = fact
    for dim, on in dimensions:
        out = out.join(dim, on, "inner")
    return out


def join_in(df: DataFrame, column: str, keys: DataFrame, key_column: str | None = None) -> DataFrame:
    """Rows whose ``column`` is among ``keys`` (an uncorrelated IN subquery), as a semi join."""
    k = keys.select(keys[key_column or column].alias(column))
    return df.join(k, column, "left_semi")
