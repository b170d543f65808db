"""Dominance analysis over scored finishes.

Dominance measures per entity (driver or team name): ``total_races`` (scored
top-ten finishes, not starts), ``total_points`` (sum of scores) and
``avg_points`` (their mean).  Names are grouped exactly as stored, so
namesakes merge and NULL is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.aggregates import agg_having, dominance_measures
from paddock.operators.filters import filter_between
from paddock.operators.joins import join_in
from paddock.operators.ranking import rank_global, top_k_with_ties


def dominance(scored: DataFrame, entity: str, min_races: int | None = None,
              years: tuple[int, int] | None = None) -> DataFrame:
    """Measures per entity with at least ``min_races`` finishes, best average first.

    ``years`` restricts to seasons in an inclusive range before counting.
    """
    rows = scored if years is None else filter_between(scored, "race_year", *years)
    measures = agg_having(dominance_measures(rows, [entity]), "total_races", min_races)
    return measures.orderBy(F.col("avg_points").desc())


def ranked(scored: DataFrame, entity: str, rank_alias: str,
           min_races: int | None = None) -> DataFrame:
    """Measures per entity with an all-time rank by average score.

    The global rank runs on one row per entity, after aggregation and the
    minimum filter.
    """
    measures = agg_having(dominance_measures(scored, [entity]), "total_races", min_races)
    return rank_global(measures, "avg_points", rank_alias)


def top_by_season(scored: DataFrame, entity: str, rank_alias: str, k: int = 10,
                  min_races: int | None = None) -> DataFrame:
    """Season-by-season measures of the entities ranked ``k`` or better all-time.

    Ties at ``k`` can admit more than ``k`` entities; a NULL name never
    qualifies.  The top names are a small keyed set, joined back as a semi
    join (an ``IN`` subquery).
    """
    top = (top_k_with_ties(ranked(scored, entity, rank_alias, min_races), rank_alias, k)
           .filter(F.col(entity).isNotNull()).select(entity))
    rows = join_in(scored, entity, top)
    return (dominance_measures(rows, ["race_year", entity])
            .orderBy(F.col("race_year"), F.col("avg_points").desc()))
