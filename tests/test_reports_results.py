"""Race results, standings and season aggregates against reference SQL."""

import pytest

from paddock.reports import dominance as D
from paddock.reports import results as R
from paddock.sources.deliveries import DeliveryLog
from tests.oracle import assert_same

CASES = [
    (R.driver_standings, R.DRIVER_STANDINGS_SQL, None),
    (R.constructor_standings, R.CONSTRUCTOR_STANDINGS_SQL, None),
    (R.season_champions, R.SEASON_CHAMPIONS_SQL, None),
    (R.agg_count_distinct, R.SEASON_SIZE_SQL, None),
    (R.agg_sum, R.SEASON_POINTS_SQL, None),
    (R.agg_grouped, R.SEASON_POINTS_BY_DRIVER_SQL, None),
    (R.rank_partitioned, R.SEASON_RANKS_SQL, None),
    (R.calculated_race_results, R.CALCULATED_RACE_RESULTS_SQL, None),
    (D.dominant_drivers, D.DOMINANT_DRIVERS_SQL, ["-avg_points"]),
    (D.dominant_drivers_in_era, D.DOMINANT_DRIVERS_IN_ERA_SQL, ["-avg_points"]),
    (D.dominant_teams, D.DOMINANT_TEAMS_SQL, ["-avg_points"]),
    (D.ranked_drivers, D.RANKED_DRIVERS_SQL, None),
    (D.ranked_teams, D.RANKED_TEAMS_SQL, None),
    (D.top_drivers_by_season, D.TOP_DRIVERS_BY_SEASON_SQL, ["race_year", "-avg_points"]),
    (D.top_teams_by_season, D.TOP_TEAMS_BY_SEASON_SQL, ["race_year", "-avg_points"]),
]


@pytest.mark.parametrize("query,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, query, sql, order):
    assert_same(query(spark, small_dir), small_dir, sql, order)


@pytest.mark.parametrize("query,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql, order):
    assert_same(query(spark, odd_dir), odd_dir, sql, order)


def test_race_results_replay_equals_one_pass(spark, small_dir):
    replayed = R.race_results(spark, small_dir).drop("created_date")
    one_pass = R.race_results_as_of(DeliveryLog(spark, small_dir)).drop("created_date")
    assert replayed.count() == one_pass.count()
    assert replayed.exceptAll(one_pass).count() == 0
    assert one_pass.exceptAll(replayed).count() == 0


def test_refresh_standings_returns_the_touched_seasons(spark, small_dir):
    from paddock.sources.deliveries import DeliveryLog
    log = DeliveryLog(spark, small_dir)
    full = R.driver_standings(spark, small_dir)
    for as_of in log.dates("results")[-2:]:
        got = R.refresh_standings(spark, small_dir, as_of)
        seasons = R.race_results_as_of(log).filter(f"file_date = '{as_of}'").select("race_year")
        want = full.join(seasons.distinct(), "race_year", "left_semi").select(*got.columns)
        assert got.count() > 0
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # The latest delivery holds no results at this scale, so it touches no season.
    assert log.all_dates()[-1] not in log.dates("results")
    assert R.refresh_standings(spark, small_dir).count() == 0
