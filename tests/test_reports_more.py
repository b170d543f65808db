"""Race analytics, audits, calendar joins and storage round trips."""

import math
import re

import duckdb
import pytest

from paddock.reports import audits as AU
from paddock.reports import calendar as C
from paddock.reports import careers as CA
from paddock.reports import history as H
from paddock.reports import pace as PA
from paddock.reports import races as RA
from paddock.reports import results as R
from tests.conftest import data_dir
from tests.oracle import assert_same, bag

CASES = [
    (RA.fastest_laps, RA.FASTEST_LAPS_SQL, None),
    (RA.pit_stop_summary, RA.PIT_STOP_SUMMARY_SQL, None),
    (RA.laps_led, RA.LAPS_LED_SQL, None),
    (RA.qualifying_to_finish, RA.QUALIFYING_TO_FINISH_SQL, None),
    (RA.undelivered_races, RA.UNDELIVERED_RACES_SQL, None),
    (AU.partition_row_counts, AU.PARTITION_ROW_COUNTS_SQL, ["table_name", "-race_id"]),
    (AU.check_delivery, AU.CHECK_DELIVERY_SQL, None),
    (C.filter_races, C.FILTER_RACES_SQL, None),
    (C.join_inner, C.JOIN_INNER_SQL, None),
    (C.join_left, C.JOIN_LEFT_SQL, None),
    (C.join_right, C.JOIN_RIGHT_SQL, None),
    (C.join_full, C.JOIN_FULL_SQL, None),
    (C.join_anti, C.JOIN_ANTI_SQL, None),
    (C.join_semi, C.JOIN_SEMI_SQL, None),
    (RA.pit_stop_efficiency, RA.PIT_STOP_EFFICIENCY_SQL, None),
    (CA.driver_career, CA.DRIVER_CAREER_SQL, None),
    (CA.constructor_champions, CA.CONSTRUCTOR_CHAMPIONS_SQL, None),
    (H.driver_history, H.DRIVER_HISTORY_SQL, None),
    (H.result_corrections, H.RESULT_CORRECTIONS_SQL, None),
    (PA.race_gaps, PA.RACE_GAPS_SQL, None),
    (PA.stint_pace, PA.STINT_PACE_SQL, None),
    (PA.teammate_comparison, PA.TEAMMATE_COMPARISON_SQL, None),
    (R.standings_progression, R.STANDINGS_PROGRESSION_SQL, None),
]


@pytest.mark.parametrize("query,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, query, sql, order):
    assert_same(query(spark, small_dir), small_dir, sql, order)


@pytest.mark.parametrize("query,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql, order):
    assert_same(query(spark, odd_dir), odd_dir, sql, order)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lap_time_quantiles_within_rank_error(spark, scale):
    small_dir = data_dir(scale)
    got = {r.race_id: r for r in RA.lap_time_quantiles(spark, small_dir).collect()}
    con = duckdb.connect()
    laps = con.execute(f"""
        WITH l AS (SELECT t.* FROM read_parquet('{small_dir}/lap_times.parquet') t
          JOIN (SELECT raceId, max(file_date) m FROM read_parquet('{small_dir}/lap_times.parquet')
                GROUP BY raceId) x ON t.raceId = x.raceId AND t.file_date = x.m)
        SELECT raceId, list(milliseconds ORDER BY milliseconds) FROM l
        WHERE milliseconds IS NOT NULL GROUP BY raceId""").fetchall()
    assert set(got) == {r[0] for r in laps}
    for race, values in laps:
        row = got[race]
        n = len(values)
        assert row.laps == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions, (race, value)
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_changes_against_brute_force(spark, scale):
    small_dir = data_dir(scale)
    got = bag(AU.snapshot_changes(spark, small_dir).collect())
    con = duckdb.connect()
    expected = []
    for table, id_col in AU.SNAPSHOT_IDS.items():
        rows = con.execute(f"SELECT DISTINCT * FROM read_parquet('{small_dir}/{table}.parquet')")
        cols = [d[0] for d in rows.description]
        data = rows.fetchall()
        fd, key = cols.index("file_date"), cols.index(id_col)
        by_date = {}
        for r in data:
            content = tuple(v for i, v in enumerate(r) if i != fd)
            by_date.setdefault(r[fd], {}).setdefault(r[key], set()).add(repr(content))
        dates = sorted(by_date)
        for prev, cur in zip(dates, dates[1:]):
            old, new = by_date[prev], by_date[cur]
            added = len(set(new) - set(old))
            removed = len(set(old) - set(new))
            changed = sum(1 for i in set(new) & set(old) if new[i] != old[i])
            expected.append((table, cur, added, removed, changed))
    assert got == bag(expected)


def test_managed_table_files_go_with_drop(spark, tmp_path):
    from paddock.lake import Lake
    lake = Lake(str(tmp_path / "lake"), "drop_test_processed", "drop_test_presentation")
    lake.create(spark)
    spark.range(3).write.format("parquet").saveAsTable(lake.table("scratch"))
    location = f"{lake.location(lake.presentation)}/scratch"
    assert spark.read.parquet(location).count() == 3
    spark.sql(f"DROP TABLE {lake.table('scratch')}")
    import os
    assert not os.path.exists(location.replace("file:", ""))


def test_latest_delivery_counts_even_without_times(spark, tmp_path):
    """Race 1 is sent again with neither times nor places: nothing of its first delivery comes back."""
    columns = "raceId long, driverId long, lap int, position int, time string, milliseconds int, file_date string"
    spark.createDataFrame([
        (1, 1, 1, 1, "1:30.000", 90000, "2021-01-01"), (1, 1, 1, None, None, None, "2021-01-08"),
        (2, 1, 1, 2, "1:31.000", 91000, "2021-01-01"), (2, 2, 1, 1, "1:31.000", 91000, "2021-01-01"),
        (2, 2, 1, 1, "1:31.000", 91000, "2021-01-01"), (2, 2, 2, 1, "1:40.000", 100000, "2021-01-01"),
    ], columns).write.parquet(str(tmp_path / "lap_times.parquet"))
    rows = lambda report: sorted(map(tuple, report(spark, str(tmp_path)).collect()))
    assert rows(RA.fastest_laps) == [(2, 1, 1, 91000, "1:31.000"), (2, 2, 1, 91000, "1:31.000")]
    assert rows(RA.laps_led) == [(2, 2, 2, 1)]
    assert rows(RA.lap_time_quantiles) == [(2, 4, 91000, 100000)]


def test_stale_races_match_reference_sql(spark, tiny_dir):
    assert assert_same(R.reprocess_stale_races(spark, tiny_dir), tiny_dir, R.STALE_RACES_SQL) > 0


def test_corrections_of_a_race_sent_again(spark, tmp_path):
    """Race 1 is sent again: entry 1 loses its win, entry 2 goes, entry 3 is new and entry 4 stays."""
    columns = ("resultId long, raceId long, driverId long, constructorId long, number int, grid int, position int, "
               "positionText string, positionOrder int, points float, laps int, time string, milliseconds int, "
               "fastestLap int, rank int, fastestLapTime string, fastestLapSpeed float, statusId string, "
               "file_date string")
    entry = lambda result, driver, position, points, date: (
        result, 1, driver, 1, 1, 1, position, "", 1, points, 50, "", None, None, None, "", None, "1", date)
    spark.createDataFrame([
        entry(1, 1, 1, 10.0, "d1"), entry(2, 2, 2, 8.0, "d1"), entry(4, 4, None, None, "d1"),
        entry(1, 1, 2, 8.0, "d2"), entry(1, 1, 2, 8.0, "d2"), entry(3, 3, 1, 10.0, "d2"),
        entry(4, 4, None, None, "d2")], columns).write.parquet(str(tmp_path / "results.parquet"))
    got = sorted(map(tuple, H.result_corrections(spark, str(tmp_path)).collect()))
    assert got == [("d2", 1, 1, 1, "changed", 1, 2, 10.0, 8.0), ("d2", 1, 2, 2, "removed", 2, None, 8.0, None),
                   ("d2", 1, 3, 3, "added", None, 1, None, 10.0)]


def test_delivery_check_shuffles_rows_by_race_and_driver_only(spark, tiny_dir):
    plan = AU.check_delivery(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert dealt and not any(re.search("milliseconds|position|lap", columns) for columns in dealt)
