"""Load audits: rows per race, delivery validation, and dimension snapshot changes.

All three work directly on the delivery logs, so they can run before a
delivery is loaded and never need the processed layer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.datasets import FACTS
from paddock.sources.deliveries import DeliveryLog, newest_delivery

SNAPSHOT_TABLES = ("circuits", "races", "constructors", "drivers")
# Id column of each dimension, the first column of its raw schema.
SNAPSHOT_IDS = {"circuits": "circuitId", "races": "raceId", "constructors": "constructorId",
                "drivers": "driverId"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def partition_row_counts(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Rows per race in each loaded fact table, by table, highest race id first."""
    log = DeliveryLog(spark, root)
    counts = [
        newest_delivery(log.conformed(t, as_of).groupBy("race_id", "file_date").agg(
            F.count(F.lit(1)).alias("rows")))
        .select(F.lit(t).alias("table_name"), "race_id", "rows")
        for t in FACTS
    ]
    return _union(counts).orderBy("table_name", F.col("race_id").desc())


def check_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Validate each delivery's fact rows.

    Per delivery and fact table: rows, exact repeats, rows whose race or
    driver is missing from the same delivery's snapshots (or NULL), and
    distinct races an earlier delivery of the table already held.  Each fact
    table is read once: its rows shrink to counts per delivery, race and driver,
    and only those counts meet the snapshots.  No count is NULL.
    """
    log = DeliveryLog(spark, root)
    known = lambda table, key: log.raw(table).select("file_date", key).distinct().withColumn("known", F.lit(True))
    races, drivers = known("races", "raceId"), known("drivers", "driverId")
    orphans = lambda rows: F.sum(F.when(F.col("known").isNull(), F.col(rows)).otherwise(0))
    frames = []
    for t in FACTS:
        # Equal rows share delivery, race and driver.  Dealt by these, the rows are shuffled once for
        # all the counts below, and the laps of a driver stay together, which compresses well.
        rows = log.raw(t).repartition("file_date", "raceId", "driverId")
        entries = (rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
                   .groupBy("file_date", "raceId", "driverId")
                   .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("different")))
        of_race = (entries.join(drivers, ["file_date", "driverId"], "left").groupBy("file_date", "raceId")
                   .agg(F.sum("rows").alias("rows"), F.sum("different").alias("different"),
                        orphans("rows").alias("orphan_drivers"))
                   .withColumn("first_date", F.min("file_date").over(Window.partitionBy("raceId"))))
        resent = F.col("raceId").isNotNull() & (F.col("file_date") > F.col("first_date"))
        frames.append(
            of_race.join(races, ["file_date", "raceId"], "left").groupBy("file_date").agg(
                F.sum("rows").alias("rows"),
                (F.sum("rows") - F.sum("different")).alias("repeated_rows"),
                orphans("rows").alias("orphan_races"),
                F.sum("orphan_drivers").alias("orphan_drivers"),
                F.count_if(resent).alias("resent_races"))
            .select("file_date", F.lit(t).alias("table_name"), "rows", "repeated_rows", "orphan_races",
                    "orphan_drivers", "resent_races"))
    return _union(frames)


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Ids added, removed and changed in each dimension snapshot against the previous one.

    Each distinct row version is tagged with the comparison it takes part in:
    as the new side on its own date and as the old side on the next date.
    Grouping by (comparison date, row content) shows which versions exist on
    one side only; grouping those by id gives added, removed and changed ids.
    No row set is collected and no pair of snapshots is cross-joined.
    """
    log = DeliveryLog(spark, root)
    frames = []
    for table in SNAPSHOT_TABLES:
        raw = log.raw(table)
        id_col = SNAPSHOT_IDS[table]
        content = [c for c in raw.columns if c != "file_date"]
        dates = raw.select("file_date").distinct()
        following = dates.withColumn(
            "_next", F.lead("file_date").over(Window.orderBy("file_date")))
        versions = raw.distinct()
        as_new = versions.select(*content, F.col("file_date").alias("_cmp"),
                                 F.lit(1).alias("_new"), F.lit(0).alias("_old"))
        as_old = (versions.join(following, "file_date")
                  .filter(F.col("_next").isNotNull())
                  .select(*content, F.col("_next").alias("_cmp"),
                          F.lit(0).alias("_new"), F.lit(1).alias("_old")))
        sides = (as_new.unionByName(as_old).groupBy("_cmp", *content)
                 .agg(F.max("_new").alias("_new"), F.max("_old").alias("_old")))
        per_id = sides.groupBy("_cmp", id_col).agg(
            F.max("_new").alias("in_new"), F.max("_old").alias("in_old"),
            F.min(F.col("_new") * F.col("_old")).alias("all_shared"))
        comparisons = following.filter(F.col("_next").isNotNull()).select(
            F.col("_next").alias("_cmp"))
        counts = per_id.groupBy("_cmp").agg(
            F.count_if((F.col("in_new") == 1) & (F.col("in_old") == 0)).alias("added"),
            F.count_if((F.col("in_new") == 0) & (F.col("in_old") == 1)).alias("removed"),
            F.count_if((F.col("in_new") == 1) & (F.col("in_old") == 1)
                       & (F.col("all_shared") == 0)).alias("changed"),
        )
        frames.append(
            comparisons.join(counts, "_cmp", "left").select(
                F.lit(table).alias("table_name"), F.col("_cmp").alias("file_date"),
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                  for c in ("added", "removed", "changed")]))
    return _union(frames)


# Reference SQL (DuckDB, over the delivery logs).
def _loaded(table: str) -> str:
    return (f"(SELECT t.* FROM {table} t JOIN (SELECT raceId, max(file_date) AS latest "
            f"FROM {table} GROUP BY raceId) l ON t.raceId IS NOT DISTINCT FROM l.raceId "
            "AND t.file_date = l.latest)")


PARTITION_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, raceId AS race_id, CAST(count(*) AS BIGINT) AS rows "
    f"FROM {_loaded(t)} GROUP BY raceId" for t in FACTS
) + " ORDER BY table_name, race_id DESC"

CHECK_DELIVERY_SQL = " UNION ALL ".join(f"""
SELECT a.file_date, '{t}' AS table_name, a.rows, a.rows - d.n AS repeated_rows,
       a.orphan_races, a.orphan_drivers, CAST(coalesce(s.resent, 0) AS BIGINT) AS resent_races
FROM (SELECT f.file_date, CAST(count(*) AS BIGINT) AS rows,
             CAST(count(CASE WHEN ra.raceId IS NULL THEN 1 END) AS BIGINT) AS orphan_races,
             CAST(count(CASE WHEN dr.driverId IS NULL THEN 1 END) AS BIGINT) AS orphan_drivers
      FROM {t} f
      LEFT JOIN (SELECT DISTINCT raceId, file_date FROM races) ra
        ON ra.raceId = f.raceId AND ra.file_date = f.file_date
      LEFT JOIN (SELECT DISTINCT driverId, file_date FROM drivers) dr
        ON dr.driverId = f.driverId AND dr.file_date = f.file_date
      GROUP BY f.file_date) a
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM {t}) GROUP BY file_date) d
  ON d.file_date = a.file_date
LEFT JOIN (SELECT p.file_date, count(*) AS resent
           FROM (SELECT DISTINCT raceId, file_date FROM {t} WHERE raceId IS NOT NULL) p
           WHERE EXISTS (SELECT 1 FROM {t} e WHERE e.raceId = p.raceId
                                               AND e.file_date < p.file_date)
           GROUP BY p.file_date) s
  ON s.file_date = a.file_date""" for t in FACTS)
