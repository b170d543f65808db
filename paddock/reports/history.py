"""What changed between deliveries: driver versions, results as known on race day, and corrected races."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.sources.deliveries import DeliveryLog
from paddock.staging import staged

DRIVER_VALUES = ["driver_id", "driver_ref", "number", "code", "name", "dob", "nationality"]


def driver_history(spark: SparkSession, root: str) -> DataFrame:
    """Driver versions with the deliveries from and before which each is valid.

    A version is a driver present with unchanged values in deliveries that follow
    one another; ``valid_to`` is NULL while it lasts.  The drivers of delivery F are
    those with ``valid_from <= F`` and ``valid_to`` NULL or later than F.
    """
    drivers = DeliveryLog(spark, root).conformed("drivers").select(*DRIVER_VALUES, "file_date").distinct()
    # One row per delivery, so a window over all of them is small.
    by_date = Window.orderBy("file_date")
    deliveries = drivers.select("file_date").distinct().select(
        "file_date", F.row_number().over(by_date).alias("number_of_delivery"),
        F.lead("file_date").over(by_date).alias("next_date"))
    # Within a run of deliveries, delivery number and row number grow together.
    seen = Window.partitionBy(*DRIVER_VALUES).orderBy("number_of_delivery")
    runs = drivers.join(deliveries, "file_date").withColumn(
        "run", F.col("number_of_delivery") - F.row_number().over(seen))
    return runs.groupBy(*DRIVER_VALUES, "run").agg(
        F.min("file_date").alias("valid_from"),
        F.max(F.struct("file_date", "next_date"))["next_date"].alias("valid_to"),
    ).drop("run")


def results_as_known(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Every loaded result with its driver's details as known on race day.

    A race takes the latest drivers snapshot not after race day, or the first one if
    it was run before any.  Deliveries are few, so their dates are part of the query, and
    each result meets one row of the driver's history: the version valid at that date.
    """
    log = DeliveryLog(spark, root)
    dates = F.array(*map(F.lit, log.dates("drivers", as_of))).cast("array<string>")
    known = F.filter(dates, lambda date: date <= F.date_format("race_date", "yyyy-MM-dd"))
    races = log.snapshot("races", as_of).select("race_id", F.col("date").alias("race_date")).distinct().withColumn(
        "snapshot_date", F.coalesce(F.array_max(known), F.array_min(dates)))
    results = log.loaded("results", as_of).select("race_id", "result_id", "driver_id").distinct().join(races, "race_id")
    drivers = log.conformed("drivers", as_of).select(
        "driver_id", F.col("file_date").alias("snapshot_date"), F.col("name").alias("driver_name"),
        F.col("code").alias("driver_code"), F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality")).distinct()
    return results.join(drivers, ["driver_id", "snapshot_date"], "left").select(
        "race_id", "result_id", "driver_id", "race_date", "snapshot_date",
        "driver_name", "driver_code", "driver_number", "driver_nationality")


def result_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Entries that a delivery adds, removes or changes in races sent again.

    Each delivery of a race is compared with the one before it that held the race;
    only places and points count as changes.  Most races are sent once: the few sent
    again are found first, and only their rows are compared.
    """
    results = DeliveryLog(spark, root).conformed("results")
    of_race = Window.partitionBy("race_id").orderBy("file_date")
    sent_again = staged(
        results.select("race_id", "file_date").distinct()
        .withColumn("before", F.lag("file_date").over(of_race)).filter("before IS NOT NULL"), "races-sent-again")
    entries = results.select("race_id", "file_date", "result_id", "driver_id", "position", "points").distinct()
    new = entries.join(sent_again, ["race_id", "file_date"]).select(
        "file_date", "race_id", "result_id", F.col("driver_id").alias("new_driver"),
        F.col("position").alias("new_position"), F.col("points").alias("new_points"), F.lit(True).alias("in_new"))
    old = entries.withColumnRenamed("file_date", "before").join(sent_again, ["race_id", "before"]).select(
        "file_date", "race_id", "result_id", F.col("driver_id").alias("old_driver"),
        F.col("position").alias("old_position"), F.col("points").alias("old_points"), F.lit(True).alias("in_old"))
    same = (F.col("old_position").eqNullSafe(F.col("new_position"))
            & F.col("old_points").eqNullSafe(F.col("new_points")))
    change = (F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed")
              .when(~same, "changed"))
    return (new.join(old, ["file_date", "race_id", "result_id"], "full").withColumn("change", change)
            .filter("change IS NOT NULL")
            .select("file_date", "race_id", "result_id", F.coalesce("new_driver", "old_driver").alias("driver_id"),
                    "change", "old_position", "new_position", "old_points", "new_points"))


# Reference SQL (DuckDB, over the delivery logs).
DRIVER_HISTORY_SQL = """
WITH dates AS (SELECT file_date, row_number() OVER (ORDER BY file_date) AS n
               FROM (SELECT DISTINCT file_date FROM drivers)),
known AS (
    SELECT DISTINCT driverId, driverRef, number, code,
           struct_extract(name, 'forename') || ' ' || struct_extract(name, 'surname') AS name,
           dob, nationality, n
    FROM drivers JOIN dates USING (file_date)),
starts AS (
    SELECT * FROM known k WHERE NOT EXISTS (
        SELECT 1 FROM known p WHERE p.n = k.n - 1 AND p.driverId = k.driverId
          AND p.driverRef = k.driverRef AND p.number IS NOT DISTINCT FROM k.number AND p.code = k.code
          AND p.name IS NOT DISTINCT FROM k.name AND p.dob IS NOT DISTINCT FROM k.dob
          AND p.nationality = k.nationality)),
ends AS (
    SELECT * FROM known k WHERE NOT EXISTS (
        SELECT 1 FROM known p WHERE p.n = k.n + 1 AND p.driverId = k.driverId
          AND p.driverRef = k.driverRef AND p.number IS NOT DISTINCT FROM k.number AND p.code = k.code
          AND p.name IS NOT DISTINCT FROM k.name AND p.dob IS NOT DISTINCT FROM k.dob
          AND p.nationality = k.nationality))
SELECT s.driverId AS driver_id, s.driverRef AS driver_ref, s.number, s.code, s.name, s.dob, s.nationality,
       (SELECT file_date FROM dates WHERE n = s.n) AS valid_from,
       (SELECT file_date FROM dates WHERE n = 1 + (
           SELECT min(e.n) FROM ends e WHERE e.driverId = s.driverId AND e.n >= s.n)) AS valid_to
FROM starts s
"""

RESULT_CORRECTIONS_SQL = """
WITH entries AS (SELECT DISTINCT file_date, raceId, resultId, driverId, position, points FROM results),
sent AS (SELECT DISTINCT raceId, file_date FROM results),
pairs AS (
    SELECT a.raceId, a.file_date, max(b.file_date) AS before
    FROM sent a JOIN sent b ON a.raceId = b.raceId AND b.file_date < a.file_date GROUP BY ALL)
SELECT p.file_date, p.raceId AS race_id, n.resultId AS result_id, n.driverId AS driver_id,
       CASE WHEN o.resultId IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.position AS old_position, n.position AS new_position, o.points AS old_points, n.points AS new_points
FROM pairs p JOIN entries n ON n.raceId = p.raceId AND n.file_date = p.file_date
LEFT JOIN entries o ON o.raceId = p.raceId AND o.file_date = p.before AND o.resultId = n.resultId
WHERE o.resultId IS NULL OR o.position IS DISTINCT FROM n.position OR o.points IS DISTINCT FROM n.points
UNION ALL
SELECT p.file_date, p.raceId, o.resultId, o.driverId, 'removed', o.position, NULL, o.points, NULL
FROM pairs p JOIN entries o ON o.raceId = p.raceId AND o.file_date = p.before
WHERE NOT EXISTS (SELECT 1 FROM entries n WHERE n.raceId = p.raceId AND n.file_date = p.file_date
                                            AND n.resultId = o.resultId)
"""

RESULTS_AS_KNOWN_SQL = """
WITH entries AS (
    SELECT DISTINCT t.raceId, t.resultId, t.driverId, y.date,
           coalesce((SELECT max(file_date) FROM drivers WHERE CAST(file_date AS DATE) <= y.date),
                    (SELECT min(file_date) FROM drivers)) AS taken
    FROM results t JOIN races y ON y.raceId = t.raceId AND y.file_date = (SELECT max(file_date) FROM races)
    WHERE t.file_date = (SELECT max(file_date) FROM results l WHERE l.raceId = t.raceId))
SELECT DISTINCT e.raceId AS race_id, e.resultId AS result_id, e.driverId AS driver_id, e.date AS race_date,
       e.taken AS snapshot_date, struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname') AS driver_name,
       d.code AS driver_code, d.number AS driver_number, d.nationality AS driver_nationality
FROM entries e LEFT JOIN drivers d ON d.driverId = e.driverId AND d.file_date = e.taken
"""
