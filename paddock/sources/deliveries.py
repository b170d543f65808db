"""The delivery log: every delivery of a dataset stacked in one table.

A landing zone often keeps all deliveries of a dataset together, each row
stamped with the ``file_date`` of the delivery it arrived in.  Two views of
such a log give the state the incremental loads would have produced:

* a dimension *snapshot* at date D is the rows delivered on D;
* a fact table's *loaded state* at D keeps, for each race, the rows of the
  latest delivery not after D that holds the race (repeats kept), which is
  exactly what replacing whole races delivery by delivery leaves behind.

A snapshot is a filter that Catalyst pushes to the scan; loaded state is a semi join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.datasets import DATASETS
from paddock.staging import staged


def read_log(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Read the Parquet delivery log of one dataset under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{dataset}.parquet")


def last_delivery(log: DataFrame) -> Column:
    """The latest ``file_date`` in a log, as a lazy scalar subquery."""
    return log.select(F.max("file_date")).scalar()


def as_of_date(log: DataFrame, as_of: str | None) -> Column:
    return F.lit(as_of) if as_of is not None else last_delivery(log)


def snapshot(log: DataFrame, as_of: str | None = None) -> DataFrame:
    """Rows of the dimension snapshot delivered on ``as_of`` (default: the last)."""
    return log.filter(F.col("file_date") == as_of_date(log, as_of))


def up_to(log: DataFrame, as_of: str | None) -> DataFrame:
    """Rows of deliveries not after ``as_of`` (all rows when it is None)."""
    return log if as_of is None else log.filter(F.col("file_date") <= F.lit(as_of))


def newest_delivery(rows: DataFrame, race_key: str = "race_id") -> DataFrame:
    """Of rows grouped by race and delivery, those of each race's latest delivery.

    Call it on aggregates of a fact table, which are small: the window then never
    sorts the fact rows.
    """
    newest = F.max("file_date").over(Window.partitionBy(race_key))
    return rows.withColumn("_newest", newest).filter(F.col("file_date") == F.col("_newest")).drop("_newest")


def loaded_state(log: DataFrame, as_of: str | None = None, race_key: str = "raceId") -> DataFrame:
    """Per race, the rows of the latest delivery not after ``as_of`` holding it.

    The latest delivery of each race, one small row per race, is found first and
    staged, so the plan of the semi join knows its size: it is broadcast while it is
    small, and the fact rows are not shuffled.  Reports that only need aggregates of
    the rows do without the join, see :func:`newest_delivery`.
    """
    rows = up_to(log, as_of)
    pairs = rows.select(race_key, "file_date").distinct()
    latest = staged(newest_delivery(pairs, race_key), "latest-deliveries").toDF("_race", "_latest")
    cond = rows[race_key].eqNullSafe(latest["_race"]) & (rows["file_date"] == latest["_latest"])
    return rows.join(latest, cond, "left_semi")


def delivery_dates(log: DataFrame) -> DataFrame:
    """Distinct delivery dates of a log, in order."""
    return log.select("file_date").distinct().orderBy("file_date")


class DeliveryLog:
    """The eight datasets' delivery logs under one folder, conformed on read.

    Conformed rows have the processed-layer names, so the same jobs run on a
    delivery log and on the processed layer.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, dataset: str) -> DataFrame:
        return read_log(self.spark, self.root, dataset)

    def conformed(self, dataset: str, as_of: str | None = None) -> DataFrame:
        """Every delivery not after ``as_of``, conformed, each row keeping its date."""
        return DATASETS[dataset].conform(up_to(self.raw(dataset), as_of))

    def snapshot(self, dataset: str, as_of: str | None = None) -> DataFrame:
        """The dimension as loaded at ``as_of``: the rows delivered that day."""
        return DATASETS[dataset].conform(snapshot(self.raw(dataset), as_of))

    def loaded(self, dataset: str, as_of: str | None = None) -> DataFrame:
        """The fact table as loaded at ``as_of``: per race, its latest delivery."""
        return DATASETS[dataset].conform(loaded_state(self.raw(dataset), as_of))

    def dates(self, dataset: str, as_of: str | None = None) -> list[str]:
        """Delivery dates of a dataset, in order (a handful of values)."""
        rows = delivery_dates(up_to(self.raw(dataset).select("file_date"), as_of)).collect()
        return [r[0] for r in rows if r[0] is not None]

    def all_dates(self, as_of: str | None = None) -> list[str]:
        """Delivery dates across the eight datasets, in order."""
        logs = [up_to(self.raw(name).select("file_date"), as_of) for name in DATASETS]
        union = logs[0]
        for log in logs[1:]:
            union = union.unionByName(log)
        return [r[0] for r in delivery_dates(union).collect() if r[0] is not None]
