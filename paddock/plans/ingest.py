"""Ingestion jobs: load one delivery's raw files into the processed layer.

A delivery is the folder ``<raw_root>/<file_date>/``.  Dimensions are
snapshots (each load replaces the table); facts are replaced one race at a
time, so a delivery changes exactly the races it holds and leaves the other
races' files untouched.  Reloading a delivery changes only load times.

Deliveries must hold whole races: a race present in a delivery loses any row
the delivery does not repeat.  Nothing compares delivery dates, so replaying
an old delivery reverts what it holds; replay in date order.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paddock.datasets import DATASETS, Dataset
from paddock.lake import PRESENTATION_TABLES, PROCESSED_TABLES, Lake, run_together
from paddock.plans.presentation import (
    DRIVER_STANDING_KEYS,
    STANDINGS_COLUMNS,
    refresh_calculated_race_results,
    refresh_race_results,
    refresh_standings,
)
from paddock.sinks.tables import drop_partitions_and_append, overwrite_partitions, write_table
from paddock.sources.files import read_or_empty
from paddock.staging import staged


def read_delivery(spark: SparkSession, dataset: Dataset, raw_root: str, file_date: str,
                  data_source: str = "") -> DataFrame:
    """A delivery's raw files of one dataset, conformed.

    A fact dataset without a file has no rows.  A missing snapshot is an error,
    because loading it would empty the dimension.
    """
    path = dataset.delivery_path(raw_root, file_date)
    read = lambda: dataset.read(spark, path)
    raw = read_or_empty(spark, read, dataset.schema) if dataset.incremental else read()
    return dataset.conform(raw, data_source, file_date)


def read_deliveries(spark: SparkSession, dataset: Dataset, raw_root: str) -> DataFrame:
    """The raw files of one dataset in all deliveries, with the ``file_date`` of their folder.

    Folders whose names are no dates are left out.
    """
    folder = rf"/(\d{{4}}-\d{{2}}-\d{{2}})/{re.escape(dataset.path)}(?:/[^/]*)?$"
    date = F.regexp_extract(F.col("_metadata.file_path"), folder, 1)
    dated = StructType([*dataset.schema.fields, StructField("file_date", StringType())])
    return read_or_empty(
        spark, lambda: dataset.read(spark, dataset.delivery_path(raw_root, "*")).withColumn("file_date", date),
        dated).filter("file_date <> ''")


def delivery_row_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rows per delivery and dataset in the raw files, 0 where a delivery lacks the dataset.

    Needs no table, so it can run before a delivery is loaded.  Its counts are those
    that :func:`ingest_batch` reports afterwards.
    """
    counts = reduce(DataFrame.unionByName, (
        read_deliveries(spark, dataset, raw_root).groupBy("file_date").agg(F.count(F.lit(1)).alias("rows"))
        .select("file_date", F.lit(name).alias("table_name"), "rows") for name, dataset in DATASETS.items()))
    return counts.groupBy("file_date").pivot("table_name", [*DATASETS]).agg(F.sum("rows")).unpivot(
        "file_date", [*DATASETS], "table_name", "rows").fillna(0, ["rows"])


def ingest(spark: SparkSession, lake: Lake, name: str, raw_root: str, file_date: str,
           data_source: str = "") -> DataFrame:
    """Load one dataset of one delivery into its processed table.

    Returns the delivery's conformed rows (a lazy read of its raw files).
    """
    if not file_date:
        raise ValueError("a file date is required")
    rows = read_delivery(spark, DATASETS[name], raw_root, file_date, data_source)
    load_rows(spark, lake, DATASETS[name], rows)
    return rows


def load_rows(spark: SparkSession, lake: Lake, dataset: Dataset, rows: DataFrame) -> None:
    """Put a delivery's conformed rows into the processed table of their dataset."""
    table = lake.table(dataset.name)
    partitions = [dataset.partition_by] if dataset.partition_by else []
    if dataset.incremental:
        overwrite_partitions(spark, rows, table, partitions)
    else:
        write_table(rows, table, "overwrite", partitions or None)


def loaded_table(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """A processed table in its dataset's column order."""
    return spark.table(lake.table(name)).select(*DATASETS[name].output_columns)


def ingest_results_by_dropping(spark: SparkSession, lake: Lake, raw_root: str, file_date: str,
                               data_source: str = "") -> None:
    """Load a results delivery by dropping its races' partitions, then appending.

    Gives the same table as :func:`ingest`; external tables are refused.
    """
    dataset = DATASETS["results"]
    rows = read_delivery(spark, dataset, raw_root, file_date, data_source)
    drop_partitions_and_append(spark, rows, lake.table("results"), dataset.partition_by)


def _counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of several tables computed in one job, as a small DataFrame."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in tables.items()]
    rows = reduce(lambda a, b: a.unionByName(b), parts).collect()
    return spark.createDataFrame([(r.table_name, r.rows) for r in rows],
                                 "table_name string, rows bigint")


def ingest_batch(spark: SparkSession, lake: Lake, raw_root: str, file_date: str,
                 data_source: str = "") -> DataFrame:
    """Load all eight datasets of one delivery; report the rows each load read.

    The counts come from the delivery's own files, so their cost follows the
    size of the delivery, not of the tables.  A dataset without rows in the
    delivery reports 0 and leaves its fact table unchanged.
    """
    return _counts(spark, load_delivery(spark, lake, raw_root, file_date, data_source))


def load_delivery(spark: SparkSession, lake: Lake, raw_root: str, file_date: str,
                  data_source: str = "") -> dict[str, DataFrame]:
    """Run the eight loads of one delivery; returns each dataset's delivered rows.

    Every raw file is parsed once, into a staged table, before any table is written.
    The datasets do not depend on each other and are loaded together.
    """
    if not file_date:
        raise ValueError("a file date is required")
    delivered = {name: read_delivery(spark, dataset, raw_root, file_date, data_source)
                 for name, dataset in DATASETS.items()}
    delivered = dict(zip(delivered, run_together(
        lambda name: staged(delivered[name], f"delivered-{name}"), [*delivered])))
    run_together(lambda name: load_rows(spark, lake, DATASETS[name], delivered[name]), [*delivered])
    return delivered


def apply_delivery(spark: SparkSession, lake: Lake, raw_root: str, file_date: str,
                   data_source: str = "") -> dict[str, DataFrame]:
    """Load a delivery, rebuild its races in race_results and refresh its seasons."""
    delivered = load_delivery(spark, lake, raw_root, file_date, data_source)
    rows, left = refresh_race_results(spark, lake, file_date, delivered["results"])
    refresh_standings(spark, lake, file_date, seasons=rows, left=left)
    return delivered


def process_delivery(spark: SparkSession, lake: Lake, raw_root: str, file_date: str,
                     data_source: str = "") -> DataFrame:
    """Everything one delivery sets off, in order.

    Loads the eight datasets, rebuilds race_results for the delivery's races,
    recomputes the standings of the seasons it touched and rewrites the scored
    table.  Returns the driver standings table.
    """
    if not file_date:
        raise ValueError("process_delivery needs the delivery's file date")
    apply_delivery(spark, lake, raw_root, file_date, data_source)
    refresh_calculated_race_results(spark, lake)
    return spark.table(lake.table("driver_standings")).select(*DRIVER_STANDING_KEYS,
                                                              *STANDINGS_COLUMNS)


def rebuild_layers(spark: SparkSession, lake: Lake, raw_root: str, file_dates: list[str],
                   data_source: str = "") -> DataFrame:
    """Empty both layers, replay every delivery in date order, recompute all tables.

    Returns the row count of each of the twelve tables afterwards.
    """
    lake.reset(spark)
    for file_date in sorted(file_dates):
        apply_delivery(spark, lake, raw_root, file_date, data_source)
    refresh_calculated_race_results(spark, lake)
    return _counts(spark, {n: spark.table(lake.table(n))
                           for n in (*PROCESSED_TABLES, *PRESENTATION_TABLES)})
