"""Intermediate results written once and read back.

A staged table cuts lineage: later steps, retries after a lost executor and
repeated uses read the written rows instead of computing them again.  Its size is
known when the next plan is made, so a small one is broadcast and a large one is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.lake import fresh_folder

#: Folders that this process has written staged tables to.
_folders: list[str] = []


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a new folder of the cluster's shared work folder and read them back."""
    spark = rows.sparkSession
    path = fresh_folder(spark, purpose)
    _folders.append(path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def remove_staged(spark: SparkSession) -> int:
    """Delete all tables that this process has staged; returns their number.

    DataFrames that jobs and reports returned may still read them: call it once those are
    written or no longer needed.
    """
    configuration, removed = spark._jsc.hadoopConfiguration(), 0
    while _folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop())
        removed += path.getFileSystem(configuration).delete(path, True)
    return removed
