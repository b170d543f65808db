"""Python functions that Spark runs in its workers."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package; call it before passing its functions to Spark.

    On a cluster the package is installed on the executors.  In a local session the
    workers get the folder that it was imported from here.
    """
    context = spark.sparkContext
    if context.master.startswith("local"):
        context.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[1]))
