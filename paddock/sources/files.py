"""Reads of raw files that a delivery may leave out."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def is_missing_path(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def read_or_empty(spark: SparkSession, reader, schema: T.StructType) -> DataFrame:
    """Run ``reader()``; a delivery without the file reads as no rows."""
    try:
        return reader()
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)
