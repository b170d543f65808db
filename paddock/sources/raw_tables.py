"""Catalog tables declared over raw delivery files, queried in place.

``CREATE TABLE ... USING csv|json OPTIONS (path ...)`` registers the files with
a declared schema and copies nothing; each query reads the files afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.datasets import DATASETS, Dataset
from paddock.lake import fresh_folder


def schema_ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, e.g. ``circuitId BIGINT, name STRING``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def _options_sql(options: dict[str, str]) -> str:
    def quote(v: str) -> str:
        return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"
    return ", ".join(f"{k} {quote(v)}" for k, v in options.items())


def table_over_files(spark: SparkSession, name: str, fmt: str, schema: T.StructType,
                     path: str, options: dict[str, str] | None = None) -> DataFrame:
    """Declare (or redeclare) table ``name`` over files at ``path``; returns it."""
    opts = {"path": path, **(options or {})}
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({schema_ddl(schema)}) USING {fmt} "
              f"OPTIONS ({_options_sql(opts)})")
    return spark.table(name)


def declare_raw_layer(spark: SparkSession, database: str, raw_root: str,
                      file_date: str) -> dict[str, DataFrame]:
    """Declare the eight raw tables of one delivery in ``database``."""
    location = fresh_folder(spark, database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    tables = {}
    for ds in DATASETS.values():
        tables[ds.name] = _declare(spark, f"{database}.{ds.name}", ds,
                                   ds.delivery_path(raw_root, file_date))
    return tables


def _declare(spark: SparkSession, name: str, ds: Dataset, path: str) -> DataFrame:
    opts = {k: v for k, v in ds.options.items() if k != "mode"}
    return table_over_files(spark, name, ds.fmt, ds.schema, path, opts)


def raw_layer_row_counts(spark: SparkSession, database: str, raw_root: str,
                         file_date: str) -> DataFrame:
    """Declare the raw layer of a delivery and count the rows read through each table."""
    tables = declare_raw_layer(spark, database, raw_root, file_date)
    counts = [t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
              for n, t in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
