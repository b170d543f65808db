"""Writers: folders, managed and external tables, and partition replacement.

Partition replacement uses Spark's dynamic partition overwrite with
``insertInto``: only partitions present in the incoming rows are replaced, an
empty input changes nothing, and other partitions keep their files.  Several
look-alike calls are wrong on Parquet tables and are avoided here:
``mode("overwrite").saveAsTable`` replaces the whole table even in dynamic
mode, and the writer option ``partitionOverwriteMode`` is ignored by
``insertInto``.  ``insertInto`` binds columns by position, so rows are always
re-selected in the target's column order first.

Managed tables on a local or mounted disk whose partitions are whole numbers, such as
races and seasons, are filled by :mod:`paddock.sinks.folders` with the same outcome.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.lake import session_settings
from paddock.sinks.folders import local_folder, move_into, partition_values, remove_own, write_folders
from paddock.staging import staged

DYNAMIC = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
#: Let Hadoop's plain class read and write files of `file:` paths, without checksum files.
PLAIN_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# A partitioned write costs per output folder, not per byte: keep one write
# task per shuffle partition instead of letting adaptive execution merge small
# partitions into a few tasks that would write thousands of folders serially.
# Skewed partition values are still split across tasks.
#
# On a local or mounted disk, Hadoop's default class writes a checksum file beside
# each data file and starts several `chmod` processes for the two, which takes
# longer than writing a race's rows.  The plain class writes the data file alone;
# Parquet keeps checksums of its pages.
SPREAD_WRITES = {"spark.sql.adaptive.coalescePartitions.enabled": "false", **PLAIN_FILES}

# Tasks that write folders themselves take as many cores as there are, since small files
# cost more time than their bytes suggest, but a delivery of a few races needs one task only.
FOLDER_TASKS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}


def _rebalanced(df: DataFrame, by: list[str]) -> DataFrame:
    """Spread rows by the partition columns so each folder gets few, full files.

    Adaptive execution splits an oversized (skewed) partition value across
    several tasks instead of writing it from one.
    """
    return df.hint("rebalance", *by) if by else df


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace a Parquet folder's contents; no catalog entry."""
    df.write.mode("overwrite").parquet(path)


def write_table(df: DataFrame, name: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Save a managed table, replacing it (``overwrite``) or failing if it exists."""
    writer = _rebalanced(df, partition_by or []).write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with session_settings(df.sparkSession, SPREAD_WRITES if partition_by else {}):
        writer.saveAsTable(name)


def write_table_external(df: DataFrame, name: str, path: str, mode: str = "overwrite") -> None:
    """Save a table whose files live at ``path``; dropping it leaves them there."""
    df.write.mode(mode).format("parquet").option("path", path).saveAsTable(name)


def create_table_as_select(spark: SparkSession, name: str, query: DataFrame) -> None:
    """Materialise a query as a managed table, replacing an earlier one.

    The rows are computed before the earlier table goes, so a query that fails leaves it.
    """
    rows = staged(query, "table-rows")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    rows.write.format("parquet").saveAsTable(name)


#: Partitions that one statement drops or adds at most.
CHANGED_AT_ONCE = 500


def table_columns(spark: SparkSession, name: str) -> list[str]:
    return spark.table(name).columns


def align_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Re-select rows in a target's column order (partition columns last)."""
    return df.select(*columns)


def overwrite_partitions(spark: SparkSession, df: DataFrame, name: str,
                         partition_by: list[str]) -> None:
    """Create the table on first load; replace exactly the incoming partitions.

    A missing table is first declared empty and then filled like any later
    load: registering partitions as the insert writes them is much cheaper
    than the partition-discovery pass that a create-as-select runs over every
    folder it wrote.
    """
    existed = spark.catalog.tableExists(name)
    if not existed:
        write_table(df.limit(0), name, "errorifexists", partition_by)
    rows = _rebalanced(align_columns(df, table_columns(spark, name)), partition_by)
    folder = local_folder(spark, name, partition_by)
    if folder:
        _fill_partitions(spark, rows, name, partition_by, folder, replace=existed)
        return
    with session_settings(spark, {**DYNAMIC, **SPREAD_WRITES}):
        rows.write.insertInto(name, overwrite=True)


def _fill_partitions(spark: SparkSession, rows: DataFrame, name: str, partition_by: list[str],
                     folder: str, replace: bool) -> None:
    """Write rows into the partitions of a table whose files lie in the local ``folder``.

    All files are complete before the first partition changes.  With ``replace`` the
    partitions' earlier files go, also those that an interrupted load left unregistered.
    """
    own = f"{folder}/_load-{uuid.uuid4().hex[:12]}"
    try:
        with session_settings(spark, FOLDER_TASKS):
            sources = write_folders(rows.to(spark.table(name).schema), own, partition_by)
        names = sorted(sources)
        for start in range(0, len(names), CHANGED_AT_ONCE):
            chosen = names[start:start + CHANGED_AT_ONCE]
            if replace:
                drop_partitions(spark, name, [*map(partition_values, chosen)])
                left = [partition_values(part) for part in chosen if os.path.isdir(f"{folder}/{part}")]
                register_partitions(spark, name, left)
                drop_partitions(spark, name, left)
            for part in chosen:
                move_into(f"{folder}/{part}", sources[part])
            register_partitions(spark, name, [*map(partition_values, chosen)])
    finally:
        remove_own(own)


def is_external(spark: SparkSession, name: str) -> bool:
    return spark.catalog.getTable(name).tableType.upper() == "EXTERNAL"


def drop_partitions_and_append(spark: SparkSession, df: DataFrame, name: str,
                               partition_by: str) -> None:
    """Drop the partitions of the incoming keys, then append the rows.

    Dropping a partition of an external table leaves its files, so the old
    rows would come back; such tables are refused.  The list of keys is
    partition metadata (one value per race delivered), not row data.
    """
    if not spark.catalog.tableExists(name):
        write_table(df.limit(0), name, "errorifexists", [partition_by])
    elif is_external(spark, name):
        raise ValueError(f"{name} is external: dropped partitions would keep their files")
    else:
        keys = df.select(partition_by).distinct().collect()
        drop_partitions(spark, name, [{partition_by: key[0]} for key in keys])
    rows = _rebalanced(align_columns(df, table_columns(spark, name)), [partition_by])
    folder = local_folder(spark, name, [partition_by])
    if folder:
        _fill_partitions(spark, rows, name, [partition_by], folder, replace=False)
        return
    with session_settings(spark, SPREAD_WRITES):
        rows.write.insertInto(name)


def partition_clause(values: dict) -> str:
    """A partition given by its column values, as SQL statements name it."""
    return f"PARTITION ({', '.join(f'{column} = {_sql_literal(value)}' for column, value in values.items())})"


def drop_partitions(spark: SparkSession, name: str, partitions: list[dict]) -> None:
    """Drop partitions given by their column values, a bounded number in each statement."""
    for start in range(0, len(partitions), CHANGED_AT_ONCE):
        specs = ", ".join(map(partition_clause, partitions[start:start + CHANGED_AT_ONCE]))
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")


def register_partitions(spark: SparkSession, name: str, partitions: list[dict]) -> None:
    """Let the catalog know partitions, given by their column values, in their usual folders."""
    for start in range(0, len(partitions), CHANGED_AT_ONCE):
        specs = " ".join(map(partition_clause, partitions[start:start + CHANGED_AT_ONCE]))
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")


def add_partitions(spark: SparkSession, name: str, partitions: list[tuple[dict, str]]) -> None:
    """Add partitions, given by their column values, whose files lie in existing folders."""
    for start in range(0, len(partitions), CHANGED_AT_ONCE):
        specs = " ".join(f"{partition_clause(values)} LOCATION {_sql_literal(folder)}"
                         for values, folder in partitions[start:start + CHANGED_AT_ONCE])
        spark.sql(f"ALTER TABLE {name} ADD {specs}")


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("'", "\\'") + "'"


def insert_into_select(spark: SparkSession, name: str, columns_ddl: str, path: str,
                       rows: DataFrame) -> None:
    """Declare an empty table at ``path`` (if absent) and append rows by column name.

    Only the table's own columns are taken from ``rows``; matching is by name,
    so column order in ``rows`` does not matter.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet LOCATION '{path}'")
    target = table_columns(spark, name)
    spark.sql(f"INSERT INTO {name} BY NAME SELECT * FROM {{rows}}",
              rows=rows.select(*[F.col(c) for c in target]))
