"""Fill partition folders on a local or mounted disk.

On such disks Spark's writer starts a `chmod` process for every new folder and another for
every new file, which takes several times as long as writing a race's rows.  Here each task
writes its folders with Arrow instead, below a folder of its own that readers ignore.  Only
the folders of tasks that succeeded are then moved into the table and added to the catalog,
so a task that is run again leaves nothing behind.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paddock.workers import share_package

#: The folder name that stands for a missing partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Files that a task keeps open: rows come sorted, so few are still growing.
OPEN_FILES = 500


def local_folder(spark: SparkSession, name: str, partition_by: list[str]) -> str | None:
    """The folder of a managed table on a local or mounted disk with whole numbers as partition values.

    None for any other table; those are left to Spark's writer.
    """
    schema = spark.table(name).schema
    if not partition_by or not all(isinstance(schema[column].dataType, T.IntegralType) for column in partition_by):
        return None
    described = {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE FORMATTED {name}").collect()}
    location = urlparse(described["Location"])
    return unquote(location.path) if location.scheme == "file" and described["Type"] == "MANAGED" else None


def folder_writer(target: str, partition_by: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that writes rows below ``target`` and returns the folders it filled."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((batch for batch in batches if batch.num_rows), None)
        if first is None:
            return
        attempt, folders = uuid.uuid4().hex, set()

        def rows() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        keys = pa.schema([first.schema.field(column) for column in partition_by])
        ds.write_dataset(
            rows(), f"{target}/{attempt}", schema=first.schema, format="parquet", use_threads=False,
            partitioning=ds.partitioning(keys, flavor="hive"), basename_template=f"part-{attempt}-{{i}}.parquet",
            max_partitions=first.num_rows + (1 << 20), max_open_files=OPEN_FILES,
            file_visitor=lambda file: folders.add(os.path.relpath(os.path.dirname(file.path), f"{target}/{attempt}")))
        yield pa.RecordBatch.from_pydict({"attempt": [attempt] * len(folders), "folder": sorted(folders)})

    return write


def write_folders(rows: DataFrame, target: str, partition_by: list[str]) -> dict[str, list[str]]:
    """Write rows below ``target``; returns each partition's folder name with the folders that hold its files."""
    share_package(rows.sparkSession)
    written = rows.sortWithinPartitions(*partition_by).mapInArrow(
        folder_writer(target, partition_by), "attempt string, folder string").collect()
    sources: dict[str, list[str]] = {}
    for row in written:
        sources.setdefault(row.folder, []).append(f"{target}/{row.attempt}/{row.folder}")
    return sources


def partition_values(folder: str) -> dict[str, int | None]:
    """The partition that a folder name such as ``race_year=2021/race_id=7`` stands for."""
    pairs = (part.split("=", 1) for part in folder.split("/"))
    return {column: None if value == NULL_PARTITION else int(value) for column, value in pairs}


def move_into(folder: str, sources: list[str]) -> None:
    """Move the files of ``sources`` into ``folder``, as a whole where it does not exist yet."""
    for source in sources:
        if os.path.isdir(folder):
            for file in os.listdir(source):
                os.rename(f"{source}/{file}", f"{folder}/{file}")
        else:
            os.makedirs(os.path.dirname(folder), exist_ok=True)
            os.rename(source, folder)


def remove_own(target: str) -> None:
    """Remove the folder that :func:`write_folders` made for a load."""
    shutil.rmtree(target, ignore_errors=True)
