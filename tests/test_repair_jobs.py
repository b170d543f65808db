"""Jobs that mend a lake: merged files, unreadable fields, late and partial deliveries, live standings.

All ids, names and values are made up for these tests, damaged fields included.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from paddock.datasets import DATASETS, FACTS
from paddock.lake import Lake
from paddock.sinks.tables import drop_partitions_and_append, write_table
from paddock.staging import remove_staged, staged
from tests.test_delivery_jobs import delivery, result, write

DATES = ("2021-01-01", "2021-01-08", "2021-01-15")


def place(result_id, race_id, position):
    return result(result_id, race_id, position % 2 + 1, position, 11.0 - position)


@pytest.fixture()
def raw(tmp_path):
    """Race 1 is sent again by the last delivery, race 2 by the second."""
    root = str(tmp_path / "raw")
    delivery(root, DATES[0], [(1, 2020), (2, 2020)], [place(1, 1, 1), place(2, 1, 2), place(3, 2, 1)])
    delivery(root, DATES[1], [(2, 2020), (3, 2021)], [place(3, 2, 2), place(4, 2, 1), place(5, 3, 1)])
    delivery(root, DATES[2], [(1, 2020), (2, 2020), (3, 2021)], [place(1, 1, 2), place(2, 1, 1)])
    return root


def rows_of(table):
    return sorted(map(tuple, table.collect()), key=repr)


@pytest.fixture()
def scattered(spark):
    """A lake whose races are spread over several small files, one without an id among them."""
    lake = Lake.fresh(spark, "scattered")
    for name in FACTS:
        dataset = DATASETS[name]
        rows = spark.range(60).select(*(
            (F.when(F.col("id") < 57, F.col("id") % 4).alias(column) if column == dataset.partition_by else
             F.col("id").cast("string").alias(column)) for column in dataset.output_columns if column != "ingestion_date"),
            F.lit("2021-01-01 10:00:00").cast("timestamp").alias("ingestion_date"))
        write_table(rows.limit(0), lake.table(name), "errorifexists", [dataset.partition_by])
        rows.repartition(3).select(*spark.table(lake.table(name)).columns).write.insertInto(lake.table(name))
    return lake


def data_files(root):
    return [os.path.join(folder, file) for folder, _, files in os.walk(root) for file in files if file.endswith(".parquet")]


def test_staged_tables_are_removed(spark):
    rows = staged(spark.range(3), "kept-for-now")
    folder, = {os.path.dirname(path.removeprefix("file://")) for path in rows.inputFiles()}
    assert rows.count() == 3 and os.path.isdir(folder)
    assert remove_staged(spark) > 0
    assert not os.path.exists(folder) and remove_staged(spark) == 0
