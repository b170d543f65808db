"""Arrow batches of tables that Spark maps over, built from and read as Python rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes that a step takes at once, about; a single longer row is taken whole.
SLICE_BYTES = 16 << 20


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a Spark schema in DDL form, for a function that Spark maps.

    Needs a session.  The function imports this package where it runs.  On a
    cluster the package is installed there; in a local session the workers get the
    folder that it was imported from here.
    """
    context = SparkContext.getOrCreate()
    if context.master.startswith("local"):
        context.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [*zip(*rows)] or [()] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def slices(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds what a step holds in memory.

    Batches of long rows are cut finer, to about SLICE_BYTES each.
    """
    for batch in batches:
        fitting = batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1)
        step = max(1, min(rows, fitting))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))
