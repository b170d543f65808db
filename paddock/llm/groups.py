"""Compare rows within groups of any size, in blocks that fit in memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a group in one block.  A comparison holds two blocks.
BLOCK_ROWS = 1500


def compare_in_groups(rows: DataFrame, group: str, member: str,
                      compare: Callable[[dict[str, np.ndarray]], pa.RecordBatch | None], schema: str,
                      label: str | None = None) -> DataFrame:
    """Call ``compare`` for every pair of blocks of every group of two members or more.

    Members of a group are dealt into blocks by a hash of ``member``, and each pair
    of blocks is a task's business of its own, so one large group spreads over the
    cluster.  ``compare`` gets the columns as arrays, with ``block`` telling the two
    blocks apart; where it holds two, only pairs across them are new.

    With ``label``, only members of different labels have to meet.  Groups of one label
    are left out, and in a group of several blocks those of its most frequent label meet
    the blocks of the others, but not each other: each of its rows is sent once for every
    ``BLOCK_ROWS`` rows of other labels.
    """
    if label is None:
        sizes = (rows.groupBy(group)
                 .agg(F.count("*").alias("rows"), F.min(member).alias("first"), F.max(member).alias("last"))
                 .where("first <> last").select(group, F.ceil(F.col("rows") / BLOCK_ROWS).alias("blocks")))
        dealt = rows.join(sizes, group).withColumn("block", F.pmod(F.xxhash64(member), "blocks")).withColumn(
            "other", F.explode(F.expr("sequence(0, blocks - 1)")))
    else:
        several = F.col("rows") > BLOCK_ROWS
        sizes = (
            rows.groupBy(group, label).agg(F.count("*").alias("n")).groupBy(group)
            .agg(F.sum("n").alias("rows"), F.max(F.struct("n", F.col(label).alias("label"))).alias("main"))
            .where("main.n < rows")
            .select(group, F.when(several, F.col("main.label")).alias("main"),
                    F.when(several, F.ceil((F.col("rows") - F.col("main.n")) / BLOCK_ROWS)).otherwise(1).alias("blocks"),
                    F.when(several, F.ceil(F.col("main.n") / BLOCK_ROWS)).otherwise(0).alias("main_blocks"))
        )
        is_main = F.col(label).eqNullSafe(F.col("main"))
        hashed = F.xxhash64(member)
        dealt = (
            rows.join(sizes, group)
            .withColumn("block", F.when(is_main, F.col("blocks") + F.pmod(hashed, F.greatest("main_blocks", F.lit(1))))
                        .otherwise(F.pmod(hashed, "blocks")))
            .withColumn("other", F.explode(F.sequence(
                F.lit(0).cast("long"), F.col("blocks") - 1 + F.when(is_main, 0).otherwise(F.col("main_blocks")))))
            .drop("main", "main_blocks")
        )
    tiles = dealt.withColumn("low", F.least("block", "other")).withColumn(
        "high", F.greatest("block", "other")).drop("blocks", "other")
    tile = [group, "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in sorted_groups(batches, tile):
            result = compare(columns)
            if result is not None:
                yield result

    return tiles.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(run, schema)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Runs of equal keys in sorted batches, each as a whole, as arrays by column."""
    held: list[dict[str, np.ndarray]] = []

    def whole() -> dict[str, np.ndarray]:
        return {name: np.concatenate([part[name] for part in held]) for name in held[0]} if len(held) > 1 else held[0]

    for batch in batches:
        if not batch.num_rows:
            continue
        columns = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        changes = np.zeros(batch.num_rows, bool)
        for key in keys:
            changes[1:] |= columns[key][1:] != columns[key][:-1]
        changes[0] = bool(held) and any(held[-1][key][-1] != columns[key][0] for key in keys)
        edges = [0, *np.flatnonzero(changes), batch.num_rows]
        for begin, end in zip(edges, edges[1:]):
            if changes[begin] and held:
                yield whole()
                held = []
            if end > begin:
                held.append({name: column[begin:end] for name, column in columns.items()})
    if held:
        yield whole()
