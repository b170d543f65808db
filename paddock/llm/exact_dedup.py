"""Exact duplicates by sorting whole texts.

Sampled splitters range-partition the texts, an external sort inside each
partition places equal texts next to each other, and neighbours are compared in
full.  Splitters are taken on the first characters and a hash of the whole text,
so the sample on the driver stays small however long the texts are, and texts
with a common opening still spread over many partitions.

A text with very many copies is split into parts that sort independently; each
part keeps its best row, and one row per part settles the group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.staging import staged

#: Characters of a text that take part in choosing splitters.
SPLITTER_CHARS = 32
#: Copies that one part of a group holds, about.
PART_ROWS = 1000
#: In a very large table, a part holds up to this fraction of all rows instead.  Fewer
#: texts than its inverse can have more copies, so those to be split fit in a broadcast.
PART_SHARE = 1e-5


def as_text(text: Column) -> Column:
    """The text itself; null counts as empty."""
    return F.coalesce(text, F.lit(""))


def mark_exact_copies(documents: DataFrame, normalise=as_text, keep: str = "largest") -> DataFrame:
    """Find rows of equal text and choose the one that stays.

    ``documents`` has ``doc_id`` and ``text``.  ``normalise`` maps the text
    column to what is compared; ``keep`` is ``largest`` or ``smallest`` doc_id.
    Returns a row per input row: ``doc_id``, ``keep_id`` (the row of the group
    that stays), ``group_size``, ``kept``, ``text_sha256`` (of the normalised
    text).  A null doc_id stays only if its group has no other; of rows that
    repeat a doc_id and a text, exactly one is kept.
    """
    part_rows = max(PART_ROWS, math.ceil(documents.count() * PART_SHARE))
    rows = documents.select("doc_id", normalise(F.col("text")).alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    frequent = (
        rows.groupBy("text_hash").agg(F.count("*").alias("copies"))
        .where(F.col("copies") > part_rows)
        .select("text_hash", F.ceil(F.col("copies") / part_rows).alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    keyed = (
        rows.join(F.broadcast(frequent), "text_hash", "left")
        .withColumn("opening", F.substring("text", 1, SPLITTER_CHARS))
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), parts))
        .withColumn("split", parts > 1)
    )
    ranged = keyed.repartitionByRange("opening", "text_hash", "part")

    best_first = F.desc_nulls_last("doc_id") if keep == "largest" else F.asc_nulls_last("doc_id")
    equals = Window.partitionBy("opening", "text_hash", "part", "text")
    marked = staged(
        ranged.select(
            "doc_id",
            "split",
            F.sha2("text", 256).alias("text_sha256"),
            F.row_number().over(equals.orderBy(best_first)).alias("place"),
            F.first("doc_id").over(equals.orderBy(best_first)).alias("part_keep"),
            F.count("*").over(equals).alias("part_size"),
        ),
        "exact-copies",
    )

    best = F.max if keep == "largest" else F.min
    groups = (
        marked.where("split AND place = 1").groupBy("text_sha256")
        .agg(best("part_keep").alias("group_keep"), F.sum("part_size").alias("rows"))
    )
    keep_id = F.when(F.col("split"), F.col("group_keep")).otherwise(F.col("part_keep"))
    return marked.join(F.broadcast(groups), "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("rows", "part_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )


def exact_copies(spark, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays: the one with the largest doc_id."""
    return mark_exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))
