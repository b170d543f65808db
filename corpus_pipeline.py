"""A training corpus from raw documents, in five stages.

Documents of bad quality go, then exact copies, then near copies; the rest is mixed
by source and packed into sequences.  Each stage takes the documents that the one
before it kept, as a written table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import exact_dedup, near_dedup, packing, quality, source_mix
from paddock.staging import staged


def without(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Documents but for those whose every decision is not to keep them.

    Rows that repeat a doc_id stay or go together; rows without one stay.
    """
    dropped = decisions.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("NOT kept")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = quality.score_quality(documents, labels)
    return without(documents, scores.select("doc_id", (F.col("predicted") == 1).alias("kept")))


def distinct_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each text, also where rows repeat a doc_id or have none."""
    marks = exact_dedup.mark_exact_copies(documents).groupBy("doc_id", "text_sha256").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows"))
    text = exact_dedup.as_text(documents["text"])
    is_marked = lambda marked: documents["doc_id"].eqNullSafe(marked["doc_id"]) & (
        F.sha2(text, 256) == marked["text_sha256"])
    dropped = marks.where("NOT kept")
    repeated = staged(marks.where("kept AND rows > 1"), "repeated-rows")
    once = documents.join(dropped, is_marked(dropped), "left_anti").join(repeated, is_marked(repeated), "left_anti")
    again = documents.join(repeated, is_marked(repeated), "left_semi").withColumn("text", text)
    return once.unionByName(again.dropDuplicates(["doc_id", "text"]))


def dissimilar_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return without(documents, near_dedup.link_near_copies(documents))


def mixed_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix of sources takes it.

    Rows that repeat a doc_id, or have none, are taken as often as the most taken of them.
    """
    mix = source_mix.mix_sources(documents).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    return documents.join(mix, documents["doc_id"].eqNullSafe(mix["doc_id"])).select(
        *(documents[name] for name in documents.columns),
        F.explode(F.sequence(F.lit(1), mix["copies"])).alias("copy of document")).drop("copy of document")


def packed_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The tokens of every document and their places in training sequences."""
    return packing.pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", dissimilar_documents),
    ("source mix", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder that also holds ``labels``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = staged(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
