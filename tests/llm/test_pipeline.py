"""The corpus pipeline on a small folder of tables.  All texts are made up for these tests."""

from collections import Counter

import numpy as np
import pytest

pytest.importorskip("corpus_pipeline")
import corpus_pipeline as pipeline  # noqa: E402

COLUMNS = "doc_id long, text string, source string, kept boolean, copies long"


def table(spark, rows):
    return spark.createDataFrame([(doc_id, text, source, None, 7) for doc_id, text, source in rows], COLUMNS)


def ids(rows):
    return sorted((r.doc_id for r in rows.select("doc_id").collect()), key=str)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Sensible documents, shouted junk, and exact and near copies of the first document."""
    random = np.random.default_rng(5)
    prose = lambda: " ".join(f"w{n}" for n in random.integers(0, 5000, 60)) + "."
    rows = [(n, prose() if n % 4 else "BUY NOW!!! $$$ " * 12 + f"#{n}", "ab"[n % 2]) for n in range(400)]
    first = rows[1][1]
    rows += [(500, first, "a"), (501, first + " End.", "b"), (502, None, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    table(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(n, int(n % 4 > 0)) for n in range(400)], "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet")
    return path


def test_stages_keep_clean_documents(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    clean = {n for n in range(400) if n % 4}
    good = pipeline.good_documents(spark, documents, folder)
    assert clean | {500, 501} <= {*ids(good)} and not {*ids(good)} & {*range(0, 400, 4)}
    distinct = pipeline.distinct_documents(spark, good, folder)
    assert {*ids(good)} - {*ids(distinct)} == {1}  # 500 has the same text
    dissimilar = pipeline.dissimilar_documents(spark, distinct, folder)
    assert {*ids(distinct)} - {*ids(dissimilar)} == {501}
    for stage in (good, distinct, dissimilar, pipeline.mixed_documents(spark, dissimilar, folder)):
        assert stage.schema == documents.schema


def test_all_stages_pack_what_is_left(spark, folder):
    packed = pipeline.run(spark, folder).collect()
    assert packed and not {r.doc_id for r in packed} & {*range(0, 400, 4), 1, 501}
    room = Counter()
    for r in packed:
        room[r.sequence_id] += r.length
    assert max(room.values()) <= 2048


def test_repeated_rows_and_missing_ids(spark, folder):
    rows = table(spark, [(1, "one", "a"), (1, "one", "a"), (1, "two", "a"), (2, "two", "a"), (None, "two", None),
                         (None, "lone", None), (None, "lone", None), (3, None, "a"), (3, "", "a")])
    kept = pipeline.distinct_documents(spark, rows, folder)
    assert Counter((r.doc_id, r.text or "") for r in kept.collect()) == Counter(
        [(1, "one"), (2, "two"), (None, "lone"), (3, "")])
    assert ids(pipeline.dissimilar_documents(spark, kept, folder)) == [1, 2, 3, None]
    twice = table(spark, [(1, "one two", "a"), (1, "one two", "a"), (None, "three", "a")])
    assert max(Counter(ids(pipeline.mixed_documents(spark, twice, folder))).values()) <= 6


def test_empty_tables_pass_every_stage(spark, folder):
    documents = table(spark, [])
    for _, stage in pipeline.STAGES:
        assert stage(spark, documents, folder).count() == 0
