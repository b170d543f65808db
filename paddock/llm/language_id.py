"""Language identification by rank-order profiles of character n-grams.

Each language is described by its most frequent n-grams in order.  A document's
own most frequent n-grams are compared with every profile: each n-gram adds the
difference of its two ranks, or the largest possible one if the profile lacks it.
The language with the smallest sum is predicted.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .batches import arrow_schema, slices, to_batch, tuples

#: n-grams in a profile.
PROFILE_SIZE = 400
#: Characters whose n-grams are counted at once.
PART_CHARS = 1 << 20
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """For every code point, its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        if chr(code).isalpha():
            lower = chr(code).lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the text's runs of one to three letters and word ends.

    Long texts are counted in parts of PART_CHARS, so memory hardly grows with them.
    """
    codes = letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), "<u4")]
    keep = codes != 32
    keep[1:] |= keep[:-1]  # the first space after each word stays
    codes = np.concatenate((codes[:1], codes[keep]))
    parts = [count_part(codes[start:start + PART_CHARS + 2].astype(np.uint64))
             for start in range(0, len(codes) - 1, PART_CHARS)]
    if len(parts) < 2:
        return parts[0] if parts else (np.array([], np.uint64), np.array([], np.int64))
    found, counts = map(np.concatenate, zip(*parts))
    found, places = np.unique(found, return_inverse=True)
    return found, np.bincount(places, counts).astype(np.int64)


def count_part(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that begin in a part; the two codes after it only end some."""
    pairs = codes[:-1] << np.uint64(21) | codes[1:]
    triples = pairs[:-1] << np.uint64(21) | codes[2:]
    single = codes[:PART_CHARS]
    return np.unique(np.concatenate((single[single != 32], pairs[:PART_CHARS], triples)), return_counts=True)


def most_frequent(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Codes of the most frequent n-grams, most frequent first, ties by code."""
    return codes[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


def learn_profiles(documents: DataFrame) -> dict[str, np.ndarray]:
    """Profiles of all languages from every row with ``text`` and ``lang``.

    n-grams are counted where the texts are and added up by Spark; the driver gets
    PROFILE_SIZE of them for each language.
    """
    schema = "lang string, ngram long, n long"
    out_schema = arrow_schema(schema)

    def count(batches):
        for batch in slices(batches, 1000):
            languages = np.array(batch.column(1).to_pylist(), object)
            rows = []
            for language in set(languages):
                texts = batch.column(0).filter(pa.array(languages == language)).to_pylist()
                codes, counts = ngrams(" ".join(texts))
                rows.append(pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(counts)],
                    schema=out_schema))
            yield from rows

    known = documents.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = known.mapInArrow(count, schema)
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    top = (counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE_SIZE))
    profiles: dict[str, list] = {}
    for row in sorted(top.select("lang", "rank", "ngram").collect()):
        profiles.setdefault(row.lang, []).append(row.ngram)
    return {language: np.array(codes, np.uint64) for language, codes in profiles.items()}


def identify_languages(documents: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Predict the language of every whole text.

    ``documents`` has ``doc_id`` and ``text``.  Returns a row per input row:
    ``doc_id``, ``lang_pred`` (``und`` for null texts and texts without letters,
    and if there are no profiles) and ``score`` from 0 to 1, the predicted
    language's share of all languages' closeness.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([profiles[name] for name in names] or [np.array([], np.uint64)]))
    ranks = np.full((len(names), len(known) + 1), PROFILE_SIZE, np.int32)
    for row, name in enumerate(names):
        ranks[row, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))
    ranks[:, -1] = -1

    def predict(text: str | None) -> tuple[str, float]:
        codes = most_frequent(*ngrams(text or ""))
        if not len(codes) or not names:
            return UNKNOWN, 0.0
        place = np.searchsorted(known, codes)
        found = known[np.minimum(place, len(known) - 1)] == codes
        own = np.arange(len(codes))[found]
        theirs = ranks[:, place[found]]
        apart = np.where(theirs < PROFILE_SIZE, np.abs(theirs - own), PROFILE_SIZE).sum(1)
        distance = (apart + PROFILE_SIZE * (~found).sum()) / (PROFILE_SIZE * len(codes))
        best = int(distance.argmin())
        close = 1 - distance
        return names[best], float(close[best] / close.sum()) if close.sum() > 0 else 0.0

    schema = "doc_id long, lang_pred string, score double"
    out_schema = arrow_schema(schema)

    def run(batches):
        for batch in slices(batches, 1000):
            yield to_batch([(doc_id, *predict(text)) for doc_id, text in tuples(batch)], out_schema)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """Documents that no profile is learned from: a quarter, chosen by a checksum of doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark, folder: str) -> DataFrame:
    """Predicted language of every document, with profiles from three quarters of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    profiles = learn_profiles(documents.where(~held_out(F.col("doc_id"))))
    return identify_languages(documents, profiles).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
