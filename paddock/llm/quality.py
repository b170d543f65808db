"""Document quality from statistics of the text.

Random Fourier features approximate a Gaussian kernel over the statistics.  Ridge
scores come from normal equations that partitions sum.  The sums are kept by fold, so
each labelled row also gets a score from the other folds alone; isotonic regression on
those turns scores into probabilities.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.staging import staged

from .batches import arrow_schema, slices, to_batch

#: Random Fourier features.
FOURIER = 256
#: Labelled rows a model is fitted on at most, chosen by a hash.
FIT_ROWS = 400_000
#: Parts of the labelled rows; each is scored by what the others teach.
FOLDS = 4
#: Steps of the scores that isotonic regression sees.
STEPS = 1000
#: Probability of good quality from which a document is kept.
KEEP_FROM = 0.3

SYMBOLS = "".join(set(string.punctuation) - set(".,'-")).encode()


def text_statistics(text: bytes) -> list[float]:
    """Length, words and kinds of characters of a UTF-8 text; all 0 if it is empty."""
    words = text.split()
    if not words:
        return [0.0] * 9
    share = lambda characters: 1 - len(text.translate(None, characters)) / len(text)
    lines = text.split(b"\n")
    return [
        np.log1p(len(words)),
        np.log1p(len(text) / len(words)),
        len(set(words)) / len(words) ** 0.9,
        sum(map(bytes.__eq__, words, words[1:])) / len(words),
        share(SYMBOLS),
        share(b".,"),
        share(string.digits.encode()),
        share(string.ascii_uppercase.encode()),
        len(set(lines)) / len(lines),
    ]


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every whole ``text``; null counts as empty."""
    schema = "doc_id long, statistics array<double>"
    out_schema = arrow_schema(schema)

    def run(batches):
        for batch in slices(batches, 1000):
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            yield to_batch([*zip(batch.column(0).to_pylist(), map(text_statistics, texts))], out_schema)

    return documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)


def isotonic(scores: np.ndarray, rows: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Shares of good rows that never fall as the score rises, pooling neighbours that do."""
    pools: list[list[float]] = []
    for n, g in zip(rows, good):
        pools.append([n, g, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(steps), g / n) for n, g, steps in pools])


def matrix(column) -> np.ndarray:
    """Rows of an Arrow list column of equal lengths."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class QualityModel:
    """Scores statistics of documents; ``constant`` is used where there was nothing to learn from."""

    mean: np.ndarray | None = None
    scale: np.ndarray | None = None
    directions: np.ndarray | None = None
    phases: np.ndarray | None = None
    weights: np.ndarray | None = None
    steps: np.ndarray | None = None
    chances: np.ndarray | None = None
    constant: float = 0.5

    def fourier(self, statistics: np.ndarray) -> np.ndarray:
        standard = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(standard @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack((waves, np.ones(len(waves))))

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.fourier(statistics) @ self.weights

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        if self.chances is None:
            return np.full(len(statistics), self.constant)
        return np.interp(self.raw(statistics), self.steps, self.chances)

    def score(self, statistics: DataFrame) -> DataFrame:
        """``doc_id`` and ``score``, the probability of good quality, for every row of statistics."""
        schema = "doc_id long, score double"
        out_schema = arrow_schema(schema)

        def run(batches):
            for batch in slices(batches, 10_000):
                scores = self.probability(matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], schema=out_schema)

        return statistics.select("doc_id", "statistics").mapInArrow(run, schema)


def fit_quality(labelled: DataFrame, ridge: float = 1e-3, width: float = 3.0, seed: int = 0) -> QualityModel:
    """Learn from ``statistics`` and ``quality`` (1 good, 0 bad); rows with a null quality are left out.

    Folds and the sample of FIT_ROWS come from a hash that also takes ``doc_id``, so copies
    of a text spread over all folds.
    """
    known = labelled.where("quality IS NOT NULL").select(
        "statistics", F.col("quality").cast("double").alias("quality"),
        F.pmod(F.xxhash64("doc_id", "statistics"), F.lit(1 << 20)).alias("draw"))
    size = known.count()
    known = staged(
        known.where(F.col("draw") < (1 << 20) * min(1.0, FIT_ROWS / max(size, 1)))
        .select("statistics", "quality", (F.col("draw") % FOLDS).alias("fold")), "labelled-statistics")
    columns = len(text_statistics(b""))
    moments = known.agg(
        F.avg("quality"), *(f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(columns))
    ).first()
    if moments[0] is None or moments[0] in (0, 1):
        return QualityModel(constant=0.5 if moments[0] is None else moments[0])

    random = np.random.default_rng(seed)
    model = QualityModel(
        mean=np.array(moments[1:columns + 1]),
        scale=np.maximum(np.array(moments[columns + 1:]), 1e-6),
        directions=random.normal(size=(columns, FOURIER)) / width,
        phases=random.uniform(0, 2 * np.pi, FOURIER))

    def sums(batches):
        total = np.zeros((FOLDS, FOURIER + 1, FOURIER + 2))
        for batch in slices(batches, 10_000):
            waves, target, fold = model.fourier(matrix(batch.column(0))), *map(np.asarray, batch.columns[1:])
            for n in range(FOLDS):
                part = waves[fold == n]
                total[n] += part.T @ np.column_stack((part, target[fold == n]))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def solve(total):
        return np.linalg.solve(
            total[:, :-1] + ridge * max(total[-1, -2], 1) / FOURIER * np.eye(FOURIER + 1), total[:, -1])

    parts = known.coalesce(8).mapInArrow(sums, "sums binary").collect()
    folds = sum(np.frombuffer(part.sums).reshape(FOLDS, FOURIER + 1, FOURIER + 2) for part in parts)
    model.weights = solve(folds.sum(0))
    others = np.array([solve(folds.sum(0) - fold) for fold in folds])

    def raw(batches):
        for batch in slices(batches, 10_000):
            scores = (model.fourier(matrix(batch.column(0))) * others[np.asarray(batch.column(2))]).sum(1)
            steps = np.floor(np.clip(scores, -0.5, 1.5) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), batch.column(1)], ["step", "quality"])

    steps = sorted(
        known.mapInArrow(raw, "step long, quality double")
        .groupBy("step").agg(F.count("*").alias("n"), F.sum("quality").alias("good")).collect())
    at, n, good = map(np.array, zip(*steps))
    model.steps, model.chances = (at + 0.5) / STEPS, isotonic(at, n, good)
    return model


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: a fifth, chosen by a checksum of doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_quality(documents: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """Score every whole text of ``documents`` for quality as ``labels`` mark it.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality``.  Returns a row per document: ``doc_id``, ``held_out``, ``score``
    from 0 to 1 and ``predicted`` (1 from ``keep_from`` on).  Without labels to
    learn from, or if all agree, every score is their mean, or 0.5.
    """
    statistics = staged(document_statistics(documents), "text-statistics")
    learned = labels.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").cast("long"), "quality")
    model = fit_quality(statistics.join(learned, "doc_id"))
    return model.score(statistics).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= keep_from).cast("int").alias("predicted"))


def document_quality(spark, folder: str) -> DataFrame:
    """Quality score and decision for every document."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/labels.parquet"))
