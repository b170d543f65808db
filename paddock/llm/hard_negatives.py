"""Mine hard negatives for contrastive training by the threshold algorithm.

Rows are dealt into blocks.  A block lists its rows sorted by every component.  For an
anchor the lists are read together from the end that its component's sign makes best,
and each row met is scored in full.  No row further down can score more than the entries
now reached would together, so reading stops once that threshold is below what every
window of scores still needs.  The best rows of all blocks are then ranked.

Anchors, not rows, are sent to all blocks, in parts that fit in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.staging import staged

from .batches import arrow_schema, slices, to_batch

#: Rows in a block, about; smaller ones while the cluster has cores to spare.
BLOCK_ROWS = 50_000
SMALLEST_BLOCK = 2_000
#: Entries of each list that are read first; every further part is twice as long.
FIRST_ENTRIES = 32


class SortedLists:
    """Rows of a block, sorted by every component; ties in a ranking go to the smaller id."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, units: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.labels, self.units = ids[order], labels[order], units[order]
        self.order = np.argsort(self.units, axis=0, kind="stable").astype(np.int32)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]],
             count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window of scores, the ``count`` best allowed rows in it: their places and scores."""
        rows = len(self.ids)
        anchor = np.concatenate((anchor, np.zeros(self.units.shape[1], anchor.dtype)))[:self.units.shape[1]]
        high, low = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        found = [(np.zeros(0, np.int64), np.zeros(0, anchor.dtype))] * len(windows)
        seen = np.zeros(rows, bool)
        start, stop = 0, min(FIRST_ENTRIES, rows)
        while True:
            met = np.zeros(rows, bool)
            if stop == rows:
                met[:] = True
            met[self.order[rows - stop:rows - start, high]] = True
            met[self.order[start:stop, low]] = True
            new = np.flatnonzero(met & ~seen & allowed)
            seen |= met
            scores = self.units[new] @ anchor
            found = [self.keep(*old, new, scores, *window, count) for old, window in zip(found, windows)]
            threshold = (self.units[self.order[rows - stop, high], high] @ anchor[high]
                         + self.units[self.order[stop - 1, low], low] @ anchor[low])
            if stop == rows or all(threshold < (scores[-1] if len(scores) == count else window[0])
                                   for (_, scores), window in zip(found, windows)):
                return found
            start, stop = stop, min(3 * stop, rows)

    @staticmethod
    def keep(places, old_scores, new, scores, least, most, count):
        inside = (scores >= least) & (scores <= most)
        places = np.concatenate((places, new[inside]))
        scores = np.concatenate((old_scores, scores[inside]))
        order = np.lexsort((places, -scores))[:count]
        return places[order], scores[order]


def whole_numbers(column: pa.Array, scale: float) -> np.ndarray:
    """Vectors times ``scale``, rounded down, as a matrix whose products are exact.

    Doubles hold them if products of two rows stay below 2**53; otherwise Python's
    integers do.  Missing last numbers of a shorter vector count as 0.
    """
    vectors = column.to_numpy(zero_copy_only=False)
    units = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, vector in zip(units, vectors):
        row[:len(vector)] = vector
    units = np.floor(units * scale)
    if units.size and np.abs(units).max() ** 2 * units.shape[1] >= 2 ** 53:
        return np.array([[*map(int, row)] for row in units.tolist()], object)
    return units


def search_block(batches: Iterator[pa.RecordBatch], scale: float, same_label: bool,
                 bounds: tuple[int, int] | None, count: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Search a block, whose rows come first, for every anchor that follows.

    ``bounds`` limit scores to percentages of each positive's score.
    """
    rows, lists = [], None
    for batch in slices(batches, 500):
        is_anchor = batch.column("is_anchor").to_numpy(zero_copy_only=False)
        if not is_anchor.all():
            rows.append(batch.filter(pa.array(~is_anchor)))
        batch = batch.filter(pa.array(is_anchor))
        if not batch.num_rows or not rows:
            continue
        if lists is None:
            whole = pa.Table.from_batches(rows).combine_chunks()
            lists = SortedLists(whole["vec_id"].to_numpy(), whole["label"].to_numpy(),
                                whole_numbers(whole["embedding"].combine_chunks(), scale))
        found = []
        anchors = whole_numbers(batch.column("embedding"), scale)
        if lists.units.dtype == object:
            anchors = anchors.astype(object)
        for anchor_id, label, positives, units in zip(
                *(batch.column(name).to_pylist() for name in ("vec_id", "label", "positives")), anchors):
            allowed = lists.labels == label if same_label else lists.labels != label
            allowed &= lists.ids != anchor_id
            windows = [(-math.inf, math.inf)] if bounds is None else [
                (-(-bounds[0] * positive["score"] // 100), bounds[1] * positive["score"] // 100) for positive in positives]
            for positive, (places, scores) in zip(positives or [{"vec_id": None, "score": None}],
                                                  lists.best(units, allowed, windows, count)):
                found += [(anchor_id, positive["vec_id"], positive["score"], int(vec_id), int(score))
                          for vec_id, score in zip(lists.ids[places], scores)]
        yield to_batch(found, schema)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, scale: float = 256, positives: int = 5,
                        negatives: int = 10, bounds: tuple[int, int] = (30, 90)) -> DataFrame:
    """Rows of another label that are nearly as close to an anchor as its positives are.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` tells which
    rows to search for.  Components count times ``scale``, rounded down, so scores are
    whole numbers: the inner products with the anchor, higher ones first, then smaller
    ids.  An anchor's positives are its best ``positives`` other rows of its label.  For
    each, the result holds the best ``negatives`` rows of other labels whose score is
    between the two percentages ``bounds`` of the positive's: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows without vec_id, label or embedding, or with a null or non-finite component, take
    no part.  Of rows that repeat a vec_id, the one with the least label and embedding
    counts.  Scores must fit a long.
    """
    spark = vectors.sparkSession
    rows = staged(
        vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
        .where("vec_id IS NOT NULL AND label IS NOT NULL"
               " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))")
        .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"),
        "labelled-vectors")
    count = rows.count()
    blocks = max(1, math.ceil(count / BLOCK_ROWS),
                 min(spark.sparkContext.defaultParallelism, count // SMALLEST_BLOCK))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    found = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    none = F.lit(None).cast("array<struct<vec_id: long, score: long>>").alias("positives")
    candidates = rows.select(block.alias("block"), F.lit(False).alias("is_anchor"), "*", none)

    def search(anchors: DataFrame, same_label: bool, bounds: tuple[int, int] | None, count: int) -> DataFrame:
        everywhere = anchors.select(
            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("is_anchor"), "*")
        run = partial(search_block, scale=scale, same_label=same_label, bounds=bounds, count=count,
                      schema=arrow_schema(found))
        best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return (
            candidates.unionByName(everywhere).repartitionById(blocks, F.col("block"))
            .sortWithinPartitions("is_anchor").mapInArrow(run, found)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count))

    anchors = rows.where(is_anchor)
    closest = staged(
        search(anchors.select("*", none), True, None, positives).groupBy("anchor_id")
        .agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")), "positives")
    anchors = anchors.join(closest, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    return search(anchors, False, bounds, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
