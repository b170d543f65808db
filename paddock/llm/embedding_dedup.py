"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random projection.
Vectors near a split go to both sides, so few close pairs are ever separated, and
trees are added until a pair at the threshold is missed in all of them less than
once in a million times.  Vectors are compared within leaves, and links are united.

Trees are built from a bounded sample; all vectors pass through them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.staging import staged

from .batches import arrow_schema, slices, to_batch
from .components import connected_components
from .groups import compare_in_groups

#: Numbers in the sample of vectors that trees are built from.
SAMPLE_NUMBERS = 2_000_000
#: Vectors in a leaf, about.
LEAF_ROWS = 1000
MISSED_PAIRS = 1e-6
MOST_TREES = 64


@dataclass
class Tree:
    """Splits by node, children of n being 2n and 2n + 1; NaN marks leaves."""

    directions: np.ndarray
    splits: np.ndarray
    margin: float
    keeps: float  # chance that a pair at the threshold stays together

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the leaves they reach, as two arrays; a row may reach several."""
        rows, nodes = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
        done = []
        for direction in self.directions:
            split = self.splits[nodes]
            ends = np.isnan(split)
            done.append((rows[ends], nodes[ends]))
            rows, nodes, split = rows[~ends], nodes[~ends], split[~ends]
            place = (vectors @ direction)[rows] - split
            low, high = place <= self.margin, place >= -self.margin
            rows = np.concatenate((rows[low], rows[high]))
            nodes = np.concatenate((2 * nodes[low], 2 * nodes[high] + 1))
        done.append((rows, nodes))
        return tuple(map(np.concatenate, zip(*done)))


def grow_tree(sample: np.ndarray, share: float, cosine: float, random: np.random.Generator) -> Tree:
    """A tree over unit vectors of which ``sample`` is a share."""
    width = sample.shape[1]
    # Projections of a pair at the threshold differ by a normal variable of this deviation.
    deviation = math.sqrt((2 - 2 * cosine) / width)
    margin = 0.625 * deviation
    excess = 2 * deviation * (math.exp(-1.25 ** 2 / 2) / math.sqrt(2 * math.pi)
                              - 1.25 * math.erfc(1.25 / math.sqrt(2)) / 2)
    levels = max(0, math.ceil(1.5 * math.log2(max(len(sample) / share / LEAF_ROWS, 1))))
    levels = min(levels, 20)
    directions = random.normal(size=(levels, width))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    splits = np.full(2 << levels, np.nan)
    keeps, nodes = 1.0, {1: np.arange(len(sample))}
    for direction in directions:
        below, risk = {}, 0.0
        for node, rows in nodes.items():
            if len(rows) <= max(LEAF_ROWS * share, 16):
                continue
            place = sample[rows] @ direction
            split = np.median(place)
            low, high = place <= split + margin, place >= split - margin
            if float(low.sum()) ** 2 + float(high.sum()) ** 2 >= float(len(rows)) ** 2:
                continue  # too close together: comparing both sides would take more than comparing all at once
            splits[node] = split
            risk = max(risk, excess * np.mean(np.abs(place - split) <= 2 * margin) / (4 * margin))
            below |= {2 * node: rows[low], 2 * node + 1: rows[high]}
        keeps *= 1 - min(risk, 1)
        nodes = below
    return Tree(directions, splits, margin, keeps)


def grow_forest(sample: np.ndarray, share: float, cosine: float, seed: int = 0) -> list[Tree]:
    """Trees that together miss few enough pairs, or one without splits, where all vectors meet."""
    random, trees, missed = np.random.default_rng(seed), [], 1.0
    while missed > MISSED_PAIRS and len(trees) < MOST_TREES:
        trees.append(grow_tree(sample, share, cosine, random))
        missed *= 1 - trees[-1].keeps
    if missed > MISSED_PAIRS:
        return [Tree(np.zeros((0, sample.shape[1])), np.full(2, np.nan), 0.0, 1.0)]
    return trees


def unit_vectors(column) -> np.ndarray:
    """Arrow lists or an array of arrays as rows of length 1, in double precision."""
    rows = np.stack(column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column).astype(float)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def links_in_leaf(columns: dict[str, np.ndarray], cosine: float, schema: pa.Schema) -> pa.RecordBatch | None:
    """Link vectors of a leaf, or across two blocks of it.

    Returns for each linked vector the smallest vector it connects to here and the
    number of vectors it links with.  A pair that meets in several leaves counts in
    the first.
    """
    vectors = unit_vectors(columns["embedding"])
    linked = vectors @ vectors.T >= cosine
    np.fill_diagonal(linked, False)
    block = columns["block"]
    if (block != block[0]).any():
        linked &= block[:, None] != block
    some = np.flatnonzero(linked.any(1))
    if not len(some):
        return None
    linked, ids = linked[np.ix_(some, some)], columns["vec_id"][some]

    root = ids
    while True:
        nearer = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(1))
        if (nearer == root).all():
            break
        root = nearer

    leaves = columns["leaves"][some]
    rows = np.repeat(np.arange(len(some)), [*map(len, leaves)])
    leaves = np.concatenate(leaves)
    earlier = leaves < columns["leaf"][0]
    if earlier.any():
        names, places = np.unique(leaves[earlier], return_inverse=True)
        reaches = np.zeros((len(some), len(names)), np.float32)
        reaches[rows[earlier], places] = 1
        linked &= reaches @ reaches.T == 0
    return pa.RecordBatch.from_arrays([*map(pa.array, (ids, root, linked @ columns["copies"][some]))], schema=schema)


def link_embeddings(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group them.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns a row per input row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest vec_id reachable by links, itself included) and ``kept`` (the vector
    is that one).  Embeddings that are null, empty, zero or hold null or non-finite
    numbers link with nothing, nor do rows without vec_id.  Missing last numbers of
    a shorter vector count as 0.  Equal vectors are one in all comparisons.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).withColumn(
        "usable", F.expr("coalesce(vec_id IS NOT NULL AND exists(embedding, x -> x <> 0) AND"
                         " forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity')), false)"))
    alone = rows.where("NOT usable").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
        F.lit(True).alias("kept"))
    usable = rows.where("usable").drop("usable")
    width = usable.agg(F.max(F.size("embedding"))).first()[0]
    if width is None:
        return alone
    padded = F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding")))
    usable = usable.withColumn("embedding", padded)
    classes = staged(
        usable.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")),
        "distinct-vectors")

    share = min(1.0, SAMPLE_NUMBERS / width / classes.count())
    sample = classes.where(F.pmod(F.xxhash64("first_id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = unit_vectors([row.embedding for row in sample.select("embedding").collect()] or [[1.0] * width])
    forest = vectors.sparkSession.sparkContext.broadcast(grow_forest(sample, share, cosine))

    schema = "vec_id long, copies long, embedding array<double>, leaves array<long>"
    out_schema = arrow_schema(schema)

    def route(batches):
        for batch in slices(batches, 2000):
            units = unit_vectors(batch.column(2))
            found = [tree.leaves(units) for tree in forest.value]
            rows = np.concatenate([rows for rows, _ in found])
            leaves = np.concatenate([nodes + (n << 40) for n, (_, nodes) in enumerate(found)])
            order = np.argsort(rows, kind="stable")
            leaves = np.split(leaves[order], np.searchsorted(rows[order], np.arange(1, batch.num_rows)))
            yield to_batch(zip(*(column.to_pylist() for column in batch.columns), leaves), out_schema)

    routed = classes.select("first_id", "copies", "embedding").mapInArrow(route, schema).withColumn(
        "leaf", F.explode("leaves"))
    schema = "vec_id long, root long, links long"
    compare = partial(links_in_leaf, cosine=cosine, schema=arrow_schema(schema))
    links = staged(compare_in_groups(routed, "leaf", "vec_id", compare, schema), "embedding-links")
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))

    known = (
        usable.join(classes, "embedding").select("vec_id", "first_id", "copies")
        .join(counts.withColumnRenamed("vec_id", "first_id"), "first_id", "left")
        .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "first_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
    return known.unionByName(alone)


def embedding_copies(spark, folder: str) -> DataFrame:
    """Links and groups of all embeddings by cosine."""
    return link_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))
