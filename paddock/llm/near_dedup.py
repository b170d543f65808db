"""Near-duplicate documents by MinHash bands, odd sketches and exact verification.

Documents are sets of word shingles.  MinHash bands propose candidates; an odd
sketch, a bitmap of the parities of the same MinHash samples, rules out pairs that
differ in too many bits; the full sets decide.

Equal sets are one row from the start.  Large groups of similar documents are not
paired in full: each document is compared with the best of a few hubs, then with the
closest document of another component, which joins most groups; then only pairs
across the components found so far are compared, the largest of them staying in place.
Every pair of a band is thus either
connected, ruled out by its sketches, or verified.  A second bitmap, of the parities
of the full set, rules out most pairs just under the threshold.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.staging import staged

from .batches import arrow_schema, slices, to_batch, tuples
from .components import connected_components
from .groups import compare_in_groups

#: A pair of similarity 0.8 shares none of 32 bands of 4 samples once in 20 million times.
BANDS, BAND_SAMPLES = 32, 4
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_WORDS = 8  # of 64 bits
PARITY_WORDS = 16

_random = np.random.default_rng(0)
FACTORS = _random.integers(1, 1 << 32, SAMPLES, dtype=np.uint32) | np.uint32(1)
OFFSETS = _random.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with every bit depending on all others."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; of the whole text if it has fewer.

    Words are separated by ASCII white space, and A to Z count as lower case.
    """
    hashes = [*map(xxhash.xxh3_64_intdigest, text.lower().split())]
    if not hashes:
        return np.array([], np.uint64)
    runs = max(len(hashes) - words + 1, 1)
    hashes = np.array(hashes, np.uint64)
    found = np.full(runs, min(len(hashes), words), np.uint64)
    for start in range(min(words, len(hashes))):
        found = mixed(found) + hashes[start:start + runs]
    return np.unique(mixed(found))


def minhashes(found: np.ndarray) -> np.ndarray:
    values = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 4096):
        least = np.minimum(least, (values[start:start + 4096, None] * FACTORS + OFFSETS).min(0))
    return least


def bands_and_sketches(samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketches of rows of MinHash samples."""
    numbered = mixed(samples.astype(np.uint64) << np.uint64(8) | np.arange(SAMPLES, dtype=np.uint64))
    bands = numbered.reshape(-1, BANDS, BAND_SAMPLES)
    keys = reduce(lambda key, column: mixed(key) + column, np.moveaxis(bands, 2, 0))
    sketches = np.zeros((len(samples), SKETCH_WORDS), np.uint64)
    rows = np.arange(len(samples))
    for column in numbered.T:
        bit = column % np.uint64(64 * SKETCH_WORDS)
        sketches[rows, (bit >> np.uint64(6)).astype(int)] ^= np.uint64(1) << (bit & np.uint64(63))
    return keys.view(np.int64), sketches.view(np.int64)


def parities(found: np.ndarray) -> list[int]:
    """A bitmap of the whole set: which bits an odd number of its shingles falls on.

    Two bitmaps differ in no more bits than their sets differ in shingles.
    """
    odd = np.bincount((found % np.uint64(64 * PARITY_WORDS)).astype(int), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def most_bits_apart(similarity: float) -> int:
    """Sketch bits in which a pair of this similarity differs at most, but for less than one in a million."""
    bits = 64 * SKETCH_WORDS
    places = np.arange(bits + 1) / bits
    apart = np.eye(1, bits + 1)[0]  # chance of each number of bits, given how many samples differ
    chances = np.zeros(bits + 1)
    for differing in range(SAMPLES + 1):
        chances += apart * (math.comb(SAMPLES, differing) * (1 - similarity) ** differing
                            * similarity ** (SAMPLES - differing))
        for _ in range(2):  # a differing sample flips a bit in each of the two sketches
            more, fewer = apart * (1 - places), apart * places
            apart = np.append(0, more[:-1]) + np.append(fewer[1:], 0)
    return int(np.argmax(chances[::-1].cumsum()[::-1] < 1e-6)) - 1


def document_signatures(documents: DataFrame, words: int) -> DataFrame:
    schema = ("doc_id long, n_shingles long, set_key binary, parities array<long>, "
              "bands array<long>, sketch array<long>")
    out_schema = arrow_schema(schema)

    def run(batches):
        for batch in slices(batches, 1000):
            samples, rows = np.zeros((batch.num_rows, SAMPLES), np.uint32), []
            for n, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                found = shingles(text, words)
                samples[n] = minhashes(found)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), parities(found)))
            yield to_batch([(doc_id, *row, keys, sketch) for doc_id, row, keys, sketch in zip(
                batch.column(0).to_pylist(), rows, *bands_and_sketches(samples))], out_schema)

    return documents.mapInArrow(run, schema)


def shingle_sets(documents: DataFrame, words: int) -> DataFrame:
    schema = "doc_id long, shingles binary"
    out_schema = arrow_schema(schema)

    def run(batches):
        for batch in slices(batches, 1000):
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            yield to_batch([(doc_id, shingles(text, words).tobytes())
                            for doc_id, text in zip(batch.column(0).to_pylist(), texts)], out_schema)

    return documents.mapInArrow(run, schema)


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    schema = "a long, b long"
    out_schema = arrow_schema(schema)

    def similar(one: bytes, two: bytes) -> bool:
        one, two = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
        if 100 * min(len(one), len(two)) < percent * max(len(one), len(two)):
            return False
        common = len(np.intersect1d(one, two, assume_unique=True))
        return 100 * common >= percent * (len(one) + len(two) - common)

    def run(batches):
        for batch in slices(batches, 1000):
            yield to_batch([(a, b) for a, b, one, two in tuples(batch) if similar(one, two)], out_schema)

    one, two = (sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"shingles_{name}")) for name in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "shingles_a", "shingles_b").mapInArrow(run, schema)


def across_components(columns: dict[str, np.ndarray], most: int, percent: int, nearest: bool,
                      schema: pa.Schema) -> pa.RecordBatch | None:
    """Pairs of two blocks in different components whose sketches are close enough.

    Pairs whose sets surely differ too much, by their parities, are left out.  With
    ``nearest`` each document is paired only with the one closest to it.
    """
    ids, component, block = (columns[name] for name in ("doc_id", "component", "block"))
    sketches = np.stack(columns["sketch"]).view(np.uint64)
    bitmaps, sizes = np.stack(columns["parities"]).view(np.uint64), columns["n_shingles"]
    split = (block != block[0]).any()
    pairs = []
    for start in range(0, len(ids), 64):
        part = slice(start, start + 64)
        apart = np.bitwise_count(sketches[part, None] ^ sketches).sum(2, dtype=np.int64)
        close = (apart <= most) & (component[part, None] != component)
        if split:
            close &= block[part, None] != block
        a, b = np.nonzero(close)
        differ = np.bitwise_count(bitmaps[a + start] ^ bitmaps[b]).sum(1, dtype=np.int64)
        close[a, b] = differ * (100 + percent) <= (sizes[a + start] + sizes[b]) * (100 - percent)
        if nearest:
            a = np.flatnonzero(close.any(1))
            b = np.where(close[a], apart[a], most + 1).argmin(1)
        else:
            a, b = np.nonzero(close & (ids[part, None] < ids))
        pairs += zip(ids[a + start].tolist(), ids[b].tolist(), apart[a, b].tolist())
    return to_batch(pairs, schema) if pairs else None


def closest(pairs: DataFrame) -> DataFrame:
    """For each ``a`` the pair with the fewest bits ``apart``."""
    return pairs.groupBy("a").agg(F.min(F.struct("apart", "b"))["b"].alias("b"))


def link_near_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are similar.

    ``documents`` has ``doc_id`` and ``text``.  Two documents are linked if their
    sets share at least ``percent`` of a hundred of their union.  Returns a row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id reachable
    by links, itself included) and ``kept`` (the document is that one).  Texts that
    are null or without words link with nothing; nor do rows with a null doc_id, which
    are kept.  Rows that repeat a doc_id count as one document.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    signatures = staged(document_signatures(texts, words), "signatures")
    classes = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"))
    distinct = staged(
        signatures.join(classes, "set_key").where("doc_id = first_id")
        .dropDuplicates(["doc_id", "set_key"])
        .select("doc_id", "n_shingles", "parities", "bands", "sketch"), "distinct-sets")

    members = distinct.select("doc_id", F.explode("bands").alias("band"))
    hubs = members.groupBy("band").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first <> last")
    members = staged(members.join(hubs, "band"), "shared-bands")
    candidates = members.select("doc_id").distinct()
    sets = staged(shingle_sets(texts.join(candidates, "doc_id"), words), "shingle-sets")

    most = most_bits_apart(percent / 100)
    sketch = lambda name: distinct.select(F.col("doc_id").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    apart = reduce(lambda a, b: a + b, (
        F.bit_count(F.col("sketch_a")[n].bitwiseXOR(F.col("sketch_b")[n])) for n in range(SKETCH_WORDS)))
    to_hubs = (
        members.select(F.col("doc_id").alias("a"), F.explode(F.array("first", "last")).alias("b"))
        .where("a <> b").distinct().join(sketch("a"), "a").join(sketch("b"), "b")
        .select("a", "b", apart.alias("apart")).where(F.col("apart") <= most)
    )
    links = staged(verified(closest(to_hubs), sets, percent), "hub-links")
    for nearest in (True, False):
        found = connected_components(links).withColumnRenamed("node", "doc_id")
        labelled = (
            members.select("band", "doc_id").join(found, "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id"))
            .join(distinct.drop("bands"), "doc_id")
        )
        schema = "a long, b long, apart long"
        compare = partial(across_components, most=most, percent=percent, nearest=nearest, schema=arrow_schema(schema))
        pairs = compare_in_groups(labelled, "band", "doc_id", compare, schema, label="component")
        pairs = closest(pairs) if nearest else pairs.select("a", "b").distinct()
        links = links.unionByName(staged(verified(pairs, sets, percent), "links"))
    components = connected_components(links)

    first = F.coalesce("component", "first_id", "doc_id")
    return (
        signatures.join(classes, "set_key", "left")
        .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), first).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_copies(spark, folder: str) -> DataFrame:
    """The group of near copies of every document, by shingles of four words."""
    return link_near_copies(spark.read.parquet(f"{folder}/documents.parquet"), words=4)
