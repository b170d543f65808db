"""Align the tokens of two tokenizers over the same text, by the bytes they cover.

Both tokenizations of a text are arrays of byte ends.  Mostly they run one to one for
a while: then the ends are equal at a constant shift between the two indexes.
Comparing ever longer parts of the arrays at the current shift jumps such stretches.
Where the ends part, the shorter token's side moves on until both meet again, which
gives the new shift.

Tokens that overlap are linked.  How often two ids are linked is counted over the whole
corpus; the most frequent pairs, a bounded number, are sent to all tasks, and documents
with rarer ones meet their counts in a join.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.staging import staged

from .batches import arrow_schema, slices, to_batch
from .byte_tokens import byte_tokenizer

#: Bytes of text that are aligned at once; a longer text is taken whole.
ALIGNED_BYTES = 1 << 20
#: Id pairs whose counts are sent to all tasks, at most.
SENT_PAIRS = 1 << 19
#: Distinct id pairs that a task counts before it passes them on.
COUNTED_PAIRS = 1 << 21
#: A pair of ids is one number: the first id times this plus the second.
SECOND_IDS = 1 << 31


class PieceTokenizer:
    """Ids of texts by a sentence-piece model, and the bytes of every id."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.token_bytes = [
            bytes([int(piece[3:-1], 16)]) if self.model.is_byte(number) else piece.replace("▁", " ").encode()
            for number, piece in enumerate(pieces)]


    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def align_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of each side that end where none of the other does, so that their group goes on.

    Both sides cover the same bytes; the arrays tell where each token ends.
    """
    a, b = (memoryview(np.ascontiguousarray(ends, np.int64)) for ends in (a_ends, b_ends))
    a_bytes, b_bytes = a.cast("B"), b.cast("B")
    a_inner, b_inner = array("q"), array("q")
    a_goes_on, b_goes_on = a_inner.append, b_inner.append
    i = j = 0
    last = len(a) - 1
    while True:
        x, y = a[i], b[j]
        if x == y:
            # A stretch of one to one: jump ever longer equal parts, then halve to its end.
            step = 1
            while i + step <= last and a_bytes[8 * i:8 * (i + step)] == b_bytes[8 * j:8 * (j + step)]:
                i, j, step = i + step, j + step, 2 * step
            while step > 1:
                step //= 2
                if i + step <= last and a_bytes[8 * i:8 * (i + step)] == b_bytes[8 * j:8 * (j + step)]:
                    i, j = i + step, j + step
            if i == last and j == len(b) - 1:
                return np.frombuffer(a_inner, np.int64), np.frombuffer(b_inner, np.int64)
            x, y = a[i], b[j]
        while x != y:
            if x < y:
                a_goes_on(i)
                i += 1
                x = a[i]
            else:
                b_goes_on(j)
                j += 1
                y = b[j]


class Aligner:
    """Aligns texts in two vocabularies and sums each text up."""

    def __init__(self, byte_path: str, piece_path: str):
        self.first, self.second = byte_tokenizer(byte_path), PieceTokenizer(piece_path)
        names = [[str(number).encode() for number in range(len(side.token_bytes))] for side in (self.first, self.second)]
        # How an id is written inside a group and as the last of its side, one side after the other.
        self.words = [name + end for side, ends in zip(names, (b",|", b",;")) for end in (ends[:1], ends[1:]) for name in side]
        self.sizes = [np.array([*map(len, side.token_bytes)], np.int64) for side in (self.first, self.second)]

    def tokens(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of a space and the text in both vocabularies, None where their bytes differ from it.

        Byte-level ids always spell the text; pieces may not.
        """
        found = []
        for text, pieces in zip(texts, self.second.encode([text or "" for text in texts])):
            whole = " " + (text or "")
            if text and b"".join(map(self.second.token_bytes.__getitem__, pieces)) == whole.encode():
                found.append((self.first.encode(whole), np.array(pieces, np.uint32)))
            else:
                found.append(None)
        return found

    def align(self, texts: list[str | None]) -> list[tuple]:
        """Per text: tokens of both sides, groups, links, the groups' hash, id pairs and how often each is linked."""
        found = self.tokens(texts)
        used = [ids for ids in found if ids]
        if not used:
            return [(0, 0, 0, 0, "", b"", b"")] * len(texts)
        a, b = (np.concatenate(side) for side in zip(*used))
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        a_inner, b_inner = align_ends(a_ends, b_ends)
        a_last, b_last = np.ones(len(a), bool), np.ones(len(b), bool)
        a_last[a_inner] = b_last[b_inner] = False

        # Two overlapping tokens share the bytes up to the end of one: every end stands for a link.
        a_links = np.concatenate((np.arange(len(a)), np.searchsorted(a_ends, b_ends[b_inner])))
        b_links = np.concatenate((np.searchsorted(b_ends, a_ends), b_inner))

        # Write the groups in order: a group's first side follows the second side of all groups before it.
        a_stops, b_stops = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.concatenate(([0], b_stops))[a_group]] = a + a_last * len(self.sizes[0])
        written[np.arange(len(b)) + a_stops[b_group]] = b + b_last * len(self.sizes[1]) + 2 * len(self.sizes[0])

        stops = np.cumsum([len(first) for first, _ in used])
        groups = np.diff(a_group[stops - 1] + 1, prepend=0)
        pairs = a[a_links].astype(np.int64) * SECOND_IDS + b[b_links]
        text_of = np.searchsorted(stops, a_links, "right")
        order = np.lexsort((pairs, text_of))
        pairs, text_of = pairs[order], text_of[order]
        new = np.flatnonzero(np.concatenate(([True], (pairs[1:] != pairs[:-1]) | (text_of[1:] != text_of[:-1]))))
        times = np.diff(new, append=len(pairs)).astype(np.int32)
        edges = np.searchsorted(text_of[new], np.arange(len(used) + 1))
        links = np.diff(np.searchsorted(text_of, np.arange(len(used) + 1)))
        pairs = pairs[new]

        sums, start = [], 0
        for n, (first, second) in enumerate(used):
            stop = start + len(first) + len(second)
            text = b"".join(map(self.words.__getitem__, written[start:stop].tolist()))[:-1]
            own = slice(edges[n], edges[n + 1])
            sums.append((len(first), len(second), int(groups[n]), int(links[n]), hashlib.sha256(text).hexdigest(),
                         pairs[own].tobytes(), times[own].tobytes()))
            start = stop
        sums = iter(sums)
        return [next(sums) if ids else (0, 0, 0, 0, "", b"", b"") for ids in found]


@lru_cache(maxsize=2)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def count_pairs(batches, schema: pa.Schema):
    """How often each id pair is linked in the documents of a task, summed up while they fit in memory."""
    pairs, links, held, held_links, waiting = np.zeros(0, np.int64), np.zeros(0, np.int64), [], [], 0

    def summed():
        found, place = np.unique(np.concatenate((pairs, *held)), return_inverse=True)
        sums = np.zeros(len(found), np.int64)
        np.add.at(sums, place, np.concatenate((links, *held_links)))
        return found, sums

    for batch in batches:
        for own, times in zip(*(column.to_pylist() for column in batch.columns)):
            held.append(np.frombuffer(own, np.int64))
            held_links.append(np.frombuffer(times, np.int32))
            waiting += len(held[-1])
            if waiting > COUNTED_PAIRS:
                pairs, links = summed()
                held, held_links, waiting = [], [], 0
                if len(pairs) > COUNTED_PAIRS:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links)], schema=schema)
                    pairs, links = pairs[:0], links[:0]
    pairs, links = summed()
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links)], schema=schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Per id pair, how often the corpus links it, and whether no other pair of its second id has more."""
    schema = "pair long, links long"
    out_schema = arrow_schema(schema)
    counts = staged(
        aligned.select("pairs", "times").mapInArrow(lambda batches: count_pairs(batches, out_schema), schema)
        .groupBy("pair").agg(F.sum("links").alias("links")), "pair-links")
    second = F.col("pair") % SECOND_IDS
    most = counts.groupBy(second.alias("second")).agg(F.max("links").alias("most"))
    return staged(counts.join(most, second == F.col("second")).select(
        "pair", "links", (F.col("links") == F.col("most")).alias("best")), "pair-counts")


def frequent_pairs(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts of the most frequent pairs, SENT_PAIRS at most, and those of the others."""
    size = F.floor(F.log2("links")).cast("int")
    limit, total = 0, 0
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        total += row["count"]
        if total > SENT_PAIRS:
            limit = 2 ** (row["size"] + 1)
            break
    return counts.where(F.col("links") >= limit), counts.where(F.col("links") < limit)


def align_tokens(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align each text's tokens of a byte-level vocabulary with those of a sentence-piece one.

    ``documents`` has ``doc_id`` and ``text``; rows that repeat or lack a doc_id count
    like any other.  The paths name tokenizer files, readable on every executor.  Both
    tokenize a space and the text; a text that is null or empty, or whose bytes a
    tokenizer changes, has no tokens and counts nowhere.

    Tokens form groups between the bytes where both sides end; overlapping tokens are
    linked.  Returns per row: ``doc_id``, ``n_a`` and ``n_b`` (tokens of each side),
    ``n_groups``, ``n_links``, ``n_best`` (links of pairs that the corpus links most
    often among all of their second id), ``count_sum`` (over links, how often the
    corpus links that pair) and ``groups_sha256`` (hash of the groups' ids written as
    ``a1,a2|b1;a3|b2``, empty without tokens).
    """
    schema = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "pairs binary, times binary")
    out_schema = arrow_schema(schema)

    def align(batches):
        row = TaskContext.get().partitionId() << 40
        work = aligner(byte_path, piece_path)
        for batch in slices(batches, 1000):
            ids = batch.column(0).to_pylist()
            texts = [text and text.decode(errors="replace") for text in batch.column(1).cast(pa.binary()).to_pylist()]
            start = 0
            while start < len(ids):
                stop, size = start, 0
                while stop < len(ids) and (stop == start or size < ALIGNED_BYTES):
                    size += len(texts[stop] or "")
                    stop += 1
                rows = range(row + start, row + stop)
                yield to_batch([(number, doc_id, *sums) for number, doc_id, sums in zip(
                    rows, ids[start:stop], work.align(texts[start:stop]))], out_schema)
                start = stop
            row += len(ids)

    aligned = staged(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, schema), "aligned")
    sent, others = frequent_pairs(pair_counts(aligned))
    sent = sent.orderBy("pair").toArrow()
    sent = documents.sparkSession.sparkContext.broadcast(
        tuple(sent.column(name).to_numpy() for name in ("pair", "links", "best")))

    schema = "row long, best long, total long, rare array<struct<pair: long, times: int>>"
    sum_schema = arrow_schema(schema)

    def add_up(batches):
        known, links, best = sent.value
        for batch in slices(batches, 1000):
            rows = []
            for row, pairs, times in zip(*(column.to_pylist() for column in batch.columns)):
                pairs, times = np.frombuffer(pairs, np.int64), np.frombuffer(times, np.int32)
                place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
                found = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
                place, often = place[found], times[found]
                rare = [{"pair": pair, "times": count} for pair, count in zip(pairs[~found].tolist(), times[~found].tolist())]
                rows.append((row, int(often[best[place]].sum()), int((often * links[place]).sum()), rare))
            yield to_batch(rows, sum_schema)

    sums = staged(aligned.select("row", "pairs", "times").mapInArrow(add_up, schema), "pair-sums")
    rare = (sums.select("row", F.inline("rare")).join(others, "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("rare_best"),
                 F.sum(F.col("times") * F.col("links")).alias("rare_total")))
    return (
        aligned.drop("pairs", "times").join(sums.drop("rare"), "row").join(rare, "row", "left")
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links",
                (F.col("best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
                (F.col("total") + F.coalesce("rare_total", F.lit(0))).alias("count_sum"), "groups_sha256"))


def aligned_documents(spark, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies align in every document.

    ``tokenizer_dir`` holds the tokenizer files; it defaults to TOKENIZER_DIR.
    """
    tokenizers = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"),
                        os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
