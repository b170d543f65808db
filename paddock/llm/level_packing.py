"""Pack tokenised documents into training sequences by the sum-of-squares rule.

Windows of a sequence's length fill up document by document.  A level array counts
the partially filled windows by fill level.  Each document goes where the sum of the
squared counts is least afterwards, which keeps windows of all levels at hand, so that
most documents find one that they complete.

Only two things are ever cut: documents longer than a window, and what windows hold
when too many are open or the input ends.  Those are poured together, in order, into
full windows; what is left in the end leaves in pieces of a power of two, which need
no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import arrow_schema, slices, to_batch
from .byte_tokens import byte_tokenizer

#: Partially filled windows that a task holds before it pours them together.
OPEN_WINDOWS = 4096


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


class LevelPacker:
    """Windows under way, by fill level; hands out each window's pieces once it is complete."""

    def __init__(self, capacity: int, open_windows: int = OPEN_WINDOWS):
        self.capacity, self.limit = capacity, open_windows
        self.levels = np.zeros(capacity + 1, np.int64)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]
        self.opened = 0

    def level_for(self, length: int) -> int:
        """The level to fill up by ``length``, 0 for a new window, at the least sum of squares.

        One window moves from a level to another, so twice the difference of their
        counts tells the sums apart, plus 2.  A new window leaves no level, and a
        complete one reaches none, which saves 1 each.  The fullest wins a tie.
        """
        counts, last = self.levels, self.capacity - length
        change = 2 * (counts[length:] - counts[:last + 1]) + 2
        change[0] -= 1
        change[last] -= 1
        change[1:][counts[1:last + 1] == 0] = np.iinfo(np.int64).max
        return last - int(change[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece into a window; returns the window's pieces if that completes it."""
        length = len(piece.ids)
        level = self.level_for(length)
        window = self.windows[level].pop() if level else []
        window.append(piece)
        if level:
            self.levels[level] -= 1
            self.opened -= 1
        if level + length == self.capacity:
            return window
        self.windows[level + length].append(window)
        self.levels[level + length] += 1
        self.opened += 1
        return None

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Take a document; yields the windows that this completes."""
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            yield [Piece(doc_id, start, ids[start:start + self.capacity], len(ids))]
        if whole < len(ids):
            rest = ids[whole:].copy()  # does not keep the whole document in memory
            window = self.place(Piece(doc_id, whole, rest, len(ids)))
            if window:
                yield window
        if self.opened > self.limit:
            yield from self.pour()

    def pour(self, last: bool = False) -> Iterator[list[Piece]]:
        """Empty all windows into full ones, fullest first, cutting pieces where one ends.

        The rest, less than a window, stays open; with ``last`` it leaves in windows
        whose lengths are powers of two.
        """
        held = [piece for level in reversed(self.windows) for window in level for piece in window]
        left = sum(len(piece.ids) for piece in held)
        self.windows = [[] for _ in range(self.capacity)]
        self.levels[:] = self.opened = 0
        window, room = [], self.next_length(left, last)
        for piece in held:
            while len(piece.ids):
                part = piece._replace(ids=piece.ids[:room])
                window.append(part)
                piece = piece._replace(start=piece.start + len(part.ids), ids=piece.ids[room:])
                room -= len(part.ids)
                left -= len(part.ids)
                if not room:
                    yield window
                    window, room = [], self.next_length(left, last)
        if window:
            level = sum(len(piece.ids) for piece in window)
            self.windows[level].append(window)
            self.levels[level] = self.opened = 1

    def next_length(self, left: int, last: bool) -> int:
        return self.capacity if left >= self.capacity or not last else 1 << max(left.bit_length() - 1, 0)


def pack_by_levels(documents: DataFrame, tokenizer: str, capacity: int = 1024,
                   end_id: int = 0, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    ``documents`` has ``doc_id`` and ``text``; null text counts as empty, and rows
    that repeat or lack a doc_id are packed like any other.  ``tokenizer`` is the path
    of a byte-level tokenizer file, readable on every executor.  Each document's ids
    end with ``end_id``.  Returns a row per piece: ``doc_id``, ``start`` (ids of the
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens`` (ids of the whole document), ``sequence_id`` and ``offset`` (place
    in the sequence, without gaps).  All sequences are full but for the last few of a
    task, whose lengths are powers of two.
    """
    schema = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")
    out_schema = arrow_schema(schema)

    def pack(batches):
        sequence = TaskContext.get().partitionId() << 40
        packer = LevelPacker(capacity, open_windows)
        encode = byte_tokenizer(tokenizer).encode

        def rows(windows):
            nonlocal sequence
            for window in windows:
                offset = 0
                for piece in window:
                    length = len(piece.ids)
                    yield (piece.doc_id, piece.start, length, piece.ids.astype("<u4").tobytes(),
                           piece.doc_tokens, sequence, offset)
                    offset += length
                sequence += 1

        for batch in slices(batches, 1000):
            done = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                ids = np.append(encode(text.decode(errors="replace")), np.uint32(end_id))
                done += rows(packer.add(doc_id, ids))
            yield to_batch(done, out_schema)
        yield to_batch(rows(packer.pour(last=True)), out_schema)

    return documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    ).mapInArrow(pack, schema)


def level_packed_documents(spark, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens.

    ``tokenizer_dir`` holds the tokenizer file; it defaults to TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_by_levels(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
