"""Pack tokenised documents into training sequences by bounded-space best-fit.

Each task tokenises its documents and packs their pieces as they come.  A fixed
number of sequences stays open; a bitset keyed by free space finds the fullest
one that a piece still fits.  When too many are open, the fullest closes.  Pieces
of one batch go in longest first, which leaves the short ones to fill gaps.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from unicodedata import is_normalized, normalize

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import arrow_schema, slices, to_batch
from .byte_tokens import byte_letters

OPEN_SEQUENCES = 256
#: Words whose ids a worker remembers.
REMEMBERED_WORDS = 1_000_000


class BestFit:
    """Online best-fit with at most ``open_sequences`` open; hands out (sequence, offset)."""

    def __init__(self, capacity: int, open_sequences: int = OPEN_SEQUENCES):
        self.capacity, self.limit = capacity, open_sequences
        self.count = self.opened = 0
        self.free = 0  # bit f is set if a sequence with f free places is open
        self.by_free: dict[int, list[int]] = defaultdict(list)

    def _take(self, free: int) -> int:
        sequences = self.by_free[free]
        sequence = sequences.pop()
        if not sequences:
            self.free ^= 1 << free
        self.opened -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.count
            self.count += 1
        if free > length:
            left = free - length
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.opened += 1
            if self.opened > self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.capacity - free


class WordTokenizer:
    """Token ids of texts, word by word, for vocabularies that never join words.

    Encoding a text equals encoding its words if the tokenizer splits at white
    space and drops it.  Then repeated words, most of a corpus, cost a lookup.  It
    must also ignore letter case and split letters from punctuation, so that words
    that differ only in these share their work.  Ids are little-endian unsigned
    32-bit.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[bytes, bytes] = {b"": b""}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        words = [text.split() for text in texts]
        distinct = set().union(*words)
        if len(self.known) > REMEMBERED_WORDS:  # the words at hand are mostly frequent ones: keep those
            self.known = {word: self.known[word] for word in distinct if word in self.known}
        if len(self.parts) > REMEMBERED_WORDS:
            self.parts = {b"": b""}
        new = {word: self.split(word) for word in distinct if word not in self.known}
        self.learn({part for parts in new.values() for part in parts if part not in self.parts})
        self.known.update((word, self.parts[body] + self.parts[end]) for word, (body, end) in new.items())
        return [b"".join(map(self.known.__getitem__, text)) for text in words]

    @staticmethod
    def split(word: bytes) -> tuple[bytes, bytes]:
        """A word in lower case and its final punctuation, if a letter stands before that.

        The letter must stay a single one when normalised: a mark that it leaves would join
        the punctuation.
        """
        word = word.lower()
        body = word.rstrip(b".,;:!?)")
        if len(body) < len(word):
            letter = normalize("NFC", body.decode()[-1:]).lower()
            if len(letter) == 1 and letter.isalpha():
                return body, word[len(body):]
        return word, b""

    def learn(self, parts: set[bytes]) -> None:
        # A word of letters that normalising leaves alone reaches the vocabulary as its bytes' letters.
        tokenize, others = self.tokenizer.model.tokenize, []
        for part in parts:
            text = part.decode()
            if part.isalpha() or text.isalpha() and is_normalized("NFC", text) and text.lower() == text:
                tokens = tokenize(part.decode("latin-1").translate(self.letters))
                self.parts[part] = array("I", [token.id for token in tokens]).tobytes()
            else:
                others.append((part, text))
        encoded = self.tokenizer.encode_batch_fast([text for _, text in others], add_special_tokens=False)
        self.parts.update((part, array("I", e.ids).tobytes()) for (part, _), e in zip(others, encoded))


_tokenizers: dict[str, WordTokenizer] = {}


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048,
                   end_id: int = 0, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    ``documents`` has ``doc_id`` and ``text``; null text counts as empty.
    ``tokenizer`` is the path of a tokenizer file that splits at white space and
    drops it, readable on every executor.  Each document's ids end with
    ``end_id``; only documents longer than a sequence are cut.  Returns a row per
    piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset`` (place in the sequence, without gaps).
    """
    schema = ("doc_id long, piece int, start long, length long, ids binary, "
              "sequence_id long, offset long")
    out_schema = arrow_schema(schema)
    end = end_id.to_bytes(4, "little")
    size = 4 * capacity

    def pack(batches):
        first = TaskContext.get().partitionId() << 40
        bins = BestFit(capacity, open_sequences)
        encoder = _tokenizers.get(tokenizer) or _tokenizers.setdefault(tokenizer, WordTokenizer(tokenizer))
        for batch in slices(batches, 1000):
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            pieces = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                ids += end
                pieces += [(doc_id, n, at // 4, len(ids[at:at + size]) // 4, ids[at:at + size])
                           for n, at in enumerate(range(0, len(ids), size))]
            pieces.sort(key=lambda piece: -piece[3])
            places = [bins.place(piece[3]) for piece in pieces]
            yield to_batch([(*piece, first + sequence, offset)
                            for piece, (sequence, offset) in zip(pieces, places)], out_schema)

    return documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    ).mapInArrow(pack, schema)


def packed_documents(spark, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens.

    ``tokenizer_dir`` holds the tokenizer file; it defaults to TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
