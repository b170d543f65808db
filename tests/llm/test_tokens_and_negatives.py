"""Level packing, token alignment and hard negatives against brute force and round trips.

All texts and vectors are made up for these tests.
"""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paddock.llm import byte_tokens, hard_negatives, level_packing, token_alignment

BYTE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD_TEXTS = [None, "", " ", "\n\n  x", "<|endoftext|> <s> </s>", "a▁b", "\x00", "é é ﬁ １", "\U0001f600 的的", "  two  spaces "]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(BYTE_PATH)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def texts(count, seed=0):
    chance = random.Random(seed)
    letters = "abcdefghij  \n.,'é的1"
    return ["".join(chance.choices(letters, k=chance.choice((5, 40, 300)))) for _ in range(count)]


def documents(spark, rows):
    """The column ``length`` clashes with a name that results use."""
    return spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, length string")


def test_byte_ids_equal_the_plain_tokenizer(plain):
    fast = byte_tokens.byte_tokenizer(BYTE_PATH)
    long_run = " " * 1_000_000 + "b"  # too long for the fast tokenizer
    for text in [*ODD_TEXTS[1:], *texts(300), long_run]:
        ids = fast.encode(text).tolist()
        assert ids == plain(text)
        assert b"".join(map(fast.token_bytes.__getitem__, ids)) == text.encode()


@pytest.mark.parametrize("open_windows", [3, 4096])
def test_level_packing_loses_no_id(spark, plain, open_windows):
    rows = [*enumerate([*ODD_TEXTS, *texts(200), "word " * 5000]), (3, "again"), (None, "no id"), (None, "no id")]
    packed = level_packing.pack_by_levels(documents(spark, rows).coalesce(1), BYTE_PATH, 256, open_windows=open_windows)
    pieces = packed.collect()
    sequences = {}
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sequences.get(piece.sequence_id, 0)
        assert piece.length == len(piece.ids) / 4 > 0
        sequences[piece.sequence_id] = piece.offset + piece.length
    assert max(sequences.values()) <= 256
    # All but the last sequences are full, and those need no padding either.
    rest = [length for length in sequences.values() if length != 256]
    assert len(rest) <= 8 and all(length & (length - 1) == 0 for length in rest)

    whole = Counter((doc_id, *plain(text or ""), 0) for doc_id, text in rows)
    at, rebuilt = {}, Counter()
    for piece in pieces:
        at.setdefault((piece.doc_id, piece.doc_tokens), {}).setdefault(piece.start, []).append(piece.ids)
    for (doc_id, total), parts in at.items():
        while parts.get(0):
            ids = b""
            while len(ids) < 4 * total:
                ids += parts[len(ids) // 4].pop()
            rebuilt[(doc_id, *np.frombuffer(ids, "<u4").tolist())] += 1
        assert not any(parts.values())
    assert rebuilt == whole


def test_level_rule_takes_the_least_sum_of_squares():
    chance = np.random.default_rng(5)
    packer = level_packing.LevelPacker(16)
    for length in chance.integers(1, 16, 400):
        levels = packer.levels.copy()

        def squares(level):
            after = levels.copy()
            after[level] -= level > 0
            after[(level + length) % 16] += level + length < 16
            return (after ** 2).sum()

        open_levels = [0, *(level for level in range(1, 17 - length) if levels[level])]
        assert packer.level_for(length) == max(open_levels, key=lambda level: (-squares(level), level))
        packer.place(level_packing.Piece(1, 0, np.zeros(length, np.uint32), length))


def test_packing_and_alignment_of_no_documents(spark):
    none = documents(spark, [(1, "x")]).where("false")
    assert level_packing.pack_by_levels(none, BYTE_PATH).count() == 0
    assert token_alignment.align_tokens(none, BYTE_PATH, PIECE_PATH).count() == 0


@pytest.mark.parametrize("sent_pairs", [1 << 19, 20])
def test_alignment_equals_brute_force(spark, plain, monkeypatch, sent_pairs):
    monkeypatch.setattr(token_alignment, "SENT_PAIRS", sent_pairs)  # with few, most pairs go through the join
    monkeypatch.setattr(token_alignment, "ALIGNED_BYTES", 2000)
    rows = [*enumerate([*ODD_TEXTS, *texts(120)]), (3, "again the same"), (None, "again the same")]
    pieces = SentencePieceProcessor(model_file=PIECE_PATH)
    byte_side = byte_tokens.byte_tokenizer(BYTE_PATH).token_bytes

    def spans(tokens):
        """(id, first byte, byte behind the last) of every token, and all bytes."""
        found, at = [], 0
        for number, content in tokens:
            found.append((number, at, at + len(content)))
            at += len(content)
        return found, b"".join(content for _, content in tokens)

    def align(text):
        whole = (" " + (text or "")).encode()
        a, a_bytes = spans([(number, byte_side[number]) for number in plain(whole.decode())])
        b, b_bytes = spans([(number, bytes([int(piece[3:-1], 16)]) if pieces.is_byte(number) else
                             piece.replace("▁", " ").encode())
                            for number in pieces.encode(text or "") for piece in [pieces.id_to_piece(number)]])
        if not text or a_bytes != whole or b_bytes != whole:
            return [], [], [], []
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        edges = sorted({end for *_, end in a} & {end for *_, end in b})
        inside = lambda side, low, high: ",".join(str(number) for number, start, end in side if low <= start and end <= high)
        groups = [f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *edges], edges)]
        return a, b, groups, links

    aligned = [(doc_id, *align(text)) for doc_id, text in rows]
    counts = Counter(link for *_, links in aligned for link in links)
    most = {}
    for (_, second), count in counts.items():
        most[second] = max(count, most.get(second, 0))
    want = Counter(
        (doc_id, len(a), len(b), len(groups), len(links), sum(counts[link] == most[link[1]] for link in links),
         sum(counts[link] for link in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc_id, a, b, groups, links in aligned)
    got = token_alignment.align_tokens(documents(spark, rows), BYTE_PATH, PIECE_PATH)
    assert Counter(map(tuple, got.collect())) == want


def test_one_to_one_stretches_are_jumped():
    chance = random.Random(4)
    for _ in range(200):
        ends = range(1, 400)
        a, b = (sorted({399, *chance.sample(ends, chance.choice((5, 350, 398)))}) for _ in range(2))
        a_inner, b_inner = token_alignment.align_ends(np.array(a), np.array(b))
        assert [a[i] for i in a_inner] == [end for end in a if end not in set(b)]
        assert [b[j] for j in b_inner] == [end for end in b if end not in set(a)]


def hard_negatives_by_brute_force(rows, positives, negatives, low, high):
    usable = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(x is not None and np.isfinite(x) for x in vector):
            usable[vec_id] = min(usable.get(vec_id, (label, vector)), (label, vector))
    units = {i: [int(np.floor(256 * x)) for x in vector] for i, (_, vector) in usable.items()}
    found = []
    for anchor in usable:
        if anchor % 10:
            continue
        score = {i: sum(x * y for x, y in zip(units[i], units[anchor])) for i in usable if i != anchor}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        same = lambda i: usable[i][0] == usable[anchor][0]
        for positive in [i for i in ranked if same(i)][:positives]:
            fitting = [i for i in ranked if not same(i)
                       and low * score[positive] <= 100 * score[i] <= high * score[positive]]
            found += [(anchor, positive, n, i, score[positive], score[i])
                      for n, i in enumerate(fitting[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [1.0, 1e6])  # products of large numbers do not fit doubles
def test_hard_negatives_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 90)
    monkeypatch.setattr(hard_negatives, "FIRST_ENTRIES", 2)
    chance = np.random.default_rng(6)
    centres = chance.normal(size=(4, 6))
    rows = [(n, int(label), (size * np.round(centres[label] + chance.normal(size=6) / 2, 1)).tolist())
            for n, label in enumerate(chance.choice(4, 300, p=[.6, .2, .19, .01]))]  # rounded, so scores tie
    rows += [(500, None, [1.0] * 6), (510, 1, None), (520, 1, [float("nan")] * 6), (530, 1, [None] * 6), (540, 2, [0.0] * 6),
             (550, 1, [1.0]), (None, 1, [1.0] * 6), (560, 77, [1.0] * 6), rows[10], (20, 3, [size] * 6)]
    vectors = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, label int, embedding array<double>, rank string")
    got = hard_negatives.mine_hard_negatives(vectors, F.expr("vec_id % 10 = 0"), positives=3, negatives=4)
    assert sorted(map(tuple, got.collect())) == hard_negatives_by_brute_force(rows, 3, 4, 30, 90)
    assert hard_negatives.mine_hard_negatives(vectors.where("false"), F.expr("vec_id % 10 = 0")).count() == 0


def test_search_stops_before_the_end_of_the_lists():
    chance = np.random.default_rng(7)
    units = np.floor(256 * chance.normal(size=(5000, 2)))
    lists = hard_negatives.SortedLists(np.arange(5000), np.zeros(5000), units)
    scored = []
    lists.units = type("Counted", (np.ndarray,), {
        "__matmul__": lambda self, other: scored.append(len(self)) or np.asarray(self) @ other})(units.shape, buffer=units)
    (places, _), = lists.best(units[7], np.ones(5000, bool), [(-np.inf, np.inf)], 5)
    scores = units @ units[7]
    assert places.tolist() == np.lexsort((np.arange(5000), -scores))[:5].tolist()
    assert sum(scored) < 1500
