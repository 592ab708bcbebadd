"""Packing into few sequences: every id in one place, few sequences, and the word-wise encoder."""

import zlib
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from footfall.llm.full_windows import configurations, fill_sequences, sequence_plan, token_pieces
from footfall.llm.word_tokens import WordEncoder, word_vocabulary_file
from tests.llm.conftest import ODD_TEXTS

# Made up for the test: marks, special tokens inside words, and letters that join with accents.
ODD_WORDS = [
    "Don't stop!! <|endoftext|>, <|startoftext|> a<|startoftext|>b.", "ẖ H̱. é) ́x", "\x1c a b   c\x0bd\x0c",
    "3.14% #tag|x| O'Neil's", "ΣΑΣ. İstanbul",
]


def library_ids(text):
    tokenizer = Tokenizer.from_file(word_vocabulary_file())
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_library():
    texts = [t for _, t in ODD_TEXTS] + ODD_WORDS
    with open(word_vocabulary_file(), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    for _ in range(2):  # the second time from remembered words
        for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
            assert ids.tolist() == library_ids(text)


def test_pieces_hold_all_ids(odd_docs):
    rows = token_pieces(odd_docs, capacity=64).collect()
    found = {}
    for r in rows:
        assert r.length == len(r.ids) // 4 <= 64 and r.start == 64 * r.piece
    for doc_id, text in ODD_TEXTS:
        ids = np.array([*library_ids(text), 0], dtype="<u4")
        for at in range(0, len(ids), 64):
            key = (doc_id, at, zlib.crc32(ids[at : at + 64].tobytes()))
            found[key] = found.get(key, 0) + 1
    for r in rows:
        found[r.doc_id, r.start, zlib.crc32(r.ids)] -= 1
    assert not any(found.values())


def placed_rows(frame, capacity):
    """Rows in order of their place, after checking that sequences are gapless and fit."""
    rows = sorted(frame.collect(), key=lambda r: (r.sequence_id, r.offset))
    ends = {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= capacity
    return rows, len(ends)


def test_few_sequences(spark):
    # Three of 34 fill a sequence, as do 60 and 40; longest first alone would pair them worse.
    lengths = [34] * 30 + [60] * 10 + [40] * 10 + [100] * 2
    pieces = spark.createDataFrame([(n, "same", None) for n in lengths], "length long, row string, n string")
    rows, used = placed_rows(fill_sequences(pieces, capacity=102), 102)
    assert sorted(r.length for r in rows) == sorted(lengths) and used == 22
    assert {r["row"] for r in rows} == {"same"}


def test_no_pieces(spark, make_docs):
    assert fill_sequences(spark.createDataFrame([], "length long, doc_id long")).count() == 0
    assert token_pieces(make_docs([])).count() == 0


def test_many_pieces_of_all_lengths():
    rng = np.random.default_rng(5)
    counts = np.bincount(np.minimum(rng.lognormal(6.3, 1.1, 200_000).astype(int) + 1, 2048), minlength=2049)
    plan = sequence_plan(counts)
    held = np.zeros(2049, dtype=int)
    for times, lengths in plan:
        assert times > 0 and sum(n * k for n, k in lengths.items()) <= 2048
        for n, k in lengths.items():
            held[n] += times * k
    assert (held == counts).all()
    least = -(-(counts * np.arange(2049)).sum() // 2048)
    assert sum(times for times, _ in plan) <= 1.003 * max(least, counts[1025:].sum())


def test_fractional_solution_is_near_the_best():
    counts = np.zeros(21)
    counts[[6, 7, 11, 13]] = [300, 200, 100, 50]
    used = configurations(counts)
    covered = np.zeros(21)
    for key, times in used.items():
        assert sum(key) <= 20
        np.add.at(covered, list(key), times)
    assert (covered[counts > 0] >= counts[counts > 0] - 1e-6).all()
    # No weighting of lengths under which all configurations are worth at most one may
    # promise more: here thirds and halves of a sequence.
    worth = {6: 1 / 3, 7: 1 / 3, 11: 2 / 3, 13: 2 / 3}
    every = [c for k in (1, 2, 3) for c in combinations_with_replacement(worth, k) if sum(c) <= 20]
    assert max(sum(map(worth.get, c)) for c in every) <= 1 + 1e-9
    bound = sum(worth[n] * counts[n] for n in worth)
    assert bound - 1e-6 <= sum(used.values()) <= 1.25 * bound
