"""Token ids of whole texts with a vocabulary file of the ``tokenizers`` library.

A byte-level tokenizer cuts a text before every single space that a visible
character follows, so a text's ids are the ids of its space-led pieces in order.
Each distinct piece therefore goes through the library once per worker and is
looked up afterwards. Texts with runs of white space, where that cut does not
hold, go through the library whole.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID = np.dtype("<u4")
# Marks that may follow a word, and how many of them are told apart from it; bytes of words
# and ids remembered per worker, and bytes of text handled at once.
MARKS = ".,;:!?*$%&#|)\n"
MOST_MARKS = 8
REMEMBERED_BYTES = 48_000_000
CHUNK_BYTES = 16_000_000

_ENCODERS: dict[int, "PieceEncoder"] = {}


def vocabulary_file(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def share_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The text of a vocabulary file (a few MB, whatever the corpus) for all executors."""
    with open(vocabulary_file(path), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def _each(texts: pa.Array, test: Callable[[str], bool]) -> np.ndarray:
    """``test`` for each of many texts of which few are distinct."""
    coded = texts.dictionary_encode()
    return np.array(list(map(test, coded.dictionary.to_pylist())), dtype=bool)[np.asarray(coded.indices)]


def _spans(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The parts of ``values`` that begin at ``begins``, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def joined(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and how many each part has."""
    return np.frombuffer(b"".join(found), dtype=ID), np.fromiter(map(len, found), np.int64, len(found)) // 4


class PieceEncoder:
    """Encodes texts to the bytes of their ids (little-endian, 32 bits each)."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab(with_added_tokens=True)
        self.leads = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.leads[[i for token, i in vocab.items() if token.startswith("Ġ")]] = True
        self._forget()

    def _forget(self) -> None:
        # Words met so far, all their ids, and where each word's begin and how many they are.
        self._words = pa.array([], pa.string())
        self._ids, self._sizes = np.zeros(0, dtype=ID), np.zeros(0, dtype=np.int64)

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=ID).tobytes() for e in found]

    def _led(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of space-led pieces and how many each has. Many are encoded in one text:
        a token with a leading space shows where each begins."""
        ids, sizes = [], []
        for at in range(0, len(pieces), 5000):
            part = pieces[at : at + 5000]
            own = np.frombuffer(self._whole([" " + " ".join(part)])[0], dtype=ID)
            starts = np.flatnonzero(self.leads[own])
            if len(starts) == len(part):
                size = np.diff(starts, append=len(own))
            else:
                own, size = joined(self._whole([" " + p for p in part]))
            ids.append(own)
            sizes.append(size)
        return np.concatenate(ids), np.concatenate(sizes)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where distinct words stand among those remembered; new ones are encoded."""
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        found = pc.index_in(words, value_set=self._words)
        places = np.array(pc.fill_null(found, -1))
        new = words.filter(pc.is_null(found))
        if len(new):
            places[places < 0] = len(self._words) + np.arange(len(new))
            ids, sizes = self._led(new.to_numpy(zero_copy_only=False).tolist())
            self._words = pa.concat_arrays([self._words, new])
            self._ids, self._sizes = np.concatenate((self._ids, ids)), np.concatenate((self._sizes, sizes))
        return places

    def _piece_ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct space-led pieces and how many each has. A word is encoded once
        for all the marks that follow it: no token spans a letter and a mark after it."""
        words = pc.utf8_rtrim(pieces, MARKS)
        marks = np.asarray(pc.subtract(pc.binary_length(pieces), pc.binary_length(words)))
        apart = (marks > 0) & (marks <= MOST_MARKS) & _each(pc.utf8_slice_codeunits(words, -1), str.isalpha)
        coded = pc.if_else(pa.array(apart), words, pieces).dictionary_encode()
        places = self._places(coded.dictionary)[np.asarray(coded.indices)]
        begins, sizes = (np.cumsum(self._sizes) - self._sizes)[places], self._sizes[places]
        # Each piece is its word's ids and those of its marks, if any.
        begins, sizes = np.stack((begins, np.zeros_like(begins)), 1), np.stack((sizes, np.zeros_like(sizes)), 1)
        every = [self._ids]
        held = len(self._ids)
        for n in np.unique(marks[apart]).tolist():
            own = np.flatnonzero(apart & (marks == n))
            ends = pc.utf8_slice_codeunits(pieces.take(pa.array(own)), -n).dictionary_encode()
            ids, size = joined(self._whole(ends.dictionary.to_pylist()))
            at = np.asarray(ends.indices)
            begins[own, 1], sizes[own, 1] = (held + np.cumsum(size) - size)[at], size[at]
            every.append(ids)
            held += len(ids)
        return _spans(np.concatenate(every), begins.ravel(), sizes.ravel()), sizes.sum(axis=1)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, in order; a null is an empty text."""
        at = 0
        for end in [*_cuts(texts), len(texts)]:
            if end > at:
                yield from self._chunk(texts.slice(at, end - at))
            at = end

    def _chunk(self, texts: pa.Array) -> Iterator[bytes]:
        split = pc.split_pattern(pc.fill_null(texts, "").cast(pa.string()), " ")
        starts = np.asarray(split.offsets) - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        codes, pieces = np.array(coded.indices), coded.dictionary
        odd = _each(pc.utf8_slice_codeunits(pieces, 0, 1), lambda c: not c or c.isspace())
        every, sizes = self._piece_ids(pc.if_else(pa.array(odd), ".", pieces))
        # What stands before the first space of a text has no space of its own.
        heads, head_sizes = joined(self._whole(pieces.take(pa.array(codes[starts[:-1]])).to_pylist()))
        codes[starts[:-1]] = len(pieces) + np.arange(len(head_sizes))
        odd = np.concatenate((odd, np.zeros(len(head_sizes), dtype=bool)))[codes]
        every, sizes = np.concatenate((every, heads)), np.concatenate((sizes, head_sizes))
        begins = np.cumsum(sizes) - sizes
        for i, (a, b) in enumerate(pairwise(starts.tolist())):
            if odd[a:b].any():
                yield self._whole([texts[i].as_py()])[0]
            else:
                yield _spans(every, begins[codes[a:b]], sizes[codes[a:b]]).tobytes()


def _cuts(texts: pa.Array) -> Iterator[int]:
    """Where to cut an array of texts so that each part has some ``CHUNK_BYTES``."""
    held = 0
    for i, size in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if held and held + size > CHUNK_BYTES:
            yield i
            held = 0
        held += size


def encoder(vocabulary: Broadcast) -> PieceEncoder:
    """The worker's encoder for a shared vocabulary, kept from task to task."""
    key = hash(vocabulary.value)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = PieceEncoder(vocabulary.value)
    return _ENCODERS[key]
