"""Byte-pair encoding by one pass over prefixes, without replaying merges.

For any prefix of a word, the merges leave exactly one possible last token. An
automaton over the vocabulary lists the tokens that end at each position; the one
that is *compatible* with the last token of the prefix before it is stored, and
the ids follow from the stored tokens backwards. Two neighbouring tokens are
compatible if no merge ever joins a right edge of the first with a left edge of
the second.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from footfall.llm.tables import read_documents, whole_texts
from footfall.llm.tokens import ID, PieceEncoder, joined, share_vocabulary

# How byte-level vocabularies cut a text into words before any merge.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pairs of neighbours remembered per worker.
PAIRS = 1_000_000
NEVER = 1 << 60

_CODERS: dict[int, "PrefixCoder"] = {}


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable bytes are
    themselves, the others follow from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCoder(PieceEncoder):
    """Encodes and decodes with the vocabulary, merges and added tokens of a
    ``tokenizers`` file of the byte-level kind."""

    def __init__(self, vocabulary: str):
        self._forget()
        spec = json.loads(vocabulary)
        letters, vocab = _byte_letters(), spec["model"]["vocab"]
        self._added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._bytes = [b""] * (max([*vocab.values(), *self._added.values()]) + 1)
        self._matches = ahocorasick.Automaton()
        for token, i in vocab.items():
            if token not in self._added:
                self._bytes[i] = bytes(map(letters.__getitem__, token))
                self._matches.add_word(self._bytes[i].decode("latin-1"), (i, len(token)))
        self._matches.make_automaton()
        for token, i in self._added.items():
            self._bytes[i] = token.encode()
        # Of each token the two it is merged from and when; of each pair, when it merges.
        self._parts: dict[int, tuple[int, int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        for when, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = vocab[left], vocab[right]
            self._merges[a, b] = when
            self._parts.setdefault(vocab[left + right], (a, b, when))
        self._pairs: dict[tuple[int, int], bool] = {}
        self._cut = regex.compile(WORDS)
        self._special = regex.compile("|".join(map(regex.escape, self._added))) if self._added else None

    def _edge(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """The tokens that stand at an edge (0 left, 1 right) while ``token`` is merged,
        each with when it appears and when it is merged on."""
        out, until = [], NEVER
        while token in self._parts:
            *parts, when = self._parts[token]
            out.append((token, when, until))
            token, until = parts[side], when
        return [*out, (token, -1, until)]

    def _compatible(self, first: int, second: int) -> bool:
        """Whether both tokens survive next to each other. Of two equal merges the left
        one happens first, hence the difference between < and <=."""
        return not any(
            when < a_until and when <= b_until and b_from < a_until and a_from <= b_until
            for a, a_from, a_until in self._edge(first, 1)
            for b, b_from, b_until in self._edge(second, 0)
            if (when := self._merges.get((a, b), NEVER)) < NEVER
        )

    def _word(self, word: str) -> list[int]:
        """Ids of one word, given with a character for each byte."""
        last = [0] * (len(word) + 1)
        back = [0] * (len(word) + 1)
        done, pairs = -1, self._pairs
        for end, (token, size) in self._matches.iter(word):
            if end == done:
                continue
            start = end + 1 - size
            if start:
                pair = last[start], token
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self._compatible(*pair)
                if not fits:
                    continue
            last[end + 1], back[end + 1], done = token, start, end
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at = back[at]
        return ids[::-1]

    def _plain(self, text: str) -> list[int]:
        return [i for w in self._cut.findall(text) for i in self._word(w.encode().decode("latin-1"))]

    def _whole(self, texts: list[str]) -> list[bytes]:
        if len(self._pairs) > PAIRS:
            self._pairs.clear()
        out = []
        for text in texts:
            ids, at = [], 0
            for found in self._special.finditer(text) if self._special else ():
                ids += self._plain(text[at : found.start()])
                ids.append(self._added[found[0]])
                at = found.end()
            out.append(np.array(ids + self._plain(text[at:]), dtype=ID).tobytes())
        return out

    def _led(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return joined(self._whole([" " + p for p in pieces]))

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        found = map(self._bytes.__getitem__, np.frombuffer(ids, dtype=ID).tolist())
        return b"".join(found).decode("utf-8", "replace")


def coder(vocabulary: Broadcast) -> PrefixCoder:
    """The worker's coder for a shared vocabulary, kept from task to task."""
    key = hash(vocabulary.value)
    if key not in _CODERS:
        _CODERS.clear()
        _CODERS[key] = PrefixCoder(vocabulary.value)
    return _CODERS[key]


def round_trip(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode each text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_tokens``, and SHA-256 digests of the ids (little-endian
    unsigned 32-bit integers) and of the decoded text. A null text counts as empty and
    has no ids; repeated rows give repeated results.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(shared)
        for batch in batches:
            sizes, ids_sha, text_sha = [], [], []
            for ids in own.encode(batch.column("text")):
                sizes.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                text_sha.append(hashlib.sha256(own.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return whole_texts(docs).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents of ``root``."""
    return round_trip(read_documents(spark, root))
