"""Token ids of whole texts for vocabularies that drop white space.

Such a vocabulary never joins what white space parts, so the ids of a text are those of
its words in order. Each distinct word goes through the ``tokenizers`` library once per
worker; texts are then put together from the remembered ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer

from footfall.llm.tokens import ID, MARKS, _cuts

# Words remembered per worker (about 200 bytes each).
REMEMBERED = 800_000

_ENCODERS: dict[int, "WordEncoder"] = {}


def word_vocabulary_file(path: str | None = None) -> str:
    """``path``, or the vocabulary of whole words in the folder ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts word by word with a vocabulary that has at least one added token."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # An added token between words shows where the ids of each begin.
        self._between, token = min(self._tokenizer.get_added_tokens_decoder().items())
        self._mark = token.content
        self._words: dict[str, bytes] = {}
        self._ends: dict[str, bytes] = {}

    def _encoded(self, words: list[str]) -> Iterator[bytes]:
        for at in range(0, len(words), 5000):
            part = words[at : at + 5000]
            joined = self._tokenizer.encode_batch_fast([self._mark.join(part)], add_special_tokens=False)
            ids = np.array(joined[0].ids, dtype=ID)
            marks = np.flatnonzero(ids == self._between)
            if len(marks) == len(part) - 1:
                data, starts, ends = ids.tobytes(), [0, *(marks + 1).tolist()], [*marks.tolist(), len(ids)]
                yield from (data[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True))
            else:
                # A word holds the mark itself.
                found = self._tokenizer.encode_batch_fast(part, add_special_tokens=False)
                yield from (np.array(e.ids, dtype=ID).tobytes() for e in found)

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words. What stands before closing marks is encoded once for
        all the marks that follow it: no token spans a letter and a mark after it."""
        stems = []
        for word in words:
            stem = word.rstrip(MARKS)
            stems.append(stem if stem and stem[-1].isalpha() else word)
        ends = [w[len(s) :] for w, s in zip(words, stems, strict=True)]
        for kept, texts in ((self._words, stems), (self._ends, ends)):
            if len(kept) > REMEMBERED:
                kept.clear()
            new = list(set(texts).difference(kept))
            kept.update(zip(new, self._encoded(new), strict=True))
        return list(map(add, map(self._words.get, stems), map(self._ends.get, ends)))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a null is an empty text."""
        at = 0
        for end in [*_cuts(texts), len(texts)]:
            if end > at:
                yield from self._chunk(texts.slice(at, end - at))
            at = end

    def _chunk(self, texts: pa.Array) -> Iterator[np.ndarray]:
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        ends = np.asarray(split.offsets) - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        found = self._ids_of(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        begins = np.cumsum(sizes) - sizes
        every = np.frombuffer(b"".join(found), dtype=ID)
        codes = np.asarray(coded.indices)
        size = sizes[codes]
        after = np.cumsum(size)
        ids = every[np.repeat(begins[codes] - after + size, size) + np.arange(size.sum())]
        yield from (ids[a:b] for a, b in pairwise(np.concatenate(([0], after))[ends].tolist()))


def word_encoder(vocabulary: Broadcast) -> WordEncoder:
    """The worker's encoder for a shared vocabulary, kept from task to task."""
    key = hash(vocabulary.value)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(vocabulary.value)
    return _ENCODERS[key]
