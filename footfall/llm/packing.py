"""Documents packed into training windows next to what they resemble.

Documents are encoded once and stored, then put in an order in which related ones of
the whole corpus are close: by the centres that their weighted terms are nearest to. Each
run of this order is a shard with its own inverted index, scored by BM25 with document
frequencies of the whole corpus. A seed document opens a window, and the unused neighbours that the index
returns for it fill the rest. A document that is cut goes on in the next window, so
windows are full. The few ids left at the end of a shard are cut into sequences
whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.neighbours import balanced_centroids
from footfall.llm.tables import read_documents, shared_folder, whole_texts
from footfall.llm.tokens import ID, encoder, share_vocabulary

WINDOW = 2048
# Ids of a shard.
SHARD_TOKENS = 3_000_000
# Length of a document's sketch, documents that centres are fitted on, the most centres,
# and how many of the nearest make up a document's place.
SKETCH = 64
SAMPLE = 20_000
CENTRES = 1024
NEAREST = 3
# A shard of at most this many documents compares them all at once on its common terms (those
# that more than one document in thirty-two has), so many terms at a time.
COMPARED = 3000
TERMS = 256
# Neighbours that are put in order first; few windows need more.
FIRST = 32
# BM25's usual saturation and length weights.
K1, B = 1.2, 0.75

_PIECE = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)


class ShardIndex:
    """Postings of one shard: for each term the documents that have it, with weights."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float):
        lengths = np.array([len(d) for d in docs], dtype=np.int64)
        owner = np.repeat(np.arange(len(docs), dtype=np.int64), lengths)
        # By term, then document; runs of one key are term frequencies.
        keys = np.sort(np.concatenate(docs).astype(np.int64) << 32 | owner)
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        tf = np.diff(np.append(first, len(keys)))
        keys = keys[first]
        self.n = len(docs)
        self._docs = keys & 0xFFFFFFFF
        terms = keys >> 32
        norm = K1 * (1 - B + B * lengths / mean_length)
        self._weights = idf[terms] * tf * (K1 + 1) / (tf + norm[self._docs])
        self._bounds = np.searchsorted(terms, np.arange(len(idf) + 1))
        common = (np.diff(self._bounds) > self.n / 32) & (self.n <= COMPARED)
        self._on_common = self._compared(np.flatnonzero(common)) if common.any() else None
        # Of each document its other terms.
        rare = np.flatnonzero(~common[terms])
        rare = rare[np.argsort(self._docs[rare], kind="stable")]
        self._terms, self._of = terms[rare], np.searchsorted(self._docs[rare], np.arange(self.n + 1))

    def _compared(self, terms: np.ndarray) -> np.ndarray:
        """For each document the scores of all documents on ``terms``, as matrix products."""
        scores = np.zeros((self.n, self.n))
        for at in range(0, len(terms), TERMS):
            weights = np.zeros((TERMS, self.n))
            for row, term in zip(weights, terms[at : at + TERMS].tolist(), strict=False):
                own = slice(self._bounds[term], self._bounds[term + 1])
                row[self._docs[own]] = self._weights[own]
            scores += (weights > 0).astype(float).T @ weights
        return scores

    def neighbours(self, doc: int, unused: np.ndarray, most: int) -> Iterator[int]:
        """The ``most`` unused documents most like ``doc``, best first, ties in order."""
        terms = self._terms[self._of[doc] : self._of[doc + 1]]
        spans = [slice(a, b) for a, b in zip(self._bounds[terms].tolist(), self._bounds[terms + 1].tolist(), strict=True)]
        scores = np.zeros(self.n)
        if spans:
            scores += np.bincount(
                np.concatenate([self._docs[s] for s in spans]),
                np.concatenate([self._weights[s] for s in spans]),
                minlength=self.n,
            )
        if self._on_common is not None:
            scores += self._on_common[doc]
        related = np.flatnonzero(unused & (scores > 0))
        # Copies of one text are equal, in whatever order the scores of their terms were added.
        scores = np.round(scores, 9)
        if len(related) > FIRST:
            near = scores[related] > np.partition(scores[related], -FIRST)[-FIRST]
            first, related = related[near], related[~near]
            yield from first[np.argsort(-scores[first], kind="stable")].tolist()
            most -= len(first)
        yield from related[np.argsort(-scores[related], kind="stable")][:most].tolist()


def pack_shard(
    docs: list[np.ndarray], idf: np.ndarray, mean_length: float, window: int = WINDOW
) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that hold each id once."""
    index = ShardIndex(docs, idf, mean_length)
    unused = np.ones(len(docs), dtype=bool)
    left = iter(range(len(docs)))
    sequence, filled, open_ = 0, 0, []
    # No window takes more documents than it has places, so a queue never ends before
    # its window is full while related documents are left.
    seed, at, queue = None, 0, iter(())
    while True:
        if seed is None:
            seed = next((i for i in queue if unused[i]), None)
            if seed is None:
                seed = next((i for i in left if unused[i]), None)
            if seed is None:
                break
            unused[seed], at = False, 0
            if not filled:
                queue = index.neighbours(seed, unused, window)
        take = min(window - filled, len(docs[seed]) - at)
        open_.append((seed, at, take))
        filled, at = filled + take, at + take
        if filled == window:
            offset = 0
            for doc, start, length in open_:
                yield doc, start, length, sequence, offset
                offset += length
            sequence, filled, open_ = sequence + 1, 0, []
            if at < len(docs[seed]):
                queue = index.neighbours(seed, unused, window)
        if at == len(docs[seed]):
            seed = None
    while filled:
        size, offset = 1 << (filled.bit_length() - 1), 0
        while offset < size:
            doc, start, length = open_.pop(0)
            take = min(length, size - offset)
            yield doc, start, take, sequence, offset
            offset += take
            if take < length:
                open_.insert(0, (doc, start + take, length - take))
        sequence, filled = sequence + 1, filled - size


@cache
def _directions(terms: int) -> np.ndarray:
    return np.random.default_rng(1).standard_normal((terms, SKETCH), dtype=np.float32)


def sketches(docs: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    """A short vector of each document: the sum of a random direction for each of its terms,
    weighted as in BM25. Documents that share telling terms have close vectors."""
    directions = _directions(len(idf))
    out = np.zeros((len(docs), SKETCH), dtype=np.float32)
    for i, doc in enumerate(docs):
        terms, tf = np.unique(doc, return_counts=True)
        out[i] = (idf[terms] * tf / (tf + K1)).astype(np.float32) @ directions[terms]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def places(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """One number for each vector, made of its nearest centres, the nearest first."""
    far = (centres**2).sum(axis=1) - 2 * vectors @ centres.T
    place = np.zeros(len(vectors), dtype=np.int64)
    for _ in range(min(NEAREST, len(centres))):
        best = far.argmin(axis=1)
        place = place * len(centres) + best
        far[np.arange(len(far)), best] = np.inf
    return place


def _token_counts(tokens: DataFrame, size: int) -> tuple[np.ndarray, int, int]:
    """Documents with each id, number of documents and of ids: sums over the vocabulary,
    whatever the size of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + 2, dtype=np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                own = np.frombuffer(ids.as_buffer(), dtype=ID)
                mask = np.zeros(size, dtype=bool)
                mask[own] = True
                seen[:size] += mask
                seen[size:] += 1, len(own)
        term = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(seen[term])], names=["term", "n"])

    rows = tokens.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    total = np.zeros(size + 2, dtype=np.int64)
    for term, n in rows.collect():
        total[term] = n
    return total[:size], int(total[size]), int(total[size + 1])


def pack(
    docs: DataFrame,
    *,
    vocabulary: str | None = None,
    end_id: int = 1,
    window: int = WINDOW,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``window`` ids.

    Each document is its ids and then ``end_id``; a null or empty text is that id
    alone. Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the
    document, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` there.
    Rows that share a ``doc_id`` are packed as documents of their own. No documents
    give no pieces.
    """
    spark = docs.sparkSession
    shared = share_vocabulary(spark, vocabulary)
    end = np.array([end_id], dtype=ID).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids: list[bytes] = []
            begin = held = 0
            for i, own in enumerate(encoder(shared).encode(batch.column("text"))):
                ids.append(own + end)
                held += len(own)
                if held > 1 << 24 or i + 1 == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(begin, len(ids)), pa.array(ids, pa.binary())],
                        names=["doc_id", "ids"],
                    )
                    ids, begin, held = [], i + 1, 0

    path = shared_folder(spark, "packing-tokens")
    schema = "doc_id long, ids binary"
    whole_texts(docs).mapInArrow(encode, schema).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.schema(schema).parquet(path)
    size = len(encoder(shared).leads)
    having, n_docs, n_ids = _token_counts(tokens, size)
    idf = spark.sparkContext.broadcast(np.log1p((n_docs - having + 0.5) / (having + 0.5)))
    mean_length = max(1.0, n_ids / max(1, n_docs))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = sketches([np.frombuffer(ids.as_buffer(), dtype=ID) for ids in batch.column("ids")], idf.value)
            yield pa.RecordBatch.from_arrays([pa.array(list(own), pa.list_(pa.float32()))], names=["sketch"])

    sample = tokens.select("ids").sample(min(1.0, SAMPLE / max(1, n_docs)), seed=1)
    chosen = sample.mapInArrow(sketch, "sketch array<float>").toArrow().column(0).combine_chunks()
    fitted = np.asarray(chosen.flatten()).reshape(-1, SKETCH) if len(chosen) else np.zeros((1, SKETCH), np.float32)
    several = 1 << max(0, min(CENTRES, len(fitted) // 8).bit_length() - 1)
    centres = spark.sparkContext.broadcast(balanced_centroids(fitted, several))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = sketches([np.frombuffer(ids.as_buffer(), dtype=ID) for ids in batch.column("ids")], idf.value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(places(own, centres.value)), *batch.columns], names=["place", "doc_id", "ids"]
            )

    # Equal places are dealt by content, so that many copies of one text don't meet in one task.
    order = ["place", F.xxhash64("doc_id", "ids"), "doc_id"]
    ordered = (
        tokens.mapInArrow(place, f"place long, {schema}")
        .repartitionByRange(max(1, -(-n_ids // shard_tokens)), *order)
        .sortWithinPartitions(*order)
        .select("doc_id", "ids")
    )

    def shard(keys: list, texts: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        rows = [
            (keys[d], start, length, zlib.crc32(texts[d][start : start + length]), len(texts[d]), first + s, offset)
            for d, start, length, s, offset in pack_shard(texts, idf.value, mean_length, window)
        ]
        columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
        names = [c.split()[0] for c in _PIECE.split(", ")]
        return pa.RecordBatch.from_arrays(columns, names=names), rows[-1][5] + 1

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = TaskContext.get().partitionId() << 40
        keys, texts, held = [], [], 0
        for batch in batches:
            for key, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                if held > shard_tokens:
                    out, following = shard(keys, texts, following)
                    yield out
                    keys, texts, held = [], [], 0
                keys.append(key)
                texts.append(np.frombuffer(ids.as_py(), dtype=ID))
                held += len(texts[-1])
        if texts:
            yield shard(keys, texts, following)[0]

    return ordered.mapInArrow(fill, _PIECE)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents of ``root`` into windows of 2048 ids."""
    return pack(read_documents(spark, root))
