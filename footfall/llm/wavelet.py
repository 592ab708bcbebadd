"""Token ids in wavelet-matrix shards: compressed files that answer queries in place.

A wavelet matrix keeps a sequence of ids as one bit-plane per binary digit. Each
plane lists the digit of every id in an order where the ids with a 0 in the digit
above come first. Counts of ones before fixed positions make *rank* (how many ones
before here) and *select* (where is the k-th one) cheap, and with them a shard
returns any token, counts a token in any range, and finds its occurrences without
being unpacked as a whole.

:func:`write_shards` encodes a corpus in ascending ``doc_id`` order and writes one
shard per row of a Parquet folder, so that writes are atomic and any storage that
Spark reaches will do. :func:`read_shards` reads documents back out of it.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.tables import read_documents, shared_folder, whole_texts
from footfall.llm.tokens import ID, encoder, share_vocabulary

# Ids of one shard before it is closed, and bits between two stored counts of ones.
SHARD_TOKENS = 2_000_000
BLOCK = 512

_SHARD = "first_doc long, part int, n_tokens long, file binary"
_DOC = "first_doc long, part int, doc_id long, begin long, n_tokens long, ids_crc32 long"


class WaveletMatrix:
    """A sequence of non-negative ids below ``2**levels``."""

    def __init__(self, length: int, planes: list[np.ndarray]):
        self.length = length
        self.planes = planes
        self.levels = len(planes)
        self._ones: list[np.ndarray] | None = None

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build the planes from the highest digit down."""
        levels = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        rest = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        planes = []
        for level in reversed(range(levels)):
            ones = (rest & rest.dtype.type(1 << level)) != 0
            planes.append(np.packbits(ones))
            rest = np.concatenate((rest[~ones], rest[ones]))
        return cls(len(ids), planes)

    def ids(self) -> np.ndarray:
        """The whole sequence, put back in order from the lowest digit up."""
        kind = np.uint16 if self.levels <= 16 else np.uint32
        out = np.zeros(self.length, dtype=kind)
        for level, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            zeros = self.length - int(np.count_nonzero(ones))
            back = np.empty_like(out)
            back[~ones] = out[:zeros]
            back[ones] = out[zeros:] | kind(1 << level)
            out = back
        return out

    def _counts(self, level: int) -> np.ndarray:
        """Ones before each block of a plane, and in all of it."""
        if self._ones is None:
            self._ones = []
            for plane in self.planes:
                full = np.zeros(-(-len(plane) // (BLOCK // 8)) * (BLOCK // 8), dtype=np.uint8)
                full[: len(plane)] = plane
                each = np.bitwise_count(full.reshape(-1, BLOCK // 8)).sum(axis=1, dtype=np.int64)
                self._ones.append(np.concatenate(([0], np.cumsum(each))))
        return self._ones[level]

    def _rank(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        block, rest = divmod(at, BLOCK)
        found = int(self._counts(level)[block])
        if rest:
            start = block * (BLOCK // 8)
            found += int(np.unpackbits(self.planes[level][start : start + BLOCK // 8])[:rest].sum())
        return found

    def _select(self, level: int, k: int, bit: int) -> int:
        """Position of the k-th (from 0) one or zero of a plane."""
        ones = self._counts(level)
        before = ones if bit else np.arange(len(ones)) * BLOCK - ones
        block = int(np.searchsorted(before, k, side="right")) - 1
        start = block * (BLOCK // 8)
        bits = np.unpackbits(self.planes[level][start : start + BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits == bit)[k - int(before[block])])

    def _zeros(self, level: int) -> int:
        return self.length - int(self._counts(level)[-1])

    def access(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        value = 0
        for level in range(self.levels):
            ones = self._rank(level, at)
            bit = self._rank(level, at + 1) - ones
            value = value << 1 | bit
            at = self._zeros(level) + ones if bit else at - ones
        return value

    def _range(self, token: int, begin: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences in ``begin:end`` lie below the last plane."""
        if token < 0 or token >> self.levels:
            return 0, 0
        for level in range(self.levels):
            a, b = self._rank(level, begin), self._rank(level, end)
            if token >> (self.levels - 1 - level) & 1:
                begin, end = self._zeros(level) + a, self._zeros(level) + b
            else:
                begin, end = begin - a, end - b
        return begin, end

    def count(self, token: int, begin: int = 0, end: int | None = None) -> int:
        """Occurrences of a token in ``begin:end``."""
        a, b = self._range(token, begin, self.length if end is None else end)
        return b - a

    def locate(self, token: int, k: int) -> int:
        """Position of the k-th (from 0) occurrence of a token."""
        begin, end = self._range(token, 0, self.length)
        if not 0 <= k < end - begin:
            raise IndexError(k)
        at = begin + k
        for level in reversed(range(self.levels)):
            bit = token >> (self.levels - 1 - level) & 1
            at = self._select(level, at - self._zeros(level) if bit else at, bit)
        return at


def pack(ids: np.ndarray, doc_ids: list[int | None], lengths: list[int]) -> bytes:
    """One shard file: sizes, then doc_ids, lengths and planes, each compressed."""
    matrix = WaveletMatrix.of(ids)
    known = np.array([d is not None for d in doc_ids], dtype=np.uint8)
    keys = np.array([d or 0 for d in doc_ids], dtype="<i8")
    squeeze = zstandard.ZstdCompressor(level=1).compress
    parts = [squeeze(x.tobytes()) for x in (known, keys, np.array(lengths, dtype="<i8"))]
    parts += [squeeze(p.tobytes()) for p in matrix.planes]
    return struct.pack(f"<QI{len(parts)}Q", len(ids), len(parts), *map(len, parts)) + b"".join(parts)


def unpack(file: bytes) -> tuple[WaveletMatrix, list[int | None], np.ndarray]:
    """The matrix, doc_ids and lengths of a shard file."""
    length, n = struct.unpack_from("<QI", file)
    sizes = struct.unpack_from(f"<{n}Q", file, 12)
    at, parts = 12 + 8 * n, []
    expand = zstandard.ZstdDecompressor().decompress
    for size in sizes:
        parts.append(expand(file[at : at + size]))
        at += size
    known, keys, lengths = parts[0], np.frombuffer(parts[1], "<i8"), np.frombuffer(parts[2], "<i8")
    docs = [int(k) if ok else None for ok, k in zip(known, keys, strict=True)]
    return WaveletMatrix(length, [np.frombuffer(p, np.uint8) for p in parts[3:]]), docs, lengths


def write_shards(
    docs: DataFrame,
    path: str,
    *,
    vocabulary: str | None = None,
    end_id: int = 2,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) in ascending ``doc_id`` order to shards at ``path``.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Documents with a null ``doc_id`` come first, rows that share one are ordered by
    text. A document is never split, so a shard holds ``shard_tokens`` ids or one
    longer document.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary)
    end = np.array([end_id], dtype=ID).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[int | None] = []
        texts: list[bytes] = []
        held, part = 0, 0

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), dtype=ID)
            file = pack(ids, keys, [len(t) // 4 for t in texts])
            return pa.RecordBatch.from_arrays(
                [pa.array([keys[0]], pa.int64()), pa.array([part], pa.int32()),
                 pa.array([len(ids)], pa.int64()), pa.array([file], pa.binary())],
                names=["first_doc", "part", "n_tokens", "file"],
            )

        for batch in batches:
            ids_of = encoder(shared).encode(batch.column("text"))
            for key, ids in zip(batch.column("doc_id").to_pylist(), ids_of, strict=True):
                if texts and held + len(ids) // 4 >= shard_tokens:
                    yield shard()
                    keys, texts, held, part = [], [], 0, part + 1
                keys.append(key)
                texts.append(ids + end)
                held += len(ids) // 4 + 1
        if texts:
            yield shard()

    (
        whole_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, _SHARD)
        .write.option("compression", "none")
        .parquet(path)
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the shards at ``path``: where each starts in the whole corpus, its
    number of ids, and their checksum as little-endian unsigned 32-bit integers."""
    shards = spark.read.schema(_SHARD).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part, file in zip(
                batch.column("first_doc").to_pylist(),
                batch.column("part").to_pylist(),
                batch.column("file"),
                strict=True,
            ):
                matrix, docs, lengths = unpack(file.as_py())
                ids = memoryview(matrix.ids().astype(ID).tobytes())
                ends = np.cumsum(lengths)
                sums = [
                    zlib.crc32(ids[4 * (b - n) : 4 * b])
                    for b, n in zip(ends.tolist(), lengths.tolist(), strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([first] * len(docs), pa.int64()), pa.array([part] * len(docs), pa.int32()),
                     pa.array(docs, pa.int64()), pa.array(ends - lengths), pa.array(lengths),
                     pa.array(sums, pa.int64())],
                    names=["first_doc", "part", "doc_id", "begin", "n_tokens", "ids_crc32"],
                )

    # One row per shard, whatever its size: the running total of ids before it.
    before = Window.orderBy("first_doc", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select(
        F.col("first_doc").alias("f"),
        F.col("part").alias("p"),
        F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("offset"),
    )
    read = shards.select("first_doc", "part", "file").mapInArrow(decode, _DOC)
    return read.join(offsets, F.col("first_doc").eqNullSafe(F.col("f")) & (F.col("part") == F.col("p"))).select(
        "doc_id", (F.col("offset") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32"
    )


def encode_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents of ``root`` as wavelet-matrix shards and read them back."""
    path = shared_folder(spark, "wavelet-shards")
    write_shards(read_documents(spark, root), path)
    return read_shards(spark, path)
