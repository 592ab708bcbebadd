"""Log probabilities of texts under an n-gram model of the corpus.

The corpus is read in blocks of some million words. Each block sends the distinct
n-grams it has, sorted and packed, to tasks that add up the counts of all blocks, and
gets the totals of just these n-grams back. With them it builds its own part of the
model: a trie in Elias-Fano form, whose levels hold, for every context, the words that
may follow, with pointers into the next level and probabilities rounded to 16 bits. No
task and no executor ever needs the whole model.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tables import read_documents, shared_folder, whole_texts
from footfall.llm.words import hashed_words, mixed

ORDER = 3
# Words of a block. Messages between blocks grow with the square of the number of blocks,
# so a corpus of many terabytes wants larger blocks.
BLOCK_WORDS = 2_000_000
# Weight of the shorter context, in occurrences of the longer one.
BACK_OFF = 8.0
END = np.uint64(0)
_U = np.uint64

_BLOCK = "block long, doc_ids array<long>, trained array<boolean>, sizes array<long>, words binary, codes binary"
_PART = "level int, bucket int, block long, n long, grams binary, counts binary"
_TOTAL = "level int, bucket int, block long, totals binary, tokens long, distinct long"


class EliasFano:
    """A rising sequence: low bytes as they are, the rest as gaps in a row of bits."""

    def __init__(self, n: int, low_bytes: int, low: bytes, high: bytes):
        self.n, self.low_bytes, self.low, self.high = n, low_bytes, low, high

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(_U)
        n = len(values)
        spread = int(values[-1]) // n if n else 0
        low_bytes = max(0, min(7, spread.bit_length() // 8))
        high = (values >> _U(8 * low_bytes)).astype(np.int64)
        bits = np.zeros(int(high[-1]) + n if n else 0, dtype=np.uint8)
        bits[high + np.arange(n)] = 1
        low = values.astype("<u8").view(np.uint8).reshape(n, 8)[:, :low_bytes]
        return cls(n, low_bytes, np.ascontiguousarray(low).tobytes(), np.packbits(bits).tobytes())

    def values(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8)))[: self.n] - np.arange(self.n)
        low = np.zeros((self.n, 8), dtype=np.uint8)
        low[:, : self.low_bytes] = np.frombuffer(self.low, np.uint8).reshape(self.n, self.low_bytes)
        return low.view("<u8").reshape(-1) | high.astype(_U) << _U(8 * self.low_bytes)

    def tobytes(self) -> bytes:
        head = np.array([self.n, self.low_bytes], dtype="<i8").tobytes()
        return head + self.low + zlib.compress(self.high, 1)

    @classmethod
    def frombytes(cls, data: bytes) -> EliasFano:
        n, low_bytes = np.frombuffer(data, "<i8", 2).tolist()
        cut = 16 + n * low_bytes
        return cls(n, low_bytes, data[16:cut], zlib.decompress(data[cut:]))


def squeezed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32, packed: all their first bytes, then all their second ones, and so on."""
    return zlib.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def unsqueezed(data: bytes) -> np.ndarray:
    columns = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(columns.T).view("<u4").reshape(-1)


class Trie:
    """The n-grams of a block. A level lists for each context, by its place in the level
    above, the words that follow; adding the place of the context times the number of
    words makes the whole level one rising sequence."""

    # Rounded logarithms: 16 bits for 0 down to -20.
    STEP = 20 / 65535

    def __init__(self, words: int):
        self.words = words
        self.levels: list[EliasFano] = []
        self.pointers: list[EliasFano] = []
        self.logs: list[np.ndarray] = []
        self._open: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, context: np.ndarray, word: np.ndarray, log10: np.ndarray) -> None:
        """Add a level: n-grams by context and word, in this order, with probabilities."""
        above = self.levels[-1].n if self.levels else 1
        self.levels.append(EliasFano.of(context * self.words + word))
        starts = np.searchsorted(context, np.arange(above + 1))
        self.pointers.append(EliasFano.of(starts))
        self.logs.append(np.clip(np.rint(-log10 / self.STEP), 0, 65535).astype(np.uint16))
        self._open.append((self.levels[-1].values(), self.pointers[-1].values().astype(np.int64)))

    def find(self, level: int, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Places in a level of words behind contexts (places in the level above); -1 where
        there is none. The search runs in the range that the context points to."""
        # Some at a time, since every step of a search makes new arrays.
        parts = range(0, len(context), 1 << 17)
        return np.concatenate([self._find(level, context[a : a + parts.step], word[a : a + parts.step]) for a in parts])

    def _find(self, level: int, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        keys, starts = self._open[level]
        if not len(keys):
            return np.full(len(context), -1)
        known = context >= 0
        low = np.where(known, starts[np.maximum(context, 0)], 0)
        end = np.where(known, starts[np.maximum(context, 0) + 1], 0)
        high, wanted = end.copy(), (np.maximum(context, 0) * self.words + word).astype(_U)
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (keys[np.minimum(middle, len(keys) - 1)] < wanted)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        hit = (low < end) & (keys[np.minimum(low, len(keys) - 1)] == wanted)
        return np.where(hit, low, -1)

    def log10(self, level: int, at: np.ndarray) -> np.ndarray:
        return self.logs[level][at] * -self.STEP


def _stream(codes: np.ndarray, sizes: np.ndarray, trained: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens count for training, and which begin a text."""
    ends = np.cumsum(sizes)
    first = np.zeros(len(codes), dtype=bool)
    first[ends - sizes] = True
    return np.repeat(trained, sizes), first


def _grams(words: np.ndarray, codes: np.ndarray, first: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """For each level the hash of the n-gram that ends at each token, 0 where a text's
    begin leaves none; an end stands before every text."""
    own = mixed(words[codes] + _U(1))
    gram = own
    yield gram
    for level in range(2, order + 1):
        before = np.concatenate(([_U(0)], gram[:-1]))
        if level == 2:
            before[first] = mixed(np.array([END + _U(1)], dtype=_U))[0]
        else:
            before[first] = 0
        gram = np.where(before == 0, _U(0), mixed(before * _U(31) + own) | _U(1))
        yield gram


def _blocks(docs: DataFrame, block_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = TaskContext.get().partitionId() << 32
        ids, trained, hashes, sizes, held = [], [], [], [], 0

        def block() -> pa.RecordBatch:
            words, codes = np.unique(np.concatenate(hashes), return_inverse=True)
            columns = [
                pa.array([following], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                pa.array([trained], pa.list_(pa.bool_())), pa.array([np.concatenate(sizes)], pa.list_(pa.int64())),
                pa.array([EliasFano.of(words).tobytes()], pa.binary()), pa.array([squeezed(codes)], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _BLOCK.split(", ")])

        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                words, ends = hashed_words(batch.column("text"))
                # An end follows the words of every text.
                hashes.append(np.insert(np.maximum(words, _U(1)), ends[1:], END))
                sizes.append(np.diff(ends) + 1)
                ids += batch.column("doc_id").to_pylist()
                trained += [not held for held in batch.column("held_out").to_pylist()]
                held += len(hashes[-1])
                if held >= block_words:
                    yield block()
                    following += 1
                    ids, trained, hashes, sizes, held = [], [], [], [], 0
        if ids:
            yield block()

    return docs.mapInArrow(run, _BLOCK)


def _opened(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, codes, sizes and training marks of a block."""
    return (
        EliasFano.frombytes(row["words"]).values(), unsqueezed(row["codes"]).astype(np.int64),
        np.array(row["sizes"], dtype=np.int64), np.array(row["trained"], dtype=bool),
    )


def _parts(blocks: DataFrame, order: int, buckets: int) -> DataFrame:
    """The distinct n-grams of each block with their training counts, cut into buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, codes, sizes, trained = _opened(row)
                counted, first = _stream(codes, sizes, trained)
                for level, gram in enumerate(_grams(words, codes, first, order), 1):
                    keys, at = np.unique(gram, return_inverse=True)
                    counts = np.bincount(at, counted, len(keys))
                    bounds = np.searchsorted(_bucket(keys, buckets), np.arange(buckets + 1)).tolist()
                    for bucket in range(buckets):
                        a, b = bounds[bucket], bounds[bucket + 1]
                        if a == b:
                            continue
                        base = _U((bucket << 32) // buckets) << _U(32)
                        yield pa.RecordBatch.from_pylist([{
                            "level": level, "bucket": bucket, "block": row["block"], "n": b - a,
                            "grams": EliasFano.of(keys[a:b] - base).tobytes(), "counts": squeezed(counts[a:b]),
                        }], schema=part_type)

    part_type = pa.schema([("level", pa.int32()), ("bucket", pa.int32()), ("block", pa.int64()), ("n", pa.int64()),
                           ("grams", pa.binary()), ("counts", pa.binary())])
    return blocks.mapInArrow(run, _PART)


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> _U(32)) * _U(buckets)) >> _U(32)


def _halves(totals: np.ndarray) -> np.ndarray:
    """The lower 32 bits of all totals, then the upper ones."""
    return np.concatenate((totals & _U(0xFFFFFFFF), totals >> _U(32)))


def _whole(data: bytes) -> np.ndarray:
    """The totals whose halves were squeezed."""
    low, high = unsqueezed(data).reshape(2, -1).astype(np.float64)
    return low + high * 2.0**32


def _totals(part: pa.Table) -> pa.Table:
    """The counts of one bucket added up over all blocks, for each block in its own order."""
    rows = part.sort_by("block").to_pylist()
    grams = np.concatenate([EliasFano.frombytes(r["grams"]).values() for r in rows])
    counts = np.concatenate([unsqueezed(r["counts"]) for r in rows])
    keys, at = np.unique(grams, return_inverse=True)
    total = np.bincount(at, counts, len(keys)).astype("<u8")
    own, ends = total[at], np.cumsum([r["n"] for r in rows]).tolist()
    return pa.table({
        "level": pa.array([r["level"] for r in rows], pa.int32()), "bucket": pa.array([r["bucket"] for r in rows], pa.int32()),
        "block": pa.array([r["block"] for r in rows], pa.int64()),
        "totals": pa.array([squeezed(_halves(own[e - r["n"] : e])) for r, e in zip(rows, ends, strict=True)], pa.binary()),
        # Once for the bucket.
        "tokens": pa.array([int(total.sum())] + [0] * (len(rows) - 1), pa.int64()),
        "distinct": pa.array([int((total > 0).sum())] + [0] * (len(rows) - 1), pa.int64()),
    })


def score(
    docs: DataFrame, held_out: str = "false", *, order: int = ORDER, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Log10 probability of each of ``docs`` (``doc_id``, ``text``), learned from those for
    which the SQL condition ``held_out`` is not true.

    A text is its words and an end. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (single words,
    one added to every count) and ``score`` (words in context), a row for every row. A null
    or empty text is an end alone. If nothing is left for training, all tokens are unknown.
    """
    spark = docs.sparkSession
    marked = whole_texts(docs).withColumn("held_out", F.coalesce(F.expr(held_out), F.lit(False)))
    path = shared_folder(spark, "language-model")
    _blocks(marked, block_words).write.option("compression", "zstd").parquet(f"{path}/blocks")
    blocks = spark.read.schema(_BLOCK).parquet(f"{path}/blocks")
    buckets = max(1, blocks.count())
    summed = _parts(blocks, order, buckets).groupBy("level", "bucket").applyInArrow(_totals, _TOTAL)
    summed.write.option("compression", "zstd").parquet(f"{path}/totals")
    totals = spark.read.schema(_TOTAL).parquet(f"{path}/totals")
    n, distinct = totals.filter("level = 1").agg(F.sum("tokens"), F.sum("distinct")).first()
    n, distinct = n or 0, distinct or 0

    def rate(block: pa.Table, counts: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        words, codes, sizes, trained = _opened(row)
        _, first = _stream(codes, sizes, trained)
        seen: list[list[bytes]] = [[] for _ in range(order)]
        for r in counts.sort_by([("level", "ascending"), ("bucket", "ascending")]).to_pylist():
            seen[r["level"] - 1].append(r["totals"])
        trie, behind, context = Trie(len(words)), None, np.zeros(len(codes), dtype=np.int64)
        log, end = None, int(np.searchsorted(words, END))
        for level, gram in enumerate(_grams(words, codes, first, order)):
            keys, at = np.unique(gram, return_inverse=True)
            # A place where each n-gram stands; all its places have the same context.
            one = np.empty(len(keys), dtype=np.int64)
            one[at] = np.arange(len(at))
            count = np.concatenate([_whole(part) for part in seen[level]])
            if level == 0:
                base = np.log10((count + 1) / (n + distinct + 1))[at]
                known, word, above = count[at] > 0, codes[one], np.zeros(len(keys), dtype=np.int64)
                chance = (count + 1) / (n + distinct + 1)
            else:
                # Of each n-gram its context's count and the chance of its last word without
                # the first one; both were found for the level before.
                word, above = codes[one], context[one]
                chance = (count + BACK_OFF * 10 ** log[one]) / (behind[np.maximum(above, 0)] + BACK_OFF)
            # N-grams of the corpus only; a place without context has none.
            real = np.flatnonzero((count > 0) & (above >= 0) & (keys > 0)) if level else np.arange(len(keys))
            rank = real[np.argsort(above[real] * len(words) + word[real])]
            trie.add(above[rank], word[rank], np.log10(chance[rank]))
            # Each n-gram is looked up once, wherever it occurs.
            place = trie.find(level, context[one], word)[at]
            if level == 0:
                log = trie.log10(0, place)
            else:
                # Unseen behind a known context: the shorter context, with its weight.
                total = np.where(context >= 0, behind[np.maximum(context, 0)], 0)
                log = log + np.log10(BACK_OFF / (total + BACK_OFF))
                log[place >= 0] = trie.log10(level, place[place >= 0])
            if not len(rank):
                break  # nor are there longer n-grams
            behind = count[rank]
            before = np.concatenate(([-1], place[:-1]))
            before[first] = trie.find(0, np.zeros(1, dtype=np.int64), np.array([end]))[0] if level == 0 else -1
            context = before
        starts = np.cumsum(sizes) - sizes
        total = lambda x: np.add.reduceat(x, starts)
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array([not t for t in row["trained"]]),
            "n_tokens": sizes, "n_known": total(known.astype(np.int64)), "train_tokens": np.full(len(sizes), n),
            "base_score": total(base), "score": total(log),
        })

    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        rate, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents of ``root``, holding out a seventh of them by ``doc_id``."""
    return score(read_documents(spark, root), "crc32(cast(doc_id as string)) % 7 = 2")
