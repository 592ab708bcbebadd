"""Packing documents into as few training sequences as possible.

How many pieces of each length a corpus has decides how well it packs, and that histogram
is small however large the corpus. A linear program over it asks how often to use each
configuration, a set of lengths that fits a sequence, so that all pieces are covered by as
few sequences as possible. Multiplicative weights solve it: lengths that are covered
least weigh most, and a knapsack over the weights names the next configuration. The
fractional answer is rounded to sequences of exact lengths, and every piece then finds its
place by its number among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.tables import read_documents, stored, whole_texts
from footfall.llm.tokens import share_vocabulary
from footfall.llm.word_tokens import word_encoder, word_vocabulary_file

CAPACITY = 2048
END = 0
# Length classes of the linear program, how strongly coverage lowers a weight, and how
# often each class is covered before the answer is scaled back.
CLASSES = 128
RATE = 0.3
COVER = 20
# Weights below this count as none, so that a covered class is left out of configurations.
LEAST_WEIGHT = 1e-3
# Rows in which pieces of one length are numbered together.
STRETCH = 2**17


def _best_configuration(values: np.ndarray) -> np.ndarray:
    """How often each class stands in the most valuable configuration; ``values[k]`` is
    the worth of a piece that takes ``k`` of the ``len(values) - 1`` units of room."""
    room = len(values) - 1
    best, last = np.zeros(room + 1), [0] * (room + 1)
    for r in range(1, room + 1):
        gains = values[1 : r + 1] + best[r - 1 :: -1]
        last[r] = int(gains.argmax()) + 1
        best[r] = gains[last[r] - 1]
    counts = np.zeros(room + 1, dtype=np.int64)
    while room:
        counts[last[room]] += 1
        room -= last[room]
    return np.where(values > 0, counts, 0)


def configurations(counts: np.ndarray) -> dict[tuple[int, ...], float]:
    """How often to use which configuration so that ``counts[k]`` pieces of ``k`` units are
    covered, as a near-optimal fractional solution. A configuration lists its pieces' units,
    largest first."""
    classes = np.flatnonzero(counts)
    covered = np.zeros(len(counts))
    used: dict[tuple[int, ...], float] = {}
    while len(classes) and covered[classes].min() < COVER:
        values = np.zeros(len(counts))
        weights = np.exp(-RATE * (covered[classes] - covered[classes].min()))
        values[classes] = np.where(weights < LEAST_WEIGHT, 0, weights) / counts[classes]
        chosen = _best_configuration(values)
        held = np.flatnonzero(chosen)
        # As often as covers the scarcest of its classes once.
        times = (counts[held] / chosen[held]).min()
        covered[held] += times * chosen[held] / counts[held]
        key = tuple(np.repeat(held, chosen[held])[::-1].tolist())
        used[key] = used.get(key, 0.0) + times
    least = covered[classes].min() if len(classes) else 1.0
    return {key: times / least for key, times in used.items()}


def _fill(left: np.ndarray, gap: int) -> dict[int, int]:
    """Pieces among ``left`` (a count for each length) whose sum comes nearest to ``gap``
    without exceeding it, large ones preferred."""
    reach, steps = 1, []
    for length in np.flatnonzero(left[: gap + 1])[::-1].tolist():
        have, k = min(int(left[length]), gap // length), 1
        while have and not reach >> gap:
            k = min(k, have)
            steps.append((length, k, reach))
            reach |= (reach << (length * k)) & ((2 << gap) - 1)
            have, k = have - k, 2 * k
        if reach >> gap:
            break
    total, out = reach.bit_length() - 1, {}
    for length, k, before in reversed(steps):
        if not before >> total & 1:
            out[length] = out.get(length, 0) + k
            total -= length * k
    return out


def sequence_plan(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """Sequences for ``counts[n]`` pieces of each length ``n``: how many sequences hold
    which lengths how often. Every piece is in exactly one; the last length is the room."""
    room = len(counts) - 1
    unit = -(-room // CLASSES)
    classes = np.bincount(-(-np.arange(room + 1) // unit), weights=counts, minlength=-(-room // unit) + 1)
    left, plan = counts.astype(np.int64), []

    def use(start: dict[int, int], most: int) -> int:
        """Add sequences that hold ``start`` and what fills them best."""
        held = dict(start)
        for length, k in start.items():
            left[length] -= k
        for length, k in _fill(left, room - sum(n * k for n, k in start.items())).items():
            held[length] = held.get(length, 0) + k
        for length, k in start.items():
            left[length] += k
        times = min(most, *(int(left[length]) // k for length, k in held.items()))
        for length, k in held.items():
            left[length] -= k * times
        plan.append((times, held))
        return times

    # Configurations with the longest pieces first. The smallest piece of each is chosen by
    # exact length, so that nothing stays empty.
    for key, amount in sorted(configurations(classes).items(), reverse=True):
        wanted = int(amount)
        while wanted:
            start: dict[int, int] = {}
            for k in key[:-1] or key:
                low = (k - 1) * unit + 1
                free = [n for n in range(min(k * unit, room), low - 1, -1) if left[n] > start.get(n, 0)]
                if free:
                    start[free[0]] = start.get(free[0], 0) + 1
            if not start:
                break
            wanted -= use(start, wanted)
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        use({longest: 1}, int(left[longest]))
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """For each length and configuration of ``plan``: length, number of the first piece
    there, pieces a sequence, first sequence and offset; ordered by length and number."""
    rows, taken, sequence = [], {}, 0
    for times, held in plan:
        offset = 0
        for length in sorted(held, reverse=True):
            rows.append((length, taken.get(length, 0), held[length], sequence, offset))
            taken[length] = taken.get(length, 0) + times * held[length]
            offset += length * held[length]
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def fill_sequences(pieces: DataFrame, *, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with their ``length``, 1 to ``capacity``) and the ``sequence_id`` and
    ``offset`` at which each is placed; all other columns stay. Repeated rows are pieces of
    their own; an empty table stays empty."""
    rows = stored(
        pieces.select(F.struct("*").alias("piece"), F.col("length").alias("n"), F.monotonically_increasing_id().alias("row"))
    ).withColumn("stretch", F.shiftright("row", STRETCH.bit_length() - 1))
    per_stretch = stored(rows.groupBy("n", "stretch").agg(F.count("*").alias("held")))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for n, held in per_stretch.groupBy("n").agg(F.sum("held")).collect():  # at most one row a length
        counts[n] = held
    places = _places(sequence_plan(counts))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        n, number = lengths.to_numpy(), numbers.to_numpy()
        at = np.zeros(len(n), dtype=np.int64)
        for length in np.unique(n):
            own = n == length
            a, b = np.searchsorted(places[:, 0], (length, length + 1))
            at[own] = a + np.searchsorted(places[a:b, 1], number[own], side="right") - 1
        _, first, each, sequence, offset = places[at].T
        within = number - first
        return pd.DataFrame({"sequence_id": sequence + within // each, "offset": offset + within % each * n})

    # A piece's number among those of its length: those of earlier stretches, then its own.
    earlier = Window.partitionBy("n").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = per_stretch.select("n", "stretch", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("n", "stretch").orderBy("row")) - 1
    return (
        rows.withColumn("own", own)
        .join(before, ["n", "stretch"])
        .select("piece", place("n", F.col("before") + F.col("own")).alias("place"))
        .select("piece.*", "place.*")
    )


def token_pieces(docs: DataFrame, *, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of ``docs`` (``doc_id``, ``text``), an end id after each document, in
    pieces: only documents of more than ``capacity`` ids are cut, the last piece may be
    shorter.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length`` and ``ids`` (little-endian, 32 bits each). A null or empty text is its end
    id alone; rows that repeat a ``doc_id`` are documents of their own.
    """
    shared = share_vocabulary(docs.sparkSession, word_vocabulary_file(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared)
        for batch in batches:
            owner, piece, length, data = [], [], [], []
            for i, ids in enumerate(encoder.encode(batch.column("text"))):
                whole = np.append(ids, np.array(END, dtype=ids.dtype)).tobytes()
                for k, at in enumerate(range(0, len(whole), 4 * capacity)):
                    owner.append(i)
                    piece.append(k)
                    data.append(whole[at : at + 4 * capacity])
                    length.append(len(data[-1]) // 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(np.array(piece, dtype=np.int64) * capacity), pa.array(length, pa.int64()), pa.array(data, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return whole_texts(docs).mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of all documents of ``root`` lies, with a checksum of its ids."""
    pieces = token_pieces(read_documents(spark, root))
    return fill_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
