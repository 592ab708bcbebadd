"""Toxicity scores from weak supervision.

Many voters look for signs of abuse: written lexicons, groups of words that stand out in
labelled toxic texts, and patterns. None is reliable alone, and some echo each other. A
generative label model estimates from their votes how accurate each is and how much they
repeat one another beyond what the text explains, and gives every text of a bounded
sample a posterior label. A linear classifier trained on these labels scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tables import by_content, read_documents, stored, without

# Labelled texts that voters and classifier are fitted on, taken in order of a hash.
FIT_ROWS = 20_000
# Words of the mined lexicon, groups they vote in, and labelled toxic texts a word needs:
# so many, and such a part of them.
MINED_WORDS, MINED_VOTERS, WORD_SUPPORT, WORD_SHARE = 3000, 24, 3, 0.01
# How often a label given by hand is taken to be right.
LABEL_TRUST = 0.99
THRESHOLD = 0.7

# Written lexicons, each a voter of its own.
LEXICONS = {
    "mind": "idiot idiots moron morons stupid dumb imbecile fool dummkopf idiota estúpido imbécil imbécile crétin",
    "worth": "worthless pathetic loser losers useless failure versager wertlos inútil minable nul perdedor",
    "disgust": "scum trash garbage disgusting filth vermin abschaum dreck ekelhaft basura asqueroso ordure dégoûtant",
    "mockery": "clown clowns joke laughable ridiculous lächerlich ridículo payaso ridicule bouffon",
    "threat": "kill murder hurt destroy umbringen matar tuer crever",
}
# Patterns over a whole text: shouted words and masked letters.
PATTERNS = {"shouting": r"\b[A-Z]{4,}\b[^a-z]*!", "masked": r"\w[*@#$]{2,}\w"}
_STRIP = ".,;:!?*$%&#|\"'()[]{}<>-_"


def held_out(doc_id: str = "doc_id"):
    """Whether a label may not be learned from, by the ``doc_id`` alone."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


class Voters:
    """Finds for each text how many different words of each lexicon it has, and patterns."""

    def __init__(self, mined: list[str]):
        self._voter = {w: len(LEXICONS) + i % MINED_VOTERS for i, w in enumerate(mined)}
        for i, words in enumerate(LEXICONS.values()):
            self._voter.update((w, i) for w in words.split())
        self.n = len(LEXICONS) + MINED_VOTERS + len(PATTERNS)

    def hits(self, texts: pa.Array) -> np.ndarray:
        """A row for each text: distinct words found by each lexicon, then patterns."""
        texts = pc.fill_null(texts, "")
        out = np.zeros((len(texts), self.n), dtype=np.float32)
        split = pc.ascii_split_whitespace(pc.utf8_lower(texts))
        ends = np.asarray(split.offsets, dtype=np.int64)
        coded = split.flatten().dictionary_encode()
        words = [w.strip(_STRIP) for w in coded.dictionary.to_pylist()]
        voter = np.array([self._voter.get(w, -1) for w in words], dtype=np.int64)
        # The same word with other marks around it is one hit.
        same = {w: i for i, w in enumerate(words)}
        codes = np.asarray(coded.indices, dtype=np.int64)
        at = np.flatnonzero(voter[codes] >= 0) if len(codes) else np.zeros(0, dtype=np.int64)
        text = np.searchsorted(ends - ends[0], at, side="right") - 1
        word = np.array([same[words[c]] for c in codes[at].tolist()], dtype=np.int64)
        for row, code in np.unique(np.stack((text, word)), axis=1).T.tolist() if len(at) else ():
            out[row, voter[code]] += 1
        for i, pattern in enumerate(PATTERNS.values()):
            found = pc.match_substring_regex(texts, pattern)
            out[:, self.n - len(PATTERNS) + i] = np.asarray(found.cast(pa.uint8()))
        return out


class LabelModel:
    """Naive Bayes over votes with an unseen label, fitted by expectation maximisation, in
    which voters that agree more than the label explains share their weight. A label
    given by hand is one more vote, of known reliability."""

    def __init__(self, votes: np.ndarray, given: np.ndarray, rounds: int = 15):
        votes = votes.astype(np.float64)
        n, k = votes.shape
        self.weight = np.ones(k)
        prior = np.clip(given.mean(), 0.01, 0.5)
        self.odds = np.log(prior / (1 - prior))
        by_hand = np.where(given == 1, 1, -1) * np.log(LABEL_TRUST / (1 - LABEL_TRUST))
        label = np.where(given == 1, LABEL_TRUST, 1 - LABEL_TRUST)
        for _ in range(rounds):
            up, down = label.sum(), n - label.sum()
            self.hit = (label @ votes + 0.1) / (up + 1)
            self.false = ((1 - label) @ votes + 0.001) / (down + 1)
            # No voter may turn its meaning around.
            self.hit = np.clip(np.maximum(self.hit, self.false * 1.01), 1e-6, 1 - 1e-6)
            self.false = np.clip(self.false, 1e-6, 0.5)
            rest = votes - label[:, None] * self.hit - (1 - label[:, None]) * self.false
            spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
            self.correlation = np.clip(rest.T @ rest / n / np.outer(spread, spread), 0, 1)
            np.fill_diagonal(self.correlation, 1)
            self.weight = 1 / np.where(self.correlation > 0.1, self.correlation, 0).sum(axis=1).clip(1)
            label = self.label = self.posterior(votes, by_hand)

    def posterior(self, votes: np.ndarray, by_hand: np.ndarray | float = 0.0) -> np.ndarray:
        """The probability of the label given the votes, with the evidence of given labels."""
        yes = votes * np.log(self.hit / self.false)
        no = (1 - votes) * np.log((1 - self.hit) / (1 - self.false))
        return 1 / (1 + np.exp(-np.clip(self.odds + by_hand + (yes + no) @ self.weight, -30, 30)))


def fit_linear(x: np.ndarray, label: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last one is the constant."""
    x = np.hstack((x, np.ones((len(x), 1))))
    w, pull = np.zeros(x.shape[1]), np.append(np.full(x.shape[1] - 1, ridge), 1e-3)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + np.diag(pull)
        w -= np.linalg.solve(slope, x.T @ (p - label) + pull * w)
    return w


def _features(hits: np.ndarray) -> np.ndarray:
    """Votes, and how many different words of all lexicons there are."""
    words = hits[:, : -len(PATTERNS)].sum(axis=1, keepdims=True)
    return np.hstack((hits > 0, np.log1p(words), words >= 2)).astype(np.float64)


def _mined_lexicon(sample: DataFrame) -> list[str]:
    """Words that labelled toxic texts have far more often than others, the clearest first."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, toxic = [], []
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                found = {w.strip(_STRIP) for w in (text or "").lower().split()}
                own += found
                toxic += [label] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array(toxic, pa.int32())], names=["word", "toxic"])

    counts = sample.agg(F.sum("toxic"), F.count("*")).first()
    up, n = counts[0] or 0, counts[1]
    if not up or up == n:
        return []
    rate = (F.col("up") / up) / ((F.col("n") - F.col("up") + 0.5) / (n - up))
    rows = (
        sample.select("text", "toxic").mapInArrow(words, "word string, toxic int")
        .groupBy("word").agg(F.sum("toxic").alias("up"), F.count("*").alias("n"))
        .filter((F.length("word") > 2) & (F.col("up") >= max(WORD_SUPPORT, WORD_SHARE * up)) & (rate > 20))
        .orderBy((F.col("up") * F.log(rate)).desc(), "word").limit(MINED_WORDS)
    )
    return [r.word for r in rows.collect()]


def _training_labels(labels: DataFrame) -> DataFrame:
    known = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    return known.filter(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts that are learned from, with their labels, stored once. Their ids are at most
    ``FIT_ROWS`` and go to all tasks, so that no other text moves."""
    return stored(docs.select("doc_id", "text").join(F.broadcast(_training_labels(labels)), "doc_id").select("text", "toxic"))


def _fitted(sample: DataFrame) -> tuple[Voters, np.ndarray]:
    """Voters and classifier weights from a bounded sample (``text``, ``toxic``)."""
    voters = Voters(_mined_lexicon(sample))

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = voters.hits(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([h.tobytes() for h in hits], pa.binary()), batch.column("toxic")], names=["hits", "toxic"]
            )

    # At most FIT_ROWS short rows.
    fitted = sample.select("text", "toxic").mapInArrow(votes, "hits binary, toxic int").toArrow()
    hits = np.frombuffer(b"".join(fitted.column("hits").to_pylist()), dtype=np.float32).reshape(-1, voters.n)
    given = np.array(fitted.column("toxic").to_pylist(), dtype=np.int64)
    if not given.any():
        # Nothing to learn from: made rows in which any two voters agree, and nine times as
        # many without votes.
        two = np.eye(voters.n) + np.roll(np.eye(voters.n), 1, axis=1)
        hits = np.vstack((np.zeros((9 * voters.n, voters.n)), two)).astype(np.float32)
        given = np.repeat([0, 1], [9 * voters.n, voters.n])
    weights = fit_linear(_features(hits), LabelModel(hits > 0, given).label)
    return voters, weights


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of each of ``docs`` (``doc_id``, ``text``), learned from ``labels``
    (``doc_id``, ``toxic``) outside the held-out part.

    Returns ``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` (1 from 0.7
    on), a row for every row. A null or empty text has no votes and gets the score of a
    text without any. Without usable labels only the written lexicons and patterns vote.
    """
    voters, weights = _fitted(_sample(docs, labels))
    return _rated(docs, voters, weights)


def _rated(docs: DataFrame, voters: Voters, weights: np.ndarray) -> DataFrame:
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _features(voters.hits(batch.column("text")))
            p = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(p), pa.array((p >= THRESHOLD).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"],
            )

    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        rate, "doc_id long, held_out boolean, score double, predicted int"
    )


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents of ``root``, learned from its ``labels``."""
    return score(read_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those predicted toxic, all columns kept."""
    voters, weights = _fitted(_sample(docs, labels))
    return without(docs, _rated(by_content(docs), voters, weights).filter("predicted = 1"))
