"""Encoding, wavelet shards and packing against the tokenizers library."""

from __future__ import annotations

import hashlib
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from footfall.llm.packing import ShardIndex, pack, pack_shard
from footfall.llm.prefix_bpe import PrefixCoder, round_trip
from footfall.llm.tables import shared_folder
from footfall.llm.tokens import ID, PieceEncoder, vocabulary_file
from footfall.llm.wavelet import WaveletMatrix, read_shards, write_shards
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_file())


def ids_of(library, text):
    return np.array(library.encode(text or "", add_special_tokens=False).ids, dtype=ID)


@pytest.mark.parametrize("kind", [PieceEncoder, PrefixCoder])
def test_encoders_give_the_library_ids(library, kind):
    with open(vocabulary_file(), encoding="utf-8") as f:
        own = kind(f.read())
    texts = [t for _, t in ODD_TEXTS] + ["  a", "a   b c ", "x\n y", "x \ny", "it's a 's 12,5 ?!? ok", "a<|endoftext|> b"]
    assert list(own.encode(pa.array(texts, pa.string()))) == [ids_of(library, t).tobytes() for t in texts]


def test_remembered_words_take_little_memory():
    with open(vocabulary_file(), encoding="utf-8") as f:
        own = PieceEncoder(f.read())
    # Words made up for the test, all distinct.
    letters = np.random.default_rng(1).integers(97, 123, (50_000, 12), dtype=np.uint8)
    texts = pa.array([" ".join(bytes(w).decode() for w in letters)])
    tracemalloc.start()
    assert sum(map(len, own.encode(texts)))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 60 * len(letters)


def test_every_token_encodes_to_itself(library):
    with open(vocabulary_file(), encoding="utf-8") as f:
        own = PrefixCoder(f.read())
    words = [own.decode(np.array([i], dtype=ID).tobytes()) for i in range(0, 50_000, 37)]
    assert own._whole(words) == [ids_of(library, w).tobytes() for w in words]


def test_round_trip(odd_docs, library):
    rows = round_trip(odd_docs).collect()
    expected = sorted(
        (str(i), len(ids_of(library, t)), hashlib.sha256(ids_of(library, t).tobytes()).hexdigest(),
         hashlib.sha256((t or "").encode()).hexdigest()) for i, t in ODD_TEXTS
    )
    assert sorted((str(r[0]), *r[1:]) for r in rows) == expected
    assert round_trip(odd_docs.limit(0)).count() == 0


def test_wavelet_matrix_answers_like_the_plain_sequence():
    rng = np.random.default_rng(1)
    for n, most in ((0, 1), (1, 1), (777, 3), (5000, 50_000)):
        ids = rng.integers(0, most, n)
        matrix = WaveletMatrix.of(ids)
        assert (matrix.ids() == ids).all()
        for at in rng.integers(0, max(n, 1), 20 if n else 0).tolist():
            token = int(ids[at])
            assert matrix.access(at) == token
            assert matrix.count(token, at // 2, at) == int((ids[at // 2 : at] == token).sum())
            found = np.flatnonzero(ids == token)
            assert matrix.locate(token, len(found) - 1) == found[-1]
        assert matrix.count(2**20) == 0


def test_shards_give_documents_back(spark, odd_docs, library):
    path = shared_folder(spark, "test-shards")
    write_shards(odd_docs, path, shard_tokens=1000)
    rows = read_shards(spark, path).collect()
    start = 0
    texts = defaultdict(list)
    for i, t in sorted(ODD_TEXTS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        texts[i].append(t)
    expected = []
    for i, own in texts.items():
        for t in own:
            ids = np.append(ids_of(library, t), 2).astype(ID)
            expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
            start += len(ids)
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == expected


def test_packing_holds_each_id_once(odd_docs, make_docs, library):
    many = odd_docs.union(make_docs([(100 + i, f"alpha beta gamma {i % 7} " * (i % 50)) for i in range(400)]))
    pieces = pack(many, window=256, shard_tokens=20_000).toPandas()
    texts = defaultdict(list)
    for r in many.select("doc_id", "text").collect():
        texts[r.doc_id].append(np.append(ids_of(library, r.text), 1).astype(ID))
    for i, own in pieces[pieces.doc_id.notna()].groupby("doc_id"):
        assert own.length.sum() == sum(map(len, texts[i]))
        if len(texts[i]) == 1:
            at = 0
            for p in own.sort_values("start").itertuples():
                assert p.start == at and p.doc_tokens == len(texts[i][0])
                assert p.ids_crc32 == zlib.crc32(texts[i][0][at : at + p.length].tobytes())
                at += p.length
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert (own.offset == own.length.cumsum() - own.length).all()
        total = own.length.sum()
        assert total <= 256 and total & (total - 1) == 0
    assert pack(odd_docs.limit(0)).count() == 0


def test_packing_puts_like_next_to_like(make_docs):
    themes = ["river boat water sail", "bread oven flour yeast", "piano chord melody tune"]
    docs = make_docs([(i, f"{themes[i % 3]} " * 20) for i in range(60)])
    pieces = pack(docs, window=250).toPandas()
    theme = pieces.assign(theme=pieces.doc_id % 3).groupby("sequence_id").theme.nunique()
    assert theme.mean() < 1.5


@pytest.mark.parametrize("n", [300, 3100])
def test_neighbours_come_by_their_score(n):
    rng = np.random.default_rng(2)
    docs = [(rng.random(30) ** 3 * 500).astype(ID) for _ in range(n)]
    docs[20:60] = [docs[20]] * 40
    idf, unused = rng.random(500) + 0.1, rng.random(n) < 0.7
    index = ShardIndex(docs, idf, 30.0)
    for doc in (0, 20, n - 1):
        scores = np.zeros(n)
        for other in np.flatnonzero(unused):
            tf = np.bincount(docs[other], minlength=500)[np.unique(docs[doc])]
            scores[other] = (idf[np.unique(docs[doc])] * tf * 2.2 / (tf + 1.2)).sum()
        expected = np.lexsort((np.arange(n), -np.round(scores, 9)))[: np.count_nonzero(scores)]
        assert list(index.neighbours(doc, unused, n)) == expected.tolist()
        assert list(index.neighbours(doc, unused, 100)) == expected[:100].tolist()


def test_windows_of_short_texts_hold_one_theme():
    # Themes share the id 0 and alternate; a window has room for 40 texts of its own theme.
    docs = [np.array([0, 1 + i % 5, 10 + i], dtype=ID) for i in range(200)]
    pieces = list(pack_shard(docs, np.append([0.01], np.ones(300)), 3.0, window=120))
    themes = defaultdict(set)
    for doc, _, _, sequence, _ in pieces:
        themes[sequence].add(doc % 5)
    assert [len(t) for t in themes.values()] == [1] * 5


def test_packing_finds_like_in_other_shards(make_docs):
    # Each of eight themes is spread over the whole input, which fills some ten shards.
    themes = ["river boat water sail", "bread oven flour yeast", "piano chord melody tune", "goal match team ball",
              "court judge law trial", "star planet moon orbit", "nurse doctor pill fever", "horse saddle farm hay"]
    docs = make_docs([(i, f"{themes[i % 8]} " * 10) for i in range(800)]).repartition(4)
    pieces = pack(docs, window=256, shard_tokens=4000).toPandas()
    near = pieces.assign(theme=pieces.doc_id % 8, run=pieces.sequence_id // 16).groupby("run")
    assert pieces.length.sum() == pieces.drop_duplicates("doc_id").doc_tokens.sum()
    assert near.theme.nunique().mean() < 3
