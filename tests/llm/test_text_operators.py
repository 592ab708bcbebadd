"""Near duplicates, language model, quality, toxicity, private data and licences on small
rows. Names, numbers, addresses and insults in these texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from footfall.llm import language_model, licences, near_duplicates, private_data, quality, toxicity
from tests.llm.conftest import ODD_TEXTS


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text, width=4):
    own = words(text)
    return {tuple(own[i : i + width]) for i in range(len(own) - width + 1)} or ({tuple(own)} if own else set())


def linked(rows):
    """Components by comparing all pairs."""
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[a]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_match_all_pairs(make_docs):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows, passage = [], [rng.choice(vocabulary) for _ in range(60)]
    for base in range(25):
        text = [rng.choice(vocabulary) for _ in range(rng.choice([3, 30, 120]))] + passage * (base % 3 == 0)
        for _ in range(rng.choice([1, 2, 12])):
            copy = [w if rng.random() > 0.02 else rng.choice(vocabulary) for w in text]
            rows.append((len(rows), " ".join(copy)))
    rows += [(1000 + i, t) for i, t in enumerate([None, "", " \n", "One two", "one TWO", "one"])]
    found = near_duplicates.link_similar(make_docs(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_compare_few_texts_that_only_share_a_passage(spark, make_docs, monkeypatch):
    rng = random.Random(5)
    passage = [f"w{i}" for i in range(160)]
    rows = []
    for i in range(240):
        changed = set(rng.sample(range(160), 3 if i % 4 == 0 else 12))
        rows.append((i, " ".join(f"own{i}x{k}" if k in changed else w for k, w in enumerate(passage))))
    compared = spark.sparkContext.accumulator(0)

    @F.pandas_udf("int")
    def counted(a: pd.Series, b: pd.Series) -> pd.Series:
        compared.add(len(a))
        return pd.Series([2 * near_duplicates._FUNCTIONS] * len(a))

    monkeypatch.setattr(near_duplicates, "_agreeing", counted)
    found = near_duplicates.link_similar(make_docs(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked(rows)
    assert 0 < compared.value < 20 * len(rows)


def test_near_duplicates_of_odd_rows(odd_docs):
    found = near_duplicates.link_similar(odd_docs)
    assert found.count() == len(ODD_TEXTS)
    kept = near_duplicates.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.filter("doc_id in (4, 5, 6)").count() == 1
    assert near_duplicates.link_similar(odd_docs.limit(0)).count() == 0


def test_language_model_matches_direct_counts(make_docs):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice("the a cat dog sat ran Home".split()) + str(rng.choice(["", i % 9])) for _ in range(i % 40))) for i in range(120)]
    rows += [(500, None), (501, "unseen words only")]
    held = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 7 == 2}
    tokens = {i: [None, *words(t), None] for i, t in rows}
    one = Counter(w for i, t in tokens.items() if i not in held for w in t[1:])
    two = Counter(p for i, t in tokens.items() if i not in held for p in zip(t, t[1:]))
    three = Counter(p for i, t in tokens.items() if i not in held for p in zip(t, t[1:], t[2:]))
    total, weight = sum(one.values()), language_model.BACK_OFF
    found = language_model.score(make_docs(rows), "crc32(cast(doc_id as string)) % 7 = 2", block_words=500).collect()
    assert len(found) == len(rows)
    for r in found:
        own = tokens[r.doc_id]
        chance = [(one[w] + 1) / (total + len(one) + 1) for w in own[1:]]
        pairs = [(two[a, b] + weight * p) / (one[a] + weight) for a, b, p in zip(own, own[1:], chance)]
        # The first word has only the text's begin before it.
        triples = [(three[a, b, c] + weight * p) / (two[a, b] + weight) for a, b, c, p in zip(own, own[1:], own[2:], pairs[1:])]
        score = sum(map(math.log10, [pairs[0], *triples]))
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(chance), total)
        assert r.n_known == sum(one[w] > 0 for w in own[1:])
        assert math.isclose(r.base_score, sum(map(math.log10, chance)), rel_tol=1e-9)
        assert math.isclose(r.score, score, rel_tol=2e-3)


def test_language_model_packs_hashes_and_counts():
    rng = np.random.default_rng(1)
    hashes = np.unique(rng.integers(0, 2**57, 17_000, dtype=np.uint64))
    data = language_model.EliasFano.of(hashes).tobytes()
    assert (language_model.EliasFano.frombytes(data).values() == hashes).all()
    assert len(data) < 6 * len(hashes)
    counts = np.array([0, 1, 255, 256, 2**32 - 1])
    assert (language_model.unsqueezed(language_model.squeezed(counts)) == counts).all()


def test_language_model_prefers_known_order(make_docs, odd_docs):
    rows = [(i, "we sail the blue boat down the long river") for i in range(50)]
    docs = make_docs([*rows, (100, "down the long river"), (101, "river long the down")])
    for order in (2, 3):
        score = {r.doc_id: r.score for r in language_model.score(docs, "doc_id >= 100", order=order).collect()}
        assert score[100] > score[101]
    assert language_model.score(odd_docs).count() == len(ODD_TEXTS)
    assert language_model.score(odd_docs.limit(0)).count() == 0


def test_quality_statistics_and_verdict(make_docs, odd_docs):
    rng = random.Random(7)
    prose = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(80))
    rows = [(i, prose()) for i in range(300)] + [(900, " ".join(w + "###$$$" for w in prose().split())), (901, "too short")]
    found = {r.doc_id: r for r in quality.judge(make_docs(rows)).collect()}
    assert not found[900].kept and not found[900].base_failed and found[901].base_failed
    assert all(found[i].kept for i in range(300))
    repeated = "a b c d e f\n\na b c d e f\nx"
    row = quality.judge(make_docs([(1, repeated)])).first()
    assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words, row.kept) == (13, 13, 1, 12, False)
    assert quality.judge(odd_docs).count() == len(ODD_TEXTS)
    assert quality.judge(odd_docs.limit(0)).count() == 0


def test_small_sources_are_judged_among_all_of_their_language(make_docs):
    rng = random.Random(8)
    prose = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(80))
    junk = lambda: " ".join(w + "###$$$" for w in prose().split())
    docs = make_docs([(i, prose()) for i in range(300)] + [(900, junk()), (901, prose()), (902, junk())])
    # 900 and 901 are all of a small source, 902 is all of a rare language.
    docs = docs.withColumns({
        "source": F.when(F.col("doc_id").isin(900, 901), "small").otherwise("large"),
        "lang": F.when(F.col("doc_id") == 902, "xx").otherwise("en"),
    })
    found = {r.doc_id: r.kept for r in quality.judge(docs).collect()}
    assert (found[900], found[901], found[902]) == (False, True, False)
    assert all(found[i] for i in range(300))


def test_toxicity_learns_unlisted_words(spark, make_docs, odd_docs):
    rng = random.Random(9)
    plain = [f"w{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(900):
        text = [rng.choice(plain) for _ in range(40)]
        if i % 6 == 0:
            text[3], text[20], text[30] = rng.sample(["zorgle", "blarfed", "snivek", "grumpf"], 3)
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 6 == 0)))
    table = spark.createDataFrame(labels, "doc_id long, toxic int")
    found = toxicity.score(make_docs(rows), table).filter("held_out").collect()
    right = sum(r.predicted == (r.doc_id % 6 == 0) for r in found)
    assert len(found) > 200 and right / len(found) > 0.97
    assert toxicity.score(odd_docs, table).filter("score between 0 and 1").count() == len(ODD_TEXTS)
    # Without labels the written lexicons vote.
    found = toxicity.score(make_docs([(1, "you pathetic idiot, worthless clown"), (2, "a calm day")]), table.limit(0)).collect()
    assert {r.doc_id: r.predicted for r in found} == {1: 1, 2: 0}


def test_fixed_forms_match_the_patterns():
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]
    rng = random.Random(1)
    parts = ["a", "@", ".", "1", "23", "45", "+", " ", "-", "b.c", "(", ")", "4111111111111111", "x@y.z", "7.8.9.10", "%"]
    for _ in range(4000):
        text, expected = "".join(rng.choices(parts, k=rng.randint(1, 25))), []
        for kind, pattern in enumerate(patterns):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == 0 or kind == 1 and all(int(p) < 256 for p in m[0].split("."))
                        or kind == 2 and 16 <= len(digits) <= 19 and private_data._luhn(digits)
                        or kind == 3 and 8 <= len(digits) <= 15):
                    expected.append((kind, *m.span()))
        assert private_data.fixed_forms(text) == expected


def test_contexts_reveal_unknown_identifiers(make_docs, odd_docs):
    rows = [(i, f"write to my phone number +1 (555) 010-{1000 + i} today") for i in range(30)]
    rows += [(100, "write to my phone number 0555/0123/99 today"), (101, "the order total 0555/0123/99 is due")]
    found = {r.doc_id: r for r in private_data.find_spans(make_docs(rows)).collect()}
    assert found[0].n_phone == 1 and found[0].spans == "phone:25:42"
    assert found[100].n_phone == 0 and found[100].spans == "phone:25:37"
    assert found[101].spans == ""
    clean = private_data.redact(make_docs(rows)).filter("doc_id = 100").first()
    assert clean.text == "write to my phone number <PHONE> today" and clean.n_chars == len(clean.text)
    assert private_data.find_spans(odd_docs).count() == len(ODD_TEXTS)
    assert private_data.redact(odd_docs).columns == odd_docs.columns


def test_licences_in_any_rendering(make_docs, odd_docs):
    mit = licences._MIT_GRANT
    rows = [
        (1, "Copyright (c) 2024 Some One\n\n" + mit), (2, mit.lower().replace(",", " ").replace("sublicense", "sub-licence")),
        (3, mit + " More."), (4, "Some text.\nReleased under the MIT licence!\nLicensed under the Apache License, Version 2.0."),
    ]
    found = {r.doc_id: (r.license_id, r.notices) for r in licences.find_licences(make_docs(rows)).collect()}
    assert found[1][0] == found[2][0] == "MIT" and found[3][0] is None
    assert found[4] == (None, ["Apache-2.0", "MIT"])
    assert licences.find_licences(odd_docs).filter("license_id is null").count() == len(ODD_TEXTS)


def test_full_licence_texts_and_usual_notices(make_docs):
    full = {k: t for k, t in reversed(licences.known_texts()) if len(t) > 5000}
    rows = [(i, t.replace("\n", "\r\n")) for i, t in enumerate(full.values())]
    rows += [(100, "Released under the Apache License, Version 2.0."), (101, "x\nThis project is licensed under the GPLv3")]
    found = {r.doc_id: r for r in licences.find_licences(make_docs(rows)).collect()}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(full)
    assert [found[i].license_id for i in range(len(full))] == list(full)
    assert found[100].license_id == "Apache-2.0" and found[101].notices == ["GPL-3.0"]


def test_licences_wrapped_at_any_width(make_docs):
    texts = {f"{n}-{len(t)}": (n, t) for n, t in licences.KNOWN if len(t) > 900}
    rows = [
        (name, "Copyright (c) 2020 Jane Doe\nAll rights reserved.\n\n" + "\n".join(textwrap.wrap(text, width)))
        for name, text in texts.values() for width in range(60, 101)
    ]
    found = licences.find_licences(make_docs(list(enumerate(text for _, text in rows)))).collect()
    assert {r.doc_id: r.license_id for r in found} == {i: name for i, (name, _) in enumerate(rows)}


def test_notice_before_much_space(make_docs):
    found = licences.find_licences(make_docs([(1, "Released under the MIT License." + " " * 90_000)])).first()
    assert found.notices == ["MIT"]


def test_labels_after_changing_words_reveal_identifiers(make_docs):
    # Made-up names and numbers.
    names = ["Anna", "Ben", "Cleo", "Dan", "Eva", "Finn", "Gus", "Hal"]
    texts = [f"{name}'s tel: +1 202 555 01{i:02}" for i, name in enumerate(names)] + ["Office tel: 5550-1234 today"]
    found = {r.doc_id: r.spans for r in private_data.find_spans(make_docs(list(enumerate(texts)))).collect()}
    assert found[len(names)] == "phone:12:21"


def test_found_identifiers_reveal_further_contexts(make_docs):
    # Made-up member numbers: known only behind the first phrase, then alone behind the second.
    texts = [f"write to member user{i}@example.org" for i in range(12)]
    texts += [f"write to member MB-7700{i}" for i in range(7)]
    texts += [f"badge shows MB-7700{i}" for i in range(7)] + ["badge shows QX-99812", "part number QX-55512"]
    found = {r.doc_id: r.spans for r in private_data.find_spans(make_docs(list(enumerate(texts)))).collect()}
    assert found[26] == "email:12:20"
    assert found[27] == ""
