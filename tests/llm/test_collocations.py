"""Collocations against a plain count of all phrases, on small rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from salesframe.llm import collocations
from salesframe.llm.collocations import Transducer

SCHEMA = "doc_id bigint, text string, lang string, phrase string, range string, size string"


def expected(rows, top=2000):
    """(lang, rank, phrase, a, l, r, n, score) by counting every phrase of every text."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= 10}
        within = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * frequent[q]}
        found = []
        for p, a in frequent.items():
            if p not in within:
                score, cut = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "p", "r", "s") for i, (lang, text) in enumerate(rows)], SCHEMA)


def test_collocations_match_a_plain_count(spark):
    rng = random.Random(2)
    names = ["Über", "uns", "the", "of", "x\x1cy", " ", "end ", "long" * 9, "'s", "Ab", "ab", "ba"]
    rows = [(rng.choice(["en", "de", None, "und", ""]), "".join(rng.choice(names) + rng.choice([" "] * 6 + ["\t ", ". ", "\n", ",", "!\r\n"])
                                                               for _ in range(rng.choice([1, 9, 200])))) for _ in range(150)]
    rows += [("en", None), (None, None), ("fr", ""), ("fr", " ., "), ("hot", "very common pair " * 3000), ("hot", "very common"), rows[0], rows[0]]
    got = sorted(map(tuple, collocations.collocations(table(spark, rows)).collect()))
    assert got == sorted(expected(rows)) and len({r[0] for r in got}) >= 4
    few = sorted(map(tuple, collocations.collocations(table(spark, rows), top=7).collect()))
    assert few == sorted(expected(rows, 7))


def test_texts_longer_than_a_piece(spark):
    rng = random.Random(3)
    text = " ".join(rng.choice(["alpha", "beta", "gamma", "delta.", "epsilon"]) for _ in range(400_000))
    rows = [("en", text), ("en", "w" * (collocations.PIECE + 99) + " alpha beta")]
    assert sorted(map(tuple, collocations.collocations(table(spark, rows)).collect())) == sorted(expected(rows))


def test_no_documents(spark):
    assert collocations.collocations(table(spark, [])).collect() == []


def test_exact_scores(spark):
    a = 4_000_000_000_007
    row = spark.createDataFrame([(a, a + 3, a + 1)], "a bigint, l bigint, r bigint")
    assert row.select(collocations._score(row.a, row.l, row.r)).first()[0] == 1_000_000 * a * a // ((a + 3) * (a + 1))


def test_transducers_unite_and_survive_packing():
    rng = np.random.default_rng(1)
    stream = rng.integers(1, 9, 4000).astype(np.uint64), rng.random(4000) < 0.1
    halves = [Transducer.of_words(stream[0][:2000], stream[1][:2000]), Transducer.of_words(stream[0][2000:], np.append(True, stream[1][2001:]))]

    class Row:
        def __init__(self, values):
            self.__dict__.update(values)

    parts = [Transducer.unpacked(Row(part.packed())) for half in halves for _, _, part in half.ranges(5)]
    united, _ = Transducer.united(parts)
    stream[1][2000] = True
    whole = Transducer.of_words(*stream)
    assert all(np.array_equal(getattr(united, c), getattr(whole, c)) for c in Transducer.COLUMNS)
