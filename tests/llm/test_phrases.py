"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from uwledger.llm import phrase_mining


def expected(rows, min_count, top=2000):
    """Every column of every phrase, by counting all of them."""
    counts, totals = Counter(), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    frequent = {p: n for p, n in counts.items() if len(p) > 2 and n >= min_count}
    found = {}
    for (lang, *words), a in frequent.items():
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[lang, *words[:k]], counts[lang, *words[k:]]
            cuts.append((1_000_000 * a * a // (l * r), k, l, r))
        longer = [n for (other, *w), n in frequent.items() if other == lang and len(w) == 3 > len(words) and words in (w[:2], w[1:])]
        if not any(100 * n >= 50 * a for n in longer):
            score, _, l, r = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    for lang, phrases in found.items():
        for rank, (score, a, phrase, l, r) in enumerate(sorted(phrases)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, totals[lang], -score


@pytest.fixture(scope="module")
def texts():
    """Invented words; some stand together often, with odd separators between them."""
    draw = random.Random(3)
    word = lambda: f"w{min(int(draw.expovariate(0.08)), 90)}"
    glue = [" "] * 20 + [", ", ".", "\t", "  ", "\n", "\v", "; É "]
    fixed = ["new york city", "New York", "ad hoc", "x\x1fy z", "日本 語"]
    text = lambda: "".join((draw.choice(fixed) if draw.random() < 0.1 else word()) + draw.choice(glue) for _ in range(120))
    return [(draw.choice(["en", "de", None]), text()) for _ in range(60)] + [("en", None), ("fr", ""), ("fr", "one two"), (None, " \t")]


@pytest.mark.parametrize("sample_of, min_count", [(1, 10), (2, 4), (8, 10), (1000, 3)])
def test_collocations(spark, texts, sample_of, min_count):
    df = spark.createDataFrame(texts, "lang string, text string").selectExpr("*", "1 as n", "'x' as phrase").repartition(4)
    got = phrase_mining.collocations(df, min_count=min_count, sample_of=sample_of, top=40)
    want = set(expected(texts, min_count, 40))
    assert {tuple(r) for r in got.collect()} == want and len(want) > 20


def test_no_phrases(no_docs, odd_docs):
    assert phrase_mining.collocations(no_docs).count() == 0
    assert phrase_mining.collocations(odd_docs.where("text is null")).count() == 0
    assert phrase_mining.collocations(odd_docs, min_count=2).count() > 0


def test_scores_beyond_64_bits(spark):
    """Made-up counts: products of ten digits' counts have over twenty digits."""
    rows = [("en", 0, "", 9 * 10**12), ("en", 1, "a", 6 * 10**12), ("en", 1, "b", 5 * 10**12), ("en", 2, "a b", 4 * 10**12)]
    counts = spark.createDataFrame(rows, "lang string, words int, phrase string, n long")
    row = phrase_mining.ranked(counts, 10, 50).first()
    assert row.score == 10**6 * (4 * 10**12) ** 2 // (6 * 10**12 * 5 * 10**12)
