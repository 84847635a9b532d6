"""Each document operator against a plain computation over the same texts."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from uwledger.llm import bpe, exact_dedup, language_id, line_dedup, lm_scoring, quality_rules, repeats, simhash, source_mix
from uwledger.llm.recurrent import RecurrentModel
from uwledger.llm.shared import components
from uwledger.llm.token_counts import document_lengths

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.WORD_BPE)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


OPERATORS = {
    "quality": quality_rules.quality,
    "languages": lambda d: language_id.identify_languages(d, language_id.fit_languages(d)),
    "lines": line_dedup.dedupe_lines,
    "near": simhash.near_duplicates,
    "likelihood": lambda d: lm_scoring.score_texts(d, F.lit(True)),
    "exact": exact_dedup.exact_duplicates,
    "mix": lambda d: source_mix.words_taken(*source_mix.mix_sources(d)),
    "repeats": repeats.remove_repeats,
    "tokens": lambda d: bpe.encode_texts(d, TOKENIZER),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_row(docs, no_docs, odd_docs, name):
    for df in (docs, no_docs, odd_docs):
        assert OPERATORS[name](df).count() == df.count()


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[(text or "").encode().lower()].append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    assert by_id(exact_dedup.exact_duplicates(docs), "keep_id", "group_size", "kept", "text_sha256") == want


def test_fingerprints(rows):
    for text in [t or "" for _, t, *_ in rows]:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = [2 * sum(h >> k & 1 for h in hashes) > len(hashes) for k in range(64)]
        assert simhash.fingerprint(text.encode()) == sum(b << k for k, b in enumerate(bits))


def test_near_duplicates(docs, rows):
    points = {i: simhash.fingerprint((t or "").encode()) for i, t, *_ in rows}
    root = {i: i for i in points}
    for _ in points:
        root = {i: min(root[j] for j in points if (points[i] ^ points[j]).bit_count() <= 4) for i in points}
    want = {i: (f"{points[i]:016x}", root[i]) for i in points}
    assert by_id(simhash.near_duplicates(docs), "fingerprint", "component_id") == want


def test_close_points_connect_what_all_pairs_connect(spark):
    draw = np.random.default_rng(3)
    base = [int(x) for x in draw.integers(0, 1 << 63, 20)]
    points = {b ^ sum({1 << int(k) for k in draw.integers(0, 63, 4)}) for b in base for _ in range(25)}
    near = {p: {q for q in points if (p ^ q).bit_count() <= 4} for p in points}
    root = {p: p for p in points}
    while (now := {p: min(root[q] for q in near[p]) for p in points}) != root:
        root = now
    df = spark.createDataFrame([(p, 1) for p in points], "point long, copies long")
    found = dict(map(tuple, components(simhash.close_points(df, 4)).collect()))
    assert {p: found.get(p, p) for p in points} == root


def test_a_stranger_in_a_dense_group(spark):
    """Made-up fingerprints: 3000 near one, and one that is only near some of them."""
    draw = np.random.default_rng(8)
    hub = 0x0123456789ABCDEF
    near = {hub ^ sum({1 << int(k) for k in draw.choice(63, 2, replace=False)}) for _ in range(3000)}
    bridge, stranger, apart = hub ^ 0b1111, hub ^ 0b111111, hub ^ (0xFFFF << 30)
    points = [(p, 1) for p in {*near, bridge, stranger, apart}] + [(hub, 9)]
    found = dict(map(tuple, components(simhash.close_points(spark.createDataFrame(points, "point long, copies long"), 4)).collect()))
    assert len({found[p] for p, _ in points if p != apart}) == 1 and apart not in found


def test_lines(docs, rows):
    seen, want = set(), {}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        wordy = [n for n, line in enumerate(lines) if line.strip(" \t\n\v\f\r")]
        gone = set()
        for k, size in itertools.product(range(len(wordy)), (1, 2, 3)):
            run = tuple(lines[n] for n in wordy[k : k + size])
            if len(run) == size and (size == 3 or len(" ".join(run).encode().split()) > 50):
                gone |= set(wordy[k : k + size]) if run in seen else set()
                seen.add(run)
        want[i] = len(gone), "\n".join(line for n, line in enumerate(lines) if n not in gone)
    assert by_id(line_dedup.dedupe_lines(docs), "n_removed", "text") == want
    assert any(n for n, _ in want.values())


def test_long_passages_on_few_lines_go(spark):
    """Made-up lines: 60 words on one line, 52 on two, and 50 on two."""
    line = lambda word, n: " ".join(f"{word}{k}" for k in range(n))
    one, two, short = line("a", 60), f"{line('b', 50)}\n{line('c', 2)}", f"{line('d', 30)}\n{line('e', 20)}"
    texts = [f"{x}\n{y}" for y in ("first", "second") for x in (one, two, short)] + [one]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = by_id(line_dedup.dedupe_lines(df), "text", "n_removed")
    assert [got[i][0] for i in range(7)] == [*texts[:3], "second", "second", texts[5], ""]
    assert [got[i][1] for i in range(7)] == [0, 0, 0, 1, 2, 0, 1]


def test_repeats(docs, rows):
    first, want = {}, {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], i) < i:
                gone[k : k + 50] = b"\1" * 50
        want[i] = sum(gone), sum(map(bool, gone.split(b"\0"))), bytes(b for b, g in zip(data, gone) if not g)
    assert by_id(repeats.remove_repeats(docs), "n_removed", "n_spans", "left") == want


def test_repeats_with_null_and_repeated_ids(spark):
    """Made-up rows: nulls come first, and each row counts as a document."""
    a, b = ("".join(chr(97 + (i * k) % 23) for i in range(80)) for k in (3, 5))
    sent = [(None, a), (None, a), (None, b), (4, a + "." + b), (4, "short"), (5, a), (5, b + "!"), (3, None)]
    rows = repeats.remove_repeats(spark.createDataFrame(sent, "doc_id long, text string")).collect()
    left = sorted((r.doc_id or 0, bytes(r.left).decode()) for r in rows)
    assert left == sorted([(0, a), (0, ""), (0, b), (4, "."), (4, "short"), (5, ""), (5, "!"), (3, "")])


def test_repeats_move_the_texts_once(spark, docs, tmp_path, capsys):
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/docs")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = repeats.remove_repeats(spark.read.parquet(f"{tmp_path}/docs"))
        left.collect()
        left.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "ReusedExchange" in capsys.readouterr().out


def test_maximal_repeats_have_all_their_places():
    found = list(repeats.maximal_repeats([b"xabcdey", b"zabcdez", b"abcdq"], 3))
    assert (4, [(2, 0), (0, 1), (1, 1)]) in [(n, sorted(p, key=lambda x: (x[1], x[0]))) for n, p in found]
    assert (5, [(0, 1), (1, 1)]) in [(n, sorted(p)) for n, p in found]
    assert len(found) == 2  # "bcd" and the like only occur inside these


@pytest.mark.parametrize("name", [bpe.WORD_BPE, "byte_bpe_50k.json"])
@pytest.mark.parametrize("chunk_words", [1, 5])
def test_tokens_equal_those_of_whole_texts(rows, name, chunk_words):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    texts = [t or "" for _, t, *_ in rows]
    encoder = bpe.ChunkEncoder(path, chunk_words)
    for text, (ids, decoded) in zip(texts, encoder.encode([t.encode() for t in texts])):
        want = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert decoded.decode() == whole.decode(want, skip_special_tokens=False)


def test_tokens_with_a_store_that_is_always_full(rows):
    texts = [(t or "").encode() for _, t, *_ in rows]
    small, large = bpe.ChunkEncoder(TOKENIZER, known_chunks=50), bpe.ChunkEncoder(TOKENIZER)
    want = list(large.encode(texts))
    for _ in range(2):
        assert [next(small.encode([t])) for t in texts] == want
    assert len(small.known) + len(small.older) < len(large.known)


def test_mix_reaches_its_targets(docs):
    taken = source_mix.words_taken(*source_mix.mix_sources(docs, block_words=16)).toPandas()
    assert (taken.taken <= 2 * taken["size"]).all()
    sources = taken.groupby(["source_size", "target"]).taken.sum()
    assert sum(t for _, t in sources.index) == pytest.approx(1.5 * taken["size"].sum())
    for (_, target), words in sources.items():
        assert words == pytest.approx(target, abs=64)


def test_quality_counts_and_verdicts(docs, rows):
    got = by_id(quality_rules.quality(docs), "n_words", "word_chars", "n_repeat_words", "n_symbols", "n_dup_lines", "base_failed", "kept")
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        windows = list(zip(words, words[1:], words[2:]))
        count = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        assert got[i][:3] == (len(words), sum(len(w.decode()) for w in words), len(covered))
        assert got[i][3:5] == (sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
        assert got[i][5] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert all(got[i][6] for i in range(30)) and not any(got[i][6] for i in (36, 37, 39, 41, 43))


def test_votes_settle_which_rules_are_reliable():
    """Made-up votes: the first rule rejects a fifth of the good texts, the others hardly any."""
    draw = np.random.default_rng(6)
    good = draw.random(20_000) < 0.85
    bad = draw.random((20_000, 6)) < np.where(good[:, None], [0.2, 0.01, 0.01, 0.02, 0.01, 0.01], [0.5, 0.7, 0.6, 0.8, 0.6, 0.7])
    votes = ["".join("b" if b else "g" for b in row) for row in bad]
    learnt, rates = quality_rules.learn_votes(Counter(votes))
    assert rates[0] == pytest.approx([0.2, 0.01, 0.01, 0.02, 0.01, 0.01], abs=0.02)
    assert rates[1] == pytest.approx([0.5, 0.7, 0.6, 0.8, 0.6, 0.7], abs=0.05)
    assert learnt["bggggg"] > 0.9 and learnt["gbgbgb"] < 0.1
    assert np.mean([(learnt[v] > 0.5) == g for v, g in zip(votes, good)]) > 0.98


def test_language_sample_is_bounded_whatever_the_ids(spark):
    """Made-up rows that share one id, and a column named like one of the operator's."""
    rows = [(1, f"{'the and ' if i % 2 else 'que los '} {i % 150}", "ab"[i % 2], i) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, _rank int")
    taught = []
    fit = language_id.fit
    language_id.fit = lambda rows, idf: taught.extend(rows) or fit(rows, idf)
    try:
        model = language_id.fit_languages(df, sample_per_language=30)
    finally:
        language_id.fit = fit
    assert Counter(lang for lang, *_ in taught) == {"a": 30, "b": 30}
    assert {r.lang_pred for r in language_id.identify_languages(df.where("lang = 'a'"), model).collect()} == {"a"}


def test_languages_of_held_out_texts(spark):
    """Invented words from two alphabets of syllables."""
    draw = np.random.default_rng(5)
    parts = {"aa": ["the", "ing", "and", "er", "wh"], "bb": ["que", "ón", "ll", "ado", "ñ"]}
    text = lambda lang: " ".join("".join(draw.choice(parts[lang], 3)) for _ in range(20))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)] + [(999, "12 34", "aa"), (1000, None, "bb")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = by_id(language_id.identify_languages(df, language_id.fit_languages(df.where("doc_id < 80"))), "lang_pred", "score")
    assert all(got[i][0] == lang and 0.5 < got[i][1] <= 1 for i, _, lang in rows[80:120])
    assert got[999] == got[1000] == ("und", 0.0)


def test_likelihood_counts(docs, rows):
    taught = [i for i, *_ in rows if i % 4]
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t, *_ in rows}
    count = Counter(w for i in taught for w in tokens[i])
    total = sum(count.values())
    got = by_id(lm_scoring.score_texts(docs, F.col("doc_id") % 4 != 0), "n_tokens", "n_known", "train_tokens", "base_score", "score")
    for i, words in tokens.items():
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words)
        assert got[i][:3] == (len(words), sum(count[w] > 0 for w in words), total)
        assert got[i][3] == pytest.approx(base) and got[i][4] < 0


def test_words_end_at_ascii_spaces_only():
    """Made-up texts of odd spaces and letters."""
    draw = random.Random(3)
    texts = [None, "", " ", *("".join(draw.choices("aBÉİ\0\x1c\x85\u2003\xa0 \t\n\v\f\r  ", k=draw.randint(0, 12))) for _ in range(2000))]
    want = [[*(t or "").encode().lower().split(), b""] for t in texts]
    words, lengths = lm_scoring.words_of(pa.array(texts))
    assert lengths.tolist() == [len(w) for w in want] and words.to_pylist() == [w for text in want for w in text]


def test_likelihood_learns_from_every_taught_text(spark):
    """Made-up texts: one of 4000 has a sequence of its own."""
    draw = np.random.default_rng(4)
    common = lambda: " ".join(f"w{k}" for k in draw.integers(0, 3000, 40))
    texts = ["p q r s t u v x " * 400 if i == 7 else common() for i in range(4000)]
    rows = [*enumerate(texts), (-1, "p q r s t u v x " * 10), (-2, "x s q u p t r v " * 10)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(2).persist()
    got = by_id(lm_scoring.score_texts(df, F.col("doc_id") >= 0), "score", "base_score")
    assert got[-1][1] == pytest.approx(got[-2][1])
    assert got[-1][0] > got[-2][0] + 20


def test_every_partition_moves_the_model(spark):
    start = RecurrentModel.new([9, 7, 5], 4, 2)
    numbers = {b"": 0, b"a": 1, b"b": 2}
    fit = lambda *texts: lm_scoring.fit_in_parts(spark.createDataFrame([(t,) for t in texts], "text string").repartitionByRange(2, "text"), start, numbers)
    one, both = fit("a a a a"), fit("a a a a", "b b b b")
    assert not np.allclose(one.flat(), start.flat()) and not np.allclose(one.flat(), both.flat())


def test_recurrent_gradients():
    model = RecurrentModel.new([9, 7, 5, 3, 2], 4, 3)
    model.p = {k: v.astype(float) for k, v in model.p.items()}
    draw = np.random.default_rng(2)
    inputs, targets, h = draw.integers(0, 6, (5, 3)), draw.integers(0, 6, (5, 3)), np.zeros((3, 4))
    _, gradients = model.backward(h, inputs, targets)

    def loss() -> float:
        state, states = h, []
        for tokens in inputs:
            state = model.step(state, tokens)[0]
            states.append(state)
        return -model.log_probabilities(np.concatenate(states), targets.ravel()).mean()

    for name, values in model.p.items():
        at = np.unravel_index(np.abs(gradients[name]).argmax(), values.shape)
        values[at] += 1e-5
        up = loss()
        values[at] -= 2e-5
        down = loss()
        values[at] += 1e-5
        assert gradients[name][at] == pytest.approx((up - down) / 2e-5, rel=1e-3), name


def test_recurrent_probabilities_add_up_with_large_weights():
    model = RecurrentModel.new([9, 7, 5, 3, 2], 4, 3)
    model.p["classes"] *= 5000
    model.p["words"] *= 5000
    state = np.full((6, 4), 0.5, np.float32)
    assert np.exp(model.log_probabilities(state, np.arange(6))).sum() == pytest.approx(1)


def test_document_lengths_across_blocks(spark, tmp_path):
    files = {"a": [5, 6, 0, 0, 7, 8, 9, 1, 2, 0, 3], "b": [0], "c": [], "d": [4, 4, 4, 4, 4, 4, 4]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    found = defaultdict(list)
    for r in document_lengths(spark, str(tmp_path), end_id=0, block_tokens=3).orderBy("file", "doc_no").collect():
        found[r.file[-1]].append((r.doc_no, r.first_token, r.n_tokens))
    assert found == {"a": [(0, 0, 2), (1, 3, 0), (2, 4, 5), (3, 10, 1)], "b": [(0, 0, 0)], "d": [(0, 0, 7)]}


def test_document_lengths_with_a_torn_last_token(spark, tmp_path):
    """Made-up files that end after half a token, in a block of its own or not."""
    for name, ids in {"a": [5, 0, 6, 7], "b": [5, 0, 6]}.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes() + b"\1")
    found = document_lengths(spark, str(tmp_path), end_id=0, block_tokens=3).collect()
    assert sorted((r.file[-1], *r[1:]) for r in found) == [("a", 0, 0, 1), ("a", 1, 2, 2), ("b", 0, 0, 1), ("b", 1, 2, 1)]


def test_document_lengths_in_a_file_of_over_2_gb(spark, tmp_path):
    """The file is made up of zeros, which take no disk, and one end."""
    tokens, end = (1 << 30) + 5000, (1 << 30) + 7
    with open(tmp_path / "large file", "wb") as f:
        f.seek(2 * end)
        f.write(b"\1\0")
        f.truncate(2 * tokens)
    found = document_lengths(spark, str(tmp_path), end_id=1).orderBy("doc_no").collect()
    assert [tuple(r)[1:] for r in found] == [(0, 0, end), (1, end + 1, tokens - end - 1)]
