"""Alignment of two tokenizers against a plain computation over byte offsets."""

from __future__ import annotations

import hashlib
import os
import tracemalloc
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from uwledger.llm import token_alignment
from uwledger.llm.token_alignment import BYTE_BPE, PIECE_BPE, ByteTokenizer, byte_letters

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A, B = os.path.join(FOLDER, BYTE_BPE), os.path.join(FOLDER, PIECE_BPE)
ODD = ["▁ is no space", "▁", " ", "  two  ", "a\n\n\nb", "日本語 テキスト", "<s> <|endoftext|> <0x41>", "x" * 3000, "\x00\x01", "1234 5678"]


def byte_sets(text):
    """Ids with the byte range of each token, for both tokenizers; None where bytes differ."""
    if not text:
        return None
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    letters = byte_letters()
    whole, sides = (" " + text).encode(), []
    pieces = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    sides.append(pieces)
    sides.append([(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)])
    if any(b"".join(t for _, t in side) != whole for side in sides):
        return None
    return [[(i, end - len(t), end) for (i, t), end in zip(side, accumulate(len(t) for _, t in side))] for side in sides]


def expected(texts):
    sides = [byte_sets(t) for t in texts]
    links = [[(i, j) for i, s, e in x[0] for j, u, v in x[1] if s < v and u < e] if x else [] for x in sides]
    count = Counter(pair for part in links for pair in part)
    highest = {}
    for (_, j), n in count.items():
        highest[j] = max(n, highest.get(j, 0))
    for x, mine in zip(sides, links):
        if not x:
            yield 0, 0, 0, 0, 0, 0, ""
            continue
        ends = sorted({e for _, _, e in x[0]} & {e for _, _, e in x[1]})
        cut = lambda side, low, high: ",".join(str(i) for i, _, e in side if low < e <= high)
        groups = ";".join(f"{cut(x[0], low, high)}|{cut(x[1], low, high)}" for low, high in zip([0, *ends], ends))
        best = sum(count[p] == highest[p[1]] for p in mine)
        yield len(x[0]), len(x[1]), len(ends), len(mine), best, sum(count[p] for p in mine), groups


@pytest.mark.parametrize("share", [1, 32 << 20])
def test_links_and_groups(spark, rows, monkeypatch, share):
    texts = [t and t[:1500] for _, t, *_ in rows] + ODD
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    monkeypatch.setattr(token_alignment, "SHARE_BYTES", share)
    want = {i: (*w[:-1], hashlib.sha256(w[-1].encode()).hexdigest() if w[-1] else "") for i, w in enumerate(expected(texts))}
    got = {r[0]: tuple(r)[1:] for r in token_alignment.link_statistics(df, A, B).collect()}
    assert got == want
    groups = {r.doc_id: r.groups for r in token_alignment.align_texts(df, A, B).collect()}
    assert groups == {i: w[-1] for i, w in enumerate(expected(texts))}


def test_rows_without_texts(no_docs, odd_docs):
    assert token_alignment.link_statistics(no_docs, A, B).count() == 0
    assert token_alignment.link_statistics(odd_docs, A, B).count() == odd_docs.count()
    assert token_alignment.link_statistics(odd_docs.where("text is null"), A, B).first()[1:] == (0,) * 6 + ("",)


def test_a_share_takes_little_memory_beyond_its_rows():
    known = token_alignment.Aligner(A, B)
    texts = [(pa.array([i]), known.align(["one two three " * 10_000]), [""]) for i in range(20)]
    n = sum(len(found.windows) for _, found, _ in texts)
    assert n >= 600_000
    tracemalloc.start()
    try:
        rows = sum(batch.num_rows for batch in token_alignment.share_rows(known, texts, 0, "doc_id"))
        assert rows == 21 and tracemalloc.get_traced_memory()[1] < 4 * n
    finally:
        tracemalloc.stop()


def test_both_encoders_agree():
    tokenizer = ByteTokenizer(A)
    assert tokenizer.fast is not None
    for text in [*ODD, " " * 50_000 + "x", "\n " * 20_000]:
        assert tokenizer.encode(text) == tokenizer.slow.encode(text, add_special_tokens=False).ids
