"""Document quality by weak supervision: rules vote, expectation-maximisation weighs them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import arrow_batches, read_documents, schema_with, stored, texts_as_bytes

MIN_WORDS = 50
MAX_REPEATED = 0.5  # share of words in repeated three-word windows
SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))  # all but the first byte of a character
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
NEITHER_LETTER_NOR_SPACE = bytes(b for b in range(128) if not chr(b).isalpha() and b not in SPACE)
MARKS = b".,;:!?"

# Each rule measures a text and finds it good up to the first bound, bad from
# the second, and abstains between them.
RULES = {
    "symbols_per_word": (0.05, 0.25),
    "marks_per_word": (0.05, 0.3),  # ! and ?
    "capital_share": (0.2, 0.5),
    "repeated_share": (0.15, 0.4),
    "repeated_line_share": (0.3, 0.7),
    "commonest_word_share": (0.15, 0.3),
    "letters_off_usual_word": (3.0, 6.0),  # mean word length against 6 characters
    "share_without_letters": (0.1, 0.3),  # words
    "symbol_runs_per_word": (0.02, 0.15),  # the same symbol three times
    "words_per_mark": (20.0, 30.0),  # at the end of a word
}
ROUNDS = 200
# Rates of bad votes that are imagined for every rule before any vote is seen, for
# good and for bad texts, as if from one in a hundred documents.
USUAL_RATES = (0.02, 0.5)
IMAGINED = 0.01


def measures(text: bytes) -> tuple[int, int, int, int, int, list[float]]:
    """Words, their characters, symbols, repeated lines, words in repeated
    three-word windows; and the value that each rule judges."""
    words = text.split()
    n = len(words)
    letters = len(text.translate(None, SPACE + CONTINUATION))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated_lines = len(lines) - len(set(lines))
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    repeated = repeated_words(codes, len(numbers))
    commonest = int(np.bincount(codes).max()) if n else 0
    marks = sum(text.count(bytes([mark, space])) for mark in MARKS for space in b" \n") + text.endswith(tuple(bytes([m]) for m in MARKS))
    values = [
        symbols / max(n, 1),
        (text.count(b"!") + text.count(b"?")) / max(n, 1),
        (len(text) - len(text.translate(None, CAPITALS))) / max(letters, 1),
        repeated / max(n, 1),
        repeated_lines / max(len(lines), 1),
        commonest / n if n >= MIN_WORDS else 0.2,
        abs(letters / max(n, 1) - 6),
        1 - len(text.translate(None, NEITHER_LETTER_NOR_SPACE).split()) / max(n, 1),
        sum(text.count(bytes([symbol]) * 3) for symbol in SYMBOLS) / max(n, 1),
        n / max(marks, 1) if n >= MIN_WORDS else 25,
    ]
    return n, letters, symbols, repeated_lines, repeated, values


def repeated_words(codes: np.ndarray, distinct: int) -> int:
    """Words in three-word windows that occur twice or more, each word counted once."""
    if len(codes) < 4:
        return 0
    windows = codes[:-2] * distinct + codes[1:-1]
    if distinct > 1 << 20:
        windows = np.unique(windows, return_inverse=True)[1]
    windows = windows * distinct + codes[2:]
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    found = np.isin(windows, twice)
    covered = np.zeros(len(codes), bool)
    for i in range(3):
        covered[i : i + len(found)] |= found
    return int(covered.sum())


def vote(values: list[float]) -> str:
    """One letter per rule: good, bad or abstaining."""
    return "".join("g" if v <= good else "b" if v >= bad else "-" for v, (good, bad) in zip(values, RULES.values()))


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Judge each document by rules whose reliability is learnt from their votes.

    Returns one row per document: id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, votes, quality (the probability that the text
    is good), base_failed and kept. A text of fewer than MIN_WORDS words, or
    with over half of its words in repeated windows, fails in any case. Null
    text has no words and fails. Equal rows get equal results.

    No labels are needed: the votes of all documents are counted per
    combination (three to the power of the rules at most), and only those counts
    reach the driver.
    """
    added = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, votes string"
    )
    schema = schema_with(docs, [id_col], added)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_batches(batches):
            rows = [(*m[:5], vote(m[5])) for m in map(measures, texts_as_bytes(batch.column(1)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], schema.names)

    judged = stored(docs.select(id_col, text_col).mapInArrow(judge, schema), "votes")
    counts = {v: n for v, n in judged.groupBy("votes").count().collect()}
    learnt, _ = learn_votes(counts)
    known = docs.sparkSession.createDataFrame(list(learnt.items()), "votes string, quality double")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return judged.join(F.broadcast(known), "votes").select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "votes", "quality",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= threshold)).alias("kept"),
    )


def learn_votes(counts: dict[str, int]) -> tuple[dict[str, float], np.ndarray]:
    """The probability of a good text for each combination of votes, and each
    rule's rate of bad votes for good texts and for bad ones.

    Expectation-maximisation on two classes. It starts from texts without a bad
    vote as good ones and then lets the votes decide: a rule that often stands
    alone gets a high rate for good texts, so that its vote hardly counts, while
    rules that agree make each other reliable. IMAGINED votes at USUAL_RATES
    keep rules sensible that hardly ever vote; they grow with the documents, so the
    result is the same for any number of copies of them.
    """
    votes = np.array([list(v) for v in counts]).reshape(len(counts), len(next(iter(counts), "")))
    n, bad, cast = np.array(list(counts.values()), float), votes == "b", votes != "-"
    imagined, good = IMAGINED * n.sum(), np.where(bad.any(1), 0.1, 0.95)
    rates = np.zeros((2, votes.shape[1]))
    for _ in range(ROUNDS if counts else 0):
        share = ((n * good).sum() + imagined / 2) / (n.sum() + imagined)
        odds = np.log(share) - np.log1p(-share)
        for i, (weight, usual, sign) in enumerate(zip((n * good, n * (1 - good)), USUAL_RATES, (1, -1))):
            rate = rates[i] = (weight @ bad + imagined * usual) / (weight @ cast + imagined)
            odds = odds + sign * np.where(bad, np.log(rate), np.where(cast, np.log1p(-rate), 0)).sum(1)
        good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return dict(zip(counts, good.tolist())), rates


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures, votes and verdict of every document."""
    return quality(read_documents(spark, tables_dir))
