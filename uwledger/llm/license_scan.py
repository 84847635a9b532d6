"""Licenses that documents name, by ordered signatures."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from . import license_signatures as signatures
from .shared import arrow_batches, read_documents, schema_with, texts_as_bytes

# Phrases that always count, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Blocks of signatures, the strongest first, with the certainty of a find.
BLOCKS = (
    (signatures.NOTICES, 0.98),
    (signatures.VERSIONED_NAMES, 0.95),
    (signatures.NAMES, 0.8),
    (signatures.MENTIONS, 0.4),
)
LETTERS_AND_DIGITS = b"0123456789abcdefghijklmnopqrstuvwxyz"
WORD_BYTES = bytes(
    b if b >= 0x80 or b in LETTERS_AND_DIGITS else b + 32 if ord("A") <= b <= ord("Z") else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class Signature:
    label: str
    gate: bytes
    pattern: re.Pattern[bytes]
    block: int
    score: float


@dataclass(frozen=True)
class Detection:
    start: int
    end: int
    label: str
    score: float


def whole_words(pattern: str) -> re.Pattern[bytes]:
    return re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode())


@lru_cache(maxsize=1)
def load_signatures() -> dict[bytes, list[Signature]]:
    """All signatures by their gate."""
    found: dict[bytes, list[Signature]] = {}
    for block, (lines, score) in enumerate(BLOCKS):
        for line in lines.strip().splitlines():
            label, gate, pattern = line.split(" | ", 2)
            found.setdefault(gate.encode(), []).append(Signature(label, gate.encode(), whole_words(pattern), block, score))
    return found


PHRASE_PATTERN = whole_words("|".join(PHRASES))
PHRASE_GATES = [phrase.encode() for phrase in PHRASES]


def normalised(text: bytes) -> bytes:
    """Words in lower case (A-Z) with one space between them."""
    return b" ".join(text.translate(WORD_BYTES).split())


def detect(text: bytes) -> list[Detection]:
    """What the signatures find in a normalised text.

    Where one find contains another, the stronger one stays, and of two from the
    same block the longer one. So no two finds that stay contain each other, and
    they are in order of both their starts and their ends."""
    finds = []
    for gate, gated in load_signatures().items():
        if gate in text:
            for s in gated:
                finds += [(s.block, m.start() - m.end(), m.start(), m.end(), s) for m in s.pattern.finditer(text)]
    finds.sort(key=lambda f: f[:3])
    starts: list[int] = []
    kept: list[Detection] = []
    for _, _, start, end, s in finds:
        after, inside = bisect_right(starts, start), bisect_left(starts, start)
        if after and kept[after - 1].end >= end or inside < len(kept) and kept[inside].end <= end:
            continue
        starts.insert(after, start)
        kept.insert(after, Detection(start, end, s.label, s.score))
    return kept


def scan(text: bytes) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Words, places of the fixed phrases, their first and last word, labels of
    those phrases, all labels, and the certainty of the best find."""
    text = normalised(text)
    if not text:
        return 0, 0, None, None, "", "", 0.0
    fixed = list(PHRASE_PATTERN.finditer(text)) if any(p in text for p in PHRASE_GATES) else []
    found = detect(text)
    base = {PHRASES[m.group().decode()] for m in fixed}
    word = lambda m: text.count(b" ", 0, m.start())
    return (
        text.count(b" ") + 1,
        len(fixed),
        word(fixed[0]) if fixed else None,
        word(fixed[-1]) if fixed else None,
        ",".join(sorted(base)),
        ",".join(sorted(base | {d.label for d in found})),
        1.0 if fixed else max((d.score for d in found), default=0.0),
    )


def license_labels(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Name the licenses that each document mentions, quotes or links to.

    Texts are read as words of letters and digits in lower case. Two searches run
    over them. The fixed PHRASES always count: n_base places, the words at which
    the first and the last begin (from 0; null without any) and base_labels. The
    signatures are regular expressions in order of strength, from whole notices
    to vague mentions; each is only tried on texts that hold its gate. Of finds
    that contain each other, only the strongest stays, so a full notice of one
    license isn't also a mention of another.

    `labels` joins the labels of both, distinct and sorted. `score` is the
    certainty of the best find: 1 for a fixed phrase, 0 without any. Null and
    empty texts have no words and no labels. Each row is scanned by itself, in
    one pass without a shuffle.
    """
    added = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    schema = schema_with(docs, [id_col], added)
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_batches(batches):
            columns = zip(*map(scan, texts_as_bytes(batch.column(1))))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document."""
    return license_labels(read_documents(spark, tables_dir))
