"""Alignment of two tokenizers over the same texts."""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from .shared import arrow_batches, read_documents, schema_with, stored

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
# How byte-level tokenizers of this kind split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = 10_000  # characters of white space that the pattern's fast matcher still takes
KNOWN_WINDOWS = 1 << 19
SHARE_BYTES = 32 << 20  # of text whose links are added up before they are exchanged
PAIR = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])
ROW_TYPES = {  # of a text, then of a share
    **dict.fromkeys(["n_a", "n_b", "n_groups", "n_links"], pa.int64()),
    "groups_sha256": pa.string(), "windows": pa.binary(), "share": pa.int64(),
    "window_sizes": pa.binary(), "window_links": pa.binary(), "pairs": pa.list_(PAIR),
}
ROWS = """n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, windows binary, share long,
    window_sizes binary, window_links binary, pairs array<struct<a:int,b:int,n:bigint>>"""


class ByteTokenizer:
    """A byte-level tokenizer file; special tokens in texts are plain text.

    Where the file's merges are in the order of its ids, which makes both the same
    tokens, the faster of two libraries encodes."""

    def __init__(self, path: str):
        self.slow = Tokenizer.from_file(path)
        self.slow.encode_special_tokens = True
        self.slow.no_truncation()
        self.slow.no_padding()
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        special = {t["content"] for t in file["added_tokens"]}
        letters = byte_letters()
        vocabulary = {t: i for t, i in file["model"]["vocab"].items() if t not in special}
        ranks = {bytes(letters[c] for c in t): i for t, i in vocabulary.items()}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in file["model"]["merges"]]
        in_order = [vocabulary[m] for m in merged] == list(range(256, 256 + len(merged)))
        self.fast = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}) if in_order else None

    def encode(self, text: str) -> list[int]:
        if self.fast is None or len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def decode(self, ids: list[int]) -> bytes:
        return self.fast.decode_bytes(ids) if self.fast else b"".join(map(self.tokens.__getitem__, ids))


def byte_letters() -> dict[str, int]:
    """The byte for each letter of a byte-level vocabulary: printable bytes stand for
    themselves, the others take the letters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class PieceTokenizer:
    """A tokenizer file of pieces with byte fallback, which puts a space before each text."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        self.tokens = [self.token(i) for i in range(self.model.get_piece_size())]

    def token(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(itemgetter(*ids, 0)(self.tokens)[:-1])


@dataclass
class Alignment:
    """Texts of one batch, cut into windows. Window numbers index the aligner's lists."""

    n_a: list[int]
    n_b: list[int]
    windows: np.ndarray
    ends: np.ndarray  # of each text among the windows


class Aligner:
    """Aligns the tokens of two tokenizers, window by window.

    Both encode the whole text. Where a token that begins with a space starts in
    both at the same byte, the tokens before it end together: there a window ends.
    Most windows are single words. The alignment of a window follows from its ids
    alone, so it is worked out once for each tuple of ids and kept (up to `known`
    of them; then the store starts afresh).
    """

    def __init__(self, a_path: str, b_path: str, known: int = KNOWN_WINDOWS):
        self.a, self.b, self.known = ByteTokenizer(a_path), PieceTokenizer(b_path), known
        self.first_b = len(self.a.tokens)  # ids of B follow those of A
        tokens = [*self.a.tokens, *self.b.tokens]
        self.sizes = np.array([len(t) for t in tokens], np.int32)
        self.spaced = np.array([t[:1] == b" " for t in tokens])
        ids = [*range(len(self.a.tokens)), *range(len(self.b.tokens))]
        self.names = [f"{i}{end}" for n, i in enumerate(ids) for end in (",", "|" if n < self.first_b else ";")]
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[bytes, int] = {}  # by the ids of A and then of B
        self.groups: list[str] = []  # of each window, as text
        self.links: list[bytes] = []  # pairs of ids, four bytes each

    def align(self, texts: Sequence[str | None]) -> Alignment:
        """Cut texts into windows. A text that is null or empty, or that the tokens
        of either side don't add up to, has no tokens."""
        ids_a, ids_b = [], []
        for text in texts:
            a, b = (self.a.encode(" " + text), self.b.encode(text)) if text else ([], [])
            if text:
                whole = b" " + text.encode()
                if self.a.decode(a) != whole or self.b.decode(b) != whole:
                    a, b = [], []
            ids_a.append(array("I", a))  # a list takes ten times the memory
            ids_b.append(array("I", b))
        n_a, n_b = list(map(len, ids_a)), list(map(len, ids_b))
        a, b = (np.frombuffer(b"".join(ids), np.uint32) for ids in (ids_a, ids_b))
        b = b + np.uint32(self.first_b)
        cut_a, cut_b = self.cuts(a, b)
        per_a, per_b = np.diff(np.append(cut_a, len(a))), np.diff(np.append(cut_b, len(b)))
        ends = np.cumsum(per_a + per_b)
        ids = np.empty(len(a) + len(b), "<u4")
        ids[np.arange(len(a)) + np.repeat(ends - per_b - np.cumsum(per_a), per_a)] = a
        ids[np.arange(len(b)) + np.repeat(ends - np.cumsum(per_b), per_b)] = b
        data, ends = ids.tobytes(), (4 * ends).tolist()
        windows = [data[i:j] for i, j in zip([0, *ends], ends)]
        numbers = list(map(self.numbers.get, windows))
        if None in numbers:
            self.learn(list({w for w, n in zip(windows, numbers) if n is None}))
            numbers = list(map(self.numbers.__getitem__, windows))
        return Alignment(n_a, n_b, np.array(array("I", numbers), np.uint32), np.searchsorted(cut_a, np.cumsum(n_a)))

    def cuts(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in both id lists where a window begins."""
        starts, spaced = [], []
        for ids in (a, b):
            size = self.sizes[ids]
            spaced.append(np.flatnonzero(self.spaced[ids]))
            starts.append((np.cumsum(size) - size)[spaced[-1]])
        found = np.zeros((2, int(self.sizes[a].sum()) + 1), bool)
        found[0, starts[0]] = found[1, starts[1]] = True
        return spaced[0][found[1, starts[0]]], spaced[1][found[0, starts[1]]]

    def learn(self, windows: list[bytes]) -> None:
        """Align new windows, all at once.

        Each byte offset where a token of either side ends closes one link, between
        the two tokens that cover the byte before it. Where both sides end, it also
        closes a group."""
        ids = np.frombuffer(b"".join(windows), "<u4")
        side = ids >= self.first_b
        a, b = ids[~side], ids[side]
        ends_a, ends_b = np.cumsum(self.sizes[a]), np.cumsum(self.sizes[b])
        ending = np.zeros(ends_a[-1] + 1, np.uint8)
        ending[ends_a] = 1
        ending[ends_b] += 2
        ending = ending[ending > 0]
        of_a, of_b, closed = ending & 1 > 0, ending & 2 > 0, ending == 3
        before = lambda x: np.cumsum(x) - x
        in_a, in_b, group = before(of_a), before(of_b), before(closed)
        links = np.stack([a[in_a], b[in_b] - np.uint32(self.first_b)], axis=1).tobytes()

        tokens = np.array([len(w) // 4 for w in windows])
        window = np.repeat(np.arange(len(windows)), tokens)[~side][in_a]
        link_ends = 8 * np.cumsum(np.bincount(window, minlength=len(windows)))
        self.links += [links[i:j] for i, j in pairwise([0, *link_ends.tolist()])]

        names = []
        for part, groups in ((a, group[of_a]), (b, group[of_b])):
            names.append(2 * part.astype(np.int64) + (np.diff(groups, append=-1) != 0))
        order = np.argsort(np.concatenate([2 * group[of_a], 2 * group[of_b] + 1]), kind="stable")
        names = list(map(self.names.__getitem__, np.concatenate(names)[order].tolist()))
        self.groups += ["".join(names[i:j])[:-1] for i, j in pairwise([0, *np.cumsum(tokens).tolist()])]
        self.numbers.update(zip(windows, range(len(self.numbers), len(self.groups))))


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """One aligner per Python worker, which keeps its windows from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(a_path, b_path)


def align_texts(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and its aligned tokens: n_a, n_b, and `groups`, the runs of
    ids that cover the same bytes, as in `a1,a2|b1;a3|b2,b3`.

    Tokenizer A reads a space and the text, B adds that space itself. Null and
    empty texts, and texts that B doesn't keep byte for byte, have no tokens."""
    schema = schema_with(docs, [id_col], "n_a long, n_b long, groups string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_batches(batches, 4 << 20):
            known = aligner(a_path, b_path)
            if len(known.numbers) > known.known:
                known.forget()
            found = known.align(batch.column(1).to_pylist())
            columns = [pa.array(found.n_a), pa.array(found.n_b), pa.array(list(group_texts(known, found)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def group_texts(known: Aligner, found: Alignment) -> Iterator[str]:
    ends = pairwise([0, *found.ends.tolist()])
    return (";".join(map(known.groups.__getitem__, found.windows[i:j].tolist())) for i, j in ends)


def link_statistics(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well each document's links agree with those of the whole corpus.

    A link is a pair of tokens, one of each tokenizer, that share bytes; its count
    is how many links of all documents join the same two ids. Returns per row: id,
    n_a, n_b, n_groups, n_links, n_best (links whose count is the highest for their
    B id, ties included), count_sum (the counts of all its links) and
    groups_sha256, a digest of `align_texts`' groups ('' without tokens). Texts
    without tokens have zeros. Every row counts, repeated or not.

    Documents are aligned once. About SHARE_BYTES of texts form a share: its
    windows are numbered, its links added up, and only one row for each pair of
    ids leaves it. The corpus counts come back to the share in the same way, so no
    task ever holds more than a share, however frequent a pair is.
    """
    schema = schema_with(docs, [id_col], ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, share, texts, size = aligner(a_path, b_path), TaskContext.get().partitionId() << 32, [], 0
        for batch in arrow_batches(batches, 4 << 20):
            found = known.align(batch.column(1).to_pylist())
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in group_texts(known, found)]
            ids = batch.column(0).take(pa.array(range(batch.num_rows)))  # a copy, as a column keeps the texts beside it
            texts.append((ids, found, digests))
            size += batch.nbytes
            full = len(known.numbers) > known.known
            if full or size >= SHARE_BYTES:
                yield from share_rows(known, texts, share, id_col)
                share, texts, size = share + 1, [], 0
            if full:
                known.forget()
        if texts:
            yield from share_rows(known, texts, share, id_col)

    aligned = stored(docs.select(id_col, text_col).mapInArrow(run, schema), "alignments")
    pairs = aligned.where("pairs is not null").select(F.col("share").alias("of"), F.posexplode("pairs").alias("pair", "ids"))
    pairs = pairs.select("of", "pair", "ids.a", "ids.b", "ids.n")
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    best = F.col("count") == F.max("count").over(Window.partitionBy("b"))  # a row for each id of A at most
    counts = pairs.join(counts.withColumn("best", best), ["a", "b"]).select("of", "pair", "count", "best")

    added = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    out = schema_with(docs, [id_col], added)

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts["pair"].to_numpy())
        values = np.stack([counts[c].to_numpy()[order].astype(np.int64) for c in ("best", "count")])
        summary = pc.is_valid(texts["window_sizes"])
        sizes, links = (np.frombuffer(texts.filter(summary)[c][0].as_buffer(), "<u4") for c in ("window_sizes", "window_links"))
        per_window = sums(values[:, links], sizes)
        texts = texts.filter(pc.invert(summary))
        windows = texts["windows"].to_pylist()
        chosen = np.frombuffer(b"".join(windows), "<u4")
        n_best, count_sum = sums(per_window[:, chosen], [len(w) // 4 for w in windows])
        columns = {"n_best": pa.array(n_best), "count_sum": pa.array(count_sum)}
        return pa.table([columns[c] if c in columns else texts[c] for c in out.names], out.names)

    aligned = aligned.drop("pairs")
    return aligned.groupBy("share").cogroup(counts.groupBy("of")).applyInArrow(score, out)


def share_rows(known: Aligner, texts: list[tuple[pa.Array, Alignment, list[str]]], share: int, id_col: str) -> Iterator[pa.RecordBatch]:
    """A row for each text, with its windows numbered within the share, then one row
    with the links of those windows and the number of links between each pair of ids."""
    times = sum(np.bincount(found.windows, minlength=len(known.groups)) for _, found, _ in texts)
    windows, number = np.flatnonzero(times), (np.cumsum(times > 0) - 1).astype("<u4")
    times = times[windows]
    links = [known.links[w] for w in windows.tolist()]
    sizes = np.array([len(x) // 8 for x in links], np.int64)
    groups = np.array([known.groups[w].count("|") for w in windows.tolist()], np.int64)
    ids = np.frombuffer(b"".join(links), "<u8")  # of A in the low half, of B in the high one
    pairs, pair = np.unique(ids, return_inverse=True)
    n = np.bincount(pair, np.repeat(times, sizes), len(pairs)).astype(np.int64)

    def batch(ids: pa.Array, **columns: object) -> pa.RecordBatch:
        columns["share"] = [share] * len(ids)
        arrays = [pa.array(columns.get(name, [None] * len(ids)), kind) for name, kind in ROW_TYPES.items()]
        return pa.RecordBatch.from_arrays([ids, *arrays], [id_col, *ROW_TYPES])

    for id_column, found, digests in texts:
        mine = number[found.windows]
        n_groups, n_links = sums(np.stack([groups[mine], sizes[mine]]), np.diff(found.ends, prepend=0))
        packed = [mine[i:j].tobytes() for i, j in pairwise([0, *found.ends.tolist()])]
        counts = {"n_a": found.n_a, "n_b": found.n_b, "n_groups": n_groups, "n_links": n_links}
        yield batch(id_column, **counts, groups_sha256=digests, windows=packed)
    parts = [pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array((pairs >> 32).astype(np.int32)), pa.array(n)]
    joined = pa.ListArray.from_arrays([0, len(pairs)], pa.StructArray.from_arrays(parts, fields=list(PAIR)))
    packed = {name: [v.astype("<u4").tobytes()] for name, v in (("window_sizes", sizes), ("window_links", pair))}
    yield batch(pa.nulls(1, texts[0][0].type), **packed, pairs=joined)


def sums(values: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
    """Sums over neighbouring columns, `lengths` of them each."""
    total = np.concatenate([np.zeros((len(values), 1), np.int64), np.cumsum(values, axis=1)], axis=1)
    ends = np.cumsum(np.asarray(lengths, np.int64))
    return total[:, ends] - total[:, ends - np.asarray(lengths, np.int64)]


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of the byte-level and the piece tokenizer in $TOKENIZER_DIR over every document."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_documents(spark, tables_dir)
    return link_statistics(docs, os.path.join(folder, BYTE_BPE), os.path.join(folder, PIECE_BPE))
