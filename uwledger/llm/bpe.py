"""Byte-pair encoding that encodes chunks shared by many texts once."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from .shared import arrow_batches, read_documents, schema_with, texts_as_bytes

WORD_BPE = "word_bpe_49k.json"
CHUNK_WORDS = 1
KNOWN_CHUNKS = 1 << 18
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class ChunkEncoder:
    """Encodes texts with a tokenizer file, chunk by chunk.

    A text is cut before white space, where a rolling hash of the four bytes
    before the cut is divisible by `chunk_words`. The cuts depend on nothing but
    the text near them, so texts that share a passage share its chunks, however
    far it has moved. Each chunk is encoded once and kept. When `known_chunks` of
    them are in store, a new store begins, and takes from the one before it what
    comes up again. The default cuts at every word, which repeats most in prose.

    Joining chunks is right only if the tokenizer makes the same tokens of the
    whole. That turns on the characters at the join, so each new pair of them is
    tried once: both chunks are encoded together and compared, ids and decoded
    text. Where they disagree, the chunks are merged and encoded anew, until all
    joins of a text agree.
    """

    def __init__(self, path: str, chunk_words: int = CHUNK_WORDS, known_chunks: int = KNOWN_CHUNKS):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.glue = b" " if self.tokenizer.decoder is None else b""
        self.chunk_words, self.known_chunks = chunk_words, known_chunks
        self.edges: dict[str, int] = {}
        self.joins: dict[int, bool] = {}
        self.known: dict[bytes, tuple[bytes, bytes, int, int]] = {}
        self.older: dict[bytes, tuple[bytes, bytes, int, int]] = {}

    def encode(self, texts: Sequence[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Per text: its ids as little-endian unsigned 32-bit integers, and the text decoded from them."""
        cut = [self.chunks(t) for t in texts]
        if len(self.known) > self.known_chunks:
            self.older, self.known = self.known, {}
        new = set(chain.from_iterable(cut)) - self.known.keys()
        again = new & self.older.keys()
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        self.learn(new - again)
        for chunks in cut:
            parts = [self.known[c] for c in chunks]
            if len(parts) > 1 and not self.agree(chunks, parts):
                parts = self.repaired(chunks)
            yield b"".join([p[0] for p in parts]), self.glue.join([p[1] for p in parts if p[0]])

    def chunks(self, text: bytes) -> list[bytes]:
        if not text:
            return []
        data = np.frombuffer(text, np.uint8)
        space = SPACE[data]
        cuts = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        if self.chunk_words > 1:
            rolling = sum(data[np.maximum(cuts - k, 0)].astype(np.uint32) * np.uint32(31**k) for k in range(1, 5))
            cuts = cuts[(rolling * np.uint32(2654435761) >> 8) % self.chunk_words == 0]
        return [text[a:b] for a, b in pairwise([0, *cuts.tolist(), len(text)])]

    def learn(self, chunks: set[bytes]) -> None:
        new = list(chunks)
        for i in range(0, len(new), 10_000):
            part = new[i : i + 10_000]
            texts = [c.decode() for c in part]
            for chunk, text, (ids, decoded) in zip(part, texts, self.whole(texts)):
                left = text[: len(text) - len(text.lstrip()) + 1]
                edge = [self.edges.setdefault(e, len(self.edges)) for e in (left, text[-1])]
                self.known[chunk] = (ids, decoded, *edge)

    def whole(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        ids = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        decoded = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        return [(np.array(i, "<u4").tobytes(), d.encode()) for i, d in zip(ids, decoded)]

    def agree(self, chunks: list[bytes], parts: list[tuple[bytes, bytes, int, int]]) -> bool:
        pairs = {(a[3] << 32) + b[2]: i for i, (a, b) in enumerate(pairwise(parts))}
        for pair in pairs.keys() - self.joins.keys():
            i = pairs[pair]
            self.joins[pair] = self.joined(parts[i], parts[i + 1]) == self.whole([(chunks[i] + chunks[i + 1]).decode()])[0]
        return all(map(self.joins.__getitem__, pairs))

    def joined(self, a: tuple, b: tuple) -> tuple[bytes, bytes]:
        return a[0] + b[0], self.glue.join([p[1] for p in (a, b) if p[0]])

    def repaired(self, chunks: list[bytes]) -> list[tuple[bytes, bytes, int, int]]:
        while True:
            self.learn(set(chunks) - self.known.keys())
            parts = [self.known[c] for c in chunks]
            if self.agree(chunks, parts):
                return parts
            merged = chunks[:1]
            for chunk, (a, b) in zip(chunks[1:], pairwise(parts)):
                if self.joins[(a[3] << 32) + b[2]]:
                    merged.append(chunk)
                else:
                    merged[-1] += chunk
            chunks = merged


@lru_cache(maxsize=1)
def encoder(path: str, chunk_words: int) -> ChunkEncoder:
    """One encoder per Python worker, which keeps its chunks from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkEncoder(path, chunk_words)


def encode_texts(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", chunk_words: int = CHUNK_WORDS
) -> DataFrame:
    """Each document's id, its token ids (little-endian unsigned 32-bit integers
    in one binary value) and the text decoded from them. Null text counts as
    empty and has no tokens. Every row is encoded by itself, repeated or not."""
    return _encoded(docs, tokenizer_path, id_col, text_col, chunk_words, "ids binary, decoded string", lambda i, d: (i, d.decode()))


def encoding_digests(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", chunk_words: int = CHUNK_WORDS
) -> DataFrame:
    """Like `encode_texts`, with the number of tokens and SHA-256 digests in place
    of the ids and the text, to compare encodings without moving them."""
    digests = lambda i, d: (len(i) // 4, hashlib.sha256(i).hexdigest(), hashlib.sha256(d).hexdigest())
    added = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _encoded(docs, tokenizer_path, id_col, text_col, chunk_words, added, digests)


def _encoded(docs, tokenizer_path, id_col, text_col, chunk_words, added, result) -> DataFrame:
    schema = schema_with(docs, [id_col], added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_batches(batches, 1 << 20):
            rows = [result(*r) for r in encoder(tokenizer_path, chunk_words).encode(texts_as_bytes(batch.column(1)))]
            columns = [pa.array(c) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document under the word tokenizer in $TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE)
    return encoding_digests(read_documents(spark, tables_dir), path)
