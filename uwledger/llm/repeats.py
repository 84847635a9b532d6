"""Passages that repeat across documents, found with enhanced suffix arrays."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import arrow_batches, read_documents, schema_with, stored, texts_as_bytes

MIN_BYTES = 50
GRAM = 16
MOST_WINDOWS = 64  # in one piece
BUCKET_BYTES = 4 << 20  # of text for each bucket of pieces
SPAN = np.dtype([("start", "<i4"), ("n", "<u2")])  # n windows that begin at start
LONGEST_SPAN = 1 << 15  # spans end where one of so many windows would begin
KINDS = {"key": "<u8", "doc": "<i8", "piece": "<i4", "start": "<i4", "n": "<i4"}


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """Delete passages of `min_bytes` bytes or more that a document with a smaller id has too.

    Returns one row per document: id, n_bytes, n_spans (maximal deleted runs),
    n_removed (their bytes) and `left`, the remaining bytes. Ids are integers. If
    some are null or repeated, rows are taken in the order of their ids, nulls
    first, and of a hash of their texts; each row then counts as a document of its
    own, so of a row that was sent twice, one keeps its text. Null text counts as
    empty.

    Every window of `min_bytes` bytes is filed under the smallest hash of the
    16-byte strings in it, so equal windows meet under one key wherever they
    stand. Neighbouring windows with one key travel together as a piece. Pieces
    whose key is in one document only are out after the first exchange, which
    moves hashes and places but no text. For each other key, `maximal_repeats`
    looks for what its different pieces share; equal pieces count once.

    What a task can tell from its own documents is settled before each exchange
    and travels by document, not by key. So of a passage that very many documents
    have, each batch of documents sends two places, then one text, to its key.
    """
    size, rows, ids = docs.agg(F.sum(F.octet_length(text_col)), F.count("*"), F.count_distinct(id_col)).first()
    size = size or 0
    buckets = size // BUCKET_BYTES + 1
    key_bits = np.uint64((1 << min(64, size.bit_length() + 12)) - 1)  # enough that hardly any keys agree by chance
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(id_col), F.col(text_col))
    if ids < rows:
        order = [F.asc_nulls_first("doc"), F.xxhash64(text_col)]
        docs = docs.repartitionByRange(*order).sortWithinPartitions(*order)
        docs = stored(docs.withColumn("doc", F.monotonically_increasing_id()), "numbered")
    # No number is null now. Where Spark knows that, both joins below read the same rows.
    docs = docs.withColumn("doc", F.coalesce("doc", F.lit(0)))

    def file_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_batches(batches):
            found = [pieces(t, min_bytes) for t in texts_as_bytes(batch.column(1))]
            key = np.concatenate([f[0] for f in found]) & key_bits
            doc = np.repeat(batch.column(0).to_numpy(), [len(f[0]) for f in found])
            piece = np.concatenate([np.arange(len(f[0]), dtype=np.int32) for f in found])
            yield from sent({"key": key, "doc": doc, "piece": piece}, in_third_document(key, doc), buckets)

    places = docs.select("doc", text_col).mapInArrow(file_pieces, "bucket int, key binary, doc binary, piece binary, settled boolean")
    shared = places.groupBy("bucket").applyInArrow(_in_several_documents, "doc long, found binary")
    shared = shared.groupBy("doc").agg(F.collect_list("found").alias("found"))

    def cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_batches(batches, 4 << 20):
            texts, found = [], []
            for text, shared in zip(texts_as_bytes(batch.column(1)), batch.column(2).to_pylist()):
                chosen = from_bytes(shared, np.dtype(KINDS["piece"]))
                key, start, n = (c[chosen] for c in pieces(text, min_bytes))
                texts += [text[a : a + b + min_bytes - 1] for a, b in zip(start.tolist(), n.tolist())]
                found.append((key & key_bits, start, n))
            doc = np.repeat(batch.column(0).to_numpy(), [len(f[0]) for f in found])
            key, start, n = map(np.concatenate, zip(*found))
            columns = {"key": key, "doc": doc, "start": start, "n": n}
            yield from sent(columns, after_first(texts, doc.tolist()), buckets, texts)

    found = docs.join(shared, "doc").select("doc", text_col, "found", id_col).mapInArrow(
        cut_pieces, "bucket int, key binary, doc binary, start binary, n binary, settled boolean, text binary"
    )

    def repeated(group: pa.Table) -> pa.Table:
        copies, at, windows = columns_of(group.filter(group["settled"]), "doc", "start", "n")
        key, doc, start, n = columns_of(group.filter(pc.invert(group["settled"])), "key", "doc", "start", "n")
        ends = np.cumsum(n + np.int64(min_bytes - 1))
        unpack = zstandard.ZstdDecompressor().decompress
        text = b"".join(unpack(t) for t in group.column("text").to_pylist() if t)
        texts = [text[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        doc, start, end = later_copies(key.tolist(), doc.tolist(), start.tolist(), texts, min_bytes)
        spans = np.zeros(len(doc) + len(copies), SPAN)
        spans["start"] = np.concatenate([np.array(start, np.int32), at])
        spans["n"] = np.concatenate([np.array(end, np.int32) - np.array(start, np.int32) - min_bytes + 1, windows])
        return per_document(np.concatenate([np.array(doc, np.int64), copies]), spans)

    spans = found.groupBy("bucket").applyInArrow(repeated, "doc long, found binary")
    spans = spans.groupBy("doc").agg(F.collect_list("found").alias("spans"))

    schema = schema_with(docs, [id_col], "n_bytes long, n_removed long, n_spans long, left binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_batches(batches):
            rows = []
            for text, found in zip(texts_as_bytes(batch.column(1)), batch.column(2).to_pylist()):
                left, at, runs = [], 0, 0
                for start, n in sorted(from_bytes(found or (), SPAN).tolist()):
                    end = start + n + min_bytes - 1
                    if start > at or not runs:
                        left.append(text[at:start])
                        runs += 1
                    at = max(at, end)
                left = b"".join([*left, text[at:]])
                rows.append((len(text), len(text) - len(left), runs, left))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], schema.names)

    # Both joins take the same columns of `docs`, so Spark moves the texts once for both.
    return docs.join(spans, "doc", "left").select(id_col, text_col, "spans").mapInArrow(cut, schema)


def pieces(text: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first window and number of windows of each piece of a text."""
    if len(text) < min_bytes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    eights = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    key = eights[: 8 - GRAM] * np.uint64(0x9E3779B97F4A7C15) + eights[GRAM - 8 :] * np.uint64(0xC2B2AE3D27D4EB4F)
    key ^= key >> np.uint64(29)
    key *= np.uint64(0xBF58476D1CE4E5B9)
    key ^= key >> np.uint64(32)
    width, span = min_bytes - GRAM + 1, 1
    while span < width:
        step = min(span, width - span)
        key = np.minimum(key[:-step], key[step:])
        span += step
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    n = np.diff(np.append(starts, len(key)))
    if n.max() > MOST_WINDOWS:
        parts = -(-n // MOST_WINDOWS)
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, n = np.repeat(starts, parts) + within * MOST_WINDOWS, np.repeat(n, parts) - within * MOST_WINDOWS
        n = np.minimum(n, MOST_WINDOWS)
    return key[starts], starts.astype(np.int32), n.astype(np.int32)


def in_third_document(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether two other documents come before a place's document with its key."""
    order = np.argsort(key, kind="stable")
    key, doc = key[order], doc[order]
    new_key = np.concatenate([[True], key[1:] != key[:-1]])[: len(key)]
    documents = np.cumsum(new_key | (np.diff(doc, prepend=doc[:1]) != 0))
    first = np.maximum.accumulate(np.where(new_key, documents, 0))
    third = np.zeros(len(key), bool)
    third[order] = documents - first >= 2
    return third


def after_first(texts: list[bytes], docs: list[int]) -> np.ndarray:
    """Whether a document with a smaller id has the same piece."""
    first: dict[bytes, int] = {}
    for text, doc in zip(texts, docs):
        if first.setdefault(text, doc) > doc:
            first[text] = doc
    return np.array([first[text] < doc for text, doc in zip(texts, docs)], bool)


def sent(columns: dict[str, np.ndarray], settled: np.ndarray, buckets: int, texts: list[bytes] | None = None) -> Iterator[pa.RecordBatch]:
    """Packed places: open ones to the bucket of their key, with their texts if
    there are any, and settled ones to a bucket of their document."""
    pack = zstandard.ZstdCompressor().compress
    for done in (False, True):
        chosen = np.flatnonzero(settled == done)
        part = {name: c[chosen] for name, c in columns.items()}
        if done and texts is not None:
            part = in_one_piece(part)
        target = part["doc"].view(np.uint64) if done else part["key"]
        # Rows with texts are large, so each is a batch of its own.
        groups = by_bucket(target, buckets)
        for batch in packed(target, buckets, part, 1 if texts is not None and not done else 1 << 10):
            batch = batch.append_column("settled", pa.array([done] * batch.num_rows))
            if texts is not None:
                text = [None] * batch.num_rows if done else [pack(b"".join([texts[i] for i in chosen[next(groups)[1]].tolist()]))]
                batch = batch.append_column("text", pa.array(text, pa.binary()))
            yield batch


def in_one_piece(places: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Places with neighbouring ones of a document joined; their keys no longer count."""
    order = np.lexsort((places["start"], places["doc"]))
    doc, start, n = (places[c][order] for c in ("doc", "start", "n"))
    apart = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + n[:-1]) | (np.diff(start // LONGEST_SPAN) != 0)
    first = np.flatnonzero(np.concatenate([[True], apart])[: len(doc)])
    n = np.add.reduceat(n, first, dtype=np.int32) if len(n) else n
    return {"key": np.zeros(len(first), np.uint64), "doc": doc[first], "start": start[first], "n": n}


def by_bucket(key: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the keys of each bucket."""
    bucket = (key % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order])) + 1
    return ((int(bucket[part[0]]), part) for part in np.split(order, edges) if len(part))


def by_byte(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones and so on, which compresses better."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_bytes(parts: Sequence[bytes], kind: np.dtype) -> np.ndarray:
    """The values of several `by_byte` strings."""
    rows = [np.frombuffer(v, np.uint8).reshape(kind.itemsize, -1).T for v in parts]
    return np.ascontiguousarray(np.concatenate([np.zeros((0, kind.itemsize), np.uint8), *rows])).view(kind).ravel()


def packed(key: np.ndarray, buckets: int, columns: dict[str, np.ndarray], rows: int = 1 << 10) -> Iterator[pa.RecordBatch]:
    """One row per bucket, `rows` to a batch, with each column's values as bytes."""
    parts = list(by_bucket(key, buckets))
    for i in range(0, len(parts), rows):
        chosen = parts[i : i + rows]
        values = (
            [by_byte(c[part]) for _, part in chosen]
            for c in columns.values()
        )
        arrays = [pa.array([b for b, _ in chosen], pa.int32()), *(pa.array(v, pa.binary()) for v in values)]
        yield pa.RecordBatch.from_arrays(arrays, ["bucket", *columns])


def columns_of(group: pa.Table, *names: str) -> Iterator[np.ndarray]:
    """The given columns of packed rows."""
    for name in names:
        yield from_bytes(group.column(name).to_pylist(), np.dtype(KINDS[name]))


def per_document(doc: np.ndarray, values: np.ndarray) -> pa.Table:
    """One row per document with its values as bytes."""
    order = np.argsort(doc, kind="stable")
    edges = np.flatnonzero(np.diff(doc[order], prepend=doc[order][:1] - 1)) if len(doc) else np.zeros(0, int)
    found = [by_byte(part) for part in np.split(values[order], edges[1:])] if len(doc) else []
    return pa.table([pa.array(doc[order][edges]), pa.array(found, pa.binary())], ["doc", "found"])


def _in_several_documents(group: pa.Table) -> pa.Table:
    key, doc, piece = columns_of(group.filter(pc.invert(group["settled"])), "key", "doc", "piece")
    chosen = np.zeros(0, np.int64)
    if len(key):
        order = np.argsort(key, kind="stable")
        edges = np.flatnonzero(np.diff(key[order], prepend=~key[order][:1]))
        several = np.minimum.reduceat(doc[order], edges) != np.maximum.reduceat(doc[order], edges)
        chosen = order[np.repeat(several, np.diff(np.append(edges, len(key))))]
    settled = columns_of(group.filter(group["settled"]), "doc", "piece")
    return per_document(*(np.concatenate([c[chosen], more]) for c, more in zip((doc, piece), settled)))


def later_copies(
    keys: list[int], docs: list[int], starts: list[int], texts: list[bytes], min_bytes: int
) -> tuple[list[int], list[int], list[int]]:
    """Spans (document, start, end) that a document with a smaller id has too."""
    first: dict[tuple[int, bytes], int] = {}
    for place in zip(keys, texts, docs):
        if first.get(place[:2], place[2]) >= place[2]:
            first[place[:2]] = place[2]
    variants = defaultdict(list)
    for (key, text), doc in first.items():
        variants[key].append((text, doc))
    partly: dict[tuple[int, bytes], list[tuple[int, int]]] = defaultdict(list)
    for key, several in variants.items():
        if len(several) > 1 and len({doc for _, doc in several}) > 1:
            for length, places in maximal_repeats([text for text, _ in several], min_bytes):
                lowest = min(several[i][1] for i, _ in places)
                for i, at in places:
                    if several[i][1] > lowest:
                        partly[key, several[i][0]].append((at, at + length))
    spans = []
    for key, text, doc, start in zip(keys, texts, docs, starts):
        if doc > first[key, text]:
            spans.append((doc, start, start + len(text)))
        elif partly:
            spans += [(doc, start + a, start + b) for a, b in partly.get((key, text), ())]
    return tuple(map(list, zip(*spans))) or ([], [], [])


def maximal_repeats(texts: Sequence[bytes], min_length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """All maximal repeats of `min_length` bytes or more: their length and every
    place (text, position) where they occur.

    The suffixes are sorted, and the lengths of their common prefixes are scanned
    with a stack. What is closed on it is a node of the tree of common-prefix
    intervals: its suffixes share a prefix that can't grow to the right. It is a
    maximal repeat if it can't grow to the left either, that is, if different
    bytes, or the start of a text, precede its places.
    """
    suffixes = sorted((t[a:], i, a) for i, t in enumerate(texts) for a in range(len(t) - min_length + 1))
    open_intervals: list[tuple[int, int]] = []  # common prefix, first suffix
    for rank in range(1, len(suffixes) + 1):
        shared = common_prefix(suffixes[rank - 1][0], suffixes[rank][0], min_length) if rank < len(suffixes) else 0
        begin = rank - 1
        while open_intervals and open_intervals[-1][0] > shared:
            length, begin = open_intervals.pop()
            places = [(i, a) for _, i, a in suffixes[begin:rank]]
            if any(a == 0 for _, a in places) or len({texts[i][a - 1] for i, a in places}) > 1:
                yield length, places
        if shared and (not open_intervals or open_intervals[-1][0] < shared):
            open_intervals.append((shared, begin))


def common_prefix(a: bytes, b: bytes, min_length: int) -> int:
    """Length of the common prefix, 0 if it is below `min_length`."""
    if a[:min_length] != b[:min_length]:
        return 0
    n = min(len(a), len(b))
    apart = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (apart.bit_length() + 7) // 8


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from every document as a repeat, and a digest of the rest."""
    left = remove_repeats(read_documents(spark, tables_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"))
