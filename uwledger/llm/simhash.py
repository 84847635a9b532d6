"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import arrow_batches, components, read_documents, schema_with, stored, texts_as_bytes

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
POINTS_A_TASK = 10_000
PAIRS_OF_BITS = 0x5555555555555555  # the lower bit of each two-bit segment


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """Link documents whose fingerprints differ in `max_bits` bits at most.

    Returns one row per document: its id, fingerprint (16 hexadecimal digits)
    and component_id, the smallest id that links reach. Texts are lower-cased
    (A-Z) and cut at ASCII white space. A text without words, or a null text,
    has fingerprint zero and is linked like any other. Rows with a null id are
    linked too; a component of such rows only has a null component_id.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    points = stored(prints.groupBy("point").agg(F.min(id_col).alias("first"), F.count("*").alias("copies")), "points")
    parts = components(close_points(points, max_bits)).withColumnRenamed("node", "point")
    named = parts.join(points, "point")
    named = named.join(named.groupBy("root").agg(F.min("first").alias("lowest")), "root").select("point", "lowest")
    ids = points.join(named, "point", "left").select("point", F.coalesce("lowest", "first").alias("component_id"))
    return prints.join(ids, "point").select(
        id_col, F.lower(F.lpad(F.hex("point"), 16, "0")).alias("fingerprint"), "component_id"
    )


def close_points(points: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all `points` within `max_bits` bits of each other.

    A fingerprint is mapped to the bit counts of its 32 two-bit segments; the
    Manhattan distance of two such vectors is never above their distance in
    bits. The segments form 2 * max_bits groups. A Manhattan distance of
    max_bits changes max_bits groups at most, so close points agree in max_bits
    groups and meet in a grid cell of those coordinates. The cell also has the
    counts of the segments shifted by one bit, which hold still as well and keep
    apart what agrees by chance. In each cell, points
    are first compared with its most frequent one (any one of several). Where this
    leaves different components in a cell, only points outside the largest of
    them are compared, with all that belong elsewhere. So a dense group of near
    copies costs a star, and a stranger among them one comparison with each, not
    all pairs. Links are not complete, but they connect whatever a complete list
    would connect.
    """
    # Each point is in many cells, so the points are spread over more tasks first.
    points = points.repartition(points.count() // POINTS_A_TASK + 1, "point")
    masks = F.array(*[F.struct(F.lit(m).alias("all"), F.lit(i).alias("inner")) for m, i in _cells(max_bits)])
    cells = points.select("point", "copies", F.explode(masks).alias("mask"))
    counts = _counts(F.col("point")).bitwiseAND(F.col("mask.all"))
    shifted = _counts(F.shiftrightunsigned("point", 1)).bitwiseAND(F.col("mask.inner"))
    cells = cells.select("point", "copies", F.xxhash64("mask.all", counts, shifted).alias("cell"))
    shared = cells.groupBy("cell").agg(F.count("*").alias("n"), F.max_by("point", "copies").alias("hub"))
    shared = shared.where("n > 1").select("cell", "hub")
    # Spark takes a table for as small as before explode(), so it is told not to broadcast this one.
    members = stored(cells.hint("merge").join(shared, "cell").select("cell", "point", "hub"), "cells")

    stars = members.where(F.col("point") != F.col("hub")).select(F.col("point").alias("a"), F.col("hub").alias("b")).distinct()
    stars = stored(stars.where(_close(F.col("a"), F.col("b"), max_bits)), "stars")
    roots = components(stars).withColumnRenamed("node", "point")
    members = members.join(roots, "point", "left").select("cell", "point", F.coalesce("root", "point").alias("part"))
    sizes = members.groupBy("cell", "part").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("cell").agg(F.count("*").alias("parts"), F.max_by("part", "n").alias("main")).where("parts > 1")
    members = stored(members.join(mixed.select("cell", "main"), "cell"), "cells")
    a, b = members.where("part <> main").alias("a"), members.alias("b")
    elsewhere = (F.col("b.part") == F.col("b.main")) | (F.col("a.part") < F.col("b.part"))
    across = a.join(
        b,
        (F.col("a.cell") == F.col("b.cell")) & (F.col("a.part") != F.col("b.part")) & elsewhere
        & _close(F.col("a.point"), F.col("b.point"), max_bits),
    )
    return stars.unionByName(across.select(F.col("a.point").alias("a"), F.col("b.point").alias("b")).distinct())


def _cells(max_bits: int) -> list[tuple[int, int]]:
    """Masks that keep max_bits of 2 * max_bits groups of two-bit segments: all of
    their segments, and those that stay inside a group when shifted by one bit."""
    edges = [2 * round(32 * i / (2 * max_bits)) for i in range(2 * max_bits + 1)] if max_bits else [0, 64]
    groups = [((1 << end) - (1 << start), (1 << end - 2) - (1 << start)) for start, end in zip(edges, edges[1:])]
    masks = (map(sum, zip(*chosen)) for chosen in combinations(groups, max(1, max_bits)))
    return [(m - (1 << 64) if m >> 63 else m, inner) for m, inner in masks]


def _counts(point: Column) -> Column:
    """Bit counts of the two-bit segments, each in the place of its segment."""
    low, high = (p.bitwiseAND(F.lit(PAIRS_OF_BITS)) for p in (point, F.shiftrightunsigned(point, 1)))
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def _close(a: Column, b: Column, max_bits: int) -> Column:
    """Manhattan distance of the bit counts as a lower bound, then the exact distance.

    Counts 0, 1 and 2 differ by one where their lowest bits differ, and by two
    where only the higher ones do."""
    apart = _counts(a).bitwiseXOR(_counts(b))
    one = apart.bitwiseAND(F.lit(PAIRS_OF_BITS))
    two = F.shiftrightunsigned(apart, 1).bitwiseAND(F.lit(PAIRS_OF_BITS))
    two = two.bitwiseAND(F.bitwise_not(one))
    return (F.bit_count(one) + 2 * F.bit_count(two) <= max_bits) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Each document's id and its fingerprint as a signed 64-bit number (`point`)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_batches(batches, 4 << 20):
            points = np.array([fingerprint(t, shingle_words) for t in texts_as_bytes(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(points.view(np.int64))], [id_col, "point"])

    return docs.select(id_col, text_col).mapInArrow(cut, schema_with(docs, [id_col], "point long"))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Each bit is set when more than half of the shingles' hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    spans = zip(starts, ends[shingle_words - 1 :]) if len(words) > shingle_words else [(0, len(joined))]
    hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans], ">u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 13):
        part = hashes[i : i + (1 << 13)]
        counts += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and its component of near copies."""
    return near_duplicates(read_documents(spark, tables_dir))
