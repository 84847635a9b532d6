"""Exact duplicates by distributed radix partitioning of the texts' bytes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import arrow_batches, read_documents, schema_with, stored, texts_as_bytes

FIRST_DIGIT = 64  # bytes
GROWTH = 4


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal once A-Z are lower-cased.

    Returns one row per document: its id, keep_id (the largest id of the
    group), group_size, kept and text_sha256 (of the lower-cased text).

    Texts are split from the first byte on: documents that agree in length and
    in the bytes so far stay together, and those that differ in the next bytes
    (the next digit) part. A document alone in its group, or at its end, is
    finished; the others go on with a digit four times as long, so the rounds
    grow with the logarithm of the longest repeated text. Groups are told apart
    by the bytes themselves, never by a digest. Only the digits' counts meet in
    one place, so a group may hold any share of the documents.

    Null texts count as empty, and all empty texts are one group. Of repeated
    rows with the same id, one stays. Null ids sort before all others.
    """
    rows = docs.select(id_col, text_col).mapInArrow(
        _first_digit, schema_with(docs, [id_col], "text_sha256 string, n_bytes long, head binary, rest binary")
    )
    sizes = rows.groupBy("n_bytes", "head").agg(F.count("*").alias("n"))
    first = rows.join(sizes, ["n_bytes", "head"]).select(
        F.monotonically_increasing_id().alias("_row"), id_col, "text_sha256", "n_bytes", "head", "n",
        F.when(F.col("n") > 1, F.col("rest")).alias("rest"),
    )
    first = stored(first, "first-digit")
    keep = F.struct(F.col(id_col).alias("id"), F.col("_row").alias("row"))
    finished = first.where("n = 1").select("_row", id_col, "text_sha256", "n", keep.alias("keep"))
    active, group, width = first.where("n > 1"), ["n_bytes", "head"], FIRST_DIGIT * GROWTH
    while not active.isEmpty():
        cut = active.select(
            "_row", id_col, "text_sha256", *group,
            F.expr(f"substring(rest, 1, {width})").alias("digit"), F.expr(f"substring(rest, {width + 1})").alias("rest"),
        )
        groups = cut.groupBy(*group, "digit").agg(
            F.count("*").alias("n"), F.max(keep).alias("keep"), F.min("_row").alias("next")
        )
        split = stored(
            cut.join(groups, [*group, "digit"]).select(
                "_row", id_col, "text_sha256", "n", "keep", F.col("next").alias("group"),
                F.when(F.col("n") > 1, F.col("rest")).alias("rest"),
            ),
            "digits",
        )
        ended = F.coalesce(F.length("rest"), F.lit(0)) == 0
        finished = finished.unionByName(split.where(ended).select(finished.columns))
        active, group, width = split.where(~ended), ["group"], min(width * GROWTH, 1 << 28)
    return finished.select(
        id_col, F.col("keep.id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("keep.row") == F.col("_row")).alias("kept"), "text_sha256",
    )


def _first_digit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrow_batches(batches):
        texts = [t.lower() for t in texts_as_bytes(batch.column(1))]  # of bytes, lower() changes A-Z only
        columns = [
            batch.column(0),
            pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
            pa.array(list(map(len, texts)), pa.int64()),
            pa.array([t[:FIRST_DIGIT] for t in texts], pa.binary()),
            pa.array([t[FIRST_DIGIT:] for t in texts], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, [batch.schema.names[0], "text_sha256", "n_bytes", "head", "rest"])


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(read_documents(spark, tables_dir))
