"""Lengths of the documents in flat token files that have no index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared import stored

BLOCK_TOKENS = 1 << 20
MOUNTED = "file:"
TASK_BYTES = 16 << 20  # of the files that one task reads


def document_lengths(
    spark: SparkSession, folder: str, end_id: int, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Find the documents in files of little-endian token ids.

    Returns rows (file, doc_no, first_token, n_tokens): documents end with
    `end_id`, which isn't counted; what follows the last one in a file is a
    document too, unless it is empty. Two ends in a row enclose an empty
    document. A document never continues in another file. An empty file or
    folder has no documents. If a file ends inside a token, that token is left out.

    Each file is cut into blocks that tasks search on their own. A running
    maximum and a running count over one small row for each block then tell where
    a block's first document began and what its number is. The ends themselves
    stay with their block, so no task gets all those of a file.

    In a mounted file system, tasks read their blocks only, and files may have any
    size. From other stores, Spark reads a file as one value, so files must be
    below 2 GB there.
    """
    size = block_tokens * token_bytes
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    files = files.where("length > 0").withColumnRenamed("path", "file")
    total, mounted = files.agg(F.coalesce(F.sum("length"), F.lit(0)), F.min(F.col("file").startswith(MOUNTED))).first()
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(size).cast("long"))).alias("start")
    if mounted:
        blocks = files.select("file", "length", starts).repartition(total // TASK_BYTES + 1, "file", "start")
        blocks = blocks.withColumn("block", F.lit(None).cast("binary"))
    else:
        blocks = files.select("file", "length", "content", starts)
        block = F.substring("content", (F.col("start") + 1).cast("int"), F.lit(size))
        blocks = blocks.select("file", "length", "start", block.alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for file, start, block in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
                data = block.as_buffer() if block.is_valid else read_range(file, start, size)
                ids = np.frombuffer(data, f"<u{token_bytes}", len(data) // token_bytes)
                found.append(np.flatnonzero(ids == end_id) + start // token_bytes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), pa.array(found, pa.list_(pa.int64()))],
                ["file", "length", "start", "ends"],
            )

    found = stored(blocks.mapInArrow(search, "file string, length long, start long, ends array<long>"), "ends")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.size("ends") > 0, F.element_at("ends", -1))
    summary = found.select("file", "start", last.alias("last"), F.size("ends").alias("n"))
    summary = summary.select(
        "file", "start",
        F.coalesce(F.max("last").over(before) + 1, F.lit(0).cast("long")).alias("first"),
        F.coalesce(F.sum("n").over(before), F.lit(0).cast("long")).alias("docs"),
    )
    found = found.join(summary, ["file", "start"])
    tokens = F.floor(F.col("length") / token_bytes)
    closing = (F.col("start") + size >= F.col("length")) & (F.coalesce(last + 1, F.col("first")) < tokens)
    found = found.withColumn("ends", F.when(closing, F.concat("ends", F.array(tokens))).otherwise(F.col("ends")))
    rows = found.select("file", "first", "docs", "ends", F.posexplode("ends").alias("i", "end"))
    first = F.when(F.col("i") == 0, F.col("first")).otherwise(F.get("ends", F.col("i") - 1) + 1)
    return rows.select("file", (F.col("docs") + F.col("i")).alias("doc_no"), first.alias("first_token"), (F.col("end") - first).alias("n_tokens"))


def read_range(file: str, start: int, size: int) -> bytes:
    """Up to `size` bytes of a file in a mounted file system."""
    with open("/" + file.removeprefix(MOUNTED).lstrip("/"), "rb") as f:
        f.seek(start)
        return f.read(size)
