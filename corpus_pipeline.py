"""From raw documents to training tokens, in five stages.

1. Documents that the quality rules reject go.
2. Of documents with equal texts, one stays.
3. Of documents with nearly equal texts, one stays.
4. Sources are mixed to their target weights; a document may repeat.
5. What is left is encoded for training, and decoded again for comparison.

Each stage takes (spark, docs, tables_dir) and reads nothing but `docs`, which
has the columns of the documents table; all but the last return those columns.
Each row has a verdict of its own, also where rows share a doc_id or have none.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uwledger.llm import bpe, exact_dedup, quality_rules, simhash, source_mix
from uwledger.llm.shared import read_documents, stored


def keyed(docs: DataFrame, *first: Column) -> DataFrame:
    """`docs`, stored with a `_key` that no other row has.

    Keys are in the order of `first`, the doc_id and the row's number."""
    number = F.monotonically_increasing_id().alias("row")
    return stored(docs.withColumn("_key", F.struct(*first, "doc_id", number)), "rows")


def only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of `docs` whose `_key` is in `chosen`, without the key."""
    rows = chosen.select(F.col("_key.row").alias("_row"))
    return docs.join(rows, F.col("_key.row") == F.col("_row"), "left_semi").drop("_key")


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    docs = keyed(docs)
    return only(docs, quality_rules.quality(docs, "_key").where("kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each text."""
    docs = keyed(docs)
    return only(docs, exact_dedup.exact_duplicates(docs, "_key").where("kept"))


def unlike_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, for each group of near copies.

    A document without an id stays only if no other one of its group has one."""
    docs = keyed(docs, F.isnull("doc_id").alias("no_id"))
    return only(docs, simhash.near_duplicates(docs, "_key").where("_key = component_id"))


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, to the nearest whole number of times.

    Documents without words are in no mix and go."""
    columns, docs = docs.columns, keyed(docs)
    taken = source_mix.words_taken(*source_mix.mix_sources(docs, "_key", shuffle_col="doc_id")).where("taken > 0")
    times = taken.select(F.col("_key.row").alias("_row"), F.round(F.col("taken") / F.col("size")).cast("int").alias("_times"))
    mixed = docs.join(times.where("_times > 0"), F.col("_key.row") == F.col("_row"))
    return mixed.withColumn("_time", F.explode(F.sequence(F.lit(1), "_times"))).select(columns)


def training_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers in one
    binary value, and the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_BPE)
    encoded = bpe.encode_texts(docs, path)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_documents),
    ("SimHash near-dedup", unlike_documents),
    ("mixing sources to target weights", mixed_documents),
    ("BPE encoding and decoding", training_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next one reads it."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
