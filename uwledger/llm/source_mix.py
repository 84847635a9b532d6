"""Mix the documents of several sources to target shares of the words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared import read_documents, running_sum, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in the order of their names, repeating
VOLUME = 1.5  # words of the mix for each word of the input
MOST_PASSES = 2  # times that a document may be used
BLOCK_WORDS = 64
GOLDEN = 0.6180339887498949
SLOTS_A_BUCKET = 1 << 16
DOC_BUCKETS = 1024
CELLS = 4096


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = WEIGHTS, volume: float = VOLUME, most_passes: int = MOST_PASSES,
    block_words: int = BLOCK_WORDS, shuffle_col: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all documents in which each source fills its target share.

    Returns the documents (id, size in words, source_size, target) and the mix
    itself: rows (slot, source_no, id, pass_no, first_word, n_words), the
    pieces of documents that fill each slot in turn.

    The k-th point of the golden-ratio sequence, looked up among the cumulated
    targets, names the source of the k-th slot, so every stretch of the mix
    holds the sources in nearly their target shares. A source's documents,
    shuffled by a hash of `shuffle_col` (the id by default) and text, form one stream that is cut into blocks
    of `block_words`; its r-th slot takes its r-th block, and the last one ends
    at the target. A source that needs more words than it has starts over,
    `most_passes` times at most.

    Null text has size zero and takes no part. Null sources are one source,
    last in order. Equal rows each count. An input without words gives an
    empty mix and targets of zero.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))
    sized = docs.select(
        F.col(id_col), F.col(source_col).alias("_source"), size.alias("size"),
        F.xxhash64(F.col(shuffle_col or id_col), F.col(text_col)).alias("_order"),
    )
    sized = stored(sized, "sizes")
    sources = source_targets(sized, weights, volume, most_passes)
    sized = sized.join(sources, sized["_source"].eqNullSafe(sources["_name"])).drop("_source", "_name")
    sized = stored(sized.withColumn("_row", F.monotonically_increasing_id()), "sizes")

    slots = slot_schedule(sources, block_words)
    bucket = F.shiftrightunsigned("_order", 64 - DOC_BUCKETS.bit_length() + 1)
    stream = running_sum(
        sized.where("size > 0").withColumn("_bucket", bucket), ["source_no"], "_bucket", ["_order", "_row"], "size", "start"
    )
    passes = stream.withColumn("pass_no", F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1))))
    passes = passes.withColumn("start", F.col("start") + F.col("pass_no") * F.col("source_size"))
    passes = passes.withColumn("end", F.least(F.col("start") + F.col("size"), F.floor("target")))
    passes = passes.where("start < end")
    blocks = F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words))
    # Spark takes a table for as small as before explode(), so it is told not to broadcast this one.
    pieces = passes.withColumn("block", F.explode(blocks)).hint("merge").join(slots, ["source_no", "block"])
    first = F.greatest("start", F.col("block") * block_words)
    last = F.least("end", (F.col("block") + 1) * block_words)
    mix = pieces.select(
        "slot", "source_no", id_col, "_row", "pass_no", (first - F.col("start")).alias("first_word"), (last - first).alias("n_words")
    )
    return sized.select(id_col, "_row", "size", "source_size", "target"), mix


def source_targets(sized: DataFrame, weights: Sequence[float], volume: float, most_passes: int) -> DataFrame:
    """Per source (_name): source_no, source_size and target.

    `volume` times all words are shared out by weight. A source never gets more
    than `most_passes` times its words; what it can't take goes to the others by
    weight, until none is above. Only sums reach the driver, so there may be any
    number of sources.
    """
    named = sized.groupBy(F.col("_source").alias("_name")).agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("_name"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    named = stored(named.withColumn("source_no", number).withColumn("weight", weight), "sources")
    limit = F.col("source_size") * most_passes
    total = volume * (named.agg(F.sum("source_size")).first()[0] or 0)
    unit, found = 0.0, -1  # words for each unit of weight; sources at their limit
    while True:
        full = limit <= F.col("weight") * unit
        used, open_weight, n = named.agg(
            F.sum(F.when(full, limit).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))), F.count_if(full)
        ).first()
        if n == found or not open_weight:
            break
        unit, found = max(unit, (total - used) / open_weight), n
    target = F.least(limit.cast("double"), F.col("weight") * unit)
    return stored(named.select("_name", "source_no", "source_size", target.alias("target")), "targets")


def slot_schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """Rows (slot, source_no, block): which block of which source fills each slot."""
    spark = sources.sparkSession
    total = sources.agg(F.sum("target")).first()[0] or 0.0
    ends = F.sum("target").over(Window.orderBy("source_no")) / F.lit(total or 1.0)
    ranges = sources.select("source_no", ends.alias("high"), (ends - F.col("target") / F.lit(total or 1.0)).alias("low"))
    cell = lambda c: F.least(F.floor(c * CELLS), F.lit(CELLS - 1))
    ranges = ranges.where("low < high").withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    next_low = F.lead("low").over(Window.partitionBy("cell").orderBy("source_no"))
    ranges = ranges.withColumn("high", F.coalesce(next_low, F.lit(2.0)))  # no gap by rounding between neighbours
    first = F.row_number().over(Window.partitionBy("cell").orderBy("source_no")) == 1
    ranges = ranges.withColumn("low", F.when(first, F.lit(-1.0)).otherwise(F.col("low")))

    point: Column = ((F.col("id") + 0.5) * GOLDEN) % 1
    slots = spark.range(-(-int(total) // block_words)).select(F.col("id").alias("slot"), point.alias("point"))
    slots = slots.withColumn("cell", cell(F.col("point")))
    slots = slots.join(ranges, "cell").where("low <= point and point < high").select("slot", "source_no")
    slots = slots.withColumn("_bucket", F.floor(F.col("slot") / SLOTS_A_BUCKET)).withColumn("_one", F.lit(1).cast("long"))
    return running_sum(slots, ["source_no"], "_bucket", ["slot"], "_one", "block").select("slot", "source_no", "block")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each document, repeats counted."""
    return words_taken(*mix_sources(read_documents(spark, tables_dir)))


def words_taken(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """One row per document of a mix with `taken`, its words in the mix."""
    taken = mix.groupBy("_row").agg(F.sum("n_words").alias("taken"))
    return docs.join(taken, "_row", "left").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long"))).drop("_row")
