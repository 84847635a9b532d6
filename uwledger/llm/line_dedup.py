"""Delete runs of lines that occurred before, by a suffix array over lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import read_documents, stored

MIN_LINES = 3
MIN_WORDS = 51
WORDY = r"[^\x20\x09-\x0D]"


def dedupe_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Delete later copies of repeated runs that have `min_lines` lines or `min_words` words, or more.

    Returns one row per document: id, n_lines, n_removed, n_runs (maximal runs
    of deleted lines) and the remaining text. A run is a later copy if the same
    lines, in the same order, begin in a document with a smaller id or earlier
    in the same one. Lines without a word are no part of a run and stay. Null
    text counts as empty. Null ids come before all others. Equal rows are one
    document and keep the same lines; rows that share an id only are told apart
    by their text.
    """
    text = F.coalesce(text_col, F.lit(""))
    lines = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("own"), F.split(text, "\n").alias("lines"))
    wordy = F.filter(F.transform("lines", lambda x, i: F.struct(i.alias("line"), x.alias("text"))), lambda x: x.text.rlike(WORDY))
    entries = lines.select("id", "own", F.posexplode(wordy).alias("at", "entry"))
    # Two independent 64-bit hashes stand for a line; equal lines are neighbours in their order.
    entries = entries.select(
        "id", "own", "at", F.col("entry.line").alias("line"),
        F.xxhash64("entry.text").alias("a"), F.xxhash64(F.lit(min_lines), "entry.text").alias("b"),
        F.regexp_count("entry.text", F.lit(f"{WORDY}+")).alias("words"),
    )
    copies = later_copies(entries, min_lines, min_words)
    spans = copies.select("id", "own", F.explode(F.sequence("at", F.col("at") + F.col("n") - 1)).alias("at")).distinct()
    gone = spans.groupBy("id", "own").agg(F.sort_array(F.collect_list("at")).alias("gone"))
    joined = lines.withColumn("wordy", F.transform(wordy, lambda x: x.line)).alias("l").join(
        gone.alias("g"), F.col("l.id").eqNullSafe(F.col("g.id")) & (F.col("l.own") == F.col("g.own")), "left"
    )
    at = F.coalesce("gone", F.array().cast("array<int>"))
    removed = F.transform(at, lambda i: F.get("wordy", i))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), removed)
    runs = F.size(F.filter(at, lambda x, i: (i == 0) | (F.get(at, i - 1) != x - 1)))
    return joined.select(
        F.col("l.id").alias(id_col), F.size("lines").alias("n_lines"), F.size(at).alias("n_removed"), runs.alias("n_runs"),
        F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n").alias("text"),
    )


def later_copies(entries: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Places (id, own, at) where a run of n lines begins that began before, for
    every n below `min_lines` if the run has `min_words` words, and for `min_lines`.

    Longer repeated runs consist of such runs, so these cover all their lines.
    The suffixes of all documents, read as sequences of lines, are sorted by
    their first lines: the ranks by the first n lines at a place and at the next
    one give the order by the first n + 1 lines. Suffixes that share a rank are an
    interval of the suffix array whose common prefix has n lines at least. A
    suffix alone in its interval can't begin a repeated run and is left out, so
    each round handles only what is still repeated.
    """
    ranked = _rank(entries.select("id", "own", "at", "a", "b", "words", F.col("words").alias("last")), "array")
    copies = []
    for n in range(1, min_lines):
        copies.append(ranked.where(~F.col("first") & (F.col("words") >= min_words)).select("id", "own", "at", F.lit(n).alias("n")))
        ahead = ranked.select("id", "own", (F.col("at") - 1).alias("at"), F.col("rank").alias("b"), "last").alias("n")
        here = ranked.select("id", "own", "at", F.col("rank").alias("a"), "words").alias("h")
        same = F.col("h.id").eqNullSafe(F.col("n.id")) & (F.col("h.own") == F.col("n.own")) & (F.col("h.at") == F.col("n.at"))
        longer = here.join(ahead, same).select("h.id", "h.own", "h.at", "a", "b", (F.col("words") + F.col("last")).alias("words"), "last")
        ranked = _rank(longer, "array")
    copies.append(ranked.where("not first").select("id", "own", "at", F.lit(min_lines).alias("n")))
    return reduce(DataFrame.unionByName, copies)


def _rank(places: DataFrame, name: str) -> DataFrame:
    """Places that share (a, b) with another one, with the rank of that pair in
    the order of all pairs, and whether the place is the first of them. The words
    of the run at the place and of its last line stay."""
    place = F.struct("id", "own", "at")
    shared = places.groupBy("a", "b").agg(F.min(place).alias("lowest"), F.max(place).alias("highest"))
    shared = shared.where("lowest <> highest").select("a", "b", "lowest").orderBy("a", "b")
    shared = stored(shared.withColumn("rank", F.monotonically_increasing_id()), name)
    ranked = places.join(shared, ["a", "b"]).select("id", "own", "at", "rank", (place == F.col("lowest")).alias("first"), "words", "last")
    return stored(ranked.distinct(), name)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that occurred before."""
    return dedupe_lines(read_documents(spark, tables_dir))
