"""Log-likelihood of documents under a language model learnt from the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .recurrent import END, Moments, RecurrentModel
from .shared import arrow_batches, read_documents, schema_with, stored

VOCABULARY = 2000  # most frequent words that the recurrent model tells apart in any case
SEEN = 20  # times that any further word must be taught to be told apart too
MODEL_BYTES = 8 << 20  # of parameters, unless told otherwise; bounds the vocabulary
CLASSES = 32  # at least
HIDDEN = 24
ROUNDS = 3  # passes over all taught texts
CHUNK_BYTES = 24 << 20  # of text in one group
FIT_BYTES = 32 << 20  # of text that one model is fitted on between averages
SLICE = 1 << 14  # parameters in one row
END_WORD = b""  # no word is empty


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, each text with its end, and how many each has."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # What follows the last space is no word, so it stands for the end.
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(texts, "", " "))
    words = pc.ascii_split_whitespace(texts)
    return words.flatten().cast(pa.binary()), pc.list_value_length(words).to_numpy(zero_copy_only=False)


def numbers_of(words: pa.Array, numbers: dict[bytes, int]) -> np.ndarray:
    """The number of each word; those that have none share the one after the last."""
    place = pc.fill_null(pc.index_in(words, pa.array(numbers, pa.binary())), len(numbers))
    return np.array([*numbers.values(), len(numbers)], np.int32)[place.to_numpy(zero_copy_only=False)]


def score_texts(
    docs: DataFrame, taught: Column, id_col: str = "doc_id", text_col: str = "text",
    model_bytes: int = MODEL_BYTES,
) -> DataFrame:
    """Score every whole text by a model learnt from the rows where `taught` holds.

    Returns one row per document: id, n_tokens (words and one end), n_known
    (tokens that the taught texts have), train_tokens, base_score (log10
    probability by add-one word counts) and score (by the recurrent model).
    Null text counts as empty and has an end only. Equal rows count each.

    Words are counted over all taught texts. Documents are dealt into groups of
    about CHUNK_BYTES by a hash; a group asks for the counts of its own distinct
    words only, so no task or broadcast holds the whole vocabulary. The recurrent
    model is fitted on all taught texts. It knows the VOCABULARY most frequent
    words and all that are taught SEEN times, as far as its parameters fit into
    `model_bytes` of each task; the others share one class, within which their counts decide. If
    nothing is taught, every word is unknown and both scores rest on that.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    chunk = F.pmod(F.xxhash64(id_col, text_col), F.lit(size // CHUNK_BYTES + 1)).cast("int")
    docs = docs.select(id_col, text_col, F.coalesce(taught, F.lit(False)).alias("_taught"), chunk.alias("_chunk"))
    words = stored(docs.groupBy("_chunk").applyInArrow(_count_words, "_chunk int, word binary, n long"), "words")
    counts = stored(words.where("n > 0").groupBy("word").agg(F.sum("n").alias("count")), "counts")
    seen = F.count_if((F.col("count") >= SEEN) & (F.col("word") != END_WORD))
    total, distinct, often = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), seen).first()

    size_of_word = 4 * (4 * HIDDEN + 1)
    known_words = min(max(VOCABULARY, often), model_bytes // size_of_word)
    frequent = counts.where(F.col("word") != END_WORD).orderBy(F.desc("count"), "word").limit(known_words).collect()
    ends = counts.where(F.col("word") == END_WORD).first()
    numbers = {END_WORD: END} | {bytes(r["word"]): i + 1 for i, r in enumerate(frequent)}
    top = [ends["count"] if ends else 0, *(r["count"] for r in frequent)]
    model = RecurrentModel.new(top, HIDDEN, max(CLASSES, isqrt(len(top))))
    model = fit_in_parts(docs.where("_taught").select(text_col).coalesce(size // FIT_BYTES + 1), model, numbers)
    rare = total - sum(top) + max(0, distinct - len(top)) + 1

    added = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    schema = schema_with(docs, [id_col], added)

    def score(group: pa.Table, asked: pa.Table) -> pa.Table:
        known = asked.column("word").combine_chunks()
        count = asked.column("count").to_numpy()
        number = numbers_of(known, numbers)
        words, lengths = words_of(group.column(text_col).combine_chunks())
        place, begin = pc.index_in(words, known).to_numpy(), np.cumsum(lengths) - lengths
        base = np.log10(count + 1) - np.log10(total + distinct + 1)
        within = np.where(number == len(top), np.log10(count + 1) - np.log10(rare), 0)
        scores = model.score(np.split(number[place], begin[1:])) / np.log(10) + np.add.reduceat(within[place], begin)
        columns = [
            group.column(id_col), pa.array(lengths, pa.int64()), pa.array(np.add.reduceat(count[place] > 0, begin, dtype=np.int64)),
            pa.array([total] * len(lengths), pa.int64()), pa.array(np.add.reduceat(base[place], begin)), pa.array(scores),
        ]
        return pa.table(columns, schema.names)

    asked = words.join(counts, "word", "left").select("_chunk", "word", F.coalesce("count", F.lit(0)).alias("count"))
    return docs.groupBy("_chunk").cogroup(asked.groupBy("_chunk")).applyInArrow(score, schema)


def fit_in_parts(texts: DataFrame, model: RecurrentModel, numbers: dict[bytes, int]) -> RecurrentModel:
    """Fit `model` on every row of `texts`, which has one column.

    In each of ROUNDS rounds, each partition fits a model of its own on all its
    texts, from the same start. The next start is the mean of these models,
    weighted by their tokens. Parameters are added up slice by slice in tasks, so
    the driver gets one model a round, however many partitions there are."""
    schema = "slice int, tokens long, parameters binary"
    for k in range(ROUNDS):
        fit = partial(_fit_partition, model=model, numbers=numbers, rate=0.01 * (1 - 0.9 * k / (ROUNDS - 1)))
        means = texts.mapInArrow(fit, schema).repartition("slice").mapInArrow(_average, schema).collect()
        if means:
            means.sort(key=lambda r: r["slice"])
            model = model.with_flat(np.concatenate([np.frombuffer(r["parameters"], np.float32) for r in means]))
    return model


def _fit_partition(batches: Iterator[pa.RecordBatch], model: RecurrentModel, numbers: dict[bytes, int], rate: float) -> Iterator[pa.RecordBatch]:
    model = model.with_flat(model.flat())
    moments, n = Moments(model.p), 0
    for batch in arrow_batches(batches):
        if batch.num_rows:
            words, lengths = words_of(batch.column(0))
            model.fit([numbers_of(words, numbers)], moments, rate)
            n += len(words)
    if n:
        row = model.flat()
        yield _slices({i: (n, row[start : start + SLICE]) for i, start in enumerate(range(0, len(row), SLICE))})


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of each slice, weighted by tokens."""
    sums: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for i, n, row in zip(*(c.to_pylist() for c in batch.columns)):
            tokens, added = sums.get(i, (0, 0))
            sums[i] = tokens + n, added + n * np.frombuffer(row, np.float32).astype(float)
    if sums:
        yield _slices({i: (n, row / n) for i, (n, row) in sums.items()})


def _slices(rows: dict[int, tuple[int, np.ndarray]]) -> pa.RecordBatch:
    tokens, parameters = zip(*rows.values())
    columns = [pa.array(rows, pa.int32()), pa.array(tokens, pa.int64()), pa.array([x.astype(np.float32).tobytes() for x in parameters], pa.binary())]
    return pa.record_batch(columns, ["slice", "tokens", "parameters"])


def _count_words(group: pa.Table) -> pa.Table:
    """The distinct words of a group, and how often its taught texts have them."""
    words, lengths = words_of(group.column(1).combine_chunks())
    words, taught = words.dictionary_encode(), np.repeat(group.column(2).to_numpy(), lengths)
    distinct = words.dictionary
    counts = np.bincount(words.indices.to_numpy()[taught], minlength=len(distinct))
    columns = [pa.array([group.column(3)[0].as_py()] * len(distinct), pa.int32()), distinct, pa.array(counts, pa.int64())]
    return pa.table(columns, ["_chunk", "word", "n"])


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document, learnt from six sevenths of them."""
    docs = read_documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
