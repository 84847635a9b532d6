"""Language of a text, by logistic regression on its character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared import arrow_batches, read_documents, schema_with

FEATURES = 1 << 13  # n-grams are hashed to so many columns
ORDERS = 3  # one to three characters
SAMPLE_PER_LANGUAGE = 600  # texts that the classifier is fitted on
SAMPLE_PARTS = 64
UNKNOWN = "und"
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01  # learning rate, its smoothing, elastic net
PASSES = 5


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # FEATURES x languages, mostly zero
    bias: np.ndarray
    temperature: float

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and calibrated probability of the likeliest language of each row."""
        p = softmax((tf_idf(counts, self.idf) @ self.weights + self.bias) / self.temperature)
        return p.argmax(1), p.max(1)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def ngram_counts(texts: list[str]) -> np.ndarray:
    """Counts of hashed character n-grams, one row per text."""
    texts = [t.lower() for t in texts]
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    row = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    counts, key = np.zeros(len(texts) * FEATURES, np.float32), np.zeros(len(chars), np.uint32)
    for n in range(ORDERS):
        whole = len(chars) - n
        if whole <= 0:
            break
        key = key[:whole] * np.uint32(0x01000193) + chars[n:] + np.uint32(n + 1)
        column = (key * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)
        inside = row[:whole] == row[n:]
        counts += np.bincount((row[:whole] * FEATURES + column)[inside], minlength=len(counts)).astype(np.float32)
    return counts.reshape(len(texts), FEATURES)


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def count_batches(batches: Iterator[pa.RecordBatch], rows: int = 128) -> Iterator[tuple[pa.RecordBatch, list[str], np.ndarray]]:
    for batch in arrow_batches(batches):
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            texts = [t or "" for t in part.column(part.num_columns - 1).to_pylist()]
            yield part, texts, ngram_counts(texts)


def fit_languages(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel | None:
    """Learn the languages of `labelled`; None if it has no labelled text.

    Document frequencies cover every labelled text. The classifier is fitted on
    `sample_per_language` texts of each language at most, those with the smallest
    hashes of id and text; a repeated row counts once, and ids may repeat: sparse multinomial logistic regression by
    follow-the-regularised-leader with an elastic net. Every fifth text is held
    back to find the temperature that makes the probabilities honest.
    """
    labelled = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    labelled = labelled.where("lang is not null and text is not null").withColumn("hash", F.xxhash64("lang", "id", "text"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(FEATURES, np.int64), 0
        for _, texts, counts in count_batches(batches):
            found, n = found + (counts > 0).sum(0), n + len(texts)
        columns = [pa.array(range(-1, FEATURES), pa.int32()), pa.array(np.concatenate([[n], found]))]
        yield pa.RecordBatch.from_arrays(columns, ["feature", "n"])

    seen = labelled.select("text").mapInArrow(frequencies, "feature int, n long").groupBy("feature").agg(F.sum("n")).collect()
    n_texts, *found = (n for _, n in sorted(seen)) if seen else (0,)
    if not n_texts:
        return None
    idf = np.log((1 + n_texts) / (1 + np.array(found))).astype(np.float32) + 1

    # Ranked in parts first, so that one language's rows never meet in one task.
    chosen = labelled.groupBy("lang", "hash").agg(F.pmod("hash", F.lit(SAMPLE_PARTS)).alias("part"))
    for keys in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))
        chosen = chosen.withColumn("rank", rank).where(F.col("rank") <= sample_per_language)
    sample = labelled.join(chosen.select("hash", "rank"), "hash").dropDuplicates(["hash"]).select("rank", "lang", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, counts in count_batches(batches):
            rows = [(np.flatnonzero(x).astype("<u2").tobytes(), x[x > 0].astype("<f4").tobytes()) for x in tf_idf(counts, idf)]
            columns = [part.column(0), part.column(1), *(pa.array(c, pa.binary()) for c in zip(*rows))]
            yield pa.RecordBatch.from_arrays(columns, ["rank", "lang", "columns", "x"])

    rows = sample.mapInArrow(features, "rank int, lang string, columns binary, x binary").collect()
    rows = [(lang, np.frombuffer(c, "<u2"), np.frombuffer(x, "<f4")) for _, lang, c, x in sorted(rows)]
    return fit(rows, idf)


def fit(rows: list[tuple[str, np.ndarray, np.ndarray]], idf: np.ndarray) -> LanguageModel:
    languages = sorted({lang for lang, _, _ in rows})
    eye = np.eye(len(languages), dtype=np.float32)
    rows = [(eye[languages.index(lang)], np.append(c.astype(int), FEATURES), np.append(x, np.float32(1))) for lang, c, x in rows]
    held = rows[::5] if len(rows) >= 10 else rows
    taught = [r for i, r in enumerate(rows) if i % 5] if len(rows) >= 10 else rows
    z = np.zeros((FEATURES + 1, len(languages)), np.float32)
    squares = np.zeros_like(z)

    def weights(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(squares)) / ALPHA + L2)

    for _ in range(PASSES):
        for y, c, x in taught:
            w = weights(z[c], squares[c])
            gradient = x[:, None] * (softmax(x @ w) - y)
            more = squares[c] + gradient**2
            z[c] += gradient - (np.sqrt(more) - np.sqrt(squares[c])) / ALPHA * w
            squares[c] = more
    w = weights(z, squares)
    scores = np.array([x @ w[c] for _, c, x in held])
    truth = np.array([y for y, _, _ in held]) > 0
    temperature = min(np.geomspace(0.05, 5, 60), key=lambda t: -np.log(softmax(scores / t)[truth] + 1e-9).sum())
    return LanguageModel(languages, idf, w[:-1], w[-1], float(temperature))


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's id, lang_pred and score (the probability of that language).

    A null text, a text without letters, and every text when there was nothing
    to learn from, are `und` with score zero. Only the text is looked at.
    """
    schema = schema_with(docs, [id_col], "lang_pred string, score double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts, counts in count_batches(batches):
            known = [model is not None and any(map(str.isalpha, t)) for t in texts]
            best, score = model.predict(counts) if model else (np.zeros(len(texts), int), np.zeros(len(texts)))
            names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores = pa.array(np.where(known, score, 0.0).astype(float))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), scores], schema.names)

    return docs.select(id_col, text_col).mapInArrow(predict, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labels."""
    docs = read_documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
