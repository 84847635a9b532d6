"""Collocations: phrases whose words stand together far more often than apart."""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared import arrow_batches, read_documents, stored, texts_as_bytes

MIN_COUNT = 10
TOP = 2000  # phrases of each language
CONTAINED = 50  # percent of its places at which a phrase is part of one longer phrase
SCALE = 1_000_000
UNKNOWN = "und"
SAMPLE_OF = 8  # one document in so many proposes phrases
SAMPLE_COUNT = 2  # times that a proposed phrase stands in the sample
SET_BITS = 27  # a set of phrases takes 2**27 bits, 16 MB, at most
BITMAP_BITS = 1 << 15  # of each piece in which Spark builds a set
SALTS = 8
HASH_SEED = 42
SEPARATORS = b".,;:!?\n\v\f\r"
LETTERS = bytes(
    10 if b in SEPARATORS else 32 if b == 9 else b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256)
)


@dataclass(frozen=True)
class PhraseSet:
    """Phrases as one bit for each hash. It has every phrase that was put in, and
    rarely another one, which then is counted for nothing."""

    bits: np.ndarray

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> np.uint64(65 - (8 * len(self.bits)).bit_length())
        return (self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0


@dataclass(frozen=True)
class Known:
    """Words and pairs of words that are thought or known to be frequent."""

    words: PhraseSet
    pairs: PhraseSet


def phrase_set(hashes: DataFrame) -> PhraseSet:
    """The set of the phrases in column `hash`, 16 bits or more for each up to SET_BITS."""
    size = min(SET_BITS, max(BITMAP_BITS.bit_length() - 1, (16 * hashes.count()).bit_length()))
    slot = F.shiftrightunsigned("hash", 64 - size) + 1
    pieces = hashes.groupBy(F.bitmap_bucket_number(slot)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)))
    bits = np.zeros((1 << size) // 8, np.uint8).reshape(-1, BITMAP_BITS // 8)
    for number, piece in pieces.collect():
        bits[number - 1] = np.frombuffer(piece, np.uint8)
    return PhraseSet(bits.ravel())


def known_phrases(counts: DataFrame) -> Known:
    word = lambda i: F.xxhash64("lang", F.get(F.split("phrase", " "), F.lit(i)))
    after = F.shiftleft(word(1), 1).bitwiseOR(F.shiftrightunsigned(word(1), 63))
    return Known(
        phrase_set(counts.where("words = 1").select(word(0).alias("hash"))),
        phrase_set(counts.where("words = 2").select(word(0).bitwiseXOR(after).alias("hash"))),
    )


def to_count(
    hashes: np.ndarray, joined: np.ndarray, proposed: Known | None, frequent: Known | None
) -> tuple[np.ndarray, np.ndarray]:
    """At which words a pair and a triple begin that this pass has to count.

    `hashes` has each word's hash, `joined` tells whether the next word is in the
    same piece. A first pass, over the sample, counts all pairs. The pass over all
    texts counts what the proposed phrases allow: pairs of proposed words and
    triples of two proposed pairs, proposed themselves or not. A further one counts
    what the frequent phrases allow and the pass before it didn't count. There, a
    triple may also have a pair that is counted at the same time.
    """
    if proposed is None:
        return joined, np.zeros(max(len(joined) - 1, 0), bool)
    pair = hashes[:-1] ^ (hashes[1:] << np.uint64(1) | hashes[1:] >> np.uint64(63))

    def allowed(known: Known, also: np.ndarray | bool = False) -> tuple[np.ndarray, np.ndarray]:
        word = known.words.has(hashes)
        pairs = joined & word[:-1] & word[1:]
        inner = joined & known.pairs.has(pair) | pairs & also
        return pairs, inner[:-1] & inner[1:]

    pairs, triples = allowed(proposed)
    if frequent is None:
        return pairs, triples
    more_pairs, more_triples = allowed(frequent, ~pairs)
    return more_pairs & ~pairs, more_triples & ~triples


def count_phrases(docs: DataFrame, proposed: Known | None = None, frequent: Known | None = None) -> DataFrame:
    """Rows (lang, phrase, n, words) of the phrases that `to_count` chooses, and of
    all words unless they were counted before. The row with no words has the
    number of all words. `docs` has the columns lang and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_batches(batches, 4 << 20):
            for lang in batch.column(0).unique().to_pylist():
                texts = texts_as_bytes(batch.column(1).filter(pc.equal(batch.column(0), lang)))
                for phrases, n in phrases_of(b"\n".join(texts), lang, proposed, frequent):
                    columns = [pa.array([lang] * len(n), pa.string()), phrases, pa.array(n, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    found = docs.select("lang", "text").mapInArrow(run, "lang string, phrase string, n long")
    words = F.when(F.col("phrase") == "", F.lit(0)).otherwise(F.size(F.split("phrase", " ")))
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).withColumn("words", words)


def phrases_of(text: bytes, lang: str, proposed: Known | None, frequent: Known | None) -> Iterator[tuple[pa.Array, Sequence[int]]]:
    """Phrases of each size and their counts within one text of several lines."""
    data = text.translate(LETTERS)
    words = data.split()
    if not words:
        return
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    code = np.array(array("q", list(map(numbers.__getitem__, words))), np.int64)
    names = pa.array(list(numbers), pa.string())
    if frequent is None:
        yield pa.array([""]), [len(words)]
        yield names, np.bincount(code)

    letters = np.frombuffer(data, np.uint8)
    inside = (letters != 32) & (letters != 10)
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    piece = np.cumsum(letters == 10, dtype=np.int32)[starts]
    seed = xxhash.xxh64_intdigest(lang.encode(), HASH_SEED)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in numbers), np.uint64, len(numbers))
    chosen = to_count(hashes[code], piece[1:] == piece[:-1], proposed, frequent)
    for size, begins in enumerate(chosen, 2):
        at = np.flatnonzero(begins)
        parts = [code[at + k] for k in range(size)]
        if len(names) ** size < 1 << 63:
            key, n = np.unique(sum(part * len(names) ** (size - k) for k, part in enumerate(parts, 1)), return_counts=True)
            parts = [key // len(names) ** (size - k) % len(names) for k in range(1, size + 1)]
        else:
            parts, n = np.unique(np.stack(parts), axis=1, return_counts=True)
        yield pc.binary_join_element_wise(*[names.take(pa.array(part)) for part in parts], " "), n


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, sample_of: int = SAMPLE_OF) -> DataFrame:
    """Exact counts (lang, phrase, n, words) of all phrases of one to three words
    that stand `min_count` times or more in their language, and the number of all
    words as a phrase of none.

    One document in `sample_of` proposes words and pairs. One pass over all texts
    then counts these and their border: every phrase whose shorter parts are all
    proposed. If a phrase turns out to be frequent that wasn't proposed, longer
    ones that contain it may have been missed, so one more pass counts everything
    that the frequent phrases allow. What it finds can't allow anything new, as it
    takes uncounted pairs for frequent; so the counts are whole for any sample.
    """
    sample = count_phrases(docs.where(F.pmod(F.xxhash64("text"), F.lit(sample_of)) == 0))
    sample = stored(sample.where((F.col("n") >= SAMPLE_COUNT) & (F.col("words") > 0)), "proposed-phrases")
    proposed = known_phrases(sample)
    counts = stored(count_phrases(docs, proposed).where(F.col("n") >= min_count), "phrases")
    parts = counts.where("words in (1, 2)")
    if parts.join(sample, ["lang", "words", "phrase"], "left_anti").isEmpty():
        return counts
    more = count_phrases(docs, proposed, known_phrases(parts)).where(F.col("n") >= min_count)
    return counts.unionByName(stored(more, "phrases"))


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, top: int = TOP,
    contained: int = CONTAINED, sample_of: int = SAMPLE_OF,
) -> DataFrame:
    """The strongest phrases of two and three words in each language.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends;
    phrases lie within a piece. A phrase counts if it stands `min_count` times or
    more. Cut in two, its parts stand l and r times; with a places of its own its
    score is floor(SCALE * a * a / (l * r)), for the weakest cut (the first of
    equals). A pair goes if one frequent triple around it has `contained` percent
    of its places.

    Returns lang, rank (from 1), phrase, a, l, r, n (words of the language) and
    score, the `top` rows of each language. Equal scores are ordered by a, then by
    the phrase's bytes. Null languages are `und`; null texts have no words.
    Repeated rows count each time. An empty table has no phrases.
    """
    docs = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    return ranked(frequent_phrases(docs, min_count, sample_of), top, contained)


def ranked(counts: DataFrame, top: int, contained: int) -> DataFrame:
    """The collocations among counted phrases (see `collocations`)."""
    words = F.split("phrase", " ")
    longer = counts.where("words = 3").select("lang", "n", F.explode(F.array(part(words, 1, 2), part(words, 2, 2))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    phrases = counts.where("words > 1").join(longer, ["lang", "phrase"], "left")
    phrases = phrases.where(F.coalesce(100 * F.col("longer") < contained * F.col("n"), F.lit(True)))

    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", cut)
    cuts = with_part(cuts, counts, part(words, 1, F.col("cut")), "l")
    cuts = with_part(cuts, counts, part(words, F.col("cut") + 1, F.col("words") - F.col("cut")), "r")
    exact = lambda c: F.col(c).cast("decimal(15,0)")
    score = F.call_function("div", SCALE * exact("a") * exact("a"), exact("l") * exact("r"))
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "weakest.*")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def part(words: Column, first: Column | int, n: Column | int) -> Column:
    """`n` of the words from `first` on, as a phrase."""
    return F.array_join(F.slice(words, first, n), " ")


def with_part(cuts: DataFrame, counts: DataFrame, text: Column, name: str) -> DataFrame:
    """Add column `name`: how often the part `text` of each phrase stands.

    A common word begins or ends very many phrases, so the counts of words have
    SALTS copies, each for its share of the phrases."""
    copies = F.when(F.col("words") == 1, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    found = counts.where("words in (1, 2)")
    found = found.select("lang", F.col("phrase").alias("part"), F.explode(copies).alias("salt"), F.col("n").alias(name))
    salt = F.when(F.contains(text, F.lit(" ")), F.lit(0)).otherwise(F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).cast("int"))
    return cuts.withColumns({"part": text, "salt": salt}).join(found, ["lang", "part", "salt"]).drop("part", "salt")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of all documents, by language."""
    return collocations(read_documents(spark, tables_dir))
