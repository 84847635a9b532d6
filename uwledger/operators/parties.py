"""Insured parties: names that are probably one party, and how many there are."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uwledger.functions import normalize_name
from uwledger.workspace import cut_lineage

PIECE = 3  # characters
SIMILAR = 0.7
LEVEL_COLUMNS = ("as_of_date", "branch", "cob", "tob")


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that it names more than once."""
    return F.transform(F.array(value), use)[0]


def name_pieces(name: str) -> Column:
    """The distinct runs of PIECE successive characters of a name at least that long."""
    starts = F.sequence(F.lit(1), F.char_length(name) - PIECE + 1)
    return F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(PIECE))))


def similar_names(ledger: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Insured names with a match: the most similar name that more ledger lines have
    (equals: the first in byte order), and the party at the end of those matches.

    Similarity is the share of three-character pieces that two names have in common.
    Only names with a shared key are compared (`comparison_keys`).
    """
    names = ledger.groupBy(normalize_name("insured_name").alias("name")).agg(F.count(F.lit(1)).alias("lines"))
    names = cut_lineage(names.where(F.char_length("name") >= PIECE), "names")
    keys = cut_lineage(comparison_keys(names, similar), "keys")

    # A name of one size looks for names of the other size, which look for it.
    sizes = {"a": ("size", "other"), "b": ("other", "size")}
    a, b = (keys.select(F.xxhash64(*sizes[x], "key").alias("key"), *[F.col(c).alias(f"{x}_{c}") for c in names.columns]) for x in "ab")
    ranks_before = (F.col("b_lines") > F.col("a_lines")) | (F.col("b_lines") == F.col("a_lines")) & (F.col("b_name") < F.col("a_name"))
    sizes_of = lambda p: F.array(F.size(F.array_intersect(p["a"], p["b"])), F.size(p["a"]) + F.size(p["b"]))
    both = F.struct(name_pieces("a_name").alias("a"), name_pieces("b_name").alias("b"))
    similarity = computed_once(computed_once(both, sizes_of), lambda n: n[0] / (n[1] - n[0]))
    pairs = a.join(b, "key").where(ranks_before).withColumn("similarity", similarity).where(F.col("similarity") >= similar)
    best = F.min(F.struct((-F.col("similarity")).alias("unlike"), (-F.col("b_lines")).alias("fewer"), F.col("b_name").alias("match")))
    matches = pairs.groupBy(F.col("a_name").alias("insured_name"), F.col("a_lines").alias("lines")).agg(best.alias("best"))
    matches = matches.select("insured_name", "lines", "best.match", (-F.col("best.unlike")).alias("similarity"))
    return with_party(cut_lineage(matches, "matches"))


def comparison_keys(names: DataFrame, similar: float) -> DataFrame:
    """Keys of each name, such that names at least `similar` alike share one.

    Names of m and n pieces that are so alike share t = similar / (1 + similar) * (m + n)
    pieces or more. Then k of the shared ones are among the n - t + k rarest of either
    name. A key is therefore a set of k of those, for one pair of sizes. Sets of three
    are shared by few names, however many there are; where a name would have very many
    of them, sets of two or single pieces do. Long names have rounded sizes.
    """
    single = names.select("name", F.explode(name_pieces("name")).alias("piece"))
    common = single.groupBy("piece").agg(F.count(F.lit(1)).alias("names"))
    rarest = F.array_sort(F.collect_list(F.struct("names", "piece")))["piece"]
    ranked = single.join(common, "piece").groupBy("name").agg(rarest.alias("pieces")).withColumn("n", F.size("pieces"))

    def rounded(n: Column) -> Column:
        step = F.when(n < 24, 1).when(n < 48, 2).when(n < 96, 4).otherwise(8)
        return (n - n % step).cast("int")

    # The small amounts keep rounding from losing a size or a piece.
    near = F.sequence(F.ceil(F.col("n") * similar - 1e-9), F.floor(F.col("n") / similar + 1e-9))
    ranked = ranked.select("*", rounded(F.col("n")).alias("size"), F.explode(F.array_distinct(F.transform(near, rounded))).alias("other"))
    least = F.ceil((F.col("size") + F.col("other")) * (similar / (1 + similar)) - 1e-9)
    spare = F.greatest("size", "other") - least
    ranked = ranked.withColumn("k", F.when(spare <= 4, 3).when(spare <= 7, 2).otherwise(1))
    # Two pieces that every name has let names of one or two pieces form sets of three.
    pieces = F.concat("pieces", F.array(F.lit(""), F.lit(" ")))
    ranked = ranked.withColumn("pieces", F.slice(pieces, F.lit(1), (F.col("n") - least + F.col("k")).cast("int")))

    def sets(k: int, pieces: Column, *chosen: Column) -> Column:
        if k == 1:
            return F.transform(pieces, lambda piece: F.xxhash64(*chosen, piece))
        rest = lambda i: F.slice(pieces, i + 2, F.size(pieces))
        return F.flatten(F.transform(pieces, lambda piece, i: computed_once(rest(i), lambda after: sets(k - 1, after, *chosen, piece))))

    k = F.col("k")
    keys = computed_once(F.col("pieces"), lambda p: F.when(k == 3, sets(3, p)).when(k == 2, sets(2, p)).otherwise(sets(1, p)))
    return ranked.select("name", "size", "other", F.explode(keys).alias("key")).join(names, "name")


def with_party(matches: DataFrame) -> DataFrame:
    """Follow each match to a name without one. Every step doubles the distance, so
    the longest chain takes as many steps as its length has binary digits."""
    parties = matches.withColumn("party", F.col("match"))
    while True:
        further = parties.select(F.col("insured_name").alias("party"), F.col("party").alias("further"))
        joined = cut_lineage(parties.join(further, "party", "left"), "parties")
        parties = joined.withColumn("party", F.coalesce("further", "party")).select(*matches.columns, "party")
        if joined.where("further is not null").isEmpty():
            return parties


def insured_summaries(ledger: DataFrame) -> DataFrame:
    """A sketch of the distinct insured names for each snapshot, branch, class and
    type of business. Sketches of the same names are equal and can be merged."""
    return ledger.groupBy(*LEVEL_COLUMNS).agg(F.hll_sketch_agg(normalize_name("insured_name"), F.lit(13)).alias("names"))


def insured_counts(summaries: DataFrame) -> DataFrame:
    """Distinct insured names (about 1% off) for every mix of the level columns, from
    stored summaries. Columns outside a level are null."""
    merged = summaries.cube(*LEVEL_COLUMNS).agg(F.hll_union_agg("names").alias("names"))
    return merged.select(*LEVEL_COLUMNS, F.hll_sketch_estimate("names").alias("insured"))
