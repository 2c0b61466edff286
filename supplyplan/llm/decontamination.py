"""Finding benchmark items inside documents.

A text window as long as an item is compared with every item by SimHash: a
64-bit fingerprint in which similar word sequences differ in few bits. Items are
indexed by four 16-bit blocks together with all values that differ from a block
in up to three bits. Two fingerprints at most 15 bits apart have a block at most
three bits apart, so the index finds every item within that radius. The pairs
found are then compared exactly, on weighted five-word shingles.

Only windows that can matter get a fingerprint. A window with similarity 0.8
lacks at most a fifth of the weight of an item's shingles. So it holds one of the
heaviest shingles that together weigh more than a fifth; those are looked up in the
texts, and each find gives a window.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyplan.llm.storage import stored, table

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
SHINGLE = 5
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
BLOCK_RADIUS = 3
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
#: Shingles of items that one pass over the texts looks up (some 50 MB on each
#: executor). A larger benchmark takes several passes.
SEEDS_AT_ONCE = 1_000_000


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _shingles(words: Column) -> Column:
    """The distinct runs of five words, in order; none in shorter texts."""
    starts = F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(1), F.size(words) - SHINGLE + 1)).otherwise(
        F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, SHINGLE), " ")))


def _weight(shingle: Column) -> Column:
    """Letters in a shingle: long words are rarer and say more."""
    return F.length(shingle).cast("long")


def simhash(shingles: Column) -> Column:
    """64 bits; each is the weighted majority of that bit in the shingles' hashes."""
    hashed = F.transform(shingles, lambda s: F.struct(F.xxhash64(s).alias("h"), _weight(s).alias("w")))

    def majority(hashes: Column, bit: Column) -> Column:
        votes = F.aggregate(hashes, F.lit(0).cast("long"), lambda total, s: total + F.when(
            F.getbit(s["h"], bit) == 1, s["w"]).otherwise(-s["w"]))
        return F.when(votes > 0, F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(
            F.lit(0).cast("long"))

    return F.transform(F.array(hashed), lambda hashes: F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
        lambda bits, bit: bits.bitwiseOR(majority(hashes, bit))))[0]


def _blocks(fingerprint: Column) -> Column:
    """The fingerprint's four blocks, each with its number."""
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, i * BLOCK_BITS).bitwiseAND(
        F.lit((1 << BLOCK_BITS) - 1)).alias("value")) for i in range(BLOCKS)])


def _total(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0).cast("long"), lambda t, s: t + _weight(s))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Weight of the shingles in both sets over the weight of those in either."""
    both = _total(F.array_intersect(a, b))
    return both / (_total(a) + _total(b) - both)


def find_items(documents: DataFrame, items: DataFrame, key: Column, similarity: float = 0.8) -> DataFrame:
    """Where documents (text) hold items (item_id, text): key, item_id, first_word, n_words, similarity.

    One row for each document key and item, for its most similar window; words
    count from 0. Every window of at least ``similarity`` whose fingerprint is
    within 15 bits of the item's is found; ``similarity`` must be 0.8 or more.
    Items with fewer than five words, null or empty texts have no shingles and
    are never found. Items with equal texts are all reported; rows that agree in
    ``key`` are reported as one.
    """
    if similarity < 0.8:
        raise ValueError("windows are only proposed for similarities of 0.8 or more")
    known = stored(items.select("item_id", _words(F.col("text")).alias("words"))
                   .select("item_id", F.size("words").alias("length"), _shingles(F.col("words")).alias("shingles"),
                           F.col("words"))
                   .where(F.size("shingles") > 0)
                   .withColumn("fingerprint", simhash(F.col("shingles"))), "items")
    heaviest = Window.partitionBy("words").orderBy(_weight(F.col("shingle")).desc(), "shingle")
    heavier = F.coalesce(F.sum(_weight(F.col("shingle"))).over(heaviest.rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(0))
    seeds = stored(
        known.select("length", "words", "shingles").distinct()
        .select("length", "words", _total(F.col("shingles")).alias("total"), F.explode("shingles").alias("shingle"))
        .withColumn("heavier", heavier)
        .where(F.col("heavier") * 5 <= F.col("total"))
        .select("length", _first_place("words", "shingle").alias("offset"),
                F.xxhash64("shingle").alias("seed"))
        .distinct(), "seeds")
    texts = documents.select(key.alias("key"), _words(F.col("text")).alias("words"))
    at = F.col("position")
    run = F.concat_ws(" ", "word", *[F.get("words", at + i) for i in range(1, SHINGLE)])
    first = F.greatest(at - F.col("offset"), F.lit(0))

    def opened(seeds: DataFrame) -> DataFrame:
        return (texts.select("key", "words", F.posexplode("words").alias("position", "word"))
                .withColumn("seed", F.xxhash64(run))
                .join(F.broadcast(seeds), "seed")
                .select("key", first.alias("first_word"),
                        F.slice("words", first + 1, F.col("length")).alias("window"))
                .where(F.size("window") >= SHINGLE))

    parts = max(1, math.ceil(seeds.count() / SEEDS_AT_ONCE))
    windows = stored(
        reduce(DataFrame.unionByName, [opened(seeds.where(F.pmod("seed", F.lit(parts)) == i)) for i in range(parts)])
        .dropDuplicates(["key", "first_word", "window"])
        .withColumn("shingles", _shingles(F.col("window")))
        .select("key", "first_word", F.size("window").alias("n_words"), "shingles",
                simhash(F.col("shingles")).alias("fingerprint")), "windows")

    near = F.lit([m for m in range(1 << BLOCK_BITS) if m.bit_count() <= BLOCK_RADIUS])
    index = (known.select("item_id", "fingerprint", F.explode(_blocks(F.col("fingerprint"))).alias("b"))
             .select("item_id", F.col("fingerprint").alias("item_print"), F.col("b.block"),
                     F.explode(F.transform(near, lambda m: F.col("b.value").bitwiseXOR(m.cast("long")))).alias("value")))
    place = ["key", "first_word", "n_words", "fingerprint"]
    pairs = (windows.select(*place, F.explode(_blocks(F.col("fingerprint"))).alias("b"))
             .select(*place, "b.block", "b.value")
             .join(index, ["block", "value"])
             .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS)
             .select(*place, "item_id").distinct()
             .join(windows, place)
             .join(known.select("item_id", F.col("shingles").alias("item_shingles")), "item_id"))
    return (pairs.withColumn("similarity", weighted_similarity(F.col("shingles"), F.col("item_shingles")))
            .where(F.col("similarity") >= similarity)
            .groupBy("key", "item_id")
            .agg(F.max_by(F.struct("first_word", "n_words", "similarity"),
                          F.struct(F.col("similarity"), -F.col("first_word"))).alias("best"))
            .select("key", "item_id", "best.*"))


def _first_place(words: str, shingle: str) -> Column:
    """The first position, from 0, at which the words of a shingle stand."""
    starts = F.sequence(F.lit(0), F.size(words) - SHINGLE)
    return F.filter(starts, lambda i: F.array_join(F.slice(words, i + 1, SHINGLE), " ") == F.col(shingle))[0]


def remove_contaminated(documents: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    key = F.md5(F.coalesce("text", F.lit("")))
    found = stored(find_items(documents, items, key, similarity).select("key").distinct(), "contaminated")
    return documents.join(found, key == found["key"], "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in the corpus: doc_id, item_id, where it stands and how similar."""
    found = find_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"),
                       F.struct("doc_id"))
    return found.select("key.doc_id", "item_id", "first_word", "n_words", "similarity")
