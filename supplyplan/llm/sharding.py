"""A reproducible shuffle of a corpus into equal shards.

Every row gets a global number in content order. A Feistel network over the
numbers 0 to n-1 permutes them; the permuted number gives the shard (its
remainder) and the slot in the shard (its quotient). Anyone who knows a row's
number, the row count and the seed can compute where the row lies, without a
lookup table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.llm.running import with_total_before
from supplyplan.llm.storage import table

ROUNDS = 6
WALKS = 64


def permuted(number: Column, total: int, seed: int) -> Column:
    """The place of ``number`` (0 to total-1) in a seeded permutation of these numbers.

    The network works on pairs (left, right) with left < a and right < b, where
    a*b is at least ``total`` and exceeds it by less than a. A result beyond
    ``total`` is fed in again (cycle walking), which leads back into the range
    after few steps; should 64 steps not suffice, the query fails rather than
    repeat a place.
    """
    a = max(1, math.isqrt(max(total - 1, 0)) + 1)
    b = max(1, -(-total // a))

    def mixed(half: Column, i: Column, size: int) -> Column:
        return F.pmod(F.xxhash64(half, i, F.lit(seed)), F.lit(size))

    def one_round(s: Column, i: Column) -> Column:
        left, right = s["left"], s["right"]
        return F.struct(
            F.when(i % 2 == 0, (left + mixed(right, i, a)) % a).otherwise(left).alias("left"),
            F.when(i % 2 == 1, (right + mixed(left, i, b)) % b).otherwise(right).alias("right"))

    def network(x: Column) -> Column:
        halves = F.struct(F.floor(x / b).cast("long").alias("left"), (x % b).alias("right"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, one_round,
                           lambda s: s["left"] * b + s["right"])

    def walked(x: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(WALKS)), x,
                           lambda v, _: F.when(v < total, v).otherwise(network(v)))

    return F.transform(F.array(network(number.cast("long"))), lambda x: F.when(x < total, x).otherwise(
        F.transform(F.array(walked(x)), lambda y: F.when(y < total, y).otherwise(
            F.raise_error(F.lit("cycle walking did not end")).cast("long")))[0]))[0]


def shard_rows(rows: DataFrame, shards: int, order: Sequence[str], seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most. The result depends only on the
    values in the ``order`` columns, the row count and the seed. Rows that agree
    in all these columns, nulls included, are interchangeable. Input columns
    called ``shard`` or ``slot`` are replaced; an empty table gives no rows.
    """
    total = rows.count()
    numbered = with_total_before(rows, "slot", [F.col(f"`{c}`") for c in order], F.lit(1))
    place = permuted(F.col("slot"), total, seed)
    return (numbered.withColumn("slot", place)
            .withColumn("shard", (F.col("slot") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("slot") / shards).cast("long")))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies when the corpus is shuffled into eight shards.

    ``size`` is the text's UTF-8 bytes plus one. The law ``rows`` says that shard
    counts are at most one apart. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    documents = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return shard_rows(documents, 8, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
