"""Running totals over a whole table in an order that depends on content alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyplan.llm.storage import stored

#: High bits of the order key that name a range of keys: 4096 ranges, so the
#: table of range totals has at most 4096 rows for each group.
RANGE_BITS = 12


def with_total_before(rows: DataFrame, name: str, order: Sequence[Column], amount: Column,
                      group: Column | None = None) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows that come earlier in the group.

    Rows are ordered by a hash of ``order``, so the result does not depend on
    how the table is split into files or partitions. Rows that agree in all of
    ``order`` are interchangeable; they are told apart by the partition they
    were read from, which also spreads a large set of copies over many tasks.
    No task sees a whole group: totals are carried from runs of equal keys to
    key ranges to the group. A null ``amount`` counts as 0, null groups are a
    group, and an input column called ``name`` is replaced.
    """
    keyed = stored(rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
        F.struct((F.lit(0) if group is None else group).alias("g")).alias("grp"),
        F.xxhash64(*order).alias("key"),
        F.coalesce(amount.cast("long"), F.lit(0)).alias("amount"),
        F.spark_partition_id().alias("part"),
    ), "keyed")
    span = F.shiftright("key", 64 - RANGE_BITS)
    runs = (keyed.groupBy("grp", "key", "part").agg(F.sum("amount").alias("run"))
            .withColumn("span", span))
    earlier = (Window.unboundedPreceding, -1)
    spans = runs.groupBy("grp", "span").agg(F.sum("run").alias("run")).select(
        "grp", "span", F.coalesce(F.sum("run").over(
            Window.partitionBy("grp").orderBy("span").rowsBetween(*earlier)), F.lit(0)).alias("before_span"))
    starts = (runs
              .withColumn("in_span", F.coalesce(F.sum("run").over(
                  Window.partitionBy("grp", "span").orderBy("key", "part").rowsBetween(*earlier)), F.lit(0)))
              .join(spans, ["grp", "span"])
              .select("grp", "key", "part", (F.col("before_span") + F.col("in_span")).alias("start")))
    in_run = Window.partitionBy("grp", "key", "part").orderBy("amount").rowsBetween(*earlier)
    return (keyed.join(starts, ["grp", "key", "part"])
            .withColumn("before", F.col("start") + F.coalesce(F.sum("amount").over(in_run), F.lit(0)))
            .select(*[F.col("row")[c].alias(c) for c in rows.columns if c != name], F.col("before").alias(name)))
