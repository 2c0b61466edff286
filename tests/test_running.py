"""Running state over groups that span several chunks, against a plain window."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from supplyplan.functions.running import carry


def test_chunks_give_the_same_state_as_one_window(spark):
    log = spark.range(300).select(F.col("id").alias("n"), (F.col("id") * 7 % 3).alias("site"),
                                  F.when(F.col("id") % 5 == 0, F.col("id")).alias("mark"))
    got = carry(log, ["site"], ["n"], {"before": F.col("mark")}, {"after": F.struct("n", "mark")}, chunk_bits=4)
    whole = Window.partitionBy("site").orderBy("n")
    want = log.withColumn("before", F.max("mark").over(whole.rowsBetween(Window.unboundedPreceding, -1))) \
        .withColumn("after", F.lead(F.struct("n", "mark")).over(whole))
    columns = ["n", "site", "mark", "before", "after"]
    assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, want.select(columns).collect()))
