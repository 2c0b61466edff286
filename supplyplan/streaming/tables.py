"""The live sites table, maintained by a stream.

A batch adds one partial state row for each site that it names: the latest add, delete
and refresh. Merging partial states takes maxima, which do not depend on order, so a
batch that holds a later command than one still to come is completed when that
command arrives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.operators.sites import SITE_KEYS, live_sites
from supplyplan.sources.growing import GrowingTables


# Live sites --------------------------------------------------------------

def site_partial_state(commands: DataFrame) -> DataFrame:
    """Per site: the latest add (with its settings), delete and refresh."""
    op = F.col("op")
    add = F.struct("command_id", "ts", "access_code", "ttl_minutes", "warn_seconds",
                   "urgent_seconds")
    return commands.groupBy(*SITE_KEYS).agg(
        F.max(F.when(op == "add", add)).alias("a"),
        F.max(F.when(op == "delete", F.col("command_id"))).alias("d"),
        F.max(F.when(op == "refresh", F.struct("command_id", "ts"))).alias("r"))


def _merged_state(state: DataFrame) -> DataFrame:
    return state.groupBy(*SITE_KEYS).agg(F.max("a").alias("a"), F.max("d").alias("d"), F.max("r").alias("r"))


def append_site_state(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Merge one batch of site commands into the stored site state."""
    GrowingTables(batch.sparkSession, state_dir, {"sites": _merged_state}).add(
        {"sites": site_partial_state(batch.where(F.col("op") != "heartbeat"))}, batch_id)


def live_sites_from_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The live sites table implied by the stored site state."""
    merged = _merged_state(GrowingTables(spark, state_dir).read("sites"))
    # Re-expand the merged maxima into at most three commands per site and
    # apply the batch rules to them.
    commands = merged.select(*SITE_KEYS, F.inline(F.array(
        F.struct(F.col("a.command_id").alias("command_id"), F.lit("add").alias("op"),
                 F.col("a.ts").alias("ts"), F.col("a.access_code").alias("access_code"),
                 F.col("a.ttl_minutes").alias("ttl_minutes"),
                 F.col("a.warn_seconds").alias("warn_seconds"),
                 F.col("a.urgent_seconds").alias("urgent_seconds")),
        F.struct(F.col("d").alias("command_id"), F.lit("delete").alias("op"),
                 F.lit(None).cast("timestamp").alias("ts"),
                 F.lit(None).cast("string").alias("access_code"),
                 *[F.lit(None).cast("int").alias(c)
                   for c in ("ttl_minutes", "warn_seconds", "urgent_seconds")]),
        F.struct(F.col("r.command_id").alias("command_id"), F.lit("refresh").alias("op"),
                 F.col("r.ts").alias("ts"), F.lit(None).cast("string").alias("access_code"),
                 *[F.lit(None).cast("int").alias(c)
                   for c in ("ttl_minutes", "warn_seconds", "urgent_seconds")]))))
    return live_sites(commands.where(F.col("command_id").isNotNull()))


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                checkpoint: str) -> None:
    """Run ``handler`` on every micro-batch of everything available."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()

