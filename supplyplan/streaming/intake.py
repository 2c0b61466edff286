"""Continuous export intake with the state of each site kept between batches.

A site's state is small: whether it is live, and the location that its exports must
match. New exports are judged against it as they arrive, so a batch costs what its own
rows cost, however long a site's history is. File bodies do not pass through the state:
they are read from the arrived files, and only for exports that become current stock.

Batches must bring commands in the order of their ids. A command that is delivered
again is known by its id and has no further effect.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from supplyplan.operators.exports import current_stock, export_lines, gated_headers, location_steps, parse_header
from supplyplan.operators.sites import SITE_KEYS
from supplyplan.policy import DEFAULT_POLICY, Policy
from supplyplan.schemas import SOURCE_SCHEMAS
from supplyplan.session import keyed_state
from supplyplan.sources.growing import GrowingTables

#: What happened to a site: a verdict on an export, or its stock ended with the site.
CLEARED = "cleared"
_STATE = ("last_command long, last_upload long, added_id long, region string, site_type string, site_label string,"
          " x_steps long, y_steps long")
_EVENTS = ("tenant_id long, site_name string, command_id long, verdict string, file string, file_name string,"
           " header string, size_bytes long")
_Event = Row(*[column.split()[0] for column in _EVENTS.split(",")])

# The processor travels with the job by value, so executors run it without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SiteIntake(StatefulProcessor):
    """Judges the exports of one site in command order."""

    def __init__(self, tolerance_steps: int) -> None:
        self.tolerance = tolerance_steps

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.site = handle.getValueState("site", _STATE)

    def handleInputRows(self, key: tuple, rows: Iterable[Row], timerValues: object) -> Iterator[Row]:
        if key[0] is None or key[1] is None:
            return
        last_command, last_upload, added_id, *anchor = self.site.get() if self.site.exists() else [None] * 8
        for row in sorted(rows, key=lambda r: (r.command_id, r.op is None)):
            if row.op is not None:
                if last_command is not None and row.command_id <= last_command:
                    continue
                last_command = row.command_id
                if row.op == "add" or added_id is not None:
                    added_id, anchor = (row.command_id if row.op == "add" else None), [None] * 5
                    yield _Event(*key, row.command_id, CLEARED, None, None, None, None)
                continue
            if last_upload is not None and row.command_id <= last_upload:
                continue
            last_upload = row.command_id
            verdict = row.fault or "unknown_site"
            if row.fault is None and added_id is not None:
                place = [row.region, row.site_type, row.site_label, row.x_steps, row.y_steps]
                if row.override_location or anchor[0] is None:
                    anchor = place
                near = all(abs(a - b) <= self.tolerance for a, b in zip(anchor[3:], place[3:]))
                verdict = "accepted" if near and anchor[:3] == place[:3] else "guard_mismatch"
            yield _Event(*key, row.command_id, verdict, row.file, row.file_name, row.header, row.size_bytes)
        self.site.update((last_command, last_upload, added_id, *anchor))

    def close(self) -> None:
        pass


def site_events(site_log: DataFrame, export_files: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One event for each arriving export (its verdict), and for each site that begins or ends.

    ``export_files`` has, beside its own columns, the ``file`` that each row came from.
    """
    meta = gated_headers(export_files, policy, "file").withColumn("meta", parse_header(F.col("header")))
    exports = meta.select(
        *SITE_KEYS, "command_id", F.lit(None).cast("string").alias("op"), "override_location", "file_name", "header",
        "size_bytes", F.coalesce("gate_reason", F.when(F.col("meta").isNull(), "bad_header")).alias("fault"),
        "meta.region", "meta.site_type", "meta.site_label",
        location_steps(F.col("meta.x"), policy).alias("x_steps"), location_steps(F.col("meta.y"), policy).alias("y_steps"),
        "file")
    commands = site_log.where(F.col("op").isin("add", "delete")).select(*SITE_KEYS, "command_id", "op")
    return exports.unionByName(commands, allowMissingColumns=True).groupBy(*SITE_KEYS).transformWithState(
        SiteIntake(policy.location_tolerance_steps), _EVENTS, "Append", "None")


def newest_of_each_site(stock: DataFrame) -> DataFrame:
    """The rows of each site's newest version; a version without items is one row without an item."""
    newest = stock.groupBy(*SITE_KEYS).agg(F.max("command_id").alias("command_id"))
    return stock.join(newest, [*SITE_KEYS, "command_id"], "left_semi").dropDuplicates([*SITE_KEYS, "item"]).select(*stock.columns)


class ExportIntake:
    """Publishes verdicts, rejected files and current stock for each batch of events."""

    def __init__(self, spark: SparkSession, root: str, valid_names: DataFrame, policy: Policy = DEFAULT_POLICY) -> None:
        self.tables = GrowingTables(spark, root, {"stock": newest_of_each_site})
        self.spark, self.valid_names, self.policy = spark, valid_names, policy

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        events = events.persist()
        changed = events.where(F.col("verdict").isin("accepted", CLEARED)).groupBy(*SITE_KEYS).agg(
            F.max(F.struct("command_id", "verdict", "file")).alias("last")).select(*SITE_KEYS, "last.*").persist()
        uploads = changed.where("verdict = 'accepted'")
        files = [unquote(row["file"]) for row in uploads.select("file").distinct().collect()]
        marker = changed.select(*SITE_KEYS, F.lit(None).cast("string").alias("item"),
                                F.lit(None).cast("long").alias("amount"), "command_id")
        if files:
            arrived = self.spark.read.schema(SOURCE_SCHEMAS["export_files"]).parquet(*files)
            lines = export_lines(arrived, uploads, self.valid_names, self.policy)
            marker = marker.unionByName(current_stock(uploads, lines))
        judged = events.where(F.col("verdict") != CLEARED)
        self.tables.add({
            "stock": marker, "verdicts": judged.select("command_id", *SITE_KEYS, "verdict"),
            "rejects": judged.where("verdict != 'accepted'").select(
                "command_id", *SITE_KEYS, "file_name", F.col("verdict").alias("reason"), "header", "size_bytes"),
        }, batch_id)
        changed.unpersist()
        events.unpersist()

    def current_stock(self) -> DataFrame:
        """What every live site holds, as of the last batch."""
        return newest_of_each_site(self.tables.read("stock")).where("item is not null")


def run_export_intake(spark: SparkSession, site_dir: str, export_dir: str, intake: ExportIntake, checkpoint: str,
                      files_per_batch: int = 1) -> None:
    """Take in everything that has arrived in the two folders since the last run."""
    def arriving(name: str, folder: str) -> DataFrame:
        stream = spark.readStream.schema(SOURCE_SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
        return stream.parquet(folder)

    exports = arriving("export_files", export_dir).withColumn("file", F.col("_metadata.file_path"))
    with keyed_state(spark):
        query = (site_events(arriving("site_log", site_dir), exports, intake.policy).writeStream.foreachBatch(intake)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
