"""Streaming expiry alerts and reminders with per-key state.

Both streams key their state by site (or reminder) and fire deadlines with
event-time timeouts. Commands are stamped by the user and may arrive long after
later-stamped ones, so they do not move the watermark. A heartbeat row
(``op = 'heartbeat'``, no key) certifies that no command stamped before its time
is still to come; it alone moves the watermark, and so fires deadlines.

An alert is emitted only once the watermark has passed its stamp, or when the
command that ends its cycle is seen; state records what was sent, so a
restart from the checkpoint neither loses nor repeats alerts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from supplyplan.functions.times import utc
from supplyplan.operators.sites import timer_settings
from supplyplan.schemas import SOURCE_SCHEMAS

ALERT_SCHEMA = T.StructType([
    T.StructField("tenant_id", T.LongType()), T.StructField("site_name", T.StringType()),
    T.StructField("cycle_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("event_ts", T.TimestampType()), T.StructField("actor_id", T.LongType())])

_SITE_STATE = T.StructType([T.StructField(n, t) for n, t in [
    ("last_cmd", T.LongType()), ("live", T.BooleanType()), ("ttl", T.LongType()),
    ("warn", T.LongType()), ("urgent", T.LongType()), ("cycle_id", T.LongType()),
    ("start_us", T.LongType()), ("expires_us", T.LongType()), ("warned", T.BooleanType()),
    ("urgented", T.BooleanType()), ("last_us", T.LongType())]])

# What the per-key functions emit: times as UTC epoch microseconds, turned
# into timestamps by Spark, so pandas never sees session-local wall time.
_ALERT_ROWS = T.StructType([f if f.name != "event_ts" else T.StructField("event_us", T.LongType())
                            for f in ALERT_SCHEMA.fields])

REMINDER_SCHEMA = T.StructType([
    T.StructField("reminder_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()), T.StructField("fired_at", T.TimestampType())])

_REMINDER_ROWS = T.StructType([f if f.name != "fired_at" else T.StructField("fired_us", T.LongType())
                               for f in REMINDER_SCHEMA.fields])

_REMINDER_STATE = T.StructType([T.StructField(n, t) for n, t in [
    ("user_id", T.LongType()), ("name", T.StringType()), ("due_us", T.LongType()),
    ("set_us", T.LongType()), ("fired", T.BooleanType())]])

HEARTBEAT = "heartbeat"

# The per-key functions below travel with the job by value, so executors run
# them without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])




def _numbers_as_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Whole numbers travel to pandas as text: a nullable int64 column would
    become float64 there and lose digits, and takes longer to convert."""
    return df.select(*[F.col(c).cast("string").alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def _id(v) -> int | None:
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else int(v)


def _frame(rows: list, schema: T.StructType) -> pd.DataFrame:
    """Output rows as a frame of plain Python values, so that large ids next to
    nulls keep every digit."""
    return pd.DataFrame(rows, columns=schema.names, dtype=object)


def _event_time(stamp: str) -> F.Column:
    """Watermark column: only heartbeats carry a time, so no command is ever
    too late to be seen."""
    return F.when(F.col("op") == HEARTBEAT, F.col(stamp))


class _Cycle:
    """Mutable view of one site's state row."""

    def __init__(self, row):
        (self.last_cmd, self.live, self.ttl, self.warn, self.urgent, self.cycle_id, self.start_us,
         self.expires_us, self.warned, self.urgented, self.last_us) = row

    def row(self):
        return (self.last_cmd, self.live, self.ttl, self.warn, self.urgent, self.cycle_id,
                self.start_us, self.expires_us, self.warned, self.urgented, self.last_us)

    def thresholds(self) -> tuple[int | None, int | None]:
        if self.cycle_id is None or self.expires_us is None:
            return None, None
        def at(lead):
            return None if lead is None else max(self.expires_us - lead * 1_000_000, self.start_us)
        return at(self.warn), at(self.urgent)

    def fire_until(self, end_us: int, out: list, key, inclusive_end: bool = False) -> None:
        """Emit the warnings whose stamps the cycle has lasted beyond."""
        w, u = self.thresholds()
        def beyond(t):
            return t is not None and (end_us >= t if inclusive_end else end_us > t)
        if not self.warned and beyond(w):
            self.warned = True
            out.append((*key, self.cycle_id, "warning", w, None))
        if self.warned and not self.urgented and beyond(u):
            self.urgented = True
            out.append((*key, self.cycle_id, "urgent", u, None))

    def next_deadline(self) -> int | None:
        w, u = self.thresholds()
        if not self.warned and w is not None:
            return w
        if self.warned and not self.urgented and u is not None:
            return max(u, w)
        return None


class _Command(NamedTuple):
    """What the alerts need of a site command."""
    op: str
    command_id: int
    ts_us_utc: int
    actor_id: int
    ttl_minutes: int
    warn_seconds: int
    urgent_seconds: int


def _site_commands(batches: Iterator[pd.DataFrame], forgotten_before: int | None) -> list[_Command]:
    """A site's commands of one batch in the order of their ids, without those
    that repeat a forgotten site's past.

    Most sites have few commands in a batch. For these, pandas operations take
    far longer than a loop over the values.
    """
    commands = []
    for rows in batches:
        for op, *numbers in zip(*[rows[name].tolist() for name in _Command._fields]):
            command = _Command(op, *map(_id, numbers))
            if op != HEARTBEAT and (forgotten_before is None or (
                    command.ts_us_utc is not None and command.ts_us_utc >= forgotten_before)):
                commands.append(command)
    return sorted(commands, key=lambda c: (c.command_id is None, c.command_id or 0))


def _expiry_state_fn(key, batches: Iterator[pd.DataFrame], state: GroupState):
    tenant_id, site_name = key
    if tenant_id is None or site_name is None:
        return
    out: list = []
    empty = (None, False, None, None, None, None, None, None, False, False, 0)
    known = state.exists
    c = _Cycle(state.get if known else empty)
    watermark_us = state.getCurrentWatermarkMs() * 1000
    if not state.hasTimedOut:
        for r in _site_commands(batches, None if known else watermark_us):
            cmd = r.command_id
            if c.last_cmd is not None and cmd <= c.last_cmd:
                continue
            c.last_cmd = cmd
            ts_us = r.ts_us_utc
            c.last_us = max(c.last_us, ts_us)
            if r.op == "add" or (c.live and r.op in ("refresh", "delete")):
                if c.cycle_id is not None:
                    c.fire_until(ts_us, out, key)
                    if r.op == "refresh":
                        if c.warned:
                            out.append((*key, c.cycle_id, "resolved", ts_us, r.actor_id))
                        if c.urgented:
                            out.append((*key, c.cycle_id, "retracted", ts_us, r.actor_id))
                if r.op == "delete":
                    c.live, c.cycle_id, c.start_us, c.expires_us = False, None, None, None
                    continue
                if r.op == "add":
                    c.live, c.ttl, c.warn, c.urgent = True, r.ttl_minutes, r.warn_seconds, r.urgent_seconds
                c.cycle_id, c.start_us = cmd, ts_us
                c.expires_us = None if c.ttl is None else ts_us + c.ttl * 60_000_000
                c.warned = c.urgented = False
    if c.cycle_id is not None and watermark_us > 0:
        c.fire_until(watermark_us, out, key)
    if c.live or watermark_us <= c.last_us:
        state.update(c.row())
    elif known:
        state.remove()
    if c.live:
        deadline = c.next_deadline()
    else:
        # The site is forgotten once no command of its past can come for the first time.
        deadline = c.last_us if watermark_us <= c.last_us else None
    if deadline is not None:
        state.setTimeoutTimestamp(max(deadline // 1000, state.getCurrentWatermarkMs() + 1))
    if out:
        yield _frame(out, _ALERT_ROWS)


def expiry_alerts(site_changes: DataFrame) -> DataFrame:
    """Alerts from a stream of site commands (and heartbeats); the streaming
    twin of :func:`supplyplan.operators.sites.alert_history`."""
    timers = {c: setting for c, setting in zip(("ttl_minutes", "warn_seconds", "urgent_seconds"),
                                               timer_settings(), strict=True)}
    commands = site_changes.withColumns(timers).withColumn("ts_us_utc", F.unix_micros("ts")) \
        .withColumn("_event_time", _event_time("ts"))
    # Every column is converted for every site of a batch, so only those that are needed go along.
    op, *numbers = _Command._fields
    return (_numbers_as_text(commands.select("tenant_id", "site_name", op, *numbers, "_event_time"), numbers)
            .withWatermark("_event_time", "0 seconds")
            .groupBy("tenant_id", "site_name")
            .applyInPandasWithState(_expiry_state_fn, _ALERT_ROWS, _SITE_STATE, "append",
                                    GroupStateTimeout.EventTimeTimeout)
            .select("tenant_id", "site_name", "cycle_id", "kind",
                    F.timestamp_micros("event_us").alias("event_ts"), "actor_id"))


def _reminder_state_fn(key, batches: Iterator[pd.DataFrame], state: GroupState):
    (reminder_id,) = key
    if reminder_id is None:
        return
    watermark_us = state.getCurrentWatermarkMs() * 1000
    current = state.get if state.exists else None
    if not state.hasTimedOut and current is None:
        for rows in batches:
            rows = rows[rows["op"] != HEARTBEAT]
            if current is None and len(rows):
                r = rows.iloc[0]
                set_us = int(r["set_us_utc"])
                due = set_us + (int(r["hours"]) * 3600 + int(r["minutes"]) * 60) * 1_000_000
                current = (_id(r["user_id"]), r["name"], due, set_us, False)
        # A heartbeat has promised that nothing set before it is still to come for
        # the first time, so this is a repeat of a reminder already forgotten.
        if current is not None and current[3] < watermark_us:
            return
    if current is None:
        return
    user_id, name, due, set_us, fired = current
    if not fired and watermark_us >= due:
        yield _frame([(reminder_id, user_id, name, due)], _REMINDER_ROWS)
        fired = True
    if fired and watermark_us > set_us:
        state.remove()
        return
    # A timeout comes only after the watermark has passed its time.
    state.update((user_id, name, due, set_us, fired))
    wake = set_us // 1000 if fired else due // 1000 - 1
    state.setTimeoutTimestamp(max(wake, state.getCurrentWatermarkMs()))


def reminder_alerts(timers: DataFrame) -> DataFrame:
    """Each reminder once when it falls due; the streaming twin of
    :func:`supplyplan.operators.reminders.due_reminders`. ``timers`` carries
    ``op`` (null, or ``'heartbeat'`` with the time in ``set_at``)."""
    return (_numbers_as_text(timers, ["user_id"]).withColumn("set_us_utc", F.unix_micros("set_at"))
            .withColumn("_event_time", _event_time("set_at"))
            .withWatermark("_event_time", "0 seconds")
            .groupBy("reminder_id")
            .applyInPandasWithState(_reminder_state_fn, _REMINDER_ROWS, _REMINDER_STATE,
                                    "append", GroupStateTimeout.EventTimeTimeout)
            .select("reminder_id", "user_id", "name",
                    F.timestamp_micros("fired_us").alias("fired_at")))


# Sources and runs -------------------------------------------------------

SITE_STREAM_SCHEMA = SOURCE_SCHEMAS["site_log"]
TIMER_STREAM_SCHEMA = T.StructType(SOURCE_SCHEMAS["timers"].fields + [T.StructField("op", T.StringType())])


def heartbeat_rows(spark: SparkSession, at: str, schema: T.StructType, time_col: str) -> DataFrame:
    """One heartbeat row in ``schema`` stamped ``at``."""
    cols = [F.lit(HEARTBEAT).alias(f.name) if f.name == "op"
            else utc(at).alias(f.name) if f.name == time_col
            else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return spark.range(1).select(*cols)


def run_to_table(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Run a stream over everything available and append it to a Parquet
    table, exactly once per row thanks to the checkpoint and the file sink."""
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out_dir))
    query.awaitTermination()


def site_command_stream(spark: SparkSession, commands_dir: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Site commands read as a file stream with the declared schema.
    Heartbeats travel in the same folder, after the commands they follow."""
    return spark.readStream.schema(SITE_STREAM_SCHEMA) \
        .option("maxFilesPerTrigger", files_per_batch).parquet(commands_dir)


def timer_stream(spark: SparkSession, timers_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Reminders read as a file stream with the declared schema (plus ``op``
    for heartbeats)."""
    return spark.readStream.schema(TIMER_STREAM_SCHEMA) \
        .option("maxFilesPerTrigger", files_per_batch).parquet(timers_dir)
