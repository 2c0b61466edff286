"""Streams against their batch twins, across micro-batches and a restart from
the checkpoint. The site commands and reminders here are made up for the
tests."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

from pyspark.sql import functions as F

from conftest import rows
from supplyplan.operators import reminders, sites
from supplyplan.schemas import SOURCE_SCHEMAS
from supplyplan.streaming import expiry, intake, tables

T0 = dt.datetime(2026, 3, 1)
AS_OF = "2026-03-06 00:00:00"


def _h(hours):
    return T0 + dt.timedelta(hours=hours)


def _add(c, n, h, ttl=600):
    return (c, 1, n, "add", _h(h), 9, "0", ttl, 7200, 3600)


def _cmd(c, n, op, h, actor):
    return (c, 1, n, op, _h(h), actor, None, None, None, None)


def _site_log():
    add, cmd = _add, _cmd
    return [add(1, "a", 0), cmd(2, "a", "refresh", 9.5, 21), add(3, "b", 1),
            cmd(4, "b", "refresh", 2, 22), cmd(5, "a", "refresh", 8, 23),  # stamped before #2
            cmd(6, "b", "delete", 20, 24), add(7, "c", 30, ttl=None), cmd(8, "zz", "refresh", 31, 25),
            add(9, "b", 40), cmd(10, "b", "refresh", 49.5, 26), add(11, "d", 100)]


def _write(spark, rows_, schema, folder):
    spark.createDataFrame(rows_, schema).coalesce(1).write.mode("append").parquet(folder)


def test_expiry_stream_restart_equals_history(spark):
    root = tempfile.mkdtemp(prefix="stream-expiry-")
    log = _site_log()
    schema = SOURCE_SCHEMAS["site_log"]
    _write(spark, log[:4], schema, f"{root}/in")
    _write(spark, log[4:6], schema, f"{root}/in")

    def stream():
        return expiry.expiry_alerts(expiry.site_command_stream(spark, f"{root}/in"))

    expiry.run_to_table(stream(), f"{root}/out", f"{root}/ckpt")
    first = spark.read.schema(expiry.ALERT_SCHEMA).parquet(f"{root}/out").count()
    # More commands, a repeated delivery and the closing heartbeat arrive later.
    _write(spark, log[6:] + [log[2]], schema, f"{root}/in")
    expiry.heartbeat_rows(spark, AS_OF, schema, "ts").write.mode("append").parquet(f"{root}/in")
    expiry.run_to_table(stream(), f"{root}/out", f"{root}/ckpt")
    got = spark.read.schema(expiry.ALERT_SCHEMA).parquet(f"{root}/out")
    want = sites.alert_history(spark.createDataFrame(log, schema), AS_OF)
    assert got.count() == len(rows(got)) >= first
    assert rows(got) == rows(want)
    assert len(rows(want)) > 5


def test_expiry_stream_keeps_large_ids_and_bears_odd_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-odd-")
    schema, big = SOURCE_SCHEMAS["site_log"], 900000000000000001
    refresh = _cmd(big + 1, "a", "refresh", 9.5, None)
    log = [_cmd(big + 2, "a", "refresh", 19, big + 7), refresh, refresh, _add(big, "a", 0),
           # No tenant, no site name and no command.
           (big + 3, None, "a", "add", _h(0), 9, "0", 60, 60, None), _add(big + 4, None, 0), _cmd(big + 5, "a", None, 20, 9)]
    _write(spark, log, schema, f"{root}/in")
    expiry.heartbeat_rows(spark, AS_OF, schema, "ts").write.mode("append").parquet(f"{root}/in")
    expiry.run_to_table(expiry.expiry_alerts(expiry.site_command_stream(spark, f"{root}/in")), f"{root}/out", f"{root}/ckpt")
    got = spark.read.schema(expiry.ALERT_SCHEMA).parquet(f"{root}/out")
    a, none = (1, "a"), (None, "a")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (*a, big, "warning", _h(8), None), (*a, big, "urgent", _h(9), None),
        (*a, big, "resolved", _h(9.5), None), (*a, big, "retracted", _h(9.5), None),
        (*a, big + 1, "warning", _h(17.5), None), (*a, big + 1, "urgent", _h(18.5), None),
        (*a, big + 1, "resolved", _h(19), big + 7), (*a, big + 1, "retracted", _h(19), big + 7),
        (*a, big + 2, "warning", _h(27), None), (*a, big + 2, "urgent", _h(28), None),
        # Without an urgent lead the default of two hours holds: at the start of so short a cycle, once warned.
        (*none, big + 3, "warning", _h(0) + dt.timedelta(minutes=59), None), (*none, big + 3, "urgent", _h(0), None)], key=str)


def test_expiry_stream_hands_on_only_the_columns_it_needs(spark):
    commands = expiry.site_command_stream(spark, tempfile.mkdtemp(prefix="stream-columns-"))
    plan = expiry.expiry_alerts(commands)._jdf.queryExecution().analyzed().toString()
    handed_on = re.search(r"_expiry_state_fn\((.*?)\)", plan)[1]
    assert {name.split("#")[0] for name in handed_on.split(", ")} == {
        "tenant_id", "site_name", "op", "command_id", "ts_us_utc", "actor_id", "ttl_minutes", "warn_seconds",
        "urgent_seconds", "_event_time"}


def test_reminder_stream_fires_each_once(spark):
    root = tempfile.mkdtemp(prefix="stream-reminders-")
    schema = expiry.TIMER_STREAM_SCHEMA
    timers = [(1, 200000000000000021, "ping", _h(1), 2, 0, None),
              (2, 200000000000000022, " padded ", _h(3), -1, 90, None),
              (3, 200000000000000023, "", _h(2), 500, 0, None)]
    _write(spark, timers[:2], schema, f"{root}/in")
    _write(spark, [timers[0], timers[2]], schema, f"{root}/in")

    def stream():
        return expiry.reminder_alerts(expiry.timer_stream(spark, f"{root}/in"))

    expiry.run_to_table(stream(), f"{root}/out", f"{root}/ckpt")
    expiry.heartbeat_rows(spark, AS_OF, schema, "set_at") \
        .write.mode("append").parquet(f"{root}/in")
    expiry.run_to_table(stream(), f"{root}/out", f"{root}/ckpt")
    got = spark.read.schema(expiry.REMINDER_SCHEMA).parquet(f"{root}/out")
    want = reminders.due_reminders(spark.createDataFrame(timers, schema).drop("op"), AS_OF)
    assert got.count() == 2
    assert rows(got) == rows(want)
    # Delivered once more, long after they fired; only the reminder still to come is remembered.
    _write(spark, timers[:2], schema, f"{root}/in")
    expiry.run_to_table(stream(), f"{root}/out", f"{root}/ckpt")
    assert spark.read.schema(expiry.REMINDER_SCHEMA).parquet(f"{root}/out").count() == 2
    assert _kept_keys(spark, f"{root}/ckpt") == {(3,)}


def _kept_keys(spark, checkpoint):
    return rows(spark.read.format("statestore").load(checkpoint).select("key.*"))


def test_deleted_sites_are_forgotten_and_stay_deleted(spark):
    root = tempfile.mkdtemp(prefix="stream-deleted-")
    schema = SOURCE_SCHEMAS["site_log"]
    log = [_add(1, "a", 0), _add(2, "b", 1), _cmd(3, "a", "delete", 20, 9), _cmd(4, "zz", "refresh", 21, 9)]

    def run(rows_, heartbeat=None):
        _write(spark, rows_, schema, f"{root}/in")
        if heartbeat:
            expiry.heartbeat_rows(spark, heartbeat, schema, "ts").write.mode("append").parquet(f"{root}/in")
        expiry.run_to_table(expiry.expiry_alerts(expiry.site_command_stream(spark, f"{root}/in")), f"{root}/out", f"{root}/ckpt")

    run(log, "2026-03-03 00:00:00")
    assert _kept_keys(spark, f"{root}/ckpt") == {(1, "b")}
    # The first command comes again; then the site is added anew.
    run(log[:1])
    log.append(_add(5, "a", 60))
    run(log[4:], AS_OF)
    got = spark.read.schema(expiry.ALERT_SCHEMA).parquet(f"{root}/out")
    want = sites.alert_history(spark.createDataFrame(log, schema), AS_OF)
    assert got.count() == want.count()
    assert rows(got) == rows(want)


def test_live_sites_stream_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-sites-")
    log = _site_log()
    schema = SOURCE_SCHEMAS["site_log"]
    # Later commands first: a batch is only final once the earlier ones arrive.
    _write(spark, log[6:], schema, f"{root}/in")

    def handler(batch, batch_id):
        tables.append_site_state(batch, batch_id, f"{root}/state")

    tables.run_batches(expiry.site_command_stream(spark, f"{root}/in"), handler, f"{root}/ckpt")
    _write(spark, log[:6] + log[:2], schema, f"{root}/in")
    tables.run_batches(expiry.site_command_stream(spark, f"{root}/in"), handler, f"{root}/ckpt")
    got = tables.live_sites_from_state(spark, f"{root}/state")
    want = sites.live_sites(spark.createDataFrame(log, schema))
    assert rows(got) == rows(want)
    assert rows(got, "site_name") == {("a",), ("b",), ("c",), ("d",)}
    # Added at hour 30 without a lifetime: the default is 50 hours.
    assert got.where(F.col("site_name") == "c").first().expires_at == _h(80)


def test_export_intake_keeps_each_sites_state(spark):
    root = tempfile.mkdtemp(prefix="stream-intake-")
    names = spark.createDataFrame([("Bandage",), ("Plate",)], "item string")

    def export(c, site, x, amount, override=False, region="North"):
        text = f"{region} - T - Depot - L - X: {x} Y: 0.5,2026.03.01-10.00.00\nBandage,{amount}\nGhost,1\n"
        return (c, 1, site, _h(c), 9, "f.csv", override, text.encode())

    # Each step holds site commands and exports in the order of their ids; some are delivered twice.
    steps = [([_add(1, "a", 0), _add(2, "b", 0)], [export(3, "a", 0.5, 10), export(4, "a", 0.6, 11), export(5, "zz", 0.5, 1)]),
             ([_cmd(8, "b", "delete", 3, 9)], [export(6, "b", 0.1, 20), export(3, "a", 0.5, 10), export(9, "b", 0.1, 21)]),
             ([_add(10, "b", 5), _add(2, "b", 0)], [export(11, "b", 0.9, 22), export(12, "a", 0.501, 12), export(12, "a", 0.501, 12),
                                                  export(13, "a", 0.7, 13, True), export(14, "a", 0.5, 14), export(15, "a", 0.7, 15, region="A-B")]),
             ([_add(16, "a", 6)], [])]
    taken_in = intake.ExportIntake(spark, f"{root}/tables", names)
    stock = []
    for commands, uploads in steps:
        _write(spark, commands, SOURCE_SCHEMAS["site_log"], f"{root}/site_log")
        _write(spark, uploads, SOURCE_SCHEMAS["export_files"], f"{root}/export_files")
        intake.run_export_intake(spark, f"{root}/site_log", f"{root}/export_files", taken_in, f"{root}/ckpt")
        stock.append(rows(taken_in.current_stock(), "site_name", "amount", "command_id"))
    assert stock == [{("a", 10, 3)}, {("a", 10, 3)}, {("a", 13, 13), ("b", 22, 11)}, {("b", 22, 11)}]
    verdicts = taken_in.tables.read("verdicts")
    assert sorted((r.command_id, r.verdict) for r in verdicts.collect()) == [
        (3, "accepted"), (4, "guard_mismatch"), (5, "unknown_site"), (6, "accepted"), (9, "unknown_site"), (11, "accepted"),
        (12, "accepted"), (13, "accepted"), (14, "guard_mismatch"), (15, "bad_header")]
    assert taken_in.tables.read("rejects").count() == 5
