"""Hand-worked cases for the log-driven jobs, on small tables built here.

Names, sites and files below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import rows, write_tables
from supplyplan import jobs
from supplyplan.operators import catalog, exports, netting, sites
from supplyplan.policy import DEFAULT_POLICY
from supplyplan.schemas import SOURCE_SCHEMAS
from supplyplan.sources import outputs
from supplyplan.workspace import Workspace

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)
TENANT = 7


def _h(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def _add(cid, name, hours=0.0, ttl=3000, warn=28800, urgent=7200):
    return (cid, TENANT, name, "add", _h(hours), 1, "123456", ttl, warn, urgent)


def _cmd(cid, name, op, hours, actor=2):
    return (cid, TENANT, name, op, _h(hours), actor, None, None, None, None)


def _export(cid, site, region, x, when, override=False, body="Name,Quantity\nBandage,30\n"):
    header = f"{region} - Town - Depot - Label - X: {x:.4f} Y: 0.2500,{when}"
    return (cid, TENANT, site, _h(0), 1, "export.csv", override, bytearray((header + "\n" + body).encode()))


def test_expiry_cycles(spark):
    # Lifetime 50 h, warnings 8 h and 2 h ahead; the report is taken at 60 h.
    log = [_add(1, "never"),
           _add(2, "r15"), _cmd(12, "r15", "refresh", 15),
           _add(3, "r42"), _cmd(13, "r42", "refresh", 42),
           _add(4, "r45"), _cmd(14, "r45", "refresh", 45),
           _add(5, "r49"), _cmd(15, "r49", "refresh", 49),
           _add(6, "r55"), _cmd(16, "r55", "refresh", 55)]
    site_log = spark.createDataFrame(log, SOURCE_SCHEMAS["site_log"])
    as_of = _h(60).strftime("%Y-%m-%d %H:%M:%S")
    got = {(r.site_name, r.kind, round((r.event_ts - T0).total_seconds() / 3600, 3))
           for r in sites.alert_history(site_log, as_of).collect()}
    assert got == {("never", "warning", 42), ("never", "urgent", 48),
                   ("r15", "warning", 57),
                   ("r45", "warning", 42), ("r45", "resolved", 45),
                   ("r49", "warning", 42), ("r49", "urgent", 48), ("r49", "resolved", 49),
                   ("r49", "retracted", 49),
                   ("r55", "warning", 42), ("r55", "urgent", 48), ("r55", "resolved", 55),
                   ("r55", "retracted", 55)}
    status = {r.site_name: r.status for r in
              sites.expiry_status(sites.live_sites(site_log), as_of).collect()}
    assert status == {"never": "expired", "r15": "warning", "r42": "ok", "r45": "ok",
                      "r49": "ok", "r55": "ok"}


def test_ignored_commands_and_replacing_add(spark):
    log = [_add(1, "A"), _cmd(2, "a", "refresh", 1), _cmd(3, "A ", "delete", 2),
           _cmd(4, "A", "delete", 3), _cmd(5, "A", "refresh", 4), _add(6, "A", 5),
           _add(7, "A", 6, ttl=5), _cmd(8, "A", "refresh", 7)]
    log += [log[-1]]  # a repeated delivery
    site_log = spark.createDataFrame(log, SOURCE_SCHEMAS["site_log"]).dropDuplicates(["command_id"])
    live = sites.live_sites(site_log).collect()
    assert [(r.site_name, r.added_id, r.last_refresh_id, r.ttl_minutes) for r in live] == [
        ("A", 7, 8, 5)]
    assert live[0].expires_at == _h(7) + dt.timedelta(minutes=5)
    activity = sites.daily_site_activity(site_log).collect()[0]
    assert (activity.adds, activity.refreshes, activity.deletes, activity.ignored) == (3, 1, 1, 3)


def test_upload_guard_sequence(spark):
    log = [_add(1, "S")]
    files = [_export(11, "S", "North", 0.5000, "2026.03.01-10.00.00"),
             _export(12, "S", "North", 0.5008, "2026.03.01-11.00.00"),
             _export(13, "S", "North", 0.5016, "2026.03.01-12.00.00"),
             _export(14, "S", "South", 0.5000, "2026.03.01-13.00.00"),
             _export(15, "S", "South", 0.7000, "2026.03.01-14.00.00", override=True),
             _export(16, "S", "South", 0.7000, "2026.03.01-09.00.00",
                     body="Name,Quantity\r\nBandage,5\r\n\"Bandage\",\"7\"\r\nBandage,-1\r\n"),
             _export(17, "Gone", "North", 0.5, "2026.03.01-09.00.00"),
             (18, TENANT, "S", _h(0), 1, "x.png", False, bytearray(b"\x89PNG\xff\xfe")),
             (19, TENANT, "S", _h(0), 1, "big.csv", False, bytearray(b"a" * 50_001)),
             (20, TENANT, "S", _h(0), 1, "dash.csv", False,
              bytearray("Saint-Ives - T - Depot - L - X: 0.1 Y: 0.1,2026.03.01-09.00.00\n".encode()))]
    root = write_tables(spark, {"site_log": log, "export_files": files + [files[0]],
                                "item_sheet": [("Bandage", "Medical", None)]})
    verdicts = {r.command_id: (r.verdict, r.bad_lines) for r in
                jobs.ingest_inventory_exports(spark, root).collect()}
    assert verdicts == {11: ("accepted", 0), 12: ("accepted", 0), 13: ("guard_mismatch", None),
                        14: ("guard_mismatch", None), 15: ("accepted", 0), 16: ("accepted", 1),
                        17: ("unknown_site", None), 18: ("not_utf8", None),
                        19: ("too_large", None), 20: ("bad_header", None)}
    anchors = {r.command_id: (r.anchor_region, r.anchor_x) for r in
               jobs.upload_guard(spark, root).collect()}
    assert anchors[13] == ("North", 0.5) and anchors[16] == ("South", 0.7)
    # The last accepted upload is current despite its older export time.
    assert rows(jobs.current_stock(spark, root), "site_name", "item", "amount", "command_id") == {
        ("S", "Bandage", 12, 16)}


def test_intake_keeps_known_lines_of_current_uploads_only(spark):
    files = [_export(11, "S", "North", 0.5, "2026.03.01-10.00.00", body="Bandage,5\nGhost,1\nGhost,2\nBandage,x\n"),
             _export(12, "S", "North", 0.5, "2026.03.01-11.00.00", body="Bandage,6\nBandage,1\nWraith,1\n"),
             _export(13, "S", "South", 0.5, "2026.03.01-12.00.00", body="Bandage,7\nWraith,1\n")]
    root = write_tables(spark, {"site_log": [_add(1, "S")], "export_files": [*files, files[0], files[1]],
                                "item_sheet": [("Bandage", "Medical", None)]})
    ws = Workspace(spark, root)
    lines = ws.accepted_lines(known_in=ws.current_uploads)
    assert rows(lines, "command_id", "status", "item", "amount") == {
        (11, "ok", "Ghost", 1), (11, "ok", "Ghost", 2), (11, "bad", "Bandage", None),
        (12, "ok", "Bandage", 6), (12, "ok", "Bandage", 1), (12, "ok", "Wraith", 1)}
    assert rows(jobs.ingest_inventory_exports(spark, root), "command_id", "verdict", "bad_lines", "unknown_items") == {
        (11, "accepted", 1, 1), (12, "accepted", 0, 1), (13, "guard_mismatch", None, None)}
    run = outputs.latest_run(spark, "ingest_inventory_exports")
    assert rows(spark.read.parquet(f"{run}/unknown_items"), "command_id", "item") == {(11, "Ghost"), (12, "Wraith")}
    assert rows(spark.read.parquet(f"{run}/current_stock"), "item", "amount", "command_id") == {("Bandage", 7, 12)}


def test_orders_do_not_reserve_stock(spark):
    log = [_add(1, "A"), _add(2, "B"), _add(3, "C")]
    files = [_export(10 + i, s, "North", 0.5, "2026.03.01-10.00.00", body="Bandage,30\n")
             for i, s in enumerate("ABC")]
    # Made-up order sheets with CRLF, a blank line, a quoted name and bad lines.
    sheet1 = 'Item,Amount\r\nBandage,50\r\n\r\n"Ration, Spiced",0\r\n,3\r\nBandage,x\r\n'
    sheet2 = "Item,Amount\nBandage,20\nBandage,30\nGhost,4\nBandage,-2\n"
    orders = [(20, TENANT, "one", "place", _h(1), 1, ["A", "B"], "o.csv", sheet1),
              (21, TENANT, "two", "place", _h(1), 1, ["B", "C", "C"], "o.csv", sheet2),
              (22, TENANT, "bad", "place", _h(1), 1, ["B", "Nowhere"], "o.csv", sheet2)]
    items = [("Bandage", "Medical", None), ("Ration, Spiced", "Food", None)]
    root = write_tables(spark, {"site_log": log, "export_files": files, "order_log": orders,
                                "item_sheet": items})
    assert rows(jobs.order_fulfillment(spark, root), "order_name", "required", "available",
                "missing") == {("one", 50, 60, 0), ("two", 50, 60, 0)}
    assert rows(jobs.request_counts(spark, root), "site_name", "requests") == {
        ("A", 1), ("B", 2), ("C", 1)}
    assert rows(jobs.contention(spark, root), "order_name", "site_name", "grade") == {
        ("one", "A", "exclusive"), ("one", "B", "shared"),
        ("two", "B", "shared"), ("two", "C", "exclusive")}
    assert rows(jobs.rejected_order_lines(spark, root), "command_id", "line_no", "reason") == {
        (20, 5, "empty_item"), (20, 6, "bad_amount"), (21, 5, "negative")}
    assert rows(jobs.unknown_order_items(spark, root), "command_id", "item") == {(21, "Ghost")}


def test_snapshot_age_labels(spark):
    now = "2026-03-02 00:00:00"
    ages = spark.createDataFrame(
        [(1, "a", dt.datetime(2026, 3, 1, 23, 59, 1)), (1, "b", dt.datetime(2026, 2, 28, 23, 55, 0)),
         (1, "c", None)], "tenant_id bigint, site_name string, exported_at timestamp")
    live = ages.select("tenant_id", "site_name")
    got = {r.site_name: r.label for r in exports.snapshot_age(live, ages, now).collect()}
    assert got == {"a": "0 minutes ago", "b": "1 days, 5 minutes ago", "c": "Never"}


def test_unknown_pack_size_counts_zero(spark):
    items = spark.createDataFrame([("Gadget (Crate)", "Parts", None), ("Gadget", "Parts", None)],
                                  SOURCE_SCHEMAS["item_sheet"])
    lines = spark.createDataFrame([(1, "o", "Gadget (Crate)", 4), (1, "o", "Gadget", 2)],
                                  "tenant_id bigint, order_name string, item string, amount bigint")
    packs = catalog.pack_units(items)
    assert rows(netting.order_demand(lines, packs), "item", "required") == {("Gadget", 2)}


def test_recipe_signatures_for_repeated_facility(spark):
    items = spark.createDataFrame([("Plate", "Parts", None)], SOURCE_SCHEMAS["item_sheet"])
    ranks = spark.createDataFrame([("Refinery", 1)], SOURCE_SCHEMAS["facility_ranks"])
    sheet = spark.createDataFrame([(1, "Plate", "Refinery", "2 Ore", 1),
                                   (2, "Plate", "Refinery", "1 Scrap", 1),
                                   (3, "Plate", "Factory", "3 Ore", 1),
                                   (4, "Bad", "Refinery", "ten Ore", 1)],
                                  SOURCE_SCHEMAS["recipe_sheet"])
    prepared = catalog.prepare_recipes(sheet, items, ranks)
    assert rows(catalog.recipe_signatures(prepared, sheet), "signature") == {
        ("Plate@Refinery2Ore",), ("Plate@Refinery1Scrap",), ("Plate@Factory3Ore",)}
    assert rows(catalog.malformed_recipes(sheet, items), "recipe_seq", "reason") == {
        (4, "bad_ingredient")}


def test_grid_cell(spark):
    uploads = spark.createDataFrame(
        [(1, "s", "R", "Depot", "L", 0.61, 0.13)],
        "tenant_id bigint, site_name string, anchor_region string, anchor_type string, "
        "anchor_label string, anchor_x double, anchor_y double")
    regions = spark.createDataFrame([("R", "r.png", 256, 222)], SOURCE_SCHEMAS["map_regions"])
    r = exports.locate_sites(uploads, regions).collect()[0]
    assert (r.cell_x, r.cell_y) == (156, 28)


def test_pages(spark):
    lines = spark.createDataFrame([(1, "o", f"item{i:02d}") for i in range(41)],
                                  "tenant_id bigint, order_name string, item string")
    got = netting.paginate(lines).groupBy("page").agg(F.count("*").alias("n"), F.max("pages").alias("p"))
    assert rows(got) == {(1, 20, 3), (2, 20, 3), (3, 1, 3)}


def test_default_policy_constants():
    assert DEFAULT_POLICY.bulk_cost_prefix_tenths[9] == 55
    assert DEFAULT_POLICY.max_upload_bytes == 50_000


def test_results_do_not_depend_on_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        test_expiry_cycles(spark)
        test_upload_guard_sequence(spark)
        activity = sites.daily_site_activity(spark.createDataFrame(
            [_add(1, "late", hours=23.5)], SOURCE_SCHEMAS["site_log"])).first()
        assert activity.day == dt.date(2026, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
