"""File readers: exports from partition folders and order sheets from CSV.

The files written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import rows, write_tables
from supplyplan import jobs
from supplyplan.operators import exports
from supplyplan.sources import outputs

T0 = dt.datetime(2026, 3, 1)


NAMES = ["007", "a/b\\c", " outer ", "it's \"so\"", "..", "_x.y*", "100% +1 & ~?#:=", "Склад №2 «север» " * 12, "line\nend", ""]


def test_folder_and_table_give_the_same_intake(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    report = jobs.import_export_folder(spark, root)
    verdicts = {}
    for r in jobs.ingest_inventory_exports(spark, root).collect():
        counts = verdicts.setdefault((r.tenant_id, r.site_name), [0, 0])
        counts[r.verdict != "accepted"] += 1
    assert {(r.tenant_id, r.site_name): [r.accepted, r.rejected] for r in report.collect()} == verdicts
    stock = {}
    for r in jobs.current_stock(spark, root).collect():
        stock.setdefault((r.tenant_id, r.site_name), []).append(r.command_id)
    assert {(r.tenant_id, r.site_name): (r.current_id, r["items"]) for r in report.collect() if r["items"]} == {
        site: (ids[0], len(ids)) for site, ids in stock.items()}


def test_order_files_get_one_verdict_each(spark):
    add = [(i + 1, 1, site, "add", T0, 9, "0", 600, 60, 30) for i, site in enumerate("AB")]
    # Made-up sheets: unknown and malformed lines, a repeated item, a missing sheet.
    sheets = {20: ("one", "place", ["A", None], "Item,Amount\r\nBandage,5\nBandage,2\n\"Ration, Spiced\",1\nGhost,4\nGhost,0\n,3\nBandage,x\n"),
              21: ("two", "place", ["A", "Nowhere"], "Item,Amount\nBandage,5\n"), 22: ("three/.", "place", None, None),
              23: ("one", "place", ["B"], "Item,Amount\nBandage,0\n"), 24: ("three/.", "delete", None, None)}
    log = [(c, 1, name, op, T0, 9, links, "x.csv", sheet) for c, (name, op, links, sheet) in sheets.items()]
    root = write_tables(spark, {"site_log": add, "order_log": [*log, log[0]], "item_sheet": [("Bandage", "", None), ("Ration, Spiced", "", None)]})
    assert rows(jobs.ingest_order_files(spark, root)) == {
        (20, 1, "one", "accepted", 2, 2, 1, False), (21, 1, "two", "unknown_site", None, None, None, False),
        (22, 1, "three/.", "accepted", 0, 0, 0, False), (23, 1, "one", "accepted", 0, 0, 0, True)}
    folder = outputs.latest_run(spark, "ingest_order_files")
    assert rows(spark.read.parquet(f"{folder}/order_links")) == {(1, "one", "B")}
    assert spark.read.parquet(f"{folder}/rejected_lines").count() == 2


def test_a_stopped_run_shows_none_of_its_tables(spark):
    one, two = spark.range(3), spark.range(5)
    first = outputs.run_folder(spark, "stopped")
    outputs.publish_together(spark, first, {"one": one, "two": two})
    stopped = outputs.run_folder(spark, "stopped")
    broken = two.select(F.raise_error(F.lit("stopped here")).cast("string").alias("id"))
    with pytest.raises(Exception, match="stopped here"):
        outputs.publish_together(spark, stopped, {"one": one, "two": broken})
    assert outputs.latest_run(spark, "stopped").endswith(first.rpartition("/")[2])
    again = outputs.run_folder(spark, "stopped")
    outputs.publish_together(spark, again, {"one": one, "two": two})
    assert outputs.latest_run(spark, "stopped").endswith(again.rpartition("/")[2])


def test_published_tables_are_opened_only_when_asked_for(spark, monkeypatch):
    opened = []
    read_back = outputs._read_back
    monkeypatch.setattr(outputs, "_read_back", lambda df, folder, name: opened.append(name) or read_back(df, folder, name))
    table = outputs.publish_together(spark, outputs.run_folder(spark, "asked"), {
        "one": spark.range(3), "two": spark.range(5).withColumn("tenant_id", F.col("id") % 2)}, by_tenant=("two",))
    assert table("one").count() == 3 and opened == ["one"]
    assert rows(table("two")) == {(i, i % 2) for i in range(5)}
