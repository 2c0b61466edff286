"""Physical plan checks: the batch jobs stay in the JVM (no Python UDFs), use
no Cartesian products or nested-loop joins, and read only needed columns."""

from __future__ import annotations

import os

import pytest

from supplyplan import jobs
from supplyplan.operators import exports

JOBS = ["live_sites", "alert_history", "ingest_inventory_exports", "current_stock",
        "live_order_lines", "live_order_links", "order_fulfillment", "order_plan_netting",
        "order_plan_production_bulk", "request_counts", "search_names", "tenant_overview",
        "authorized_sites", "recipe_cycle_items", "approx_stock_quantiles"]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_or_cartesian(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    for bad in FORBIDDEN:
        assert bad not in plan, (name, bad)


def test_scan_prunes_columns(spark, data_root):
    df = jobs.tenant_config(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<command_id:bigint,tenant_id:bigint,ts:timestamp," in plan
    assert "actor_id" not in plan.split("ReadSchema:")[1].split(">")[0]


def test_filter_reaches_scan(spark, data_root):
    df = jobs.raw_resources(spark, os.path.join(data_root, "sf0.001"))
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,Raw resources)]" in _plan(df)


def test_export_lines_are_split_once(spark):
    files = spark.createDataFrame([(1, 1, "a", bytearray(b"header\nCloth,5"))],
                                  "command_id long, tenant_id long, site_name string, content binary")
    lines = exports.export_lines(files, files, spark.createDataFrame([("Cloth",)], "item string"))
    assert [(r.status, r["item"], r.amount, r.known) for r in lines.collect()] == [("ok", "Cloth", 5, True)]
    # One for the item, two for the amount and one to see whether more follows.
    assert lines._jdf.queryExecution().optimizedPlan().toString().count("substring_index(") == 4
