"""Jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from supplyplan import jobs
from supplyplan.operators import catalog, reminders, sites, tenants
from supplyplan.schemas import SOURCE_SCHEMAS

CASES = {
    "valid_item_names": catalog.VALID_ITEM_NAMES_SQL,
    "raw_resources": catalog.RAW_RESOURCES_SQL,
    "order_template": catalog.ORDER_TEMPLATE_SQL,
    "bulk_batch_sizes": catalog.BULK_BATCH_SIZES_SQL,
    "live_sites": sites.LIVE_SITES_SQL,
    "expiry_status": sites.EXPIRY_STATUS_SQL,
    "daily_site_activity": sites.DAILY_SITE_ACTIVITY_SQL,
    "alert_history": sites.ALERT_HISTORY_SQL,
    "route_alerts": sites.route_alerts_sql(),
    "site_refresh_gaps": sites.SITE_REFRESH_GAPS_SQL,
    "tenant_config": tenants.TENANT_CONFIG_SQL,
    "authorized_sites": tenants.authorized_sites_sql(),
    "due_reminders": reminders.DUE_REMINDERS_SQL,
}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = os.path.join(data_root, "sf0.01")
    for name in SOURCE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con, folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, name):
    con, folder = duck
    df = getattr(jobs, name)(spark, folder)
    got = {tuple(_norm(v) for v in r) for r in df.collect()}
    want = {tuple(_norm(v) for v in r) for r in con.execute(CASES[name]).fetchall()}
    assert got == want
