"""The Spark jobs against a sequential replay of the same command logs, on
the smallest sample folder and on the folder of odd rows (nulls, repeated
rows and repeated keys)."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from bruteforce import Model
from conftest import rows
from supplyplan import jobs
from supplyplan.policy import DEFAULT_AS_OF
from supplyplan.workspace import Workspace

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, data_root):
    root = os.path.join(data_root, request.param)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return root, Model(root)


def _naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _set(df, *cols):
    return {tuple(_naive(v) for v in r) for r in rows(df, *cols)}


def test_live_sites(spark, case):
    root, model = case
    got = _set(jobs.live_sites(spark, root), "tenant_id", "site_name", "added_id", "expires_at",
               "last_refresh_id")
    assert got == model.live_sites()


def test_alert_history(spark, case):
    root, model = case
    as_of = dt.datetime.fromisoformat(DEFAULT_AS_OF)
    got = _set(jobs.alert_history(spark, root), "tenant_id", "site_name", "cycle_id", "kind",
               "event_ts", "actor_id")
    assert got == model.alert_history(as_of)


def test_ingest_verdicts(spark, case):
    root, model = case
    got = _set(jobs.ingest_inventory_exports(spark, root), "command_id", "verdict", "bad_lines",
               "unknown_items")
    assert got == model.ingest()


def test_current_stock(spark, case):
    root, model = case
    got = _set(jobs.current_stock(spark, root), "tenant_id", "site_name", "item", "amount",
               "command_id")
    assert got == model.current_stock()


def test_live_orders(spark, case):
    root, model = case
    lines = _set(jobs.live_order_lines(spark, root), "tenant_id", "order_name", "item", "amount")
    expected = {(k[0], k[1], item, n) for k, ls in model.order_lines().items()
                for item, n in ls.items()}
    assert lines == expected
    links = _set(jobs.live_order_links(spark, root), "tenant_id", "order_name", "site_name")
    assert links == {(k[0], k[1], s) for k, ss in model.links().items() for s in ss}


@pytest.mark.parametrize("bulk_first", [False, True])
def test_plan(spark, case, bulk_first):
    root, model = case
    ws = Workspace(spark, root)
    ranked = ws.ranked(bulk_first)
    recipes = [r.asDict(recursive=True) for r in ranked.collect()]
    for r in recipes:
        r["ingredients"] = [(i["qty"], i["ingredient"]) for i in r["ingredients"]]
    productive = [r for r in recipes if (r["output_qty"] or 0) > 0]
    chosen = {r["item"]: r for r in productive if r["rank"] == 1 and r["ingredients"]}
    fallback = {}
    for r in sorted(productive, key=lambda r: r["rank"]):
        if r["facility"] != "MPF":
            fallback.setdefault(r["item"], r)
    netting, production = ws.plan(bulk_first)
    want_netting, want_production = model.plan(chosen, fallback)
    assert _set(netting, "tenant_id", "order_name", "layer", "item", "required", "available",
                "drawn", "missing") == want_netting
    assert _set(production, "tenant_id", "order_name", "layer", "item", "recipe_seq", "facility",
                "runs", "cost_tenths", "below_minimum", "ingredient", "amount") == want_production


def test_approx_distinct_items_within_five_percent(spark, case):
    root, model = case
    exact: dict[int, set] = {}
    for t, _s, item, amount, _c in model.current_stock():
        if amount > 0:
            exact.setdefault(t, set()).add(item)
    got = {r.tenant_id: r.items_estimate for r in jobs.approx_distinct_items(spark, root).collect()}
    assert set(got) == set(exact)
    for t, items in exact.items():
        assert abs(got[t] - len(items)) <= 0.05 * len(items), t


def test_approx_stock_quantiles_within_rank_window(spark, case):
    import math
    root, model = case
    values: dict[str, list[int]] = {}
    for k, u in model.current_uploads().items():
        for item, n in model.unpack(u["lines"]).items():
            if n > 0:
                values.setdefault(item, []).append(n)
    got = {r.item: r for r in jobs.approx_stock_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for item, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[item].sites == n
        for p, v in ((0.5, got[item].p50), (0.9, got[item].p90)):
            rank = math.ceil(p * n)
            allowed = {vs[i - 1] for i in range(1, n + 1) if abs(i - rank) <= max(1, 0.01 * n)}
            assert v in allowed, (item, p)


def test_site_refresh_gaps(spark, case):
    root, model = case
    as_of = dt.datetime.fromisoformat(DEFAULT_AS_OF)
    cycles = model.cycles + [dict(c, end=as_of, end_op=None) for c in model.open_cycles.values()]
    want = {}
    for c in cycles:
        key = c["key"]
        refs, lapses, gap = want.get(key, (0, 0, None))
        if c["end_op"] == "refresh":
            refs += 1
            if c["expires"] is not None and c["end"] >= c["expires"]:
                lapses += 1
            hours = (c["end"] - c["start"]).total_seconds() / 3600
            gap = hours if gap is None else max(gap, hours)
        want[key] = (refs, lapses, gap)
    got = {(r.tenant_id, r.site_name): (r.refreshes, r.lapses, r.max_gap_hours)
           for r in jobs.site_refresh_gaps(spark, root).collect()}
    assert set(got) == set(want)
    for key, (refs, lapses, gap) in want.items():
        assert got[key][:2] == (refs, lapses), key
        assert (got[key][2] is None) == (gap is None)
        if gap is not None:
            assert abs(got[key][2] - gap) < 1e-6


def test_order_status(spark, case):
    root, model = case
    stock = {k: u["lines"] for k, u in model.current_uploads().items()}
    links = model.links()
    want = set()
    for key, lines in model.order_lines().items():
        for item, n in lines.items():
            held = {s: stock.get((key[0], s), {}).get(item, 0) for s in links[key]}
            total = sum(held.values())
            want.add((key[0], key[1], item, n, tuple(sorted(held.items())), total, max(n - total, 0)))
    got = {(r.tenant_id, r.order_name, r.item, r.ordered, tuple(sorted(r.site_stock.items())),
            r.total, r.needed) for r in jobs.order_status(spark, root).collect()}
    assert got == want


def test_search_names(spark, case):
    root, model = case
    names = [(k[0], "site", k[1], model.site_created[k]) for k in model.live] + \
            [(k[0], "order", k[1], model.order_created[k]) for k in model.orders]
    want = set()
    for term in ("depot", "north", "1", "op"):
        groups: dict[tuple, list] = {}
        for tenant, kind, name, created in names:
            if term.lower() in name.lower():
                groups.setdefault((tenant, kind), []).append((created, name))
        for (tenant, kind), found in groups.items():
            for rank, (_c, name) in enumerate(sorted(found)[:10], start=1):
                want.add((tenant, term, kind, rank, name))
    assert rows(jobs.search_names(spark, root)) == want


def test_stock_deltas(spark, case):
    root, model = case
    want = set()
    for key, site in model.live.items():
        mine = sorted((u for u in model.accepted_uploads.get(key, [])
                       if u["added_id"] == site["added_id"]), key=lambda u: u["command_id"])
        if len(mine) < 2:
            continue
        prev, cur = mine[-2], mine[-1]
        for item in set(prev["lines"]) | set(cur["lines"]):
            p, c = prev["lines"].get(item, 0), cur["lines"].get(item, 0)
            want.add((key[0], key[1], item, p, c, c - p, prev["command_id"], cur["command_id"]))
    assert rows(jobs.stock_deltas(spark, root)) == want


def test_contested_items_and_overview(spark, case):
    root, model = case
    stock = {k: model.unpack(u["lines"]) for k, u in model.current_uploads().items()}
    demand = {k: model.unpack(v) for k, v in model.order_lines().items()}
    per_site: dict[tuple, list] = {}
    for key, sites_ in model.links().items():
        for s in sites_:
            for item, req in demand.get(key, {}).items():
                per_site.setdefault((key[0], s, item), []).append(req)
    want = set()
    for (t, s, item), reqs in per_site.items():
        held = stock.get((t, s), {}).get(item, 0)
        if len(reqs) >= 2 and sum(reqs) > held:
            want.add((t, s, item, len(reqs), sum(reqs), held))
    assert rows(jobs.contested_items(spark, root)) == want
    overview = {r.tenant_id: (r.live_sites, r.live_orders) for r in
                jobs.tenant_overview(spark, root).collect()}
    for t, (n_sites, n_orders) in overview.items():
        assert n_sites == sum(1 for k in model.live if k[0] == t)
        assert n_orders == sum(1 for k in model.orders if k[0] == t)


def _recipes(ws, bulk_first):
    recipes = [r.asDict(recursive=True) for r in ws.ranked(bulk_first).collect()]
    for r in recipes:
        r["ingredients"] = [(i["qty"], i["ingredient"]) for i in r["ingredients"]]
    productive = [r for r in recipes if (r["output_qty"] or 0) > 0]
    chosen = {r["item"]: r for r in productive if r["rank"] == 1 and r["ingredients"]}
    fallback = {}
    for r in sorted(productive, key=lambda r: r["rank"]):
        if r["facility"] != "MPF":
            fallback.setdefault(r["item"], r)
    return chosen, fallback


def test_uncovered_plan_and_remaining_stock(spark, case):
    root, model = case
    ws = Workspace(spark, root)
    chosen, fallback = _recipes(ws, False)
    want, _ = model.plan(chosen, fallback, uncovered_only=True)
    assert _set(jobs.plan_uncovered_lines(spark, root)) == want
    netting, _ = model.plan(chosen, fallback)
    drawn: dict[tuple, int] = {}
    for t, o, _layer, item, _req, _avail, d, _miss in netting:
        drawn[(t, o, item)] = drawn.get((t, o, item), 0) + d
    expected = set()
    for key, pool in model.pools().items():
        for item, pooled in pool.items():
            d = drawn.get((key[0], key[1], item), 0)
            expected.add((key[0], key[1], item, pooled, d, max(pooled - d, 0)))
    assert _set(jobs.remaining_stock(spark, root)) == expected


def test_snapshot_ages_and_locations(spark, case):
    root, model = case
    as_of = dt.datetime.fromisoformat(DEFAULT_AS_OF)
    current = model.current_uploads()
    ages = {}
    for key in model.live:
        u = current.get(key)
        if u is None:
            ages[key] = (None, None, None, None, "Never")
            continue
        delta = as_of - u["meta"]["exported_at"]
        s = delta.days * 86400 + delta.seconds
        d, h, m = s // 86400, (s % 86400) // 3600, (s % 3600) // 60
        label = (f"{d} days, " if d != 0 else "") + (f"{h} hours, " if h != 0 else "") + \
            f"{m} minutes ago"
        ages[key] = (u["meta"]["exported_at"], d, h, m, label)
    got = {(r.tenant_id, r.site_name): (_naive(r.exported_at), r.days, r.hours, r.minutes, r.label)
           for r in jobs.snapshot_age(spark, root).collect()}
    assert got == ages
    located = {(r.tenant_id, r.site_name): (r.region, r.site_type, r.site_label, r.x, r.y)
               for r in jobs.locate_sites(spark, root).collect()}
    assert set(located) == set(current)
    for key in current:
        a = model.final_anchors[key]
        assert located[key] == (a["region"], a["site_type"], a["label"], a["x"], a["y"])


def test_export_reports(spark, case):
    root, model = case
    gate = {(r.command_id, r.passed, r.reason) for r in jobs.gate_uploads(spark, root).collect()}
    assert gate == {(c, v not in ("too_large", "not_utf8"),
                     v if v in ("too_large", "not_utf8") else None)
                    for c, (v, _) in model.verdicts.items()}
    meta = {r.command_id: (r.region, r.site_type, r.site_label, r.x, r.y, _naive(r.exported_at))
            for r in jobs.upload_metadata(spark, root).collect()}
    assert meta == {c: (m["region"], m["site_type"], m["label"], m["x"], m["y"], m["exported_at"])
                    for c, m in model.metas.items()}
    quarantine = {(r.command_id, r.reason, r.header)
                  for r in jobs.export_quarantine(spark, root).collect()}
    assert quarantine == {(c, v, model.headers[c]) for c, (v, _) in model.verdicts.items()
                          if v != "accepted"}
    unknown = {(r.command_id, r.item) for r in jobs.unknown_export_items(spark, root).collect()}
    assert unknown == {(c, i) for c, names in model.unknown.items() for i in names}


def test_requests_activity_and_first_layer(spark, case):
    root, model = case
    lines, links = model.order_lines(), model.links()
    counts: dict[tuple, int] = {}
    for key, items in lines.items():
        for s in links[key]:
            for item in items:
                counts[(key[0], s, item)] = counts.get((key[0], s, item), 0) + 1
    assert rows(jobs.request_counts(spark, root)) == {(*k, n) for k, n in counts.items()}
    grades = {(r.tenant_id, r.order_name, r.item, r.site_name): r.grade
              for r in jobs.contention(spark, root).collect()}
    for (t, o, item, s), grade in grades.items():
        n = counts[(t, s, item)]
        assert grade == ("exclusive" if n == 1 else "shared" if n == 2 else "contended")
    activity = {(r.tenant_id, r.day): (r.adds, r.refreshes, r.deletes, r.ignored)
                for r in jobs.daily_site_activity(spark, root).collect()}
    assert activity == {k: tuple(v) for k, v in model.activity.items()}
    ws = Workspace(spark, root)
    chosen, fallback = _recipes(ws, False)
    _, production = model.plan(chosen, fallback)
    want = {(t, o, item, seq, fac, runs, cost, below)
            for t, o, layer, item, seq, fac, runs, cost, below, _i, _a in production if layer == 0}
    got = rows(jobs.first_layer_runs(spark, root), "tenant_id", "order_name", "item",
               "recipe_seq", "facility", "runs", "cost_tenths", "below_minimum")
    # Runs of recipes without ingredients have no production rows in the model.
    assert want <= got
