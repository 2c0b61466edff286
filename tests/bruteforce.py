"""A plain sequential model of the engine, for cross-checking the Spark jobs.

It replays the command logs one command at a time, the way a single process
would, using Python's csv module as an independent parser. It is meant for
small sample folders only.
"""

from __future__ import annotations

import csv
import datetime as dt
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

SUFFIX = " (Crate)"
HEADER = re.compile(r"([^-]+) - ([^-]+) - ([^-]+) - ([^-]+) - X: ([0-9]+(?:\.[0-9]+)?) "
                    r"Y: ([0-9]+(?:\.[0-9]+)?),([0-9]{4}\.[0-9]{2}\.[0-9]{2}-[0-9]{2}\.[0-9]{2}\.[0-9]{2})")
P = [0, 9, 17, 24, 30, 35, 40, 45, 50, 55]


def load(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def naive(ts):
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def _plus(ts, minutes):
    return None if minutes is None else ts + dt.timedelta(minutes=minutes)


def dedupe(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault(r["command_id"], r)
    return sorted(seen.values(), key=lambda r: r["command_id"])


class Model:
    def __init__(self, root: str):
        self.items = load(root, "item_sheet")
        self.valid = {r["item"] for r in self.items} | {
            r["item"][: -len(SUFFIX)] for r in self.items if r["item"].endswith(SUFFIX)}
        self.units = {}
        for r in self.items:
            if r["item"].endswith(SUFFIX) and r["units_per_pack"] is not None:
                self.units[r["item"]] = max(self.units.get(r["item"], 0), r["units_per_pack"])
        self.packs = {r["item"] for r in self.items if r["item"].endswith(SUFFIX)}
        self.site_log = dedupe(load(root, "site_log"))
        self.exports = dedupe(load(root, "export_files"))
        self.order_log = dedupe(load(root, "order_log"))
        self._replay()

    # Sites, exports and orders in one pass over all commands ------------
    def _replay(self):
        events = [(r["command_id"], 0, r) for r in self.site_log] + \
                 [(r["command_id"], 1, r) for r in self.exports] + \
                 [(r["command_id"], 2, r) for r in self.order_log]
        events.sort(key=lambda e: (e[0], e[1]))
        live: dict[tuple, dict] = {}
        anchors: dict[tuple, dict] = {}
        self.verdicts: dict[int, tuple] = {}
        self.headers: dict[int, str | None] = {}
        self.metas: dict[int, dict] = {}
        self.unknown: dict[int, set] = {}
        self.accepted_uploads: dict[tuple, list] = defaultdict(list)
        self.cycles = []
        open_cycle: dict[tuple, dict] = {}
        orders: dict[tuple, dict] = {}
        self.site_created: dict[tuple, int] = {}
        self.order_created: dict[tuple, int] = {}
        self.accepted_places = []
        applied_deletes: dict[tuple, list] = defaultdict(list)
        self.activity: dict[tuple, list] = defaultdict(lambda: [0, 0, 0, 0])
        for cid, kind, r in events:
            if kind == 0:
                key = (r["tenant_id"], r["site_name"])
                ts = naive(r["ts"])
                day = self.activity[(r["tenant_id"], ts.date())]
                if r["op"] == "add":
                    day[0] += 1
                elif key in live:
                    day[1 if r["op"] == "refresh" else 2] += 1
                else:
                    day[3] += 1
                if r["op"] == "add":
                    r = {**r, **{c: d if r[c] is None else r[c] for c, d in (
                        ("ttl_minutes", 3000), ("warn_seconds", 28800), ("urgent_seconds", 7200))}}
                    self._close(open_cycle, key, ts, "add", r)
                    if key not in live:
                        self.site_created[key] = cid
                    live[key] = dict(added_id=cid, access_code=r["access_code"],
                                     ttl=r["ttl_minutes"], warn=r["warn_seconds"],
                                     urgent=r["urgent_seconds"],
                                     expires_at=_plus(ts, r["ttl_minutes"]),
                                     last_refresh_id=None)
                    anchors.pop(key, None)
                    open_cycle[key] = dict(key=key, cycle_id=cid, start=ts,
                                           expires=live[key]["expires_at"], warn=r["warn_seconds"],
                                           urgent=r["urgent_seconds"])
                elif key in live and r["op"] == "refresh":
                    self._close(open_cycle, key, ts, "refresh", r)
                    s = live[key]
                    s["expires_at"] = _plus(ts, s["ttl"])
                    s["last_refresh_id"] = cid
                    open_cycle[key] = dict(key=key, cycle_id=cid, start=ts, expires=s["expires_at"],
                                           warn=s["warn"], urgent=s["urgent"])
                elif key in live and r["op"] == "delete":
                    self._close(open_cycle, key, ts, "delete", r)
                    del live[key]
                    anchors.pop(key, None)
                    applied_deletes[key].append(cid)
            elif kind == 1:
                self._upload(r, live, anchors)
            else:
                key = (r["tenant_id"], r["order_name"])
                if r["op"] == "place":
                    names = [n for n in dict.fromkeys(r["linked_sites"] or []) if n is not None]
                    if all((r["tenant_id"], n) in live for n in names):
                        self.accepted_places.append(r)
                        if key not in orders:
                            self.order_created[key] = cid
                        orders[key] = dict(placed=r, links=names)
                else:
                    orders.pop(key, None)
        self.live = live
        self.final_anchors = anchors
        self.open_cycles = open_cycle
        self.orders = orders
        self.applied_deletes = applied_deletes

    def _close(self, open_cycle, key, ts, op, r):
        c = open_cycle.pop(key, None)
        if c is not None:
            c.update(end=ts, end_op=op, end_actor=r["actor_id"])
            self.cycles.append(c)

    def _upload(self, r, live, anchors):
        cid = r["command_id"]
        content = bytes(r["content"])
        self.headers[cid] = None
        if len(content) > 50_000:
            self.verdicts[cid] = ("too_large", None)
            return
        try:
            text = content.decode("utf-8")
        except UnicodeDecodeError:
            self.verdicts[cid] = ("not_utf8", None)
            return
        if text.startswith("﻿"):
            text = text[1:]
        header = text.split("\n")[0]
        if header.endswith("\r"):
            header = header[:-1]
        if content:
            self.headers[cid] = header
        m = HEADER.fullmatch(header) if content else None
        meta = None
        if m:
            x, y = float(m.group(5)), float(m.group(6))
            try:
                when = dt.datetime.strptime(m.group(7), "%Y.%m.%d-%H.%M.%S")
            except ValueError:
                when = None
            if 0 <= x <= 1 and 0 <= y <= 1 and when is not None:
                meta = dict(region=m.group(1), site_type=m.group(3), label=m.group(4), x=x, y=y,
                            exported_at=when)
        if meta is None:
            self.verdicts[cid] = ("bad_header", None)
            return
        self.metas[cid] = meta
        key = (r["tenant_id"], r["site_name"])
        if key not in live:
            self.verdicts[cid] = ("unknown_site", None)
            return
        anchor = anchors.get(key)
        if anchor is None or r["override_location"]:
            anchors[key] = meta
            passed = True
        else:
            def steps(v):
                return round(float(f"{v:.4f}") * 10000)
            passed = (meta["region"] == anchor["region"] and meta["site_type"] == anchor["site_type"]
                      and meta["label"] == anchor["label"]
                      and abs(steps(meta["x"]) - steps(anchor["x"])) <= 10
                      and abs(steps(meta["y"]) - steps(anchor["y"])) <= 10)
        if not passed:
            self.verdicts[cid] = ("guard_mismatch", None)
            return
        lines, bad, unknown = self._body(text)
        self.unknown[cid] = unknown
        self.verdicts[cid] = ("accepted", (bad, len(unknown)))
        self.accepted_uploads[key].append(dict(command_id=cid, added_id=live[key]["added_id"],
                                               lines=lines, meta=meta))

    def _body(self, text):
        totals: dict[str, int] = {}
        bad = 0
        unknown = set()
        for no, raw in enumerate(text.split("\n"), start=1):
            line = raw.replace("\r", "")
            if no < 2 or not line.strip():
                continue
            fields = next(csv.reader([line]))
            if no == 2 and not (len(fields) >= 2 and re.fullmatch(r"-?[0-9]+", fields[1])):
                continue
            if len(fields) != 2 or fields[0] == "" or not re.fullmatch(r"[0-9]+", fields[1]):
                bad += 1
                continue
            if fields[0] not in self.valid:
                unknown.add(fields[0])
                continue
            totals[fields[0]] = totals.get(fields[0], 0) + int(fields[1])
        return totals, bad, unknown

    # Results -------------------------------------------------------------
    def live_sites(self) -> set[tuple]:
        return {(k[0], k[1], s["added_id"], s["expires_at"], s["last_refresh_id"])
                for k, s in self.live.items()}

    def alert_history(self, as_of: dt.datetime) -> set[tuple]:
        out = set()
        cycles = self.cycles + [dict(c, end=as_of, end_op=None, end_actor=None)
                                for c in self.open_cycles.values()]
        for c in cycles:
            def at(lead):
                if c["expires"] is None or lead is None:
                    return None
                return max(c["expires"] - dt.timedelta(seconds=lead), c["start"])
            w, u = at(c["warn"]), at(c["urgent"])
            warned = w is not None and c["end"] > w
            urgent = warned and u is not None and c["end"] > u
            t, s = c["key"]
            if warned:
                out.add((t, s, c["cycle_id"], "warning", w, None))
            if urgent:
                out.add((t, s, c["cycle_id"], "urgent", u, None))
            if c["end_op"] == "refresh":
                if warned:
                    out.add((t, s, c["cycle_id"], "resolved", c["end"], c["end_actor"]))
                if urgent:
                    out.add((t, s, c["cycle_id"], "retracted", c["end"], c["end_actor"]))
        return out

    def ingest(self) -> set[tuple]:
        return {(cid, v, extra[0] if extra else None, extra[1] if extra else None)
                for cid, (v, extra) in self.verdicts.items()}

    def current_uploads(self) -> dict[tuple, dict]:
        out = {}
        for key, site in self.live.items():
            mine = [u for u in self.accepted_uploads.get(key, []) if u["added_id"] == site["added_id"]]
            if mine:
                out[key] = max(mine, key=lambda u: u["command_id"])
        return out

    def current_stock(self) -> set[tuple]:
        return {(k[0], k[1], item, amount, u["command_id"])
                for k, u in self.current_uploads().items() for item, amount in u["lines"].items()}

    def order_lines(self) -> dict[tuple, dict[str, int]]:
        out = {}
        for key, o in self.orders.items():
            totals: dict[str, int] = {}
            for no, raw in enumerate((o["placed"]["sheet"] or "").split("\n"), start=1):
                line = raw.replace("\r", "")
                if no < 2 or not line.strip():
                    continue
                fields = next(csv.reader([line]))
                item = fields[0] if fields else ""
                amount = fields[1] if len(fields) > 1 else None
                if item == "" or amount is None or not re.fullmatch(r"-?[0-9]+", amount):
                    continue
                n = int(amount)
                if n <= 0 or item not in self.valid:
                    continue
                totals[item] = totals.get(item, 0) + n
            out[key] = totals
        return out

    def links(self) -> dict[tuple, list[str]]:
        out = {}
        for key, o in self.orders.items():
            placed = o["placed"]["command_id"]
            keep = [s for s in o["links"]
                    if not any(d > placed for d in self.applied_deletes.get((key[0], s), []))]
            out[key] = keep
        return out

    def unpack(self, lines: dict[str, int]) -> dict[str, int]:
        out: dict[str, int] = {}
        for item, n in lines.items():
            if item in self.packs:
                loose = item[: -len(SUFFIX)]
                out[loose] = out.get(loose, 0) + n * self.units.get(item, 0)
            else:
                out[item] = out.get(item, 0) + n
        return out

    def pools(self) -> dict[tuple, dict[str, int]]:
        stock = {k: self.unpack(u["lines"]) for k, u in self.current_uploads().items()}
        out = {}
        for key, sites in self.links().items():
            pool: dict[str, int] = defaultdict(int)
            for s in sites:
                for item, n in stock.get((key[0], s), {}).items():
                    pool[item] += n
            out[key] = pool
        return out

    def plan(self, chosen: dict[str, dict], fallback: dict[str, dict], uncovered_only=False):
        """Sequential plan per order; ``chosen``/``fallback`` map item to a
        recipe dict with facility, output_qty, batch_size, recipe_seq, ingredients.
        With ``uncovered_only`` layer 0 holds only the lines the pool does not
        cover, at their full amount."""
        netting, production = set(), set()
        pools = self.pools()
        for key, lines in self.order_lines().items():
            pool = dict(pools.get(key, {}))
            demand = self.unpack(lines)
            if uncovered_only:
                demand = {i: r for i, r in demand.items() if r > pool.get(i, 0)}
            layer = 0
            while demand:
                nxt: dict[str, int] = defaultdict(int)
                for item, required in demand.items():
                    available = pool.get(item, 0)
                    drawn = min(required, max(available, 0))
                    missing = required - drawn
                    netting.add((key[0], key[1], layer, item, required, available, drawn, missing))
                    if item in pool:
                        pool[item] -= drawn
                    c = chosen.get(item)
                    if missing <= 0 or c is None:
                        continue
                    r = math.ceil(missing / c["output_qty"])
                    rows = [(c, r, False)]
                    if c["facility"] == "MPF":
                        b = c["batch_size"]
                        t = r % b
                        n = r if t >= 3 else r - t
                        residual = missing - n * c["output_qty"]
                        f = fallback.get(item)
                        if residual > 0 and f is not None:
                            rows = [(c, n, False), (f, math.ceil(residual / f["output_qty"]), False)]
                        elif residual > 0:
                            rows = [(c, r, 0 < t < 3)]
                        else:
                            rows = [(c, n, False)]
                    for rec, runs, below in rows:
                        if runs <= 0:
                            continue
                        if rec["facility"] == "MPF":
                            b = rec["batch_size"]
                            cost = (runs // b) * P[b] + P[runs % b]
                        else:
                            cost = 10 * runs
                        qty: dict[str, int] = {}
                        for q, name in rec["ingredients"]:
                            qty[name] = qty.get(name, 0) + q
                        for name, q in qty.items():
                            amount = -(-(q * cost) // 10)
                            production.add((key[0], key[1], layer, item, rec["recipe_seq"],
                                            rec["facility"], runs, cost, below, name, amount))
                            nxt[name] += amount
                demand = dict(nxt)
                layer += 1
        return netting, production
