"""What a tenant's orders can draw together when every unit serves one order only.

Judged alone, orders with common sites count the same stock twice. Together they are
a flow problem for each tenant and item: orders ask, sites give, and links say who may
draw where. Stock that only one order can reach is settled first, by plain sums. What is
left is a maximum flow. Small groups of orders and sites are solved whole, many in one
task. A group too large for a task is solved by all tasks together, in rounds of joins:
unmet needs are pushed to sites, and a site that is asked for too much hands needs back
to orders that can draw elsewhere.
"""

from __future__ import annotations

from collections import defaultdict, deque

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyplan.operators.orders import ORDER_KEYS
from supplyplan.operators.sites import SITE_KEYS
from supplyplan.session import cut_lineage

GROUP = ["tenant_id", "item"]
_ORDER, _SITE = [*GROUP, "order_name"], [*GROUP, "site_name"]
#: Links between orders and sites that one group may have to be solved in one task.
TASK_LINKS = 20_000
_CHUNKS = 256


def most_drawn(needs: dict[str, int], stock: dict[str, int], links: list[tuple[str, str]]) -> int:
    """The largest total that orders with ``needs`` can draw from the sites they link to."""
    may_use, taken = defaultdict(list), defaultdict(dict)
    for order, site in links:
        may_use[order].append(site)
    needs, free, drawn = dict(needs), dict(stock), 0
    while True:
        # The nearest free site, over sites whose present users can move elsewhere.
        via_order: dict[str, str] = {}
        via_site: dict[str, str | None] = {order: None for order, need in needs.items() if need > 0}
        queue, found = deque(via_site), None
        while queue and found is None:
            order = queue.popleft()
            for site in may_use[order]:
                if site in via_order:
                    continue
                via_order[site] = order
                if free[site] > 0:
                    found = site
                    break
                for user, amount in taken[site].items():
                    if amount > 0 and user not in via_site:
                        via_site[user] = site
                        queue.append(user)
        if found is None:
            return drawn
        path, site = [], found
        while site is not None:
            path.append((via_order[site], site))
            site = via_site[via_order[site]]
        moved = min(free[found], needs[path[-1][0]], *(taken[left][order] for (order, _), (_, left) in zip(path, path[1:])))
        for order, site in path:
            taken[site][order] = taken[site].get(order, 0) + moved
        for (order, _), (_, left) in zip(path, path[1:]):
            taken[left][order] -= moved
        free[found] -= moved
        needs[path[-1][0]] -= moved
        drawn += moved


def _solve(rows: pa.Table) -> pa.Table:
    groups: dict[tuple[int, str], tuple[dict, dict, list]] = defaultdict(lambda: ({}, {}, []))
    names = [*GROUP, "order_name", "site_name", "need", "amount"]
    for tenant, item, order, site, need, amount in zip(*(rows.column(c).to_pylist() for c in names), strict=True):
        needs, stock, links = groups[tenant, item]
        needs[order], stock[site] = need, amount
        links.append((order, site))
    return pa.table({"tenant_id": pa.array([t for t, _ in groups], pa.int64()),
                     "item": pa.array([i for _, i in groups], pa.string()),
                     "drawn": pa.array([most_drawn(*g) for g in groups.values()], pa.int64())})


def _distances(arcs: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Steps from each order and site to a site with free stock, where there is a way.

    An order can turn to any site it links to, and a site to the orders that draw on it.
    """
    new_sites = cut_lineage(sites.where("free > 0").select(*_SITE, F.lit(0).alias("steps")))
    near_sites, near_orders, steps = new_sites, None, 0
    while not new_sites.isEmpty():
        reached = arcs.join(new_sites, _SITE, "left_semi").select(*_ORDER).distinct()
        if near_orders is not None:
            reached = reached.join(near_orders, _ORDER, "left_anti")
        new_orders = cut_lineage(reached.withColumn("steps", F.lit(steps + 1)))
        near_orders = new_orders if near_orders is None else near_orders.unionByName(new_orders)
        steps += 2
        new_sites = cut_lineage(
            arcs.where("flow > 0").join(new_orders, _ORDER, "left_semi").select(*_SITE).distinct()
            .join(near_sites, _SITE, "left_anti").withColumn("steps", F.lit(steps)))
        near_sites = near_sites.unionByName(new_sites)
    if near_orders is None:
        near_orders = arcs.select(*_ORDER, F.lit(0).alias("steps")).limit(0)
    return near_orders, near_sites


def _flow_before(arcs: DataFrame) -> DataFrame:
    """Add ``before``: the flow of the site's other arcs up to this one, summed in chunks
    so that a site with very many orders is spread over tasks."""
    chunk = F.pmod(F.xxhash64("order_name"), F.lit(_CHUNKS))
    earlier = (Window.unboundedPreceding, -1)
    arcs = arcs.withColumn("chunk", chunk)
    chunks = arcs.groupBy(*_SITE, "chunk").agg(F.sum("flow").alias("total")).select(
        *_SITE, "chunk", F.sum("total").over(Window.partitionBy(*_SITE).orderBy("chunk").rowsBetween(*earlier)).alias("whole"))
    inner = F.sum("flow").over(Window.partitionBy(*_SITE, "chunk").orderBy("order_name").rowsBetween(*earlier))
    return arcs.withColumn("inner", inner).join(chunks, [*_SITE, "chunk"]).withColumn(
        "before", F.coalesce("whole", F.lit(0)) + F.coalesce("inner", F.lit(0))).drop("chunk", "whole", "inner")


def _whole(value: Column) -> Column:
    return F.coalesce(value, F.lit(0)).cast("long")


def _solve_in_rounds(arcs: DataFrame) -> DataFrame:
    """:func:`most_drawn` for groups of any size: (tenant_id, item, drawn).

    In every round each unmet need moves one step nearer to free stock. What is left
    when no need can reach free stock any more is missing.
    """
    orders = cut_lineage(arcs.groupBy(*_ORDER).agg(F.max("need").alias("unmet")))
    sites = cut_lineage(arcs.groupBy(*_SITE).agg(F.max("amount").alias("free"), F.lit(0).cast("long").alias("unmet")))
    asked = orders.groupBy(*GROUP).agg(F.sum("unmet").alias("asked"))
    arcs = cut_lineage(arcs.select(*_ORDER, "site_name", F.lit(0).cast("long").alias("flow")))
    while True:
        near_orders, near_sites = _distances(arcs, sites)
        asking = orders.where("unmet > 0").join(near_orders, _ORDER)
        crowded = sites.where("unmet > 0").join(near_sites, _SITE).drop("free")
        if asking.isEmpty() and crowded.isEmpty():
            break
        nearer = near_sites.withColumn("steps", F.col("steps") + 1)
        choices = Window.partitionBy(*_ORDER)
        place, count = F.row_number().over(choices.orderBy("site_name")), F.count("*").over(choices)
        pushed = arcs.join(asking, _ORDER).join(nearer, [*_SITE, "steps"]).select(
            *_ORDER, "site_name", "unmet", place.alias("i"), count.alias("n")).select(
            *_ORDER, "site_name", F.expr("unmet * i div n - unmet * (i - 1) div n").alias("flow"))
        nearer = near_orders.withColumn("steps", F.col("steps") + 1)
        returned = _flow_before(arcs.where("flow > 0").join(crowded, _SITE).join(nearer, [*_ORDER, "steps"])).select(
            *_ORDER, "site_name", (-F.least("flow", F.greatest(F.col("unmet") - F.col("before"), F.lit(0)))).alias("flow"))
        moved = cut_lineage(pushed.unionByName(returned).where("flow != 0"))
        at_order = moved.groupBy(*_ORDER).agg(F.sum("flow").alias("moved"))
        at_site = moved.groupBy(*_SITE).agg(F.sum("flow").alias("moved"))
        orders = cut_lineage(orders.join(at_order, _ORDER, "left").select(
            *_ORDER, (F.col("unmet") - _whole(F.col("moved"))).alias("unmet")))
        load = F.col("unmet") + _whole(F.col("moved"))
        sites = cut_lineage(sites.join(at_site, _SITE, "left").select(
            *_SITE, (F.col("free") - F.least("free", load)).alias("free"), (load - F.least("free", load)).alias("unmet")))
        arcs = cut_lineage(arcs.unionByName(moved).groupBy(*_ORDER, "site_name").agg(F.sum("flow").alias("flow")))
    missing = orders.select(*GROUP, "unmet").unionByName(sites.select(*GROUP, "unmet")).groupBy(*GROUP).agg(
        F.sum("unmet").alias("missing"))
    return asked.join(missing, GROUP).select(*GROUP, (F.col("asked") - F.col("missing")).alias("drawn"))


def joint_order_shortfall(fulfillment: DataFrame, links: DataFrame, stock: DataFrame,
                          task_links: int = TASK_LINKS) -> DataFrame:
    """Per tenant and item: what all live orders need, can draw together and lack.

    ``fulfillment`` holds each order judged alone, ``links`` the sites it may draw on
    and ``stock`` their unpacked stock. ``alone_missing`` sums what the orders lack
    when each may use all stock it can reach; ``missing`` is never below it.
    """
    needs = fulfillment.where("required > 0").select(*_ORDER, "required", "missing")
    reach = cut_lineage(needs.select(*_ORDER, "required").join(links, ORDER_KEYS)
                        .join(stock.where("amount > 0").select(*SITE_KEYS, "item", "amount"), _SITE))
    users = reach.groupBy(*_SITE).agg(F.count("*").alias("users"))
    reach = reach.join(users, _SITE)
    own = reach.where("users = 1").groupBy(*_ORDER).agg(F.sum("amount").alias("own"))
    settled = needs.join(own, _ORDER, "left").withColumn("own", F.least("required", _whole(F.col("own"))))

    open_needs = settled.where("required > own").select(*_ORDER, (F.col("required") - F.col("own")).alias("need"))
    arcs = cut_lineage(reach.where("users > 1").join(open_needs, _ORDER).select(*_ORDER, "site_name", "need", "amount"))
    sizes = arcs.groupBy(*GROUP).agg(F.count("*").alias("links"))
    small = arcs.join(sizes.where(F.col("links") <= task_links), GROUP, "left_semi")
    large = arcs.join(sizes.where(F.col("links") > task_links), GROUP, "left_semi")
    packs = max(1, arcs.count() // TASK_LINKS)
    shared = small.groupBy(F.pmod(F.xxhash64(*GROUP), F.lit(packs)).alias("pack")).applyInArrow(
        _solve, "tenant_id long, item string, drawn long")
    if not large.isEmpty():
        shared = shared.unionByName(_solve_in_rounds(large))

    totals = settled.groupBy(*GROUP).agg(
        F.count("*").alias("orders"), F.sum("required").alias("required"), F.sum("own").alias("own"),
        F.sum("missing").alias("alone_missing"))
    drawn = F.col("own") + _whole(F.col("drawn"))
    return totals.join(shared, GROUP, "left").select(
        *GROUP, "orders", "required", drawn.alias("drawn"), (F.col("required") - drawn).alias("missing"), "alone_missing")
