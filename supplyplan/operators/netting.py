"""Netting orders against the stock of their linked sites.

Orders do not reserve stock from each other: each order is judged alone
against the pooled stock of its linked sites, with packs counted in loose
units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyplan.operators.orders import ORDER_KEYS
from supplyplan.operators.sites import SITE_KEYS
from supplyplan.policy import DEFAULT_POLICY, Policy


def unpack(lines: DataFrame, packs: DataFrame, keys: list[str],
           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Convert packs to loose units and add loose units of the same item.

    A pack of unknown size counts as 0 units. Returns ``keys, item, amount``.
    """
    sizes = packs.select("pack", "loose", "units")
    joined = lines.join(sizes, lines["item"] == sizes["pack"], "left")
    item = F.coalesce(F.col("loose"), F.col("item"))
    amount = F.when(F.col("pack").isNotNull(),
                    F.col("amount") * F.coalesce(F.col("units").cast("bigint"), F.lit(0))) \
        .otherwise(F.col("amount"))
    return joined.groupBy(*keys, item.alias("item")) \
        .agg(F.sum(amount).cast("bigint").alias("amount"))


def order_demand(lines: DataFrame, packs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each live order's unpacked demand: ``tenant_id, order_name, item, required``."""
    return unpack(lines, packs, ORDER_KEYS, policy).withColumnRenamed("amount", "required")


def site_stock(stock: DataFrame, packs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each live site's unpacked current stock: ``tenant_id, site_name, item, amount``."""
    return unpack(stock, packs, SITE_KEYS, policy)


def pooled_available(demand: DataFrame, links: DataFrame, stock: DataFrame) -> DataFrame:
    """For each demanded ``(order, item)``, the item's total stock over the
    order's linked sites (0 without links or stock).

    Only demanded pairs are probed through the links, so the cost follows
    order lines times links, not every item of every linked site.
    """
    probes = demand.select(*ORDER_KEYS, "item").join(links, ORDER_KEYS, "left")
    held = probes.join(stock.select(*SITE_KEYS, "item", F.col("amount").alias("_held")),
                       [*SITE_KEYS, "item"], "left")
    return held.groupBy(*ORDER_KEYS, "item").agg(
        F.coalesce(F.sum("_held"), F.lit(0)).cast("bigint").alias("available"))


def order_pools(demand: DataFrame, links: DataFrame, stock: DataFrame) -> DataFrame:
    return pooled_available(demand, links, stock)


def net(demand: DataFrame, available: DataFrame) -> DataFrame:
    """``drawn = least(required, available)`` and ``missing = required - drawn``."""
    joined = demand.join(available, [*ORDER_KEYS, "item"], "left") \
        .withColumn("available", F.coalesce("available", F.lit(0)).cast("bigint"))
    drawn = F.least(F.col("required"), F.greatest(F.col("available"), F.lit(0)))
    return joined.select(*ORDER_KEYS, "item", "required", "available", drawn.alias("drawn"),
                         (F.col("required") - drawn).alias("missing"))


def order_fulfillment(demand: DataFrame, available: DataFrame) -> DataFrame:
    return net(demand, available).withColumn("fulfilled", F.col("missing") == 0)


def order_pool_contents(links: DataFrame, stock: DataFrame) -> DataFrame:
    """Every item of each live order's pool, summed over its linked sites."""
    return links.join(stock, SITE_KEYS).groupBy(*ORDER_KEYS, "item") \
        .agg(F.sum("amount").cast("bigint").alias("pooled"))


def stock_elsewhere(fulfillment: DataFrame, links: DataFrame, stock: DataFrame) -> DataFrame:
    """For each line that an order is short of, what the tenant's sites outside
    the order hold, and which of them holds most (ties: first name).

    Sums outside are the tenant's totals less those of the linked sites. The
    best outside site is among the first ``n + 1`` holders if the order has
    ``n`` linked ones, so no more than these are looked at.
    """
    held = stock.where(F.col("amount") > 0)
    by_amount = Window.partitionBy("tenant_id", "item").orderBy(F.desc("amount"), "site_name")
    holders = held.withColumn("place", F.row_number().over(by_amount))
    totals = held.groupBy("tenant_id", "item").agg(F.sum("amount").alias("total"),
                                                   F.count(F.lit(1)).alias("holders"))
    short = fulfillment.where(F.col("missing") > 0).select(*ORDER_KEYS, "item", "missing")
    line = [*ORDER_KEYS, "item", "missing"]
    own = short.join(links, ORDER_KEYS).join(held, [*SITE_KEYS, "item"]).groupBy(*line).agg(
        F.sum("amount").alias("own"), F.collect_set("site_name").alias("own_sites"))
    lines = short.join(own.drop("missing"), [*ORDER_KEYS, "item"], "left") \
        .withColumn("own_sites", F.coalesce("own_sites", F.array().cast("array<string>")))
    best = lines.withColumn("place", F.explode(F.sequence(F.lit(1), F.size("own_sites") + 1))) \
        .join(holders, ["tenant_id", "item", "place"]) \
        .where(~F.array_contains("own_sites", F.col("site_name"))) \
        .groupBy(*ORDER_KEYS, "item").agg(F.min_by(F.struct("site_name", "amount"), "place").alias("best"))
    elsewhere = F.coalesce("total", F.lit(0)) - F.coalesce("own", F.lit(0))
    return lines.join(totals, ["tenant_id", "item"], "left").join(best, [*ORDER_KEYS, "item"], "left").select(
        *line, elsewhere.cast("bigint").alias("elsewhere"),
        (F.coalesce("holders", F.lit(0)) - F.size("own_sites")).cast("bigint").alias("sites"),
        F.col("best.site_name").alias("best_site"),
        F.coalesce("best.amount", F.lit(0)).cast("bigint").alias("best_amount"),
        F.greatest(F.col("missing") - elsewhere, F.lit(0)).cast("bigint").alias("still_missing"))


def paginate(fulfillment: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Page number and count for each order's lines, ordered by item."""
    per_order = Window.partitionBy(*ORDER_KEYS)
    ordered = per_order.orderBy("item")
    size = policy.page_size
    numbered = fulfillment.select(
        *ORDER_KEYS, "item", F.row_number().over(ordered).alias("line_no"),
        F.count(F.lit(1)).over(per_order).alias("_lines"))
    return numbered.select(
        *ORDER_KEYS, "item", F.col("line_no").cast("int").alias("line_no"),
        (F.floor((F.col("line_no") - 1) / F.lit(size)) + 1).cast("int").alias("page"),
        F.ceil(F.col("_lines") / F.lit(size)).cast("int").alias("pages"))
