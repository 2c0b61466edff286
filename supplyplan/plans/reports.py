"""Reports derived from the plan: flows, diagram tables and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyplan.operators.orders import ORDER_KEYS
from supplyplan.operators.sites import SITE_KEYS


def facility_flows(production: DataFrame) -> DataFrame:
    """Quantity of each ingredient entering each facility per order and layer."""
    return production.groupBy(*ORDER_KEYS, "layer", "facility", "ingredient") \
        .agg(F.sum("amount").cast("bigint").alias("amount"))


def plan_graph_nodes(netting: DataFrame, production: DataFrame) -> DataFrame:
    """Diagram nodes: netted items and facilities used, per order and layer."""
    items = netting.select(*ORDER_KEYS, "layer", F.lit("item").alias("kind"),
                           F.col("item").alias("name"))
    facilities = production.select(*ORDER_KEYS, "layer", F.lit("facility").alias("kind"),
                                   F.col("facility").alias("name"))
    return items.unionByName(facilities).distinct()


def plan_graph_edges(production: DataFrame) -> DataFrame:
    """Diagram edges: facility makes item, and ingredient feeds facility
    weighted by quantity."""
    makes = production.select(*ORDER_KEYS, "layer", F.lit("makes").alias("kind"),
                              F.col("facility").alias("src"), F.col("item").alias("dst"),
                              F.lit(None).cast("bigint").alias("weight")).distinct()
    feeds = facility_flows(production).select(
        *ORDER_KEYS, "layer", F.lit("feeds").alias("kind"), F.col("ingredient").alias("src"),
        F.col("facility").alias("dst"), F.col("amount").alias("weight"))
    return makes.unionByName(feeds)


def open_leaves(netting: DataFrame, production: DataFrame) -> DataFrame:
    """Short lines of a plan that nothing is produced for."""
    made = production.select(*ORDER_KEYS, "layer", "item").distinct()
    return netting.where(F.col("missing") > 0).join(made, [*ORDER_KEYS, "layer", "item"], "left_anti")


def raw_material_totals(netting: DataFrame, production: DataFrame) -> DataFrame:
    """Leaf shortfall per tenant and item over all orders' plans."""
    return open_leaves(netting, production).groupBy("tenant_id", "item").agg(
        F.sum("missing").cast("bigint").alias("missing_total"),
        F.count_distinct("order_name").alias("orders"))


def order_lead_layers(orders: DataFrame, netting: DataFrame, production: DataFrame) -> DataFrame:
    """Plan layers of each live order (0 without valid lines) and its open leaf
    items, as a measure of how long it takes to produce."""
    layers = netting.groupBy(*ORDER_KEYS).agg((F.max("layer") + 1).alias("layers"))
    leaves = open_leaves(netting, production).groupBy(*ORDER_KEYS).agg(
        F.array_sort(F.collect_set("item")).alias("leaf_items"), F.sum("missing").alias("leaf_missing"))
    return orders.select(*ORDER_KEYS).join(layers, ORDER_KEYS, "left").join(leaves, ORDER_KEYS, "left").select(
        *ORDER_KEYS, F.coalesce("layers", F.lit(0)).cast("int").alias("layers"),
        F.coalesce("leaf_items", F.array().cast("array<string>")).alias("leaf_items"),
        F.coalesce("leaf_missing", F.lit(0)).cast("bigint").alias("leaf_missing"))


def producible_items(stock: DataFrame, ranked: DataFrame) -> DataFrame:
    """What each site can produce from the stock it holds: runs of every recipe
    on its own, and the ingredient that allows no further run (ties: first name)."""
    recipes = ranked.groupBy("recipe_seq", F.col("item").alias("made_item")).agg(
        F.min_by(F.struct("facility", "output_qty", "ingredients"), "rank").alias("r"))
    needs = recipes.select("recipe_seq", "made_item", F.explode("r.ingredients").alias("i")) \
        .groupBy("recipe_seq", "made_item", F.col("i.ingredient").alias("item")) \
        .agg(F.sum("i.qty").alias("qty")).where(F.col("qty") > 0)
    counts = needs.groupBy("recipe_seq", "made_item").agg(F.count(F.lit(1)).alias("ingredients"))
    able = stock.join(needs, "item").withColumn("runs", F.call_function("div", F.col("amount"), F.col("qty"))) \
        .where(F.col("runs") > 0) \
        .groupBy(*SITE_KEYS, "recipe_seq", "made_item") \
        .agg(F.count(F.lit(1)).alias("ingredients"), F.min(F.struct("runs", "item")).alias("least"))
    return able.join(counts, ["recipe_seq", "made_item", "ingredients"]) \
        .join(recipes, ["recipe_seq", "made_item"]).select(
        *SITE_KEYS, "recipe_seq", F.col("made_item").alias("item"), "r.facility",
        F.col("least.runs").alias("runs"),
        (F.col("least.runs") * F.col("r.output_qty")).cast("bigint").alias("made"),
        F.col("least.item").alias("limited_by"))


def facility_workload(production: DataFrame) -> DataFrame:
    """Runs and discounted cost per tenant and facility, each production row
    counted once however many ingredients it has."""
    rows = production.groupBy(*ORDER_KEYS, "layer", "item", "recipe_seq", "facility") \
        .agg(F.max("runs").alias("runs"), F.max("cost_tenths").alias("cost_tenths"))
    return rows.groupBy("tenant_id", "facility").agg(
        F.sum("runs").cast("bigint").alias("runs"),
        F.sum("cost_tenths").cast("bigint").alias("cost_tenths"),
        F.count_distinct("order_name").alias("orders"))


def contested_items(fulfillment: DataFrame, links: DataFrame, stock: DataFrame) -> DataFrame:
    """Items at a site that two or more live orders draw on and whose combined
    demand exceeds the site's stock."""
    asks = fulfillment.select(*ORDER_KEYS, "item", "required").join(links, ORDER_KEYS)
    per_site = asks.groupBy(*SITE_KEYS, "item").agg(
        F.count_distinct("order_name").alias("orders"),
        F.sum("required").cast("bigint").alias("demand"))
    held = stock.select(*SITE_KEYS, "item", F.col("amount").alias("stock"))
    return per_site.where(F.col("orders") >= 2).join(held, [*SITE_KEYS, "item"], "left") \
        .select(*SITE_KEYS, "item", "orders", "demand",
                F.coalesce("stock", F.lit(0)).cast("bigint").alias("stock")) \
        .where(F.col("demand") > F.col("stock"))


def order_plan_summary(netting: DataFrame, production: DataFrame) -> DataFrame:
    """One row per planned order: layers used, production runs and discounted
    cost over all layers, and the leaf shortfall still to be gathered."""
    made = production.select(*ORDER_KEYS, "layer", "item").distinct()
    leaves = netting.where(F.col("missing") > 0) \
        .join(made, [*ORDER_KEYS, "layer", "item"], "left_anti") \
        .groupBy(*ORDER_KEYS).agg(F.count(F.lit(1)).alias("leaf_lines"),
                                  F.sum("missing").cast("bigint").alias("leaf_missing"))
    runs = production.groupBy(*ORDER_KEYS, "layer", "item", "recipe_seq", "facility") \
        .agg(F.max("runs").alias("runs"), F.max("cost_tenths").alias("cost_tenths")) \
        .groupBy(*ORDER_KEYS).agg(F.sum("runs").cast("bigint").alias("runs"),
                                  F.sum("cost_tenths").cast("bigint").alias("cost_tenths"))
    layers = netting.groupBy(*ORDER_KEYS).agg((F.max("layer") + 1).cast("int").alias("layers"))
    return layers.join(runs, ORDER_KEYS, "left").join(leaves, ORDER_KEYS, "left").select(
        *ORDER_KEYS, "layers",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("runs", "cost_tenths", "leaf_lines", "leaf_missing")])
