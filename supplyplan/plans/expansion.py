"""Multi-level material requirements planning for all orders at once.

Each order is planned on its own: layer 0 nets its unpacked lines against its
pool (the unpacked stock of its linked sites); short items with a recipe are
produced, and the summed ingredient amounts become the next layer's demand,
netted against what earlier layers left in the pool. Items without a usable
recipe are leaves: their shortfall stays where it arose.

The expansion cannot be a recursive CTE, because every layer sums demand
before netting and rounding. It is a driver loop instead: one round of joins
and aggregates per layer for every order together, with the lineage cut each
round. The driver only learns whether another layer is needed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyplan.operators.netting import net, pooled_available
from supplyplan.operators.orders import ORDER_KEYS
from supplyplan.plans.runs import choose_recipes, ingredient_amounts, production_runs
from supplyplan.policy import DEFAULT_POLICY, Policy
from supplyplan.session import checkpoint_dir, cut_lineage

NETTING_COLUMNS = [*ORDER_KEYS, "layer", "item", "required", "available", "drawn", "missing"]
PRODUCTION_COLUMNS = [*ORDER_KEYS, "layer", "item", "recipe_seq", "facility", "runs",
                      "cost_tenths", "below_minimum", "ingredient", "amount"]


def _schema(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


_L, _S, _I = T.LongType(), T.StringType(), T.IntegerType()
NETTING_SCHEMA = _schema([("tenant_id", _L), ("order_name", _S), ("item", _S),
                          ("required", _L), ("available", _L), ("drawn", _L), ("missing", _L),
                          ("layer", _I)])
PRODUCTION_SCHEMA = _schema([("tenant_id", _L), ("order_name", _S), ("item", _S),
                             ("recipe_seq", _L), ("facility", _S), ("runs", _L),
                             ("cost_tenths", _L), ("below_minimum", T.BooleanType()),
                             ("ingredient", _S), ("amount", _L), ("layer", _I)])


class PlanDepthError(RuntimeError):
    """Raised when orders still need production after the last allowed layer,
    which happens when chosen recipes form a cycle that stock does not cover."""


def plan_orders(demand: DataFrame, links: DataFrame, stock: DataFrame, ranked: DataFrame,
                policy: Policy = DEFAULT_POLICY, out_dir: str | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """Expand every order's demand layer by layer.

    ``demand``: ``tenant_id, order_name, item, required`` (unpacked);
    ``links``: ``tenant_id, order_name, site_name``; ``stock``: unpacked site
    stock; ``ranked``: ranked prepared recipes. Each layer's netting and
    production rows are written as Parquet under ``out_dir`` (partitioned by
    layer; a fresh folder in the checkpoint folder by default), which also
    cuts the lineage between layers. Returns ``(netting, production)`` read
    back from those tables, with :data:`NETTING_COLUMNS` and
    :data:`PRODUCTION_COLUMNS`.
    """
    spark = demand.sparkSession
    out = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/plans/{uuid.uuid4().hex}"
    netting_path, production_path = f"{out}/netting", f"{out}/production"
    recipes = choose_recipes(ranked, policy)
    layer, drawn = 0, None
    current = demand.select(*ORDER_KEYS, "item", "required")
    while True:
        pooled = pooled_available(current, links, stock)
        if drawn is not None:
            pooled = pooled.join(drawn.withColumnRenamed("drawn", "_drawn"), [*ORDER_KEYS, "item"], "left").select(
                *ORDER_KEYS, "item",
                (F.col("available") - F.coalesce("_drawn", F.lit(0))).alias("available"))
        netted = _write_layer(net(current, pooled).withColumn("layer", F.lit(layer))
                              .select(*NETTING_COLUMNS), netting_path, layer, NETTING_SCHEMA)

        short = netted.where(F.col("missing") > 0).select(*ORDER_KEYS, "layer", "item", "missing")
        runs = production_runs(short, recipes, [*ORDER_KEYS, "layer"], policy)
        produced = _write_layer(ingredient_amounts(runs).select(*PRODUCTION_COLUMNS),
                                production_path, layer, PRODUCTION_SCHEMA)
        if produced.isEmpty():
            break
        if layer + 1 >= policy.max_depth:
            open_items = [r["ingredient"] for r in
                          produced.select("ingredient").distinct().limit(10).collect()]
            raise PlanDepthError(
                f"orders still need production after layer {layer}; open items include "
                + ", ".join(repr(i) for i in open_items))
        current = produced.groupBy(*ORDER_KEYS, F.col("ingredient").alias("item")) \
            .agg(F.sum("amount").cast("bigint").alias("required"))
        drawn = _drawn_so_far(drawn, netted, produced)
        layer += 1

    return (_read(spark, netting_path, NETTING_SCHEMA).select(*NETTING_COLUMNS),
            _read(spark, production_path, PRODUCTION_SCHEMA).select(*PRODUCTION_COLUMNS))


def _drawn_so_far(before: DataFrame | None, netted: DataFrame, produced: DataFrame) -> DataFrame:
    """What each order that goes on has drawn of each item, so that no layer reads all earlier ones."""
    drawn = netted.where(F.col("drawn") > 0).select(*ORDER_KEYS, "item", "drawn")
    if before is not None:
        drawn = before.unionByName(drawn).groupBy(*ORDER_KEYS, "item").agg(F.sum("drawn").alias("drawn"))
    return cut_lineage(drawn.join(produced.select(*ORDER_KEYS).distinct(), ORDER_KEYS, "left_semi"))


def _write_layer(df: DataFrame, path: str, layer: int, schema: T.StructType) -> DataFrame:
    """Write one layer's rows and return them read back, without lineage."""
    target = f"{path}/layer={layer}"
    df.drop("layer").write.mode("overwrite").parquet(target)
    body = T.StructType([f for f in schema.fields if f.name != "layer"])
    return df.sparkSession.read.schema(body).parquet(target).withColumn("layer", F.lit(layer))


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def first_layer_runs(fulfillment: DataFrame, ranked: DataFrame,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Runs, batch split and cost for each missing item of layer 0."""
    short = fulfillment.where(F.col("missing") > 0).select(*ORDER_KEYS, "item", "missing")
    return production_runs(short, choose_recipes(ranked, policy), ORDER_KEYS, policy)


def first_layer_ingredients(runs: DataFrame) -> DataFrame:
    """Ingredients consumed by layer-0 production, summed per order."""
    return ingredient_amounts(runs).groupBy(*ORDER_KEYS, "ingredient") \
        .agg(F.sum("amount").cast("bigint").alias("amount"))


def selected_demand(fulfillment: DataFrame) -> DataFrame:
    """What-if demand: only the lines stock does not cover, at their full
    required amount. Planned against the whole pool, stock that covered lines
    would have drawn stays available to later layers."""
    return fulfillment.where(F.col("missing") > 0).select(*ORDER_KEYS, "item", "required")


def remaining_stock(pool: DataFrame, netting: DataFrame) -> DataFrame:
    """Each order's pool less what its plan drew over all layers."""
    drawn = netting.groupBy(*ORDER_KEYS, "item").agg(F.sum("drawn").alias("drawn"))
    return pool.join(drawn, [*ORDER_KEYS, "item"], "left").select(
        *ORDER_KEYS, "item", "pooled",
        F.coalesce("drawn", F.lit(0)).cast("bigint").alias("drawn"),
        F.greatest(F.col("pooled") - F.coalesce("drawn", F.lit(0)), F.lit(0))
        .cast("bigint").alias("remaining"))
