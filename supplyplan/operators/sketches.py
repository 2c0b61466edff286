"""Approximate statistics for dashboards, computed with mergeable sketches
(HyperLogLog++ and Greenwald-Khanna style quantile summaries), so each
partition contributes a fixed-size summary before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_items(stock: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct item names each tenant holds (amount above 0)."""
    return stock.where(F.col("amount") > 0).groupBy("tenant_id").agg(
        F.round(F.approx_count_distinct("item", rsd=relative_sd)).cast("bigint")
        .alias("items_estimate"))


def approx_stock_quantiles(site_stock: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of holdings per unpacked item
    over sites that hold it; ``sites`` is exact."""
    held = site_stock.where(F.col("amount") > 0)
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return held.groupBy("item").agg(F.count(F.lit(1)).alias("sites"), q.alias("_q")).select(
        "item", "sites", F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"))
