"""Tenants: configuration in force, access and a dashboard row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyplan.functions.running import carry
from supplyplan.operators.sites import SITE_KEYS
from supplyplan.session import cut_lineage


def tenant_config(tenant_log: DataFrame) -> DataFrame:
    """The latest configuration command per tenant wins, nulls included."""
    latest = tenant_log.groupBy("tenant_id").agg(F.max(F.struct(
        "command_id", "access_role", "channel_id", "ping_role", "ts")).alias("c"))
    return latest.select("tenant_id", "c.access_role", "c.channel_id", "c.ping_role",
                         F.col("c.ts").alias("configured_at"))


def authorized_sites(member_roles: DataFrame, config: DataFrame, sites: DataFrame) -> DataFrame:
    """Live sites each user may see: those of tenants whose configured access
    role the user holds."""
    grants = member_roles.join(
        config.select("tenant_id", F.col("access_role").alias("role_id")),
        ["tenant_id", "role_id"], "left_semi").select("tenant_id", "user_id").distinct()
    return grants.join(sites.select(*SITE_KEYS, "access_code"), "tenant_id") \
        .select("user_id", "tenant_id", "site_name", "access_code")


def unauthorized_commands(logs: dict[str, DataFrame], tenant_log: DataFrame,
                          member_roles: DataFrame) -> DataFrame:
    """Commands of users who lacked the tenant's access role, or of tenants not
    yet configured. ``logs`` maps a source name to its command log.

    A command is judged by the configuration with the highest command_id below
    its own. Roles have no history, so a role held now counts at all times.
    """
    columns = ["command_id", "tenant_id", "actor_id", "ts"]
    commands = reduce(DataFrame.unionByName, [
        log.select(F.lit(source).alias("source"), *columns).dropDuplicates(["command_id"])
        for source, log in logs.items()])
    none = F.lit(None)
    configs = tenant_log.select("tenant_id", "command_id", "access_role").distinct().select(
        none.cast("string").alias("source"), "command_id", "tenant_id", none.cast("bigint").alias("actor_id"),
        none.cast("timestamp").alias("ts"), F.struct("command_id", "access_role").alias("config"))
    merged = cut_lineage(commands.withColumn("config", none.cast(configs.schema["config"].dataType))
                         .unionByName(configs))
    judged = carry(merged, ["tenant_id"], ["command_id"], {"in_force": F.col("config")}) \
        .where(F.col("source").isNotNull())
    roles = member_roles.select("tenant_id", F.col("user_id").alias("actor_id"),
                                F.col("role_id").alias("_role"), F.lit(True).alias("_held")).distinct()
    checked = judged.withColumn("_role", F.col("in_force.access_role")) \
        .join(roles, ["tenant_id", "actor_id", "_role"], "left")
    reason = F.when(F.col("in_force").isNull(), "not_configured").when(F.col("_held").isNull(), "no_role")
    return checked.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .select("source", *columns, "reason")


def tenant_overview(site_log: DataFrame, order_log: DataFrame, tenant_log: DataFrame,
                    sites: DataFrame, status: DataFrame, orders: DataFrame,
                    fulfillment: DataFrame, config: DataFrame) -> DataFrame:
    """One row per known tenant: site, order and shortfall counts and whether
    alerts can be delivered."""
    tenants = site_log.select("tenant_id").unionByName(order_log.select("tenant_id")) \
        .unionByName(tenant_log.select("tenant_id")).distinct()

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("tenant_id").agg(F.count(F.lit(1)).alias(name))

    parts = [
        count(sites, "live_sites"),
        count(status.where(F.col("status") == "expired"), "expired_sites"),
        count(orders, "live_orders"),
        count(fulfillment.where(F.col("missing") > 0), "short_lines"),
        config.select("tenant_id", F.lit(True).alias("configured")),
    ]
    out = tenants
    for p in parts:
        out = out.join(p, "tenant_id", "left")
    return out.select(
        "tenant_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("live_sites", "expired_sites", "live_orders", "short_lines")],
        F.coalesce("configured", F.lit(False)).alias("configured"))


# Reference SQL (DuckDB) for the tenant queries whose result plain SQL states
# directly; tests compare the jobs with it.

TENANT_CONFIG_SQL = """
SELECT tenant_id, access_role, channel_id, ping_role, ts AS configured_at
FROM tenant_log
QUALIFY row_number() OVER (PARTITION BY tenant_id ORDER BY command_id DESC) = 1
"""

AUTHORIZED_SITES_SQL_TEMPLATE = """
WITH config AS ({config}), live AS ({live})
SELECT DISTINCT m.user_id, l.tenant_id, l.site_name, l.access_code
FROM member_roles m
JOIN config c ON m.tenant_id = c.tenant_id AND m.role_id = c.access_role
JOIN live l ON l.tenant_id = m.tenant_id
"""


def authorized_sites_sql() -> str:
    """Reference SQL for :func:`authorized_sites` over the source tables."""
    from supplyplan.operators.sites import LIVE_SITES_SQL
    return AUTHORIZED_SITES_SQL_TEMPLATE.format(config=TENANT_CONFIG_SQL, live=LIVE_SITES_SQL)
