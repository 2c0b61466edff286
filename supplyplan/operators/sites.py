"""Sites: replaying the site command log, expiry cycles and alerts.

A site is ``(tenant_id, site_name)``, matched exactly. Commands apply in
``command_id`` order: ``add`` creates or replaces a site, ``refresh`` restarts
the timer of a live site and ``delete`` removes a live site; refreshes and
deletes of names that are not live are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyplan.functions.running import carry
from supplyplan.functions.times import utc, utc_day
from supplyplan.policy import DEFAULT_POLICY, Policy

SITE_KEYS = ["tenant_id", "site_name"]


def _plus_minutes(ts: Column, minutes: Column) -> Column:
    return ts + F.make_dt_interval(mins=minutes)


def _minus_seconds(ts: Column, seconds: Column) -> Column:
    return ts - F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def timer_settings(policy: Policy = DEFAULT_POLICY) -> list[Column]:
    """The timer columns of an add command; settings left out take their defaults."""
    return [F.coalesce(F.col(name), F.lit(default)).cast("int").alias(name) for name, default in (
        ("ttl_minutes", policy.default_ttl_minutes), ("warn_seconds", policy.default_warn_seconds),
        ("urgent_seconds", policy.default_urgent_seconds))]


def _incarnation(policy: Policy) -> Column:
    return F.struct(
        F.col("command_id").alias("add_id"), F.col("ts").alias("add_ts"),
        F.col("access_code"), *timer_settings(policy))


def site_timeline(site_log: DataFrame, policy: Policy = DEFAULT_POLICY,
                  following: Mapping[str, Column] | None = None) -> DataFrame:
    """Every (deduplicated) site command with the state it meets.

    Adds ``live_before`` (the site was live just before the command),
    ``applied`` (the command changed the site) and ``incarnation``, the add
    in force after an applied command (null for ignored ones). ``following``
    may name values of the site's next command to add.
    """
    is_add = F.col("op") == "add"
    timeline = carry(
        site_log, SITE_KEYS, ["command_id"],
        {"prev_add": F.when(is_add, _incarnation(policy)),
         "prev_del": F.when(F.col("op") == "delete", F.col("command_id"))}, following)
    live_before = F.col("prev_add").isNotNull() & (
        F.col("prev_del").isNull() | (F.col("prev_del") < F.col("prev_add.add_id")))
    return (timeline
            .withColumn("live_before", live_before)
            .withColumn("applied", is_add | live_before)
            .withColumn("incarnation",
                        F.when(is_add, _incarnation(policy))
                        .when(live_before, F.col("prev_add")))
            .drop("prev_add", "prev_del"))


def live_at(probes: DataFrame, site_log: DataFrame) -> DataFrame:
    """Whether each probed site was live at the probe's command_id.

    ``probes`` holds ``tenant_id, site_name, command_id``. Returns one row per
    distinct probe with ``live`` and ``incarnation_id`` (the add in force).
    Probes and site commands are merged into one ordered log per site, so the
    lookup is linear rather than a range join.
    """
    keys = probes.select(*SITE_KEYS, "command_id").distinct() \
        .withColumn("_probe", F.lit(1)).withColumn("op", F.lit(None).cast("string"))
    commands = site_log.select(*SITE_KEYS, "command_id", F.lit(0).alias("_probe"), "op")
    merged = carry(
        commands.unionByName(keys), SITE_KEYS, ["command_id", "_probe"],
        {"prev_add": F.when(F.col("op") == "add", F.col("command_id")),
         "prev_del": F.when(F.col("op") == "delete", F.col("command_id"))})
    live = F.col("prev_add").isNotNull() & (
        F.col("prev_del").isNull() | (F.col("prev_del") < F.col("prev_add")))
    return merged.where(F.col("_probe") == 1).select(
        *SITE_KEYS, "command_id", live.alias("live"),
        F.when(live, F.col("prev_add")).alias("incarnation_id"))


def delete_probes(site_log: DataFrame) -> DataFrame:
    """Probes for :func:`live_at` that ask whether a site was live just
    before each of its delete commands (ids are integers, so ``id - 1``)."""
    return site_log.where(F.col("op") == "delete").select(
        *SITE_KEYS, (F.col("command_id") - 1).alias("command_id"))


def applied_deletes(site_log: DataFrame, liveness: DataFrame) -> DataFrame:
    """Delete commands that removed a live site, from :func:`live_at` results
    that include :func:`delete_probes`."""
    live_before = liveness.where("live").select(
        *SITE_KEYS, (F.col("command_id") + 1).alias("command_id"))
    return site_log.where(F.col("op") == "delete").select(*SITE_KEYS, "command_id") \
        .join(live_before, [*SITE_KEYS, "command_id"], "left_semi")


def live_sites(site_log: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The sites live after the whole log, with their timer and expiry.

    One aggregation per site: the last add, the last delete and the last
    refresh decide the outcome, because every refresh after the last add is
    applied and any delete after it would end the site. Partial aggregation
    keeps a very active site from landing whole in one task.
    """
    op = F.col("op")
    state = site_log.groupBy(*SITE_KEYS).agg(
        F.max(F.when(op == "add", _incarnation(policy))).alias("a"),
        F.max(F.when(op == "delete", F.col("command_id"))).alias("d"),
        F.max(F.when(op == "refresh", F.struct("command_id", "ts"))).alias("r"))
    live = state.where(F.col("a").isNotNull()
                       & (F.col("d").isNull() | (F.col("d") < F.col("a.add_id"))))
    refreshed = F.col("r.command_id") > F.col("a.add_id")
    start = F.when(refreshed, F.col("r.ts")).otherwise(F.col("a.add_ts"))
    return live.select(
        *SITE_KEYS,
        F.col("a.add_id").alias("added_id"),
        F.col("a.access_code").alias("access_code"),
        F.col("a.ttl_minutes").alias("ttl_minutes"),
        F.col("a.warn_seconds").alias("warn_seconds"),
        F.col("a.urgent_seconds").alias("urgent_seconds"),
        _plus_minutes(start, F.col("a.ttl_minutes")).alias("expires_at"),
        F.when(refreshed, F.col("r.command_id")).alias("last_refresh_id"))


def site_cycles(site_log: DataFrame, as_of: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per timer cycle: each add and applied refresh starts one.

    A cycle ends at the site's next command, else at ``as_of``: the site is live
    then, so whatever comes next is applied.
    """
    starts = site_timeline(site_log, policy, {"next": F.struct("command_id", "ts", "op", "actor_id")}) \
        .where(F.col("applied") & F.col("op").isin("add", "refresh"))
    expires_at = _plus_minutes(F.col("ts"), F.col("incarnation.ttl_minutes"))
    return starts.select(
        *SITE_KEYS,
        F.col("command_id").alias("cycle_id"),
        F.col("ts").alias("start_ts"),
        expires_at.alias("expires_at"),
        F.col("incarnation.warn_seconds").alias("warn_seconds"),
        F.col("incarnation.urgent_seconds").alias("urgent_seconds"),
        F.coalesce(F.col("next.ts"), utc(as_of)).alias("end_ts"),
        F.col("next.op").alias("end_op"),
        F.col("next.actor_id").alias("end_actor_id"),
        F.col("next.command_id").alias("end_id"))


def alert_history(site_log: DataFrame, as_of: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every alert the log implies up to ``as_of``.

    ``warning`` at ``expires_at - warn_seconds`` and ``urgent`` at
    ``expires_at - urgent_seconds`` (both moved up to the cycle start if
    earlier) fire when the cycle lasts strictly beyond them, urgent only after
    a warning. A refresh that ends a cycle resolves a sent warning and
    retracts a sent urgent alert, naming the refresher. Expiry emits nothing.
    """
    cycles = site_cycles(site_log, as_of, policy)

    def threshold(lead: str) -> Column:
        # A cycle without a known expiry or lead has no threshold.
        at = _minus_seconds(F.col("expires_at"), F.col(lead))
        return F.when(at.isNotNull(), F.greatest(at, F.col("start_ts")))

    w, u = threshold("warn_seconds"), threshold("urgent_seconds")
    end = F.col("end_ts")
    warned = F.coalesce(end > w, F.lit(False))
    urgent = warned & F.coalesce(end > u, F.lit(False))
    by_refresh = F.coalesce(F.col("end_op") == "refresh", F.lit(False))
    null_actor = F.lit(None).cast("bigint")

    def event(kind: str, fired: Column, ts: Column, actor: Column) -> Column:
        return F.when(fired, F.struct(F.lit(kind).alias("kind"), ts.alias("event_ts"),
                                      actor.alias("actor_id")))

    events = F.array(
        event("warning", warned, w, null_actor),
        event("urgent", urgent, u, null_actor),
        event("resolved", by_refresh & warned, end, F.col("end_actor_id")),
        event("retracted", by_refresh & urgent, end, F.col("end_actor_id")))
    return (cycles
            .select(*SITE_KEYS, "cycle_id", F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e"))
            .select(*SITE_KEYS, "cycle_id", "e.kind", "e.event_ts", "e.actor_id"))


def expiry_status(sites: DataFrame, as_of: str) -> DataFrame:
    """Every live site with its expiry, seconds left and status at ``as_of``."""
    now = utc(as_of)
    left_micros = F.unix_micros(F.col("expires_at")) - F.unix_micros(now)
    status = (F.when(F.col("expires_at").isNull(), F.lit(None))
              .when(F.col("expires_at") <= now, "expired")
              .when(left_micros < F.col("urgent_seconds").cast("long") * 1_000_000, "urgent")
              .when(left_micros < F.col("warn_seconds").cast("long") * 1_000_000, "warning")
              .otherwise("ok"))
    return sites.select(
        *SITE_KEYS, "access_code",
        F.date_trunc("minute", F.col("expires_at")).alias("expires_minute"),
        F.floor(left_micros / F.lit(1_000_000.0)).cast("bigint").alias("seconds_left"),
        status.alias("status"))


def site_refresh_gaps(site_log: DataFrame, as_of: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Refresh discipline per site name over all its incarnations."""
    cycles = site_cycles(site_log, as_of, policy)
    by_refresh = F.coalesce(F.col("end_op") == "refresh", F.lit(False))
    gap_hours = (F.unix_micros(F.col("end_ts")) - F.unix_micros(F.col("start_ts"))) / F.lit(3.6e9)
    return cycles.groupBy(*SITE_KEYS).agg(
        F.count(F.when(by_refresh, 1)).alias("refreshes"),
        F.count(F.when(by_refresh & (F.col("end_ts") >= F.col("expires_at")), 1)).alias("lapses"),
        F.max(F.when(by_refresh, gap_hours)).alias("max_gap_hours"))


def daily_site_activity(site_log: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per tenant and UTC day: adds, applied refreshes and deletes, and ignored commands."""
    t = site_timeline(site_log, policy)
    op, applied = F.col("op"), F.col("applied")
    return t.groupBy("tenant_id", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.when(op == "add", 1)).alias("adds"),
        F.count(F.when((op == "refresh") & applied, 1)).alias("refreshes"),
        F.count(F.when((op == "delete") & applied, 1)).alias("deletes"),
        F.count(F.when(op.isin("refresh", "delete") & ~applied, 1)).alias("ignored"))


def route_alerts(alerts: DataFrame, config: DataFrame) -> DataFrame:
    """Attach each alert to its tenant's channel; urgent alerts also get the
    ping role. Alerts of tenants without configuration are dropped."""
    return alerts.join(config.select("tenant_id", "channel_id", "ping_role"), "tenant_id") \
        .select("cycle_id", "kind", "tenant_id", "site_name", "event_ts", "channel_id",
                F.when(F.col("kind") == "urgent", F.col("ping_role")).alias("ping_role"))


# Reference SQL (DuckDB) for the site queries whose result plain SQL states
# directly; tests compare the jobs with it.

LIVE_SITES_SQL = """
WITH log AS (SELECT DISTINCT * REPLACE (
    coalesce(ttl_minutes, 3000) AS ttl_minutes, coalesce(warn_seconds, 28800) AS warn_seconds,
    coalesce(urgent_seconds, 7200) AS urgent_seconds) FROM site_log),
adds AS (
    SELECT * FROM log WHERE op = 'add'
    QUALIFY row_number() OVER (PARTITION BY tenant_id, site_name ORDER BY command_id DESC) = 1),
dels AS (
    SELECT tenant_id, site_name, max(command_id) AS del_id FROM log WHERE op = 'delete'
    GROUP BY tenant_id, site_name),
refs AS (
    SELECT tenant_id, site_name, command_id AS ref_id, ts AS ref_ts FROM log WHERE op = 'refresh'
    QUALIFY row_number() OVER (PARTITION BY tenant_id, site_name ORDER BY command_id DESC) = 1)
SELECT a.tenant_id, a.site_name, a.command_id AS added_id, a.access_code, a.ttl_minutes,
       a.warn_seconds, a.urgent_seconds,
       CASE WHEN r.ref_id > a.command_id THEN r.ref_ts ELSE a.ts END
           + a.ttl_minutes * INTERVAL 1 MINUTE AS expires_at,
       CASE WHEN r.ref_id > a.command_id THEN r.ref_id END AS last_refresh_id
FROM adds a
LEFT JOIN dels d ON a.tenant_id = d.tenant_id AND a.site_name = d.site_name
LEFT JOIN refs r ON a.tenant_id = r.tenant_id AND a.site_name = r.site_name
WHERE d.del_id IS NULL OR d.del_id < a.command_id
"""

EXPIRY_STATUS_SQL = """
WITH live AS (""" + LIVE_SITES_SQL + """),
t AS (SELECT *, epoch_us(expires_at) - epoch_us(TIMESTAMPTZ '2026-04-27 00:00:00+00') AS left_us
      FROM live)
SELECT tenant_id, site_name, access_code, date_trunc('minute', expires_at) AS expires_minute,
       CAST(floor(left_us / 1000000.0) AS BIGINT) AS seconds_left,
       CASE WHEN expires_at IS NULL THEN NULL
            WHEN left_us <= 0 THEN 'expired'
            WHEN left_us < CAST(urgent_seconds AS BIGINT) * 1000000 THEN 'urgent'
            WHEN left_us < CAST(warn_seconds AS BIGINT) * 1000000 THEN 'warning'
            ELSE 'ok' END AS status
FROM t
"""

DAILY_SITE_ACTIVITY_SQL = """
WITH log AS (SELECT DISTINCT * FROM site_log),
t AS (
    SELECT *,
           max(CASE WHEN op = 'add' THEN command_id END) OVER w AS prev_add,
           max(CASE WHEN op = 'delete' THEN command_id END) OVER w AS prev_del
    FROM log
    WINDOW w AS (PARTITION BY tenant_id, site_name ORDER BY command_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
c AS (
    SELECT *, coalesce(prev_add IS NOT NULL AND (prev_del IS NULL OR prev_del < prev_add), false)
              AS live_before
    FROM t)
SELECT tenant_id, CAST(timezone('UTC', ts) AS DATE) AS day,
       count(*) FILTER (WHERE op = 'add') AS adds,
       count(*) FILTER (WHERE op = 'refresh' AND live_before) AS refreshes,
       count(*) FILTER (WHERE op = 'delete' AND live_before) AS deletes,
       count(*) FILTER (WHERE op IN ('refresh', 'delete') AND NOT live_before) AS ignored
FROM c
GROUP BY 1, 2
"""

# Timer cycles: every add and applied refresh, with the next applied command.
_SITE_CYCLES_CTES = """
WITH log AS (SELECT DISTINCT * REPLACE (
    coalesce(ttl_minutes, 3000) AS ttl_minutes, coalesce(warn_seconds, 28800) AS warn_seconds,
    coalesce(urgent_seconds, 7200) AS urgent_seconds) FROM site_log),
t AS (
    SELECT *,
           max(CASE WHEN op = 'add' THEN command_id END) OVER w AS prev_add,
           max(CASE WHEN op = 'delete' THEN command_id END) OVER w AS prev_del
    FROM log
    WINDOW w AS (PARTITION BY tenant_id, site_name ORDER BY command_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
applied AS (
    SELECT *, CASE WHEN op = 'add' THEN command_id ELSE prev_add END AS add_id
    FROM t
    WHERE op = 'add' OR coalesce(prev_add IS NOT NULL AND (prev_del IS NULL OR prev_del < prev_add),
                                 false)),
nexts AS (
    SELECT *, lead(ts) OVER w AS next_ts, lead(op) OVER w AS next_op,
           lead(actor_id) OVER w AS next_actor
    FROM applied
    WINDOW w AS (PARTITION BY tenant_id, site_name ORDER BY command_id)),
cycles AS (
    SELECT n.tenant_id, n.site_name, n.command_id AS cycle_id, n.ts AS start_ts,
           n.ts + a.ttl_minutes * INTERVAL 1 MINUTE AS expires_at,
           a.warn_seconds, a.urgent_seconds,
           coalesce(n.next_ts, TIMESTAMPTZ '2026-04-27 00:00:00+00') AS end_ts,
           n.next_op, n.next_actor
    FROM nexts n JOIN log a ON a.command_id = n.add_id
    WHERE n.op IN ('add', 'refresh'))
"""

ALERT_HISTORY_SQL = _SITE_CYCLES_CTES + """,
th AS (
    SELECT *,
           CASE WHEN expires_at IS NOT NULL AND warn_seconds IS NOT NULL THEN
               greatest(expires_at - warn_seconds * INTERVAL 1 SECOND, start_ts) END AS w,
           CASE WHEN expires_at IS NOT NULL AND urgent_seconds IS NOT NULL THEN
               greatest(expires_at - urgent_seconds * INTERVAL 1 SECOND, start_ts) END AS u
    FROM cycles),
ev AS (
    SELECT *, coalesce(end_ts > w, false) AS warned,
           coalesce(end_ts > w, false) AND coalesce(end_ts > u, false) AS urgent,
           coalesce(next_op = 'refresh', false) AS by_refresh
    FROM th)
SELECT tenant_id, site_name, cycle_id, 'warning' AS kind, w AS event_ts,
       CAST(NULL AS BIGINT) AS actor_id FROM ev WHERE warned
UNION ALL
SELECT tenant_id, site_name, cycle_id, 'urgent', u, CAST(NULL AS BIGINT) FROM ev WHERE urgent
UNION ALL
SELECT tenant_id, site_name, cycle_id, 'resolved', end_ts, next_actor FROM ev
WHERE by_refresh AND warned
UNION ALL
SELECT tenant_id, site_name, cycle_id, 'retracted', end_ts, next_actor FROM ev
WHERE by_refresh AND urgent
"""


def route_alerts_sql() -> str:
    """Reference SQL for :func:`route_alerts` over the source tables."""
    from supplyplan.operators.tenants import TENANT_CONFIG_SQL
    return f"""
WITH alerts AS ({ALERT_HISTORY_SQL}), config AS ({TENANT_CONFIG_SQL})
SELECT a.cycle_id, a.kind, a.tenant_id, a.site_name, a.event_ts, c.channel_id,
       CASE WHEN a.kind = 'urgent' THEN c.ping_role END AS ping_role
FROM alerts a JOIN config c ON a.tenant_id = c.tenant_id
"""

SITE_REFRESH_GAPS_SQL = _SITE_CYCLES_CTES + """
SELECT tenant_id, site_name,
       count(*) FILTER (WHERE next_op = 'refresh') AS refreshes,
       count(*) FILTER (WHERE next_op = 'refresh' AND end_ts >= expires_at) AS lapses,
       max(CASE WHEN next_op = 'refresh'
                THEN (epoch_us(end_ts) - epoch_us(start_ts)) / 3600000000.0 END) AS max_gap_hours
FROM cycles
GROUP BY tenant_id, site_name
"""
