"""Inventory export intake: gate, parse, guard and keep current stock.

An export is a text file: a header line
``<region> - <town> - <site type> - <label> - X: <x> Y: <y>,<yyyy.MM.dd-HH.mm.ss>``,
an optional ``Name,Quantity`` line, then ``item,amount`` CSV rows.

Verdicts are decided on a narrow projection (the header only), so the file
bodies are shuffled once, and only for uploads whose lines are needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyplan.functions.running import carry
from supplyplan.functions.text import (DIGITS, INTEGER, explode_lines, first_line, is_blank,
                                       split_pairs, utf8_text)
from supplyplan.functions.times import utc, utc_text
from supplyplan.operators.sites import SITE_KEYS, live_at
from supplyplan.policy import DEFAULT_POLICY, Policy
from supplyplan.session import cut_lineage

_NAME = r"([^-]+)"
_DECIMAL = r"([0-9]+(?:\.[0-9]+)?)"
HEADER_PATTERN = ("^" + " - ".join([_NAME] * 4) + r" - X: " + _DECIMAL + " Y: " + _DECIMAL
                  + r",([0-9]{4}\.[0-9]{2}\.[0-9]{2}-[0-9]{2}\.[0-9]{2}\.[0-9]{2})\z")
EXPORT_TIME_FORMAT = "yyyy.MM.dd-HH.mm.ss"

VERDICT_ORDER = ("too_large", "not_utf8", "bad_header", "unknown_site", "guard_mismatch",
                 "accepted")


def gated_headers(export_files: DataFrame, policy: Policy = DEFAULT_POLICY, *more: str) -> DataFrame:
    """Size and encoding gate plus the decoded header line of every row, with the columns ``more``.

    The body is dropped here; it is read again only for uploads that need
    their lines.
    """
    size = F.length("content")
    reason = (F.when(size > policy.max_upload_bytes, "too_large")
              .when(~F.expr("is_valid_utf8(cast(content as string))"), "not_utf8"))
    header = F.when(reason.isNull() & (size > 0), first_line(utf8_text(F.col("content"))))
    return export_files.select(
        "command_id", "tenant_id", "site_name", "ts", "actor_id", "file_name",
        "override_location", size.cast("bigint").alias("size_bytes"),
        reason.alias("gate_reason"), header.alias("header"), *more)


def gate(export_files: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """:func:`gated_headers` with one row per command."""
    return gated_headers(export_files, policy).dropDuplicates(["command_id"])


def gate_report(gated: DataFrame) -> DataFrame:
    return gated.select("command_id", "size_bytes",
                        F.col("gate_reason").isNull().alias("passed"),
                        F.col("gate_reason").alias("reason"))


def parse_header(header: Column) -> Column:
    """The header's fields as a struct, or null when it does not parse."""
    def group(i: int) -> Column:
        return F.regexp_extract(header, HEADER_PATTERN, i)
    x, y = group(5).try_cast("double"), group(6).try_cast("double")
    exported_at = utc_text(group(7), EXPORT_TIME_FORMAT)
    ok = (header.rlike(HEADER_PATTERN) & x.between(0.0, 1.0) & y.between(0.0, 1.0)
          & exported_at.isNotNull())
    return F.when(ok, F.struct(
        group(1).alias("region"), group(2).alias("town"), group(3).alias("site_type"),
        group(4).alias("site_label"), x.alias("x"), y.alias("y"),
        exported_at.alias("exported_at")))


def upload_metadata(gated: DataFrame) -> DataFrame:
    """Parsed headers of uploads that pass the gate."""
    return gated.where(F.col("gate_reason").isNull()) \
        .withColumn("meta", parse_header(F.col("header"))).where(F.col("meta").isNotNull()) \
        .select("command_id", "tenant_id", "site_name", "meta.region", "meta.site_type",
                "meta.site_label", "meta.x", "meta.y", "meta.exported_at",
                F.col("override_location").alias("is_override"))


def location_steps(value: Column, policy: Policy) -> Column:
    """A coordinate rounded to the guard's precision, as an exact integer."""
    scale = 10 ** policy.location_decimals
    return F.round(F.round(value, policy.location_decimals) * scale).cast("bigint")


def _anchored(metadata: DataFrame, site_log: DataFrame, liveness: DataFrame | None,
              include_current: bool) -> DataFrame:
    """Uploads to live sites with the ``anchor`` in force: the latest override, else
    the first upload, with or without the upload itself. Stored before the replay,
    which reads them twice."""
    if liveness is None:
        liveness = live_at(metadata.select(*SITE_KEYS, "command_id"), site_log)
    considered = cut_lineage(metadata.join(liveness, [*SITE_KEYS, "command_id"]).where("live"))
    place = F.struct("region", "site_type", "site_label", "x", "y")
    replayed = carry(considered, [*SITE_KEYS, "incarnation_id"], ["command_id"], {
        "_override": F.when(F.col("is_override"), F.struct("command_id", place.alias("place"))),
        # The largest negative id is that of the first upload.
        "_first": F.struct(-F.col("command_id"), place.alias("place"))}, include_current=include_current)
    return replayed.withColumn("anchor", F.coalesce("_override.place", "_first.place")).drop("_override", "_first")


def _at_anchor(policy: Policy) -> Column:
    tol = policy.location_tolerance_steps
    return ((F.col("region") == F.col("anchor.region"))
            & (F.col("site_type") == F.col("anchor.site_type"))
            & (F.col("site_label") == F.col("anchor.site_label"))
            & (F.abs(location_steps(F.col("x"), policy) - location_steps(F.col("anchor.x"), policy)) <= tol)
            & (F.abs(location_steps(F.col("y"), policy) - location_steps(F.col("anchor.y"), policy)) <= tol))


def upload_guard(metadata: DataFrame, site_log: DataFrame,
                 policy: Policy = DEFAULT_POLICY, liveness: DataFrame | None = None) -> DataFrame:
    """Compare each upload to a live site with its site's anchor location.

    Within one incarnation of a site, the first upload and every override set
    the anchor and pass; any other upload passes when its names match the
    anchor exactly and its coordinates are within the tolerance. Rejected
    uploads never move the anchor, so the anchor in force is simply the
    latest anchor-setting upload, carried forward in command order.
    ``liveness`` may carry precomputed :func:`live_at` results covering these
    uploads.
    """
    staged = _anchored(metadata, site_log, liveness, include_current=True)
    return staged.select(
        "command_id", "tenant_id", "site_name", "region", "site_type", "site_label", "x", "y",
        "exported_at", "is_override", "incarnation_id",
        F.col("anchor.region").alias("anchor_region"),
        F.col("anchor.site_type").alias("anchor_type"),
        F.col("anchor.site_label").alias("anchor_label"),
        F.col("anchor.x").alias("anchor_x"), F.col("anchor.y").alias("anchor_y"),
        # An upload that sets the anchor is compared with itself.
        _at_anchor(policy).alias("passed"))


def site_location_moves(metadata: DataFrame, site_log: DataFrame,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Uploads whose location differs from the anchor just before them:
    ``relocated`` when an override moves the anchor, else ``rejected``.

    ``distance`` is in fractions of the map, null between regions. The first
    upload of a site has nothing to differ from.
    """
    moved = _anchored(metadata, site_log, None, include_current=False) \
        .where(F.col("anchor").isNotNull() & ~_at_anchor(policy))
    dx = location_steps(F.col("x"), policy) - location_steps(F.col("anchor.x"), policy)
    dy = location_steps(F.col("y"), policy) - location_steps(F.col("anchor.y"), policy)
    return moved.select(
        "command_id", *SITE_KEYS,
        F.when(F.col("is_override"), "relocated").otherwise("rejected").alias("kind"),
        "region", "site_type", "site_label", "x", "y",
        F.col("anchor.region").alias("anchor_region"), F.col("anchor.site_type").alias("anchor_type"),
        F.col("anchor.site_label").alias("anchor_label"), F.col("anchor.x").alias("anchor_x"),
        F.col("anchor.y").alias("anchor_y"),
        F.when(F.col("region") == F.col("anchor.region"),
               F.sqrt((dx * dx + dy * dy).cast("double")) / 10 ** policy.location_decimals).alias("distance"))


def upload_verdicts(gated: DataFrame, guard: DataFrame) -> DataFrame:
    """Exactly one verdict per distinct command, checked in order: too_large,
    not_utf8, bad_header, unknown_site, guard_mismatch, accepted."""
    parsed = gated.withColumn("_meta_ok", parse_header(F.col("header")).isNotNull())
    g = guard.select("command_id", "passed", "incarnation_id", "exported_at", "anchor_region",
                     "anchor_type", "anchor_label", "anchor_x", "anchor_y")
    joined = parsed.join(g, "command_id", "left")
    verdict = (F.when(F.col("gate_reason").isNotNull(), F.col("gate_reason"))
               .when(~F.col("_meta_ok"), "bad_header")
               .when(F.col("passed").isNull(), "unknown_site")
               .when(~F.col("passed"), "guard_mismatch")
               .otherwise("accepted"))
    return joined.withColumn("verdict", verdict).drop("_meta_ok")


def export_lines(export_files: DataFrame, selected: DataFrame, valid_names: DataFrame,
                 policy: Policy = DEFAULT_POLICY, *more: str) -> DataFrame:
    """Body lines of the selected uploads, classified.

    ``selected`` holds the command_ids to read, and the columns ``more`` that
    an upload's lines take over. Each line gets ``status``:
    ``skipped`` (a column-name line 2), ``bad`` (not two fields, empty item
    or an amount that is not digits) or ``ok``; ok lines get ``known``.
    """
    ids = selected.select("command_id", *more).distinct()
    files = export_files.join(ids, "command_id", "inner" if more else "left_semi").dropDuplicates(["command_id"]) \
        .select("command_id", "tenant_id", "site_name", *more, utf8_text(F.col("content")).alias("text"))
    lines = split_pairs(explode_lines(files, "text", ["command_id", "tenant_id", "site_name", *more])
                        .where((F.col("line_no") >= 2) & ~is_blank(F.col("line"))))
    pair = F.col("pair")
    second_is_int = F.coalesce(pair["amount"].rlike(INTEGER), F.lit(False))
    amount = pair["amount"].try_cast("bigint")
    good = (pair["ok"] & ~pair["extra"] & (pair["item"] != "")
            & F.coalesce(pair["amount"].rlike(DIGITS), F.lit(False)) & amount.isNotNull())
    status = (F.when((F.col("line_no") == 2) & ~second_is_int, "skipped")
              .when(good, "ok").otherwise("bad"))
    names = valid_names.select(F.col("item").alias("_known"))
    classified = lines.select("command_id", "tenant_id", "site_name", *more, "line_no",
                              status.alias("status"), pair["item"].alias("item"),
                              amount.alias("amount"))
    return classified.join(names, F.col("item") == F.col("_known"), "left") \
        .withColumn("known", (F.col("status") == "ok") & F.col("_known").isNotNull()) \
        .drop("_known")


def line_summary(lines: DataFrame) -> DataFrame:
    """Per upload: bad lines and distinct unknown item names."""
    return lines.groupBy("command_id").agg(
        F.count(F.when(F.col("status") == "bad", 1)).alias("bad_lines"),
        F.count_distinct(F.when((F.col("status") == "ok") & ~F.col("known"), F.col("item")))
        .alias("unknown_items"))


def ingest_report(verdicts: DataFrame, summary: DataFrame) -> DataFrame:
    accepted = F.col("verdict") == "accepted"
    return verdicts.join(summary, "command_id", "left").select(
        "command_id", "tenant_id", "site_name", "verdict",
        F.when(accepted, F.coalesce("bad_lines", F.lit(0))).cast("bigint").alias("bad_lines"),
        F.when(accepted, F.coalesce("unknown_items", F.lit(0))).cast("bigint").alias("unknown_items"))


def unknown_export_items(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("status") == "ok") & ~F.col("known")) \
        .select("command_id", "tenant_id", "site_name", "item").distinct()


def current_uploads(verdicts: DataFrame, sites: DataFrame, rank: int = 1) -> DataFrame:
    """Per live site, its latest accepted upload since the site's latest add
    (``rank=2`` gives the one before it). Export times play no part."""
    accepted = verdicts.where(F.col("verdict") == "accepted") \
        .join(sites.select(*SITE_KEYS, F.col("added_id").alias("incarnation_id")),
              [*SITE_KEYS, "incarnation_id"], "left_semi")
    latest = accepted.groupBy(*SITE_KEYS).agg(F.max("command_id").alias("_top"))
    chosen = accepted.join(latest, SITE_KEYS)
    if rank == 1:
        return chosen.where(F.col("command_id") == F.col("_top")).drop("_top")
    below = chosen.where(F.col("command_id") < F.col("_top"))
    second = below.groupBy(*SITE_KEYS).agg(F.max("command_id").alias("_second"))
    return below.join(second, SITE_KEYS).where(F.col("command_id") == F.col("_second")) \
        .drop("_top", "_second")


def current_stock(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Known lines of each site's current upload, amounts summed per item."""
    ids = uploads.select("command_id")
    return lines.where(F.col("known")).join(ids, "command_id", "left_semi") \
        .groupBy("tenant_id", "site_name", "item", "command_id") \
        .agg(F.sum("amount").cast("bigint").alias("amount")) \
        .select("tenant_id", "site_name", "item", "amount", "command_id")


def stock_deltas(current: DataFrame, previous: DataFrame, lines: DataFrame) -> DataFrame:
    """Item changes between each site's last two accepted snapshots."""
    pairs = current.select(*SITE_KEYS, F.col("command_id").alias("current_id")) \
        .join(previous.select(*SITE_KEYS, F.col("command_id").alias("previous_id")), SITE_KEYS)
    known = lines.where(F.col("known")).select("command_id", "item", "amount")
    cur = pairs.join(known.withColumnRenamed("command_id", "current_id"), "current_id") \
        .select(*SITE_KEYS, "item", "current_id", "previous_id", F.lit(0).cast("bigint").alias("p"),
                F.col("amount").alias("c"))
    prev = pairs.join(known.withColumnRenamed("command_id", "previous_id"), "previous_id") \
        .select(*SITE_KEYS, "item", "current_id", "previous_id", F.col("amount").alias("p"),
                F.lit(0).cast("bigint").alias("c"))
    out = cur.unionByName(prev).groupBy(*SITE_KEYS, "item", "current_id", "previous_id") \
        .agg(F.sum("p").cast("bigint").alias("previous"), F.sum("c").cast("bigint").alias("current"))
    return out.select(*SITE_KEYS, "item", "previous", "current",
                      (F.col("current") - F.col("previous")).alias("delta"),
                      "previous_id", "current_id")


def stock_runout(verdicts: DataFrame, sites: DataFrame, lines: DataFrame) -> DataFrame:
    """When each item at each live site runs out, at the pace its stock fell so far.

    All accepted uploads since the site's latest add count; an item that one of
    them leaves out has amount 0 there. Sites with fewer than two uploads, or
    none later than the first, have no pace and no rows.
    """
    accepted = verdicts.where(F.col("verdict") == "accepted").join(
        sites.select(*SITE_KEYS, F.col("added_id").alias("incarnation_id")),
        [*SITE_KEYS, "incarnation_id"], "left_semi")
    uploads = cut_lineage(accepted.select(*SITE_KEYS, "command_id", "ts"))
    span = uploads.groupBy(*SITE_KEYS).agg(
        F.max("command_id").alias("last_id"),
        ((F.unix_micros(F.max_by("ts", "command_id")) - F.unix_micros(F.min_by("ts", "command_id")))
         / F.lit(86_400_000_000.0)).alias("days")).where(F.col("days") > 0)
    chain = carry(uploads, SITE_KEYS, ["command_id"], {"previous_id": F.col("command_id")},
                  {"next_id": F.col("command_id")}).select("command_id", "previous_id", "next_id")
    held = lines.where("known").groupBy(*SITE_KEYS, "item", "command_id") \
        .agg(F.sum("amount").alias("amount")).join(chain, "command_id")
    # Each amount is what one upload shows and what the next one is compared with.
    seen = held.select(*SITE_KEYS, "item", F.inline(F.array(
        F.struct("command_id", F.col("amount").alias("now"), F.lit(0).cast("bigint").alias("before"),
                 F.col("previous_id").isNull().alias("first")),
        F.struct(F.col("next_id").alias("command_id"), F.lit(0).cast("bigint").alias("now"),
                 F.col("amount").alias("before"), F.lit(False).alias("first"))))) \
        .where(F.col("command_id").isNotNull()) \
        .groupBy(*SITE_KEYS, "item", "command_id") \
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"), F.max("first").alias("first"))
    change = F.when(F.col("first"), 0).otherwise(F.col("now") - F.col("before"))
    totals = seen.join(span, SITE_KEYS).groupBy(*SITE_KEYS, "item", "days").agg(
        F.sum(F.when(F.col("command_id") == F.col("last_id"), F.col("now"))).cast("bigint").alias("amount"),
        F.sum(F.greatest(-change, F.lit(0))).cast("bigint").alias("used"),
        F.sum(F.greatest(change, F.lit(0))).cast("bigint").alias("restocked"))
    return totals.where(F.col("amount") > 0).select(
        *SITE_KEYS, "item", "amount", "used", "restocked", "days",
        F.when(F.col("used") > 0, F.col("amount") * F.col("days") / F.col("used")).alias("days_left"))


def export_quarantine(verdicts: DataFrame) -> DataFrame:
    """Every rejected upload with its reason and raw first line."""
    return verdicts.where(F.col("verdict") != "accepted").select(
        "command_id", "tenant_id", "site_name", "file_name", F.col("verdict").alias("reason"),
        "header", "size_bytes")


def site_intake_report(verdicts: DataFrame, current: DataFrame, stock: DataFrame) -> DataFrame:
    """What became of each site's files, and which of them its stock comes from."""
    accepted = F.col("verdict") == "accepted"
    files = verdicts.groupBy(*SITE_KEYS).agg(
        F.count("*").alias("files"), F.count(F.when(accepted, 1)).alias("accepted"),
        F.count(F.when(~accepted, 1)).alias("rejected"),
        F.count(F.when(accepted & F.col("override_location"), 1)).alias("overrides"))
    held = stock.groupBy(*SITE_KEYS).agg(F.count("*").alias("items"))
    return files.join(current.select(*SITE_KEYS, F.col("command_id").alias("current_id")), SITE_KEYS, "left").join(
        held, SITE_KEYS, "left").select(*SITE_KEYS, "files", "accepted", "rejected", "overrides", "current_id",
                                        F.coalesce("items", F.lit(0)).alias("items"))


def _age_parts(exported_at: Column, as_of: str) -> tuple[Column, Column, Column, Column]:
    now = utc(as_of)
    s = F.floor((F.unix_micros(now) - F.unix_micros(exported_at)) / F.lit(1_000_000.0)).cast("bigint")
    days = F.floor(s / F.lit(86400)).cast("bigint")
    hours = F.floor(F.pmod(s, F.lit(86400)) / F.lit(3600)).cast("bigint")
    minutes = F.floor(F.pmod(s, F.lit(3600)) / F.lit(60)).cast("bigint")
    return s, days, hours, minutes


def snapshot_age(sites: DataFrame, uploads: DataFrame, as_of: str) -> DataFrame:
    """Age of each live site's current export, with a readable label."""
    joined = sites.select(*SITE_KEYS).join(
        uploads.select(*SITE_KEYS, "exported_at"), SITE_KEYS, "left")
    _, days, hours, minutes = _age_parts(F.col("exported_at"), as_of)
    label = F.when(F.col("exported_at").isNull(), "Never").otherwise(F.concat(
        F.when(days != 0, F.concat(days.cast("string"), F.lit(" days, "))).otherwise(""),
        F.when(hours != 0, F.concat(hours.cast("string"), F.lit(" hours, "))).otherwise(""),
        minutes.cast("string"), F.lit(" minutes ago")))
    return joined.select(*SITE_KEYS, "exported_at", days.alias("days"), hours.alias("hours"),
                         minutes.alias("minutes"), label.alias("label"))


def stale_sites(ages: DataFrame, as_of: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Live sites never exported or exported more than the threshold ago."""
    now = utc(as_of)
    micros = F.unix_micros(now) - F.unix_micros(F.col("exported_at"))
    limit = policy.stale_after_hours * 3_600_000_000
    return ages.where(F.col("exported_at").isNull() | (micros > limit)).select(
        *SITE_KEYS, "exported_at",
        F.floor(micros / F.lit(3.6e9)).cast("bigint").alias("age_hours"),
        F.col("exported_at").isNull().alias("never"))


def locate_sites(uploads: DataFrame, regions: DataFrame) -> DataFrame:
    """Each live site's anchored location on its region's map grid."""
    located = uploads.select(
        *SITE_KEYS, F.col("anchor_region").alias("region"),
        F.col("anchor_type").alias("site_type"), F.col("anchor_label").alias("site_label"),
        F.col("anchor_x").alias("x"), F.col("anchor_y").alias("y"))
    grid = regions.select("region", "width", "height")
    return located.join(grid, "region", "left").select(
        *SITE_KEYS, "region", "site_type", "site_label", "x", "y", "width", "height",
        F.floor(F.col("x") * F.col("width")).cast("int").alias("cell_x"),
        F.floor(F.col("y") * F.col("height")).cast("int").alias("cell_y"))
