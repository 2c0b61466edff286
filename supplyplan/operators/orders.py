"""Orders: replaying the order log, parsing sheets, links and request counts.

An order is ``(tenant_id, order_name)``. A ``place`` replaces the order and is
accepted only when every site it links to is live at that command; ``delete``
removes it. Sheets are CSV text with an ``Item,Amount`` header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyplan.functions.text import INTEGER, csv_pair, explode_lines, is_blank, split_pairs
from supplyplan.operators.sites import SITE_KEYS, live_at
from supplyplan.policy import DEFAULT_POLICY, Policy

ORDER_KEYS = ["tenant_id", "order_name"]


def place_probes(order_log: DataFrame) -> DataFrame:
    """(tenant, linked site, command) of every place command, for :func:`live_at`."""
    return order_log.where(F.col("op") == "place").select(
        "tenant_id", F.explode(F.array_distinct("linked_sites")).alias("site_name"),
        "command_id").where(F.col("site_name").isNotNull())


def accepted_places(order_log: DataFrame, site_log: DataFrame,
                    liveness: DataFrame | None = None) -> DataFrame:
    """Place commands whose linked sites were all live at the command.
    A null among the names is no link. ``liveness`` may carry precomputed
    :func:`live_at` results."""
    places = order_log.where(F.col("op") == "place")
    if liveness is None:
        liveness = live_at(place_probes(order_log), site_log)
    dead = place_probes(order_log).join(liveness, [*SITE_KEYS, "command_id"], "left") \
        .where(~F.coalesce(F.col("live"), F.lit(False))).select("command_id").distinct()
    return places.join(dead, "command_id", "left_anti")


def order_state(order_log: DataFrame, accepted: DataFrame) -> DataFrame:
    """Orders live after the whole log: ``placed_id`` is the place in force
    and ``created_id`` the first place since which the order stayed live."""
    deletes = order_log.where(F.col("op") == "delete").groupBy(*ORDER_KEYS) \
        .agg(F.max("command_id").alias("_del"))
    since = accepted.join(deletes, ORDER_KEYS, "left") \
        .where(F.col("_del").isNull() | (F.col("command_id") > F.col("_del")))
    return since.groupBy(*ORDER_KEYS).agg(F.max("command_id").alias("placed_id"),
                                          F.min("command_id").alias("created_id"))


def _read_pair(pair: Column) -> Column:
    """The :func:`csv_pair` of a sheet line as item, amount and what is wrong with it."""
    amount = pair["amount"].try_cast("bigint")
    integer = pair["ok"] & F.coalesce(pair["amount"].rlike(INTEGER), F.lit(False)) & amount.isNotNull()
    reason = (F.when(pair["ok"] & (pair["item"] == ""), "empty_item")
              .when(~integer, "bad_amount")
              .when(amount < 0, "negative"))
    return F.struct(pair["item"].alias("item"), amount.alias("amount"), reason.alias("reason"))


def sheet_lines(places: DataFrame) -> DataFrame:
    """Non-blank sheet lines after the header, with a quarantine ``reason``:
    ``empty_item``, ``bad_amount`` (not an integer, or a line that is not
    well-formed CSV and so has no readable amount) or ``negative``."""
    lines = split_pairs(explode_lines(places, "sheet", ["command_id", *ORDER_KEYS])
                        .where((F.col("line_no") >= 2) & ~is_blank(F.col("line"))))
    read = _read_pair(F.col("pair"))
    return lines.select("command_id", *ORDER_KEYS, F.col("line_no").cast("int").alias("line_no"),
                        "line", read["item"].alias("item"), read["amount"].alias("amount"),
                        read["reason"].alias("reason"))


def asked_items(sheet: Column) -> Column:
    """The different item names that a sheet asks for, known or not, without a row for each line."""
    lines = F.transform(F.slice(F.split(sheet, "\n"), 2, 1 << 30), lambda line: F.regexp_replace(line, "\r", ""))
    read = F.transform(F.transform(F.filter(lines, lambda line: ~is_blank(line)), csv_pair), _read_pair)
    asked = F.filter(read, lambda line: line["reason"].isNull() & (line["amount"] != 0))
    return F.array_distinct(F.transform(asked, lambda line: line["item"]))


def _with_known(lines: DataFrame, valid_names: DataFrame, policy: Policy) -> DataFrame:
    names = valid_names.select(F.col("item").alias("_known"))
    return lines.join(names, F.col("item") == F.col("_known"), "left") \
        .withColumn("known", F.col("_known").isNotNull()).drop("_known")


def live_order_lines(accepted: DataFrame, state: DataFrame, valid_names: DataFrame,
                     policy: Policy = DEFAULT_POLICY, parsed: DataFrame | None = None) -> DataFrame:
    """Validated lines of every live order: zeros dropped, unknown names
    dropped, repeats summed. Packs stay packed. ``parsed`` may hold
    :func:`sheet_lines` of the accepted places, parsed once for other uses."""
    in_force = state.select(*ORDER_KEYS, F.col("placed_id").alias("command_id"))
    if parsed is None:
        placed = accepted.join(in_force, [*ORDER_KEYS, "command_id"], "left_semi")
        parsed = sheet_lines(placed)
    else:
        parsed = parsed.join(in_force, [*ORDER_KEYS, "command_id"], "left_semi")
    lines = parsed.where(F.col("reason").isNull() & (F.col("amount") != 0))
    known = _with_known(lines, valid_names, policy).where("known")
    return known.groupBy(*ORDER_KEYS, "item", F.col("command_id").alias("placed_id")) \
        .agg(F.sum("amount").cast("bigint").alias("amount")) \
        .select(*ORDER_KEYS, "item", "amount", "placed_id")


def rejected_order_lines(accepted: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Malformed lines of every accepted sheet, with the reason."""
    parsed = sheet_lines(accepted) if parsed is None else parsed
    return parsed.where(F.col("reason").isNotNull()) \
        .select("command_id", "line_no", "tenant_id", "order_name", "line", "reason")


def unknown_order_items(accepted: DataFrame, valid_names: DataFrame, policy: Policy = DEFAULT_POLICY,
                        parsed: DataFrame | None = None) -> DataFrame:
    """Unrecognized names on well-formed, positive lines of every accepted
    placement, reported as written."""
    parsed = sheet_lines(accepted) if parsed is None else parsed
    lines = parsed.where(F.col("reason").isNull() & (F.col("amount") > 0))
    return _with_known(lines, valid_names, policy).where(~F.col("known")) \
        .select("command_id", "tenant_id", "order_name", "item").distinct()


def placement_report(places: DataFrame, accepted: DataFrame, state: DataFrame, parsed: DataFrame,
                     valid_names: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One verdict for every place command, with what its sheet holds if it was accepted.

    ``parsed`` holds :func:`sheet_lines` of the accepted ones. ``is_live`` tells
    whether an order stands on the command after the whole log."""
    usable = F.col("reason").isNull()
    lines = _with_known(parsed, valid_names, policy).groupBy("command_id").agg(
        F.count_distinct(F.when(usable & (F.col("amount") != 0) & F.col("known"), F.col("item"))).alias("lines"),
        F.count("reason").alias("bad_lines"),
        F.count_distinct(F.when(usable & (F.col("amount") > 0) & ~F.col("known"), F.col("item"))).alias("unknown_items"))
    standing = state.select(F.col("placed_id").alias("command_id"), F.lit(True).alias("is_live"))
    taken = accepted.select("command_id", F.lit(True).alias("taken"))

    def if_taken(name: str) -> Column:
        return F.when(F.col("taken"), F.coalesce(name, F.lit(0))).cast("bigint").alias(name)

    return places.join(taken, "command_id", "left").join(lines, "command_id", "left").join(
        standing, "command_id", "left").select(
        "command_id", *ORDER_KEYS, F.when(F.col("taken"), "accepted").otherwise("unknown_site").alias("verdict"),
        if_taken("lines"), if_taken("bad_lines"), if_taken("unknown_items"),
        F.coalesce("is_live", F.lit(False)).alias("is_live"))


def live_order_links(accepted: DataFrame, state: DataFrame, deletes: DataFrame) -> DataFrame:
    """The distinct linked sites of each live order, minus sites deleted
    (while live) after the order was placed. ``deletes`` holds the applied
    delete commands (:func:`supplyplan.operators.sites.applied_deletes`)."""
    placed = accepted.join(state.select(*ORDER_KEYS, F.col("placed_id").alias("command_id")),
                           [*ORDER_KEYS, "command_id"], "left_semi")
    links = placed.select(*ORDER_KEYS, "command_id",
                          F.explode(F.array_distinct("linked_sites")).alias("site_name")) \
        .where(F.col("site_name").isNotNull())
    deleted = deletes.groupBy(*SITE_KEYS).agg(F.max("command_id").alias("_deleted"))
    return links.join(deleted, SITE_KEYS, "left") \
        .where(F.col("_deleted").isNull() | (F.col("_deleted") < F.col("command_id"))) \
        .select(*ORDER_KEYS, "site_name")


def request_counts(lines: DataFrame, links: DataFrame, sites: DataFrame) -> DataFrame:
    """Live orders asking for each exact item name at each live site.

    Lines are unique per (order, item) and links per (order, site), so each
    asking order appears once per (site, item) and a plain count, combined
    map-side, gives the number of distinct orders."""
    asks = lines.select(*ORDER_KEYS, "item").join(links, ORDER_KEYS) \
        .join(sites.select(*SITE_KEYS), SITE_KEYS, "left_semi")
    return asks.groupBy(*SITE_KEYS, "item").agg(F.count(F.lit(1)).alias("requests"))


def contention(lines: DataFrame, links: DataFrame, counts: DataFrame) -> DataFrame:
    """Grade every live order line at each linked site by competing orders."""
    graded = lines.select(*ORDER_KEYS, "item").join(links, ORDER_KEYS) \
        .join(counts, [*SITE_KEYS, "item"], "left")
    requests = F.coalesce(F.col("requests"), F.lit(1)).cast("bigint")
    grade = F.when(requests <= 1, "exclusive").when(requests == 2, "shared").otherwise("contended")
    return graded.select(*ORDER_KEYS, "item", "site_name", requests.alias("requests"),
                         grade.alias("grade"))


def stock_with_requests(stock: DataFrame, counts: DataFrame) -> DataFrame:
    """Stock and request counts side by side, keeping requested items a site
    does not hold."""
    s = stock.select(*SITE_KEYS, "item", "amount")
    return s.join(counts, [*SITE_KEYS, "item"], "full_outer").select(
        *SITE_KEYS, "item", F.coalesce("amount", F.lit(0)).cast("bigint").alias("amount"),
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"))


def visible_inventory(with_requests: DataFrame) -> DataFrame:
    return with_requests.where((F.col("amount") > 0) | (F.col("requests") >= 1))


def order_status(lines: DataFrame, links: DataFrame, stock: DataFrame) -> DataFrame:
    """Per order line as ordered: stock of that exact name at each linked
    site, the total and what is still needed."""
    per_site = lines.join(links, ORDER_KEYS, "left") \
        .join(stock.select(*SITE_KEYS, "item", F.col("amount").alias("_held")),
              [*SITE_KEYS, "item"], "left") \
        .withColumn("_held", F.coalesce("_held", F.lit(0)).cast("bigint"))
    out = per_site.groupBy(*ORDER_KEYS, "item", F.col("amount").alias("ordered")).agg(
        F.map_from_entries(F.collect_list(
            F.when(F.col("site_name").isNotNull(), F.struct("site_name", "_held"))))
        .alias("site_stock"),
        F.coalesce(F.sum(F.when(F.col("site_name").isNotNull(), F.col("_held"))), F.lit(0))
        .cast("bigint").alias("total"))
    return out.select(*ORDER_KEYS, "item", "ordered", "site_stock", "total",
                      F.greatest(F.col("ordered") - F.col("total"), F.lit(0)).alias("needed"))
