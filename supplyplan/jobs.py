"""Batch jobs: each takes a session and a folder of stored tables and returns
one result table, computed over all tenants, sites and orders at once.

``as_of`` (the reporting time) defaults to the ``supplyplan.as_of`` session
setting, else to :data:`supplyplan.policy.DEFAULT_AS_OF`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.functions.times import utc
from supplyplan.operators import catalog, exports, netting, orders, search, sites, sketches, tenants
from supplyplan.operators.reminders import due_reminders as _due_reminders
from supplyplan.operators.reminders import load_reminders, save_reminders
from supplyplan.plans import expansion, joint, reports
from supplyplan.session import cut_lineage
from supplyplan.sources import documents, files, outputs, state
from supplyplan.workspace import Workspace

# Catalog ---------------------------------------------------------------


def valid_item_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item names the engine recognizes."""
    return Workspace(spark, tables_dir).valid_names


def raw_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog items of the raw-resources category."""
    return catalog.raw_resources(Workspace(spark, tables_dir).items)


def order_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The blank order sheet, one zero line per unpacked item name, written as
    one CSV file with header ``Item,Amount`` and returned as read back."""
    template = catalog.order_template(Workspace(spark, tables_dir).items).orderBy("item")
    folder = outputs.run_folder(spark, "order_template")
    return outputs.publish_csv(template, folder, "order_template", ["Item", "Amount"])


def bulk_batch_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch size at the bulk facility per unpacked recipe item."""
    return catalog.bulk_batch_sizes(Workspace(spark, tables_dir).tables.recipe_sheet)


def prepare_recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated recipes, one row per facility, in loose units; the prepared
    table and the quarantined sheet rows are written and kept."""
    ws = Workspace(spark, tables_dir)
    folder = outputs.run_folder(spark, "prepare_recipes")
    outputs.publish(catalog.malformed_recipes(ws.tables.recipe_sheet, ws.items), folder,
                    "malformed_recipes")
    return outputs.publish(ws.prepared.drop("sheet_facilities"), folder, "recipes")


def malformed_recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipe sheet rows that cannot be used, with the reason."""
    ws = Workspace(spark, tables_dir)
    return catalog.malformed_recipes(ws.tables.recipe_sheet, ws.items)


def recipe_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ingredient token of every valid recipe row."""
    ws = Workspace(spark, tables_dir)
    return catalog.recipe_edges(ws.tables.recipe_sheet, ws.items)


def recipe_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable labels of the prepared recipes."""
    ws = Workspace(spark, tables_dir)
    return catalog.recipe_signatures(ws.prepared, ws.tables.recipe_sheet)


def ranked_recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipes ranked by facility preference; rank 1 is used by default."""
    return catalog.ranked_recipe_report(Workspace(spark, tables_dir).ranked(False))


def ranked_recipes_bulk_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipes ranked with the bulk facility preferred outright."""
    return catalog.ranked_recipe_report(Workspace(spark, tables_dir).ranked(True))


def recipe_cycle_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose recipes can require themselves."""
    ws = Workspace(spark, tables_dir)
    return catalog.recipe_cycle_items(ws.prepared, ws.ranked(False))


# Sites and tenants -----------------------------------------------------


def live_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every live site with its access code, timer settings and expiry,
    written as the sites table partitioned by tenant."""
    folder = outputs.run_folder(spark, "live_sites")
    return outputs.publish(Workspace(spark, tables_dir).sites, folder, "sites", ("tenant_id",))


def alert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every expiry alert the site log implies up to the reporting time."""
    return Workspace(spark, tables_dir).alerts


def expiry_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live sites with expiry, seconds left and status at the reporting time."""
    return Workspace(spark, tables_dir).status


def site_refresh_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How promptly each site name is refreshed."""
    ws = Workspace(spark, tables_dir)
    return sites.site_refresh_gaps(ws.site_log, ws.as_of, ws.policy)


def daily_site_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applied and ignored site commands per tenant and day."""
    ws = Workspace(spark, tables_dir)
    return sites.daily_site_activity(ws.site_log, ws.policy)


def tenant_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configuration in force for each tenant."""
    return Workspace(spark, tables_dir).config


def route_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts with their tenant's channel and, for urgent ones, ping role."""
    ws = Workspace(spark, tables_dir)
    return sites.route_alerts(ws.alerts, ws.config)


def authorized_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live sites each user may see through the tenant's access role."""
    ws = Workspace(spark, tables_dir)
    return tenants.authorized_sites(ws.tables.member_roles, ws.config, ws.sites)


def unauthorized_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commands whose user lacked the access role, or whose tenant had no configuration."""
    t = Workspace(spark, tables_dir).tables
    logs = {"site": t.raw("site_log"), "export": t.raw("export_files"), "order": t.raw("order_log")}
    return tenants.unauthorized_commands(logs, t.tenant_log, t.member_roles)


def tenant_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dashboard row per tenant."""
    ws = Workspace(spark, tables_dir)
    t = ws.tables
    return tenants.tenant_overview(t.site_log, t.order_log, t.tenant_log, ws.sites, ws.status,
                                   ws.order_state, ws.fulfillment, ws.config)


def due_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reminders due at the reporting time."""
    ws = Workspace(spark, tables_dir)
    return _due_reminders(ws.tables.timers, ws.as_of)


def restore_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All reminders, saved to a shared file and loaded again as after a restart."""
    ws = Workspace(spark, tables_dir)
    path = f"{outputs.run_folder(spark, 'reminders')}/reminders"
    save_reminders(ws.tables.timers, path)
    return load_reminders(spark, path, ws.as_of)


def _site_names(ws: Workspace) -> DataFrame:
    """Live sites with the command since which each name has stayed live."""
    return search.site_creation(ws.site_log).join(
        ws.sites.select("tenant_id", F.col("site_name").alias("name")), ["tenant_id", "name"], "left_semi")


def search_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First live site and order names matching each search term per tenant."""
    ws = Workspace(spark, tables_dir)
    order_names = ws.order_state.select("tenant_id", F.col("order_name").alias("name"),
                                        "created_id")
    return search.search_names(_site_names(ws), order_names, ws.policy)


def suggest_site_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live sites that users may have meant by names that no site had."""
    ws = Workspace(spark, tables_dir)
    uses = cut_lineage(reduce(DataFrame.unionByName, [
        ws.site_log.where("op in ('refresh', 'delete')").select(*sites.SITE_KEYS, "command_id"),
        ws.tables.raw("export_files").select(*sites.SITE_KEYS, "command_id"),
        orders.place_probes(ws.tables.order_log)]).where("site_name is not null").distinct())
    # A command meets the site as it was just before it.
    before = uses.withColumn("command_id", F.col("command_id") - 1)
    liveness = sites.live_at(before, ws.site_log).withColumn("command_id", F.col("command_id") + 1)
    return search.suggest_site_names(uses, liveness, _site_names(ws), ws.policy.search_limit)


# Exports and stock ------------------------------------------------------


def gate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and encoding gate of every uploaded export."""
    return exports.gate_report(Workspace(spark, tables_dir).gated)


def upload_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed header of every gated export."""
    return Workspace(spark, tables_dir).metadata


def upload_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location check of every upload to a live site against its anchor."""
    return Workspace(spark, tables_dir).guard.select(
        "command_id", "tenant_id", "site_name", "region", "x", "y", "anchor_region",
        "anchor_type", "anchor_label", "anchor_x", "anchor_y", "passed")


def site_location_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads from another place than their site's anchor, with the distance moved."""
    ws = Workspace(spark, tables_dir)
    return exports.site_location_moves(ws.metadata, ws.site_log, ws.policy)


def ingest_inventory_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per uploaded export, with bad-line and unknown-item counts.

    Writes the intake tables of the run: parsed upload headers, current stock
    per site (each site's snapshot replaced whole), the quarantined files with
    their reason, the unknown item names per upload and the verdicts.
    """
    ws = Workspace(spark, tables_dir)
    folder = outputs.run_folder(spark, "ingest_inventory_exports")
    # Parsed once for all tables. Stock needs the known items of current uploads, the reports only other lines.
    lines = ws.accepted_lines(known_in=ws.current_uploads)
    return outputs.publish_together(spark, folder, {
        "uploads": ws.metadata,
        "current_stock": exports.current_stock(ws.current_uploads, lines),
        "quarantine": exports.export_quarantine(ws.verdicts),
        "unknown_items": exports.unknown_export_items(lines),
        "verdicts": exports.ingest_report(ws.verdicts, exports.line_summary(lines)),
    }, by_tenant=("current_stock",))("verdicts")


def import_export_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in a folder of export files, sorted by tenant and site, and report on each site.

    The stored exports are laid out as the files that users uploaded, and all that
    follows is read from these files alone. Current stock, the rejected files with
    their reason and the report are published together.
    """
    folder = outputs.run_folder(spark, "import_export_folder")
    files.write_raw_files(Workspace(spark, tables_dir).tables.export_files, f"{folder}/files", "content", files.EXPORT_PATH)
    arrived = files.read_inventory_exports(spark, f"{folder}/files")
    ws = Workspace(spark, tables_dir, overrides={"export_files": arrived})
    return outputs.publish_together(spark, folder, {
        "current_stock": ws.stock, "quarantine": exports.export_quarantine(ws.verdicts),
        "sites": exports.site_intake_report(ws.verdicts, ws.current_uploads, ws.stock),
    }, by_tenant=("current_stock",))("sites")


def export_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected exports with reason and raw first line."""
    return exports.export_quarantine(Workspace(spark, tables_dir).verdicts)


def unknown_export_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrecognized item names per accepted export."""
    return exports.unknown_export_items(Workspace(spark, tables_dir).accepted_lines())


def current_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current inventory of every live site."""
    return Workspace(spark, tables_dir).stock


def stock_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-item change between each site's last two accepted snapshots."""
    ws = Workspace(spark, tables_dir)
    previous = exports.current_uploads(ws.verdicts, ws.sites, rank=2)
    both = ws.current_uploads.select("command_id").unionByName(previous.select("command_id"))
    return exports.stock_deltas(ws.current_uploads, previous, ws.lines_of(both))


def stock_runout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days until each item at each live site runs out."""
    ws = Workspace(spark, tables_dir)
    return exports.stock_runout(ws.verdicts, ws.sites, ws.accepted_lines())


def snapshot_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of each live site's current export."""
    return Workspace(spark, tables_dir).ages


def stale_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live sites with a missing or day-old snapshot."""
    ws = Workspace(spark, tables_dir)
    return exports.stale_sites(ws.ages, ws.as_of, ws.policy)


def locate_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each live site's anchored location on its region's map grid."""
    ws = Workspace(spark, tables_dir)
    return exports.locate_sites(ws.current_uploads, ws.tables.map_regions)


def approx_distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct item names held per tenant."""
    return sketches.approx_distinct_items(Workspace(spark, tables_dir).stock)


def approx_stock_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of holdings per item."""
    return sketches.approx_stock_quantiles(Workspace(spark, tables_dir).site_stock)


# Orders ----------------------------------------------------------------


def live_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated lines of every live order, written partitioned by tenant
    together with the quarantined malformed lines."""
    ws = Workspace(spark, tables_dir)
    folder = outputs.run_folder(spark, "live_order_lines")
    parsed = cut_lineage(orders.sheet_lines(ws.accepted_places))
    outputs.publish(orders.rejected_order_lines(ws.accepted_places, parsed), folder,
                    "rejected_lines")
    lines = orders.live_order_lines(ws.accepted_places, ws.order_state, ws.valid_names,
                                    ws.policy, parsed)
    return outputs.publish(lines, folder, "order_lines", ("tenant_id",))


def ingest_order_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in order sheets as uploaded CSV files and give every file a verdict.

    The sheets of the order log are laid out as files and read back; who placed an
    order and which sites it names come from the log. Live orders with their lines
    and links, malformed lines, unknown names and the verdicts are published together.
    """
    folder = outputs.run_folder(spark, "ingest_order_files")
    log = Workspace(spark, tables_dir).tables.order_log
    files.write_raw_files(log.where("op = 'place'"), f"{folder}/files", "sheet",
                          {"tenant_id": "tenant_id", "order_name": "order_name", "seq": "command_id"})
    sheets = files.read_order_files(spark, f"{folder}/files")
    ws = Workspace(spark, tables_dir, overrides={
        "order_log": cut_lineage(log.drop("sheet").join(sheets, "command_id", "left"))})
    parsed = cut_lineage(orders.sheet_lines(ws.accepted_places))
    return outputs.publish_together(spark, folder, {
        "orders": ws.order_state, "order_links": ws.links,
        "order_lines": orders.live_order_lines(ws.accepted_places, ws.order_state, ws.valid_names, ws.policy, parsed),
        "rejected_lines": orders.rejected_order_lines(ws.accepted_places, parsed),
        "unknown_items": orders.unknown_order_items(ws.accepted_places, ws.valid_names, ws.policy, parsed),
        "verdicts": orders.placement_report(ws.tables.order_log.where("op = 'place'"), ws.accepted_places,
                                            ws.order_state, parsed, ws.valid_names, ws.policy),
    }, by_tenant=("order_lines",))("verdicts")


def live_order_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sites each live order draws on."""
    return Workspace(spark, tables_dir).links


def rejected_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed lines of accepted order sheets."""
    return orders.rejected_order_lines(Workspace(spark, tables_dir).accepted_places)


def unknown_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrecognized item names per accepted order placement."""
    ws = Workspace(spark, tables_dir)
    return orders.unknown_order_items(ws.accepted_places, ws.valid_names, ws.policy)


def request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live orders asking for each item at each live site."""
    return Workspace(spark, tables_dir).request_counts


def contention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Competition grade of each order line at each linked site."""
    ws = Workspace(spark, tables_dir)
    return orders.contention(ws.order_lines, ws.links, ws.request_counts)


def stock_with_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock and request counts per site and item."""
    ws = Workspace(spark, tables_dir)
    return orders.stock_with_requests(ws.stock, ws.request_counts)


def visible_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory listing: held or requested items per site."""
    ws = Workspace(spark, tables_dir)
    return orders.visible_inventory(orders.stock_with_requests(ws.stock, ws.request_counts))


def order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order line as ordered: stock at each linked site and still needed."""
    ws = Workspace(spark, tables_dir)
    return orders.order_status(ws.order_lines, ws.links, ws.stock)


def order_snapshot_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How old each linked site's snapshot is, per live order."""
    ws = Workspace(spark, tables_dir)
    return ws.links.join(ws.ages.select("tenant_id", "site_name", "exported_at", "label"),
                         ["tenant_id", "site_name"], "left") \
        .select("tenant_id", "order_name", "site_name", "exported_at",
                F.coalesce("label", F.lit("Never")).alias("label"))


def order_pools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled stock of each demanded item over each order's linked sites."""
    return Workspace(spark, tables_dir).pools


def order_fulfillment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is in stock and what is missing for every live order."""
    return Workspace(spark, tables_dir).fulfillment


def stock_elsewhere(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What sites outside an order hold of the items it is short of."""
    ws = Workspace(spark, tables_dir)
    return netting.stock_elsewhere(ws.fulfillment, ws.links, ws.site_stock)


def paginate_fulfillment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fulfillment lines split into pages per order."""
    ws = Workspace(spark, tables_dir)
    return netting.paginate(ws.fulfillment, ws.policy)


def contested_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items several orders draw on at a site beyond its stock."""
    ws = Workspace(spark, tables_dir)
    return reports.contested_items(ws.fulfillment, ws.links, ws.site_stock)


def joint_order_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each tenant's orders can draw together, and what they really lack."""
    ws = Workspace(spark, tables_dir)
    return joint.joint_order_shortfall(ws.fulfillment, ws.links, ws.site_stock)


# Plans -----------------------------------------------------------------


def first_layer_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production runs for each missing item of every order's first layer."""
    ws = Workspace(spark, tables_dir)
    return expansion.first_layer_runs(ws.fulfillment, ws.ranked(False), ws.policy) \
        .drop("ingredients")


def first_layer_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingredients consumed by every order's first-layer production."""
    ws = Workspace(spark, tables_dir)
    return expansion.first_layer_ingredients(
        expansion.first_layer_runs(ws.fulfillment, ws.ranked(False), ws.policy))


def order_plan_netting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship plan: netting rows of every order and layer."""
    return Workspace(spark, tables_dir).plan(False)[0]


def order_plan_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship plan: production rows of every order and layer."""
    return Workspace(spark, tables_dir).plan(False)[1]


def order_plan_netting_bulk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan netting with bulk production preferred."""
    return Workspace(spark, tables_dir).plan(True)[0]


def order_plan_production_bulk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan production with bulk production preferred."""
    return Workspace(spark, tables_dir).plan(True)[1]


def plan_uncovered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What-if plan of only the lines stock does not cover."""
    return Workspace(spark, tables_dir).plan(False, uncovered_only=True)[0]


def remaining_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each order's pool still holds after its plan."""
    ws = Workspace(spark, tables_dir)
    pool = netting.order_pool_contents(ws.links, ws.site_stock)
    return expansion.remaining_stock(pool, ws.plan(False)[0])


def facility_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingredient quantities entering each facility per order and layer."""
    return reports.facility_flows(Workspace(spark, tables_dir).plan(False)[1])


def plan_graph_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan diagram nodes per order and layer."""
    netting_rows, production = Workspace(spark, tables_dir).plan(False)
    return reports.plan_graph_nodes(netting_rows, production)


def plan_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan diagram edges per order and layer."""
    return reports.plan_graph_edges(Workspace(spark, tables_dir).plan(False)[1])


def order_lead_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan layers and open leaf items of every live order."""
    ws = Workspace(spark, tables_dir)
    return reports.order_lead_layers(ws.order_state, *ws.plan(False))


def producible_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each live site can produce now, and which ingredient limits it."""
    ws = Workspace(spark, tables_dir)
    return reports.producible_items(ws.site_stock, ws.ranked(False))


def raw_material_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf shortfall per tenant and item over all plans."""
    netting_rows, production = Workspace(spark, tables_dir).plan(False)
    return reports.raw_material_totals(netting_rows, production)


def facility_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs and cost per tenant and facility over all plans."""
    return reports.facility_workload(Workspace(spark, tables_dir).plan(False)[1])


# Saved state -----------------------------------------------------------


def load_saved_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site records of each tenant's latest saved site document."""
    return state.load_saved_sites(Workspace(spark, tables_dir).tables.state_docs)


def load_saved_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory frame rows of the saved site records."""
    return state.load_saved_stock(Workspace(spark, tables_dir).tables.state_docs)


def load_saved_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines and links of each tenant's latest saved order document."""
    return state.load_saved_orders(Workspace(spark, tables_dir).tables.state_docs)


def load_saved_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tenant's latest readable saved configuration."""
    return state.load_saved_config(Workspace(spark, tables_dir).tables.state_docs)


def state_doc_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved documents that cannot be loaded."""
    return state.state_doc_errors(Workspace(spark, tables_dir).tables.state_docs)


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of saved site records that differ from the current record version."""
    ws = Workspace(spark, tables_dir)
    return state.schema_drift(ws.tables.state_docs, ws.policy)


def conform_site_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved site records rewritten to the current version, after a snapshot of
    the documents is kept."""
    ws = Workspace(spark, tables_dir)
    docs = ws.tables.state_docs
    state.snapshot_state({"state_docs": docs}, f"{state.state_root(spark)}/current")
    return state.conform_site_records(docs, ws.policy)


def _state_tables(ws: Workspace) -> dict[str, DataFrame]:
    return {"tenants": cut_lineage(ws.config), "sites": ws.sites, "stock": ws.stock,
            "order_lines": ws.order_lines, "order_links": ws.links}


def save_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save tenants, sites, stock and orders into the lasting store, writing only
    tenants that changed; returns what was done for each table and tenant."""
    ws = Workspace(spark, tables_dir)
    return state.write_state(_state_tables(ws), f"{state.state_root(spark)}/current")


RESAVE_AT = "2026-04-20 00:00:00"


def resave_state(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Save the state as of a week before the end of the logs, then the final one,
    and report per tenant and part what the second save did.

    ``rows`` are counted in the store after the second save.
    """
    root = root or f"{state.state_root(spark)}/weekly"
    logs = {name: Workspace(spark, tables_dir).tables.raw(name).where(F.col("ts") < utc(RESAVE_AT))
            for name in ("site_log", "export_files", "order_log")}

    def parts(ws: Workspace) -> dict[str, DataFrame]:
        return {"sites": ws.sites, "stock": ws.stock, "order_lines": ws.order_lines,
                "order_links": ws.links}

    state.write_state(parts(Workspace(spark, tables_dir, overrides=logs)), root)
    report = state.write_state(parts(Workspace(spark, tables_dir)), root).drop("rows")
    held = reduce(DataFrame.unionByName, [
        state.read_state(spark, root, name).groupBy("tenant_id").agg(F.count(F.lit(1)).alias("held"))
        .withColumn("table", F.lit(name)) for name in ("sites", "stock", "order_lines", "order_links")])
    return report.join(held, ["table", "tenant_id"], "left").select(
        "tenant_id", F.col("table").alias("part"), "action",
        F.coalesce("held", F.lit(0)).cast("bigint").alias("rows"))


def snapshot_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep every state table and the saved documents as they are now; returns how
    many rows each table has in each snapshot and save so far."""
    ws = Workspace(spark, tables_dir)
    root = f"{state.state_root(spark)}/current"
    state.snapshot_state({**_state_tables(ws), "state_docs": ws.tables.state_docs}, root)
    return reduce(DataFrame.unionByName, [
        state.save_manifest(spark, root, save).groupBy("table").agg(F.sum("rows").alias("rows"))
        .select("table", F.lit(save).alias("snapshot"), "rows") for save in state.saves(spark, root)])


def save_state_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save all sites, stock and orders as JSON documents, and return the records read back from them."""
    ws = Workspace(spark, tables_dir)
    docs = documents.state_documents(
        ws.sites, exports.locate_sites(ws.current_uploads, ws.tables.map_regions), ws.ages, ws.alerts,
        orders.stock_with_requests(ws.stock, ws.request_counts), ws.order_state, ws.order_lines, ws.links)
    folder = outputs.run_folder(spark, "save_state_documents")
    saved = docs.select(F.xxhash64("tenant_id", "doc_name").alias("doc_id"), "tenant_id", "doc_name",
                        utc(ws.as_of).alias("saved_at"), "body")
    return documents.load_documents(outputs.publish_together(spark, folder, {"state_docs": saved})("state_docs"))


def order_plan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per planned order: layers, runs, discounted cost and leaf shortfall."""
    netting_rows, production = Workspace(spark, tables_dir).plan(False)
    return reports.order_plan_summary(netting_rows, production)
