"""Shared intermediates of the jobs, built once per run.

A ``Workspace`` wraps one folder of stored tables. Each property builds one
derived table from the sources. Tables read by several later steps are
written once to the shared checkpoint folder (``_keep``): their lineage, and
above all the scan of the raw export bodies, then runs once per job, later
plans start from a short scan instead of re-planning the whole log replay,
and a lost executor costs a re-read rather than a recomputation.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.operators import catalog, exports, netting, orders, sites
from supplyplan.plans import expansion
from supplyplan.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from supplyplan.session import checkpoint_dir, cut_lineage
from supplyplan.sources.outputs import publish
from supplyplan.sources.tables import Tables


def _keep(df: DataFrame) -> DataFrame:
    """Materialize a table with a long lineage in the checkpoint folder."""
    return cut_lineage(df)


def _keep_large(df: DataFrame, name: str) -> DataFrame:
    """Like ``_keep``, as Parquet: many rows take less room there, are written
    once, and later steps read only the columns they need."""
    return publish(df, f"{checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}", name)


def _reuse(df: DataFrame) -> DataFrame:
    """Persist a table whose lineage is already short (a lookup, or built
    from materialized tables): reuse without another write."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


class Workspace:
    def __init__(self, spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY,
                 as_of: str | None = None, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.tables = Tables(spark, tables_dir, overrides)
        self.policy = policy
        self.as_of = as_of or spark.conf.get("supplyplan.as_of", DEFAULT_AS_OF)
        self._plans: dict[tuple[bool, bool], tuple[DataFrame, DataFrame]] = {}

    # Catalog -----------------------------------------------------------
    @cached_property
    def items(self) -> DataFrame:
        return self.tables.item_sheet

    @cached_property
    def valid_names(self) -> DataFrame:
        return _reuse(catalog.valid_items(self.items, self.policy))

    @cached_property
    def packs(self) -> DataFrame:
        return _reuse(catalog.pack_units(self.items, self.policy))

    @cached_property
    def prepared(self) -> DataFrame:
        t = self.tables
        return _keep(catalog.prepare_recipes(t.recipe_sheet, self.items, t.facility_ranks,
                                                   self.policy))

    def ranked(self, bulk_first: bool = False) -> DataFrame:
        key = "_ranked_bulk" if bulk_first else "_ranked"
        if key not in self.__dict__:
            self.__dict__[key] = _keep(
                catalog.rank_recipes(self.prepared, bulk_first, self.policy))
        return self.__dict__[key]

    # Sites -------------------------------------------------------------
    @cached_property
    def site_log(self) -> DataFrame:
        """The site log without repeated deliveries, stored because replays read it several times."""
        return _keep(self.tables.site_log)

    @cached_property
    def sites(self) -> DataFrame:
        return _keep(sites.live_sites(self.tables.raw("site_log"), self.policy))

    @cached_property
    def config(self) -> DataFrame:
        from supplyplan.operators.tenants import tenant_config
        return tenant_config(self.tables.tenant_log)

    @cached_property
    def alerts(self) -> DataFrame:
        return sites.alert_history(self.site_log, self.as_of, self.policy)

    @cached_property
    def status(self) -> DataFrame:
        return sites.expiry_status(self.sites, self.as_of)

    # Exports -----------------------------------------------------------
    @cached_property
    def gated(self) -> DataFrame:
        return _keep(exports.gate(self.tables.raw("export_files"), self.policy))

    @cached_property
    def metadata(self) -> DataFrame:
        return exports.upload_metadata(self.gated)

    @cached_property
    def order_liveness(self) -> DataFrame:
        """Whether each order's linked sites were live when it was placed, and
        each deleted site before its deletion. Uploads have a pass of their
        own, so that orders never scan export bodies."""
        probes = orders.place_probes(self.tables.order_log) \
            .unionByName(sites.delete_probes(self.site_log))
        return _keep(sites.live_at(probes, self.site_log))

    @cached_property
    def guard(self) -> DataFrame:
        return _keep(exports.upload_guard(self.metadata, self.site_log, self.policy))

    @cached_property
    def verdicts(self) -> DataFrame:
        return _reuse(exports.upload_verdicts(self.gated, self.guard))

    def lines_of(self, uploads: DataFrame, *more: str) -> DataFrame:
        return exports.export_lines(self.tables.raw("export_files"), uploads, self.valid_names,
                                    self.policy, *more)

    def accepted_lines(self, known_in: DataFrame | None = None) -> DataFrame:
        """The lines of all accepted uploads, stored.

        Most lines name known items. If these matter only in the uploads
        ``known_in``, those of other uploads are left out.
        """
        accepted = self.verdicts.where("verdict = 'accepted'")
        if known_in is None:
            return _keep_large(self.lines_of(accepted), "lines")
        marked = accepted.join(known_in.select("command_id", F.lit(True).alias("_whole")), "command_id", "left")
        return _keep_large(self.lines_of(marked, "_whole").where("_whole or not known").drop("_whole"), "lines")

    @cached_property
    def current_uploads(self) -> DataFrame:
        return _reuse(exports.current_uploads(self.verdicts, self.sites, rank=1))

    @cached_property
    def stock(self) -> DataFrame:
        uploads = self.current_uploads
        return _keep(exports.current_stock(uploads, self.lines_of(uploads)))

    @cached_property
    def site_stock(self) -> DataFrame:
        return _keep(netting.site_stock(self.stock, self.packs, self.policy))

    @cached_property
    def ages(self) -> DataFrame:
        return exports.snapshot_age(self.sites, self.current_uploads, self.as_of)

    # Orders ------------------------------------------------------------
    @cached_property
    def accepted_places(self) -> DataFrame:
        return _keep(orders.accepted_places(self.tables.order_log, self.site_log,
                                            self.order_liveness))

    @cached_property
    def order_state(self) -> DataFrame:
        return _reuse(orders.order_state(self.tables.order_log, self.accepted_places))

    @cached_property
    def order_lines(self) -> DataFrame:
        return _keep(orders.live_order_lines(self.accepted_places, self.order_state,
                                                   self.valid_names, self.policy))

    @cached_property
    def links(self) -> DataFrame:
        deletes = sites.applied_deletes(self.site_log, self.order_liveness)
        return _keep(orders.live_order_links(self.accepted_places, self.order_state, deletes))

    @cached_property
    def request_counts(self) -> DataFrame:
        return orders.request_counts(self.order_lines, self.links, self.sites)

    @cached_property
    def demand(self) -> DataFrame:
        return _reuse(netting.order_demand(self.order_lines, self.packs, self.policy))

    @cached_property
    def pools(self) -> DataFrame:
        return netting.order_pools(self.demand, self.links, self.site_stock)

    @cached_property
    def fulfillment(self) -> DataFrame:
        return _keep(netting.order_fulfillment(self.demand, self.pools))

    # Plans -------------------------------------------------------------
    def plan(self, bulk_first: bool = False, uncovered_only: bool = False) -> tuple[DataFrame, DataFrame]:
        key = (bulk_first, uncovered_only)
        if key not in self._plans:
            demand = expansion.selected_demand(self.fulfillment) if uncovered_only else self.demand
            self._plans[key] = expansion.plan_orders(demand, self.links, self.site_stock,
                                                     self.ranked(bulk_first), self.policy)
        return self._plans[key]
