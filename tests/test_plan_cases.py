"""Hand-worked planning cases: a multi-level plan in both recipe modes and
the bulk batch split with its discount."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows
from supplyplan.operators import catalog
from supplyplan.plans.expansion import plan_orders
from supplyplan.plans.runs import bulk_cost, choose_recipes, ingredient_amounts, production_runs
from supplyplan.schemas import SOURCE_SCHEMAS

ITEMS = [("Rifle (Crate)", "Small Arms", 20), ("Rifle", "Small Arms", None),
         ("Plate (Crate)", "Parts", 100), ("Plate", "Parts", None),
         ("Truck (Crate)", "Vehicles", 3), ("Truck", "Vehicles", None),
         ("Tanker", "Vehicles", None), ("Ore", "Raw resources", None)]
RANKS = [("Refinery", 1), ("Factory", 2), ("Garage", 3), ("Small Assembly Station", 4),
         ("MPF", 5)]
RECIPES = [(1, "Rifle (Crate)", "Factory; MPF", "100 Plate", 1),
           (2, "Truck (Crate)", "MPF", "300 Plate", 1),
           (3, "Truck", "Garage", "100 Plate", 1),
           (4, "Tanker", "Small Assembly Station", "1 Truck; 10 Plate", 1),
           (5, "Plate", "Refinery", "2 Ore", 1)]


def _inputs(spark):
    items = spark.createDataFrame(ITEMS, SOURCE_SCHEMAS["item_sheet"])
    ranks = spark.createDataFrame(RANKS, SOURCE_SCHEMAS["facility_ranks"])
    sheet = spark.createDataFrame(RECIPES, SOURCE_SCHEMAS["recipe_sheet"])
    prepared = catalog.prepare_recipes(sheet, items, ranks)
    demand = spark.createDataFrame([(1, "op", "Rifle", 230), (1, "op", "Tanker", 2)],
                                   "tenant_id bigint, order_name string, item string, required bigint")
    links = spark.createDataFrame([(1, "op", "A"), (1, "op", "B")],
                                  "tenant_id bigint, order_name string, site_name string")
    # Site A: 1 Rifle pack (20) + 5 Rifle, 10 Plate packs (1000); site B: 50 Plate, 1 Truck.
    stock = spark.createDataFrame(
        [(1, "A", "Rifle", 25), (1, "A", "Plate", 1000), (1, "B", "Plate", 50), (1, "B", "Truck", 1)],
        "tenant_id bigint, site_name string, item string, amount bigint")
    return prepared, demand, links, stock


def _netting(spark, bulk_first):
    prepared, demand, links, stock = _inputs(spark)
    ranked = catalog.rank_recipes(prepared, bulk_first)
    netting, production = plan_orders(demand, links, stock, ranked)
    return rows(netting, "layer", "item", "required", "drawn", "missing"), production


def test_multi_level_plan_default(spark):
    netting, production = _netting(spark, bulk_first=False)
    assert netting == {
        (0, "Rifle", 230, 25, 205), (0, "Tanker", 2, 0, 2),
        (1, "Plate", 1120, 1050, 70), (1, "Truck", 2, 1, 1),
        (2, "Ore", 140, 0, 140), (2, "Plate", 100, 0, 100),
        (3, "Ore", 200, 0, 200)}
    assert rows(production.where("layer = 0"), "item", "facility", "runs", "ingredient", "amount") == {
        ("Rifle", "Factory", 11, "Plate", 1100),
        ("Tanker", "Small Assembly Station", 2, "Truck", 2),
        ("Tanker", "Small Assembly Station", 2, "Plate", 20)}


def test_multi_level_plan_bulk_first(spark):
    netting, production = _netting(spark, bulk_first=True)
    assert netting == {
        (0, "Rifle", 230, 25, 205), (0, "Tanker", 2, 0, 2),
        (1, "Plate", 770, 770, 0), (1, "Truck", 2, 1, 1),
        (2, "Plate", 100, 100, 0)}
    assert rows(production.where("item = 'Rifle'"), "facility", "runs", "cost_tenths", "amount") == {
        ("MPF", 9, 55, 550), ("Factory", 2, 20, 200)}
    # One truck is below the bulk minimum, so the garage makes it.
    assert rows(production.where("item = 'Truck'"), "facility", "runs", "below_minimum") == {
        ("Garage", 1, False)}


def _split(spark, missing, output, batch, qty, with_fallback):
    short = spark.createDataFrame([(1, "o", "X", missing)],
                                  "tenant_id bigint, order_name string, item string, missing bigint")
    ingredients = [{"qty": qty, "ingredient": "In"}]
    recipe = "struct<recipe_seq:bigint,facility:string,output_qty:bigint,batch_size:int," \
             "ingredients:array<struct<qty:bigint,ingredient:string>>>"
    c = (1, "MPF", output, batch, ingredients)
    f = (2, "Factory", output, 5, ingredients) if with_fallback else None
    recipes = spark.createDataFrame([("X", c, f)], f"item string, c {recipe}, f {recipe}")
    runs = production_runs(short, recipes, ["tenant_id", "order_name"])
    return ingredient_amounts(runs)


def test_bulk_batch_split_and_discount(spark):
    # missing, output, batch, qty -> bulk runs, cost in tenths, amount consumed by bulk runs
    cases = [(40, 20, 9, 100, 0, 0, 0), (41, 20, 9, 100, 3, 24, 240), (180, 20, 9, 100, 9, 55, 550),
             (205, 20, 9, 100, 9, 55, 550), (221, 20, 9, 100, 12, 79, 790),
             (21, 3, 5, 300, 5, 35, 1050), (22, 3, 5, 300, 8, 59, 1770), (3, 1, 5, 7, 3, 24, 17)]
    for missing, output, batch, qty, runs, cost, amount in cases:
        out = _split(spark, missing, output, batch, qty, with_fallback=True)
        bulk = rows(out.where(F.col("facility") == "MPF"), "runs", "cost_tenths", "amount")
        assert bulk == ({(runs, cost, amount)} if runs else set()), (missing, output, batch)
        residual = missing - runs * output
        fallback = rows(out.where(F.col("facility") == "Factory"), "runs")
        assert fallback == ({(-(-residual // output),)} if residual > 0 else set())


def test_bulk_only_item_runs_below_minimum(spark):
    out = _split(spark, 2, 1, 5, 10, with_fallback=False)
    assert rows(out, "facility", "runs", "cost_tenths", "below_minimum", "amount") == {
        ("MPF", 2, 17, True, 17)}


def test_closed_form_discount_equals_run_by_run(spark):
    # Within a batch, runs cost 0.9, 0.8, 0.7, 0.6, then 0.5 of a plain run.
    schedule = [9, 8, 7, 6, 5, 5, 5, 5, 5]
    df = spark.range(0, 40).select(F.col("id").alias("runs"))
    for batch in (5, 9):
        cost = bulk_cost(F.col("runs"), F.lit(batch).cast("bigint")).alias("c")
        got = {r[0]: r[1] for r in df.select("runs", cost).collect()}
        for n in range(40):
            assert got[n] == sum(schedule[i % batch] for i in range(n)), (batch, n)


def test_choose_recipes_skips_leaf_rank_one(spark):
    prepared, *_ = _inputs(spark)
    chosen = choose_recipes(catalog.rank_recipes(prepared))
    assert rows(chosen, "item", "c.facility") == {
        ("Rifle", "Factory"), ("Truck", "Garage"), ("Tanker", "Small Assembly Station"),
        ("Plate", "Refinery")}


def test_order_plan_summary(spark):
    from supplyplan.plans.reports import order_plan_summary
    prepared, demand, links, stock = _inputs(spark)
    netting, production = plan_orders(demand, links, stock, catalog.rank_recipes(prepared))
    # Runs 11 + 2 + 70 + 1 + 100 at 10 tenths each; ore is short on layers 2 and 3.
    assert rows(order_plan_summary(netting, production), "layers", "runs", "cost_tenths",
                "leaf_lines", "leaf_missing") == {(4, 184, 1840, 2, 340)}


def test_uncovered_recipe_cycle_fails_naming_items(spark):
    import dataclasses

    import pytest

    from supplyplan.plans.expansion import PlanDepthError
    from supplyplan.policy import DEFAULT_POLICY
    items = spark.createDataFrame([("Gear", "Parts", None), ("Axle", "Parts", None)],
                                  SOURCE_SCHEMAS["item_sheet"])
    ranks = spark.createDataFrame([("Garage", 1)], SOURCE_SCHEMAS["facility_ranks"])
    sheet = spark.createDataFrame([(1, "Gear", "Garage", "1 Axle", 1), (2, "Axle", "Garage", "1 Gear", 1)],
                                  SOURCE_SCHEMAS["recipe_sheet"])
    policy = dataclasses.replace(DEFAULT_POLICY, max_depth=4)
    ranked = catalog.rank_recipes(catalog.prepare_recipes(sheet, items, ranks, policy), policy=policy)
    demand = spark.createDataFrame([(1, "op", "Gear", 1)],
                                   "tenant_id bigint, order_name string, item string, required bigint")
    links = spark.createDataFrame([], "tenant_id bigint, order_name string, site_name string")
    stock = spark.createDataFrame([], "tenant_id bigint, site_name string, item string, amount bigint")
    with pytest.raises(PlanDepthError, match="Axle|Gear"):
        plan_orders(demand, links, stock, ranked, policy)
