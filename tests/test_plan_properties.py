"""Properties of the plan: the run rules against a direct evaluation on many
generated cases, netting laws, and independence of each order's plan from
other orders and from partitioning."""

from __future__ import annotations

import math
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import rows
from supplyplan.plans.expansion import plan_orders
from supplyplan.plans.runs import production_runs
from supplyplan.workspace import Workspace

P = [0, 9, 17, 24, 30, 35, 40, 45, 50, 55]
RECIPE = ("struct<recipe_seq:bigint,facility:string,output_qty:bigint,batch_size:int,"
          "ingredients:array<struct<qty:bigint,ingredient:string>>>")

case = st.tuples(st.integers(1, 5000), st.integers(1, 40), st.sampled_from([5, 9]),
                 st.booleans(), st.integers(1, 40), st.booleans())


def expected_runs(missing, out, batch, bulk, f_out, has_f):
    r = math.ceil(missing / out)
    if not bulk:
        return {(1, r, 10 * r, False)}
    t = r % batch
    n = r if t >= 3 else r - t
    residual = missing - n * out
    if residual > 0 and has_f:
        rows_ = {(1, n, (n // batch) * P[batch] + P[n % batch], False),
                 (2, math.ceil(residual / f_out), 10 * math.ceil(residual / f_out), False)}
    elif residual > 0:
        rows_ = {(1, r, (r // batch) * P[batch] + P[r % batch], 0 < t < 3)}
    else:
        rows_ = {(1, n, (n // batch) * P[batch] + P[n % batch], False)}
    return {x for x in rows_ if x[1] > 0}


@settings(max_examples=3, deadline=None)
@given(st.lists(case, min_size=50, max_size=120))
def test_runs_follow_the_rules(spark, cases):
    short, recipes, want = [], [], set()
    for i, (missing, out, batch, bulk, f_out, has_f) in enumerate(cases):
        item = f"X{i}"
        short.append((1, "o", item, missing))
        c = (1, "MPF" if bulk else "Factory", out, batch, [{"qty": 1, "ingredient": "In"}])
        f = (2, "Garage", f_out, batch, [{"qty": 1, "ingredient": "In"}]) if has_f else None
        recipes.append((item, c, f))
        want |= {(item, *x) for x in expected_runs(missing, out, batch, bulk, f_out, has_f)}
    short_df = spark.createDataFrame(
        short, "tenant_id bigint, order_name string, item string, missing bigint")
    recipes_df = spark.createDataFrame(recipes, f"item string, c {RECIPE}, f {RECIPE}")
    got = production_runs(short_df, recipes_df, ["tenant_id", "order_name"])
    assert rows(got, "item", "recipe_seq", "runs", "cost_tenths", "below_minimum") == want


def test_netting_laws_and_order_independence(spark, data_root):
    ws = Workspace(spark, os.path.join(data_root, "sf0.001"))
    netting, production = ws.plan(False)
    assert netting.where((F.col("drawn") + F.col("missing") != F.col("required"))
                         | (F.col("drawn") > F.greatest(F.col("available"), F.lit(0)))
                         | (F.col("drawn") < 0)).count() == 0
    # Every shortfall with a usable recipe is produced on its layer.
    short = netting.where("missing > 0").select("tenant_id", "order_name", "layer", "item")
    made = production.select("tenant_id", "order_name", "layer", "item").distinct()
    leaves = short.join(made, ["tenant_id", "order_name", "layer", "item"], "left_anti")
    usable = ws.ranked(False).where("rank = 1 and size(ingredients) > 0 and output_qty > 0")
    assert leaves.join(usable, "item", "left_semi").count() == 0
    # Planning a few orders alone, with other partitioning, gives their rows.
    some = ws.demand.select("tenant_id", "order_name").distinct().orderBy("order_name").limit(3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        alone, _ = plan_orders(ws.demand.join(some, ["tenant_id", "order_name"], "left_semi"),
                               ws.links, ws.site_stock, ws.ranked(False))
        assert rows(alone) == rows(netting.join(some, ["tenant_id", "order_name"], "left_semi"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
