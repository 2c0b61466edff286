"""Production runs for shortfalls: recipe choice, bulk batches and discounts.

All arithmetic is on integers: costs are in tenths of a plain run and every
rounding is an exact integer ceiling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyplan.policy import DEFAULT_POLICY, Policy

RECIPE_FIELDS = ["recipe_seq", "facility", "output_qty", "batch_size", "ingredients"]


def choose_recipes(ranked: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per item: the rank-1 recipe ``c`` and the best-ranked recipe ``f`` away
    from the bulk facility, as structs. Items whose rank-1 recipe has no
    ingredients are leaves and are left out. A recipe without a positive
    output cannot produce anything: as rank 1 it makes its item a leaf, and it
    is never a fallback."""
    recipe = F.struct(*RECIPE_FIELDS)
    productive = F.coalesce(F.col("output_qty") > 0, F.lit(False))
    chosen = ranked.where((F.col("rank") == 1) & (F.size("ingredients") > 0) & productive) \
        .select("item", recipe.alias("c"))
    fallback = ranked.where((F.col("facility") != policy.bulk_facility) & productive) \
        .groupBy("item") \
        .agg(F.min_by(recipe, F.col("rank")).alias("f"))
    return chosen.join(fallback, "item", "left")


def _div(a: Column, b: Column) -> Column:
    """Exact floor of ``a / b`` for longs with ``b > 0``. Whole-number division
    drops the fraction; the numerator is made divisible first, which rounds down."""
    return F.call_function("div", a - F.pmod(a, b), b)


def bulk_cost(runs: Column, batch: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Cost in tenths of ``runs`` bulk runs: the discount schedule restarts
    with every batch, so it is whole batches plus the prefix of the rest."""
    prefix = F.array(*[F.lit(v).cast("bigint") for v in policy.bulk_cost_prefix_tenths])
    return _div(runs, batch) * F.element_at(prefix, (batch + 1).cast("int")) \
        + F.element_at(prefix, (F.pmod(runs, batch) + 1).cast("int"))


def production_runs(short: DataFrame, recipes: DataFrame, keys: list[str],
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Runs, batch split and cost for every short item that has a recipe.

    ``short`` holds ``keys, item, missing`` with ``missing > 0``; ``recipes``
    comes from :func:`choose_recipes`. ``r = ceil(missing / output)``. At the
    bulk facility only whole batches, and a last batch of at least the
    minimum, stay there; the residual goes to the fallback recipe, or, with
    none, the bulk recipe runs everything and is flagged ``below_minimum``.
    """
    j = short.join(recipes, "item")
    out_c = F.col("c.output_qty")
    r = _div(F.col("missing") + out_c - 1, out_c)
    b = F.col("c.batch_size").cast("bigint")
    t = F.pmod(r, b)
    n = F.when(t >= policy.min_bulk_runs, r).otherwise(r - t)
    is_bulk = F.col("c.facility") == policy.bulk_facility
    residual = F.col("missing") - n * out_c
    has_f = F.col("f").isNotNull()
    split = is_bulk & (residual > 0) & has_f
    below = is_bulk & (residual > 0) & ~has_f & (t > 0) & (t < policy.min_bulk_runs)
    primary_runs = F.when(is_bulk & ~((residual > 0) & ~has_f), n).otherwise(r)
    out_f = F.col("f.output_qty")
    fallback_runs = _div(residual + out_f - 1, out_f)

    def row(recipe: str, runs: Column, bulk: Column, below_min: Column) -> Column:
        return F.struct(
            F.col(f"{recipe}.recipe_seq").alias("recipe_seq"),
            F.col(f"{recipe}.facility").alias("facility"),
            runs.cast("bigint").alias("runs"),
            bulk.alias("_bulk"),
            F.col(f"{recipe}.batch_size").cast("bigint").alias("_batch"),
            below_min.alias("below_minimum"),
            F.col(f"{recipe}.ingredients").alias("ingredients"))

    rows = F.array(row("c", primary_runs, is_bulk, below),
                   F.when(split, row("f", fallback_runs, F.lit(False), F.lit(False))))
    exploded = j.select(*keys, "item", F.explode(F.filter(rows, lambda x: x.isNotNull())).alias("p")) \
        .where(F.col("p.runs") > 0)
    cost = F.when(F.col("p._bulk"), bulk_cost(F.col("p.runs"), F.col("p._batch"), policy)) \
        .otherwise(F.col("p.runs") * policy.plain_run_tenths)
    return exploded.select(*keys, "item", "p.recipe_seq", "p.facility", "p.runs",
                           cost.cast("bigint").alias("cost_tenths"), "p.below_minimum",
                           F.col("p.ingredients").alias("ingredients"))


def ingredient_amounts(runs: DataFrame) -> DataFrame:
    """One row per run row and distinct ingredient name:
    ``amount = ceil(qty * cost_tenths / 10)``, quantities of a name repeated
    in one recipe summed first. Done inside each row, without a shuffle."""
    names = F.array_distinct(F.transform("ingredients", lambda x: x["ingredient"]))
    summed = F.transform(names, lambda name: F.struct(
        name.alias("ingredient"),
        F.aggregate(F.filter("ingredients", lambda x: x["ingredient"] == name),
                    F.lit(0).cast("bigint"), lambda acc, x: acc + x["qty"]).alias("qty")))
    out = runs.withColumn("_in", F.explode(summed)).drop("ingredients")
    amount = _div(F.col("_in.qty") * F.col("cost_tenths") + 9, F.lit(10))
    return out.withColumn("ingredient", F.col("_in.ingredient")) \
        .withColumn("amount", amount).drop("_in")
