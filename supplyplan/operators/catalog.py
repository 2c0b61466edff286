"""The item catalog and the recipe graph.

Recipes arrive as sheet rows: an item, a ``;`` list of facilities, a ``;``
list of ``<qty> <ingredient>`` tokens per run and the output per run. They are
validated once, restated in loose units and ranked by facility preference;
the planning jobs then read the prepared table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyplan.functions.names import is_pack, loose_name, trim_all
from supplyplan.policy import DEFAULT_POLICY, Policy
from supplyplan.session import cut_lineage

INGREDIENT_PIECE = r"^[0-9]+ .+$"


def valid_items(items: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Names the engine recognizes: catalog names and loose names of packs."""
    names = items.select("item")
    loose = items.where(is_pack(F.col("item"), policy)) \
        .select(loose_name(F.col("item"), policy).alias("item"))
    return names.unionByName(loose).where(F.col("item").isNotNull()).distinct()


def raw_resources(items: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Catalog items of the raw-resources category. Planning does not stop at
    them; the list is informational."""
    return items.where(F.col("category") == policy.raw_category).select("item").distinct()


def order_template(items: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The blank order sheet: each unpacked catalog name with amount 0."""
    return items.select(loose_name(F.col("item"), policy).alias("item")).distinct() \
        .select("item", F.lit(0).cast("bigint").alias("amount"))


def write_order_template(template: DataFrame, path: str) -> None:
    """Write the template as one CSV file with header ``Item,Amount``; quotes
    inside names are doubled."""
    (template.orderBy("item").select(F.col("item").alias("Item"), F.col("amount").alias("Amount"))
     .coalesce(1).write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"')
     .csv(path))


def pack_units(items: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``pack`` name, its ``loose`` name and ``units`` per pack (null when the
    catalog does not know the size)."""
    return items.where(is_pack(F.col("item"), policy)).groupBy("item").agg(
        F.max("units_per_pack").alias("units")) \
        .select(F.col("item").alias("pack"), loose_name(F.col("item"), policy).alias("loose"),
                "units")


def _batch_key(item: Column, policy: Policy) -> Column:
    return trim_all(loose_name(item, policy))


def bulk_batch_sizes(raw_recipes: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Batch size at the bulk facility per unpacked item: the large batch if
    any sheet row of it lists exactly the large-batch facility text."""
    large = F.coalesce(F.col("facilities") == policy.large_batch_facilities, F.lit(False))
    return raw_recipes.groupBy(_batch_key(F.col("item"), policy).alias("item")).agg(
        F.when(F.bool_or(large), policy.large_batch).otherwise(policy.small_batch)
        .cast("int").alias("batch_size"))


def _pieces(text: Column) -> Column:
    """Trimmed, non-empty ``;`` pieces of ``text``."""
    parts = F.transform(F.split(F.coalesce(text, F.lit("")), ";"), trim_all)
    return F.filter(parts, lambda p: p != "")


def _parse_piece(p: Column) -> Column:
    qty = F.regexp_extract(p, r"^([0-9]+) ", 1)
    return F.struct(
        qty.try_cast("bigint").alias("qty"),
        trim_all(F.regexp_extract(p, r"(?s)^[0-9]+ (.*)$", 1)).alias("ingredient"))


def _checked_sheet(raw_recipes: DataFrame, items: DataFrame, policy: Policy) -> DataFrame:
    """Sheet rows with their parsed ingredients and a rejection ``reason``."""
    units = pack_units(items, policy).select("pack", "units")
    pieces = _pieces(F.col("ingredients"))
    bad_piece = F.exists(pieces, lambda p: ~p.rlike("(?s)" + INGREDIENT_PIECE)
                         | _parse_piece(p)["qty"].isNull())
    sheet = raw_recipes.join(units, raw_recipes["item"] == units["pack"], "left")
    pack_row = is_pack(F.col("item"), policy)
    reason = (F.when(bad_piece, "bad_ingredient")
              .when(pack_row & F.col("units").isNull(), "unknown_pack_size"))
    return sheet.withColumn("reason", reason) \
        .withColumn("parsed", F.when(~bad_piece, F.transform(pieces, _parse_piece))) \
        .drop("pack")


def malformed_recipes(raw_recipes: DataFrame, items: DataFrame,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Sheet rows that cannot be used, with the reason."""
    return _checked_sheet(raw_recipes, items, policy).where(F.col("reason").isNotNull()) \
        .select("recipe_seq", "item", "facilities", "ingredients", "reason")


def recipe_edges(raw_recipes: DataFrame, items: DataFrame,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per ingredient token of every valid sheet row."""
    valid = _checked_sheet(raw_recipes, items, policy).where(F.col("reason").isNull())
    return valid.select("recipe_seq", "item", F.posexplode("parsed").alias("pos", "p")) \
        .select("recipe_seq", F.col("pos").cast("int").alias("pos"), "item",
                F.col("p.ingredient").alias("ingredient"), F.col("p.qty").alias("qty"))


def prepare_recipes(raw_recipes: DataFrame, items: DataFrame, ranks: DataFrame,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One validated recipe row per facility, in loose units.

    A pack recipe is restated for the loose item (output times the pack size,
    ``output_packed`` set) and also kept as a pack recipe when some valid
    recipe consumes the pack.
    """
    valid = _checked_sheet(raw_recipes, items, policy).where(F.col("reason").isNull())
    used = valid.select(F.explode("parsed.ingredient").alias("used")).distinct()
    pack_row = is_pack(F.col("item"), policy)
    base = valid.select(
        "recipe_seq", "item", "facilities", F.col("output_qty").cast("bigint").alias("output_qty"),
        "units", F.col("parsed").alias("ingredients"), pack_row.alias("_pack"))
    restated = base.where("_pack").select(
        "recipe_seq", loose_name(F.col("item"), policy).alias("item"), "facilities",
        (F.col("output_qty") * F.col("units")).alias("output_qty"),
        F.lit(True).alias("output_packed"), "ingredients")
    kept_packs = base.where("_pack").join(used, F.col("item") == F.col("used"), "left_semi")
    unchanged = base.where(~F.col("_pack")).unionByName(kept_packs).select(
        "recipe_seq", "item", "facilities", "output_qty",
        F.lit(False).alias("output_packed"), "ingredients")
    rows = restated.unionByName(unchanged)
    per_facility = rows.select(
        "*", F.posexplode(_pieces(F.col("facilities"))).alias("facility_pos", "facility")) \
        .withColumn("facility_pos", F.col("facility_pos").cast("int"))
    batch = bulk_batch_sizes(raw_recipes, policy).withColumnRenamed("item", "_bkey")
    return (per_facility
            .join(ranks.select("facility", "priority"), "facility", "left")
            .join(batch, _batch_key(F.col("item"), policy) == F.col("_bkey"), "left")
            .select("recipe_seq", "item", "facility", "facility_pos", "output_qty",
                    "output_packed", F.col("priority").cast("int").alias("priority"),
                    F.coalesce(F.col("batch_size"), F.lit(policy.small_batch)).cast("int")
                    .alias("batch_size"),
                    "ingredients", F.col("facilities").alias("sheet_facilities")))


def recipe_signatures(prepared: DataFrame, raw_recipes: DataFrame) -> DataFrame:
    """Readable labels ``item@facility``; when an item has two recipes at one
    facility, all its labels gain the ingredient text without spaces."""
    pair = Window.partitionBy("item", "facility")
    per_item = Window.partitionBy("item")
    text = raw_recipes.select("recipe_seq", F.coalesce(F.col("ingredients"), F.lit(""))
                              .alias("_text"))
    labelled = prepared.join(text, "recipe_seq")
    labelled = labelled.withColumn("_pairs", F.count(F.lit(1)).over(pair))
    labelled = labelled.withColumn("_dup", F.max("_pairs").over(per_item) > 1)
    base = F.concat(F.col("item"), F.lit("@"), F.col("facility"))
    return labelled.select(
        "recipe_seq", "item", "facility_pos",
        F.when(F.col("_dup"), F.concat(base, F.regexp_replace("_text", " ", ""))).otherwise(base)
        .alias("signature"))


def rank_recipes(prepared: DataFrame, bulk_first: bool = False,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rank each item's recipes: facility priority (unranked last), packed
    output first, then sheet order and facility position. ``bulk_first``
    puts the bulk facility ahead of everything else."""
    order = [F.asc_nulls_last("priority"), F.desc("output_packed"), F.asc("recipe_seq"),
             F.asc("facility_pos")]
    if bulk_first:
        order.insert(0, F.desc(F.col("facility") == policy.bulk_facility))
    w = Window.partitionBy("item").orderBy(*order)
    return prepared.withColumn("rank", F.row_number().over(w).cast("int"))


def ranked_recipe_report(ranked: DataFrame) -> DataFrame:
    return ranked.select("item", "rank", "recipe_seq", "facility", "facility_pos", "priority",
                         "output_qty")


def _closure_cycles(edges: DataFrame) -> DataFrame:
    """Nodes that reach themselves, by semi-naive transitive closure.

    Each round extends the newest paths by one edge; lineage is cut every
    round, and the loop ends when a round finds no new pair.
    """
    edges = cut_lineage(edges.select("src", "dst").distinct())
    hop = edges.select(F.col("src").alias("_via"), F.col("dst").alias("_to"))
    reach = edges
    delta = edges
    while True:
        step = delta.join(hop, F.col("dst") == F.col("_via")) \
            .select("src", F.col("_to").alias("dst")).distinct()
        new = cut_lineage(step.join(reach, ["src", "dst"], "left_anti"))
        if new.isEmpty():
            break
        reach = cut_lineage(reach.unionByName(new))
        delta = new
    return reach.where(F.col("src") == F.col("dst")).select(F.col("src").alias("item"))


def recipe_cycle_items(prepared: DataFrame, ranked: DataFrame) -> DataFrame:
    """Items whose recipes can require themselves; ``in_chosen`` when the
    loop closes through rank-one recipes alone."""
    def edges(df: DataFrame) -> DataFrame:
        return df.select(F.col("item").alias("src"),
                         F.explode("ingredients.ingredient").alias("dst"))
    every = _closure_cycles(edges(prepared))
    chosen = _closure_cycles(edges(ranked.where(F.col("rank") == 1))) \
        .withColumn("in_chosen", F.lit(True))
    return every.join(chosen, "item", "left") \
        .select("item", F.coalesce("in_chosen", F.lit(False)).alias("in_chosen"))


# Reference SQL (DuckDB, over the source tables as views) for the catalog
# queries whose result plain SQL states directly; tests compare the jobs
# with it.

VALID_ITEM_NAMES_SQL = """
SELECT DISTINCT item FROM (
    SELECT item FROM item_sheet
    UNION ALL
    SELECT left(item, length(item) - 8) FROM item_sheet WHERE ends_with(item, ' (Crate)')
) WHERE item IS NOT NULL
"""

RAW_RESOURCES_SQL = """
SELECT DISTINCT item FROM item_sheet WHERE category = 'Raw resources'
"""

ORDER_TEMPLATE_SQL = """
SELECT DISTINCT
    CASE WHEN ends_with(item, ' (Crate)') THEN left(item, length(item) - 8) ELSE item END AS item,
    CAST(0 AS BIGINT) AS amount
FROM item_sheet
"""

BULK_BATCH_SIZES_SQL = """
SELECT trim(CASE WHEN ends_with(item, ' (Crate)') THEN left(item, length(item) - 8)
                 ELSE item END) AS item,
       CAST(CASE WHEN bool_or(coalesce(facilities = 'Factory; MPF', false)) THEN 9 ELSE 5 END
            AS INTEGER) AS batch_size
FROM recipe_sheet
GROUP BY 1
"""
