"""Autocomplete-style name search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyplan.policy import DEFAULT_POLICY, Policy
from supplyplan.session import cut_lineage


def site_creation(site_log: DataFrame) -> DataFrame:
    """For each live site, the add since which the name has stayed live: the
    first add after the name's last delete."""
    deletes = site_log.where(F.col("op") == "delete").groupBy("tenant_id", "site_name") \
        .agg(F.max("command_id").alias("_del"))
    adds = site_log.where(F.col("op") == "add").join(deletes, ["tenant_id", "site_name"], "left") \
        .where(F.col("_del").isNull() | (F.col("command_id") > F.col("_del")))
    return adds.groupBy("tenant_id", F.col("site_name").alias("name")) \
        .agg(F.min("command_id").alias("created_id"))


def search_names(sites: DataFrame, orders: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """For each tenant, term and kind, the first matching names in creation
    order. ``sites`` and ``orders`` hold ``tenant_id, name, created_id``.

    Terms are a literal array exploded per name, so matching is a filter,
    not a join; the top-k is a window limit Spark applies before its shuffle.
    """
    names = sites.withColumn("kind", F.lit("site")).unionByName(
        orders.withColumn("kind", F.lit("order")))
    terms = F.array(*[F.lit(t) for t in policy.search_terms])
    matched = names.withColumn("term", F.explode(terms)) \
        .where(F.lower(F.col("name")).contains(F.lower(F.col("term"))))
    w = Window.partitionBy("tenant_id", "term", "kind").orderBy("created_id")
    return matched.withColumn("rank", F.row_number().over(w).cast("int")) \
        .where(F.col("rank") <= policy.search_limit) \
        .select("tenant_id", "term", "kind", "rank", "name")


#: Characters in a piece of the name index.
PIECE = 3


def _pieces(text: Column, length: int) -> Column:
    """All different stretches of ``length`` characters in ``text``."""
    last = F.length(text) - length + 1
    return F.when(last < 1, F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.substring(text, i, F.lit(length)))))


def find_names(terms: DataFrame, names: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` names that contain each search text, in order of creation.

    ``terms`` holds different ``tenant_id, text`` and ``names`` holds ``tenant_id, name,
    created_id``. Case does not matter and a text is searched among its own tenant's
    names. Returns tenant_id, text, rank (from 1) and name; texts without a match have
    no rows.

    Names are looked up by their pieces of three characters, starting from the rarest
    one of each text, so no text meets names that share nothing with it. Shorter texts
    are pieces themselves, and for those only the first ``limit`` names are indexed.
    """
    lower = names.select("tenant_id", "name", "created_id", F.lower("name").alias("low"))
    first = Window.partitionBy("tenant_id", "piece").orderBy("created_id", "name")
    short = lower.withColumn("piece", F.explode(F.concat(
        F.array(F.lit("")), *[_pieces(F.col("low"), length) for length in range(1, PIECE)]))) \
        .withColumn("place", F.row_number().over(first)).where(F.col("place") <= limit).drop("place")
    index = cut_lineage(short.unionByName(lower.withColumn("piece", F.explode(_pieces(F.col("low"), PIECE)))))

    sought = terms.select("tenant_id", "text", F.lower("text").alias("low_text"))
    pieces = F.when(F.length("low_text") < PIECE, F.array("low_text")).otherwise(_pieces(F.col("low_text"), PIECE))
    holders = index.groupBy("tenant_id", "piece").agg(F.count("*").alias("holders"))
    rarest = sought.withColumn("piece", F.explode(pieces)).join(holders, ["tenant_id", "piece"], "left") \
        .groupBy("tenant_id", "text", "low_text").agg(F.min_by("piece", F.coalesce("holders", F.lit(0))).alias("piece"))
    order = Window.partitionBy("tenant_id", "text").orderBy("created_id", "name")
    return rarest.join(index, ["tenant_id", "piece"]).where(F.col("low").contains(F.col("low_text"))) \
        .withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= limit) \
        .select("tenant_id", "text", "rank", "name")


def suggest_site_names(uses: DataFrame, liveness: DataFrame, sites: DataFrame, limit: int = 10) -> DataFrame:
    """For every site name that was used while no such site was live, the live sites it may have meant.

    ``uses`` holds ``tenant_id, site_name, command_id`` and ``liveness`` what
    :func:`supplyplan.operators.sites.live_at` says about them. Spaces around a
    name and its case play no part. A name without a match has one row of rank 0.
    """
    wrong = uses.join(liveness.where("live"), ["tenant_id", "site_name", "command_id"], "left_anti").groupBy(
        "tenant_id", F.col("site_name").alias("term")).agg(F.count_distinct("command_id").alias("commands")) \
        .withColumn("text", F.lower(F.trim("term")))
    found = find_names(wrong.select("tenant_id", "text").distinct(), sites, limit)
    return wrong.join(found, ["tenant_id", "text"], "left").select(
        "tenant_id", "term", F.coalesce("rank", F.lit(0)).alias("rank"), F.col("name").alias("site_name"), "commands")
