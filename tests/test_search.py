"""Finding names by parts of them, against a plain search; the names are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from conftest import rows
from supplyplan.operators.search import find_names, suggest_site_names


def plain_search(terms, names, limit):
    found = set()
    for tenant, text in terms:
        matches = sorted((c, n) for t, n, c in names if t == tenant and text.lower() in n.lower())
        found |= {(tenant, text, i + 1, n) for i, (_, n) in enumerate(matches[:limit])}
    return found


def test_index_finds_what_a_plain_search_finds(spark):
    draw = random.Random(3)
    letters = "aBcЖж .№"
    names = [(draw.randint(1, 3), "".join(draw.choice(letters) for _ in range(draw.randint(0, 9))), i) for i in range(400)]
    names = list({(t, n): (t, n, i) for t, n, i in names}.values())
    terms = {(draw.randint(1, 4), "".join(draw.choice(letters) for _ in range(draw.randint(0, 5)))) for _ in range(300)}
    found = find_names(spark.createDataFrame(sorted(terms), "tenant_id long, text string"),
                       spark.createDataFrame(names, "tenant_id long, name string, created_id long"), 4)
    assert rows(found) == plain_search(terms, names, 4)


def test_many_terms_meet_only_names_that_share_a_piece(spark):
    names = spark.range(20_000).select(F.lit(1).alias("tenant_id"), F.format_string("Depot %05d", "id").alias("name"), F.col("id").alias("created_id"))
    terms = spark.range(100_000).select(F.lit(1).alias("tenant_id"), F.format_string("t %05d", "id").alias("text"))
    assert find_names(terms, names, 10).count() == 20_000


def test_suggestions_for_names_that_no_site_had(spark):
    key = "tenant_id long, site_name string, command_id long"
    uses = spark.createDataFrame([(1, " NORTH ", 5), (1, " NORTH ", 6), (1, "north", 7), (1, "  ", 8), (1, "West", 9), (1, "North yard", 10)], key)
    live = spark.createDataFrame([(1, "North yard", 10, True), (1, "north", 7, False)], f"{key}, live boolean")
    sites = spark.createDataFrame([(1, "North yard", 1), (1, "The north", 0), (2, "West", 0)], "tenant_id long, name string, created_id long")
    both = [(1, "The north"), (2, "North yard")]
    assert rows(suggest_site_names(uses, live, sites)) == {
        *[(1, " NORTH ", rank, name, 2) for rank, name in both], *[(1, "north", rank, name, 1) for rank, name in both],
        *[(1, "  ", rank, name, 1) for rank, name in both], (1, "West", 0, None, 1)}
