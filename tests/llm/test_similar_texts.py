"""Near duplicates, repeated passages and benchmark items, against plain Python on small rows."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from supplyplan.llm import similar_sets
from supplyplan.llm.components import components
from supplyplan.llm.decontamination import find_items, remove_contaminated
from supplyplan.llm.ngram_join import keep_one_of_each, similar_texts
from supplyplan.llm.storage import stored

pytest_plugins = ("invented_prose",)

DOCUMENTS = "doc_id long, text string, source string, row string, key string"


def shingled(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "a", "x", "y") for i, t in texts], DOCUMENTS)


def near_copies(prose) -> list[tuple[int | None, str | None]]:
    texts = [prose(120) for _ in range(12)]
    rows = list(enumerate(texts))
    for i, text in enumerate(texts[:6]):
        words = text.split()
        rows += [(100 + 10 * i + k, " ".join([*words[:k * 7], "changed", *words[k * 7 + 1:]])) for k in range(1, 5)]
    return [*rows, (1, texts[1]), (500, texts[2]), (501, None), (502, ""), (503, "One two"), (504, "one, two!"),
            (None, texts[3]), (505, "word " * 30_000)]


def test_links_are_all_pairs_of_at_least_the_similarity(spark, prose):
    rows = near_copies(prose)
    members, texts = similar_texts(documents(spark, rows))
    found = {(r["doc_id"], r["links"]) for r in members.join(texts.drop("doc_id"), "key").collect()}
    sets = [shingled(t) for _, t in rows]
    expected = set()
    for i, a in enumerate(sets):
        linked = sum(1 for j, b in enumerate(sets) if i != j and (
            len(a & b) >= 0.8 * len(a | b) if a | b else (rows[i][1] or "") == (rows[j][1] or "")))
        expected.add((rows[i][0], linked))
    assert found == expected


def test_one_document_of_each_class_stays_with_its_columns(spark, prose):
    kept = keep_one_of_each(documents(spark, near_copies(prose)))
    assert kept.columns == ["doc_id", "text", "source", "row", "key"]
    assert kept.count() == 12 + 3
    assert keep_one_of_each(documents(spark, []).where("false")).count() == 0


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 40)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(31)} | {100 + i: 100 for i in range(40)} | {i: 200 for i in (200, 201, 202)}


def test_small_groups_are_linked_like_large_ones(monkeypatch):
    random = np.random.default_rng(3)
    sets = [np.unique(np.append(np.arange(9) + 10 * (i % 7), random.integers(0, 99, i % 4))).astype(np.uint64) for i in range(200)]
    group = pa.table({"node": random.permutation(200), "copies": random.integers(1, 9, 200), "side": np.full(200, similar_sets.WITHIN),
                      "candidate": np.arange(200) % 14})
    together = similar_sets._compare(0.8, lambda _: sets)(group)
    monkeypatch.setattr(similar_sets, "SMALL_GROUP", 0)
    assert together.equals(similar_sets._compare(0.8, lambda _: sets)(group))
    assert sum(together.column("links").to_pylist()) > 0


def test_finished_tables_leave_no_shuffled_rows_on_disk(spark):
    def shuffled() -> int:
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return disk.getAllFiles().mkString(" ").count("shuffle_")

    before = shuffled()
    counts = stored(spark.range(5000).repartition(3).groupBy((F.col("id") % 999).alias("k")).count(), "counts")
    assert shuffled() <= before
    assert counts.count() == 999


def test_benchmark_items_are_found_and_clean_documents_stay(spark, prose):
    items = [(1, prose(40)), (2, prose(25)), (3, prose(60)), (4, "Too short"), (5, None)]
    edge = items[2][1].split()
    rows = [(0, f"{prose(50)} {items[0][1]} {prose(50)}"), (1, items[1][1].upper().replace(".", " ;")),
            (2, f"{prose(9)} {' '.join(edge[2:])}"), (3, prose(80)), (4, "too short"), (5, None), (6, ""),
            (7, f"{prose(10)} {' '.join(edge[:25])} {prose(10)}")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_items(documents(spark, rows), benchmark, F.col("doc_id")).collect()
    assert {(r["key"], r["item_id"]) for r in found} == {(0, 1), (1, 2), (2, 3)}
    assert next(r["n_words"] for r in found if r["key"] == 0) == 40
    clean = remove_contaminated(documents(spark, rows), benchmark)
    assert {r["doc_id"] for r in clean.collect()} == {3, 4, 5, 6, 7}
    assert remove_contaminated(documents(spark, rows), benchmark.where("false")).count() == len(rows)
