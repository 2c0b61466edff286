"""Licence statements with changed words, and benchmark items beside an exhaustive search."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from supplyplan.llm.decontamination import find_items
from supplyplan.llm.license_scan import PHRASES, STATEMENTS, scan_licenses

pytest_plugins = ("invented_prose",)


def test_statements_are_found_with_any_one_word_changed(spark):
    rows, expected = [], {}
    for label, texts in STATEMENTS.items():
        for text in texts:
            words = text.split()
            for at in range(len(words)):
                changed = [w.removeprefix("*") for w in words]
                changed[at] = "other"
                expected[len(rows)] = (label, words[at].startswith("*"))
                rows.append((len(rows), f"before it {' '.join(changed)} after it"))
    found = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (label, names_it) in expected.items():
        assert (label in found[i]["labels"].split(",")) == (not names_it or label in found[i]["base_labels"]), rows[i]


def test_long_statements_and_half_statements(spark, prose):
    words = prose(150).replace(".", "").lower().split()
    rows = [(0, " ".join(words)), (1, " ".join([*words[:70], "added", *words[70:]])), (2, " ".join(words[:75])),
            (3, " ".join([*words[:30], "x", "y", *words[32:]]))]
    found = {r["doc_id"]: r["labels"] for r in scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string"), {}, {"own": [" ".join(words)]}).collect()}
    assert found == {0: "own", 1: "own", 2: "", 3: "own"}


def test_phrase_places_equal_a_plain_search(spark):
    pick = random.Random(4)
    pieces = ["cc", "by", "CC-BY", "general", "public", "license", "General Public License", "all", "rights",
              "reserved", "all rights reserved.", "é", "\0", "K"]
    rows = [(i, " ".join(pick.choices(pieces, k=pick.randrange(40)))) for i in range(200)] + [(200, None), (201, "")]
    found = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        starts = [(at, label) for label, phrases in PHRASES.items() for phrase in phrases
                  for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split()]
        r = found[i]
        assert (r["n_words"], r["n_base"]) == (len(words), len(starts))
        assert r["first_word"] == min((at for at, _ in starts), default=None)
        assert r["last_word"] == max((at for at, _ in starts), default=None)
        assert r["base_labels"] == ",".join(sorted({label for _, label in starts}))


def weighed(words: list[str]) -> dict[str, int]:
    runs = {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}
    return {run: len(run) for run in runs}


def test_items_with_changed_words_are_found_as_by_trying_every_window(spark, prose):
    items = [(i, prose(n).replace(".", "").lower()) for i, n in enumerate([8, 8, 12, 20, 20, 35, 60])]
    items.append((7, "a or in at to responsibilities notwithstanding considerations"))
    rows = []
    for _, text in items:
        words = text.split()
        for at in (0, 1, len(words) // 2, len(words) - 1):
            own = [*words[:at], "x", *words[at + 1:]]
            rows.append((len(rows), f"{prose(12).replace('.', '').lower()} {' '.join(own)} {prose(9).replace('.', '').lower()}"))
    rows += [(len(rows), "word " * 20_000), (3, rows[3][1])]
    expected = set()
    for i, text in rows:
        words = text.split()
        if len(words) > 1000:
            continue
        for item, own in items:
            a, n = weighed(own.split()), len(own.split())
            for at in range(len(words) - n + 1):
                b = weighed(words[at:at + n])
                both = sum(a[run] for run in a.keys() & b.keys())
                if both >= 0.8 * (sum(a.values()) + sum(b.values()) - both):
                    expected.add((i, item))
    found = find_items(spark.createDataFrame(rows, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string"), F.col("doc_id")).collect()
    assert (28, 7) in expected
    assert {(r["key"], r["item_id"]) for r in found} == expected
