"""Finding licence statements in documents by diagonal voting.

Each pair of neighbouring words in a text is looked up among the word pairs of
known statements. A match at text position p and statement position s votes for
the diagonal p - s, where the statement would start. Votes on neighbouring
diagonals belong together when words were added or left out. Each match also
looks past one word on either side, so that a changed word costs only itself. A
statement is found where enough of its words stand, with those that name the licence.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyplan.llm.storage import table

#: Words are runs of ASCII letters and digits and all characters beyond ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

#: Phrases that settle a licence wherever their words stand next to each other.
PHRASES = {
    "cc-by": ["cc by"],
    "gpl": ["general public license"],
    "reserved": ["all rights reserved"],
}

#: Longer statements, found also when a word is changed, added or missing. Words
#: after an asterisk tell the licence from others and must stand.
STATEMENTS = {
    "apache": ["licensed under the *apache license version 2 0"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted"],
    "cc-by": ["creative commons *attribution 4 0 international license"],
    "cc0": ["dedicated to the *public *domain under cc0 1 0 universal"],
    "gpl": ["licensed under the gnu *general *public license version 3"],
    "mit": ["released under the *mit license",
            "permission is hereby granted free of charge to any person obtaining a copy"],
    "mpl": ["subject to the terms of the *mozilla public license v 2 0"],
}


def _template_pairs(spark: SparkSession, phrases: Mapping[str, Sequence[str]],
                    statements: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row for each pair of neighbouring words of a template, and one that ends every text.

    ``before`` and ``after`` are the template's words one word further on either side.
    """
    rows = []
    listed = [(label, text, True) for label, texts in phrases.items() for text in texts]
    listed += [(label, text, False) for label, texts in statements.items() for text in texts]
    for number, (label, text, exact) in enumerate(listed):
        words = [word.removeprefix("*") for word in text.split()]
        if len(words) < 2:
            raise ValueError(f"a template needs at least two words: {text!r}")
        naming = [at for at, word in enumerate(text.split()) if word.startswith("*")]
        around = [None, None, *words, None, None]
        rows += [(number, label, exact, len(words), naming, at, *words[at:at + 2], around[at], around[at + 5])
                 for at in range(len(words) - 1)]
    rows.append((-1, "", False, 1, [], 0, "", "", None, None))
    return spark.createDataFrame(rows, "template int, label string, exact boolean, length int, naming array<int>, at int,"
                                       " first string, second string, before string, after string").withColumn(
        "pair", F.xxhash64("first", "second"))


def _same(word: Column, template: Column) -> Column:
    """Equal but for the case of A to Z; letters beyond ASCII never match a template's."""
    return (F.lower(word) == template) & (F.octet_length(word) == F.octet_length(template))


def scan_licenses(documents: DataFrame, phrases: Mapping[str, Sequence[str]] = PHRASES,
                  statements: Mapping[str, Sequence[str]] = STATEMENTS, coverage: float = 0.8,
                  slack: int = 2) -> DataFrame:
    """One row for each document (doc_id, text): its word count and licence labels.

    ``n_base`` counts the places where a phrase stands word for word;
    ``first_word`` and ``last_word`` are the smallest and largest start of these.
    ``labels`` adds statements of which at least the share ``coverage`` of words,
    and all words marked with an asterisk, stand on diagonals at most ``slack``
    apart. Each word by which these differ, added or left out, counts as one more
    that is missing. ``score`` is the largest such share, 0 if there is none. A null or empty text has no words
    and no labels. Repeated documents each get their row; further columns are
    ignored. Templates are arguments of the call, so their table is small.
    """
    templates = F.broadcast(_template_pairs(documents.sparkSession, phrases, statements))
    texts = documents.select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        F.concat(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0)),
                 F.array(F.lit(""), F.lit(""))).alias("words"))
    at, position = F.col("at"), F.col("position")

    def word(place: Column) -> Column:
        return F.when(place >= 0, F.get("words", place))

    places = F.array_compact(F.array(
        at, at + 1,
        F.when(_same(word(position - 2), F.col("before")), at - 2),
        F.when(_same(word(position + 3), F.col("after")), at + 3)))
    document = ["row", "doc_id", "n_words"]
    template = ["template", "label", "exact", "length", "naming"]
    hits = (texts
            .select("doc_id", "row", "words", F.posexplode("words").alias("position", "word"))
            .withColumn("next", word(position + 1))
            .withColumn("pair", F.xxhash64(F.lower("word"), F.lower("next")))
            .join(templates, "pair")
            .where(_same(F.col("word"), F.col("first")) & _same(F.col("next"), F.col("second")))
            .select("doc_id", "row", (F.size("words") - 2).cast("long").alias("n_words"), *template,
                    (position - at).cast("long").alias("diagonal"), places.alias("places")))
    by_start = Window.partitionBy("row", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(by_start)
    apart = F.coalesce(gap > F.when(F.col("exact"), 0).otherwise(slack), F.lit(True))
    spans = (hits.repartition("row")
             .withColumn("apart", apart.cast("int"))
             .withColumn("span", F.sum("apart").over(by_start))
             .groupBy(*document, *template, "span")
             .agg(F.min("diagonal").alias("start"),
                  (F.max("diagonal") - F.min("diagonal")).alias("shifted"),
                  F.array_distinct(F.flatten(F.collect_set("places"))).alias("standing"))
             .withColumn("share", F.size("standing") / (F.col("length") + F.col("shifted"))))
    named = F.col("template") >= 0
    base = named & F.col("exact") & (F.col("share") == 1)
    told = F.size(F.array_except("naming", "standing")) == 0
    found = base | (named & ~F.col("exact") & told & (F.col("share") >= coverage))

    def joined(where: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(where, F.col("label")))), ",")

    return spans.groupBy(*document).agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        joined(base).alias("base_labels"), joined(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score")).drop("row")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document in the corpus."""
    return scan_licenses(table(spark, tables_dir, "documents"))
