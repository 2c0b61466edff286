"""Mixing sources to target weights.

A document may belong to several sources. Documents with the same set of
sources are interchangeable for the mix, so their words are added up first and
a minimum-cost flow on these few totals decides how many words each set gives to
each source's quota. Repeating costs more with every pass, so documents are
repeated only where a quota needs it. Documents are then taken whole in a seeded
order; the last one of a set is cut to end on the quota.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.llm.flow import FlowNetwork
from supplyplan.llm.running import with_total_before
from supplyplan.llm.storage import table

#: Words for sizes: runs of anything but ASCII white space.
TOKEN = r"[^\x20\x09-\x0D]+"
#: The mix is planned from one total for each distinct set of sources. More sets
#: than this mean that the column does not hold sources, and the plan is refused.
MOST_SETS = 100_000


@dataclass(frozen=True)
class MixPlan:
    """Words in each source, words wanted of it, and (words there, words to take) by set of sources."""

    sizes: dict[str | None, int]
    targets: dict[str | None, float]
    sets: dict[tuple[str | None, ...], tuple[int, int]]


def share_out(volume: float, weights: Sequence[float], limits: Sequence[float]) -> list[float]:
    """Split ``volume`` by weight; what exceeds a limit is shared again among the others."""
    given, open_ones = [0.0] * len(weights), list(range(len(weights)))
    while open_ones:
        unit = volume / sum(weights[i] for i in open_ones)
        full = [i for i in open_ones if unit * weights[i] > limits[i]]
        for i in full or open_ones:
            given[i] = float(limits[i]) if full else unit * weights[i]
        if not full:
            break
        volume -= sum(limits[i] for i in full)
        open_ones = [i for i in open_ones if i not in full]
    return given


def plan_mix(documents: DataFrame, sources: Column, size: Column, weights: Sequence[float] = (5, 2, 1),
             volume: float = 1.5, passes: int = 2) -> MixPlan:
    """Decide how much to take. ``sources`` is an array of names, ``size`` a word count.

    Sources in code point order, null last, get ``weights`` in turn. Together
    they should give ``volume`` times the words there are, and each at most
    ``passes`` times its own.
    """
    totals = (documents.select(F.array_sort(F.array_distinct(sources)).alias("sources"), size.alias("size"))
              .groupBy("sources").agg(F.sum("size").alias("size")).limit(MOST_SETS + 1).collect())
    if len(totals) > MOST_SETS:
        raise ValueError(f"more than {MOST_SETS} distinct sets of sources")
    there = {tuple(row["sources"] or ()): row["size"] or 0 for row in totals}
    names = sorted({s for members in there for s in members}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(n for members, n in there.items() if s in members) for s in names}
    targets = dict(zip(names, share_out(
        volume * sum(there.values()), [weights[i % len(weights)] for i in range(len(names))],
        [passes * sizes[s] for s in names]), strict=True))

    network, start, end = FlowNetwork(), 0, 1
    node = {s: 2 + i for i, s in enumerate(names)}
    supply = {}
    for i, (members, words) in enumerate(there.items()):
        own = 2 + len(names) + i
        supply[members] = [network.arc(start, own, words, repeat) for repeat in range(passes)]
        for s in members:
            network.arc(own, node[s], words * passes)
    for s in names:
        network.arc(node[s], end, round(targets[s]))
    network.send(start, end)
    return MixPlan(sizes, targets, {
        members: (there[members], sum(map(network.flow, arcs))) for members, arcs in supply.items()})


def take_documents(documents: DataFrame, sources: Column, size: Column, plan: MixPlan,
                   order: Sequence[Column], seed: int = 0) -> DataFrame:
    """Add ``taken``: the words of each document in the mix, repeats counted.

    Each document of a set gives the set's whole passes; a further pass takes
    documents in seeded order until the planned words are reached. Rows that
    agree in ``order`` are interchangeable. Documents without words or without a
    source give 0. An input column called ``taken`` is replaced.
    """
    members = F.array_sort(F.array_distinct(sources))
    rows = [(list(m), words, take) for m, (words, take) in plan.sets.items()]
    planned = F.broadcast(documents.sparkSession.createDataFrame(
        rows, "members array<string>, words long, take long"))
    kept = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")
    sized = documents.select(kept, F.coalesce(members, F.array().cast("array<string>")).alias("members"),
                             F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
                             *[c.alias(f"order{i}") for i, c in enumerate(order)])
    by = [F.lit(seed), *[F.col(f"order{i}") for i in range(len(order))]]
    full = F.when(F.col("words") > 0, F.floor(F.col("take") / F.col("words"))).otherwise(0).cast("long")
    rest = F.col("take") - F.col("full") * F.col("words") - F.col("before")
    return (with_total_before(sized, "before", by, F.col("size"), F.col("members"))
            .join(planned, "members").withColumn("full", full)
            .withColumn("used", F.col("full") * F.col("size") + F.greatest(F.lit(0), F.least("size", rest)))
            .select(*[F.col("document")[c].alias(c) for c in documents.columns if c != "taken"], F.col("used").alias("taken")))


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(TOKEN)).cast("long")


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mix itself, from documents (doc_id, text, source) with all their columns.

    A document that the mix takes more than once is repeated. The one document of
    each source that ends its quota stays if at least half of it is wanted.
    Documents without words add nothing and are left out.
    """
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    member, size = F.array("row.source"), word_count(F.col("row.text"))
    plan = plan_mix(rows, member, size)
    taken = take_documents(rows, member, size, plan, [F.col("row.doc_id"), F.col("row.text")]).withColumn("size", size)
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of the corpus takes of every document, beside its source's target."""
    documents = table(spark, tables_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))
    member, size = F.array("source"), F.col("size")
    plan = plan_mix(documents, member, size)
    by_source = F.broadcast(spark.createDataFrame(
        [(s, plan.sizes[s], plan.targets[s]) for s in plan.sizes],
        "name string, source_size long, target double"))
    taken = take_documents(documents, member, size, plan, [F.col("doc_id"), size])
    return (taken.join(by_source, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", "taken"))
