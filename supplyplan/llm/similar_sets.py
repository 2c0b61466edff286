"""Finding all pairs of similar sets among sets with MinHash bands.

Sets that share a band are candidates. They are gathered into groups, and every
pair within a group is compared on the full sets. A group that is too large for one
task is cut into blocks, and each pair of blocks is a task of its own; pairs are
counted there and never become rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyplan.llm.components import components
from supplyplan.llm.storage import stored

#: Sets and elements that one side of a comparison task holds at most, on average.
BLOCK_SETS = 512
BLOCK_ELEMENTS = 400_000
#: Elements of small groups that share a task.
PACK_ELEMENTS = 100_000
#: Side of a set that is compared with the others of its own block; else 0 or 1.
WITHIN = -1
_COLUMNS = 4096
#: Groups of at most so many sets are compared together with the other small ones of their task.
SMALL_GROUP = 32


def _overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Common elements of every set in ``a`` with every set in ``b``."""
    names, place = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    owner = np.repeat(np.arange(len(a) + len(b)), [len(s) for s in (*a, *b)])
    shared = np.bincount(place, minlength=len(names)) > 1
    column = np.cumsum(shared) - 1
    keep = shared[place]
    column, owner = column[place[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(a), len(b)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + _COLUMNS]))
        present = np.zeros((len(a) + len(b), min(_COLUMNS, int(column[-1]) + 1 - low)), np.float32)
        present[owner[part], column[part] - low] = 1
        common += present[:len(a)] @ present[len(a):].T
    return common


def _clusters(linked: np.ndarray) -> np.ndarray:
    """The first member of each row's component in a symmetric matrix of links."""
    label = np.arange(len(linked))
    while True:
        around = np.where(linked, label, len(linked)).min(axis=1, initial=len(linked))
        new = np.minimum(label, around)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _small_links(sets: list[np.ndarray], group: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of similar sets that are in the same group; sets stand in the order of their ``group``."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    element = np.concatenate([np.zeros(0, np.uint64), *sets])
    order = np.lexsort((element, group[owner]))
    element, owner = element[order], owner[order]
    new = np.flatnonzero(np.append(True, (element[1:] != element[:-1]) | (group[owner[1:]] != group[owner[:-1]]))[:len(element)])
    behind = np.repeat(np.append(new[1:], len(element))[:len(new)], np.diff(np.append(new, len(element))))
    # Each set that has an element meets all later ones that have it.
    later = behind - np.arange(len(element)) - 1
    first = np.repeat(np.arange(len(element)), later)
    second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(later) - later, later)
    pair, common = np.unique(owner[first] * len(sets) + owner[second], return_counts=True)
    a, b = np.divmod(pair, max(len(sets), 1))
    linked = common / (sizes[a] + sizes[b] - common) >= similarity
    return a[linked], b[linked]


def _first_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The first of each component's ``n`` members that the links between ``a`` and ``b`` connect."""
    label = np.arange(n)
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        for end in (a, b):
            np.minimum.at(label, label[end], least)
        label = label[label]
    return label


def _compare(similarity: float, read: Callable[[pa.Table], list[np.ndarray]]) -> Callable[[pa.Table], pa.Table]:
    def compare(group: pa.Table) -> pa.Table:
        sets = read(group)
        node, copies, side, candidate = (
            group.column(c).to_numpy() for c in ("node", "copies", "side", "candidate"))
        order = np.lexsort((node, side, candidate))
        root, links = node.copy(), np.zeros(len(node), np.int64)
        cuts = np.flatnonzero(np.diff(candidate[order], prepend=candidate[order[:1]] - 1, append=candidate[order[-1:]] - 1))
        count = np.diff(cuts)
        small = (count <= SMALL_GROUP) & (side[order[cuts[:-1]]] == WITHIN)
        together = order[np.repeat(small, count)]
        a, b = _small_links([sets[i] for i in together], np.repeat(np.arange(len(count))[small], count[small]), similarity)
        np.add.at(links, together[a], copies[together[b]])
        np.add.at(links, together[b], copies[together[a]])
        root[together] = node[together[_first_linked(a, b, len(together))]]
        for low, high in zip(cuts[:-1][~small], cuts[1:][~small], strict=True):
            members = order[low:high]
            within = side[members[0]] == WITHIN
            second = np.searchsorted(side[members], 1)
            left, right = (members, members) if within else (members[:second], members[second:])
            common = _overlaps([sets[i] for i in left], [sets[i] for i in right])
            sizes = np.array([len(sets[i]) for i in members], np.float64)
            either = (sizes if within else sizes[:second])[:, None] + (sizes if within else sizes[second:]) - common
            linked = common / np.maximum(either, 1) >= similarity
            if within:
                np.fill_diagonal(linked, False)
                links[members] = linked @ copies[members]
                root[members] = node[members[_clusters(linked)]]
            else:
                links[left], links[right] = linked @ copies[right], copies[left] @ linked
                whole = np.zeros((len(members), len(members)), bool)
                whole[:second, second:], whole[second:, :second] = linked, linked.T
                root[members] = node[members[_clusters(whole)]]
        return pa.table({"node": node, "root": root, "links": links})
    return compare


def link_sets(sets: DataFrame, contents: DataFrame | Callable[[DataFrame], DataFrame], read: Callable[[pa.Table], list[np.ndarray]],
              similarity: float, banded: DataFrame) -> DataFrame:
    """Link sets whose Jaccard similarity is at least ``similarity``.

    ``sets`` has a row for each set: node (long), copies and size. ``banded`` has
    one for each set and band, node and band; repeated rows do no harm.
    ``contents`` has the column that sets are joined by, ``key``, and what ``read``
    needs to give the sorted elements of a group's sets; ``sets`` has ``key`` too.
    It may be a function that is given the sets to be compared, so as to read no others.
    Returns (node, component, links) for sets that have a candidate: the smallest
    node that is connected by links, and the copies of all linked sets.
    """
    # Every set of a band points at the band's first one, which is at hand when rows are read in order.
    hub = F.first("node").over(Window.partitionBy("band").orderBy("node"))
    groups = components(banded.select("node", hub.alias("hub"))).withColumnRenamed("component", "candidate")
    members = stored(sets.select("node", "key", "copies", "size").join(groups, "node"), "candidates")
    if callable(contents):
        contents = contents(members)
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_ELEMENTS))
    grouped = members.groupBy("candidate").agg(blocks.cast("int").alias("blocks"))
    packs = max(1, (members.agg(F.sum("size")).first()[0] or 0) // PACK_ELEMENTS)
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tasks = (members.join(grouped, "candidate").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "key", "copies", "candidate",
                     F.when(F.col("own") == F.col("other"), WITHIN).otherwise(
                         (F.col("own") > F.col("other")).cast("int")).alias("side"),
                     F.when(F.col("blocks") == 1, F.xxhash64(F.pmod(F.xxhash64("candidate"), F.lit(packs)))).otherwise(
                         F.xxhash64("candidate", F.least("own", "other"), F.greatest("own", "other"))).alias("task")))
    compared = stored(tasks.join(contents, "key").drop("key").groupBy("task").applyInArrow(
        _compare(similarity, read), "node long, root long, links long"), "compared")
    classes = components(compared.where("node != root").select("node", "root"))
    return (compared.groupBy("node").agg(F.sum("links").alias("links")).join(classes, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component"), "links"))
