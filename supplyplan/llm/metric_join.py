"""Linking all embeddings whose cosine reaches a threshold, by an exact metric range join.

On vectors of length one, a cosine threshold is a largest distance. Pivots split the
vectors into cells by the nearest pivot. The triangle inequality tells which other
cells can hold a partner of a vector, and the vector is copied to these only. Every
cell is then joined on its own: each vector finds all its partners in its home cell.
A cell too large for one task is cut into blocks, and pairs never become rows.

How much the cells save depends on the vectors. Where they form groups, most have no
boundary to cross; vectors spread evenly in many dimensions are compared with all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.llm.components import components
from supplyplan.llm.storage import stored, table

#: Vectors for each pivot, and the most pivots; their vectors are sent to every task.
CELL, MOST_PIVOTS = 8192, 1024
#: Vectors on one side of a comparison task, and those multiplied at once.
BLOCK, _ROWS = 4096, 512
Batches = Iterator[pa.RecordBatch]


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one; the largest part is made 1 first, so that squares stay finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def _keys(batches: Batches) -> Batches:
    """A key for each vector's contents; equal vectors share it."""
    for batch in batches:
        lists = batch.column("vector")
        values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) + 0.0
        ends = np.cumsum(lists.value_lengths().to_numpy())
        keys = [hashlib.blake2b(part.tobytes(), digest_size=16).digest() for part in np.split(values, ends[:-1])]
        yield pa.record_batch({"vec_id": batch.column("vec_id"), "key": pa.array(keys[:len(lists)], pa.binary()),
                               "vector": lists})


class Pivots:
    """Points that split space into cells, with the reach of a range search around each."""

    def __init__(self, pivots: np.ndarray, reach: float) -> None:
        self.points, self.reach = _unit(pivots), reach
        self.apart = self.distances(self.points)

    def distances(self, points: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * points @ self.points.T, 0))

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's home cell, and a mark for every cell that can hold a partner.

        Let p be the home pivot of x and q that of y. As y is no farther from q than
        from p, the triangle inequality gives d(x, q) - d(x, p) <= 2 d(x, y). For
        straight-line distances the plane midway between p and q sharpens this: y lies
        beyond it, so d(x, y) is at least the distance of x from it.
        """
        far = self.distances(_unit(vectors))
        home = far.argmin(axis=1)
        near = far[np.arange(len(far)), home][:, None]
        to_plane = (far ** 2 - near ** 2) / np.maximum(2 * self.apart[home], 1e-9)
        open_to = (far - near <= 2 * self.reach + 1e-6) & (to_plane <= self.reach + 1e-6)
        open_to[np.arange(len(far)), home] = True
        return home, open_to


def _assign(pivots: dict[int, Pivots]) -> Callable[[Batches], Batches]:
    def assign(batches: Batches) -> Batches:
        for batch in batches:
            width = batch.column("vector").value_lengths().to_numpy()
            home, cells = np.zeros(len(width), np.int32), np.full(len(width), None, object)
            cells[:] = [[0]] * len(width)
            for size in np.unique(width):
                if int(size) in pivots:
                    rows = np.flatnonzero(width == size)
                    home[rows], marks = pivots[int(size)].cells(_matrix(batch.column("vector").take(pa.array(rows))))
                    for row, mark in zip(rows, marks, strict=True):
                        cells[row] = np.flatnonzero(mark).astype(np.int32)
            yield pa.record_batch({
                "node": batch.column("node"), "copies": batch.column("copies"), "vector": batch.column("vector"),
                "width": pa.array(width, pa.int32()), "home": pa.array(home),
                "cells": pa.array(list(cells), pa.list_(pa.int32()))})
    return assign


def _joined(linked: np.ndarray, left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """The first place in the component of each place, where ``linked`` joins left and right places."""
    label = np.arange(size, dtype=np.int32)
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    linked, left, right = linked[np.ix_(rows, columns)], left[rows], right[columns]
    while linked.size:
        new = label.copy()
        new[left] = np.minimum(new[left], np.where(linked, new[right], np.int32(size)).min(axis=1))
        new[right] = np.minimum(new[right], np.where(linked, new[left][:, None], np.int32(size)).min(axis=0))
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def _compare(similarity: float) -> Callable[[pa.Table], pa.Table]:
    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        at_home = group.column("at_home").to_numpy()
        node, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
        names, place = np.unique(node, return_inverse=True)
        vectors = _unit(_matrix(group.column("vector").combine_chunks()))
        home, other = np.flatnonzero(at_home), np.flatnonzero(~at_home)
        rounded = vectors.astype(np.float32)
        slack = (vectors.shape[1] + 8) * 2.0 ** -22
        linked, links = np.zeros((len(home), len(other)), bool), np.zeros(len(names), np.int64)
        for low in range(0, len(home), _ROWS):
            part = home[low:low + _ROWS]
            cosine = rounded[part] @ rounded[other].T
            linked[low:low + _ROWS] = cosine >= similarity
            row, column = np.nonzero(np.abs(cosine - similarity) <= slack)
            for i in range(0, len(row), 1 << 16):
                r, c = row[i:i + (1 << 16)], column[i:i + (1 << 16)]
                exact = (vectors[part[r]] * vectors[other[c]]).sum(axis=1)
                linked[low + r, c] = exact >= similarity
            linked[low:low + _ROWS] &= node[part][:, None] != node[other]
            links[place[part]] = linked[low:low + _ROWS] @ copies[other]
        root = names[_joined(linked, place[home], place[other], len(names))]
        found = (links > 0) | (root != names)
        return pa.table({"node": names[found], "root": root[found], "links": links[found]})
    return compare


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), blocks).cast("int")


def _every(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), blocks - 1))


def _link(classes: DataFrame, similarity: float) -> DataFrame:
    """Links and components (node, links, component) of the distinct vectors (node, copies, vector) that have links."""
    wanted = min(MOST_PIVOTS, -(-classes.count() // CELL))
    chosen = classes.select("vector").orderBy(F.xxhash64("node"), "node").limit(wanted).toArrow().column("vector")
    by_width: dict[int, list[list[float]]] = {}
    for vector in chosen.to_pylist():
        by_width.setdefault(len(vector), []).append(vector)
    reach = float(np.sqrt(2 - 2 * similarity))
    pivots = {width: Pivots(np.array(rows, np.float64), reach) for width, rows in by_width.items()}
    kind = classes.schema["vector"].dataType.simpleString()
    assigned = stored(classes.select("node", "copies", "vector").mapInArrow(
        _assign(pivots), f"node long, copies long, vector {kind}, width int, home int, cells array<int>"), "cells")

    cell = ["width", "cell"]
    members = assigned.select("node", "copies", "vector", "width", F.explode("cells").alias("cell"), "home")
    blocks = members.groupBy(*cell).agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("other_blocks"),
        F.ceil(F.count(F.when(F.col("cell") == F.col("home"), 1)) / BLOCK).cast("int").alias("home_blocks")
    ).where("home_blocks > 0")
    members = members.join(blocks, cell)
    home_blocks, other_blocks = F.col("home_blocks"), F.col("other_blocks")
    asking = members.where("cell = home").select(
        *cell, "node", "copies", "vector", F.lit(True).alias("at_home"),
        _block(home_blocks).alias("home_block"), _every(other_blocks).alias("other_block"))
    offered = members.select(
        *cell, "node", "copies", "vector", F.lit(False).alias("at_home"),
        _every(home_blocks).alias("home_block"), _block(other_blocks).alias("other_block"))
    compared = stored(asking.unionByName(offered).groupBy(*cell, "home_block", "other_block").applyInArrow(
        _compare(similarity), "node long, root long, links long"), "compared")
    joined = components(compared.where("node != root").select("node", "root"))
    return compared.groupBy("node").agg(F.sum("links").alias("links")).join(joined, "node", "left").select(
        "node", "links", F.coalesce("component", "node").alias("component"))


def similar_vectors(vectors: DataFrame, similarity: float = 0.9) -> DataFrame:
    """Link all rows of (vec_id, embedding) whose cosine is at least ``similarity``.

    Returns a row for each input row: vec_id, n_links (other rows linked directly),
    component_id (smallest vec_id that links lead to, its own included) and kept,
    which holds for the row that gives its component the name. Cosines are decided
    in double precision, and ``similarity`` must be above 0.

    Vectors that are null, empty, zero, or hold null, infinite or undefined
    components link with nothing, nor do vectors of unequal length. Equal vectors
    are compared once, however many rows hold them. Rows that share a vec_id are
    rows of their own in n_links and share a component only if links join them. A
    row without a vec_id links with nothing and has no component_id.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0) & sound, F.lit(False))
    kind = rows.schema["vector"].dataType.simpleString()
    keyed = rows.where(usable).mapInArrow(_keys, f"vec_id long, key binary, vector {kind}")
    classes = stored(keyed.groupBy("key").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()), "vectors")
    linked = _link(classes, similarity)
    labelled = stored(classes.select("key", "node", "first_id", "copies").join(linked, "node", "left").select(
        "key", "first_id", "copies", F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("component", "node").alias("component")), "labelled")
    named = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = labelled.join(named, "component").select(
        "key", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                       F.col("vec_id").alias("component_id"))
    return keyed.select("vec_id", "key").join(found, "key").drop("key").unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of all embeddings that are linked by a cosine of 0.9 or more."""
    return similar_vectors(table(spark, tables_dir, "embeddings"))
