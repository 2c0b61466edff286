"""Exact nearest neighbours by a block matrix join on 8-bit vectors.

Queries and candidates are cut into blocks, and each pair of blocks is a task.
There, vectors are rounded to 8-bit numbers and multiplied as one matrix tile. The
rounding error of every vector is known, which bounds how far a distance from the
tile can be off. Only pairs that may still be among the nearest are computed again
in double precision; a heap for each query keeps the best.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyplan.llm.storage import stored, table

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192
#: Queries of a block that are multiplied at once, pairs that are recomputed at
#: once, and the longest vector part whose 8-bit products a float32 adds up exactly.
_ROWS, _PAIRS, _EXACT_WIDTH = 512, 1 << 16, 1024


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


class Rounded:
    """Vectors as multiples of 8-bit whole numbers, with the length of what is left out."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.step = np.abs(vectors).max(axis=1) / 127
        self.whole = np.rint(vectors / self.step[:, None]).astype(np.int8)
        near = self.whole * self.step[:, None]
        self.length = np.sqrt((vectors ** 2).sum(axis=1))
        self.near_length = np.sqrt((near ** 2).sum(axis=1))
        self.error = np.sqrt(((vectors - near) ** 2).sum(axis=1)) + 1e-12 * self.length

    def squared_distances(self, rows: slice, others: Rounded) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances from some rows to all others, and how far they can be off."""
        product = np.zeros((len(self.step[rows]), len(others.step)))
        for low in range(0, self.whole.shape[1], _EXACT_WIDTH):
            part = slice(low, low + _EXACT_WIDTH)
            product += self.whole[rows, part].astype(np.float32) @ others.whole[:, part].astype(np.float32).T
        product *= self.step[rows, None] * others.step
        squares = self.length[rows, None] ** 2 + others.length ** 2
        off = self.near_length[rows, None] * others.error + self.error[rows, None] * others.length
        return squares - 2 * product, 2 * off + 1e-12 * squares


def _tile(k: int) -> Callable[[pa.Table], pa.Table]:
    def nearest(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_numpy()
        vectors = _matrix(group.column("vector"))
        row, vec_id = group.column("row").to_numpy(), group.column("vec_id").to_numpy()
        ask, offer = np.flatnonzero(asks), np.flatnonzero(~asks)
        found: list[tuple[int, int, int, float]] = []
        if len(ask) and len(offer):
            queries, others = Rounded(vectors[ask]), Rounded(vectors[offer])
            for low in range(0, len(ask), _ROWS):
                rows = slice(low, low + _ROWS)
                squares, off = queries.squared_distances(rows, others)
                own = row[ask[rows], None] == row[offer]
                upper = np.where(own, np.inf, squares + off)
                bound = np.partition(upper, k - 1, axis=1)[:, k - 1] if len(offer) > k else np.full(len(upper), np.inf)
                q, c = np.nonzero((squares - off <= bound[:, None]) & ~own)
                exact = np.concatenate([np.zeros(0), *[np.sqrt(((vectors[ask[low + q[i:i + _PAIRS]]] - vectors[
                    offer[c[i:i + _PAIRS]]]) ** 2).sum(axis=1)) for i in range(0, len(q), _PAIRS)]])
                cuts = np.searchsorted(q, np.arange(len(upper) + 1))
                for i in range(len(upper)):
                    mine = slice(cuts[i], cuts[i + 1])
                    best = heapq.nsmallest(k, zip(exact[mine].tolist(), vec_id[offer[c[mine]]].tolist(), strict=True))
                    found += [(int(row[ask[low + i]]), int(vec_id[ask[low + i]]), other, score) for score, other in best]
        columns = list(zip(*found, strict=True)) or [()] * 4
        return pa.table({name: pa.array(values, kind) for name, values, kind in zip(
            ("row", "query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64()),
            strict=True)})
    return nearest


def nearest_neighbours(vectors: DataFrame, asks: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows of each row of (vec_id, embedding) for which ``asks`` holds.

    Returns query_id, rank from 1, vec_id and the Euclidean distance as score;
    ties go to the smaller vec_id. Vectors that are null, zero, or hold null,
    infinite or undefined components take no part, nor do rows without a vec_id.
    Only vectors of equal length are compared. Repeated rows are rows of their
    own: each is asked for and found. Fewer than ``k`` candidates are all returned.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.select("vec_id", value.alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
                  .where("vec_id is not null and vector is not null").where(sound)
                  .where(F.exists("vector", lambda x: x != 0))
                  .withColumn("row", F.monotonically_increasing_id()), "vectors")
    counted = rows.agg(F.count("*"), F.count(F.when(F.col("asks"), 1))).first()
    blocks, ask_blocks = -(-counted[0] // CANDIDATE_BLOCK) or 1, -(-counted[1] // QUERY_BLOCK) or 1

    def block(number: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(number)).cast("int")

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    width = F.size("vector").alias("width")
    queries = rows.where("asks").select("*", width, block(ask_blocks).alias("ask_block"), every(blocks).alias("block"))
    candidates = rows.withColumn("asks", F.lit(False)).select(
        "*", width, every(ask_blocks).alias("ask_block"), block(blocks).alias("block"))
    found = queries.unionByName(candidates).groupBy("width", "ask_block", "block").applyInArrow(
        _tile(k), "row long, query_id long, vec_id long, score double")
    order = Window.partitionBy("row").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
