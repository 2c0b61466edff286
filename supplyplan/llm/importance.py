"""Drawing documents that resemble a target corpus, by importance resampling.

Texts become counts of hashed word n-grams. A bucket of n-grams that is more
common in the target than in the corpus speaks for a document, and a seeded random
part makes the highest scores a weighted draw without replacement.

The bucket is the CRC of the n-gram. Each text is read once, with its separators
made single spaces, and the running CRC is kept at every byte. The CRC of any
stretch then follows from those at its two ends: a CRC is linear over GF(2), so
what stands before the stretch cancels out once it is shifted by its length.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyplan.llm.storage import stored, table
from supplyplan.llm.wordhash import LETTERS, Words, words

BUCKETS = 10_000
_ALL = np.uint32(0xFFFFFFFF)
#: Bytes that the running CRC takes one by one; the pieces advance together.
_STRIDE = 256


def _byte_steps() -> np.ndarray:
    """What each value of the lowest byte adds when the register moves on by one byte."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> np.uint32(1)) ^ np.uint32(0xEDB88320), steps >> np.uint32(1))
    return steps


_STEPS = _byte_steps()


def _applied(operator: np.ndarray, value: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit values, given by its results for the values of each byte."""
    return (operator[0][value & 255] ^ operator[1][(value >> 8) & 255]
            ^ operator[2][(value >> 16) & 255] ^ operator[3][value >> 24])


def _shifts() -> list[np.ndarray]:
    """The maps that move a CRC past 1, 2, 4, ... zero bytes."""
    places = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    maps = [_STEPS[places & 255] ^ (places >> 8)]
    while len(maps) < 40:
        maps.append(_applied(maps[-1], maps[-1]))
    return maps


_SHIFTS = _shifts()


def running_crcs(data: np.ndarray) -> np.ndarray:
    """The CRC-32 of every prefix of ``data``, from the empty one to the whole."""
    pieces = -(-len(data) // _STRIDE)
    at_start, crc = np.zeros(pieces, np.uint32), 0
    for i in range(pieces):
        at_start[i] = crc
        crc = zlib.crc32(data[i * _STRIDE:(i + 1) * _STRIDE], crc)
    columns = np.zeros(pieces * _STRIDE, np.uint8)
    columns[:len(data)] = data
    columns = np.ascontiguousarray(columns.reshape(pieces, _STRIDE).T)
    register, found = at_start ^ _ALL, np.zeros((_STRIDE, pieces), np.uint32)
    for i in range(_STRIDE):
        register = _STEPS[(register ^ columns[i]) & 255] ^ (register >> 8)
        found[i] = register
    return np.concatenate([np.zeros(1, np.uint32), (found.T.ravel() ^ _ALL)[:len(data)]])


def stretch_crcs(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of each stretch from byte ``start`` to ``end``, from the running CRCs."""
    before, length = running[start], end - start
    for bit, shift in enumerate(_SHIFTS):
        if not (length >> bit).any():
            break
        moved = np.flatnonzero((length >> bit) & 1)
        before[moved] = _applied(shift, before[moved])
    return running[end] ^ before


def _spaced(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words in lower case with one space after each, and where each begins and ends."""
    length = w.end - w.start
    start = np.cumsum(length + 1) - length - 1
    spaced = np.full(int((length + 1).sum()), 32, np.uint8)
    source = np.repeat(w.start - start, length)
    place = np.arange(int(length.sum())) + np.repeat(np.arange(len(length)), length)
    spaced[place] = LETTERS[w.data[place + source]]
    return spaced, start, start + length


def _ngram_buckets(shortest: int, longest: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column("text")):
                spaced, start, end = _spaced(w)
                running = running_crcs(spaced)
                count = np.diff(w.at)
                text = np.repeat(np.arange(len(count)), count)
                found, owner = [], []
                for size in range(shortest, longest + 1):
                    first = np.flatnonzero(np.arange(len(text)) + size <= w.at[1:][text])
                    found.append(stretch_crcs(running, start[first], end[first + size - 1]) % np.uint32(buckets))
                    owner.append(text[first])
                order = np.argsort(np.concatenate(owner), kind="stable")
                features = np.bincount(np.concatenate(owner), minlength=len(count))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(w.first, len(count)),
                    "n_words": pa.array(count, pa.int64()),
                    "buckets": pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(features)]), pa.int32()),
                        pa.array(np.concatenate(found)[order], pa.int32()))})
    return read


def _weights(gains: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("buckets")
            total = np.concatenate([[0], np.cumsum(gains[lists.flatten().to_numpy()])])
            count = lists.value_lengths().to_numpy().astype(np.int64)
            ends = np.cumsum(count)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": batch.column("n_words"),
                "n_features": pa.array(count),
                "weight": pa.array((total[ends] - total[ends - count]) // np.maximum(count, 1))})
    return weigh


def _bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket."""
    rows = features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect()
    counts = np.zeros(buckets, np.int64)
    for bucket, count in rows:
        counts[bucket] = count
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more common each bucket is in the target, as whole thousandths of the log ratio."""
    size = len(corpus)
    all_corpus, all_target = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def importance_draws(documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
                     lengths: tuple[int, int] = (1, 1), buckets: int = BUCKETS, seed: str = "2024") -> DataFrame:
    """Score every document by its likeness to ``target`` and draw a share of the highest.

    Returns doc_id, n_features, weight (mean gain of the document's n-grams, 0
    without any), score (weight plus a random part that ``seed`` and doc_id
    decide) and rank, from 1; null for documents that are not drawn. Drawn are
    ``percent`` of a hundred of the documents with ``min_words`` words or more;
    ties go to the smaller doc_id. ``lengths`` are the shortest and longest
    n-grams. Null texts are empty, a null doc_id counts as an empty one, rows
    that share a doc_id are documents of their own, and empty tables give no
    rows. Only doc_id and text are read. The driver sees counts by bucket alone.
    """
    read = _ngram_buckets(*lengths, buckets)
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = "n_words long, buckets array<int>"
    features = stored(documents.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, {schema}"), "features")
    wanted = target.select(F.lit(0).alias("doc_id"), "text").mapInArrow(read, f"doc_id int, {schema}")
    gains = bucket_gains(_bucket_counts(features, buckets), _bucket_counts(wanted, buckets))

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    chance = F.floor(-1000 * F.log(-F.log(draw))).cast("long")
    scored = stored(
        features.mapInArrow(_weights(gains), f"doc_id {kind}, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + chance)
        .withColumn("fit", F.col("n_words") >= min_words), "scored")
    most = scored.where("fit").count() * percent // 100

    # Sorted ranges are numbered one by one, so no task sees more than its own range.
    ranges = stored(scored.orderBy(F.desc("fit"), F.desc("score"), "doc_id")
                    .withColumn("place", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("place", 33)
    before = ranges.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("place") - F.shiftleft("part", 33) + 1
    return ranges.withColumn("part", part).join(before, "part").select(
        "doc_id", "n_features", "weight", "score",
        F.when(F.col("fit") & (rank <= most), rank).cast("long").alias("rank"))


def resampled(documents: DataFrame, target: DataFrame, **settings: object) -> DataFrame:
    """The documents that :func:`importance_draws` draws, with all their columns."""
    drawn = importance_draws(documents, target, **settings).where("rank is not null")
    return documents.join(drawn.select("doc_id").distinct(), "doc_id", "left_semi")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth that is drawn by it."""
    return importance_draws(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
