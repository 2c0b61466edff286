"""A text quality classifier: a linear support vector machine on naive Bayes features.

Features are n-grams of the way a text is written: runs of small letters,
capitals, digits and blanks each count as one sign, punctuation stands for
itself, and a word that repeats the one before is marked. A feature is on when
its n-gram occurs, and a second one when it makes up a good part of the text, so
long texts are not judged by single odd places. Features are scaled by their log-count ratio between
the classes; a hinge-loss model is fitted to them by dual coordinate descent, and
its margin is turned into a probability on folds that it was not fitted to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.llm.storage import table
from supplyplan.llm.wordhash import Words, mixed, words

GRAMS = (1, 2, 3, 4)
BUCKETS = 1 << 14
#: Shares of a text's n-grams from which on a feature is on; 0 means at all.
SHARES = (0.0, 0.02)
FEATURES = BUCKETS * len(SHARES)
#: Labelled documents that the model is fitted to at most, taken by a hash of their id.
MOST_EXAMPLES = 12_000
FOLDS = 4

_SIGNS = np.arange(256, dtype=np.uint64)
_SIGNS[65:91], _SIGNS[97:123], _SIGNS[128:], _SIGNS[48:58] = 65, 97, 97, 48
_SIGNS[[9, 11, 12, 13]] = 32
_REPEAT = np.uint64(1)


def _signs(w: Words, i: int) -> np.ndarray:
    """The signs of one text, runs drawn together."""
    signs = _SIGNS[w.data[w.text_at[i]:w.text_at[i + 1]]]
    own = slice(w.at[i], w.at[i + 1])
    again = np.flatnonzero(w.hashes[own][1:] == w.hashes[own][:-1]) + 1
    signs[w.start[own][again] - w.text_at[i]] = _REPEAT
    return signs[np.concatenate([[True], signs[1:] != signs[:-1]])] if len(signs) else signs


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The features that are on, for each text; none for null and empty texts."""
    for w in words(texts):
        for i in range(len(w.at) - 1):
            signs = _signs(w, i)
            count, code = np.zeros(BUCKETS, np.int64), np.zeros(len(signs), np.uint64)
            for n in range(1, max(GRAMS) + 1):
                code = code[:len(signs) - n + 1] * np.uint64(257) + signs[n - 1:] + np.uint64(1)
                if n in GRAMS and len(code):
                    count += np.bincount((mixed(code) % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
            yield np.concatenate([
                np.flatnonzero(count > share * len(signs)) + level * BUCKETS for level, share in enumerate(SHARES)])


def fit_hinge(rows: list[np.ndarray], scale: np.ndarray, sign: np.ndarray, cost: np.ndarray,
              passes: int = 15, seed: int = 0) -> np.ndarray:
    """Weights of a linear model with hinge loss, by dual coordinate descent.

    Row i has the value scale[j] at each feature j in rows[i], and a constant.
    """
    weight = np.zeros(len(scale) + 1)
    values = [np.append(scale[r], 1.0) for r in rows]
    places = [np.append(r, len(scale)) for r in rows]
    norm = np.array([v @ v for v in values])
    dual = np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slope = sign[i] * (weight[places[i]] @ values[i]) - 1
            new = min(max(dual[i] - slope / norm[i], 0.0), cost[i])
            if new != dual[i]:
                weight[places[i]] += (new - dual[i]) * sign[i] * values[i]
                dual[i] = new
    return weight


def fit_sigmoid(margin: np.ndarray, label: np.ndarray, steps: int = 100) -> tuple[float, float]:
    """Slope and offset with which a logistic curve of the margin gives the label's probability."""
    positive, negative = label.sum(), len(label) - label.sum()
    aim = np.where(label == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    x = np.column_stack([margin, np.ones(len(margin))])
    at = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (aim - p))
        at += np.clip(step, -2, 2)
        if abs(step).max() < 1e-8:
            break
    return max(float(at[0]), 0.0), float(at[1])


@dataclass(frozen=True)
class QualityModel:
    """Weights by feature, the margin of an empty text, and the curve from margin to probability."""

    weight: np.ndarray
    offset: float
    slope: float
    middle: float

    def score(self, on: np.ndarray) -> float:
        """The probability of label 1 for a text with these features."""
        margin = self.weight[on].sum() + self.offset
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.middle, -500, 500))))


def fit(rows: list[np.ndarray], label: np.ndarray, smoothing: float = 1.0, cost: float = 0.1) -> QualityModel:
    """Fit the classifier to texts given by their features.

    Examples of one label teach nothing about texts, so every text then gets the
    share of label 1, counting one more such example: 1 without any examples.
    """
    if not 0 < label.sum() < len(label):
        share = (label.sum() + 1) / (len(label) + 1)
        return QualityModel(np.zeros(FEATURES, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))) if share < 1 else 500.0)
    sign = np.where(label == 1, 1.0, -1.0)

    def one(chosen: np.ndarray) -> np.ndarray:
        counts = np.full((2, FEATURES), smoothing)
        for i in chosen:
            counts[label[i], rows[i]] += 1
        ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
        weight = fit_hinge([rows[i] for i in chosen], ratio, sign[chosen], np.full(len(chosen), cost))
        return np.append(weight[:-1] * ratio, weight[-1])

    fold, margin = np.random.default_rng(1).permutation(len(rows)) % FOLDS, np.zeros(len(rows))
    for k in range(FOLDS):
        if 0 < label[fold != k].sum() < (fold != k).sum():
            weight = one(np.flatnonzero(fold != k))
            for i in np.flatnonzero(fold == k):
                margin[i] = weight[rows[i]].sum() + weight[-1]
    slope, middle = fit_sigmoid(margin, label)
    weight = one(np.arange(len(rows)))
    return QualityModel(weight[:-1].astype(np.float32), float(weight[-1]), slope, middle)


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        on = [f.astype(np.int32) for f in features(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(on, pa.list_(pa.int32()))],
                                         ["quality", "features"])


def train(documents: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> QualityModel:
    """Fit the classifier to labelled documents: (doc_id, text) and (doc_id, quality 0 or 1).

    At most ``most`` labels are used, chosen by a hash of the id, so reruns
    agree. Null labels and ids are left out; an id with both labels counts twice.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
            .mapInArrow(_featured, "quality int, features array<int>")
            .orderBy(F.xxhash64("features"), "quality").limit(2 * most).toArrow())
    return fit([np.asarray(x, np.int64) for x in rows.column("features").to_pylist()],
               rows.column("quality").to_numpy().astype(np.int64))


def _scorer(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(on) for on in features(batch.column("text"))], pa.float64())
            rest = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest], scores], [*rest, "score"])
    return score


def held_out(doc_id: Column) -> Column:
    """Documents that the model never learns from: a quarter, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def good_documents(documents: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """The documents whose score is at least ``least``, with all their columns."""
    model = train(documents.where(~held_out(F.col("doc_id"))), labels)
    kind = documents.schema

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(on) >= least for on in features(batch.column("text"))], pa.bool_()))

    return documents.mapInArrow(keep, kind)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; learned from three quarters of the labelled ones."""
    documents, labels = (table(spark, tables_dir, name) for name in ("documents", "labels"))
    own = held_out(F.col("doc_id"))
    model = train(documents.where(~own), labels)
    return documents.select("doc_id", own.alias("held_out"), "text").mapInArrow(
        _scorer(model), "doc_id long, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))
