"""Near-duplicate documents: an n-gram Jaccard join by MinHash banding.

Texts are sets of five-word shingles. Texts that share a MinHash band are
candidates; bands and rows follow from the recall wanted at the similarity
threshold, and are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.llm.minhash import band_keys, choose_bands
from supplyplan.llm.similar_sets import link_sets
from supplyplan.llm.storage import stored, table
from supplyplan.llm.wordhash import shingles, words

SHINGLE = 5
RECALL = 0.999
MOST_HASHES = 160

def _signatures(bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = np.zeros(batch.num_rows, np.int32), [np.zeros(0, np.uint64)]
            for w in words(batch.column("text")):
                runs, begin = shingles(w.hashes, w.at, SHINGLE)
                own = np.diff(begin)
                sizes[w.first:w.first + len(own)] = own
                full = np.flatnonzero(own)
                if len(full):
                    keys.append(band_keys(runs, begin[np.append(full, len(own))], bands, rows).ravel())
            offsets = np.concatenate([[0], np.cumsum((sizes > 0) * bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array(sizes),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys).view(np.int64)))],
                ["doc_id", "key", "size", "bands"])
    return sign


def _text_sets(group: pa.Table) -> list[np.ndarray]:
    sets = []
    for w in words(group.column("text").combine_chunks()):
        runs, begin = shingles(w.hashes, w.at, SHINGLE)
        sets += [np.unique(runs[begin[i]:begin[i + 1]]) for i in range(len(begin) - 1)]
    return sets


def _text_key() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def similar_texts(documents: DataFrame, similarity: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Join the texts of documents (doc_id, text) that are at least ``similarity`` alike.

    Returns the documents as (doc_id, key), and the distinct texts as (key,
    copies, doc_id, class_key, links): how many documents have the text and the
    smallest of their ids, the class of texts connected by links, and to how
    many other documents each is linked, copies included. A text of fewer than
    five words is one shingle; null, empty and wordless texts are linked to
    equal texts only.
    """
    bands, rows = choose_bands(similarity, RECALL, MOST_HASHES)
    signed = stored(
        documents.select("doc_id", _text_key().alias("key"), "text").mapInArrow(
            _signatures(bands, rows), "doc_id long, key binary, size int, bands array<long>"), "signatures")
    texts = stored(
        signed.groupBy("key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"),
                                  F.first("size").alias("size"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()), "texts")

    distinct = documents.select(_text_key().alias("key"), "text").groupBy("key").agg(F.first("text").alias("text"))
    linked = link_sets(texts, distinct, _text_sets, similarity, texts.select("node", F.explode("bands").alias("band")))
    labelled = (texts.drop("bands", "size").join(linked, "node", "left")
                .withColumn("component", F.coalesce("component", "node"))
                .withColumn("links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1))
    heads = texts.select(F.col("node").alias("component"), F.col("key").alias("class_key"))
    return signed.select("doc_id", "key"), stored(
        labelled.join(heads, "component").select("key", "copies", "doc_id", "class_key", "links"), "classes")


def keep_one_of_each(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One document of each class of similar texts, with all its columns.

    Of the text that stays it is the document with the smallest doc_id.
    """
    _, texts = similar_texts(documents, similarity)
    dropped = texts.where(F.col("key") != F.col("class_key")).select(F.col("key").alias("dropped"))
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    one = documents.select(_text_key().alias("key"), F.col("doc_id").alias("id"), row.alias("document")).groupBy(
        "key").agg(F.min_by("document", F.coalesce("id", F.lit(2**63 - 1))).alias("document"))
    return one.join(dropped, F.col("key") == F.col("dropped"), "left_anti").select("document.*")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links.

    ``class_id`` is the smallest doc_id in the class.
    """
    documents, texts = similar_texts(table(spark, tables_dir, "documents"))
    named = texts.groupBy("class_key").agg(F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size"))
    classes = texts.join(named, "class_key").select("key", "class_id", "class_size", "links")
    return documents.join(classes, "key").select("doc_id", "class_id", "class_size", "links")
