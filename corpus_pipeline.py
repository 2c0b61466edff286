"""From raw documents to a shuffled training set.

Each stage takes the documents that the one before has kept, read back from
Parquet, and returns those that it keeps, with the same columns. The last adds
where each document lies in the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyplan.llm.decontamination import remove_contaminated
from supplyplan.llm.mixing import mix_documents
from supplyplan.llm.ngram_join import keep_one_of_each
from supplyplan.llm.quality import good_documents
from supplyplan.llm.sharding import shard_rows
from supplyplan.llm.storage import stored, table

SHARDS = 8


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its weight asks for; repeated documents are repeated rows."""
    return mix_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents into equal shards; adds shard and slot."""
    return shard_rows(docs, SHARDS, ["doc_id", "text"])


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
