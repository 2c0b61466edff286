"""Reading corpus tables and keeping intermediate ones where every executor sees them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from supplyplan.session import checkpoint_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of a tables folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


#: Lets go of a finished job's shuffled rows at once, instead of when Java's memory is next tidied.
_TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, computed once and kept as Parquet beside the session's checkpoints.

    Later plans start from a short scan of known size, and losing an executor
    costs a second read of a shared file. Each call writes a new folder. What was
    shuffled for it is of no more use then and leaves the disks.
    """
    spark = rows.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(_TIDY)
    spark.conf.set(_TIDY, True)
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_TIDY, before)
    return spark.read.schema(rows.schema).parquet(path)
