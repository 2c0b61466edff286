"""Session helpers: a tuned local session and the checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "supplyplan") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("SUPPLYPLAN_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def on_one_machine(spark: SparkSession) -> bool:
    """Whether all tasks run in the driver's own process. Those of ``local-cluster``
    do not: its executors work in folders of their own."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Uses the folder the cluster names in ``spark.checkpoint.dir``. Only a local
    session without one gets a fresh private folder; on a cluster a missing
    setting is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        configured = tempfile.mkdtemp(prefix="supplyplan-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which stateful processors need."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a pattern such as ``root/*/_SUCCESS``."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [found.getPath().toString() for found in store.globStatus(place) or []]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` as Parquet in the shared checkpoint folder and return it read back, without lineage.

    It is computed once, into as many files as its rows are worth. Later steps read
    only the columns that they need and know the table's size when they are planned.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_new_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole; fails if ``path`` exists already."""
    jvm = spark.sparkContext._jvm
    final = jvm.org.apache.hadoop.fs.Path(path)
    part = jvm.org.apache.hadoop.fs.Path(final.getParent(), f".{uuid.uuid4().hex}")
    store = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = store.create(part, False)
    out.write(bytearray(text.encode()))
    out.close()
    if store.exists(final) or not store.rename(part, final):
        raise FileExistsError(path)
