"""Publishing job results as tables.

Each run writes into its own fresh folder under the output root (the session
setting ``supplyplan.output_dir``, else ``<checkpoint folder>/tables``), so a
rerun after a stop writes the same tables again next to the old ones and no
earlier output is ever overwritten or removed. Jobs whose tables belong together
name them in a manifest, written last: readers that start from ``latest_run`` see
all tables of a run or none.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.session import checkpoint_dir, matching_paths, write_new_file

MANIFEST = "manifest.json"


def _root(spark: SparkSession) -> str:
    root = spark.conf.get("supplyplan.output_dir", None) or f"{checkpoint_dir(spark).rstrip('/')}/tables"
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def publish_together(spark: SparkSession, folder: str, tables: dict[str, DataFrame],
                     by_tenant: tuple[str, ...] = ()) -> Callable[[str], DataFrame]:
    """Write several tables of a run, those in ``by_tenant`` partitioned, and then the manifest that names them.

    Returns a function that opens a table by its name. Opening lists all files, and a partitioned table has many.
    """
    for name, df in tables.items():
        _write(df, folder, name, ("tenant_id",) if name in by_tenant else ())
    write_new_file(spark, f"{folder}/{MANIFEST}", json.dumps(sorted(tables)))
    return lambda name: _read_back(tables[name], folder, name)


def latest_run(spark: SparkSession, job: str) -> str | None:
    """The folder of the job's newest run whose tables are all there."""
    done = max(matching_paths(spark, f"{_root(spark)}/{job}/*/{MANIFEST}"), default=None)
    return done and done.rpartition("/")[0]


def _write(df: DataFrame, folder: str, name: str, partition_by: tuple[str, ...]) -> None:
    # Rebalancing gathers the rows of a partition into few files and splits very large ones.
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    writer = rows.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{folder}/{name}")


def _read_back(df: DataFrame, folder: str, name: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}").select(*df.columns)


def publish(df: DataFrame, folder: str, name: str,
            partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet table ``name`` in ``folder`` and return it read
    back, with its columns in the original order."""
    _write(df, folder, name, partition_by)
    return _read_back(df, folder, name)


def publish_csv(df: DataFrame, folder: str, name: str, header: list[str]) -> DataFrame:
    """Write ``df`` as one CSV file with the given header (quotes doubled) and
    return its rows read back."""
    path = f"{folder}/{name}"
    options = {"header": True, "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.toDF(*header).coalesce(1).write.mode("errorifexists").options(**options).csv(path)
    back = df.sparkSession.read.options(**options).schema(df.toDF(*header).schema).csv(path)
    return back.toDF(*df.columns).select(*[F.col(c) for c in df.columns])
