"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from supplyplan.functions.joins import dedupe_commands
from supplyplan.schemas import COMMAND_LOGS, SOURCE_SCHEMAS


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazily read source tables of one folder.

    Command logs come back with repeated deliveries removed; the raw form is
    available through :meth:`raw`.
    """

    def __init__(self, spark: SparkSession, root: str,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._overrides = dict(overrides or {})
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return read_source(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            df = self.raw(name)
            if name in COMMAND_LOGS:
                df = dedupe_commands(df)
            self._cache[name] = df
        return self._cache[name]

    @cached_property
    def timers(self) -> DataFrame:
        # Rows equal in reminder_id are copies of one reminder.
        return self.raw("timers").dropDuplicates(["reminder_id"])
