"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dedupe_commands(log: DataFrame) -> DataFrame:
    """One row per command_id: repeated deliveries repeat the whole row.

    ``dropDuplicates`` aggregates partially before its shuffle, so even a
    command delivered very many times collapses map-side.
    """
    return log.dropDuplicates(["command_id"])
