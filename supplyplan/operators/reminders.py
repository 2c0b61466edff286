"""Personal reminders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.functions.times import utc, utc_seconds_text, utc_text
from supplyplan.session import path_exists


def due_at(set_at: Column, hours: Column, minutes: Column) -> Column:
    """``set_at + hours + minutes``, taken literally (negative hours and
    minutes above 59 included)."""
    return set_at + F.make_dt_interval(hours=hours, mins=minutes)


def due_reminders(timers: DataFrame, as_of: str) -> DataFrame:
    """Reminders due at ``as_of``, one row per reminder."""
    return timers.select("reminder_id", "user_id", "name",
                         due_at(F.col("set_at"), F.col("hours"), F.col("minutes")).alias("due_at")) \
        .where(F.col("due_at") <= utc(as_of))


REMINDER_FILE = "user_id long, name string, due_at string"


def save_reminders(timers: DataFrame, path: str) -> None:
    """Write the shared reminder file, earliest due time first: user, name and
    due time (UTC, whole seconds) as JSON lines, which keep names exactly."""
    due = due_at(F.col("set_at"), F.col("hours"), F.col("minutes"))
    timers.select("user_id", "name", utc_seconds_text(due).alias("due_at")).orderBy("due_at").write.json(path)


def load_reminders(spark: SparkSession, path: str, as_of: str) -> DataFrame:
    """The saved reminders and whether they fell due by ``as_of``. A missing
    file holds none."""
    if path_exists(spark, path):
        saved = spark.read.schema(REMINDER_FILE).json(path)
    else:
        saved = spark.createDataFrame([], REMINDER_FILE)
    return saved.select("user_id", "name", utc_text(F.col("due_at")).alias("due_at")) \
        .withColumn("overdue", F.coalesce(F.col("due_at") <= utc(as_of), F.lit(False)))


# Reference SQL (DuckDB) for the due reminders at the default cut-off; tests
# compare the job with it.
DUE_REMINDERS_SQL = """
SELECT reminder_id, user_id, name, due_at FROM (
    SELECT DISTINCT reminder_id, user_id, name,
           set_at + hours * INTERVAL 1 HOUR + minutes * INTERVAL 1 MINUTE AS due_at
    FROM timers)
WHERE due_at <= TIMESTAMPTZ '2026-04-27 00:00:00+00'
"""
