"""Column expressions for uploaded text: decoding, lines and CSV fields.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "﻿"

# One CSV field: either quoted with doubled quotes inside, or unquoted text
# without commas that does not start with a quote.
_FIELD = r'("(?:[^"]|"")*+"|(?!")[^,]*+)'
# A field followed by an optional ",rest"; group 1 is the raw field and
# group 2 the rest including its leading comma.
FIELD_THEN_REST = "(?s)^" + _FIELD + r"(,.*)?\z"

# ``\z`` is the very end; ``$`` would also match before a last line end.
INTEGER = r"^-?[0-9]+\z"
DIGITS = r"^[0-9]+\z"


def utf8_text(content: Column) -> Column:
    """Binary content as text, with one leading byte-order mark removed."""
    text = content.cast("string")
    return F.when(text.startswith(BOM), F.substring(text, 2, 1 << 30)).otherwise(text)


def first_line(text: Column) -> Column:
    """The first line of ``text`` without a trailing carriage return."""
    return F.regexp_replace(F.substring_index(text, "\n", 1), r"\r\z", "")


def explode_lines(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """One row per line of ``text_col``: ``line_no`` from 1 and the ``line``
    with all carriage returns removed."""
    return df.select(*keep, F.posexplode(F.split(F.col(text_col), "\n")).alias("_pos", "_raw")) \
        .select(*keep, (F.col("_pos") + 1).alias("line_no"),
                F.replace("_raw", F.lit("\r"), F.lit("")).alias("line"))


def is_blank(line: Column) -> Column:
    # Most lines have a comma, which is quicker to see than a pattern.
    return ~line.contains(",") & line.rlike(r"^\s*$")


def unquote(raw: Column) -> Column:
    """The value of one raw CSV field."""
    inner = F.regexp_extract(raw, r'(?s)^"(.*)"\z', 1)
    return F.when(raw.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(raw)


def csv_pair(line: Column) -> Column:
    """Split a CSV line into its first two fields.

    Returns a struct: ``ok`` (the line is well-formed CSV), ``item`` (first
    field), ``amount`` (second field, null when the line has only one),
    ``extra`` (the line has more than two fields).
    """
    rest = F.substring(F.regexp_extract(line, FIELD_THEN_REST, 2), 2, 1 << 30)
    has_rest = F.regexp_extract(line, FIELD_THEN_REST, 2) != ""
    second_raw = F.regexp_extract(rest, FIELD_THEN_REST, 1)
    extra = F.regexp_extract(rest, FIELD_THEN_REST, 2) != ""
    ok = line.rlike(FIELD_THEN_REST) & (~has_rest | rest.rlike(FIELD_THEN_REST))

    quoted = F.struct(
        ok.alias("ok"),
        unquote(F.regexp_extract(line, FIELD_THEN_REST, 1)).alias("item"),
        F.when(has_rest, unquote(second_raw)).alias("amount"),
        (has_rest & extra).alias("extra"))
    # Without quotes every comma parts two fields. Most lines are such, and patterns take many times as long.
    first_two = F.substring_index(line, ",", 2)
    plain = F.struct(
        line.isNotNull().alias("ok"),
        F.substring_index(line, ",", 1).alias("item"),
        F.when(line.contains(","), F.substring_index(first_two, ",", -1)).alias("amount"),
        (first_two != line).alias("extra"))
    # One choice for all fields, so that a line is split once however many of them are read.
    return F.when(line.contains('"'), quoted).otherwise(plain)


def split_pairs(lines: DataFrame) -> DataFrame:
    """``lines`` with ``pair``, the :func:`csv_pair` of each ``line``.

    Generated rows are computed once. As a plain column the splitting would be
    repeated wherever a later condition or column reads one of its fields.
    """
    return lines.withColumn("pair", F.explode(F.array(csv_pair(F.col("line")))))
