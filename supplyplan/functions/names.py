"""Item name expressions: packs and their loose names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supplyplan.policy import Policy


def _suffix_regex(policy: Policy) -> str:
    escaped = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch
                      for ch in policy.pack_suffix)
    return escaped + r"\z"


def is_pack(item: Column, policy: Policy) -> Column:
    return item.endswith(policy.pack_suffix)


def loose_name(item: Column, policy: Policy) -> Column:
    """The name with one trailing pack suffix removed, otherwise unchanged."""
    return F.regexp_replace(item, _suffix_regex(policy), "")


def trim_all(col: Column) -> Column:
    """Strip leading and trailing whitespace of any kind (Spark's trim only
    strips spaces)."""
    return F.regexp_replace(col, r"^\s+|\s+\z", "")
