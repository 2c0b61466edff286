"""Running state over ordered logs that stays parallel on hot keys.

Replaying a command log needs, for each row, something about the rows before
it in the same group (the latest add of a site, the anchor in force, ...).
A plain window partitioned by the group sends a whole group to one task, so a
site or tenant holding a large share of all rows would serialize the job.

``carry`` computes the same values as a running ``max`` over earlier rows, and a
``min`` over later ones, in two parallel phases:

1. a window per (group, chunk), where a chunk is a fixed range of the ordering
   key, so no window partition exceeds one chunk;
2. one summary row per (group, chunk), combined across chunks with a window
   over the (much smaller) summary table, and joined back on (group, chunk),
   which reuses the partitioning of phase 1.

Values to carry are columns whose maximum is the wanted state; to carry "the
latest record" wrap it in a struct whose first field is the ordering key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_COL = "_chunk"


def carry(df: DataFrame, keys: Sequence[str], order: Sequence[str],
          values: Mapping[str, Column], following: Mapping[str, Column] | None = None, *,
          include_current: bool = False, chunk_bits: int = 20) -> DataFrame:
    """Add one column per entry of ``values`` and ``following``.

    A column of ``values`` is the maximum of its expression over the earlier
    rows of the group in ``order`` (and the row itself with
    ``include_current``); one of ``following`` is the minimum over the later
    rows. ``order[0]`` must be a long key; it also defines the chunks. Both
    phases read ``df``, so a caller should pass a stored table.
    """
    keys, following = list(keys), dict(following or {})
    first, last = Window.unboundedPreceding, Window.unboundedFollowing
    within = Window.partitionBy(*keys, CHUNK_COL).orderBy(*order)
    across = Window.partitionBy(*keys).orderBy(CHUNK_COL)
    plans = [(name, value, F.max, F.greatest, within.rowsBetween(first, 0 if include_current else -1),
              across.rowsBetween(first, -1)) for name, value in values.items()]
    plans += [(name, value, F.min, F.least, within.rowsBetween(1, last), across.rowsBetween(1, last))
              for name, value in following.items()]

    staged = df.select("*", F.shiftright(F.col(order[0]), chunk_bits).alias(CHUNK_COL),
                       *[value.alias(f"_v_{name}") for name, value, *_ in plans])
    summary = staged.groupBy(*keys, CHUNK_COL).agg(
        *[best(f"_v_{name}").alias(f"_tot_{name}") for name, _, best, *_ in plans])
    carried = summary.select(*keys, CHUNK_COL, *[
        best(f"_tot_{name}").over(chunks).alias(f"_cr_{name}") for name, _, best, _, _, chunks in plans])
    near = staged.select("*", *[
        best(f"_v_{name}").over(rows).alias(f"_in_{name}") for name, _, best, _, rows, _ in plans])
    added = {name for name, *_ in plans}
    return near.join(carried, on=[*keys, CHUNK_COL], how="left").select(
        *[F.col(c) for c in df.columns if c not in added],
        *[combine(F.col(f"_in_{name}"), F.col(f"_cr_{name}")).alias(name)
          for name, _, _, combine, *_ in plans])
