"""Domain constants, gathered in one frozen object.

Every operator takes a ``Policy`` so a deployment can change a rule (pack
suffix, bulk facility, timers, limits) without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Policy:
    # Suffix that marks a pack of loose units, e.g. "Rifle (Crate)".
    pack_suffix: str = " (Crate)"
    # The bulk production facility and the exact facility text that earns a
    # large batch there.
    bulk_facility: str = "MPF"
    large_batch_facilities: str = "Factory; MPF"
    large_batch: int = 9
    small_batch: int = 5
    # A trailing bulk batch is only worth running with at least this many runs.
    min_bulk_runs: int = 3
    # Cost in tenths of a run of the first k runs of one bulk batch, k = 0..9.
    # The k-th run costs 0.9, 0.8, 0.7, 0.6 and then 0.5 of a plain run.
    bulk_cost_prefix_tenths: tuple[int, ...] = (0, 9, 17, 24, 30, 35, 40, 45, 50, 55)
    plain_run_tenths: int = 10
    # Catalog category of raw inputs.
    raw_category: str = "Raw resources"
    # Timer of a site whose add names none: lifetime and the two warnings ahead of its end.
    default_ttl_minutes: int = 3000
    default_warn_seconds: int = 28_800
    default_urgent_seconds: int = 7200
    # Upload gate and location guard.
    max_upload_bytes: int = 50_000
    location_decimals: int = 4
    location_tolerance_steps: int = 10  # 0.001 expressed in units of 1e-4
    # Requirements planning.
    max_depth: int = 32
    # Reports.
    stale_after_hours: int = 24
    page_size: int = 20
    search_limit: int = 10
    search_terms: tuple[str, ...] = ("depot", "north", "1", "op")
    # Fields of a saved site record in its current version.
    site_record_fields: tuple[str, ...] = field(default=(
        "expiration_time", "name", "ingame_name", "warning_message_1",
        "warning_message_2", "timer_length_minutes", "warning_time_seconds",
        "second_warning_time_seconds", "access_code", "inventory", "region",
        "piletype", "x", "y", "last_inventory_update", "refreshed_by",
    ))


DEFAULT_POLICY = Policy()

# Reporting cut-off used when a job is not given one: the end of the recorded
# command period of the bundled sample tables.
DEFAULT_AS_OF = "2026-04-27 00:00:00"
