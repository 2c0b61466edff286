"""Declared schemas of the source tables; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_I = T.IntegerType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "item_sheet": _struct(("item", _S), ("category", _S), ("units_per_pack", _I)),
    "recipe_sheet": _struct(("recipe_seq", _L), ("item", _S), ("facilities", _S),
                            ("ingredients", _S), ("output_qty", _I)),
    "facility_ranks": _struct(("facility", _S), ("priority", _I)),
    "map_regions": _struct(("region", _S), ("asset", _S), ("width", _I), ("height", _I)),
    "tenant_log": _struct(("command_id", _L), ("tenant_id", _L), ("ts", _TS),
                          ("actor_id", _L), ("access_role", _L), ("channel_id", _L),
                          ("ping_role", _L)),
    "site_log": _struct(("command_id", _L), ("tenant_id", _L), ("site_name", _S),
                        ("op", _S), ("ts", _TS), ("actor_id", _L), ("access_code", _S),
                        ("ttl_minutes", _I), ("warn_seconds", _I), ("urgent_seconds", _I)),
    "export_files": _struct(("command_id", _L), ("tenant_id", _L), ("site_name", _S),
                            ("ts", _TS), ("actor_id", _L), ("file_name", _S),
                            ("override_location", T.BooleanType()),
                            ("content", T.BinaryType())),
    "order_log": _struct(("command_id", _L), ("tenant_id", _L), ("order_name", _S),
                         ("op", _S), ("ts", _TS), ("actor_id", _L),
                         ("linked_sites", T.ArrayType(_S)), ("sheet_name", _S),
                         ("sheet", _S)),
    "member_roles": _struct(("tenant_id", _L), ("user_id", _L), ("role_id", _L)),
    "state_docs": _struct(("doc_id", _L), ("tenant_id", _L), ("doc_name", _S),
                          ("saved_at", _TS), ("body", _S)),
    "timers": _struct(("reminder_id", _L), ("user_id", _L), ("name", _S),
                      ("set_at", _TS), ("hours", _I), ("minutes", _I)),
}

# Command logs whose rows may be delivered more than once; a repeated
# command_id repeats the whole row.
COMMAND_LOGS = ("site_log", "export_files", "order_log")

INGREDIENTS_TYPE = T.ArrayType(
    T.StructType([T.StructField("qty", _L, True), T.StructField("ingredient", _S, True)]))
