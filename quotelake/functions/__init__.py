"""Column-level helpers: lenient parsing of feed text and message formatting.

Everything here returns a ``Column`` built from built-in Spark SQL functions,
so it stays inside whole-stage code generation.
"""

from quotelake.functions.formatting import format_event_time, pair_topic
from quotelake.functions.parsing import (
    sole_json_object,
    json_field_map,
    map_field,
    read_as,
    read_fields,
    to_float32,
    to_int32,
    to_utc_timestamp,
)

__all__ = [
    "format_event_time",
    "sole_json_object",
    "json_field_map",
    "map_field",
    "pair_topic",
    "read_as",
    "read_fields",
    "to_float32",
    "to_int32",
    "to_utc_timestamp",
]
