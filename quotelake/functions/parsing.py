"""Lenient parsing of the text a feed sends: JSON objects, numbers and times.

Bad input never raises: an unreadable value becomes NULL, as the feed's
consumers expect.  Casts use ``try_cast`` behind a strict pattern, because a
bare ``try_cast`` accepts forms the feed never means as data (``"NaN"``,
``"2026"``, ``"2026-3-1"``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.schemas import PAYLOAD_MAP

# An ISO-8601 date, optionally followed by a space- or T-separated time with
# optional seconds and fraction, and an optional Z or numeric offset.
ISO_DATE_TIME = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?\z"
)
# A decimal number as JSON or plain text writes it: sign, digits, optional
# fraction and exponent.  No NaN, Infinity, hex or thousands separators.
DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# A whole number without fraction or exponent.
WHOLE_NUMBER = r"^[+-]?\d+\z"

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sole_json_object(text: Column | str, schema: T.MapType | T.StructType) -> Column:
    """``text`` read by ``schema`` when it is exactly one JSON object, else NULL.

    White space may surround the object.  Truncated bodies, HTML pages, broken
    encodings, single quotes, NaN and text after the object are refused.  The
    text is read as the first of two array elements; the second holds its hash.
    Text that ends the array early or adds elements keeps the hash from being
    read in that place.  A struct ``schema`` must begin with a string field.
    """
    t = _col(text)
    check = F.xxhash64(t).cast("string")
    name = schema.fieldNames()[0] if isinstance(schema, T.StructType) else "check"
    pair = F.concat(F.lit("["), t, F.lit(f',{{"{name}":"'), check, F.lit('"}]'))
    read = F.from_json(pair, T.ArrayType(schema), STRICT_JSON)
    # Filtering names the parsed array, which keeps it from being parsed once per use.
    whole = F.filter(F.array(read), lambda found: (F.size(found) == 2) & (F.get(found, F.lit(1))[name] == check))
    return F.when(F.is_valid_utf8(t), F.get(F.get(whole, F.lit(0)), F.lit(0)))


def json_field_map(text: Column | str) -> Column:
    """Top-level fields of a JSON object as ``map<string,string>``.

    Strings lose their quotes, numbers and nested values keep their JSON text
    and JSON null becomes NULL.  NULL when the text is not one complete JSON
    object.
    """
    return sole_json_object(text, PAYLOAD_MAP)


def map_field(fields: Column | str, key: str) -> Column:
    """Value of ``key`` in a string map, exact case, NULL when absent."""
    return F.try_element_at(_col(fields), F.lit(key))


def to_utc_timestamp(text: Column | str) -> Column:
    """Read an ISO-8601 date or date-time as a UTC timestamp, else NULL.

    A date alone is midnight.  Text without a zone is taken as UTC whatever
    the session time zone, by appending ``Z`` before the cast.
    """
    t = _col(text)
    minutes_only = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(Z|[+-]\d{2}:?\d{2})?\z"
    with_seconds = F.regexp_replace(t, minutes_only, "$1:00$2")
    has_time = F.substring(t, 11, 1).isin("T", " ")
    has_zone = t.rlike(r"(Z|[+-]\d{2}:?\d{2})\z")
    full = F.when(has_time, with_seconds).otherwise(F.concat(t, F.lit(" 00:00:00")))
    zoned = F.when(has_zone, full).otherwise(F.concat(full, F.lit("Z")))
    return F.when(t.rlike(ISO_DATE_TIME), zoned.try_cast("timestamp"))


def to_float32(text: Column | str) -> Column:
    """Decimal text as a 32-bit float, else NULL; numbers beyond its range give NULL."""
    t = _col(text)
    number = t.try_cast("float")
    return F.when(t.rlike(DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def to_int32(text: Column | str) -> Column:
    """Whole-number text within the 32-bit range as an int, else NULL.

    A fraction (even ``.0``), an exponent or an out-of-range value gives NULL.
    """
    t = _col(text)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("int"))


def read_as(text: Column | str, data_type: T.DataType) -> Column:
    """Read field text as ``data_type`` with the lenient reader of that type.

    Strings stay as sent; timestamps, 32-bit floats and 32-bit integers use
    ``to_utc_timestamp``, ``to_float32`` and ``to_int32``.
    """
    t = _col(text)
    if isinstance(data_type, T.StringType):
        return t
    if isinstance(data_type, T.TimestampType):
        return to_utc_timestamp(t)
    if isinstance(data_type, T.FloatType):
        return to_float32(t)
    if isinstance(data_type, T.IntegerType):
        return to_int32(t)
    raise TypeError(f"no lenient reader for {data_type.simpleString()}")


def read_fields(fields: Column | str, schema: T.StructType) -> dict[str, Column]:
    """Each field of ``schema`` from a string map, by exact name, read as its type."""
    m = _col(fields)
    return {f.name: read_as(map_field(m, f.name), f.dataType) for f in schema.fields}
