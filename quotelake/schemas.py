"""Declared schemas: response bodies, message payloads and stored tables.

Bodies and payloads are always parsed with these schemas, never inferred.
"""

from pyspark.sql import types as T

# Field names of the quote service's responses and of the topic payloads.
INTRADAY_META = "Meta Data"
INTRADAY_MARKER = "3. Last Refreshed"
INTRADAY_SERIES = "Time Series (5min)"
INTRADAY_OPEN, INTRADAY_HIGH, INTRADAY_LOW = "1. open", "2. high", "3. low"
INTRADAY_CLOSE = "4. close"
INTRADAY_VOLUME = "5. volume"
FX_QUOTE = "Realtime Currency Exchange Rate"
FX_FROM_CODE = "1. From_Currency Code"
FX_TO_CODE = "3. To_Currency Code"
FX_RATE = "5. Exchange Rate"
FX_REFRESHED = "6. Last Refreshed"
# Top-level notice fields of quota and error responses, in reporting order.
NOTICE_FIELDS = ("Note", "Information", "Error Message")

# Keys of the stock and FX message payloads.
STOCK_TIME, STOCK_VALUE, STOCK_VOLUME = "Timestamp", "Value", "Volume"
FX_FROM, FX_TO, FX_EXCHANGE_RATE, FX_TIME = (
    "From Currency Code", "To Currency Code", "Exchange Rate", "Last Refreshed")
STOCK_PAYLOAD_KEYS = (STOCK_TIME, STOCK_VALUE, STOCK_VOLUME)
FX_PAYLOAD_KEYS = (FX_FROM, FX_TO, FX_EXCHANGE_RATE, FX_TIME)

# The fixed payload schemas the decoders read: each field is looked up by
# exact name and read as its declared type.
STOCK_PAYLOAD = T.StructType([
    T.StructField(STOCK_TIME, T.TimestampType()),
    T.StructField(STOCK_VALUE, T.FloatType()),
    T.StructField(STOCK_VOLUME, T.IntegerType()),
])
FX_PAYLOAD = T.StructType([
    T.StructField(FX_FROM, T.StringType()),
    T.StructField(FX_TO, T.StringType()),
    T.StructField(FX_EXCHANGE_RATE, T.FloatType()),
    T.StructField(FX_TIME, T.TimestampType()),
])

# Top level of any response, all fields as raw text so that no type mismatch
# can be mistaken for broken JSON.
RESPONSE_ENVELOPE = T.StructType(
    [T.StructField(name, T.StringType()) for name in NOTICE_FIELDS])

# The texts read from each bar of a series, by the name they get.
BAR_TEXTS = {"close": INTRADAY_CLOSE, "volume": INTRADAY_VOLUME}
CANDLE_TEXTS = {"open": INTRADAY_OPEN, "high": INTRADAY_HIGH, "low": INTRADAY_LOW, **BAR_TEXTS}


def intraday_body(texts: dict[str, str]) -> T.StructType:
    """An intraday response with these texts in each of its bars."""
    bar = T.StructType([T.StructField(field, T.StringType()) for field in texts.values()])
    return T.StructType([
        T.StructField(INTRADAY_META, T.StructType([T.StructField(INTRADAY_MARKER, T.StringType())])),
        T.StructField(INTRADAY_SERIES, T.MapType(T.StringType(), bar)),
    ])


FX_BODY = T.StructType([
    T.StructField(FX_QUOTE, T.StructType([
        T.StructField(FX_FROM_CODE, T.StringType()),
        T.StructField(FX_TO_CODE, T.StringType()),
        T.StructField(FX_RATE, T.StringType()),
        T.StructField(FX_REFRESHED, T.StringType()),
    ])),
])

PAYLOAD_MAP = T.MapType(T.StringType(), T.StringType())

# Topic log as read from a broker, or from files holding the same columns.
TOPIC_LOG = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

TOPIC_REGISTRY = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("from_currency", T.StringType()),
    T.StructField("to_currency", T.StringType()),
    T.StructField("bar_minutes", T.IntegerType()),
    T.StructField("partitions", T.IntegerType()),
    T.StructField("retention_hours", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

INTRADAY_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FX_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("from_currency", T.StringType()),
    T.StructField("to_currency", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

STOCKS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("value", T.FloatType()),
    T.StructField("volume", T.IntegerType()),
])

CURRENCIES = T.StructType([
    T.StructField("from_currency", T.StringType()),
    T.StructField("to_currency", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("exchange_rate", T.FloatType()),
])

CURRENCY_STATS = T.StructType([
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("from_currency", T.StringType()),
    T.StructField("to_currency", T.StringType()),
    T.StructField("max_exchange_rate", T.FloatType()),
    T.StructField("min_exchange_rate", T.FloatType()),
    T.StructField("change", T.FloatType()),
])

ARCHIVE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("line", T.StringType()),
])

STOCK_KEY = ("symbol", "time")
FX_KEY = ("from_currency", "to_currency", "time")
STATS_KEY = ("from_currency", "to_currency", "start_time", "end_time")
