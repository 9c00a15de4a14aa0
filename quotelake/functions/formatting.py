"""Formatting of outgoing messages and archive lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times travel as text in this layout, read back by ``to_utc_timestamp``.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
# Separator of the two currency codes in an FX topic name.
PAIR_SEPARATOR = "_and_"


def format_event_time(ts: Column | str) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` text in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), EVENT_TIME_FORMAT)


def pair_topic(from_currency: Column | str, to_currency: Column | str) -> Column:
    """Topic name of a currency pair: ``<from>_and_<to>``."""
    f = F.col(from_currency) if isinstance(from_currency, str) else from_currency
    t = F.col(to_currency) if isinstance(to_currency, str) else to_currency
    return F.concat(f, F.lit(PAIR_SEPARATOR), t)
