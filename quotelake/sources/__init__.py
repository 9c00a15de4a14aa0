"""Readers: the topic log and registry, raw poll responses, stored tables and the archive."""

from quotelake.sources.archive import read_archive
from quotelake.sources.polls import read_fx_polls, read_intraday_polls
from quotelake.sources.tables import read_table
from quotelake.sources.topics import TopicSource, read_topic_log, select_topics

__all__ = [
    "TopicSource",
    "read_archive",
    "read_fx_polls",
    "read_intraday_polls",
    "read_table",
    "read_topic_log",
    "select_topics",
]
