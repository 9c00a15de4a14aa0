"""Structured Streaming forms of the feed's jobs.

The stream transforms are the batch operators themselves; this package adds
the stateful parts (event-time watermarks, per-symbol freshness state,
per-topic publish counters) and exactly-once sinks keyed by batch id.
Every query needs a checkpoint folder and resumes from it after a stop.
"""
