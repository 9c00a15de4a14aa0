"""quotelake: market-data feed processing on Apache Spark.

Raw stock-bar and foreign-exchange (FX) quote responses become topic
messages; topic messages become typed bars and quotes; those feed keyed
last-write-wins tables, per-window rate statistics and a symbol-partitioned
line archive.  Every transform is a plain ``DataFrame -> DataFrame`` function
that works on batch and on Structured Streaming input alike.
"""

__version__ = "0.1.0"
