"""Keyed tables with last-write-wins upserts: appended Parquet, resolved when read.

Each write is kept as it came, in a folder of its batch id, with the columns
that give its place in the write order.  Reading takes the last write per key.
A replayed, repeated or reordered batch therefore changes nothing, a write
costs its own size, and a stopped one leaves no rows behind.  Filters on key
columns reach the files.  To start afresh from a table that has grown long,
save what ``read`` returns and seed a new table with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.operators.decode import has_null
from quotelake.operators.latest import latest_per_key

BATCH = "batch"
# Batch id of the rows a table starts from.
SEED = -1


def write_batch_output(df: DataFrame, path: str, batch_id: int,
                       partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under ``batch=<id>``, replacing any earlier attempt."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH, *partition_by).parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


@dataclass
class KeyedTable:
    """A keyed table at ``path``, written by one stream or one series of numbered batches.

    ``keys`` is the primary key and ``order`` the write-order columns of
    ``schema``, most significant first.
    """

    path: str
    schema: StructType
    keys: tuple[str, ...]
    order: tuple[str, ...]

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add one batch; rows with a NULL key are left out (quarantine them first)."""
        keyed = rows.where(~has_null(self.keys)).select(*self.schema.names)
        write_batch_output(keyed.hint("rebalance", self.keys[0]).sortWithinPartitions(*self.keys),
                           self.path, batch_id)

    def seed(self, rows: DataFrame) -> None:
        """The rows that the table starts from, unless it was started before."""
        if not path_exists(rows.sparkSession, f"{self.path}/{BATCH}={SEED}"):
            self.append(rows, SEED)

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per key, of its last write; no rows where nothing has been written."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        writes = spark.read.schema(self.schema).parquet(self.path)
        values = [c for c in self.schema.names if c not in self.keys]
        return latest_per_key(writes, self.keys, list(self.order), values).select(*self.schema.names)
