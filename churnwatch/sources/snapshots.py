"""Published snapshots of features and predictions.

A refresh writes a complete new snapshot directory and only then appends one
row to the snapshot index. Readers resolve the latest indexed snapshot, so
they see either the previous snapshot or the complete new one, never a mix,
and the stored files cut the lineage of later jobs that read them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwatch.sources.store import ensure_table

INDEX_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType(), True),
    T.StructField("as_of", T.TimestampNTZType(), True),
    T.StructField("folder", T.StringType(), True),
])


class SnapshotStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.index_path = f"{self.path}/index"
        ensure_table(spark, self.index_path, INDEX_SCHEMA)

    def index(self) -> DataFrame:
        return self.spark.read.schema(INDEX_SCHEMA).parquet(self.index_path)

    def latest_id(self) -> int | None:
        row = self.index().agg(F.max("snapshot_id").alias("m")).first()
        return None if row is None else row["m"]

    def _folder(self, snapshot_id: int) -> str:
        """The folder that the index names for a published snapshot."""
        row = self.index().filter(F.col("snapshot_id") == snapshot_id).agg(
            F.min("folder").alias("folder")).first()
        if row["folder"] is None:
            raise LookupError(f"snapshot {snapshot_id} is not published under {self.path}")
        return row["folder"]

    def publish(self, tables: dict, as_of: dt.datetime, snapshot_id: int | None = None) -> int:
        """Write every table of the snapshot in order, then index it; returns its id.

        Each attempt writes to a folder of its own, which the index row names. A
        snapshot that is published already stays as it is.

        A table may be given as a function of a reader for the tables already
        written to this snapshot, so a later table can be derived from the
        stored form of an earlier one instead of recomputing it.
        """
        if snapshot_id is None:
            latest = self.latest_id()
            snapshot_id = 1 if latest is None else latest + 1
        elif not self.index().filter(F.col("snapshot_id") == snapshot_id).isEmpty():
            return snapshot_id
        folder = f"{self.path}/snapshot_id={snapshot_id}/{uuid.uuid4().hex}"

        def written(name: str) -> DataFrame:
            return self.spark.read.parquet(f"{folder}/{name}")

        for name, df in tables.items():
            frame = df(written) if callable(df) else df
            frame.write.parquet(f"{folder}/{name}")
        self.spark.createDataFrame([(snapshot_id, as_of, folder)], INDEX_SCHEMA) \
            .write.mode("append").parquet(self.index_path)
        return snapshot_id

    def read(self, name: str, snapshot_id: int | None = None) -> DataFrame:
        """A table of the given snapshot, or of the latest published one."""
        if snapshot_id is None:
            snapshot_id = self.latest_id()
            if snapshot_id is None:
                raise LookupError(f"no snapshot published under {self.path}")
        return self.spark.read.parquet(f"{self._folder(snapshot_id)}/{name}")
