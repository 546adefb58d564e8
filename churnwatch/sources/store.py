"""Stored tables that jobs append to: the intervention log and snapshots.

Parquet has no multi-file transaction. A landed batch therefore has a directory
of its own (``batch_id=N``), written with dynamic partition overwrite: replaying
the batch replaces its own earlier output instead of adding rows. A retention run
marks its rows with the attempt that wrote them, and a small completion table,
written after the data, names the attempt that counts. Rows of an attempt that
died are never read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwatch.functions.timewin import ts_literal
from churnwatch.sources import schemas

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType(), True),
    T.StructField("appended", T.LongType(), True),
    T.StructField("as_of", T.TimestampNTZType(), True),
    T.StructField("attempt", T.StringType(), True),
    T.StructField("cause", T.StringType(), True),
])


def write_partition(df: DataFrame, path: str, key: str, value: int,
                    within: tuple[str, str] | None = None) -> None:
    """Replace exactly one ``key=value`` directory below ``path`` with ``df``.

    ``within`` names an outer directory (column, value) that holds it, so that
    writers that number alike do not replace each other's output.
    """
    outer = [within[0]] if within else []
    rows = df.withColumn(within[0], F.lit(within[1])) if within else df
    (rows.withColumn(key, F.lit(value).cast("long"))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*outer, key)
         .parquet(path))


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: str | list[str] | None = None) -> None:
    """Create an empty table at ``path`` if there is none, so readers find one.

    An existing table is only looked up, never written to.
    """
    try:
        spark.read.schema(schema).parquet(path)
        return
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    writer = spark.createDataFrame([], schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str)
                                      else partition_by))
    writer.parquet(path)


class InterventionStore:
    """The intervention log: a read-only base table plus appended runs.

    ``base`` is the log as it was loaded; runs appended by this library live
    under ``<path>/log/run_id=N`` and their completion under ``<path>/runs``.
    Only completed runs are part of the log.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base
        self.log_path = f"{self.path}/log"
        self.runs_path = f"{self.path}/runs"
        appended = T.StructType(list(schemas.INTERVENTIONS.fields)
                                + [T.StructField("attempt", T.StringType(), True),
                                   T.StructField("run_id", T.LongType(), True)])
        self.appended_schema = appended
        ensure_table(spark, self.runs_path, RUNS_SCHEMA)
        ensure_table(spark, self.log_path, appended, partition_by="run_id")

    def _finished(self) -> DataFrame:
        """Rows of all completed runs, as written by the attempt that completed them."""
        rows = self.spark.read.schema(self.appended_schema).parquet(self.log_path)
        return rows.join(self.runs().select("run_id", "attempt"), ["run_id", "attempt"], "left_semi")

    def appended(self, since: int = 0) -> DataFrame:
        """Rows of completed runs whose id is at least ``since``."""
        return self._finished().filter(F.col("run_id") >= since).select(
            *schemas.INTERVENTIONS.fieldNames())

    def read(self) -> DataFrame:
        """Every intervention row: the base table and all completed runs."""
        if self.base is None:
            return self.appended()
        return self.base.select(*schemas.INTERVENTIONS.fieldNames()).unionByName(self.appended())

    def runs(self) -> DataFrame:
        return self.spark.read.schema(RUNS_SCHEMA).parquet(self.runs_path)

    def completed(self, run_id: int) -> bool:
        return not self.runs().filter(F.col("run_id") == run_id).isEmpty()

    def answered(self, cause: str) -> bool:
        """Whether a run completed for ``cause``, the event that asked for it."""
        return not self.runs().filter(F.col("cause") == cause).isEmpty()

    def next_run(self) -> int:
        """The smallest id above those of all completed runs."""
        return (self.runs().agg(F.max("run_id").alias("last")).first()["last"] or 0) + 1

    def run_rows(self, run_id: int) -> DataFrame:
        return self._finished().filter(F.col("run_id") == run_id).select(
            *schemas.INTERVENTIONS.fieldNames())

    def append_run(self, rows: DataFrame, run_id: int, as_of: dt.datetime,
                   cause: str | None = None) -> int:
        """Write one run's rows, then record the run as complete; returns the row count.

        Only the run's own folder is touched, so a run costs the same however
        many the log holds.
        """
        attempt = uuid.uuid4().hex
        counter = Observation(f"run_{run_id}_{attempt}")
        (rows.select(*schemas.INTERVENTIONS.fieldNames(), F.lit(attempt).alias("attempt"))
             .observe(counter, F.count(F.lit(1)).alias("n"))
             .write.mode("append").parquet(f"{self.log_path}/run_id={run_id}"))
        appended = counter.get["n"]
        record = [run_id, appended, ts_literal(as_of), attempt, cause]
        self.spark.range(1, numPartitions=1).select(*[
            F.lit(value).cast(f.dataType).alias(f.name) for value, f in zip(record, RUNS_SCHEMA.fields)
        ]).write.mode("append").parquet(self.runs_path)
        return appended
