"""The event topic: subscribing (batch or stream) and publishing.

Production reads and writes a Kafka topic through Spark's Kafka connector:
one topic, unkeyed messages, gzip compression and acknowledgement by all
in-sync replicas. Where no broker is reachable, the same code runs against a
*file topic*: a folder of Parquet files with the Kafka source's columns
(``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``),
read with Spark's file stream source, which checkpoints the files it has
consumed exactly as the Kafka source checkpoints offsets.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.sources import schemas


@dataclass
class TopicConfig:
    """Where the topic lives and how to consume it.

    ``kind`` is ``"kafka"`` (``servers`` and ``topic`` required) or
    ``"files"`` (``path``: a Parquet file, folder or glob of the topic dump).
    ``starting_offsets`` is ``"latest"`` in production and ``"earliest"`` to
    replay history. ``max_per_trigger`` bounds a micro-batch (offsets for
    Kafka, files for a file topic) so its size does not grow with a backlog;
    ``min_partitions`` lets the Kafka source split offset ranges into at least
    that many tasks, so decoding uses the whole cluster without a shuffle.
    """
    kind: str = "files"
    path: str | None = None
    servers: str | None = None
    topic: str = "core.account-events"
    starting_offsets: str = "latest"
    max_per_trigger: int | None = None
    min_partitions: int | None = None
    extra: dict[str, str] = field(default_factory=dict)


def _kafka_reader(reader, cfg: TopicConfig):
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", cfg.servers)
              .option("subscribe", cfg.topic)
              .option("startingOffsets", cfg.starting_offsets)
              .option("failOnDataLoss", "true"))
    for key, value in cfg.extra.items():
        reader = reader.option(key, value)
    return reader


def _glob(path: str) -> str:
    """A file-source path that also accepts a single Parquet file.

    A stream refuses the plain path of a file but takes a pattern; this one
    matches exactly that name, and no sibling that starts with it.
    """
    if any(ch in path for ch in "*?["):
        return path
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, cfg: TopicConfig) -> DataFrame:
    """The topic as a stream of (key, value, topic, partition, offset, timestamp)."""
    if cfg.kind == "kafka":
        reader = _kafka_reader(spark.readStream, cfg)
        if cfg.max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(cfg.max_per_trigger))
        if cfg.min_partitions:
            reader = reader.option("minPartitions", str(cfg.min_partitions))
        return reader.load()
    reader = spark.readStream.schema(schemas.EVENT_MESSAGES)
    if cfg.max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(cfg.max_per_trigger))
    return reader.parquet(_glob(cfg.path))


def read_batch(spark: SparkSession, cfg: TopicConfig) -> DataFrame:
    """The topic's current contents as a batch DataFrame."""
    if cfg.kind == "kafka":
        return _kafka_reader(spark.read, cfg).option("endingOffsets", "latest").load()
    return spark.read.schema(schemas.EVENT_MESSAGES).parquet(cfg.path)


def publish(values: DataFrame, cfg: TopicConfig, value_col: str = "value") -> None:
    """Write message values as unkeyed, compressed messages acknowledged by all replicas.

    ``values`` holds the message bytes (or UTF-8 text) in ``value_col``.
    """
    payload = F.col(value_col).cast("binary")
    if cfg.kind == "kafka":
        writer = (values.select(F.lit(None).cast("binary").alias("key"), payload.alias("value"))
                  .write.format("kafka")
                  .option("kafka.bootstrap.servers", cfg.servers)
                  .option("topic", cfg.topic)
                  .option("kafka.compression.type", "gzip")
                  .option("kafka.acks", "all"))
        for key, value in cfg.extra.items():
            writer = writer.option(key, value)
        writer.save()
        return
    # A file topic: each write adds new files, so readers of the folder see
    # only complete appends; gzip mirrors the broker-side compression.
    rows = values.select(
        F.lit(None).cast("binary").alias("key"), payload.alias("value"),
        F.lit(cfg.topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"))
    rows.write.mode("append").option("compression", "gzip").parquet(cfg.path)
