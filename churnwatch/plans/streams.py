"""Streaming jobs run to completion over the stored topic and ledger.

Each job starts its stream with ``availableNow`` (consume what is there,
then stop) against a new checkpoint and returns what the sink holds. Started
again from the same checkpoint, a job consumes only what arrived since; in
production the same queries run with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwatch.plans.events import event_topic
from churnwatch.session import workspace
from churnwatch.sources import schemas
from churnwatch.sources.topic import read_stream
from churnwatch.streaming.change_feed import ledger_changes, start_retention_trigger
from churnwatch.streaming.ingest import IngestTables, ingest_totals, start_ingest, target_rows


def _run(start) -> None:
    query = start()
    query.awaitTermination()


def event_source(spark: SparkSession, root: str) -> DataFrame:
    """Every message of the topic once: offset, partition, arrival time, raw bytes."""
    folder = workspace(spark, "event-source")
    sink, checkpoint = f"{folder}/messages", f"{folder}/checkpoint"

    def start():
        stream = read_stream(spark, event_topic(root)).select(
            "offset", "partition", "timestamp", "value")
        return (stream.writeStream.format("parquet").option("path", sink)
                .option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())

    _run(start)
    return spark.read.schema(schemas.EVENT_MESSAGES).parquet(sink).select(
        "offset", "partition", "timestamp", "value")


def _ingested(spark: SparkSession, root: str) -> IngestTables:
    folder = workspace(spark, "ingest")
    tables = IngestTables(f"{folder}/tables")
    checkpoint = f"{folder}/checkpoint"
    _run(lambda: start_ingest(spark, event_topic(root), tables, checkpoint, available_now=True))
    return tables


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed per target after consuming the whole topic."""
    return target_rows(spark, _ingested(spark, root))


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows per route and rejected messages over the whole stream."""
    return ingest_totals(spark, _ingested(spark, root))


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine: messages that did not land, with stage, reason and bytes."""
    return _ingested(spark, root).read(spark, "rejects")


def ledger_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows appended since the last read of a new checkpoint."""
    folder = workspace(spark, "ledger-feed")
    sink, checkpoint = f"{folder}/rows", f"{folder}/checkpoint"

    def start():
        return (ledger_changes(spark, root).writeStream.format("parquet")
                .option("path", sink).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())

    _run(start)
    return spark.read.schema(schemas.LEDGER).parquet(sink)


def triggered_retention(spark: SparkSession, root: str) -> DataFrame:
    """Interventions logged by retention runs fired by new ledger rows."""
    folder = workspace(spark, "triggered-retention")
    store = None

    def start():
        nonlocal store
        query, store = start_retention_trigger(spark, root, folder)
        return query

    _run(start)
    return store.appended()
