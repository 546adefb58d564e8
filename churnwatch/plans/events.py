"""Event-topic jobs: decoding, routing, parsing, encoding and publishing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.operators import events, quality
from churnwatch.plans.common import tables
from churnwatch.session import workspace
from churnwatch.sources.tables import read_event_messages, table_path
from churnwatch.sources.topic import TopicConfig, publish, read_batch
from churnwatch.streaming.ingest import spread


def decoded_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages; a topic dump in few files is spread over the cores first."""
    return events.decode(spread(read_event_messages(spark, root)))


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    """Per message: event type, payload JSON text and reject reason."""
    return decoded_messages(spark, root).select("offset", "partition", "event_type", "payload",
                                                "reason")


def route_events(spark: SparkSession, root: str) -> DataFrame:
    """Messages per route, all four routes present."""
    decoded = decoded_messages(spark, root)
    counts = decoded.groupBy(events.route_of().alias("route")).agg(
        F.count(F.lit(1)).alias("messages"))
    names = [*events.ROUTES.values(), events.UNROUTED]
    routes = spark.createDataFrame([(n,) for n in names], "route string")
    return routes.join(counts, "route", "left").select(
        "route", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"))


def parse_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows from transaction messages."""
    return events.parse_transactions(decoded_messages(spark, root))


def parse_logs(spark: SparkSession, root: str) -> DataFrame:
    """App-log rows from log messages."""
    return events.parse_logs(decoded_messages(spark, root))


def parse_users(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows from sign-up messages."""
    return events.parse_users(decoded_messages(spark, root))


def contract_check(spark: SparkSession, root: str,
                   table: str = "fact_transaction_ledger") -> DataFrame:
    """Parsed transaction rows marked valid or not by the ledger's row contract."""
    return quality.check_rows(parse_transactions(spark, root), table)


def encode_events(spark: SparkSession, root: str) -> DataFrame:
    """App-log rows wrapped in the LOG event envelope."""
    return events.encode(tables(spark, root).logs, "LOG", keep=["log_id"])


def encoded_tables(spark: SparkSession, root: str) -> DataFrame:
    """Ledger, log and customer rows as (event_type, value) envelopes."""
    t = tables(spark, root)
    parts = [events.encode(t.ledger, "TXN").select(F.lit("TXN").alias("event_type"), "value"),
             events.encode(t.logs, "LOG").select(F.lit("LOG").alias("event_type"), "value"),
             events.encode(t.customers, "USER").select(F.lit("USER").alias("event_type"), "value")]
    return reduce(DataFrame.unionByName, parts)


def event_publish(spark: SparkSession, root: str, topic: TopicConfig | None = None) -> DataFrame:
    """Publish ledger, log and customer rows to a topic; returns what the topic holds.

    Without a configured topic the messages go to a new file topic in the
    session's checkpoint area.
    """
    topic = topic or TopicConfig(kind="files", path=workspace(spark, "published-topic"))
    publish(encoded_tables(spark, root), topic)
    stored = read_batch(spark, topic)
    text = F.col("value").cast("string")
    return stored.select(F.get_json_object(text, "$.event_type").alias("event_type"),
                         text.alias("value"))


def event_sink(spark: SparkSession, root: str, topic: TopicConfig | None = None) -> DataFrame:
    """Mirror the stored topic's message values to a second topic and read them back."""
    topic = topic or TopicConfig(kind="files", path=workspace(spark, "mirror-topic"))
    source = read_event_messages(spark, root).filter(F.col("value").isNotNull()).select("value")
    publish(source, topic)
    return read_batch(spark, topic).select("value")


def event_topic(root: str) -> TopicConfig:
    """The stored topic dump under ``root``, replayed from the earliest message."""
    return TopicConfig(kind="files", path=table_path(root, "event_messages"),
                       starting_offsets="earliest")
