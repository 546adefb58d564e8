"""Continuous ingest of the event topic into the ledger, log and customer tables.

Each micro-batch is decoded, routed by type, parsed into table rows and
checked against the table contracts. Valid rows land in their table, every
other message lands in the rejects table with its offset, raw bytes, stage
and reason, and a per-batch count per route goes to a monitoring table.

Every write replaces exactly the directory of its stream and batch
(``stream=ID/batch_id=N``), so streams never touch each other's rows, and
the streaming checkpoint commits the batch only after ``foreachBatch``
returns, so a batch replayed after a failure rewrites the same rows instead
of adding them, and a restart neither loses nor repeats a message. The map
from message to rows is row-local; the only shuffle is the optional spread of
a batch that arrives in fewer partitions than there are cores.
"""

from __future__ import annotations

from concurrent.futures import Future
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnwatch.operators import events, quality
from churnwatch.sources import schemas
from churnwatch.sources.bank import BankStore
from churnwatch.sources.store import ensure_table, write_partition
from churnwatch.sources.topic import TopicConfig, read_stream

REJECTS_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("stage", T.StringType(), True),
    T.StructField("reason", T.StringType(), True),
    T.StructField("value", T.BinaryType(), True),
])

COUNTS_SCHEMA = T.StructType([
    T.StructField("event_type", T.StringType(), True),
    T.StructField("n", T.LongType(), True),
])

REJECT = "REJECT"
TARGETS = ["fact_transaction_ledger", "app_activity_logs", "dim_customers", "rejects"]


@dataclass
class IngestTables:
    """Folders of the landed tables below one root."""
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @staticmethod
    def stored_schema(name: str) -> T.StructType:
        if name == "rejects":
            schema = REJECTS_SCHEMA
        elif name == "counts":
            schema = COUNTS_SCHEMA
        else:
            schema = schemas.BASE_TABLES[name]
        return T.StructType(list(schema.fields) + [T.StructField("stream", T.StringType(), True),
                                                   T.StructField("batch_id", T.LongType(), True)])

    def ensure(self, spark: SparkSession) -> None:
        """Create every landed table (empty) so readers never meet a missing path."""
        for name in [*TARGETS, "counts"]:
            ensure_table(spark, self.path(name), self.stored_schema(name),
                         partition_by=["stream", "batch_id"])

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """A landed table without the columns that place a row in its batch."""
        return spark.read.schema(self.stored_schema(name)).parquet(self.path(name)).drop(
            "stream", "batch_id")

    def write(self, rows: DataFrame, name: str, stream: str, batch_id: int) -> None:
        """Land the rows of one batch, replacing what the same batch landed before."""
        write_partition(rows, self.path(name), "batch_id", batch_id, ("stream", stream))


class SharedTables(IngestTables):
    """Lands rows in the tables of a shared store; rejects and counts lie beside them."""

    def __init__(self, store: BankStore):
        super().__init__(f"{store.root}/ingest")
        self.store = store

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return self.store.read(name) if name in schemas.BASE_TABLES else super().read(spark, name)

    def write(self, rows: DataFrame, name: str, stream: str, batch_id: int) -> None:
        if name in schemas.BASE_TABLES:
            self.store.write(rows, name, f"{stream}-{batch_id}")
        else:
            super().write(rows, name, stream, batch_id)


ROUTE_COLUMNS = {"TXN": "txn", "LOG": "log", "USER": "usr"}


def spread(batch: DataFrame) -> DataFrame:
    """Spread a batch that arrives in fewer partitions than the cluster has cores.

    Decoding is CPU-bound and row-local; a topic dump stored as one file, or
    a topic with few partitions, would otherwise be decoded by a handful of
    tasks. A Kafka source should rather set ``minPartitions``, which splits
    offset ranges without a shuffle.
    """
    cores = batch.sparkSession.sparkContext.defaultParallelism
    return batch.repartition(cores) if batch.rdd.getNumPartitions() < cores else batch


def classify_messages(batch: DataFrame) -> DataFrame:
    """One projection: decode, parse the matching shape, check its contract.

    Output per message: offset, partition, value, arrival time, the parsed row of its route
    in ``txn``, ``log`` or ``usr`` (NULL for the others), ``target`` (the table
    it lands in, or 'rejects'), and ``stage`` and ``reason`` for rejects.
    """
    with_v = batch.select("offset", "partition", "timestamp", "value",
                          events.message_variant(F.col("value")).alias("__m"))
    event_type, payload_v, _, reason = events.envelope_parts(F.col("__m"))
    decoded = with_v.select("offset", "partition", "value", events.arrival_time().alias("arrived_at"),
                            event_type.alias("event_type"), reason.alias("decode_reason"),
                            payload_v.alias("__p"))
    p = F.col("__p")
    shapes = {"TXN": F.struct(*events.ledger_columns(p)),
              "LOG": F.struct(*events.log_columns(p)),
              "USER": F.struct(*events.user_columns(p, F.col("arrived_at")))}
    clean = F.col("decode_reason").isNull()
    parsed = decoded.select(
        "offset", "partition", "value", "arrived_at", "event_type", "decode_reason",
        *[F.when(clean & (F.col("event_type") == etype), shape).alias(ROUTE_COLUMNS[etype])
          for etype, shape in shapes.items()])
    check = F.lit(None).cast("string")
    target = F.lit("rejects")
    for etype, table in events.ROUTES.items():
        col = ROUTE_COLUMNS[etype]
        failure = quality.first_failure(table, schemas.BASE_TABLES[table].fieldNames(), f"{col}.")
        is_route = F.col(col).isNotNull()
        check = F.when(is_route, failure).otherwise(check)
        target = F.when(is_route & failure.isNull(), F.lit(table)).otherwise(target)
    return parsed.select(
        "offset", "partition", "value", "arrived_at", "txn", "log", "usr", target.alias("target"),
        F.when(F.col("decode_reason").isNotNull(), F.lit("decode"))
         .when(check.isNotNull(), F.lit("check")).alias("stage"),
        F.coalesce("decode_reason", check).alias("reason"))


def land_batch(batch: DataFrame, batch_id: int, tables: IngestTables,
               stream: str = "batch") -> dict[str, int]:
    """Decode, route, parse, check and land one batch; returns rows per target.

    The classified batch is cached once because four writes (three tables
    and the rejects) and one count read it; each write replaces only what this
    batch of this stream wrote before.
    """
    spark = batch.sparkSession
    classified = classify_messages(spread(batch)).persist()
    try:
        counts = {r["target"]: r["n"] for r in
                  classified.groupBy("target").agg(F.count(F.lit(1)).alias("n")).collect()}
        landed = {name: int(counts.get(name, 0)) for name in TARGETS}
        for etype, table in events.ROUTES.items():
            rows = classified.filter(F.col("target") == table).select(f"{ROUTE_COLUMNS[etype]}.*")
            tables.write(rows, table, stream, batch_id)
        rejects = classified.filter(F.col("target") == "rejects").select(
            "offset", "partition", "stage", "reason", "value")
        tables.write(rejects, "rejects", stream, batch_id)
        per_route = [(etype, landed[table]) for etype, table in events.ROUTES.items()]
        per_route.append((REJECT, landed["rejects"]))
        tables.write(spark.createDataFrame(per_route, COUNTS_SCHEMA), "counts", stream, batch_id)
        return landed
    finally:
        classified.unpersist()


def start_ingest(spark: SparkSession, topic: TopicConfig, tables: IngestTables,
                 checkpoint: str, available_now: bool = False,
                 processing_time: str = "5 seconds") -> StreamingQuery:
    """Start the ingest stream; ``available_now`` drains what is there and stops.

    The checkpoint keeps the stream's id: a restart goes on under the same one,
    while a new checkpoint starts a new stream beside what has landed.
    """
    tables.ensure(spark)
    stream, started = read_stream(spark, topic), Future()
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: land_batch(df, batch_id, tables, started.result()))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime=processing_time)
    query = writer.start()
    started.set_result(str(query.id))
    return query


def ingest_totals(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """Rows landed per route and rejected, summed over all batches; zeros included."""
    routes = spark.createDataFrame([(e,) for e in [*events.ROUTES, REJECT]], "event_type string")
    sums = tables.read(spark, "counts").groupBy("event_type").agg(F.sum("n").alias("n"))
    return routes.join(sums, "event_type", "left").select(
        "event_type", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def target_rows(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """Rows held by each landed table."""
    parts = [tables.read(spark, name).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("target"), "rows") for name in TARGETS]
    return reduce(DataFrame.unionByName, parts)
