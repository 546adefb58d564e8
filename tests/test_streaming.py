"""Streaming equals batch however the input is split, and restarts add nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnwatch.plans.outreach import retention_run
from churnwatch.plans.streams import triggered_retention
from churnwatch.session import workspace
from churnwatch.sources import schemas
from churnwatch.sources.tables import read_event_messages, read_table
from churnwatch.sources.topic import TopicConfig
from churnwatch.streaming.change_feed import ledger_changes, start_retention_trigger
from churnwatch.streaming.ingest import (TARGETS, IngestTables, ingest_totals, land_batch,
                                         start_ingest)
from tables import AS_OF, DAY


def _split_topic(spark, root, parts: int) -> str:
    path = workspace(spark, "split-topic")
    read_event_messages(spark, root).repartition(parts).write.parquet(path)
    return path


def _rows(spark, tables: IngestTables, name: str):
    return tables.read(spark, name)


def test_stream_in_many_batches_equals_one_batch(spark, mid_root):
    topic_path = _split_topic(spark, mid_root, 5)
    streamed = IngestTables(workspace(spark, "streamed"))
    checkpoint = workspace(spark, "streamed-checkpoint")
    cfg = TopicConfig(kind="files", path=topic_path, starting_offsets="earliest",
                      max_per_trigger=1)
    query = start_ingest(spark, cfg, streamed, checkpoint, available_now=True)
    query.awaitTermination()
    assert query.lastProgress is not None
    batched = IngestTables(workspace(spark, "batched"))
    land_batch(read_event_messages(spark, mid_root), 0, batched)
    for name in TARGETS:
        a, b = _rows(spark, streamed, name), _rows(spark, batched, name)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
    totals = {r["event_type"]: r["n"] for r in ingest_totals(spark, streamed).collect()}
    assert sum(totals.values()) == read_event_messages(spark, mid_root).count()
    # A restart from the checkpoint with no new files lands nothing more.
    start_ingest(spark, cfg, streamed, checkpoint, available_now=True).awaitTermination()
    again = {r["event_type"]: r["n"] for r in ingest_totals(spark, streamed).collect()}
    assert again == totals


def test_replayed_batch_replaces_its_own_rows(spark, small_root):
    tables = IngestTables(workspace(spark, "replay"))
    messages = read_event_messages(spark, small_root)
    first = land_batch(messages, 3, tables)
    second = land_batch(messages, 3, tables)
    assert first == second
    for name in TARGETS:
        assert _rows(spark, tables, name).count() == first[name]


def test_change_feed_reads_only_new_files(spark, small_root):
    ledger_dir = workspace(spark, "ledger")
    ledger = read_table(spark, small_root, "fact_transaction_ledger")
    ledger.write.parquet(ledger_dir + "/fact_transaction_ledger.parquet")
    root = ledger_dir
    sink, checkpoint = workspace(spark, "feed-sink"), workspace(spark, "feed-checkpoint")

    def run():
        q = (ledger_changes(spark, root).writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()
        return spark.read.schema(schemas.LEDGER).parquet(sink).count()

    assert run() == ledger.count()
    assert run() == ledger.count()
    ledger.limit(5).write.mode("append").parquet(ledger_dir + "/fact_transaction_ledger.parquet")
    assert run() == ledger.count() + 5


def test_triggered_run_equals_a_direct_run(spark, small_root):
    triggered = triggered_retention(spark, small_root)
    direct = retention_run(spark, small_root)
    cols = ["customer_id", "churn_score", "generated_email", "created_at"]
    a, b = triggered.select(*cols), direct.select(*cols)
    assert a.count() > 0
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert triggered.groupBy("customer_id").count().filter(F.col("count") > 1).isEmpty()


def test_the_trigger_follows_the_clock_and_fires_only_on_new_rows(spark, small_root):
    root, folder = workspace(spark, "trigger-root"), workspace(spark, "trigger")
    for table in ["dim_customers", "dim_accounts", "fact_transaction_ledger", "app_activity_logs",
                  "support_cases", "agent_intervention_log"]:
        read_table(spark, small_root, table).write.parquet(f"{root}/{table}.parquet")

    def trigger(now):
        query, store = start_retention_trigger(spark, root, folder, clock=lambda: now)
        query.awaitTermination()
        return {r["run_id"]: r["as_of"] for r in store.runs().collect()}, store

    later = AS_OF + 8 * DAY
    assert trigger(AS_OF)[0] == {1: AS_OF}
    assert trigger(later)[0] == {1: AS_OF}
    read_table(spark, small_root, "fact_transaction_ledger").limit(1).write.mode("append").parquet(
        f"{root}/fact_transaction_ledger.parquet")
    runs, store = trigger(later)
    assert runs == {1: AS_OF, 2: later}
    assert {r["created_at"] for r in store.run_rows(2).collect()} == {later}
    # Past the cooldown, those of the first run can be contacted again.
    assert not store.run_rows(1).join(store.run_rows(2), "customer_id", "left_semi").isEmpty()
