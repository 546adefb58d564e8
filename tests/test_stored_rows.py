"""What is stored stays: streams, replays, failed runs and refused loads."""

from __future__ import annotations

import glob

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from churnwatch.operators import adhoc, events, quality
from churnwatch.session import workspace
from churnwatch.sources import sinks
from churnwatch.sources.snapshots import SnapshotStore
from churnwatch.sources.topic import TopicConfig
from churnwatch.streaming.ingest import IngestTables, start_ingest
from tables import AS_OF, case, frame


def _messages(spark, folder: str, refs: list[str]) -> TopicConfig:
    """A topic of made-up transactions."""
    rows = [(i, '{"payload": {"transaction_ref": "%s", "account_id": "A1", "amount": 5, '
                '"posting_date": "2026-06-01 10:00:00"}}' % ref) for i, ref in enumerate(refs)]
    (spark.createDataFrame(rows, "offset long, value string").select(
        "offset", F.lit(0).alias("partition"), F.lit("t").alias("topic"),
        F.lit("2026-06-01").cast("timestamp").alias("timestamp"),
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
     .write.parquet(folder))
    return TopicConfig(kind="files", path=folder)


def test_a_second_stream_removes_nothing(spark):
    tables = IngestTables(workspace(spark, "shared"))
    for refs in (["T1", "T2", "T3"], ["T4"]):
        topic = _messages(spark, workspace(spark, "topic"), refs)
        start_ingest(spark, topic, tables, workspace(spark, "checkpoint"),
                     available_now=True).awaitTermination()
    landed = tables.read(spark, "fact_transaction_ledger").collect()
    assert sorted(r["transaction_ref"] for r in landed) == ["T1", "T2", "T3", "T4"]


def test_a_sibling_folder_is_not_streamed(spark):
    folder = workspace(spark, "topic")
    topic = _messages(spark, folder, ["T1"])
    _messages(spark, folder + "_old", ["T0"])
    tables = IngestTables(workspace(spark, "siblings"))
    start_ingest(spark, topic, tables, workspace(spark, "checkpoint"),
                 available_now=True).awaitTermination()
    assert [r["transaction_ref"] for r in
            tables.read(spark, "fact_transaction_ledger").collect()] == ["T1"]


def test_a_replayed_refresh_keeps_the_published_snapshot(spark):
    store = SnapshotStore(spark, workspace(spark, "snapshots"))
    for n in (3, 5):
        store.publish({"numbers": spark.range(n)}, AS_OF, snapshot_id=1)
    assert store.read("numbers", 1).count() == store.read("numbers").count() == 3


def test_a_refused_load_writes_nothing(spark, tmp_path):
    target = f"{tmp_path}/cases"
    rows = frame(spark, "support_cases", [case("CS1", "C1", 0.5)])
    assert sinks.load_if_empty(rows, target, "support_cases", AS_OF) == (True, 1)
    before = sorted(glob.glob(f"{target}/*"))
    assert sinks.load_if_empty(rows, target, "support_cases", AS_OF) == (False, 0)
    assert sorted(glob.glob(f"{target}/*")) == before


@pytest.mark.parametrize("text", [
    '{"a": 1} {"x": 1}', '{"a": 1}}', '{"a": 1}, {"x": 1}', '{"a": 1}], [1',
    '{"a": 1}, "end of message"', '{"a": 1} x', "[1]", ""])
def test_text_behind_a_message_makes_it_bad(spark, text):
    row = events.decode(spark.createDataFrame([(text.encode(),)], "value binary")).first()
    assert row["reason"] == "bad_json"


def test_times_end_with_their_text_and_amounts_are_finite(spark):
    payload = ('{"payload": {"transaction_ref": "T", "account_id": "A", "amount": "1e400", '
               '"posting_date": "2026-06-01 10:00:00\\n"}}')
    raw = spark.createDataFrame([(0, 0, payload.encode())], "offset long, partition int, value binary")
    row = events.parse_transactions(events.decode(raw)).first()
    assert row["posting_date"] is None and row["amount"] is None


def test_copies_are_drawn_independently(spark):
    pairs = spark.range(40).select(F.expr("id div 2").alias("id"))
    halves = 0
    for seed in range(8):
        drawn = quality.sample_rows(pairs, 20, seed).groupBy("id").count()
        assert drawn.agg(F.sum("count")).first()[0] == 20
        halves += drawn.where("count = 1").count()
    assert halves > 0


def test_read_only_sql_takes_semicolons_and_comments(spark):
    assert adhoc.run_query(spark, "SELECT 'a;b' LIKE '%;%' AS hit -- why").first()["hit"]
    with pytest.raises(ParseException):
        adhoc.run_query(spark, "SELECT 1; DROP TABLE x")
