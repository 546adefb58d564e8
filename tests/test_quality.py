"""Row contracts, seeded samples, ad-hoc SQL, publishing and reject accounting."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from churnwatch.operators import adhoc, events, quality
from churnwatch.operators import search as error_search
from churnwatch.plans import events as event_jobs
from churnwatch.plans import loading, search, streams
from churnwatch.session import workspace
from churnwatch.sources import schemas
from churnwatch.sources.tables import read_event_messages, read_table
from tables import AS_OF, frame, log


def brute_first_failure(table: str, row: dict) -> str | None:
    """The first column in table order that is missing or too long."""
    for name in schemas.BASE_TABLES[table].fieldNames():
        if name not in row:
            continue
        value = row[name]
        if name in schemas.REQUIRED[table] and value is None:
            return name
        limit = schemas.MAX_LENGTH[table].get(name)
        if limit is not None and value is not None and len(value) > limit:
            return name
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_contract_check_matches_plain_python(spark, scale):
    from conftest import data_dir
    rows = event_jobs.contract_check(spark, data_dir(scale)).collect()
    assert rows
    for r in rows:
        d = r.asDict()
        failing = brute_first_failure("fact_transaction_ledger", d)
        assert d["valid"] == (failing is None), d
        if failing is None:
            assert d["reason"] is None
        else:
            assert d["reason"].startswith(failing + ":"), d


def test_contract_check_on_hand_built_rows(spark):
    rows = [("C1", "Ann", None, "Student", None),          # missing join_date
            (None, "Bob", "b@x", "Student", "2020-01-01"),  # missing id comes first
            ("C3", "x" * 101, "c@x", "Student", "2020-01-01"),
            ("C4", "Dee", "d@x", "S" * 31, "2020-01-01"),
            ("C5", "Eve", None, None, "2020-01-01")]
    df = spark.createDataFrame(rows, "customer_id string, full_name string, email string, "
                                     "segment string, join_date string") \
        .withColumn("join_date", F.col("join_date").cast("date"))
    got = {r["full_name"][:3]: (r["valid"], r["reason"])
           for r in quality.check_rows(df, "dim_customers").collect()}
    assert got["Ann"] == (False, "join_date: missing")
    assert got["Bob"] == (False, "customer_id: missing")
    assert got["xxx"] == (False, "full_name: longer than 100 characters")
    assert got["Dee"] == (False, "segment: longer than 30 characters")
    assert got["Eve"] == (True, None)


def test_sample_is_seeded_sized_and_partition_free(spark, mid_root):
    customers = read_table(spark, mid_root, "dim_customers")
    a = quality.sample_rows(customers, 100, 7).collect()
    b = quality.sample_rows(customers.repartition(13), 100, 7).collect()
    c = quality.sample_rows(customers, 100, 8).collect()
    assert len(a) == 100 and sorted(a) == sorted(b) and sorted(a) != sorted(c)
    counts = {}
    for r in customers.collect():
        counts[tuple(r)] = counts.get(tuple(r), 0) + 1
    for r in a:
        assert counts.get(tuple(r), 0) >= sum(1 for x in a if x == r)
    small = customers.limit(5)
    assert quality.sample_rows(small, 100, 7).count() == 5


def test_sample_job_reads_the_customers(spark, mid_root):
    assert loading.sample_rows(spark, mid_root).count() == 100


def test_adhoc_sql_binds_parameters_and_refuses_changes(spark, mid_root):
    df = search.adhoc_sql(spark, mid_root, "SELECT COUNT(*) AS n FROM dim_customers "
                                           "WHERE segment = :segment", {"segment": "Student"})
    expected = read_table(spark, mid_root, "dim_customers").filter(
        F.col("segment") == "Student").count()
    assert df.collect()[0]["n"] == expected
    for statement in ["DROP TABLE dim_customers", "INSERT INTO dim_customers SELECT * FROM dim_customers",
                      "SELECT 1; DROP TABLE dim_customers"]:
        with pytest.raises((ParseException, ValueError)):
            adhoc.run_query(spark, statement).collect()


def test_published_messages_decode_back_to_the_tables(spark, small_root):
    published = event_jobs.event_publish(spark, small_root)
    counts = {r["event_type"]: r["count"] for r in published.groupBy("event_type").count().collect()}
    assert counts == {"TXN": read_table(spark, small_root, "fact_transaction_ledger").count(),
                      "LOG": read_table(spark, small_root, "app_activity_logs").count(),
                      "USER": read_table(spark, small_root, "dim_customers").count()}
    raw = published.select(F.monotonically_increasing_id().alias("offset"),
                           F.lit(0).alias("partition"),
                           F.current_timestamp().alias("timestamp"),
                           F.col("value").cast("binary").alias("value"))
    decoded = events.decode(raw)
    assert decoded.filter(F.col("reason").isNotNull()).isEmpty()
    users = events.parse_users(decoded).drop("offset", "partition", "created_at")
    customers = read_table(spark, small_root, "dim_customers").drop("created_at")
    assert users.exceptAll(customers).isEmpty() and customers.exceptAll(users).isEmpty()
    sample = json.loads(published.filter(F.col("event_type") == "LOG").first()["value"])
    assert set(sample) == {"event_type", "payload"}
    assert set(sample["payload"]) == set(schemas.LOGS.fieldNames())


def test_rejects_and_landed_rows_account_for_every_message(spark, mid_root):
    rejects = streams.ingest_rejects(spark, mid_root)
    landed = {r["target"]: r["rows"] for r in streams.stream_ingest(spark, mid_root).collect()}
    total = read_event_messages(spark, mid_root).count()
    assert rejects.count() == landed["rejects"]
    assert sum(landed.values()) == total
    stages = {r["stage"] for r in rejects.select("stage").distinct().collect()}
    assert stages <= {"decode", "check"}
    joined = rejects.join(read_event_messages(spark, mid_root).select(
        "offset", "partition", F.col("value").alias("stored")), ["offset", "partition"])
    assert joined.filter(F.col("value") != F.col("stored")).isEmpty()


def test_questions_share_a_stored_index(spark, mid_root):
    index = search.build_index(spark, mid_root, workspace(spark, "test-index"))
    for query in ("ERR timeout 503", "404"):
        # There are no logs at this root, so only the index can answer.
        shared = search.log_search(spark, "no-such-root", query, index=index).collect()
        assert shared == search.log_search(spark, mid_root, query).collect()


def test_words_no_error_log_holds_are_dropped_before_a_shuffle(spark):
    docs = error_search.documents(frame(spark, "app_activity_logs", [
        log("L1", "C1", error="ERR_TIMEOUT"), log("L2", "C1", error="ERR_503"), log("L3", "C2", error="ERR_TIMEOUT")]))
    path = workspace(spark, "test-terms")
    error_search.term_frequencies(error_search.postings(docs)).write.parquet(path)
    talk = " ".join(f"word{n}" for n in range(500))    # made up for this test
    asked = spark.createDataFrame([("short", "C1", AS_OF, "a timeout"), ("long", "C1", AS_OF, f"{talk} Timeout {talk}")],
                                  "question string, customer_id string, asked_at timestamp_ntz, text string")
    scored = error_search.score_own_texts(spark.read.parquet(path), docs, asked)
    rows = {r["question"]: (r["error_code"], r["score"]) for r in scored.collect()}
    assert rows["long"] == rows["short"] and rows["long"][0] == "ERR_TIMEOUT" and scored.count() == 2
    plan = scored._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"BroadcastHashJoin \[term#\d+\], \[term#\d+\]", plan)
