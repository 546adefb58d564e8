"""Feeds that follow arriving rows: each refresh against a full rebuild, and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwatch.operators import search
from churnwatch.operators.features import FEATURE_COLUMNS, customer_features
from churnwatch.operators.incremental import advance_features, changed_customers
from churnwatch.plans.feeds import arrivals, grow_index, keep_features_current, segments
from churnwatch.sources.bank import EVENT_TIMES
from churnwatch.sources.tables import read_table
from churnwatch.session import workspace
from churnwatch.streaming.clock import ticks
from tables import AS_OF, DAY, account, case, customer, frame, log, txn

CLOCK = ticks(AS_OF - 6 * DAY, AS_OF, dt.timedelta(days=3))


@pytest.fixture(scope="module")
def arrived(spark, small_root):
    return arrivals(spark, small_root, [*EVENT_TIMES, "dim_customers"], CLOCK, workspace(spark, "arrived"))


def test_published_changes_are_the_differences_between_full_snapshots(spark, small_root, arrived):
    folder = workspace(spark, "feed")
    published = keep_features_current(spark, small_root, folder, CLOCK).select(
        "computed_at", "customer_id", *FEATURE_COLUMNS).collect()
    known, want = {}, set()
    accounts = read_table(spark, small_root, "dim_accounts")
    for now in CLOCK:
        there = {name: rows.filter(F.col("arrive") <= F.lit(now)).drop("arrive") for name, rows in arrived.items()}
        customers = read_table(spark, small_root, "dim_customers").unionByName(there["dim_customers"])
        full = customer_features(customers, accounts, there["fact_transaction_ledger"],
                                 there["app_activity_logs"], there["support_cases"], as_of=now)
        for row in full.select("customer_id", *FEATURE_COLUMNS).collect():
            if known.get(row["customer_id"]) != tuple(row):
                want.add((now, *row))
                known[row["customer_id"]] = tuple(row)
    assert {tuple(r) for r in published} == want and len(published) == len(want)
    # Started again, every refresh is found done.
    again = keep_features_current(spark, small_root, folder, CLOCK)
    assert again.count() == len(published)


def test_a_late_row_updates_its_customer(spark):
    prev = AS_OF - DAY
    tables = [frame(spark, "dim_customers", [customer("C1"), customer("C2")]),
              frame(spark, "dim_accounts", [account("A1", "C1"), account("A2", "C2")])]
    early = [frame(spark, "fact_transaction_ledger", [txn("T1", "A1", 1.0, when=AS_OF - 9 * DAY)]),
             frame(spark, "app_activity_logs", [log("L1", "C2", AS_OF - 9 * DAY)]),
             frame(spark, "support_cases", [case("K1", "C1", 0.5, AS_OF - 9 * DAY)])]
    late = [frame(spark, "fact_transaction_ledger", [txn("T2", "A2", 4.0, when=AS_OF - 20 * DAY)]),
            early[1].limit(0), early[2].limit(0)]
    now = [a.unionAll(b) for a, b in zip(early, late)]
    previous = customer_features(*tables, *early, as_of=prev)
    changed = changed_customers(previous, *tables, *now, prev, AS_OF, news=tuple(late))
    assert [r["customer_id"] for r in changed.collect()] == ["C2"]
    got = advance_features(previous, *tables, *now, prev, AS_OF, changed=changed)
    assert sorted(got.collect()) == sorted(customer_features(*tables, *now, as_of=AS_OF).collect())


def test_a_grown_index_equals_a_rebuilt_one(spark, small_root, arrived):
    folder = workspace(spark, "index")
    index = grow_index(spark, small_root, folder, CLOCK)
    assert grow_index(spark, small_root, folder, CLOCK).latest_id() == len(CLOCK)
    terms, totals = (segments(index, name, len(CLOCK)) for name in ("terms", "totals"))
    stats = search.growing_statistics(terms, totals).collect()
    indexed = 0
    for now in CLOCK:
        docs = search.documents(search.error_corpus(
            arrived["app_activity_logs"].filter(F.col("arrive") <= F.lit(now)))).cache()
        n, avgdl = search.collection_stats(docs)
        df = {r["term"]: r["count"] for r in search.postings(docs).groupBy("term").count().collect()}
        rows = [r for r in stats if r["segment"] == now]
        assert {r["term"]: r["df"] for r in rows} == df
        assert {(r["documents"], round(r["avg_doc_len"], 9)) for r in rows} == {(n, round(avgdl, 9))}
        assert all(r["new_df"] <= r["df"] for r in rows)
        indexed = docs.count()
    grown = segments(index, "documents", len(CLOCK))
    assert grown.count() == grown.select("doc_id").distinct().count() == indexed
    hits = search.search(segments(index, "postings", len(CLOCK)), grown, "ERR 503", 5).collect()
    assert hits == search.search(search.postings(docs), docs, "ERR 503", 5).collect()


def test_a_running_refresh_adds_what_moved_and_equals_a_full_one(spark):
    prev, long_ago = AS_OF - DAY, AS_OF - 30 * DAY - DAY / 2
    accounts = frame(spark, "dim_accounts", [account("A1", "C1"), account("A2", "C2"), account("A3", "C3")])
    before, signed_up = (frame(spark, "dim_customers", [customer(c) for c in ids]) for ids in (["C1", "C2"], ["C3"]))
    # T1 leaves the window with one of its two rows, T2 altogether; C3 was active before signing up.
    stored = (frame(spark, "fact_transaction_ledger", [
                  txn("T1", "A1", 1.5, when=long_ago), txn("T1", "A1", 2.25, when=prev), txn("T2", "A1", 4.0, when=long_ago),
                  txn("T3", "A2", 8.0, when=prev), txn("T4", "A3", 16.0, when=prev)]),
              frame(spark, "app_activity_logs", [log("L1", "C1", long_ago), log("L2", "C3", prev)]),
              frame(spark, "support_cases", [case("K1", "C1", 0.2, long_ago), case("K2", "C1", 0.6, prev)]))
    news = (frame(spark, "fact_transaction_ledger", [txn("T1", "A1", 32.0, when=AS_OF - 20 * DAY),
                                                     txn("T5", "A1", 64.0, when=long_ago)]),
            frame(spark, "app_activity_logs", [log("L3", "C1", AS_OF)]),
            frame(spark, "support_cases", [case("K2", "C1", 0.9, AS_OF)]))
    previous = customer_features(before, accounts, *stored, as_of=prev, running=True)
    changed = changed_customers(previous, before, accounts, *stored, prev, AS_OF, news=news, new_customers=signed_up)
    assert {r["customer_id"] for r in changed.collect()} == {"C1", "C3"}
    got = advance_features(previous, before, accounts, *stored, prev, AS_OF, changed=changed)
    full = customer_features(before.unionAll(signed_up), accounts, *[a.unionAll(b) for a, b in zip(stored, news)],
                             as_of=AS_OF)
    assert sorted(got.filter("customer_rows > 0").select(*full.columns).collect()) == sorted(full.collect())
