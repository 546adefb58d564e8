"""Features and search index kept current while rows arrive, late ones included.

Both jobs replay a week of refreshes over the stored history. Table rows arrive
at their own time, event messages when the broker received them, however old
the row inside is. Each refresh reads what arrived since the one before and
adds to what is stored; a refresh that is already stored is not repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.functions.timewin import DEFAULT_AS_OF, ts_literal
from churnwatch.operators import events, incremental, search
from churnwatch.operators.features import FEATURE_COLUMNS, account_owners, customer_features
from churnwatch.session import workspace
from churnwatch.sources.bank import EVENT_TIMES, BankStore
from churnwatch.sources.snapshots import SnapshotStore
from churnwatch.sources.tables import read_event_messages, read_table
from churnwatch.streaming.clock import ticks
from churnwatch.streaming.ingest import ROUTE_COLUMNS, classify_messages, spread

LAST_WEEK = ticks(DEFAULT_AS_OF - dt.timedelta(days=7), DEFAULT_AS_OF, dt.timedelta(days=1))


def _refresh_of(time: str, clock: list[dt.datetime]):
    """The first refresh at or after a time; the last one for later times."""
    late = ts_literal(clock[-1])
    return reduce(lambda later, t: F.when(F.col(time) <= ts_literal(t), ts_literal(t)).otherwise(later),
                  reversed(clock[:-1]), late)


def arrivals(spark: SparkSession, root: str, names: list[str], clock: list[dt.datetime],
             folder: str) -> dict[str, DataFrame]:
    """Rows of the named tables, stored and streamed, with the refresh they ``arrive`` at."""
    classify_messages(spread(read_event_messages(spark, root))).drop("value") \
        .write.mode("overwrite").parquet(f"{folder}/messages")
    messages = spark.read.parquet(f"{folder}/messages")
    routes = {table: ROUTE_COLUMNS[kind] for kind, table in events.ROUTES.items()}
    rows = {}
    for name in names:
        parts = []
        if name in EVENT_TIMES:
            parts.append(read_table(spark, root, name).withColumn(
                "arrive", _refresh_of(EVENT_TIMES[name], clock)))
        if name in routes:
            parts.append(messages.filter(F.col("target") == name).select(
                f"{routes[name]}.*", _refresh_of("arrived_at", clock).alias("arrive")))
        rows[name] = reduce(DataFrame.unionByName, parts)
    return rows


def by_refresh(rows: DataFrame, clock: list[dt.datetime], folder: str) -> Callable[[dt.datetime], DataFrame]:
    """A reader for the rows that arrive at one refresh of ``clock``.

    The first refresh takes most of a long history straight from ``rows``. What
    comes later is set apart in ``folder`` once, so that no refresh searches the
    whole history for its few rows.
    """
    rows.filter(F.col("arrive") > ts_literal(clock[0])).hint("rebalance", "arrive") \
        .write.mode("overwrite").partitionBy("arrive").parquet(folder)
    later = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return lambda now: (rows if now == clock[0] else later).filter(F.col("arrive") == ts_literal(now))


def keep_features_current(spark: SparkSession, root: str, folder: str,
                          clock: list[dt.datetime]) -> DataFrame:
    """Run every refresh that ``folder`` does not hold yet; returns all published changes."""
    store, snaps = BankStore(spark, f"{folder}/bank"), SnapshotStore(spark, f"{folder}/features")
    done = snaps.latest_id() or 0
    if done < len(clock):
        coming = {name: by_refresh(rows, clock[done:], f"{folder}/arriving/{name}") for name, rows in
                  arrivals(spark, root, [*EVENT_TIMES, "dim_customers"], clock, folder).items()}
        for name in ("dim_customers", "dim_accounts"):
            store.write(read_table(spark, root, name), name, "start")
        account_owners(store.read("dim_accounts")).write.mode("overwrite").parquet(f"{folder}/owners")
        owners = spark.read.parquet(f"{folder}/owners")
    for number, now in list(enumerate(clock, start=1))[done:]:
        load = f"refresh-{number}"
        for name, arriving in coming.items():
            store.write(arriving(now), name, load)
        if number == 1:
            t = store.window(now)
            snaps.publish({
                "features": customer_features(t.customers, t.accounts, t.ledger, t.logs, t.cases,
                                              as_of=now, running=True),
                "changes": lambda written: written("features").filter("customer_rows > 0")}, now, 1)
            continue
        # What left the window since the last refresh is a little older than the window itself.
        before = clock[number - 2]
        t = store.window(before, without=load)
        current = (t.customers, t.accounts, t.ledger, t.logs, t.cases)
        previous = snaps.read("features", number - 1)
        news = {name: arriving(now).drop("arrive") for name, arriving in coming.items()}
        snaps.publish({
            "changed": incremental.changed_customers(
                previous, *current, before, now, news=tuple(news[name] for name in EVENT_TIMES),
                previous_owners=owners, new_customers=news["dim_customers"]),
            "features": lambda written: incremental.advance_features(
                previous, *current, before, now, changed=written("changed")),
            "changes": lambda written: incremental.feature_changes(
                previous.filter("customer_rows > 0"), written("features").filter("customer_rows > 0"),
                written("changed"))}, now, number)
    return reduce(DataFrame.unionByName, [snaps.read("changes", n + 1) for n in range(len(clock))])


def feature_change_feed(spark: SparkSession, root: str, clock=LAST_WEEK) -> DataFrame:
    """After each daily refresh, the customers whose features changed."""
    changes = keep_features_current(spark, root, workspace(spark, "feature-feed"), clock)
    return changes.select(F.col("computed_at").alias("refresh_time"), "customer_id", *FEATURE_COLUMNS)


def grow_index(spark: SparkSession, root: str, folder: str, clock: list[dt.datetime]) -> SnapshotStore:
    """Add one index segment per refresh that ``folder`` does not hold yet.

    The documents and postings of all segments together are the index that
    ``log_search`` reads.
    """
    index = SnapshotStore(spark, f"{folder}/index")
    done = index.latest_id() or 0
    if done < len(clock):
        logs = by_refresh(arrivals(spark, root, ["app_activity_logs"], clock, folder)["app_activity_logs"],
                          clock[done:], f"{folder}/arriving")
    for number, now in list(enumerate(clock, start=1))[done:]:
        corpus = search.error_corpus(logs(now))
        held = segments(index, "documents", number - 1) if number > 1 else None
        index.publish({
            "documents": search.new_documents(corpus, held),
            "postings": lambda written: search.postings(written("documents")),
            "terms": lambda written: written("postings").groupBy("term").agg(
                F.count(F.lit(1)).alias("new_df")).select(ts_literal(now).alias("segment"), "term", "new_df"),
            "totals": lambda written: written("documents").agg(
                F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("doc_len"), F.lit(0)).alias("total_len"))
            .select(ts_literal(now).alias("segment"), "documents", "total_len")}, now, number)
    return index


def segments(index: SnapshotStore, name: str, last: int) -> DataFrame:
    """One table of the index over its first ``last`` segments."""
    return reduce(DataFrame.unionByName, [index.read(name, n + 1) for n in range(last)])


def live_search_index(spark: SparkSession, root: str, clock=LAST_WEEK) -> DataFrame:
    """The index's term statistics after each daily refresh."""
    index = grow_index(spark, root, workspace(spark, "growing-index"), clock)
    return search.growing_statistics(segments(index, "terms", len(clock)),
                                     segments(index, "totals", len(clock))).select(
        F.col("segment").alias("refresh_time"), "term", "df", "new_df", "documents", "avg_doc_len")
