"""The shared store at work: history by date, the retention cycle, and its moving clock."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.functions.timewin import DEFAULT_AS_OF, as_timestamp
from churnwatch.operators import history, lapse, outreach, quality, reports
from churnwatch.plans.common import tables
from churnwatch.plans.events import event_topic
from churnwatch.plans.loading import SEED_TABLES
from churnwatch.plans.outreach import run_retention
from churnwatch.plans.refresh import store_snapshot
from churnwatch.session import workspace
from churnwatch.sources import schemas
from churnwatch.sources.bank import EVENT_TIMES, BankStore
from churnwatch.sources.sinks import to_table_schema
from churnwatch.sources.tables import read_table
from churnwatch.streaming.clock import run_clock, ticks
from churnwatch.streaming.ingest import SharedTables, start_ingest

SEED = "seed"


def dated_fact_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the fact tables by event date; per table and date, its rows and distinct ids."""
    store = BankStore(spark, workspace(spark, "dated-tables"))
    for name in EVENT_TIMES:
        store.write(read_table(spark, root, name), name, SEED)
    return held_dates(store)


def held_dates(store: BankStore) -> DataFrame:
    """Rows and distinct ids of every date that a fact table of the store holds."""
    return reduce(DataFrame.unionByName, [
        store.stored(name).groupBy("event_date").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(schemas.PRIMARY_KEYS[name]).alias("ids"))
        .select(F.lit(name).alias("table_name"), "event_date", "rows", "ids")
        for name in EVENT_TIMES])


def seed_store(spark: SparkSession, root: str, store: BankStore, load_time) -> list[str]:
    """Load every table of the store that is still empty; returns the names of those loaded.

    Rows that break their table's contract go to ``seed_rejects`` with the
    reason. The intervention log is taken whole, as run 0.
    """
    loaded = []
    for name in SEED_TABLES:
        if not store.fillable(name, SEED):
            continue
        checked = quality.check_rows(read_table(spark, root, name), name)
        store.write(to_table_schema(checked.filter("valid").drop("valid", "reason"), name,
                                    as_timestamp(load_time)), name, SEED)
        checked.filter("NOT valid").select(
            "reason", F.to_json(F.struct(*schemas.BASE_TABLES[name].fieldNames())).alias("row")
        ).write.mode("overwrite").parquet(f"{store.root}/seed_rejects/table_name={name}")
        store.finish(name, SEED)
        loaded.append(name)
    if not store.contacts.completed(0):
        store.contacts.append_run(read_table(spark, root, "agent_intervention_log"), 0,
                                  as_timestamp(load_time))
        loaded.append("agent_intervention_log")
    return loaded


def retention_cycle(spark: SparkSession, root: str, store: BankStore, as_of=DEFAULT_AS_OF,
                    run_id: int = 1, cap: int = outreach.DEFAULT_CAP,
                    model: outreach.TextModel | None = None) -> DataFrame:
    """Seed, ingest, score, contact and report, each step on what the earlier ones stored.

    Every step can be repeated: a filled table is not seeded again, the stream
    goes on behind its checkpoint, and a run id is answered once. Scores are
    stored before anyone is contacted and serve the returned analyst view too.
    """
    seed_store(spark, root, store, as_of)
    start_ingest(spark, event_topic(root), SharedTables(store), f"{store.root}/checkpoint",
                 available_now=True).awaitTermination()
    stored = store.window(as_of)
    snapshot = store_snapshot(stored, f"{store.root}/snapshots", as_of)
    version = snapshot.latest_id()
    run_retention(spark, snapshot.read("predictions", version), store.contacts, as_of, run_id,
                  cap, model)
    return reports.analyst_view(snapshot.read("features", version), stored.customers,
                                store.contacts.read(), as_of)


def live_retention_cycle(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The analyst view after one full cycle over a new shared store."""
    return retention_cycle(spark, root, BankStore(spark, workspace(spark, "bank")), as_of)


def continuous_retention(spark: SparkSession, root: str, first=DEFAULT_AS_OF - dt.timedelta(days=7),
                         last=DEFAULT_AS_OF, every: dt.timedelta = dt.timedelta(days=1),
                         cap: int = outreach.DEFAULT_CAP) -> DataFrame:
    """Every contact that daily triggers make as the last week's rows arrive."""
    store = run_clock(tables(spark, root), workspace(spark, "retention-clock"),
                      ticks(as_timestamp(first), as_timestamp(last), every), cap)
    return store.appended()


def score_history(spark: SparkSession, root: str, last=DEFAULT_AS_OF, weeks: int = 8) -> DataFrame:
    """Each customer's score, class and previous class at the end of each past week."""
    t = tables(spark, root)
    times = [as_timestamp(last) - dt.timedelta(weeks=n) for n in range(weeks, -1, -1)]
    path = workspace(spark, "score-history")
    history.score_history(t.customers, t.accounts, t.ledger, t.logs, t.cases, times) \
        .write.partitionBy("reporting_time").parquet(path)
    return spark.read.schema(history.HISTORY_SCHEMA).parquet(path).select(
        *history.HISTORY_SCHEMA.fieldNames())


def lapse_model(spark: SparkSession, root: str, learn_at=DEFAULT_AS_OF - dt.timedelta(days=60),
                predict_at=DEFAULT_AS_OF - dt.timedelta(days=30)) -> DataFrame:
    """How likely each active customer is to fall silent, learned from the month before."""
    t = tables(spark, root)
    learn_at, predict_at = as_timestamp(learn_at), as_timestamp(predict_at)
    path = workspace(spark, "lapse-inputs")
    lapse.model_inputs(lapse.activity_outcomes(
        t.customers, t.accounts, t.ledger, t.logs, [learn_at, predict_at])).write.parquet(path)
    return lapse.predict_lapses(spark.read.parquet(path), learn_at, predict_at)
