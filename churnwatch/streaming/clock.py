"""Retention on a moving clock: rows arrive over time and triggers answer them.

``start_retention_trigger`` watches a ledger folder that keeps growing. Here
the same cycle runs over tables that hold the whole history already: each
trigger sees only what had arrived by its time, refreshes the scores, and
contacts the next customers under the cooldown, counting the contacts of
earlier triggers. That is how a new cap, cooldown or rule is tried on history,
and how missed triggers are made up for after an outage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwatch.functions.timewin import ts_literal
from churnwatch.operators import outreach
from churnwatch.sources.store import InterventionStore, ensure_table
from churnwatch.sources.tables import Tables

# The time at which a row of each table arrives; tables left out are there from the start.
ARRIVAL_TIMES = {"fact_transaction_ledger": "posting_date",
                 "app_activity_logs": "event_timestamp",
                 "support_cases": "open_timestamp",
                 "agent_intervention_log": "created_at"}

POSITIONS_SCHEMA = T.StructType([T.StructField("tick", T.TimestampNTZType(), True)])


def ticks(first: dt.datetime, last: dt.datetime, every: dt.timedelta) -> list[dt.datetime]:
    """The trigger times from ``first`` up to ``last``."""
    return [first + n * every for n in range((last - first) // every + 1)]


def _arrived(time: Column, now: dt.datetime, last: bool) -> Column:
    """Rows there at ``now``. Undated rows always are; rows dated later come with the last trigger."""
    return F.lit(True) if last else time.isNull() | (time <= ts_literal(now))


class ArrivedTables(Tables):
    """The tables of ``source`` as they stood at ``now``."""

    def __init__(self, source: Tables, now: dt.datetime, last: bool):
        super().__init__(source.spark, source.root)
        self._source, self._now, self._last = source, now, last

    def _read(self, name: str) -> DataFrame:
        rows = self._source._read(name)
        if name not in ARRIVAL_TIMES:
            return rows
        return rows.filter(_arrived(F.col(ARRIVAL_TIMES[name]), self._now, self._last))


def run_clock(source: Tables, folder: str, clock: list[dt.datetime],
              cap: int = outreach.DEFAULT_CAP, model: outreach.TextModel | None = None
              ) -> InterventionStore:
    """Run every trigger of ``clock`` that ``folder`` has not seen yet; returns the contact log.

    A trigger acts only if ledger rows arrived since the one before. Its run id
    is its place in the clock and its position is stored after the run, so a
    restart repeats the trigger that was cut off, finds its run complete or
    redoes it, and goes on with the next.
    """
    from churnwatch.plans.outreach import run_retention
    from churnwatch.plans.refresh import store_snapshot

    spark = source.spark
    store = InterventionStore(spark, f"{folder}/interventions")
    ensure_table(spark, f"{folder}/positions", POSITIONS_SCHEMA)
    position = spark.read.schema(POSITIONS_SCHEMA).parquet(f"{folder}/positions") \
        .agg(F.max("tick")).first()[0]
    for run_id, now in enumerate(clock, start=1):
        if position is not None and now <= position:
            continue
        tables = ArrivedTables(source, now, last=now == clock[-1])
        posted = F.col("posting_date")
        news = tables.ledger if position is None else tables.ledger.filter(posted > ts_literal(position))
        if not news.isEmpty():
            snapshot = store_snapshot(tables, f"{folder}/snapshots", now, run_id)
            store.base = tables.interventions
            run_retention(spark, snapshot.read("predictions", run_id), store, now, run_id, cap, model)
        spark.createDataFrame([(now,)], POSITIONS_SCHEMA).write.mode("append") \
            .parquet(f"{folder}/positions")
        position = now
    return store
