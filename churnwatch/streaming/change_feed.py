"""The ledger change feed and the retention runs it triggers.

The ledger is append-only, so Spark's file stream source over its folder is a
change feed: the checkpoint records which files were read, a restart reads
only files added since, and with no new files no micro-batch fires at all.

Each micro-batch that brings at least one new ledger row refreshes the
feature and prediction snapshots at the reporting time and then runs one
retention run under a new run id. The run's record names the stream and batch
that caused it, so a replayed batch finds its run already completed and contacts
nobody twice. New logs, cases or customers alone never trigger a run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnwatch.functions.timewin import DEFAULT_AS_OF
from churnwatch.operators import outreach
from churnwatch.sources import schemas
from churnwatch.sources.store import InterventionStore
from churnwatch.sources.tables import read_table, table_path
from churnwatch.sources.topic import _glob


def ledger_changes(spark: SparkSession, root: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """New ledger rows as a stream, all eight columns unchanged."""
    reader = spark.readStream.schema(schemas.LEDGER)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_glob(table_path(root, "fact_transaction_ledger")))


def start_retention_trigger(spark: SparkSession, root: str, folder: str,
                            clock: Callable[[], dt.datetime] = lambda: DEFAULT_AS_OF,
                            cap: int = outreach.DEFAULT_CAP,
                            model: outreach.TextModel | None = None, every: str | None = None
                            ) -> tuple[StreamingQuery, InterventionStore]:
    """Start the feed-driven retention stream; returns the query and its log.

    ``every`` (such as "5 minutes") keeps the stream running and looks for new
    rows at that interval; without it, the stream takes what is there and stops.
    ``clock`` gives each batch its reporting time, which windows and cooldowns
    count from.
    """
    from churnwatch.plans.refresh import refresh
    from churnwatch.plans.outreach import run_retention

    store = InterventionStore(spark, f"{folder}/interventions",
                              base=read_table(spark, root, "agent_intervention_log"))

    started = Future()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        cause = f"{started.result()}/{batch_id}"
        if batch.isEmpty() or store.answered(cause):
            return
        as_of = clock()
        predictions = refresh(spark, root, f"{folder}/snapshots", as_of).read("predictions")
        run_retention(spark, predictions, store, as_of, store.next_run(), cap, model, cause=cause)

    writer = (ledger_changes(spark, root).writeStream
              .foreachBatch(on_batch)
              .option("checkpointLocation", f"{folder}/checkpoint"))
    query = (writer.trigger(processingTime=every) if every
             else writer.trigger(availableNow=True)).start()
    started.set_result(str(query.id))
    return query, store
