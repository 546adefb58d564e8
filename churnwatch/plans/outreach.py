"""Retention jobs: cooldown, candidates, cap, prompts, drafting and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwatch.functions.timewin import DEFAULT_AS_OF, as_timestamp, ts_literal
from churnwatch.operators import outreach
from churnwatch.operators.reports import PREDICTION_COLUMNS
from churnwatch.plans.common import predictions_of, tables
from churnwatch.session import workspace
from churnwatch.sources.store import InterventionStore


def cooldown_anti_join(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Predictions of customers not contacted in the 7 days before ``as_of``."""
    t = tables(spark, root)
    return outreach.cooldown(predictions_of(t, as_of), t.interventions, as_of) \
        .select(*PREDICTION_COLUMNS)


def retention_candidates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """HIGH-risk customers outside the cooldown, one row per customer."""
    t = tables(spark, root)
    return outreach.candidates(predictions_of(t, as_of), t.interventions, as_of)


def capped_candidates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                      cap: int = outreach.DEFAULT_CAP) -> DataFrame:
    """The riskiest ``cap`` candidates of one run, ranked."""
    return outreach.capped(retention_candidates(spark, root, as_of), cap)


def retention_prompt(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                     sender: str = outreach.DEFAULT_SENDER) -> DataFrame:
    """Per candidate: the two-decimal score text and the drafting instruction."""
    rows = outreach.with_prompt(retention_candidates(spark, root, as_of), sender)
    return rows.select("customer_id", "score_text", "prompt")


def batch_complete(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                   model: outreach.TextModel | None = None) -> DataFrame:
    """Drafts for the prompts of one run's capped candidates."""
    capped = outreach.capped(retention_candidates(spark, root, as_of))
    prompts = outreach.with_prompt(capped).select("customer_id", "prompt")
    return outreach.complete(prompts, "prompt", model)


def run_retention(spark: SparkSession, predictions: DataFrame, store: InterventionStore,
                  as_of=DEFAULT_AS_OF, run_id: int = 1, cap: int = outreach.DEFAULT_CAP,
                  model: outreach.TextModel | None = None,
                  sender: str = outreach.DEFAULT_SENDER,
                  cause: str | None = None) -> tuple[DataFrame, int]:
    """One retention run; returns the run's logged rows and how many it appended.

    A run id that already completed appends nothing. A run that died before
    completing is redone from the interventions of completed runs; what it had
    written is not part of the log. The model is called for at most ``cap``
    prompts. ``cause`` names the event that asked for the run, if any.
    """
    if store.completed(run_id):
        return store.run_rows(run_id).limit(0), 0
    chosen = outreach.capped(outreach.candidates(predictions, store.read(), as_of), cap)
    appended = _contact(chosen, store, as_of, run_id, model, sender, cause)
    return store.run_rows(run_id), appended


def _contact(chosen: DataFrame, store: InterventionStore, as_of, run_id: int,
             model: outreach.TextModel | None, sender: str = outreach.DEFAULT_SENDER,
             cause: str | None = None) -> int:
    """Draft and log messages to the chosen candidates; returns how many were logged."""
    as_of = as_timestamp(as_of)
    drafted = outreach.complete(outreach.with_prompt(chosen, sender), "prompt", model)
    rows = drafted.filter(F.col("error").isNull()).select(
        outreach.intervention_id("customer_id", run_id).alias("intervention_id"),
        "customer_id", "churn_score",
        F.col("completion").alias("generated_email"),
        ts_literal(as_of).alias("created_at"))
    return store.append_run(rows, run_id, as_of, cause)


def retention_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, run_id: int = 1,
                  cap: int = outreach.DEFAULT_CAP,
                  model: outreach.TextModel | None = None) -> DataFrame:
    """One run against a new intervention log seeded with the stored one."""
    t = tables(spark, root)
    folder = workspace(spark, "retention-run")
    store = InterventionStore(spark, f"{folder}/interventions", base=t.interventions)
    rows, _ = run_retention(spark, predictions_of(t, as_of), store, as_of, run_id, cap, model)
    return rows


DRAIN_SCHEMA = T.StructType([T.StructField("run_id", T.IntegerType(), False),
                             T.StructField("appended", T.LongType(), False)])


def drain(spark: SparkSession, predictions: DataFrame, store: InterventionStore,
          as_of=DEFAULT_AS_OF, cap: int = outreach.DEFAULT_CAP,
          model: outreach.TextModel | None = None, first_run: int = 1) -> list[tuple[int, int]]:
    """Run retention at one reporting time until a run contacts nobody.

    The backlog is ranked once. Each run takes the riskiest ``cap`` candidates
    that no run has contacted yet: the next slice of ranks, and those before it
    whose drafts failed. A drain that was interrupted goes on behind the last
    completed run; the result lists the runs made by this call.
    """
    backlog = outreach.Backlog(outreach.candidates(predictions, store.read(), as_of),
                               f"{workspace(spark, 'backlog')}/ranked")
    results = []
    run_id = since = max(first_run, store.next_run())
    start, stop = 0, cap
    while True:
        chosen = backlog.slice(start, stop)
        if since < run_id:
            # Some drafts failed: earlier runs have contacted only a part of this slice.
            chosen = outreach.capped(outreach.cooldown(chosen, store.appended(since), as_of), cap)
        appended = _contact(chosen, store, as_of, run_id, model)
        results.append((run_id, appended))
        if appended == 0:
            return results
        run_id += 1
        if appended == stop - start:
            start, since = stop, run_id
        stop += appended


def retention_drain(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                    cap: int = outreach.DEFAULT_CAP,
                    model: outreach.TextModel | None = None) -> DataFrame:
    """Drain the candidate backlog in runs of ``cap``; one row per run."""
    t = tables(spark, root)
    folder = workspace(spark, "retention-drain")
    store = InterventionStore(spark, f"{folder}/interventions", base=t.interventions)
    results = drain(spark, predictions_of(t, as_of), store, as_of, cap, model)
    return spark.createDataFrame(results, DRAIN_SCHEMA)
