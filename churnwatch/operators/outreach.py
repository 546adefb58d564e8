"""Choosing whom to contact and drafting the retention messages.

A retention run takes the HIGH-risk customers nobody contacted in the last
7 days, keeps the riskiest ``cap`` of them, builds one instruction per
customer, drafts the message with a caller-supplied text model and logs the
result as interventions. Messages are logged, never sent.

The model is the only Python step. It runs in ``mapInPandas`` after the cap,
so it sees at most ``cap`` prompts per run, and its output is written once,
so a retried stage never pays for the same prompt twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwatch.functions.text import clean_completion
from churnwatch.functions.timewin import DEFAULT_AS_OF, trailing_window
from churnwatch.operators.reports import COOLDOWN_DAYS, top_k

DEFAULT_CAP = 50
DEFAULT_SENDER = "Customer Success"
CANDIDATE_COLUMNS = ["customer_id", "full_name", "segment", "email", "churn_score"]


def recently_contacted(interventions: DataFrame, as_of=DEFAULT_AS_OF,
                       days: int = COOLDOWN_DAYS) -> DataFrame:
    """Distinct customers with a contact strictly inside the cooldown (no upper bound).

    Reduced to one row per customer (combined map-side) before it meets the
    predictions, so a customer contacted many times costs one row.
    """
    return trailing_window(interventions, "created_at", as_of, days, inclusive=False) \
        .select("customer_id").distinct()


def cooldown(predictions: DataFrame, interventions: DataFrame, as_of=DEFAULT_AS_OF,
             days: int = COOLDOWN_DAYS) -> DataFrame:
    """Predictions of customers not contacted within the cooldown (a NOT EXISTS)."""
    return predictions.join(recently_contacted(interventions, as_of, days),
                            "customer_id", "left_anti")


def candidates(predictions: DataFrame, interventions: DataFrame, as_of=DEFAULT_AS_OF,
               days: int = COOLDOWN_DAYS) -> DataFrame:
    """HIGH-risk customers outside the cooldown, one row per customer.

    A customer id with several rows keeps the one with the lowest name, then
    the lowest e-mail (NULL last, plain character order). The choice is a
    ``min`` over a struct, which aggregates partially on the map side instead
    of gathering every row of a customer in one task.
    """
    high = cooldown(predictions.filter(F.col("risk_class") == "HIGH"),
                    interventions, as_of, days)
    best = high.groupBy("customer_id").agg(F.min(F.struct(
        F.col("full_name").isNull().alias("name_missing"), F.col("full_name"),
        F.col("email").isNull().alias("email_missing"), F.col("email"),
        F.col("segment"), F.col("churn_score"))).alias("pick"))
    return best.select("customer_id", "pick.full_name", "pick.segment", "pick.email",
                       "pick.churn_score")


def riskiest_first() -> list[Column]:
    return [F.col("churn_score").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]


def capped(candidate_rows: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """The first ``cap`` candidates, riskiest first, ranked 1 upward."""
    return top_k(candidate_rows, riskiest_first(), cap, CANDIDATE_COLUMNS)


class Backlog:
    """Candidates ranked once, riskiest first, and read a slice of ranks at a time.

    The rows are stored in order, each with its partition and place in it as one
    number. Only the partitions' row counts reach the driver; they turn a slice
    of ranks into ranges of that number, which prune the files' row groups.
    """

    def __init__(self, candidate_rows: DataFrame, path: str):
        (candidate_rows.select(*CANDIDATE_COLUMNS).orderBy(*riskiest_first())
         .withColumn("place", F.monotonically_increasing_id()).write.parquet(path))
        self.rows = candidate_rows.sparkSession.read.parquet(path)
        parts = self.rows.groupBy(F.shiftright("place", 33).alias("part")).agg(
            F.min("place").alias("first"), F.count("*").alias("n"))
        self.parts = [(r["first"], r["n"]) for r in parts.orderBy("part").collect()]

    def slice(self, start: int, stop: int) -> DataFrame:
        """Candidates ``start`` up to but not including ``stop``, counted from 0."""
        within, before = F.lit(False), 0
        for first, n in self.parts:
            low, high = max(start - before, 0), min(stop - before, n)
            if low < high:
                within = within | F.col("place").between(first + low, first + high - 1)
            before += n
        return self.rows.where(within).drop("place")


def score_text(score: str | Column) -> Column:
    """A score with exactly two decimals, rounded half up ('0.75', '1.00')."""
    c = F.col(score) if isinstance(score, str) else score
    return F.round(c.cast("decimal(20,10)"), 2).cast("decimal(20,2)").cast("string")


def prompt(full_name: str | Column = "full_name", segment: str | Column = "segment",
           score: str | Column = "score_text", sender: str = DEFAULT_SENDER) -> Column:
    """The instruction for one customer; NULL when the name or segment is NULL."""
    def c(x):
        return F.col(x) if isinstance(x, str) else x
    return F.concat(
        F.lit("Write a warm, empathetic retention e-mail of at most three sentences to "),
        c(full_name), F.lit(", a "), c(segment),
        F.lit(" customer whose churn risk score is "), c(score),
        F.lit(". Acknowledge their situation, offer one concrete benefit that suits them, "
              "and sign it as "), F.lit(sender), F.lit("."))


def with_prompt(candidate_rows: DataFrame, sender: str = DEFAULT_SENDER) -> DataFrame:
    rows = candidate_rows.withColumn("score_text", score_text("churn_score"))
    return rows.withColumn("prompt", prompt(sender=sender))


# ---------------------------------------------------------------- text models

# A text model takes a list of prompts and returns one result per prompt: the
# text, or an exception instance for a prompt that failed. A call that raises
# fails every prompt it was given. Each prompt is sent exactly once.
TextModel = Callable[[Sequence[str]], Sequence[object]]

_PROMPT_FIELDS = re.compile(
    r"to (?P<name>.*), a (?P<segment>.*) customer whose churn risk score is "
    r"(?P<score>[0-9.]+)\..* sign it as (?P<sender>.*)\.$", re.S)


class TemplateModel:
    """A deterministic stand-in for a hosted language model.

    It fills a fixed three-sentence template from the fields of the prompt,
    so the same prompt always gives the same text. Production jobs pass a
    client for a real model with the same call signature.
    """

    label = "template"

    def __call__(self, prompts: Sequence[str]) -> list[str]:
        return [self._one(p) for p in prompts]

    @staticmethod
    def _one(text: str) -> str:
        m = _PROMPT_FIELDS.search(text)
        if not m:
            return ("Thank you for being with us. We would like to offer you a benefit "
                    "that fits your needs. Reply to this message and we will set it up.")
        return (f"Dear {m['name']},\n"
                f"we value you as a {m['segment']} customer and want to make sure we "
                f"serve you well. As a thank-you we would like to offer you a fee-free "
                f"month and a personal review of your accounts. Simply reply and we will "
                f"arrange it.\n{m['sender']}")


def _complete_batches(model: TextModel, prompt_col: str) -> Callable[[Iterator[pd.DataFrame]],
                                                                     Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            prompts = pdf[prompt_col]
            present = prompts.notna()
            completion = pd.Series([None] * len(pdf), index=pdf.index, dtype=object)
            error = pd.Series([None] * len(pdf), index=pdf.index, dtype=object)
            todo = prompts[present]
            if len(todo):
                try:
                    results = list(model(list(todo)))
                    if len(results) != len(todo):
                        raise ValueError(f"model returned {len(results)} texts for {len(todo)} prompts")
                except Exception as exc:
                    results = [exc] * len(todo)
                for idx, result in zip(todo.index, results):
                    if isinstance(result, BaseException):
                        error[idx] = f"{type(result).__name__}: {result}"
                    else:
                        completion[idx] = clean_completion(result)
            out = pdf.copy()
            out["completion"] = completion
            out["error"] = error
            yield out
    return run


def complete(df: DataFrame, prompt_col: str = "prompt", model: TextModel | None = None) -> DataFrame:
    """Add ``completion`` and ``error`` for each row's prompt.

    A NULL prompt skips the model and leaves both NULL. A failed prompt leaves
    ``completion`` NULL and records the failure in ``error``; the job goes on.
    The model is called once per Arrow batch of prompts, so a hosted model
    can serve them in one request.
    """
    model = model or TemplateModel()
    schema = T.StructType(list(df.schema.fields) + [
        T.StructField("completion", T.StringType(), True),
        T.StructField("error", T.StringType(), True)])
    return df.mapInPandas(_complete_batches(model, prompt_col), schema)


def intervention_id(customer_id: str | Column, run_id: int | Column) -> Column:
    """A UUID-formatted id from md5(customer, run): a replay gives the same id."""
    c = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    r = run_id if isinstance(run_id, Column) else F.lit(run_id)
    h = F.md5(F.concat_ws(":", F.lit("retention"), c, r.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
