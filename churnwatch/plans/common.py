"""Shared pieces of the named jobs: reading inputs and the stored reference SQL."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from churnwatch.functions.timewin import DEFAULT_AS_OF
from churnwatch.operators.features import customer_features
from churnwatch.operators.scoring import predict
from churnwatch.sources.tables import Tables

SQL_DIR = os.path.dirname(__file__)


_INCLUDE = re.compile(r"@([a-z_0-9]+)")


def reference_sql(name: str) -> str:
    """The DuckDB statement stored beside the jobs that states what ``name`` returns.

    ``@other`` inside a statement stands for the statement in ``other.sql``,
    so shared parts (features, scores, the analyst view) are written once.
    """
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as handle:
        text = handle.read()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), body).strip().rstrip(";")


def features_of(t: Tables, as_of=DEFAULT_AS_OF, join_fanout: bool = False) -> DataFrame:
    return customer_features(t.customers, t.accounts, t.ledger, t.logs, t.cases,
                             as_of=as_of, join_fanout=join_fanout)


def predictions_of(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    return predict(features_of(t, as_of), t.customers, as_of)


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)
