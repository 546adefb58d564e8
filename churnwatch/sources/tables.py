"""Reading the base tables and the event topic dump with declared schemas.

Tables live under a root folder as ``<root>/<name>.parquet`` (a file or a
folder of part files). Reading with the declared schema skips schema
inference, keeps column types stable across files and lets Catalyst push
filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwatch.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One base table with its declared columns and types, rows untouched."""
    schema = schemas.BASE_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_event_messages(spark: SparkSession, root: str) -> DataFrame:
    """The stored topic dump: offset, partition, topic, timestamp, key, value."""
    return spark.read.schema(schemas.EVENT_MESSAGES).parquet(table_path(root, "event_messages"))


_ALIASES = {
    "customers": "dim_customers",
    "accounts": "dim_accounts",
    "ledger": "fact_transaction_ledger",
    "logs": "app_activity_logs",
    "cases": "support_cases",
    "interventions": "agent_intervention_log",
}


class Tables:
    """Lazy accessors for the base tables under one root folder.

    Each table is resolved once per instance (one file listing and schema
    resolution), and the same DataFrame is handed to every use in a job.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or (name not in _ALIASES and name != "events"):
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = (read_event_messages(self.spark, self.root) if name == "events"
                                  else self._read(_ALIASES[name]))
        return self._frames[name]

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
