"""One shared store of the bank's tables, by event date.

Seed loads, stream batches and retention runs append to the same tables and
read what the others wrote. Ledger, app logs and support cases lie in one
folder per calendar date of their event (``event_date=D/load=L``), so a
30-day window opens only its own days of a long history, and a late row joins
the date it belongs to. Customers and accounts, which have no such time, lie
by load alone.

A *load* is one unit of arrival: a seed load or one batch of one stream.
Writing a load again replaces exactly what that load wrote before and never a
row of another one, so every step can be repeated after a failure. The
intervention log counts the seed as its run 0 (see ``InterventionStore``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwatch.functions.timewin import as_timestamp, window_start
from churnwatch.sources import schemas
from churnwatch.sources.store import InterventionStore, ensure_table
from churnwatch.sources.tables import Tables

# The time that places a row of a fact table in its date folder.
EVENT_TIMES = {"fact_transaction_ledger": "posting_date",
               "app_activity_logs": "event_timestamp",
               "support_cases": "open_timestamp"}

LOADS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), True),
                             T.StructField("load", T.StringType(), True)])


class BankStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        for name in schemas.BASE_TABLES:
            if name != "agent_intervention_log":
                ensure_table(spark, self.path(name), self._schema(name), self._placed_by(name))
        ensure_table(spark, f"{self.root}/loads", LOADS_SCHEMA)
        self.contacts = InterventionStore(spark, self.path("agent_intervention_log"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @staticmethod
    def _placed_by(name: str) -> list[str]:
        return ["event_date", "load"] if name in EVENT_TIMES else ["load"]

    def _schema(self, name: str) -> T.StructType:
        places = {"event_date": T.DateType(), "load": T.StringType()}
        return T.StructType(list(schemas.BASE_TABLES[name].fields)
                            + [T.StructField(c, places[c], True) for c in self._placed_by(name)])

    def write(self, rows: DataFrame, name: str, load: str) -> None:
        """Store the rows of one load, replacing what the same load wrote before.

        Rows are brought together by date first, so a date gets few files of
        reasonable size however many tasks produced its rows; the runtime
        splits a date that is too large for one file.
        """
        columns = [F.col(c) for c in schemas.BASE_TABLES[name].fieldNames()]
        if name in EVENT_TIMES:
            columns.append(F.to_date(EVENT_TIMES[name]).alias("event_date"))
        placed = rows.select(*columns, F.lit(load).alias("load"))
        if name in EVENT_TIMES:
            placed = placed.hint("rebalance", "event_date")
        (placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy(*self._placed_by(name)).parquet(self.path(name)))

    def stored(self, name: str) -> DataFrame:
        """The table with the columns that place its rows (event date, load)."""
        return self.spark.read.schema(self._schema(name)).parquet(self.path(name))

    def read(self, name: str, since: dt.datetime | None = None, without: str | None = None) -> DataFrame:
        """The table's declared columns; with ``since``, of that date and later ones only.

        ``without`` names a load to leave out.
        """
        if name == "agent_intervention_log":
            return self.contacts.read()
        rows = self.stored(name)
        if since is not None and name in EVENT_TIMES:
            rows = rows.filter(F.col("event_date") >= F.lit(since.date()))
        if without is not None:
            rows = rows.filter(F.col("load") != without)
        return rows.select(*schemas.BASE_TABLES[name].fieldNames())

    def load(self, name: str, load: str) -> DataFrame:
        """What one load brought, whatever its dates."""
        return self.stored(name).filter(F.col("load") == load).select(
            *schemas.BASE_TABLES[name].fieldNames())

    def finished(self, name: str, load: str) -> bool:
        loads = self.spark.read.schema(LOADS_SCHEMA).parquet(f"{self.root}/loads")
        return not loads.filter((F.col("table_name") == name) & (F.col("load") == load)).isEmpty()

    def finish(self, name: str, load: str) -> None:
        """Record that a load is complete, which a crash in its middle leaves out."""
        self.spark.createDataFrame([(name, load)], LOADS_SCHEMA) \
            .write.mode("append").parquet(f"{self.root}/loads")

    def fillable(self, name: str, load: str) -> bool:
        """Whether the table is empty but for an unfinished attempt of this load."""
        return not self.finished(name, load) and \
            self.stored(name).filter(F.col("load") != load).isEmpty()

    def window(self, as_of, days: int = 30, without: str | None = None) -> StoredTables:
        """All tables for jobs that look back ``days`` from ``as_of``: older dates stay unread."""
        return StoredTables(self, window_start(as_timestamp(as_of), days), without)


class StoredTables(Tables):
    """The tables of a shared store under the names that jobs use."""

    def __init__(self, store: BankStore, since: dt.datetime | None = None, without: str | None = None):
        super().__init__(store.spark, store.root)
        self._store = store
        self._since = since
        self._without = without

    def _read(self, name: str) -> DataFrame:
        return self._store.read(name, self._since, self._without)
