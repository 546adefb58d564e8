"""Loading jobs: table appends, seed loads, key audits, samples and batch landing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwatch.functions.timewin import DEFAULT_AS_OF, as_timestamp
from churnwatch.operators import quality
from churnwatch.session import workspace
from churnwatch.sources import schemas, sinks
from churnwatch.sources.tables import read_event_messages, read_table
from churnwatch.streaming.ingest import IngestTables, land_batch

SEED_TABLES = ["dim_customers", "dim_accounts", "fact_transaction_ledger", "app_activity_logs",
               "support_cases"]


def key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Breaches of the declared primary, unique and foreign keys, one row per check."""
    return quality.audit_keys({name: read_table(spark, root, name)
                               for name in schemas.BASE_TABLES})


def hot_key_profile(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The busiest keys of each fact table and their share of its rows."""
    return quality.hot_key_profile({name: read_table(spark, root, name)
                                    for name in schemas.BASE_TABLES}, k)


def sample_rows(spark: SparkSession, root: str, n: int = 100, seed: int = 7) -> DataFrame:
    """A seeded, fixed-size sample of customer rows."""
    return quality.sample_rows(read_table(spark, root, "dim_customers"), n, seed)


def bulk_append(spark: SparkSession, root: str, load_time=DEFAULT_AS_OF) -> DataFrame:
    """Customer rows without ``created_at`` appended to a new table, read back."""
    target = workspace(spark, "customers-append")
    rows = read_table(spark, root, "dim_customers").drop("created_at")
    sinks.append(rows, target, "dim_customers", as_timestamp(load_time))
    return spark.read.schema(schemas.CUSTOMERS).parquet(target)


LOAD_SCHEMA = T.StructType([T.StructField("call", T.IntegerType(), False),
                            T.StructField("loaded", T.BooleanType(), False),
                            T.StructField("target_rows", T.LongType(), False)])


def load_if_empty(spark: SparkSession, root: str, load_time=DEFAULT_AS_OF) -> DataFrame:
    """Two loads of the support cases into one new table; only the first appends."""
    target = workspace(spark, "cases-load")
    rows = read_table(spark, root, "support_cases")
    results = []
    for call in (1, 2):
        loaded, _ = sinks.load_if_empty(rows, target, "support_cases", as_timestamp(load_time))
        stored = spark.read.schema(schemas.CASES).parquet(target).count()
        results.append((call, loaded, stored))
    return spark.createDataFrame(results, LOAD_SCHEMA)


SEED_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False),
                            T.StructField("loaded", T.BooleanType(), False),
                            T.StructField("rows_appended", T.LongType(), False),
                            T.StructField("rows_rejected", T.LongType(), False)])


def load_seed(spark: SparkSession, root: str, target_root: str,
              load_time: dt.datetime) -> list[tuple[str, bool, int, int]]:
    """Load each seed table into its target when the target is empty.

    Rows failing the table contract go to ``<target_root>/rejects`` with the
    table name and reason; repeated rows, repeated keys and orphans are
    loaded as they are.
    """
    results = []
    for table in SEED_TABLES:
        target = f"{target_root}/{table}"
        if not sinks.is_empty(spark, target, table):
            results.append((table, False, 0, 0))
            continue
        # Two passes over the raw table (valid rows, then rejects) instead of
        # caching it: a columnar rescan is cheaper than caching a whole table.
        checked = quality.check_rows(read_table(spark, root, table), table)
        valid = checked.filter(F.col("valid")).drop("valid", "reason")
        appended = sinks.append(valid, target, table, load_time)
        counter = Observation(f"rejected_{table}")
        rejected_rows = checked.filter(~F.col("valid")).select(
            F.lit(table).alias("table_name"), "reason",
            F.to_json(F.struct(*[F.col(c) for c in schemas.BASE_TABLES[table].fieldNames()]))
            .alias("row")).observe(counter, F.count(F.lit(1)).alias("n"))
        rejected_rows.write.mode("append").parquet(f"{target_root}/rejects")
        results.append((table, True, appended, int(counter.get["n"])))
    return results


def seed_load(spark: SparkSession, root: str, load_time=DEFAULT_AS_OF) -> DataFrame:
    """Seed five new tables twice: the second run must change nothing."""
    target_root = workspace(spark, "seed")
    first = load_seed(spark, root, target_root, as_timestamp(load_time))
    load_seed(spark, root, target_root, as_timestamp(load_time))
    return spark.createDataFrame(first, SEED_SCHEMA)


ROUTED_SCHEMA = T.StructType([T.StructField("target", T.StringType(), False),
                              T.StructField("rows", T.LongType(), False)])


def routed_append(spark: SparkSession, root: str, batch_id: int = 0) -> DataFrame:
    """Land all stored messages as one batch, twice; rows appended per target."""
    tables = IngestTables(f"{workspace(spark, 'routed-append')}/tables")
    messages = read_event_messages(spark, root)
    land_batch(messages, batch_id, tables)
    landed = land_batch(messages, batch_id, tables)
    rows = [(name, n) for name, n in landed.items() if name != "rejects" and n > 0]
    stored = {name: tables.read(spark, name).count() for name, _ in rows}
    if any(stored[name] != n for name, n in rows):
        raise RuntimeError(f"replayed batch changed the stored rows: {stored} vs {rows}")
    return spark.createDataFrame(rows, ROUTED_SCHEMA)
