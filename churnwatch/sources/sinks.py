"""Appending rows to stored base tables.

``append`` brings rows to the table's declared schema: columns the rows omit
take the table default (account status 'ACTIVE', creation time = the load
time) or NULL. ``load_if_empty`` appends only into an empty table, which
makes a seed load safe to run twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from churnwatch.functions.timewin import ts_literal
from churnwatch.sources import schemas
from churnwatch.sources.store import ensure_table


def to_table_schema(df: DataFrame, table: str, load_time: dt.datetime) -> DataFrame:
    """Rows in the table's column order and types, defaults filled in."""
    schema = schemas.BASE_TABLES[table]
    defaults = schemas.DEFAULTS.get(table, {})
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            value = defaults[field.name]
            literal = ts_literal(load_time) if value == "now" else F.lit(value)
            cols.append(literal.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_stored(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The table stored at ``path``, created empty if it does not exist yet."""
    ensure_table(spark, path, schemas.BASE_TABLES[table])
    return spark.read.schema(schemas.BASE_TABLES[table]).parquet(path)


def append(df: DataFrame, path: str, table: str, load_time: dt.datetime) -> int:
    """Append rows to the table stored at ``path``; returns the rows written."""
    counter = Observation(f"append_{table}")
    rows = to_table_schema(df, table, load_time).observe(counter, F.count(F.lit(1)).alias("n"))
    rows.write.mode("append").parquet(path)
    return int(counter.get["n"])


def is_empty(spark: SparkSession, path: str, table: str) -> bool:
    return read_stored(spark, path, table).isEmpty()


def load_if_empty(df: DataFrame, path: str, table: str, load_time: dt.datetime) -> tuple[bool, int]:
    """Append only when the target holds no rows; returns (loaded, rows written)."""
    if not is_empty(df.sparkSession, path, table):
        return False, 0
    return True, append(df, path, table, load_time)
