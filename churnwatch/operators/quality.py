"""Row contracts, key audits and seeded sampling.

The table definitions declare NOT NULL columns, text lengths, primary, unique
and foreign keys, but the data does not honour the keys. Instead of failing
a whole load, ``check_rows`` marks each row valid or not with the first
failing column, and ``audit_keys`` counts key breaches so they can be
reported without changing any row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.sources import schemas


def first_failure(table: str, columns: list[str], prefix: str = "") -> Column:
    """Text naming the first column (in table order) that breaks the contract.

    ``prefix`` addresses the columns inside a struct (``"row."``).
    """
    required = set(schemas.REQUIRED[table])
    limits = schemas.MAX_LENGTH[table]
    order = schemas.BASE_TABLES[table].fieldNames()
    reason = F.lit(None).cast("string")
    for name in reversed([c for c in order if c in columns]):
        col = F.col(f"{prefix}{name}")
        if name in limits:
            reason = F.when(F.char_length(col) > limits[name],
                            F.lit(f"{name}: longer than {limits[name]} characters")).otherwise(reason)
        if name in required:
            reason = F.when(col.isNull(), F.lit(f"{name}: missing")).otherwise(reason)
    return reason


def check_rows(df: DataFrame, table: str) -> DataFrame:
    """Every input row plus ``valid`` and ``reason`` (NULL when valid)."""
    reason = first_failure(table, df.columns)
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()) \
             .select(*df.columns, "valid", "reason")


def split_rows(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``reason``) of one table."""
    checked = check_rows(df, table)
    valid = checked.filter(F.col("valid")).drop("valid", "reason")
    rejected = checked.filter(~F.col("valid")).drop("valid")
    return valid, rejected


def _one_row(table: str, check: str, count: Column, df: DataFrame) -> DataFrame:
    return df.agg(F.coalesce(count, F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "violations")


def duplicated_values(df: DataFrame, column: str) -> DataFrame:
    """One summary row: how many non-NULL values of ``column`` occur more than once."""
    per_value = df.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("n"))
    return per_value.agg(F.sum(F.when(F.col("n") > 1, F.lit(1)).otherwise(F.lit(0)))
                         .alias("violations"))


def orphan_rows(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One summary row: child rows whose value matches no parent key.

    Child rows are first counted per value (partial aggregation collapses a
    hot value before the shuffle); only the distinct values meet the parent
    keys in the anti-join.
    """
    per_value = child.groupBy(F.col(child_col).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_col).alias("k")).distinct()
    return per_value.join(keys, "k", "left_anti").agg(F.sum("n").alias("violations"))


def audit_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Twelve rows (table_name, check_name, violations), zero counts included."""
    parts = []
    for table, key in schemas.PRIMARY_KEYS.items():
        summary = duplicated_values(tables[table], key)
        parts.append(_one_row(table, "primary_key", F.first("violations"), summary))
    emails = duplicated_values(tables["dim_customers"], "email")
    parts.append(_one_row("dim_customers", "unique_email", F.first("violations"), emails))
    for child, child_col, parent, parent_col in schemas.FOREIGN_KEYS:
        summary = orphan_rows(tables[child], child_col, tables[parent], parent_col)
        parts.append(_one_row(child, "foreign_key", F.first("violations"), summary))
    return reduce(DataFrame.unionByName, parts)


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """A fixed-size seeded sample: the ``n`` rows with the smallest seeded hash.

    The hash is a function of the seed, the row's values and, among identical
    rows, the copy's number, so the sample does not depend on partitioning and
    copies are drawn independently. The sort runs as a per-partition top-n and
    one small merge.
    """
    cols = [F.col(c) for c in df.columns]
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).select(
        *cols, F.explode(F.sequence(F.lit(1), F.col("__n"))).alias("__copy"))
    key = F.xxhash64(F.lit(seed), F.col("__copy"), *cols)
    return copies.orderBy(key, *[c.asc_nulls_last() for c in cols]).limit(n).drop("__copy")


# The keys whose concentration decides how joins and aggregations split:
# (table, key column).
HOT_KEY_COLUMNS = [
    ("fact_transaction_ledger", "account_id"),
    ("app_activity_logs", "customer_id"),
    ("support_cases", "customer_id"),
    ("agent_intervention_log", "customer_id"),
    ("dim_accounts", "customer_id"),
]


def key_profile(df: DataFrame, table: str, column: str, k: int = 20) -> DataFrame:
    """The ``k`` keys of ``column`` holding the most rows, with their share.

    Rows are counted per key with map-side partial aggregation; the top k is
    a per-partition top-k and one small merge; the table's row count is one
    aggregate value.
    """
    total = df.count()
    per_key = df.groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    top = per_key.orderBy(F.col("rows").desc(), F.col("key").asc_nulls_last()).limit(k)
    return top.selectExpr(
        f"'{table}' AS table_name", f"'{column}' AS key_column", "key", "rows",
        f"CAST(rows AS DOUBLE) / {max(total, 1)}D AS share")


def hot_key_profile(tables: dict[str, DataFrame], k: int = 20) -> DataFrame:
    """Top keys per (table, key column), ranked within each table."""
    parts = [key_profile(tables[t], t, c, k) for t, c in HOT_KEY_COLUMNS]
    ranked = reduce(DataFrame.unionByName, parts).withColumn(
        "rank", F.row_number().over(
            Window.partitionBy("table_name").orderBy(F.col("rows").desc(),
                                                     F.col("key").asc_nulls_last())).cast("int"))
    return ranked.select("table_name", "key_column", "rank", "key", "rows", "share")
