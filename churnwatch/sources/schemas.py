"""Declared schemas of the base tables, their row contracts and defaults.

Each base table has a fixed column list and types. The row contract is what
the table definitions require of every inserted row: required (NOT NULL)
columns and maximum text lengths in characters. Spark's own VARCHAR type would fail a
whole write on one long value, so columns stay ``StringType`` and the limits
are checked row by row (see ``operators.quality.check_rows``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
NTZ = T.TimestampNTZType()
DATE = T.DateType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


CUSTOMERS = _schema(
    ("customer_id", S), ("full_name", S), ("email", S), ("segment", S),
    ("join_date", DATE), ("risk_profile_score", D), ("created_at", NTZ))

ACCOUNTS = _schema(
    ("account_id", S), ("customer_id", S), ("product_code", S),
    ("available_balance", D), ("account_status", S), ("opened_date", DATE))

LEDGER = _schema(
    ("transaction_ref", S), ("account_id", S), ("posting_date", NTZ),
    ("transaction_code", S), ("amount", D), ("merchant_description", S),
    ("merchant_category_code", S), ("channel_id", S))

LOGS = _schema(
    ("log_id", S), ("customer_id", S), ("event_type", S), ("event_timestamp", NTZ),
    ("device_os", S), ("page_url", S), ("error_code", S))

CASES = _schema(
    ("case_id", S), ("customer_id", S), ("open_timestamp", NTZ), ("channel", S),
    ("category", S), ("sentiment_score", D), ("transcript_text", S))

INTERVENTIONS = _schema(
    ("intervention_id", S), ("customer_id", S), ("churn_score", D),
    ("generated_email", S), ("created_at", NTZ))

# The event topic as a broker hands it over (the Kafka source's columns).
EVENT_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", S, True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

BASE_TABLES: dict[str, T.StructType] = {
    "dim_customers": CUSTOMERS,
    "dim_accounts": ACCOUNTS,
    "fact_transaction_ledger": LEDGER,
    "app_activity_logs": LOGS,
    "support_cases": CASES,
    "agent_intervention_log": INTERVENTIONS,
}

# Row contracts per table: required columns, then maximum lengths in
# characters, both in declaration order.
REQUIRED: dict[str, list[str]] = {
    "dim_customers": ["customer_id", "full_name", "join_date"],
    "dim_accounts": ["account_id", "customer_id"],
    "fact_transaction_ledger": ["transaction_ref", "account_id", "posting_date", "amount"],
    "app_activity_logs": ["log_id", "customer_id", "event_timestamp"],
    "support_cases": ["case_id", "customer_id", "open_timestamp"],
    "agent_intervention_log": ["intervention_id", "customer_id"],
}

MAX_LENGTH: dict[str, dict[str, int]] = {
    "dim_customers": {"customer_id": 20, "full_name": 100, "email": 100, "segment": 30},
    "dim_accounts": {"account_id": 20, "customer_id": 20, "product_code": 10,
                     "account_status": 10},
    "fact_transaction_ledger": {"transaction_ref": 20, "account_id": 20,
                                "transaction_code": 50, "merchant_description": 255,
                                "merchant_category_code": 10, "channel_id": 20},
    "app_activity_logs": {"log_id": 20, "customer_id": 20, "event_type": 50,
                          "device_os": 20, "page_url": 255, "error_code": 20},
    "support_cases": {"case_id": 20, "customer_id": 20, "channel": 20, "category": 20},
    "agent_intervention_log": {"intervention_id": 36, "customer_id": 20},
}

# Column defaults applied when an insert omits the column; "now" means the
# load time the caller passes in.
DEFAULTS: dict[str, dict[str, str]] = {
    "dim_customers": {"created_at": "now"},
    "dim_accounts": {"account_status": "ACTIVE"},
    "agent_intervention_log": {"created_at": "now"},
}

# Declared keys: primary key per table, unique e-mail, and foreign keys as
# (child table, child column, parent table, parent column).
PRIMARY_KEYS: dict[str, str] = {
    "dim_customers": "customer_id",
    "dim_accounts": "account_id",
    "fact_transaction_ledger": "transaction_ref",
    "app_activity_logs": "log_id",
    "support_cases": "case_id",
    "agent_intervention_log": "intervention_id",
}

FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("dim_accounts", "customer_id", "dim_customers", "customer_id"),
    ("fact_transaction_ledger", "account_id", "dim_accounts", "account_id"),
    ("app_activity_logs", "customer_id", "dim_customers", "customer_id"),
    ("support_cases", "customer_id", "dim_customers", "customer_id"),
    ("agent_intervention_log", "customer_id", "dim_customers", "customer_id"),
]
