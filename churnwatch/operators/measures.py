"""Named metrics over the analyst view and the intervention log.

A metric set is a dictionary of named aggregate columns plus named
dimensions. ``measure`` applies an optional filter, groups by the chosen
dimensions and computes the chosen measures in one aggregation, so analysts
can cut the same definitions any way without rewriting SQL.

Sums of money are taken in whole cents and means of fractional values as
decimal sums, so results do not depend on how rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwatch.functions.exact import cents_to_money, exact_mean, to_cents, to_units


def _decimal_mean(col: str) -> Column:
    """Mean of a double column summed as decimal, so the sum is order-free."""
    total = F.sum(F.col(col).cast("decimal(38,18)"))
    return (total / F.count(col)).cast("double")


def _mean(col: str) -> Column:
    return F.avg(F.col(col).cast("double"))


# Measures of the analyst view (one row per prediction).
CUSTOMER_MEASURES: dict[str, Callable[[], Column]] = {
    "avg_churn_score": lambda: exact_mean(F.sum(to_units("churn_score", 1000)),
                                          F.count("churn_score"), 1000),
    "avg_txn_count": lambda: _mean("txn_count_30d"),
    "avg_error_count": lambda: _mean("error_count_30d"),
    "avg_support_cases": lambda: _mean("support_cases_30d"),
    "avg_sentiment": lambda: _decimal_mean("avg_sentiment"),
    "avg_active_days": lambda: _mean("active_days_30d"),
    "total_spend": lambda: cents_to_money(F.sum(to_cents("total_spend_30d"))),
    "total_wire_out": lambda: cents_to_money(F.sum(to_cents("wire_out_30d"))),
    "customer_count": lambda: F.count_distinct("customer_id"),
}

CUSTOMER_DIMENSIONS: dict[str, Callable[[], Column]] = {
    name: (lambda n=name: F.col(n)) for name in [
        "customer_id", "full_name", "email", "segment", "risk_class", "email_sent_7d",
        "computed_at", "email_sent_at"]
}

# Measures of interventions related to the analyst view.
INTERVENTION_MEASURES: dict[str, Callable[[], Column]] = {
    "emails": lambda: F.count(F.lit(1)),
    "avg_intervention_score": lambda: _decimal_mean("intervention_score"),
}

INTERVENTION_DIMENSIONS: dict[str, Callable[[], Column]] = {
    "intervention_id": lambda: F.col("intervention_id"),
    "customer_id": lambda: F.col("customer_id"),
    "generated_email": lambda: F.col("generated_email"),
    "created_at": lambda: F.col("created_at"),
    "created_day": lambda: F.date_trunc("day", F.col("created_at")).cast("timestamp_ntz"),
    "created_week": lambda: F.date_trunc("week", F.col("created_at")).cast("timestamp_ntz"),
    "created_month": lambda: F.date_trunc("month", F.col("created_at")).cast("timestamp_ntz"),
    **{name: (lambda n=name: F.col(n)) for name in [
        "segment", "risk_class", "churn_score", "full_name", "email", "email_sent_7d",
        "computed_at", "email_sent_at"]},
}


def measure(df: DataFrame, measures: list[str], by: list[str],
            where: Column | None = None,
            catalogue: dict[str, Callable[[], Column]] = CUSTOMER_MEASURES,
            dimensions: dict[str, Callable[[], Column]] = CUSTOMER_DIMENSIONS) -> DataFrame:
    """Filter, group by named dimensions and compute named measures."""
    unknown = [m for m in measures if m not in catalogue] + \
              [d for d in by if d not in dimensions]
    if unknown:
        raise KeyError(f"unknown measures or dimensions: {unknown}")
    rows = df.filter(where) if where is not None else df
    keyed = rows.select("*", *[dimensions[d]().alias(f"__dim_{d}") for d in by])
    grouped = keyed.groupBy(*[f"__dim_{d}" for d in by]).agg(
        *[catalogue[m]().alias(m) for m in measures])
    for d in by:
        grouped = grouped.withColumnRenamed(f"__dim_{d}", d)
    return grouped.select(*by, *measures)


def interventions_with_customers(interventions: DataFrame, view: DataFrame) -> DataFrame:
    """Each intervention with every view row of its customer, or once with NULLs."""
    attrs = view.select("customer_id", "full_name", "email", "segment", "risk_class",
                        "churn_score", "computed_at", "email_sent_7d", "email_sent_at")
    logged = interventions.select(
        "intervention_id", "customer_id",
        F.col("churn_score").alias("intervention_score"), "generated_email", "created_at")
    return logged.join(attrs, "customer_id", "left")


def _as_text(df: DataFrame, name: str) -> Column:
    """A dimension's value as text: times with microseconds, the rest as stored."""
    if dict(df.dtypes)[name] == "timestamp_ntz":
        return F.date_format(name, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.col(name).cast("string")


def by_value(df: DataFrame, dimensions: list[str], carried: list[str]) -> DataFrame:
    """One row per row and dimension: ``dimension``, ``value`` and the ``carried`` columns.

    Grouped by dimension and value, this cuts a table along every dimension in
    one pass: the rows multiply in the task that reads them, where they are
    combined again before anything is shuffled.
    """
    cuts = F.array(*[F.struct(F.lit(d).alias("dimension"), _as_text(df, d).alias("value"))
                     for d in dimensions])
    return df.select(*carried, F.inline(cuts))


LOG_BREAKDOWN = ["intervention_id", "customer_id", "generated_email", "created_at"]
CUSTOMER_BREAKDOWN = ["full_name", "email", "segment", "risk_class", "email_sent_7d", "computed_at",
                      "email_sent_at"]


def intervention_breakdown(interventions: DataFrame, view: DataFrame) -> DataFrame:
    """Every intervention measure for every value of every declared dimension.

    The log's own dimensions count each message once; the customer's count it
    once per view row of that customer, or once under NULL if there is none.
    """
    related = interventions_with_customers(interventions, view)
    logged = interventions.withColumnRenamed("churn_score", "intervention_score")
    cut = by_value(logged, LOG_BREAKDOWN, ["intervention_score"]).unionByName(
        by_value(related, CUSTOMER_BREAKDOWN, ["intervention_score"]))
    return cut.groupBy("dimension", "value").agg(
        *[measure_of().alias(name) for name, measure_of in INTERVENTION_MEASURES.items()])
