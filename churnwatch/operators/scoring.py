"""Rule-based churn score, risk classes and per-customer predictions.

The score is the sum of five fixed rules over the features, limited to
[0, 1]. It is computed in integer points (hundredths) so that sums are exact
(three 0.20 rules give exactly 0.60) and converted to double once. Every rule
is a parameter; the defaults are the production rules below.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwatch.functions.timewin import DEFAULT_AS_OF, as_timestamp


@dataclass(frozen=True)
class Rule:
    """Adds ``points`` hundredths when ``column <op> threshold`` holds."""
    column: str
    op: str
    threshold: float
    points: int

    def sql(self) -> str:
        if self.op not in (">", ">=", "<", "<="):
            raise ValueError(f"unsupported comparison {self.op}")
        return f"`{self.column}` {self.op} {float(self.threshold)!r}D"

    def fires(self) -> Column:
        return F.expr(self.sql())


# The production rules: large outgoing wires, many support cases, unhappy
# cases, many app errors, and little app activity (points are hundredths).
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule("wire_out_30d", ">", 5000, 25),
    Rule("support_cases_30d", ">", 2, 20),
    Rule("avg_sentiment", "<", 0.4, 20),
    Rule("error_count_30d", ">", 5, 15),
    Rule("active_days_30d", "<", 5, 20),
)

# Risk bands on the score, in points: HIGH from 0.70, MEDIUM from 0.40.
HIGH_FROM = 70
MEDIUM_FROM = 40


def score_points_sql(rules=DEFAULT_RULES) -> str:
    """SQL of the clamped rule sum in integer points (0..100)."""
    terms = " + ".join(f"(CASE WHEN {rule.sql()} THEN {int(rule.points)} ELSE 0 END)"
                       for rule in rules)
    return f"least(100, greatest(0, {terms or '0'}))"


def score_points(rules=DEFAULT_RULES) -> Column:
    """The clamped rule sum in integer points (0..100)."""
    return F.expr(score_points_sql(rules))


def points_to_score(points: str | Column) -> Column:
    if isinstance(points, str):
        return F.expr(f"CAST(`{points}` AS DOUBLE) / 100.0D")
    return points.cast("double") / F.lit(100.0)


def risk_class_sql(points: str) -> str:
    return (f"CASE WHEN `{points}` >= {HIGH_FROM} THEN 'HIGH' "
            f"WHEN `{points}` >= {MEDIUM_FROM} THEN 'MEDIUM' ELSE 'LOW' END")


def risk_class_of_points(points: str | Column) -> Column:
    if isinstance(points, str):
        return F.expr(risk_class_sql(points))
    return (F.when(points >= HIGH_FROM, F.lit("HIGH"))
             .when(points >= MEDIUM_FROM, F.lit("MEDIUM"))
             .otherwise(F.lit("LOW")))


def classify(score: str | Column) -> Column:
    """HIGH from 0.7, MEDIUM from 0.4, else LOW, on an exact score.

    The score is first brought back to integer points, so a double that is
    the nearest representation of 0.7 still counts as 0.7.
    """
    c = F.col(score) if isinstance(score, str) else score
    return risk_class_of_points(F.round(c * 100).cast("int"))


def score(features: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Feature rows plus ``score_points`` and ``churn_score``."""
    points = score_points_sql(rules)
    return features.selectExpr("*", f"{points} AS score_points",
                               f"CAST({points} AS DOUBLE) / 100.0D AS churn_score")


def predict(features: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF,
            rules=DEFAULT_RULES, keep: Sequence[str] = ()) -> DataFrame:
    """One prediction per customer row: profile, score, class and ``computed_at``.

    The features hold one row per id, so the inner join keeps every customer
    row once; a repeated id gives several predictions with one score. ``keep``
    names features to return as well.
    """
    scored = features.selectExpr("customer_id", f"{score_points_sql(rules)} AS score_points", *keep)
    profile = customers.select("customer_id", "full_name", "segment", "email")
    computed_at = as_timestamp(as_of).isoformat(sep=" ", timespec="microseconds")
    return profile.join(scored, "customer_id").selectExpr(
        "customer_id", "full_name", "segment", "email",
        "CAST(score_points AS DOUBLE) / 100.0D AS churn_score",
        f"{risk_class_sql('score_points')} AS risk_class",
        f"TIMESTAMP_NTZ '{computed_at}' AS computed_at", *keep)


RULE_NAMES = ("large_wires", "many_cases", "unhappy_cases", "many_errors", "low_activity")


def rule_hits(features: DataFrame, rules=DEFAULT_RULES, names=RULE_NAMES) -> DataFrame:
    """Per rule: how many feature rows it fires for, and their share of all rows.

    One aggregation computes every rule's count; ``unpivot`` turns the single
    result row into one row per rule.
    """
    agg = features.agg(F.expr("count(1) AS rows"), *[
        F.expr(f"CAST(sum(CASE WHEN {rule.sql()} THEN 1 ELSE 0 END) AS BIGINT) AS {name}")
        for rule, name in zip(rules, names)])
    long = agg.unpivot(["rows"], list(names), "rule", "customers")
    return long.select(
        "rule", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.when(F.col("rows") > 0, F.col("customers") / F.col("rows")).alias("share"))
