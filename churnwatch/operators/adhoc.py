"""Ad-hoc, parameter-bound, read-only SQL over the registered tables.

Analysts (or a text-to-SQL front end) supply a SELECT statement and named
parameters. Values travel as bound parameters, never spliced into the text,
and the statement is wrapped as a subquery, so DDL and DML fail to parse.
This guards against accidents; it is not a sandbox.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register(views: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under the given names (session-scoped views)."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def run_query(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run one read-only statement with named ``:parameters`` bound from ``args``.

    A second statement does not parse inside the brackets. The closing bracket
    stands on a line of its own, so the statement may end in a comment.
    """
    statement = sql.strip().rstrip(";")
    return spark.sql(f"SELECT * FROM ({statement}\n) AS adhoc_query", args=args or {})
