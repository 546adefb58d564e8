"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task. When one account
holds a third of the ledger, that task does a third of the work. Adaptive
execution splits oversized partitions at runtime, but it measures partitions
in compressed bytes, and the rows of one hot key compress very well, so a hot
key can go unnoticed. ``salted_join`` splits hot keys explicitly:

1. count rows per key on a seeded sample sized so that a key with
   ``rows_per_task`` rows is expected to appear about 64 times (the whole
   input when that fraction reaches 1), and keep the keys whose estimated
   count exceeds ``rows_per_task``; there are at most about
   ``rows / rows_per_task`` of them, which bounds the broadcast, and the
   counting shuffle carries only sampled keys, not one row per key;
2. give each row of a hot key a salt in ``[0, ceil(count / rows_per_task))``
   from a hash of its own values (deterministic, so a retried task puts every
   row in the same place), and every other row salt 0;
3. replicate the other side's rows of hot keys once per salt;
4. join on (key, salt).

Each hot key is then processed by several tasks of about ``rows_per_task``
rows each, and no row is dropped or duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_TASK = 2_000_000
SAMPLED_HITS = 64
SAMPLE_SEED = 17

_SALT = "__salt"
_SALTS = "__salts"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def hot_keys(df: DataFrame, key: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """(key, number of salts) for keys holding more than ``rows_per_task`` rows.

    Counts are estimated from a seeded Bernoulli sample; a key near the
    threshold may be split or not, which changes only how work is spread,
    never the join result.
    """
    fraction = min(1.0, SAMPLED_HITS / rows_per_task)
    keys = df.select(key).filter(f"{_quote(key)} IS NOT NULL")
    if fraction < 1.0:
        keys = keys.sample(withReplacement=False, fraction=fraction, seed=SAMPLE_SEED)
    counts = keys.groupBy(key).agg(F.expr(f"count(1) / {fraction!r}D AS n"))
    return counts.filter(f"n > {rows_per_task}").selectExpr(
        _quote(key), f"CAST(ceil(n / {rows_per_task}) AS INT) AS {_SALTS}")


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys of ``big`` split across tasks.

    ``how`` is ``"inner"`` or ``"left"`` (``big`` preserved).
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how}")
    hot = F.broadcast(hot_keys(big, key, rows_per_task))
    big_cols = [_quote(c) for c in big.columns]
    small_cols = [_quote(c) for c in small.columns]
    salted_big = big.join(hot, key, "left").selectExpr(
        *big_cols,
        f"CASE WHEN {_SALTS} IS NULL THEN 0"
        f" ELSE CAST(pmod(xxhash64({', '.join(big_cols)}), {_SALTS}) AS INT) END AS {_SALT}")
    salted_small = small.join(hot, key, "left").selectExpr(
        *small_cols,
        f"explode(CASE WHEN {_SALTS} IS NULL THEN array(0)"
        f" ELSE sequence(0, {_SALTS} - 1) END) AS {_SALT}")
    return salted_big.join(salted_small, [key, _SALT], how).drop(_SALT)
