"""A Merkle manifest of a table: one root that stands for every row, and proofs for each.

Rows are the leaves. Eight successive nodes at a time are hashed into their
parent: conditional aggregates spread the children into one column per slot, and
the columns together are what the parent hashes. Without the column of a child's
own slot they are its siblings, the part of the proof that this level adds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.session import workspace

FANOUT = 8
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What a proof adds at one level: the siblings before and behind the own slot.
PROOF = "array<struct<before string, behind string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts put together, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes ahead, so that no two rows read alike; '-' for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, CAPITALS, SMALL)


def _numbered(nodes: DataFrame, group: str, order: list[str], folder: str) -> DataFrame:
    """``nodes`` with their place (``at``, from 0) in their group, and its size (``n``).

    Rows are dealt to partitions by ranges of (group, order). A row's place is
    what earlier partitions hold of its group plus its number in its own, so a
    group with most of the rows needs no task of its own.
    """
    spark = nodes.sparkSession
    nodes.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn(
        "row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder).withColumn("part", F.shiftright("row", 33))
    counts = rows.groupBy(group, "part").agg(F.min("row").alias("first"), F.count("*").alias("own"))
    whole = Window.partitionBy(group)
    starts = counts.select(
        group, "part", "first",
        (F.sum("own").over(whole.orderBy("part")) - F.col("own")).alias("earlier"),
        F.sum("own").over(whole).alias("n"))
    return rows.join(starts, [group, "part"]).withColumn(
        "at", F.col("earlier") + F.col("row") - F.col("first")).drop(
        "row", "part", "first", "earlier")


def _pivoted(nodes: DataFrame, values: list[str]) -> DataFrame:
    """One row per parent: each child in the column of its slot, and the parent's hash."""
    slot = F.pmod("at", F.lit(FANOUT))
    parents = nodes.groupBy("tree", F.expr(f"at div {FANOUT}").alias("at")).agg(
        F.expr(f"(max(n) + {FANOUT - 1}) div {FANOUT}").alias("n"),
        *[F.max(F.when(slot == i, F.struct(*values))).alias(f"slot{i}") for i in range(FANOUT)])
    return parents.withColumn("hash", digest(*[_hash_in(i) for i in range(FANOUT)]))


def _hash_in(slot: int) -> Column:
    return F.coalesce(F.col(f"slot{slot}.hash"), F.lit(""))


def _children(parents: DataFrame, values: list[str], kept: list[str]) -> DataFrame:
    """Each child with its place and its proof: its siblings here, then the parent's proof.

    ``kept`` names what children take over from their parent as it is.
    """
    def child(i: int) -> Column:
        around = [F.concat(F.lit(""), *[_hash_in(j) for j in slots])
                  for slots in (range(i), range(i + 1, FANOUT))]
        step = F.array(F.struct(around[0].alias("before"), around[1].alias("behind")))
        return F.when(F.col(f"slot{i}").isNotNull(), F.struct(
            (F.col("at") * FANOUT + i).alias("at"), F.col(f"slot{i}").alias("node"),
            F.concat(step, "proof").alias("proof")))

    return parents.select("tree", *kept, F.explode(F.array_compact(F.array(
        *[child(i) for i in range(FANOUT)]))).alias("child")).select(
        "tree", "child.at", *[f"child.node.{v}" for v in values], *kept, "child.proof")


def _grown(leaves: DataFrame, values: list[str], folder: str) -> tuple[list[DataFrame], DataFrame]:
    """All levels above the leaves, lowest first, and the root (tree, hash) of each tree.

    ``leaves`` has tree, at, n, hash and ``values``, which the lowest level keeps.
    """
    spark, levels = leaves.sparkSession, []
    roots, nodes = leaves.where("n = 1").select("tree", "hash"), leaves.where("n > 1")
    while not nodes.isEmpty():
        _pivoted(nodes, values if not levels else ["hash"]).write.parquet(f"{folder}/{len(levels)}")
        levels.append(spark.read.parquet(f"{folder}/{len(levels)}"))
        roots = roots.unionByName(levels[-1].where("n = 1").select("tree", "hash"))
        nodes = levels[-1].where("n > 1")
    return levels, roots


def _proven(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame,
            values: list[str]) -> DataFrame:
    """Every leaf (tree, ``values``) with its proof and the other columns of its tree's top.

    ``tops`` has the proof (tree, proof, ...) of each tree's root. Proofs come down
    level by level, so that only an eighth of the leaves meets a join.
    """
    kept = [c for c in tops.columns if c not in ("tree", "proof")]
    columns = ["tree", *values, *kept, "proof"]
    proven = leaves.where("n = 1").join(tops, "tree").select(*columns)
    above = None
    for depth in range(len(levels) - 1, -1, -1):
        parents = levels[depth].where("n = 1").join(tops, "tree")
        if above is not None:
            parents = parents.unionByName(levels[depth].where("n > 1").join(above, ["tree", "at"]))
        above = _children(parents, values if depth == 0 else [], kept)
    return proven if above is None else proven.unionByName(above.select(*columns))


def build_manifest(table: DataFrame, columns: list[str], tree: str, order: str,
                   changed: dict[str, Column] | None = None) -> DataFrame:
    """A Merkle tree over the rows of ``table``, with a proof for every row.

    A leaf hashes the ``columns`` of a row, each with its length. Rows with one
    value of ``tree`` form a tree of their own, in ascending ``order``; its root
    is their subroot, and the subroots, in order of that value, form the tree
    above. ``changed`` gives columns other contents, as a copy of the table to be
    verified might have: each row's changed leaf is folded with the proof that
    belongs to the original.

    Returns (``order``, leaf, subroot, root, proof, folded_root, verified). Nulls
    are values of their own and come first, as empty texts do among texts. Rows
    that are equal in ``order`` are sorted by their hash, so repeated rows are
    leaves of their own and their order doesn't matter. A single row is its own
    root, with an empty proof; an empty table gives no rows.
    """
    spark = table.sparkSession
    folder = workspace(spark, "manifest")
    changed = changed or {}
    leaf = digest(*[field(F.col(c)) for c in columns])
    other = digest(*[field(changed.get(c, F.col(c))) for c in columns])
    # A prefix sets null apart from the empty text and keeps the order by bytes.
    table.select(F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),
                 F.col(order).alias("id"), leaf.alias("hash"), other.alias("other")).write.parquet(
        f"{folder}/leaves")
    values = ["hash", "id", "other"]
    leaves = _numbered(spark.read.parquet(f"{folder}/leaves"), "tree", ["id", "hash"],
                       f"{folder}/order")
    levels, roots = _grown(leaves, values, f"{folder}/levels")
    roots.select(F.lit("").alias("all"), F.col("tree").alias("name"), "hash").write.parquet(
        f"{folder}/subroots")

    subroots = _numbered(spark.read.parquet(f"{folder}/subroots"), "all", ["name"],
                         f"{folder}/names").withColumnRenamed("all", "tree")
    named = ["hash", "name"]
    upper, root = _grown(subroots, named, f"{folder}/upper")
    tops = root.select("tree", F.col("hash").alias("root"), F.array().cast(PROOF).alias("proof"))
    _proven(subroots, upper, tops, named).select(
        F.col("name").alias("tree"), F.col("hash").alias("subroot"), "root", "proof").write.parquet(
        f"{folder}/tops")

    rows = _proven(leaves, levels, spark.read.parquet(f"{folder}/tops"), values)
    folded = F.aggregate("proof", F.col("other"),
                         lambda node, step: digest(step["before"], node, step["behind"]))
    return rows.withColumn("folded_root", folded).select(
        F.col("id").alias(order), F.col("hash").alias("leaf"), "subroot", "root",
        F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["behind"])),
                     "").alias("proof"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
