"""The manifest against a Merkle tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from churnwatch.llm import manifest

COLUMNS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, hash string, tree string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(hashes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the siblings before and behind it on every level."""
    proofs, members, nodes = [[] for _ in hashes], [[i] for i in range(len(hashes))], hashes
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for node in run:
                step = ("".join(nodes[i] for i in run if i < node),
                        "".join(nodes[i] for i in run if i > node))
                for leaf in members[node]:
                    proofs[leaf].append(step)
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def brute_force(rows: list[tuple], change) -> list[tuple]:
    trees: dict = {}
    for row in rows:
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    grown = {}
    for name in names:
        leaves = sorted(trees[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        grown[name] = (leaves, *climb([leaf_of(r) for r in leaves]))
    root, upper = climb([grown[name][1] for name in names])
    out = []
    for place, name in enumerate(names):
        leaves, subroot, proofs = grown[name]
        for row, proof in zip(leaves, proofs):
            node = leaf_of(change(row))
            for before, behind in proof + upper[place]:
                node = sha(before + node + behind)
            siblings = "".join(a + b for a, b in proof + upper[place])
            out.append((row[0], leaf_of(row), subroot, root, siblings, node, node == root))
    return sorted(out, key=str)


def built(spark, rows: list[tuple]) -> list[tuple]:
    table = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA)
    text = F.when(F.col("doc_id") % 3 == 0, manifest.lower_ascii(F.col("text"))).otherwise(
        F.col("text"))
    found = manifest.build_manifest(table, COLUMNS, "lang", "doc_id", {"text": text})
    return sorted(map(tuple, found.collect()), key=str)


def change(row: tuple) -> tuple:
    if row[0] is None or row[0] % 3 or row[2] is None:
        return row
    return (*row[:2], "".join(c.lower() if c.isascii() else c for c in row[2]))


@pytest.mark.parametrize("sizes", [{"en": 9, "de": 1, None: 3}, {"en": 64}, {None: 1},
                                   {"en": 600, "fr": 65, "": 8, "É": 2, "z": 17},
                                   {f"l{i}": 2 for i in range(20)}])
def test_equals_a_tree_in_plain_python(spark, sizes):
    rows, texts = [], ["Some Text", "small", None, "", "ÄÖ B"]
    for name, n in sizes.items():
        rows += [(len(rows) + 7 * i, name, texts[i % 5]) for i in range(n)]
    assert built(spark, rows) == brute_force(rows, change)


def test_changes_are_noticed_and_only_they(spark):
    rows = [(i, "en", "Capital" if i % 2 else "none") for i in range(30)]
    assert {r[0] for r in built(spark, rows) if not r[-1]} == {3, 9, 15, 21, 27}


def test_null_ids_and_repeated_rows(spark):
    rows = [(None, "en", "a"), (None, "en", "b"), (4, "en", "c"), (4, "en", "c"), (4, None, "d")]
    assert built(spark, rows) == brute_force(rows, change)
    assert built(spark, []) == []
