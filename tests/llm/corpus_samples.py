"""Documents made up for the corpus tests, with the odd rows that corpora have."""

from __future__ import annotations

import os
import random

import pytest


def prose(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(3, 9)))
                    for _ in range(words))


def components(nodes: list, pairs: list[tuple]) -> dict:
    """Each node's smallest reachable node, by union-find."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts():
    return [None, "", "   ", "\n\n\t", "a", "1 2 3", "Ünïcode — 日本語 😀 ２３", "it's I'LL we've  '",
            "x" * 3000, "  two  blanks\n\n\nlines ", prose(1, 40), prose(1, 40), "\x00\x1c end"]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with columns whose names operators might use themselves."""
    rows = [(i, text, None, "src", "clash") for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, key string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
