"""Exact token counts at every prefix of a text, by dynamic programming.

In byte-level BPE, the encoding of a piece's prefix is the encoding of a shorter
prefix plus one last token: the one token that ends there and forms a stable
pair with the token before it. Walking a piece once therefore gives the count at
each of its prefixes. A text's counts follow from its pieces', so budget and
truncation questions ("how many tokens are the first n characters", "how much
fits into 512 tokens") are answered from the stored counts, without encoding
again.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import sub

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.byte_pairs import merge_bytes
from churnwatch.llm.pretokens import Splitter, split_patterns

#: Pieces and token pairs whose counts a worker remembers; beyond it, it starts afresh.
REMEMBERED = 1_500_000
#: White space that the next piece shares when more text follows.
SHARED_SPACE = re.compile(r"\s{2,}(?=\S)")
CONTRACTION = re.compile(r"'(?:s|t|re|ve|m|ll|d)")


@lru_cache(maxsize=1)
def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], list[str]]:
    """Token bytes by merge rank, and the special strings, of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    letters = _byte_letters()

    def raw(token: str) -> bytes:
        return bytes(letters[ch] for ch in token)

    merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
    ranks = {bytes([b]): b for b in range(256)}
    for rank, (left, right) in enumerate(merges, 256):
        ranks.setdefault(raw(left) + raw(right), rank)
    return ranks, [t["content"] for t in stored["added_tokens"]]


class PrefixCounter(dict):
    """Per piece, the change in tokens that each of its characters brings."""

    def __init__(self, ranks: dict[bytes, int], specials: list[str], patterns: tuple[str, str]):
        super().__init__()
        self._ranks, self._split = ranks, Splitter(patterns)
        self._longest = max(map(len, ranks))
        self._specials = re.compile("(" + "|".join(map(re.escape, sorted(
            specials, key=len, reverse=True))) + ")") if specials else None
        self._stable: dict[tuple[bytes, bytes], bool] = {}

    def _is_stable(self, left: bytes, right: bytes) -> bool:
        """Whether two adjacent tokens encode to themselves."""
        pair = left, right
        known = self._stable.get(pair)
        if known is None:
            known = merge_bytes(left + right, self._ranks) == [
                self._ranks[token] for token in pair if token]
            self._stable[pair] = known
        return known

    def byte_counts(self, piece: bytes) -> list[int]:
        """Token count of each prefix of a piece, the empty one included."""
        ranks, stable, longest = self._ranks, self._stable, self._longest
        counts, last = [0], [b""]
        for end in range(1, len(piece) + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = piece[start:end]
                if token in ranks:
                    known = stable.get((last[start], token))
                    if known is None:
                        known = self._is_stable(last[start], token)
                    if known:
                        counts.append(counts[start] + 1)
                        last.append(token)
                        break
        return counts

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        counts = self.byte_counts(raw)
        if len(raw) > len(piece):
            # Only bytes that end a character, so those before one that starts the next.
            counts = [n for n, after in zip(counts, raw + b"a") if after & 0xC0 != 0x80]
        if CONTRACTION.fullmatch(piece):
            # Cut short, a contraction is an apostrophe and a letter of their own.
            counts = [0, *range(1, len(piece)), counts[-1]]
        packed = self[piece] = array("h", map(sub, counts[1:], counts)).tobytes()
        return packed

    def _plain(self, text: str) -> np.ndarray:
        changes = np.frombuffer(b"".join(map(self.__getitem__, self._split(text))), np.int16)
        counts = np.cumsum(changes, dtype=np.int32)
        for run in SHARED_SPACE.finditer(text):
            # A text that ends after this white space has it as one piece.
            first, end = run.span()
            before = int(counts[first - 1]) if first else 0
            counts[end - 1] = before + self.byte_counts(run[0].encode())[-1]
        return counts

    def counts(self, text: str) -> np.ndarray:
        """Token count after each character; special strings count as one token."""
        if len(self) + len(self._stable) > REMEMBERED:
            self.clear()
            self._stable.clear()
        parts = self._specials.split(text) if self._specials else [text]
        if len(parts) == 1:
            return self._plain(text)
        found, before = [], 0
        for plain, special in zip(parts[::2], [*parts[1::2], ""]):
            counts = self._plain(plain + special) + before
            if special:
                whole = int(self._plain(plain)[-1]) if plain else 0
                counts[-1] = before + whole + 1
            if len(counts):
                before = int(counts[-1])
            found.append(counts)
        return np.concatenate(found)


_workers: dict[str, PrefixCounter] = {}


def prefix_counts(docs: DataFrame, vocabulary_path: str, limits: tuple[int, ...] = (512,),
                  keep_counts: bool = False) -> DataFrame:
    """Token counts of each whole text and what fits into each limit.

    Returns (doc_id, n_bytes, n_tokens, fits) and, if asked for, ``counts``: the
    token count after each character. ``fits`` maps each limit to the length in
    characters of the longest prefix with at most that many tokens. A null text
    counts as empty, with no tokens. Rows are independent, so nothing is
    shuffled.
    """
    ranks, specials = read_vocabulary(vocabulary_path)
    shared = docs.sparkSession.sparkContext.broadcast((ranks, specials, split_patterns()))
    key = xxhash.xxh3_64_hexdigest(repr((sorted(ranks.items()), specials)).encode())
    schema = "doc_id long, n_bytes long, n_tokens long, fits map<int,int>"
    if keep_counts:
        schema += ", counts array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _workers:
            _workers.clear()
            _workers[key] = PrefixCounter(*shared.value)
        counter = _workers[key]
        for batch in batches:
            sizes, totals, fits, tables = [], [], [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                counts = counter.counts(text)
                sizes.append(len(text.encode()))
                totals.append(int(counts[-1]) if len(counts) else 0)
                fits.append([(n, longest_prefix(counts, n)) for n in limits])
                if keep_counts:
                    tables.append(counts)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64()),
                       pa.array(fits, pa.map_(pa.int32(), pa.int32()))]
            names = ["doc_id", "n_bytes", "n_tokens", "fits"]
            if keep_counts:
                columns.append(pa.array(tables, pa.list_(pa.int32())))
                names.append("counts")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def longest_prefix(counts: np.ndarray, limit: int) -> int:
    """Length of the longest prefix with at most ``limit`` tokens."""
    if not len(counts) or counts[-1] <= limit:
        return len(counts)
    within = np.flatnonzero(counts <= limit)
    return int(within[-1]) + 1 if len(within) else 0
