"""Byte-level BPE: encode whole texts to token ids and decode ids to bytes.

Lookup has two tiers. A minimal perfect hash over the vocabulary resolves a
piece of text that is itself a token with one probe. Any other piece is merged
bottom-up: its bytes form a linked list, and a heap yields the adjacent pair
with the lowest rank until no pair is in the vocabulary, so a piece of n bytes
takes O(n log n) steps however long it is.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.pretokens import Splitter, split_patterns

#: Pieces whose ids a worker remembers; beyond it, it starts afresh.
REMEMBERED = 500_000
ID_TYPE = "i"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a text file of base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in lines if line.strip())}


class PerfectHash:
    """Minimal perfect hash from tokens to ids: n slots for n tokens.

    Tokens are dealt to buckets. A bucket of several tokens, largest first, gets
    the smallest seed that puts all of them into free slots; a bucket of one
    names a slot that is still free. A probe compares the stored token, so
    strings outside the vocabulary are told apart.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(1, len(ranks))
        self.buckets = max(1, self.size // 2)
        self.seeds = [0] * self.buckets      # below zero: the slot itself, as ~slot
        self.tokens: list[bytes | None] = [None] * self.size
        self.ids = array(ID_TYPE, bytes(4 * self.size))
        groups: dict[int, list[tuple[int, bytes]]] = {}
        for token in ranks:
            h = xxhash.xxh3_64_intdigest(token)
            groups.setdefault(h % self.buckets, []).append((h, token))
        for bucket, members in sorted(groups.items(), key=lambda g: (-len(g[1]), g[0])):
            if len(members) == 1:
                break
            seed, slots = 0, [self._slot(h, 0) for h, _ in members]
            while len(set(slots)) < len(slots) or any(self.tokens[s] is not None for s in slots):
                seed += 1
                slots = [self._slot(h, seed) for h, _ in members]
            self.seeds[bucket] = seed
            for slot, (_, token) in zip(slots, members):
                self.tokens[slot], self.ids[slot] = token, ranks[token]
        free = (slot for slot, token in enumerate(self.tokens) if token is None)
        for bucket, members in groups.items():
            if len(members) == 1:
                slot, (_, token) = next(free), members[0]
                self.seeds[bucket] = ~slot
                self.tokens[slot], self.ids[slot] = token, ranks[token]

    def _slot(self, h: int, seed: int) -> int:
        return ((h ^ seed * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 >> 32 & 0xFFFFFFFF) % self.size

    def get(self, token: bytes) -> int:
        """The token's id, or -1."""
        h = xxhash.xxh3_64_intdigest(token)
        seed = self.seeds[h % self.buckets]
        slot = ~seed if seed < 0 else self._slot(h, seed)
        return self.ids[slot] if self.tokens[slot] == token else -1


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a piece: lowest rank first, leftmost among equals."""
    n = len(piece)
    rank = ranks.get
    after = list(range(1, n + 2))     # start of the part to the right
    before = list(range(-1, n))       # start of the part to the left
    due = [-1] * (n + 1)              # by left part: its pair's entry in the heap, if any
    heap = []
    for i in range(n - 1):
        if (r := rank(piece[i:i + 2])) is not None:
            due[i] = r << 32 | i
            heap.append(due[i])
    heapify(heap)
    while heap:
        entry = heappop(heap)
        left = entry & 0xFFFFFFFF
        if due[left] != entry:
            continue                  # one of the two parts has changed since
        middle = after[left]
        end = after[left] = after[middle]
        before[end] = left
        due[middle] = due[left] = -1
        if end < n and (r := rank(piece[left:after[end]])) is not None:
            due[left] = r << 32 | left
            heappush(heap, due[left])
        if left:
            start = before[left]
            if (r := rank(piece[start:end])) is not None:
                due[start] = r << 32 | start
                heappush(heap, due[start])
            else:
                due[start] = -1
    out, start = [], 0
    while start < n:
        end = after[start]
        out.append(ranks[piece[start:end]])
        start = end
    return out


class Encoder(dict):
    """Remembers each piece's ids, as packed bytes, once they are worked out."""

    def __init__(self, ranks: dict[bytes, int], whole: PerfectHash, patterns: tuple[str, str]):
        super().__init__()
        self._ranks, self._whole, self._split = ranks, whole, Splitter(patterns)

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        token = self._whole.get(raw)
        ids = [token] if token >= 0 else merge_bytes(raw, self._ranks)
        packed = self[piece] = array(ID_TYPE, ids).tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed 32-bit integers."""
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, self._split(text)))


_workers: dict[str, Encoder] = {}


def _encoder(key: str, shared) -> Encoder:
    """One encoder per worker process and vocabulary, kept between tasks."""
    if key not in _workers:
        _workers.clear()
        _workers[key] = Encoder(*shared.value)
    return _workers[key]


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text",
                 into: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in column ``into``.

    The text column is replaced by the ids; all other columns stay. A null text
    counts as empty and gives an empty array. Special-token strings are
    ordinary text. Rows are independent: nothing is shuffled, and memory is
    bounded by one Arrow batch and ``REMEMBERED`` pieces.
    """
    ranks = read_ranks(ranks_path)
    shared = docs.sparkSession.sparkContext.broadcast(
        (ranks, PerfectHash(ranks), split_patterns()))
    key = xxhash.xxh3_64_hexdigest(repr(sorted(ranks.items())).encode())
    rest = [c for c in docs.columns if c not in (text, into)]
    slim = docs.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{text}`").alias(into))
    schema = slim.withColumn(into, F.expr("cast(array() as array<int>)")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, shared)
        for batch in batches:
            packed = [encoder.encode(t.as_py() or "") for t in batch.column(len(rest))]
            offsets = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                           pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(rest)], ids],
                                             names=[*rest, into])

    return slim.mapInArrow(run, schema)


def decode_ids(docs: DataFrame, ranks_path: str, ids: str = "ids",
               into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that each id array stands for in column ``into``.

    A null array decodes to no bytes; an id outside the vocabulary is an error.
    Bytes rather than text, since ids cut anywhere may end inside a character.
    """
    ranks = read_ranks(ranks_path)
    names: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        names[rank] = token
    shared = docs.sparkSession.sparkContext.broadcast(names)
    kept = [c for c in docs.columns if c != into]
    slim = docs.select(*[F.col(f"`{c}`") for c in kept])
    at = kept.index(ids)
    schema = slim.withColumn(into, F.expr("cast('' as binary)")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            column = batch.column(at)
            flat = column.values.to_numpy(zero_copy_only=False)
            bounds = column.offsets.to_numpy()
            raw = [b"".join(map(token, flat[a:b].tolist())) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(raw, pa.binary())],
                                             names=[*kept, into])

    return slim.mapInArrow(run, schema)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document, its token count and digests of its ids and of their decoding."""
    coded = decode_ids(encode_texts(docs.select("doc_id", "text"), ranks_path), ranks_path)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
