"""Benchmark passages in a corpus, found by latent semantic retrieval.

Passages are weighted by TF-IDF over the benchmark's terms and projected on the
leading singular vectors of a passage matrix, which a distributed randomised SVD
finds. Passages whose latent vector points the same way as a benchmark item's are
candidates. A candidate is a leak if the longest common subsequence covers most
of the item, or a smaller part together with the item's answer.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of a block; passages are runs of blocks, twice as long as the items they may hold.
BLOCK = 8
LEAKS = ("doc_id long, item_id long, cosine double, overlap double, has_answer boolean, "
         "first_word int")


@dataclass
class LatentIndex:
    """Term numbers, their weights and latent vectors, and the items in latent space."""

    terms: dict[str, int]
    idf: np.ndarray
    basis: np.ndarray
    item_ids: list[int]
    item_words: list[list[int]]
    answers: list[list[int]]

    def __post_init__(self):
        #: One more vector, all zero, for the term number -1 of unknown words.
        self.vectors = np.vstack([self.basis, np.zeros_like(self.basis[:1])])
        self.items = np.stack([_unit(self.idf[w] @ self.basis[w]) for w in self.item_words])
        sizes = np.array([len(w) for w in self.item_words])
        #: Passage lengths in blocks, each for items of up to half the passage.
        self.scales = {}
        for i, size in enumerate(sizes.tolist()):
            blocks = 2
            while blocks * BLOCK < 2 * size:
                blocks *= 2
            self.scales.setdefault(blocks, []).append(i)
        self.directions = {n: self.items[i].T.astype(np.float32) for n, i in self.scales.items()}
        self.masks = []
        for words in self.item_words:
            at: dict[int, int] = {}
            for place, word in enumerate(words):
                at[word] = at.get(word, 0) | 1 << place
            self.masks.append(at)


@cache
def _letters() -> np.ndarray:
    """Every code point that can be part of a word, and a blank in place of any other."""
    size = sys.maxunicode + 1
    part = np.fromiter(map(str.isalnum, map(chr, range(size))), bool, size)
    part[ord("_")] = True
    return np.where(part, np.arange(size), ord(" ")).astype(np.uint32)


def split_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters, digits and underscores; none for null."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    return _letters().take(codes).tobytes().decode("utf-32-le").split()


def _unit(vectors: np.ndarray) -> np.ndarray:
    lengths = np.sqrt(np.einsum("...i,...i->...", vectors, vectors))[..., None]
    return vectors / np.maximum(lengths, 1e-12)


def _numbers(text: str | None, terms: dict[str, int]) -> np.ndarray:
    """Each word's term number; -1 for words that no item has."""
    words = split_words(text)
    return np.fromiter(map(terms.get, words, repeat(-1)), np.int32, len(words))


def common_subsequence(masks: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence of an item and a passage, by bit rows."""
    full = (1 << size) - 1
    row = full
    for word in words:
        if word in masks:
            hit = row & masks[word]
            row = (row + hit | row - hit) & full
    return size - row.bit_count()


def _ends_with(answer: list[int], words: list[int]) -> bool:
    """Whether the answer stands in the passage word by word."""
    n = len(answer)
    return any(words[i:i + n] == answer for i in range(len(words) - n + 1))


def _passages(numbers: np.ndarray, terms: int, length: int = 64) -> np.ndarray:
    """Term counts of successive passages of a text: one row per passage."""
    rows = max(1, -(-len(numbers) // length))
    known = np.flatnonzero(numbers >= 0)
    flat = known // length * terms + numbers[known]
    return np.bincount(flat, minlength=rows * terms).reshape(rows, terms).astype(np.float32)


def fit_index(docs: DataFrame, benchmark: DataFrame, rank: int = 128, fit_docs: int = 4_000,
              answer_words: int = 4) -> LatentIndex | None:
    """Learn the latent space of a benchmark of (item_id, text[, answer]) rows.

    Document frequencies count all of ``docs``. The singular vectors are fitted
    on the benchmark's items together with about ``fit_docs`` whole documents,
    picked by a hash of ``doc_id``; both halves weigh the same. Items without an
    ``answer`` take their last ``answer_words`` words for it. Items without words
    are left out; without any item there is no index.
    """
    columns = ["item_id", "text", *(["answer"] if "answer" in benchmark.columns else [])]
    items = [(r["item_id"], split_words(r["text"]), split_words(r["answer"])
              if "answer" in columns else []) for r in benchmark.select(*columns)
             .where("item_id is not null and text is not null").orderBy("item_id", "text").collect()]
    items = [(i, words, answer or words[-answer_words:]) for i, words, answer in items if words]
    if not items:
        return None
    terms = {w: n for n, w in enumerate(sorted({w for _, ws, a in items for w in [*ws, *a]}))}
    size, spark = len(terms), docs.sparkSession
    shared = spark.sparkContext.broadcast(terms)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen, total = frozenset(shared.value), dict.fromkeys(shared.value, 0), 0
        for batch in batches:
            for text in batch.column(0):
                for word in known.intersection(split_words(text.as_py())):
                    seen[word] += 1
            total += batch.num_rows
        counts = {shared.value[word]: n for word, n in seen.items() if n} | {-1: total}
        yield pa.RecordBatch.from_pydict({"term": list(counts), "n": list(counts.values())})

    seen, total = np.zeros(size), 0
    for r in (docs.select("text").mapInArrow(frequencies, "term long, n long").groupBy("term")
              .agg(F.sum("n").alias("n")).collect()):
        if r["term"] < 0:
            total = r["n"]
        else:
            seen[r["term"]] = r["n"]
    # A word that no document has cannot tell where an item comes from. With the highest weight
    # of all, it would turn a paraphrase away from its source.
    idf = np.where(seen > 0, np.log((1 + total) / (1 + seen)) + 0.1, 0.0)

    # Randomised SVD: the sample's passages are visited in place; only term-by-rank sums travel.
    share = min(1.0, fit_docs / max(total, 1))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0
    sample = docs.where(draw < share).select("text").repartition(8)
    own = np.zeros((len(items), size), np.float32)
    for row, (_, words, _) in enumerate(items):
        np.add.at(own[row], [terms[w] for w in words], 1)
    own = _unit(own * idf.astype(np.float32))

    def gram(basis: np.ndarray) -> np.ndarray:
        """The passage matrix's transpose times the matrix times ``basis``."""
        sent = spark.sparkContext.broadcast((basis.astype(np.float32), idf.astype(np.float32)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (right, weight), total = sent.value, np.zeros(basis.shape, np.float32)
            for batch in batches:
                for text in batch.column(0):
                    rows = _unit(_passages(_numbers(text.as_py(), shared.value), size) * weight)
                    total += rows.T @ (rows @ right)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

        parts = [np.frombuffer(r["part"], np.float32).reshape(basis.shape).astype(float)
                 for r in sample.mapInArrow(run, "part binary").collect()]
        corpus, ours = sum(parts, np.zeros(basis.shape)), own.T @ (own @ basis)
        return ours / max(np.linalg.norm(ours), 1e-12) + corpus / max(np.linalg.norm(corpus), 1e-12)

    width = min(size, rank + 16)
    start = np.random.default_rng(5).standard_normal((size, width))
    reach, _ = np.linalg.qr(gram(start))
    inner = reach.T @ gram(reach)
    _, vectors = np.linalg.eigh((inner + inner.T) / 2)
    basis = reach @ vectors[:, ::-1][:, :rank]
    return LatentIndex(terms, idf, (idf[:, None] * basis).astype(np.float32),
                       [i for i, _, _ in items], [[terms[w] for w in ws] for _, ws, _ in items],
                       [[terms[w] for w in a] for _, _, a in items])


def search_text(text: str | None, index: LatentIndex, cosine: float, whole: float,
                partial: float) -> Iterator[tuple[int, float, float, bool, int]]:
    """(item number, cosine, overlap, has answer, first word) of each leak in a text."""
    numbers = _numbers(text, index.terms)
    if not (numbers >= 0).any():
        return
    blocks = -(-len(numbers) // BLOCK)
    padded = np.full((blocks, BLOCK), -1, np.int32)
    padded.flat[:len(numbers)] = numbers
    sums, reach = index.vectors.take(padded[:, 0], axis=0), 1
    for column in padded.T[1:]:
        sums += index.vectors.take(column, axis=0)
    found: dict[int, tuple[float, float, bool, int]] = {}
    for length, items in sorted(index.scales.items()):
        while reach < length:
            # Each run of blocks takes in the one behind it; past the end, there is none.
            sums[:-reach] += sums[reach:].copy()
            reach *= 2
        starts = np.arange(0, max(1, blocks - length // 2), max(1, length // 4))
        ends = np.minimum(starts + length, blocks)
        near = _unit(sums[starts]) @ index.directions[length]
        for row, column in zip(*np.nonzero(near >= cosine)):
            item = items[column]
            words = numbers[starts[row] * BLOCK:ends[row] * BLOCK].tolist()
            size = len(index.item_words[item])
            overlap = common_subsequence(index.masks[item], size, words) / size
            if overlap < partial or item in found and found[item][1] >= overlap:
                continue
            answered = _ends_with(index.answers[item], words)
            if overlap >= whole or answered:
                found[item] = (float(near[row, column]), overlap, answered, int(starts[row]) * BLOCK)
    for item, leak in found.items():
        yield item, *leak


def find_leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.35, whole: float = 0.75,
               partial: float = 0.6, block: int = 1_000) -> DataFrame:
    """Benchmark items that documents hold, whole or paraphrased.

    One row per document and item: the latent cosine and overlap of the best
    passage, whether it has the answer, and its first word. ``overlap`` is the
    share of the item's words in the longest common subsequence; it must reach
    ``whole``, or ``partial`` if the answer stands there too. Null and empty
    texts hold nothing; items that share an id are reported under it. A benchmark of
    more than about ``block`` items is searched in blocks, each with a latent space of
    its own: neither memory nor the share of items found depends on its size.
    """
    blocks = max(1, -(-benchmark.count() // block))
    place = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    indexes = (fit_index(docs, benchmark.where(place == n)) for n in range(blocks))
    found = [_search(docs, index, cosine, whole, partial) for index in indexes if index]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], LEAKS)


def _search(docs: DataFrame, index: LatentIndex, cosine: float, whole: float,
            partial: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            rows = [(doc, known.item_ids[leak[0]], *leak[1:])
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for leak in search_text(text.as_py(), known, cosine, whole, partial)]
            columns = zip(*rows) if rows else [()] * 6
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=[field.split()[0] for field in LEAKS.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, LEAKS)
