"""Removal of repeated runs of lines across a corpus, by winnowing line hashes.

A run is worth removing from ``min_words`` words on, however many lines it has.
Windows are the shortest stretches of lines with that many words, and every
window's smallest line hash is its fingerprint. Any repeated run contains a whole
window, and equal windows choose the same fingerprint, so no repeated run goes
unnoticed although only a part of the lines is compared across the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.session import workspace

WINDOWS = "doc_id long, content long, fp long, at int, first int, last int, key long"

#: Letters of scripts without blanks between words: Chinese and Japanese, where each counts as
#: a word, and Thai, Lao, Burmese and Khmer, where a word has about four.
IDEOGRAPHS = re.compile(
    r"[\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]")


def count_words(parts: list[str]) -> int:
    """Words in the parts of a line between blanks, by letters where a script has no blanks."""
    if all(map(str.isascii, parts)):
        return len(parts)
    return sum(max(1, len(IDEOGRAPHS.findall(part)) + len(UNSPACED.findall(part)) // 4)
               for part in parts)


def line_windows(text: str, min_words: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(fingerprint, its line, first line, last line, content hash) of each window.

    Blank lines neither count nor break a run; white space within a line is
    compared as single blanks. Each line starts one window and ends one, so that
    the windows within a repeated run cover all of it.
    """
    numbers, hashes, words = [], [], [0]
    for number, line in enumerate(text.split("\n")):
        parts = line.split()
        if parts:
            numbers.append(number)
            hashes.append(xxhash.xxh3_64_intdigest(" ".join(parts)))
            words.append(count_words(parts))
    total = np.cumsum(words)
    if total[-1] < min_words:
        return
    n = len(numbers)
    ends = np.searchsorted(total, total[:-1] + min_words)
    starts = np.searchsorted(total, total[1:] - min_words, "right") - 1
    found = {(a, b) for a, b in enumerate(ends.tolist()) if b <= n}
    found |= {(a, b) for b, a in enumerate(starts.tolist(), 1) if a >= 0}
    packed = np.array(hashes, np.uint64)
    for a, b in found:
        least = a + int(packed[a:b].argmin())
        yield (hashes[least], numbers[least], numbers[a], numbers[b - 1],
               xxhash.xxh3_64_intdigest(packed[a:b].tobytes()))


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has a column of that name."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def _windows(docs: DataFrame, min_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, content, *window) for doc, content, text in
                    zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2))
                    for window in line_windows(text.as_py() or "", min_words)]
            doc, content, fp, at, first, last, key = zip(*rows) if rows else [()] * 7
            hashes = [pa.array(np.array(h, np.uint64).view(np.int64)) for h in (fp, key)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(content, pa.int64()), hashes[0], pa.array(at, pa.int32()),
                 pa.array(first, pa.int32()), pa.array(last, pa.int32()), hashes[1]],
                names=["doc_id", "content", "fp", "at", "first", "last", "key"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text").mapInArrow(run, WINDOWS)


def repeated_runs(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """Lines that repeat an earlier run: (doc_id, content, runs), runs as [first, last] lines.

    ``content`` is the hash of the text: with the id, it tells rows apart whose id
    is null or repeated. Earlier means a smaller ``doc_id``, null being the smallest,
    then a smaller hash and, within a document, a smaller line number. Positions with a fingerprint that occurs only once are dropped
    first. Around the others, windows of equal content are matched with their
    earliest occurrence; matches of neighbouring windows overlap, which extends a
    match both ways up to the lines where the texts part. Each content hash is
    reduced to its earliest place before the shuffle, so a passage that a third
    of all documents share costs no more than a rare one.
    """
    path = f"{workspace(docs.sparkSession, 'line-windows')}/all"
    _windows(docs, min_words).write.parquet(path)
    windows = docs.sparkSession.read.parquet(path)
    place = F.struct("doc_id", "content", "at")
    shared = (windows.groupBy("fp").agg(F.min(place).alias("a"), F.max(place).alias("b"))
              .where("a != b").select("fp"))
    near = windows.join(shared, "fp", "left_semi")
    start = F.struct("doc_id", "content", "first")
    origin = (near.groupBy("key").agg(F.min(start).alias("a"), F.max(start).alias("b"))
              .where("a != b").select("key", F.col("a").alias("origin")))
    later = near.join(origin, "key").where(start > F.col("origin"))
    return later.groupBy("doc_id", "content").agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("runs"))


def drop_repeated_lines(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """``docs`` without the lines that repeat an earlier run of ``min_words`` words.

    The first occurrence stays whole. Adds ``lines_removed``. All other lines,
    columns and rows stay as they are, null and empty texts included; a text
    whose lines all repeat earlier ones becomes blank. Blank lines between two
    removed stretches may stay. Rows with the same id and text count as one document
    and are treated alike.
    """
    kept = [F.col(f"d.`{c}`") for c in docs.columns if c not in ("text", "lines_removed")]
    runs, left = (unused_name(docs, name) for name in ("runs", "left"))
    joined = docs.alias("d").join(repeated_runs(docs, min_words).alias("r"),
                                  F.col("d.doc_id").eqNullSafe(F.col("r.doc_id"))
                                  & (F.xxhash64("d.text") == F.col("r.content")), "left")
    lines = joined.select(*kept, F.col("d.text").alias("text"), F.col("r.runs").alias(runs))
    rest = F.expr("filter(split(text, '\n', -1), (line, i) -> "
                  f"not exists({runs}, r -> i between r.first and r.last))")
    cut = lines.withColumn(left, F.when(F.col(runs).isNotNull(), rest))
    removed = F.size(F.split("text", "\n", -1)) - F.size(left)
    return cut.select(*[f"`{c}`" for c in docs.columns if c not in ("text", "lines_removed")],
                      F.coalesce(F.array_join(left, "\n"), "text").alias("text"),
                      F.coalesce(removed, F.lit(0)).alias("lines_removed"))
