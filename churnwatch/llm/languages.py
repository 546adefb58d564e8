"""Language identification from character n-grams.

A sparse multinomial logistic regression on TF-IDF weights of hashed character
n-grams, trained with the follow-the-regularised-leader rule and elastic-net
penalties. A temperature fitted on texts kept out of the training makes the
reported probability match the share of right answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed features, and the n-gram lengths they come from.
FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS
LENGTHS = (1, 2, 3)
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages in order, a weight per feature and language, and a temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, found: np.ndarray, times: np.ndarray) -> np.ndarray:
        values = _weighted(found, times, self.idf)
        return _softmax((values @ self.weights[found] + self.bias) / self.temperature)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of a whole text and how often each occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    counts, grams = np.zeros(FEATURES, np.int64), codes * np.uint32(0)
    for length in range(1, max(LENGTHS) + 1):
        if len(codes) < length:
            break
        grams = grams[:len(codes) - length + 1] * np.uint32(0x01000193) + codes[length - 1:] + np.uint32(1)
        if length in LENGTHS:
            counts += np.bincount(grams * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS),
                                  minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _weighted(found: np.ndarray, times: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(times)) * idf[found]
    return values / max(np.sqrt(values @ values), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    shifted = np.exp(scores - scores.max())
    return shifted / shifted.sum()


def train(examples: list[tuple[int, np.ndarray, np.ndarray]], languages: list[str],
          idf: np.ndarray, rate: float = 0.5, smooth: float = 1.0, l1: float = 0.02,
          l2: float = 0.001, rounds: int = 4) -> LanguageModel:
    """Fit weights to (language number, features, times) examples.

    Every fourth example only serves to fit the temperature.
    """
    shape = FEATURES + 1, len(languages)
    pull, squares = np.zeros(shape), np.zeros(shape)

    def solved(at: np.ndarray) -> np.ndarray:
        z = pull[at]
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z)
                        / ((smooth + np.sqrt(squares[at])) / rate + l2), 0.0)

    fit = [e for i, e in enumerate(examples) if i % 4]
    order = np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(len(fit)):
            language, found, times = fit[i]
            at, values = np.append(found, FEATURES), np.append(_weighted(found, times, idf), 1.0)
            weights = solved(at)
            miss = _softmax(values @ weights)
            miss[language] -= 1
            slope = values[:, None] * miss
            grown = squares[at] + slope ** 2
            pull[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * weights
            squares[at] = grown
    weights = solved(np.arange(FEATURES + 1))
    model = LanguageModel(languages, idf, weights[:-1], weights[-1])
    kept_out = [(k, _weighted(f, t, idf) @ model.weights[f] + model.bias)
                for k, f, t in examples[::4]]
    if kept_out:
        model.temperature = min(np.geomspace(0.05, 5, 80), key=lambda heat: -sum(
            np.log(max(_softmax(s / heat)[k], 1e-12)) for k, s in kept_out))
    return model


def fit_languages(labelled: DataFrame, per_language: int = 400) -> LanguageModel:
    """Learn from (doc_id, text, lang) rows; rows without text or lang are skipped.

    Document frequencies count every row. The weights are fitted on a sample of
    about ``per_language`` whole texts of each language, picked by a hash of
    ``doc_id``; this bounds what reaches the driver.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen[ngrams(text.as_py())[0]] += 1
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])],
                                         names=["feature", "n"])

    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages, total = sorted(sizes), sum(sizes.values())
    seen = np.zeros(FEATURES)
    for r in (rows.select("text").mapInArrow(frequencies, "feature long, n long")
              .groupBy("feature").agg(F.sum("n").alias("n")).collect()):
        seen[r["feature"]] = r["n"]
    idf = np.log((1 + total) / (1 + seen)) + 1
    if not languages:
        return LanguageModel([], idf, np.zeros((FEATURES, 0)), np.zeros(0))

    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, per_language / n)])
    draw = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1_000_003)) / 1_000_003.0

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [ngrams(t.as_py()) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([f.astype(np.int32).tobytes() for f, _ in pairs], pa.binary()),
                 pa.array([t.astype(np.int32).tobytes() for _, t in pairs], pa.binary())],
                names=["doc_id", "lang", "found", "times"])

    sample = (rows.where(draw < share[F.col("lang")]).select("doc_id", "lang", "text")
              .mapInArrow(features, "doc_id long, lang string, found binary, times binary").collect())
    number = {lang: i for i, lang in enumerate(languages)}
    examples = [(number[r["lang"]], np.frombuffer(r["found"], np.int32),
                 np.frombuffer(r["times"], np.int32))
                for r in sorted(sample, key=lambda r: r["doc_id"])]
    return train(examples, languages, idf)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    A text that is null or has no letter gets ``und`` and score 0, as does every
    text if the model has learnt no language. Only ``text`` is looked at; the
    other columns pass through.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    slim = docs.select(*[F.col(f"`{c}`") for c in kept])
    at = kept.index("text")
    schema = slim.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            names, scores = [], []
            for text in batch.column(at):
                text = text.as_py()
                if not text or not known.languages or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                chances = known.probabilities(*ngrams(text))
                best = int(chances.argmax())
                names.append(known.languages[best])
                scores.append(float(chances[best]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*kept, "lang_pred", "score"])

    return slim.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of all learning: a quarter, fixed by id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
