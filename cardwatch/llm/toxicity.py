"""Toxicity severity by ordinal regression on the counts of telling words.

A cumulative-link model shares one weight per word across all severity
thresholds: P(severity > k) = sigmoid(weights . features - threshold[k]). The
features are sparse: counts of words that labelled texts tie to toxicity, whole
texts counted. Fitting runs on a bounded labelled sample, scoring on every row.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import tidy

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class SeverityModel:
    """Weight of each word's log count, and the thresholds between neighbouring grades."""

    words: dict[str, float]
    thresholds: np.ndarray

    def above(self, evidence: np.ndarray) -> np.ndarray:
        """P(severity > k) for each text and threshold k."""
        return 1 / (1 + np.exp(-np.clip(evidence[:, None] - self.thresholds[None, :], -50, 50)))


def _word_counts(text: str | None) -> Counter:
    return Counter(_WORD.findall((text or "").lower()))


def telling_words(labelled: DataFrame, most: int = 256, least_texts: int = 5, least_ratio: float = 30.0) -> list[str]:
    """Words that stand in toxic texts (``severity`` > 0) far more often than chance.

    At most ``most`` words, by likelihood ratio; a word must stand in
    ``least_texts`` toxic texts and reach ``least_ratio``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, severity in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[int(severity > 0)].update(_word_counts(text).keys())
            for toxic, words in seen.items():
                numbers = [pa.array(c, pa.int64()) for c in ([toxic] * len(words), list(words.values()))]
                yield pa.record_batch([pa.array(list(words), pa.string()), *numbers], ["word", "toxic", "n"])

    texts = {bool(row["toxic"]): row["n"] for row in
             labelled.groupBy((F.col("severity") > 0).alias("toxic")).agg(F.count("*").alias("n")).collect()}
    toxic, clean = texts.get(True, 0), texts.get(False, 0)
    if not toxic or not clean:
        return []
    counted = labelled.select("text", "severity").mapInArrow(tidy(count), "word string, toxic long, n long")
    words = counted.groupBy("word").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("hit"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("miss"),
    )
    share = toxic / (toxic + clean)
    both = F.col("hit") + F.col("miss")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    ratio = 2 * (part(F.col("hit"), both * share) + part(F.col("miss"), both * (1 - share)))
    chosen = words.where((F.col("hit") >= least_texts) & (F.col("hit") > both * share)).withColumn("ratio", ratio)
    best = chosen.where(F.col("ratio") >= least_ratio).orderBy(F.desc("ratio"), "word").limit(most)
    return [row["word"] for row in best.select("word").collect()]


def _features(texts: list[str | None], words: list[str]) -> np.ndarray:
    at = {word: i for i, word in enumerate(words)}
    rows = np.zeros((len(texts), len(words)), dtype=np.float32)
    for row, text in zip(rows, texts):
        found = _WORD.findall((text or "").lower())
        for word in at.keys() & set(found):
            row[at[word]] = np.log1p(found.count(word))
    return rows


def _fit(x: np.ndarray, grades: np.ndarray, weight: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds that maximise the penalised likelihood (gradient ascent with momentum)."""
    size = x.shape[1]
    # The thresholds are the first one and the logarithms of the steps between them, which keeps them in order.
    point = np.concatenate([np.full(size, 0.5), [1.0], np.zeros(levels - 2)])
    velocity = np.zeros_like(point)
    scale = np.zeros_like(point)
    total = weight.sum()
    for turn in range(1, 1501):
        steps = np.exp(point[size + 1 :])
        bounds = np.concatenate([[-np.inf], point[size] + np.concatenate([[0.0], np.cumsum(steps)]), [np.inf]])
        evidence = x @ point[:size]
        with np.errstate(over="ignore"):
            upper = 1 / (1 + np.exp(evidence - bounds[grades + 1]))
            lower = 1 / (1 + np.exp(evidence - bounds[grades]))
        chance = np.maximum(upper - lower, 1e-12)
        up, down = upper * (1 - upper) / chance * weight / total, lower * (1 - lower) / chance * weight / total
        by_bound = np.bincount(grades, up, levels)[: levels - 1] - np.bincount(grades, down, levels)[1:]
        slope = np.concatenate([
            x.T @ (down - up) - 1e-4 * point[:size],
            [by_bound.sum()],
            [by_bound[i + 1 :].sum() * step for i, step in enumerate(steps)],
        ])
        velocity = 0.9 * velocity + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        point = point + 0.05 * (velocity / (1 - 0.9**turn)) / (np.sqrt(scale / (1 - 0.99**turn)) + 1e-8)
    return point[:size], point[size] + np.concatenate([[0.0], np.cumsum(np.exp(point[size + 1 :]))])


def sampled(labels: DataFrame, key: str, most: int = 20_000) -> DataFrame:
    """About ``most`` of the rows of ``labels`` with a ``severity``, by a hash of ``key``; all of them where there are fewer."""
    known = labels.where("severity is not null")
    total = known.count()
    if total <= most:
        return known
    return known.where(F.pmod(F.xxhash64(key), F.lit(1_000_003)) < int(1_000_003 * most / total))


def train(labelled: DataFrame, key: str, most_texts: int = 20_000, grades_of_toxic: int = 3) -> SeverityModel:
    """Fit on ``labelled``: ``text`` and an integer ``severity``, 0 for harmless; null labels are left out.

    ``most_texts`` bounds the sample (about so many rows, by a hash of ``key``).
    Where the labels only tell harmless (0) from toxic (1), toxic texts are
    graded first: by how many telling words they hold, in ``grades_of_toxic``
    groups of about equal size. Without both kinds nothing is ever toxic.
    """
    rows = labelled.select("text", F.col("severity").cast("int"), F.col(key).alias("key"))
    rows = sampled(rows, "key", most_texts)
    words = telling_words(rows)
    if not words:
        return SeverityModel({}, np.array([np.inf]))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _features(batch.column(0).to_pylist(), words)
            yield pa.record_batch([pa.array([row.tobytes() for row in found]), batch.column(1)], ["x", "severity"])

    # Equal rows - most harmless texts hold none of the words - count once, with their number as weight.
    table = rows.select("text", "severity").mapInArrow(tidy(features), "x binary, severity int")
    table = table.groupBy("x", "severity").count().orderBy("x", "severity").toArrow()
    x = np.frombuffer(b"".join(table.column("x").to_pylist()), dtype=np.float32).reshape(-1, len(words)).astype(float)
    grades = table.column("severity").to_numpy().astype(np.int64)
    weight = table.column("count").to_numpy().astype(float)
    if grades.max() == 1:
        told = np.expm1(x).sum(axis=1)
        toxic = np.repeat(told[grades == 1], weight[grades == 1].astype(int))
        cuts = np.unique(np.quantile(toxic, np.arange(1, grades_of_toxic) / grades_of_toxic))
        grades = np.where(grades == 1, 1 + np.searchsorted(cuts, told, side="left"), 0)
    levels = np.unique(grades)
    weights, thresholds = _fit(x, np.searchsorted(levels, grades), weight, len(levels))
    return SeverityModel(dict(zip(words, weights.tolist())), thresholds)


def score(docs: DataFrame, text: str, model: SeverityModel, *keep: Column | str) -> DataFrame:
    """The columns ``keep`` with ``p_toxic``, ``severity`` (expected grade) and ``is_toxic`` (p_toxic over one half).

    One row for each row of ``docs``. A null or empty text holds no telling word
    and is judged by the thresholds alone, as harmless.

    Each text is sent to Python once, also where ``keep`` holds it under its own name, and looked at on its own.
    """
    kept = docs.select(*keep)
    chosen = kept if text in kept.columns else docs.select(*keep, F.col(text))
    names, place = kept.columns, chosen.columns.index(text)
    schema = chosen.select(names).schema.add("p_toxic", "double").add("severity", "double").add("is_toxic", "boolean")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.words.keys()
        for batch in batches:
            evidence = np.zeros(batch.num_rows)
            for i, value in enumerate(batch.column(place)):
                found = _WORD.findall((value.as_py() or "").lower())
                evidence[i] = sum(model.words[w] * np.log1p(found.count(w)) for w in sorted(known & set(found)))
            above = model.above(evidence)
            columns = [batch.column(i) for i in range(len(names))]
            results = [above[:, 0], above.sum(axis=1), above[:, 0] > 0.5]
            yield pa.record_batch([*columns, *map(pa.array, results)], [*names, "p_toxic", "severity", "is_toxic"])

    return chosen.mapInArrow(tidy(judge), schema)
