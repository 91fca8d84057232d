"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams (one to three characters, letters with the space
before a word) of labelled texts with Spark and keeps one log-probability row
per language. The matrix is broadcast - its size is languages x BUCKETS floats -
and whole texts are scored in numpy, many texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import slices

BUCKETS = 1 << 16
UNDETERMINED = "und"
# Longest run of characters hashed at once; longer texts are scored run by run.
_RUN = 1 << 20
_MIX = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], dtype=np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages and their log-probability of every n-gram bucket."""

    languages: list[str]
    log_prob: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of ``texts`` and, aligned with them, each one's text number."""
    joined = "".join(" " + text for text in texts) + "  "
    codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    owner = np.repeat(np.arange(len(texts)), [len(text) + 1 for text in texts])
    one = codes * _MIX[0]
    two = (one[:-1] ^ (one[:-1] >> 15)) * _MIX[1] + codes[1:]
    three = (two[:-1] ^ (two[:-1] >> 13)) * _MIX[2] + codes[2:]
    # A longer n-gram counts when its second character is a letter: words keep the space before them.
    size = len(owner)
    keep = [letter[:size], letter[1 : size + 1], letter[1 : size + 1]]
    grams = [((hashed[:size] * _MIX[0]) >> 16)[kept] for hashed, kept in zip((one, two, three), keep)]
    owners = [owner[kept] for kept in keep]
    return np.concatenate(grams), np.concatenate(owners)


def _runs(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Numbers and lower-cased pieces of the texts, about _RUN characters at a time."""
    for start, end in slices(texts, _RUN):
        if end - start > 1 or len(texts[start]) <= _RUN:
            yield list(range(start, end)), [text.lower() for text in texts[start:end]]
        else:
            text = texts[start].lower()
            for at in range(0, len(text), _RUN):
                yield [start], [text[at : at + _RUN]]


def _bounded(labelled: DataFrame, key: str, per_language: int) -> DataFrame:
    """About ``per_language`` texts of each language, chosen by a hash of ``key``."""
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if all(count <= per_language for count in counts.values()):
        return labelled
    pairs = [F.lit(part) for lang, n in counts.items() for part in (lang, min(1.0, per_language / n))]
    share = F.element_at(F.create_map(*pairs), F.col("lang"))
    return labelled.where(F.pmod(F.xxhash64(key), F.lit(1_000_003)) < share * 1_000_003)


def train(
    docs: DataFrame, text: str, lang: str, key: str, per_language: int = 5000, smoothing: float = 0.5
) -> LanguageModel:
    """Fit the model on the rows of ``docs`` whose text and language are not null.

    ``per_language`` bounds the training sample: about so many texts of each
    language are counted, whole. Without any labelled row the model knows no
    language and predicts ``und`` everywhere.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key"))
    labelled = _bounded(labelled.where("text is not null and lang is not null"), "key", per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = (batch.column(i).to_pylist() for i in (0, 1))
            for numbers, pieces in _runs(texts):
                grams, owners = _grams(pieces)
                of = np.array([langs[n] for n in numbers], dtype=object)
                for name in set(of):
                    row = totals.setdefault(name, np.zeros(BUCKETS, dtype=np.int64))
                    row += np.bincount(grams[(of == name)[owners]], minlength=BUCKETS)
        for name, row in totals.items():
            seen = np.flatnonzero(row)
            yield pa.record_batch({"lang": [name] * len(seen), "bucket": seen, "n": row[seen]})

    counted = labelled.select("text", "lang").mapInArrow(count, "lang string, bucket long, n long")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    counts = np.full((len(languages), BUCKETS), smoothing)
    at = {name: i for i, name in enumerate(languages)}
    rows = np.array([at[name] for name in table.column("lang").to_pylist()], dtype=np.int64)
    counts[rows, table.column("bucket").to_numpy()] += table.column("n").to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def predict(docs: DataFrame, text: str, model: LanguageModel, *keep: Column | str) -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score``, one row for each row of ``docs``.

    The whole text is scored. A null or empty text, or one without a letter,
    gets ``und`` with score 0. Equal scores go to the first language by name.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    chosen = docs.select(*keep, F.col(text).alias("__text"))
    names = chosen.columns[:-1]
    schema = chosen.select(names).schema.add("lang_pred", "string").add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, log_prob = shared.value.languages, shared.value.log_prob
        for batch in batches:
            texts = [t or "" for t in batch.column(len(names)).to_pylist()]
            sums = np.zeros((len(texts), max(1, len(languages))))
            grams_of = np.zeros(len(texts), dtype=np.int64)
            for numbers, pieces in _runs(texts):
                grams, owners = _grams(pieces)
                grams_of[numbers] += np.bincount(owners, minlength=len(pieces))
                for i in range(len(languages)):
                    sums[numbers, i] += np.bincount(owners, log_prob[i][grams], len(pieces))
            best = sums.argmax(axis=1)
            odds = np.exp(sums - sums.max(axis=1, keepdims=True))
            known = (grams_of > 0) & bool(languages)
            predicted = [languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
            sure = np.where(known, 1 / odds.sum(axis=1), 0.0)
            columns = [batch.column(i) for i in range(len(names))]
            yield pa.record_batch([*columns, pa.array(predicted), pa.array(sure)], [*names, "lang_pred", "score"])

    return chosen.mapInArrow(score, schema)
