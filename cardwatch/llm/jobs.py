"""Corpus jobs over a folder of tables: one function per query, each taking (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import (
    language,
    licenses,
    mixing,
    near_text,
    near_vectors,
    packing,
    quality,
    secret_scan,
    token_counts,
    toxicity,
    whitening,
)
from cardwatch.llm.tables import numbered, stored

# Documents over this many tokens do not fit a training window.
TOKEN_LIMIT = 2048


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.train(docs.where(~held_out), "text", "lang", "doc_id")
    return language.predict(docs, "text", model, F.col("doc_id"), held_out.alias("held_out"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are long and varied enough, and good by the weighed votes of the quality rules."""
    measured = quality.text_measures(_read(spark, folder, "documents"), "text", F.col("doc_id"))
    judged = quality.judge(stored(quality.votes(measured), "votes"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(*counts, failed.alias("base_failed"), (~failed & F.col("is_good")).alias("kept"), "p_good")


def _toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.SeverityModel:
    """Fitted on a bounded sample, drawn from the labels alone; the texts are read once and never shuffled."""
    chosen = toxicity.sampled(labels.select("doc_id", F.col("toxic").alias("severity")), "doc_id")
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return toxicity.train(stored(labelled, "labelled"), "doc_id")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity severity of every document."""
    docs = _read(spark, folder, "documents")
    model = _toxicity_model(docs, _read(spark, folder, "labels"))
    return toxicity.score(docs, "text", model, F.col("doc_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents; the smallest id of each group is kept."""
    groups = near_text.group_near_duplicates(_read(spark, folder, "documents"), "doc_id", "text")
    return groups.toDF("doc_id", "n_shingles", "component_id", "kept")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings at cosine 0.95 or more, with each one's number of links."""
    groups = near_vectors.group_near_vectors(_read(spark, folder, "embeddings"), "vec_id", "embedding")
    return groups.toDF("vec_id", "n_links", "component_id", "kept")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    docs = _read(spark, folder, "documents")
    counted = token_counts.count_tokens(docs, "text", _tokenizer("word_bpe_49k.json"), F.col("doc_id"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential-like string in the documents with its score and verdict."""
    model = secret_scan.train(secret_scan.starter_findings(spark))
    scanned = secret_scan.scan(_read(spark, folder, "documents"), "text", model, F.col("doc_id"))
    return scanned.select("doc_id", F.inline("findings"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mixture with weights 3, 1, 2 and 150 % of all words takes of every document."""
    return mixing.mix(_read(spark, folder, "documents"), "text", "source", "doc_id", F.col("doc_id"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 1024 tokens."""
    return packing.pack(_read(spark, folder, "documents"), "doc_id", "text", _tokenizer("byte_bpe_50k.json"))


def find_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, with the sentences that tell."""
    return licenses.find_licenses(_read(spark, folder, "documents"), "text", F.col("doc_id"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened coordinates of every embedding, one row for each."""
    white = whitening.whiten(_read(spark, folder, "embeddings"), "embedding", "vec_id")
    each = white.select("*", F.posexplode("whitened").alias("at", "coordinate"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("coordinate").alias("whitened"),
        F.col("explained")[F.col("at")].alias("explained"), "identity_error",
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that are more likely toxic than not."""
    model = _toxicity_model(docs, _read(spark, folder, "labels"))
    # Names of their own, so that no column of ``docs`` clashes with the scores.
    plain = docs.toDF(*[f"column_{i}" for i in range(len(docs.columns))])
    scored = toxicity.score(plain, f"column_{docs.columns.index('text')}", model, "*")
    return scored.where("not is_toxic").select(plain.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, rows without an id last.

    Rows are told apart by their place, so ids may repeat or be missing. A text
    without words is in no group.
    """
    rows = numbered(docs, "__row")
    groups = stored(near_text.group_near_duplicates(rows, "__row", "text").withColumnRenamed("id", "__row"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__row")).alias("first")
    chosen = groups.join(rows.select("__row", "doc_id"), "__row").groupBy("component").agg(first).select("first.__row")
    others = stored(groups.select("__row").join(chosen, "__row", "left_anti"), "others")
    return rows.join(others, "__row", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with every secret masked in ``text``, and ``n_chars`` to match."""
    model = secret_scan.train(secret_scan.starter_findings(spark))
    scanned = secret_scan.scan(docs, "text", model, F.struct("*").alias("doc"))
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return scanned.select([changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def apply_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` as often as the mixture of their sources takes them."""
    mixed = mixing.mix(docs, "text", "source", "doc_id", F.struct("*").alias("doc"))
    texts = mixing.materialise(mixed.withColumn("text", F.col("doc.text")), "text")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return texts.select([changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def pack_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token pieces of ``docs`` in training sequences."""
    return packing.pack(docs, "doc_id", "text", _tokenizer("byte_bpe_50k.json"))
