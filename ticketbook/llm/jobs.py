"""Corpus jobs over a folder of Parquet tables: ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each takes the session and the folder and returns one table.  A share of the documents, dealt by
a checksum of their id, is held out from all learning, so that results show how well a model generalises.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketbook.llm import (
    class_model, collocations, decontamination, language_id, licenses, merkle, near_duplicates, packing, quality, quality_rules, secrets, token_counts, vector_search,
)


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def held_out(remainder: int) -> Column:
    """Whether a document belongs to the fifth that this remainder names."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == remainder, F.lit(False))


def vocabulary(folder: str | None = None) -> str:
    """The byte-level BPE tokenizer file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.leaked_items(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    documents = table(spark, tables, "documents")
    profiles = language_id.language_profiles(documents.where(~held_out(0)))
    return language_id.identified_languages(documents, profiles).select("doc_id", held_out(0).alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vector_search.nearest_vectors(table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in documents."""
    return licenses.license_scan(table(spark, tables, "documents"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of documents."""
    return token_counts.token_counts(table(spark, tables, "documents"), vocabulary())


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's group of near duplicates and its number of links."""
    return near_duplicates.near_duplicate_groups(table(spark, tables, "documents"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Documents packed into sequences of 1024 tokens."""
    return packing.packed_documents(table(spark, tables, "documents"), vocabulary())


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in documents."""
    return secrets.secret_scan(table(spark, tables, "documents"))


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's probability under a class-based language model of those not held out."""
    documents = table(spark, tables, "documents")
    model = class_model.class_model(documents.where(~held_out(1)))
    scores = class_model.model_scores(documents, model)
    return scores.select("doc_id", held_out(1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality score, learned from labels of those not held out."""
    documents = table(spark, tables, "documents")
    model = quality.quality_model(documents, table(spark, tables, "labels").where(~held_out(0)))
    return quality.quality_scores(documents, model).select("doc_id", held_out(0).alias("held_out"), "score", "predicted")


def dataset_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """A Merkle manifest of the documents by source, each row proved after a fifth of the texts lost their capitals."""
    documents = table(spark, tables, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    now = F.when(held_out(0), lowered).otherwise(F.col("text"))
    return merkle.row_manifest(documents, F.col("source"), F.col("doc_id"), merkle.row_digest([*fields, F.col("text")]), merkle.row_digest([*fields, now]))


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.collocations(table(spark, tables, "documents"))


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of every document and whether readable quality rules keep it, learned from labels of those not held out."""
    documents = table(spark, tables, "documents")
    rules = quality_rules.quality_rules(documents, table(spark, tables, "labels").where(~held_out(0)))
    return quality_rules.judged_texts(documents, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
