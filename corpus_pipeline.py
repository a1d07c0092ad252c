"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)``, ``docs`` being what the
step before it kept and ``sf_dir`` the folder with the other tables.  All but the last return the
columns of ``docs``.  Documents with null or empty texts stay, extra columns are carried along, and rows
with the same id share its fate: they go or stay together.  Empty tables give empty results.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketbook.llm import decontamination, jobs, near_duplicates, packing, quality, secrets
from ticketbook.llm.storage import without_ids
from ticketbook.operators.stored import shared_folder


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted to the labelled ones, doesn't reject."""
    model = quality.quality_model(docs, jobs.table(spark, sf_dir, "labels").where(~jobs.held_out(0)))
    return without_ids(docs, quality.quality_scores(docs, model).where("predicted = 0").select("doc_id"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return near_duplicates.without_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_ids(docs, decontamination.leaked_items(docs, jobs.table(spark, sf_dir, "benchmark")).select("doc_id"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars``, where there is one, counted anew."""
    clean = docs.withColumn("text", secrets.redacted(F.col("text")))
    if "n_chars" not in docs.columns:
        return clean.select(docs.columns)
    length = F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", length).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return packing.packed_documents(docs, jobs.vocabulary())


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", decontaminated),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = jobs.table(spark, sf_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
