"""Documents whose word n-grams overlap: an exact Jaccard join behind MinHash bands."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketbook.llm.storage import column_type, per_text, without_ids
from ticketbook.llm.words import hashed_words, mix, shingles
from ticketbook.operators.components import components
from ticketbook.operators.numbering import broadcast_if_small
from ticketbook.operators.stored import stored

#: A group of candidates is verified in blocks of at most so many texts and characters.
BLOCK_TEXTS = 500
BLOCK_CHARACTERS = 16_000_000


def bands_for(threshold: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` hashes needed so that a pair at the threshold shares one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def signature_maker(words: int, bands: int, rows: int):
    """A function from texts to set fingerprints and band hashes."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)

    def work(texts: list[str]) -> dict:
        least = np.full((len(texts), len(factors)), 2**32 - 1, np.uint32)
        prints = np.zeros((2, len(texts)), np.uint64)
        empty = np.zeros(len(texts), bool)
        for i, text in enumerate(texts):
            found = np.unique(shingles(hashed_words(text)[0], words))
            empty[i] = not len(found)
            prints[:, i] = found.sum(), np.bitwise_xor.reduce(mix(found))
            short = (found >> np.uint64(32)).astype(np.uint32)
            for k in range(0, len(short), 1024):
                np.minimum(least[i], (factors[:, None] * short[None, k : k + 1024]).min(axis=1), out=least[i])
        keys = np.tile(np.arange(bands, dtype=np.uint64), (len(texts), 1))
        for k in range(rows):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + least[:, k::rows])
        total, xor = (pd.arrays.IntegerArray(x.view(np.int64), empty) for x in prints)
        return {"sum": total, "xor": xor, "bands": list(keys.view(np.int64))}

    return work


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of sorted sets of hashes."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(first) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = column[shared], owner[shared]
    column = np.cumsum(np.concatenate([[0], (column[1:] != column[:-1])])) if len(column) else column
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        common += part @ part.T
    return common


def verified_links(frame: pd.DataFrame, words: int, threshold: float) -> pd.DataFrame:
    """For the texts of one block pair: documents linked to each, and the smallest id each is connected to."""
    frame = frame.sort_values("id", ignore_index=True)
    sets = [np.unique(shingles(hashed_words(text)[0], words)) for text in frame["text"]]
    sizes = np.array([len(x) for x in sets], np.float64)
    common = overlaps(sets).astype(np.float64)
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9
    np.fill_diagonal(linked, False)
    low, high, block = frame["low"][0], frame["high"][0], frame["block"].to_numpy()
    if low != high:
        linked &= block[:, None] != block[None, :]
    label = np.arange(len(frame))
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], len(frame)).min(axis=1))
        if (least == label).all():
            break
        label = least
    return pd.DataFrame({"id": frame["id"], "links": linked @ frame["copies"].to_numpy(), "root": frame["id"].to_numpy()[label]})


def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    recall: float = 0.9998,
    band_rows: int = 6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: id, ``class_id``, ``links``.

    Two documents are linked if the Jaccard similarity of their sets of ``words``-word
    n-grams is at least ``threshold`` (case and punctuation ignored; a shorter text is one
    n-gram).  ``links`` counts a document's linked documents, copies included; ``class_id``
    is the smallest id that it reaches over links.  A null text or one without words has no
    links.  Pairs are found with probability ``recall`` or more and all verified on their
    full sets.

    Texts with equal sets are joined first as one.  The rest share hashes of ``band_rows``
    MinHash values; texts connected by shared hashes are compared in blocks of bounded size,
    which count links without writing pairs.
    """
    bands = bands_for(threshold, recall, band_rows)
    kind = column_type(documents, id_column)
    signed = stored(
        per_text(documents, lambda: signature_maker(words, bands, band_rows), "sum bigint, xor bigint, bands array<bigint>", id_column, text_column).withColumnRenamed(id_column, "id")
    )
    texts = stored(signed.where("sum is not null").groupBy("sum", "xor").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min("bands").alias("bands")))
    buckets = texts.select("id", F.explode("bands").alias("band"))
    leaders = stored(buckets.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("size")).where("size > 1").select("band", "leader"))
    candidates = components(buckets.join(leaders, "band").select(F.col("id").alias("a"), F.col("leader").alias("b")))

    # Where the candidates are few enough to be at hand everywhere, only their texts are shuffled.
    chosen = broadcast_if_small(stored(candidates.withColumnRenamed("node", "id").join(texts.select("id", "copies"), "id")))
    members = stored(documents.select(documents[id_column].alias("id"), documents[text_column].alias("text")).join(chosen, "id"))
    blocks = members.groupBy("root").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum(F.length("text")) / BLOCK_CHARACTERS)).cast("int").alias("blocks")
    )
    block, other = F.col("block"), F.col("other")
    pairs = (
        members.join(blocks, "root")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("root", "blocks", "id", "copies", "text", "block", F.least(block, other).alias("low"), F.greatest(block, other).alias("high"))
    )
    checked = stored(
        # Dealt by block pair: rows that arrive by root would leave a large group to one task.
        pairs.repartition("root", "low", "high").groupBy("root", "low", "high").applyInPandas(
            lambda frame: verified_links(frame, words, threshold).assign(split=frame["blocks"].iloc[0] > 1), f"id {kind}, links bigint, root {kind}, split boolean"
        )
    )
    merged = components(checked.where("split").select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    linked = (
        checked.groupBy("id").agg(F.sum("links").alias("linked"), F.min("root").alias("near"))
        .join(merged, "id", "left")
        .select("id", "linked", F.coalesce("root", "near").alias("near"))
    )
    groups = texts.join(linked, "id", "left").select(
        "sum", "xor", F.coalesce("near", "id").alias("class_id"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    return signed.join(groups, ["sum", "xor"], "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )


def without_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``documents`` without those that are near duplicates of one with a smaller id; all columns stay."""
    groups = near_duplicate_groups(documents, id_column=id_column, text_column=text_column, **options)
    return without_ids(documents, groups.where(F.col("class_id") != F.col(id_column)).select(id_column), id_column)
