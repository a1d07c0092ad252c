"""Text quality as a factorisation machine over hashed words and structure statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketbook.llm.storage import per_text
from ticketbook.llm.words import code_points, hashed_words

WORD_SLOTS = 1 << 14
#: Shares of characters that are letters, capitals, digits, white space, other signs, and signs that repeat the one before; then word and line statistics, size and a constant.
STATISTICS = 14


@dataclass
class QualityModel:
    """``bias + w.x`` and the pairwise interactions of ``x`` through ``factors``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw_scores(self, slots: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of documents laid out one behind the other, and each one's factor sums.

        The pairwise part needs no pairs: it is half of (sum of v x) squared minus sum of (v x) squared.
        """
        scaled = self.factors[slots] * values[:, None]
        sums = np.add.reduceat(scaled, starts, axis=0)
        pairs = 0.5 * (sums**2 - np.add.reduceat(scaled**2, starts, axis=0)).sum(1)
        return self.bias + np.add.reduceat(self.weights[slots] * values, starts) + pairs, sums


def probability(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def features(text: str, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values: hashed words by dampened frequency, at unit length, and structure statistics."""
    codes = code_points(text)
    kind = classes[codes]
    kinds = np.bincount(kind, minlength=5) / max(len(text), 1)
    repeated = np.count_nonzero((codes[1:] == codes[:-1]) & (kind[1:] == 4))
    words, starts, ends = hashed_words(text)
    slots, counts = np.unique(words % np.uint64(WORD_SLOTS), return_counts=True)
    values = np.log1p(counts)
    values /= max(np.linalg.norm(values), 1)
    lines = text.split("\n")
    length = (ends - starts).mean() if len(words) else 0.0
    statistics = [
        *kinds,
        10 * repeated / max(len(text), 1),
        length / 10,
        len(np.unique(words)) / max(len(words), 1),
        np.count_nonzero(words[1:] == words[:-1]) / max(len(words), 1),
        len(set(lines)) / len(lines),
        min(len(text) / len(lines) / 500, 2),
        len(words) * 6 / max(len(text), 1),
        np.log1p(len(text)) / 10,
        1.0,
    ]
    return np.concatenate([slots.astype(np.int64), WORD_SLOTS + np.arange(STATISTICS)]), np.concatenate([values, statistics])


def character_classes() -> np.ndarray:
    """Per code point: 0 letter, 1 capital, 2 digit, 3 white space, 4 other sign."""
    classes = np.full(0x110000, 4, np.int8)
    for code in range(0x30000):
        character = chr(code)
        if character.isalpha():
            classes[code] = character.isupper()
        elif character.isdigit():
            classes[code] = 2
        elif character.isspace():
            classes[code] = 3
    return classes


def quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    sample: int = 8_000,
    rank: int = 8,
    epochs: int = 12,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit the model to labels 0 and 1 of about ``sample`` labelled documents, picked by a hash of their id.

    Null and other labels are left out.  Without usable rows the model gives every text 0.5.
    """
    known = labels.where(F.col(label_column).isin(0, 1)).select(labels[id_column].alias("id"), labels[label_column].cast("int").alias("label"))
    total = known.count()
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < sample / max(total, 1) * 1_000_000)
    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text")).join(F.broadcast(chosen), "id")

    def start():
        classes = character_classes()

        def work(texts: list[str]) -> dict:
            made = [features(text, classes) for text in texts]
            return {"slots": [x[0].astype(np.int32) for x in made], "values": [x[1].astype(np.float32) for x in made]}

        return work

    examples = per_text(rows.withColumn("id", F.struct("id", "label")), start, "slots array<int>, values array<float>", "id", "text").select("id.*", "slots", "values").toArrow().to_pandas()
    return fitted(examples.sort_values("id", ignore_index=True), rank, epochs)


def fitted(examples: pd.DataFrame, rank: int, epochs: int, batch: int = 64, rate: float = 0.05, decay: float = 1e-5) -> QualityModel:
    """Logistic loss, both labels weighing the same in total, by AdaGrad over mini-batches."""
    size = WORD_SLOTS + STATISTICS
    random = np.random.default_rng(0)
    model = QualityModel(0.0, np.zeros(size), random.normal(0, 0.01, (size, rank)))
    labels = examples["label"].to_numpy()
    if not len(labels):
        return model
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    seen_weights, seen_factors = np.full(size, 1e-6), np.full((size, rank), 1e-6)
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for first in range(0, len(order), batch):
            rows = order[first : first + batch]
            parts = [examples["slots"][i] for i in rows]
            slots, values = np.concatenate(parts), np.concatenate([examples["values"][i] for i in rows]).astype(float)
            lengths = np.array([len(x) for x in parts])
            scores, sums = model.raw_scores(slots, values, np.concatenate([[0], np.cumsum(lengths)[:-1]]))
            error = np.repeat((probability(scores) - labels[rows]) * weight[rows] / len(rows), lengths)
            touched, place = np.unique(slots, return_inverse=True)
            slope = np.bincount(place, error * values) + decay * model.weights[touched]
            steps = (np.repeat(sums, lengths, axis=0) - model.factors[slots] * values[:, None]) * (error * values)[:, None]
            slopes = np.stack([np.bincount(place, steps[:, k]) for k in range(rank)], 1) + decay * model.factors[touched]
            seen_weights[touched] += slope**2
            seen_factors[touched] += slopes**2
            model.weights[touched] -= rate * slope / np.sqrt(seen_weights[touched])
            model.factors[touched] -= rate * slopes / np.sqrt(seen_factors[touched])
    return model


def quality_scores(documents: DataFrame, model: QualityModel, cut: float = 0.3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``cut`` on).

    Only the text is read; a null text scores as the empty text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(QualityModel(model.bias, model.weights.astype(np.float32), model.factors.astype(np.float32)))

    def start():
        classes = character_classes()

        def work(texts: list[str]) -> dict:
            scores = np.zeros(len(texts))
            for i, text in enumerate(texts):
                slots, values = features(text, classes)
                scores[i] = shared.value.raw_scores(slots, values, np.zeros(1, int))[0][0]
            scores = probability(scores)
            return {"score": scores, "predicted": (scores >= cut).astype(int)}

        return work

    return per_text(documents, start, "score double, predicted int", id_column, text_column)
