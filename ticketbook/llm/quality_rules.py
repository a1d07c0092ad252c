"""Readable quality rules: thresholds on statistics of a text, learned from labelled texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketbook.llm.quality import character_classes
from ticketbook.llm.storage import per_text
from ticketbook.llm.words import code_points, hashed_words, shingles

WINDOW = 8
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
#: Counts that ``text_statistics`` makes of every text.
COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_chars", "n_lines", "n_letters", "n_capitals", "n_digits", "n_signs", "n_doubled_words",
]
#: What rules may speak of: one count for another's unit, or a count by itself.
RATES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "signs_per_word": ("n_signs", "n_words"),
    "digits_per_word": ("n_digits", "n_words"),
    "capital_share": ("n_capitals", "n_letters"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "words": ("n_words", None),
}


def repeated_words(words: np.ndarray) -> int:
    """Words in runs of eight that the text has twice or more, the first time included."""
    if len(words) <= WINDOW:
        return 0
    _, place, counts = np.unique(shingles(words, WINDOW), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[place] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def text_counts(text: str, classes: np.ndarray) -> tuple[int, ...]:
    words, starts, ends = hashed_words(text, "exact")
    letters, capitals, digits, _, signs = np.bincount(classes[code_points(text)], minlength=5).tolist()
    lines = text.split("\n")
    filled = [line for line in lines if line.strip(BLANKS)]
    return (
        len(words), int((ends - starts).sum()), sum(map(text.count, SYMBOLS)), len(filled) - len(set(filled)), repeated_words(words),
        len(text), len(lines), letters + capitals, capitals, digits, signs, int(np.count_nonzero(words[1:] == words[:-1])),
    )


def text_statistics(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and the ``COUNTS`` of its whole text; a null text counts as empty."""

    def start():
        classes = character_classes()

        def work(texts: list[str]) -> dict:
            return dict(zip(COUNTS, np.array([text_counts(text, classes) for text in texts], np.int64).reshape(-1, len(COUNTS)).T, strict=True))

        return work

    return per_text(documents, start, ", ".join(f"{name} bigint" for name in COUNTS), id_column, text_column)


def rate(name: str) -> Column:
    """A rate as a column; 0 where there is nothing to count by."""
    count, unit = RATES[name]
    return F.coalesce(F.try_divide(count, unit), F.lit(0.0)) if unit else F.col(count).cast("double")


@dataclass(frozen=True)
class Condition:
    rate: str
    above: bool
    threshold: float

    def holds(self, rates: pd.DataFrame) -> np.ndarray:
        values = rates[self.rate].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        return rate(self.rate) > self.threshold if self.above else rate(self.rate) <= self.threshold

    def __str__(self) -> str:
        return f"{self.rate} {'>' if self.above else '<='} {self.threshold:g}"


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a text that meets all conditions of one is rejected, the rest are kept."""

    rules: tuple[tuple[Condition, ...], ...]

    def keeps(self) -> Column:
        """The list as one conditional expression over the counts of ``text_statistics``."""
        decided = F.when(F.lit(False), F.lit(False))
        for rule in self.rules:
            holds = F.lit(True)
            for condition in rule:
                holds = holds & condition.column()
            decided = decided.when(holds, F.lit(False))
        return decided.otherwise(F.lit(True))

    def __str__(self) -> str:
        return "\n".join([*(f"reject if {' and '.join(map(str, rule))}" for rule in self.rules), "keep the rest"])


def covers(rule: list[Condition], rates: pd.DataFrame) -> np.ndarray:
    met = np.ones(len(rates), bool)
    for condition in rule:
        met &= condition.holds(rates)
    return met


def best_condition(rates: pd.DataFrame, bad: np.ndarray) -> tuple[float, Condition | None]:
    """The condition that gains most: bad texts that stay covered, times the bits saved in telling that they are bad."""
    best, chosen = 1e-9, None
    before = np.log2(bad.mean())
    for name in rates.columns:
        order = np.argsort(rates[name].to_numpy(), kind="stable")
        values, low_bad = rates[name].to_numpy()[order], np.cumsum(bad[order])[:-1]
        size = np.arange(1, len(values))
        between = values[1:] > values[:-1]
        for above, hits, covered in ((False, low_bad, size), (True, bad.sum() - low_bad, len(values) - size)):
            gains = np.where(between & (hits > 0), hits * (np.log2(np.maximum(hits, 1) / covered) - before), 0)
            k = int(gains.argmax()) if len(gains) else 0
            if len(gains) and gains[k] > best:
                best, chosen = gains[k], Condition(name, above, float((values[k] + values[k + 1]) / 2))
    return best, chosen


def learned_rules(rates: pd.DataFrame, bad: np.ndarray, precision: float = 0.9, longest: int = 4) -> DecisionList:
    """Cover the bad texts rule by rule.

    Two thirds of the texts grow a rule, condition by condition, until it covers no good one.  The others prune it: of
    its beginnings, the one stays that tells bad from good best.  A rule that is right for less than ``precision``
    of those it covers ends the list; covered texts are set aside for the next rule.
    """
    rules, left = [], np.arange(len(bad))
    random = np.random.default_rng(0)
    while bad[left].any():
        dealt = random.random(len(left)) < 2 / 3
        grow, prune = left[dealt], left[~dealt]
        rule: list[Condition] = []
        inside = grow
        while len(rule) < longest and bad[inside].any() and not bad[inside].all():
            _, condition = best_condition(rates.iloc[inside], bad[inside])
            if condition is None:
                break
            rule.append(condition)
            inside = inside[condition.holds(rates.iloc[inside])]

        def worth(length: int) -> float:
            met = covers(rule[:length], rates.iloc[prune])
            return (2 * bad[prune][met].sum() - met.sum()) / max(met.sum(), 1)

        if not rule:
            break
        rule = rule[: max(range(1, len(rule) + 1), key=worth)]
        # Later conditions on the same side of a rate are the stricter ones.
        rule = list({(condition.rate, condition.above): condition for condition in rule}.values())
        met = covers(rule, rates.iloc[left])
        if bad[left][met].mean() < precision or worth(len(rule)) < 2 * precision - 1:
            break
        rules.append(tuple(rule))
        left = left[~met]
    return DecisionList(tuple(rules))


def quality_rules(
    documents: DataFrame, labels: DataFrame, label_column: str = "quality", sample: int = 20_000, id_column: str = "doc_id", text_column: str = "text"
) -> DecisionList:
    """Learn rules that reject texts labelled 0 and keep those labelled 1.

    About ``sample`` labelled documents are used, picked by a hash of their id; null and other labels are left
    out.  Without usable rows the list is empty and keeps everything.
    """
    known = labels.where(F.col(label_column).isin(0, 1)).select(labels[id_column].alias("id"), labels[label_column].cast("int").alias("label"))
    total = known.count()
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < sample / max(total, 1) * 1_000_000)
    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text")).join(F.broadcast(chosen), "id")
    counted = text_statistics(rows.withColumn("id", F.struct("id", "label")), "id", "text")
    examples = counted.select("id.*", *[rate(name).alias(name) for name in RATES]).toArrow().to_pandas().sort_values(["id", *RATES], ignore_index=True)
    return learned_rules(examples[list(RATES)], examples["label"].to_numpy() == 0)


def judged_texts(documents: DataFrame, rules: DecisionList, least_words: int = 20, repeated_percent: int = 30, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, the ``COUNTS``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or more than ``repeated_percent`` percent of them in repeated runs; so null and
    empty texts fail.  ``kept``: neither that nor rejected by the rules.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeated_percent * F.col("n_words"))
    return text_statistics(documents, id_column, text_column).withColumn("base_failed", failed).withColumn("kept", ~failed & rules.keeps())
