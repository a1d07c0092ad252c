"""Benchmark items that leaked into training texts: BM25 search from every passage, then overlap checks."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketbook.llm.storage import per_text
from ticketbook.llm.words import hashed_words, shingles
from ticketbook.operators.stored import stored

#: Items are indexed in parts of about so many characters, each broadcast in its turn; word statistics are those of all items.
INDEX_CHARACTERS = 2_000_000
#: Postings in a block, whose largest weight is kept.
BLOCK = 64
#: Stretches of a text that are weighed at a time.
SECTION = 256
SENTENCE_END = re.compile(r"(?<=[.!?:])\s+|\n+")


@dataclass
class Item:
    item_id: int
    question: np.ndarray
    answer: np.ndarray
    #: The whole text of an item kept as one text; None if its answer was given apart.
    whole: np.ndarray | None = None


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item kept as one text: the answer is its last sentence, if it has several."""
    ends = [match.end() for match in SENTENCE_END.finditer(text.strip())]
    return (text.strip()[: ends[-1]], text.strip()[ends[-1] :]) if ends else (text, "")


def covered(part: np.ndarray, passage: np.ndarray, words: int) -> float:
    """The share of the part's word n-grams that the passage has; 1 for an empty part."""
    size = min(words, len(part))
    return float(np.isin(shingles(part, size), shingles(passage, size)).mean()) if size else 1.0


@dataclass
class Collection:
    """What BM25 needs to know of all items where an index holds only some."""

    items: int
    mean_length: float
    #: Words of the indexed items, in order, and how many of all items have each.
    words: np.ndarray
    spread: np.ndarray


class ItemIndex:
    """An inverted index of items with BM25 weights, each as a share of the item's score for its own text."""

    def __init__(self, items: list[Item], threshold: float, all_items: Collection | None = None, saturation: float = 1.2, length_weight: float = 0.75):
        self.items, self.threshold = items, threshold
        terms = [np.unique(np.concatenate([x.question, x.answer]), return_counts=True) for x in items]
        lengths = np.array([len(x.question) + len(x.answer) for x in items], float)
        self.longest = int(lengths.max(initial=1))
        owner = np.repeat(np.arange(len(items)), [len(x[0]) for x in terms])
        values, counts = (np.concatenate([x[k] for x in terms]) if terms else np.zeros(0, np.uint64) for k in (0, 1))
        order = np.argsort(values, kind="stable")
        values, counts, self.owner = values[order], counts[order], owner[order]
        self.words, self.starts, self.spread = np.unique(values, return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 16, bool)  # by a word's last 16 bits: whether it can be in the index
        self.maybe[self.words & np.uint64(0xFFFF)] = True
        if all_items is None:
            all_items = Collection(len(items), lengths.mean() if len(items) else 0.0, self.words, self.spread)
        spread = all_items.spread[np.searchsorted(all_items.words, self.words)]
        rarity = np.log(1 + (all_items.items - spread + 0.5) / (spread + 0.5))
        norm = saturation * (1 - length_weight + length_weight * lengths / max(all_items.mean_length, 1))
        weights = np.repeat(rarity, self.spread) * counts * (saturation + 1) / (counts + norm[self.owner]) if len(items) else np.zeros(0)
        self.weights = weights / np.maximum(np.bincount(self.owner, weights, len(items))[self.owner], 1e-12)
        self.block_best = [
            [float(self.weights[k : min(k + BLOCK, start + size)].max()) for k in range(start, start + size, BLOCK)] for start, size in zip(self.starts, self.spread, strict=True)
        ]
        # Words of many items say little: at most this share of each item's score comes from them.
        common = spread > max(8, all_items.items // 25)
        self.rare = ~common
        self.from_common = np.bincount(self.owner, self.weights * np.repeat(common, self.spread), len(items))

    def promising(self, terms: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Stretches of the text, each as long as the longest item, from which some item may reach the threshold.

        Passages are two neighbouring stretches.  Rare words' weights are summed per item and
        stretch; common words are credited in full.  Long texts are taken in sections, which bounds the sums at hand.
        """
        stretch = places // self.longest
        count = int(stretch.max(initial=-1)) + 1
        if (self.from_common >= self.threshold - 1e-9).any():
            return np.arange(count)
        rare = self.rare[terms]
        terms, stretch, found = terms[rare], stretch[rare], [np.zeros(0, np.int64)]
        for low in range(0, count, SECTION):
            part = slice(*np.searchsorted(stretch, [low, low + SECTION + 1]))
            found.append(self.reached(terms[part], stretch[part]))
        return np.unique(np.concatenate(found))

    def reached(self, terms: np.ndarray, stretch: np.ndarray) -> np.ndarray:
        """The first stretches of passages in which an item may reach the threshold; only items and stretches that meet are summed."""
        if not len(terms):
            return np.zeros(0, np.int64)
        sizes, width = self.spread[terms], int(stretch.max()) + 2
        posting = np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        cells, place = np.unique(self.owner[posting] * width + np.repeat(stretch, sizes), return_inverse=True)
        sums = np.bincount(place, self.weights[posting], len(cells))
        followed = np.append(cells[1:] == cells[:-1] + 1, False)
        both = sums + np.where(followed, np.append(sums[1:], 0.0), 0.0)
        enough, first = self.threshold - self.from_common[cells // width] - 1e-9, cells % width
        # A stretch also ends the passage that starts before it, where the item may have common words.
        return np.concatenate([first[both >= enough], first[(sums >= enough) & (first > 0)] - 1])

    def search(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All items whose score for a passage's distinct terms reaches the threshold, by block-max WAND.

        Lists are read in item order.  The pivot is the first item at which the lists' best weights
        could add up to the threshold; it is scored only if the best weights of the blocks around it could, too.
        """
        found = []
        lists = [[int(self.starts[t]), int(self.starts[t]), int(self.starts[t] + self.spread[t]), self.block_best[t], max(self.block_best[t])] for t in terms]
        owner, weights = self.owner, self.weights
        while lists:
            lists.sort(key=lambda x: owner[x[1]])
            bound = 0.0
            for k, entry in enumerate(lists):
                bound += entry[4]
                if bound >= self.threshold - 1e-9:
                    break
            else:
                break
            pivot = owner[lists[k][1]]
            for entry in lists:
                if owner[entry[1]] < pivot:
                    entry[1] += int(np.searchsorted(owner[entry[1] : entry[2]], pivot))
            lists = [x for x in lists if x[1] < x[2]]
            here = [x for x in lists if owner[x[1]] == pivot]
            if sum(x[3][(x[1] - x[0]) // BLOCK] for x in here) >= self.threshold - 1e-9:
                score = float(sum(weights[x[1]] for x in here))
                if score >= self.threshold - 1e-9:
                    found.append((int(pivot), score))
            for entry in here:
                entry[1] += 1
            lists = [x for x in lists if x[1] < x[2]]
        return found

    def leaks(self, text: str, overlap: float, words: int) -> list[tuple[int, float, float, float]]:
        """``(item, score, question overlap, answer overlap)`` of every item that the text holds."""
        passage = hashed_words(text)[0]
        if not len(self.words) or not len(passage):
            return []
        places = np.flatnonzero(self.maybe[passage & np.uint64(0xFFFF)])
        terms = np.minimum(np.searchsorted(self.words, passage[places]), len(self.words) - 1)
        known = self.words[terms] == passage[places]
        terms, places, best = terms[known], places[known], {}
        for stretch in self.promising(terms, places):
            start, end = stretch * self.longest, (stretch + 2) * self.longest
            low, high = np.searchsorted(places, [start, end])
            for k, score in self.search(np.unique(terms[low:high])):
                item, near = self.items[k], passage[start:end]
                question, answer = covered(item.question, near, words), covered(item.answer, near, words)
                held = min(question, answer) >= overlap or (item.whole is not None and covered(item.whole, near, words) >= overlap)
                if held and score > best.get(k, (0,))[0]:
                    best[k] = score, question, answer
        return [(self.items[k].item_id, *values) for k, values in sorted(best.items())]


def leaked_items(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = 0.7,
    overlap: float = 0.6,
    words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_column: str = "text",
    answer_column: str | None = None,
) -> DataFrame:
    """One row per document and benchmark item found in it: both ids, ``score``, ``question_overlap``, ``answer_overlap``.

    Every passage of a text, twice as long as the longest item, is a BM25 query against the index
    of items; scores are shares of an item's score for its own text.  All items of at least
    ``threshold`` are checked: of the question's and of the answer's ``words``-word n-grams, a share
    of ``overlap`` must be in the passage.  Without ``answer_column``, an item's last sentence is its
    answer, and it is enough if the item as a whole has that share: one changed word can break all n-grams of
    a short answer.  Case and punctuation don't count.  Items without words match nothing; null texts hold none.
    """
    answer = items[answer_column] if answer_column else F.lit(None)
    known = items.where(items[item_column].isNotNull()).select(items[item_id_column].alias("item"), items[item_column].alias("text"), answer.cast("string").alias("answer"))
    kind, run = items.schema[item_id_column].dataType.simpleString(), words

    @F.pandas_udf("array<bigint>")
    def item_words(texts: pd.Series, answers: pd.Series) -> pd.Series:
        return pd.Series([hashed_words(f"{text}\n{own or ''}")[0].view(np.int64) for text, own in zip(texts, answers, strict=True)], dtype=object)

    counted = stored(known.withColumn("words", item_words("text", "answer")).where(F.size("words") > 0))
    size, count, mean_length = counted.agg(F.sum(F.length("text")), F.count("*"), F.avg(F.size("words"))).first()
    parts = (size or 0) // INDEX_CHARACTERS + 1
    part_of = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    spread = stored(counted.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("spread")))

    def found_in(part: int) -> DataFrame:
        here = counted.where(part_of == part)
        indexed = []
        for item, text, own_answer in here.select("item", "text", "answer").collect():
            question, reply = (text, own_answer or "") if answer_column else split_item(text)
            indexed.append(Item(item, hashed_words(question)[0], hashed_words(reply)[0], None if answer_column else hashed_words(text)[0]))
        used = spread.join(here.select(F.explode("words").alias("word")).distinct(), "word").toArrow()
        values = used["word"].to_numpy().view(np.uint64)
        order = np.argsort(values)
        collection = Collection(count, mean_length or 0.0, values[order], used["spread"].to_numpy()[order])
        shared = documents.sparkSession.sparkContext.broadcast((indexed, collection))

        def start():
            index = ItemIndex(shared.value[0], threshold, shared.value[1])
            return lambda texts: {"leaks": [index.leaks(text, overlap, run) for text in texts]}

        columns = f"leaks array<struct<item: {kind}, score: double, question_overlap: double, answer_overlap: double>>"
        found = per_text(documents, start, columns, id_column, text_column).select(id_column, F.explode("leaks").alias("x"))
        return found.select(id_column, F.col("x.item").alias("item_id"), "x.score", "x.question_overlap", "x.answer_overlap")

    return reduce(DataFrame.unionAll, map(found_in, range(parts)))
