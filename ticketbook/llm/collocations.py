"""Word phrases that occur together more often than chance, counted with an FM-index per shard of the texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketbook.llm.words import PHRASE_ENDS, code_points, hashed_words, mix
from ticketbook.operators.stored import stored

#: Words of a shard, unless one text has more.
SHARD_WORDS = 1 << 19
#: Up to so many different words, three ids fit one 64-bit number.
SHORT_IDS = 1 << 21
#: Texts are split into words in runs of about so many characters, whose arrays fit the processor's cache.
RUN_CHARACTERS = 250_000
#: Bits of the filter of frequent phrases that every task gets, however many there are.
FILTER_BITS = 1 << 26
#: Whether a code point ends a phrase; all that do come before the last one here.
ENDING = np.isin(np.arange(128), PHRASE_ENDS)
#: Phrases of a group are ranked in so many shares first.
SHARES = 64
LOWERED = {code: code + 32 for code in range(65, 91)}


class PhraseIndex:
    """A bidirectional FM-index of word ids, for phrases of up to three words.

    ``ids`` are numbered from 1; 0 ends a phrase.  A phrase is an interval of the suffixes that start
    with it and one of the prefixes that end with it.  Suffixes are sorted by three words, which is all
    that such phrases need.
    """

    def __init__(self, ids: np.ndarray):
        self.ids = np.concatenate([[0], ids, [0, 0]])
        self.size = int(ids.max(initial=0)) + 1
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(self.ids, minlength=self.size))])

    def transform(self, step: int) -> np.ndarray:
        """The word before each sorted suffix (``step`` 1) or after each sorted prefix (-1)."""
        ids = self.ids
        second, third = np.roll(ids, -step), np.roll(ids, -2 * step)
        if self.size <= SHORT_IDS:
            order = np.argsort((ids * self.size + second) * self.size + third)
        else:  # one very long text
            order = np.lexsort((third, second, ids))
        return np.roll(ids, step)[order]

    @cached_property
    def to_left(self) -> np.ndarray:
        return self.transform(1)

    @cached_property
    def to_right(self) -> np.ndarray:
        return self.transform(-1)

    def words(self) -> dict[str, np.ndarray]:
        """The interval of every single word."""
        each = np.arange(1, self.size)
        starts = self.starts[1:-1]
        return {"phrase": each[:, None], "suffixes": starts, "prefixes": starts, "count": self.starts[2:] - starts}

    def extended(self, found: dict[str, np.ndarray], side: str, last: bool = False) -> dict[str, np.ndarray]:
        """All phrases that have one more word on that side, with their counts and both intervals; without these if ``last``."""
        word = self.to_left if side == "left" else self.to_right
        near, far = ("suffixes", "prefixes") if side == "left" else ("prefixes", "suffixes")
        count = found["count"]
        passed = np.cumsum(count) - count
        owner = np.repeat(np.arange(len(count)), count)
        at = np.arange(len(owner)) + np.repeat(found[near] - passed, count)
        keys = owner * self.size + word[at]
        if last:
            pairs, counts = np.unique(keys, return_counts=True)
        else:
            pairs, first, counts = np.unique(keys, return_index=True, return_counts=True)
        owner, added = pairs // self.size, pairs % self.size
        phrase = found["phrase"][owner]
        longer = {"phrase": np.column_stack([added, phrase] if side == "left" else [phrase, added]), "count": counts}
        if not last:
            # The longer phrases start where their new word does, after those that have it further up.
            place = np.empty(len(word), np.int64)
            place[np.argsort(word, kind="stable")] = np.arange(len(word))
            # Within the interval on the other side, they lie in the order of the new word.
            longer |= {near: place[at[first]], far: found[far][owner] + np.cumsum(counts) - counts - passed[owner]}
        return chosen(longer, added > 0)


def chosen(found: dict[str, np.ndarray], which: np.ndarray) -> dict[str, np.ndarray]:
    return {name: values[which] for name, values in found.items()}


def phrase_keys(words: np.ndarray) -> np.ndarray:
    """One 64-bit value for each row of words, which are 64-bit values themselves."""
    key = np.zeros(len(words), np.uint64)
    for column in words.T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column.view(np.uint64))
    return key


def phrase_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word, and whether a phrase ends between it and the word before."""
    words, starts, ends = hashed_words(text, "phrases")
    ended = np.cumsum(ENDING[np.minimum(code_points(text), len(ENDING) - 1)])[starts]
    return words, starts, ends, np.diff(ended, prepend=-1) > 0


def runs(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Texts joined with line breaks, each text's end and its group, in runs of bounded length (or one long text)."""
    texts: list[str] = []
    groups: list[int] = []
    size = 0
    for frame in frames:
        for text, group in zip(frame["text"], frame["group"].tolist(), strict=True):
            if text:
                texts.append(text)
                groups.append(group)
                size += len(text) + 1
            if size >= RUN_CHARACTERS:
                yield "\n".join(texts), np.cumsum([len(x) + 1 for x in texts]), np.array(groups, np.int64)
                texts, groups, size = [], [], 0
    if texts:
        yield "\n".join(texts), np.cumsum([len(x) + 1 for x in texts]), np.array(groups, np.int64)


def words_in_runs(frames: Iterator[pd.DataFrame]) -> Iterator[dict]:
    """Per run: its ``text``, and of each word its ``keys`` (word and group in one), ``starts``, ``ends``, ``breaks`` (a phrase ends before it) and ``groups``."""
    for text, limits, groups in runs(frames):
        words, starts, ends, breaks = phrase_words(text)
        group = groups[np.searchsorted(limits, starts, side="right")]
        keys = mix(words ^ mix(group.view(np.uint64))).view(np.int64)
        yield {"text": text, "keys": keys, "starts": starts, "ends": ends, "breaks": breaks, "groups": group}


def shards(frames: Iterator[pd.DataFrame], names: list[str]) -> Iterator[list[list]]:
    """Runs of words, gathered until they have ``SHARD_WORDS`` or the task's texts end: for each name, that part of every run."""
    parts: list[list] = [[] for _ in names]
    size = 0
    for run in words_in_runs(frames):
        for part, name in zip(parts, names, strict=True):
            part.append(run[name])
        size += len(run["keys"])
        if size >= SHARD_WORDS:
            yield parts
            parts, size = [[] for _ in names], 0
    if size:
        yield parts


def bit_filter(keys: DataFrame) -> np.ndarray:
    """A bit for each of the column's 64-bit values, by the last bits of the value; as large for few as for many."""
    bit = F.pmod(F.col(keys.columns[0]), F.lit(FILTER_BITS))
    own = F.call_function("shiftleft", F.lit(1).cast("bigint"), (bit % 64).cast("int"))
    slots = keys.groupBy(F.floor(bit / 64).alias("slot")).agg(F.bit_or(own).alias("bits")).toArrow()
    made = np.zeros(FILTER_BITS // 64, np.int64)
    made[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
    return made


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set; so is that of every key in the filter, and of few others while it has room."""
    bit = keys.view(np.uint64) % np.uint64(64 * len(bits))
    return (bits.view(np.uint64)[(bit // np.uint64(64)).astype(np.int64)] >> (bit % np.uint64(64))) & np.uint64(1) > 0


def word_counts(source: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Words that occur at least ``least`` times in their group (``key``, ``group``, ``word``, ``n``), and each group's number of words."""

    def shard_words(texts: list[str], keys: list, starts: list, ends: list, groups: list) -> pd.DataFrame:
        found, first, counts = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
        order = np.argsort(first)
        found, first, counts = found[order], first[order], counts[order]
        limits = np.cumsum([0] + [len(x) for x in keys])
        words: list[str] = []
        for k, text in enumerate(texts):
            own = first[np.searchsorted(first, limits[k]) : np.searchsorted(first, limits[k + 1])] - limits[k]
            words += [text[a:b] for a, b in zip(starts[k][own].tolist(), ends[k][own].tolist(), strict=True)]
        # Words hold no line breaks, so they can be lower-cased all at once.
        return pd.DataFrame({"key": found, "group": np.concatenate(groups)[first], "word": "\n".join(words).translate(LOWERED).split("\n"), "n": counts})

    def count(frames):
        for parts in shards(frames, ["text", "keys", "starts", "ends", "groups"]):
            yield shard_words(*parts)

    each = source.mapInPandas(count, "key bigint, group bigint, word string, n bigint").groupBy("key", "group", "word").agg(F.sum("n").alias("n"))
    each = stored(each)
    return each.where(F.col("n") >= least), each.groupBy("group").agg(F.sum("n").alias("n"))


def longer_counts(source: DataFrame, size: int, least: int, words: np.ndarray, pairs: np.ndarray | None) -> DataFrame:
    """Phrases of ``size`` words (2 or 3) that occur at least ``least`` times: ``group``, ``keys``, ``n``.

    Only phrases whose words, and whose pairs of words, are that frequent are counted: no other can be.
    """
    shared = source.sparkSession.sparkContext.broadcast((words, pairs))
    names = [f"w{k}" for k in range(size)]

    def shard_phrases(keys: np.ndarray, breaks: np.ndarray, groups: np.ndarray) -> pd.DataFrame:
        frequent, known_pairs = shared.value
        # Breaks and rare words end phrases: both become 0, a break before its word.
        kept = np.flatnonzero(passes(frequent, keys))
        names_of, ids = np.unique(keys[kept], return_inverse=True)
        gaps = breaks[kept] | (np.diff(kept, prepend=-1) > 1)
        # A break lost with a rare word still shows as a gap between the places of the words around it.
        chain = np.zeros(len(kept) + int(gaps.sum()), np.int64)
        chain[np.arange(len(kept)) + np.cumsum(gaps)] = ids + 1
        group_of = np.zeros(len(names_of) + 1, np.int64)
        group_of[ids + 1] = groups[kept]
        index = PhraseIndex(chain)
        found = index.extended(index.words(), "right", last=known_pairs is None)
        names_of = np.concatenate([[0], names_of])
        if known_pairs is not None:
            found = chosen(found, passes(known_pairs, phrase_keys(names_of[found["phrase"]])))
            found = index.extended(found, "left", last=True)
            found = chosen(found, passes(known_pairs, phrase_keys(names_of[found["phrase"][:, :2]])))
        columns = names_of[found["phrase"]]
        return pd.DataFrame({"group": group_of[found["phrase"][:, 0]]} | {name: columns[:, k] for k, name in enumerate(names)} | {"n": found["count"]})

    def count(frames):
        for parts in shards(frames, ["keys", "breaks", "groups"]):
            yield shard_phrases(*map(np.concatenate, parts))

    columns = ", ".join(f"{name} bigint" for name in ["group", *names, "n"])
    summed = source.mapInPandas(count, columns).groupBy("group", *names).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return stored(summed.select("group", F.array(*names).alias("keys"), "n"))


def phrase_counts(documents: DataFrame, group: Column, least: int = 10, text_column: str = "text") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Phrases of one to three words that occur at least ``least`` times in their group.

    Returns ``(group, keys, n)``, the words behind the keys ``(key, group, word, n)`` and the words of each group
    ``(group, n)``.  ``group`` is a 64-bit column.  Shards are counted apart and their counts summed.  Words are told apart
    by 64-bit hashes.
    """
    source = documents.select(documents[text_column].alias("text"), group.cast("bigint").alias("group"))
    words, totals = word_counts(source, least)
    frequent = bit_filter(words.select("key"))
    pairs = longer_counts(source, 2, least, frequent, None)

    @F.pandas_udf("bigint")
    def pair_key(keys: pd.Series) -> pd.Series:
        return pd.Series(phrase_keys(np.stack(keys.to_numpy())).view(np.int64) if len(keys) else [], dtype="int64")

    triples = longer_counts(source, 3, least, frequent, bit_filter(pairs.select(pair_key("keys").alias("key"))))
    return words.select("group", F.array("key").alias("keys"), "n").unionAll(pairs).unionAll(triples), words, totals


def collocations(
    documents: DataFrame,
    group_column: str = "lang",
    unnamed: str = "und",
    least: int = 10,
    covered: int = 50,
    top: int = 2000,
    text_column: str = "text",
) -> DataFrame:
    """The ``top`` phrases of two or three words of each group, by how much more often their parts meet than they would by chance.

    Returns ``group_column``, ``rank`` (from 1), ``phrase``, ``a`` (its count), ``l`` and ``r`` (those of its two parts), ``n`` (words of the
    group) and ``score``, 1,000,000 a^2 / (l r) rounded down, at the cut that scores lowest.  A phrase is dropped if a longer one
    holds it and has at least ``covered`` percent of its count.  A to Z are lower-cased; punctuation and
    line ends end phrases.  Groups without a name count as ``unnamed``; null and empty texts have no words.
    """
    name = F.coalesce(documents[group_column].cast("string"), F.lit(unnamed))
    counts, words, totals = phrase_counts(documents, F.xxhash64(name), least, text_column)
    names = stored(documents.select(F.xxhash64(name).alias("group"), name.alias("name")).distinct())
    longer = counts.where(F.size("keys") > 1)
    parts = counts.select("group", "keys", "n")

    cuts = longer.select("group", "keys", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("keys") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.slice("keys", F.lit(1), F.col("k"))).withColumn("rest", F.slice("keys", F.col("k") + 1, F.size("keys")))
    for side, part in (("l", "first"), ("r", "rest")):
        cuts = cuts.join(parts.select("group", F.col("keys").alias(part), F.col("n").alias(side)), ["group", part])
    # Products of counts need more than 64 bits; at most 38 digits are exact.
    exact = F.expr("cast((cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)) * 1000000) div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0))) as bigint)")
    lowest = cuts.withColumn("score", exact).groupBy("group", "keys", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = longer.where(F.size("keys") > 2).select("group", F.col("n").alias("longer"), F.explode(F.array(F.slice("keys", 1, 2), F.slice("keys", 2, 2))).alias("keys"))
    kept = lowest.join(inner.groupBy("group", "keys").agg(F.max("longer").alias("longer")), ["group", "keys"], "left")
    kept = kept.where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))

    spelled = kept.select("group", "keys", "a", "cut", F.posexplode("keys").alias("place", "key")).join(words.select("key", "group", "word"), ["key", "group"])
    spelled = spelled.groupBy("group", "keys", "a", "cut").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
    phrases = spelled.select("group", F.array_join(F.transform("words", lambda x: x["word"]), " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # Each of many shares of a group gives its best first, so that no task ranks all phrases of a large group.
    best = phrases.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    for keys in (["group", "share"], ["group"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return best.join(totals.join(names, "group"), "group").select(F.col("name").alias(group_column), F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
