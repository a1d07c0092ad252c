"""A class-based bigram language model whose word classes are found by exchange clustering."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketbook.llm.storage import per_text
from ticketbook.llm.words import code_points, hashed_words, mix, word_rule
from ticketbook.operators.stored import stored

#: The end of a text and the most frequent words are clustered one by one; all others start together with those of the same ending.
CLUSTERED_WORDS = 1_024
ENDINGS = 128
#: The word that ends every text and also stands before its first word; its ending is ``ENDINGS``.
END = 0
#: Counts and classes of so many words are at hand in every task; those of all rarer words are joined.
FREQUENT_WORDS = 1 << 18
#: Words whose gains are computed at once.
MOVED_WORDS = 512
#: Texts are split in runs of about so many characters, and their words counted about so many at a time.
RUN_CHARACTERS = 250_000
COUNTED_WORDS = 1 << 19
WORDS = "word bigint, ending bigint, count bigint, start bigint, class bigint"


def chained_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text followed by its end, and the bucket of every word's last two characters.

    Words are separated by ASCII white space and A to Z lower-cased.
    """
    text = "\n".join(texts)
    words, starts, ends = hashed_words(text, "blanks")
    codes = code_points(text)
    rule = word_rule("blanks")
    last, before = rule[codes[ends - 1]], rule[codes[np.maximum(ends - 2, starts)]]
    endings = (mix(last * np.uint64(3) + before) % np.uint64(ENDINGS)).astype(np.int64)
    closed = np.searchsorted(starts, np.cumsum([len(x) + 1 for x in texts]))
    return np.insert(words.view(np.int64), closed, END), np.insert(endings, closed, ENDINGS)


def text_runs(texts: list[str]) -> Iterator[list[str]]:
    """The texts in runs of about ``RUN_CHARACTERS``."""
    first = characters = 0
    for k, text in enumerate(texts):
        characters += len(text) + 1
        if characters >= RUN_CHARACTERS or k == len(texts) - 1:
            yield texts[first : k + 1]
            first, characters = k + 1, 0


def word_chains(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The chained words of a task's texts, about a million at a time; texts stay whole."""
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    texts: list[str] = []
    characters = words = 0
    for frame in frames:
        for text in frame["text"]:
            texts.append(text or "")
            characters += len(texts[-1]) + 1
            if characters >= RUN_CHARACTERS:
                parts.append(chained_words(texts))
                words += len(parts[-1][0])
                texts, characters = [], 0
            if words >= COUNTED_WORDS:
                yield np.concatenate([part[0] for part in parts]), np.concatenate([part[1] for part in parts])
                parts, words = [], 0
    if texts:
        parts.append(chained_words(texts))
    if parts:
        yield np.concatenate([part[0] for part in parts]), np.concatenate([part[1] for part in parts])


def places_in(known: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in the sorted array ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return at, known[at] == words


def f(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_clusters(pairs: np.ndarray, classes: int, sweeps: int = 8) -> np.ndarray:
    """A class for every unit such that the class before a word tells most about the word's class.

    ``pairs[a, b]`` counts unit b after unit a.  Each unit in turn moves to the class that raises the
    likelihood of the class bigrams most, until a sweep moves none.
    """
    size = len(pairs)
    order = np.argsort(-pairs.sum(0), kind="stable")
    member = np.empty(size, np.int64)
    member[order] = np.arange(size) % classes
    belongs = np.eye(classes)[member]
    counts = belongs.T @ pairs @ belongs
    each = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for unit in order:
            own, itself = member[unit], pairs[unit, unit]
            after = np.bincount(member, pairs[unit], classes)
            before = np.bincount(member, pairs[:, unit], classes)
            after[own] -= itself
            before[own] -= itself
            counts[own] -= after
            counts[:, own] -= before
            counts[own, own] -= itself
            rows, columns = counts.sum(1), counts.sum(0)
            gain = (f(counts + after) - f(counts)).sum(1) + (f(counts + before[:, None]) - f(counts)).sum(0)
            corner = counts[each, each]
            gain += f(corner + after + before + itself) - f(corner + after) - f(corner + before) + f(corner)
            gain -= f(rows + after.sum() + itself) - f(rows) + f(columns + before.sum() + itself) - f(columns)
            best = int(np.argmax(gain))
            if gain[best] <= gain[own] + 1e-9:
                best = own
            counts[best] += after
            counts[:, best] += before
            counts[best, best] += itself
            member[unit] = best
            moved += best != own
        if not moved:
            break
    return member


def best_classes(own: np.ndarray, owner: np.ndarray, slots: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The class of each word that raises the likelihood of the class bigrams most, its neighbours staying where they are.

    Word ``owner[k]``, now of class ``own[owner[k]]``, has ``counts[k]`` neighbours of a class: class
    ``slots[k]`` after it, or ``slots[k] - len(pairs)`` before it.  ``pairs`` counts classes after classes.
    """
    classes = len(pairs)
    totals = np.bincount(owner, counts * (slots < classes), len(own))[:, None]
    # Every word has one neighbour on each side, so rows and columns of ``pairs`` have the same sums.
    rest = np.tile(pairs.sum(1), (len(own), 1))
    rest[np.arange(len(own)), own] -= totals[:, 0]
    gain = 2 * (f(rest) - f(rest + totals))
    cells = np.concatenate([pairs.T, pairs])[slots]
    cells[np.arange(len(slots)), own[owner]] -= counts
    np.add.at(gain, owner, f(cells + counts[:, None]) - f(cells))
    best = gain.argmax(1)
    return np.where(gain[np.arange(len(own)), best] > gain[np.arange(len(own)), own] + 1e-9, best, own)


def class_pairs(source: DataFrame, size: int, classes_of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """How often each class follows each class in the texts; ``classes_of`` gives those of words and their endings."""

    def count(frames):
        cells = np.zeros(size * size, np.int64)
        for words, endings in word_chains(frames):
            own = classes_of(words, endings)
            cells += np.bincount(np.roll(own, 1) * size + own, minlength=size * size)
        used = np.flatnonzero(cells)
        yield pd.DataFrame({"cell": used, "n": cells[used]})

    found = source.mapInPandas(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(found["cell"].to_numpy(), found["n"].to_numpy().astype(float), size * size).reshape(size, size)


def joined_class_pairs(source: DataFrame, words: DataFrame, parts: ModelParts, classes: int) -> np.ndarray:
    """How often each class follows each class in the texts, every word in its own class.

    Pairs of frequent words are counted in the tasks.  A rarer word is met with its class by a join: once with all the classes
    beside it, and a second time where another such word stands before it.
    """
    shared = source.sparkSession.sparkContext.broadcast((parts.frequent, parts.frequent_classes))

    def count(frames):
        frequent, known_classes = shared.value
        for chain, _ in word_chains(frames):
            at, hit = places_in(frequent, chain)
            own = np.where(hit, known_classes[at], 0) if len(frequent) else np.zeros(len(chain), np.int64)
            before, known, word = np.roll(own, 1), np.roll(hit, 1), np.roll(chain, 1)
            # Kind 0: two frequent words; 1: only the second is rare; 2: only the first; 3: both.
            kind = 2 * ~known + ~hit
            cells, n = np.unique((before * classes + own)[kind == 0], return_counts=True)
            yield pd.DataFrame({"kind": 0, "word": END, "after": END, "slot": cells, "n": n})
            rest = np.flatnonzero(kind)
            rare = np.where(known, chain, word)[rest]
            yield pd.DataFrame({"kind": kind[rest], "word": rare, "after": np.where(kind == 3, chain, END)[rest], "slot": (before + own)[rest], "n": 1})

    own = words.select("word", "class")
    one = source.mapInPandas(count, "kind int, word bigint, after bigint, slot bigint, n bigint").groupBy("kind", "word", "after", "slot").agg(F.sum("n").alias("n"))
    cell = F.when(F.col("kind") == 0, F.col("slot")).when(F.col("kind") == 1, F.col("slot") * classes + F.col("class")).when(
        F.col("kind") == 2, F.col("class") * classes + F.col("slot")).otherwise(F.col("class"))
    found = stored(one.join(own, "word", "left").groupBy(F.col("kind") == 3, "after", cell.alias("cell")).agg(F.sum("n").alias("n")).toDF("open", "after", "cell", "n"))
    second = found.where("open").join(own.withColumnRenamed("word", "after"), "after").select((F.col("cell") * classes + F.col("class")).alias("cell"), "n")
    pairs = found.where("not open").select("cell", "n").unionByName(second).groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(pairs["cell"].to_numpy(), pairs["n"].to_numpy().astype(float), classes * classes).reshape(classes, classes)


def log_likelihood(counts: np.ndarray) -> float:
    """The part of the training texts' log probability that depends on the classes."""
    return float(f(counts).sum() - f(counts.sum(0)).sum() - f(counts.sum(1)).sum())


def reassigned(source: DataFrame, clustered: np.ndarray, member: np.ndarray, between: np.ndarray) -> DataFrame:
    """Every word that was not clustered by itself, in the class that its neighbours' classes speak for.

    Returns ``word``, ``ending``, ``count``, ``start`` (the class of its ending's group) and ``class``.  The classes around a word are
    summed per word and class before they meet in one task, so a word costs that task at most two rows for each class.
    """
    slots, single = 2 * len(between), len(member) - ENDINGS - 1
    shared = source.sparkSession.sparkContext.broadcast((clustered, member, between))

    def contexts(frames):
        clustered, member, _ = shared.value
        for words, endings in word_chains(frames):
            unit = units_of(clustered, words, single + endings)
            own, rest = member[unit], np.flatnonzero(unit >= single)
            found, first, place = np.unique(words[rest], return_index=True, return_inverse=True)
            near = np.concatenate([place * slots + np.roll(own, -1)[rest], place * slots + slots // 2 + np.roll(own, 1)[rest]])
            cells, counts = np.unique(near, return_counts=True)
            yield pd.DataFrame({"word": found[cells // slots], "ending": endings[rest][first][cells // slots], "slot": cells % slots, "n": counts})

    def moved(rows: pd.DataFrame) -> pd.DataFrame:
        _, member, between = shared.value
        words, first, owner = np.unique(rows["word"].to_numpy(), return_index=True, return_inverse=True)
        slot, n, ending = (rows[name].to_numpy() for name in ("slot", "n", "ending"))
        start = member[single + ending[first]]
        limits = np.append(first, len(rows))
        chosen = [np.zeros(0, np.int64)]
        for low in range(0, len(words), MOVED_WORDS):
            high = min(low + MOVED_WORDS, len(words))
            part = slice(limits[low], limits[high])
            chosen.append(best_classes(start[low:high], owner[part] - low, slot[part], n[part].astype(float), between))
        count = np.bincount(owner, n * (slot >= slots // 2), len(words)).astype(np.int64)
        return pd.DataFrame({"word": words, "ending": ending[first], "count": count, "start": start, "class": np.concatenate(chosen)})

    def move(frames):
        held = None
        for frame in frames:  # in the order of words; the last one may go on in the next frame
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            words = frame["word"].to_numpy()
            cut = int(np.searchsorted(words, words[-1])) if len(words) else 0
            held = frame[cut:]
            if cut:
                yield moved(frame[:cut])
        if held is not None and len(held):
            yield moved(held.reset_index(drop=True))

    summed = source.mapInPandas(contexts, "word bigint, ending bigint, slot bigint, n bigint").groupBy("word", "ending", "slot").agg(F.sum("n").alias("n"))
    return summed.repartition("word").sortWithinPartitions("word").mapInPandas(move, WORDS)


def units_of(clustered: np.ndarray, words: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """What each word is clustered as: itself or its group.  ``clustered`` holds words in order and their numbers."""
    at, hit = places_in(clustered[0], words)
    return np.where(hit, clustered[1][at], groups) if len(clustered[0]) else groups


@dataclass
class ClassModel:
    """What scoring needs: the counts and classes of all words as a table, and the small arrays of the model.

    ``tokens`` and ``types`` are the training tokens and distinct tokens, ends of texts included.
    ``ending_classes`` are the classes of words not seen in training, by their ending.
    """

    words: DataFrame
    tokens: int
    types: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    frequent_classes: np.ndarray
    ending_classes: np.ndarray
    transitions: np.ndarray
    emission_totals: np.ndarray


def class_model(documents: DataFrame, classes: int = 48, clustered_words: int = CLUSTERED_WORDS, text_column: str = "text") -> ClassModel:
    """Learn the model from all ``documents``; a null text counts as empty, which is one end.

    The ``clustered_words`` most frequent words are clustered one by one, together with groups of the other words by
    ending, until none moves.  Then every other word moves to its best class, all at once; should that not raise the
    likelihood, they stay with their groups.  Words and their classes stay in a table; the driver
    gets the most frequent words and counts of pairs of units and of classes, all of fixed size.
    """
    source = documents.select(documents[text_column].alias("text"))

    def count_words(frames):
        for words, endings in word_chains(frames):
            found, first, counts = np.unique(words, return_index=True, return_counts=True)
            yield pd.DataFrame({"word": found, "ending": endings[first], "count": counts})

    counts = source.mapInPandas(count_words, "word bigint, ending bigint, count bigint").groupBy("word", "ending").agg(F.sum("count").alias("count"))
    top = counts.orderBy(F.col("word") != END, F.desc("count"), "word").limit(clustered_words).toArrow().to_pandas()
    order = np.argsort(top["word"].to_numpy())
    clustered = np.stack([top["word"].to_numpy()[order], order]) if len(top) else np.zeros((2, 0), np.int64)
    pairs = class_pairs(source, clustered_words + ENDINGS + 1, lambda words, endings: units_of(clustered, words, clustered_words + endings))
    member = exchange_clusters(pairs, classes)
    belongs = np.eye(classes)[member]
    between = belongs.T @ pairs @ belongs

    own = member[: len(top)]
    singled = documents.sparkSession.createDataFrame(top.assign(start=own, **{"class": own}), WORDS)
    words = stored(reassigned(source, clustered, member, between).unionByName(singled))
    parts = model_parts(words, classes)
    found = joined_class_pairs(source, words, parts, classes)
    if log_likelihood(found) > log_likelihood(between):
        between = found
    else:
        words = words.withColumn("class", F.col("start"))
        parts = model_parts(words, classes)
    return ClassModel(
        words,
        int(parts.totals[:, 0].sum()),
        int(parts.totals[:, 1].sum()),
        parts.frequent,
        parts.frequent_counts,
        parts.frequent_classes,
        parts.ending_classes,
        np.log10((between + 0.5) / (between + 0.5).sum(1, keepdims=True)),
        np.log10(parts.totals[:, 0] + 0.5 * (parts.totals[:, 1] + 1)),
    )


@dataclass
class ModelParts:
    """Frequent words in order with their counts and classes, the classes of endings, and tokens and types per class."""

    frequent: np.ndarray
    frequent_counts: np.ndarray
    frequent_classes: np.ndarray
    ending_classes: np.ndarray
    totals: np.ndarray


def model_parts(words: DataFrame, classes: int) -> ModelParts:
    totals, endings = np.zeros((classes, 2)), np.zeros((ENDINGS + 1, classes))
    for ending, own, tokens, types in words.groupBy("ending", "class").agg(F.sum("count"), F.count("*")).collect():
        totals[own] += tokens, types
        endings[ending, own] = types
    frequent = words.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).select("word", "count", "class").toArrow().to_pandas().sort_values("word")
    arrays = [frequent[name].to_numpy(dtype=np.int64) for name in ("word", "count", "class")]
    return ModelParts(*arrays, (endings + endings.sum(0) / (endings.sum() + 1)).argmax(1), totals)


def model_scores(documents: DataFrame, model: ClassModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Tokens are the words and one end.  ``score`` is the text's log10 probability: of each token's
    class after the class before, and of the token within its class.  ``base_score`` is that of
    single tokens, for comparison.  ``n_known`` counts tokens seen in training.  A null or empty
    text is one end.
    """
    arrays = (model.frequent, model.frequent_counts, model.frequent_classes, model.transitions, model.emission_totals)
    shared = documents.sparkSession.sparkContext.broadcast(arrays)

    def start():
        frequent, counts, classes, transitions, totals = shared.value
        logs = np.log10(counts + 0.5)

        def scores(texts: list[str]) -> dict:
            words, endings = chained_words(texts)
            # A text's tokens go up to its end, whose ending no other word has.
            ends = np.flatnonzero(endings == ENDINGS)
            starts = np.append(0, ends[:-1] + 1)
            owner = np.repeat(np.arange(len(texts)), ends - starts + 1)
            at, hit = places_in(frequent, words)
            missed = np.flatnonzero(~hit)
            kinds, kind = np.unique(words[missed], return_inverse=True)
            cells, first, place, repeats = np.unique(owner[missed] * (len(kinds) + 1) + kind, return_index=True, return_inverse=True, return_counts=True)
            limits = np.searchsorted(cells, np.arange(1, len(texts)) * (len(kinds) + 1))
            # A token's class, or -1 minus its place among the text's rare words, whose classes are joined below.
            chain = np.empty(len(words), np.int64)
            chain[hit], chain[missed] = classes[at[hit]], np.append(0, limits)[owner[missed]] - place - 1
            before = np.roll(chain, 1)
            before[starts] = chain[ends]
            sure = (before >= 0) & hit
            known, modelled = np.zeros(len(words)), np.zeros(len(words))
            known[hit], modelled[hit] = logs[at[hit]], -totals[chain[hit]]
            modelled[sure] += transitions[before[sure], chain[sure]]
            unsure = np.flatnonzero(~sure)
            steps = np.split(np.stack([before[unsure], chain[unsure]], 1).ravel(), 2 * np.searchsorted(unsure, starts[1:]))
            return {
                "n_tokens": ends - starts + 1, "known": np.add.reduceat(hit.astype(np.int64), starts), "logs": np.add.reduceat(known, starts), "modelled": np.add.reduceat(modelled, starts),
                "rare": np.split(words[missed][first], limits), "endings": np.split(endings[missed][first], limits), "repeats": np.split(repeats, limits), "steps": steps,
            }

        def work(texts: list[str]) -> dict:
            runs = [scores(run) for run in text_runs(texts)]
            return {name: [x for run in runs for x in run[name]] for name in ("n_tokens", "known", "logs", "modelled", "rare", "endings", "repeats", "steps")}

        return work

    @F.pandas_udf("double")
    def steps_score(steps: pd.Series, classes: pd.Series) -> pd.Series:
        def score(chain: np.ndarray, own: np.ndarray) -> float:
            resolved = np.where(chain >= 0, chain, own[np.maximum(-1 - chain, 0)])
            return shared.value[3][resolved[::2], resolved[1::2]].sum()

        return pd.Series([score(*row) if row[1] is not None else 0.0 for row in zip(steps, classes, strict=True)], dtype=float)

    columns = "n_tokens bigint, known bigint, logs double, modelled double, rare array<bigint>, endings array<bigint>, repeats array<bigint>, steps array<bigint>"
    parts = stored(per_text(documents, start, columns, id_column, text_column).withColumn("_row", F.monotonically_increasing_id()))
    rare = parts.select("_row", F.posexplode(F.arrays_zip("rare", "endings", "repeats")).alias("place", "x")).select("_row", "place", F.col("x.rare").alias("word"), "x.endings", "x.repeats")
    count = F.coalesce("count", F.lit(0))
    own = F.coalesce("class", F.get(F.lit(model.ending_classes.tolist()), F.col("endings").cast("int")).cast("bigint"))
    classed = rare.join(model.words.select("word", "count", "class"), "word", "left").select("_row", "place", "repeats", count.alias("count"), own.alias("class"))
    joined = classed.groupBy("_row").agg(
        F.sum(F.col("repeats") * F.log10(F.col("count") + 0.5)).alias("rare_logs"),
        F.sum(F.when(F.col("count") > 0, F.col("repeats")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("repeats") * F.get(F.lit(model.emission_totals.tolist()), F.col("class").cast("int"))).alias("rare_totals"),
        F.array_sort(F.collect_list(F.struct("place", "class"))).alias("classes"),
    )
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return parts.drop("rare", "endings", "repeats").join(joined, "_row", "left").select(
        id_column,
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(model.tokens + 0.5 * (model.types + 1)))).alias("base_score"),
        (logs + F.col("modelled") - F.coalesce("rare_totals", F.lit(0.0)) + steps_score("steps", F.col("classes.class"))).alias("score"),
    )
