"""Language identification by rank-ordered n-gram profiles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketbook.llm.storage import per_text
from ticketbook.llm.words import code_points, word_rule

UNDETERMINED = "und"
#: A profile lists so many n-grams.
PROFILE_SIZE = 400
SPACE = np.uint64(32)


def letters_of() -> np.ndarray:
    """Per code point: its lower-case form if it is a letter, else a space."""
    letters = np.full(0x110000, 32, np.uint64)
    for code in np.flatnonzero(word_rule("letters")):
        character = chr(code)
        if character.isalpha():
            low = character.lower()
            letters[code] = ord(low) if len(low) == 1 else code
    return letters


def most_frequent(text: str, letters: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The text's most frequent n-grams of 1 to 3 letters within or at the edge of words, and their counts.

    An n-gram is exact: its code points lie side by side in 64 bits.  Ties go to the smaller value.
    """
    codes = letters[code_points(f" {text} ")]
    codes = codes[(codes != SPACE) | (np.append(codes[1:], SPACE) != SPACE) | (np.arange(len(codes)) == len(codes) - 1)]
    two = codes[:-1] << np.uint64(21) | codes[1:]
    three = two[:-1] << np.uint64(21) | codes[2:]
    inner = codes[1:-1] != SPACE if len(codes) > 2 else np.zeros(0, bool)
    grams, counts = np.unique(np.concatenate([codes[codes != SPACE], two, three[inner]]), return_counts=True)
    order = np.argsort(-counts, kind="stable")[:size]
    return grams[order], counts[order]


def language_profiles(documents: DataFrame, sample: int = 4_000, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams, learned from about ``sample`` documents of it, picked by a hash of their id.

    Rows with a null text or language are left out.
    """
    known = documents.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language")
    )
    counts = known.select("id", "language").groupBy("language").agg((F.lit(sample) / F.count("*")).alias("share"))
    chosen = known.join(F.broadcast(counts), "language").where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def start():
        letters = letters_of()

        def work(texts: list[str]) -> dict:
            made = [most_frequent(text, letters, 4 * PROFILE_SIZE) for text in texts]
            return {"grams": [grams.view(np.int64) for grams, _ in made], "counts": [counts for _, counts in made]}

        return work

    grams = per_text(chosen.withColumn("id", F.struct("id", "language")), start, "grams array<bigint>, counts array<bigint>", "id", "text")
    totals = grams.select("id.language", F.explode(F.arrays_zip("grams", "counts")).alias("x")).groupBy("language", F.col("x.grams").alias("gram")).agg(F.sum("x.counts").alias("count"))
    best = totals.groupBy("language").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("least"), "gram"))), 1, PROFILE_SIZE).alias("top"))
    return {row.language: np.array([x.gram for x in row.top], np.int64).view(np.uint64) for row in best.collect() if row.top}


def identified_languages(documents: DataFrame, profiles: dict[str, np.ndarray], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``lang_pred`` and ``score``.

    A text's n-grams are ranked by frequency; its distance to a language is the sum of how far
    each is out of place in the language's profile, the profile's length if it is missing there.
    The nearest language wins, the first by name among equals; ``score`` is 1 minus the distance's
    share of the largest possible one.  A null text, or one without a letter, is ``und`` with 0.
    """
    names = sorted(profiles)
    shared = documents.sparkSession.sparkContext.broadcast({name: (np.sort(profiles[name]), np.argsort(profiles[name])) for name in names})

    def start():
        letters, ranked = letters_of(), shared.value

        def predict(text: str) -> tuple[str, float]:
            grams, _ = most_frequent(text, letters, PROFILE_SIZE)
            if not names or not (grams != SPACE).any() or not (letters[code_points(text)] != SPACE).any():
                return UNDETERMINED, 0.0
            place = np.arange(len(grams))
            distances = []
            for name in names:
                values, ranks = ranked[name]
                at = np.minimum(np.searchsorted(values, grams), len(values) - 1)
                distances.append(np.where(values[at] == grams, np.minimum(np.abs(ranks[at] - place), PROFILE_SIZE), PROFILE_SIZE).sum())
            best = int(np.argmin(distances))
            return names[best], 1 - float(distances[best]) / (PROFILE_SIZE * len(grams))

        def work(texts: list[str]) -> dict:
            found = [predict(text) for text in texts]
            return {"lang_pred": [x[0] for x in found], "score": [x[1] for x in found]}

        return work

    return per_text(documents, start, "lang_pred string, score double", id_column, text_column)
