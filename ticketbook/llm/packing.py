"""Packing tokenized documents into sequences of a fixed length, as few as possible."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketbook.llm.byte_bpe import KNOWN_PIECES, Vocabulary, byte_letters
from ticketbook.llm.storage import column_type
from ticketbook.operators.stored import stored

#: Pieces of one length are numbered in shares of about so many.
SHARE_PIECES = 100_000


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """Each document's token ids and end mark, cut into pieces of at most ``capacity``; only the first may be shorter."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Vocabulary(shared.value)
        letters = byte_letters()
        ranks = {bytes(letters[x] for x in token): i for token, i in words.ids.items() if token not in words.specials}
        encode = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        specials = {text: np.uint32(i).tobytes() for text, i in words.specials.items()}

        class Known(dict):
            def __missing__(self, piece: str) -> bytes:
                self[piece] = found = np.array(encode(piece), "<u4").tobytes()
                return found

        known, end = Known(specials), np.array([end_id], "<u4").tobytes()
        for frame in frames:
            rows = []
            for doc, text in zip(frame["id"], frame["text"], strict=True):
                ids = b"".join(map(known.__getitem__, words.pieces(text or ""))) + end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    length = (total - start - 1) % capacity + 1
                    rows.append((doc, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                    start, piece = start + length, piece + 1
                if len(known) > KNOWN_PIECES:
                    known = Known(specials)
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    source = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    return source.mapInPandas(run, f"id {column_type(documents, id_column)}, piece int, start bigint, length bigint, ids_crc32 bigint")


def patterns(capacity: int, present: np.ndarray) -> np.ndarray:
    """All sets of one to three present lengths that fill a sequence exactly, as rows padded with 0."""
    lengths = np.flatnonzero(present)
    low = lengths[:, None]
    middle = lengths[None, :]
    rest = capacity - low - middle
    a, b = np.nonzero((low <= middle) & (middle <= rest) & present[np.clip(rest, 0, capacity)])
    triples = np.stack([lengths[a], lengths[b], capacity - lengths[a] - lengths[b]], 1)
    a = lengths[(2 * lengths <= capacity) & present[capacity - lengths]]
    doubles = np.stack([a, capacity - a, 0 * a], 1)
    single = np.array([[capacity, 0, 0]])[: int(present[capacity])]
    return np.concatenate([single, doubles[doubles[:, 1] < capacity], triples]).astype(np.int64)


def repeat_counts(shapes: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """How often to use each pattern: non-negative least squares against the histogram, by accelerated projected gradients."""
    size = len(histogram)

    def lengths_used(repeats: np.ndarray) -> np.ndarray:
        used = np.bincount(shapes.ravel(), np.repeat(repeats, shapes.shape[1]), minlength=size)
        used[0] = 0
        return used

    target = histogram.astype(float)
    target[0] = 0
    scale = np.ones(len(shapes))
    for _ in range(30):  # the largest singular value bounds the step
        scale = lengths_used(scale)[shapes].sum(1)
        largest = np.linalg.norm(scale)
        scale /= largest
    solution = ahead = np.zeros(len(shapes))
    momentum = 1.0
    for _ in range(steps):
        error = lengths_used(ahead) - target
        better = np.maximum(ahead - error[shapes].sum(1) / largest, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = better + (momentum - 1) / following * (better - solution)
        solution, momentum = better, following
    return solution


def packing_plan(histogram: np.ndarray, capacity: int) -> pd.DataFrame:
    """Which pieces go where, from the number of pieces of each length alone.

    One row says: the pieces of ``length`` numbered from ``first`` on, ``repeats`` of them, go to
    sequences ``sequence``, ``sequence + 1``, ... at ``offset``.  Rounded pattern counts come
    first; what is left is packed longest first, each sequence taking the longest piece that fits.
    """
    left = histogram.astype(np.int64).copy()
    used = np.zeros_like(left)
    rows: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(shape: list[int], repeats: int) -> None:
        nonlocal sequences
        offset = 0
        for length in shape:
            rows.append((length, int(used[length]), repeats, sequences, offset))
            used[length] += repeats
            left[length] -= repeats
            offset += length
        sequences += repeats

    def room(shape: list[int]) -> int:
        return min(int(left[length]) // shape.count(length) for length in shape)

    shapes = patterns(capacity, left > 0)
    if len(shapes):
        wanted = repeat_counts(shapes, left)
        for k in np.argsort(-wanted, kind="stable"):
            shape = [int(x) for x in shapes[k] if x]
            if repeats := min(round(float(wanted[k])), room(shape)):
                place(shape, repeats)
    while left.any():
        shape, free = [], capacity
        while free and (fitting := np.flatnonzero(left[: free + 1] > np.bincount(shape, minlength=capacity + 1)[: free + 1])).size:
            shape.append(int(fitting[-1]))
            free -= shape[-1]
        place(shape, room(shape))
    return pd.DataFrame(rows, columns=["length", "first", "repeats", "sequence", "offset"])


def packed_documents(documents: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where each piece of each document goes: id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    A document is its token ids under ``vocabulary`` (the JSON text of a byte-level BPE tokenizer
    file; a null text has none) and ``end_id``.  Longer ones are cut into pieces of ``capacity``
    tokens, the first taking what is over.  Pieces fill their sequence from 0 without gaps.

    Only the histogram of lengths, ``capacity`` numbers, reaches the driver.  Patterns of up to
    three pieces that fill a sequence are fitted to it by non-negative least squares; pieces of a
    length are interchangeable, so each finds its place from its number among them.
    """
    spark = documents.sparkSession
    pieces = stored(token_pieces(documents, vocabulary, capacity, end_id, id_column, text_column))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    plan = packing_plan(histogram, capacity)

    shares = int(histogram.max()) // SHARE_PIECES + 1
    share = F.pmod(F.xxhash64("id", "piece"), F.lit(shares))
    dealt = pieces.withColumn("share", share)
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("length", "share").count().select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    numbered = dealt.withColumn("place", F.row_number().over(Window.partitionBy("length", "share").orderBy("id", "piece")) - 1).join(firsts, ["length", "share"])

    by_length = {int(length): part.sort_values("first").to_numpy() for length, part in plan.groupby("length")}
    shared = spark.sparkContext.broadcast(by_length)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def find(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        found = np.zeros((len(length), 2), np.int64)
        for value, rows in length.groupby(length).groups.items():
            part, numbers = shared.value[value], number.loc[rows].to_numpy()
            row = part[np.searchsorted(part[:, 1], numbers, side="right") - 1]
            found[length.index.get_indexer(rows)] = np.stack([row[:, 3] + numbers - row[:, 1], row[:, 4]], 1)
        return pd.DataFrame(found, columns=["sequence_id", "offset"])

    return numbered.withColumn("at", find("length", F.col("place") + F.col("before"))).select(
        F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"
    )
