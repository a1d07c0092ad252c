"""Byte-level BPE vocabularies: the pieces a text is split into, and token counts of pieces."""

from __future__ import annotations

import json
from functools import cache
from itertools import chain

import numpy as np
import regex

#: How byte-level BPE splits a text: English clitics, then runs of letters, digits, other signs (each with the space before it), then white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A task forgets the pieces it has seen when it holds so many.
KNOWN_PIECES = 1_000_000


@cache
def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files: itself where it is printable, else from code point 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


class Vocabulary:
    """A byte-level BPE vocabulary read from the JSON text of a tokenizer file."""

    def __init__(self, text: str):
        content = json.loads(text)
        self.ids: dict[str, int] = content["model"]["vocab"]
        self.specials: dict[str, int] = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in content["model"]["merges"]]
        self.split_specials = regex.compile("(" + "|".join(regex.escape(x) for x in self.specials) + ")") if self.specials else None
        self.find_pieces = regex.compile(PIECES).findall

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text in order; a special token's string is one piece of its own."""
        if not self.split_specials or not any(x in text for x in self.specials):
            return self.find_pieces(text)
        parts = self.split_specials.split(text)
        return list(chain.from_iterable([part] if part in self.specials else self.find_pieces(part) for part in parts))


class PieceCounter:
    """Tokens per piece, merging all pieces of a batch together.

    The pieces lie one behind the other in a flat array of symbols.  Each round looks up
    the rank of every neighbouring pair, applies each piece's lowest-ranked pair wherever
    it occurs in that piece, and retires the pieces that have no pair left to merge; the
    symbols that survive are the piece's tokens.
    """

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        self.size = np.int64(max(ids.values()) + 1)
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.byte_ids[byte] = ids[letter]
        pairs = np.array([ids[a] * int(self.size) + ids[b] for a, b in vocabulary.merges], np.int64)
        made = np.array([ids[a + b] for a, b in vocabulary.merges], np.int64)
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs, self.made = np.append(pairs[self.ranks], np.int64(2**62)), made

    def counts(self, pieces: list[str]) -> np.ndarray:
        encoded = [piece.encode("utf-8", "surrogatepass") for piece in pieces]
        lengths = np.array([len(x) for x in encoded], np.int64)
        counts = lengths.copy()
        symbols = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        none = len(self.made)
        while len(symbols) > 1:
            pair = symbols[:-1] * self.size + symbols[1:]
            at = np.searchsorted(self.pairs, pair)
            rank = np.where((self.pairs[at] == pair) & (owner[1:] == owner[:-1]), self.ranks[np.minimum(at, none - 1)], none)
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            lowest = np.minimum.reduceat(np.append(rank, none), starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            chosen = (rank == np.repeat(lowest, sizes)[:-1]) & (rank < none)
            # Of overlapping pairs in a run of one symbol, every other one merges, from the left.
            run = np.flatnonzero(chosen)
            first = np.concatenate([[True], np.diff(run) > 1])[: len(run)]
            place = np.arange(len(run)) - np.maximum.accumulate(np.where(first, np.arange(len(run)), 0))
            run = run[place % 2 == 0]
            symbols[run] = self.made[rank[run]]
            keep = np.ones(len(symbols), bool)
            keep[run + 1] = False
            keep &= np.repeat(lowest < none, sizes)
            counts -= np.bincount(owner[run], minlength=len(counts))
            symbols, owner = symbols[keep], owner[keep]
        return counts
