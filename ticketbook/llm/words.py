"""Words of a text as 64-bit hashes, computed on whole arrays of code points.

A word's hash is a polynomial over its code points, taken from running sums, so
no Python object is made per word.  The same word has the same hash in every
text, task and run.
"""

from __future__ import annotations

from functools import cache

import numpy as np

CODE_POINTS = 0x110000
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Characters that end a phrase: punctuation and line ends.
PHRASE_ENDS = tuple(b".,;:!?\n\v\f\r")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a bijection."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@cache
def word_rule(name: str) -> np.ndarray:
    """Per code point: a value of its lower-case form if it belongs to words, else 0.

    ``letters``: runs of letters and digits of any script, case ignored.
    ``blanks``: runs of anything but ASCII white space, A to Z lower-cased.
    ``phrases``: as ``blanks``, but ``PHRASE_ENDS`` separate words, too.
    ``exact``: as ``blanks``, but case counts.
    """
    codes = np.arange(CODE_POINTS, dtype=np.uint32)
    lowered = codes.copy()
    if name != "exact":
        lowered[65:91] += 32
    if name != "letters":
        inside = np.ones(CODE_POINTS, bool)
        inside[list(BLANKS + PHRASE_ENDS if name == "phrases" else BLANKS)] = False
    else:
        inside = np.fromiter((chr(code).isalnum() for code in range(CODE_POINTS)), bool, CODE_POINTS)
        for code in np.flatnonzero(inside):
            low = chr(code).lower()
            if len(low) == 1:
                lowered[code] = ord(low)
    return np.where(inside, mix(lowered.astype(np.uint64) + np.uint64(1)), np.uint64(0))


_powers = {BASE: np.ones(1, np.uint64), BASE_INVERSE: np.ones(1, np.uint64)}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2^64, kept for later texts."""
    if len(_powers[base]) < count:
        factors = np.full(1 << count.bit_length(), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:count]


def hashed_words(text: str, rule: str = "letters") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (exclusive) of every word of ``text`` in order."""
    values = np.zeros(len(text) + 2, np.uint64)
    np.take(word_rule(rule), code_points(text), out=values[1:-1])
    inside = values != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum(values[:-1] * powers(BASE, len(text) + 1))
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(text) + 1)[starts]), starts, ends


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole text if it has fewer; none if it has no words."""
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * BASE + words[k : len(words) - size + 1 + k]
    return mix(total + np.uint64(size))
