"""Secrets in texts: keyword hits, patterns anchored at them, and checksums of the formats that carry one."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketbook.llm.storage import per_text

#: Kinds in their order of precedence.
KINDS = ("assign", "access", "hex", "forge", "private_key")
#: Lower-case keywords that every match of a kind starts with, and the pattern that must match from there.
ANCHORED = {
    "assign": (
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
    ),
    "access": (("akia",), re.compile(r"AKIA[A-Z0-9]+")),
    "forge": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"), re.compile(r"(?:gh[opusr]|npm)_[0-9A-Za-z]{36}(?![0-9A-Za-z])")),
    "private_key": (("-----begin ",), re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----(?:(?:(?!-----BEGIN ).)*?-----END [A-Z0-9 ]*PRIVATE KEY-----)?", re.DOTALL)),
}
#: Hexadecimal runs have no keyword; the pattern finds whole runs itself.
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
DIGITS_62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def valid_checksum(token: str) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of the 30 that follow the prefix."""
    value = zlib.crc32(token[4:34].encode())
    digits = ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = DIGITS_62[digit] + digits
    return token[34:] == digits


def accepted(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 12
    if kind == "access":
        return len(match[0]) >= 18
    return kind != "forge" or valid_checksum(match[0])


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (keywords, _) in ANCHORED.items():
        for keyword in keywords:
            automaton.add_word(keyword, (kind, len(keyword)))
    automaton.make_automaton()
    return automaton


def secret_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str, int]]:
    """``(start, rank of the kind, kind, end)`` of every secret, in order; positions are code points.

    Within a kind, matches are taken from the left and don't overlap; one that fails its
    length or checksum still covers its text.
    """
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A to Z only, so that positions stay
    found = [(m.start(), KINDS.index("hex"), "hex", m.end()) for m in HEX_RUN.finditer(text)]
    past = dict.fromkeys(ANCHORED, 0)
    starts = sorted((last - length + 1, kind) for last, (kind, length) in automaton.iter(lowered))
    for start, kind in starts:
        if start >= past[kind] and (match := ANCHORED[kind][1].match(text, start)):
            past[kind] = match.end()
            if accepted(kind, match):
                found.append((start, KINDS.index(kind), kind, match.end()))
    return sorted(found)


def listed(spans: list[tuple[int, int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)


def secret_scan(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the secrets in its whole text.

    Columns: id; ``n_assign``, ``n_access``, ``n_hex``: values assigned to a credential's name,
    cloud access keys and long hexadecimal runs; ``base_sha256``: digest of these spans as
    ``kind:start:end``; ``spans``: all spans, those of checksummed forge and registry tokens and of
    private keys included.  A null or empty text has none.
    """

    def start():
        automaton = keyword_automaton()

        def work(texts: list[str]) -> dict:
            found = [secret_spans(text, automaton) for text in texts]
            base = [[x for x in spans if x[1] < 3] for spans in found]
            counts = {f"n_{kind}": [sum(x[2] == kind for x in spans) for spans in base] for kind in KINDS[:3]}
            return counts | {"base_sha256": [hashlib.sha256(listed(spans).encode()).hexdigest() for spans in base], "spans": [listed(spans) for spans in found]}

        return work

    return per_text(documents, start, "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string", id_column, text_column)


def redacted(text: Column, mark: str = "[secret]") -> Column:
    """``text`` with every secret replaced by ``mark``; overlapping secrets by one mark.  Null stays null."""

    @F.pandas_udf("string")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = keyword_automaton()

        def clean(value: str | None) -> str | None:
            if not value or not (spans := secret_spans(value, automaton)):
                return value
            parts, past = [], 0
            for start, _, _, end in spans:
                if start >= past:
                    parts += [value[past:start], mark]
                past = max(past, end)
            return "".join(parts) + value[past:]

        for batch in batches:
            yield batch.map(clean, na_action="ignore")

    return replace(text)
