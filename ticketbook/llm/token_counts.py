"""Token counts of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from ticketbook.llm.byte_bpe import KNOWN_PIECES, PieceCounter, Vocabulary
from ticketbook.llm.storage import per_text

#: Texts are counted in runs of about so many characters, which bounds the arrays of one merge.
RUN_CHARACTERS = 2_000_000


def token_counts(documents: DataFrame, vocabulary: str, limit: int = 512, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``vocabulary`` is the JSON text of a byte-level BPE tokenizer file.  Counts equal that
    tokenizer's own: nothing is added at either end, truncated or padded, and the string of a
    special token counts as one token.  A null text counts as the empty text, with 0 tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        words = Vocabulary(shared.value)
        counter = PieceCounter(words)
        known = dict.fromkeys(words.specials, 1)

        def run_counts(texts: list[str]) -> list[int]:
            split = [words.pieces(text) for text in texts]
            new = list(set().union(*split) - known.keys())
            known.update(zip(new, counter.counts(new).tolist(), strict=True))
            found = [sum(map(known.__getitem__, pieces)) for pieces in split]
            if len(known) > KNOWN_PIECES:
                known.clear()
                known.update(dict.fromkeys(words.specials, 1))
            return found

        def work(texts: list[str]) -> dict:
            counts: list[int] = []
            while len(counts) < len(texts):
                end, characters = len(counts), 0
                while end < len(texts) and (characters < RUN_CHARACTERS):
                    characters += len(texts[end])
                    end += 1
                counts += run_counts(texts[len(counts) : end])
            tokens = np.array(counts, np.int64)
            return {"n_bytes": [len(text.encode("utf-8", "surrogatepass")) for text in texts], "n_tokens": tokens, "over_limit": tokens > limit}

        return work

    return per_text(documents, start, "n_bytes bigint, n_tokens bigint, over_limit boolean", id_column, text_column)
