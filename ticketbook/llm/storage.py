"""One-pass text jobs and anti-joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from ticketbook.operators.stored import stored


def column_type(table: DataFrame, name: str) -> str:
    return table.schema[name].dataType.simpleString()


def per_text(
    documents: DataFrame,
    start: Callable[[], Callable[[list[str]], dict]],
    columns: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its id and what a function makes of its whole text.

    ``start`` runs once per task and returns a function from a list of texts to
    named columns of the same length, as ``columns`` declares them.  A null text
    is passed as the empty text.  Other columns of ``documents`` are not read.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        work = start()
        for frame in frames:
            made = work([text or "" for text in frame["text"]])
            yield pd.DataFrame({id_column: frame["id"]} | made)

    source = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    return source.mapInPandas(run, f"`{id_column}` {column_type(documents, id_column)}, {columns}")


def without_ids(documents: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``documents`` but for those whose id is in the only column of ``ids``; all columns stay.

    The ids are stored first, so that Spark knows their size when it picks the join.
    """
    dropped = stored(ids.toDF("_dropped").distinct())
    return documents.join(dropped, documents[id_column] == dropped["_dropped"], "left_anti")
