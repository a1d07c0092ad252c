"""Report layouts: which columns a sheet shows, under which labels, and user converters.

A layout is a list of ``(source, label, converter)``.  ``source`` is a typed
booking column or ``None`` for a blank column; ``converter`` is ``None`` or a
function ``(cell, row) -> Column`` that sees its cell and the whole original
row (as a struct: the typed columns and, where the table carries it, the raw
export row as ``raw``), never another converter's output.  Everything becomes one
``select``, so converters built from Spark expressions stay in the JVM.  A user's ``pandas_udf``
fits the same slot; ``converter`` declares the columns it reads, so that no others are sent to Python.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import departures as dep

Converter = Callable[[Column, Column], Column]


def converter(function: Converter, columns: list[str]) -> Converter:
    """``function`` as a converter whose ``row`` has only these columns, by their last names (``raw.start_date`` as ``start_date``)."""
    return lambda cell, row: function(cell, F.struct(*[F.col(c).alias(c.split(".")[-1]) for c in columns]))


def time_of(cell: Column, row: Column) -> Column:
    return dep.train_time(row["start_ts"])


def date_of(cell: Column, row: Column) -> Column:
    return dep.train_date(row["start_ts"])


# Layout presets: departure check-in sheet, day sheet and alphabetical list.
DEPARTURE = [
    ("order_id", "Order", None), ("booking_id", "Booking", None), ("first_name", "First name", None),
    ("last_name", "Last name", None), ("quantity", "Qty.", None), (None, "Issued", None), (None, "Infants", None),
    (None, "QR?", None), ("paid_text", "Paid", None), ("categories_text", "Price categories", None),
]
DAY = [
    ("order_id", "Order", None), ("booking_id", "Booking", None), ("start_ts", "Train", time_of),
    ("first_name", "First name", None), ("last_name", "Last name", None), ("quantity", "Qty.", None),
    (None, "Issued", None), (None, "Infants", None), ("paid_text", "Paid", None),
    ("categories_text", "Price categories", None), ("notes", "Notes", None),
]
ALPHA = [
    ("order_id", "Order", None), ("booking_id", "Booking", None), ("start_ts", "Date", date_of),
    ("start_ts", "Train", time_of), ("first_name", "First name", None), ("last_name", "Last name", None),
    ("quantity", "Qty.", None), ("paid_text", "Paid", None), ("categories_text", "Price categories", None),
    ("notes", "Notes", None),
]
PRESETS = {"departure": DEPARTURE, "day": DAY, "alpha": ALPHA}


def apply_converters(df: DataFrame, layout: list, keep: list[str] | None = None) -> DataFrame:
    """Project ``df`` through ``layout``: one output column per entry, in order.

    ``keep`` names columns of ``df`` to carry along unchanged (for example
    keys used to order the sheet).
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    out = [F.col(c) for c in (keep or [])]
    for source, label, converter in layout:
        cell = F.lit("") if source is None else F.col(source)
        if converter is not None:
            cell = converter(cell, row)
        out.append(cell.cast("string").alias(label))
    return df.select(*out)


def project_layout(df: DataFrame, preset: str, keep: list[str] | None = None) -> DataFrame:
    """Project through a named preset: ``departure``, ``day`` or ``alpha``."""
    return apply_converters(df, PRESETS[preset], keep)
