"""Small text helpers shared by the parsers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks).

    ``trim`` only removes the space character, which leaves tabs and line
    breaks in place.
    """
    return F.regexp_replace(col, r"^\s+|\s+\z", "")


def blank_if_null(col: Column) -> Column:
    """Raw export cells are text; an empty cell reads as null in Parquet."""
    return F.coalesce(col, F.lit(""))


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a function of one Column).

    Catalyst copies an aliased expression into every place that references
    it (for example into a filter pushed below a projection), and
    conditional branches are not shared by subexpression elimination.
    Binding through a one-element ``transform`` makes each copy evaluate the
    value a single time.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
