"""Amount paid: the export writes ``£25.00``, ``&pound;14.50`` or ``20.00``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import bind, blank_if_null, strip_space

MONEY = "decimal(12,2)"
_AMOUNT = r"^[0-9]+(\.[0-9]{1,2})?$"


def paid_text(price: Column) -> Column:
    """The price with every ``&pound;`` and ``£`` removed, as sheets display it."""
    return blank_if_null(F.replace(F.replace(price, F.lit("&pound;"), F.lit("")), F.lit("£"), F.lit("")))


def paid_amount(price: Column) -> Column:
    """Exact amount for totals, or null when the text is not a plain number.

    Thousands separators, currency words, ``nan``, ``inf`` and ``''`` are all
    unreadable; there is no binary float anywhere on the way.
    """
    return bind(strip_space(paid_text(price)), lambda t: F.when(t.rlike(_AMOUNT), t.try_cast(MONEY)))
