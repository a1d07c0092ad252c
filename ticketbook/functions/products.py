"""Short product labels for printed sheets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import blank_if_null, strip_space


def short_product(title: Column) -> Column:
    """``Weekend`` becomes ``w/e``, ``- Day Ticket`` and ``Ticket`` go, ends are stripped.

    Matching is case-sensitive and inner double spaces stay, so
    ``Weekend Day Rover - Day Ticket`` gives ``w/e Day Rover``.
    """
    text = blank_if_null(title)
    for old, new in (("Weekend", "w/e"), ("- Day Ticket", ""), ("Ticket", "")):
        text = F.replace(text, F.lit(old), F.lit(new))
    return strip_space(text)
