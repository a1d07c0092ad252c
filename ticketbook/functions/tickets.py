"""Ticket lines packed in the ``Price categories`` cell.

Each line reads ``<type>: <qty> (£<price>)``.  Lines are separated by ``\\n``,
``\\r\\n`` or ``\\r``; one trailing break is ignored and an empty cell has no
lines.  The type is everything before the first colon, untouched.  After the
colon, white-space separated tokens follow: a whole number (the quantity) and
an optional price, which may be wrapped in one pair of brackets and may start
with ``£`` or ``&pound;``.  A missing price reads as 0.00.  A blank line, a line
without a colon, a missing or non-integer quantity or an unreadable price make
the line invalid, and a cell with any invalid line yields no tickets (null).

Everything is expressed with Spark's own functions, so parsing stays in the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import bind

TICKET = T.StructType([
    T.StructField("ticket_type", T.StringType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("line_price", T.DecimalType(12, 2)),
])
TICKETS = T.ArrayType(TICKET)

# Display order of ticket types: these three first, in this order, then the
# rest by code point.
LEADING_TYPES = ["Adult", "Senior", "Child"]

_SPACE = r"[ \t\x0B\f]"
#: A valid line with its break: type, quantity and number of the price.  If the next line is not valid, all that is left of the cell.
_LINE = (
    rf"\G(?:([^:\r\n]*+):{_SPACE}*+([0-9]++)"
    # A price has both brackets or none; whatever follows it is ignored.
    rf"(?:{_SPACE}++(?:\((?=[^ \t\x0B\f\r\n]*\))|(?![^ \t\x0B\f\r\n]*\)))(?:£|&pound;)?([0-9]++(?:\.[0-9]++)?)\)?(?:{_SPACE}[^\r\n]*+)?)?"
    rf"{_SPACE}*+(?:\r\n|\r|\n|\z)|[\s\S]++)"
)


def tickets_of(text: Column) -> Column:
    """``array<struct<ticket_type, qty, line_price>>`` in text order, or null if any line is invalid; ``[]`` for a null or empty cell.

    One pass of a regular expression rewrites every line as its three values, each on a line of its own, and a
    carriage return; no value can hold such a break.  What is not valid becomes a line without values.
    """
    # The zero makes a missing price 0 and changes no other.
    rewritten = F.rtrim(F.regexp_replace(text, _LINE, "$1\n$2\n0$3\r"), F.lit("\r"))
    read = F.transform(F.split(rewritten, "\r"), lambda line: F.struct(
        F.substring_index(line, "\n", 1).alias("ticket_type"),
        F.split_part(line, F.lit("\n"), F.lit(2)).try_cast("int").alias("qty"),
        F.substring_index(line, "\n", -1).try_cast("decimal(12,2)").alias("line_price"),
    ))
    valid = bind(read, lambda lines: F.when(~F.exists(lines, lambda t: t["qty"].isNull() | t["line_price"].isNull()), lines))
    return F.when(text.isNull() | (text == ""), F.array().cast(TICKETS)).otherwise(valid)


def has_bad_line(text: Column) -> Column:
    """True when the cell holds at least one invalid ticket line."""
    return tickets_of(text).isNull()


def type_rank(ticket_type: Column) -> Column:
    """Adult 1, Senior 2, Child 3, any other type 4."""
    rank = F.when(ticket_type == LEADING_TYPES[0], 1)
    for i, name in enumerate(LEADING_TYPES[1:], start=2):
        rank = rank.when(ticket_type == name, i)
    return rank.otherwise(4).cast("int")


def ticket_count(tickets: Column) -> Column:
    """Sum of quantities on the lines, as bigint."""
    return F.aggregate(tickets, F.lit(0).cast("bigint"), lambda acc, t: acc + t["qty"].cast("bigint"))


def ticket_mix(tickets: Column) -> Column:
    """``A:2, C:1``: first character of each type and its quantity, in line order."""
    return F.array_join(
        F.transform(tickets, lambda t: F.concat(F.substring(t["ticket_type"], 1, 1), F.lit(":"), t["qty"].cast("string"))),
        ", ",
    )


def ordered_counts(entries: Column) -> Column:
    """Join an array of ``struct(ticket_type, qty)`` as ``Type:qty, ...`` in display order."""
    ranked = F.transform(entries, lambda e: F.struct(type_rank(e["ticket_type"]).alias("r"), e["ticket_type"].alias("t"), e["qty"].alias("q")))
    return F.array_join(F.transform(F.sort_array(ranked), lambda e: F.concat(e["t"], F.lit(":"), e["q"].cast("string"))), ", ")


def ordered_types(types: Column) -> Column:
    """Join an array of distinct ticket types in display order."""
    ranked = F.transform(types, lambda t: F.struct(type_rank(t).alias("r"), t.alias("t")))
    return F.array_join(F.transform(F.sort_array(ranked), lambda e: e["t"]), ", ")
