"""Price each booking against its event's list.

An event is one departure day and one product title; its price book key is
``<dd/mm/yy> <product>`` with the product exactly as written.  Each of an
event's two lists (``event`` and ``standard``) falls back to the defaults as a
whole when the book has no such key or the list is absent (null).  An empty
or partial list never falls back per type: a type it does not list is worth
nothing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.departures import day_key_of
from ..functions.tickets import ticket_count
from .numbering import broadcast_if_small

PRICE = T.DecimalType(12, 2)
TOTAL = T.DecimalType(18, 2)
PRICE_MAP = T.MapType(T.StringType(), PRICE)
# Default list prices per ticket type.
DEFAULT_PRICES = {"Adult": Decimal("9.00"), "Senior": Decimal("8.00"), "Child": Decimal("7.00")}


def price_map(prices: dict[str, Decimal | float]) -> Column:
    """A literal ``map<string, decimal(12,2)>``."""
    if not prices:
        return F.create_map().cast(PRICE_MAP)
    pairs = []
    for name, value in prices.items():
        pairs += [F.lit(name), F.lit(Decimal(str(value))).cast(PRICE)]
    return F.create_map(*pairs).cast(PRICE_MAP)


def to_pence(prices: Column) -> Column:
    """Round a ``map<string, double>`` of prices to pence; a price too large to hold counts as none."""
    return F.transform_values(prices, lambda k, v: v.try_cast(PRICE)).cast(PRICE_MAP)


def event_key(day: Column, product: Column) -> Column:
    return F.concat(day_key_of(day), F.lit(" "), product)


def resolve_prices(bookings: DataFrame, price_book: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Add ``event_key``, ``event_prices``/``standard_prices`` and their sources.

    The price book holds one row per event, so its size does not grow with
    bookings; it is still counted before being broadcast.
    """
    default = price_map(DEFAULT_PRICES if defaults is None else defaults)
    book = broadcast_if_small(price_book.select(
        F.col("event_key").alias("_book_key"),
        to_pence(F.col("event_prices")).alias("_event_list"),
        to_pence(F.col("standard_prices")).alias("_standard_list"),
    ))
    keyed = bookings.withColumn("event_key", event_key(F.col("day"), F.col("product")))
    joined = keyed.join(book, keyed["event_key"] == book["_book_key"], "left")
    return joined.select(
        *keyed.columns,
        F.coalesce("_event_list", default).alias("event_prices"),
        F.when(F.col("_event_list").isNotNull(), "book").otherwise("default").alias("event_source"),
        F.coalesce("_standard_list", default).alias("standard_prices"),
        F.when(F.col("_standard_list").isNotNull(), "book").otherwise("default").alias("standard_source"),
    )


def regular_value(tickets: Column, prices: Column) -> Column:
    """Sum of quantity times list price; an unlisted type counts 0."""
    zero = F.lit(0).cast(TOTAL)
    return F.aggregate(
        tickets, zero,
        lambda acc, t: (acc + t["qty"] * F.coalesce(F.try_element_at(prices, t["ticket_type"]), zero)).cast(TOTAL),
    )


def readable_bookings(typed: DataFrame) -> DataFrame:
    """Typed bookings whose amount and ticket lines can be read."""
    return typed.filter(F.col("paid").isNotNull() & F.col("tickets").isNotNull())


def value_bookings(listed: DataFrame) -> DataFrame:
    """Add value, saving, reduction and ticket count to bookings that carry their list as ``event_prices``."""
    value = regular_value(F.col("tickets"), F.col("event_prices"))
    saving = F.greatest(value - F.col("paid"), F.lit(0)).cast(TOTAL)
    return (
        listed.withColumn("regular_value", value)
        .withColumn("saving", saving)
        .withColumn("is_reduced", F.col("saving") > 0)
        .withColumn("ticket_qty", ticket_count(F.col("tickets")))
    )


def price_bookings(typed: DataFrame, price_book: DataFrame | None, defaults: dict | None = None) -> DataFrame:
    """Readable typed bookings (paid and tickets not null) with their value and saving.

    Adds ``event_key``, ``regular_value``, ``saving`` = max(0, regular value -
    paid), computed per booking before any sum, ``is_reduced`` = saving > 0
    (every ticket of a reduced booking counts as reduced) and ``ticket_qty``.
    Without a price book every event uses the defaults.
    """
    readable = readable_bookings(typed)
    if price_book is None:
        priced = readable.withColumn("event_key", event_key(F.col("day"), F.col("product"))) \
            .withColumn("event_prices", price_map(DEFAULT_PRICES if defaults is None else defaults))
    else:
        priced = resolve_prices(readable, price_book, defaults)
    return value_bookings(priced)


def priced_bookings(priced: DataFrame) -> DataFrame:
    """The public per-booking pricing columns."""
    return priced.select(
        "booking_id", "event_key", "day", "product", "paid", "regular_value", "saving", "is_reduced",
        F.col("ticket_qty").alias("tickets"),
    )


def event_price_lookup(typed: DataFrame, price_book: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Per booked event, both lists in force and whether each came from the book or the defaults."""
    events = typed.select("day", "product").distinct()
    resolved = resolve_prices(events, price_book, defaults)
    # Days a century apart share a key, and maps cannot be compared: one row per key, all alike.
    lists = F.struct("event_prices", "event_source", "standard_prices", "standard_source")
    return resolved.groupBy("event_key").agg(F.any_value(lists).alias("l")).select("event_key", "l.*")


def unpriced_ticket_types(priced: DataFrame) -> DataFrame:
    """Ticket types sold at an event whose chosen list does not price them."""
    lines = priced.select("event_key", "event_prices", "event_source", F.inline("tickets"))
    missing = lines.filter(~F.array_contains(F.map_keys("event_prices"), F.col("ticket_type")))
    return missing.groupBy("event_key", "ticket_type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").cast("bigint").alias("qty"),
        F.first("event_source").alias("list_source"),
    )
