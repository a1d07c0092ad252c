"""Event totals with slips of case and spacing mended.

Titles, ticket types and price book keys are typed by hand.  ``Day rover  ticket`` and ``Day Rover Ticket`` are one
product, yet they split an event in two and miss its price list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_space
from ..operators.numbering import broadcast_if_small
from ..operators.pricing import DEFAULT_PRICES, TOTAL, event_key, price_map, to_pence
from ..operators.stored import stored


def plain_text(text: Column) -> Column:
    """Lower case, without outer white space, inner runs of it as one space: equal for texts that match."""
    return F.regexp_replace(strip_space(F.lower(text)), r"\s+", " ")


def usual_titles(counts: DataFrame) -> DataFrame:
    """Per set of matching titles: the one that most bookings have, ties to the smallest, as ``product``, for each ``title`` as written.

    ``counts`` has titles with their ``bookings``, any number of rows for each.
    """
    totals = counts.groupBy("title").agg(F.sum("bookings").alias("n")).withColumn("plain", plain_text(F.col("title")))
    best = F.min(F.struct(-F.col("n"), F.col("title").alias("title")))
    return totals.select("title", "plain").join(totals.groupBy("plain").agg(best["title"].alias("product")), "plain").drop("plain")


def event_lists(events: DataFrame, price_book: DataFrame) -> DataFrame:
    """``events`` (with ``day`` and ``product``) and the book entry that matches each: ``book_key`` and ``prices``; null if none.

    The entry with exactly the event's key comes first, then the smallest key.  Entries without an event list match nothing.
    """
    key = event_key(F.col("day"), F.col("product"))
    entries = price_book.where("event_prices is not null").select(
        F.col("event_key").alias("book_key"), plain_text(F.col("event_key")).alias("match"), to_pence(F.col("event_prices")).alias("prices"))
    # Lists are maps, which have no order, so the key is picked first and its list looked up.
    found = events.withColumn("exact", key).withColumn("match", plain_text(key)).join(broadcast_if_small(entries.select("match", "book_key")), "match", "left")
    chosen = found.groupBy(*events.columns).agg(F.min(F.struct(F.col("book_key") != F.col("exact"), F.col("book_key").alias("book_key")))["book_key"].alias("book_key"))
    return chosen.join(broadcast_if_small(entries.select("book_key", "prices")), "book_key", "left")


def matching_type(ticket_type: Column, prices: Column) -> Column:
    """The listed type that prices a ticket line: the exact one, else the smallest that matches, else null."""
    alike = F.array_sort(F.filter(F.map_keys(prices), lambda k: plain_text(k) == plain_text(ticket_type)))
    return F.when(F.array_contains(F.map_keys(prices), ticket_type), ticket_type).otherwise(F.get(alike, F.lit(0)))


def _with_lists(rows: DataFrame, titles: DataFrame, price_book: DataFrame) -> DataFrame:
    """Rows with a ``day`` and a ``title`` as written: add the usual ``product`` and the list ``prices`` in force for it."""
    named = rows.join(broadcast_if_small(titles), "title")
    lists = event_lists(named.select("day", "product").distinct(), price_book)
    return named.join(broadcast_if_small(lists), ["day", "product"]).withColumn("prices", F.coalesce("prices", price_map(DEFAULT_PRICES)))


def repaired_breakdown(priced: DataFrame, price_book: DataFrame) -> DataFrame:
    """One row per day and set of matching titles, with the savings as reported and as they are once mended.

    Orders, tickets, value and reported savings add up to those of the plain event totals.
    """
    # Titles, events and lines each read the bookings again, so these are merged and parsed only once.
    bookings = stored(priced.select("day", F.col("product").alias("title"), "tickets", "ticket_qty", "paid", "saving"))
    listed = _with_lists(bookings, usual_titles(bookings.groupBy("title").agg(F.count(F.lit(1)).alias("bookings"))), price_book)
    zero = F.lit(0).cast(TOTAL)
    value = F.aggregate("tickets", zero, lambda total, t: (
        total + t["qty"] * F.coalesce(F.try_element_at("prices", matching_type(t["ticket_type"], F.col("prices"))), zero)).cast(TOTAL))
    return listed.withColumn("mended", F.greatest(value - F.col("paid"), zero)).groupBy("day", "product").agg(
        F.count_distinct("title").alias("titles"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("ticket_qty").cast("bigint").alias("total_tickets"),
        F.sum("paid").cast(TOTAL).alias("total_value"),
        F.sum("saving").cast(TOTAL).alias("reported_saving"),
        F.sum("mended").cast(TOTAL).alias("total_saving"))


def mended_texts(priced: DataFrame, price_book: DataFrame) -> DataFrame:
    """Every text that was mended: ``kind`` (title, ticket type or price book key), ``written``, ``replacement`` and the ``bookings`` it affects."""
    # Bookings are counted by their texts first; lists and texts are then matched once for each of these, not for each booking.
    types = F.array_sort(F.array_distinct(F.transform("tickets", lambda t: t["ticket_type"])))
    counts = stored(priced.groupBy("day", F.col("product").alias("title"), types.alias("types")).agg(F.count(F.lit(1)).alias("bookings")))
    titles = stored(usual_titles(counts))
    listed = stored(_with_lists(counts.groupBy("day", "title").agg(F.sum("bookings").alias("bookings")), titles, price_book))
    sold = counts.select("day", "title", F.explode("types").alias("written"), "bookings").groupBy("day", "title", "written").agg(F.sum("bookings").alias("bookings"))
    lines = sold.join(broadcast_if_small(listed.select("day", "title", "prices")), ["day", "title"])
    exact = event_key(F.col("day"), F.col("product"))
    found = [
        listed.select(F.lit("title").alias("kind"), F.col("title").alias("written"), F.col("product").alias("replacement"), "bookings"),
        lines.select(F.lit("ticket type").alias("kind"), "written", matching_type(F.col("written"), F.col("prices")).alias("replacement"), "bookings"),
        listed.select(F.lit("price book key").alias("kind"), F.col("book_key").alias("written"), exact.alias("replacement"), "bookings"),
    ]
    changed = found[0].unionByName(found[1]).unionByName(found[2]).where("written != replacement")
    return changed.groupBy("kind", "written", "replacement").agg(F.sum("bookings").alias("bookings"))
