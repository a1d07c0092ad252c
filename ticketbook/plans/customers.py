"""Customers across orders: bookings linked by order reference and e-mail address."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_space
from ..operators.components import components
from ..operators.pricing import TOTAL
from ..operators.stored import stored
from .refresh import erased_cells


def linked_bookings(typed: DataFrame) -> DataFrame:
    """Typed bookings with their ``customer``, a text that all bookings of one customer share.

    ``typed`` carries the raw row.  Bookings that share an order reference or an e-mail address
    (case and outer white space ignored; blank ones link nothing) are one customer's, through any
    number of steps; names never link.  Links run between orders and addresses, each
    pair once, so an order with very many bookings adds no more than one.
    """
    email = F.lower(strip_space(F.col("raw.customer_email")))
    bookings = stored(typed.select(
        "booking_id", "file_key", "first_name", "last_name", "day", "paid", "order_id",
        F.coalesce(F.concat(F.lit("order:"), F.col("raw.order_id")), F.concat(F.lit("booking:"), "booking_id")).alias("node"),
        F.when(email != "", email).alias("email")))
    links = bookings.where("email is not null").select(F.col("node").alias("a"), F.concat(F.lit("email:"), "email").alias("b")).distinct()
    return bookings.join(components(links), "node", "left").withColumn("customer", F.coalesce("root", "node"))


def customer_history(typed: DataFrame) -> DataFrame:
    """One row per customer with visits and spending; ``linked_bookings`` says which bookings are one customer's."""
    return linked_bookings(typed).groupBy("customer").agg(
        F.min("booking_id").alias("customer_id"),
        F.max(F.struct("file_key", "first_name", "last_name")).alias("_last"),
        F.count_distinct("email").alias("emails"),
        F.count(F.lit(1)).alias("bookings"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("day").alias("days"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast(TOTAL).alias("paid"),
    ).select("customer_id", "_last.first_name", "_last.last_name", "emails", "bookings", "orders", "days", "first_day", "last_day", "paid")


def past_bookings(typed: DataFrame, cutoff: dt.date) -> DataFrame:
    """``booking_id`` of all bookings of customers who have not travelled since ``cutoff``; one booking on or after it keeps them all."""
    linked = stored(linked_bookings(typed).select("booking_id", "customer", "day"))
    past = linked.groupBy("customer").agg(F.max("day").alias("last_day")).where(F.col("last_day") < F.lit(cutoff))
    return linked.join(past, "customer", "left_semi").select("booking_id").distinct()


def erased_rows(booking_rows: DataFrame, booking_ids: DataFrame) -> DataFrame:
    """``booking_rows`` with names, contact and notes null in every row of these bookings, and ``is_erased``.

    All versions and repeats of a booking are erased; other cells and rows stay as they are.
    """
    ids = stored(booking_ids.select("booking_id").distinct().withColumn("erased", F.lit(True)))
    return booking_rows.join(ids, "booking_id", "left").withColumns(erased_cells(F.col("erased"))).withColumn("is_erased", F.coalesce("erased", F.lit(False))).drop("erased")
