"""Typed bookings and the quarantine of cells a report cannot read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.departures import departure_ts
from ..functions.payments import MONEY, paid_amount, paid_text
from ..functions.text import blank_if_null
from ..functions.tickets import TICKETS, has_bad_line, tickets_of
from ..sources.exports import FILE_KEY

TYPED_COLUMNS = [
    "booking_id", "order_id", "product", "start_ts", "day", "first_name", "last_name", "quantity",
    "paid_text", "paid", "categories_text", "notes", "tickets",
]


def typed_bookings(current: DataFrame, clock: int = 12, with_raw: bool = False, amounts: bool = True) -> DataFrame:
    """Type current bookings whose departure parses; others are left out.

    Adds ``start_ts`` (local wall-clock time), ``day``, ``paid_text``, ``paid``
    (null when unreadable) and ``tickets`` (null when a line is invalid).  Text
    columns turn null into ``''``.  ``file_key`` (cut time, export id, line)
    keeps the file order of the chosen row for tie-breaking.  ``with_raw`` adds the
    whole row of ``current`` as the struct ``raw``.  Lists that show only texts go without ``amounts``: ``paid`` and
    ``tickets`` are then null and their cells are not parsed.
    """
    raw = [F.struct(*[F.col(c) for c in current.columns]).alias("raw")] if with_raw else []
    parsed = F.struct(
        departure_ts(F.col("start_date"), clock).alias("start_ts"),
        (paid_amount(F.col("product_price")) if amounts else F.lit(None).cast(MONEY)).alias("paid"),
        (tickets_of(F.col("price_categories")) if amounts else F.lit(None).cast(TICKETS)).alias("tickets"),
    )
    # The parsed values come out of a one-row generator: filters on them cannot
    # be pushed below it, so each cell is parsed exactly once per booking.
    typed = current.select(
        "booking_id",
        blank_if_null(F.col("order_id")).alias("order_id"),
        blank_if_null(F.col("product_title")).alias("product"),
        blank_if_null(F.col("customer_first_name")).alias("first_name"),
        blank_if_null(F.col("customer_last_name")).alias("last_name"),
        blank_if_null(F.col("quantity")).alias("quantity"),
        paid_text(F.col("product_price")).alias("paid_text"),
        blank_if_null(F.col("price_categories")).alias("categories_text"),
        blank_if_null(F.col("special_needs")).alias("notes"),
        F.struct(*[F.col(c) for c in FILE_KEY]).alias("file_key"),
        *raw,
        F.inline(F.array(parsed)),
    )
    return typed.filter(F.col("start_ts").isNotNull()).select(
        "booking_id", "order_id", "product", "start_ts", F.to_date("start_ts").alias("day"), "first_name", "last_name",
        "quantity", "paid_text", "paid", "categories_text", "notes", "tickets", "file_key", *(["raw"] if with_raw else []))


def problem_cells(date: Column, price: Column, categories: Column, clock: int = 12) -> Column:
    """Array of ``struct(column_name, value, reason)``, one per unreadable cell."""
    def problem(column: str, raw: Column, bad: Column, reason: str) -> Column:
        return F.when(bad, F.struct(F.lit(column).alias("column_name"), blank_if_null(raw).alias("value"),
                                    F.lit(reason).alias("reason")))
    return F.array_compact(F.array(
        problem("start_date", date, departure_ts(date, clock).isNull(), "bad date"),
        problem("product_price", price, paid_amount(price).isNull(), "bad price"),
        problem("price_categories", categories, F.coalesce(has_bad_line(categories), F.lit(False)), "bad ticket line"),
    ))


def invalid_cells(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per unreadable cell of each row: ``keys``, column_name, value, reason."""
    problems = problem_cells(F.col("start_date"), F.col("product_price"), F.col("price_categories"))
    return rows.select(*keys, F.inline(problems))


def invalid_bookings(current: DataFrame) -> DataFrame:
    """Unreadable cells of the current version of each booking."""
    return invalid_cells(current, ["booking_id", "export_id", "line_no"])


def departures(current: DataFrame, clock: int = 12) -> DataFrame:
    """Every current booking with its parsed departure (null when unreadable)."""
    ts = departure_ts(F.col("start_date"), clock)
    return current.select("booking_id", "start_date", ts.alias("start_ts"), F.to_date(ts).alias("day"))


def payments(current: DataFrame) -> DataFrame:
    """Every current booking's displayed and exact paid amount."""
    paid = paid_amount(F.col("product_price"))
    return current.select(
        "booking_id", "product_price", paid_text(F.col("product_price")).alias("paid_text"),
        paid.alias("paid"), paid.isNotNull().alias("is_valid"),
    )
