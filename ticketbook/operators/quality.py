"""Audits of landed exports and bookings: what a report cannot read or trust."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_space
from .typed import problem_cells


def export_file_summary(export_files: DataFrame, landed: DataFrame) -> DataFrame:
    """Per landed export: rows, distinct and new bookings, unreadable rows and landing delay.

    A booking is new to an export when no export with an earlier (cut time,
    export id) holds it.  Everything is grouped twice, by (export, booking)
    and then by export, so an export holding a third of all rows is combined
    map-side like any other.
    """
    bad = F.size(problem_cells(F.col("start_date"), F.col("product_price"), F.col("price_categories"))) > 0
    checked = landed.select("export_id", "booking_id", "cut_at", "start_date", "product_price", "price_categories")
    pairs = checked.groupBy("export_id", "booking_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(bad, 1)).alias("_bad"),
        F.first("cut_at").alias("cut_at"),
    )
    first_export = pairs.groupBy("booking_id").agg(
        F.min(F.struct("cut_at", "export_id")).alias("_first")
    ).groupBy(F.col("_first.export_id").alias("export_id")).agg(F.count(F.lit(1)).alias("new_bookings"))
    per_export = pairs.groupBy("export_id").agg(
        F.sum("_rows").alias("row_count"), F.count(F.lit(1)).alias("booking_count"), F.sum("_bad").alias("bad_rows"))
    delay = F.floor((F.unix_micros("landed_at") - F.unix_micros("cut_at")) / 1_000_000).cast("bigint")
    out = (
        export_files.join(per_export, "export_id", "left").join(first_export, "export_id", "left")
        .select(
            "export_id", "file_name", "source", "cut_at", "landed_at",
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce("booking_count", F.lit(0)).cast("bigint").alias("booking_count"),
            F.coalesce("new_bookings", F.lit(0)).cast("bigint").alias("new_bookings"),
            F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows"),
            delay.alias("delay_seconds"),
        )
    )
    return out.withColumn("is_empty", F.col("row_count") == 0).withColumn("is_late", F.col("delay_seconds") > 86400)


def quantity_mismatch(typed: DataFrame) -> DataFrame:
    """Bookings whose displayed quantity is not the number of tickets on their lines."""
    shown_text = strip_space(F.col("quantity"))
    shown = F.when(shown_text.rlike(r"^[0-9]+$"), shown_text.try_cast("bigint"))
    ticket_qty = F.aggregate("tickets", F.lit(0).cast("bigint"), lambda acc, t: acc + t["qty"].cast("bigint"))
    checked = typed.filter(F.col("tickets").isNotNull()).select(
        "booking_id", "quantity", shown.alias("shown"), ticket_qty.alias("ticket_qty"))
    return checked.filter(F.col("shown").isNull() | (F.col("shown") != F.col("ticket_qty")))


def normalise_key(key) -> F.Column:
    """Lower-case, strip and collapse inner white space to one space."""
    return F.regexp_replace(strip_space(F.lower(key)), r"\s+", " ")


def price_book_orphans(price_book: DataFrame, booked_keys: DataFrame) -> DataFrame:
    """Price book keys that match no booked event, with the obvious booked key if there is one."""
    booked = booked_keys.select("event_key").distinct()
    near = booked.groupBy(normalise_key(F.col("event_key")).alias("_norm")).agg(F.min("event_key").alias("near_key"))
    orphans = price_book.join(booked, "event_key", "left_anti")
    return orphans.withColumn("_norm", normalise_key(F.col("event_key"))).join(near, "_norm", "left").select(
        "event_key", "near_key",
        F.col("event_prices").isNotNull().alias("has_event_list"),
        F.col("standard_prices").isNotNull().alias("has_standard_list"),
    )
