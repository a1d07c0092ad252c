"""Each event's totals as they stood at every month end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.numbering import broadcast_if_small
from ..operators.pricing import DEFAULT_PRICES, TOTAL, event_key, price_map, readable_bookings, to_pence, value_bookings
from ..operators.typed import typed_bookings
from ..sources.exports import FILE_KEY, VERSIONED_COLUMNS
from ..sources.price_book import price_list_history

UNPRICED_TEXT = ["special_needs", "customer_email", "booked_at"]
#: Later than any month number.
NEVER = 1_000_000
MEASURES = {"total_orders": "bigint", "total_tickets": "bigint", "total_value": TOTAL, "total_saving": TOTAL}


def month_number(ts: Column) -> Column:
    """Months since year 0 of a timestamp's month in UTC."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def booking_periods(landed: DataFrame) -> DataFrame:
    """Each booking's current version over time: raw columns, from month ``since`` until before month ``until``."""
    slim = landed.withColumns({c: F.lit(None).cast("string") for c in UNPRICED_TEXT})
    monthly = slim.groupBy("booking_id", month_number(F.col("landed_at")).alias("since")).agg(
        F.max(F.struct(*FILE_KEY, *VERSIONED_COLUMNS)).alias("v"))
    order = Window.partitionBy("booking_id").orderBy("since")
    newest = monthly.withColumn("newest", F.max("v").over(order))
    # A month whose exports hold only older versions changes nothing.
    changed = newest.where(F.col("newest") == F.col("v"))
    return changed.select("booking_id", "since", F.lead("since", 1, NEVER).over(order).alias("until"), "v.*")


def price_periods(price_book: DataFrame, price_edits: DataFrame) -> DataFrame:
    """Each event key's price list over time; null prices mean the defaults."""
    edits = price_list_history(price_edits).groupBy(F.col("event_key").alias("key"), month_number(F.col("posted_at")).alias("since")).agg(
        F.max_by("event_prices", F.struct("posted_at", "edit_id")).alias("prices"))
    book = price_book.select(F.col("event_key").alias("key"), F.lit(0).alias("since"), F.col("event_prices").alias("prices"))
    added = edits.select("key").distinct().join(book, "key", "left_anti").select(
        "key", F.lit(0).alias("since"), F.lit(None).cast(book.schema["prices"].dataType).alias("prices"))
    until = F.lead("since", 1, NEVER).over(Window.partitionBy("key").orderBy("since"))
    return book.unionByName(edits).unionByName(added).select(
        "key", F.col("since").alias("price_since"), until.alias("price_until"), to_pence(F.col("prices")).alias("prices"))


def month_end_statement(landed: DataFrame, export_files: DataFrame, price_book: DataFrame, price_edits: DataFrame) -> DataFrame:
    """Per month end and event: totals from what was known by then, and the change since the month before.

    No month's state is rebuilt: a booking adds its figures in the month from which a version and a
    price list hold and takes them back when either is replaced, and running sums over an event's few
    months give the totals.  An event whose last booking leaves gets one more row, with zeros.
    """
    month = month_number(F.col("landed_at"))
    first, last = export_files.agg(F.min(month), F.max(month)).first()
    if first is None:
        first, last = 1, 0
    typed = typed_bookings(booking_periods(landed), with_raw=True)
    keyed = readable_bookings(typed).select(
        "day", "product", "paid", "tickets", "raw.since", "raw.until", event_key(F.col("day"), F.col("product")).alias("key"))
    overlap = (F.col("since") < F.col("price_until")) & (F.col("price_since") < F.col("until"))
    prices = broadcast_if_small(price_periods(price_book, price_edits).withColumnRenamed("key", "price_key"))
    listed = keyed.join(prices, (F.col("key") == F.col("price_key")) & overlap, "left")
    valued = value_bookings(listed.withColumn("event_prices", F.coalesce("prices", price_map(DEFAULT_PRICES))))

    def entry(at: Column, sign: int) -> Column:
        figures = [F.lit(1), F.col("ticket_qty"), F.col("paid"), F.col("saving")]
        return F.struct(at.alias("month"), *[(sign * x).cast(kind).alias(c) for x, (c, kind) in zip(figures, MEASURES.items(), strict=True)])

    since = F.greatest("since", "price_since")  # greatest and least skip the nulls of unlisted events
    entries = valued.select("day", "product", F.inline(F.array(entry(since, 1), entry(F.least("until", "price_until"), -1))))
    changes = entries.where(F.col("month") <= last).groupBy("day", "product", "month").agg(
        *[F.sum(c).cast(kind).alias(f"{c}_change") for c, kind in MEASURES.items()])
    order = Window.partitionBy("day", "product").orderBy("month")
    totals = changes.select(
        "*", *[F.sum(f"{c}_change").over(order).cast(kind).alias(c) for c, kind in MEASURES.items()],
        F.lead("month", 1, last + 1).over(order).alias("next"))
    months = totals.withColumn("at", F.explode(F.sequence("month", F.col("next") - 1)))
    fresh = F.col("at") == F.col("month")
    left = fresh & (F.col("total_orders_change") < 0)
    return months.where((F.col("total_orders") > 0) | left).select(
        F.last_day(F.make_date(F.floor(F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1))).alias("month_end"),
        "day", "product", *MEASURES,
        *[F.when(fresh, F.col(f"total_{c}_change")).otherwise(0).cast(TOTAL).alias(f"{c}_change") for c in ("value", "saving")])
