"""How far each price submission moved the savings of its event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.numbering import broadcast_if_small
from ..operators.pricing import DEFAULT_PRICES, TOTAL, event_key, price_map, readable_bookings, regular_value, to_pence
from ..sources.price_book import price_list_history


def price_change_impact(typed: DataFrame, price_book: DataFrame, price_edits: DataFrame) -> DataFrame:
    """One row per submission: its event's savings and reduced bookings just before and just after it.

    Submissions apply one at a time in posting order, starting from ``price_book``; the bookings are the
    current ones throughout.  Alike bookings of an event are priced once, so a busy event costs no more than its distinct
    baskets.  Events without bookings have zeros.
    """
    order = Window.partitionBy("event_key").orderBy("submission_no")
    history = price_list_history(price_edits)
    default = price_map(DEFAULT_PRICES)
    changes = history.join(price_book.select("event_key", F.col("event_prices").alias("book_list")), "event_key", "left").select(
        "edit_id", "event_key", "posted_at", F.lead("edit_id").over(order).isNull().alias("is_in_force"),
        # Every submission stores a list, so only an event's first one can follow on the defaults.
        F.coalesce(to_pence(F.coalesce(F.lag("event_prices").over(order), "book_list")), default).alias("before"),
        to_pence(F.col("event_prices")).alias("after"))

    basket = F.transform("tickets", lambda t: F.struct(t["ticket_type"].alias("ticket_type"), t["qty"].alias("qty")))
    sales = readable_bookings(typed).select(event_key(F.col("day"), F.col("product")).alias("event_key"), "paid", basket.alias("basket"))
    sales = sales.join(broadcast_if_small(changes.select("event_key").distinct()), "event_key", "left_semi")
    alike = sales.groupBy("event_key", "paid", "basket").agg(F.count(F.lit(1)).alias("n"))

    priced = alike.join(broadcast_if_small(changes.select("edit_id", "event_key", "before", "after")), "event_key")
    for side in ("before", "after"):
        priced = priced.withColumn(side, F.greatest(regular_value(F.col("basket"), F.col(side)) - F.col("paid"), F.lit(0)))
    sums = priced.groupBy("edit_id").agg(
        F.sum("n").alias("total_orders"),
        *[F.sum(F.col("n") * F.col(side)).alias(f"saving_{side}") for side in ("before", "after")],
        *[F.sum(F.when(F.col(side) > 0, F.col("n")).otherwise(0)).alias(f"reduced_{side}") for side in ("before", "after")])
    kinds = {"total_orders": "bigint", "saving_before": TOTAL, "saving_after": TOTAL, "reduced_before": "bigint", "reduced_after": "bigint"}
    return changes.join(sums, "edit_id", "left").select(
        "edit_id", "event_key", "posted_at", *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()], "is_in_force")
