"""Analyses over priced bookings: rollups, loads, rankings and estimates.

Distinct counts are done as two grouped aggregates (first by the group and
the counted key, then by the group), which Spark combines map-side; window
functions only run over already aggregated event or day tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import departures as dep
from ..functions.tickets import ordered_counts
from ..operators.pricing import TOTAL


def departure_totals(typed: DataFrame) -> DataFrame:
    """Head count per departure and product, with tickets by type (qty > 0) in display order."""
    readable = typed.filter(F.col("tickets").isNotNull())
    lines = readable.select("start_ts", "product", F.inline("tickets")).groupBy("start_ts", "product", "ticket_type").agg(
        F.sum("qty").cast("bigint").alias("qty")).filter(F.col("qty") > 0).groupBy("start_ts", "product").agg(
        ordered_counts(F.collect_list(F.struct("ticket_type", "qty"))).alias("type_counts"))
    heads = readable.groupBy("start_ts", "product").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(F.aggregate("tickets", F.lit(0).cast("bigint"), lambda a, t: a + t["qty"].cast("bigint"))).cast("bigint").alias("tickets"))
    return heads.join(lines, ["start_ts", "product"], "left").select(
        "start_ts", "product", "bookings", "tickets", F.coalesce("type_counts", F.lit("")).alias("type_counts"))


def order_summary(priced: DataFrame) -> DataFrame:
    """Per order reference: bookings, events, tickets, money and the customer on its first booking."""
    per_event = priced.groupBy("order_id", "day", "product").agg(
        F.count(F.lit(1)).alias("_b"), F.sum("ticket_qty").alias("_t"), F.sum("paid").alias("_p"),
        F.sum("saving").alias("_s"), F.min(F.struct("file_key", "first_name", "last_name")).alias("_c"))
    per_order = per_event.groupBy("order_id").agg(
        F.sum("_b").cast("bigint").alias("bookings"), F.count(F.lit(1)).alias("events"),
        F.sum("_t").cast("bigint").alias("tickets"), F.sum("_p").cast(TOTAL).alias("paid"),
        F.sum("_s").cast(TOTAL).alias("saving"), F.min("_c").alias("_c"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return per_order.select(
        "order_id", "bookings", "events", "tickets", "paid", "saving", F.col("_c.first_name").alias("first_name"),
        F.col("_c.last_name").alias("last_name"), "first_day", "last_day")


def product_totals(priced: DataFrame) -> DataFrame:
    """Per product title: running days, orders, tickets, income, savings and reduced bookings."""
    per_day = priced.groupBy("product", "day").agg(
        F.count(F.lit(1)).alias("_o"), F.sum("ticket_qty").alias("_t"), F.sum("paid").alias("_v"),
        F.sum("saving").alias("_s"), F.count(F.when(F.col("is_reduced"), 1)).alias("_r"))
    return per_day.groupBy("product").agg(
        F.count(F.lit(1)).alias("days"), F.sum("_o").cast("bigint").alias("orders"),
        F.sum("_t").cast("bigint").alias("tickets"), F.sum("_v").cast(TOTAL).alias("value"),
        F.sum("_s").cast(TOTAL).alias("saving"), F.sum("_r").cast("bigint").alias("reduced_orders"))


def departure_slot_load(typed: DataFrame) -> DataFrame:
    """Load by weekday and departure time: departures run, bookings and tickets."""
    readable = typed.filter(F.col("tickets").isNotNull())
    qty = F.aggregate("tickets", F.lit(0).cast("bigint"), lambda a, t: a + t["qty"].cast("bigint"))
    per_departure = readable.groupBy("start_ts", "product").agg(
        F.count(F.lit(1)).alias("_b"), F.sum(qty).alias("_t"))
    slots = per_departure.groupBy(
        dep.weekday_name(F.col("start_ts")).alias("weekday"), dep.train_time(F.col("start_ts")).alias("train_time")
    ).agg(F.count(F.lit(1)).alias("departures"), F.sum("_b").cast("bigint").alias("bookings"),
          F.sum("_t").cast("bigint").alias("tickets"))
    return slots.withColumn("tickets_per_departure", F.col("tickets").cast("double") / F.col("departures"))


def season_to_date_revenue(priced: DataFrame) -> DataFrame:
    """Per product and day: the day's income and orders, and the running totals up to that day."""
    per_day = priced.groupBy("product", "day").agg(
        F.sum("paid").cast(TOTAL).alias("day_value"), F.count(F.lit(1)).alias("day_orders"))
    # One row per product and day: a bounded table, partitioned by product.
    running = Window.partitionBy("product").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "product", "day", "day_value", "day_orders",
        F.sum("day_value").over(running).cast(TOTAL).alias("cumulative_value"),
        F.sum("day_orders").over(running).cast("bigint").alias("cumulative_orders"))


def top_events_by_value(event_totals: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest-income events of each product (ties by earlier day)."""
    ranked = Window.partitionBy("product").orderBy(F.desc("total_value"), F.asc("day"))
    return event_totals.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top).select(
        "product", F.col("rank").cast("int"), "day", "total_value", "total_orders")


def discount_summary_by_event(priced: DataFrame) -> DataFrame:
    """Per event: reduced bookings, list value, savings, share reduced and discount rate."""
    per_event = priced.groupBy("day", "product").agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("is_reduced"), 1)).alias("reduced_orders"),
        F.sum("regular_value").cast(TOTAL).alias("regular_value"), F.sum("saving").cast(TOTAL).alias("total_saving"))
    return per_event.select(
        "day", "product", "orders", "reduced_orders", "regular_value", "total_saving",
        (F.col("reduced_orders").cast("double") / F.col("orders")).alias("reduced_share"),
        F.when(F.col("regular_value") != 0, F.col("total_saving").cast("double") / F.col("regular_value").cast("double")).alias("discount_rate"))


def reduced_bookings(priced: DataFrame) -> DataFrame:
    """Every booking that paid less than its list value, with the saving and its share."""
    return priced.filter(F.col("is_reduced")).select(
        "booking_id", "order_id", "last_name", "event_key", "paid", "regular_value", "saving",
        (F.col("saving").cast("double") / F.col("regular_value").cast("double")).alias("saving_share"))


def approx_distinct_orders_by_event(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact bookings and a HyperLogLog++ estimate of distinct order ids per event.

    The sketch is merged map-side, so its cost per event is fixed whatever the
    number of rows.  An estimate never exceeds the exact number of bookings.
    """
    per_event = typed.groupBy("day", "product").agg(
        F.count(F.lit(1)).alias("bookings"), F.approx_count_distinct("order_id", rsd).alias("_est"))
    return per_event.select("day", "product", "bookings", F.least("_est", "bookings").cast("double").alias("distinct_orders"))


def approx_paid_quantiles_by_product(typed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact bookings and approximate median and 90th percentile of the amount paid, per product."""
    readable = typed.filter(F.col("paid").isNotNull())
    per_product = readable.groupBy("product").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.percentile_approx("paid", [0.5, 0.9], accuracy).alias("_q"))
    return per_product.select(
        "product", "bookings", F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(12,2)").alias("p90"))
