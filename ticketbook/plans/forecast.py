"""How many tickets a coming departure will sell, from its bookings two weeks ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_space
from ..functions.tickets import ticket_count
from ..operators.numbering import broadcast_if_small
from ..operators.stored import stored

_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def forecast_departure_tickets(typed: DataFrame, first_day: dt.date, days_ahead: int = 14) -> DataFrame:
    """Per departure from ``first_day`` on: tickets booked ``days_ahead`` days before it, the forecast and the final number.

    ``typed`` carries the raw row with its booking time.  The forecast adds to the early tickets what past departures with
    about as many early tickets (within a factor of two) typically, by the median, sold after that point;
    without such departures, what all past ones did, else nothing.  Past departures are those that
    had left ``days_ahead`` days before ``first_day``, so no later booking moves a forecast.
    """
    booked = F.when(F.col("raw.booked_at").rlike(_TIME), F.col("raw.booked_at").try_cast("timestamp_ntz"))
    ahead = F.make_dt_interval(F.lit(days_ahead))
    bookings = typed.select(
        "start_ts", F.lower(F.regexp_replace(strip_space(F.col("product")), r"\s+", " ")).alias("product"),
        booked.alias("booked"), ticket_count(F.col("tickets")).alias("qty")).where("booked is not null and qty is not null")
    early = F.when(F.col("booked") <= F.col("start_ts") - ahead, F.col("qty")).otherwise(0)
    departures = stored(bookings.groupBy("start_ts", "product").agg(
        F.sum(early).cast("bigint").alias("early_tickets"), F.sum("qty").cast("bigint").alias("tickets")))
    sized = departures.withColumn("size", size_class(F.col("early_tickets")))

    start = F.lit(dt.datetime.combine(first_day, dt.time())).cast("timestamp_ntz")
    past = sized.where(F.col("start_ts") < start - ahead).withColumn("late", F.col("tickets") - F.col("early_tickets"))
    # One row per size class and one for all: as many as the logarithm of the largest departure.
    typical = past.rollup("size").agg(F.median("late").alias("late"), F.grouping_id().alias("all"))
    alike = typical.where("all = 0").select("size", F.col("late").alias("alike"))
    overall = typical.where("all = 1").agg(F.first("late").alias("overall"))
    coming = sized.where(F.col("start_ts") >= start).join(broadcast_if_small(alike), "size", "left").join(F.broadcast(overall))
    forecast = F.col("early_tickets") + F.coalesce("alike", "overall", F.lit(0.0))
    return coming.select("start_ts", "product", "early_tickets", forecast.cast("double").alias("forecast"), "tickets")


def size_class(tickets: Column) -> Column:
    """Numbers that share a class differ by less than a factor of two."""
    return F.floor(F.log2(tickets + 1)).cast("int")
