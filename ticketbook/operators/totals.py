"""Event, day and grand totals of priced bookings.

All are exact counts and sums over hash groups, combined map-side before the
shuffle, so an event holding a large share of bookings costs one partial row
per map task.  Money is summed before ticket lines are exploded, and counts
come from the ticket lines, never from the displayed quantity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.tickets import ordered_types, type_rank
from .numbering import ensure_checkpoint_dir
from .pricing import TOTAL


def _zero():
    return F.lit(0).cast(TOTAL)


def _money(col: str):
    return F.coalesce(F.sum(col), _zero()).cast(TOTAL)


def event_totals(priced: DataFrame) -> DataFrame:
    """Per (day, product): orders (bookings), tickets, value paid, saving and extra cost."""
    return priced.groupBy("day", "product").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("ticket_qty").cast("bigint").alias("total_tickets"),
        _money("paid").alias("total_value"),
        _money("saving").alias("total_saving"),
        # The extra cost over a regular service has no formula yet; it is always zero.
        _zero().alias("total_extra_cost"),
    )


def ticket_lines_of(priced: DataFrame, *keys: str) -> DataFrame:
    """One row per ticket line of each priced booking, with ``keys`` and ``is_reduced``."""
    return priced.select(*keys, "is_reduced", F.inline("tickets"))


def event_ticket_counts(priced: DataFrame) -> DataFrame:
    """Per (day, product, ticket type): full-price, reduced and total quantities."""
    lines = ticket_lines_of(priced, "day", "product")
    qty = F.col("qty").cast("bigint")
    return lines.groupBy("day", "product", "ticket_type").agg(
        F.sum(F.when(~F.col("is_reduced"), qty).otherwise(0)).alias("full_qty"),
        F.sum(F.when(F.col("is_reduced"), qty).otherwise(0)).alias("reduced_qty"),
    ).select(
        "day", "product", "ticket_type", type_rank(F.col("ticket_type")).alias("type_rank"),
        F.col("full_qty").cast("bigint"), F.col("reduced_qty").cast("bigint"),
        (F.col("full_qty") + F.col("reduced_qty")).cast("bigint").alias("qty"),
    )


def event_ticket_types(priced: DataFrame) -> DataFrame:
    """Per event with a priced booking: its distinct ticket types in display order."""
    types = priced.select("day", "product", F.explode_outer(F.transform("tickets", lambda t: t["ticket_type"])).alias("t"))
    distinct = types.groupBy("day", "product", "t").agg(F.lit(1).alias("_one"))
    return distinct.groupBy("day", "product").agg(F.collect_list("t").alias("_types")).select(
        "day", "product", ordered_types(F.col("_types")).alias("ticket_types"),
        F.size("_types").cast("int").alias("type_count"),
    )


def day_totals(priced: DataFrame) -> DataFrame:
    """Per departure day: bookings, tickets and money paid over all products."""
    return priced.groupBy("day").agg(
        F.count(F.lit(1)).alias("num_orders"),
        F.sum("ticket_qty").cast("bigint").alias("num_tickets"),
        _money("paid").alias("total_cost"),
    )


def day_ticket_counts(priced: DataFrame) -> DataFrame:
    """Per (day, ticket type): all tickets, full price and reduced together."""
    lines = ticket_lines_of(priced, "day")
    return lines.groupBy("day", "ticket_type").agg(F.sum("qty").cast("bigint").alias("qty")).select(
        "day", "ticket_type", type_rank(F.col("ticket_type")).alias("type_rank"), "qty")


def grand_totals(priced: DataFrame) -> DataFrame:
    """Exactly one row, zeros for empty input."""
    return priced.agg(
        _money("paid").alias("total_value"),
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("ticket_qty"), F.lit(0)).cast("bigint").alias("total_tickets"),
    )


def grand_ticket_counts(priced: DataFrame) -> DataFrame:
    """Tickets per type overall, ``Family Child`` counted as ``Child``; a Child row always exists."""
    lines = ticket_lines_of(priced).select(
        F.when(F.col("ticket_type") == "Family Child", F.lit("Child")).otherwise(F.col("ticket_type")).alias("ticket_type"),
        F.col("qty").cast("bigint").alias("qty"),
    )
    spark = priced.sparkSession
    child = spark.range(1).select(F.lit("Child").alias("ticket_type"), F.lit(0).cast("bigint").alias("qty"))
    return lines.unionByName(child).groupBy("ticket_type").agg(F.sum("qty").cast("bigint").alias("qty")).select(
        "ticket_type", type_rank(F.col("ticket_type")).alias("type_rank"), "qty")


def event_rollup(priced: DataFrame) -> DataFrame:
    """Event, day and grand levels in one table; a grand row exists even for empty input.

    Bookings are summed per event first; the ``rollup`` then expands that small
    table, not the bookings, to its three levels.  The result is checkpointed; a rollup yields no grand
    row for empty input, so a zero row is added to the grand level.
    """
    measures = [
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("ticket_qty"), F.lit(0)).cast("bigint").alias("tickets"),
        _money("paid").alias("value"),
        _money("saving").alias("saving"),
        F.count(F.when(F.col("is_reduced"), 1)).alias("reduced_orders"),
    ]
    level = F.when(F.col("_g") == 0, "event").when(F.col("_g") == 1, "day").otherwise("grand")
    ensure_checkpoint_dir(priced.sparkSession)
    events = priced.groupBy("day", "product").agg(*measures)
    sums = [F.sum(c).cast(events.schema[c].dataType).alias(c) for c in events.columns[2:]]
    # Without events a rollup's grand row holds null sums; the zero row below replaces them.
    rolled = events.rollup("day", "product").agg(*sums, F.grouping_id().alias("_g")).select(
        level.alias("level"), "day", "product", "orders", "tickets", "value", "saving", "reduced_orders",
    ).checkpoint(eager=True)
    zero = priced.sparkSession.range(1).select(
        F.lit("grand").alias("level"), F.lit(None).cast("date").alias("day"), F.lit(None).cast("string").alias("product"),
        F.lit(0).cast("bigint").alias("orders"), F.lit(0).cast("bigint").alias("tickets"), _zero().alias("value"),
        _zero().alias("saving"), F.lit(0).cast("bigint").alias("reduced_orders"))
    grand = rolled.filter(F.col("level") == "grand").unionByName(zero).groupBy("level", "day", "product").agg(
        F.sum("orders").cast("bigint").alias("orders"), F.sum("tickets").cast("bigint").alias("tickets"),
        F.sum("value").cast(TOTAL).alias("value"), F.sum("saving").cast(TOTAL).alias("saving"),
        F.sum("reduced_orders").cast("bigint").alias("reduced_orders"))
    return rolled.filter(F.col("level") != "grand").unionByName(grand)
