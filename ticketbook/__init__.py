"""Booking analytics on Spark.

Turns landed booking exports of a ticket office into typed tables, prices each
booking against per-event price lists, and builds check-in sheets, customer
lists and revenue, discount and ticket breakdowns.  Every operator is a plain
function over DataFrames built from Spark's own column expressions, so the
same code runs on one export or on years of them across a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
