"""Physical plans: no Python in the hot path, a broadcast price join, filters at the scan."""

import os

import pytest
from pyspark.sql import functions as F

from ticketbook import jobs


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["event_totals", "priced_bookings", "day_totals", "typed_bookings", "invalid_bookings",
                                  "departure_totals", "order_summary"])
def test_no_python_evaluation(spark, base, name):
    plan = plan_of(getattr(jobs, name)(spark, base))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, name


def test_price_book_is_broadcast(spark, base):
    plan = plan_of(jobs.event_totals(spark, base))
    assert "BroadcastHashJoin" in plan and "price_book" in plan


def test_only_needed_columns_are_read(spark, base):
    plan = plan_of(jobs.normalize_payments(spark, base))
    booking_scan = [line for line in plan.splitlines() if "booking_rows.parquet" in line][0]
    assert "special_needs" not in booking_scan and "customer_email" not in booking_scan
    assert "product_price" in booking_scan


def test_launcher_offers_every_job():
    from ticketbook import jobs
    from ticketbook.__main__ import job_names
    names = job_names()
    assert "revenue_breakdown" in names and "write_sheet_csv" in names
    assert not {"landed", "current", "typed", "priced"} & set(names)
    assert all(callable(getattr(jobs, n)) for n in names)


def test_repair_reads_the_bookings_once(spark):
    import datetime as dt
    from decimal import Decimal

    from ticketbook.plans.repair import repaired_breakdown
    from ticketbook.sources.price_book import BOOK_SCHEMA
    read = spark.sparkContext.accumulator(0)

    def noted(title):
        read.add(1)
        return title

    # Invented bookings: one title, once with a slip of spacing; each has one adult who paid 5 of 9 pounds.
    rows = [(dt.date(2026, 6, 13), title, [("Adult", 1, Decimal(9))], 1, Decimal(5), Decimal(4)) for title in ("Day Rover", "Day Rover", "day  Rover")]
    priced = spark.createDataFrame(rows, "day date, product string, tickets array<struct<ticket_type:string,qty:int,line_price:decimal(12,2)>>, "
                                         "ticket_qty bigint, paid decimal(12,2), saving decimal(18,2)")
    priced = priced.withColumn("product", F.udf(noted, "string").asNondeterministic()("product"))
    found = repaired_breakdown(priced, spark.createDataFrame([], BOOK_SCHEMA)).collect()
    assert [(r.product, r.titles, r.total_orders, r.total_value, r.total_saving) for r in found] == [("Day Rover", 2, 3, 15, 12)]
    assert read.value == 3


def _parsed_rows(spark, monkeypatch):
    """Count the typed bookings that jobs compute, each as often as it is computed."""
    parsed, plain = spark.sparkContext.accumulator(0), jobs.typing_ops.typed_bookings

    def noted(booking_id):
        parsed.add(1)
        return booking_id

    def typed(*args, **options):
        return plain(*args, **options).withColumn("booking_id", F.udf(noted, "string").asNondeterministic()("booking_id"))

    monkeypatch.setattr(jobs.typing_ops, "typed_bookings", typed)
    return parsed


def test_day_sheet_parses_bookings_once(spark, base, monkeypatch):
    bookings, parsed = jobs.typed(spark, base).count(), _parsed_rows(spark, monkeypatch)
    assert jobs.day_sheet(spark, base).where("row_kind = 'booking'").count() == bookings == parsed.value


def test_customer_list_parses_bookings_once(spark, base, monkeypatch):
    bookings, parsed = jobs.typed(spark, base).count(), _parsed_rows(spark, monkeypatch)
    assert jobs.customer_list(spark, base).count() == bookings == parsed.value


def test_customer_history_reads_no_ticket_lines(spark, base, monkeypatch):
    read, plain = [], jobs.typing_ops.typed_bookings
    monkeypatch.setattr(jobs.typing_ops, "typed_bookings", lambda current, **options: read.append(plan_of(current)) or plain(current, **options))
    assert jobs.customer_history(spark, base).count() > 1
    scan = next(line for line in read[0].splitlines() if "booking_rows.parquet" in line)
    assert "customer_email" in scan and "price_categories" not in scan
