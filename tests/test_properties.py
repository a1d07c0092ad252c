"""Laws the jobs must keep on the small table set, checked against brute force."""

import math
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ticketbook import jobs
from ticketbook.operators import layouts
from ticketbook.sources import price_book as book


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_rollup_levels_add_up(spark, base):
    rows = jobs.event_rollup(spark, base).collect()
    events = [r for r in rows if r.level == "event"]
    days = {r.day: r for r in rows if r.level == "day"}
    grand = [r for r in rows if r.level == "grand"]
    assert len(grand) == 1
    for day, d in days.items():
        mine = [e for e in events if e.day == day]
        assert d.orders == sum(e.orders for e in mine) and d.value == sum(e.value for e in mine)
    assert grand[0].orders == sum(d.orders for d in days.values())
    assert grand[0].saving == sum(d.saving for d in days.values())
    assert all(e.saving >= 0 for e in events)


def test_full_plus_reduced_is_total(spark, base):
    for r in jobs.event_ticket_counts(spark, base).collect():
        assert r.full_qty + r.reduced_qty == r.qty


def test_approx_distinct_orders_within_bounds(spark, base):
    est = {(r.day, r.product): r for r in jobs.approx_distinct_orders_by_event(spark, base).collect()}
    exact = {}
    for r in jobs.typed(spark, base).select("day", "product", "order_id").collect():
        exact.setdefault((r.day, r.product), set()).add(r.order_id)
    assert set(est) == set(exact)
    close = sum(1 for k, r in est.items() if abs(r.distinct_orders - len(exact[k])) <= 0.05 * len(exact[k]))
    assert close >= 0.95 * len(est)
    assert all(r.distinct_orders <= r.bookings for r in est.values())


def test_approx_paid_quantiles_within_rank_bounds(spark, base):
    got = {r.product: r for r in jobs.approx_paid_quantiles_by_product(spark, base).collect()}
    paid = {}
    for r in jobs.typed(spark, base).filter(F.col("paid").isNotNull()).select("product", "paid").collect():
        paid.setdefault(r.product, []).append(r.paid)
    for product, values in paid.items():
        values.sort()
        n = len(values)
        r = got[product]
        assert r.bookings == n and r.p50 <= r.p90
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (product, q)


def test_price_upsert_is_idempotent(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    edits = spark.read.parquet(f"{base}/price_edits.parquet")
    once = book.upsert_event_prices(spark.read.parquet(f"{base}/price_book.parquet"), edits)
    twice = book.upsert_event_prices(once.drop("edit_id"), edits)
    cols = ["event_key", "event_prices", "standard_prices"]
    a = sorted((r.event_key, sorted((r.event_prices or {}).items()), sorted((r.standard_prices or {}).items()),
                r.event_prices is None, r.standard_prices is None) for r in once.select(*cols).collect())
    b = sorted((r.event_key, sorted((r.event_prices or {}).items()), sorted((r.standard_prices or {}).items()),
                r.event_prices is None, r.standard_prices is None) for r in twice.select(*cols).collect())
    assert a == b
    edited = once.filter(F.col("edit_id").isNotNull())
    assert edited.filter(F.col("event_prices").isNull() | F.col("standard_prices").isNull()).count() == 0


def test_apply_converters_sees_cell_and_row(spark, base):
    typed = jobs.typed(spark, base)
    layout = [("booking_id", "Booking", None), (None, "Blank", None),
              ("paid_text", "Paid twice", lambda cell, row: F.concat(cell, F.lit("/"), row["paid_text"])),
              ("start_ts", "Train", layouts.time_of)]
    out = layouts.apply_converters(typed, layout).collect()
    assert out and all(r["Blank"] == "" for r in out)
    assert all(r["Paid twice"].split("/")[0] == r["Paid twice"].split("/")[1] for r in out)
    assert all(len(r["Train"]) == 5 and r["Train"][2] == ":" for r in out)


def test_write_sheet_csv_job_reads_back(spark, base):
    back = jobs.write_sheet_csv(spark, base)
    sheet = jobs.departure_sheet(spark, base)
    assert back.count() == sheet.count()
    assert sorted(r.record_no for r in back.collect()) == list(range(1, sheet.count() + 1))


def test_grand_totals_equal_sum_of_priced(spark, base):
    g = jobs.grand_totals(spark, base).collect()[0]
    p = jobs.priced_bookings(spark, base).agg(F.sum("paid").alias("v"), F.count("*").alias("n")).collect()[0]
    assert g.total_value == D(p.v) and g.total_orders == p.n


def test_price_list_history_ends_in_the_upserted_lists(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    history = jobs.price_list_history(spark, base).collect()
    last = {}
    for r in sorted(history, key=lambda r: (r.event_key, r.submission_no)):
        last[r.event_key] = r
    upserted = {r.event_key: r for r in jobs.upsert_event_prices(spark, base).collect() if r.edit_id is not None}
    assert set(last) == set(upserted)
    for key, r in last.items():
        assert r.edit_id == upserted[key].edit_id
        assert r.event_prices == upserted[key].event_prices and r.standard_prices == upserted[key].standard_prices
    firsts = [r for r in history if r.submission_no == 1]
    assert all(r.changed for r in firsts)
