"""Stored tables, month ends, customers and custom sheets, on small invented bookings and against plainer computations."""

import csv
import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ticketbook import __main__ as launcher
from ticketbook import jobs
from ticketbook.operators import pricing, totals, typed
from ticketbook.operators.merge import current_bookings
from ticketbook.plans import customers, forecast, month_end, refresh
from ticketbook.sources.exports import landed_rows, read_table
from ticketbook.sources.price_book import upsert_event_prices

from . import golden

DAY = "Saturday, September 4th, 2021 10:30 AM"


def booking(order, number, price, email=None, start=DAY, last="Young"):
    """One invented export row."""
    return (order, number, "Day Rover Ticket", start, "Sam", last, "1", price, "Adult: 1 (£9.00)", None, email, None)


def rows_of(spark, exports):
    data = [(export, line, *row) for export, rows in exports.items() for line, row in enumerate(rows, 1)]
    return spark.createDataFrame(data, golden.ROW_SCHEMA)


def files_of(spark, cuts):
    """Export id to day of the cut; exports land in the order of their ids."""
    made = [(export, f"{export}.csv", "web", dt.datetime(2021, 8, cut), dt.datetime(2021, 8, 20, export)) for export, cut in cuts.items()]
    return spark.createDataFrame(made, golden.FILE_SCHEMA)


EXPORTS = {
    1: [booking("1", "a", "1.00"), booking("1", "b", "2.00"), booking("1", "b", "3.00")],  # b twice in one export
    2: [booking("1", "a", "4.00")],
    3: [booking("1", "a", "5.00"), booking("1", "c", "6.00")],  # lands late, cut first
    10: [booking("1", "a", "7.00")],  # cut together with export 2
}
CUTS = {1: 5, 2: 9, 3: 1, 10: 9}
NEWEST = {("a", 10, "7.00", 4), ("b", 1, "3.00", 2), ("c", 3, "6.00", 1)}


def versions(table):
    return {(r.booking_id, r.export_id, r.product_price, r.versions) for r in table.collect()}


def test_newest_cut_wins(spark):
    assert versions(current_bookings(landed_rows(rows_of(spark, EXPORTS), files_of(spark, CUTS)))) == NEWEST


@pytest.mark.parametrize("runs", [[[10], [3], [1, 2]], [[1, 2, 3], [1, 2, 3], [10]]])
def test_store_is_the_same_for_any_order_and_repetition(spark, runs):
    store = tempfile.mkdtemp(prefix="ticketbook-test-") + "/store"
    rows = rows_of(spark, EXPORTS)
    for run in runs:
        commit = refresh.apply_exports(spark, rows, files_of(spark, {e: CUTS[e] for e in run}), store)
    assert versions(refresh.read_current(spark, store)) == NEWEST
    assert {r.export_id for r in refresh.read_applied(spark, store).collect()} == set(CUTS)
    assert refresh.read_typed(spark, store).count() == 3
    assert refresh.apply_exports(spark, rows, files_of(spark, CUTS), store) == commit


def test_first_load_is_merged_once(spark, monkeypatch):
    store, rows = tempfile.mkdtemp(prefix="ticketbook-test-") + "/store", rows_of(spark, EXPORTS)
    merges, plain = [], refresh.merge.combine_versions
    monkeypatch.setattr(refresh.merge, "combine_versions", lambda partials: merges.append(1) or plain(partials))
    refresh.apply_exports(spark, rows, files_of(spark, {e: CUTS[e] for e in (1, 2)}), store)
    assert not merges and [r.total_orders for r in refresh.read_event_totals(spark, store).collect()] == [2]
    refresh.apply_exports(spark, rows, files_of(spark, CUTS), store)
    assert merges and versions(refresh.read_current(spark, store)) == NEWEST
    assert [(r.total_orders, float(r.total_value)) for r in refresh.read_event_totals(spark, store).collect()] == [(3, 16.0)]


def test_store_without_readable_bookings(spark):
    store = tempfile.mkdtemp(prefix="ticketbook-test-") + "/store"
    rows = rows_of(spark, {1: [booking("1", "a", "1.00", start="soon")]})
    refresh.apply_exports(spark, rows, files_of(spark, {1: 5}), store)
    assert refresh.read_typed(spark, store).count() == 0
    assert refresh.read_quarantine(spark, store).count() == 1 and refresh.read_event_totals(spark, store).count() == 0


def test_new_export_rewrites_only_its_buckets(spark):
    store = tempfile.mkdtemp(prefix="ticketbook-test-") + "/store"
    rows = rows_of(spark, {1: [booking("1", str(k), "1.00") for k in range(500)], 2: [booking("1", "7", "2.00")]})
    first = refresh.apply_exports(spark, rows, files_of(spark, {1: 5}), store)
    second = refresh.apply_exports(spark, rows, files_of(spark, {1: 5, 2: 6}), store)
    changed = {name for name in first.parts if second.parts.get(name) != first.parts[name]}
    assert {name.split("/")[0] for name in changed} == {"current", "typed"} and len(changed) == 2
    assert len(first.folders("current")) == refresh.BUCKETS


def event_totals_of(spark, store):
    return {(r.day, r["product"]): (r.total_orders, r.total_tickets, r.total_value, r.total_saving) for r in refresh.read_event_totals(spark, store).collect()}


def test_amended_bookings_leave_their_old_event(spark, monkeypatch):
    """An invented booking moves to another day, gets cheaper, becomes unreadable and comes back."""
    monkeypatch.setattr(refresh, "LOG_PARTS", 2)
    store, later = tempfile.mkdtemp(prefix="ticketbook-test-") + "/store", "Sunday, September 5th, 2021 10:30 AM"
    exports = {1: [booking("1", "a", "9.00"), booking("1", "b", "8.00")], 2: [booking("1", "a", "9.00", start=later)],
               3: [booking("1", "a", "5.00", start=later)], 4: [booking("1", "a", "TBC", start=later)], 5: [booking("1", "a", "9.00")]}
    rows = rows_of(spark, exports)
    found = []
    for export in exports:
        refresh.apply_exports(spark, rows, files_of(spark, {e: e for e in range(1, export + 1)}), store)
        found.append({day.day: tuple(map(float, sums)) for (day, _), sums in event_totals_of(spark, store).items()})
    rest = {4: (1.0, 1.0, 8.0, 1.0)}
    assert found == [{4: (2.0, 2.0, 17.0, 1.0)}, rest | {5: (1.0, 1.0, 9.0, 0.0)}, rest | {5: (1.0, 1.0, 5.0, 4.0)}, rest, {4: (2.0, 2.0, 17.0, 1.0)}]


def test_erased_bookings_leave_the_store(spark):
    """Names of invented customers are gone from all files but those reported as stale."""
    store = tempfile.mkdtemp(prefix="ticketbook-test-") + "/store"
    rows = rows_of(spark, {1: [booking("1", "a", "1.00", "a@example.org", last="Gone"), booking("2", "b", "2.00", "b@example.org", last="Stays")]})
    refresh.apply_exports(spark, rows, files_of(spark, {1: 5}), store)
    before = event_totals_of(spark, store)
    left = refresh.erase_bookings(spark, spark.createDataFrame([("a",), ("unknown",)], "booking_id string"), store)
    current = {r.booking_id: (r.customer_last_name, r.customer_email, r.product_price) for r in refresh.read_current(spark, store).collect()}
    assert current == {"a": (None, None, "1.00"), "b": ("Stays", "b@example.org", "2.00")}
    assert {r.booking_id: r.last_name for r in refresh.read_typed(spark, store).collect()} == {"a": "", "b": "Stays"}
    assert event_totals_of(spark, store) == before
    kept = [name for name in glob.glob(f"{store}/data/**/*.parquet", recursive=True) if not any(name.startswith(folder + "/") for folder in left)]
    texts = [str(row) for name in kept for row in spark.read.parquet(name).collect()]
    assert texts and not any("Gone" in text or "a@example.org" in text for text in texts)


def test_saved_price_book(spark, data_dir):
    base, store = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="ticketbook-test-") + "/prices"
    book, edits = read_table(spark, base, "price_book"), read_table(spark, base, "price_edits")
    expected = {r.event_key: (r.event_prices, r.standard_prices) for r in upsert_event_prices(book, edits).collect()}
    for _ in range(2):
        refresh.save_price_book(spark, book, edits, store)
        saved = refresh.read_price_book(spark, store)
        assert {r.event_key: (r.event_prices, r.standard_prices) for r in saved.collect()} == expected


def test_customers_link_through_orders_and_addresses(spark):
    rows = rows_of(spark, {1: [
        booking("1", "a", "1.00", "X@example.org "), booking("2", "b", "bad", "x@example.org"), booking("2", "c", "3.00", "y@example.org"),
        booking("3", "d", "4.00", "y@example.org", last="Late"), booking("4", "e", "5.00", " "), booking("5", "f", "6.00", " "), booking("6", "g", "7.00"),
    ]})
    bookings = typed.typed_bookings(current_bookings(landed_rows(rows, files_of(spark, {1: 5}))), with_raw=True)
    found = {r.customer_id: (r.last_name, r.emails, r.bookings, r.orders, r.days, float(r.paid)) for r in customers.customer_history(bookings).collect()}
    assert found == {"a": ("Late", 2, 4, 3, 1, 8.0), "e": ("Young", 0, 1, 1, 1, 5.0), "f": ("Young", 0, 1, 1, 1, 6.0), "g": ("Young", 0, 1, 1, 1, 7.0)}


def test_month_ends_equal_the_states_rebuilt(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    rows, files, book, edits = (read_table(spark, base, n) for n in ("booking_rows", "export_files", "price_book", "price_edits"))
    made = month_end.month_end_statement(landed_rows(rows, files), files, book, edits).collect()
    ends = sorted({r.month_end for r in made})
    before = {}
    for end in ends[len(ends) // 2 - 1 : len(ends) // 2 + 1] + ends[-1:]:
        known = F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time(), dt.timezone.utc))
        current = current_bookings(landed_rows(rows, files.where(F.col("landed_at") < known)))
        prices = upsert_event_prices(book, edits.where(F.col("posted_at") < known))
        state = totals.event_totals(pricing.price_bookings(typed.typed_bookings(current), prices)).collect()
        expected = {(r.day, r["product"]): (r.total_orders, r.total_tickets, r.total_value, r.total_saving) for r in state}
        found = {(r.day, r["product"]): r for r in made if r.month_end == end}
        assert {k: (r.total_orders, r.total_tickets, r.total_value, r.total_saving) for k, r in found.items() if r.total_orders} == expected
        if end == ends[len(ends) // 2]:
            assert set(found) == set(expected) | set(before)
            assert all(r.value_change == r.total_value - before.get(k, (0, 0, 0, 0))[2] for k, r in found.items())
            assert all(r.saving_change == r.total_saving - before.get(k, (0, 0, 0, 0))[3] for k, r in found.items())
        before = expected


def test_forecast_reads_no_later_booking(spark):
    """Ten invented past departures sell 3 tickets early and 5 late; the coming one has 3 early and a late one."""
    def sale(number, day, month, booked, qty):
        start = f"{dt.date(2026, month, day):%A, %B} {day}th, 2026 10:30 AM"
        return ("1", number, " Day  Rover", start, "Sam", "Young", "1", "1.00", f"Adult: {qty} (£9.00)", None, None, booked)

    rows = [sale(f"p{d}{late}", d, 5, "2026-05-01 09:00:00" if late else "2026-04-01 09:00:00", 5 if late else 3) for d in range(4, 14) for late in (0, 1)]
    coming = [sale("e", 9, 7, "2026-06-25 10:30:00", 3), sale("l", 9, 7, "2026-06-25 10:30:01", 40), sale("bad", 9, 7, "yesterday", 7)]
    bookings = typed.typed_bookings(current_bookings(landed_rows(rows_of(spark, {1: rows + coming}), files_of(spark, {1: 5}))), with_raw=True)
    found = forecast.forecast_departure_tickets(bookings, dt.date(2026, 7, 1)).collect()
    assert [(r["product"], r.early_tickets, r.forecast, r.tickets) for r in found] == [("day rover", 3, 8.0, 43)]


@pytest.mark.parametrize("job, unused", [
    ("departure_labels", ["special_needs", "price_categories", "product_price"]), ("event_price_lookup", ["special_needs", "price_categories"]),
    ("quantity_mismatch", ["special_needs", "product_price"]), ("departure_totals", ["special_needs", "product_price", "order_id"]),
    ("approx_distinct_orders_by_event", ["special_needs", "price_categories"]),
])
def test_jobs_read_only_the_cells_they_use(spark, data_dir, job, unused):
    plan = getattr(jobs, job)(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    used = plan.split("Relation [")[0]
    assert not [c for c in unused if f"{c}#" in used]


def test_launcher_passes_options_and_prints_labels(spark, data_dir):
    out = tempfile.mkdtemp(prefix="ticketbook-test-")
    launcher.main(["customer_list", os.path.join(data_dir, "sf0.001"), out, "--csv", "--set", "product=Steam Gala", "--set", "earliest=2026-01-01"])
    (file,) = glob.glob(f"{out}/*/*.csv")
    with open(file, encoding="utf-8", newline="") as lines:
        header, *rows = csv.reader(lines)
    assert header == ["Order", "Booking", "Date", "Train", "First name", "Last name", "Qty.", "Paid", "Price categories", "Notes"]
    bookings = jobs.typed(spark, os.path.join(data_dir, "sf0.001"))
    assert len(rows) == bookings.where("contains(product, 'Steam Gala') and day >= '2026-01-01'").count() > 0
    assert launcher.job_options("command_line_breakdown", ["adult=10"]) == {"adult": 10.0}
    with pytest.raises(ValueError):
        launcher.job_options("day_totals", ["product=x"])


def test_jobs_read_a_store_like_the_tables(spark, data_dir):
    base, store = os.path.join(data_dir, "odd"), tempfile.mkdtemp(prefix="ticketbook-test-") + "/store"
    refresh.refresh_tables(spark, base, store)
    refresh.apply_prices(spark, read_table(spark, base, "price_book"), store)
    for name in ("current_bookings", "typed_bookings", "day_sheet", "revenue_breakdown", "event_price_lookup", "order_summary"):
        made, expected = (getattr(jobs, name)(spark, folder) for folder in (store, base))
        rows = [sorted(map(repr, table.select(*expected.columns).collect())) for table in (made, expected)]
        assert rows[0] == rows[1], name
    plan = jobs.event_totals(spark, store)._jdf.queryExecution().optimizedPlan().toString()
    assert "product_price" not in plan  # bookings are neither merged nor parsed again
