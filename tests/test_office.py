"""Reports from files, erasure and mended texts, on invented bookings and against the plain jobs."""

import datetime as dt
import glob
import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ticketbook import __main__ as launcher
from ticketbook import jobs
from ticketbook.operators import layouts, pricing
from ticketbook.operators.merge import current_bookings
from ticketbook.operators.typed import typed_bookings
from ticketbook.plans import customers, repair
from ticketbook.sources.exports import RAW_COLUMNS, landed_rows
from ticketbook.sources.price_book import BOOK_SCHEMA

from .test_store import DAY, booking, files_of, rows_of

LATER = "Sunday, September 5th, 2021 10:30 AM"


def write_export(folder, name, rows, shift=0):
    """Write invented rows as a CSV export whose columns are turned by ``shift``."""
    def line(cells):
        cells = list(cells)
        return ",".join('"' + (c or "").replace('"', '""') + '"' for c in cells[shift:] + cells[:shift]) + "\r\n"

    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
        file.write(line(label for _, label in RAW_COLUMNS) + "".join(map(line, rows)))


def run(*argv, capsys):
    launcher.main(["reports", *argv])
    return capsys.readouterr().out.strip().splitlines()[-1]


def test_reports_from_files(spark, capsys):
    root = tempfile.mkdtemp(prefix="ticketbook-test-")
    os.mkdir(f"{root}/exports")
    write_export(f"{root}/exports", "2021-08 (1) é+%20 [a].csv", [booking("1", "a", "9.00"), booking("1", "b", "9.00", start=LATER)])
    write_export(f"{root}/exports", "2021-09.csv", [booking("1", "a", "5.00", start=LATER), booking("2", "c", "1.00")], shift=5)
    with open(f"{root}/exports/2021-10.csv", "w", encoding="utf-8") as file:
        file.write("Booking ID\nfaulty\n")
    settings = {"product filter": "Rover", "hide old orders": True, "old order date": "2021-09-05",
                "ticket prices": {"05/09/21 Day Rover Ticket": {"event": {"Adult": 6}}}}
    with open(f"{root}/settings.json", "w", encoding="utf-8") as file:
        json.dump(settings, file, indent=1)
    made = [run(f"{root}/exports", f"{root}/settings.json", f"{root}/out", *options, capsys=capsys) for options in ([], ["--no-headings"])]
    tables = {name: [spark.read.parquet(f"{folder}/{name}").orderBy("position").collect() for folder in made] for name in ("departure_sheet", "day_sheet", "customer_list")}
    assert [[r.row_kind for r in rows] for rows in tables["departure_sheet"]] == [["heading", "booking", "heading", "booking", "booking"], ["booking"] * 3]
    assert tables["day_sheet"][0] == tables["day_sheet"][1] and [r.row_kind for r in tables["day_sheet"][0]] == ["heading", "booking", "booking", "totals"]
    assert {r.booking for r in tables["customer_list"][0]} == {"a", "b"}
    for folder in made:
        event, grand = spark.read.parquet(f"{folder}/revenue_breakdown").orderBy("row_kind").collect()
        assert (event.day, event.total_orders, float(event.total_value), float(event.total_saving)) == (dt.date(2021, 9, 5), 2, 14.0, 1.0)
        assert grand.total_orders == 2 and len(glob.glob(f"{folder}/csv/*/*.csv")) == 1
    os.mkdir(f"{root}/none")
    write_export(f"{root}/none", "empty.csv", [])
    with pytest.raises(ValueError, match="no booking rows"):
        run(f"{root}/none", f"{root}/settings.json", f"{root}/out", capsys=capsys)


def test_only_past_customers_are_erased(spark):
    """Invented customers: one travels again under another order and address, one doesn't, one has no known departure."""
    rows = rows_of(spark, {
        1: [booking("1", "a", "1.00", "x@example.org", last="Returns"), booking("2", "b", "1.00", last="Gone"), booking("3", "c", "1.00", start="soon", last="Unknown")],
        2: [booking("4", "d", "1.00", " X@example.org", start=LATER, last="Returns"), booking("2", "b", "2.00", "b@example.org", last="Gone")],
        9: [booking("2", "b", "3.00", last="Gone")]})  # the export table lacks this one
    bookings = typed_bookings(current_bookings(landed_rows(rows, files_of(spark, {1: 5, 2: 6}))), with_raw=True)
    past = customers.past_bookings(bookings, dt.date(2021, 9, 5))
    erased = customers.erased_rows(rows, past)
    found = {(r.export_id, r.booking_id): (r.is_erased, r.customer_first_name, r.customer_last_name, r.customer_email) for r in erased.collect()}
    assert {key for key, row in found.items() if row == (True, None, None, None)} == {(1, "b"), (2, "b"), (9, "b")}
    assert not any(row[0] or row[2] is None for key, row in found.items() if key[1] != "b")
    again = customers.erased_rows(erased.drop("is_erased"), past)
    assert again.exceptAll(erased).isEmpty() and erased.exceptAll(again).isEmpty()
    assert customers.past_bookings(bookings, dt.date(2021, 9, 4)).isEmpty()


def test_mended_texts(spark):
    """Invented slips of case and spacing in a title, a ticket type and a price book key."""
    slip = [*booking("2", "b", "5.00")]
    slip[2], slip[8] = "day rover  ticket", "adult: 2 (£9.00)"
    rows = rows_of(spark, {1: [booking("1", "a", "5.00"), tuple(slip), booking("1", "c", "5.00")]})
    book = spark.createDataFrame([("04/09/21  Day ROVER Ticket", {"Adult": 6.0}, None)], "event_key string, event_prices map<string,double>, standard_prices map<string,double>")
    priced = pricing.price_bookings(typed_bookings(current_bookings(landed_rows(rows, files_of(spark, {1: 5})))), book)
    (row,) = repair.repaired_breakdown(priced, book).collect()
    assert (row["product"], row.titles, row.total_orders, row.total_tickets, float(row.reported_saving), float(row.total_saving)) == ("Day Rover Ticket", 2, 3, 4, 8.0, 9.0)
    mended = {(r.kind, r.written, r.replacement, r.bookings) for r in repair.mended_texts(priced, book).collect()}
    assert mended == {("title", "day rover  ticket", "Day Rover Ticket", 1), ("ticket type", "adult", "Adult", 1),
                      ("price book key", "04/09/21  Day ROVER Ticket", "04/09/21 Day Rover Ticket", 3)}


def test_pandas_converter_gets_only_its_columns(spark):
    rows = rows_of(spark, {1: [booking("1", "a", "£5.00", "a@example.org")]})
    typed = typed_bookings(current_bookings(landed_rows(rows, files_of(spark, {1: 5}))), with_raw=True)

    @F.pandas_udf("string")
    def described(cell, row):
        return cell + ":" + row["product_price"] + ":" + "/".join(row.columns)

    converter = layouts.converter(described, ["raw.product_price", "last_name"])
    made = layouts.apply_converters(typed, [("booking_id", "Booking", converter), ("raw.start_date", "Start", None)])
    assert made.collect() == [("a:£5.00:product_price/last_name", DAY)]
    scanned = made._jdf.queryExecution().optimizedPlan().toString()
    sent = next(line for line in scanned.splitlines() if "ArrowEvalPython" in line)
    assert "customer_email" not in sent and "notes" not in sent


def test_texts_are_matched_once_for_all_their_bookings(spark, monkeypatch):
    counts, plain = [], repair._with_lists
    monkeypatch.setattr(repair, "_with_lists", lambda rows, *rest: counts.append(rows.count()) or plain(rows, *rest))
    # Made-up bookings: a title written in two ways.
    rows = [(dt.date(2026, 6, 13), title, [("adult", 1, Decimal(9))]) for title in ("Day Rover",) * 5 + ("day  Rover",) * 2]
    priced = spark.createDataFrame(rows, "day date, product string, tickets array<struct<ticket_type:string,qty:int,line_price:decimal(12,2)>>")
    found = repair.mended_texts(priced, spark.createDataFrame([], BOOK_SCHEMA))
    assert {tuple(row) for row in found.collect()} == {("title", "day  Rover", "Day Rover", 2), ("ticket type", "adult", "Adult", 7)}
    assert counts == [2]
