"""Golden values of the eight-booking export: per booking, per event, per day and overall."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ticketbook.operators import merge, pricing, totals
from ticketbook.operators.typed import typed_bookings
from ticketbook.sources.exports import landed_rows

from . import golden


@pytest.fixture(scope="module")
def typed(spark):
    landed = landed_rows(golden.booking_rows(spark), golden.export_files(spark))
    return typed_bookings(merge.current_bookings(landed)).cache()


@pytest.fixture(scope="module")
def priced(spark, typed):
    return pricing.price_bookings(typed, golden.price_book(spark)).cache()


def by_id(df, key="booking_id"):
    return {r[key]: r for r in df.collect()}


def test_per_booking_value_and_saving(priced):
    rows = by_id(pricing.priced_bookings(priced))
    expected = {
        "21": ("25.00", "25.00", "0.00"), "22": ("17.00", "14.50", "2.50"), "23": ("9.00", "21.00", "0.00"),
        "24": ("18.00", "20.00", "0.00"), "25": ("0.00", "0.00", "0.00"), "26": ("7.00", "7.00", "0.00"),
        "27": ("30.00", "25.00", "5.00"), "28": ("0.00", "5.00", "0.00"),
    }
    assert set(rows) == set(expected)
    for booking, (value, paid, saving) in expected.items():
        r = rows[booking]
        assert (r.regular_value, r.paid, r.saving) == (D(value), D(paid), D(saving)), booking
        assert r.is_reduced == (D(saving) > 0)


def test_event_totals_and_counts(priced):
    ev = {(r.day, r.product): r for r in totals.event_totals(priced).collect()}
    sep4 = ev[(dt.date(2021, 9, 4), "Day Rover Ticket")]
    assert (sep4.total_orders, sep4.total_value, sep4.total_saving, sep4.total_tickets) == (3, D("60.50"), D("2.50"), 8)
    assert ev[(dt.date(2021, 9, 1), "Day Rover Ticket")].total_tickets == 0
    assert ev[(dt.date(2021, 12, 12), "Santa Special")].total_saving == D("5.00")
    assert all(r.total_extra_cost == D("0.00") for r in ev.values())
    assert len(ev) == 6
    counts = {(r.product, r.day, r.ticket_type): (r.full_qty, r.reduced_qty) for r in totals.event_ticket_counts(priced).collect()}
    day = dt.date(2021, 9, 4)
    assert counts[("Day Rover Ticket", day, "Adult")] == (3, 1)
    assert counts[("Day Rover Ticket", day, "Senior")] == (0, 1)
    assert counts[("Day Rover Ticket", day, "Family Child")] == (2, 0)
    assert counts[("Santa Special", dt.date(2021, 12, 12), "Adult")] == (0, 2)
    types = {(r.day, r.product): r.ticket_types for r in totals.event_ticket_types(priced).collect()}
    assert types[(day, "Day Rover Ticket")] == "Adult, Senior, Child, Family Child"
    assert types[(day, "Weekend Day Rover - Day Ticket")] == "Adult, Dog"
    assert types[(dt.date(2021, 9, 1), "Day Rover Ticket")] == ""


def test_day_and_grand_totals(priced):
    d = {r.day: r for r in totals.day_totals(priced).collect()}[dt.date(2021, 9, 4)]
    assert (d.num_orders, d.total_cost, d.num_tickets) == (4, D("80.50"), 11)
    g = totals.grand_totals(priced).collect()
    assert [(r.total_orders, r.total_value, r.total_tickets) for r in g] == [(8, D("117.50"), 16)]
    grand = {r.ticket_type: r.qty for r in totals.grand_ticket_counts(priced).collect()}
    assert grand == {"Adult": 9, "Senior": 1, "Child": 5, "Dog": 1}


def test_layout_presets(typed):
    from ticketbook.operators import layouts
    dep = layouts.project_layout(typed, "departure")
    assert dep.columns == ["Order", "Booking", "First name", "Last name", "Qty.", "Issued", "Infants", "QR?", "Paid",
                           "Price categories"]
    row = {r["Booking"]: r for r in dep.collect()}["22"]
    assert row["Paid"] == "14.50" and row["Issued"] == "" and row["QR?"] == ""
    day = {r["Booking"]: r for r in layouts.project_layout(typed, "day").collect()}["23"]
    assert day["Train"] == "14:15" and day["Notes"] == ""
    alpha = layouts.project_layout(typed, "alpha", keep=["booking_id"])
    assert alpha.columns[0] == "booking_id" and "Date" in alpha.columns
    assert {r["Booking"]: r["Date"] for r in alpha.collect()}["26"] == "31/08"
