"""Edge cases of the cell parsers, on invented cell values."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ticketbook.functions import departures as dep
from ticketbook.functions.payments import paid_amount, paid_text
from ticketbook.functions.products import short_product
from ticketbook.functions.tickets import tickets_of, ticket_mix


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x string")


DATES = [
    ("Saturday, June 13th, 2026 2:15 PM", dt.datetime(2026, 6, 13, 14, 15), dt.datetime(2026, 6, 13, 2, 15)),
    ("saturday, june 13th, 2026 2:15 pm", dt.datetime(2026, 6, 13, 14, 15), dt.datetime(2026, 6, 13, 2, 15)),
    ("Monday, June 13th, 2026 2:15 PM", dt.datetime(2026, 6, 13, 14, 15), dt.datetime(2026, 6, 13, 2, 15)),
    ("Saturday, June 13th, 2026 14:45 PM", None, dt.datetime(2026, 6, 13, 14, 45)),
    ("Saturday, February 30th, 2026 2:15 PM", None, None),
    ("TBC", None, None),
    (None, None, None),
    ("Saturday, June 13th, 2026 02:15 PM", dt.datetime(2026, 6, 13, 14, 15), dt.datetime(2026, 6, 13, 2, 15)),
    ("Wednesday, September 1st, 2021 12:00 AM", dt.datetime(2021, 9, 1, 0, 0), dt.datetime(2021, 9, 1, 12, 0)),
    ("Sunday, December 12th, 2021 12:30 PM", dt.datetime(2021, 12, 12, 12, 30), dt.datetime(2021, 12, 12, 12, 30)),
    ("Saturday,  June 13th, 2026 2:15 PM", None, None),
    ("Sat, June 13th, 2026 2:15 PM", None, None),
    ("Saturday, June 13th, 2026 0:15 AM", None, dt.datetime(2026, 6, 13, 0, 15)),
    ("Saturday, June 13th, 2026 2:15", None, None),
    ("Saturday, June 13th, 2026 2:15 PM\n", None, None),
    ("Tuesday, August 31st, 2021 11:59 PM", dt.datetime(2021, 8, 31, 23, 59), dt.datetime(2021, 8, 31, 11, 59)),
]


@pytest.mark.parametrize("clock,index", [(12, 1), (24, 2)])
def test_departures(spark, clock, index):
    df = one_column(spark, [d[0] for d in DATES]).select("x", dep.departure_ts(F.col("x"), clock).alias("ts"))
    got = {r.x: r.ts for r in df.collect()}
    for case in DATES:
        assert got[case[0]] == case[index], case


def test_labels(spark):
    stamps = [dt.datetime(2026, 6, d, 14, 15) for d in (1, 2, 3, 4, 11, 12, 13, 21, 22, 23, 30)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz")
    rows = df.select(dep.heading(F.col("ts")).alias("h"), dep.train_time(F.col("ts")).alias("t"),
                     dep.short_date(F.col("ts")).alias("s"), dep.day_key_of(F.to_date("ts")).alias("k")).collect()
    assert [r.h.split()[-1] for r in rows] == ["1ST", "2ND", "3RD", "4TH", "11TH", "12TH", "13TH", "21ST", "22ND", "23RD", "30TH"]
    assert rows[5].h == "FRIDAY JUNE 12TH"
    assert rows[6].h == "SATURDAY JUNE 13TH" and rows[6].t == "14:15" and rows[6].s == "Sat 13/06" and rows[6].k == "13/06/26"


PRICES = [
    ("£25.00", "25.00", D("25.00")), ("&pound;14.50", "14.50", D("14.50")), ("20.00", "20.00", D("20.00")),
    ("£ 12.00", " 12.00", D("12.00")), ("12.00 GBP", "12.00 GBP", None), ("£1,200.00", "1,200.00", None),
    ("TBC", "TBC", None), (None, "", None), ("nan", "nan", None), ("inf", "inf", None), ("5", "5", D("5.00")),
    ("5.5", "5.5", D("5.50")), ("5.555", "5.555", None), ("", "", None),
]


def test_payments(spark):
    df = one_column(spark, [p[0] for p in PRICES]).select("x", paid_text(F.col("x")).alias("t"), paid_amount(F.col("x")).alias("p"))
    got = {r.x: (r.t, r.p) for r in df.collect()}
    for raw, text, amount in PRICES:
        assert got[raw] == (text, amount), raw


LINES = [
    ("Adult: 2 (£9.00)\nChild: 1 (£7.00)", [("Adult", 2, D("9.00")), ("Child", 1, D("7.00"))]),
    ("Dog: 1", [("Dog", 1, D("0.00"))]),
    ("Adult: 2 (&pound;9.00)", [("Adult", 2, D("9.00"))]),
    ("Adult: 2 (9.00)", [("Adult", 2, D("9.00"))]),
    ("Adult: 2 9.50", [("Adult", 2, D("9.50"))]),
    ("adult: 2 (£9.00)", [("adult", 2, D("9.00"))]),
    ("Adult: 0 (£9.00)", [("Adult", 0, D("9.00"))]),
    ("Adult: 2 (£9.00)\n", [("Adult", 2, D("9.00"))]),
    ("Adult: 2 (£9.00)\r\nChild: 1", [("Adult", 2, D("9.00")), ("Child", 1, D("0.00"))]),
    ("Adult: 2 (£9.00)\rChild: 1", [("Adult", 2, D("9.00")), ("Child", 1, D("0.00"))]),
    ("Adult:", None), ("Adult 2", None), ("Adult: 2\n\nChild: 1", None), ("Adult: two", None),
    ("Adult: 2 (£x)", None), ("Adult: 2 (£9.00)\n\n", None), ("\n", None), ("Adult: -1", None),
    ("", []), (None, []),
    (" Adult: 2", [(" Adult", 2, D("0.00"))]),
    ("Adult: 2 (£9.00) extra words", [("Adult", 2, D("9.00"))]),
    ("Family Child: 2 (£6.00)", [("Family Child", 2, D("6.00"))]),
    ("Adult:\t3\t(£9.00)", [("Adult", 3, D("9.00"))]),
]


def test_ticket_lines(spark):
    df = one_column(spark, [c for c, _ in LINES]).select("x", tickets_of(F.col("x")).alias("t"))
    got = {r.x: (None if r.t is None else [tuple(e) for e in r.t]) for r in df.collect()}
    for raw, expected in LINES:
        assert got[raw] == expected, raw


def test_ticket_mix_and_short_products(spark):
    df = one_column(spark, ["Dog: 1\nAdult: 1\nAdult: 1", "Family Child: 2", ""]).select(
        "x", ticket_mix(tickets_of(F.col("x"))).alias("m"))
    assert {r.x: r.m for r in df.collect()} == {"Dog: 1\nAdult: 1\nAdult: 1": "D:1, A:1, A:1", "Family Child: 2": "F:2", "": ""}
    titles = one_column(spark, ["Weekend Day Rover - Day Ticket", "Day Rover Ticket", " Day  Rover Ticket\t", None]).select(
        "x", short_product(F.col("x")).alias("s"))
    assert {r.x: r.s for r in titles.collect()} == {
        "Weekend Day Rover - Day Ticket": "w/e Day Rover", "Day Rover Ticket": "Day Rover",
        " Day  Rover Ticket\t": "Day  Rover", None: ""}


def test_departures_ignore_the_session_time_zone(spark):
    # 01:30 on 2021-03-28 does not exist in London (clocks go forward); a
    # departure is a wall-clock time, so it must still read as written.
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        df = one_column(spark, ["Sunday, March 28th, 2021 1:30 AM"]).select(dep.departure_ts(F.col("x")).alias("ts"))
        row = df.select("ts", dep.train_time(F.col("ts")).alias("t"), dep.heading(F.col("ts")).alias("h")).collect()[0]
        assert row.ts == dt.datetime(2021, 3, 28, 1, 30)
        assert row.t == "01:30" and row.h == "SUNDAY MARCH 28TH"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
