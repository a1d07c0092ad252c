"""The cell parsers against plain-Python readings of the same rules, on generated messy cells.

All cells are generated for the test; none is real booking data.
"""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ticketbook.functions.departures import MONTHS, WEEKDAYS, departure_ts
from ticketbook.functions.payments import paid_amount
from ticketbook.functions.tickets import tickets_of
from ticketbook.operators import merge, totals
from ticketbook.operators.pricing import price_bookings
from ticketbook.operators.typed import typed_bookings
from ticketbook.sources.exports import landed_rows

from . import golden

WS = " \t\n\x0b\x0c\r"


def ref_departure(text, clock):
    if text is None:
        return None
    s = re.sub(r"(?<=[0-9])(st|nd|rd|th)", "", text).replace(",", "")
    m = re.fullmatch(r"([A-Za-z]+) ([A-Za-z]+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2}) ([AaPp][Mm])", s)
    if not m:
        return None
    wd, mo, d, y, h, mi, ap = m.groups()
    if wd.lower() not in [w.lower() for w in WEEKDAYS] or mo.lower() not in [x.lower() for x in MONTHS]:
        return None
    h = int(h)
    if clock == 12:
        if not 1 <= h <= 12:
            return None
        h = h % 12 + (12 if ap.upper() == "PM" else 0)
    elif not 0 <= h <= 23:
        return None
    try:
        return dt.datetime(int(y), [x.lower() for x in MONTHS].index(mo.lower()) + 1, int(d), h, int(mi))
    except ValueError:
        return None


def ref_paid(text):
    t = ("" if text is None else text.replace("&pound;", "").replace("£", "")).strip(WS)
    return Decimal(t).quantize(Decimal("0.01")) if re.fullmatch(r"[0-9]+(\.[0-9]{1,2})?", t) else None


def ref_tickets(text):
    if text is None or text == "":
        return []
    body = re.sub(r"(\r\n|\r|\n)\Z", "", text)
    out = []
    for line in re.split(r"\r\n|\r|\n", body):
        if ":" not in line:
            return None
        name, rest = line.split(":", 1)
        tokens = [t for t in re.split(f"[{WS}]+", rest.strip(WS))]
        if not tokens or not re.fullmatch(r"[0-9]+", tokens[0]) or int(tokens[0]) > 2**31 - 1:
            return None
        price = Decimal("0.00")
        if len(tokens) > 1:
            p = tokens[1]
            if p.startswith("(") and p.endswith(")") and len(p) >= 2:
                p = p[1:-1]
            p = re.sub(r"^(£|&pound;)", "", p)
            if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", p):
                return None
            price = Decimal(p).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        out.append((name, int(tokens[0]), price))
    return out


def gen_date(rnd):
    wd = rnd.choice(WEEKDAYS + ["Sat", "Funday"])
    mo = rnd.choice(MONTHS + ["Sept"])
    case = rnd.choice([str, str.lower, str.upper])
    day = rnd.choice([1, 2, 3, 4, 11, 12, 13, 21, 22, 23, 29, 30, 31, 0, 32])
    suffix = rnd.choice(["st", "nd", "rd", "th", "", "TH"])
    year = rnd.choice([2021, 2024, 2025, 2026, 2027])
    hour = rnd.choice([0, 1, 9, 10, 11, 12, 13, 14, 23, 24])
    hour_text = rnd.choice([str(hour), f"{hour:02d}"])
    minute = rnd.choice(["00", "15", "59", "60", "5"])
    marker = rnd.choice(["AM", "PM", "am", "pm", "", "XM"])
    sep = rnd.choice([", ", ",  ", " "])
    text = f"{case(wd)}{sep}{case(mo)} {day}{suffix}, {year} {hour_text}:{minute} {marker}".rstrip()
    return rnd.choice([text, text, text, "TBC", None, text + "\n", " " + text])


def gen_price(rnd):
    amount = rnd.choice(["25.00", "14.5", "7", "0.00", "1,200.00", "12.345", "nan", "inf", "", ".5", "9."])
    return rnd.choice([None, amount, "£" + amount, "&pound;" + amount, "£ " + amount, amount + " GBP", "\t" + amount + "\n"])


def gen_line(rnd):
    name = rnd.choice(["Adult", "Senior", "Child", "Family Child", "Dog", " Adult", "adult", "", "Bicycle"])
    qty = rnd.choice(["0", "1", "2", "30", "-1", "two", "", "2147483648", "007"])
    price = rnd.choice(["", "(£9.00)", "(&pound;9.00)", "(9.00)", "9.50", "£7", "(£x)", "((9.00))", "(9.00", "9.005",
                        "(£9.00) extra words"])
    colon = rnd.choice([":", ":", ":", ""])
    gap = rnd.choice([" ", "\t", "  ", ""])
    return f"{name}{colon}{gap}{qty} {price}".rstrip(" ") if rnd.random() > 0.05 else ""


def gen_tickets(rnd):
    if rnd.random() < 0.08:
        return rnd.choice([None, "", "\n"])
    lines = [gen_line(rnd) for _ in range(rnd.randint(1, 4))]
    sep = rnd.choice(["\n", "\r\n", "\r"])
    return sep.join(lines) + rnd.choice(["", "", sep])


def test_parsers_match_plain_python(spark):
    rnd = random.Random(20270110)
    rows = [(gen_date(rnd), gen_price(rnd), gen_tickets(rnd)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "d string, p string, t string").select(
        "d", "p", "t", departure_ts(F.col("d"), 12).alias("d12"), departure_ts(F.col("d"), 24).alias("d24"),
        paid_amount(F.col("p")).alias("paid"), tickets_of(F.col("t")).alias("tickets"))
    for r in df.collect():
        assert r.d12 == ref_departure(r.d, 12), r.d
        assert r.d24 == ref_departure(r.d, 24), r.d
        assert r.paid == ref_paid(r.p), r.p
        got = None if r.tickets is None else [tuple(x) for x in r.tickets]
        assert got == ref_tickets(r.t), r.t


def test_repartitioning_changes_nothing(spark):
    book = golden.price_book(spark)

    def event_totals_with(partitions):
        rows = golden.booking_rows(spark).repartition(partitions)
        typed = typed_bookings(merge.current_bookings(landed_rows(rows, golden.export_files(spark))))
        return sorted(tuple(r) for r in totals.event_totals(price_bookings(typed, book)).collect())

    assert event_totals_with(1) == event_totals_with(7)
