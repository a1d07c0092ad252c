"""Departure text such as ``Saturday, June 13th, 2026 2:15 PM`` to typed values.

The export writes departures as English text.  Parsing removes commas and the
ordinal suffix after the day, then requires
``<weekday> <month> <day> <year> <hour>:<minutes> <AM|PM>`` with single spaces.
The weekday must be a real English weekday name but is never checked against
the date.  An impossible date gives null.

Two clocks exist:

* ``clock=12`` (check-in sheets): the hour is 1 to 12 and AM/PM applies;
  12 AM is midnight and 12 PM is noon.
* ``clock=24`` (command-line breakdown): the hour is 0 to 23 and is taken as
  written; the AM/PM marker must be present but changes nothing.

Labels are computed from integer date parts rather than ``date_format`` so the
session time zone can never move a wall-clock time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import bind

# English weekday names, Monday first; and English month names, January first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

#: A well-shaped text with its seven fields, or else the whole text without any.
_SHAPE = r"\A(?:([A-Za-z]++) ([A-Za-z]++) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2}) ([AaPp][Mm])\z|[\s\S]++)"


def _clean(text: Column) -> Column:
    no_suffix = F.regexp_replace(text, r"(?<=[0-9])(st|nd|rd|th)", "")
    return F.replace(no_suffix, F.lit(","), F.lit(""))


def departure_ts(text: Column, clock: int = 12) -> Column:
    """Parse departure text into a ``timestamp_ntz``; null when unreadable.

    One regex pass rewrites a well-shaped text into ``|``-separated fields,
    which ``split`` then reads; text of any other shape gives empty fields and so null.
    """
    if clock not in (12, 24):
        raise ValueError("clock must be 12 or 24")

    def from_fields(fields: Column) -> Column:
        weekday, month_name, day, year, hour, minute, marker = (
            F.try_element_at(fields, F.lit(i)) for i in range(1, 8))
        month = F.array_position(F.array(*[F.lit(m.lower()) for m in MONTHS]), F.lower(month_name))
        hour_n = hour.try_cast("int")
        if clock == 12:
            hour_ok = hour_n.between(1, 12)
            hour24 = F.pmod(hour_n, F.lit(12)) + F.when(F.upper(marker) == "PM", 12).otherwise(0)
        else:
            hour_ok = hour_n.between(0, 23)
            hour24 = hour_n
        valid = F.lower(weekday).isin([w.lower() for w in WEEKDAYS]) & (month > 0) & hour_ok
        built = F.try_make_timestamp_ntz(
            years=year.try_cast("int"), months=month.cast("int"), days=day.try_cast("int"),
            hours=hour24.cast("int"), mins=minute.try_cast("int"), secs=F.lit(0).cast("decimal(8,6)"),
        )
        return F.when(valid, built)

    return bind(F.split(F.regexp_replace(_clean(text), _SHAPE, "$1|$2|$3|$4|$5|$6|$7"), r"\|", 7), from_fields)


def _two(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def _weekday_name(day: Column) -> Column:
    # dayofweek: 1 = Sunday ... 7 = Saturday
    names = F.array(*[F.lit(w) for w in ["Sunday"] + WEEKDAYS[:6]])
    return F.element_at(names, F.dayofweek(day))


def _month_name(day: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month(day))


def day_suffix(dom: Column) -> Column:
    """English ordinal suffix: st for 1, 21, 31; nd for 2, 22; rd for 3, 23; else th."""
    return (
        F.when(dom.isin(1, 21, 31), "st")
        .when(dom.isin(2, 22), "nd")
        .when(dom.isin(3, 23), "rd")
        .otherwise("th")
    )


def train_time(ts: Column) -> Column:
    """``HH:mm`` on a 24-hour clock."""
    return F.concat(_two(F.hour(ts)), F.lit(":"), _two(F.minute(ts)))


def train_date(ts: Column) -> Column:
    """``dd/MM``."""
    d = F.to_date(ts)
    return F.concat(_two(F.dayofmonth(d)), F.lit("/"), _two(F.month(d)))


def short_date(ts: Column) -> Column:
    """``EEE dd/MM`` with an English three-letter weekday, e.g. ``Sat 13/06``."""
    return F.concat(F.substring(_weekday_name(F.to_date(ts)), 1, 3), F.lit(" "), train_date(ts))


def day_key_of(day: Column) -> Column:
    """``dd/MM/yy`` of a date: the day part of price book keys."""
    return F.concat(
        _two(F.dayofmonth(day)), F.lit("/"), _two(F.month(day)), F.lit("/"),
        _two(F.pmod(F.year(day), F.lit(100))),
    )


def heading(ts: Column) -> Column:
    """Section heading such as ``SATURDAY JUNE 13TH``; no time and no year."""
    d = F.to_date(ts)
    dom = F.dayofmonth(d)
    return F.upper(F.concat_ws(" ", _weekday_name(d), _month_name(d), F.concat(dom.cast("string"), day_suffix(dom))))


def weekday_name(ts: Column) -> Column:
    """Full English weekday name of the real date."""
    return _weekday_name(F.to_date(ts))
