"""Round trips through the sources and sinks, each in a fresh temporary folder."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F
from ticketbook.sources import price_book as book
from ticketbook.sources import snapshot
from ticketbook.sources.exports import read_export_csv

from . import golden


def fresh_dir():
    return tempfile.mkdtemp(prefix="ticketbook-test-")


# An invented export, with a quoted multi-line cell, a doubled quote, an extra
# column the reports never read and columns in a different order.
CSV_TEXT = (
    'Booking ID,Order ID,Product title,Start date,Customer first name,Customer last name,Quantity,'
    'Product price,Price categories,Special Needs,Extra\r\n'
    '21,9,Day Rover Ticket,"Saturday, September 4th, 2021 10:30 AM",Sam,young,3,£25.00,"Adult: 2 (£9.00)\n'
    'Child: 1 (£7.00)",,x\r\n'
    '22,10,Day Rover Ticket,"Saturday, September 4th, 2021 10:30 AM",Alex,Young,2,&pound;14.50,Senior: 1 (£8.00),'
    '"Wheelchair, ""front"" coach",y\r\n'
)


def test_read_export_csv(spark):
    folder = fresh_dir()
    with open(os.path.join(folder, "bookings.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(CSV_TEXT)
    rows = {r.booking_id: r for r in read_export_csv(spark, folder).collect()}
    assert set(rows) == {"21", "22"}
    assert rows["21"].price_categories == "Adult: 2 (£9.00)\nChild: 1 (£7.00)"
    assert rows["22"].special_needs == 'Wheelchair, "front" coach'
    assert rows["21"].order_id == "9" and rows["22"].line_no == 2 and rows["21"].line_no == 1
    assert rows["21"].customer_email is None


def test_read_export_csv_decoding(spark):
    import pytest
    folder = fresh_dir()
    header = "Order ID,Booking ID,Product title,Start date,Customer first name,Customer last name,Quantity,Product price,Price categories\n"
    # An invented row whose last name holds a byte that is not UTF-8.
    with open(os.path.join(folder, "bad.csv"), "wb") as f:
        f.write(header.encode() + b"1,2,Day Rover Ticket,x,Al,Yo\xffung,1,1.00,Adult: 1\n")
    assert [r.customer_last_name for r in read_export_csv(spark, folder).collect()] == ["Young"]
    with pytest.raises(Exception):
        read_export_csv(spark, folder, decode="strict").collect()


def test_read_price_book_json(spark):
    folder = fresh_dir()
    settings = {
        "product filter": "", "CSV URL": "", "hide old orders": False, "old order date": "2021-09-01",
        "ticket prices": {
            "12/12/21 Santa Special": {"event": {"Adult": 15.0}, "standard": {"Adult": 9.0}},
            "02/01/22 day rover (members)": {"event": {}, "standard": {}},
            "31/08/21 Day Rover Ticket": {"standard": {"Child": 5.0}},
        },
    }
    path = os.path.join(folder, "config.json")
    with open(path, "w") as f:
        json.dump(settings, f)
    loaded = {r.event_key: r for r in book.read_price_book_json(spark, path).collect()}
    assert loaded["12/12/21 Santa Special"].event_prices == {"Adult": 15.0}
    assert loaded["02/01/22 day rover (members)"].event_prices == {}
    assert loaded["31/08/21 Day Rover Ticket"].event_prices is None
    long = {(r.event_key, r.list_name): r.state for r in book.load_price_book(book.read_price_book_json(spark, path)).collect()}
    assert long[("31/08/21 Day Rover Ticket", "event")] == "absent"
    assert long[("02/01/22 day rover (members)", "event")] == "empty"
    assert long[("12/12/21 Santa Special", "event")] == "listed"


def test_snapshot_replaces_and_ignores_empty(spark):
    folder = fresh_dir() + "/snapshot"
    rows = golden.booking_rows(spark)
    first = dt.datetime(2021, 8, 1, 12, 0)
    assert snapshot.ingest_snapshot(spark, rows, folder, "a.csv", first, 1)
    assert snapshot.read_snapshot(spark, folder).count() == 8
    again = snapshot.ingest_snapshot(spark, rows, folder, "a.csv", first, 1)
    assert not again and snapshot.read_snapshot(spark, folder).count() == 8
    empty = rows.filter(F.lit(False))
    assert not snapshot.ingest_snapshot(spark, empty, folder, "b.csv", first + dt.timedelta(days=1), 2)
    two = rows.limit(2)
    assert snapshot.ingest_snapshot(spark, two, folder, "c.csv", first + dt.timedelta(days=2), 3)
    current = snapshot.read_snapshot(spark, folder).collect()
    assert len(current) == 2 and {r.source_file for r in current} == {"c.csv"} and {r.export_id for r in current} == {3}


def test_batches_are_read_once(spark):
    from ticketbook.streaming import sinks
    folder = fresh_dir() + "/log"
    first = spark.createDataFrame([(1, "a")], "n int, v string")
    sinks.write_batch_once(first, folder, 0)
    sinks.write_batch_once(first, folder, 0)  # a replay of a committed batch writes nothing
    # An attempt whose files were published without a commit marker is never read.
    os.makedirs(f"{folder}/batch_id=1/attempt=0-half")
    first.write.parquet(f"{folder}/batch_id=1/attempt=0-half/data")
    sinks.write_batch_once(spark.createDataFrame([(2, "b")], "n int, v string"), folder, 1)
    rows = sorted((r.batch_id, r.n) for r in sinks.read_batches(spark, folder).collect())
    assert rows == [(0, 1), (1, 2)]


def write_text(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_wide_files_with_odd_names_and_cells(spark):
    from ticketbook.sources.exports import REQUIRED_HEADERS, csv_files
    folder = fresh_dir()
    # Invented exports: the e-mail address is column 100, a header cell spans two lines, and one file has blank lines.
    extra = [f"Extra {k}" for k in range(89)]
    write_text(f"{folder}/b [1] {{old}}.csv", ",".join([*REQUIRED_HEADERS, *extra, "Customer email"]) + "\n" + ",".join(["x"] * 99 + ["late@example.org"]) + "\n")
    write_text(f"{folder}/a (2) é%20.csv", "\ufeff" + ",".join(['"Two\nlines"', *REQUIRED_HEADERS]) + '\n\n"a\nb",1,2,3,4,5,6,7,8,9,"say ""hi"""\n\nz,11,12,13,14,15,16,17,18,19,\n')
    write_text(f"{folder}/_hidden.csv", "not an export")
    assert [path.rsplit("/", 1)[1][0] for path in csv_files(spark, folder)] == ["a", "b"]
    rows = {(r.order_id, r.line_no): r for r in read_export_csv(spark, folder).collect()}
    assert set(rows) == {("1", 1), ("11", 2), ("x", 1)}
    assert rows["x", 1].customer_email == "late@example.org" and rows["1", 1].special_needs == 'say "hi"' and rows["11", 2].special_needs is None


def test_merge_by_hand(spark):
    from ticketbook.operators.merge import current_bookings
    from ticketbook.sources.exports import TEXT_COLUMNS
    # (export, cut day, line, booking, price): an older late export, equal cut times, a repeat inside one export.
    versions = [(1, 10, 1, "a", "5"), (2, 5, 1, "a", "9"), (3, 10, 1, "a", "6"), (3, 10, 2, "b", "1"), (3, 10, 4, "b", "2"), (4, 1, 1, "c", "3")]
    rows = [(e, line, dt.datetime(2026, 1, day), *[{"booking_id": b, "product_price": price}.get(c, "x") for c in TEXT_COLUMNS])
            for e, day, line, b, price in versions]
    schema = "export_id bigint, line_no int, cut_at timestamp, " + ", ".join(f"{c} string" for c in TEXT_COLUMNS)
    for order in (rows, rows[::-1]):
        got = current_bookings(spark.createDataFrame(order, schema)).collect()
        assert {(r.booking_id, r.product_price, r.export_id, r.versions) for r in got} == {("a", "6", 3, 3), ("b", "2", 3, 2), ("c", "3", 4, 1)}


def test_prices_that_do_not_fit_count_as_none(spark):
    from ticketbook.operators.pricing import to_pence
    frame = spark.createDataFrame([({"Adult": 99999999999.0, "Child": 7.0},)], "p map<string,double>")
    assert {k: v and float(v) for k, v in frame.select(to_pence(F.col("p")).alias("p")).first().p.items()} == {"Adult": None, "Child": 7.0}


def test_lines_are_numbered_without_sending_cells_to_python(spark):
    import pyarrow as pa
    from ticketbook.sources.exports import line_numbers
    # Invented file names: one file goes on in the next batch, and one batch is empty.
    batches = [["a", "a", "b"], [], ["b", "c", "c"], ["c"]]
    assert [made.to_pylist() for made in line_numbers(pa.array(names, "string") for names in batches)] == [[1, 2, 1], [], [2, 1, 2], [3]]
    folder = fresh_dir()
    write_text(f"{folder}/a.csv", CSV_TEXT)
    rows = read_export_csv(spark, folder)
    assert [r.line_no for r in rows.where("booking_id = '22'").collect()] == [2]  # numbered before the filter
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    sent = next(line for line in plan.splitlines() if "ArrowEvalPython" in line).split("line_numbers(")[1].split(")")[0]
    assert "MapInArrow" not in plan and "," not in sent  # one column: the file's name
