"""A small invented export used by the tests: eight bookings of one export file.

All names, ids and prices are made up for the tests.
"""

import datetime as dt

from pyspark.sql import types as T

HEADER = ["order_id", "booking_id", "product_title", "start_date", "customer_first_name", "customer_last_name",
          "quantity", "product_price", "price_categories", "special_needs"]

ROWS = [
    ("9", "21", "Day Rover Ticket", "Saturday, September 4th, 2021 10:30 AM", "Sam", "young", "3", "£25.00",
     "Adult: 2 (£9.00)\nChild: 1 (£7.00)", None),
    ("10", "22", "Day Rover Ticket", "Saturday, September 4th, 2021 10:30 AM", "Alex", "Young", "2", "&pound;14.50",
     "Senior: 1 (£8.00)\nAdult: 1 (£9.00)", 'Wheelchair, "front" coach'),
    ("10", "23", "Day Rover Ticket", "Saturday, September 4th, 2021 2:15 PM", "Alex", "Young", "3", "£21.00",
     "Adult: 1 (£9.00)\nFamily Child: 2 (£6.00)", None),
    ("11", "24", "Weekend Day Rover - Day Ticket", "Saturday, September 4th, 2021 12:00 PM", "Jo", "adams", "9", "20.00",
     "Dog: 1\nAdult: 1 (£9.00)\nAdult: 1 (£9.00)", None),
    ("12", "25", "Day Rover Ticket", "Wednesday, September 1st, 2021 12:00 AM", "Kit", "Brown", "0", "£0.00", None, None),
    ("13", "26", "Day Rover Ticket", "Tuesday, August 31st, 2021 11:59 PM", "Lee", "Clark", "1", "£7.00",
     "Child: 1 (£7.00)", None),
    ("14", "27", "Santa Special", "Sunday, December 12th, 2021 1:00 PM", "Max", "Davis", "3", "£25.00",
     "Adult: 2 (£15.00)\nChild: 1 (£10.00)", None),
    ("15", "28", "day rover (members)", "Sunday, January 2nd, 2022 10:30 AM", "Pat", "Evans", "1", "£5.00",
     "Adult: 1 (£9.00)", None),
]

EXPORT_ID = 1

ROW_SCHEMA = T.StructType(
    [T.StructField("export_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in HEADER]
    + [T.StructField("customer_email", T.StringType()), T.StructField("booked_at", T.StringType())]
)
FILE_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("cut_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])
MAP = T.MapType(T.StringType(), T.DoubleType())
BOOK_SCHEMA = T.StructType([
    T.StructField("event_key", T.StringType()), T.StructField("event_prices", MAP),
    T.StructField("standard_prices", MAP),
])
BOOK = [
    ("12/12/21 Santa Special", {"Adult": 15.0}, {"Adult": 9.0}),
    ("02/01/22 day rover (members)", {}, {}),
    ("31/08/21 Day Rover Ticket", None, {"Child": 5.0}),
]
CUT = dt.datetime(2021, 8, 1, 12, 0, 0)


def booking_rows(spark, rows=ROWS, export_id=EXPORT_ID):
    data = [(export_id, i + 1, *r, None, None) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, ROW_SCHEMA)


def export_files(spark, files=None):
    files = files or [(EXPORT_ID, "bookings.csv", "upload", CUT, CUT + dt.timedelta(minutes=5))]
    return spark.createDataFrame(files, FILE_SCHEMA)


def price_book(spark, entries=BOOK):
    return spark.createDataFrame(entries, BOOK_SCHEMA)
