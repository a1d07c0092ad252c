"""Landed booking exports.

Exports land as two tables: ``export_files`` (one row per landed file, with
its name, source, cut time and landing time) and ``booking_rows`` (one row per
data line of a file, every cell as raw text).  Raw CSV exports, as the ticket
office downloads them, are read by ``read_export_csv`` into the same shape.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.numbering import broadcast_if_small
from .commits import ask_all, file_system

# The export's text columns, in the table's names, each with its CSV header.
RAW_COLUMNS = [
    ("order_id", "Order ID"),
    ("booking_id", "Booking ID"),
    ("product_title", "Product title"),
    ("start_date", "Start date"),
    ("customer_first_name", "Customer first name"),
    ("customer_last_name", "Customer last name"),
    ("quantity", "Quantity"),
    ("product_price", "Product price"),
    ("price_categories", "Price categories"),
    ("special_needs", "Special Needs"),
    ("customer_email", "Customer email"),
    ("booked_at", "Created"),
]
TEXT_COLUMNS = [name for name, _ in RAW_COLUMNS]
# Columns every report reads; an export without one of them cannot be used.
REQUIRED_COLUMNS = [
    "order_id", "booking_id", "product_title", "start_date", "customer_first_name",
    "customer_last_name", "quantity", "product_price", "price_categories",
]
# Text columns other than booking_id, in export order: the columns a booking's
# versions are compared on.
VERSIONED_COLUMNS = [c for c in TEXT_COLUMNS if c != "booking_id"]

FILE_KEY = ["cut_at", "export_id", "line_no"]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def check_columns(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"export is missing required columns: {', '.join(missing)}")


def landed_rows(booking_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """Booking rows with their export's provenance; rows of unknown exports are dropped.

    Returns ``export_id, line_no, source_file, cut_at, landed_at`` and the raw
    text columns, untouched.  Absent optional columns are added as null.
    """
    check_columns(booking_rows)
    cols = [F.col(c) if c in booking_rows.columns else F.lit(None).cast("string").alias(c) for c in TEXT_COLUMNS]
    rows = booking_rows.select("export_id", "line_no", *cols)
    files = broadcast_if_small(
        export_files.select("export_id", F.col("file_name").alias("source_file"), "cut_at", "landed_at")
    )
    return rows.join(files, "export_id")


# The headers that an export must have exactly once.
REQUIRED_HEADERS = [header for _, header in RAW_COLUMNS[:10]]
# Bytes read of a file to find its header record; more only if the record is longer.
HEADER_BYTES = 4 * 1024


def csv_files(spark: SparkSession, paths: list[str] | str) -> list[str]:
    """The files that ``paths`` name, those inside folders in the order of their names; hidden files are left out."""
    def inside(folder: str) -> list[tuple[str, bool]]:
        target, fs = file_system(spark, folder)
        found = [(status.getPath(), status.isDirectory()) for status in fs.listStatus(target)]
        return [(path.toString(), is_folder) for path, is_folder in found if not path.getName().startswith(("_", "."))]

    found = []
    for path in [paths] if isinstance(paths, str) else paths:
        target, fs = file_system(spark, path)
        if not fs.getFileStatus(target).isDirectory():
            found.append(path)
            continue
        files, folders = [], [path]
        while folders:
            listed = [entry for entries in ask_all(inside, folders) for entry in entries]
            files += [name for name, is_folder in listed if not is_folder]
            folders = [name for name, is_folder in listed if is_folder]
        found += sorted(files)
    return found


def csv_header(spark: SparkSession, path: str) -> tuple[str, ...] | None:
    """A file's header record; None if it has no record.  Only the start of the file is read."""
    target, fs = file_system(spark, path)
    size = HEADER_BYTES
    while True:
        stream = fs.open(target)
        data = bytes(stream.readNBytes(size))
        stream.close()
        records = (record for record in csv.reader(io.StringIO(data.decode("utf-8", "replace").removeprefix("\ufeff"), newline="")) if any(record))
        header = next(records, None)
        # The record is whole if another one follows or the file ends.
        if len(data) < size or next(records, None):
            return header and tuple(name.strip() for name in header)
        size *= 4


def wrong_headers(header: tuple[str, ...], required: list[str] = REQUIRED_HEADERS) -> list[str]:
    """The required headers that a file lacks or repeats."""
    return [name for name in required if header.count(name) != 1]


def line_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each record's place in its file, from 1, given the files' names; a task reads its files one after the other."""
    last, line = None, 0
    for names in batches:
        # Names repeat for as long as a file lasts, so only its last record is looked at.
        runs, start, numbers = pc.run_end_encode(names), 0, []
        for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
            first = line + 1 if name == last else 1
            last, line = name, first + end - start - 1
            numbers.append(np.arange(first, line + 1, dtype="int32"))
            start = end
        yield pa.array(np.concatenate(numbers) if numbers else [], pa.int32())


def csv_rows(spark: SparkSession, headers: dict[str, tuple[str, ...]], decode: str = "drop") -> DataFrame:
    """Data records of CSV exports: ``source_file``, ``line_no`` from 1 and the text columns; an empty cell is null.

    ``headers`` gives each file's header.  Files with the same one are read in one scan, which parses only the columns
    that bookings have.  Multi-line CSV files cannot be split, so each file is one task and parallelism comes from
    many files.  Bytes that are not UTF-8 are dropped (``decode='drop'``) or fail the read (``decode='strict'``).
    """
    if decode not in ("drop", "strict"):
        raise ValueError("decode must be 'drop' or 'strict'")

    def cell(header: tuple[str, ...], name: str, label: str) -> Column:
        text = F.col(f"c{header.index(label)}") if label in header else F.lit(None).cast("string")
        # Cells decoded from invalid UTF-8 carry U+FFFD; the export never means it.
        if decode == "drop":
            text = F.replace(text, F.lit("\ufffd"), F.lit(""))
        else:
            text = F.when(text.contains("\ufffd"), F.raise_error(F.lit(f"undecodable bytes in column {name}"))).otherwise(text)
        return F.nullif(text, F.lit("")).alias(name)

    paths: dict[tuple[str, ...], list[str]] = {}
    for path, header in headers.items():
        # Spark takes paths as patterns, so the characters that mean something in them are escaped.
        paths.setdefault(header, []).append(re.sub(r"([][{}*?\\])", r"\\\1", path))
    scans = [
        spark.read.schema(", ".join(f"c{k} string" for k in range(len(header)))).option("header", True).option("multiLine", True)
        .option("escape", '"').option("mode", "PERMISSIVE").csv(files)
        .select(F.col("_metadata.file_path").alias("source_file"), *[cell(header, *column) for column in RAW_COLUMNS])
        for header, files in paths.items()
    ]
    if not scans:
        return spark.createDataFrame([], "source_file string, line_no int, " + ", ".join(f"{c} string" for c in TEXT_COLUMNS))
    # Only the files' names go to Python, not the cells.  The numbers depend on the order of records, so no filter may go before them.
    number = F.arrow_udf(line_numbers, "int").asNondeterministic()
    return reduce(DataFrame.unionAll, scans).select("source_file", number("source_file").alias("line_no"), *TEXT_COLUMNS)


def read_export_csv(spark: SparkSession, paths: list[str] | str, export_id_from_path: bool = True,
                    decode: str = "drop") -> DataFrame:
    """Read raw CSV exports (header row, ``"`` quoting, multi-line cells) as booking rows.

    Columns are found by each file's own header, so their order is free, may differ between files,
    and extra columns are ignored.  Every cell stays text.  ``line_no`` is the data line within its
    file, and ``source_file`` names the file.  A file without one of the columns that reports read
    is an error; an empty one adds no rows.
    """
    labels = [label for name, label in RAW_COLUMNS if name in REQUIRED_COLUMNS]
    files = csv_files(spark, paths)
    headers = dict(zip(files, ask_all(lambda path: csv_header(spark, path), files), strict=True))
    for path, header in headers.items():
        if header and (wrong := wrong_headers(header, labels)):
            raise ValueError(f"export lacks or repeats {', '.join(wrong)}: {path}")
    rows = csv_rows(spark, {path: header for path, header in headers.items() if header}, decode).select("source_file", *TEXT_COLUMNS, "line_no")
    return rows.withColumn("export_id", F.xxhash64("source_file")) if export_id_from_path else rows
