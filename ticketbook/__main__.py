"""Run one named job and write its result: ``python -m ticketbook <job> <tables> <out>``.

Works the same under ``spark-submit``; the session comes from the
environment, so cluster settings (and ``spark.checkpoint.dir``) are given
there.  The result is written as Parquet, or as one quoted CSV file for the
sheets with ``--csv``.  Options of a report follow as ``--set``, for example
``--set product="Day Rover" --set earliest=2026-03-01``.

``python -m ticketbook reports <exports> <settings.json> <out>`` makes every report from a folder of
CSV exports and a settings file with the product filter, the first day and the ticket prices.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from . import jobs
from .plans import office
from .plans.reports import DEPARTURE_LABELS
from .sources import sheets

_HELPERS = {"landed", "current", "typed", "priced"}


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _HELPERS
    )


def job_options(job: str, given: list[str]) -> dict[str, str | float | bool]:
    """``name=value`` texts as the job's keyword arguments, numbers or yes and no where its defaults are."""
    known = {name: p.default for name, p in list(inspect.signature(getattr(jobs, job)).parameters.items())[2:]}
    options = dict(text.split("=", 1) if "=" in text else (text, "") for text in given)
    if unknown := sorted(options.keys() - known.keys()):
        raise ValueError(f"{job} has no option {', '.join(unknown)}; it takes: {', '.join(known) or 'none'}")
    read = {float: float, bool: lambda value: value.lower() in ("", "yes", "true", "1")}
    return {name: read.get(type(known[name]), str)(value) for name, value in options.items()}


def display_labels(columns: list[str]) -> dict[str, str]:
    """Printed columns of a sheet with their header labels; keys that only order it are left out."""
    printed = [c for c in columns if c not in ("position", "row_kind", "start_ts", "day")]
    return {c: DEPARTURE_LABELS.get(c, c.replace("_", " ").capitalize()) for c in printed}


def run_reports(argv: list[str]) -> None:
    """Make every report from files and print the folder they are in."""
    parser = argparse.ArgumentParser(prog="python -m ticketbook reports", description="Make every report from booking exports and a settings file.")
    parser.add_argument("exports", help="folder of CSV exports; later file names count as later exports")
    parser.add_argument("settings", help="JSON file with 'product filter', 'hide old orders', 'old order date' and 'ticket prices'")
    parser.add_argument("out", help="folder in which the run makes its own")
    parser.add_argument("--no-headings", action="store_true", help="leave the headings out of the departure sheet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("ticketbook-reports").getOrCreate()
    print(office.reports_from_files(spark, args.exports, args.settings, args.out, headings=not args.no_headings))


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["reports"]:
        return run_reports(argv[1:])
    parser = argparse.ArgumentParser(prog="python -m ticketbook", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding booking_rows, export_files, price_book and price_edits")
    parser.add_argument("out", help="new folder for the result")
    parser.add_argument("--csv", action="store_true", help="write a sheet as one quoted CSV file")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an option of the job")
    args = parser.parse_args(argv)
    options = job_options(args.job, args.set)
    spark = SparkSession.builder.appName(f"ticketbook-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables, **options)
    if args.csv and "position" in result.columns:
        print(sheets.write_sheet_csv(result, args.out, display_labels(result.columns)))
    else:
        result.write.mode("errorifexists").parquet(args.out)
        print(args.out)


if __name__ == "__main__":
    main()
