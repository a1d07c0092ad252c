"""Named jobs: each takes a Spark session and the folder holding the tables.

The folder holds ``booking_rows``, ``export_files``, ``price_book`` and
``price_edits`` as Parquet.  Each job reads what it needs, composes the
operators and returns a DataFrame; nothing is collected to the driver.

Every report starts from the same chain: landed rows are merged into one
current row per booking (``current``), typed (``typed``) and priced
(``priced``).  Catalyst prunes the columns each job does not use.  Jobs that need no more than
bookings and prices also take the folder of a store that ``plans.refresh`` keeps, and then merge nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import departures as dep
from .functions.payments import paid_text
from .functions.products import short_product
from .functions.tickets import ticket_mix as mix_of
from .functions.tickets import tickets_of
from .operators import filters, layouts, merge, ordering, pricing, quality, totals
from .operators import typed as typing_ops
from .operators.numbering import ensure_checkpoint_dir, number_rows
from .operators.stored import shared_folder, stored
from .plans import customers, forecast, insights, month_end, price_impact, refresh, repair, reports, search
from .sources import price_book as book
from .sources import sheets, snapshot
from .sources.commits import latest_commit
from .sources.exports import FILE_KEY, TEXT_COLUMNS, landed_rows, read_table


# -- shared inputs -----------------------------------------------------------

def landed(spark: SparkSession, base: str) -> DataFrame:
    return landed_rows(read_table(spark, base, "booking_rows"), read_table(spark, base, "export_files"))


# Text columns a priced booking needs: no notes, contact address or creation time.
PRICING_TEXT = ["order_id", "product_title", "start_date", "customer_first_name", "customer_last_name", "quantity",
                "product_price", "price_categories"]
# Text columns the sheets show.
SHEET_TEXT = PRICING_TEXT + ["special_needs"]


def _is_store(spark: SparkSession, base: str) -> bool:
    return latest_commit(spark, base).number > 0


def current(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return refresh.read_current(spark, base) if _is_store(spark, base) else merge.current_bookings(landed(spark, base), columns)


def typed(spark: SparkSession, base: str, columns: list[str] | None = SHEET_TEXT) -> DataFrame:
    return refresh.read_typed(spark, base) if _is_store(spark, base) else typing_ops.typed_bookings(current(spark, base, columns))


def _written(spark: SparkSession, base: str, columns: list[str] | None = SHEET_TEXT, product: str = "", earliest: str | None = None,
             amounts: bool = True) -> DataFrame:
    """Typed bookings that a sheet keeps, written once.

    A sort reads its input twice, first to find its ranges; the bookings would otherwise be merged and parsed for each.
    """
    if _is_store(spark, base):
        return refresh.read_typed(spark, base)
    bookings = typing_ops.typed_bookings(current(spark, base, columns), amounts=amounts)
    return stored(filters.filter_from_date(filters.filter_product(bookings, product), earliest))


def _prices(spark: SparkSession, base: str) -> DataFrame:
    return refresh.read_price_book(spark, base) if _is_store(spark, base) else read_table(spark, base, "price_book")


def priced(spark: SparkSession, base: str) -> DataFrame:
    return pricing.price_bookings(typed(spark, base, PRICING_TEXT), _prices(spark, base))


def _current_lines(spark: SparkSession, base: str) -> DataFrame:
    """Ticket lines of current bookings whose lines are all valid, numbered from 1."""
    cur = current(spark, base, ["price_categories"]).select("booking_id", tickets_of(F.col("price_categories")).alias("tickets"))
    return cur.filter(F.col("tickets").isNotNull()).select("booking_id", F.posexplode("tickets").alias("_pos", "_t"))


# -- exports and merge ---------------------------------------------------------

def read_bookings(spark: SparkSession, base: str) -> DataFrame:
    """All landed export rows with provenance and their rank in file order."""
    rows = landed(spark, base)
    if rows.isEmpty():
        raise ValueError("no booking rows have landed")
    text = [F.replace(F.coalesce(F.col(c), F.lit("")), F.lit("\ufffd"), F.lit("")).alias(c) for c in TEXT_COLUMNS]
    cleaned = rows.select("export_id", "line_no", "source_file", "cut_at", "landed_at", *text)
    ranked = number_rows(cleaned, [F.col(c) for c in FILE_KEY], "file_rank")
    text_order = ["booking_id"] + [c for c in TEXT_COLUMNS if c != "booking_id"]
    return ranked.select("export_id", "line_no", "source_file", "cut_at", "landed_at", "file_rank", *text_order)


def current_bookings(spark: SparkSession, base: str) -> DataFrame:
    """One current row per booking id: the version from the newest export wins."""
    return current(spark, base).select(*merge.CURRENT_COLUMNS)


def typed_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Typed current bookings with their rank in file order."""
    ranked = number_rows(_written(spark, base), [F.col("file_key")], "rank")
    return ranked.select(*typing_ops.TYPED_COLUMNS, "rank")


def invalid_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Unreadable date, price and ticket-line cells of current bookings."""
    return typing_ops.invalid_bookings(current(spark, base, ["start_date", "product_price", "price_categories"]))


def export_file_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct and new bookings, unreadable rows and landing delay per export."""
    return quality.export_file_summary(read_table(spark, base, "export_files"), landed(spark, base))


def booking_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Column changes between consecutive versions of each booking."""
    return merge.booking_change_log(landed(spark, base))


def duplicate_booking_rows(spark: SparkSession, base: str) -> DataFrame:
    """Booking ids repeated on several lines of one export."""
    return merge.duplicate_booking_rows(read_table(spark, base, "booking_rows"))


def ingest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the latest non-empty landed export: the working snapshot."""
    return snapshot.snapshot_rows(read_table(spark, base, "export_files"), read_table(spark, base, "booking_rows"))


def snapshot_history(spark: SparkSession, base: str) -> DataFrame:
    """Every replacement of the working snapshot, in landing order."""
    return snapshot.snapshot_history(read_table(spark, base, "export_files"), read_table(spark, base, "booking_rows"))


# -- parsing -------------------------------------------------------------------

def ticket_lines(spark: SparkSession, base: str) -> DataFrame:
    """One row per ticket line of each current booking whose lines are all valid."""
    return _current_lines(spark, base).select(
        "booking_id", (F.col("_pos") + 1).cast("int").alias("line_no"), "_t.ticket_type", "_t.qty", "_t.line_price")


def normalize_departures(spark: SparkSession, base: str) -> DataFrame:
    """Departure text of every current booking parsed on the 12-hour clock."""
    return typing_ops.departures(current(spark, base, ["start_date"]), 12)


def normalize_departures_24h(spark: SparkSession, base: str) -> DataFrame:
    """Departure text parsed with the hour as written, AM/PM ignored."""
    return typing_ops.departures(current(spark, base, ["start_date"]), 24)


def normalize_payments(spark: SparkSession, base: str) -> DataFrame:
    """Displayed and exact paid amount of every current booking."""
    return typing_ops.payments(current(spark, base, ["product_price"]))


def shorten_products(spark: SparkSession, base: str) -> DataFrame:
    """Short product label of every current booking."""
    return current(spark, base, ["product_title"]).select(
        "booking_id", "product_title", short_product(F.col("product_title")).alias("product_short"))


def ticket_mix(spark: SparkSession, base: str) -> DataFrame:
    """Compact ticket code such as ``A:2, C:1`` per current booking with valid lines."""
    cur = current(spark, base, ["price_categories"]).select("booking_id", tickets_of(F.col("price_categories")).alias("tickets"))
    return cur.filter(F.col("tickets").isNotNull()).select("booking_id", mix_of(F.col("tickets")).alias("ticket_mix"))


def departure_labels(spark: SparkSession, base: str) -> DataFrame:
    """Train time, short dates, day key and heading of every typed booking."""
    ts = F.col("start_ts")
    return typed(spark, base, ["start_date"]).select(
        "booking_id", "start_ts", dep.train_time(ts).alias("train_time"), dep.train_date(ts).alias("train_date"),
        dep.short_date(ts).alias("short_date"), dep.day_key_of(F.col("day")).alias("day_key"),
        dep.heading(ts).alias("heading"))


def ticket_type_order(spark: SparkSession, base: str) -> DataFrame:
    """Every ticket type seen on current bookings, in display order."""
    return ordering.ticket_type_order(_current_lines(spark, base).select("_t.ticket_type", "_t.qty"))


def apply_converters(spark: SparkSession, base: str) -> DataFrame:
    """The departure layout plus user converters over typed bookings.

    Shows the converter slot: ``Product`` shortens the title, ``Train`` reads
    the departure from the whole row, and ``Paid`` tidies the price cell.
    """
    layout = [
        ("booking_id", "Booking", None),
        ("product", "Product", lambda cell, row: short_product(cell)),
        ("start_ts", "Train", layouts.time_of),
        ("start_ts", "Date", layouts.date_of),
        ("paid_text", "Paid", lambda cell, row: paid_text(row["raw"]["product_price"])),
        ("categories_text", "Tickets", lambda cell, row: mix_of(row["tickets"])),
    ]
    return layouts.apply_converters(typing_ops.typed_bookings(current(spark, base), with_raw=True), layout)


# -- ordering and groups ---------------------------------------------------------

def sort_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Typed bookings numbered in sheet order."""
    return ordering.sort_bookings(_written(spark, base, ["start_date", "order_id"]))


def sort_by_customer(spark: SparkSession, base: str) -> DataFrame:
    """Typed bookings numbered in customer name order."""
    return ordering.sort_by_customer(_written(spark, base, ["start_date", "customer_first_name", "customer_last_name"]))


def mark_departure_sections(spark: SparkSession, base: str) -> DataFrame:
    """Place of each booking in its departure-time section."""
    return ordering.mark_sections(_written(spark, base, ["start_date", "order_id"]), F.col("start_ts"))


def mark_day_sections(spark: SparkSession, base: str) -> DataFrame:
    """Place of each booking in its departure-day section."""
    return ordering.mark_sections(_written(spark, base, ["start_date", "order_id"]), F.col("day"))


def bookings_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Departure-day groups with size, first and last booking and first-seen order."""
    return ordering.booking_groups(typed(spark, base, ["start_date", "order_id"]), ["day"])


def bookings_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Product groups with size, first and last booking and first-seen order."""
    return ordering.booking_groups(typed(spark, base, ["start_date", "order_id", "product_title"]), ["product"])


def bookings_by_event(spark: SparkSession, base: str) -> DataFrame:
    """Event groups with size, first and last booking and first-seen order."""
    return ordering.booking_groups(typed(spark, base, ["start_date", "order_id", "product_title"]), ["day", "product"])


# -- pricing ---------------------------------------------------------------------

def priced_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Regular value, saving and reduction of every readable booking."""
    return pricing.priced_bookings(priced(spark, base))


def event_price_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Both price lists in force for every booked event, with their source."""
    return pricing.event_price_lookup(typed(spark, base, ["start_date", "product_title"]), _prices(spark, base))


def unpriced_ticket_types(spark: SparkSession, base: str) -> DataFrame:
    """Ticket types sold at events whose price list does not price them."""
    return pricing.unpriced_ticket_types(priced(spark, base))


def price_book_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Price book keys matching no booked event, with the near booked key."""
    booked = typed(spark, base, ["start_date", "product_title"]).select(pricing.event_key(F.col("day"), F.col("product")).alias("event_key"))
    return quality.price_book_orphans(_prices(spark, base), booked)


def quantity_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Bookings whose displayed quantity differs from their ticket lines."""
    return quality.quantity_mismatch(typed(spark, base, ["start_date", "quantity", "price_categories"]))


def load_price_book(spark: SparkSession, base: str) -> DataFrame:
    """The price book as a long table of event, list, type and price."""
    return book.load_price_book(_prices(spark, base))


def upsert_event_prices(spark: SparkSession, base: str) -> DataFrame:
    """The price book after applying each event's latest dialog submission."""
    return book.upsert_event_prices(read_table(spark, base, "price_book"), read_table(spark, base, "price_edits"))


def price_list_history(spark: SparkSession, base: str) -> DataFrame:
    """Each event's price submissions in posting order, with the lists they store and whether they changed."""
    return book.price_list_history(read_table(spark, base, "price_edits"))


def rejected_price_edits(spark: SparkSession, base: str) -> DataFrame:
    """Dialog rows that were not stored, with the reason."""
    return book.rejected_price_edits(read_table(spark, base, "price_edits"))


# -- totals ------------------------------------------------------------------------

def event_totals(spark: SparkSession, base: str) -> DataFrame:
    """Orders, tickets, money and savings per event."""
    return totals.event_totals(priced(spark, base))


def event_ticket_counts(spark: SparkSession, base: str) -> DataFrame:
    """Full-price and reduced tickets per event and type."""
    return totals.event_ticket_counts(priced(spark, base))


def event_ticket_types(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ticket types per event in display order."""
    return totals.event_ticket_types(priced(spark, base))


def day_totals(spark: SparkSession, base: str) -> DataFrame:
    """Orders, tickets and money per departure day."""
    return totals.day_totals(priced(spark, base))


def day_ticket_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tickets per departure day and type."""
    return totals.day_ticket_counts(priced(spark, base))


def grand_totals(spark: SparkSession, base: str) -> DataFrame:
    """One row of overall totals."""
    return totals.grand_totals(priced(spark, base))


def grand_ticket_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tickets per type overall, Family Child counted as Child."""
    return totals.grand_ticket_counts(priced(spark, base))


def event_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Event, day and grand totals in one table."""
    return totals.event_rollup(priced(spark, base))


# -- analyses ----------------------------------------------------------------------

def departure_totals(spark: SparkSession, base: str) -> DataFrame:
    """Head count and tickets by type per departure and product."""
    return insights.departure_totals(typed(spark, base, ["start_date", "product_title", "price_categories"]))


def order_summary(spark: SparkSession, base: str) -> DataFrame:
    """Bookings, events, tickets and money per order reference."""
    return insights.order_summary(priced(spark, base))


def product_totals(spark: SparkSession, base: str) -> DataFrame:
    """Season totals per product title."""
    return insights.product_totals(priced(spark, base))


def departure_slot_load(spark: SparkSession, base: str) -> DataFrame:
    """Departures, bookings and tickets per weekday and departure time."""
    return insights.departure_slot_load(typed(spark, base, ["start_date", "product_title", "price_categories"]))


def season_to_date_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Daily and running income and orders per product."""
    return insights.season_to_date_revenue(priced(spark, base))


def top_events_by_value(spark: SparkSession, base: str) -> DataFrame:
    """The ten highest-income events of each product."""
    return insights.top_events_by_value(totals.event_totals(priced(spark, base)))


def discount_summary_by_event(spark: SparkSession, base: str) -> DataFrame:
    """Reduced bookings, savings and discount rate per event."""
    return insights.discount_summary_by_event(priced(spark, base))


def reduced_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Every booking that paid less than its list value."""
    return insights.reduced_bookings(priced(spark, base))


def approx_distinct_orders_by_event(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct order references per event."""
    return insights.approx_distinct_orders_by_event(typed(spark, base, ["start_date", "product_title", "order_id"]))


def approx_paid_quantiles_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile paid per product."""
    return insights.approx_paid_quantiles_by_product(typed(spark, base, ["start_date", "product_title", "product_price"]))


def customer_history(spark: SparkSession, base: str) -> DataFrame:
    """Visits and spending per customer, bookings linked by order reference and e-mail address."""
    columns = ["order_id", "start_date", "customer_first_name", "customer_last_name", "product_price", "customer_email"]
    return customers.customer_history(typing_ops.typed_bookings(current(spark, base, columns), with_raw=True))


def erase_past_customers(spark: SparkSession, base: str, cutoff: str = "2026-01-01") -> DataFrame:
    """All booking rows, without the names, contacts and notes of customers who have not travelled since ``cutoff``."""
    bookings = typing_ops.typed_bookings(current(spark, base, ["order_id", "start_date", "customer_email"]), with_raw=True)
    past = customers.past_bookings(bookings, dt.date.fromisoformat(cutoff))
    return customers.erased_rows(read_table(spark, base, "booking_rows"), past).select(
        "export_id", "line_no", "booking_id", "customer_first_name", "customer_last_name", "customer_email", "special_needs", "is_erased")


def price_change_impact(spark: SparkSession, base: str) -> DataFrame:
    """Each price submission with its event's savings and reduced bookings before and after it."""
    bookings = typed(spark, base, ["start_date", "product_title", "product_price", "price_categories"])
    return price_impact.price_change_impact(bookings, read_table(spark, base, "price_book"), read_table(spark, base, "price_edits"))


def repaired_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Event totals after mending case and spacing slips in titles, ticket types and price book keys."""
    return repair.repaired_breakdown(priced(spark, base), _prices(spark, base))


def mended_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every title, ticket type and price book key that ``repaired_breakdown`` mends, with its replacement."""
    return repair.mended_texts(priced(spark, base), _prices(spark, base))


def forecast_departure_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Tickets each departure of the second half of 2026 will sell, two weeks ahead."""
    bookings = typing_ops.typed_bookings(current(spark, base, ["product_title", "start_date", "price_categories", "booked_at"]), with_raw=True)
    return forecast.forecast_departure_tickets(bookings, dt.date(2026, 7, 1))


def month_end_statement(spark: SparkSession, base: str) -> DataFrame:
    """Each event's totals as they stood at every month end."""
    return month_end.month_end_statement(landed(spark, base), *[
        read_table(spark, base, name) for name in ("export_files", "price_book", "price_edits")])


# -- reports -----------------------------------------------------------------------

def departure_sheet(spark: SparkSession, base: str, product: str = "Day Rover", headings: bool = True) -> DataFrame:
    """Departure check-in sheet of products whose title contains ``product``; ``headings=no`` leaves its headings out."""
    return reports.departure_sheet(_written(spark, base, PRICING_TEXT, product, amounts=False), product, headings)


def day_sheet(spark: SparkSession, base: str, product: str = "", earliest: str | None = None) -> DataFrame:
    """Daily check-in sheet with totals rows, by default of all products and days."""
    return reports.day_sheet(_written(spark, base, SHEET_TEXT, product, earliest), product, earliest)


def customer_list(spark: SparkSession, base: str, product: str = "", earliest: str | None = None, search: str = "") -> DataFrame:
    """Alphabetical customer list, by default of all bookings."""
    return reports.customer_list(_written(spark, base, SHEET_TEXT, product, earliest, amounts=False), product, earliest, search)


def customer_search(spark: SparkSession, base: str, text: str = "young") -> DataFrame:
    """Rows of the whole customer list with ``text`` in any cell, found through an index stored with the list."""
    folder = f"{shared_folder(spark)}/customers-{uuid.uuid4().hex}"
    search.write_index(customer_list(spark, base), reports.CUSTOMER_CELLS, folder)
    return search.find_rows(spark, folder, text)


def revenue_breakdown(spark: SparkSession, base: str, product: str = "", earliest: str | None = None) -> DataFrame:
    """Per-event revenue, savings and tickets with a grand total row."""
    return reports.revenue_breakdown(priced(spark, base), product, earliest)


def command_line_breakdown(spark: SparkSession, base: str, adult: float = 9.0, senior: float = 8.0, child: float = 7.0) -> DataFrame:
    """Per-event totals with the list prices given, events in file order."""
    return reports.command_line_breakdown(current(spark, base, PRICING_TEXT), adult, senior, child)


def custom_sheet(spark: SparkSession, base: str) -> DataFrame:
    """A sheet of own columns for Day Rover products: by departure, last names from Z to A."""
    layout = [
        ("order_id", "order", None),
        ("product", "product", lambda cell, row: short_product(cell)),
        ("start_ts", "date", lambda cell, row: dep.short_date(cell)),
        ("last_name", "customer", lambda cell, row: F.concat(row["raw"]["customer_first_name"], F.lit(" "), row["raw"]["customer_last_name"])),
        ("tickets", "tickets", lambda cell, row: mix_of(cell)),
        (None, "signed", None),
        ("raw.customer_email", "contact", None),
    ]
    bookings = typing_ops.typed_bookings(current(spark, base).fillna(""), with_raw=True)
    return reports.custom_sheet(bookings, layout, [("start_ts", "asc"), ("last_name", "desc")], "Day Rover")


def write_sheet_csv(spark: SparkSession, base: str, out_parent: str | None = None) -> DataFrame:
    """Write the departure sheet as one quoted CSV file and read it back.

    The file goes into a new folder under ``out_parent`` (by default under the
    session's checkpoint folder).  The read-back rows are checked against
    the sheet before they are returned.
    """
    sheet = departure_sheet(spark, base)
    parent = out_parent or f"{ensure_checkpoint_dir(spark).rstrip('/')}/sheets-{uuid.uuid4().hex}"
    folder = sheets.write_sheet_csv(sheet, parent, reports.DEPARTURE_LABELS)
    back = sheets.read_sheet_csv(spark, folder, reports.DEPARTURE_LABELS)
    expected = sheet.select(F.col("position").alias("record_no"), *reports.DEPARTURE_LABELS)
    cols = ["record_no", *reports.DEPARTURE_LABELS]
    if not back.select(*cols).exceptAll(expected.select(*cols)).isEmpty() or back.count() != expected.count():
        raise RuntimeError(f"sheet written to {folder} does not read back equal")
    return back.select(*cols)
