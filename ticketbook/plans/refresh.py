"""Keep the stored tables that reports start from up to date.

A store holds the current bookings, the typed ones and the quarantine of unreadable cells in buckets of booking
ids, the price book, and the totals of every event.  Each run merges newly landed exports into the buckets that
they touch and adds signed changes to the totals: an amended booking leaves its old event and joins the new one.
History is never merged again, and neither repeated nor stopped runs change the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import merge
from ..operators import typed as typing_ops
from ..operators.pricing import TOTAL, event_key, price_bookings, readable_bookings
from ..operators.stored import stored
from ..sources import price_book as book
from ..sources.commits import Commit, commit_parts, latest_commit, new_folder, read_parts, stale_folders, written_parts
from ..sources.exports import TEXT_COLUMNS, landed_rows, read_table
from ..sources.landing import landed_booking_rows, landed_export_files

#: A new store has a bucket for so many bookings of its first load, some hundred megabytes, and so many buckets at least.
BUCKET_BOOKINGS = 1_000_000
BUCKETS = 16
#: Totals and applied exports are logs; beyond so many parts a run merges them into one.
LOG_PARTS = 16
#: A price change reads only the days of its events, up to so many.
LISTED_DAYS = 2_000

CURRENT = "booking_id string, export_id bigint, line_no int, cut_at timestamp, versions bigint, " + ", ".join(
    f"{c} string" for c in TEXT_COLUMNS if c != "booking_id")
QUARANTINE = "booking_id string, export_id bigint, line_no int, column_name string, value string, reason string"
MEASURES = {"orders": "bigint", "tickets": "bigint", "value": "decimal(18,2)", "saving": "decimal(18,2)", "reduced": "bigint"}
TOTALS = "day date, product string, " + ", ".join(f"{name} {kind}" for name, kind in MEASURES.items())


def _typed_schema(spark: SparkSession):
    return typing_ops.typed_bookings(spark.createDataFrame([], CURRENT)).schema


# -- reading ---------------------------------------------------------------------

def read_current(spark: SparkSession, store: str) -> DataFrame:
    """The current bookings."""
    return read_parts(spark, latest_commit(spark, store), "current", CURRENT)


def read_typed(spark: SparkSession, store: str, earliest: dt.date | str | None = None) -> DataFrame:
    """The typed bookings.  They are stored by day within each bucket, so with ``earliest`` older blocks are skipped."""
    typed = read_parts(spark, latest_commit(spark, store), "typed", _typed_schema(spark))
    return typed if earliest is None else typed.filter(F.col("day") >= F.lit(earliest).cast("date"))


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Unreadable cells of the current bookings."""
    return read_parts(spark, latest_commit(spark, store), "quarantine", QUARANTINE)


def read_applied(spark: SparkSession, store: str) -> DataFrame:
    """The ids of the exports applied so far."""
    return read_parts(spark, latest_commit(spark, store), "applied", "export_id bigint").distinct()


def read_price_book(spark: SparkSession, store: str) -> DataFrame:
    """The price book that the store's totals use; empty until one is saved."""
    return read_parts(spark, latest_commit(spark, store), "prices", book.BOOK_SCHEMA)


def _summed(changes: DataFrame) -> DataFrame:
    sums = changes.groupBy("day", "product").agg(*[F.sum(name).cast(kind).alias(name) for name, kind in MEASURES.items()])
    return sums.where(" or ".join(f"{name} != 0" for name in MEASURES))


def read_event_totals(spark: SparkSession, store: str) -> DataFrame:
    """Orders, tickets and money of every event with a readable booking, from the stored changes."""
    kept = _summed(read_parts(spark, latest_commit(spark, store), "totals", TOTALS)).where("orders > 0")
    return kept.select(
        "day", "product", F.col("orders").alias("total_orders"), F.col("tickets").alias("total_tickets"), F.col("value").alias("total_value"),
        F.col("saving").alias("total_saving"), F.lit(0).cast(TOTAL).alias("total_extra_cost"), F.col("reduced").alias("reduced_orders"))


# -- changing --------------------------------------------------------------------

def _signed(priced: DataFrame, sign: Column) -> DataFrame:
    """What priced bookings add to (sign 1) or take from (-1) their events."""
    return priced.select(
        "day", "product", sign.cast("bigint").alias("orders"), (sign * F.col("ticket_qty")).alias("tickets"), (sign * F.col("paid")).alias("value"),
        (sign * F.col("saving")).alias("saving"), F.when(F.col("is_reduced"), sign).otherwise(0).alias("reduced"))


def _log(spark: SparkSession, last: Commit, table: str, rows: DataFrame, schema: str, merged) -> tuple[dict[str, str], list[str]]:
    """Write ``rows`` as the log's next part, together with all earlier parts once there are many; what to add and remove."""
    earlier = [name for name in last.parts if name.startswith(f"{table}/")]
    removed = earlier if len(earlier) >= LOG_PARTS else []
    if removed:
        rows = merged(read_parts(spark, last, table, schema).unionByName(rows))
    folder = new_folder(table)
    rows.write.parquet(f"{last.store}/{folder}")
    return {f"{table}/{last.number + 1}": folder}, removed


def _bucketed(spark: SparkSession, last: Commit, table: str, rows: DataFrame, order: list[str]) -> dict[str, str]:
    """Write ``rows``, which have a ``bucket``, as that table's parts."""
    folder = new_folder(table)
    rows.hint("rebalance", "bucket").sortWithinPartitions("bucket", *order).write.partitionBy("bucket").parquet(f"{last.store}/{folder}")
    return written_parts(spark, last.store, folder, table, "bucket")


def _read_folders(spark: SparkSession, last: Commit, added: dict[str, str], schema) -> DataFrame:
    """Parts of one table that are written but not yet in force."""
    folders = [f"{last.store}/{folder}" for folder in added.values()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _rewritten(spark: SparkSession, last: Commit, current: DataFrame, touched: list[str], bucket: Column) -> tuple[dict[str, str], list[str]]:
    """Write buckets anew from their current bookings; what to add and remove."""
    added = _bucketed(spark, last, "current", current.select("*", bucket), ["booking_id"])
    made = spark.read.schema(CURRENT).parquet(*[f"{last.store}/{folder}" for folder in added.values()])
    typed = _bucketed(spark, last, "typed", typing_ops.typed_bookings(made).select("*", bucket), ["day", "product"])
    # Most bookings were just read without a fault; only the others are looked at for what is wrong.
    sound = readable_bookings(_read_folders(spark, last, typed, _typed_schema(spark))).select("booking_id")
    doubtful = made.join(sound, "booking_id", "left_anti")
    added |= typed | _bucketed(spark, last, "quarantine", typing_ops.invalid_bookings(doubtful).select("*", bucket), ["booking_id"])
    return added, [f"{table}/{part}" for table in ("current", "typed", "quarantine") for part in touched]


def _buckets(last: Commit) -> int | None:
    """The number of buckets, which a store keeps from its first load on."""
    return next((int(name.split("/")[1]) for name in last.parts if name.startswith("buckets/")), None)


def _bucket(count: int) -> Column:
    return F.pmod(F.xxhash64("booking_id"), F.lit(count)).alias("bucket")


def _applied(spark: SparkSession, last: Commit, landed: DataFrame, exports: DataFrame) -> Commit:
    """Merge landed rows, none of them applied before, into the buckets they touch; note ``exports`` as applied."""
    versions = stored(merge.version_partials(landed))
    count = _buckets(last) or max(BUCKETS, versions.count() // BUCKET_BOOKINGS)
    touched = [str(row.bucket) for row in versions.select(_bucket(count)).distinct().collect()]  # at most one row per bucket
    added, removed = {f"buckets/{count}": ""}, []
    if touched:
        merged, had_bookings = versions, bool(last.folders("current", touched))
        if had_bookings:
            before = read_parts(spark, last, "current", CURRENT, touched)
            merged = merge.combine_versions(merge.partials_of(before).unionByName(versions))
        added_buckets, removed = _rewritten(spark, last, merge.flatten_versions(merged), touched, _bucket(count))
        added |= added_buckets

        kind = _typed_schema(spark)
        now = _read_folders(spark, last, {name: folder for name, folder in added_buckets.items() if name.startswith("typed/")}, kind)
        # Without an id, a booking's next state could not be told from another booking.
        changed = now.where("booking_id is not null").withColumn("sign", F.lit(1))
        if had_bookings:
            # Bookings without a new row are in the same state before and after, so only the others are compared.
            both = changed.unionByName(read_parts(spark, last, "typed", kind, touched).withColumn("sign", F.lit(-1)))
            changed = both.join(versions.select("booking_id"), "booking_id", "left_semi")
        priced = price_bookings(changed, read_parts(spark, last, "prices", book.BOOK_SCHEMA))
        totals, merged_totals = _log(spark, last, "totals", _summed(_signed(priced, F.col("sign"))), TOTALS, _summed)
        lines = new_folder("lines")
        landed.select("export_id", "line_no").sort("export_id").write.parquet(f"{last.store}/{lines}")
        added |= totals | {f"lines/{last.number + 1}": lines}
        removed += merged_totals
    noted, merged_notes = _log(spark, last, "applied", exports.select("export_id").distinct(), "export_id bigint", DataFrame.distinct)
    return commit_parts(spark, last, added | noted, removed + merged_notes)


def apply_exports(spark: SparkSession, booking_rows: DataFrame, export_files: DataFrame, store: str) -> Commit:
    """Merge the exports that ``store`` has not applied yet; each must have landed whole.

    The result is the same for any order of exports, any split into runs and any repetition.  Without new
    exports nothing is written.
    """
    last = latest_commit(spark, store)
    new = export_files.join(read_applied(spark, store), "export_id", "left_anti")
    return last if new.isEmpty() else _applied(spark, last, landed_rows(booking_rows, new), new)


def apply_landed(spark: SparkSession, landing: str, store: str) -> Commit:
    """Merge what has landed in ``landing`` since the last run; only the loads with new exports are read."""
    new = landed_export_files(spark, landing).join(read_applied(spark, store), "export_id", "left_anti")
    loads = [row.load for row in new.select("load").distinct().collect()]  # one for each run of the landing job
    if not loads:
        return latest_commit(spark, store)
    return _applied(spark, latest_commit(spark, store), landed_rows(landed_booking_rows(spark, landing, loads), new), new)


def apply_arrivals(spark: SparkSession, rows: DataFrame | None, export_files: DataFrame, store: str) -> Commit:
    """Merge booking rows as they arrive: exports may come in parts, again, or before ``export_files`` lists them.

    Rows of unlisted exports wait in the store and are merged by the first call that finds their export; call it without
    ``rows`` to merge only those.
    """
    last = latest_commit(spark, store)
    schema = "export_id bigint, line_no int, " + ", ".join(f"{c} string" for c in TEXT_COLUMNS)
    columns = ["export_id", "line_no", *TEXT_COLUMNS]
    waiting = read_parts(spark, last, "waiting", schema)
    # Stored without repeats: every step below would otherwise look for them again.
    arrived = stored((waiting if rows is None else rows.select(*columns).unionByName(waiting)).dropDuplicates(["export_id", "line_no"]))
    seen = arrived.select("export_id").distinct().join(read_applied(spark, store), "export_id", "left_semi")
    if not seen.isEmpty():
        lines = read_parts(spark, last, "lines", "export_id bigint, line_no int").join(seen, "export_id", "left_semi")
        arrived = arrived.join(lines, ["export_id", "line_no"], "left_anti")
    files = export_files.select("export_id", "cut_at", *[
        F.col(c) if c in export_files.columns else F.lit(None).alias(c) for c in ("file_name", "landed_at")])
    unlisted = arrived.join(files, "export_id", "left_anti")
    removed = [name for name in last.parts if name.startswith("waiting/")]
    added = {}
    if not unlisted.isEmpty():
        folder = new_folder("waiting")
        unlisted.write.parquet(f"{last.store}/{folder}")
        added = {f"waiting/{last.number + 1}": folder}
    listed = arrived.join(files, "export_id", "left_semi")
    if listed.isEmpty():
        return last if not added and not removed else commit_parts(spark, last, added, removed)
    # Both steps must come into force at once, so the parts of the first are carried into the second's commit.
    carried = Commit(last.store, last.number, {name: folder for name, folder in last.parts.items() if name not in removed} | added)
    return _applied(spark, carried, landed_rows(listed, files), listed.select("export_id"))


def refresh_tables(spark: SparkSession, tables: str, store: str) -> Commit:
    """Merge the new exports of the folder ``tables`` into ``store``."""
    return apply_exports(spark, read_table(spark, tables, "booking_rows"), read_table(spark, tables, "export_files"), store)


def apply_prices(spark: SparkSession, price_book: DataFrame, store: str) -> Commit:
    """Save ``price_book`` in the store and bring the totals of events whose list changed up to date.

    Only those events' bookings are read and priced again.
    """
    last = latest_commit(spark, store)
    before = read_parts(spark, last, "prices", book.BOOK_SCHEMA)
    folder = new_folder("prices")
    price_book.select(*book.BOOK_SCHEMA.names).write.parquet(f"{last.store}/{folder}")
    after = spark.read.schema(book.BOOK_SCHEMA).parquet(f"{last.store}/{folder}")
    text = F.to_json(F.array_sort(F.map_entries("event_prices"))).alias("list")
    lists = before.select("event_key", text, F.lit(1).alias("side")).unionByName(after.select("event_key", text, F.lit(2).alias("side")))
    # An absent list and a missing entry both mean the default prices.
    changed = lists.where("list is not null").groupBy("event_key").agg(F.count("*").alias("lists"), F.count_distinct("list").alias("kinds"))
    changed = changed.where("lists != 2 or kinds != 1").select(F.col("event_key").alias("changed_key"))
    events = read_event_totals(spark, store).select("day", "product", event_key(F.col("day"), F.col("product")).alias("changed_key"))
    events = stored(events.join(changed, "changed_key", "left_semi").select("day", "product"))
    added, removed = {"prices/book": folder}, []
    if not events.isEmpty():
        typed = read_parts(spark, last, "typed", _typed_schema(spark))
        days = [row.day for row in events.select("day").distinct().limit(LISTED_DAYS + 1).collect()]
        if len(days) <= LISTED_DAYS:
            typed = typed.where(F.col("day").isin(days))
        touched = typed.join(events, ["day", "product"], "left_semi")
        changes = _signed(price_bookings(touched, after), F.lit(1)).unionByName(_signed(price_bookings(touched, before), F.lit(-1)))
        totals, removed = _log(spark, last, "totals", _summed(changes), TOTALS, _summed)
        added |= totals
    return commit_parts(spark, last, added, removed)


def save_price_book(spark: SparkSession, price_book: DataFrame, price_edits: DataFrame, store: str) -> Commit:
    """Apply dialog submissions to the store's price book; ``price_book`` is the one to start from while it has none."""
    has_book = "prices/book" in latest_commit(spark, store).parts
    start = read_price_book(spark, store) if has_book else price_book
    return apply_prices(spark, book.upsert_event_prices(start, price_edits), store)


def erase_bookings(spark: SparkSession, booking_ids: DataFrame, store: str) -> list[str]:
    """Blank the names, contacts and notes of these bookings in the stored tables; totals stay.

    Rewrites only the buckets that hold them.  Returns the folders that no longer belong to the store but may
    still hold such cells: remove them to finish the erasure.
    """
    last = latest_commit(spark, store)
    bucket = _bucket(_buckets(last) or BUCKETS)
    ids = stored(booking_ids.select("booking_id").distinct())
    touched = [str(row.bucket) for row in ids.select(bucket).distinct().collect()]  # at most one row per bucket
    current = read_parts(spark, last, "current", CURRENT, touched)
    if touched and not current.isEmpty():
        marked = current.join(ids.withColumn("erased", F.lit(True)), "booking_id", "left")
        added, removed = _rewritten(spark, last, marked.withColumns(erased_cells(F.col("erased"))).drop("erased"), touched, bucket)
        commit_parts(spark, last, added, removed)
    return stale_folders(spark, store)


def erased_cells(erased: Column) -> dict[str, Column]:
    """The personal cells of raw rows, null where ``erased`` is true."""
    return {c: F.when(~F.coalesce(erased, F.lit(False)), F.col(c)) for c in ("customer_first_name", "customer_last_name", "customer_email", "special_needs")}
