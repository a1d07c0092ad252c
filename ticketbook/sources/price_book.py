"""The saved price book and the price dialog's submissions.

The book holds one row per event key ``<dd/mm/yy> <product>`` with two
nullable maps, ``event_prices`` and ``standard_prices``.  A null map means the
list is absent, which differs from an empty map.  The dialog submits whole
entries: one submission (``edit_id``) replaces both lists of one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import strip_space

LISTS = ["event", "standard"]
_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
PRICE_MAP = T.MapType(T.StringType(), T.DoubleType())
BOOK_SCHEMA = T.StructType([
    T.StructField("event_key", T.StringType()),
    T.StructField("event_prices", PRICE_MAP),
    T.StructField("standard_prices", PRICE_MAP),
])


def read_price_book_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a settings file's ``ticket prices`` object as one row per event.

    The file holds ``{"ticket prices": {"<key>": {"event": {...}, "standard": {...}}}}``;
    a missing ``ticket prices`` key gives an empty book.
    """
    entry = T.StructType([T.StructField("event", PRICE_MAP), T.StructField("standard", PRICE_MAP)])
    schema = T.StructType([T.StructField("ticket prices", T.MapType(T.StringType(), entry))])
    raw = spark.read.schema(schema).option("multiLine", True).json(path)
    return raw.select(F.explode("`ticket prices`").alias("event_key", "e")).select(
        "event_key", F.col("e.event").alias("event_prices"), F.col("e.standard").alias("standard_prices"))


def key_day(key) -> F.Column:
    """The key's text before the first space read as ``dd/mm/yy``; null when it is not such a date."""
    head = F.substring_index(key, " ", 1)
    parts = F.split(head, "/")
    ok = head.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2}$")
    built = F.try_make_timestamp_ntz(
        years=(F.lit(2000) + F.try_element_at(parts, F.lit(3)).try_cast("int")),
        months=F.try_element_at(parts, F.lit(2)).try_cast("int"),
        days=F.try_element_at(parts, F.lit(1)).try_cast("int"),
        hours=F.lit(0), mins=F.lit(0), secs=F.lit(0).cast("decimal(8,6)"),
    )
    return F.when(ok, F.to_date(built))


def load_price_book(price_book: DataFrame) -> DataFrame:
    """Long table: one row per (event key, list, ticket type), keeping absent and empty lists apart."""
    lists = F.array(*[
        F.struct(F.lit(name).alias("list_name"), F.col(f"{name}_prices").alias("prices")) for name in LISTS
    ])
    per_list = price_book.select("event_key", F.inline(lists))
    state = F.when(F.col("prices").isNull(), "absent").when(F.size("prices") == 0, "empty").otherwise("listed")
    entries = F.when(F.col("state") == "listed", F.map_entries("prices")).otherwise(
        F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("double").alias("value"))))
    long = per_list.withColumn("state", state).select(
        "event_key", "list_name", "state", F.explode(entries).alias("e"))
    after_space = F.when(F.instr("event_key", " ") > 0, F.expr("substr(event_key, instr(event_key, ' ') + 1)"))
    return long.select(
        "event_key", "list_name", F.col("e.key").alias("ticket_type"), "state",
        F.col("e.value").cast("decimal(12,2)").alias("price"),
        key_day(F.col("event_key")).alias("key_day"), after_space.alias("key_product"),
    )


def _checked_edits(price_edits: DataFrame) -> DataFrame:
    """Distinct dialog rows with the reason each would be dropped (null when kept)."""
    rows = price_edits.dropDuplicates()
    price = strip_space(F.col("price_text"))
    invalid = (
        F.when(F.col("ticket_name") == "", "blank name")
        .when(price == "", "blank price")
        .when(~price.rlike(_DECIMAL), "bad price")
    )
    checked = rows.withColumn("_invalid", invalid).withColumn("_price", price)
    # A valid row is dropped when a later valid row of the same list repeats its name.
    later = Window.partitionBy("edit_id", "list_name", "ticket_name", F.col("_invalid").isNull()).orderBy(F.desc("row_no"))
    return checked.withColumn(
        "reason",
        F.when(F.col("_invalid").isNotNull(), F.col("_invalid"))
        .when(F.row_number().over(later) > 1, "repeated name"),
    )


def rejected_price_edits(price_edits: DataFrame) -> DataFrame:
    """Dialog rows that are not stored, with the reason."""
    return _checked_edits(price_edits).filter(F.col("reason").isNotNull()).select(
        "edit_id", "list_name", "row_no", "event_key", "ticket_name", "price_text", "reason")


def upsert_event_prices(price_book: DataFrame, price_edits: DataFrame) -> DataFrame:
    """Apply the latest submission of each event: it replaces the whole entry.

    Edited events get both lists (an unfilled list is stored empty, never
    null), new keys are added and other rows stay as they are.  Applying the
    same edits again changes nothing.
    """
    checked = _checked_edits(price_edits)
    winners = price_edits.groupBy("event_key").agg(
        F.max(F.struct("posted_at", "edit_id")).alias("_w")).select("event_key", F.col("_w.edit_id").alias("edit_id"))
    kept = checked.filter(F.col("reason").isNull()).join(winners, ["event_key", "edit_id"], "left_semi")
    lists = kept.groupBy("event_key", "edit_id").agg(*[
        F.map_from_entries(F.array_sort(F.collect_list(F.when(
            F.col("list_name") == name, F.struct(F.col("ticket_name").alias("key"), F.col("_price").cast("double").alias("value")))
        ))).alias(f"{name}_prices")
        for name in LISTS
    ])
    empty = F.create_map().cast(PRICE_MAP)
    edited = winners.join(lists, ["event_key", "edit_id"], "left").select(
        "event_key",
        F.coalesce("event_prices", empty).alias("event_prices"),
        F.coalesce("standard_prices", empty).alias("standard_prices"),
        "edit_id",
    )
    base = price_book.select("event_key", "event_prices", "standard_prices", F.lit(None).cast("bigint").alias("edit_id"))
    untouched = base.join(winners.select("event_key"), "event_key", "left_anti")
    return untouched.unionByName(edited)


def price_list_history(price_edits: DataFrame) -> DataFrame:
    """Per event key, every submission in posting order with the lists it stores and whether they changed.

    Repeated identical rows count once.  Each submission's lists are built by
    the same rules as the upsert; ``changed`` compares them with the
    previous submission of the same event (the first one always counts as a
    change).  The window runs per event over its submissions only.
    """
    checked = _checked_edits(price_edits)
    subs = price_edits.select("event_key", "edit_id", "posted_at").distinct()
    kept = checked.filter(F.col("reason").isNull())
    lists = kept.groupBy("event_key", "edit_id").agg(*[
        F.map_from_entries(F.array_sort(F.collect_list(F.when(
            F.col("list_name") == name, F.struct(F.col("ticket_name").alias("key"), F.col("_price").cast("double").alias("value")))
        ))).alias(f"{name}_prices")
        for name in LISTS
    ])
    empty = F.create_map().cast(PRICE_MAP)
    per_sub = subs.join(lists, ["event_key", "edit_id"], "left").select(
        "event_key", "edit_id", "posted_at",
        F.coalesce("event_prices", empty).alias("event_prices"),
        F.coalesce("standard_prices", empty).alias("standard_prices"))
    order = Window.partitionBy("event_key").orderBy("posted_at", "edit_id")
    text = F.to_json(F.struct("event_prices", "standard_prices"))
    previous = F.lag(text).over(order)
    return per_sub.select(
        "event_key", F.row_number().over(order).cast("int").alias("submission_no"), "edit_id", "posted_at",
        "event_prices", "standard_prices", (previous.isNull() | (previous != text)).alias("changed"))
