"""Merge landed exports into one current row per booking.

A booking may be exported many times, unchanged or amended.  The current
version is the one from the export with the latest cut time; ties go to the
larger export id, then the larger line number.  Landing time never matters,
so a late export with an older cut time cannot overwrite a newer version.

The merge is one grouped ``max`` over a struct that leads with the version
key.  Spark combines it map-side before the shuffle, so a booking id repeated
on a third of all rows still sends one row per map task, and the result does
not depend on the order in which exports are applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.exports import FILE_KEY, TEXT_COLUMNS, VERSIONED_COLUMNS
from .numbering import broadcast_if_small, number_rows
from .stored import stored

CURRENT_COLUMNS = ["booking_id", "export_id", "line_no", "cut_at", "versions"] + VERSIONED_COLUMNS


def version_partials(landed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per booking id: the newest version among ``landed`` and how many rows it had.

    ``columns`` limits the text columns carried through the shuffle (all by
    default); Catalyst cannot prune fields inside an aggregate's struct, so
    jobs that never show notes or contact details leave them out here.
    Partials of disjoint sets of exports combine with ``combine_versions``,
    which is what the incremental and streaming merges rely on.
    """
    carried = [c for c in VERSIONED_COLUMNS if columns is None or c in columns]
    latest = F.max(F.struct(*[F.col(c) for c in FILE_KEY], *[F.col(c) for c in carried]))
    return landed.groupBy("booking_id").agg(latest.alias("v"), F.count(F.lit(1)).alias("versions"))


def combine_versions(partials: DataFrame) -> DataFrame:
    """Combine version partials (``booking_id, v, versions``) of disjoint exports."""
    return partials.groupBy("booking_id").agg(F.max("v").alias("v"), F.sum("versions").alias("versions"))


def partials_of(current: DataFrame) -> DataFrame:
    """Stored current bookings as version partials again, to combine them with newer exports."""
    version = F.struct(*[F.col(c) for c in FILE_KEY], *[F.col(c) for c in VERSIONED_COLUMNS])
    return current.select("booking_id", version.alias("v"), "versions")


def flatten_versions(partials: DataFrame) -> DataFrame:
    """Unpack partials; text columns that were not carried come back as null."""
    carried = set(partials.schema["v"].dataType.fieldNames())
    return partials.select(
        "booking_id", "v.export_id", "v.line_no", "v.cut_at",
        F.col("versions").cast("bigint").alias("versions"),
        *[(F.col(f"v.{c}") if c in carried else F.lit(None).cast("string")).alias(c) for c in VERSIONED_COLUMNS],
    )


def current_bookings(landed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per booking id: the newest version's raw columns, plus ``versions``."""
    return flatten_versions(version_partials(landed, columns))


def booking_change_log(landed: DataFrame) -> DataFrame:
    """One row per changed column between consecutive versions of a booking.

    Versions are numbered globally in (booking id, cut time, export id, line)
    order with ``number_rows``; a version's predecessor is the row numbered one
    less when it has the same booking id.  This pairs neighbours with an
    equi-join on the row number, which spreads evenly even when one booking
    has a huge number of versions.
    """
    # Few bookings have several versions; the others are left out before anything is sorted.
    repeated = stored(landed.groupBy("booking_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("booking_id"))
    keyed = landed.join(broadcast_if_small(repeated), "booking_id", "left_semi").select("booking_id", *FILE_KEY, *VERSIONED_COLUMNS)
    numbered = number_rows(keyed, [F.col("booking_id"), *[F.col(c) for c in FILE_KEY]], "_n")
    prev = numbered.select(
        (F.col("_n") + 1).alias("_n"), F.col("booking_id").alias("_prev_booking"),
        *[F.col(c).alias(f"_old_{c}") for c in VERSIONED_COLUMNS],
    )
    # Pair first: only rows whose predecessor is the same booking survive,
    # so the join that numbers versions touches repeated bookings only.
    pairs = numbered.join(prev, "_n").filter(F.col("_prev_booking") == F.col("booking_id"))
    firsts = numbered.groupBy("booking_id").agg(F.min("_n").alias("_first"))
    versions = pairs.join(firsts, "booking_id").withColumn("version_no", (F.col("_n") - F.col("_first") + 1).cast("int"))
    changes = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")),
               F.struct(F.lit(c).alias("column_name"), F.col(f"_old_{c}").alias("old_value"), F.col(c).alias("new_value")))
        for c in VERSIONED_COLUMNS
    ])
    return versions.select(
        "booking_id", "version_no", "export_id", F.inline(F.array_compact(changes)),
    )


def duplicate_booking_rows(booking_rows: DataFrame) -> DataFrame:
    """Booking ids on two or more lines of one export, and whether those lines agree."""
    cols = [c for c in TEXT_COLUMNS if c != "booking_id"]
    row = F.struct(*[F.col(c) for c in cols])
    # All copies agree exactly when the smallest and largest row are equal.
    grouped = booking_rows.groupBy("export_id", "booking_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    )
    return grouped.filter(F.col("copies") >= 2).select(
        "export_id", "booking_id", F.col("copies").cast("bigint"), "first_line", "last_line",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
    )
