"""The working snapshot: the latest uploaded export, replacing the previous one.

Each snapshot is written to a folder of its own and put in force by a commit, so a stopped write
leaves the previous snapshot as it was.  A repeated or older export changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.numbering import number_rows
from .commits import commit_parts, latest_commit, new_folder, read_parts
from .exports import TEXT_COLUMNS

SNAPSHOT_COLUMNS = ["export_id", "line_no", "source_file", "loaded_at"] + TEXT_COLUMNS


def latest_export(export_files: DataFrame, booking_rows: DataFrame) -> DataFrame:
    """The export with the latest landing time (ties: larger id) among exports with rows: one row."""
    with_rows = booking_rows.select("export_id").distinct()
    files = export_files.join(with_rows, "export_id", "left_semi")
    return files.agg(F.max(F.struct("landed_at", "export_id", "file_name")).alias("_l")).select(
        F.col("_l.export_id").alias("export_id"), F.col("_l.file_name").alias("source_file"),
        F.col("_l.landed_at").alias("loaded_at"),
    ).filter(F.col("export_id").isNotNull())


def snapshot_rows(export_files: DataFrame, booking_rows: DataFrame) -> DataFrame:
    """Rows of the snapshot export, repeats kept, with its file name and load time; only blocks that may hold them are read."""
    chosen = latest_export(export_files, booking_rows).first()
    if chosen is None:
        return booking_rows.limit(0).select(
            "export_id", "line_no", F.lit("").alias("source_file"), F.lit(None).cast("timestamp").alias("loaded_at"), *TEXT_COLUMNS)
    return booking_rows.where(F.col("export_id") == chosen.export_id).select(
        "export_id", "line_no", F.lit(chosen.source_file).alias("source_file"), F.lit(chosen.loaded_at).alias("loaded_at"), *TEXT_COLUMNS)


def snapshot_history(export_files: DataFrame, booking_rows: DataFrame) -> DataFrame:
    """One row per snapshot replacement: exports with rows, in landing order, each in force until the next."""
    sizes = booking_rows.groupBy("export_id").agg(F.count(F.lit(1)).alias("row_count"))
    loads = export_files.join(sizes, "export_id").select(
        "export_id", "file_name", "source", F.col("landed_at").alias("loaded_at"), "row_count")
    numbered = number_rows(loads, [F.col("loaded_at"), F.col("export_id")], "replacement_no")
    following = numbered.select((F.col("replacement_no") - 1).alias("replacement_no"), F.col("loaded_at").alias("replaced_at"))
    return numbered.join(following, "replacement_no", "left").select(
        "replacement_no", "export_id", "file_name", "source", "loaded_at", "replaced_at", "row_count")


def ingest_snapshot(spark: SparkSession, rows: DataFrame, folder: str, name: str, loaded_at, export_id: int) -> bool:
    """Store ``rows`` of one export as the new snapshot; an empty export changes nothing.

    Returns True when a new snapshot was written.
    """
    last, part = latest_commit(spark, folder), f"snapshot/{int(loaded_at.timestamp() * 1000):015d}-{export_id:020d}"
    if rows.isEmpty() or any(earlier >= part for earlier in last.parts):
        return False
    made = new_folder("snapshot")
    rows.select(
        F.lit(export_id).cast("bigint").alias("export_id"), "line_no", F.lit(name).alias("source_file"),
        F.lit(loaded_at).alias("loaded_at"), *TEXT_COLUMNS).write.parquet(f"{last.store}/{made}")
    commit_parts(spark, last, {part: made}, list(last.parts))
    return True


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The current snapshot; empty before the first one."""
    kinds = {"export_id": "bigint", "line_no": "int", "loaded_at": "timestamp"}
    return read_parts(spark, latest_commit(spark, folder), "snapshot", ", ".join(f"{c} {kinds.get(c, 'string')}" for c in SNAPSHOT_COLUMNS))
