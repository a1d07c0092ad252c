"""Quarantine unreadable booking cells as exports land.

Every arriving row is checked on its own, not only current versions.  Each
micro-batch appends its problems once; those of a repeated export are dropped
when the quarantine is read, so the stream keeps no state.  Exports are
matched with the export table at reading, too, so that table may lag behind the
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.typed import invalid_cells
from .sinks import compact_batches, read_batches, write_batch_once

QUARANTINE_COLUMNS = ["export_id", "line_no", "booking_id", "column_name", "value", "reason"]


def distinct_problems(problems: DataFrame) -> DataFrame:
    return problems.select(*QUARANTINE_COLUMNS).distinct()


def start_quarantine(rows: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the query that appends the unreadable cells of arriving rows to ``out``."""
    def commit(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(invalid_cells(batch, ["export_id", "line_no", "booking_id"]), out, batch_id)

    writer = rows.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def compact_quarantine(spark: SparkSession, out: str) -> None:
    """Rewrite the quarantine without repeats and in few files."""
    compact_batches(spark, out, distinct_problems)


def read_quarantine(spark: SparkSession, out: str, export_files: DataFrame) -> DataFrame:
    """Problems of all exports that ``export_files`` lists."""
    known = read_batches(spark, out).join(export_files.select("export_id"), "export_id", "left_semi")
    return distinct_problems(known)
