"""Exact row numbering over a total order, and size-checked broadcasts.

A window with an ``orderBy`` and no ``partitionBy`` moves every row into one
task.  ``number_rows`` instead sorts with a range shuffle (which splits even a
hot key evenly, because the sort key is made unique), tags each row with
``monotonically_increasing_id`` (partition index in the high bits, row index
within the partition in the low bits), cuts the lineage with ``checkpoint`` so
the partition boundaries cannot move between the two passes, and adds to each
row the number of rows in all earlier partitions.  The offset table has one
row per sort partition, so its size is bounded by the shuffle partition count,
not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Broadcast a side of a join only when it has at most this many rows.
BROADCAST_MAX_ROWS = 500_000
_LOW_BITS = (1 << 33) - 1


def ensure_checkpoint_dir(spark) -> str:
    """Return the checkpoint folder the session names, failing when none is set.

    The cluster names a shared folder in ``spark.checkpoint.dir``; a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before numbering rows")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, which must be a total order.

    Ties in ``order`` are broken arbitrarily, so callers end the order with a
    unique key.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_row_tag", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    with_part = tagged.withColumn("_part", F.shiftright("_row_tag", 33))
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per sort partition: a bounded table, so a single-task window is fine.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = with_part.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_row_tag").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("bigint")
    )
    return numbered.drop("_part", "_offset", "_row_tag")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it; otherwise leave it to a shuffle join.

    The count stops after ``max_rows + 1`` rows, so checking a large side
    costs no full scan.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df

