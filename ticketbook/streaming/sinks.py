"""Exactly-once micro-batch output without deleting anything.

Each micro-batch is written into its own attempt folder,
``<folder>/batch_id=<id>/attempt=<uuid>``.  A write first looks for an attempt
of that batch that committed (it holds ``_SUCCESS``) and writes nothing if one
exists, so a batch replayed after a restart is not written twice.  Readers
take exactly one committed attempt per batch, so an attempt that failed half
way (files published, marker missing) is never read, and a later attempt of
the same batch replaces it for readers.

``compact_batches`` writes all batches so far as one whole attempt of the last of
them.  Readers then start there; earlier batches stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: Starts the name of an attempt that holds its batch and all earlier ones.
_WHOLE = "attempt=whole-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _committed_attempts(spark: SparkSession, batch_dir: str) -> list[str]:
    jvm, root, fs = _fs(spark, batch_dir)
    if not fs.exists(root):
        return []
    return sorted(
        status.getPath().toString() for status in fs.listStatus(root)
        if status.isDirectory() and status.getPath().getName().startswith("attempt=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    )


def write_batch_once(batch: DataFrame, folder: str, batch_id: int) -> None:
    """Write ``batch`` for ``batch_id`` unless an attempt of that batch already committed."""
    batch_dir = f"{folder.rstrip('/')}/batch_id={batch_id}"
    if _committed_attempts(batch.sparkSession, batch_dir):
        return
    batch.write.mode("errorifexists").parquet(f"{batch_dir}/attempt={uuid.uuid4().hex}")


def committed_batches(spark: SparkSession, folder: str) -> list[str]:
    """The attempt folders to read, in batch order: the last whole one, if any, and one for each later batch."""
    jvm, root, fs = _fs(spark, folder)
    if not fs.exists(root):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()]
    chosen = []
    for batch_id in sorted((int(name.split("=")[1]) for name in names if name.startswith("batch_id=")), reverse=True):
        attempts = _committed_attempts(spark, f"{folder.rstrip('/')}/batch_id={batch_id}")
        whole = [path for path in attempts if f"/{_WHOLE}" in path]
        chosen += (whole or attempts)[:1]
        if whole:
            break
    return chosen[::-1]


def compact_batches(spark: SparkSession, folder: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write what ``merge`` makes of all committed batches as one; it must keep their columns.

    A stream may go on writing meanwhile: its later batches are read beside the result.
    """
    paths = committed_batches(spark, folder)
    if len(paths) > 1:
        last = paths[-1].rsplit("/", 1)[0]
        merge(spark.read.parquet(*paths)).write.parquet(f"{last}/{_WHOLE}{uuid.uuid4().hex}")


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All committed batches of ``folder``, with their ``batch_id``."""
    paths = committed_batches(spark, folder)
    if not paths:
        raise ValueError(f"no committed batches under {folder}")
    return spark.read.option("basePath", folder).parquet(*paths).drop("attempt")
