"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables: the session's checkpoint folder, which all executors see."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return folder.rstrip("/")


def stored(table: DataFrame) -> DataFrame:
    """Write ``table`` once as Parquet in the shared folder and read it back.

    Later uses neither recompute it nor depend on the executors that made it.
    """
    spark = table.sparkSession
    path = f"{shared_folder(spark)}/table-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
