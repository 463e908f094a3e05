"""Durable cuts of the lineage.

An iterative job stores its intermediate tables in the shared folder that the
session names in ``spark.checkpoint.dir``. A lost executor then costs a reread,
not a recomputation of every earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import scratch_path


def saved(frame: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written as Parquet to shared storage and read back."""
    spark = frame.sparkSession
    path = scratch_path(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
