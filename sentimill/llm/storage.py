"""Intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.session import scratch_path


def settle(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame below the checkpoint folder and return it read back.

    The work behind it is then done once, survives the loss of executors, and
    its size is known to the planner, which decides by it whether to broadcast.
    """
    path = scratch_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def texts(documents: DataFrame) -> DataFrame:
    """The ids and texts of documents that have an id."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.col("text").cast("string").alias("text")).filter("doc_id IS NOT NULL")
