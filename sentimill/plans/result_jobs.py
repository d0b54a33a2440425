"""Jobs over stored scoring results: keyed table, upserts and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.results import first_stored, merge_results, read_csv, result_table_view, write_csv
from ..session import scratch_path
from ..sources.tables import read_table

RESULT_DOCS_SCHEMA = "_id string, asin string, reviewText string, prediction string, processingTime timestamp"
RESULT_TABLE_SCHEMA = ("id string, asin string, review_text string, prediction string, "
                       "processing_time timestamp")


def results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored results as the keyed snake-case table, one row per scored review, replays removed."""
    return first_stored(read_table(spark, data_dir, "result_docs"))


def upsert_scored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result micro-batches merged into the keyed table; each review once, latest prediction.

    The merge keeps, per review, the document with the latest processingTime
    (ties: largest _id) and counts distinct documents. Because that merge is
    order-independent and idempotent, folding every micro-batch in time order
    gives the same table as merging all of them in one aggregation, which is
    what runs here; the stream job applies the same merge batch by batch.
    """
    return result_table_view(merge_results(None, read_table(spark, data_dir, "result_docs")))


def export_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export stored results as CSV with a header; returns the files read back."""
    out = path or scratch_path(spark, "result-docs-csv")
    docs = read_table(spark, data_dir, "result_docs").select(
        "_id", "asin", "reviewText", "prediction", "processingTime")
    write_csv(docs, out)
    return read_csv(spark, out, RESULT_DOCS_SCHEMA)


def export_result_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The keyed result table exported as CSV with a header; returns the files read back."""
    out = path or scratch_path(spark, "result-table-csv")
    write_csv(results_table(spark, data_dir), out)
    return read_csv(spark, out, RESULT_TABLE_SCHEMA)
