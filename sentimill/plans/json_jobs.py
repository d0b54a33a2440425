"""Jobs over raw JSON inputs: review dumps (JSON lines) and replay files (JSON arrays)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.model_io import load_saved_model
from ..operators.scoring import with_prediction
from ..session import scratch_path
from ..sources import json_docs as J
from ..sources.tables import read_table
from ..sources.topic import publish


def dump_lines(spark: SparkSession, data_dir: str, files: str | None = None) -> DataFrame:
    """The lines of review dumps: from the stored table, or from files on disk where ``files`` names them."""
    return J.read_dump_files(spark, files) if files else read_table(spark, data_dir, "review_dump_lines")


def replay_files(spark: SparkSession, data_dir: str, files: str | None = None) -> DataFrame:
    """Replay files: from the stored table, or from disk where ``files`` names them."""
    return J.read_replay_files(spark, files) if files else read_table(spark, data_dir, "replay_files")


def load_review_dump(spark: SparkSession, data_dir: str, path: str | None = None, files: str | None = None) -> DataFrame:
    """Load dump lines with the training schema; returns the table they were loaded into.

    The table lies at ``path``, by default below the checkpoint folder. Valid
    records are its part ``is_valid=true``; the other part is the quarantine,
    which names file and line of every line that is not one JSON object.
    """
    parsed = J.parse_dump_lines(dump_lines(spark, data_dir, files))
    path = path or scratch_path(spark, "review-dump")
    parsed.write.partitionBy("is_valid").parquet(path)
    return spark.read.schema(parsed.schema).parquet(path).select(parsed.columns)


def scan_json_lines(spark: SparkSession, data_dir: str, files: str | None = None) -> DataFrame:
    """Fail-fast load: a dump file loads only if every non-blank line is one JSON object."""
    return J.failfast_records(J.parse_dump_lines(dump_lines(spark, data_dir, files)))


def rejected_dump_files(spark: SparkSession, data_dir: str, files: str | None = None) -> DataFrame:
    """Dump files the fail-fast load rejects, with their number of bad lines."""
    return J.files_with_bad_lines(J.parse_dump_lines(dump_lines(spark, data_dir, files)))


def scan_json_array(spark: SparkSession, data_dir: str, files: str | None = None) -> DataFrame:
    """Replay files as one row per object element: asin, reviewText, overall."""
    return J.element_fields(J.replay_elements(replay_files(spark, data_dir, files)))


def unreadable_replay_files(spark: SparkSession, data_dir: str, files: str | None = None) -> DataFrame:
    """Replay files that are not one JSON array or object, with the reason."""
    return J.unreadable_replay_files(replay_files(spark, data_dir, files))


def replay_file_to_topic(spark: SparkSession, data_dir: str, servers: str | None = None,
                         path: str | None = None, files: str | None = None) -> DataFrame:
    """One unkeyed UTF-8 JSON message per replay-file element, in file order.

    The messages are published to the topic of ``servers``, or to the archive at
    ``path``, by default a new one below the checkpoint folder.
    """
    out = J.replay_messages(replay_files(spark, data_dir, files))
    publish(out.select("value"), servers=servers, path=path)
    return out


def score_replay_file(spark: SparkSession, data_dir: str, files: str | None = None) -> DataFrame:
    """Replay-file reviews scored as the stream would score them after the topic."""
    model = load_saved_model(spark, data_dir)
    rows = scan_json_array(spark, data_dir, files).select(
        "file_name", "position",
        F.coalesce("asin", F.lit("")).alias("asin"), F.coalesce("reviewText", F.lit("")).alias("reviewText"))
    kept = rows.where((F.col("asin") != "") & (F.col("reviewText") != ""))
    return with_prediction(kept, model)


def score_dump_records(spark: SparkSession, data_dir: str, files: str | None = None,
                       quarantine_path: str | None = None) -> DataFrame:
    """Score every valid record of the review dumps with the saved model.

    Lines come from the stored table, or from dump files on disk where ``files``
    names them. Invalid lines give no row; their file and line number are
    written to ``quarantine_path``, by default below the checkpoint folder.
    """
    model = load_saved_model(spark, data_dir)
    parsed = J.parse_dump_lines(dump_lines(spark, data_dir, files))
    parsed.where(~F.col("is_valid")).select("file_name", "line_no").write.parquet(quarantine_path or scratch_path(spark, "bad-dump-lines"))
    return with_prediction(parsed.where("is_valid").select("file_name", "line_no", "asin", "reviewText", "overall"), model)
