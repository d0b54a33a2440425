"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept. All but the last return the
columns of ``documents``; the last returns one row per packed piece.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.llm.decontamination import find_contamination
from sentimill.llm.jobs import tokenizer_file
from sentimill.llm.near_duplicates import near_duplicates
from sentimill.llm.packing import pack_documents
from sentimill.llm.personal_data import find_personal_data, mask
from sentimill.llm.quality import quality_rules
from sentimill.llm.storage import settle
from sentimill.sources.tables import read_table


def _keep(documents: DataFrame, ids: DataFrame) -> DataFrame:
    return documents.join(ids.select("doc_id"), "doc_id", "left_semi").select(documents.columns)


def drop_poor_text(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return _keep(documents, quality_rules(documents).filter("kept"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _keep(documents, near_duplicates(documents).filter("kept"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark text."""
    return _keep(documents, find_contamination(documents, read_table(spark, data_dir, "benchmark")).filter("NOT contaminated"))


def mask_personal_data(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count characters anew; a repeated row stays one."""
    spans = find_personal_data(documents).filter(F.size("spans") > 0).select("doc_id", F.col("spans").alias("personal_data")).dropDuplicates(["doc_id"])
    masked = documents.join(spans, "doc_id", "left").withColumn(
        "text", F.when(F.col("personal_data").isNull(), F.col("text")).otherwise(mask("text", "personal_data")))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        masked = masked.withColumn("n_chars", F.when(F.col("personal_data").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(kind)))
    return masked.select(documents.columns)


def pack(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return pack_documents(documents, tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_poor_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    documents = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        documents = settle(stage(spark, documents, data_dir), "pipeline-stage")
    return documents
