"""The keyed result table: replay removal, upserts by review, lossless CSV export.

A scored review is identified by (asin, reviewText) compared exactly. The
table's ``id`` is a name-based (MD5, version 3 layout) UUID of that pair, so
reruns and replays give the same id and distinct pairs distinct ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_KEY = ["asin", "reviewText"]

# CSV options that make a write / read round trip lossless: quotes escaped by
# doubling, spaces kept, multi-line fields, microsecond UTC times, and nulls
# written as \N so that an empty string stays an empty string.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "emptyValue": '""',
    # A code point that Unicode sets aside, so no text can be mistaken for it.
    "nullValue": "\uffff",
}


def review_uuid(asin: Column | str, text: Column | str) -> Column:
    """Deterministic UUID-shaped id of (asin, text); the length prefix keeps pairs apart."""
    a = F.col(asin) if isinstance(asin, str) else asin
    t = F.col(text) if isinstance(text, str) else text
    h = F.md5(F.concat_ws("", F.length(a).cast("string"), F.lit(":"), a, t))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("3"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))


def first_stored(docs: DataFrame) -> DataFrame:
    """One row per scored review from its earliest document (ties: smallest _id).

    The pick is a min_by aggregate, combined map-side before the shuffle.
    """
    order = F.struct("processingTime", "_id")
    pick = F.min_by(F.struct("prediction", "processingTime"), order)
    return (docs.groupBy(*RESULT_KEY).agg(pick.alias("_first"))
                .select(review_uuid("asin", "reviewText").alias("id"), "asin",
                        F.col("reviewText").alias("review_text"),
                        F.col("_first.prediction").alias("prediction"),
                        F.col("_first.processingTime").alias("processing_time")))


TABLE_COLUMNS = ["asin", "review_text", "prediction", "processing_time", "_id", "ids"]


def to_table_rows(docs: DataFrame) -> DataFrame:
    """Result documents in the keyed table's layout, each its own one-document entry."""
    return docs.select(F.col("asin"), F.col("reviewText").alias("review_text"), "prediction",
                       F.col("processingTime").alias("processing_time"), "_id",
                       F.array("_id").alias("ids"))


def merge_table_rows(rows: DataFrame) -> DataFrame:
    """Collapse table-layout rows to one per key.

    The winner is the latest processing_time, ties to the largest _id; ``ids``
    gathers every document id seen for the key, so versions is the number of
    distinct documents. The merge is order-independent and idempotent:
    merging a batch twice, or in any order, gives the same table.
    """
    order = F.struct("processing_time", "_id")
    win = F.max_by(F.struct("prediction", "processing_time", "_id"), order)
    merged = rows.groupBy("asin", "review_text").agg(
        win.alias("_w"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("ids"))
    return merged.select("asin", "review_text", F.col("_w.prediction").alias("prediction"),
                         F.col("_w.processing_time").alias("processing_time"),
                         F.col("_w._id").alias("_id"), "ids")


def merge_results(table: DataFrame | None, docs: DataFrame) -> DataFrame:
    """Upsert result documents into the keyed table (None for an empty table)."""
    incoming = to_table_rows(docs)
    return merge_table_rows(incoming if table is None else table.select(*TABLE_COLUMNS).unionByName(incoming))


def result_table_view(table: DataFrame) -> DataFrame:
    """The published columns of the upserted table."""
    return table.select("asin", "review_text", "prediction", "processing_time",
                        F.size("ids").cast("long").alias("versions"))


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header, replacing the folder's previous export."""
    writer = df.write.mode("overwrite")
    for k, v in CSV_OPTIONS.items():
        if k not in ("multiLine",):
            writer = writer.option(k, v)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    reader = spark.read.schema(schema)
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, "" if k == "emptyValue" else v)
    return reader.csv(path)
