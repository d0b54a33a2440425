"""Jobs over stored product pages: product id, reviews, messages and scores.

Every job parses each page once (see ``sources.pages``); pages with empty
html produce nothing. Pages are independent rows, so extraction never
shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.messages import encode_json, product_key
from ..operators.model_io import load_saved_model
from ..operators.scoring import with_prediction
from ..sources.pages import extract_pages
from ..sources.tables import read_table
from ..sources.topic import publish


def parsed_pages(pages: DataFrame) -> DataFrame:
    """(page_id, page) with page = struct(asin, reviews) for every non-empty page."""
    return (pages.where(F.col("html") != F.lit(""))
                 .select("page_id", extract_pages("html").alias("page")))


def page_reviews(parsed: DataFrame) -> DataFrame:
    """One row per extracted review: page_id, review_index, asin and the review fields."""
    return (parsed.select("page_id", F.col("page.asin").alias("asin"),
                          F.posexplode_outer("page.reviews").alias("review_index", "r"))
                  .where(F.col("review_index").isNotNull())
                  .select("page_id", F.col("review_index").cast("int").alias("review_index"), "asin",
                          "r.customer_name", "r.review_date", "r.review_text", "r.review_title"))


def review_messages_of(parsed: DataFrame) -> DataFrame:
    """Keyed messages of extracted reviews: key, asin and reviewText (nulls kept)."""
    reviews = page_reviews(parsed)
    return reviews.select("page_id", "review_index", product_key("asin").alias("key"), "asin",
                          F.col("review_text").alias("reviewText"))


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_pages(read_table(spark, data_dir, "review_pages"))


def extract_product_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-empty page's product id from its hidden ASIN input ('' when missing)."""
    return _parsed(spark, data_dir).select("page_id", F.col("page.asin").alias("asin"))


def extract_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer name, date, text and title of every kept review block of every page."""
    return page_reviews(_parsed(spark, data_dir)).drop("asin")


def flatten_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message record per extracted review: page's product id and the review text."""
    return page_reviews(_parsed(spark, data_dir)).select(
        "page_id", "review_index", "asin", F.col("review_text").alias("reviewText"))


def publish_page_reviews(spark: SparkSession, data_dir: str, servers: str | None = None,
                         path: str | None = None) -> DataFrame:
    """Keyed {asin, reviewText} messages of every extracted review, published when a
    broker or output path is given."""
    out = review_messages_of(_parsed(spark, data_dir))
    publish(out.select("key", encode_json("asin", "reviewText").alias("value")), servers=servers, path=path)
    return out


def score_page_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted reviews that pass the stream's validation, scored by the saved model."""
    model = load_saved_model(spark, data_dir)
    rows = flatten_reviews(spark, data_dir).where(
        (F.col("asin") != F.lit("")) & F.col("reviewText").isNotNull() & (F.col("reviewText") != F.lit("")))
    return with_prediction(rows.select("page_id", "review_index", "asin", "reviewText"), model)
