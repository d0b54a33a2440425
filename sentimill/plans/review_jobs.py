"""Jobs over the labelled review table: projection, labels, cleaning, tokens and features.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds the stored tables
(``product_reviews``, ``stop_words``, ``model_terms`` ...) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions.labels import LABELS, label_sentiment as sentiment_of
from ..operators import features as feat
from ..session import scratch_path, stored
from ..sources.tables import read_table


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_reviews")


def _stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return T.load_stop_words(read_table(spark, data_dir, "stop_words"))


def reviews_with_tokens(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """review_id (plus ``cols``) and the review's feature tokens."""
    stop = _stop_words(spark, data_dir)
    return _reviews(spark, data_dir).select(
        "review_id", *cols, T.feature_tokens("reviewText", stop).alias("tokens"))


def project_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training columns of every review, values unchanged: id, product, text, rating."""
    return _reviews(spark, data_dir).select("review_id", "asin", "reviewText", "overall")


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative below 3 stars, Neutral at exactly 3, Positive otherwise (3.5, null, NaN)."""
    return _reviews(spark, data_dir).select("review_id", "overall",
                                            sentiment_of("overall").alias("sentiment"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per label with their share, all labels listed: the imbalance training corrects."""
    counts = (_reviews(spark, data_dir).select(sentiment_of("overall").alias("sentiment"))
              .groupBy("sentiment").agg(F.count(F.lit(1)).alias("reviews")))
    grid = spark.createDataFrame([(l,) for l in LABELS], "sentiment string")
    full = grid.join(F.broadcast(counts), "sentiment", "left") \
               .select("sentiment", F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy(F.lit(1)))
    return full.select("sentiment", "reviews",
                       F.coalesce(F.try_divide(F.col("reviews").cast("double"), total), F.lit(0.0)).alias("share"))


def quarantine_training_reviews(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Reviews training drops for lack of usable text: null_text or blank_text.

    Written as a table to ``path``, by default below the checkpoint folder, and returned.
    """
    text = F.col("reviewText")
    reason = (F.when(text.isNull(), F.lit("null_text"))
               .when(T.is_blank(text), F.lit("blank_text")))
    path = path or scratch_path(spark, "quarantined-reviews")
    _reviews(spark, data_dir).select("review_id", reason.alias("reason")).where(F.col("reason").isNotNull()).write.parquet(path)
    return spark.read.schema("review_id bigint, reason string").parquet(path)


def text_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text under the full Unicode lower-case mapping."""
    return _reviews(spark, data_dir).select("review_id", T.text_lower("reviewText").alias("text"))


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text without the 32 ASCII punctuation marks."""
    return _reviews(spark, data_dir).select("review_id", T.strip_punctuation("reviewText").alias("text"))


def strip_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text without decimal digits of any script."""
    return _reviews(spark, data_dir).select("review_id", T.strip_digits("reviewText").alias("text"))


def squeeze_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text with white-space runs collapsed to one space and ends trimmed."""
    return _reviews(spark, data_dir).select("review_id", T.squeeze_whitespace("reviewText").alias("text"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text normalised for features: lower, no punctuation or digits, single spaces."""
    return _reviews(spark, data_dir).select("review_id", T.clean_text("reviewText").alias("cleaned"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens (two or more word characters) of the cleaned text, in order."""
    return _reviews(spark, data_dir).select(
        "review_id", T.tokenize(T.clean_text("reviewText")).alias("tokens"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without stop words, order and repeats of the rest kept."""
    return reviews_with_tokens(spark, data_dir)


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, term, n): how often each feature term occurs in each review."""
    return feat.review_terms(reviews_with_tokens(spark, data_dir), "review_id")


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted vocabulary of all reviews with document frequencies, no cut-off."""
    return feat.fit_vocabulary(reviews_with_tokens(spark, data_dir))


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed idf of every vocabulary term over all review rows."""
    return feat.fit_idf(reviews_with_tokens(spark, data_dir))


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit TF-IDF vectors over the saved model's vocabulary, long form."""
    docs = reviews_with_tokens(spark, data_dir)
    idf = read_table(spark, data_dir, "model_terms").select("term", "idf")
    return feat.tfidf_long_form(spark, docs, "review_id", idf)


def fit_tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit vocabulary and idf on all reviews, then their unit TF-IDF vectors, long form."""
    docs = reviews_with_tokens(spark, data_dir)
    idf = stored(feat.fit_idf(docs), "idf")
    return feat.tfidf_long_form(spark, docs, "review_id", idf)


def top_terms_by_class(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Per label, the ``top`` terms found in the most reviews of that label.

    The rank filter lets Spark keep only each task's best rows per label before
    the shuffle, so no label's whole vocabulary meets in one task.
    """
    docs = reviews_with_tokens(spark, data_dir, "overall")
    per_term = (docs.select(sentiment_of("overall").alias("sentiment"),
                            F.explode(F.array_distinct("tokens")).alias("term"))
                    .groupBy("sentiment", "term").agg(F.count(F.lit(1)).alias("reviews")))
    w = Window.partitionBy("sentiment").orderBy(F.col("reviews").desc(), F.col("term"))
    return (per_term.withColumn("rank", F.row_number().over(w))
                    .where(F.col("rank") <= top)
                    .select("sentiment", F.col("rank").cast("int").alias("rank"), "term", "reviews"))


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Exact 80/20 class-preserving split of all labelled reviews with a fixed seed."""
    from ..operators.split import stratified_split as split
    labelled = _reviews(spark, data_dir).select("review_id", sentiment_of("overall").alias("sentiment"))
    return split(labelled, "review_id", "sentiment", seed).select("review_id", "sentiment", "is_test")
