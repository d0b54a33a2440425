"""Batch scoring with the saved model and its evaluation on the rated reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.labels import label_sentiment
from ..operators import metrics
from ..operators.calibration import class_probabilities
from ..operators.features import tfidf_long_form
from ..operators.model_io import SentimentModel, coef_column, load_saved_model
from ..operators.scoring import with_scores
from ..session import scratch_path
from ..sources.tables import read_table


def score_reviews_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review scored by the saved model, exactly as the stream scores messages."""
    model = load_saved_model(spark, data_dir)
    reviews = read_table(spark, data_dir, "product_reviews").select("review_id", "reviewText")
    scored = with_scores(reviews, model)
    names = [f"score_{l.lower()}" for l in model.labels]
    return scored.select("review_id", "prediction",
                         *[F.get("scores", k).alias(n) for k, n in enumerate(names)])


def _labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_saved_model(spark, data_dir)
    reviews = read_table(spark, data_dir, "product_reviews").select("review_id", "reviewText", "overall")
    scored = with_scores(reviews, model)
    return scored.select(label_sentiment("overall").alias("label"), F.col("prediction").alias("predicted"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews by rating-derived label and saved-model prediction, all cells."""
    return metrics.confusion_matrix(_labelled_predictions(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per label of the saved model on the rated reviews."""
    return metrics.class_report(confusion_matrix(spark, data_dir))


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, macro and support-weighted averages of the saved model on the rated reviews."""
    return metrics.report_summary(confusion_matrix(spark, data_dir))


def explain_wrong_predictions(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Which words mislead the saved model: per true and predicted label, the ``top`` terms by their push.

    In a wrongly predicted review, a term pushes by its TF-IDF weight times the
    difference of its coefficients for the predicted and the true label. Pushes
    are added up over the reviews, and only sums above 0 are listed.
    """
    model = load_saved_model(spark, data_dir)
    reviews = read_table(spark, data_dir, "product_reviews").select("review_id", "reviewText", label_sentiment("overall").alias("label"))
    wrong = with_scores(reviews, model).where(F.col("label") != F.col("prediction")).select(
        F.struct("review_id", "label", F.col("prediction").alias("predicted")).alias("review"), model.tokens("reviewText").alias("tokens"))

    def coefficient(label: str) -> Column:
        return F.coalesce(*[F.when(F.col(f"review.{label}") == known, F.col(coef_column(known))) for known in model.labels])

    pushes = (tfidf_long_form(spark, wrong, "review", model.terms).join(model.terms, "term")
              .groupBy("review.label", "review.predicted", "term")
              .agg(F.sum(F.col("weight") * (coefficient("predicted") - coefficient("label"))).alias("push"), F.count("*").alias("reviews")))
    order = Window.partitionBy("label", "predicted").orderBy(F.round("push", 9).desc(), "term")
    return (pushes.where("push > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("label", "predicted", "rank", "term", "push", "reviews"))


def model_round_trip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Save the stored model to a folder, load it in a fresh session, score every review.

    The folder defaults to a new one under the shared checkpoint root. Loading a
    missing or damaged model raises, so the job stops instead of returning rows.
    """
    path = model_path or scratch_path(spark, "sentiment-model")
    load_saved_model(spark, data_dir).save(spark, path)
    fresh = spark.newSession()
    loaded = SentimentModel.load(fresh, path)
    reviews = read_table(fresh, data_dir, "product_reviews").select("review_id", "reviewText")
    return with_scores(reviews, loaded).select("review_id", "prediction")


def calibrated_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of every review from its pairwise SVM margins, calibrated on the rated ones."""
    margins = read_table(spark, data_dir, "svm_margins")
    pairs = {"neg_neu": ("Negative", "Neutral"), "neg_pos": ("Negative", "Positive"), "neu_pos": ("Neutral", "Positive")}
    return class_probabilities(margins, pairs).select("row_id", "p_negative", "p_neutral", "p_positive")


def rescore_failed_results(spark: SparkSession, data_dir: str, path: str | None = None, store: str | None = None) -> DataFrame:
    """Give stored results that a model failure left without a prediction the saved model's.

    ``store`` names the stored documents, by default the table ``result_docs``.
    The repaired store is written to ``path``, by default below the checkpoint
    folder, and returned: every document as it was, but for the predictions
    that were empty, with ``rescored`` telling which.
    """
    model = load_saved_model(spark, data_dir)
    stored = spark.read.parquet(store) if store else read_table(spark, data_dir, "result_docs")
    failed = F.col("prediction") == F.lit("")
    columns = ["_id", "asin", "reviewText", "prediction", "processingTime"]
    repaired = with_scores(stored.where(failed).select("_id", "asin", "reviewText", "processingTime"), model)
    whole = (stored.where(~failed).select(*columns, F.lit(False).alias("rescored"))
             .unionByName(repaired.select(*columns, F.lit(True).alias("rescored"))))
    path = path or scratch_path(spark, "repaired-results")
    whole.write.parquet(path)
    return spark.read.parquet(path).drop("processingTime")
