"""Training jobs: split, features, SMOTE, classifiers, evaluation and the saved model.

The training recipe: keep reviews with usable text, label them from the
rating, hold out an exact stratified 20% with a fixed seed, fit vocabulary and
idf on the training rows only, weight count x idf with unit length, grow the
smaller classes by SMOTE over five neighbours, fit multinomial logistic
regression (L2, C = 1), and save cleaner, vocabulary, idf and classifier as
one model (SMOTE is a training step only and is not part of it).
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import LABELS, label_sentiment
from ..functions.text import feature_tokens, is_blank, load_stop_words
from ..operators import features as feat
from ..operators import metrics
from ..operators.calibration import class_probabilities
from ..operators.linear_models import FitReport, fit_linear_svm, fit_logistic
from ..operators.model_io import SentimentModel, coef_column, load_saved_model
from ..operators.neighbors import approx_neighbors, exact_neighbors
from ..operators.ordering import with_global_index
from ..operators.scoring import score_tokens
from ..operators.smote import smote
from ..operators.stages import LogisticClassifier, TextCleaner, TfIdf, named_stages
from ..operators.split import stratified_folds, stratified_split
from ..session import scratch_path, stored
from ..sources import json_docs as J
from ..sources.tables import read_table
from .json_jobs import dump_lines
from .message_jobs import filter_valid_messages

SEED = 42
REPORT_COLUMNS = ["label", "support", "precision", "recall", "f1"]


@dataclass
class Prepared:
    vocab: feat.TermTable
    train: DataFrame      # id, label, terms, weights (after SMOTE for resampled=True)
    test: DataFrame       # id, label, tokens; all rows where none are held out
    stop_words: list[str]
    labels: list[str]


def usable(rows: DataFrame, text_col: str = "reviewText") -> DataFrame:
    """Rows whose text is neither null nor white space only."""
    return rows.where(F.col(text_col).isNotNull() & ~is_blank(text_col))


def prepare(spark: SparkSession, rows: DataFrame, stop_words: list[str], seed: int = SEED,
            holdout: bool = True, resample: bool = True, approximate_neighbors: bool = False) -> Prepared:
    """Split, fit TF-IDF on training rows, vectorise them, and rebalance them by SMOTE.

    ``rows``: (id, reviewText, label). SMOTE looks for exact neighbours, whose
    cost grows with the square of a class; ``approximate_neighbors`` bounds it.
    """
    tokens = rows.select("id", "label", feature_tokens("reviewText", stop_words).alias("tokens"))
    if holdout:
        tokens = stratified_split(tokens, "id", "label", seed).persist()
        train_tokens = tokens.where(~F.col("is_test"))
        test_tokens = tokens.where(F.col("is_test"))
    else:
        tokens = tokens.persist()
        train_tokens = test_tokens = tokens
    return prepare_on(spark, train_tokens, test_tokens, stop_words, seed, resample, approximate_neighbors)


def prepare_on(spark: SparkSession, train_tokens: DataFrame, test_tokens: DataFrame, stop_words: list[str],
               seed: int = SEED, resample: bool = True, approximate_neighbors: bool = False) -> Prepared:
    """As ``prepare``, for rows (id, label, tokens) that are already split."""
    idf = feat.fit_idf(train_tokens)
    vocab = feat.collect_term_table(idf)
    vec = feat.TermVectorizer(spark, vocab)

    def vectors(df: DataFrame) -> DataFrame:
        v = df.select("id", "label", vec.vectors("tokens").alias("_v"))
        return v.select("id", "label", F.col("_v.terms").alias("terms"), F.col("_v.weights").alias("weights"))

    train = vectors(train_tokens).persist()
    if resample:
        search = approx_neighbors if approximate_neighbors else exact_neighbors
        neighbors = stored(search(train, "label"), "neighbors")
        grown = stored(smote(train, neighbors, "label", seed), "training-rows")
        train = grown.select(F.col("row_id").alias("id"), F.col("sentiment").alias("label"), "terms", "weights")
    labels = sorted(LABELS)
    return Prepared(vocab, train, test_tokens.select("id", "label", "tokens"), stop_words, labels)


def _with_y(df: DataFrame, labels: list[str]) -> DataFrame:
    y = None
    for i, l in enumerate(labels):
        y = F.when(F.col("label") == F.lit(l), F.lit(i)) if y is None else y.when(F.col("label") == F.lit(l), F.lit(i))
    return df.withColumn("y", y)


def fit_logistic_model(spark: SparkSession, prep: Prepared, c: float = 1.0) -> tuple[SentimentModel, FitReport]:
    coef, intercepts, report = fit_logistic(spark, _with_y(prep.train, prep.labels), prep.vocab.terms,
                                            len(prep.labels), c)
    columns = {coef_column(label): coef[k] for k, label in enumerate(prep.labels)}
    terms = spark.createDataFrame(pa.table({"term": prep.vocab.terms, "idf": prep.vocab.idf, **columns}))
    model = SentimentModel(prep.labels, [float(b) for b in intercepts], prep.stop_words, terms)
    return model, report


def model_predictions(model: SentimentModel, prep: Prepared) -> DataFrame:
    """(label, predicted) of the hold-out rows."""
    return score_tokens(prep.test, F.col("tokens"), model).select("label", F.col("prediction").alias("predicted"))


def _report(matrix: DataFrame) -> DataFrame:
    return metrics.class_report(matrix).select(*REPORT_COLUMNS)


def holdout_report(model: SentimentModel, prep: Prepared) -> DataFrame:
    """Per-label support, precision, recall and F1 of the model on the hold-out rows."""
    return _report(metrics.confusion_matrix(model_predictions(model, prep)))


def _labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = read_table(spark, data_dir, "product_reviews")
    return usable(reviews).select(F.col("review_id").alias("id"), "reviewText",
                                  label_sentiment("overall").alias("label"))


def train_and_report(spark: SparkSession, rows: DataFrame, stop_words: list[str],
                     model_path: str | None) -> DataFrame:
    prep = prepare(spark, rows, stop_words)
    model, fit = fit_logistic_model(spark, prep)
    print(f"logistic regression: converged={fit.converged} iterations={fit.iterations} "
          f"objective={fit.objective:.6f} max|grad|={fit.grad_norm:.2e}", flush=True)
    model.save(spark, model_path or scratch_path(spark, "trained-sentiment-model"))
    return holdout_report(model, prep)


def train_review_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on rated reviews, save the model, report hold-out quality per label."""
    stop = load_stop_words(read_table(spark, data_dir, "stop_words"))
    return train_and_report(spark, _labelled_reviews(spark, data_dir), stop, model_path)


def tune_review_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None,
                           strengths: Sequence[float] = (0.1, 1.0, 10.0), folds: int = 3, seed: int = SEED) -> DataFrame:
    """Choose C by cross-validation, train the model with it on all usable reviews, and save it.

    Every setting meets the same folds; vocabulary, weights and added rows come
    from a fold's training rows alone. Returns each setting's mean accuracy and
    macro F1; the highest F1 is chosen, of equal ones the smallest C.
    """
    stop = load_stop_words(read_table(spark, data_dir, "stop_words"))
    rows = _labelled_reviews(spark, data_dir).select("id", "label", feature_tokens("reviewText", stop).alias("tokens"))
    dealt = stored(stratified_folds(rows, "id", "label", folds, seed), "folds")
    results = {c: [] for c in strengths}
    for fold in range(folds):
        prep = prepare_on(spark, dealt.where(F.col("fold") != fold), dealt.where(F.col("fold") == fold), stop, seed)

        def quality(c: float) -> Row:
            model, _ = fit_logistic_model(spark, prep, c)
            return metrics.report_summary(metrics.confusion_matrix(model_predictions(model, prep)).persist()).first()

        # A fit is many short jobs, so the settings share the executors well.
        with ThreadPoolExecutor(max_workers=len(strengths)) as pool:
            for c, found in zip(strengths, pool.map(quality, strengths)):
                results[c].append(found)
    means = {c: (sum(r.support for r in found), float(np.mean([r.accuracy for r in found])), float(np.mean([r.macro_f1 for r in found])))
             for c, found in results.items()}
    chosen = min(strengths, key=lambda c: (-means[c][2], c))
    model, _ = fit_logistic_model(spark, prepare_on(spark, dealt, dealt, stop, seed), chosen)
    model.save(spark, model_path or scratch_path(spark, "tuned-sentiment-model"))
    return spark.createDataFrame([(float(c), *means[c], c == chosen) for c in strengths],
                                 "c double, reviews long, accuracy double, macro_f1 double, chosen boolean")


def train_from_json_dump(spark: SparkSession, data_dir: str, model_path: str | None = None, files: str | None = None,
                         rejected_path: str | None = None) -> DataFrame:
    """Train and save the model straight from JSON-lines dumps: the stored table's, or those on disk at ``files``.

    A file with a bad line is left out as a whole. Such files are listed, with
    their number of bad lines, in a table at ``rejected_path``, by default below
    the checkpoint folder.
    """
    stop = load_stop_words(read_table(spark, data_dir, "stop_words"))
    parsed = stored(J.parse_dump_lines(dump_lines(spark, data_dir, files)), "dump-lines")
    rejected_path = rejected_path or scratch_path(spark, "rejected-dump-files")
    J.files_with_bad_lines(parsed).write.parquet(rejected_path)
    print(f"files with bad lines, left out: {spark.read.parquet(rejected_path).count()}, listed in {rejected_path}", flush=True)
    records = J.failfast_records(parsed)
    records = with_global_index(usable(records), ["file_name", "line_no"], "id")
    rows = records.select("id", "reviewText", label_sentiment("overall").alias("label"))
    return train_and_report(spark, rows, stop, model_path)


def assemble_serving_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit cleaner, TF-IDF and classifier, save them as one serving model (without SMOTE),
    and return the saved model's term table read back from storage."""
    path = model_path or scratch_path(spark, "serving-model")
    train_review_classifier(spark, data_dir, path).collect()
    return SentimentModel.load(spark, path).terms


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the served model's multinomial logistic regression on all usable reviews.

    One row per label and term, plus one per label with a null term for the
    intercept (intercepts centred, since only their differences matter).
    """
    stop = load_stop_words(read_table(spark, data_dir, "stop_words"))
    prep = prepare(spark, _labelled_reviews(spark, data_dir), stop, holdout=False, resample=False)
    coef, intercepts, fit = fit_logistic(spark, _with_y(prep.train, prep.labels), prep.vocab.terms,
                                         len(prep.labels))
    print(f"logistic regression: converged={fit.converged} iterations={fit.iterations}", flush=True)
    terms = [*prep.vocab.terms, None]
    parts = [pa.table({"label": [label] * len(terms), "term": terms, "coefficient": np.append(coef[k], intercepts[k])})
             for k, label in enumerate(prep.labels)]
    return spark.createDataFrame(pa.concat_tables(parts))


def chain_model_stages(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit cleaner, TF-IDF and classifier as one chain on all usable reviews, save it, and predict topic messages.

    The chain is saved to ``path``, by default below the checkpoint folder, and
    the loaded copy gives every valid message's probabilities and label.
    """
    stop = load_stop_words(read_table(spark, data_dir, "stop_words"))
    chain = Pipeline(stages=[TextCleaner(), TfIdf(stopWords=stop), LogisticClassifier()]).fit(_labelled_reviews(spark, data_dir))
    path = path or scratch_path(spark, "model-chain")
    chain.write().overwrite().save(path)
    found = PipelineModel.load(path).transform(filter_valid_messages(spark, data_dir))
    labels = named_stages(chain)["LogisticClassifierModel"].getOrDefault("labels")
    shares = [F.get("probability", labels.index(label)) if label in labels else F.lit(0.0) for label in sorted(LABELS)]
    return found.select("partition", "offset", *(share.alias(f"p_{label.lower()}") for share, label in zip(shares, sorted(LABELS))), "prediction")


def _pairs(labels: list[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(labels) for b in labels[i + 1:]]


def fit_svm_pairs(spark: SparkSession, train: DataFrame, vocab: feat.TermTable, labels: list[str]) -> feat.TermTable:
    """One SVM per label pair, as the columns of one coefficient table.

    The pairs are independent, so their jobs run concurrently.
    """
    def fit(pair):
        a, b = pair
        rows = train.where(F.col("label").isin(a, b)).withColumn("y", F.when(F.col("label") == F.lit(b), 1).otherwise(0))
        coefficients, intercept, report = fit_linear_svm(spark, rows, vocab.terms)
        print(f"svm {a}/{b}: converged={report.converged} iterations={report.iterations}", flush=True)
        return coefficients, intercept

    pairs = _pairs(labels)
    with ThreadPoolExecutor(max_workers=len(pairs)) as pool:
        fits = list(pool.map(fit, pairs))
    return feat.TermTable(vocab.terms, vocab.idf, np.stack([w for w, _ in fits], axis=1), np.array([b for _, b in fits]))


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-versus-one linear SVMs (hinge, C = 1) on all usable reviews: coefficients per pair."""
    stop = load_stop_words(read_table(spark, data_dir, "stop_words"))
    prep = prepare(spark, _labelled_reviews(spark, data_dir), stop, holdout=False, resample=False)
    svm = fit_svm_pairs(spark, prep.train, prep.vocab, prep.labels)
    terms = [*svm.terms, None]
    parts = [pa.table({"label_a": [a] * len(terms), "label_b": [b] * len(terms), "term": terms,
                       "coefficient": np.append(svm.coef[:, k], svm.intercepts[k])})
             for k, (a, b) in enumerate(_pairs(prep.labels))]
    return spark.createDataFrame(pa.concat_tables(parts))


def svm_votes(scores: DataFrame, pairs: list[tuple[str, str]], labels: list[str]) -> DataFrame:
    """One-vs-one prediction: most pairwise wins, ties to the alphabetically first label."""
    votes = {l: F.lit(0) for l in labels}
    for p, (a, b) in enumerate(pairs):
        win_b = F.get(F.col("scores"), p) > 0
        votes[b] = votes[b] + F.when(win_b, 1).otherwise(0)
        votes[a] = votes[a] + F.when(win_b, 0).otherwise(1)
    best = F.greatest(*votes.values())
    pick = None
    for l in sorted(labels):
        cond = votes[l] == best
        pick = F.when(cond, F.lit(l)) if pick is None else pick.when(cond, F.lit(l))
    return scores.select("label", pick.alias("predicted"))


@dataclass
class Candidates:
    """Two new classifiers' confusion matrices on one hold-out, and what they were prepared from."""

    prepared: Prepared
    matrices: dict[str, DataFrame]


def train_candidates(spark: SparkSession, data_dir: str) -> Candidates:
    """Train logistic regression and one-versus-one SVMs on the same rows."""
    stop = load_stop_words(read_table(spark, data_dir, "stop_words"))
    prep = prepare(spark, _labelled_reviews(spark, data_dir), stop)
    model, _ = fit_logistic_model(spark, prep)
    svm = fit_svm_pairs(spark, prep.train, prep.vocab, prep.labels)
    margins = prep.test.select("label", feat.TermVectorizer(spark, svm).scores("tokens").alias("scores"))
    return Candidates(prep, {
        "logistic": metrics.confusion_matrix(model_predictions(model, prep)),
        "linear_svm": metrics.confusion_matrix(svm_votes(margins, _pairs(prep.labels), prep.labels)),
    })


def _by_model(reports: dict[str, DataFrame]) -> DataFrame:
    named = [report.select(F.lit(name).alias("model"), "*") for name, report in reports.items()]
    return reduce(DataFrame.unionByName, named)


def evaluate_review_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression and one-vs-one linear SVM on one shared split: class reports.

    Each model's accuracy and averages are printed; ``compare_candidate_models`` returns them.
    """
    matrices = train_candidates(spark, data_dir).matrices
    _by_model({name: metrics.report_summary(matrix) for name, matrix in matrices.items()}).show(truncate=False)
    return _by_model({name: _report(matrix) for name, matrix in matrices.items()})


def compare_candidate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and averages of two newly trained models and the saved one on the same hold-out reviews."""
    found = train_candidates(spark, data_dir)
    saved = model_predictions(load_saved_model(spark, data_dir), found.prepared)
    matrices = found.matrices | {"saved": metrics.confusion_matrix(saved)}
    return _by_model({name: metrics.report_summary(matrix) for name, matrix in matrices.items()})


def calibrate_svm(spark: SparkSession, data_dir: str, folds: int = 3, seed: int = SEED) -> DataFrame:
    """Class probabilities of every usable review from linear SVMs that were not trained on it.

    Reviews are dealt into folds by a hash of their id. The margins of a fold
    come from SVMs fitted on the other folds; the sigmoids that turn margins into
    probabilities are fitted on the margins of all folds.
    """
    stop = load_stop_words(read_table(spark, data_dir, "stop_words"))
    prep = prepare(spark, _labelled_reviews(spark, data_dir), stop, holdout=False, resample=False)
    fold = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(folds))
    pairs = {f"{a}_{b}".lower(): (a, b) for a, b in _pairs(prep.labels)}
    parts = []
    for k in range(folds):
        svm = feat.TermVectorizer(spark, fit_svm_pairs(spark, prep.train.where(fold != k), prep.vocab, prep.labels))
        margins = prep.test.where(fold == k).select("id", "label", svm.scores("tokens").alias("scores"))
        parts.append(margins.select("id", "label", *[F.get("scores", i).alias(name) for i, name in enumerate(pairs)]))
    margins = stored(reduce(DataFrame.unionByName, parts), "margins")
    return class_probabilities(margins, pairs).select(
        F.col("id").alias("review_id"), "label", "p_negative", "p_neutral", "p_positive")
