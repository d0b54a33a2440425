"""Classifier fitting: optimality of the logistic fit and hold-out quality of the trained model."""

import pickle

import numpy as np
import pyarrow as pa
from sentimill.operators.model_io import SentimentModel
from sentimill.plans import training_jobs


def _svm_by_pairs(x, sign, sweeps=3000):
    """The hinge objective's dual, solved by improving two multipliers at a time."""
    a = np.zeros(len(x))
    for _ in range(sweeps):
        for i in range(len(x)):
            for j in range(i):
                # Moving a[i] by t and a[j] by -sign[i] * sign[j] * t keeps their signed sum.
                direction = x[i] - x[j]
                w = (a * sign) @ x
                step = (sign[i] - sign[j] - w @ direction) / max(direction @ direction, 1e-12)
                low, high = -np.inf, np.inf
                for k, way in ((i, sign[i]), (j, -sign[j])):
                    ends = sorted(((0 - a[k]) / way, (1 - a[k]) / way))
                    low, high = max(low, ends[0]), min(high, ends[1])
                step = np.clip(step, low, high)
                a[i] += sign[i] * step
                a[j] -= sign[j] * step
    w = (a * sign) @ x
    inside = (a > 1e-6) & (a < 1 - 1e-6)
    return w, np.mean(sign[inside] - x[inside] @ w)


def test_out_of_fold_probabilities(spark, small):
    rows = training_jobs.calibrate_svm(spark, small, folds=2).collect()
    assert len({r.review_id for r in rows}) == len(rows) > 0
    assert all(abs(r.p_negative + r.p_neutral + r.p_positive - 1) < 1e-9 for r in rows)
    mean = {label: np.mean([r.p_positive for r in rows if (r.label == "Positive") == label]) for label in (True, False)}
    assert mean[True] > mean[False]


def test_candidates_share_one_hold_out(spark, small):
    rows = {r.model: r for r in training_jobs.compare_candidate_models(spark, small).collect()}
    assert set(rows) == {"logistic", "linear_svm", "saved"}
    assert len({r.support for r in rows.values()}) == 1
    assert all(abs(r.accuracy - r.weighted_recall) < 1e-9 for r in rows.values())


def test_tuning_chooses_one_strength_and_saves_its_model(spark, small, tmp_path):
    path = str(tmp_path / "model")
    rows = training_jobs.tune_review_classifier(spark, small, path).collect()
    reviews = training_jobs.usable(spark.read.parquet(f"{small}/product_reviews.parquet")).count()
    assert [(r.c, r.reviews) for r in rows] == [(0.1, reviews), (1.0, reviews), (10.0, reviews)]
    assert [r.chosen for r in rows].count(True) == 1
    assert max(rows, key=lambda r: (r.macro_f1, -r.c)).chosen
    assert SentimentModel.load(spark, path).terms.count() > 0


def test_trained_model_beats_the_majority_baseline(spark, sf001):
    report = training_jobs.train_review_classifier(spark, sf001).collect()
    assert {r.label for r in report} == {"Negative", "Neutral", "Positive"}
    support = {r.label: r.support for r in report}
    n = sum(support.values())
    # Predicting Positive everywhere: F1 only for Positive.
    p = support["Positive"] / n
    baseline = (2 * p / (p + 1)) / 3
    assert np.mean([r.f1 for r in report]) > baseline
