"""Probabilities from pairwise margins, and repairs and scores that use the saved model."""

import math

import pytest
from sentimill.plans import json_jobs, scoring_jobs


def test_every_row_has_probabilities(spark, sf001):
    rows = scoring_jobs.calibrated_probabilities(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/svm_margins.parquet").count()
    assert all(min(r[1:]) >= -1e-9 and abs(sum(r[1:]) - 1) < 1e-9 for r in rows)


def test_repair_fills_empty_predictions_only(spark, sf001, tmp_path):
    before = {r["_id"]: r for r in spark.read.parquet(f"{sf001}/result_docs.parquet").collect()}
    after = scoring_jobs.rescore_failed_results(spark, sf001, path=str(tmp_path / "repaired")).collect()
    assert not scoring_jobs.rescore_failed_results(spark, sf001, store=str(tmp_path / "repaired")).where("rescored").count()
    assert {r["_id"] for r in after} == set(before) and len(after) == len(before)
    assert all(r["prediction"] and r["rescored"] == (before[r["_id"]]["prediction"] == "") for r in after)
    assert all(r["rescored"] or r["prediction"] == before[r["_id"]]["prediction"] for r in after)


def test_dump_records_are_scored_one_for_one(spark, sf001):
    valid = json_jobs.load_review_dump(spark, sf001).where("is_valid").select("file_name", "line_no")
    scored = json_jobs.score_dump_records(spark, sf001)
    assert scored.select("file_name", "line_no").exceptAll(valid).isEmpty() and scored.count() == valid.count()
    assert scored.where("prediction IS NULL").isEmpty()
