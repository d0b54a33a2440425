"""Models above the broadcast bound give the same results as those within it."""

import pytest

from sentimill.operators import features
from sentimill.plans import json_jobs, message_jobs, page_jobs, scoring_jobs
from sentimill.streaming import jobs as streams
from tests.helpers import assert_rows_equal

JOBS = {
    "reviews": scoring_jobs.score_reviews_batch,
    "messages": message_jobs.guarded_prediction,
    "pages": page_jobs.score_page_reviews,
    "replay files": json_jobs.score_replay_file,
    "stream": lambda spark, path: streams.score_review_stream(spark, path, console=False).drop("processingTime"),
}


@pytest.mark.parametrize("name", JOBS)
def test_scoring_does_not_depend_on_the_bound(spark, small, monkeypatch, name):
    expected = [tuple(r) for r in JOBS[name](spark, small).collect()]
    monkeypatch.setattr(features, "MAX_BROADCAST_TERMS", 1000)
    monkeypatch.setattr(features.TermVectorizer, "__init__", None)  # a broadcast would fail
    assert expected
    assert_rows_equal([tuple(r) for r in JOBS[name](spark, small).collect()], expected)
