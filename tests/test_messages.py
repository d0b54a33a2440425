"""Message decoding, validation and encoding against a plain-Python reading of each body."""

import ast
import json

import pandas as pd

from sentimill.plans import message_jobs


def _field(v):
    if v is None:
        return ""
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def py_decode(value):
    """(reason, asin, reviewText) of one body, read with Python's own JSON parser."""
    if value is None:
        return "null_value", "", ""
    text = bytes(value).decode("utf-8", "replace").strip(" \t\r\n")
    try:
        obj = json.loads(text)
    except ValueError:
        try:
            obj = ast.literal_eval(text) if text.startswith("{'") else None
        except (ValueError, SyntaxError):
            obj = None
    if not isinstance(obj, dict):
        return "not_object", "", ""
    asin, text_ = _field(obj.get("asin")), _field(obj.get("reviewText"))
    reason = "no_asin" if asin == "" else ("no_text" if text_ == "" else None)
    return reason, asin, text_


def _reference(data_dir):
    msgs = pd.read_parquet(f"{data_dir}/review_messages.parquet")
    msgs = msgs.drop_duplicates(["topic", "partition", "offset"])
    return {(r.partition, r.offset): py_decode(r.value) for r in msgs.itertuples()}


def test_decode_matches_python(spark, sf001):
    ref = _reference(sf001)
    got = {(r.partition, r.offset): (r.asin, r.reviewText)
           for r in message_jobs.decode_messages(spark, sf001).collect()}
    assert set(got) == set(ref)
    mismatched = [k for k in ref if got[k] != ref[k][1:]]
    assert not mismatched, [(k, got[k], ref[k]) for k in mismatched[:5]]


def test_rejects_and_valid_partition_the_messages(spark, odd_dir):
    ref = _reference(odd_dir)
    counts = {r.reason: r.messages for r in message_jobs.message_rejects_by_reason(spark, odd_dir).collect()}
    expected = {k: 0 for k in message_jobs.REJECT_REASONS}
    for reason, _, _ in ref.values():
        if reason:
            expected[reason] += 1
    assert counts == expected
    kept = message_jobs.filter_valid_messages(spark, odd_dir).count()
    assert kept + sum(counts.values()) == len(ref)


def test_stamp_uses_the_given_clock(spark, sf001):
    rows = message_jobs.stamp_processing_time(spark, sf001).select("processingTime").distinct().collect()
    assert len(rows) == 1
    assert rows[0][0].isoformat().startswith("2026-06-30T12:00:00")


def test_encode_round_trips_every_field(spark, odd_dir):
    reviews = pd.read_parquet(f"{odd_dir}/product_reviews.parquet").set_index("review_id")
    for row in message_jobs.encode_messages(spark, odd_dir).collect():
        obj = json.loads(bytes(row.value).decode("utf-8"))
        src = reviews.loc[row.review_id]
        assert set(obj) == set(reviews.columns) | {"review_id"}
        assert obj["reviewText"] == (None if pd.isna(src.reviewText) else src.reviewText)
        assert obj["asin"] == src.asin
        assert obj["reviewerName"] == (None if src.reviewerName is None else src.reviewerName)


def test_keyed_messages(spark, odd_dir):
    for row in message_jobs.key_messages_by_product(spark, odd_dir).collect():
        obj = json.loads(bytes(row.value).decode("utf-8"))
        assert set(obj) == {"asin", "reviewText"}
        assert row.key == (obj["asin"] if obj["asin"] else "unknown")


def test_sentiment_by_product_counts_add_up(spark, sf001):
    rows = message_jobs.sentiment_by_product(spark, sf001).collect()
    assert sum(r.messages for r in rows) == message_jobs.filter_valid_messages(spark, sf001).count()
    for r in rows:
        assert r.negative + r.neutral + r.positive == r.messages
        assert abs(r.positive_share - r.positive / r.messages) < 1e-12
