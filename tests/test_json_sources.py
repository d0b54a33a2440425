"""Dump lines and replay files against Python's strict JSON parser."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sentimill.plans import json_jobs
from sentimill.sources import json_docs


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _number(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def py_dump(data_dir):
    lines = pd.read_parquet(f"{data_dir}/review_dump_lines.parquet")
    out = {}
    for r in lines.itertuples():
        body = r.line[1:] if r.line.startswith("﻿") else r.line
        if not body.strip():
            continue
        try:
            obj = json.loads(body)
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            out[(r.file_name, r.line_no)] = (True, _text(obj.get("asin")), _text(obj.get("reviewText")),
                                             _number(obj.get("overall")))
        else:
            out[(r.file_name, r.line_no)] = (False, None, None, None)
    return out


def test_load_review_dump_matches_python(spark, odd_dir):
    for data in (odd_dir, odd_dir.replace("odd", "sf0.1")):
        ref = py_dump(data)
        got = {(r.file_name, r.line_no): (r.is_valid, r.asin, r.reviewText, r.overall)
               for r in json_jobs.load_review_dump(spark, data).collect()}
        assert got == ref


def test_scan_json_lines_drops_whole_files(spark, sf001):
    ref = py_dump(sf001)
    bad = {f for (f, _), v in ref.items() if not v[0]}
    expected = {k: v[1:] for k, v in ref.items() if k[0] not in bad}
    got = {(r.file_name, r.line_no): (r.asin, r.reviewText, r.overall)
           for r in json_jobs.scan_json_lines(spark, sf001).collect()}
    assert got == expected
    assert {r.file_name for r in json_jobs.rejected_dump_files(spark, sf001).collect()} == bad


def py_replay(data_dir):
    files = pd.read_parquet(f"{data_dir}/replay_files.parquet")
    out = {}
    for r in files.itertuples():
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        elements = doc if isinstance(doc, list) else [doc] if isinstance(doc, dict) else []
        for i, el in enumerate(elements):
            out[(r.file_name, i)] = el
    return out


def test_scan_json_array_matches_python(spark, odd_dir):
    for data in (odd_dir, odd_dir.replace("odd", "sf0.1")):
        ref = {k: (_text(v.get("asin")), _text(v.get("reviewText")), _number(v.get("overall")))
               for k, v in py_replay(data).items() if isinstance(v, dict)}
        got = {(r.file_name, r.position): (r.asin, r.reviewText, r.overall)
               for r in json_jobs.scan_json_array(spark, data).collect()}
        assert got == ref


def test_replay_messages_parse_to_the_elements(spark, odd_dir):
    ref = py_replay(odd_dir)
    got = {(r.file_name, r.position): json.loads(bytes(r.value).decode("utf-8"))
           for r in json_jobs.replay_file_to_topic(spark, odd_dir).collect()}
    assert got == ref


def test_strict_values(spark):
    bodies = {'[{"a":1,"a":2},null,3]': 3, "[]": 0, '{"a":1,"a":2}': 1, " [1 , [2]]\n": 2, "[1] x": None, "[1],[2]": None, "[1]],[[2]": None,
              "[1,]": None, "[NaN]": None, "[{'a':1}]": None, "{}{}": None, "": None, "3": None}
    files = spark.createDataFrame(list(bodies.items()), "body string, n int").withColumn("file_name", F.col("body"))
    found = {r["file_name"]: r["count"] for r in json_docs.replay_elements(files).groupBy("file_name").count().collect()}
    assert found == {body: n for body, n in bodies.items() if n}
    reasons = {r["file_name"]: r["reason"] for r in json_docs.unreadable_replay_files(files).collect()}
    assert reasons == {body: "not_array_or_object" if body == "3" else "invalid_json" for body, n in bodies.items() if n is None}
    lines = spark.createDataFrame([("f", 1, '{"asin":"a","asin":"b"}'), ("f", 2, '{"asin":"a"}],[{"asin":"b"}')], "file_name string, line_no long, line string")
    assert [(r["is_valid"], r["asin"]) for r in json_docs.parse_dump_lines(lines).orderBy("line_no").collect()] == [(True, "b"), (False, None)]


def test_an_array_beyond_the_size_of_one_variant(spark):
    element = ',{"asin":"B000000001","reviewText":"' + "x" * 1000 + '"}'
    body = F.concat(F.lit("[1"), F.repeat(F.lit(element), 150_000), F.lit("]"))
    files = spark.range(1).select(F.lit("large").alias("file_name"), body.alias("body"))
    assert json_docs.replay_elements(files).agg(F.count("*"), F.max("position")).first() == (150_001, 150_000)


@pytest.fixture()
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_large_dump_files_are_split_and_numbered(spark, small_splits, tmp_path):
    texts = {"a.json": [f"line {k} " + "x" * (k % 70) for k in range(900)], "b.json": ["", "one\r", "", "two"], "c.json": [""] * 5000 + ["end"]}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    found = json_docs.read_dump_files(spark, str(tmp_path))
    assert found.select(F.spark_partition_id()).distinct().count() > 10
    rows = {(r["file_name"].rpartition("/")[2], r["line_no"]): r["line"] for r in found.collect()}
    assert rows == {(name, k): line.rstrip("\r") for name, lines in texts.items() for k, line in enumerate(lines, 1)}
