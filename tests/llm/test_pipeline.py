"""Every stage of the corpus pipeline on made-up documents, each judged by what it must keep."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import data_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def prose(spark):
    """Twenty texts labelled good, without digits or signs that personal data could have."""
    documents, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet") for name in ("documents", "labels"))
    good = documents.join(labels.filter("quality = 1 AND toxic = 0"), "doc_id").filter(~F.col("text").rlike("[0-9@#]") & F.length("text").between(1500, 3000))
    return [row["text"] for row in good.groupBy("text").agg(F.min("doc_id").alias("doc_id")).orderBy("doc_id").limit(20).collect()]


@pytest.fixture()
def folder(spark, prose, tmp_path):
    """A data folder whose only benchmark item is the last text."""
    spark.createDataFrame([(1, prose[-1])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def _documents(spark, texts):
    return spark.createDataFrame([(doc, text, "xx", None, text and len(text)) for doc, text in texts], COLUMNS)


def _left(frame):
    return sorted((row["doc_id"], row["text"]) for row in frame.collect())


def test_stages_keep_clean_documents_and_rows(spark, prose, folder):
    clean = [(k, prose[k]) for k in range(1, 5)] + [(1, prose[1])]
    documents = _documents(spark, clean)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, folder)
        assert kept.columns == documents.columns, name
        assert _left(kept) == sorted(clean), name


def test_each_stage_acts_on_its_own_input(spark, prose, folder):
    stages = dict(corpus_pipeline.STAGES)
    poor = _documents(spark, [(1, prose[1]), (2, "again and " * 90), (3, None), (4, "short")])
    assert [doc for doc, _ in _left(stages["quality rules"](spark, poor, folder))] == [1]
    copies = _documents(spark, [(1, prose[1]), (2, prose[1] + " more"), (3, prose[3])])
    assert [doc for doc, _ in _left(stages["near duplicates"](spark, copies, folder))] == [1, 3]
    known = _documents(spark, [(1, prose[1]), (2, prose[2] + " " + prose[-1])])
    assert [doc for doc, _ in _left(stages["benchmark decontamination"](spark, known, folder))] == [1]
    private = _documents(spark, [(1, "write to a@mail.example.com"), (1, "write to a@mail.example.com"), (2, "plain"), (3, None)])
    masked = stages["personal data"](spark, private, folder)
    assert sorted(map(str, _left(masked.filter("text IS NOT NULL")))) == sorted(map(str, [(1, "write to [EMAIL]")] * 2 + [(2, "plain")]))
    assert masked.filter("doc_id = 1").first()["n_chars"] == len("write to [EMAIL]") and masked.count() == 4
    packed = stages["packing"](spark, private, folder).collect()
    assert sorted(row["doc_id"] for row in packed) == [1, 1, 2, 3] and len({row["sequence_id"] for row in packed}) == 1


def test_the_whole_run(spark, prose, folder):
    _documents(spark, [(1, prose[1]), (2, prose[1]), (3, None), (4, prose[-1]), (5, prose[5])]).write.parquet(os.path.join(folder, "documents.parquet"))
    assert sorted(row["doc_id"] for row in corpus_pipeline.run(spark, folder).collect()) == [1, 5]
