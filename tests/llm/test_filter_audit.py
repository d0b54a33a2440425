"""Filter audits against running every order of filters over made-up documents."""

import itertools
import re
from collections import Counter

from sentimill.llm.filter_audit import audit_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _failing(doc, text, firsts):
    words = WORD.findall(text)
    return {name for name, fails in {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search(r"[#$%&*|]", text), "E": firsts[text] < doc,
    }.items() if fails}


def _audit(documents, good, toxic):
    firsts = {}
    for doc, text, _ in sorted(documents):
        firsts.setdefault(text, doc)
    parts, shapley, expected = {}, Counter(), {}
    for doc, text, part in documents:
        parts.setdefault(part, []).append((doc, _failing(doc, text, firsts)))
    for part, members in parts.items():
        for order in itertools.permutations("ABCDE"):
            left = dict(members)
            for step, name in enumerate(order, 1):
                out = [doc for doc, failing in left.items() if name in failing]
                for doc in out:
                    del left[doc]
                shapley[part, name] += len(out)
                fails = sum(name in failing for _, failing in members)
                expected[part, "".join(order), step] = [
                    len(left), len(out), fails - len(out), sum(failing == {name} for _, failing in members),
                    sum(doc in good for doc in out), sum(doc in toxic for doc in out)]
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in expected.items()}


def test_every_order_counts_as_if_run(spark, rows):
    varied = [(None if text is None else text + " #" * (doc % 5 == 0)) for doc, text in rows]
    documents = [(doc, text, [None, "", "web", "web", "books"][doc % 5], "x")
                 for doc, text in enumerate([*varied, *varied[:30], None], start=1)]
    labels = [(doc, doc % 3 % 2, int(doc % 4 == 0), None) for doc in range(1, 90)] + [(4, 0, 0, 1), (5, None, None, 1), (None, 1, 1, 1)]
    found = audit_filters(spark.createDataFrame(documents, "doc_id long, text string, source string, mask string"),
                          spark.createDataFrame(labels, "doc_id long, quality int, toxic int, part int"))
    expected = _audit([(doc, text or "", source or "") for doc, text, source, _ in documents],
                      {doc for doc, quality, _, _ in labels if quality}, {doc for doc, _, toxic, _ in labels if toxic})
    counts = {tuple(row)[:3]: tuple(row)[3:] for row in found.collect()}
    assert len(counts) == 3 * 600 and counts == expected


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"word{k}" for k in range(60))
    documents = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (None, text, "a")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = audit_filters(documents, labels).filter("filter_order = 'EABCD' AND step = 1").collect()
    assert [(row["kept"], row["removed"], row["unique_fails"]) for row in first] == [(1, 1, 1)]
    assert audit_filters(documents.limit(0), labels).collect() == []
