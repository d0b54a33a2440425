"""Corpus operations against plain-Python versions, on small made-up documents."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sentimill.llm import decontamination, passage_dedup, repeat_removal
from sentimill.llm.decontamination import find_contamination
from sentimill.llm.licenses import RULES, SENTENCES, scan_licences
from sentimill.llm.near_duplicates import near_duplicates
from sentimill.llm.packing import best_fit, empty_bins, pack_documents
from sentimill.llm.page_text import extract_main_text
from sentimill.llm.passage_dedup import remove_known_passages
from sentimill.llm.personal_data import PATTERNS, find_personal_data, mask
from sentimill.llm.quality import quality_rules
from sentimill.llm.repeat_removal import remove_repeats
from sentimill.llm.sharding import shard_documents
from tests.helpers import data_dir

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _by_id(frame, *columns):
    return {row["doc_id"]: tuple(row[c] for c in columns) for row in frame.collect()}


def _sha(data):
    return hashlib.sha256(data).hexdigest()


def test_near_duplicates(documents, rows, nothing):
    sets = {}
    for doc, text in rows:
        words = (text or "").translate(CAPITALS).encode().split()
        sets[doc] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    label = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {doc: low if own == high else own for doc, own in label.items()}
    expected = {doc: (len(sets[doc]), label[doc], label[doc] == doc) for doc in sets}
    assert _by_id(near_duplicates(documents, 4), "n_shingles", "component_id", "kept") == expected
    assert near_duplicates(nothing).collect() == []


def test_shards(documents, rows, nothing):
    placed = _by_id(shard_documents(documents, 7), "shard", "slot", "size", "text_crc32")
    counts = Counter(shard for shard, *_ in placed.values())
    assert set(placed) == {doc for doc, _ in rows} and max(counts.values()) - min(counts.values()) <= 1
    assert {(shard, slot) for shard, slot, *_ in placed.values()} == {(s, k) for s, n in counts.items() for k in range(n)}
    texts = dict(rows)
    assert all((size, crc) == (len((texts[d] or "").encode()) + 16, zlib.crc32((texts[d] or "").encode())) for d, (_, _, size, crc) in placed.items())
    groups = {}
    for doc, text in rows:
        groups.setdefault(text, set()).add(placed[doc][0])
    assert sum(len(shards) > 1 for shards in groups.values()) <= 1
    assert shard_documents(nothing).collect() == []


def test_contamination(spark, documents, rows, nothing):
    texts = dict(rows)
    items = [(1, " ".join(texts[61].split()[25:50])), (2, texts[2]), (3, "one two"), (3, "one two"), (4, None), (5, "mida"), (None, "kada lofe")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    spans = {}
    for item, text in items:
        words = word.findall((text or "").translate(CAPITALS))
        for k in range(max(1, len(words) - 12) if words else 0):
            spans.setdefault(tuple(words[k:k + 13]), set()).add(item)
    expected = {}
    for doc, text in rows:
        words, hit, found = word.findall((text or "").translate(CAPITALS)), set(), set()
        for size in {len(span) for span in spans}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in spans:
                    hit |= set(range(k, k + size))
                    found |= spans[tuple(words[k:k + size])] - {None}
        expected[doc] = (len(words), len(hit), sorted(map(str, found)), len(hit) > 0 and 20 * len(hit) >= len(words))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    columns = "n_words", "n_hit", "item_ids", "contaminated"
    assert _by_id(find_contamination(documents, benchmark), *columns) == expected
    assert {hit for _, hit, _, _ in _by_id(find_contamination(documents, benchmark.limit(0)), *columns).values()} == {0}
    assert find_contamination(nothing, benchmark).collect() == []


def test_a_phrase_that_all_texts_share_joins_nothing(spark):
    phrase = "one made up phrase that every text here holds"
    texts = [(k, " ".join([*(f"a{k}x{i}" for i in range(9)), phrase, *(f"b{k}x{i}" for i in range(9))])) for k in range(40)]
    documents = spark.createDataFrame(texts[:20], "doc_id long, text string")
    benchmark = spark.createDataFrame(texts[20:], "item_id long, text string")
    items = decontamination.benchmark_windows(benchmark)
    found = decontamination.document_windows(documents, decontamination._bitmap(items), [13]).select(F.explode("windows").alias("w"))
    assert found.count() >= 20  # the phrase's fingerprints do meet
    assert found.select("w.*").join(items, decontamination.KEY).count() == 0
    assert {row["n_hit"] for row in find_contamination(documents, benchmark).collect()} == {0}


def test_quality(documents, rows, nothing):
    expected = {}
    for doc, text in rows:
        text = text or ""
        words, seen, again = re.findall(r"[^\x20\x09-\x0D]+", text), set(), 0
        for line in text.split("\n"):
            if line.strip(" \t\r\v\f"):
                again += line in seen
                seen.add(line)
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        repeated = len({i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)})
        expected[doc] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, repeated,
                         len(words) < 50 or 2 * repeated > len(words))
    found = quality_rules(documents)
    assert _by_id(found, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected
    assert not any(kept for failed, kept in _by_id(found, "base_failed", "kept").values() if failed)
    assert quality_rules(nothing).collect() == []


def test_long_clean_texts_are_kept_in_every_language(spark):
    folder, draw = data_dir("sf0.1"), random.Random(7)
    good = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1"), "doc_id")
    sentences = {}
    for row in good.orderBy("doc_id").select("lang", "text").collect():
        sentences.setdefault(row["lang"], {}).update(dict.fromkeys(re.split(r"(?<=[.!?])\s+", row["text"] or "")))
    texts = []
    for found in sentences.values():
        text = " ".join(found)
        texts += [text[:size] for size in (70_000, 140_000, 270_000, 500_000)]
        # Longer than the sentences at hand: their words in random order.
        texts += [" ".join(draw.choices(text.split(), k=size // 6)) for size in (2_000_000, 10_000_000)]
    texts.append(texts[0] * 20)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    kept = _by_id(quality_rules(frame), "kept")
    assert len(sentences) == 4 and kept == {k: (k < len(texts) - 1,) for k in range(len(texts))}


def _fewest_bins(lengths, limit):
    """A lower bound: pieces over half the limit stand apart, and smaller ones first fill the room beside them."""
    best = 0
    for least in range(limit // 2 + 1):
        alone = sum(n > limit - least for n in lengths)
        large = [n for n in lengths if limit / 2 < n <= limit - least]
        small = sum(n for n in lengths if least <= n <= limit / 2)
        best = max(best, alone + len(large) + max(0, -(-(small - len(large) * limit + sum(large)) // limit)))
    return best


def test_packing(documents, rows, nothing):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, texts, limit = Tokenizer.from_file(path), dict(rows), 256
    pieces, ends = pack_documents(documents, path, limit).collect(), Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends[p["sequence_id"]]
        ends[p["sequence_id"]] += p["length"]
        ids = np.array(tokenizer.encode(texts[p["doc_id"]] or "", add_special_tokens=False).ids + [1], "<u4")
        assert p["ids_crc32"] == zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes())
        assert p["length"] == min(limit, len(ids) - limit * p["piece"])
    assert max(ends.values()) <= limit and len(ends) <= _fewest_bins([p["length"] for p in pieces], limit) + 1
    assert pack_documents(nothing, path).collect() == []


def test_texts_with_markers_are_packed_as_the_tokenizer_encodes_them(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["ab <|endoftext|> cd", "plain text", None, "<|startoftext|>One<|endoftext|>", "<|ENDOFTEXT|> 12", "<|endoftext|"]
    found = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), path).collect()
    expected = {k: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for k, t in enumerate(texts)}
    assert {p["doc_id"]: (p["length"], p["ids_crc32"]) for p in found} == {k: (len(ids), zlib.crc32(ids.tobytes())) for k, ids in expected.items()}


def test_local_search_empties_a_bin_that_best_fit_leaves():
    lengths = np.array([44, 24, 24, 22, 21, 17, 8, 8, 6, 6, 10, 10])
    bins = empty_bins([[0, 1, 2], [3, 4, 5, 6, 7, 8, 9], [10, 11]], lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(12)) and all(lengths[b].sum() <= 100 for b in bins)
    assert sum(lengths[b].sum() ** 2 for b in bins) >= 92 ** 2 + 88 ** 2 + 20 ** 2
    assert len(best_fit(np.array([60, 50, 50, 40]), 100)) == 2


def test_local_search_takes_little_longer_for_each_piece():
    draw = np.random.default_rng(3)
    lengths = np.append(draw.integers(2100, 4090, 6000), draw.integers(1, 1500, 2000))
    draw.shuffle(lengths)
    begin = time.perf_counter()
    start = [[i] for i in range(len(lengths))]
    bins = empty_bins(start, lengths, 4096)
    assert time.perf_counter() - begin < 20
    assert sorted(i for b in bins for i in b) == list(range(len(lengths))) and all(lengths[b].sum() <= 4096 for b in bins)
    assert len(bins) <= 6100


def test_known_passages(documents, rows, nothing):
    first, expected = {}, {}
    for doc, text in rows:
        words, gone = (text or "").encode().split(), set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), doc) < doc:
                gone |= set(range(k, k + 13))
        expected[doc] = (len(words), len(gone), _sha(b" ".join(w for i, w in enumerate(words) if i not in gone)))
    assert _by_id(remove_known_passages(documents), "n_words", "n_removed", "kept_sha256") == expected
    assert remove_known_passages(nothing).collect() == []


def test_a_common_phrase_amid_different_words_does_not_gather_in_one_group():
    draw = random.Random(2)
    texts = [" ".join([*(str(draw.random()) for _ in range(15)), "this phrase stands in every one of them", *(str(draw.random()) for _ in range(15))])
             for _ in range(500)]
    runs, _, _ = passage_dedup._cutter(13)(pa.array(texts))
    assert max(Counter(runs.gram.tolist()).values()) <= 5


def test_repeated_bytes(documents, rows, nothing):
    texts = {doc: (text or "").encode() for doc, text in rows}
    often, expected = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199)), {}
    for doc, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if often[text[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(text, gone) if not g)
        expected[doc] = (len(text), sum(gone), len(re.findall(b"\1+", gone)), _sha(kept))
    assert _by_id(remove_repeats(documents), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected
    assert remove_repeats(nothing).collect() == []


def test_copies_of_a_passage_are_held_once_and_contexts_apart():
    draw = random.Random(4)
    phrase, copy = "a phrase of more than thirty-two bytes in every text", draw.randbytes(150).hex()
    texts = [draw.randbytes(100).hex() + phrase + draw.randbytes(100).hex() for _ in range(300)]
    runs, _, _ = repeat_removal._cutter(200)(pa.array(texts))
    assert max(Counter(runs.gram.tolist()).values()) <= 5
    n = 50_000
    batches = [pa.RecordBatch.from_pydict({"gram": [1] * n, "doc_id": range(n * k, n * k + n), "begin": [0] * n, "lead": pa.array([9] * n, pa.int32()),
                                           "content": [copy.encode()] * n}) for k in range(2)]
    groups = list(repeat_removal._whole_groups(iter(batches), 20_000))
    assert [(len(g.rows), sum(map(len, g.doc))) for g in groups] == [(1, 2 * n)]
    found = pa.Table.from_batches(repeat_removal._matcher(200)(iter(batches)))
    assert found.num_rows == 2 * n and set(zip(found["begin"].to_pylist(), found["end"].to_pylist())) == {(0, 300)}


def test_licences(spark, nothing):
    wording = {}
    for name, text in SENTENCES:
        wording.setdefault(name, text)
    whole = [(k, "Some text.\n" + ". More. ".join(wording[part].capitalize() for part in parts) + ".") for k, (_, parts) in enumerate(RULES)]
    found = _by_id(scan_licences(spark.createDataFrame([*whole, (99, None), (98, "No licence here.")], "doc_id long, text string")), "licences")
    assert found == {k: ([RULES[k][0]],) for k in range(len(RULES))} | {99: ([],), 98: ([],)}
    assert scan_licences(nothing).collect() == []


def test_licences_in_running_text_and_comments(spark):
    stated = {
        "This project is licensed under the MIT License.": ["MIT"],
        "It is not licensed under the MIT License.": [],
        "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation files (the \"Software\"), to deal\n"
        "# in the Software without restriction, including without limitation the rights\n# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
        "# copies of the Software, and to permit persons to whom the Software is\n# furnished to do so, subject to the following conditions:\n#\n"
        "# The above copyright notice and this permission notice shall be included in all\n# copies or substantial portions of the Software.": ["MIT"],
        " * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
        " * the Free Software Foundation; either version 2 of the License, or\n * (at your option) any later version.": ["GPL-2.0-or-later"],
        "// SPDX-License-Identifier: LGPL-2.1-only": ["LGPL-2.1-only"],
        "Our server is released under the GNU Affero General Public License v3.0.": ["AGPL-3.0-only"],
        "The tool is distributed under GPLv3+ and the manual under other terms.": ["GPL-3.0-or-later"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": ["MPL-2.0"],
        "made available under the terms of the Eclipse Public License 2.0": ["EPL-2.0"],
        "The data is published under CC0 1.0.": ["CC0-1.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "The song was released under a new license.": [],
        "It is offered under a modified licence and available under the new license terms.": [],
        "Available under the new BSD license.": ["BSD-3-Clause"],
        "MIT License\n\nCopyright (c) 2020 Some One": ["MIT"],
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007": ["GPL-3.0-only"],
        "                                 Apache License\n                           Version 2.0, January 2004": ["Apache-2.0"],
        "Use it as the BSD people do; available under the 3-Clause BSD License.": ["BSD-3-Clause"],
    }
    found = _by_id(scan_licences(spark.createDataFrame(list(enumerate(stated)), "doc_id long, text string")), "licences")
    assert found == {k: (names,) for k, names in enumerate(stated.values())}


def test_page_text(spark):
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><p>Menu</p></nav><div class='post {0}'><h1>Head&amp;line</h1>"
            "<p>First  <b>bold</b>\n words of the article.<p>Second &lt;part&gt;.</div><div class='comments'><p>{1}</p></div><footer>End</footer>")
    pages = [(k, "https://a.example.com/x", page.format(f"n{k}", "Nice. " * (200 if k == 3 else 1))) for k in range(5)]
    rows = extract_main_text(spark.createDataFrame([*pages, (7, None, None), (8, "odd", "")], "page_id long, url string, html string")).collect()
    text = "Head&line\nFirst bold words of the article.\nSecond <part>."
    assert {r["page_id"]: (r["text"], r["n_chars"]) for r in rows} == {k: (text, len(text)) for k in range(5)} | {7: ("", 0), 8: ("", 0)}


def test_page_text_keeps_headlines_and_sections_outside_the_largest_part(spark):
    long = "Long body text of the article goes on and on. " * 9
    bodies = {
        "a": "<article><h1>Head</h1><div class='entry-content'><p>{0}</p></div></article><div class='teaser'>Other story</div>",
        "b": "<main><h1>Head</h1><div><div class='text'><p>{0}</p></div></div></main>",
        "c": "<h1>Head</h1><section><p>{0}</p></section><section><p>Second.</p></section><section><p>Third.</p></section>",
        "d": "<article class='part'><h1>Head</h1><p>{0}</p></article><article class='part'><h1>Second.</h1></article>",
    }
    pages = [(name, f"http://{name}.example.com/", f"<body><nav>Menu</nav>{body.format(long)}<footer>End</footer></body>") for name, body in bodies.items()]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(pages, "page_id string, url string, html string")).collect()}
    start = "Head\n" + long.strip()
    assert found == {"a": start, "b": start, "c": start + "\nSecond.\nThird.", "d": start + "\nSecond."}


def test_contexts_of_personal_data_find_identifiers_of_other_shapes(spark):
    # Made-up addresses and numbers.
    texts = [f"you can reach them at user{k}@mail.example.com any time" for k in range(8)]
    texts += ["you can reach them at EMP-20431 any time", "you can reach them at AB1234567 any time", "you can reach them at 77-12345 any time"]
    texts += [f"the shop sent order 77-{10000 + k} to us" for k in range(40)]
    found = _by_id(find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "spans")
    assert {k: s["value"] for k, (spans,) in found.items() for s in spans if s["kind"] == "id"} == {8: "EMP-20431", 9: "AB1234567"}


def test_personal_data(documents, rows, nothing, spark):
    found = _by_id(find_personal_data(documents), "spans")
    text = dict(rows)[rows[-1][0]]
    fixed = [(s["kind"], text[s["begin"]:s["end"]]) for s in found[rows[-1][0]][0] if s["kind"] in PATTERNS]
    assert fixed == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-2030")]
    assert len(found) == len(rows) and find_personal_data(nothing).collect() == []
    # Made-up numbers: those that pass the check digit teach the pattern that finds the last one.
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "5105105105105100", "4222222222222220", "4000000000000002", "4111111111111112"]
    taught = spark.createDataFrame([(k, f"pay by card {c} now") for k, c in enumerate(cards)], "doc_id long, text string")
    spans = find_personal_data(taught)
    assert [s["kind"] for s in _by_id(spans, "spans")[6][0]] == ["id"]
    masked = taught.join(spans, "doc_id").select("doc_id", mask("text", "spans").alias("text"))
    assert _by_id(masked, "text")[0] == ("pay by card [CARD] now",)
