"""Even packing: an exact round trip of every token, with hardly any room left."""

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sentimill.llm.token_ids import byte_encoder
from sentimill.llm.window_packing import differencing, last_windows, pack_evenly

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_differencing_deals_every_item_evenly():
    assert sorted(map(sorted, differencing([8, 7, 6, 5, 4], 2))) in ([[0, 1], [2, 3, 4]], [[0, 3, 4], [1, 2]], [[0, 2], [1, 3, 4]])
    draw = random.Random(3)
    for windows in (1, 2, 7, 40):
        lengths = [draw.randint(1, 300) for _ in range(40 * windows)]
        dealt = differencing(lengths, windows)
        sums = [sum(lengths[i] for i in items) for items in dealt]
        assert sorted(i for items in dealt for i in items) == list(range(len(lengths)))
        assert len(dealt) == windows and max(sums) - min(sums) <= 4
    assert differencing([], 3) == []


def test_window_count_rises_until_everything_fits():
    parts = [(k, 0, 60) for k in range(6)]
    assert sorted(map(len, last_windows(parts, 100))) == [1] * 6


def test_packing_holds_every_token_once(spark, documents, rows):
    reference = Tokenizer.from_file(TOKENIZER)
    expected = {doc: [*reference.encode(text or "", add_special_tokens=False).ids, 0] for doc, text in rows}
    for capacity in (16, 64, 1024):
        packed = pack_evenly(documents, TOKENIZER, capacity).toPandas()
        parts, sequences = {}, {}
        for row in packed.itertuples():
            ids = np.frombuffer(row.ids, "<u4").tolist()
            assert len(ids) == row.length > 0 and row.doc_tokens == len(expected[row.doc_id])
            parts.setdefault(row.doc_id, []).append((row.start, ids))
            sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        assert {doc: [i for _, ids in sorted(own) for i in ids] for doc, own in parts.items()} == expected
        assert all(start == sum(len(i) for s, i in own if s < start) for own in parts.values() for start, _ in own)
        for placed in sequences.values():
            placed.sort()
            assert [offset for offset, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))]
            assert sum(length for _, length in placed) <= capacity
        assert len(sequences) <= sum(map(len, expected.values())) // capacity + 2


def test_odd_tables(spark, nothing):
    assert pack_evenly(nothing, TOKENIZER).collect() == []
    repeated = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "x")], "doc_id long, text string")
    found = pack_evenly(repeated, TOKENIZER).toPandas()
    assert sorted(found["doc_id"]) == [1, 1, 2] and set(found["length"]) == {1} and sorted(found["offset"]) == [0, 1, 2]


def test_byte_encoder_equals_its_tokenizer():
    reference, draw = Tokenizer.from_file(TOKENIZER), random.Random(1)
    characters = " \n\t\x0b\x1c\u0085  　﻿aé中.,'s1½ñd̀"
    texts = ["".join(draw.choice(characters) for _ in range(40)) for _ in range(2000)]
    texts += ["  two  spaces \n\n x", "tail  ", " \n", "", "end <|endoftext|> of text", None]
    ids, first = byte_encoder(TOKENIZER).encode(pa.array(texts))
    for text, begin, end in zip(texts, first[:-1], first[1:]):
        assert ids[begin:end].tolist() == reference.encode(text or "", add_special_tokens=False).ids
