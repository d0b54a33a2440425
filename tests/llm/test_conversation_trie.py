"""Conversation trees against rebuilding every conversation in plain Python."""

import hashlib
import random
import zlib

from pyspark.sql import functions as F

from sentimill.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def _trie(frame):
    return conversation_trie(frame, lambda c: c - c % 100, lambda c: F.crc32(c.cast("string")) % 6, 5)


def _expected(rows):
    own = {}
    for conversation, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own.setdefault(conversation, []).append((role or "", text or ""))
    nodes = {}
    for conversation in sorted(own):
        head = zlib.crc32(str(conversation).encode()) % 6
        turns = own.get(conversation - conversation % 100, [])[:head] + own[conversation][head:]
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append((conversation, depth == len(turns)))
    result = {}
    for node in sorted(nodes, key=len, reverse=True):
        children = [result[other] for other in nodes if len(other) == len(node) + 1 and other[:-1] == node]
        ends = ",".join(str(c) for c, last in nodes[node] if last)
        result[node] = (nodes[node][0][0], len(node), nodes[node[:-1]][0][0] if node else None, len(nodes[node]), len(children),
                        sum(c[5] for c in children) or 1, (len(nodes[node]) - 1) * len(node[-1][1] if node else "") + sum(c[6] for c in children),
                        hashlib.sha256(ends.encode()).hexdigest())
    return sorted(result.values(), key=str)


def test_tree_equals_rebuilt_conversations(spark):
    draw = random.Random(11)
    # Made-up chats of few distinct turns, so that many begin alike.
    said = ["", "yes", "no", "a longer réply", None]
    rows = []
    for conversation in [*range(60), *range(101, 160), 250, 300, 301]:
        for turn in range(draw.choice([1, 2, 3, 6, 9])):
            rows.append((conversation, turn or None, draw.choice(["user", None]), said[min(4, int(draw.expovariate(1.2)))], "x"))
    rows += [(7, turn, "user", str(turn % 3), "x") for turn in range(20, 900)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(map(tuple, _trie(frame).collect()), key=str) == _expected(rows)


def test_odd_tables(spark):
    frame = spark.createDataFrame([(1, 0, "user", "again", ""), (1, 0, "user", "again", ""), (None, 0, "user", "lost", "")], SCHEMA)
    never = conversation_trie(frame, lambda c: c, lambda c: F.lit(0), 5)
    assert [(r["depth"], r["n_convs"], r["n_children"]) for r in never.orderBy("depth").collect()] == [(0, 1, 1), (1, 1, 1), (2, 1, 0)]
    assert _trie(frame.limit(0)).collect() == []
