"""Removing word passages that an earlier document holds, by suffix automata.

The reference text is sharded by the gram that anchors it and the words beside it. A shard's suffix
automaton accepts every run of words in the documents read so far; documents
are streamed against it in the order of their ids, which yields at each word
the length of the longest match that ends there. Only text the automaton does
not know yet is added to it, so copies cost no memory.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.llm.anchors import Runs, anchored_runs, merge, repeated_spans
from sentimill.llm.storage import texts
from sentimill.llm.tokens import Words, slices, windows

GRAM = 7


class SuffixAutomaton:
    """Recognises every run of words within the texts added to it."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for exactly ``state``'s longest run followed by ``word``, made if it is missing."""
        found = self.next[state][word]
        if self.length[found] == self.length[state] + 1:
            return found
        copy = self._state(self.length[state] + 1, dict(self.next[found]), self.link[found])
        self.link[found] = copy
        while state >= 0 and self.next[state].get(word) == found:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: array) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)
            last = new

    def matches(self, words: array) -> Iterator[int]:
        """The length of the longest known run that ends at each word."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield length


class Shard:
    """The reference text of one gram, read in the order of document ids."""

    def __init__(self) -> None:
        self.seen: dict[bytes, int] = {}
        self.waiting: list[tuple[int, array]] = []
        self.automaton: SuffixAutomaton | None = None

    def known(self, doc: int, content: bytes, size: int) -> list[tuple[int, int]]:
        """Spans of ``content`` of ``size`` or more words that an earlier document holds."""
        words = array("I", content)
        if self.seen.setdefault(content, doc) < doc:
            return [(0, len(words))]
        spans: list[tuple[int, int]] = []
        if self.waiting and self.waiting[0][0] < doc:
            self.automaton = self.automaton or SuffixAutomaton()
            earlier = [w for d, w in self.waiting if d < doc]
            self.waiting = self.waiting[len(earlier):]
            for text in earlier:
                self.automaton.add(text)
        if self.automaton:
            for at, length in enumerate(self.automaton.matches(words)):
                if length >= size:
                    if spans and spans[-1][0] == at + 1 - length:
                        spans.pop()
                    spans.append((at + 1 - length, at + 1))
        if spans != [(0, len(words))]:
            self.waiting.append((doc, words))
        return spans


def _cutter(size: int) -> Callable[[pa.Array], tuple[Runs, np.ndarray, Callable[[int, int], bytes]]]:
    def cut(column: pa.Array) -> tuple[Runs, np.ndarray, Callable[[int, int], bytes]]:
        words = Words(column)
        grams, _ = windows(words.hashes, words.first, min(GRAM, size))
        ids = memoryview((words.hashes >> np.uint64(32)).astype(np.uint32).tobytes())
        half = (size - min(GRAM, size)) // 2
        beside = windows(words.hashes, words.first, half)[0] if half else None
        return anchored_runs(grams, words.first, size, min(GRAM, size), beside), words.first, lambda a, b: bytes(ids[4 * a:4 * b])

    return cut


def _matcher(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, shard = None, Shard()
        for batch in batches:
            found = []
            for own, doc, begin, content in zip(*(batch.column(c).to_pylist() for c in ("gram", "doc_id", "begin", "content"))):
                if own != gram:
                    gram, shard = own, Shard()
                found += [(doc, begin + a, begin + b) for a, b in shard.known(doc, content, size)]
            columns = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "begin", "end"])

    return match


def _later_copies(source: DataFrame) -> DataFrame:
    """The ids whose whole text a smaller id has too; nothing of these texts needs comparing."""
    digests = source.filter("text IS NOT NULL").select("doc_id", F.unhex(F.md5("text")).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    return digests.join(firsts, "digest").groupBy("doc_id").agg(F.min(F.col("first") < F.col("doc_id")).alias("copy")).filter("copy").select("doc_id")


def remove_known_passages(documents: DataFrame, size: int = 13) -> DataFrame:
    """Remove every word in ``size`` consecutive words that a document with a smaller id holds too.

    Words are what white space separates, compared as they are. Returns doc_id,
    n_words, n_removed, kept_text (the remaining words joined by single spaces)
    and kept_sha256 of its UTF-8 bytes.

    Null texts have no words. Texts are judged as given, not as others leave
    them. Repeated rows of a document do not count as earlier ones, and all
    lose the same words.
    """
    source = texts(documents)
    copies = _later_copies(source)
    spans = repeated_spans(source.join(copies, "doc_id", "left_anti"), _cutter(size), _matcher(size), across=True)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc, text, known, copy in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans", "copy"))):
                words, removed = (text or "").encode().split(), 0
                count = len(words)
                if copy and count >= size:
                    known = [{"begin": 0, "end": count}]
                for begin, end in reversed(merge(known or [])):
                    removed += min(end, count) - min(begin, count)
                    del words[begin:end]
                kept = b" ".join(words)
                rows.append((doc, count, removed, kept.decode(), hashlib.sha256(kept).hexdigest()))
            types = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    marked = source.join(spans, "doc_id", "left").join(copies.withColumn("copy", F.lit(True)), "doc_id", "left")
    return marked.select("doc_id", "text", "spans", "copy").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
