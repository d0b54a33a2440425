"""Removing byte strings that occur more than once, by prefix-free parsing.

A rolling hash cuts texts into phrases at places that depend only on the bytes
around them, so repeated text is cut alike everywhere. A string is then known
by the end of the phrase it starts in and by the text from the next phrase on.
The latter are sorted, as in a suffix array of the parse; the lengths that
neighbours have in common give each string a rank among its phrases' suffixes.
Strings of equal rank and equal beginning are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sentimill.llm.anchors import Runs, anchored_runs, merge, repeated_spans
from sentimill.llm.storage import texts
from sentimill.llm.tokens import byte_grams, mix, repeated, slices, text_bytes

TRIGGER = 32


def _cutter(size: int) -> Callable[[pa.Array], tuple[Runs, np.ndarray, Callable[[int, int], bytes]]]:
    def cut(column: pa.Array) -> tuple[Runs, np.ndarray, Callable[[int, int], bytes]]:
        data, first = text_bytes(column)
        raw, gram = data.tobytes(), min(TRIGGER, size)
        half = (size - gram) // 2
        beside = byte_grams(data, half) if half else None
        return anchored_runs(byte_grams(data, gram), first, size, gram, beside), first, lambda a, b: raw[a:b]

    return cut


@dataclass
class Occurrences:
    """Distinct contents, each held once, and the places where they occur."""

    rows: dict[tuple[int, bytes], int] = field(default_factory=dict)  # lead and content, by order of appearance
    row: list[np.ndarray] = field(default_factory=list)
    doc: list[np.ndarray] = field(default_factory=list)
    begin: list[np.ndarray] = field(default_factory=list)

    def add(self, batch: pa.RecordBatch) -> None:
        if batch.num_rows:
            keys = zip(batch.column("lead").to_pylist(), batch.column("content").to_pylist())
            self.row.append(np.fromiter((self.rows.setdefault(key, len(self.rows)) for key in keys), np.int32, batch.num_rows))
            self.doc.append(batch.column("doc_id").to_numpy().copy())
            self.begin.append(batch.column("begin").to_numpy().copy())


def _whole_groups(batches: Iterator[pa.RecordBatch], most_rows: int) -> Iterator[Occurrences]:
    """Gather rows sorted by gram into whole groups, as many at once as fit."""
    held, gram = Occurrences(), None
    for batch in batches:
        if not batch.num_rows:
            continue
        grams = batch.column("gram").to_numpy()
        last = int(np.searchsorted(grams, grams[-1]))  # where the batch's last group starts
        if sum(map(len, held.row)) + last >= most_rows and (last or grams[0] != gram):
            held.add(batch.slice(0, last))
            if held.rows:
                yield held
            held, batch = Occurrences(), batch.slice(last)
        held.add(batch)
        gram = grams[-1]
    if held.rows:
        yield held


def _repeated_windows(contents: list[bytes], lead: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All (row, start) whose ``size`` bytes another row or place holds too."""
    lengths = np.fromiter(map(len, contents), np.int64, len(contents))
    starts = lengths - size  # the last window of each row begins here
    suffix = np.array([c[n:] for c, n in zip(contents, lead.tolist())], f"S{size}")
    order = np.argsort(suffix, kind="stable")
    text = suffix[order].view(np.uint8).reshape(len(order), size)
    common = np.concatenate([[0], np.where((differs := text[1:] != text[:-1]).any(1), differs.argmax(1), size)])
    data = np.frombuffer(b"".join(contents), np.uint8)
    base = np.cumsum(lengths) - lengths
    lead, starts, base = lead[order].astype(np.int64), starts[order], base[order]
    beginning = np.zeros(len(order), np.uint64)
    rows, places = [], []
    for before in range(int(lead.max()) + 1):  # windows that start so many bytes ahead of the phrase
        if before:
            has = lead >= before
            beginning[has] = mix(beginning[has] + data[base[has] + lead[has] - before] + np.uint64(1))
        rank = np.cumsum(common < size - before)
        at = np.flatnonzero((lead >= before) & (lead - before <= starts))
        often, _ = repeated(beginning[at], rank[at])
        rows.append(order[at[often]])
        places.append(lead[at[often]] - before)
    return np.concatenate(rows), np.concatenate(places)


def _matcher(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(batches, 20_000):
            contents = [content for _, content in group.rows]
            row, doc, begin = (np.concatenate(parts) for parts in (group.row, group.doc, group.begin))
            rows, places = _repeated_windows(contents, np.array([lead for lead, _ in group.rows]), size)
            order = np.lexsort((places, rows))
            rows, places = rows[order], places[order]
            new = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(places, prepend=-2) != 1))
            last = np.append(new, len(rows))[1:] - 1
            # Content that occurs more than once repeats as a whole.
            often = np.bincount(row, minlength=len(contents)) > 1
            single = ~often[rows[new]]
            whole = np.flatnonzero(often)
            lengths = np.fromiter(map(len, contents), np.int64, len(contents))
            owner = np.concatenate([rows[new][single], whole])
            start = np.concatenate([places[new][single], np.zeros(len(whole), np.int64)])
            end = np.concatenate([places[last][single] + size, lengths[whole]])
            by_owner = np.argsort(owner, kind="stable")
            owner, start, end = owner[by_owner], start[by_owner], end[by_owner]
            # Every place gets the spans of its content.
            first, count = np.searchsorted(owner, row), np.bincount(owner, minlength=len(contents))[row]
            at = np.repeat(np.arange(len(row)), count)
            span = np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(at))
            yield pa.RecordBatch.from_arrays([pa.array(doc[at]), pa.array(begin[at] + start[span]), pa.array(begin[at] + end[span])],
                                             names=["doc_id", "begin", "end"])

    return match


def remove_repeats(documents: DataFrame, size: int = 200) -> DataFrame:
    """Remove every byte in a string of ``size`` UTF-8 bytes that occurs anywhere else.

    All occurrences go, the first included; they may overlap, and may lie in the
    same document, but never reach from one document into the next. Returns
    doc_id, n_bytes, n_removed, n_spans (separate removed stretches), kept_bytes
    and their kept_sha256.

    Null texts are empty. A repeated row of a document is an occurrence of its
    own. One task holds all places of a phrase start that agree in the text beside
    it: equal contents once, and about 100 bytes for each place.
    """
    spans = repeated_spans(documents, _cutter(size), _matcher(size), across=False)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc, text, again in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                data, found, at, kept = (text or "").encode(), merge(again or []), 0, []
                for begin, end in found:
                    kept.append(data[at:begin])
                    at = end
                left = b"".join([*kept, data[at:]])
                rows.append((doc, len(data), len(data) - len(left), len(found), left, hashlib.sha256(left).hexdigest()))
            types = pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes", "kept_sha256"])

    return texts(documents).join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary, kept_sha256 string")
