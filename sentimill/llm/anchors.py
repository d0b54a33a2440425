"""Finding text that occurs more than once, without comparing texts pairwise.

A window is a run of words or bytes of fixed size. Every window is anchored at
the short gram inside it with the least hash (the first of equals), so equal
windows are anchored alike wherever they stand. Consecutive windows mostly
share their anchor; such a run of windows is kept together with its content.
A gram may be very common, so runs can be told apart further by the text beside
it: each window has half of its remaining elements, in a row, behind the gram or
else ahead of it, and equal windows have them on the same side.

Only grams that occur at least twice can anchor a repeated window. They are
found first, from hashes alone; the content of their runs is then gathered by
gram, where equal windows meet, and a method of the caller's choice tells
which windows repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.llm.storage import texts
from sentimill.llm.tokens import mix, slices, sliding

_SEGMENT = 1 << 22
_PLACE = np.uint64((1 << 23) - 1)

RUNS = "gram long, doc_id long, begin long, lead int, content binary"
SPANS = "doc_id long, begin long, end long"


@dataclass
class Runs:
    """Runs of windows with a common anchor: one entry per run in each array."""

    gram: np.ndarray     # hash of the anchoring gram, and of the text beside it where that is given
    text: np.ndarray     # index of the text
    begin: np.ndarray    # where the first window starts, counted over the whole column
    end: np.ndarray      # where the last window ends
    anchor: np.ndarray   # where the gram starts


def anchored_runs(grams: np.ndarray, first: np.ndarray, size: int, gram_size: int, beside: np.ndarray | None = None) -> Runs:
    """Anchor every window of ``size`` elements that lies within one text.

    ``grams`` holds the hash of the gram at each element, ``first`` where each
    text starts, and where the last one ends. ``beside`` holds the hash of the
    ``(size - gram_size) // 2`` elements from each element on; with it, only
    windows that also agree in so many elements next to the gram share a hash.
    """
    half = (size - gram_size) // 2
    width = size - gram_size + 1
    count = max(0, len(grams) - width + 1)
    anchor = np.zeros(count, np.int64)
    for start in range(0, count, _SEGMENT):
        part = grams[start:min(start + _SEGMENT, count) + width - 1]
        keyed = (part & ~_PLACE) | np.arange(len(part), dtype=np.uint64)
        anchor[start:start + _SEGMENT] = start + (sliding(keyed, width, np.minimum) & _PLACE).astype(np.int64)
    lengths = np.diff(first)
    begins = np.concatenate([first[:-1][lengths >= size], np.flatnonzero(np.diff(anchor)) + 1])
    if beside is not None:
        # From here on, the windows of an anchor have enough elements behind the gram.
        own = np.unique(anchor)
        turns = own + gram_size + half - size
        inside = (turns > 0) & (turns < count)
        turns, own = turns[inside], own[inside]
        begins = np.concatenate([begins, turns[anchor[turns] == own]])
    begins = np.unique(begins)
    text = np.searchsorted(first, begins, "right") - 1
    last = first[text + 1] - size
    inside = begins <= last
    begins, text, last = begins[inside], text[inside], last[inside]
    ends = np.minimum(np.append(begins[1:], count) - 1, last)
    at = anchor[begins]
    if beside is None:
        return Runs(grams[at], text, begins, ends + size, at)
    behind = begins + size >= at + gram_size + half
    side = beside[np.where(behind, at + gram_size, at - half)]
    return Runs(mix(grams[at] + mix(side + behind.astype(np.uint64))), text, begins, ends + size, at)


def _occurring_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep rows, sorted by gram, whose gram the row before or after has too."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        gram = table.column("gram").to_numpy()
        same = gram[1:] == gram[:-1]
        keep = np.append(same, False)
        keep[1:] |= same
        if held is not None:
            keep[0] = held_matched or keep[0]
        held_matched = len(same) > 0 and bool(same[-1]) or len(same) == 0 and held is not None and held_matched
        held = table.slice(table.num_rows - 1).to_batches()[0]
        yield from table.slice(0, table.num_rows - 1).filter(pa.array(keep[:-1])).to_batches()
    if held is not None and held_matched:
        yield held


class KnownContents:
    """Contents that a task has sent on already, so that further copies of them need not follow.

    Remembers hashes only, and starts afresh when it holds too many; a copy is
    then sent once more, which changes no result.
    """

    MOST = 1_000_000

    def __init__(self, across: bool):
        self.across = across
        self.sent: dict[int, int] = {}

    def holds(self, gram: int, doc: int, lead: int, content: bytes) -> bool:
        """Whether all windows of the content are sure to repeat, given what was sent."""
        key = hash((gram, lead, content))
        before = self.sent.get(key)
        if self.across:
            if before is not None and before < doc:
                return True
            self.sent[key] = doc
        else:
            if before == 2:
                return True
            self.sent[key] = 1 if before is None else 2
        if len(self.sent) > self.MOST:
            self.sent.clear()
        return False


def repeated_spans(documents: DataFrame, cut: Callable[[pa.Array], tuple[Runs, np.ndarray, Callable[[int, int], bytes]]],
                   resolve: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], across: bool) -> DataFrame:
    """The spans of each document that ``resolve`` finds to repeat.

    With ``across``, a window repeats if a document with a smaller id holds it,
    else if it occurs at any other place.

    ``cut`` turns a column of texts into runs, the start of each text, and a
    function that returns the content between two places. ``resolve`` gets rows
    of RUNS sorted by gram, doc_id and begin, and returns rows of SPANS. Returns
    one row per document with spans: doc_id, spans.
    """
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs, _, _ = cut(batch.column("text"))
            gram, text = runs.gram, runs.text
            if across:  # once for each document
                _, at = np.unique(_owned(gram, text), return_index=True)
                gram, text = gram[at], text[at]
            yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), batch.column("doc_id").take(pa.array(text))],
                                             names=["gram", "doc_id"])

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownContents(across)
        for batch in slices(batches):
            runs, first, content = cut(batch.column("text"))
            lists = batch.column("grams")
            owner = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            shared = np.sort(_owned(lists.flatten().to_numpy().view(np.uint64), owner))
            own = _owned(runs.gram, runs.text)
            at = np.minimum(np.searchsorted(shared, own), len(shared) - 1)
            keep = np.flatnonzero(shared[at] == own)
            text, begin = runs.text[keep], runs.begin[keep]
            docs = batch.column("doc_id").take(pa.array(text))
            rows = []
            for gram, doc, lead, start, end in zip(runs.gram[keep].view(np.int64).tolist(), docs.to_pylist(),
                                                   (runs.anchor[keep] - begin).tolist(), begin.tolist(), runs.end[keep].tolist()):
                own = content(start, end)
                # A known content travels as its length alone, and not to the task of its gram.
                rows.append((doc, end - start, None) if known.holds(gram, doc, lead, own) else (gram, lead, own))
            grams, leads, parts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                pa.array(grams, pa.int64()), docs, pa.array(begin - first[text]), pa.array(leads, pa.int32()), pa.array(parts, pa.binary()),
            ], names=["gram", "doc_id", "begin", "lead", "content"])

    def resolve_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans: list[pa.RecordBatch] = []

        def rest() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sent = batch.column("content").is_valid()
                whole = batch.filter(pc.invert(sent))
                begin = whole.column("begin")
                spans.append(pa.RecordBatch.from_arrays([whole.column("doc_id"), begin, pc.add(begin, whole.column("lead").cast(pa.int64()))],
                                                        names=["doc_id", "begin", "end"]))
                yield batch.filter(sent)

        for found in resolve(rest()):
            yield found
            while spans:
                yield spans.pop()
        yield from spans

    source = texts(documents)
    repeated = (source.mapInArrow(grams, "gram long, doc_id long").repartition("gram").sortWithinPartitions("gram")
                .mapInArrow(_occurring_twice, "gram long, doc_id long")
                .groupBy("doc_id").agg(F.collect_set("gram").alias("grams")))
    return (source.join(repeated, "doc_id").select("doc_id", "text", "grams").mapInArrow(contents, RUNS)
            .repartition("gram").sortWithinPartitions("gram", "doc_id", "begin")
            .mapInArrow(resolve_rest, SPANS)
            .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("spans")))


def _owned(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes made distinct for each owner."""
    return mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def merge(spans: list[dict]) -> list[tuple[int, int]]:
    """Join sorted spans that touch or overlap."""
    merged: list[tuple[int, int]] = []
    for span in spans:
        begin, end = span["begin"], span["end"]
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((begin, end))
    return merged
