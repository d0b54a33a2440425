"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised where they lie. Only their lengths take part in the
packing: groups of pieces are packed by best fit, and a local search then
moves and swaps pieces between the sequences that are not full, always so that
the sum of squared fills rises, until sequences run empty. Each group's
emptiest sequences go on to a next, smaller round, so a few sequences at most
are left partly filled in the end, however many groups there were.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.llm.storage import settle, texts
from sentimill.llm.token_ids import encoder
from sentimill.llm.tokens import slices

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"
GROUP_ROWS = 20_000
CARRIED_SHARE = 1 / 16


def token_pieces(documents: DataFrame, tokenizer_path: str, limit: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise documents and cut those longer than ``limit`` into pieces.

    Each document's ids are followed by ``end_id``, so a null or empty text is
    one piece of length 1. ``ids_crc32`` covers the ids as little-endian
    unsigned 32-bit numbers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        for batch in slices(batches):
            ids, first = encode(batch.column("text"))
            rows = []
            for doc, begin, end in zip(batch.column("doc_id").to_pylist(), first[:-1], first[1:]):
                own = np.append(ids[begin:end], end_id).astype("<u4")
                rows += [(doc, k, at, len(part), zlib.crc32(part.tobytes()))
                         for k, at in enumerate(range(0, len(own), limit)) for part in [own[at:at + limit]]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return texts(documents).mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, limit: int) -> list[list[int]]:
    """Put pieces, longest first, into the fullest bin that still has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(limit + 1)]
    rooms = 0  # bit r is set if a bin has exactly r tokens of room
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = limit, len(bins)
            bins.append([])
        bins[chosen].append(item)
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins


class OpenBins:
    """Underfull bins, found by the length of a piece they hold and by their room.

    ``reach[t]`` is the longest load that some bin can take for a piece of length
    t that it gives back; length 0 stands for giving nothing back.
    """

    def __init__(self, bins: list[list[int]], lengths: np.ndarray, limit: int):
        self.bins, self.lengths, self.limit = bins, lengths, limit
        self.fill = [int(lengths[b].sum()) for b in bins]
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(limit + 1)]
        self.reach = np.full(limit + 1, -1, np.int64)
        self.open = {b for b, fill in enumerate(self.fill) if fill < limit}
        for b in self.open:
            self.enter(b)

    def _sizes(self, b: int) -> set[int]:
        return {0, *self.lengths[self.bins[b]].tolist()}

    def _holds(self, size: int, room: int, b: int) -> bool:
        return b in self.open and self.limit - self.fill[b] == room and (size == 0 or size in self.lengths[self.bins[b]])

    def enter(self, b: int) -> None:
        for size in self._sizes(b):
            heapq.heappush(self.heaps[size], (self.fill[b] - self.limit, b))
            self.refresh(size)

    def refresh(self, size: int) -> None:
        """Drop outdated entries for pieces of a length, and note the greatest reach left."""
        heap = self.heaps[size]
        while heap and not self._holds(size, -heap[0][0], heap[0][1]):
            heapq.heappop(heap)
        self.reach[size] = size - heap[0][0] if heap else -1

    def close(self, b: int) -> None:
        self.open.discard(b)
        for size in self._sizes(b):
            self.refresh(size)

    def least_exchange(self, load: int) -> int:
        """The shortest piece that some bin would give back for a load; the load's length if there is none."""
        fits = self.reach[:load] >= load
        return int(fits.argmax()) if fits.any() else load

    def exchange(self, load: list[int], size: int) -> list[int]:
        """Put pieces into the bin with most room of those that hold a piece of this length; returns what it gives back."""
        b = self.heaps[size][0][1]
        before = self._sizes(b)
        back = [next(i for i in self.bins[b] if self.lengths[i] == size)] if size else []
        self.bins[b] = [i for i in self.bins[b] if i not in back] + load
        self.fill[b] += int(self.lengths[load].sum()) - size
        for old in before:
            self.refresh(old)
        if self.fill[b] < self.limit:
            self.enter(b)
        else:
            self.close(b)
        return back


def empty_bins(bins: list[list[int]], lengths: np.ndarray, limit: int) -> list[list[int]]:
    """Local search: pour the emptiest bins into the others' room.

    From the emptiest bin that was not tried yet, the step is taken that fills
    another underfull bin most: moving a piece there, or exchanging one or two
    pieces for a smaller one. Every step raises the sum of squared fills. A bin
    that no step empties keeps what is left in it.
    """
    others = OpenBins([list(b) for b in bins], lengths, limit)
    for source in sorted(others.open, key=lambda b: (others.fill[b], b)):
        if source not in others.open:
            continue
        others.close(source)
        held = others.bins[source]
        while held:
            mine = sorted(held, key=lambda i: -lengths[i])
            offers = [[i] for i in mine] + [[i, j] for n, i in enumerate(mine[:32]) for j in mine[n + 1:32]]
            best = (0, [], 0)
            for offer in offers:
                load = int(lengths[offer].sum())
                if load - best[0] > 0 and load <= limit and load - (back := others.least_exchange(load)) > best[0]:
                    best = (load - back, offer, back)
            gain, offer, back = best
            if not gain:
                break
            held = [i for i in held if i not in offer] + others.exchange(offer, back)
        others.bins[source] = held
    return [b for b in others.bins if b]


def _group_packer(limit: int, level: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs one group; unless this is the last round, its emptiest sequences stay unnumbered."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], kind="stable").reset_index(drop=True)
        lengths = rows["length"].to_numpy(np.int64)
        bins = empty_bins(best_fit(lengths, limit), lengths, limit)
        bins.sort(key=lambda b: (-int(lengths[b].sum()), b[0]))
        kept = len(bins) if last else int(len(bins) * (1 - CARRIED_SHARE))
        order = np.array([i for b in bins for i in b])
        bin_of = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        starts = np.cumsum(lengths[order]) - lengths[order]
        number = (level << 56) + (int(rows["packing_group"].iloc[0]) << 24) + bin_of
        out = rows.iloc[order].drop(columns="packing_group")
        return out.assign(sequence_id=np.where(bin_of < kept, number, -1),
                          offset=starts - starts[np.searchsorted(bin_of, bin_of)])

    return pack


def pack_pieces(pieces: DataFrame, limit: int = 4096, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Assign every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` needs distinct (doc_id, piece) and lengths from 1 to ``limit``;
    a repeated one is packed again under the same name.
    """
    done, left, level = [], pieces, 0
    while True:
        groups = max(1, -(-left.count() // group_rows))
        last = groups == 1

        grouped = left.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "piece", F.lit(level)), F.lit(groups)))
        packed = settle(grouped.groupBy("packing_group").applyInPandas(_group_packer(limit, level, last), PLACED), "packed")
        done.append(packed.filter("sequence_id >= 0"))
        if last:
            break
        left, level = packed.filter("sequence_id < 0").select("doc_id", "piece", "start", "length", "ids_crc32"), level + 1
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def pack_documents(documents: DataFrame, tokenizer_path: str, limit: int = 4096) -> DataFrame:
    """Pack whole documents into sequences of at most ``limit`` tokens.

    Only documents longer than ``limit`` are cut. Returns one row per piece:
    doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """
    return pack_pieces(settle(token_pieces(documents, tokenizer_path, limit), "pieces"), limit)
