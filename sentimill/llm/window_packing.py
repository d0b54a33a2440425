"""Filling training windows evenly by multiway differencing (Karmarkar and Karp).

Documents are tokenised once. Whole windows are cut off the long ones; what is
left of them, and all shorter documents, is dealt to windows by differencing:
two partial partitions at a time, those of the greatest imbalance, are merged
so that the fullest windows of one meet the emptiest of the other. The sums
come out nearly equal and a little above the capacity. Each window is cut
there, and what stands over goes on to further windows, until a last few
windows remain: their number rises until none exceeds the capacity.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.llm.storage import settle, texts
from sentimill.llm.token_ids import byte_encoder
from sentimill.llm.tokens import slices

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
PLACED = PIECES + ", sequence_id long, offset long"
GROUP_WINDOWS = 256
ID_BYTES = 4

Part = tuple[int, int, int]  # a piece's number, the tokens before the part, and its length


def differencing(lengths: list[int], windows: int) -> list[list[int]]:
    """Deal items to ``windows`` of nearly equal sums; returns the items of each.

    A partial partition holds its windows by falling sum, without empty ones,
    and counts only what they hold more than its least filled window.
    """
    heap = [(-length, item, [(length, [item])]) for item, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, name, one), (_, _, other) = heapq.heappop(heap), heapq.heappop(heap)
        shared = max(0, len(one) + len(other) - windows)
        free_one, free_other = len(one) - shared, len(other) - shared
        merged = one[:free_one] + other[:free_other] + [
            (a + b, items + more) for (a, items), (b, more) in zip(one[free_one:], reversed(other[free_other:]))]
        merged.sort(key=lambda window: -window[0])
        least = merged[-1][0] if len(merged) == windows else 0
        if least:
            merged = [(total - least, items) for total, items in merged]
        heapq.heappush(heap, (-merged[0][0], name, merged))
    return [items for _, items in heap[0][2]] if heap else []


def fill_windows(parts: list[Part], capacity: int) -> tuple[list[list[Part]], list[Part]]:
    """Cut evenly dealt parts into full windows; returns these and the parts left over, under two windows in all."""
    full: list[list[Part]] = []
    while windows := sum(length for *_, length in parts) // (capacity + capacity // 16):
        left = []
        for items in differencing([length for *_, length in parts], windows):
            window, room = [parts[i] for i in sorted(items, key=lambda i: -parts[i][2])], capacity
            if sum(length for *_, length in window) < capacity:
                left += window
                continue
            full.append([])
            for piece, begin, length in window:
                if room:
                    full[-1].append((piece, begin, min(length, room)))
                if length > room:
                    left.append((piece, begin + room, length - room))
                room -= min(length, room)
        parts = left
    return full, parts


def last_windows(parts: list[Part], capacity: int) -> list[list[Part]]:
    """Deal parts to as few windows as differencing finds room in."""
    lengths = [length for *_, length in parts]
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        dealt = differencing(lengths, windows)
        if all(sum(lengths[i] for i in items) <= capacity for items in dealt):
            return [[parts[i] for i in items] for items in dealt]
        windows += 1


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise documents, each followed by ``end_id``, and cut whole windows off those longer than one."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(tokenizer_path).encode
        for batch in slices(batches):
            ids, first = encode(batch.column("text"))
            rows = []
            for doc, begin, end in zip(batch.column("doc_id").to_pylist(), first[:-1], first[1:]):
                own = np.append(ids[begin:end], end_id).astype("<u4")
                rows += [(doc, at, len(part), len(own), part.tobytes())
                         for at in range(0, len(own), capacity) for part in [own[at:at + capacity]]]
            types = pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=[field.split()[0] for field in PIECES.split(", ")])

    return texts(documents).mapInArrow(cut, PIECES)


def _group_packer(capacity: int, level: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs one group; unless this is the last round, what fills no window stays without a sequence."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start"], kind="stable")
        group = int(rows["packing_group"].iloc[0])
        docs, starts, lengths, totals, ids = (rows[c].tolist() for c in ("doc_id", "start", "length", "doc_tokens", "ids"))
        full, left = fill_windows([(piece, 0, length) for piece, length in enumerate(lengths)], capacity)
        if last:
            full, left = full + (last_windows(left, capacity) if left else []), []
        out = []
        for number, window in enumerate([*full, left]):
            name = (1 << 62) + (level << 56) + (group << 20) + number if number < len(full) else None
            offset = 0
            for piece, begin, length in window:
                out.append((docs[piece], starts[piece] + begin, length, totals[piece],
                            ids[piece][ID_BYTES * begin:ID_BYTES * (begin + length)], name, offset))
                offset += length
        return pd.DataFrame(out, columns=[field.split()[0] for field in PLACED.split(", ")]).astype({"sequence_id": "Int64"})

    return pack


def pack_evenly(documents: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, nearly all of them full.

    Returns one row per piece of a document: doc_id, ``start`` (its tokens
    before the piece), length, doc_tokens, ``ids`` (little-endian unsigned
    32-bit numbers), sequence_id, and the ``offset`` of the piece there. Each
    token of a document, ``end_id`` behind it included, is in exactly one piece.

    A null or empty text is ``end_id`` alone. Repeated rows are packed each by
    itself. Only the last one or two sequences of the whole table have room left.
    """
    pieces = settle(token_pieces(documents, tokenizer_path, capacity, end_id)
                    .withColumn("sequence_id", F.when(F.col("length") == capacity, F.monotonically_increasing_id())), "pieces")
    result = pieces.filter("sequence_id IS NOT NULL").withColumn("offset", F.lit(0).cast("long"))
    left, level = pieces.filter("sequence_id IS NULL").drop("sequence_id"), 0
    while True:
        tokens = left.agg(F.sum("length")).first()[0] or 0
        groups = max(1, tokens // (GROUP_WINDOWS * capacity))
        grouped = left.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "start", F.lit(level)), F.lit(groups)))
        packed = settle(grouped.groupBy("packing_group").applyInPandas(_group_packer(capacity, level, groups == 1), PLACED), "packed")
        result = result.unionByName(packed.filter("sequence_id IS NOT NULL"))
        if groups == 1:
            return result
        left, level = packed.filter("sequence_id IS NULL").drop("sequence_id", "offset"), level + 1
