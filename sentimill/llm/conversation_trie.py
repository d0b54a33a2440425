"""The tree of shared beginnings of conversations, each rebuilt on another one's head.

A run of turns has a fingerprint: how many turns and characters it has, and two
sums of turn digests, each weighted by a power of the turn's place. Fingerprints
form a monoid: those of two runs give that of both in a row, and a beginning can
be taken off again. The fingerprint of every beginning of a rebuilt conversation
thus follows from its base's head and its own turns, without rebuilding any
text. Beginnings with equal fingerprints are one node. To be sure of it, a node
also holds the digest of the stored turn that it ends with: its members agree
in that turn, as the members of its parent do in the one before.

The member with the least id stands for a node. It then also stands for all
later beginnings of its own, so from some depth on each conversation stands for
itself, and what is above needs one sum over the members of each node. No
conversation meets all its own beginnings, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentimill.llm.storage import settle

_BASE = 0x9E3779B97F4A7C15
_ORDER = (1 << 62) - 1  # powers of an odd number repeat after at most 2**62 steps

RUN = "turns", "first_sum", "second_sum", "chars"
NODE = "depth", "first_sum", "second_sum", "last_turn"

Run = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # turns, two sums, characters


def _power(exponents: np.ndarray) -> np.ndarray:
    """Powers of the base modulo 2**64; exponents may be negative."""
    left = exponents.astype(np.int64) & _ORDER
    result, factor = np.ones(len(left), np.uint64), _BASE
    while left.any():
        result[(left & 1) == 1] *= np.uint64(factor)
        factor, left = factor * factor % (1 << 64), left >> 1
    return result


def joined(head: Run, tail: Run) -> Run:
    """The fingerprint of ``head`` followed by ``tail``."""
    shift = _power(head[0])
    return head[0] + tail[0], head[1] + shift * tail[1], head[2] + shift * tail[2], head[3] + tail[3]


def behind(run: Run, head: Run) -> Run:
    """The fingerprint of what follows ``head`` in ``run``, which begins with it."""
    shift = _power(-head[0])
    return run[0] - head[0], (run[1] - head[1]) * shift, (run[2] - head[2]) * shift, run[3] - head[3]


def _run(batch: pa.RecordBatch, prefix: str = "") -> Run:
    turns, first, second, chars = (batch.column(prefix + name).to_numpy() for name in RUN)
    return turns, first.view(np.uint64), second.view(np.uint64), chars


def _with_run(batch: pa.RecordBatch, run: Run, others: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*(batch.column(name) for name in others), *(pa.array(c.view(np.int64)) for c in run)],
                                      names=[*others, *RUN])


def _own_beginnings(turns: DataFrame) -> DataFrame:
    """The fingerprint of each conversation from its first turn to each of its turns.

    Turns are sorted over all partitions, so that a conversation of any length
    spreads over several; each partition adds up its own part, and the sums of a
    conversation's earlier parts are put in front.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, tuple(np.zeros(1, t) for t in (np.int64, np.uint64, np.uint64, np.int64))
        for batch in batches:
            if not batch.num_rows:
                continue
            conversation = batch.column("conv_id").to_numpy()
            at = np.arange(batch.num_rows)
            weight = _power(at)
            sums = [np.cumsum(batch.column(c).to_numpy().view(np.uint64) * weight) for c in ("last_turn", "second_digest")]
            so_far: Run = at + 1, sums[0], sums[1], np.cumsum(batch.column("length").to_numpy())
            start = np.flatnonzero(np.append(True, conversation[1:] != conversation[:-1]))
            start = np.repeat(start, np.diff(np.append(start, batch.num_rows)))
            before: Run = tuple(np.append(np.zeros(1, c.dtype), c)[start] for c in so_far)
            run = behind(so_far, before)
            carried = int(np.searchsorted(conversation, conversation[0], "right")) if conversation[0] == current else 0
            if carried:
                head = joined(tuple(np.repeat(c, carried) for c in held), tuple(c[:carried] for c in run))
                run = tuple(np.append(a, b[carried:]) for a, b in zip(head, run))
            current, held = conversation[-1], tuple(c[-1:] for c in run)
            yield _with_run(batch, run, ["conv_id", "last_turn", "length"])

    order = "conv_id", "turn", "role", "last_turn", "second_digest"
    parts = settle(turns.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(add_up, "conv_id long, last_turn long, length long, turns long, first_sum long, second_sum long, chars long")
                   .withColumn("part", F.spark_partition_id()), "beginnings")

    # One row for each partition: the conversation it begins with, and the one it ends with.
    edges = parts.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", *RUN)).alias("last")).orderBy("part").collect()
    nothing: Run = tuple(np.zeros(1, t) for t in (np.int64, np.uint64, np.uint64, np.int64))
    heads: dict[int, tuple[int, Run]] = {}
    previous, held = None, nothing
    for edge in edges:
        own = tuple(np.array([edge["last"][name]], np.int64).view(c.dtype) for name, c in zip(RUN, nothing))
        head = held if edge["first"] == previous else nothing
        heads[edge["part"]] = edge["first"], head
        previous, held = edge["last"]["conv_id"], joined(head, own) if edge["last"]["conv_id"] == edge["first"] else own

    def put_in_front(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = tuple(c.copy() for c in _run(batch))
            conversation, part = batch.column("conv_id").to_numpy(), batch.column("part").to_numpy()
            for number in np.unique(part).tolist():
                first, head = heads[number]
                rows = np.flatnonzero((part == number) & (conversation == first))
                whole = joined(tuple(np.repeat(c, len(rows)) for c in head), tuple(c[rows] for c in run))
                for column, values in zip(run, whole):
                    column[rows] = values
            yield _with_run(batch, run, ["conv_id", "last_turn", "length"])

    return parts.mapInArrow(put_in_front, "conv_id long, last_turn long, length long, turns long, first_sum long, second_sum long, chars long")


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the conversation ids of each node, which come sorted, as they stream by."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for *own, conversation in zip(*(batch.column(c).to_pylist() for c in (*NODE, "conv_id"))):
            if own == node:
                digest.update(b",%d" % conversation)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = own, hashlib.sha256(b"%d" % conversation)
        yield _ends(done)
    if node:
        yield _ends([(*node, digest.hexdigest())])


def _ends(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if k == 4 else pa.int64()) for k, c in enumerate(columns)],
                                      names=[*NODE, "ends_sha256"])


def conversation_trie(conversations: DataFrame, base: Callable[[Column], Column], head: Callable[[Column], Column],
                      longest_head: int) -> DataFrame:
    """Count what rebuilt conversations share at their beginnings.

    ``conversations`` has conv_id, turn, role and text. Each is rebuilt: the
    first ``head`` turns of conversation ``base`` (all if it has fewer), then its
    own turns after its first ``head``. Both are functions of the conv_id column;
    ``head`` is at most ``longest_head``.

    Each distinct beginning is a node, the empty one included. Returns for each
    node: ``conv_id``, its smallest member (a rebuilt conversation that begins
    so); ``depth`` in turns; ``parent_conv_id`` (null for the empty one);
    ``n_convs``, members; ``n_children``; ``n_leaves`` at or below it;
    ``saved_tokens``, the characters that storing each node's last turn once
    saves at and below it; ``ends_sha256`` of the ids, sorted and joined by
    commas, of the members that end there.

    Null roles and texts count as empty. Turns go by number, nulls first, those
    of equal number by role and then by digest; a repeated row is a turn of its
    own. Rows without a conv_id are left out. An empty table gives no nodes.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = settle(conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.length(text).cast("long").alias("length"),
        F.xxhash64(role, text).alias("last_turn"), F.xxhash64(F.lit(1), text, role).alias("second_digest")).filter("conv_id IS NOT NULL"), "turns")
    own = _own_beginnings(turns)

    start = F.struct(*RUN, "last_turn", "length")
    heads = own.groupBy("conv_id").agg(
        F.max(F.struct(*RUN)).alias("whole"), F.sort_array(F.collect_list(F.when(F.col("turns") <= longest_head, start))).alias("starts"))
    bases = heads.select(F.col("conv_id").alias("base"), F.col("starts").alias("base_starts"))
    zero = F.struct(*(F.lit(0).cast("long").alias(name) for name in RUN))
    wanted = F.col("head")

    def at(starts: str, count: Column) -> Column:
        found = F.try_element_at(starts, count)
        return F.when(count > 0, F.struct(*(found[name].alias(name) for name in RUN))).otherwise(zero)

    plans = (heads.withColumn("base", base(F.col("conv_id"))).withColumn("head", head(F.col("conv_id")).cast("int"))
             .join(bases, "base", "left")
             .withColumn("taken", F.least(wanted, F.coalesce(F.size("base_starts"), F.lit(0))))
             .withColumn("before", at("base_starts", F.col("taken")))
             .withColumn("skipped", F.when(F.col("whole.turns") > wanted, at("starts", wanted)))
             .select("conv_id", "before", "skipped", F.slice(F.coalesce("base_starts", F.array().cast(heads.schema["starts"].dataType)), 1, F.col("taken")).alias("starts"),
                     (F.col("taken") + F.greatest(F.col("whole.turns") - wanted, F.lit(0))).alias("last_depth"),
                     (F.col("before.chars") + F.coalesce(F.col("whole.chars") - F.col("skipped.chars"), F.lit(0))).alias("total")))
    plans = settle(plans, "plans")

    empty = F.struct(*(F.lit(0).cast("long").alias(name) for name in (*RUN, "last_turn", "length")))
    on_head = plans.select("conv_id", "last_depth", "total", F.explode(F.concat(F.array(empty), "starts")).alias("start")).select(
        "conv_id", "last_depth", "total", "start.last_turn", "start.length", *(F.col(f"start.{name}") for name in RUN))
    kept = ["conv_id", "last_depth", "total", "last_turn", "length"]

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _with_run(batch, joined(_run(batch, "before_"), behind(_run(batch), _run(batch, "skipped_"))), kept)

    own_part = own.join(plans.filter("skipped IS NOT NULL").drop("starts"), "conv_id").filter("turns > skipped.turns").select(
        *kept, *RUN, *(F.col(f"{run}.{name}").alias(f"{run}_{name}") for run in ("before", "skipped") for name in RUN))
    members = settle(on_head.unionByName(own_part.mapInArrow(rebuild, on_head.schema)).select(
        "conv_id", F.col("turns").alias("depth"), "first_sum", "second_sum", "last_turn", "total",
        (F.col("chars") - F.col("length")).alias("before"), (F.col("turns") == F.col("last_depth")).alias("ends")), "members")

    nodes = settle(members.groupBy(*NODE).agg(
        F.min(F.struct("conv_id", "before", "ends")).alias("least"), F.count("*").alias("n_convs"),
        F.sum(F.col("ends").cast("long")).alias("n_ends")), "nodes")
    # From where on a conversation stands for its node, from where on it is alone there, and whether it stands for a leaf.
    standing = nodes.groupBy(F.col("least.conv_id").alias("conv_id")).agg(
        F.min(F.struct("depth", "least.before")).alias("top"), F.min(F.when(F.col("n_convs") == 1, F.col("depth"))).alias("alone"),
        F.max((F.col("n_convs") == F.col("n_ends")).cast("long")).alias("leaf"))
    shared = members.join(standing, "conv_id", "left").filter("alone IS NULL OR depth < alone")
    branches = F.col("depth") == F.col("top.depth") - 1
    sums = shared.groupBy(*NODE).agg(
        F.sum(F.greatest(F.coalesce("top.before", "total") - F.col("before"), F.lit(0))).alias("saved"),
        F.sum(F.coalesce("leaf", F.lit(0))).alias("leaves"), F.sum(F.when(branches, 1).otherwise(0)).alias("branches"))
    ends = (members.filter("ends").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
            .mapInArrow(_digest_ends, "depth long, first_sum long, second_sum long, last_turn long, ends_sha256 string"))
    # Where a conversation begins to stand for nodes, the parent is another one's; below, it is its own.
    parents = (shared.filter(branches & (F.col("depth") > 0)).select(*NODE, F.col("conv_id").alias("child"))
               .join(nodes.select(*NODE, F.col("least.conv_id").alias("parent")), list(NODE))
               .select(F.col("child").alias("conv_id"), (F.col("depth") + 1).alias("depth"), "parent"))
    least = turns.agg(F.min("conv_id")).first()[0]
    return (nodes.join(sums, list(NODE), "left").join(ends, list(NODE), "left").withColumn("conv_id", F.col("least.conv_id"))
            .join(parents, ["conv_id", "depth"], "left").select(
                "conv_id", "depth",
                F.when(F.col("depth") == 1, F.lit(least)).when(F.col("depth") > 1, F.coalesce("parent", "conv_id")).alias("parent_conv_id"),
                "n_convs", (F.coalesce("branches", F.lit(0)) + (~F.col("least.ends")).cast("long")).alias("n_children"),
                F.coalesce("leaves", F.lit(1)).cast("long").alias("n_leaves"), F.coalesce("saved", F.lit(0)).cast("long").alias("saved_tokens"),
                F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
