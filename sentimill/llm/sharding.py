"""Sharding that keeps linked documents together, by balanced label propagation.

Every document starts in some shard. In each round the documents of a link vote
for the shard that most of them are in, and move there as far as the shard's
quota allows: linked documents go before others, and whoever finds no room is
placed where room is left, next to its own kind. Quotas differ by one document
at most, so the shards stay even throughout.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentimill.llm.storage import settle
from sentimill.operators.ordering import with_global_index


def _pick(values: list[int], index: Column | str) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.col(index) if isinstance(index, str) else index) + 1)


def _counts(placed: DataFrame, column: str, shards: int) -> list[int]:
    found = {row[column]: row["count"] for row in placed.groupBy(column).count().collect()}
    return [found.get(shard, 0) for shard in range(shards)]


def _starts(counts: list[int]) -> list[int]:
    return [0, *accumulate(counts)][:-1]


def _fit(wanted: DataFrame, quotas: list[int]) -> DataFrame:
    """Grant each document its wanted shard while the quota lasts; fill the room left with the rest."""
    counts = _counts(wanted, "wanted", len(quotas))
    ranked = with_global_index(wanted, ["wanted", "alone", "link", "doc_id"], "place")
    ranked = ranked.withColumn("granted", F.col("place") - _pick(_starts(counts), "wanted") < _pick(quotas, "wanted"))
    stay = ranked.filter("granted").withColumn("shard", F.col("wanted"))
    room = list(accumulate(max(0, quota - count) for quota, count in zip(quotas, counts)))
    rest = with_global_index(ranked.filter("NOT granted").drop("place"), ["alone", "link", "doc_id"], "place")
    filled = F.size(F.filter(F.array(*map(F.lit, room)), lambda end: end <= F.col("place")))
    columns = ["doc_id", "link", "shard"]
    return stay.select(columns).unionByName(rest.withColumn("shard", filled.cast("int")).select(columns))


def propagate(documents: DataFrame, shards: int, rounds: int = 4) -> DataFrame:
    """Place documents (distinct ``doc_id``, ``link``) into ``shards`` shards of equal counts.

    Documents with the same ``link`` are neighbours; a null link has none.
    Returns doc_id, link and shard. Rounds end early once nothing moves.
    """
    start = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    placed = settle(documents.select("doc_id", "link", start.alias("shard")), "shards")
    total = placed.count()
    quotas = [total // shards + (shard < total % shards) for shard in range(shards)]
    for number in range(rounds):
        tallies = placed.filter("link IS NOT NULL").groupBy("link", "shard").agg(F.count("*").alias("votes"))
        winners = (tallies.groupBy("link").agg(F.max(F.struct("votes", (-F.col("shard")).alias("least"))).alias("best"),
                                               F.sum("votes").alias("members"))
                   .filter("members > 1").select("link", (-F.col("best.least")).alias("favourite")))
        wanted = placed.join(winners, "link", "left").select(
            "doc_id", "link", "shard", F.coalesce("favourite", "shard").alias("wanted"), F.col("favourite").isNull().alias("alone"))
        if number and wanted.filter("wanted != shard").isEmpty():
            break
        placed_next = settle(_fit(wanted, quotas), "shards")
        moved = number and placed_next.exceptAll(placed).isEmpty()
        placed = placed_next
        if moved:
            break
    return placed


def shard_documents(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Put documents into shards whose counts differ by one at most, equal texts together.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law
    ("rows"), shard, slot (place in the shard, without gaps from 0) and
    grown_shard, which this law leaves null.

    A null text counts as empty in the checksum and links with other null texts
    only. Of rows that share an id one is placed; an empty table gives no rows.
    A group larger than a shard fills shards one after another.
    """
    text = F.col("text").cast("string")
    facts = settle(documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.coalesce(F.md5(text.cast("binary")), F.lit("null")).alias("link")).dropDuplicates(["doc_id"]), "texts")
    placed = propagate(facts, shards)
    ranked = with_global_index(placed.select("doc_id", "shard"), ["shard", "doc_id"], "place")
    slot = F.col("place") - _pick(_starts(_counts(placed, "shard", shards)), "shard")
    return (facts.drop("link").join(ranked.select("doc_id", "shard", slot.cast("long").alias("slot")), "doc_id")
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
