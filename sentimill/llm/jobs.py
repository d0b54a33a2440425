"""Corpus jobs over stored tables: each takes a session and a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.llm.conversation_trie import conversation_trie
from sentimill.llm.decontamination import find_contamination
from sentimill.llm.filter_audit import audit_filters
from sentimill.llm.licenses import scan_licences
from sentimill.llm.near_duplicates import near_duplicates
from sentimill.llm.packing import pack_documents
from sentimill.llm.page_text import extract_main_text
from sentimill.llm.passage_dedup import remove_known_passages
from sentimill.llm.personal_data import PATTERNS, find_personal_data
from sentimill.llm.quality import quality_rules
from sentimill.llm.repeat_removal import remove_repeats
from sentimill.llm.sharding import shard_documents
from sentimill.llm.window_packing import pack_evenly
from sentimill.sources.tables import read_table


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names, on every machine alike."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by nearly equal wording, four-word shingles at 80 %."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)


def even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 40 shards of equal counts, equal texts together."""
    return shard_documents(read_table(spark, data_dir, "documents"), 40)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, compressed shares and verdict of every document."""
    return quality_rules(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents tokenised and packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(), 4096)


def known_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one holds."""
    return remove_known_passages(read_table(spark, data_dir, "documents"), 13).drop("kept_text")


def stated_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents state."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere."""
    return remove_repeats(read_table(spark, data_dir, "documents"), 200).drop("kept_bytes")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every stored web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold personal data: counts by kind, all places, and a digest of the fixed kinds."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "id")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, for every order they can run in."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def even_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into windows of 1024 tokens, with a checksum of each piece's ids."""
    packed = pack_evenly(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 1024)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def shared_conversation_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of beginnings of conversations that continue the first one of their hundred.

    A conversation takes over up to five turns, as many as a hash of its id says.
    """
    return conversation_trie(read_table(spark, data_dir, "conversations"), base=lambda c: c - c % 100,
                             head=lambda c: F.crc32(c.cast("string")) % 6, longest_head=5)
