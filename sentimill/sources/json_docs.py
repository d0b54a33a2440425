"""JSON-lines dumps and JSON-array replay files.

Both are validated strictly: no single quotes, no NaN, nothing cut off, and
nothing behind the value. For the last, a marker is put behind the text and
both are parsed as the elements of one array, which must then hold the value
and the marker. Of fields with the same name in one object the last counts.

Field values of dump lines come from one ``from_json`` with the explicit
three-field training schema. The elements of a replay file are variants.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import is_blank

# The training fields of a review record.
TRAINING_SCHEMA = "asin string, reviewText string, overall double"
_JSON_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
MARKER = '"end of text 5f0c7a1e9b"'
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dump_line_body(line: Column | str) -> Column:
    """The line without one leading byte-order mark and surrounding JSON white space."""
    return F.regexp_replace(F.regexp_replace(_col(line), "^﻿", ""), _JSON_SPACE, "")


def _strict(text: Column, kind: str = "variant", marker: str = MARKER) -> Column:
    """The value of a text that is exactly one JSON value, else null."""
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f",{marker}]")), f"array<{kind}>", _STRICT_OPTIONS)
    end = F.get(both, 1)
    last = F.try_variant_get(end if kind == "variant" else F.get(end, 0), "$", "string")
    return F.when((F.size(both) == 2) & (last == F.lit(json.loads(MARKER))), F.get(both, 0))


def _accept_repeated_fields(rows: DataFrame) -> None:
    """Let the session's JSON parser take objects that repeat a field name."""
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_json_number(v: Column) -> Column:
    """True when a variant holds a JSON number."""
    kind = F.schema_of_variant(v)
    return kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, is_valid, asin, reviewText, overall) per non-blank line."""
    body = dump_line_body("line")
    _accept_repeated_fields(lines)
    kept = lines.select("file_name", "line_no", body.alias("_body")).where(~is_blank(F.col("_body"))).withColumn("_value", _strict(F.col("_body")))
    ok = F.coalesce(F.col("_body").startswith("{") & F.col("_value").isNotNull(), F.lit(False))
    rec = F.from_json(F.col("_body"), TRAINING_SCHEMA)
    rating = F.try_variant_get("_value", "$.overall", "variant")
    return kept.select(
        "file_name", "line_no", ok.alias("is_valid"),
        F.when(ok, rec["asin"]).alias("asin"),
        F.when(ok, rec["reviewText"]).alias("reviewText"),
        F.when(ok & is_json_number(rating), rec["overall"]).alias("overall"))


def files_with_bad_lines(parsed: DataFrame) -> DataFrame:
    """(file_name, bad_lines) of every dump file holding an invalid line."""
    return (parsed.groupBy("file_name")
                  .agg(F.count(F.when(~F.col("is_valid"), F.lit(1))).alias("bad_lines"))
                  .where(F.col("bad_lines") > 0))


def failfast_records(parsed: DataFrame) -> DataFrame:
    """Valid lines of files without a bad line; a bad line rejects its whole file.

    The bad-file list is one row per file; adaptive execution broadcasts it at
    run time when small and splits a hot file's partition otherwise.
    """
    bad = files_with_bad_lines(parsed).select("file_name")
    return (parsed.join(bad, "file_name", "left_anti")
                  .select("file_name", "line_no", "asin", "reviewText", "overall"))


def _before(value: str, *order: str) -> Column:
    """The sum of a column over the rows of the file before this one."""
    rows = Window.partitionBy("file_name").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(rows), F.lit(0))


def _numbered_parts(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """The parts of text files between separators: file_name, part (from 0, in file order), text.

    Spark splits a large file over several tasks, each of which reads its rows in
    order. A part's number follows from its place there and from how many parts
    lie in the splits before, one row of figures for each split.
    """
    parts = spark.read.option("lineSep", separator).text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("text"))
    splits = parts.groupBy("file_name", "split").agg(F.min("row").alias("first"), F.count("*").alias("parts"))
    shifts = splits.select("file_name", "split", (_before("parts", "split") - F.col("first")).alias("shift"))
    # About 8,000 rows for each TB of files.
    return parts.join(F.broadcast(shifts), ["file_name", "split"]).select("file_name", (F.col("row") + F.col("shift")).alias("part"), "text")


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw dump files as (file_name, line_no, line): one row per line, numbered from 1."""
    return _numbered_parts(spark, path, "\n").select(
        "file_name", (F.col("part") + 1).alias("line_no"), F.regexp_replace("text", "\r$", "").alias("line"))


def read_replay_files(spark: SparkSession, path: str) -> DataFrame:
    """Replay files on disk as (file_name, body), each whole; up to 2 GB a file."""
    return spark.read.option("wholetext", "true").text(path).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body"))


def _parsed_bodies(files: DataFrame) -> DataFrame:
    """file_name, head (the first character) and the elements of every readable body."""
    _accept_repeated_fields(files)
    head = F.regexp_extract("body", r"^[ \t\r\n]*([^ \t\r\n])", 1)
    return files.select("file_name", "body", head.alias("head")).select(
        "file_name", "head", "body",
        F.when(F.col("head") == "[", _strict(F.col("body"), "array<variant>", f"[{MARKER}]"))
         .when(F.col("head") == "{", F.array(_strict(F.col("body")))).alias("elements"))


def _is_readable() -> Column:
    return F.col("elements").isNotNull() & ((F.col("head") == "[") | F.get("elements", 0).isNotNull())


def replay_elements(files: DataFrame) -> DataFrame:
    """(file_name, position, element variant) of every element of every readable body.

    A body that is one JSON array yields its elements in order, a lone object
    yields itself at position 0; anything else yields nothing.
    """
    # The outer form and the filter behind it let every body be parsed only once.
    return (_parsed_bodies(files).select("file_name", "head", F.posexplode_outer("elements").alias("position", "element"))
            .where(F.col("position").isNotNull() & ((F.col("head") == "[") | F.col("element").isNotNull())).drop("head"))


def replay_messages(files: DataFrame) -> DataFrame:
    """(file_name, position, value): every element as UTF-8 JSON, null fields kept."""
    return replay_elements(files).select("file_name", "position", F.to_json("element").cast("binary").alias("value"))


def unreadable_replay_files(files: DataFrame) -> DataFrame:
    """(file_name, reason) of bodies that are neither a JSON array nor one object."""
    other = ~F.col("head").isin("[", "{") & _strict(F.col("body")).isNotNull()
    return _parsed_bodies(files).where(~F.coalesce(_is_readable(), F.lit(False))).select(
        "file_name", F.when(other, F.lit("not_array_or_object")).otherwise(F.lit("invalid_json")).alias("reason"))


def element_fields(elements: DataFrame) -> DataFrame:
    """asin, reviewText and overall of object elements (other elements dropped)."""
    el = F.col("element")
    obj = F.schema_of_variant(el).startswith("OBJECT")
    overall = F.variant_get(el, "$.overall", "variant")
    return elements.where(obj).select(
        "file_name", "position",
        F.try_variant_get(el, "$.asin", "string").alias("asin"),
        F.try_variant_get(el, "$.reviewText", "string").alias("reviewText"),
        F.when(is_json_number(overall), F.try_variant_get(el, "$.overall", "double")).alias("overall"))
