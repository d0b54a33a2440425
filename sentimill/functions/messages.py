"""Message codecs: topic message bodies to review fields and back.

Decoding follows the scoring stream's rules: the body is UTF-8 text (invalid
bytes become U+FFFD); if that text is one JSON object, ``asin`` and
``reviewText`` are its fields of exactly those names (a string as is, any other
scalar or object as its compact JSON text); anything else decodes to empty
strings. Single-quoted JSON is accepted, as Spark's JSON reader does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
# Fields the scorer reads from each message, plus the parser's marker for bodies
# that are not one JSON object.
MESSAGE_SCHEMA = f"asin string, reviewText string, {CORRUPT} string"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def body_text(value: Column | str) -> Column:
    """Message bytes as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def parse_message(text: Column | str) -> Column:
    """One JSON parse of a body: struct(asin, reviewText, _corrupt_record)."""
    return F.from_json(_col(text), MESSAGE_SCHEMA, _PARSE_OPTIONS)


def decode_message(value: Column | str) -> Column:
    """struct(is_object, asin, reviewText) of a message body; fields default to ''.

    ``is_object`` is false for null, empty, truncated, array, scalar and
    non-JSON bodies.
    """
    text = body_text(value)
    parsed = parse_message(text)
    # The parser stops after the first object; as an array element, anything behind it shows.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    is_object = F.coalesce(parsed.isNotNull() & parsed[CORRUPT].isNull() & alone, F.lit(False))
    return F.struct(
        is_object.alias("is_object"),
        F.when(is_object, F.coalesce(parsed["asin"], F.lit(""))).otherwise(F.lit("")).alias("asin"),
        F.when(is_object, F.coalesce(parsed["reviewText"], F.lit(""))).otherwise(F.lit("")).alias("reviewText"),
    )


def encode_json(*cols: Column | str) -> Column:
    """UTF-8 JSON object bytes of the given columns, null fields written as null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).cast("binary")


def product_key(asin: Column | str) -> Column:
    """Message key for a product: its id, or 'unknown' when missing or empty."""
    a = _col(asin)
    return F.when(a.isNull() | (a == F.lit("")), F.lit("unknown")).otherwise(a)
