"""Review text normalisation and tokenisation as native Column expressions.

Every step runs inside whole-stage code generation; no Python touches a row.
Java's ``\\d``, ``\\s`` and ``\\w`` are ASCII-only, so the patterns below spell
out the Unicode classes the cleaning rules are defined on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 32 ASCII punctuation marks ! " # $ % & ' ( ) * + , - . / : ; < = > ? @ [ \ ] ^ _ ` { | } ~,
# written as the four code-point ranges they occupy.
PUNCTUATION_PATTERN = r"[!-/:-@\[-`{-~]"
# Decimal digits of every script (Unicode general category Nd).
DIGITS_PATTERN = r"\p{Nd}+"
# Unicode White_Space plus the four information separators U+001C..U+001F.
WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
# Runs of two or more word characters: letters, numbers and underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Largest stop list shipped inside a plan as a literal.
MAX_STOP_WORDS = 100_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_lower(c: Column | str) -> Column:
    """Full Unicode lower-case mapping (final sigma by context); null stays null."""
    return F.lower(_col(c))


def strip_punctuation(c: Column | str) -> Column:
    """Delete the 32 ASCII punctuation marks, leaving nothing in their place."""
    return F.regexp_replace(_col(c), PUNCTUATION_PATTERN, "")


def strip_digits(c: Column | str) -> Column:
    """Delete decimal digits of any script; superscripts and fractions stay."""
    return F.regexp_replace(_col(c), DIGITS_PATTERN, "")


def squeeze_whitespace(c: Column | str) -> Column:
    """Collapse every run of white space to one space and trim both ends."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_PATTERN, " "))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or white space only (null for null)."""
    return squeeze_whitespace(c) == F.lit("")


def clean_text(c: Column | str) -> Column:
    """Lower case, no ASCII punctuation, no decimal digits, single spaces."""
    return squeeze_whitespace(strip_digits(strip_punctuation(text_lower(c))))


def tokenize(cleaned: Column | str) -> Column:
    """Word tokens of two or more characters in order, repeats kept; [] for null."""
    cleaned = _col(cleaned)
    return F.coalesce(F.regexp_extract_all(cleaned, F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def remove_stop_words(tokens: Column | str, stop_words: list[str]) -> Column:
    """Drop tokens equal to a stop word, keeping the order and repeats of the rest.

    Spark turns a long ``isin`` list into a hash set, so a token costs one lookup.
    """
    tokens = _col(tokens)
    if not stop_words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(sorted(set(stop_words))))


def feature_tokens(text: Column | str, stop_words: list[str]) -> Column:
    """The feature tokens of raw text: clean, tokenise, drop stop words."""
    return remove_stop_words(tokenize(clean_text(text)), stop_words)


def load_stop_words(stop_words: DataFrame, column: str = "word",
                    limit: int = MAX_STOP_WORDS) -> list[str]:
    """Collect a stop list to the driver, refusing lists too large for a plan literal."""
    words = stop_words.select(column).where(F.col(column).isNotNull()).distinct()
    rows = words.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"stop list holds more than {limit} words")
    return sorted(r[0] for r in rows)
