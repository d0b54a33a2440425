"""Finding personal data: fixed patterns, and identifiers learnt from context.

Addresses, card numbers and phone numbers have forms that patterns can name.
They are the seeds for the rest: the words around them form lexical patterns,
and every identifier-like string in the corpus is an instance of some. A pattern
is trusted by the share of its instances that are trusted, and an instance by
its best pattern, whatever its shape; a few rounds over this graph let trust
reach identifiers that no fixed pattern names. Shapes are scored apart: strings
of a shape that mostly stands elsewhere, such as order numbers, are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentimill.llm.storage import settle, texts

# Each pattern is tried where a run of its first characters begins, or where the
# last match ended; elsewhere in a run it would fail for the same reason again.
_EMAIL_CHARS = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_EMAIL_CHARS})){_EMAIL_CHARS}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Letters, digits and joining marks around at least five digits.
IDENTIFIER = r"(?:\G|(?<![A-Za-z0-9_-]))(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{6,}"

SPAN = "struct<kind:string,begin:int,end:int,value:string,before:string,after:string>"
LEAST_SUPPORT = 5
LEAST_TRUST = 0.6
# Of the strings of one shape, the share that trusted patterns must find.
LEAST_SHAPE = 0.1
ROUNDS = 3


def _matches(kind: str, pattern: str) -> Column:
    """All matches of a pattern in ``text``, with their places in code points and what stands around them."""
    found, gaps = F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.split("text", pattern, -1)

    def step(state: Column, item: Column) -> Column:
        begin = state["at"] + F.length(item["gap"])
        end = begin + F.length(item["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("begin"), end.alias("end"), item["value"].alias("value"),
                        F.right(item["gap"], F.lit(40)).alias("before"), F.left(item["next"], F.lit(40)).alias("after"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(found.alias("value"), F.slice(gaps, 1, F.size(found)).alias("gap"), F.slice(gaps, 2, F.size(found)).alias("next"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.when(F.col("text").rlike(pattern), F.aggregate(pairs, start, step)["spans"]).otherwise(start["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(span: Column) -> Column:
    """Whether a match is what it looks like: address parts in range, digit counts, check digit."""
    digits = _digits(span["value"])
    count = F.length(digits)
    small = F.forall(F.split(span["value"], r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
        "^([0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
    # From the right, every second digit counts double, less 9 if that has two digits.
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, place: F.when(place % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    luhn = F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0
    return (F.when(span["kind"] == "ip", small).when(span["kind"] == "card", count.between(13, 19) & luhn)
            .when(span["kind"] == "phone", count.between(9, 15)).otherwise(True))


def fixed_spans(documents: DataFrame) -> DataFrame:
    """Per document: ``base``, the spans of PATTERNS, and ``others``, further identifier-like strings."""
    source = texts(documents).withColumn("text", F.coalesce("text", F.lit("")))
    base = F.flatten(F.array(*[F.filter(_matches(kind, pattern), _valid) for kind, pattern in PATTERNS.items()]))
    enough = F.filter(_matches("id", IDENTIFIER), lambda s: F.length(_digits(s["value"])) >= 5)
    found = source.select("doc_id", base.alias("base"), enough.alias("others"))
    apart = F.filter("others", lambda s: ~F.exists("base", lambda b: (b["begin"] < s["end"]) & (s["begin"] < b["end"])))
    return found.select("doc_id", "base", apart.alias("others"))


def _instances(spans: DataFrame) -> DataFrame:
    """Distinct pairs of a lexical pattern and a string found by it; seeds have trust 1.

    The patterns of a string are the word before it, the two words before it,
    and the words on both sides, in lower case with digits as 0.
    """
    def words(text: str, pattern: str) -> Column:
        return F.regexp_replace(F.lower(F.regexp_extract(text, pattern, 1)), "[0-9]+", "0")

    one = spans.select(F.explode(F.concat("base", "others")).alias("span")).select("span.*").select(
        "value", (F.col("kind") != "id").cast("double").alias("seed"), words("before", r"(\S+)\s*$").alias("last"),
        words("before", r"(\S+\s+\S+)\s*$").alias("two"), words("after", r"^[^\p{L}\p{N}]*([\p{L}\p{N}]+)").alias("next"))
    patterns = F.array(F.when(F.col("last") != "", F.col("last")), F.when(F.col("two") != "", F.regexp_replace("two", r"\s+", " ")),
                       F.when((F.col("last") != "") & (F.col("next") != ""), F.concat_ws(" _ ", "last", "next")))
    return one.select(F.explode(F.array_compact(patterns)).alias("pattern"), "value", "seed").groupBy("pattern", "value").agg(F.max("seed").alias("seed"))


def trusted_patterns(spans: DataFrame, rounds: int = ROUNDS, support: int = LEAST_SUPPORT, trust: float = LEAST_TRUST,
                     least_shape: float = LEAST_SHAPE) -> DataFrame:
    """Score patterns and instances in turn; return the strings that trusted patterns find."""
    graph = settle(_instances(spans), "pattern-instances")
    shape = F.regexp_replace(F.regexp_replace("value", "[A-Za-z]+", "a"), "[0-9]+", "0")
    others = settle(graph.filter("seed = 0").select("value", shape.alias("shape")).distinct(), "pattern-values")
    scored = graph.withColumn("trust", F.col("seed"))
    for _ in range(rounds):
        patterns = scored.groupBy("pattern").agg(F.avg("trust").alias("share"), F.count("*").alias("found"))
        good = patterns.filter((F.col("found") >= support) & (F.col("share") >= trust))
        reached = graph.filter("seed = 0").join(good, "pattern").groupBy("value").agg(F.max("share").alias("share"))
        judged = settle(others.join(reached, "value", "left"), "pattern-reach")
        shapes = judged.groupBy("shape").agg((F.count("share") / F.count("*")).alias("precision")).filter(F.col("precision") >= least_shape)
        found = settle(judged.filter("share IS NOT NULL").join(shapes, "shape").select("value", "share"), "pattern-found")
        scored = settle(graph.join(found, "value", "left").withColumn(
            "trust", F.greatest("seed", F.coalesce("share", F.lit(0.0)))).drop("share"), "pattern-trust")
    return found.select("value")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """All personal data of each document, as an array ``spans`` of SPAN.

    Fixed kinds come first (email, ip, card, phone), then learnt identifiers
    (id), each by place; places are in code points, the end is exclusive. Null
    texts have none; a repeated row of a document is returned again.
    """
    spans = settle(fixed_spans(documents), "personal-data")
    learnt = (spans.select("doc_id", F.explode("others").alias("span")).withColumn("value", F.col("span.value"))
              .join(trusted_patterns(spans), "value").groupBy("doc_id").agg(F.sort_array(F.collect_set(
                  F.struct("span.begin", "span.end", "span.value", "span.before", "span.after"))).alias("more")))
    more = F.transform(F.coalesce("more", F.array()), lambda s: F.struct(
        F.lit("id").alias("kind"), s["begin"].alias("begin"), s["end"].alias("end"), s["value"].alias("value"), s["before"].alias("before"), s["after"].alias("after")))
    return spans.join(learnt, "doc_id", "left").select("doc_id", F.concat("base", more).alias("spans"))


def mask(text: str, spans: str) -> Column:
    """The text with every span replaced by its kind in brackets."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["begin"].alias("begin"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(state: Column, span: Column) -> Column:
        inside = span["begin"] < state["at"]
        done = F.concat(state["done"], F.substring(F.col(text), state["at"] + 1, span["begin"] - state["at"]),
                        F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(inside, state["done"]).otherwise(done).alias("done"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    masked = F.aggregate(ordered, start, step, lambda s: F.concat(s["done"], F.substring(F.col(text), s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(F.col(text))
