"""Find personal data by form, and more of it by the words in front of it.

E-mail and IP addresses, card and phone numbers have forms that identify
them. They are the seeds of a bootstrap: words that mostly stand in front of
seeds ("call me on") become patterns, other tokens with digits behind a good
pattern become instances, and both are scored in turns over the graph of
patterns and instances. Instances with a high score are reported as well.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.llm.columns import SPACE, char_class
from aerolith.session import stored

KINDS = ("email", "ip", "card", "phone")

_LOCAL = char_class(string.ascii_letters + string.digits + "._%+-")
_LABEL = char_class(string.ascii_letters + string.digits + "-")
_DIGIT = char_class(string.digits)
# A match begins where a run of its characters begins or where the last match ended, so no run is searched twice.
_PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
    "ip": rf"(?<!{_DIGIT}){_DIGIT}++\.{_DIGIT}++\.{_DIGIT}++\.{_DIGIT}++",
    "card": rf"{_DIGIT}(?:[ -]?{_DIGIT})++",
    "phone": rf"\+{_DIGIT}[ ().0-9-]+{_DIGIT}",
}
_SIGN = {"email": "@", "ip": ".", "card": "", "phone": "+"}
# Any word with a digit in it can be an identifier.
_TOKEN = rf"(?<!{char_class(SPACE, negate=True)}){char_class(SPACE + string.digits, negate=True)}*+{_DIGIT}{char_class(SPACE, negate=True)}*+"
# So can neighbouring groups of digits together: (212) 555-0100, 030 / 1234567. A group of more than five digits, or one
# with signs inside, ends the number. IP addresses are no groups.
_GAP = r" (?:[/-] )?+"
_GROUP_END = f"(?!{char_class(SPACE + string.punctuation, negate=True)})"
_GROUPS = (rf"(?<!{char_class(SPACE, negate=True)})\(?+{_DIGIT}{{1,5}}+\)?+(?:{_GAP}{_DIGIT}{{1,5}}+{_GROUP_END}(?![./-]{_DIGIT}))*+"
           rf"(?:{_GAP}(?!{_DIGIT}++(?:\.{_DIGIT}++){{3}}){_DIGIT}++(?:[./-]{_DIGIT}++)*+{_GROUP_END})?+")
_LEAST_DIGITS = 4
# The context is the last two words of so many characters in front of a span, or the only one. Numbers and addresses
# among them differ each time, so one sign stands for them all.
_CONTEXT_CHARS = 60
# An instance with this score counts as a seed for further patterns.
_SURE = 0.8
_VARIABLE = char_class(string.digits + "@")
_SPANS = "array<struct<start:int,end:int,value:string,context:string>>"


def _context(before: Column) -> Column:
    words = F.filter(F.split(F.lower(before), char_class(SPACE) + "+"), lambda w: w != "")
    last = F.reverse(F.slice(F.reverse(words), F.lit(1), F.lit(2)))
    return F.array_join(F.transform(last, lambda w: F.when(w.rlike(_VARIABLE), "#").otherwise(w)), " ")


def _spans(text: Column, pattern: str, needs: str = "") -> Column:
    """All matches with start, end (code points), value and context. What
    lies between the matches gives their places."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)).alias("gap"), values.alias("value"))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(_SPANS).alias("spans"))
    tail = lambda before, more: F.right(F.concat(before, F.right(more, F.lit(_CONTEXT_CHARS))), F.lit(_CONTEXT_CHARS))

    def add(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        before = tail(seen["before"], pair["gap"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), _context(before).alias("context"))
        return F.struct(end.alias("at"), tail(before, pair["value"]).alias("before"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    found = F.aggregate(pairs, begin, add, lambda seen: seen["spans"])
    return F.when(text.contains(needs) & F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast(_SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _valid(kind: str, value: Column) -> Column:
    count = F.char_length(_digits(value))
    if kind == "ip":
        small = lambda part: (F.char_length(part) < 3) | ((F.char_length(part) == 3) & (part <= "255"))
        return F.forall(F.split(value, r"\."), lambda part: small(F.regexp_replace(part, "^0+", "")))
    if kind == "card":
        return count.between(12, 19) & F.call_function("luhn_check", _digits(value))
    return count.between(9, 15) if kind == "phone" else F.lit(True)


def _score(edges: DataFrame, rounds: int, least_seeds: int, least_score: float) -> DataFrame:
    """(value, kind, score) of the unknown values behind good patterns.

    ``edges`` holds distinct (context, value, kind), kind null for unknown
    values. A pattern's score for a kind is the mean score of its values; an
    instance's is the chance that one of its patterns is right. Each round
    admits the patterns with enough seeds or sure instances of the one before.
    """
    scores = edges.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    values = edges.select("context", "value").distinct()
    size = values.groupBy("context").agg(F.count(F.lit(1)).alias("n"))
    known = scores
    for _ in range(rounds):
        sums = values.join(scores, "value").groupBy("context", "kind").agg(
            F.sum("score").alias("sum"), F.count_if(F.col("score") >= _SURE).alias("sure")).where(F.col("sure") >= least_seeds)
        patterns = (sums.join(size, "context")
                    .select("context", "kind", (F.col("sum") / F.col("n")).alias("trust")).where(F.col("trust") >= least_score))
        wrong = F.sum(F.log1p(-F.least(F.col("trust"), F.lit(0.999))))
        found = (edges.where("kind is null").select("context", "value").join(patterns, "context").groupBy("value", "kind")
                 .agg((1 - F.exp(wrong)).alias("score")))
        scores = stored(known.unionByName(found), "personal-scores")
    return scores.join(known.select("value").distinct(), "value", "left_anti")


def find_personal_data(docs: DataFrame, rounds: int = 3, least_seeds: int = 3, least_score: float = 0.5) -> DataFrame:
    """Personal data in each whole text of (doc_id, text), one row per input row.

    ``spans`` (kind, start, end) holds the well-formed data; ``learned``
    those found by context only, which overlap none of the former. A pattern
    needs ``least_seeds`` different seeds, or instances that are as good as
    sure, in front of which it stands, and patterns and instances need
    ``least_score``. Null and empty texts hold
    nothing. Rows that share an id but not the text stay apart.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), text.alias("text"))
    scanned = stored(read.select(
        "doc_id", "text_hash", *[_kept(kind).alias(kind) for kind in KINDS],
        F.filter(_spans(F.col("text"), _TOKEN), _long_enough).alias("tokens"),
        F.filter(_spans(F.col("text"), _GROUPS), lambda s: s["value"].contains(" ") & _long_enough(s)).alias("numbers")),
        "personal-spans")
    tagged = F.array_sort(F.concat(*[_tag(kind) for kind in KINDS]))
    spans = scanned.select("doc_id", "text_hash", tagged.alias("spans"), "tokens", "numbers")
    spans = spans.withColumn("numbers", _apart("numbers", "spans")).withColumn("tokens", _apart("tokens", "spans"))
    # A group inside a number tells nothing about the words in front, but may be known from elsewhere.
    spans = spans.withColumn("unknown", F.concat("numbers", _apart("tokens", "numbers")))
    edges = stored(spans.select(F.explode("spans").alias("s")).select("s.context", "s.value", "s.kind").unionByName(
        spans.select(F.explode("unknown").alias("s")).select("s.context", "s.value", F.lit(None).cast("string").alias("kind")))
        .where("context <> ''").distinct(), "personal-graph")
    learned = _score(edges, rounds, least_seeds, least_score).groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
    places = spans.select("doc_id", "text_hash", F.explode(F.concat("numbers", "tokens")).alias("s")).select(
        "doc_id", "text_hash", "s.value", "s.start", "s.end")
    added = places.join(learned, "value").groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("start", "end", "kind"))).alias("learned"))
    # A group gives way to the number it belongs to, which begins no later.
    inside = lambda s: F.exists("learned", lambda o: ((o["start"] < s["start"]) & (s["start"] < o["end"]))
                                | ((o["start"] == s["start"]) & (s["end"] < o["end"])))
    added = added.withColumn("learned", F.filter("learned", lambda s: ~inside(s)))
    added = stored(added.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "learned"), "personal-learned")
    return spans.join(added, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left").select(
        "doc_id", "spans", F.coalesce("learned", F.array().cast("array<struct<start:int,end:int,kind:string>>")).alias("learned"))


def _long_enough(span: Column) -> Column:
    return F.char_length(_digits(span["value"])) >= _LEAST_DIGITS


def _apart(spans: str, others: str) -> Column:
    """Those of ``spans`` that overlap none of ``others``."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def _kept(kind: str) -> Column:
    return F.filter(_spans(F.col("text"), _PATTERNS[kind], _SIGN[kind]), lambda s: _valid(kind, s["value"]))


def _tag(kind: str) -> Column:
    return F.transform(kind, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end"),
        s["value"].alias("value"), s["context"].alias("context")))
