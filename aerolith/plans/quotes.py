"""Quotes: the ``quote_feed`` JSON-line stream, stored ``quote_pages``, and
the raw-feed census.

A quote line is usable when its value parses as a JSON object; lines that
do not parse are skipped, and re-sent lines count again wherever counts are
taken.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.functions.html import extract_blocks
from aerolith.functions.json import QUOTE_SCHEMA, decode_json
from aerolith.functions.text import char_count, letter_words, space_tokens, token_count, vowel_count
from aerolith.functions.columns import uniform_hash
from aerolith.operators.ordering import top_k_per_group
from aerolith.session import run_folder, stored
from aerolith.sources.tables import read_table, stream_table
from aerolith.streaming import runner


def decode_quotes(lines: DataFrame) -> DataFrame:
    """``line_no, character, quote`` for lines that are JSON objects."""
    decoded = decode_json(lines, QUOTE_SCHEMA, keep=["line_no"], valid_col="parsed")
    return decoded.where("parsed").drop("parsed")


def quotes(spark: SparkSession, folder: str) -> DataFrame:
    return decode_quotes(read_table(spark, folder, "quote_feed"))


def with_text(spark: SparkSession, folder: str) -> DataFrame:
    return quotes(spark, folder).where(F.col("quote").isNotNull())


def speaker_token_counts_stream(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Running token totals per speaker over the quote stream. Give ``store``,
    a folder to keep, and the next call adds only the lines that are new."""
    lines = decode_quotes(stream_table(spark, folder, "quote_feed")).where(F.col("quote").isNotNull())
    sdf = lines.groupBy("character").agg(F.sum(token_count("quote")).cast("long").alias("tokens"))
    return runner.drain_complete(spark, "speaker_token_counts_stream", sdf, store)


SPEAKER_TOKEN_COUNTS_STREAM_SQL = """
WITH q AS (SELECT json_extract_string(value, '$.character') AS character, json_extract_string(value, '$.quote') AS quote
           FROM quote_feed WHERE json_valid(value) AND json_type(value) = 'OBJECT')
SELECT character, CAST(sum(len(string_split(quote, ' '))) AS BIGINT) AS tokens FROM q WHERE quote IS NOT NULL
GROUP BY character
"""


def quote_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per single-space token of every quote, with its 1-based position; empty
    tokens kept."""
    q = with_text(spark, folder)
    return q.select("line_no", "character", F.posexplode(space_tokens("quote")).alias("p", "token")) \
        .select("line_no", (F.col("p") + 1).cast("int").alias("position"), "character", "token")


QUOTE_TOKENS_SQL = """
WITH q AS (SELECT line_no, json_extract_string(value, '$.character') AS character,
                  json_extract_string(value, '$.quote') AS quote
           FROM quote_feed WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
t AS (SELECT line_no, character, string_split(quote, ' ') AS toks FROM q WHERE quote IS NOT NULL)
SELECT line_no, CAST(i AS INTEGER) AS position, character, toks[i] AS token
FROM t, range(1, len(toks) + 1) r(i)
"""


def quote_text_length(spark: SparkSession, folder: str) -> DataFrame:
    """Number of quotes and their total length in Unicode code points."""
    q = with_text(spark, folder)
    return q.agg(F.count(F.lit(1)).alias("quotes"),
                 F.coalesce(F.sum(char_count("quote")), F.lit(0)).cast("long").alias("characters"))


QUOTE_TEXT_LENGTH_SQL = """
WITH q AS (SELECT json_extract_string(value, '$.quote') AS quote
           FROM quote_feed WHERE json_valid(value) AND json_type(value) = 'OBJECT')
SELECT count(quote) AS quotes, CAST(coalesce(sum(length(quote)), 0) AS BIGINT) AS characters FROM q
"""


def quote_letter_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Vowels and all other characters over all quotes, in one pass."""
    q = with_text(spark, folder)
    return q.agg(F.coalesce(F.sum(vowel_count("quote")), F.lit(0)).cast("long").alias("vowels"),
                 F.coalesce(F.sum(char_count("quote") - vowel_count("quote")), F.lit(0)).cast("long").alias("others"))


QUOTE_LETTER_CLASSES_SQL = """
WITH q AS (SELECT json_extract_string(value, '$.quote') AS quote
           FROM quote_feed WHERE json_valid(value) AND json_type(value) = 'OBJECT')
SELECT CAST(coalesce(sum(length(quote) - length(translate(quote, 'aeiou', ''))), 0) AS BIGINT) AS vowels,
       CAST(coalesce(sum(length(translate(quote, 'aeiou', ''))), 0) AS BIGINT) AS others
FROM q WHERE quote IS NOT NULL
"""


def quote_word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each case-folded word (maximal run of letters)."""
    q = with_text(spark, folder)
    return q.select(F.explode(letter_words("quote")).alias("word")).groupBy("word") \
        .agg(F.count(F.lit(1)).alias("occurrences"))


def quote_shuffle_export(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Write every quote as UTF-8 JSON lines with sorted keys in a seeded
    random order. The order key is a hash of the seed and the line, so the
    permutation does not depend on partitioning; the range-partitioned sort
    writes ordered part files without one big task."""
    q = quotes(spark, folder)
    out = run_folder(spark, "quote_shuffle_export")
    write_shuffled_jsonl(q.select("line_no", "character", "quote"), "line_no", seed, out)
    return spark.read.schema(QUOTE_SCHEMA).json(out)


def write_shuffled_jsonl(df: DataFrame, key: str, seed: int, path: str) -> None:
    """Rows of ``df`` (minus ``key``) as JSON lines in seeded random order,
    keys sorted, NULL values written."""
    cols = sorted(c for c in df.columns if c != key)
    ordered = df.withColumn("_u", uniform_hash(seed, key)).orderBy("_u", key)
    ordered.select(*cols).write.option("ignoreNullFields", "false") \
        .option("encoding", "UTF-8").json(path)


_EXTRACT_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("character", T.StringType()), T.StructField("quote", T.StringType()),
])


def extract_citations(pages: DataFrame, css_class: str = "citation") -> DataFrame:
    """One row per ``div.<css_class>`` block of each page, with the page's
    speaker label."""
    def run(batches):
        for pdf in batches:
            rows = []
            for page_id, label, html in zip(pdf["page_id"], pdf["speaker_label"], pdf["html"]):
                for i, text in enumerate(extract_blocks(html, css_class), 1):
                    rows.append((int(page_id), i, label, text))
            yield pd.DataFrame(rows, columns=_EXTRACT_SCHEMA.fieldNames()).astype({"position": "int32"})

    return pages.select("page_id", "speaker_label", "html").mapInPandas(run, _EXTRACT_SCHEMA)


def quote_page_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract citation blocks from stored pages and write them as a table."""
    out = run_folder(spark, "quote_page_extraction")
    extract_citations(read_table(spark, folder, "quote_pages")).write.parquet(out)
    return spark.read.parquet(out)


# The raw feeds of the census, with their arrival-order column and text column.
FEEDS = [("motion_feed", "line_no", "value"), ("pulse_feed", "line_no", "value"),
         ("quote_feed", "line_no", "value"), ("change_feed", "seq", "data")]


def feed_line_census(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw feed: its line count and its first line in arrival order."""
    parts = [read_table(spark, folder, name).agg(
        F.lit(name).alias("feed"), F.count(F.lit(1)).alias("lines"),
        F.min_by(F.col(text), F.col(order)).alias("first_line")) for name, order, text in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FEED_LINE_CENSUS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS feed, count(*) AS lines, arg_min({text}, {order}) AS first_line FROM {name}"
    for name, order, text in FEEDS)


def speaker_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Per speaker (as stored), the number of space-separated tokens, the
    number of distinct case-folded words and words per token, over all
    quotes. Distinct words are counted by de-duplicating (speaker, word)
    pairs on each task first, so a speaker with most of the quotes still
    shuffles each of its words once per task."""
    q = with_text(spark, folder)
    tokens = q.groupBy("character").agg(F.sum(token_count("quote")).cast("long").alias("tokens"))
    words = q.select("character", F.explode(letter_words("quote")).alias("word")).distinct() \
        .groupBy("character").agg(F.count(F.lit(1)).alias("distinct_words"))
    out = tokens.join(words, tokens["character"].eqNullSafe(words["character"]), "left") \
        .select(tokens["character"], "tokens", F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"))
    return out.withColumn("words_per_token", F.try_divide(F.col("distinct_words").cast("double"), F.col("tokens")))


def speaker_signature_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per speaker, the ``k`` words most typical of them: those used more
    often than by all others, by the log-likelihood ratio of both shares."""
    q = with_text(spark, folder).where(F.col("character").isNotNull())
    counts = stored(q.select("character", F.explode(letter_words("quote")).alias("word"))
                    .groupBy("character", "word").agg(F.count(F.lit(1)).alias("a")), "speaker-words")
    total = F.lit(counts.agg(F.sum("a")).head()[0])
    spoken = counts.groupBy("character").agg(F.sum("a").alias("c"))
    used = counts.groupBy("word").agg(F.sum("a").alias("both"))
    a, b, c, both = F.col("a"), F.col("both") - F.col("a"), F.col("c"), F.col("both")
    expected, expected_others = c * (both / total), (total - c) * (both / total)
    score = 2 * (a * F.log(a / expected) + F.when(b == 0, 0.0).otherwise(b * F.log(F.try_divide(b, expected_others))))
    exact = lambda count: count.cast("decimal(19,0)")
    typical = counts.join(spoken, "character").join(used, "word").where(exact(a) * exact(total) > exact(c) * exact(both)) \
        .select("character", "word", a.alias("occurrences"), score.alias("score"))
    return top_k_per_group(typical, ["character"], [F.col("score").desc(), F.col("word")], k) \
        .select("character", "rank", "word", "occurrences", "score")
