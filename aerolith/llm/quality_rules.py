"""Quality rules whose cutoffs keep a promise about good documents.

Each rule is a share between 0 and 1 that grows with junk. A cutoff may be
used in a stratum only if labelled good documents prove, by an exact binomial
test, that it rejects no more than the allowed share of them. The tests of
all strata and rules are corrected for their number. The cutoffs of a rule are
tested from loose to strict up to the first failure, which needs no correction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from aerolith.llm.words import word_blocks
from aerolith.session import stored

# Signs that prose seldom holds.
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
# Cutoffs are multiples of one over this.
STEPS = 50

_MEASURES = "doc_id long, stratum string, n_words long, word_chars long, n_symbols long, n_capitals long, " \
            "n_lines long, n_dup_lines long, n_repeat_words long"
_IS_SYMBOL = np.isin(np.arange(256), list(map(ord, SYMBOLS)))
_IS_CAPITAL = np.isin(np.arange(256), range(65, 91))
_IS_LETTER_BYTE = np.array([c > 32 and c & 0xC0 != 0x80 or c < 9 or 13 < c < 32 for c in range(256)])


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])


def _repeated(windows: np.ndarray, n_words: int) -> int:
    """Words inside windows that occur at least twice."""
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    edges = np.zeros(n_words + 1, np.int32)
    edges[starts] += 1
    edges[starts + REPEAT_WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def _repeated_lines(text: str) -> tuple[int, int]:
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines), len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = {name: np.zeros(len(batch), np.int64) for name in
                ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")}
        for block in word_blocks(batch["text"]):
            own = slice(block.first, block.first + len(block.bounds) - 1)
            rows["n_words"][own] = np.diff(block.bounds)
            for name, kind in (("word_chars", _IS_LETTER_BYTE), ("n_symbols", _IS_SYMBOL), ("n_capitals", _IS_CAPITAL)):
                rows[name][own] = _per_row(kind[block.data], block.offsets)
            windows = block.windows(REPEAT_WINDOW)
            for row, start, end in block:
                if end - start > REPEAT_WINDOW:
                    rows["n_repeat_words"][row] = _repeated(windows[start: end - REPEAT_WINDOW + 1], end - start)
        for row, text in enumerate(batch["text"]):
            rows["n_lines"][row], rows["n_dup_lines"][row] = _repeated_lines(text.as_py() or "")
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["stratum"], *map(pa.array, rows.values())],
                                         ["doc_id", "stratum", *rows])


def measure_documents(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts behind the rules, one row per input row. Null texts count as
    empty, null strata as the stratum ''."""
    columns = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "text")
    return columns.mapInArrow(_measure, _MEASURES)


def rule_shares() -> dict:
    """The rules: name and share, 0 where there is nothing to divide by."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {"symbols": share("n_symbols", "word_chars"), "capitals": share("n_capitals", "word_chars"),
            "repeated_lines": share("n_dup_lines", "n_lines"), "repeated_words": share("n_repeat_words", "n_words")}


def binomial_tail(rejected: int, n: int, rate: float) -> float:
    """P(X <= rejected) for X binomial with ``n`` trials of chance ``rate``:
    how easily so few rejections would appear if the true rate were ``rate``."""
    if rejected >= rate * n:
        return 1.0
    log = [math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(rate) + (n - k) * math.log1p(-rate)
           for k in range(rejected + 1)]
    return min(1.0, math.exp(max(log)) * sum(math.exp(x - max(log)) for x in log))


@F.pandas_udf(DoubleType())
def _tail(rejected: pd.Series, n: pd.Series, rate: pd.Series) -> pd.Series:
    return pd.Series([binomial_tail(int(k), int(m), float(p)) for k, m, p in zip(rejected, n, rate)])


def choose_cutoffs(measured: DataFrame, good: DataFrame, max_false_rejection: float = 0.02,
                   error: float = 0.05) -> DataFrame:
    """The strictest proven cutoff per stratum and rule.

    ``good`` holds the ids of documents labelled good. Together the rules
    reject at most ``max_false_rejection`` of the good documents of any
    stratum, and the chance that this fails anywhere is at most ``error``.
    Rules without a proven cutoff in a stratum are missing there. With r rules
    and s strata, a stratum needs at least log(error / (r s)) /
    log(1 - max_false_rejection / r) good labels, more if some are rejected.
    """
    rules = rule_shares()
    held_out = measured.join(good.select("doc_id").distinct(), "doc_id")
    shares = held_out.select("stratum", F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.ceil(share * STEPS).alias("step")) for name, share in rules.items()])).alias("r"))
    counts = shares.groupBy("stratum", "r.rule", "r.step").agg(F.count(F.lit(1)).alias("n"))
    grid = counts.groupBy("stratum", "rule").agg(F.sum("n").alias("total"), F.collect_list(F.struct("step", "n")).alias("by_step")) \
        .withColumn("cutoff", F.explode(F.sequence(F.lit(0), F.lit(STEPS - 1))))
    over = F.aggregate("by_step", F.lit(0).cast("long"), lambda s, x: s + F.when(x.step > F.col("cutoff"), x.n).otherwise(0))
    tests = F.lit(len(rules)) * F.size(F.collect_set("stratum").over(Window.partitionBy()))
    proven = (grid.withColumn("chance", _tail(over, F.col("total"), F.lit(max_false_rejection / len(rules))))
              .withColumn("tests", tests).where(F.col("chance") * F.col("tests") <= error))
    # A stricter cutoff never rejects fewer, so all cutoffs looser than a proven one are proven too.
    return proven.groupBy("stratum", "rule").agg((F.min("cutoff") / STEPS).alias("cutoff"))


def judge_documents(docs: DataFrame, good: DataFrame, stratum: str = "lang", max_false_rejection: float = 0.02) -> DataFrame:
    """Measure all documents, choose cutoffs and apply them.

    Returns one row per input row: the counts, base_failed (under 20 words,
    or over 30 % of them repeated), broken (the rules whose cutoff the
    document exceeds) and kept. Without labels only the base decides. An
    empty table gives an empty result.
    """
    measured = stored(measure_documents(docs, stratum), "quality-measures")
    cutoffs = choose_cutoffs(measured, good, max_false_rejection).groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    judged = measured.join(stored(cutoffs, "quality-cutoffs"), "stratum", "left")
    broken = F.array_compact(F.array(*[F.when(share > F.try_element_at("cutoffs", F.lit(name)), F.lit(name))
                                       for name, share in rule_shares().items()]))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (judged.withColumn("base_failed", failed).withColumn("broken", broken)
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0)).drop("cutoffs"))
