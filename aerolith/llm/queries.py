"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, folder)``, runs one operator over the whole
``documents`` table and returns its result as one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm import bpe_counts, decontamination, licenses, mixing, ngram_join, personal_data, quality_grades, quality_rules, secret_scan, token_files, whitening
from aerolith.llm.columns import documents
from aerolith.session import run_folder
from aerolith.sources.tables import table_path


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, found by scanning each distinct text once."""
    found = secret_scan.scan_versions(documents(spark, folder), "doc_id")
    base = F.filter("spans", lambda s: s.kind.isin("assign", "access", "hex"))
    return found.select(
        "doc_id", *[_count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents to token files and report what the files hold."""
    return archive_tokens(documents(spark, folder))


def archive_tokens(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    path = run_folder(spark, "token-files")
    token_files.write_tokens(docs, path, _vocabulary("word_bpe_49k.json"), end_id=2)
    return token_files.read_tokens(spark, path)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict per document; cutoffs come from documents that
    the ``labels`` table calls good."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0")
    return quality_rules.judge_documents(documents(spark, folder), good).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.array_join("broken", ",").alias("broken"))


def byte_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    counts = bpe_counts.token_counts(documents(spark, folder), _vocabulary("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licenses.scan_licenses(documents(spark, folder)).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from
    each document, sources weighing 5, 2, 1 in turn."""
    return mixing.mix_sources(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in a 10-word window of the
    ``benchmark`` table, and the items they come from."""
    found = decontamination.find_contamination(
        documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Grades from two yes/no labels: 0 for toxic, 1 for low quality, 2 for
    good documents."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when(F.col("quality") == 1, 2).alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade, chance of the best grade and verdict per document."""
    docs = documents(spark, folder)
    model = quality_grades.train_grades(docs, ratings_from_labels(spark.read.parquet(table_path(folder, "labels"))), n_grades=3)
    return quality_grades.grade_documents(docs.select("doc_id", "text"), model).drop("text")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their 5-word sequences."""
    return ngram_join.join_similar(documents(spark, folder))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document; spans found by context alone have
    kinds that end in _context."""
    found = personal_data.find_personal_data(documents(spark, folder))
    learned = F.transform("learned", lambda s: F.struct(s.start.alias("start"), F.lit(len(personal_data.KINDS)).alias("rank"),
                                                        F.concat(s.kind, F.lit("_context")).alias("kind"), s.end.alias("end")))
    base = F.transform("spans", lambda s: F.struct(s.start.alias("start"), s["rank"].alias("rank"), s.kind.alias("kind"), s.end.alias("end")))
    return found.select("doc_id", *[_count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.array_sort(F.concat(base, learned))).alias("spans"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every vector of ``embeddings``."""
    vectors = whitening.in_steps(spark.read.parquet(table_path(folder, "embeddings")))
    fit = whitening.distinct_vectors(vectors)
    model = whitening.fit_whitening(fit)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"),
        "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(whitening.identity_error(fit, model)).alias("identity_error"))
