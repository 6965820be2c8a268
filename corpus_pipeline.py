"""Turn the ``documents`` table of a folder into token files for training.

Each stage takes ``(spark, docs, folder)`` and returns the documents that
stay, with unchanged columns; the last one returns what the token files hold.
The result of every stage is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolith.llm import decontamination, mixing, ngram_join, quality_grades
from aerolith.llm.columns import documents
from aerolith.llm.queries import archive_tokens, ratings_from_labels
from aerolith.session import stored
from aerolith.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier grades as good."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    model = quality_grades.train_grades(docs, ratings_from_labels(labels), n_grades=3)
    return quality_grades.grade_documents(docs, model).where("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return ngram_join.drop_similar(docs, ngram_join.join_similar(docs))


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    return decontamination.drop_contaminated(docs, stored(decontamination.find_contamination(docs, benchmark), "contamination"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the numbers that bring each source to its target."""
    return mixing.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of all documents, described by one row per document."""
    return archive_tokens(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram join", keep_one_of_each),
    ("decontamination", keep_clean),
    ("source mix", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
