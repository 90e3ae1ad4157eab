"""From raw documents to a training mix, one stage after the other.

Each stage takes all documents that the one before it kept and returns them
with the same columns; the last one adds how often each is to be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.decontamination import without_benchmark
from loanbook.llm.language_id import with_known_language
from loanbook.llm.line_dedup import without_shared_lines
from loanbook.llm.mixing import mixed_documents
from loanbook.llm.near_duplicates import without_near_duplicates
from loanbook.sources.storage import new_store


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; the others hold no usable prose."""
    return with_known_language(docs)


def unshared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines of several documents stay in the first one only."""
    kept = without_shared_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def no_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return without_near_duplicates(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a passage of a benchmark item go."""
    return without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def weighted_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of the mix by source, with the number of times to read each."""
    return mixed_documents(docs)


STAGES = [
    ("known_language", known_language),
    ("unshared_lines", unshared_lines),
    ("no_near_duplicates", no_near_duplicates),
    ("no_benchmark", no_benchmark),
    ("weighted_mix", weighted_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each one's result stored in between."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_store(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
