"""Corpus operators applied to the whole tables of a folder.

Each job takes (spark, tables_dir), reads ``<table>.parquet`` there and
returns one row for each row of its table, with the figures by which two runs
or two implementations can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.decontamination import benchmark_hits as find_benchmark_hits
from loanbook.llm.language_id import held_out, learn_languages, predict_languages
from loanbook.llm.line_dedup import keep_bitmaps, keep_lines
from loanbook.llm.mixing import mix_sources
from loanbook.llm.near_duplicates import near_duplicate_groups
from loanbook.llm.quality import judge_quality
from loanbook.llm.repeated_passages import repeated_spans, without_spans
from loanbook.llm.secret_scan import ACCESS, ASSIGN, FORMAT, HEX, find_secrets
from loanbook.llm.token_counts import count_tokens
from loanbook.llm.toxicity import held_out as unread_label, learn_toxicity, score_toxicity
from loanbook.llm.warc import read_archives, write_archives
from loanbook.llm.whitening import learn_whitening, whiten
from loanbook.sources.storage import new_store


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document and of each of its lines."""
    return count_tokens(_read(spark, tables_dir, "documents"))


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents after lines shared between them were left to the first one."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    kept = keep_lines(docs, keep_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with weights 5, 2, 1 by source takes of each document."""
    return mix_sources(_read(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, and whether it was held out."""
    docs = _read(spark, tables_dir, "documents")
    found = predict_languages(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with three quarters of their word runs in common."""
    return near_duplicate_groups(_read(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures and verdict of each document, sources taken as hosts."""
    return judge_quality(_read(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of 35 words that the corpus has elsewhere."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    kept = without_spans(docs, repeated_spans(docs))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to WARC archives in the shared folder, as read back there."""
    pages = _read(spark, tables_dir, "pages")
    folder = new_store(spark, "warc")
    records = read_archives(write_archives(pages, folder), folder).filter("last")
    id_type = pages.schema["page_id"].dataType
    return records.select(
        F.col("page_id").cast(id_type).alias("page_id"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
    )


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents' words inside passages of benchmark items, and the items."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_hits(docs, _read(spark, tables_dir, "benchmark")).select("doc_id", "benchmark.*")
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts by pattern, and all spans."""
    found = find_secrets(_read(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_pattern = F.filter("secrets", lambda s: s["kind"] != FORMAT)
    return found.select(
        "doc_id",
        count(ASSIGN).alias("n_assign"),
        count(ACCESS).alias("n_access"),
        count(HEX).alias("n_hex"),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four components of most variance of each embedding, whitened."""
    vectors = _read(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = learn_whitening(vectors, components=4)
    shares = [] if model is None else (model.values / model.trace).tolist()
    found = whiten(vectors, model).filter("whitened is not null")
    found = found.select("vec_id", "whitened.deviation", F.posexplode("whitened.values").alias("place", "whitened"))
    return found.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("place") + 1).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, and whether its label was held out."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    found = score_toxicity(docs, learn_toxicity(docs, _read(spark, tables_dir, "labels")))
    return found.select(
        "doc_id", unread_label(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted")
    )
