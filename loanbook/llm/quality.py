"""Quality figures of documents, and lines that a host repeats everywhere.

Navigation, notices and slogans stand on many pages of a host.  Lines are
hashed in a normalised form and counted by document within their host; what
too large a share of the host's documents holds is taken out, and a document
that then has little left is rejected.  All of it is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.sources.storage import ensure_checkpoint_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _words(text: Column) -> Column:
    """What stands between white space; none for null."""
    inner = F.coalesce(F.trim(text, F.lit(WHITE_SPACE)), F.lit(""))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in 3-word windows that the text has twice.

    Each step is a column of its own, so that it is computed once.
    """
    windows = F.when(
        F.size("_words") >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size("_words") - 3),
            lambda i: F.struct(F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("at")),
        ),
    )
    docs = docs.withColumn("_sorted", F.sort_array(windows))
    twice = F.filter("_sorted", lambda w, i: F.get("_sorted", i - 1)["h"].eqNullSafe(w["h"]) | F.get("_sorted", i + 1)["h"].eqNullSafe(w["h"]))
    starts = F.sort_array(F.transform(twice, lambda w: w["at"]))
    # Each window adds the words that the one before it doesn't cover.
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda sum_, at: F.struct((sum_["n"] + F.least(F.lit(3), at - sum_["last"])).alias("n"), at.alias("last")),
        lambda sum_: sum_["n"],
    )
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_sorted")


def host_lines(docs: DataFrame, max_share: float, min_documents: int) -> DataFrame:
    """The keys of lines on more than ``max_share`` of a host's documents.

    ``docs`` has ``host`` and ``lines``, an array of (key, words); a key holds
    for one host.  Counts are combined before they are shuffled.
    """
    held = docs.select("host", F.explode(F.array_distinct("lines.key")).alias("key"))
    counts = held.groupBy("key", "host").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_documents)
    hosts = docs.groupBy(F.col("host").alias("_host")).agg(F.count(F.lit(1)).alias("documents"))
    return counts.join(hosts, counts["host"].eqNullSafe(hosts["_host"])).filter(F.col("n") > max_share * F.col("documents")).select("key")


def judge_quality(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    max_share: float = 0.05,
    min_documents: int = 20,
    min_left: float = 0.3,
) -> DataFrame:
    """Figures and a verdict for each document, one row for each input row.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word, equal to an earlier
    one), ``n_repeat_words`` (words in 3-word windows that occur twice or
    more), ``n_host_words`` (words in lines found on more than ``max_share``
    of the host's documents, and on ``min_documents`` at least).

    ``base_failed``: under 50 words, or more than half of them repeated.
    ``kept``: not so, and lines of the document's own hold ``min_left`` of its
    words or more.  A null text has no words; null is a host of its own; null
    and repeated ids and other columns don't matter.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    value = F.col("_text")
    line_key = lambda line: F.xxhash64(F.col("host"), F.lower(F.trim(line, F.lit(WHITE_SPACE))))
    lines = F.filter(F.split(value, "\n"), lambda line: F.trim(line, F.lit(WHITE_SPACE)) != "")
    parsed = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{host}`").alias("host"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text")
    ).withColumns({"_words": _words(value), "_lines": lines})
    rows = _repeated_words(parsed).select(
        # Fixed by the checkpoint; ids may be null or repeated.
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "host",
        F.size("_words").cast("long").alias("n_words"),
        (F.length(value) - F.regexp_count(value, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(value, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.transform("_lines", lambda line: F.struct(line_key(line).alias("key"), F.size(_words(line)).alias("words"))).alias("lines"),
    ).checkpoint()
    common = host_lines(rows, max_share, min_documents)
    removed = (
        rows.select("row", F.inline("lines")).join(common, "key").groupBy("row").agg(F.sum("words").alias("n_host_words"))
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = rows.drop("lines", "host").join(removed, "row", "left").drop("row").fillna(0, ["n_host_words"])
    depleted = F.col("n_words") - F.col("n_host_words") < min_left * F.col("n_words")
    return judged.withColumns({"base_failed": failed, "kept": ~failed & ~depleted})
