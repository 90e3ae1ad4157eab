"""How often each document enters a training mix with given source weights.

Each source is to give a target number of words.  A document's hash is its
place between 0 and 1; copy ``k`` of it is taken if that place lies below a
threshold for ``k``-th copies.  The thresholds follow from histograms of words
over hash buckets: only the bucket in which the target is reached is looked at
again, in finer buckets.  Nothing is sorted, a rerun takes the same documents,
and a smaller mix is part of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.numbering import number_rows
from loanbook.sources.storage import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"

# Bits of the hash that one histogram resolves, and how often it is refined.
BITS, LEVELS = 12, 5

# Parts into which the documents of a source are dealt to meet what is known of it, so a large source fills no single task.
PARTS = 32


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """Add ``number``, ``weight`` and ``target`` to rows of (source, source_size).

    Sources take the ``weights`` in turn, by code point, null last, and share
    ``share`` of all words in proportion.  None gets more than ``max_repeats``
    times what it has; the rest goes to the others by weight, again until none
    is above.  Each such turn reads the table of sources once.
    """
    ordered = number_rows(sizes.withColumn("_last", F.col("source").isNull()), ["_last", "source"], "number", start=0)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    sources = ordered.drop("_last").withColumns({"weight": weight, "_cap": F.col("source_size") * max_repeats}).checkpoint()
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        full = F.col("_cap") <= F.col("weight") * level
        row = sources.agg(F.count_if(full), F.sum(F.when(full, F.col("_cap"))), F.sum(F.when(~full, F.col("weight")))).first()
        if row[0] == capped or not row[2]:
            break
        capped, level = row[0], (total - (row[1] or 0)) / row[2]
    return sources.withColumn("target", F.least(F.col("_cap").cast("double"), F.col("weight") * level)).drop("_cap")


def _bucket(level: int) -> Column:
    """The first ``BITS * level`` bits of the hash."""
    return F.shiftrightunsigned("key", 64 - BITS * level)


def _for_parts(sources: DataFrame) -> DataFrame:
    """Each row once for every part of its source."""
    return sources.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))


def _thresholds(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """(number, copies, bits, limit): every document is taken ``copies`` times,
    and once more if the first ``bits`` of its hash are below ``limit``."""
    size = F.greatest(F.col("source_size"), F.lit(1))
    state = sources.select(
        "number",
        F.floor(F.col("target") / size).alias("copies"),
        (F.col("target") - F.floor(F.col("target") / size) * F.col("source_size")).alias("budget"),
        F.lit(0).alias("bits"),
        F.lit(0).cast("long").alias("limit"),
        (F.col("source_size") > 0).alias("open"),
    )
    settled = state.filter(~F.col("open"))
    state = state.filter("open")
    for level in range(1, LEVELS + 1):
        inside = rows
        if level > 1:
            # The boundary bucket alone, met by source and bucket.
            inside = rows.withColumn("limit", _bucket(level - 1)).join(state.select("number", "limit"), ["number", "limit"], "left_semi")
        histogram = inside.groupBy("number", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
        # At most 2**BITS buckets for each source.
        reached = F.sum("words").over(Window.partitionBy("number").orderBy("bucket"))
        edge = (
            histogram.withColumn("reached", reached)
            .join(state.select("number", "budget"), "number")
            .filter(F.col("reached") >= F.col("budget"))
            .groupBy("number")
            .agg(F.min_by(F.struct("bucket", "words", "rows", "reached"), "bucket").alias("e"))
        )
        left = F.col("budget") - (F.col("e.reached") - F.col("e.words"))
        done = (F.col("e.rows") == 1) | F.lit(level == LEVELS)
        state = (
            state.join(edge, "number")
            .select(
                "number",
                "copies",
                left.alias("budget"),
                F.lit(BITS * level).alias("bits"),
                # The last bucket counts whole if that comes closer to the target.
                (F.col("e.bucket") + (done & (2 * left > F.col("e.words"))).cast("long")).alias("limit"),
                (~done).alias("open"),
            )
            .checkpoint()
        )
        settled = settled.unionByName(state.filter(~F.col("open")))
        state = state.filter("open")
        if state.isEmpty():
            break
    return settled.select("number", "copies", "bits", "limit")


def _mixed(docs: DataFrame, weights: tuple[float, ...], share: float, max_repeats: int, doc_id: str, text: str, source: str) -> DataFrame:
    """(doc_id, text_key, source, size, source_size, target, repeats) of each row."""
    ensure_checkpoint_dir(docs.sparkSession)
    identity, words = F.col(f"`{doc_id}`"), F.col(f"`{text}`")
    rows = docs.select(
        identity.alias("doc_id"),
        F.xxhash64(words).alias("text_key"),
        F.col(f"`{source}`").alias("source"),
        F.coalesce(F.regexp_count(words, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.when(identity.isNull(), F.xxhash64(words)).otherwise(F.xxhash64(identity)).alias("key"),
    )
    rows = rows.withColumn("part", F.pmod("key", F.lit(PARTS)).cast("int")).checkpoint()
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeats).checkpoint()
    keyed = _for_parts(sources.withColumnRenamed("source", "_source"))
    same = rows["source"].eqNullSafe(keyed["_source"]) & (rows["part"] == keyed["part"])
    rows = rows.join(keyed, same).drop("_source", "weight").drop(keyed["part"])
    once_more = (F.col("bits") > 0) & (F.expr("shiftrightunsigned(key, 64 - bits)") < F.col("limit"))
    repeats = F.col("copies") + once_more.cast("long")
    return rows.join(_for_parts(_thresholds(rows, sources)), ["number", "part"]).select(
        "doc_id", "text_key", "source", "size", "source_size", "target", repeats.alias("repeats")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.0,
    max_repeats: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns ``doc_id``, ``source``, ``size`` (words between white space),
    ``source_size``, ``target`` (words wanted of the source) and ``taken``, a
    whole multiple of ``size``, at most ``max_repeats`` times it; one row for
    each input row.  A source misses its target by less than one document.
    See :func:`source_targets` for the targets.

    Null is a source like any other and comes last; a null text has no words
    and a source without words gets none.  Rows without an id are placed by
    their text.  Rows alike in both are taken together, as are repeated rows.
    """
    mixed = _mixed(docs, weights, share, max_repeats, doc_id, text, source)
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def mixed_documents(
    docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.0, max_repeats: int = 3, doc_id: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """The documents of the mix, with ``repeats``: how often each is to be read.

    A column of that name is replaced; see :func:`mix_sources`.
    """
    mixed = _mixed(docs, weights, share, max_repeats, doc_id, text, source).filter("repeats > 0")
    mixed = mixed.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("source").alias("_source"), "repeats").distinct()
    mixed = mixed.hint("shuffle_hash")
    docs = docs.drop("repeats")
    same = docs[f"`{doc_id}`"].eqNullSafe(mixed["_id"]) & (F.xxhash64(docs[f"`{text}`"]) == mixed["_key"]) & docs[f"`{source}`"].eqNullSafe(mixed["_source"])
    return docs.join(mixed, same).drop(mixed["_id"], mixed["_key"], mixed["_source"])
