"""Appraised values kept current while comparable sales arrive, change and are withdrawn.

A change names a sale, its version and what it now holds.  Each micro-batch
looks up the version that it replaces and stores both, so a property's total is
the sum of what came in less what was taken back: no value is computed anew
from all sales, and an outdated or repeated change has no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loanbook.schemas import MONEY
from loanbook.streaming.batches import read_batches, start_batches, write_batch

# One sale as of ``version``; a later one replaces it, ``withdrawn`` takes it away.
CHANGES = T.StructType(
    [
        T.StructField("comparable_id", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("property_id", T.StringType()),
        T.StructField("sale_price", MONEY),
        T.StructField("adjustments", MONEY),
        T.StructField("withdrawn", T.BooleanType()),
    ]
)
_SALE = T.StructType(
    [
        T.StructField("property_id", T.StringType()),
        T.StructField("cents", T.LongType()),
        T.StructField("incomplete", T.LongType()),
    ]
)
_STORED = T.StructType([*CHANGES.fields[:2], T.StructField("sale", _SALE), T.StructField("replaced", _SALE)])


def _newest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("comparable_id").agg(F.max(F.struct("version", "sale")).alias("now")).select("comparable_id", "now.*")


def store_changes(batch: DataFrame, sink: str, batch_id: int) -> None:
    """Store what a micro-batch changes: the new version of each sale and the one it replaces."""
    value = F.col("sale_price") + F.col("adjustments")
    sale = F.struct(
        "property_id", F.coalesce((value * 100).cast("long"), F.lit(0).cast("long")).alias("cents"), value.isNull().cast("long").alias("incomplete")
    )
    # A withdrawn sale, or one of no property, counts nowhere.
    counts = ~F.coalesce("withdrawn", F.lit(False)) & F.col("property_id").isNotNull()
    new = _newest(batch.filter(F.col("comparable_id").isNotNull()).select("comparable_id", "version", F.when(counts, sale).alias("sale")))
    earlier = read_batches(batch.sparkSession, sink, _STORED, before=batch_id).join(new.select("comparable_id"), "comparable_id", "left_semi")
    old = _newest(earlier).select("comparable_id", F.col("version").alias("old_version"), F.col("sale").alias("replaced"))
    changed = new.join(old, "comparable_id", "left").filter(F.col("old_version").isNull() | (F.col("version") > F.col("old_version")))
    write_batch(changed.select(*_STORED.names), sink, batch_id)


def start_appraisals(spark: SparkSession, source: str, sink: str, checkpoint: str, **options) -> StreamingQuery:
    """Start to take in changes (files of :data:`CHANGES`); options as for ``start_batches``."""
    return start_batches(spark, source, CHANGES, lambda batch, i: store_changes(batch, sink, i), checkpoint, **options)


def current_appraisals(spark: SparkSession, sink: str) -> DataFrame:
    """Appraised value and number of sales of each property, as of the last micro-batch.

    The value is the mean rounded half away from zero, NULL while a sale lacks
    its price or adjustment.  Properties without a sale left have no row.
    """
    entries = F.array(F.struct("sale", F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("sale"), F.lit(-1).alias("sign")))
    entries = read_batches(spark, sink, _STORED).select(F.inline(entries)).filter("sale is not null")
    total = lambda name: F.sum(F.col(f"sale.{name}") * F.col("sign"))
    totals = entries.groupBy("sale.property_id").agg(total("cents").alias("cents"), total("incomplete").alias("incomplete"), F.sum("sign").alias("n"))
    rounded = F.expr("sign(cents) * ((2 * abs(cents) + n) div (2 * n))").cast("decimal(14,0)") / F.lit(100).cast("decimal(3,0)")
    return totals.filter("n > 0").select(
        "property_id", F.when(F.col("incomplete") == 0, rounded).cast("decimal(14,2)").alias("appraised_value"), F.col("n").alias("comparable_count")
    )
