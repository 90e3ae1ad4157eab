"""The current version of every loan while deliveries and corrections arrive.

Each micro-batch is reduced to one row per loan, its newest version and the
number of rows received, and stored once.  Newest versions and counts can be
combined in any order, so late and repeated arrivals need no watermark and no
state in memory, and nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loanbook.schemas import STAGED_COLUMNS, schema
from loanbook.streaming.batches import read_batches, start_batches, write_batch

_LAYOUT = schema("loan_deliveries")
# What tells versions apart comes first, so the greatest version is the newest.
_VERSION = ["batch_id", "delivery_id", "delivered_at", *[name for name, _ in STAGED_COLUMNS if name != "loan_id"]]
_STORED = T.StructType(
    [
        T.StructField("loan_id", T.StringType()),
        T.StructField("version", T.StructType([_LAYOUT[name] for name in _VERSION])),
        T.StructField("rows_received", T.LongType()),
    ]
)


def _newest(rows: DataFrame, version: Column | str, received: Column) -> DataFrame:
    return rows.groupBy("loan_id").agg(F.max(version).alias("version"), received.alias("rows_received"))


def start_deliveries(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the stream; with the same checkpoint it goes on where it stopped."""

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("loan_id").isNotNull())
        write_batch(_newest(rows, F.struct(*_VERSION), F.count(F.lit(1))), sink, batch_id)

    return start_batches(spark, source, _LAYOUT, store, checkpoint, available_now, files_per_batch)


def latest_deliveries(spark: SparkSession, sink: str) -> DataFrame:
    """One row per loan received so far: its newest version and the number of its rows."""
    newest = _newest(read_batches(spark, sink, _STORED), "version", F.sum("rows_received"))
    first, rest = _VERSION[:3], _VERSION[3:]
    return newest.select("loan_id", *[f"version.{c}" for c in first], "rows_received", *[f"version.{c}" for c in rest])
