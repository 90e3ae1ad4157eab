"""Exactly-once storage of what a stream's micro-batches return.

Micro-batch N is written under ``{sink}/batch_id=N/attempt=A`` and then
committed with a marker in ``{sink}/_commits``; readers take the latest
committed attempt of each batch.  A micro-batch that is run again after a
failure (Spark replays it with the same id from the checkpoint) writes a new
attempt that replaces the old one for every reader, and nothing is deleted.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loanbook.sources.sinks import new_attempt

_COMMITS = "_commits"
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("event_seq", T.LongType()),
    ]
)


def write_batch(rows: DataFrame, sink: str, batch_id: int) -> None:
    """Append one micro-batch's rows as a new attempt, then commit it."""
    attempt = new_attempt()
    (
        rows.withColumns({"batch_id": F.lit(int(batch_id)).cast("long"), "attempt": F.lit(attempt)})
        .write.mode("append")
        .partitionBy("batch_id", "attempt")
        .parquet(sink)
    )
    marker = zip(COMMIT_SCHEMA, (int(batch_id), attempt, time.time_ns()), strict=True)
    columns = [F.lit(value).cast(field.dataType).alias(field.name) for field, value in marker]
    rows.sparkSession.range(0, 1, 1, 1).select(*columns).write.mode("append").parquet(f"{sink}/{_COMMITS}")


def read_batches(spark: SparkSession, sink: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows committed to the sink so far: the latest committed attempt of every micro-batch.

    ``before`` leaves out that micro-batch and later ones, which may be there
    already when it is run again.
    """
    layout = T.StructType([*schema.fields, *COMMIT_SCHEMA.fields[:2]])
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{sink}/{_COMMITS}")
        stored = spark.read.schema(layout).parquet(sink)
        commits.limit(0).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    if before is not None:
        commits = commits.filter(F.col("batch_id") < before)
    latest = commits.groupBy("batch_id").agg(F.max_by("attempt", "event_seq").alias("attempt"))
    return stored.join(latest, ["batch_id", "attempt"], "left_semi").select(*schema.names)


def start_batches(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    store: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    gather: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Hand the Parquet files arriving under ``source`` to ``store``, micro-batch by micro-batch.

    With the same checkpoint a stream goes on where it stopped.  It ends once
    everything is read, or keeps running with ``available_now=False``.
    ``gather`` may aggregate the rows of all micro-batches; ``store`` then gets
    the groups that the newest one changed.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = gather(reader.parquet(source)) if gather else reader.parquet(source)
    writer = rows.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
