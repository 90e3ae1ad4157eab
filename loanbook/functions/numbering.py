"""Gap-free numbering of rows in key order, without one global partition.

``row_number()`` over an unpartitioned window moves every row into a single
task.  Here the rows are range-partitioned on the key, sorted inside each
partition and given their position there; the positions are written through a
checkpoint in the shared checkpoint folder so that every later use sees the
same partitions, and each partition's offset is the cumulative count of the
partitions before it (one small row per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.sources.storage import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order_by: list[str], name: str = "row_number", start: int = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... in ascending ``order_by`` order.

    Ties are numbered in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_pos"), 33))
        .withColumn("_local", F.col("_pos").bitwiseAND(F.lit(_LOW_BITS)))
        .drop("_pos")
        .checkpoint(eager=True)
    )
    # One row per partition: bounded by the partition count, so it may be
    # gathered and broadcast.
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("long"))
        .drop("_part", "_local", "_offset")
    )
