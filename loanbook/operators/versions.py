"""Versions of delivered loans: when each held and what it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.schemas import STAGED_NAMES, schema

VALUES = [name for name in STAGED_NAMES if name != "loan_id"]
_ORDER = ["batch_id", "delivery_id"]
_LAYOUT = schema("loan_deliveries")

# Versions as they are stored; when one was replaced follows from the next.
VERSIONS = T.StructType(
    [
        _LAYOUT["loan_id"],
        T.StructField("version", T.IntegerType()),
        *[_LAYOUT[c] for c in ("batch_id", "delivery_id", "delivered_at")],
        T.StructField("changed_columns", T.ArrayType(T.StringType())),
        *[_LAYOUT[c] for c in VALUES],
    ]
)


def new_versions(known: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The versions that later deliveries add to those already ``known``.

    A row begins a version if a value differs from the row before it, NULL
    being equal to NULL.  Of the known versions only the latest one of each
    delivered loan is looked at.
    """
    rows = deliveries.filter(F.col("loan_id").isNotNull())
    latest = known.join(rows.select("loan_id"), "loan_id", "left_semi").groupBy("loan_id").agg(F.max_by(F.struct(*VERSIONS.names[1:]), "version").alias("v"))
    latest = latest.select("loan_id", "v.version", *[f"v.{c}" for c in (*_ORDER, "delivered_at", *VALUES)])
    rows = latest.unionByName(rows.select("loan_id", F.lit(None).cast("int").alias("version"), *_ORDER, "delivered_at", *VALUES))
    order = Window.partitionBy("loan_id").orderBy(*_ORDER)
    before = F.lag(F.struct(*VALUES)).over(order)
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in VALUES]))
    rows = rows.withColumn("before", before).withColumn("changed_columns", F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(changed))
    begins = F.col("version").isNull() & (F.col("before").isNull() | (F.size("changed_columns") > 0))
    # Counted on from the known version, which comes first.
    number = F.coalesce(F.first("version").over(order), F.lit(0)) + F.sum(begins.cast("int")).over(order)
    return rows.withColumns({"begins": begins, "number": number}).filter("begins").withColumn("version", F.col("number").cast("int")).select(*VERSIONS.names)


def with_replacement(versions: DataFrame) -> DataFrame:
    """Versions with ``replaced_at``, the delivery of the next one."""
    replaced = F.lead("delivered_at").over(Window.partitionBy("loan_id").orderBy("version"))
    names = VERSIONS.names
    return versions.withColumn("replaced_at", replaced).select(*names[:5], "replaced_at", *names[5:])
