"""Alerts for loans that stay delinquent without a newer status, from a stream of statuses.

Statuses may arrive in any order.  The stream's state holds them by loan, so a
micro-batch gets all statuses of the loans that it names and reads no others.
The stream's clock is the latest status date seen; an alert is raised once the
clock reaches its due date, and taken back if a status arrives late that
settles it.  Alerts are stored as they are raised and taken back, each once, so
a stopped stream goes on without losing or repeating any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loanbook.schemas import schema
from loanbook.streaming.batches import read_batches, start_batches, write_batch

LEVELS = (60, 180, 365)

ALERTS = T.StructType(
    [
        T.StructField("status_id", T.LongType()),
        T.StructField("days", T.IntegerType()),
        T.StructField("loan_id", T.StringType()),
        T.StructField("status_date", T.TimestampNTZType()),
        T.StructField("due_at", T.TimestampNTZType()),
    ]
)
_CHANGES = T.StructType([*ALERTS.fields, T.StructField("raised", T.BooleanType()), T.StructField("seen", T.LongType())])
# Parquet readers skip blocks by a date, but not by a timestamp without a zone.
_FORESEEN = T.StructType([*_CHANGES.fields, T.StructField("due_on", T.DateType())])
_CLOCK = T.StructType([T.StructField("clock", T.TimestampNTZType())])

# The statuses of all loans may exceed the executors' memory, so they are kept on disk.
_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _by_loan(statuses: DataFrame) -> DataFrame:
    """Each loan's dated statuses, with the time of the micro-batch that brought them."""
    dated = statuses.filter("loan_id is not null and status_date is not null").withColumn("came", F.current_timestamp())
    return dated.groupBy("loan_id").agg(F.collect_set(F.struct("status_date", "status_id", "delinquency_flag", "came")).alias("statuses"))


def _changed(loans: DataFrame, levels: tuple[int, ...]) -> DataFrame:
    """Alerts to be ``raised`` when they fall due, or no longer, since the newest statuses of ``loans`` came.

    A delinquent status gives an alert unless the loan's next status, by date
    and then by id, is dated before the due date.  A status that was sent twice
    is one.
    """
    rows = loans.select("loan_id", F.array_max("statuses.came").alias("newest"), F.inline("statuses"))
    rows = rows.groupBy("loan_id", "status_date", "status_id", "delinquency_flag").agg(F.bool_or(F.col("came") < F.col("newest")).alias("known"))
    newer = Window.partitionBy("loan_id").orderBy(F.desc("status_date"), F.desc("status_id")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns(
        {
            "following": F.last("status_date", ignorenulls=True).over(newer),
            "followed": F.last(F.when(F.col("known"), F.col("status_date")), ignorenulls=True).over(newer),
        }
    )
    due = rows.filter("delinquency_flag = 'Y'").withColumn("days", F.explode(F.array(*map(F.lit, levels))))
    due = due.withColumn("due_at", F.expr("status_date + make_dt_interval(days)"))
    stale = lambda name: F.col(name).isNull() | (F.col(name) >= F.col("due_at"))
    return due.withColumn("raised", stale("following")).filter(F.col("raised") != (F.col("known") & stale("followed")))


def _standing(changes: DataFrame) -> DataFrame:
    """The alerts whose last change was to be raised."""
    return changes.groupBy(*ALERTS.names).agg(F.max_by("raised", "seen").alias("raised")).filter("raised").select(*ALERTS.names)


def store_alerts(spark: SparkSession, loans: DataFrame, sink: str, batch_id: int, levels: tuple[int, ...] = LEVELS) -> None:
    """Store how a micro-batch changes the alerts, given all statuses of the loans that it names.

    Changes are stored whether due or not.  Those that the clock has passed
    before count at once; of the others, those that it passes now.
    """
    foreseen, alerts, clocks = f"{sink}/foreseen", f"{sink}/alerts", f"{sink}/clock"
    seen = F.lit(batch_id).cast("long").alias("seen")
    latest = Observation()
    loans = loans.observe(latest, F.max(F.array_max("statuses.status_date")).cast("string").alias("date"))
    # Loans that were never delinquent give no alerts, but their dates move the clock.
    loans = loans.filter(F.array_contains("statuses.delinquency_flag", "Y"))
    # Few files for each micro-batch, since later ones look into all of them.
    changed = _changed(loans.repartition(spark.sparkContext.defaultParallelism, "loan_id"), levels)
    changed = changed.select(*ALERTS.names, "raised", seen, F.to_date("due_at").alias("due_on"))
    write_batch(changed.sortWithinPartitions("due_on"), foreseen, batch_id)
    then = read_batches(spark, clocks, _CLOCK, before=batch_id).agg(F.max("clock").cast("string")).first()[0]
    clock = max(filter(None, (then, latest.get["date"])), default=None)
    if clock is None:
        return
    then, now = (F.lit(t).cast("timestamp_ntz") for t in (then or "0001-01-01", clock))
    changes = read_batches(spark, foreseen, _FORESEEN, before=batch_id + 1)
    passed = changes.filter(F.col("due_on").between(F.to_date(then), F.to_date(now)) & (F.col("due_at") > then) & (F.col("due_at") <= now))
    late = changes.filter((F.col("seen") == batch_id) & (F.col("due_at") <= then)).select(*_CHANGES.names)
    write_batch(_standing(passed).select("*", F.lit(True).alias("raised"), seen).unionByName(late), alerts, batch_id)
    write_batch(spark.range(0, 1, 1, 1).select(now.alias("clock")), clocks, batch_id)


def start_alerts(spark: SparkSession, source: str, sink: str, checkpoint: str, levels: tuple[int, ...] = LEVELS, **options) -> StreamingQuery:
    """Start to watch statuses arriving as files under ``source``; options as for ``start_batches``."""
    store = lambda loans, i: store_alerts(spark, loans, sink, i, levels)
    usual = {name: spark.conf.get(name, None) for name in _STATE}
    try:
        for name, value in _STATE.items():
            spark.conf.set(name, value)
        # A stream keeps the settings that it was started with.
        return start_batches(spark, source, schema("loan_status"), store, checkpoint, gather=_by_loan, **options)
    finally:
        for name, value in usual.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def current_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts that stand as of the last micro-batch."""
    return _standing(read_batches(spark, f"{sink}/alerts", _CHANGES))
