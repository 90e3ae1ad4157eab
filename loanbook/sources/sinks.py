"""Run outputs: findings, published tables and the run log.

Parquet has no UPDATE, and nothing here deletes or overwrites a file: every
attempt of a run writes new files under its own attempt id, and readers
follow the attempt that was committed last.

* findings, book, costs and every other output of an attempt go to
  ``{root}/tables/{name}/run_id=N/attempt=A``;
* the run log is a folder of appended status events; the latest event per
  ``log_id`` is the run's state;
* the ``Success`` event, which names the attempt, is the run's only commit: it
  makes all of its outputs visible at once, so readers of a failed, interrupted
  or repeated run keep the findings and tables that belong together.

This assumes one writer per run id at a time.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.findings import FINDINGS_SCHEMA, empty_findings
from loanbook.functions.text import ts_literal

LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("process_date", T.TimestampNTZType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("event_seq", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("base_run", T.LongType()),
    ]
)
LOG_COLUMNS = ["log_id", "process_date", "file_name", "status", "error_message"]

PROCESSING = "Processing"
SUCCESS = "Success"
ERROR = "Error"

# The log's name for the eligibility checks of a run; they have an entry of their own.
ELIGIBILITY = "Loan_Exclusion_Process"

# The log's name for runs that store findings and no tables.
FINDINGS = "findings"


def new_attempt() -> str:
    """A fresh attempt id: the clock in nanoseconds and a random suffix."""
    return f"{time.time_ns():x}-{uuid.uuid4().hex[:8]}"


def _read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The files under ``path``, or None if there are none; with a ``schema`` none of them is opened to infer it."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def write_findings(findings: DataFrame, root: str, run_id: int, as_of: datetime) -> DataFrame:
    """Store findings as a run of their own; they replace any earlier attempt of that run.

    Returns the stored rows of the run, read back from the store.
    """
    spark = findings.sparkSession
    attempt = new_attempt()
    publish_tables({FINDINGS: findings}, root, run_id, attempt)
    log_event(spark, root, run_id, as_of, FINDINGS, SUCCESS, attempt=attempt)
    return read_findings(spark, root, run_id)


def read_findings(spark: SparkSession, root: str, run_id: int) -> DataFrame:
    """The findings of the run's last success (none if it has none)."""
    found = current_table(spark, root, FINDINGS, run_id)
    found = empty_findings(spark) if found is None else found
    return found.withColumn("run_id", F.lit(int(run_id)).cast("long"))


def read_all_findings(spark: SparkSession, root: str) -> DataFrame:
    """The findings of every run in the store, each from its last success."""
    done = _successes(spark, root)
    if done is None:
        return empty_findings(spark).withColumn("run_id", F.lit(None).cast("long"))
    latest = done.groupBy(F.col("log_id").alias("run_id")).agg(F.max_by("attempt", "event_seq").alias("attempt"))
    keys = [T.StructField("run_id", T.LongType()), T.StructField("attempt", T.StringType())]
    rows = spark.read.schema(T.StructType([*FINDINGS_SCHEMA.fields, *keys])).parquet(f"{root}/tables/{FINDINGS}")
    return rows.join(latest, ["run_id", "attempt"], "left_semi").drop("attempt")


def log_event(
    spark: SparkSession,
    root: str,
    run_id: int,
    as_of: datetime,
    file_name: str,
    status: str,
    error_message: str | None = None,
    attempt: str | None = None,
    base_run: int | None = None,
) -> None:
    """Append one status event for a run, or for its eligibility checks."""
    row = [(int(run_id), None, file_name, status, error_message, time.time_ns(), attempt, base_run)]
    spark.createDataFrame(row, LOG_SCHEMA).withColumn("process_date", ts_literal(as_of)).coalesce(1).write.mode(
        "append"
    ).parquet(f"{root}/run_log")


def _latest_events(spark: SparkSession, root: str) -> DataFrame | None:
    events = _read(spark, f"{root}/run_log", LOG_SCHEMA)
    if events is None:
        return None
    latest = events.groupBy("log_id", (F.col("file_name") == ELIGIBILITY).alias("checks")).agg(
        F.max_by(F.struct(*LOG_COLUMNS[1:], "attempt"), "event_seq").alias("e")
    )
    return latest.select("log_id", *[f"e.{c}" for c in LOG_COLUMNS[1:]], "e.attempt")


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """The latest status event of each run, and of its eligibility checks if it has them."""
    latest = _latest_events(spark, root)
    if latest is None:
        return spark.createDataFrame([], LOG_SCHEMA).select(*LOG_COLUMNS)
    return latest.select(*LOG_COLUMNS)


def run_status(spark: SparkSession, root: str, run_id: int) -> str | None:
    """The latest status of one run, or None if it never started."""
    own = (F.col("log_id") == int(run_id)) & (F.col("file_name") != ELIGIBILITY)
    rows = run_log(spark, root).filter(own).select("status").collect()
    return rows[0][0] if rows else None


def publish_tables(outputs: dict[str, DataFrame], root: str, run_id: int, attempt: str) -> dict[str, str]:
    """Write each table's snapshot for one attempt of a run; returns their paths.

    Each attempt writes to a folder of its own; the snapshots are invisible
    until the run logs ``Success`` naming that attempt.
    """
    paths = {}
    for name, df in outputs.items():
        path = f"{root}/tables/{name}/run_id={int(run_id)}/attempt={attempt}"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def _successes(spark: SparkSession, root: str) -> DataFrame | None:
    events = _read(spark, f"{root}/run_log", LOG_SCHEMA)
    done = (F.col("status") == SUCCESS) & (F.col("file_name") != ELIGIBILITY)
    return None if events is None else events.filter(done)


def base_run(spark: SparkSession, root: str, run_id: int) -> int | None:
    """The run whose tables ``run_id`` starts from; None for the input tables.

    A run that has succeeded before starts from the same run again, any other
    one from the run committed last.
    """
    ok = _successes(spark, root)
    if ok is None:
        return None
    ok = ok.filter(F.col("file_name") != FINDINGS)
    own = F.col("log_id") == int(run_id)
    last = ok.agg(
        F.count_if(own).alias("n_own"),
        F.max_by(F.struct("base_run"), F.when(own, F.col("event_seq"))).alias("own"),
        F.max_by("log_id", "event_seq").alias("latest"),
    ).first()
    return last.own.base_run if last.n_own else last.latest


def current_table(spark: SparkSession, root: str, name: str, run_id: int | None = None) -> DataFrame | None:
    """The snapshot of ``name`` that was committed last, of one run or of all.

    A run that is repeated keeps its last good snapshot until the new attempt
    succeeds.
    """
    ok = _successes(spark, root)
    if ok is None:
        return None
    if run_id is not None:
        ok = ok.filter(F.col("log_id") == int(run_id))
    for _, run_id, attempt in sorted(ok.select("event_seq", "log_id", "attempt").collect(), reverse=True):
        found = _read(spark, f"{root}/tables/{name}/run_id={int(run_id)}/attempt={attempt}")
        if found is not None:
            return found
    return None
