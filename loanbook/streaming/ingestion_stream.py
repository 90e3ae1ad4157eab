"""Validation of staged loans that arrive as a stream of files.

New staged files are read with Structured Streaming; every micro-batch goes
through the same enrichment and rules as a batch run, and its findings are
appended to a Parquet store.  The reference facts (per-loan property and
borrower facts, market rates, mapped ids) are aggregated when the stream
starts and again once they have reached a given age, so loans that arrive
after their property or borrower find them.

Output is exactly-once (:mod:`loanbook.streaming.batches`).

A staged row's findings depend only on that row and the reference tables (the
batch-level faults concern valid rows, which have no findings), so validating
rows in any order and in any grouping gives the batch result.  No watermark
is set and nothing is dropped for lateness.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanbook.functions.findings import FINDINGS_SCHEMA
from loanbook.operators import ingestion
from loanbook.policy import DEFAULT_CONTEXT, DEFAULT_POLICY, Policy, RunContext
from loanbook.schemas import schema
from loanbook.sources.storage import ensure_checkpoint_dir
from loanbook.sources.tables import LoanTables
from loanbook.streaming.batches import read_batches, write_batch


def staged_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Staged loans arriving as Parquet files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(schema("loan_staging"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def static_lookups(tables: LoanTables) -> dict:
    """The reference facts, aggregated and checkpointed.

    Without this every micro-batch would re-aggregate the comparables,
    properties and borrowers it joins against.
    """
    ensure_checkpoint_dir(tables.spark)
    lookups = ingestion.reference_lookups(
        tables["property"],
        tables["comparable_sales"],
        tables["borrower"],
        tables["market_rate"],
        tables["mapping_file"],
    )
    return {name: df.checkpoint(eager=True) for name, df in lookups.items()}


def batch_findings(
    batch: DataFrame, lookups: dict, ctx: RunContext = DEFAULT_CONTEXT, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """The findings of one batch of staged rows against the stored facts."""
    return ingestion.findings_of(ingestion.enrich_with(batch, lookups, policy), ctx.as_of, policy=policy)


def batch_validator(
    tables: LoanTables,
    sink: str,
    ctx: RunContext = DEFAULT_CONTEXT,
    policy: Policy = DEFAULT_POLICY,
    facts_max_age: float = 3600,
) -> Callable[[DataFrame, int], None]:
    """A function that validates one micro-batch and stores its findings.

    Facts older than ``facts_max_age`` seconds are read and aggregated anew.
    """
    lookups, read_at = static_lookups(tables.reread()), time.monotonic()

    def validate(batch: DataFrame, batch_id: int) -> None:
        nonlocal lookups, read_at
        if time.monotonic() - read_at >= facts_max_age:
            lookups, read_at = static_lookups(tables.reread()), time.monotonic()
        write_batch(batch_findings(batch, lookups, ctx, policy), sink, batch_id)

    return validate


def start_validation(
    spark: SparkSession,
    tables: LoanTables,
    source: str,
    sink: str,
    checkpoint: str,
    ctx: RunContext = DEFAULT_CONTEXT,
    policy: Policy = DEFAULT_POLICY,
    available_now: bool = True,
    files_per_batch: int | None = None,
    facts_max_age: float = 3600,
) -> StreamingQuery:
    """Start the validation stream writing findings to ``sink``."""
    validate = batch_validator(tables, sink, ctx, policy, facts_max_age)
    writer = staged_stream(spark, source, files_per_batch).writeStream.foreachBatch(validate)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def streamed_findings(spark: SparkSession, sink: str) -> DataFrame:
    """Findings committed to the sink so far."""
    return read_batches(spark, sink, FINDINGS_SCHEMA)
