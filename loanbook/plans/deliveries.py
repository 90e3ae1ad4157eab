"""Successive deliveries of staged loans, each handled as a run of its own."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators import ingestion
from loanbook.operators.run_history import compare_runs
from loanbook.operators.versions import VERSIONS, new_versions, with_replacement
from loanbook.plans import runs
from loanbook.policy import DEFAULT_CONTEXT, DEFAULT_POLICY, Policy, RunContext
from loanbook.schemas import STAGED_NAMES
from loanbook.sources import sinks
from loanbook.sources.storage import stored
from loanbook.sources.tables import LoanTables
from loanbook.streaming.ingestion_stream import static_lookups


def _by_run(deliveries: DataFrame) -> list[tuple[int, DataFrame]]:
    """The staged rows of each delivery, in the order of their ids (one id per run)."""
    ids = sorted(row.batch_id for row in deliveries.select("batch_id").distinct().collect())
    return [(i, deliveries.filter(F.col("batch_id") == i).select(*STAGED_NAMES)) for i in ids]


def _links(sent: DataFrame, mapping: DataFrame) -> DataFrame:
    """The mapping's newest row for each delivered loan, by ``batch_id``."""
    loans = sent.select("batch_id", "loan_id", F.lit(None).cast("string").alias("refinanced_loan_id")).distinct()
    found = ingestion.link_refinances(loans, mapping).filter("relinked")
    return found.select("batch_id", F.lit(1).cast("long").alias("mapping_id"), F.col("loan_id").alias("original_loan_id"), "refinanced_loan_id")


def load_deliveries(
    tables: LoanTables, root: str, ctx: RunContext = DEFAULT_CONTEXT, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Load every delivery into the book that the one before it left.

    Returns the last book with ``batch_id``, the run that loaded each loan;
    loans of the original book have none.  The rows of all deliveries are checked
    at once and stored by delivery, so a run reads its own ones only.  A loan is
    linked to its refinance by the first run that has it; the runs after it look
    up their loans among the delivered ones that are booked, not in the whole book.
    """
    spark = tables.spark
    book = tables["loan"]
    loaded = spark.createDataFrame([], "loan_id string, batch_id long")
    sent = tables["loan_deliveries"].select("batch_id", *STAGED_NAMES)
    facts = [tables[name] for name in ("property", "comparable_sales", "borrower", "market_rate", "mapping_file")]
    checked = ingestion.checked_rows(ingestion.enrich(sent, *facts, policy), ["batch_id", *STAGED_NAMES])
    checked = stored(checked, "checked", by="batch_id")
    links = stored(_links(sent, tables["mapping_file"]), "links", by="batch_id")
    booked = {}  # by run: the delivered loans that its book has
    for run_id, staged in _by_run(sent):
        run = replace(ctx, run_id=run_id, file_name="loan_deliveries")
        own = F.col("batch_id") == run_id
        known = booked.get(sinks.base_run(spark, root, run_id))
        given = tables.with_frames(loan_staging=staged)
        if known is not None:
            given = given.with_frames(mapping_file=links.filter(own).drop("batch_id"))
        book = runs.ingest_loans(given, root, run, policy, runs.QUARANTINE, checked=checked.filter(own).drop("batch_id"), booked=known)
        new = sinks.current_table(spark, root, "loaded", run_id)
        if known is None:
            known = book.select("loan_id").join(sent.select("loan_id").distinct(), "loan_id", "left_semi")
        booked[run_id] = stored(known.unionByName(new), "booked")
        loaded = loaded.unionByName(new.select("loan_id", F.lit(run_id).cast("long").alias("batch_id")))
    return book.join(loaded, "loan_id", "left")


def delivery_history(
    tables: LoanTables, root: str, ctx: RunContext = DEFAULT_CONTEXT, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Validate every delivery, store its findings under its run id and compare the runs.

    The rows of all deliveries meet the reference facts at once, so these are
    shuffled once however many deliveries there are.
    """
    deliveries = tables["loan_deliveries"]
    enriched = ingestion.enrich_with(deliveries, static_lookups(tables), policy)
    checked = stored(ingestion.checked_rows(enriched, ["batch_id", *ingestion.FINDING_INPUTS]), "checked", by="batch_id")
    for run_id, _ in _by_run(deliveries):
        own = checked.filter(F.col("batch_id") == run_id)
        sinks.write_findings(ingestion.findings_of(own, ctx.as_of, policy=policy), root, run_id, ctx.as_of)
    runs_of = checked.filter(~F.col("_row_fault")).withColumnRenamed("batch_id", "run_id")
    return compare_runs(runs_of, sinks.read_all_findings(tables.spark, root))


def version_history(tables: LoanTables, root: str) -> DataFrame:
    """Every version of each delivered loan; the stored history grows delivery by delivery."""
    spark = tables.spark
    path = f"{root}/versions"
    known = spark.createDataFrame([], VERSIONS)
    deliveries = tables["loan_deliveries"]
    for run_id, _ in _by_run(deliveries):
        new = new_versions(known, deliveries.filter(F.col("batch_id") == run_id))
        new.write.parquet(f"{path}/run_id={run_id}")
        known = spark.read.schema(VERSIONS).parquet(path).select(*VERSIONS.names)
    return with_replacement(known)
