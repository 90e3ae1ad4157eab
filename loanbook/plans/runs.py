"""Whole runs that publish: ingestion of a staged batch and the portfolio run.

Both compute every output lazily first (:func:`ingestion_outputs`,
:func:`portfolio_outputs`), then write them under the store root and finally
log ``Success``; findings and tables become visible to readers together, with
that event alone, so a run publishes all or nothing.  Rerunning a run id, finished or not, writes
a new attempt that replaces the earlier one for every reader, so restarts never
append twice, corrected rows take effect and no file is deleted.

Runs in one store build on each other: a run starts from the book and costs of
the run committed last, or from the input tables if there is none.  A repeated
run starts from the same run as before, so after correcting an earlier run,
repeat the later ones in their order.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.findings import FINDINGS_SCHEMA
from loanbook.operators import eligibility, foreclosure, ingestion, refinance, reports, risk
from loanbook.plans.ingest import IngestionBatch
from loanbook.policy import DEFAULT_CONTEXT, DEFAULT_POLICY, Policy, RunContext
from loanbook.schemas import LOAN_NAMES
from loanbook.sources import sinks
from loanbook.sources.readers import read_loan_inputs, valuation_method_codes
from loanbook.sources.tables import LoanTables

ABORT = "abort"
QUARANTINE = "quarantine"


class IngestionAborted(RuntimeError):
    """The batch holds rows that would abort the load."""


class RunInterrupted(RuntimeError):
    """Raised by ``stop_after`` to simulate a run stopped part-way."""


@dataclass(frozen=True)
class ListingWindow:
    start: datetime = datetime(2012, 1, 1)
    end: datetime = datetime(2012, 12, 31)
    foreclosure_status: str | None = "Active"
    foreclosure_start: datetime | None = datetime(2012, 6, 1)


def _staged(tables: LoanTables, staged_path: str | None, fmt: str) -> DataFrame:
    if staged_path is None:
        return tables["loan_staging"]
    return read_loan_inputs(tables.spark, staged_path, "loan_staging", fmt, empty_as_null=False)


def _mapping(tables: LoanTables, mapping_path: str | None, fmt: str) -> DataFrame:
    if mapping_path is None:
        return tables["mapping_file"]
    return read_loan_inputs(tables.spark, mapping_path, "mapping_file", fmt)


def ingestion_outputs(
    tables: LoanTables,
    ctx: RunContext = DEFAULT_CONTEXT,
    policy: Policy = DEFAULT_POLICY,
    on_fault: str = ABORT,
    staged_path: str | None = None,
    mapping_path: str | None = None,
    fmt: str = "parquet",
    checked: DataFrame | None = None,
    linked: bool = False,
    booked: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Every output of an ingestion run, not yet written.

    Keys: ``book`` (old book plus accepted loans, relinked), ``costs`` (old
    costs plus seeded ones), ``findings``, ``summary``, ``faults``, ``accepted``
    and ``loans``, the book before it is relinked, for checks that don't look at
    refinances: they read it straight from the stored tables.  With
    ``on_fault="abort"`` a batch holding any fault raises
    :class:`IngestionAborted`; with ``"quarantine"`` faulted rows are set aside.
    ``checked`` and ``booked`` are described at :func:`ingest_loans`; a ``linked``
    book has been linked to the same mapping before.
    """
    if on_fault not in (ABORT, QUARANTINE):
        raise ValueError(f"on_fault must be {ABORT!r} or {QUARANTINE!r}")
    mapping = _mapping(tables, mapping_path, fmt)
    run_tables = tables.with_frames(mapping_file=mapping)
    book = tables["loan"]
    known = book if booked is None else booked
    batch = IngestionBatch(run_tables, staged=_staged(tables, staged_path, fmt), book=known, policy=policy, ctx=ctx, several=True, ready=checked)
    faults = batch.faults()
    if on_fault == ABORT:
        n_faults = faults.count()
        if n_faults:
            kinds = sorted(r[0] for r in faults.select("fault").distinct().collect())
            raise IngestionAborted(f"{n_faults} staged rows would abort the load ({', '.join(kinds)})")
    accepted = batch.accepted()
    loans = book.select(*LOAN_NAMES).unionByName(accepted)
    # A book linked to the same mapping before stays as it is; only the new loans need their links.
    kept, unlinked = (book.select(*LOAN_NAMES), accepted) if linked else (None, loans)
    new_book = ingestion.link_refinances(unlinked, mapping).select(*LOAN_NAMES)
    new_book = kept.unionByName(new_book) if linked else new_book
    seeded = batch.seeded_costs(accepted)
    costs = tables["foreclosure_costs"]
    new_costs = costs.unionByName(seeded, allowMissingColumns=True).select(*costs.columns)
    return {
        "book": new_book,
        "costs": new_costs,
        "findings": batch.findings(),
        "summary": batch.summary(),
        "faults": faults,
        "accepted": accepted,
        "loans": loans,
    }


def _run(tables, root, ctx, names, compute, stop_after=None):
    """Run ``compute`` on the tables as the store has them and publish its outputs as one attempt of the run id.

    Every call starts a new attempt whose files sit beside the earlier ones;
    readers follow only the attempt committed last.  The run is logged under
    each of ``names``, the first being its own.
    """
    spark = tables.spark
    attempt = sinks.new_attempt()
    base = sinks.base_run(spark, root, ctx.run_id)

    def log(status, message=None):
        for name in reversed(names):
            sinks.log_event(spark, root, ctx.run_id, ctx.as_of, name, status, message, attempt, base)

    log(sinks.PROCESSING)
    try:
        if base is not None:
            tables = tables.with_frames(
                loan=sinks.current_table(spark, root, "book", base),
                foreclosure_costs=sinks.current_table(spark, root, "costs", base),
            )
        outputs = compute(tables)
        paths = sinks.publish_tables({sinks.FINDINGS: outputs.pop("findings")}, root, ctx.run_id, attempt)
        stored = spark.read.schema(FINDINGS_SCHEMA).parquet(paths[sinks.FINDINGS])
        if stop_after == "findings":
            raise RunInterrupted("stopped after writing findings")
        # An output given as a function is built from the stored findings.
        outputs = {k: (v if isinstance(v, DataFrame) else v(stored)) for k, v in outputs.items()}
        sinks.publish_tables(outputs, root, ctx.run_id, attempt)
        if stop_after == "publish":
            raise RunInterrupted("stopped after writing tables")
    except RunInterrupted:
        raise
    except Exception as exc:
        log(sinks.ERROR, f"Unexpected error: {exc}")
        raise
    log(sinks.SUCCESS)


def ingest_loans(
    tables: LoanTables,
    root: str,
    ctx: RunContext = DEFAULT_CONTEXT,
    policy: Policy = DEFAULT_POLICY,
    on_fault: str = ABORT,
    staged_path: str | None = None,
    mapping_path: str | None = None,
    fmt: str = "parquet",
    stop_after: str | None = None,
    checked: DataFrame | None = None,
    booked: DataFrame | None = None,
) -> DataFrame:
    """Validate, load, seed costs, relink and log one staged batch.

    Returns the published book.  Findings, the new book, costs, summary and ids
    of the loaded loans are published together under the run id.

    Runs that share their inputs can share work: ``checked`` has the staged rows
    as ``ingestion.checked_rows`` returns them.  ``booked`` has the ids of the
    staged loans that are in the book the run starts from, if an earlier run has
    linked that book to the same mapping; it is neither searched nor linked again.
    """

    def compute(tables):
        linked = booked is not None
        out = ingestion_outputs(tables, ctx, policy, on_fault, staged_path, mapping_path, fmt, checked, linked, booked)
        out["loaded"] = out["accepted"].select("loan_id")
        return {name: out[name] for name in ("findings", "book", "costs", "summary", "loaded")}

    _run(tables, root, ctx, (ctx.file_name,), compute, stop_after)
    return sinks.current_table(tables.spark, root, "book", ctx.run_id)


def finish_ingestion(tables: LoanTables, root: str, ctx: RunContext = DEFAULT_CONTEXT, **options) -> DataFrame:
    """Ingest again what the log does not report as a success, and return the run's book.

    A new attempt replaces whatever the interrupted one left behind; a run
    that has succeeded isn't repeated.
    """
    if sinks.run_status(tables.spark, root, ctx.run_id) == sinks.SUCCESS:
        return sinks.current_table(tables.spark, root, "book", ctx.run_id)
    return ingest_loans(tables, root, ctx, **options)


def portfolio_outputs(
    tables: LoanTables,
    ctx: RunContext = DEFAULT_CONTEXT,
    policy: Policy = DEFAULT_POLICY,
    on_fault: str = ABORT,
    window: ListingWindow = ListingWindow(),
) -> dict[str, DataFrame]:
    """Every output of a portfolio run, not yet written.

    Ingestion first.  Every check then reads the loans and costs that it
    leaves, with the columns and filters of its own reaching the stored tables.
    The GSE mark and the risk scores are one projection over the new book.
    """
    ing = ingestion_outputs(tables, ctx, policy, on_fault)
    book, costs = ing["loans"], ing["costs"]
    as_of = ctx.as_of
    documents = tables["refinance_documents"]
    gse = refinance.gse_findings(refinance.gse_checks(book, documents, policy, scope_only=True), as_of)
    marked = refinance.gse_mark_eligible(refinance.gse_checks(ing["book"], documents, policy), policy).select(*LOAN_NAMES)
    final_book = risk.apply_risk_scores(marked, policy.scoring_term).select(*LOAN_NAMES)
    scored = risk.apply_risk_scores(book, policy.scoring_term)

    totals = foreclosure.foreclosure_cost_totals(book, costs)
    over_cap = foreclosure.foreclosure_cost_over_cap(totals, as_of, policy)
    codes = valuation_method_codes(tables.spark, tables.get("valuation_method_lookup"))
    methods = foreclosure.invalid_valuation_method(book, codes, as_of)
    pending = foreclosure.required_pending_cost_missing(book, costs, as_of, policy)
    optional = []
    if policy.run_optional_cost_checks:
        optional = [
            foreclosure.foreclosure_cost_type_missing(book, costs, as_of, policy),
            foreclosure.completed_with_unpaid_costs(book, costs, as_of),
            foreclosure.completed_without_costs(book, costs, as_of),
        ]
    cand = eligibility.candidate_rows(
        book, tables["loan_modification"], tables["loan_status"], tables["property"], policy
    )
    elig = eligibility.eligibility_findings(cand, as_of, policy)
    parts = [ing["findings"], gse, over_cap, methods, pending, *optional, elig]
    findings = parts[0]
    for p in parts[1:]:
        findings = findings.unionByName(p)

    selected = reports.loans_by_date_range(
        book, window.start, window.end, window.foreclosure_status, window.foreclosure_start
    )
    elig_summary = eligibility.eligibility_summary(
        book, tables["loan_modification"], tables["loan_status"], tables["property"], policy
    )
    summary = workflow_stage_counts(ing["summary"], gse, over_cap, methods, pending, elig_summary, scored)
    return {
        "findings": findings,
        "book": final_book,
        "costs": costs,
        "listing": selected,
        "stage_summary": summary,
        "stage_inputs": (ing["summary"], elig_summary, scored),
    }


# Status sentence of each check stage.
STAGE_TEXTS = {
    "gse_refinance": "Total invalid GSE eligibility entries found: %d",
    "foreclosure_costs": "Total invalid foreclosure cost entries found: %d",
    "valuation_method": "Total invalid Property Valuation Method and Foreclosure Cost entries found: %d",
}

# The findings each check stage reports, by rule id.
STAGE_RULES = {
    "gse_refinance": ("G01", "G02", "G03"),
    "foreclosure_costs": ("F02",),
    "valuation_method": ("M01", "F06"),
}


def _stage_rows(ingest_summary, check_counts: dict[str, DataFrame], elig_summary, scored) -> DataFrame:
    """The six stage rows; ``check_counts`` maps each check stage to a
    one-row frame with its ``count``."""
    rows = [
        ingest_summary.select(F.lit("ingestion").alias("stage"), F.col("valid_loans").alias("count"), "status_text")
    ]
    for stage, fmt in STAGE_TEXTS.items():
        rows.append(
            check_counts[stage].select(
                F.lit(stage).alias("stage"), "count", F.format_string(fmt, F.col("count")).alias("status_text")
            )
        )
    rows += [
        elig_summary.select(
            F.lit("eligibility").alias("stage"), F.col("ineligible_rows").alias("count"), "status_text"
        ),
        scored.agg(F.count_if(F.col("selected")).alias("count")).select(
            F.lit("risk_scoring").alias("stage"),
            "count",
            F.format_string("Processing completed. Total loans processed: %d", F.col("count")).alias("status_text"),
        ),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("stage", F.col("count").cast("long").alias("count"), "status_text")


def workflow_stage_counts(ingest_summary, gse, over_cap, methods, pending, elig_summary, scored) -> DataFrame:
    """One row per stage with its count and status sentence.

    Each stage is a global aggregate, so a stage with nothing to report still
    yields its row.
    """
    found = {"gse_refinance": gse, "foreclosure_costs": over_cap, "valuation_method": methods.unionByName(pending)}
    counts = {stage: df.agg(F.count(F.lit(1)).alias("count")) for stage, df in found.items()}
    return _stage_rows(ingest_summary, counts, elig_summary, scored)


def stage_counts_from_findings(stored: DataFrame, ingest_summary, elig_summary, scored) -> DataFrame:
    """:func:`workflow_stage_counts` with the three check stages counted from
    a run's stored findings (one scan) instead of recomputing the checks."""
    rule = F.col("rule_id")
    row = stored.agg(*[F.count_if(rule.isin(*ids)).alias(stage) for stage, ids in STAGE_RULES.items()]).first()
    spark = stored.sparkSession
    counts = {stage: spark.range(1).select(F.lit(int(row[stage])).alias("count")) for stage in STAGE_RULES}
    return _stage_rows(ingest_summary, counts, elig_summary, scored)


def portfolio_workflow(
    tables: LoanTables,
    root: str,
    ctx: RunContext = DEFAULT_CONTEXT,
    policy: Policy = DEFAULT_POLICY,
    on_fault: str = ABORT,
    window: ListingWindow = ListingWindow(),
    stop_after: str | None = None,
) -> DataFrame:
    """Run ingestion and every check, publish the results, return all findings."""

    def compute(tables):
        out = portfolio_outputs(tables, ctx, policy, on_fault, window)
        out["listing"] = reports.loan_listing(out["listing"])
        inputs = out.pop("stage_inputs")
        # Counted from the findings once they are stored, so the checks are
        # not computed a second time for the summary.
        out["stage_summary"] = lambda stored: stage_counts_from_findings(stored, *inputs)
        return out

    _run(tables, root, ctx, (ctx.file_name, sinks.ELIGIBILITY), compute, stop_after)
    return sinks.read_findings(tables.spark, root, ctx.run_id).drop("run_id")
