"""Runs that write: restart without double appends, abort publishes nothing,
findings store replaces a retried run, streaming equals batch."""

from __future__ import annotations

import os
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from builders import D, base_staged, market_rates, tables
from loanbook.plans import jobs, runs
from loanbook.plans.ingest import IngestionBatch
from loanbook.policy import RunContext
from loanbook.sources import sinks
from loanbook.sources.tables import LoanTables
from loanbook.streaming import ingestion_stream
from oracle import data_dir

NOW = datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def small(spark):
    return LoanTables(spark, data_dir("sf0.001"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_restart_equals_one_run(spark, small, store):
    clean_root = store + "-clean"
    expected = runs.ingest_loans(small, clean_root, on_fault=runs.QUARANTINE)
    for stop in ("findings", "publish"):
        with pytest.raises(runs.RunInterrupted):
            runs.ingest_loans(small, store, on_fault=runs.QUARANTINE, stop_after=stop)
        assert sinks.run_status(spark, store, 1) == sinks.PROCESSING
        assert sinks.current_table(spark, store, "book") is None, "an interrupted run publishes nothing"
    book = runs.ingest_loans(small, store, on_fault=runs.QUARANTINE)
    assert _rows(book) == _rows(expected)
    assert book.count() == book.select("loan_id").distinct().count()
    # a second call with the same run id replaces the first one's outputs
    again = runs.ingest_loans(small, store, on_fault=runs.QUARANTINE)
    assert again.count() == book.count()
    stored = sinks.read_findings(spark, store, 1)
    assert stored.count() == sinks.read_findings(spark, clean_root, 1).count()
    assert _rows(sinks.current_table(spark, store, "costs")) == _rows(sinks.current_table(spark, clean_root, "costs"))
    log = sinks.run_log(spark, store).collect()
    assert [(r.log_id, r.status) for r in log] == [(1, "Success")]
    # finished, it isn't run again
    assert _rows(runs.finish_ingestion(small, store, on_fault=runs.QUARANTINE)) == _rows(expected)
    # nothing was deleted: the interrupted attempts' findings are still on
    # disk, beside the committed one, and readers see the committed one only
    attempts = [d for d in os.listdir(os.path.join(store, "tables", "findings", "run_id=1")) if d.startswith("attempt=")]
    assert len(attempts) == 4


def test_abort_publishes_nothing_and_logs_error(spark, store):
    # the sf0.01 batch holds repeated and already-booked ids
    with pytest.raises(runs.IngestionAborted):
        runs.ingest_loans(LoanTables(spark, data_dir("sf0.01")), store, on_fault=runs.ABORT)
    assert sinks.current_table(spark, store, "book") is None
    (row,) = sinks.run_log(spark, store).collect()
    assert row.status == "Error"
    assert row.error_message.startswith("Unexpected error: ")


def test_findings_store_replaces_a_retried_run(spark, small, store):
    findings = jobs.ingestion_findings(spark, data_dir("sf0.001"))
    n = findings.count()
    sinks.write_findings(findings, store, 7, NOW)
    sinks.write_findings(findings.limit(3), store, 8, NOW)
    again = sinks.write_findings(findings, store, 7, NOW)
    assert again.count() == n
    assert sinks.read_findings(spark, store, 8).count() == 3


@pytest.mark.parametrize("stop", ["findings", "publish"])
def test_interrupted_rerun_leaves_what_belongs_together(spark, small, store, stop):
    """A finished run is repeated with fewer rows and stops; readers keep the
    findings, book and costs of the run that succeeded, all three."""
    def seen():
        tables = [sinks.current_table(spark, store, name, 1) for name in ("book", "costs", "summary")]
        return [_rows(df) for df in (sinks.read_findings(spark, store, 1), sinks.read_all_findings(spark, store), *tables)]

    runs.ingest_loans(small, store, on_fault=runs.QUARANTINE)
    before = seen()
    fewer = small.with_frames(loan_staging=small["loan_staging"].limit(20))
    with pytest.raises(runs.RunInterrupted):
        runs.ingest_loans(fewer, store, on_fault=runs.QUARANTINE, stop_after=stop)
    assert seen() == before and before[0]
    runs.finish_ingestion(fewer, store, on_fault=runs.QUARANTINE)
    assert all(now != then for now, then in zip(seen(), before, strict=True))


def test_published_book_and_costs(spark, store):
    """One accepted foreclosure, one loan over the limit: the snapshots hold
    the old rows, the new loan and its cost."""
    homes = [{"property_id": f"P{i}", "loan_id": i} for i in ("A", "B")]
    people = [{"borrower_id": f"B{i}", "loan_id": i, "monthly_income": D("10000"), "monthly_debt": D("3000")} for i in ("A", "B")]
    sales = [{"comparable_id": n, "property_id": f"P{i}", "sale_price": D("300000"), "adjustments": D("0")} for n, i in enumerate("AB")]
    given = tables(
        spark,
        loan=[{"loan_id": "OLD"}],
        loan_staging=[base_staged("A", loan_type="Foreclosure"), base_staged("B", original_upb=D("900000"))],
        property=homes,
        borrower=people,
        comparable_sales=sales,
        market_rate=market_rates(),
        foreclosure_costs=[{"cost_id": 41, "loan_id": "OLD", "cost_amount": D("7")}],
    )
    runs.ingest_loans(given, store)
    book = {r.loan_id: (r.ltv, r.foreclosure_status) for r in sinks.current_table(spark, store, "book").collect()}
    assert book == {"OLD": (None, None), "A": (D("80.00"), "Active")}
    costs = {r.cost_id: (r.loan_id, r.cost_amount, r.cost_status) for r in sinks.current_table(spark, store, "costs").collect()}
    assert costs == {41: ("OLD", D("7.00"), None), 42: ("A", D("5000.00"), "Pending")}
    assert [r.rule_id for r in sinks.read_findings(spark, store, 1).collect()] == ["I03"]


def test_outputs_of_a_batch_read_only_their_columns(small):
    """The staged rows are validated once; the summary reads back their flags,
    findings of one rule its flag and value."""
    batch = IngestionBatch(small, several=True)

    def read(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return [set(re.findall(r"(\w+):", fields)) for fields in re.findall(r"ReadSchema: struct<([^\n]*)>", plan)]

    assert read(batch.summary()) == [{"loadable", "_row_fault"}, {"rows"}]
    assert read(batch.findings(["I15"])) == [{"loan_id", "loan_term", "finding_count", "fires_I15", "_row_fault"}]


def test_stream_equals_batch_and_resumes(spark, small, store):
    source = f"{data_dir('sf0.001')}/loan_staging*.parquet"
    sink, checkpoint = f"{store}/findings", f"{store}/checkpoint"
    ingestion_stream.start_validation(spark, small, source, sink, checkpoint).awaitTermination()
    first = ingestion_stream.streamed_findings(spark, sink)
    # starting again with the same checkpoint finds nothing new to add
    ingestion_stream.start_validation(spark, small, source, sink, checkpoint).awaitTermination()
    second = ingestion_stream.streamed_findings(spark, sink)
    batch = jobs.ingestion_findings(spark, data_dir("sf0.001"))
    assert _rows(first) == _rows(batch) == _rows(second)
    assert first.count() > 0


def test_portfolio_run_publishes_book_listing_and_summary(spark, small, store):
    findings = runs.portfolio_workflow(small, store, on_fault=runs.QUARANTINE)
    rules = {r.rule_id for r in findings.select("rule_id").distinct().collect()}
    assert {"I01", "G01", "M01", "E05"} <= rules
    summary = {r.stage: r["count"] for r in sinks.current_table(spark, store, "stage_summary").collect()}
    assert set(summary) == {"ingestion", "gse_refinance", "foreclosure_costs", "valuation_method", "eligibility",
                            "risk_scoring"}
    assert summary["gse_refinance"] == findings.filter("rule_id LIKE 'G%'").count()
    # counted from the stored findings, the summary equals the one computed
    # from the checks themselves
    lazy = runs.portfolio_outputs(small, on_fault=runs.QUARANTINE)["stage_summary"]
    assert _rows(sinks.current_table(spark, store, "stage_summary")) == _rows(lazy)
    book = sinks.current_table(spark, store, "book")
    assert book.count() == book.select("loan_id").distinct().count()
    log = sorted((r.log_id, r.file_name, r.status) for r in sinks.run_log(spark, store).collect())
    assert log == [(1, "Loan_Exclusion_Process", "Success"), (1, "loan_staging", "Success")]


def test_runs_build_on_each_other(spark, small, store):
    """Two deliveries loaded one after the other give the book of both at once."""
    def run(run_id, root, rows):
        return runs.ingest_loans(small.with_frames(loan_staging=rows), root, RunContext(run_id=run_id), on_fault=runs.QUARANTINE)

    staged = small["loan_staging"]
    odd = F.coalesce(F.crc32(F.col("loan_id").cast("binary")) % 2 == 1, F.lit(False))
    expected = run(1, store + "-once", staged)
    n_first = run(1, store, staged.filter(odd)).count()
    book = run(2, store, staged.filter(~odd))
    assert small["loan"].count() < n_first < book.count()
    assert _rows(book) == _rows(expected)
    assert sinks.current_table(spark, store, "costs").count() == sinks.current_table(spark, store + "-once", "costs").count()
    # repeated, the second run starts from the first one again, not from itself
    assert _rows(run(2, store, staged.filter(~odd))) == _rows(expected)


def test_restart_after_another_run_keeps_the_loans_of_both(spark, small, store):
    """A run stops, another one finishes, and the first is started again: it
    returns its own book, with its loans added to those of the other run."""
    def run(run_id, rows, **options):
        tables = small.with_frames(loan_staging=rows)
        return runs.ingest_loans(tables, store, RunContext(run_id=run_id), on_fault=runs.QUARANTINE, **options)

    def ids(df):
        return {r.loan_id for r in df.select("loan_id").collect()}

    odd = F.coalesce(F.crc32(F.col("loan_id").cast("binary")) % 2 == 1, F.lit(False))
    first, second = small["loan_staging"].filter(odd), small["loan_staging"].filter(~odd)
    with pytest.raises(runs.RunInterrupted):
        run(1, first, stop_after="findings")
    original, other = ids(small["loan"]), ids(run(2, second))
    book = ids(run(1, first))
    assert original < other < book
    assert book - other <= ids(first)
    assert ids(sinks.current_table(spark, store, "book")) == book  # committed last
    assert ids(sinks.current_table(spark, store, "book", 2)) == other


def test_stream_sees_properties_that_arrive_later(spark, small, tmp_path):
    staged = small["loan_staging"].join(small["property"], "loan_id", "left_semi").limit(1)
    loan_id = staged.first().loan_id
    rows = small["property"].filter(F.col("loan_id") == loan_id)
    names = ("comparable_sales", "borrower", "market_rate", "mapping_file")
    tables = LoanTables(spark, str(tmp_path), {name: small[name] for name in names})
    rows.limit(0).write.parquet(tables.path("property"))
    sink = str(tmp_path / "findings")
    validate = ingestion_stream.batch_validator(tables, sink, facts_max_age=0)
    staged = spark.createDataFrame(staged.collect(), staged.schema)
    validate(staged, 0)
    assert [r.rule_id for r in ingestion_stream.streamed_findings(spark, sink).collect()] == ["I01"]
    rows.write.mode("append").parquet(tables.path("property"))
    validate(staged, 1)
    assert ingestion_stream.streamed_findings(spark, sink).filter("rule_id = 'I01'").count() == 1


def test_stream_of_several_deliveries_resumes_without_loss(spark, small, store, tmp_path):
    """Staged rows delivered as three files, the last two after a restart,
    in reverse origination order (late rows first)."""
    staged = small["loan_staging"].orderBy(F.col("origination_date").desc_nulls_first(), "loan_id")
    parts = staged.randomSplit([1.0, 1.0, 1.0], seed=5)
    source = os.path.join(str(tmp_path), "incoming")
    sink, checkpoint = f"{store}/findings", f"{store}/checkpoint"
    parts[0].coalesce(1).write.parquet(os.path.join(source, "d1"))
    pattern = os.path.join(source, "*", "*.parquet")
    ingestion_stream.start_validation(spark, small, pattern, sink, checkpoint, files_per_batch=1).awaitTermination()
    first = ingestion_stream.streamed_findings(spark, sink).count()
    for i, part in enumerate(parts[1:], start=2):
        part.coalesce(1).write.parquet(os.path.join(source, f"d{i}"))
    ingestion_stream.start_validation(spark, small, pattern, sink, checkpoint, files_per_batch=1).awaitTermination()
    streamed = ingestion_stream.streamed_findings(spark, sink)
    batch = jobs.ingestion_findings(spark, data_dir("sf0.001"))
    assert 0 < first < streamed.count()
    assert _rows(streamed) == _rows(batch)


def test_replayed_micro_batch_is_not_doubled(spark, small, store):
    """A micro-batch written again under the same batch id (as after a failure
    before the stream's checkpoint committed it) replaces the first attempt."""
    lookups = ingestion_stream.static_lookups(small)
    staged = small["loan_staging"]
    sink = f"{store}/findings"
    pruned = ingestion_stream.batch_findings(staged, lookups)
    ingestion_stream.write_batch(pruned, sink, 0)
    ingestion_stream.write_batch(pruned, sink, 0)
    batch = jobs.ingestion_findings(spark, data_dir("sf0.001"))
    assert _rows(ingestion_stream.streamed_findings(spark, sink)) == _rows(batch)
