"""Stores of runs without findings, repeated runs, new ids, and
values that don't fit their column."""

from __future__ import annotations

from builders import frame, tables
from loanbook.operators.audits import audit_columns
from loanbook.operators.stamping import next_ids
from loanbook.plans import jobs, runs
from loanbook.sources import sinks
from loanbook.sources.readers import conform_schema


def book(*ids):
    return [{"loan_id": i} for i in ids]


def ids(df):
    return sorted(r.loan_id for r in df.collect())


def test_batch_without_findings_and_corrected_rerun(spark, store):
    assert ids(runs.ingest_loans(tables(spark, loan=book("A")), store)) == ["A"]
    assert sinks.read_findings(spark, store, 1).count() == 0
    assert ids(runs.ingest_loans(tables(spark, loan=book("A", "B")), store)) == ["A", "B"]


def test_new_ids_avoid_those_given(spark):
    new = spark.createDataFrame([(11, "a"), (None, "b"), (None, "c")], "cost_id long, loan_id string")
    current = spark.createDataFrame([(10, "z")], "cost_id long, loan_id string")
    assert sorted(r.cost_id for r in next_ids(new, current, "cost_id", ["loan_id"]).collect()) == [11, 12, 13]


def test_values_that_do_not_fit_are_null_and_reported(spark, tmp_path):
    raw = spark.createDataFrame(
        [("A", "thirty", 4.55555), ("B", " 30 ", 4.5), ("C", "30.7", None), ("D", "", 4.555)], "loan_id string, loan_term string, interest_rate double"
    )
    fitted = {r.loan_id: (r.loan_term, r.interest_rate and float(r.interest_rate)) for r in conform_schema(raw, "loan_staging").collect()}
    assert fitted == {"A": (None, None), "B": (30, 4.5), "C": (None, None), "D": (None, 4.555)}
    bad = sorted((r.column_name, r.value) for r in audit_columns(raw, "loan_staging").collect() if r.problem == "bad_type")
    assert bad == [("interest_rate", "4.55555"), ("loan_term", "30.7"), ("loan_term", "thirty")]
    raw.write.parquet(f"{tmp_path}/loan_staging.parquet")
    for name in ("loan", "property", "foreclosure_costs", "refinance_documents", "loan_status"):
        frame(spark, name, []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert {r.loan_term for r in jobs.conform_schema(spark, str(tmp_path)).collect()} == {None, 30}
    assert jobs.audit_columns(spark, str(tmp_path)).filter("problem = 'bad_type'").count() == 3
