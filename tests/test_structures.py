"""Refinance chains against a brute-force walk, distributed numbering, input
reading with CSV, audits, quantiles, the propensity model and plan shape."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from builders import D, frame
from loanbook.functions.numbering import number_rows
from loanbook.operators import audits, chains, pools
from loanbook.plans import jobs
from loanbook.sources.readers import conform_schema, read_loan_inputs
from oracle import data_dir


def _walk(edges: dict, start: str):
    """Follow the links one at a time, stopping before a loan repeats."""
    seen = [start]
    cur = start
    while True:
        nxt = edges.get(cur, None)
        if cur not in edges or nxt is None:
            return cur, len(seen) - 1, False
        if nxt not in edges:
            return nxt, len(seen), False
        if nxt in seen:
            return None, len(seen) - 1, True
        seen.append(nxt)
        cur = nxt


@pytest.mark.parametrize("seed", [1, 2])
def test_chains_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    ids = [f"L{i:03d}" for i in range(120)]
    edges = {}
    for i, loan in enumerate(ids):
        r = rnd.random()
        if r < 0.3:
            edges[loan] = None
        elif r < 0.4:
            edges[loan] = f"X{i}"  # a target outside the book
        else:
            edges[loan] = rnd.choice(ids)  # may form chains, cycles and self loops
    book = frame(spark, "loan", [{"loan_id": k, "refinanced_loan_id": v} for k, v in edges.items()])
    got = {r.loan_id: (r.final_loan_id, r.hops, r.cycle) for r in chains.refinance_chain_resolution(book).collect()}
    want = {k: _walk(edges, k) for k in edges}
    assert got == want
    assert any(c for _, _, c in want.values()) and any(not c for _, _, c in want.values())


def test_numbering_is_gap_free_in_key_order(spark):
    rnd = random.Random(3)
    keys = [f"K{rnd.randrange(10**6):07d}" for _ in range(500)]
    keys = sorted(set(keys))
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "k string").repartition(7)
    out = sorted((r.row_number, r.k) for r in number_rows(df, ["k"]).collect())
    assert out == list(enumerate(keys, start=1))


def test_csv_round_trip_keeps_every_record(spark, tmp_path):
    staged = jobs.read_loan_inputs(spark, data_dir("sf0.001"))
    path = os.path.join(str(tmp_path), "staged_csv")
    # one unreadable value, made up for the test
    broken = staged.withColumn("loan_term", F.col("loan_term").cast("string")).withColumn(
        "loan_term", F.when(F.col("loan_id") == F.lit(staged.first().loan_id), F.lit("thirty")).otherwise(F.col("loan_term"))
    )
    broken.write.option("header", True).csv(path)
    found = Observation()
    back = read_loan_inputs(spark, path, "loan_staging", "csv", unreadable=found)
    assert len(back.collect()) == staged.count()
    # told in the pass that read them
    assert {name: n for name, n in found.get.items() if n} == {"rows": staged.count(), "loan_term": 1}
    assert back.schema == conform_schema(staged, "loan_staging").schema
    raw = spark.read.option("header", True).csv(path)
    bad = audits.audit_columns(raw, "loan_staging").filter("problem = 'bad_type'").collect()
    assert [(r.column_name, r.value) for r in bad if r.column_name == "loan_term"] == [("loan_term", "thirty")]


def test_conform_turns_empty_strings_into_null(spark):
    df = spark.createDataFrame([("L1", "", "7")], "loan_id string, loan_type string, loan_term string")
    row = conform_schema(df, "loan_staging").collect()[0]
    assert row.loan_type is None and row.loan_term == 7 and row.original_upb is None


def test_audit_columns_lengths_and_required(spark):
    costs = frame(spark, "foreclosure_costs", [{"cost_id": 1, "loan_id": None, "cost_type": "x" * 51}])
    got = {(r.column_name, r.problem) for r in audits.audit_columns(costs, "foreclosure_costs").collect()}
    assert got == {("loan_id", "null"), ("cost_type", "too_long")}


def test_quantiles_within_one_percent_of_rank(spark):
    loans = jobs._tables(spark, data_dir("sf0.01"))["loan"]
    approx = {r.reference_pool_id: r for r in pools.pool_ltv_quantiles_approx(loans).collect()}
    values = {}
    for r in loans.select("reference_pool_id", "ltv").filter("ltv IS NOT NULL").collect():
        values.setdefault(r.reference_pool_id, []).append(r.ltv)
    assert approx
    for pool, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[pool].n == n
        for q, got in ((0.25, approx[pool].p25), (0.5, approx[pool].p50), (0.75, approx[pool].p75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            exact = max(1, math.ceil(q * n))
            assert ranks and min(abs(rk - exact) for rk in ranks) <= max(1, 0.01 * n)


def test_propensity_scores_every_book_loan(spark):
    df = jobs.delinquency_propensity(spark, data_dir("sf0.01"))
    rows = df.collect()
    assert len(rows) == jobs._tables(spark, data_dir("sf0.01"))["loan"].count()
    assert all(0.0 <= r.propensity <= 1.0 for r in rows)
    assert 0.0 <= rows[0].holdout_auc <= 1.0
    # the rows flagged held out are the rows the AUC was measured on: a rank
    # AUC over them (ties counted half) gives the reported figure
    held = [(r.propensity, r.delinquent) for r in rows if r.held_out]
    assert held and all(d is not None for _, d in held)
    pos = [p for p, d in held if d == 1.0]
    neg = [p for p, d in held if d == 0.0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert abs(wins / (len(pos) * len(neg)) - rows[0].holdout_auc) < 1e-6


def test_plans_stay_in_the_jvm_without_cartesian_products(spark):
    for name in ("ingestion_findings", "eligibility_findings", "risk_report", "foreclosure_cost_over_cap"):
        plan = getattr(jobs, name)(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan, (name, node)
    scan = jobs.risk_report(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in scan, "scoring is a projection with no shuffle"
    assert "PushedFilters: [IsNotNull(loan_term), EqualTo(loan_term,360)]" in scan


def test_staged_duplicate_report_hand_built(spark):
    """Made-up staged rows: exact copies, a NULL against a value, a case
    variant, an id repeated many times, a NULL id and a booked id."""
    from builders import base_staged

    hot = [base_staged("H1", current_upb=D(f"{200000 + i}.00")) for i in range(40)]
    rows = [
        base_staged("A1"),
        base_staged("A1"),
        base_staged("N1", debt_to_income=None),
        base_staged("N1"),
        base_staged("C1", loan_type="fixed"),
        base_staged("C1", loan_type="Fixed", interest_rate=D("6.5")),
        base_staged("S1"),
        base_staged(None),
        base_staged(None),
        *hot,
        *hot[:5],
    ]
    staged = frame(spark, "loan_staging", rows)
    book = frame(spark, "loan", [{"loan_id": "N1"}, {"loan_id": "S1"}])
    got = {r.loan_id: (r.staged_rows, r.distinct_rows, r.differing_columns, r.already_booked)
           for r in audits.staged_duplicate_report(staged, book).collect()}
    assert got == {
        "A1": (2, 1, [], False),
        "N1": (2, 2, ["debt_to_income"], True),
        # 6.500 and 6.5 are the same decimal; only the type's spelling differs
        "C1": (2, 2, ["loan_type"], False),
        "H1": (45, 40, ["current_upb"], False),
    }


def test_staged_duplicate_report_counts_every_repeat(spark):
    """Against a brute force over the collected staged rows of the smallest tables."""
    from collections import Counter

    t = jobs._tables(spark, data_dir("sf0.001"))
    staged = t["loan_staging"].collect()
    per_id = Counter(r.loan_id for r in staged if r.loan_id is not None)
    got = {r.loan_id: r.staged_rows for r in jobs.staged_duplicate_report(spark, data_dir("sf0.001")).collect()}
    assert got == {k: n for k, n in per_id.items() if n > 1}
    assert got


def _depth(line: str) -> int:
    return next(i for i, ch in enumerate(line) if ch.isalnum())


def _raw_shuffles_of(plan: str, key: str, table: str) -> list[str]:
    """Exchanges on ``key`` below which a scan of ``table`` is reached with no
    aggregate in between (raw rows shuffled on that key)."""
    lines = [ln for ln in plan.splitlines() if ln.strip()]
    bad = []
    for i, line in enumerate(lines):
        if f"Exchange hashpartitioning({key}" not in line:
            continue
        d = _depth(line)
        end = next((j for j in range(i + 1, len(lines)) if _depth(lines[j]) <= d), len(lines))
        for leaf in range(i + 1, end):
            if "Scan parquet" not in lines[leaf] or f"/{table}.parquet" not in lines[leaf]:
                continue
            # walk up from the scan to the exchange, looking for an aggregate
            node, aggregated = leaf, False
            while node > i:
                parent = max(j for j in range(i, node) if _depth(lines[j]) < _depth(lines[node]))
                aggregated = aggregated or "HashAggregate" in lines[parent] and parent != i
                node = parent
            if not aggregated:
                bad.append(line.strip())
    return bad


def test_comparables_are_aggregated_before_any_shuffle_on_property(spark):
    """One property may hold a large share of the comparable sales: raw
    comparable rows never meet a shuffle on property_id."""
    from loanbook.operators import ingestion

    t = jobs._tables(spark, data_dir("sf0.01"))
    enriched = ingestion.enrich(
        t["loan_staging"], t["property"], t["comparable_sales"], t["borrower"], t["market_rate"],
        t["mapping_file"],
    )
    plan = enriched._jdf.queryExecution().executedPlan().toString()
    assert "comparable_sales.parquet" in plan
    assert _raw_shuffles_of(plan, "property_id", "comparable_sales") == []


def test_missing_property_reads_two_tables(spark):
    plan = jobs.missing_property(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "property.parquet" in plan and "loan_staging.parquet" in plan
    assert "comparable_sales.parquet" not in plan and "borrower.parquet" not in plan
