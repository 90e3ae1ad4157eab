"""Batch jobs: each reads the loan-book tables of one folder and returns a DataFrame.

Every job has the signature ``job(spark, tables_dir)`` and uses the default
policy and run context (run id 1, clock 2025-01-01 00:00, user ``etl``), so
reruns give identical rows.  Jobs that write (ingestion, the portfolio run and
the stores) work under a fresh folder beneath ``spark.checkpoint.dir``.

Ingestion jobs run in quarantine mode: the staged tables hold repeated and
already-booked ids, which in abort mode would stop every load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import (
    audits,
    chains,
    eligibility,
    foreclosure,
    histories,
    ingestion,
    market,
    modifications,
    pools,
    price_index,
    propensity,
    refinance,
    reports,
    risk,
    schedules,
    servicing,
    stamping,
    valuation,
)
from loanbook.plans import deliveries, runs
from loanbook.plans.ingest import IngestionBatch
from loanbook.policy import DEFAULT_CONTEXT, DEFAULT_POLICY
from loanbook.schemas import LOAN_REFERENCES
from loanbook.sources import sinks
from loanbook.sources.readers import conform_schema as conform, read_loan_inputs as read_inputs
from loanbook.sources.readers import valuation_method_codes as codes
from loanbook.sources.storage import ensure_checkpoint_dir, new_store
from loanbook.sources.tables import LoanTables
from loanbook.streaming import deliveries as delivery_stream, ingestion_stream, stale_delinquencies

CTX = DEFAULT_CONTEXT
POLICY = DEFAULT_POLICY
AS_OF = CTX.as_of
LISTING = runs.ListingWindow()


def _tables(spark: SparkSession, tables_dir: str) -> LoanTables:
    return LoanTables(spark, tables_dir)


def _as_stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table with the types of its file, which may not be the declared ones."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _batch(spark: SparkSession, tables_dir: str) -> IngestionBatch:
    return IngestionBatch(_tables(spark, tables_dir), policy=POLICY, ctx=CTX)


# --- valuation -------------------------------------------------------------


def appraised_value(spark, tables_dir):
    return valuation.appraised_value(_tables(spark, tables_dir)["comparable_sales"])


def adjusted_value(spark, tables_dir):
    return valuation.adjusted_value(_tables(spark, tables_dir)["comparable_sales"], POLICY)


def loan_to_value(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return valuation.loan_to_value(t["loan_staging"], t["property"], t["comparable_sales"], POLICY)


def collateral_valuation(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return valuation.collateral_valuation(t["loan_staging"], t["property"], t["comparable_sales"], POLICY)


def stated_value_ltv(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return valuation.stated_value_ltv(t["loan"], t["property"], POLICY)


def debt_to_income(spark, tables_dir):
    return valuation.debt_to_income(_tables(spark, tables_dir)["borrower"])


def latest_market_rate(spark, tables_dir):
    return valuation.latest_market_rate(_tables(spark, tables_dir)["market_rate"])


# --- ingestion -------------------------------------------------------------


def ingestion_findings(spark, tables_dir):
    return _batch(spark, tables_dir).findings()


def _rule_job(rule_id: str):
    def job(spark, tables_dir):
        return _batch(spark, tables_dir).findings([rule_id])

    job.__name__ = rule_id
    job.__doc__ = f"Findings of ingestion rule {rule_id} alone."
    return job


def missing_property(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return ingestion.missing_property(t["loan_staging"], t["property"], AS_OF)


missing_appraised_value = _rule_job("I02")
ltv_over_limit = _rule_job("I03")
missing_borrower = _rule_job("I04")
invalid_income = _rule_job("I05")
dti_mismatch = _rule_job("I06")
dti_cap_high_score = _rule_job("I07")
dti_cap_medium_score = _rule_job("I08")
dti_cap_low_score = _rule_job("I09")
dti_cap_lowest_score = _rule_job("I10")
missing_market_rate = _rule_job("I11")
rate_over_spread = _rule_job("I12")
fixed_rate_band = _rule_job("I13")
arm_rate_band = _rule_job("I14")
term_out_of_range = _rule_job("I15")
credit_score_range = _rule_job("I16")
co_borrower_score_range = _rule_job("I17")
payment_before_origination = _rule_job("I18")
cltv_below_ltv = _rule_job("I19")
first_time_buyer_purpose = _rule_job("I20")
unmapped_refinance = _rule_job("I21")


def classify_loans(spark, tables_dir):
    return _batch(spark, tables_dir).classification()


def ingestion_faults(spark, tables_dir):
    return _batch(spark, tables_dir).faults()


def accepted_loans(spark, tables_dir):
    return _batch(spark, tables_dir).accepted()


def open_foreclosures(spark, tables_dir):
    return _batch(spark, tables_dir).accepted().select(
        "loan_id", "loan_type", "foreclosure_status", "foreclosure_start_date"
    )


def seed_foreclosure_costs(spark, tables_dir):
    return _batch(spark, tables_dir).seeded_costs().select(
        "cost_id", "loan_id", "cost_type", "cost_amount", "cost_date", "cost_status", "created_by", "created_date"
    )


def stamp_audit_columns(spark, tables_dir):
    batch = _batch(spark, tables_dir)
    new = ingestion.new_foreclosure_costs(batch.accepted(), CTX, POLICY)
    stamped = stamping.stamp_audit_columns(
        new, batch.tables["foreclosure_costs"], "cost_id", ["loan_id", "cost_type"], CTX
    )
    return stamped.select("cost_id", "loan_id", "cost_type", "created_by", "created_date")


def link_refinances(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return ingestion.link_refinances(t["loan"], t["mapping_file"]).select(
        "loan_id", "refinanced_loan_id", "relinked"
    )


def ingestion_summary(spark, tables_dir):
    return _batch(spark, tables_dir).summary()


def read_loan_inputs(spark, tables_dir):
    return read_inputs(spark, f"{tables_dir.rstrip('/')}/loan_staging.parquet", "loan_staging", "parquet")


def conform_schema(spark, tables_dir):
    return conform(_as_stored(spark, tables_dir, "loan_staging"), "loan_staging")


def ingest_loans(spark, tables_dir):
    root = new_store(spark, "ingest")
    return runs.ingest_loans(_tables(spark, tables_dir), root, CTX, POLICY, on_fault=runs.QUARANTINE)


def ingest_restart_after_stop(spark, tables_dir):
    """An ingestion stopped after writing its findings, then started again."""
    root = new_store(spark, "restart")
    t = _tables(spark, tables_dir)
    try:
        runs.ingest_loans(t, root, CTX, POLICY, on_fault=runs.QUARANTINE, stop_after="findings")
    except runs.RunInterrupted:
        pass
    return runs.finish_ingestion(t, root, CTX, policy=POLICY, on_fault=runs.QUARANTINE)


def streaming_ingestion_findings(spark, tables_dir):
    root = new_store(spark, "stream")
    t = _tables(spark, tables_dir)
    # The staged table's files, matched by a pattern so that further files
    # delivered next to it are picked up by the same stream.
    source = f"{tables_dir.rstrip('/')}/loan_staging*.parquet"
    query = ingestion_stream.start_validation(
        spark, t, source, f"{root}/findings", f"{root}/checkpoint", CTX, POLICY
    )
    query.awaitTermination()
    return ingestion_stream.streamed_findings(spark, f"{root}/findings")


def write_findings(spark, tables_dir):
    root = new_store(spark, "findings")
    return sinks.write_findings(_batch(spark, tables_dir).findings(), root, CTX.run_id, AS_OF)


def run_log(spark, tables_dir):
    root = new_store(spark, "runlog")
    runs.ingest_loans(_tables(spark, tables_dir), root, CTX, POLICY, on_fault=runs.QUARANTINE)
    return sinks.run_log(spark, root)


def publish_tables(spark, tables_dir):
    """Publish a run's book and costs; report each snapshot's row count."""
    root = new_store(spark, "publish")
    t = _tables(spark, tables_dir)
    runs.ingest_loans(t, root, CTX, POLICY, on_fault=runs.QUARANTINE)
    parts = []
    for name in ("book", "costs"):
        snap = sinks.current_table(spark, root, name)
        parts.append(
            snap.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit(CTX.run_id).cast("long").alias("run_id"), "rows"
            )
        )
    return parts[0].unionByName(parts[1])


# --- checks on the book ----------------------------------------------------


def _gse(spark, tables_dir, scope_only=True):
    t = _tables(spark, tables_dir)
    return refinance.gse_checks(t["loan"], t["refinance_documents"], POLICY, scope_only=scope_only)


def gse_income_unverified(spark, tables_dir):
    return refinance.gse_findings(_gse(spark, tables_dir), AS_OF, ["G01"])


def gse_low_credit_score(spark, tables_dir):
    return refinance.gse_findings(_gse(spark, tables_dir), AS_OF, ["G02"])


def gse_missing_documents(spark, tables_dir):
    return refinance.gse_findings(_gse(spark, tables_dir), AS_OF, ["G03"])


def gse_refinance_findings(spark, tables_dir):
    return refinance.gse_findings(_gse(spark, tables_dir), AS_OF)


def gse_mark_eligible(spark, tables_dir):
    return refinance.gse_mark_eligible(_gse(spark, tables_dir, scope_only=False), POLICY).select(
        "loan_id", "eligibility_status"
    )


def foreclosure_cost_totals(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return foreclosure.foreclosure_cost_totals(t["loan"], t["foreclosure_costs"])


def foreclosure_cost_over_cap(spark, tables_dir):
    return foreclosure.foreclosure_cost_over_cap(foreclosure_cost_totals(spark, tables_dir), AS_OF, POLICY)


def foreclosure_cost_type_missing(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return foreclosure.foreclosure_cost_type_missing(t["loan"], t["foreclosure_costs"], AS_OF, POLICY)


def completed_with_unpaid_costs(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return foreclosure.completed_with_unpaid_costs(t["loan"], t["foreclosure_costs"], AS_OF)


def completed_without_costs(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return foreclosure.completed_without_costs(t["loan"], t["foreclosure_costs"], AS_OF)


def required_pending_cost_missing(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return foreclosure.required_pending_cost_missing(t["loan"], t["foreclosure_costs"], AS_OF, POLICY)


def valuation_method_codes(spark, tables_dir):
    return codes(spark, _tables(spark, tables_dir).get("valuation_method_lookup"))


def invalid_valuation_method(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return foreclosure.invalid_valuation_method(t["loan"], codes(spark, t.get("valuation_method_lookup")), AS_OF)


def _candidates(spark, tables_dir, policy=POLICY):
    t = _tables(spark, tables_dir)
    return eligibility.candidate_rows(t["loan"], t["loan_modification"], t["loan_status"], t["property"], policy)


def eligibility_candidates(spark, tables_dir):
    return _candidates(spark, tables_dir).select(
        "loan_id", "status_id", "modification_id", "property_id", "property_value"
    )


def _elig_rule_job(rule_id: str, policy=POLICY):
    def job(spark, tables_dir):
        return eligibility.eligibility_findings(_candidates(spark, tables_dir, policy), AS_OF, policy, [rule_id])

    job.__name__ = rule_id
    job.__doc__ = f"Findings of eligibility rule {rule_id} alone."
    return job


ineligible_ltv = _elig_rule_job("E02")
ineligible_missing_value = _elig_rule_job("E03")
ineligible_balloon = _elig_rule_job("E05")
ineligible_interest_only = _elig_rule_job("E06")
ineligible_government_insured = _elig_rule_job("E07")
ineligible_prepayment_penalty = _elig_rule_job("E08")


def ineligible_arm(spark, tables_dir):
    """The ARM rule with candidate types widened to fixed and adjustable-rate
    loans, the only setting in which it can fire."""
    from dataclasses import replace

    widened = replace(POLICY, eligibility_loan_types=("Fixed", "ARM"))
    return eligibility.eligibility_findings(_candidates(spark, tables_dir, widened), AS_OF, widened, ["E04"])


def eligibility_findings(spark, tables_dir):
    return eligibility.eligibility_findings(_candidates(spark, tables_dir), AS_OF, POLICY)


def eligibility_summary(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return eligibility.eligibility_summary(t["loan"], t["loan_modification"], t["loan_status"], t["property"], POLICY)


# --- risk and listings -----------------------------------------------------


def select_loans(spark, tables_dir):
    return risk.select_loans(_tables(spark, tables_dir)["loan"], POLICY.scoring_term)


def risk_score(spark, tables_dir):
    return risk.risk_score(_tables(spark, tables_dir)["loan"])


def apply_risk_scores(spark, tables_dir):
    return risk.apply_risk_scores(_tables(spark, tables_dir)["loan"], POLICY.scoring_term).select(
        "loan_id", "risk_score", "selected"
    )


def risk_report(spark, tables_dir):
    return risk.risk_report(_tables(spark, tables_dir)["loan"], POLICY.scoring_term)


def loans_by_date_range(spark, tables_dir):
    w = LISTING
    return reports.loans_by_date_range(
        _tables(spark, tables_dir)["loan"], w.start, w.end, w.foreclosure_status, w.foreclosure_start
    )


def loan_listing(spark, tables_dir):
    ensure_checkpoint_dir(spark)
    return reports.loan_listing(loans_by_date_range(spark, tables_dir))


def loans_by_term(spark, tables_dir):
    return reports.loans_by_term(_tables(spark, tables_dir)["loan"], POLICY.scoring_term)


# --- portfolio -------------------------------------------------------------


def portfolio_workflow(spark, tables_dir):
    root = new_store(spark, "portfolio")
    return runs.portfolio_workflow(_tables(spark, tables_dir), root, CTX, POLICY, on_fault=runs.QUARANTINE)


def workflow_summary(spark, tables_dir):
    return runs.portfolio_outputs(_tables(spark, tables_dir), CTX, POLICY, on_fault=runs.QUARANTINE)[
        "stage_summary"
    ]


def findings_rule_summary(spark, tables_dir):
    findings = runs.portfolio_outputs(_tables(spark, tables_dir), CTX, POLICY, on_fault=runs.QUARANTINE)[
        "findings"
    ]
    return findings.groupBy("rule_id", "error_severity").agg(
        F.count(F.lit(1)).alias("findings"), F.count_distinct("loan_id").alias("loans")
    )


# --- audits ----------------------------------------------------------------

AUDITED_KEYS = (
    "loan_deliveries",
    "loan",
    "property",
    "borrower",
    "comparable_sales",
    "market_rate",
    "mapping_file",
    "foreclosure_costs",
    "refinance_documents",
    "loan_status",
    "loan_modification",
    "valuation_method_lookup",
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_primary_keys(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return _union([audits.audit_primary_keys(t[name], name) for name in AUDITED_KEYS])


def audit_foreign_keys(spark, tables_dir):
    t = _tables(spark, tables_dir)
    refs = {name: t[name] for name in sorted({table for table, _ in LOAN_REFERENCES})}
    return audits.audit_foreign_keys(refs, t["loan"], t["loan_staging"])


def audit_domains(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return _union([audits.audit_domains(t[n], n) for n in ("loan_status", "foreclosure_costs", "refinance_documents")])


def audit_columns(spark, tables_dir):
    names = ("loan_staging", "loan", "property", "foreclosure_costs", "refinance_documents", "loan_status")
    return _union([audits.audit_columns(_as_stored(spark, tables_dir, n), n) for n in names])


def staged_duplicate_report(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return audits.staged_duplicate_report(t["loan_staging"], t["loan"])


# --- deliveries -------------------------------------------------------------


def load_successive_deliveries(spark, tables_dir):
    """The book after all deliveries were loaded in turn, and the run that loaded each loan."""
    book = deliveries.load_deliveries(_tables(spark, tables_dir), new_store(spark, "deliveries"), CTX, POLICY)
    return book.select("loan_id", "batch_id", "interest_rate", "ltv", "foreclosure_status", "refinanced_loan_id")


def valuation_run_history(spark, tables_dir):
    """What each delivery's validation found, and what it changed for loans seen before."""
    return deliveries.delivery_history(_tables(spark, tables_dir), new_store(spark, "history"), CTX, POLICY)


def streaming_latest_delivery(spark, tables_dir):
    """The newest version of every delivered loan, from a stream that stops once and resumes."""
    root = new_store(spark, "latest")
    source = f"{tables_dir.rstrip('/')}/loan_deliveries*.parquet"
    for _ in range(2):
        delivery_stream.start_deliveries(spark, source, f"{root}/versions", f"{root}/checkpoint").awaitTermination()
    return delivery_stream.latest_deliveries(spark, f"{root}/versions")


def loan_version_history(spark, tables_dir):
    """Every version of each delivered loan, with the time it held and what it changed."""
    return deliveries.version_history(_tables(spark, tables_dir), new_store(spark, "versions"))


# --- servicing and market ----------------------------------------------------


def loan_servicing_position(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return servicing.loan_servicing_position(
        t["loan"], t["loan_modification"], t["loan_status"], t["foreclosure_costs"], t["refinance_documents"]
    )


def monthly_portfolio_status(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return servicing.monthly_portfolio_status(t["loan"], t["loan_status"])


def origination_rate_spread(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return market.origination_rate_spread(t["loan"], t["market_rate"], POLICY)


def collateral_stress_test(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return market.collateral_stress_test(t["loan"], t["property"], t["comparable_sales"], policy=POLICY)


def estimate_missing_appraisals(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return market.estimated_values(t["property"], t["comparable_sales"], t["loan"], t["loan_staging"])


def appraisal_estimate_error(spark, tables_dir):
    """Error of the estimated values on properties that were held out from learning."""
    return market.estimate_errors(estimate_missing_appraisals(spark, tables_dir))


def comparable_price_index(spark, tables_dir):
    return price_index.comparable_price_index(_tables(spark, tables_dir)["comparable_sales"])


def scheduled_balance_gap(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return schedules.scheduled_balance_gap(t["loan"], t["loan_modification"])


def pool_cash_flows(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return schedules.pool_cash_flows(t["loan"], t["loan_modification"], t["loan_status"])


def loans_without_cash_flow(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return schedules.loans_without_cash_flow(t["loan"], t["loan_modification"], t["loan_status"])


# --- status histories --------------------------------------------------------


def status_forecast(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return histories.status_forecast(t["loan"], t["loan_status"])


def active_loans_any_period(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return histories.active_loans_by_year(t["loan"], t["loan_status"])


def time_to_delinquency(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return histories.time_to_delinquency(t["loan"], t["loan_status"])


def modification_effect(spark, tables_dir):
    """Modified loans beside the most similar unmodified ones."""
    t = _tables(spark, tables_dir)
    return modifications.modification_effect(t["loan"], t["loan_modification"], t["loan_status"])


def modification_effect_rates(spark, tables_dir):
    """Share of delinquent loans among modified loans and among their matches."""
    return modifications.delinquency_rates(modification_effect(spark, tables_dir))


def status_patterns(spark, tables_dir):
    """Delinquencies that were cured."""
    return histories.status_patterns(_tables(spark, tables_dir)["loan_status"])


def streaming_stale_delinquencies(spark, tables_dir):
    """Loans delinquent for 60, 180 or 365 days without a newer status, from a stream of statuses."""
    root = new_store(spark, "stale")
    source = f"{tables_dir.rstrip('/')}/loan_status*.parquet"
    stale_delinquencies.start_alerts(spark, source, root, f"{root}/checkpoint", files_per_batch=4).awaitTermination()
    return stale_delinquencies.current_alerts(spark, root)


# --- pools, chains, propensity ---------------------------------------------


def reference_pool_totals(spark, tables_dir):
    return pools.reference_pool_totals(_tables(spark, tables_dir)["loan"])


def pool_ltv_quantiles_approx(spark, tables_dir):
    return pools.pool_ltv_quantiles_approx(_tables(spark, tables_dir)["loan"])


def refinance_chain_resolution(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return chains.refinance_chain_resolution(ingestion.link_refinances(t["loan"], t["mapping_file"]))


def delinquency_propensity(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return propensity.delinquency_propensity(t["loan"], t["loan_status"], t["borrower"])
