"""Validation and loading of staged loans.

Every staged row is enriched once: each child table is first reduced to one
row per loan id (a row count plus the values the rules need), so the joins to
the staged rows never fan out, whatever the number of child rows per loan.
The 21 rules and their gates are then columns of that one frame:

* ``has_property``: the loan has a property row (else I01);
* ``collateral_ok``: none of I01-I03 fired;
* ``borrower_ok``: collateral_ok and a borrower row exists (else I04);
* ``income_ok``: borrower_ok and income > 0 (else I05);
* ``rate_ok``: borrower_ok and none of I05-I11 fired.

A rule is evaluated only behind an open gate, and all rules behind an open
gate are evaluated.  Rows that would abort a database batch (two property or
borrower rows, a zero valuation, a DTI that overflows, an accepted id that is
repeated or already booked) are *faults*: they yield no findings and are not
loaded.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.decimals import dec, observed, round_into
from loanbook.functions.findings import Check, Rule, emit_findings, fired
from loanbook.functions.text import percent_field, ts_literal
from loanbook.operators.valuation import (
    DTI_TYPE,
    comparable_stats,
    dti_value,
    latest_market_rate,
    ltv_above,
    ltv_exceeds,
    ltv_ratio,
)
from loanbook.policy import DEFAULT_CONTEXT, DEFAULT_POLICY, Policy, RunContext
from loanbook.schemas import LOAN_NAMES, STAGED_NAMES, schema
from loanbook.sources.readers import conform_schema

_DV = "Data Validation"

# Fixed texts of the ingestion rules, in evaluation order.
RULES: dict[str, Rule] = {
    r.rule_id: r
    for r in [
        Rule("I01", _DV, "Critical", "Property Data", "Property data must exist for each loan", "Property data missing"),
        Rule(
            "I02",
            _DV,
            "Critical",
            "Appraised Value",
            "Appraised Value is required to calculate LTV",
            "Appraised Value is missing or invalid.",
        ),
        Rule("I03", _DV, "Major", "LTV", "LTV must be <= 97%", "Loan has LTV of {ltv}%, which exceeds the maximum allowed."),
        Rule("I04", _DV, "Critical", "Borrower Data", "Borrower data must exist for each loan", "Borrower data missing"),
        Rule(
            "I05",
            _DV,
            "Critical",
            "Monthly_Income",
            "Monthly Income must be provided and greater than 0",
            "Missing or invalid Monthly Income",
        ),
        Rule(
            "I06",
            _DV,
            "Major",
            "Debt_to_Income",
            "Calculated DTI must match provided DTI within 1%",
            "Mismatch between calculated and provided DTI",
        ),
        Rule(
            "I07",
            _DV,
            "Major",
            "Debt_to_Income",
            "DTI must be <= 45% for credit score >= 720",
            "DTI exceeds allowed limit for high credit score",
        ),
        Rule(
            "I08",
            _DV,
            "Major",
            "Debt_to_Income",
            "DTI must be <= 40% for credit score between 680 and 719",
            "DTI exceeds allowed limit for medium credit score",
        ),
        Rule(
            "I09",
            _DV,
            "Major",
            "Debt_to_Income",
            "DTI must be <= 35% for credit score between 640 and 679",
            "DTI exceeds allowed limit for low credit score",
        ),
        Rule(
            "I10",
            _DV,
            "Major",
            "Debt_to_Income",
            "DTI must be <= 30% for credit score < 640",
            "DTI exceeds allowed limit for very low credit score",
        ),
        Rule(
            "I11",
            _DV,
            "Critical",
            "Market_Rate",
            "Market rate data must be available for interest rate validation",
            "Missing market rate data",
        ),
        Rule(
            "I12",
            _DV,
            "Major",
            "Interest_Rate",
            "Interest Rate must not exceed market rate plus permissible spread",
            "Interest Rate exceeds maximum allowed limit",
        ),
        Rule(
            "I13",
            _DV,
            "Major",
            "Interest_Rate",
            "Fixed loans must have Interest Rate between 2% and 10%",
            "Invalid Interest Rate for Fixed Loan",
        ),
        Rule(
            "I14",
            _DV,
            "Major",
            "Interest_Rate",
            "ARM loans must have Interest Rate between 1.5% and 8%",
            "Invalid Interest Rate for ARM Loan",
        ),
        Rule("I15", _DV, "Major", "Loan_Term", "Loan Term must be between 10 and 30 years", "Invalid Loan Term"),
        Rule(
            "I16",
            _DV,
            "Major",
            "Borrower_Credit_Score",
            "Credit Score must be between 300 and 850",
            "Invalid Borrower Credit Score",
        ),
        Rule(
            "I17",
            _DV,
            "Major",
            "Co_Borrower_Credit_Score",
            "Credit Score must be between 300 and 850",
            "Invalid Co-Borrower Credit Score",
        ),
        Rule(
            "I18",
            _DV,
            "Major",
            "First_Payment_Date",
            "First Payment Date cannot be earlier than Origination Date",
            "Invalid Payment Date",
        ),
        Rule("I19", _DV, "Major", "CLTV", "CLTV must be >= LTV", "Invalid CLTV"),
        Rule("I20", _DV, "Major", "Loan_Purpose", "First Time Homebuyer loans must be Purchase", "Mismatch in Loan Purpose"),
        Rule(
            "I21",
            _DV,
            "Major",
            "Loan_ID",
            "Refinance loans must have mapping in Mapping_File",
            "Missing mapping for Refinance Loan",
        ),
    ]
}
RULE_IDS = tuple(RULES)

# Ingestion fault kinds, in the order they are reported.
FAULT_KINDS = ("multiple_property", "zero_value", "multiple_borrower", "overflow", "duplicate_id", "existing_id")

_FLAG = {rid: f"fires_{rid}" for rid in RULE_IDS}

# The staged columns that findings read.
FINDING_INPUTS = ("loan_id", "interest_rate", "loan_term", "borrower_credit_score", "co_borrower_credit_score", "cltv")


def reference_lookups(
    property_: DataFrame,
    comparables: DataFrame,
    borrower: DataFrame,
    rates: DataFrame,
    mapping: DataFrame,
) -> dict[str, DataFrame]:
    """The per-loan and per-(type, term) facts the rules read, one row per key.

    ``props`` and ``borrowers`` are keyed by loan id, ``market`` by loan type
    and term, ``mapped`` by the mapped original loan id.

    Each child table is aggregated before it meets another one, so a heavily
    repeated key is combined map-side: raw comparable rows are never shuffled
    on ``property_id``, where one property may hold a large share of them.
    """
    # Per loan: number of property rows and the comparable statistics of its
    # property (meaningful only when there is exactly one).  Only numeric
    # buffers, so both aggregates run as hash aggregates with map-side
    # combining.
    comps = comparable_stats(comparables)
    props = (
        property_.filter(F.col("loan_id").isNotNull())
        .select("loan_id", "property_id")
        .join(comps, "property_id", "left")
        .groupBy("loan_id")
        .agg(
            F.count(F.lit(1)).alias("prop_rows"),
            F.sum("comp_sum").cast("decimal(24,2)").alias("comp_sum"),
            F.sum("comp_n").alias("comp_n"),
            F.min(F.coalesce(F.col("comp_complete").cast("int"), F.lit(0))).alias("_complete"),
        )
        .withColumn("comp_complete", F.col("_complete") == 1)
        .drop("_complete")
    )
    borrowers = (
        borrower.filter(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            F.count(F.lit(1)).alias("borrower_rows"),
            F.sum("monthly_income").alias("_income"),
            F.sum("monthly_debt").alias("_debt"),
        )
        .select(
            "loan_id",
            "borrower_rows",
            F.when(F.col("borrower_rows") == 1, F.col("_income")).try_cast("decimal(12,2)").alias("monthly_income"),
            F.when(F.col("borrower_rows") == 1, F.col("_debt")).try_cast("decimal(12,2)").alias("monthly_debt"),
        )
    )
    market = latest_market_rate(rates).select(
        F.col("rate_type").alias("_rt"),
        F.col("rate_term").alias("_rterm"),
        F.col("current_rate").alias("market_rate"),
        F.col("effective_date").alias("market_date"),
    )
    mapped = (
        mapping.filter(F.col("original_loan_id").isNotNull())
        .groupBy(F.col("original_loan_id").alias("_mapped_id"))
        .agg(F.lit(True).alias("has_mapping"))
    )

    return {"props": props, "borrowers": borrowers, "market": market, "mapped": mapped}


def enrich(
    staged: DataFrame,
    property_: DataFrame,
    comparables: DataFrame,
    borrower: DataFrame,
    rates: DataFrame,
    mapping: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Staged rows with valuation, DTI, market rate, gates, rule flags and
    row-level fault flags.  One output row per staged row."""
    return enrich_with(staged, reference_lookups(property_, comparables, borrower, rates, mapping), policy)


def enrich_with(staged: DataFrame, lookups: dict[str, DataFrame], policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """:func:`enrich` against lookups computed once (for example for a stream)."""
    props, borrowers, market, mapped = (lookups[k] for k in ("props", "borrowers", "market", "mapped"))
    df = (
        staged.join(props, "loan_id", "left")
        .join(borrowers, "loan_id", "left")
        .join(
            market,
            (F.col("loan_type") == F.col("_rt")) & (F.col("loan_term") == F.col("_rterm")),
            "left",
        )
        .join(mapped, F.col("loan_id") == F.col("_mapped_id"), "left")
    )

    mca = policy.market_adjustment
    c = F.col
    score = c("borrower_credit_score")
    (top, c1), (mid, c2), (low, c3), (_, c4) = policy.dti_caps
    f_lo, f_hi = policy.fixed_rate_band
    a_lo, a_hi = policy.arm_rate_band
    t_lo, t_hi = policy.term_band
    s_lo, s_hi = policy.credit_score_band
    prop_rows = F.coalesce(c("prop_rows"), F.lit(0))
    b_rows = F.coalesce(c("borrower_rows"), F.lit(0))
    # Each layer refers to the previous one by column name, so the optimizer
    # keeps shared gate expressions as single columns instead of inlining
    # them into every rule that depends on them.
    df = df.withColumns(
        {
            "_prop_rows": prop_rows,
            "_b_rows": b_rows,
            "_av_known": (prop_rows == 1) & fired(c("comp_complete")),
            "_income_positive": fired(c("monthly_income") > 0),
            "_dti_raw": dti_value(c("monthly_debt"), c("monthly_income")),
            "_band": F.when(score >= top, F.lit(1))
            .when(score.between(mid, top - 1), F.lit(2))
            .when(score.between(low, mid - 1), F.lit(3))
            .otherwise(F.lit(4)),
        }
    )
    df = df.withColumns(
        {
            "_zero_value": c("_av_known") & fired(c("comp_sum") == 0),
            "fires_I01": c("_prop_rows") == 0,
            "fires_I02": (c("_prop_rows") == 1) & ~c("_av_known"),
            "_ltv_over": fired(ltv_exceeds(c("original_upb"), c("comp_sum"), c("comp_n"), policy.max_ltv, mca)),
            "_cltv_under": fired(ltv_above(c("original_upb"), c("comp_sum"), c("comp_n"), c("cltv"), mca)),
            "dti": round_into(c("_dti_raw"), DTI_TYPE),
        }
    )
    df = df.withColumn("fires_I03", c("_av_known") & ~c("_zero_value") & c("_ltv_over"))
    df = df.withColumn(
        "_collateral_ok", (c("_prop_rows") == 1) & ~c("fires_I02") & ~c("fires_I03") & ~c("_zero_value")
    )
    col_ok = c("_collateral_ok")
    borrower_ok = col_ok & (c("_b_rows") == 1)
    df = df.withColumns(
        {
            "fires_I04": col_ok & (c("_b_rows") == 0),
            "_multiple_borrower": col_ok & (c("_b_rows") >= 2),
            "_borrower_ok": borrower_ok,
            "fires_I05": borrower_ok & ~c("_income_positive"),
            "_income_ok": borrower_ok & c("_income_positive"),
        }
    )
    rate = c("interest_rate")
    term = c("loan_term")
    co = c("co_borrower_credit_score")
    income_ok = c("_income_ok")
    dti = c("dti")
    df = df.withColumns(
        {
            "_overflow": income_ok & c("_dti_raw").isNotNull() & dti.isNull(),
            "fires_I06": income_ok & fired(F.abs(dti - c("debt_to_income")) > dec(policy.dti_tolerance)),
            "fires_I07": income_ok & (c("_band") == 1) & fired(dti > dec(c1)),
            "fires_I08": income_ok & (c("_band") == 2) & fired(dti > dec(c2)),
            "fires_I09": income_ok & (c("_band") == 3) & fired(dti > dec(c3)),
            "fires_I10": income_ok & (c("_band") == 4) & fired(dti > dec(c4)),
            "fires_I11": c("_borrower_ok") & c("market_date").isNull(),
            "fires_I15": col_ok & fired((term < t_lo) | (term > t_hi)),
            "fires_I16": col_ok & fired((score < s_lo) | (score > s_hi)),
            "fires_I17": col_ok & fired(co.isNotNull() & ((co < s_lo) | (co > s_hi))),
            "fires_I18": col_ok & fired(c("first_payment_date") < c("origination_date")),
            "fires_I19": col_ok & c("_cltv_under"),
            "fires_I20": col_ok
            & fired(
                (c("first_time_homebuyer") == "Y")
                & ~c("loan_purpose").isin("", "Purchase")
            ),
            "fires_I21": col_ok & fired((c("loan_purpose") == "Refinance") & c("has_mapping").isNull()),
        }
    )
    rate_ok = c("_borrower_ok") & ~(
        c("fires_I05") | c("fires_I06") | c("fires_I07") | c("fires_I08") | c("fires_I09") | c("fires_I10") | c("fires_I11")
    )
    n = c("comp_n").cast("decimal(12,0)")
    adjusted = F.try_divide((c("comp_sum") * dec(mca)).cast("decimal(28,4)"), n)
    df = df.withColumns(
        {
            "_rate_ok": rate_ok,
            "fires_I12": rate_ok & fired(rate > c("market_rate") + dec(policy.rate_spread)),
            "fires_I13": rate_ok & fired((c("loan_type") == "Fixed") & ((rate < dec(f_lo)) | (rate > dec(f_hi)))),
            "fires_I14": rate_ok & fired((c("loan_type") == "ARM") & ((rate < dec(a_lo)) | (rate > dec(a_hi)))),
            "computed_ltv": F.when(c("_av_known") & ~c("_zero_value"), ltv_ratio(c("original_upb"), adjusted)),
            "_row_fault": (c("_prop_rows") >= 2) | c("_zero_value") | c("_multiple_borrower") | c("_overflow"),
        }
    )
    fired_count = sum((c(_FLAG[r]).cast("int") for r in RULE_IDS), F.lit(0))
    return df.withColumn("finding_count", F.when(c("_row_fault"), F.lit(0)).otherwise(fired_count).cast("int"))


def _rule_checks(rule_ids) -> list[Check]:
    ltv = F.col("computed_ltv")
    extra = {
        "I03": dict(
            observed=observed(ltv),
            message=F.concat(
                F.lit("Loan has LTV of "), percent_field(ltv), F.lit("%, which exceeds the maximum allowed.")
            ),
        ),
        "I06": dict(observed=F.col("dti")),
        "I07": dict(observed=F.col("dti")),
        "I08": dict(observed=F.col("dti")),
        "I09": dict(observed=F.col("dti")),
        "I10": dict(observed=F.col("dti")),
        "I12": dict(observed=F.col("interest_rate")),
        "I13": dict(observed=F.col("interest_rate")),
        "I14": dict(observed=F.col("interest_rate")),
        "I15": dict(observed=F.col("loan_term")),
        "I16": dict(observed=F.col("borrower_credit_score")),
        "I17": dict(observed=F.col("co_borrower_credit_score")),
        "I19": dict(observed=F.col("cltv")),
    }
    return [Check(RULES[r], F.col(_FLAG[r]), **extra.get(r, {})) for r in rule_ids]


def findings_of(enriched: DataFrame, as_of: datetime, rule_ids=RULE_IDS, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Findings of the given ingestion rules; faulted rows yield none."""
    return emit_findings(enriched.filter(~F.col("_row_fault")), _rule_checks(list(rule_ids)), as_of)


def missing_property(staged: DataFrame, property_: DataFrame, as_of: datetime) -> DataFrame:
    """Findings of staged rows whose loan has no property row.

    No other rule or fault can apply to such a row, so these two tables are enough.
    """
    without = staged.select("loan_id").join(property_.select("loan_id"), "loan_id", "left_anti")
    return emit_findings(without, [Check(RULES["I01"], F.lit(True))], as_of)


def checked_rows(enriched: DataFrame, given: Sequence[str] = STAGED_NAMES) -> DataFrame:
    """Staged rows, their ``given`` columns, with what the rules found and nothing else, for storing.

    ``row_faults`` has the faults that a row shows by itself; ``loadable`` rows
    have neither faults nor findings and are loaded unless their id clashes.
    """
    faults = F.array_compact(
        F.array(
            F.when(F.col("_prop_rows") >= 2, F.lit("multiple_property")),
            F.when(F.col("_zero_value"), F.lit("zero_value")),
            F.when(F.col("_multiple_borrower"), F.lit("multiple_borrower")),
            F.when(F.col("_overflow"), F.lit("overflow")),
        )
    )
    return enriched.select(
        *given,
        "computed_ltv",
        "dti",
        *_FLAG.values(),
        "finding_count",
        "_row_fault",
        faults.alias("row_faults"),
        (~F.col("_row_fault") & (F.col("finding_count") == 0)).alias("loadable"),
    )


def clashing_ids(checked: DataFrame, book: DataFrame | None) -> DataFrame:
    """Ids that can't be loaded: of several loadable rows (``repeated``) or already booked (``booked``), with their ``rows``.

    An aggregate, so a heavily repeated id is combined map-side; only the
    batch's own ids are looked up in the book.
    """
    ids = (
        checked.filter(F.col("loadable") & F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("repeated", F.col("rows") > 1)
    )
    if book is None:
        return ids.filter("repeated").withColumn("booked", F.lit(False))
    booked = ids.select("loan_id").join(book.select("loan_id"), "loan_id", "left_semi").withColumn("booked", F.lit(True))
    ids = ids.join(booked, "loan_id", "left").withColumn("booked", fired(F.col("booked")))
    return ids.filter(F.col("repeated") | F.col("booked"))


def classify(checked: DataFrame, clashes: DataFrame) -> DataFrame:
    """Add all ``faults`` of each row, ``faulted`` and ``valid``.

    Beside the faults of the row itself these are ``duplicate_id``, a loadable
    row whose id another one has too, and ``existing_id``, one already booked.
    """
    found = clashes.select(F.col("loan_id").alias("_id"), "repeated", "booked")
    df = checked.join(found, F.col("loadable") & (F.col("loan_id") == F.col("_id")), "left")
    clash = F.array(F.when(F.col("repeated"), F.lit("duplicate_id")), F.when(F.col("booked"), F.lit("existing_id")))
    df = df.withColumn("faults", F.concat("row_faults", F.array_compact(clash)))
    return df.withColumns({"faulted": F.size("faults") > 0, "valid": F.col("loadable") & (F.size("faults") == 0)})


def classify_loans(classified: DataFrame) -> DataFrame:
    """Unfaulted staged rows with their valid flag and number of findings."""
    return classified.filter(~F.col("faulted")).select("loan_id", "valid", "finding_count")


def ingestion_faults(classified: DataFrame) -> DataFrame:
    """One row per staged row and fault kind."""
    return classified.filter(F.col("faulted")).select("loan_id", F.explode("faults").alias("fault"))


def open_foreclosures(accepted: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Loans of type ``Foreclosure`` become active foreclosures started now."""
    is_fc = fired(F.col("loan_type") == "Foreclosure")
    return accepted.withColumns(
        {
            "foreclosure_status": F.when(is_fc, F.lit("Active")),
            "foreclosure_start_date": F.when(is_fc, ts_literal(ctx.as_of)),
        }
    )


def accepted_loans(checked: DataFrame, clashes: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Book rows for the loadable staged rows whose ids don't clash.

    The staged fields are copied (empty strings become NULL), the LTV is the
    computed one at 2 decimals, the DTI the staged one; foreclosure loans are
    opened and the audit columns stamped.
    """
    rows = checked.filter(F.col("loadable")).join(clashes, "loan_id", "left_anti")
    ltv_type = schema("loan")["ltv"].dataType
    staged = conform_schema(
        rows.select(
            *[c for c in STAGED_NAMES if c != "ltv"],
            round_into(F.col("computed_ltv"), ltv_type).alias("ltv"),
        ),
        "loan_staging",
    )
    book_cols = []
    loan_schema = schema("loan")
    for f in loan_schema.fields:
        if f.name in STAGED_NAMES:
            book_cols.append(F.col(f.name))
        elif f.name == "created_by":
            book_cols.append(F.lit(ctx.user).alias(f.name))
        elif f.name == "created_date":
            book_cols.append(ts_literal(ctx.as_of).alias(f.name))
        else:
            book_cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return open_foreclosures(staged.select(*book_cols), ctx).select(*LOAN_NAMES)


def link_refinances(loans: DataFrame, mapping: DataFrame) -> DataFrame:
    """The book with ``refinanced_loan_id`` set from the mapping.

    For a loan with mapping rows the row with the greatest ``mapping_id``
    wins, even when its target is NULL; other loans keep their value.  Adds
    the boolean ``relinked``.
    """
    latest = (
        mapping.filter(F.col("original_loan_id").isNotNull() & F.col("mapping_id").isNotNull())
        .groupBy(F.col("original_loan_id").alias("_m_id"))
        .agg(F.max_by("refinanced_loan_id", "mapping_id").alias("_m_target"))
    )
    joined = loans.join(latest, F.col("loan_id") == F.col("_m_id"), "left")
    relinked = F.col("_m_id").isNotNull()
    return joined.withColumn(
        "refinanced_loan_id", F.when(relinked, F.col("_m_target")).otherwise(F.col("refinanced_loan_id"))
    ).withColumn("relinked", relinked).drop("_m_id", "_m_target")


def ingestion_summary(checked: DataFrame, clashes: DataFrame) -> DataFrame:
    """Valid and invalid staged rows, faulted rows and the status sentence.

    Rows are counted by their flags; those with clashing ids, counted already
    when the clashes were found, move from the valid to the faulted ones.
    """
    loadable, fault, nothing = F.col("loadable"), F.col("_row_fault"), F.lit(0).cast("long")
    counts = checked.agg(
        F.count_if(loadable).alias("valid"), F.count_if(~loadable & ~fault).alias("invalid"), F.count_if(fault).alias("faulted")
    ).unionByName(clashes.select((-F.col("rows")).alias("valid"), nothing.alias("invalid"), F.col("rows").alias("faulted")))
    agg = counts.agg(
        F.sum("valid").alias("valid_loans"), F.sum("invalid").alias("invalid_loans"), F.sum("faulted").alias("faulted_rows")
    )
    return agg.withColumn(
        "status_text",
        F.format_string(
            "Data ingestion completed: %d valid loans processed, %d invalid loans found.",
            F.col("valid_loans"),
            F.col("invalid_loans"),
        ),
    )


def new_foreclosure_costs(accepted: DataFrame, ctx: RunContext = DEFAULT_CONTEXT, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The cost rows a run adds: one pending initial cost per newly opened
    foreclosure, before ids and audit stamps are assigned."""
    return accepted.filter(F.col("foreclosure_status") == "Active").select(
        F.lit(None).cast("long").alias("cost_id"),
        "loan_id",
        F.lit(policy.seed_cost_type).alias("cost_type"),
        dec(policy.seed_cost_amount, 12, 2).alias("cost_amount"),
        ts_literal(ctx.as_of).alias("cost_date"),
        F.lit("Pending").alias("cost_status"),
        F.lit(None).cast("string").alias("created_by"),
        F.lit(None).cast("timestamp_ntz").alias("created_date"),
    )


def seed_foreclosure_costs(
    accepted: DataFrame, existing_costs: DataFrame, ctx: RunContext = DEFAULT_CONTEXT, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """One pending initial cost per newly opened foreclosure, stamped.

    New cost ids continue after the greatest existing id, in loan id order.
    """
    from loanbook.operators.stamping import stamp_audit_columns

    return stamp_audit_columns(
        new_foreclosure_costs(accepted, ctx, policy), existing_costs, "cost_id", ["loan_id", "cost_type"], ctx
    )
