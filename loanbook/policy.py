"""Thresholds of the business rules and the context of one run."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    """Every threshold the checks use.  Defaults are the portfolio's rules."""

    # collateral
    market_adjustment: Decimal = Decimal("0.95")
    max_ltv: Decimal = Decimal("97")
    # debt-to-income
    dti_tolerance: Decimal = Decimal("1")
    # (minimum credit score, DTI cap) bands, checked top-down; the last band
    # also takes a missing score.
    dti_caps: tuple[tuple[int | None, Decimal], ...] = (
        (720, Decimal("45")),
        (680, Decimal("40")),
        (640, Decimal("35")),
        (None, Decimal("30")),
    )
    # interest rate
    rate_spread: Decimal = Decimal("3.0")
    fixed_rate_band: tuple[Decimal, Decimal] = (Decimal("2"), Decimal("10"))
    arm_rate_band: tuple[Decimal, Decimal] = (Decimal("1.5"), Decimal("8"))
    # term, compared as stored (no unit conversion)
    term_band: tuple[int, int] = (10, 30)
    credit_score_band: tuple[int, int] = (300, 850)
    # targeted refinance
    gse_min_credit_score: int = 680
    gse_income_status: str = "Verified"
    gse_valuation_method: str = "R"
    gse_eligible_status: str = "GSE_REF_ELIG"
    # foreclosure costs
    cost_cap: Decimal = Decimal("10000")
    required_cost_types: tuple[str, ...] = ("Appraisal Fee", "Legal Fees", "Property Maintenance")
    seed_cost_amount: Decimal = Decimal("5000.00")
    seed_cost_type: str = "Initial Foreclosure Cost"
    # eligibility
    eligibility_loan_types: tuple[str, ...] = ("Fixed",)
    eligibility_cutoff: datetime = datetime(2000, 1, 1)
    # risk scoring
    scoring_term: int = 360
    # optional checks that the portfolio run leaves off
    run_optional_cost_checks: bool = False


@dataclass(frozen=True)
class RunContext:
    """Identity of one run: its id, the clock reading and the user.

    The clock is read once per run so that every stamp of the run agrees and a
    rerun reproduces the same rows.
    """

    run_id: int = 1
    as_of: datetime = datetime(2025, 1, 1)
    user: str = "etl"
    file_name: str = "loan_staging"
    extra: dict = field(default_factory=dict, compare=False)


DEFAULT_POLICY = Policy()
DEFAULT_CONTEXT = RunContext()
