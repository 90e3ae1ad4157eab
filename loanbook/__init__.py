"""Spark-native validation and analytics for a residential loan book.

The package values collateral from comparable sales, validates staged loans,
loads the ones that pass, links refinances, runs the compliance checks
(targeted refinance, foreclosure costs, valuation method, eligibility), scores
risk and produces listings and audits.  Every operator takes and returns
DataFrames built from Spark's own operators; only the jobs in
:mod:`loanbook.plans` write anything.
"""

from loanbook.policy import DEFAULT_CONTEXT, DEFAULT_POLICY, Policy, RunContext

__all__ = ["Policy", "RunContext", "DEFAULT_POLICY", "DEFAULT_CONTEXT"]
