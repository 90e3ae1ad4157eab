"""DataFrame-in, DataFrame-out operators: valuation, rules, reports, audits."""
