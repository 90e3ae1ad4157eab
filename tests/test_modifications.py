"""Modified loans and their matches, against a search through all pairs."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from loanbook.operators import modifications
from loanbook.plans import jobs
from loanbook.sources.tables import LoanTables
from oracle import data_dir


def expected(loans, changes, statuses):
    flagged, late = defaultdict(list), defaultdict(list)
    for m in changes:
        if m.modification_flag == "Y":
            flagged[m.loan_id].append(m.modification_date)
    for s in statuses:
        if s.delinquency_flag == "Y" and s.status_date:
            late[s.loan_id].append(s.status_date)
    groups = defaultdict(list)

    def place(r):
        values = (r.loan_type, r.loan_term, r.origination_date, r.interest_rate, r.ltv, r.borrower_credit_score)
        return None if None in values else ((r.loan_type, r.loan_term, r.origination_date.year), values[3:])

    for r in loans:
        if r.loan_id not in flagged and (p := place(r)):
            groups[p[0]].append((p[1], r.loan_id, r.origination_date))
    turned = lambda loan, since: any(since < d <= since + timedelta(days=365) for d in late[loan])
    out = set()
    for r in loans:
        dates = [d for d in flagged.get(r.loan_id, ()) if d and r.origination_date and d >= r.origination_date]
        if not dates:
            continue
        since, p = min(dates), place(r)
        near = [
            (abs(r.interest_rate - rate) + abs(r.ltv - ltv) / 10 + Decimal(abs(r.borrower_credit_score - score)) / 50, other, begun)
            for (rate, ltv, score), other, begun in (groups[p[0]] if p else ())
        ]
        d, match, begun = min(near, default=(None, None, None))
        out.add((r.loan_id, since, turned(r.loan_id, since), match, d, turned(match, begun + (since - r.origination_date)) if match else None))
    return out


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_matches_of_a_table(spark, name):
    folder = data_dir(name)
    t = LoanTables(spark, folder)
    want = expected(*(t[n].collect() for n in ("loan", "loan_modification", "loan_status")))
    effect = jobs.modification_effect(spark, folder)
    assert {tuple(r) for r in effect.collect()} == want and any(r[3] for r in want)
    rates, pairs = modifications.delinquency_rates(effect).first(), [r for r in want if r[3]]
    assert rates.pairs == len(pairs)
    assert rates.modified_rate == pytest.approx(sum(r[2] for r in pairs) / len(pairs))
    assert rates.match_rate == pytest.approx(sum(r[5] for r in pairs) / len(pairs))


def test_ties_go_to_the_smallest_id(spark):
    day = datetime(2010, 5, 1)
    rows = [(i, "ARM", 30, day, Decimal(rate), Decimal("80.00"), 700) for i, rate in (("a", "4.000"), ("d", "4.001"), ("c", "3.999"), ("b", "4.002"))]
    schema = "loan_id string, loan_type string, loan_term int, origination_date timestamp_ntz, interest_rate decimal(5,3), ltv decimal(5,2), borrower_credit_score int"
    loans = spark.createDataFrame(rows, schema)
    found = modifications.nearest_loans(loans.filter("loan_id = 'a'"), loans.filter("loan_id != 'a'")).first()
    assert (found.loan_id, found.distance, found.match.loan_id) == ("a", 10, "c")


def rows_moved(plan) -> int:
    """Rows that the shuffles of a finished query wrote."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return rows_moved(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return rows_moved(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "ShuffleExchangeExec" else 0
    return own + sum(rows_moved(plan.children().apply(i)) for i in range(plan.children().size()))


def test_a_loan_meets_few_others_of_a_large_group(spark):
    made_up = [
        "string(id) loan_id", "'Fixed' loan_type", "30 loan_term", "timestamp_ntz'2010-05-01' origination_date",
        "cast(2 + rand(1) * 6 as decimal(5,3)) interest_rate", "cast(50 + rand(2) * 50 as decimal(5,2)) ltv", "int(600 + rand(3) * 200) borrower_credit_score",
    ]
    loans = spark.range(0, 21_000, 1, 4).selectExpr(*made_up).localCheckpoint()
    found = modifications.nearest_loans(loans.filter("int(loan_id) % 21 = 0"), loans.filter("int(loan_id) % 21 != 0"))
    assert len(found.collect()) == 1000
    assert rows_moved(found._jdf.queryExecution().executedPlan()) < 30_000
