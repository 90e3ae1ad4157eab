"""Schedules, forecasts, index and patterns against month-by-month and
row-by-row computations over small tables."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from builders import frame
from loanbook.operators import histories, price_index, schedules
from loanbook.plans import jobs
from loanbook.sources.tables import LoanTables
from oracle import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def given(spark, request):
    """Python rows of the loan tables, and the folder that they come from."""
    folder = data_dir(request.param)
    t = LoanTables(spark, folder)
    return folder, {n: t[n].collect() for n in ("loan", "loan_modification", "loan_status", "comparable_sales")}


def month(d):
    return d.year * 12 + d.month - 1


def term(loan):
    return loan.loan_term * 12 if loan.loan_term <= 50 else loan.loan_term


def payment(balance, rate, n):
    return balance / n if rate == 0 else balance * rate * (1 + rate) ** n / ((1 + rate) ** n - 1)


def latest(rows, key):
    return max(rows, key=lambda r: (r[key[0]] is not None, r[key[0]] or datetime.min, r[key[1]]), default=None)


def test_scheduled_balances(spark, given):
    folder, rows = given
    now = month(max(r.origination_date for r in rows["loan"] if r.origination_date))
    changes = defaultdict(list)
    for m in rows["loan_modification"]:
        if m.modification_flag == "Y" and m.modification_date:
            changes[m.loan_id].append(m)

    def balance(loan):
        if "Y" in (loan.balloon_indicator, loan.interest_only_indicator) or None in (loan.original_upb, loan.interest_rate, loan.loan_term, loan.first_payment_date) or loan.loan_term <= 0:
            return None
        first, left = month(loan.first_payment_date), term(loan)
        last, upb, rate = first + left - 1, float(loan.original_upb), float(loan.interest_rate) / 1200
        due = sorted(changes[loan.loan_id], key=lambda m: (m.modification_date, m.modification_id))
        due = [m for m in due if month(m.modification_date) <= now and month(m.modification_date) < last]
        pays = payment(upb, rate, left)
        for at in range(min([first, *[month(m.modification_date) for m in due]]), now + 1):
            if first <= at <= last:
                upb, left = upb * (1 + rate) - pays, left - 1
            for m in due:
                if month(m.modification_date) == at:
                    upb = float(m.modified_upb) if m.modified_upb is not None else max(0.0, upb - float(m.principal_forgiveness or 0))
                    rate = float(m.modified_interest_rate) / 1200 if m.modified_interest_rate is not None else rate
                    pays = payment(upb, rate, left)
        return 0.0 if now >= last else upb

    got = jobs.scheduled_balance_gap(spark, folder).collect()
    want = Counter(r.loan_id for r in rows["loan"])
    assert Counter(r.loan_id for r in got) == want and sum(r.gap is not None for r in got) > len(got) / 2
    loans = {r.loan_id: r for r in rows["loan"]}
    for r in got:
        if want[r.loan_id] == 1:
            right = balance(loans[r.loan_id])
            assert (right is None) == (r.scheduled_upb is None) and (right is None or abs(right - r.scheduled_upb) < 1e-4)
            assert r.gap is None or abs(r.gap - (float(r.current_upb) - right)) < 1e-4


def test_pool_cash_flows(spark, given):
    folder, rows = given
    now = month(max(r.origination_date for r in rows["loan"] if r.origination_date))
    changes, statuses = defaultdict(list), defaultdict(list)
    for m in rows["loan_modification"]:
        if m.modification_flag == "Y":
            changes[m.loan_id].append(m)
    for s in rows["loan_status"]:
        statuses[s.loan_id].append(s)
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for loan in rows["loan"]:
        m = latest(changes[loan.loan_id], ("modification_date", "modification_id"))
        s = latest(statuses[loan.loan_id], ("status_date", "status_id"))
        rate = m.modified_interest_rate if m and m.modified_interest_rate is not None else loan.interest_rate
        upb = m.modified_upb if m and m.modified_upb is not None else loan.current_upb
        if s and s.loan_status in ("Paid Off", "Foreclosed") or None in (rate, upb, loan.first_payment_date, loan.loan_term) or upb <= 0 or loan.loan_term <= 0:
            continue
        first = month(loan.first_payment_date)
        months = [at for at in range(first, first + term(loan)) if at > now] or [now + 1]
        upb, rate = float(upb), float(rate) / 1200
        pays = payment(upb, rate, len(months))
        for at in months:
            row = want[loan.reference_pool_id, date(at // 12, at % 12 + 1, 1)]
            row[0] += 1
            row[1] += pays - upb * rate
            row[2] += upb * rate
            upb -= pays - upb * rate
    got = {(r.reference_pool_id, r.month): r for r in jobs.pool_cash_flows(spark, folder).collect()}
    assert set(got) == set(want) and got
    for key, (n, principal, interest) in want.items():
        assert got[key].loans == n and abs(got[key].principal - principal) < 1e-3 and abs(got[key].interest - interest) < 1e-3


def month_ends(rows):
    """Status of each book loan at every covered month's end, told month by month."""
    booked, by_loan = {r.loan_id for r in rows["loan"]}, defaultdict(list)
    for s in rows["loan_status"]:
        if s.loan_id in booked and s.status_date:
            by_loan[s.loan_id].append(s)
    seen = [month(s.status_date) for of in by_loan.values() for s in of]
    return {
        at: {i: max(old, key=lambda s: (s.status_date, s.status_id)).loan_status for i, of in by_loan.items() if (old := [s for s in of if month(s.status_date) <= at])}
        for at in range(min(seen), max(seen) + 1)
    }


def test_status_forecast(spark, given):
    folder, rows = given
    ends = month_ends(rows)
    moves, last = defaultdict(Counter), max(ends)
    for at in range(min(ends), last):
        for loan, status in ends[at].items():
            moves[status][ends[at + 1][loan]] += 1
    now = Counter(ends[last].values())
    got = {(r.months_ahead, r.loan_status): r for r in jobs.status_forecast(spark, folder).collect()}
    names = {status for end in ends.values() for status in end.values()}
    assert len(got) == 12 * len(names)
    for ahead in range(1, 13):
        after = Counter()
        for status, n in now.items():
            cases = moves[status] or {status: 1}
            for to, k in cases.items():
                after[to] += n * k / sum(cases.values())
        now = after
        for name in names:
            r = got[ahead, name]
            assert abs(r.expected_loans - now[name]) < 1e-6 and month(r.month) == last + ahead


def test_active_loans(spark, given):
    folder, rows = given
    ends = month_ends(rows)
    got = {month(r.last_month): r for r in jobs.active_loans_any_period(spark, folder).collect()}
    assert set(got) == set(ends)
    for last, r in got.items():
        true = len({loan for at in range(last - 11, last + 1) for loan, status in ends.get(at, {}).items() if status == "Active"})
        assert month(r.first_month) == last - 11 and abs(r.active_loans - true) <= 0.05 * true


def test_price_index(spark, given):
    folder, rows = given
    sales = {
        (s.comparable_id, s.property_id, month(s.sale_date), math.log(s.sale_price + s.adjustments))
        for s in rows["comparable_sales"]
        if None not in (s.property_id, s.sale_date, s.sale_price, s.adjustments) and s.sale_price + s.adjustments > 0
    }
    got = {month(r.month): r for r in jobs.comparable_price_index(spark, folder).collect()}
    count = Counter(m for _, _, m, _ in sales)
    assert {m: r.sales for m, r in got.items()} == count
    base = min(count, key=lambda m: (-count[m], m))
    linked, homes = {base}, defaultdict(set)
    for _, home, m, _ in sales:
        homes[home].add(m)
    while more := {m for of in homes.values() if of & linked for m in of} - linked:
        linked |= more
    assert {m for m, r in got.items() if r.price_index is not None} == linked and len(linked) > 10
    known = [s for s in sales if s[2] in linked]
    columns = {c: i for i, c in enumerate([*sorted({s[1] for s in known}), *sorted(linked - {base})])}
    system = np.zeros((len(known), len(columns)))
    for i, (_, home, m, _) in enumerate(known):
        system[i, columns[home]] = 1
        if m != base:
            system[i, columns[m]] = 1
    levels = np.linalg.solve(system.T @ system, system.T @ np.array([s[3] for s in known]))
    for m in linked:
        assert abs(math.log(got[m].price_index / 100) - (levels[columns[m]] if m != base else 0)) < 1e-7


def test_index_needs_a_sale(spark):
    assert price_index.comparable_price_index(frame(spark, "comparable_sales", [{"comparable_id": 1}])).count() == 0
    assert histories.status_forecast(frame(spark, "loan", []), frame(spark, "loan_status", [])).count() == 0
    assert schedules.scheduled_balance_gap(frame(spark, "loan", [{"loan_id": "A"}]), frame(spark, "loan_modification", [])).first().gap is None


@pytest.mark.parametrize("steps", [histories.CURED, (("A", False),), (("A", True), ("B", False), ("A", False)), (("A", False), ("A", True))])
def test_status_patterns(spark, steps):
    dice = random.Random(len(steps))
    names = [steps[0][0], steps[-1][0], "B", "A", None, "a"]
    rows = [
        {"status_id": i, "loan_id": f"L{dice.randrange(9)}", "loan_status": dice.choice(names), "status_date": dice.choice([None] + [datetime(2020, 1, 1) + timedelta(days=dice.randrange(90))] * 20)}
        for i in range(400)
    ]

    def longest(history, at, left):
        """Rows that the steps take from here on, or None."""
        if not left:
            return 0
        (status, repeats), best = left[0], None
        taken = 0
        while at + taken < len(history) and history[at + taken]["loan_status"] == status:
            taken += 1
            rest = longest(history, at + taken, left[1:])
            if rest is not None:
                best = max(best or 0, taken + rest)
            if not repeats:
                break
        return best

    want = set()
    for loan in {r["loan_id"] for r in rows}:
        history = sorted((r for r in rows if r["loan_id"] == loan and r["status_date"]), key=lambda r: (r["status_date"], r["status_id"]))
        at = number = 0
        while at < len(history):
            n = longest(history, at, steps)
            if n:
                number += 1
                first, last = history[at], history[at + n - 1]
                want.add((loan, number, first["status_id"], first["status_date"], last["status_id"], last["status_date"], n))
            at += n or 1
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)  # histories that go on in the next batch
    try:
        got = [tuple(r) for r in histories.status_patterns(frame(spark, "loan_status", rows), steps).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(got) == len(want) and set(got) == want and got
