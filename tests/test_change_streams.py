"""Streams that take rows back: any split and order of the changes gives what
all rows give at once, also over a stop."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from builders import frame
from loanbook.schemas import schema
from loanbook.streaming import appraisals, stale_delinquencies

START = datetime(2020, 1, 1)


def in_files(spark, rows, layout, folder, cuts):
    """The rows as one file per cut; returns the pattern that matches them."""
    for i, part in enumerate(cuts(rows)):
        spark.createDataFrame(part, layout).coalesce(1).write.parquet(f"{folder}/d{i}")
    return f"{folder}/*/*.parquet"


def thirds(rows):
    return [rows[i::3] for i in range(3)]


def test_appraisals_follow_corrections_and_withdrawals(spark, store, tmp_path):
    dice = random.Random(4)
    money = lambda: None if dice.random() < 0.05 else Decimal(dice.randrange(-500, 100000)) / 100
    changes = [
        (sale, version, dice.choice(["A", "B", "C", "D", None]), money(), money(), dice.random() < 0.2)
        for sale in range(60)
        for version in range(dice.randrange(1, 4))
    ]
    now = {}
    for c in changes:
        now[c[0]] = max(now.get(c[0], c), c, key=lambda x: x[1])
    want = {}
    for _, _, home, price, more, gone in now.values():
        if home and not gone:
            want.setdefault(home, []).append(None if price is None or more is None else price + more)

    def mean(values):
        if None in values:
            return None
        total, n = int(sum(values) * 100), len(values)
        return Decimal((1 if total >= 0 else -1) * ((2 * abs(total) + n) // (2 * n))) / 100

    dice.shuffle(changes)
    changes += changes[:40]  # sent twice
    source = in_files(spark, changes, appraisals.CHANGES, str(tmp_path / "in"), thirds)
    first = f"{tmp_path}/in/d0/*.parquet"
    for path in (first, source, source):  # stops, goes on, and finds nothing new
        appraisals.start_appraisals(spark, path, store, f"{store}-log", files_per_batch=1).awaitTermination()
    got = {r.property_id: (r.appraised_value, r.comparable_count) for r in appraisals.current_appraisals(spark, store).collect()}
    assert got == {home: (mean(v), len(v)) for home, v in want.items()}
    # A micro-batch that is run again replaces its first attempt.
    appraisals.store_changes(spark.createDataFrame(changes, appraisals.CHANGES), f"{store}-b", 0)
    appraisals.store_changes(spark.createDataFrame(changes, appraisals.CHANGES), f"{store}-b", 0)
    assert {r.property_id: (r.appraised_value, r.comparable_count) for r in appraisals.current_appraisals(spark, f"{store}-b").collect()} == got


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_stand_as_if_all_statuses_were_known(spark, store, tmp_path, seed):
    dice = random.Random(seed)
    day = lambda: None if dice.random() < 0.05 else START + timedelta(days=dice.choice([0, 60, 180, dice.randrange(900)]))
    rows = [
        {"status_id": i, "loan_id": f"L{dice.randrange(25)}", "status_date": day(), "delinquency_flag": dice.choice(["Y", "Y", "N", "y", None])}
        for i in range(120)
    ]
    dated = [r for r in rows if r["status_date"]]
    clock, want = max(r["status_date"] for r in dated), set()
    for r in dated:
        newer = [s["status_date"] for s in dated if s["loan_id"] == r["loan_id"] and (s["status_date"], s["status_id"]) > (r["status_date"], r["status_id"])]
        for days in (60, 180, 365):
            due = r["status_date"] + timedelta(days=days)
            if r["delinquency_flag"] == "Y" and due <= clock and not any(d < due for d in newer):
                want.add((r["status_id"], days, r["loan_id"], r["status_date"], due))
    parts = [tuple(r) for r in frame(spark, "loan_status", rows).collect()]
    source = in_files(spark, parts + parts[:20], schema("loan_status"), str(tmp_path / "in"), thirds)
    seen = []
    for path in (f"{tmp_path}/in/d0/*.parquet", source, source):
        stale_delinquencies.start_alerts(spark, path, store, f"{store}-log", files_per_batch=1).awaitTermination()
        seen.append(sorted(tuple(r) for r in stale_delinquencies.current_alerts(spark, store).collect()))
    assert seen[1] == seen[2] == sorted(want) and seen[0] and set(seen[0]) != want


def test_a_micro_batch_gets_the_statuses_of_its_own_loans_only(spark, store, tmp_path, monkeypatch):
    got = []
    monkeypatch.setattr(stale_delinquencies, "store_alerts", lambda _, loans, *rest: got.append({r.loan_id: len(r.statuses) for r in loans.collect()}))
    rows = [{"status_id": i, "loan_id": loan, "status_date": START, "delinquency_flag": "Y"} for i, loan in enumerate(["A", "B", "C", "B"])]
    parts = [tuple(r) for r in frame(spark, "loan_status", rows).collect()]
    source = in_files(spark, parts, schema("loan_status"), str(tmp_path / "in"), lambda rows: [rows[:3], rows[3:]])
    for path in (f"{tmp_path}/in/d0/*.parquet", source):
        stale_delinquencies.start_alerts(spark, path, store, f"{store}-log").awaitTermination()
    assert got == [{"A": 1, "B": 1, "C": 1}, {"B": 2}]


def test_loans_never_delinquent_only_move_the_clock(spark, store, monkeypatch):
    looked, changed = [], stale_delinquencies._changed
    monkeypatch.setattr(stale_delinquencies, "_changed", lambda loans, levels: looked.append({r.loan_id for r in loans.collect()}) or changed(loans, levels))
    sent = [("A", START, "Y"), ("B", START + timedelta(days=70), "N"), ("C", START, None)]
    for i, (loan, date, flag) in enumerate(sent):
        status = frame(spark, "loan_status", [{"status_id": i, "loan_id": loan, "status_date": date, "delinquency_flag": flag}])
        stale_delinquencies.store_alerts(spark, stale_delinquencies._by_loan(status), store, i)
    assert looked == [{"A"}, set(), set()]
    assert [(r.loan_id, r.days) for r in stale_delinquencies.current_alerts(spark, store).collect()] == [("A", 60)]
