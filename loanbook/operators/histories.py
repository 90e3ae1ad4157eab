"""What the status history says about how loans go on."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.operators.servicing import month_end_spans
from loanbook.sources.storage import ensure_checkpoint_dir, stored

# Sketches of 2**14 registers tell distinct counts to about 1%.
SKETCH_SIZE = 14


def _months_later(month: date, n: int) -> date:
    years, m = divmod(month.month - 1 + n, 12)
    return date(month.year + years, m + 1, 1)


def status_forecast(loans: DataFrame, statuses: DataFrame, months: int = 12) -> DataFrame:
    """Loans expected in each status over the next months, if they move as they have so far.

    Moves from one month's end to the next are counted over the whole history,
    a stay as one move less than its months; their shares are then applied to
    the latest month's loans again and again.  Only counts per pair of statuses
    leave Spark: statuses are codes, of which there are few.
    """
    ensure_checkpoint_dir(loans.sparkSession)
    spans = month_end_spans(loans, statuses).select("loan_id", "month", "until", "status.loan_status").checkpoint(eager=True)
    last = spans.agg(F.max("month")).first()[0]
    if last is None:
        return loans.sparkSession.createDataFrame([], "months_ahead int, month date, loan_status string, expected_loans double")
    moved = F.lead("loan_status").over(Window.partitionBy("loan_id").orderBy("month"))
    stay = F.months_between(F.coalesce("until", F.lit(last)), "month").cast("long") - F.col("until").isNotNull().cast("long")
    counts = (
        spans.withColumns({"next": moved, "stay": stay})
        .groupBy("loan_status", "next", F.col("until").isNull().alias("holds"))
        .agg(F.count(F.lit(1)).alias("loans"), F.sum("stay").alias("stay"))
        .collect()
    )
    names = sorted({r.loan_status for r in counts}, key=lambda s: (s is not None, s))
    at = {name: i for i, name in enumerate(names)}
    moves, now = np.zeros((len(names), len(names))), np.zeros(len(names))
    for r in counts:
        moves[at[r.loan_status], at[r.loan_status]] += r.stay
        if r.holds:
            now[at[r.loan_status]] += r.loans
        else:
            moves[at[r.loan_status], at[r.next]] += r.loans
    never = moves.sum(axis=1) == 0
    moves[never, never] = 1
    shares = moves / moves.sum(axis=1, keepdims=True)
    rows = []
    for ahead in range(1, months + 1):
        now = now @ shares
        rows += [(ahead, _months_later(last, ahead), name, float(n)) for name, n in zip(names, now, strict=True)]
    return loans.sparkSession.createDataFrame(rows, "months_ahead int, month date, loan_status string, expected_loans double")


def active_loan_summaries(loans: DataFrame, statuses: DataFrame) -> DataFrame:
    """One row per covered month: a sketch of the loans that are active at its end (NULL if none is)."""
    spans = month_end_spans(loans, statuses).select("loan_id", "month", "until", "status.loan_status")
    covered = spans.agg(F.min("month").alias("a"), F.max("month").alias("b"))
    months = covered.filter("a is not null").select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    end = F.coalesce(F.add_months("until", -1), covered.select("b").scalar())
    active = spans.filter(F.col("loan_status") == "Active").select("loan_id", F.explode(F.sequence("month", end, F.expr("interval 1 month"))).alias("month"))
    sketches = active.groupBy("month").agg(F.hll_sketch_agg("loan_id", SKETCH_SIZE).alias("active"))
    return months.join(sketches, "month", "left")


def active_loans(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """Distinct active loans of each span (``first_month`` to ``last_month``), from monthly summaries alone."""
    asked = spans.select("first_month", "last_month", F.explode(F.expr("sequence(first_month, last_month, interval 1 month)")).alias("month"))
    found = asked.join(summaries, "month", "left").groupBy("first_month", "last_month").agg(F.hll_union_agg("active").alias("active"))
    count = F.coalesce(F.hll_sketch_estimate("active").cast("double"), F.lit(0.0))
    return found.select("first_month", "last_month", count.alias("active_loans"))


def active_loans_by_year(loans: DataFrame, statuses: DataFrame, months: int = 12) -> DataFrame:
    """Distinct active loans of the ``months`` up to and including each covered month."""
    summaries = stored(active_loan_summaries(loans, statuses), "active-loans")
    return active_loans(summaries, summaries.select(F.add_months("month", 1 - months).alias("first_month"), F.col("month").alias("last_month")))


def time_to_delinquency(loans: DataFrame, statuses: DataFrame) -> DataFrame:
    """Share of loans never delinquent by months since origination, per year of origination.

    Loans that are only known to be free of delinquency up to some month count
    as at risk up to then (Kaplan and Meier's estimate).
    """
    number = lambda c: F.year(c) * 12 + F.month(c)
    ages = statuses.join(loans.select("loan_id", "origination_date"), "loan_id").withColumn("age", number("status_date") - number("origination_date"))
    late = F.min(F.when(F.col("delinquency_flag") == "Y", F.col("age")))
    times = ages.filter("age >= 0").groupBy("loan_id", F.year("origination_date").alias("origination_year")).agg(late.alias("late"), F.max("age").alias("seen"))
    ends = times.groupBy("origination_year", F.coalesce("late", "seen").alias("months")).agg(F.count(F.lit(1)).alias("loans"), F.count("late").alias("newly"))
    # From here on one row per year and month of age.
    span = ends.groupBy("origination_year").agg(F.explode(F.sequence(F.lit(0), F.max("months"))).alias("months"))
    rows = span.join(ends, ["origination_year", "months"], "left").na.fill(0, ["loans", "newly"])
    year = Window.partitionBy("origination_year")
    rows = rows.withColumn("at_risk", F.sum("loans").over(year.orderBy(F.desc("months"))))
    free = F.aggregate(
        F.collect_list(1 - F.col("newly") / F.col("at_risk")).over(year.orderBy("months")), F.lit(1.0), lambda product, share: product * share
    )
    return rows.select("origination_year", "months", "at_risk", F.col("newly").alias("newly_delinquent"), free.alias("never_delinquent"))


# A delinquency that was cured.
CURED = (("Delinquent", True), ("Active", False))


def status_patterns(statuses: DataFrame, steps: tuple[tuple[str, bool], ...] = CURED) -> DataFrame:
    """Where loans' histories go through the given statuses without a break.

    ``steps`` are a status each and whether it may repeat.  Statuses become
    letters and the steps a regular expression.  Rows are read in order, front
    to back; what a task keeps between batches is the part of one loan's
    history since its last status that is none of the steps.
    """
    letters = {status: chr(ord("a") + i) for i, status in enumerate(dict.fromkeys(status for status, _ in steps))}
    pattern = re.compile("".join(letters[status] + "+" * repeats for status, repeats in steps))
    letter = F.lit(" ")
    for status, a in letters.items():
        letter = F.when(F.col("loan_status") == status, a).otherwise(letter)
    rows = statuses.filter(F.col("status_date").isNotNull()).select("loan_id", "status_date", "status_id", letter.alias("letter"))
    rows = rows.repartition("loan_id").sortWithinPartitions("loan_id", "status_date", "status_id")
    schema = "loan_id string, match_number int, first_status_id long, started_at timestamp_ntz, last_status_id long, ended_at timestamp_ntz, status_rows int"

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, counted = None, (None, 0)  # rows still open; a loan and its matches so far

        def matches(rows: pa.Table) -> pa.RecordBatch:
            nonlocal counted
            loans, ids, dates = rows["loan_id"].to_pylist(), rows["status_id"], rows["status_date"]
            new = np.flatnonzero([i > 0 and loan != loans[i - 1] for i, loan in enumerate(loans)])
            # A line break between loans, which no step matches.
            text = np.insert(np.array(rows["letter"].to_pylist(), "U1"), new, "\n")
            row_of = np.cumsum(text != "\n") - 1
            spans = [(row_of[m.start()], row_of[m.end() - 1]) for m in pattern.finditer("".join(text))]
            numbers = []
            for first, _ in spans:
                counted = (loans[first], counted[1] + 1 if counted[0] == loans[first] else 1)
                numbers.append(counted[1])
            first, last = (pa.array([s[i] for s in spans], pa.int64()) for i in (0, 1))
            columns = [rows["loan_id"].take(first), pa.array(numbers, pa.int32()), ids.take(first), dates.take(first), ids.take(last), dates.take(last)]
            columns.append(pa.array([b - a + 1 for a, b in spans], pa.int32()))
            return pa.table([c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns], names).combine_chunks()

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch]) if kept is None else pa.concat_tables([kept, pa.Table.from_batches([batch])])
            loans, letters_now = rows["loan_id"].to_pylist(), rows["letter"].to_pylist()
            cut = len(loans)
            while cut and loans[cut - 1] == loans[-1] and letters_now[cut - 1] != " ":
                cut -= 1
            kept = rows.slice(cut)
            yield from matches(rows.slice(0, cut)).to_batches()
        if kept is not None:
            yield from matches(kept).to_batches()

    names = ["loan_id", "match_number", "first_status_id", "started_at", "last_status_id", "ended_at", "status_rows"]
    return rows.mapInArrow(found, schema)
