"""Successive deliveries: the book they build, what each run changed, and the newest versions."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from loanbook.operators import ingestion
from loanbook.operators.run_history import compare_runs
from loanbook.plans import deliveries, jobs, runs
from loanbook.plans.ingest import IngestionBatch
from loanbook.policy import RunContext
from loanbook.schemas import STAGED_NAMES
from loanbook.sources import sinks
from loanbook.sources.tables import LoanTables
from loanbook.streaming import deliveries as delivery_stream
from oracle import compare, data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_runs_compared_with_brute_force(spark):
    """Made-up runs: loan A is checked in all three, B skips one, C comes late, one row has no id."""
    checked = [(1, "A"), (1, "B"), (1, None), (2, "A"), (2, "A"), (3, "A"), (3, "B"), (3, "C")]
    found = [(1, "A", "x"), (1, "B", "x"), (1, "B", "y"), (1, None, "x"), (2, "A", "x"), (2, "A", "x"), (2, "A", "y"),
             (3, "B", "y"), (3, "C", "x"), (3, "B", "z")]
    expected = defaultdict(lambda: [0, 0, 0, 0, 0])
    for run, _, rule in found:
        expected[run, rule][0] += 1
    fired = set(found)
    for run, loan in {c for c in checked if c[1]}:
        before = max((r for r, other in checked if other == loan and r < run), default=None)
        for rule in "xyz":
            now, was = (run, loan, rule) in fired, (before, loan, rule) in fired
            if now or was:
                kind = 1 if before is None else 3 if now and was else 2 if now else 4
                expected[run, rule][kind] += 1
    history = compare_runs(
        spark.createDataFrame(checked, "run_id long, loan_id string"),
        spark.createDataFrame(found, "run_id long, loan_id string, rule_id string"),
    )
    assert {(r[0], r[1]): list(r[2:]) for r in history.collect()} == dict(expected)


def test_each_delivery_builds_on_the_last(spark, store):
    tables = LoanTables(spark, data_dir("sf0.001"))
    sent = tables["loan_deliveries"]
    first = sorted(r[0] for r in sent.select("batch_id").distinct().collect())[:3]
    some = tables.with_frames(loan_deliveries=sent.filter(F.col("batch_id").isin(first)))
    book = deliveries.load_deliveries(some, store).select("loan_id", "batch_id").collect()
    own = {r.loan_id for r in tables["loan"].select("loan_id").collect()}
    assert len(book) == len({r.loan_id for r in book})
    assert {r.loan_id for r in book if r.batch_id is None} == own
    received = {(r.loan_id, r.batch_id) for r in sent.select("loan_id", "batch_id").collect()}
    loaded = {(r.loan_id, r.batch_id) for r in book if r.batch_id is not None}
    assert loaded <= received and len({b for _, b in loaded}) > 1
    assert [r.log_id for r in sinks.run_log(spark, store).orderBy("log_id").collect()] == first


def _odd_deliveries(tables):
    """Two deliveries, the second one sent twice, with a made-up row without an id."""
    sent = tables["loan_deliveries"].filter("batch_id <= 2")
    unnamed = sent.orderBy("delivery_id").limit(1).withColumn("loan_id", F.lit(None).cast("string"))
    return sent.union(sent.filter("batch_id = 2")).union(unnamed)


def test_later_runs_search_the_delivered_loans_only(spark, store, monkeypatch):
    """The book is the same as from runs that share nothing."""
    tables = LoanTables(spark, data_dir("sf0.001"))
    sent = _odd_deliveries(tables)
    searched, clashing = [], ingestion.clashing_ids
    monkeypatch.setattr(ingestion, "clashing_ids", lambda checked, book: searched.append({r.loan_id for r in book.select("loan_id").collect()}) or clashing(checked, book))
    shared = deliveries.load_deliveries(tables.with_frames(loan_deliveries=sent), f"{store}/shared").drop("batch_id")
    for i in (1, 2):
        staged = sent.filter(F.col("batch_id") == i).select(*STAGED_NAMES)
        alone = runs.ingest_loans(tables.with_frames(loan_staging=staged), f"{store}/alone", RunContext(run_id=i), on_fault=runs.QUARANTINE)
    assert _rows(shared.select(*alone.columns)) == _rows(alone)
    assert searched[1] <= {r.loan_id for r in sent.select("loan_id").collect()} and searched[1] < searched[3]


def test_newest_versions_in_any_order_of_arrival(spark, store, tmp_path):
    """Five arrivals in random order, the last ones after the stream has stopped."""
    sent = spark.read.parquet(f"{data_dir('sf0.001')}/loan_deliveries.parquet")
    source, sink, checkpoint = str(tmp_path / "incoming"), f"{store}/versions", f"{store}/checkpoint"
    for i, part in enumerate(sent.randomSplit([1.0] * 5, seed=3)):
        part.coalesce(1).write.parquet(f"{source}/{i}")
        if i in (2, 4):
            delivery_stream.start_deliveries(
                spark, f"{source}/*/*.parquet", sink, checkpoint, files_per_batch=1
            ).awaitTermination()
    from loanbook.sql import oracle_queries

    sql = oracle_queries()["streaming_latest_delivery"]
    total, extra, missing = compare(delivery_stream.latest_deliveries(spark, sink), sql, data_dir("sf0.001"))
    assert total and not extra and not missing


def test_history_of_the_deliveries(spark):
    rows = jobs.valuation_run_history(spark, data_dir("sf0.001")).collect()
    assert all(r.findings >= r.first_found + r.appeared + r.persisted for r in rows)
    assert any(r.resolved for r in rows) and any(r.persisted for r in rows)


def test_all_deliveries_meet_the_facts_at_once(spark, store, monkeypatch):
    """The stored findings are those of each delivery alone."""
    tables = LoanTables(spark, data_dir("sf0.001"))
    sent = _odd_deliveries(tables)
    joined, enrich = [], ingestion.enrich_with
    monkeypatch.setattr(ingestion, "enrich_with", lambda rows, *rest: joined.append(rows) or enrich(rows, *rest))
    deliveries.delivery_history(tables.with_frames(loan_deliveries=sent), store)
    assert len(joined) == 1
    for i in (1, 2):
        alone = IngestionBatch(tables, staged=sent.filter(F.col("batch_id") == i).select(*STAGED_NAMES)).findings()
        assert _rows(sinks.read_findings(spark, store, i).select(*alone.columns)) == _rows(alone)


def test_estimates_do_not_see_their_own_appraisal(spark):
    tables = LoanTables(spark, data_dir("sf0.01"))
    from loanbook.operators.market import estimate_errors, estimated_values

    def estimates(comparables):
        return estimated_values(tables["property"], comparables, tables["loan"], tables["loan_staging"])

    before = estimates(tables["comparable_sales"])
    assert before.filter("estimated_value IS NULL OR estimated_value <= 0").count() == 0
    assert before.count() == tables["property"].count()
    error = estimate_errors(before).first()
    assert error.median_error < 0.05 and error.within_tenth > 0.75
    one = before.filter("appraised_value > 0").orderBy("property_id").first()
    dearer = tables["comparable_sales"].withColumn(
        "sale_price", F.when(F.col("property_id") == one.property_id, 9000000).otherwise(F.col("sale_price")).cast("decimal(12,2)")
    )
    again = estimates(dearer).filter(F.col("property_id") == one.property_id).first()
    assert again.estimated_value == one.estimated_value and again.appraised_value != one.appraised_value


def test_loans_are_linked_by_the_first_run_that_has_them(spark, store):
    """Made-up links: the book's go to X, and after a correction of the mapping to Y."""
    tables = LoanTables(spark, data_dir("sf0.001"))
    sent = tables["loan_deliveries"].filter("batch_id <= 2")
    ids = tables["loan"].select("loan_id").union(sent.select("loan_id")).distinct().filter("loan_id is not null")

    def given(target):
        mapping = ids.select(F.xxhash64("loan_id").alias("mapping_id"), F.col("loan_id").alias("original_loan_id"), F.lit(target).alias("refinanced_loan_id"))
        return tables.with_frames(loan_deliveries=sent, mapping_file=mapping)

    for target in "XY":
        book = deliveries.load_deliveries(given(target), store)
        assert {r[0] for r in book.select("refinanced_loan_id").distinct().collect()} == {target}
    again = runs.ingestion_outputs(given("Z").with_frames(loan_staging=sent.filter("batch_id = 2").select(*STAGED_NAMES)), on_fault=runs.QUARANTINE, linked=True)
    old = tables["loan"].select("loan_id", "refinanced_loan_id")
    assert again["accepted"].count()
    assert again["book"].join(old, ["loan_id"], "left_anti").filter("refinanced_loan_id != 'Z'").isEmpty()
    assert _rows(again["book"].join(old.select("loan_id"), "loan_id").select(*old.columns)) == _rows(old)
