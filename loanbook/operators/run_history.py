"""What successive validation runs found, and what each one changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compare_runs(checked: DataFrame, findings: DataFrame) -> DataFrame:
    """Per run and rule: findings, and loans by what changed since their previous run.

    ``checked`` holds the (run_id, loan_id) that each run looked at, ``findings``
    the (run_id, loan_id, rule_id) that it stored; rows of either may repeat.  A
    loan's previous run is the last one before that checked it.  Each rule that
    fires is noted for its own run and for the loan's next one, so one aggregate
    tells which rules appeared, persisted or were resolved.
    """
    by_run = Window.partitionBy("loan_id").orderBy("run_id")
    runs = (
        checked.filter(F.col("loan_id").isNotNull())
        .select("run_id", "loan_id")
        .distinct()
        .withColumns({"first": F.lag("run_id").over(by_run).isNull(), "next_run": F.lead("run_id").over(by_run)})
    )
    fired = findings.groupBy("run_id", "loan_id", "rule_id").agg(F.count(F.lit(1)).alias("n")).join(
        runs, ["run_id", "loan_id"], "left"
    )
    now = F.struct("run_id", "n", F.col("loan_id").isNotNull().alias("now"), F.lit(False).alias("before"), "first")
    later = F.struct(
        F.col("next_run").alias("run_id"), F.lit(0).cast("long").alias("n"), F.lit(False).alias("now"),
        F.lit(True).alias("before"), F.lit(False).alias("first"),
    )
    noted = fired.select("loan_id", "rule_id", F.inline(F.array(now, later))).filter(F.col("run_id").isNotNull())
    loans = noted.groupBy("run_id", "rule_id", "loan_id").agg(
        F.sum("n").alias("n"), F.max("now").alias("now"), F.max("before").alias("before"), F.max("first").alias("first")
    )
    now, before, first = F.col("now"), F.col("before"), F.col("first")
    return loans.groupBy("run_id", "rule_id").agg(
        F.sum("n").alias("findings"),
        F.count_if(now & first).alias("first_found"),
        F.count_if(now & ~first & ~before).alias("appeared"),
        F.count_if(now & before).alias("persisted"),
        F.count_if(~now & before).alias("resolved"),
    )
