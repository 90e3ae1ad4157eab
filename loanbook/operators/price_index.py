"""Monthly price index from comparable sales, without the differences between properties."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparable_price_index(comparables: DataFrame) -> DataFrame:
    """Index by month, 100 in the month with most sales (the earliest of several).

    Least squares of the log price on a level for every property and one for
    every month.  Properties are eliminated in Spark: what is left is one
    equation per calendar month, a system small enough to solve in one place
    however many sales there are.  Months that no property links to the base
    have no index.  Copies of a sale count once; sales that lack a property,
    date or positive price don't count.
    """
    price = F.col("sale_price") + F.col("adjustments")
    sales = comparables.select("comparable_id", "property_id", F.trunc("sale_date", "month").alias("month"), price.alias("price"))
    sales = sales.filter(F.col("property_id").isNotNull() & F.col("month").isNotNull() & (F.col("price") > 0)).distinct()
    cells = sales.groupBy("property_id", "month").agg(F.count(F.lit(1)).alias("n"), F.sum(F.log(F.col("price").cast("double"))).alias("logs"))
    # A property has one entry per calendar month at most.
    homes = cells.groupBy("property_id").agg(F.collect_list(F.struct("month", "n", "logs")).alias("cells"), F.sum("n").alias("n"), F.sum("logs").alias("logs"))
    one = homes.select(F.col("n").alias("all_n"), F.col("logs").alias("all_logs"), "cells", F.explode("cells").alias("a"))
    pairs = one.select("all_n", F.col("a.month").alias("month"), F.col("a.n").alias("n"), F.explode("cells").alias("b"))
    shared = pairs.groupBy("month", F.col("b.month").alias("other")).agg(F.sum(F.col("n") * F.col("b.n") / F.col("all_n")).alias("weight")).collect()
    own = one.groupBy(F.col("a.month").alias("month")).agg(
        F.sum("a.n").alias("n"), F.sum(F.col("a.logs") - F.col("a.n") * F.col("all_logs") / F.col("all_n")).alias("excess")
    )
    months = sorted(own.collect(), key=lambda r: r.month)
    return comparables.sparkSession.createDataFrame(_index(months, shared), "month date, sales long, price_index double")


def _index(months: list, shared: list) -> list[tuple[date, int, float | None]]:
    if not months:
        return []
    place = {r.month: i for i, r in enumerate(months)}
    system = np.diag([float(r.n) for r in months])
    linked = np.zeros(system.shape, bool)
    for r in shared:
        system[place[r.month], place[r.other]] -= r.weight
        linked[place[r.month], place[r.other]] = True
    base = max(range(len(months)), key=lambda i: (months[i].n, -i))
    reached = np.arange(len(months)) == base
    while (more := linked[reached].any(axis=0) | reached).sum() > reached.sum():
        reached = more
    solved = np.flatnonzero(reached & (np.arange(len(months)) != base))
    levels = np.zeros(len(months))
    levels[solved] = np.linalg.solve(system[np.ix_(solved, solved)], np.array([months[i].excess for i in solved]))
    return [(r.month, r.n, float(100 * np.exp(levels[i])) if reached[i] else None) for i, r in enumerate(months)]
