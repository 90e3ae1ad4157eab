"""Per reference pool figures of the book."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOTAL = T.DecimalType(22, 2)
LTV = T.DecimalType(5, 2)


def reference_pool_totals(loans: DataFrame) -> DataFrame:
    """Number of loans and total balances per pool (NULL pool as its own row).

    These are the totals the pool table declares but never fills.  A plain
    aggregate: partial sums combine map-side, so a pool holding a large share
    of the book costs no more than any other.
    """
    return loans.groupBy("reference_pool_id").agg(
        F.count(F.lit(1)).alias("number_of_loans"),
        F.sum("current_upb").cast(TOTAL).alias("total_upb"),
        F.sum("original_upb").cast(TOTAL).alias("total_original_upb"),
    )


def pool_ltv_quantiles_approx(loans: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and median of the stored LTV per pool.

    ``percentile_approx`` keeps a mergeable quantile sketch per pool, so the
    work is distributed and the result's rank error is at most ``1/accuracy``
    of the pool's size.  ``n`` is exact.
    """
    q = F.percentile_approx("ltv", [0.25, 0.5, 0.75], accuracy)
    return (
        loans.filter(F.col("ltv").isNotNull())
        .groupBy("reference_pool_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "reference_pool_id",
            "n",
            F.col("_q")[0].cast(LTV).alias("p25"),
            F.col("_q")[1].cast(LTV).alias("p50"),
            F.col("_q")[2].cast(LTV).alias("p75"),
        )
    )
