"""Each job with reference SQL returns exactly the rows the SQL states.

The SQL runs in DuckDB over the same Parquet tables, with integer-cent
arithmetic for every threshold and rounding, so the comparison is exact
(decimals are compared to 6 places).  Two empty results would always match,
so every job except the listing must return rows at sf0.01.
"""

from __future__ import annotations

import pytest

from loanbook.plans import jobs
from loanbook.sql import oracle_queries
from oracle import compare, data_dir

SQL = oracle_queries()
MAY_BE_EMPTY = {"fixed_rate_band", "credit_score_range", "co_borrower_score_range", "missing_borrower"}


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name):
    job = getattr(jobs, name)
    total, spark_only, duck_only = compare(job(spark, data_dir("sf0.01")), SQL[name], data_dir("sf0.01"))
    assert not spark_only, f"rows only in Spark: {list(spark_only)[:3]}"
    assert not duck_only, f"rows only in DuckDB: {list(duck_only)[:3]}"
    if name not in MAY_BE_EMPTY:
        assert total > 0


@pytest.mark.parametrize("name", sorted(SQL))
def test_odd_tables_match(spark, name):
    """The small copy with NULLs, repeated rows and repeated keys; every job
    returns rows there."""
    total, spark_only, duck_only = compare(getattr(jobs, name)(spark, data_dir("odd")), SQL[name], data_dir("odd"))
    assert not spark_only and not duck_only
    assert total > 0
