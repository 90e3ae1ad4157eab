"""Audit stamps and new surrogate ids for rows a run adds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.numbering import number_rows
from loanbook.functions.text import ts_literal
from loanbook.policy import DEFAULT_CONTEXT, RunContext


def next_ids(new: DataFrame, current: DataFrame | None, key: str, natural_key: list[str]) -> DataFrame:
    """Give rows with a NULL ``key`` new ids above every id in ``current`` and ``new``.

    New ids are distinct and follow ascending ``natural_key`` order.  Rows that
    already carry a key keep it.  The maxima are one aggregate value each.
    """
    start = 1 + max(df.agg(F.max(key)).first()[0] or 0 for df in (current, new) if df is not None)
    cols = new.columns
    missing = new.filter(F.col(key).isNull())
    kept = new.filter(F.col(key).isNotNull())
    numbered = number_rows(missing.drop(key), natural_key, name=key, start=start)
    return kept.select(*cols).unionByName(numbered.select(*cols))


def stamp_audit_columns(
    new: DataFrame,
    current: DataFrame | None,
    key: str,
    natural_key: list[str],
    ctx: RunContext = DEFAULT_CONTEXT,
) -> DataFrame:
    """Fill creator, creation date and missing surrogate ids of new rows."""
    stamped = new.withColumns(
        {
            "created_by": F.coalesce(F.col("created_by"), F.lit(ctx.user)),
            "created_date": F.coalesce(F.col("created_date"), ts_literal(ctx.as_of)),
        }
    )
    return next_ids(stamped, current, key, natural_key)
