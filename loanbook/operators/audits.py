"""Constraint audits: the checks a database enforces on write, run as jobs.

Parquet accepts any row, so keys, references, allowed values, required
columns, lengths and types are checked afterwards and the offending rows are
returned.  Each audit is one pass over its table; the reference audit is an
anti join against the distinct loan ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.schemas import DOMAINS, LOAN_REFERENCES, PRIMARY_KEYS, REQUIRED_COLUMNS, max_length, schema
from loanbook.sources.readers import fitted


def _as_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return col.cast("string")


def _row_key(df: DataFrame) -> Column:
    first = df.schema.fields[0]
    return _as_text(F.col(first.name), first.dataType)


def audit_primary_keys(df: DataFrame, table: str) -> DataFrame:
    """Key values that are NULL or held by more than one row."""
    keys = list(PRIMARY_KEYS[table])
    types = {f.name: f.dataType for f in df.schema.fields}
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    key_value = F.concat_ws("|", *[F.coalesce(_as_text(F.col(k), types[k]), F.lit("")) for k in keys])
    return (
        counted.withColumn("problem", F.when(any_null, F.lit("null_key")).when(F.col("rows") > 1, F.lit("duplicate_key")))
        .filter(F.col("problem").isNotNull())
        .select(F.lit(table).alias("table_name"), key_value.alias("key_value"), "rows", "problem")
    )


def audit_foreign_keys(tables: dict[str, DataFrame], book: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Non-NULL loan references that match no loan of the book or the batch.

    All references meet the known ids in one join.  Ids shrink to a tenth or
    less when they are shuffled, so tasks sized by shuffled bytes would hold far
    more than they seem to; here their number is fixed by the session's setting.
    """
    known = book.select("loan_id")
    if staged is not None:
        known = known.unionByName(staged.select("loan_id"))
    parts = []
    for table, column in LOAN_REFERENCES:
        df = tables.get(table)
        if df is None:
            continue
        names = [F.lit(table).alias("table_name"), F.lit(column).alias("column_name")]
        parts.append(df.select(*names, _row_key(df).alias("row_key"), F.col(column).alias("loan_id")))
    tasks = int(book.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    refs = reduce(DataFrame.unionByName, parts).filter("loan_id is not null").repartition(tasks, "loan_id")
    known = known.select("loan_id", F.lit(True).alias("_known")).repartition(tasks, "loan_id").distinct()
    # An anti join would be split into one for each reference, all in the same tasks.
    return refs.join(known.hint("merge"), "loan_id", "left").filter("_known is null").select("table_name", "column_name", "row_key", "loan_id")


def audit_domains(df: DataFrame, table: str) -> DataFrame:
    """Values outside a declared allowed list (exact match; NULL passes)."""
    checks = DOMAINS.get(table, {})
    items = [
        F.when(
            F.col(col).isNotNull() & ~F.col(col).isin(*allowed),
            F.struct(F.lit(col).alias("column_name"), F.col(col).cast("string").alias("value")),
        )
        for col, allowed in checks.items()
    ]
    if not items:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, row_key string, value string"
        )
    return (
        df.select(_row_key(df).alias("row_key"), F.explode(F.array(*items)).alias("v"))
        .filter(F.col("v").isNotNull())
        .select(F.lit(table).alias("table_name"), "v.column_name", "row_key", "v.value")
    )


def audit_columns(df: DataFrame, table: str) -> DataFrame:
    """NULLs in required columns, over-long strings and values that do not
    fit their declared type, one row per row, column and problem.

    ``df`` may hold raw values (for example text read from CSV); each declared
    column is tested as delivered.
    """
    declared = schema(table)
    present = {f.name: f.dataType for f in df.schema.fields}
    required = set(REQUIRED_COLUMNS.get(table, ()))

    def issue(column: str, problem: str, value: Column) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"), F.lit(problem).alias("problem"), value.cast("string").alias("value")
        )

    items = []
    for f in declared.fields:
        if f.name not in present:
            continue
        col = F.col(f.name)
        source = present[f.name]
        value = _as_text(col, source)
        if f.name in required:
            items.append(F.when(col.isNull(), issue(f.name, "null", F.lit(None))))
        limit = max_length(f)
        if limit and isinstance(f.dataType, T.StringType):
            items.append(F.when(F.length(value) > limit, issue(f.name, "too_long", value)))
        if source != f.dataType and not isinstance(f.dataType, T.StringType):
            raw = F.when(F.trim(value) != "", col) if isinstance(source, T.StringType) else col
            items.append(F.when(raw.isNotNull() & fitted(col, source, f.dataType).isNull(), issue(f.name, "bad_type", value)))
    out_schema = "table_name string, column_name string, row_key string, problem string, value string"
    if not items:
        return df.sparkSession.createDataFrame([], out_schema)
    arr = F.array(*items)
    return (
        df.select(_row_key(df).alias("row_key"), F.explode(arr).alias("v"))
        .filter(F.col("v").isNotNull())
        .select(F.lit(table).alias("table_name"), "v.column_name", "row_key", "v.problem", "v.value")
    )


def staged_duplicate_report(staged: DataFrame, book: DataFrame | None = None) -> DataFrame:
    """Staged loan ids that occur more than once in a batch, for data owners.

    One row per repeated id: how many staged rows hold it, how many of them
    are distinct rows (NULLs equal), the columns whose values differ between
    its rows (in staged column order; a column that is NULL in some rows and
    filled in others differs), and whether the id is already booked.  Values
    are compared as delivered, so ``fixed`` and ``Fixed`` differ.

    Exact copies are collapsed first, an aggregate that combines them map-side,
    so an id repeated in a large share of the rows never reaches one task as
    raw rows; the per-id aggregate then holds only counts, minima and maxima.
    The book is probed with the repeated ids alone (an existence join).
    """
    names = [f.name for f in staged.schema.fields]
    others = [n for n in names if n != "loan_id"]
    distinct_rows = (
        staged.filter(F.col("loan_id").isNotNull()).groupBy(*names).agg(F.count(F.lit(1)).alias("_copies"))
    )
    aggs = [F.sum("_copies").alias("staged_rows"), F.count(F.lit(1)).alias("distinct_rows")]
    for n in others:
        aggs += [F.min(n).alias(f"_min_{n}"), F.max(n).alias(f"_max_{n}"), F.count(n).alias(f"_n_{n}")]
    per_id = distinct_rows.groupBy("loan_id").agg(*aggs).filter(F.col("staged_rows") > 1)

    def differs(n: str) -> Column:
        filled = F.col(f"_n_{n}")
        return (F.col(f"_min_{n}") != F.col(f"_max_{n}")) | ((filled > 0) & (filled < F.col("distinct_rows")))

    report = per_id.select(
        "loan_id",
        F.col("staged_rows").cast("long").alias("staged_rows"),
        F.col("distinct_rows").cast("long").alias("distinct_rows"),
        F.array_compact(F.array(*[F.when(differs(n), F.lit(n)) for n in others])).alias("differing_columns"),
    )
    if book is None:
        return report.withColumn("already_booked", F.lit(False))
    # An EXISTS subquery plans as an existence join: one pass over the
    # report, no fan-out even if the book repeated an id.
    booked = book.select("loan_id").alias("_book").where(F.col("_book.loan_id") == F.col("_rep.loan_id").outer())
    return report.alias("_rep").withColumn("already_booked", booked.exists())
