"""Reading inputs into their declared layouts.

``typed`` projects a frame onto a table's declared columns and types and
leaves values as delivered.  ``conform_schema`` additionally turns empty
strings into NULL and values that cannot be read as their type into NULL, the
way the loan book stores them.  Both are a single ``select``: no row is ever
dropped, and the audit jobs report what was lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.schemas import schema

STAGED_TABLES = ("loan_staging", "external_loan_source_file")


_EXACT = T.DecimalType(38, 10)


def fitted(value: Column, source: T.DataType, target: T.DataType) -> Column:
    """``value`` as ``target``, or NULL where that would change a number.

    Text is read without blanks around it; a blank text is no value.
    """
    if isinstance(source, T.StringType):
        value = F.when(F.trim(value) != "", F.trim(value))
    out = value.try_cast(target)
    if isinstance(target, T.NumericType):
        return F.when(out.cast(_EXACT) == value.try_cast(_EXACT), out)
    return out


def _column(df: DataFrame, field: T.StructField, empty_as_null: bool):
    present = {c.lower(): c for c in df.columns}
    name = present.get(field.name.lower())
    if name is None:
        return F.lit(None).cast(field.dataType).alias(field.name)
    col = F.col(f"`{name}`")
    source = df.schema[name].dataType
    if isinstance(field.dataType, T.StringType):
        out = col if isinstance(source, T.StringType) else col.cast("string")
        if empty_as_null:
            out = F.when(out == "", F.lit(None).cast("string")).otherwise(out)
        return out.alias(field.name)
    if source == field.dataType:
        return col.alias(field.name)
    return fitted(col, source, field.dataType).alias(field.name)


def typed(df: DataFrame, table: str) -> DataFrame:
    """``df`` with exactly the declared columns of ``table``, values kept."""
    return df.select(*[_column(df, f, empty_as_null=False) for f in schema(table).fields])


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Fit any frame to a declared table layout.

    The result has the table's columns in declared order and types.  A missing
    column is NULL, an empty string becomes NULL and a value that does not fit
    its type becomes NULL; nothing else changes and no row is dropped.  Run
    :func:`loanbook.operators.audits.audit_columns` on the input first to
    report the values that were lost.
    """
    return df.select(*[_column(df, f, empty_as_null=True) for f in schema(table).fields])


def _counting_unreadable(df: DataFrame, table: str, found: Observation) -> DataFrame:
    """``df``; once it is read, ``found`` has the number of ``rows`` and of unreadable values by column."""
    counts = [F.count(F.lit(1)).alias("rows")]
    present = {c.lower(): c for c in df.columns}
    for field in schema(table).fields:
        name = present.get(field.name.lower())
        source = df.schema[name].dataType if name else field.dataType
        if source == field.dataType or isinstance(field.dataType, T.StringType):
            continue
        value = F.col(f"`{name}`")
        given = F.trim(value) != "" if isinstance(source, T.StringType) else value.isNotNull()
        counts.append(F.count_if(given & fitted(value, source, field.dataType).isNull()).alias(field.name))
    return df.observe(found, *counts)


def read_loan_inputs(
    spark: SparkSession,
    path: str,
    table: str = "loan_staging",
    fmt: str = "parquet",
    empty_as_null: bool = True,
    unreadable: Observation | None = None,
) -> DataFrame:
    """Read staged loans or the refinance mapping with the declared layout.

    ``fmt`` is ``"parquet"`` or ``"csv"`` (with a header line).  CSV fields are
    read as text and then converted, so an unreadable value becomes NULL
    rather than failing the read or dropping the record.  Every input record
    gives one output row.

    ``unreadable`` is filled by the first action on the result, in the same
    pass: ``unreadable.get`` then has the number of ``rows`` and, by column,
    of values that could not be read as their type.
    """
    if fmt == "csv":
        raw = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path)
    elif fmt == "parquet":
        raw = spark.read.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}; use 'csv' or 'parquet'")
    if unreadable is not None:
        raw = _counting_unreadable(raw, table, unreadable)
    if empty_as_null:
        return conform_schema(raw, table)
    return typed(raw, table)


# The valid property valuation codes: appraisal (A), desktop (C), property
# data collection (P), refinance waiver (R), waiver (W) and other (O).
VALUATION_CODES = ("A", "C", "P", "R", "W", "O")


def valuation_method_codes(spark: SparkSession, lookup: DataFrame | None = None) -> DataFrame:
    """The valuation-code lookup as the checks use it.

    With a lookup table its rows are returned unchanged; without one, the six
    known codes are seeded with NULL descriptions.
    """
    if lookup is not None:
        return lookup.select("valuation_code", "valuation_description")
    rows = [(code, None) for code in VALUATION_CODES]
    return spark.createDataFrame(
        rows,
        T.StructType(
            [T.StructField("valuation_code", T.StringType()), T.StructField("valuation_description", T.StringType())]
        ),
    )
