"""Findings: one row per loan (or cost group) and fired rule.

A :class:`Rule` holds the fixed texts of one check.  :func:`emit_findings`
turns a frame that carries one boolean column per rule into finding rows with
a single projection: every rule becomes ``when(fires, struct(...))`` inside one
array, the array is exploded and the NULLs dropped.  That keeps all rules in
one pass and inside whole-stage code generation, instead of a union of one
filtered branch per rule (which would repeat every join below it).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.decimals import OBSERVED
from loanbook.functions.text import ts_literal

FINDINGS_SCHEMA = T.StructType(
    [
        T.StructField("loan_id", T.StringType()),
        T.StructField("error_type", T.StringType()),
        T.StructField("error_severity", T.StringType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("validation_rule", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("user_action_required", T.StringType()),
        T.StructField("error_date", T.TimestampNTZType()),
        T.StructField("rule_id", T.StringType()),
        T.StructField("observed_value", OBSERVED),
    ]
)
FINDINGS_COLUMNS = FINDINGS_SCHEMA.fieldNames()


@dataclass(frozen=True)
class Rule:
    """Fixed texts of one check."""

    rule_id: str
    error_type: str
    severity: str
    field_name: str
    validation_rule: str
    message: str


@dataclass(frozen=True)
class Check:
    """A rule bound to the columns of one frame.

    ``fires`` must be a non-NULL boolean (wrap comparisons in
    ``coalesce(..., false)``).  ``observed``, ``message`` and ``field_name``
    override the rule's fixed values with per-row columns.
    """

    rule: Rule
    fires: Column
    observed: Column | None = None
    message: Column | None = None
    field_name: Column | None = None


def fired(predicate: Column) -> Column:
    """A rule predicate where a comparison with NULL does not fire."""
    return F.coalesce(predicate, F.lit(False))


def _texts(checks: list[Check], attr: str) -> Column:
    """A constant map from rule id to one of the rules' fixed texts."""
    pairs = []
    for c in checks:
        pairs += [F.lit(c.rule.rule_id), F.lit(getattr(c.rule, attr))]
    return F.create_map(*pairs)


def _hit(check: Check) -> Column:
    """What varies per row: rule id, observed value, message and field."""
    return F.struct(
        F.lit(check.rule.rule_id).alias("rule_id"),
        (check.observed.cast(OBSERVED) if check.observed is not None else F.lit(None).cast(OBSERVED)).alias(
            "observed_value"
        ),
        (check.message if check.message is not None else F.lit(None).cast("string")).alias("message"),
        (check.field_name if check.field_name is not None else F.lit(None).cast("string")).alias("field"),
    )


def emit_findings(df: DataFrame, checks: list[Check], as_of: datetime, loan_id: str = "loan_id") -> DataFrame:
    """One finding row per input row and fired check, in the findings layout.

    Each row carries only the rule id and the per-row values through the
    explode; the fixed texts are looked up from constant maps afterwards,
    which keeps the generated code small however many rules there are.
    """
    if not checks:
        return df.sparkSession.createDataFrame([], FINDINGS_SCHEMA)
    if len(checks) == 1:
        c = checks[0]
        hits = df.filter(c.fires).select(F.col(loan_id).cast("string").alias("loan_id"), _hit(c).alias("h"))
    else:
        items = [F.when(c.fires, _hit(c)) for c in checks]
        hits = (
            df.select(F.col(loan_id).cast("string").alias("loan_id"), F.explode(F.array(*items)).alias("h"))
            .filter(F.col("h").isNotNull())
        )
    rid = F.col("h.rule_id")
    return hits.select(
        "loan_id",
        F.element_at(_texts(checks, "error_type"), rid).alias("error_type"),
        F.element_at(_texts(checks, "severity"), rid).alias("error_severity"),
        F.coalesce(F.col("h.field"), F.element_at(_texts(checks, "field_name"), rid)).alias("field_name"),
        F.element_at(_texts(checks, "validation_rule"), rid).alias("validation_rule"),
        F.coalesce(F.col("h.message"), F.element_at(_texts(checks, "message"), rid)).alias("error_message"),
        F.lit("Y").alias("user_action_required"),
        ts_literal(as_of).alias("error_date"),
        rid.alias("rule_id"),
        F.col("h.observed_value").alias("observed_value"),
    )


def empty_findings(spark) -> DataFrame:
    return spark.createDataFrame([], FINDINGS_SCHEMA)
