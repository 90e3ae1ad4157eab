"""Whether modified loans fare better than similar ones that were not modified."""

from __future__ import annotations

import logging
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.sources.storage import ensure_checkpoint_dir, stored

log = logging.getLogger(__name__)

# Loans are compared within these, by the sum of three differences: one point of
# interest rate weighs as much as 10 points of LTV or 50 of credit score.  In
# units of 1/10,000 all of them are whole numbers.
GROUP = ["loan_type", "loan_term", "year"]
UNITS = {"interest_rate": 10_000, "ltv": 1_000, "borrower_credit_score": 200}
SCALE = 10_000
AXES = ["x", "y", "z"]

# Each level of the tree cuts these many bits off a place.  The lowest cells are
# 256 units wide, which bounds the loans in them: rates and LTVs go in steps of 10
# units and scores in steps of 200.
BITS = (8, 2, 2, 2, 2)


def _placed(loans: DataFrame) -> DataFrame:
    """Loans with their group and place; those that lack any of it are left out."""
    places = {axis: (F.col(name) * unit).cast("long") for axis, (name, unit) in zip(AXES, UNITS.items(), strict=True)}
    return loans.withColumns({"year": F.year("origination_date"), **places}).dropna(subset=GROUP + AXES)


def _gap(of) -> Column:
    """How far a loan is from a box, whose sides ``of`` gives by name."""
    sides = [(of(f"low_{a}"), F.col(f"own_{a}"), of(f"high_{a}")) for a in AXES]
    return reduce(add, [F.greatest(low - own, own - high, F.lit(0)) for low, own, high in sides])


def _tree(loans: DataFrame) -> list[DataFrame]:
    """The loans' places in cells within cells, from whole groups down.

    A row is a cell with its ``parts``: smaller cells, each with the box around
    its loans, or on the last level places, each with its loan of smallest id.
    """
    parts = _placed(loans).groupBy(*GROUP, *AXES).agg(F.min(F.struct("loan_id", "origination_date")).alias("match"))
    held, low, high = [*AXES, "match"], AXES, AXES
    levels = []
    for bits in (*BITS, None):
        cell = [F.shiftright(axis, bits).alias(f"cell_{axis}") for axis in AXES] if bits else []
        box = [f(c).alias(f"{name}_{a}") for name, f, ends in (("low", F.min, low), ("high", F.max, high)) for a, c in zip(AXES, ends, strict=True)]
        cells = parts.groupBy(*GROUP, *cell).agg(F.collect_list(F.struct(*held)).alias("parts"), *box)
        levels.insert(0, stored(cells, "cells"))
        if bits:
            low, high = [f"low_{a}" for a in AXES], [f"high_{a}" for a in AXES]
            parts = levels[0].select(*GROUP, *[F.col(f"cell_{a}").alias(a) for a in AXES], *low, *high)
            held = [*AXES, *low, *high]
    return [levels[0].select(*GROUP, "parts"), *[cells.select(*GROUP, *[f"cell_{a}" for a in AXES], "parts") for cells in levels[1:]]]


def nearest_loans(wanted: DataFrame, offered: DataFrame) -> DataFrame:
    """For each wanted loan the nearest offered one of its group, then the smallest id.

    Both have ``loan_id``, ``origination_date`` and the compared columns.  The
    offered loans form a tree of cells, each a box around its loans.  Wanted
    loans go down it twice.  First each follows a single branch, the one whose
    box is nearest, to a loan that is close.  Then it looks into every cell
    that may hold one at least as close, which are few.  So the rows that are
    moved follow the number of loans, however many a group has.

    Returns ``loan_id``, ``distance`` (in units of 1/10,000) and ``match``, a
    struct of ``loan_id`` and ``origination_date``; no row without a match.
    """
    *upper, last = _tree(offered)
    place, cell = GROUP + [f"own_{a}" for a in AXES], [f"cell_{a}" for a in AXES]
    asked = _placed(wanted).select("loan_id", *GROUP, *[F.col(a).alias(f"own_{a}") for a in AXES])
    # A place is a small row with much to compute, so tasks aren't dealt out by size.
    tasks = int(offered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    off = lambda of: reduce(add, [F.abs(of(a) - F.col(f"own_{a}")) for a in AXES])
    nearest = F.array_min(F.transform("parts", lambda part: F.struct(_gap(part.getField).alias("gap"), *[part[a].alias(a) for a in AXES])))
    branch, key = asked.select(*place).repartition(tasks, *place).distinct(), GROUP
    for cells in upper:
        # Never NULL; saying so keeps the join from searching the parts again to find out.
        down = [F.coalesce(f"part.{a}", F.lit(0)).alias(c) for a, c in zip(AXES, cell, strict=True)]
        branch, key = branch.join(cells, key).select(*place, nearest.alias("part")).select(*place, *down), GROUP + cell
    close = F.array_min(F.transform("parts", lambda part: off(part.getField))).alias("close")
    left, key = branch.join(last, key).select(*place, close), GROUP
    for cells in upper:
        left = left.join(cells, key).select(*place, "close", F.inline("parts")).filter(_gap(F.col) <= F.col("close"))
        left, key = left.select(*place, "close", *[F.col(a).alias(c) for a, c in zip(AXES, cell, strict=True)]), GROUP + cell
    left = left.join(last, key).select(*place, "close", F.inline("parts")).withColumn("distance", off(F.col)).filter("distance <= close")
    found = left.groupBy(*place).agg(F.min(F.struct("distance", "match")).alias("best"))
    return asked.join(found, place).select("loan_id", "best.*")


def _late_within(pairs: DataFrame, late: DataFrame, loan: str, since: str, name: str, days: int) -> DataFrame:
    """The ``loan_id`` of pairs whose ``loan`` turns delinquent within ``days`` after ``since``."""
    dated = late.select(F.col("loan_id").alias("late_id"), "status_date")
    after = (F.col("status_date") > F.col(since)) & (F.col("status_date") <= F.col(since) + F.expr(f"interval {days} days"))
    return pairs.join(dated, (F.col(loan) == F.col("late_id")) & after, "left_semi").select("loan_id", F.lit(True).alias(name))


def modification_effect(loans: DataFrame, modifications: DataFrame, statuses: DataFrame, days: int = 365) -> DataFrame:
    """Each modified loan with the most similar unmodified one, and which of them turned delinquent.

    A loan counts as modified from its earliest modification flagged ``Y`` that
    isn't dated before its origination.  Its match is observed from the same
    age on.  NULL in a compared column leaves a loan without a match and rules
    it out as one.  Both delinquency rates over all pairs are logged.
    """
    ensure_checkpoint_dir(loans.sparkSession)
    flagged = modifications.filter(F.col("modification_flag") == "Y").select("loan_id", "modification_date")
    book = loans.select("loan_id", "origination_date", "loan_type", "loan_term", *UNITS)
    first = flagged.groupBy("loan_id", "modification_date").count().join(book.select("loan_id", "origination_date"), "loan_id")
    first = first.filter("modification_date >= origination_date").groupBy("loan_id").agg(F.min("modification_date").alias("modification_date"))
    modified = book.join(first, "loan_id")
    found = nearest_loans(modified, book.join(flagged, "loan_id", "left_anti"))
    same_age = F.expr("match.origination_date + (modification_date - origination_date)")
    pairs = modified.join(found, "loan_id", "left").select(
        "loan_id", "modification_date", F.col("match.loan_id").alias("match_id"), (F.col("distance") / SCALE).cast("decimal(12,4)").alias("distance"), same_age.alias("match_since")
    ).checkpoint()
    late = statuses.filter(F.col("delinquency_flag") == "Y")
    own = _late_within(pairs, late, "loan_id", "modification_date", "own", days)
    other = _late_within(pairs, late, "match_id", "match_since", "other", days)
    effect = pairs.join(own, "loan_id", "left").join(other, "loan_id", "left").select(
        "loan_id",
        "modification_date",
        F.coalesce("own", F.lit(False)).alias("delinquent"),
        "match_id",
        "distance",
        F.when(F.col("match_id").isNotNull(), F.coalesce("other", F.lit(False))).alias("match_delinquent"),
    ).checkpoint()
    rates = delinquency_rates(effect).first()
    log.info("%d pairs; delinquent: %s of modified loans, %s of their matches", rates.pairs, rates.modified_rate, rates.match_rate)
    return effect


def delinquency_rates(effect: DataFrame) -> DataFrame:
    """One row: matched pairs, and the share of delinquent loans on either side (NULL without pairs)."""
    share = lambda name: F.avg(F.col(name).cast("int"))
    return effect.filter("match_id is not null").agg(
        F.count(F.lit(1)).alias("pairs"), share("delinquent").alias("modified_rate"), share("match_delinquent").alias("match_rate")
    )
