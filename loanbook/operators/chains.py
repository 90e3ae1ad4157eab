"""Refinance chains: from each book loan to the last loan of its chain.

Each book loan has at most one outgoing edge, its ``refinanced_loan_id``, so
the links form a functional graph.  Chains are followed by pointer jumping:
every round joins the pending loans with the state of the loan they point at,
which doubles the distance covered, so a chain of length L resolves in about
log2(L) rounds instead of L.  Each round's state is checkpointed to the shared
folder, which bounds the lineage and survives lost executors.

A chain ends at a loan without an edge (NULL target) or at a target that is
not in the book (that target is then final).  Loans that never reach an end
lie on, or lead into, a cycle: ``cycle`` is true, ``final_loan_id`` is NULL and
``hops`` counts the edges followed before a loan would repeat, i.e. the
number of distinct loans on the walk minus one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.sources.storage import ensure_checkpoint_dir

_STATE = ["node", "ptr", "hops", "done", "final"]


def _jump(state: DataFrame) -> tuple[DataFrame, int, int]:
    """One pointer-jumping round.  Returns (state, resolved loans, pending).

    The counts are read from the checkpointed state, so the round's join runs
    once.
    """
    pend = state.filter(~F.col("done"))
    target = state.select(
        F.col("node").alias("_t"),
        F.col("ptr").alias("_t_ptr"),
        F.col("hops").alias("_t_hops"),
        F.col("done").alias("_t_done"),
        F.col("final").alias("_t_final"),
    )
    moved = pend.join(target, F.col("ptr") == F.col("_t")).select(
        "node",
        F.when(F.col("_t_done"), F.lit(None).cast("string")).otherwise(F.col("_t_ptr")).alias("ptr"),
        (F.col("hops") + F.col("_t_hops")).alias("hops"),
        F.col("_t_done").alias("done"),
        F.when(F.col("_t_done"), F.col("_t_final")).alias("final"),
    )
    nxt = state.filter(F.col("done")).unionByName(moved).checkpoint(eager=True)
    done, pending = _counts(nxt)
    return nxt, done, pending


def _counts(state: DataFrame) -> tuple[int, int]:
    row = state.agg(F.count_if(F.col("done")).alias("d"), F.count_if(~F.col("done")).alias("p")).first()
    return row["d"] or 0, row["p"] or 0


def _resolve(state: DataFrame) -> DataFrame:
    """Jump until no pending loan can still reach an end: a round that
    resolves no loan leaves every pending loan pointing at pending loans,
    and so does every later round."""
    done, pending = _counts(state)
    while pending:
        state, now_done, pending = _jump(state)
        if now_done == done:
            break
        done = now_done
    return state


def _cycle_hops(unresolved: DataFrame, edges: DataFrame) -> DataFrame:
    """``hops`` for loans that reach a cycle: tail length + cycle length - 1."""
    succ = edges.join(unresolved.select(F.col("node").alias("loan_id")), "loan_id", "left_semi").select(
        F.col("loan_id").alias("node"), F.col("refinanced_loan_id").alias("ptr")
    )
    # 1. The cycle loans: the image of succ^(2^k) stops shrinking exactly when
    #    it has reached the cycles.
    walk = succ.checkpoint(eager=True)
    size = walk.select("ptr").distinct().count()
    while True:
        nxt = (
            walk.alias("a")
            .join(walk.alias("b"), F.col("a.ptr") == F.col("b.node"))
            .select(F.col("a.node").alias("node"), F.col("b.ptr").alias("ptr"))
            .checkpoint(eager=True)
        )
        new_size = nxt.select("ptr").distinct().count()
        walk = nxt
        if new_size == size:
            break
        size = new_size
    on_cycle = walk.select(F.col("ptr").alias("node")).distinct()
    # 2. Cycle length: label every cycle loan with the least id on its cycle
    #    (min over windows of doubling length), then count loans per label.
    ring = succ.join(on_cycle, "node", "left_semi").withColumn(
        "label", F.least(F.col("node"), F.col("ptr"))
    ).checkpoint(eager=True)
    while True:
        nxt = (
            ring.alias("a")
            .join(ring.alias("b"), F.col("a.ptr") == F.col("b.node"))
            .select(
                F.col("a.node").alias("node"),
                F.col("b.ptr").alias("ptr"),
                F.least(F.col("a.label"), F.col("b.label")).alias("label"),
            )
            .checkpoint(eager=True)
        )
        changed = (
            nxt.alias("n")
            .join(ring.alias("o"), "node")
            .filter(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        ring = nxt
        if changed == 0:
            break
    lengths = ring.groupBy("label").agg(F.count(F.lit(1)).alias("cycle_len"))
    entry_len = ring.select("node", "label").join(lengths, "label").select(
        F.col("node").alias("entry"), "cycle_len"
    )
    # 3. Tail length: resolve again with the cycle loans as chain ends.
    cyc = on_cycle.withColumn("_c", F.lit(True))
    state = (
        succ.join(cyc, "node", "left")
        .select(
            "node",
            F.when(F.col("_c"), F.lit(None).cast("string")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(F.col("_c"), F.lit(0)).otherwise(F.lit(1)).alias("hops"),
            F.coalesce(F.col("_c"), F.lit(False)).alias("done"),
            F.when(F.col("_c"), F.col("node")).alias("final"),
        )
        .checkpoint(eager=True)
    )
    tails = _resolve(state)
    return tails.join(entry_len, F.col("final") == F.col("entry")).select(
        "node", (F.col("hops") + F.col("cycle_len") - 1).cast("int").alias("hops")
    )


def refinance_chain_resolution(book: DataFrame) -> DataFrame:
    """Final loan of each book loan's refinance chain, hops and cycle flag.

    ``book`` carries ``loan_id`` and ``refinanced_loan_id`` (after the mapping
    has been applied).
    """
    ensure_checkpoint_dir(book.sparkSession)
    edges = book.select("loan_id", "refinanced_loan_id").filter(F.col("loan_id").isNotNull())
    known = edges.select(F.col("loan_id").alias("_k"), F.lit(True).alias("_in_book")).distinct()
    t = F.col("refinanced_loan_id")
    start = (
        edges.join(known, t == F.col("_k"), "left")
        .select(
            F.col("loan_id").alias("node"),
            F.when(t.isNotNull() & F.col("_in_book").isNotNull(), t).alias("ptr"),
            F.when(t.isNull(), F.lit(0)).otherwise(F.lit(1)).alias("hops"),
            (t.isNull() | F.col("_in_book").isNull()).alias("done"),
            F.when(t.isNull(), F.col("loan_id")).when(F.col("_in_book").isNull(), t).alias("final"),
        )
        .checkpoint(eager=True)
    )
    state = _resolve(start)
    unresolved = state.filter(~F.col("done"))
    has_cycles = unresolved.limit(1).count() > 0
    resolved = state.filter(F.col("done")).select(
        F.col("node").alias("loan_id"),
        F.col("final").alias("final_loan_id"),
        F.col("hops").cast("int").alias("hops"),
        F.lit(False).alias("cycle"),
    )
    if not has_cycles:
        return resolved
    cyclic = _cycle_hops(unresolved, edges).select(
        F.col("node").alias("loan_id"),
        F.lit(None).cast("string").alias("final_loan_id"),
        "hops",
        F.lit(True).alias("cycle"),
    )
    return resolved.unionByName(cyclic)
