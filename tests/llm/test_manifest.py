"""The manifest equals a tree built leaf by leaf, and tells changed documents."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from loanbook.llm.manifest import dataset_manifest, folded, record_digest, siblings

COLUMNS = ("doc_id", "source", "text")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def record(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and for each leaf the digests beside its path."""
    level, beside = [(leaf, [i]) for i, leaf in enumerate(leaves)], [""] * len(leaves)
    while len(level) > 1:
        above = []
        for at in range(0, len(level), 16):
            run = level[at : at + 16]
            for k, (_, under) in enumerate(run):
                for i in under:
                    beside[i] += "".join(d for j, (d, _) in enumerate(run) if j != k)
            above.append((digest(*(d for d, _ in run)), [i for _, under in run for i in under]))
        level = above
    return level[0][0], beside


def manifest_of(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted((r[0] is not None, r[0] or 0, record(*r)) for r in rows if r[1] == s) for s in sources}
    trees = {s: tree([leaf for *_, leaf in leaves[s]]) for s in sources}
    root, beside = tree([trees[s][0] for s in sources])
    out = []
    for s, top in zip(sources, beside, strict=True):
        for (known, i, leaf), own in zip(leaves[s], trees[s][1], strict=True):
            out.append((i if known else None, leaf, digest(own, top), trees[s][0], root))
    return out


def test_equals_a_tree_built_leaf_by_leaf(spark):
    rows = [(i, "large", f"text {i} é") for i in range(700)] + [(i, f"s{i % 17}", "x" * i) for i in range(700, 760)]
    # One leaf alone, rows without source, id or text, repeated rows and ids, and a long text.
    rows += [(900, "Ä", ""), (None, "large", None), (None, None, "b"), (5, None, None), (5, None, None), (5, None, "c"), (6, "", "long " * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns({"tree": F.lit("mine"), "place": F.lit(1)})
    found = dataset_manifest(docs.repartition(7), COLUMNS, also=("tree",))
    assert found.columns == ["doc_id", "source", "leaf", "path", "subroot", "root", "tree"]
    found = found.select("doc_id", "leaf", F.sha2(siblings(F.col("path")), 256), "subroot", "root", (folded(F.col("leaf"), F.col("path")) == F.col("root")).alias("ok"), "tree")
    got = [tuple(r) for r in found.collect()]
    assert all(ok and mine == "mine" for *_, ok, mine in got)
    order = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted((r[:5] for r in got), key=order) == sorted(manifest_of(rows), key=order)


def test_a_changed_document_leads_elsewhere(spark):
    docs = spark.createDataFrame([(i, "a", f"Text {i}") for i in range(40)], "doc_id long, source string, text string")
    docs = docs.withColumn("now", record_digest(F.col("doc_id"), F.col("source"), F.when(F.col("doc_id") == 7, "text 7").otherwise(F.col("text"))))
    found = dataset_manifest(docs, COLUMNS, also=("now",)).withColumn("same", folded(F.col("now"), F.col("path")) == F.col("root"))
    assert [r.doc_id for r in found.filter("not same").collect()] == [7]


def test_no_documents(spark):
    assert dataset_manifest(spark.createDataFrame([], "doc_id long, source string, text string"), COLUMNS).count() == 0
