"""A signed-off state of a data set: one digest for all documents, and proofs for each.

Every document is a leaf of a Merkle tree: its digest, and those of the up to
15 leaves beside it, make their parent's, and so on up to the subroot of its
source and the root of the data set.  Whoever holds the root can check a
document with nothing but the digests beside its path.

Up to 256 neighbouring nodes are handled as one row, a block.  It keeps each
of its levels as one string of hexadecimal digests; parents are digests of
fixed-width pieces of that string, and a node's siblings are what stands left
and right of it.  The blocks' topmost nodes are the leaves of the next round,
so no task ever sees more than a block, however many documents a source has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.numbering import number_rows
from loanbook.sources.storage import ensure_checkpoint_dir

# Nodes with one parent, bytes of a digest in hexadecimal, and levels of a block.
FANOUT, WIDTH, LEVELS = 16, 64, 2
BLOCK = FANOUT**LEVELS

_PATH = "array<struct<left: binary, right: binary>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of some values, each as its size in bytes, a colon and its text; ``-`` for null."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node.cast("binary"), beside["right"]), 256))


def siblings(path: Column) -> Column:
    """The digests along a path as one text, from the leaf up, left to right."""
    return F.aggregate(path, F.lit("").cast("binary"), lambda text, beside: F.concat(text, beside["left"], beside["right"]))


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / (FANOUT * WIDTH)).cast("int"))
    digests = F.transform(runs, lambda run: F.sha2(F.substring(level, run * FANOUT * WIDTH + 1, F.lit(FANOUT * WIDTH)), 256))
    return F.array_join(digests, "").cast("binary")


def _beside(level: Column, at: Column) -> Column:
    """What stands left and right of a node within its run of siblings."""
    nth = at % FANOUT
    left = F.substring(level, (at - nth) * WIDTH + 1, nth * WIDTH)
    return F.struct(left.alias("left"), F.substring(level, (at + 1) * WIDTH + 1, (FANOUT - 1 - nth) * WIDTH).alias("right"))


def _depth(leaves: Column) -> Column:
    """Levels above so many leaves: parents are made while several nodes remain."""
    return sum((leaves > FANOUT**level).cast("int") for level in range(16))


def _blocks(nodes: DataFrame, done: int) -> DataFrame:
    """Blocks of nodes that stand ``done`` levels above the leaves, with their own levels."""
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.max("depth").alias("depth"),
        F.sort_array(F.collect_list(F.struct("place", "digest", "item"))).alias("nodes"),
    )
    blocks = blocks.withColumn("level0", F.array_join("nodes.digest", "").cast("binary"))
    for i in range(LEVELS):
        level = F.col(f"level{i}")
        blocks = blocks.withColumn(f"level{i + 1}", F.when(F.col("depth") > done + i, _parents(level)).otherwise(level))
    return blocks.withColumn("nodes", F.transform("nodes", lambda n: F.struct(n["place"], n["item"]))).checkpoint(eager=True)


def _with_paths(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trees over nodes of ``tree``, ``place``, ``digest``, ``depth`` and ``item``.

    Returns the root of each tree, and for each item the path to it.
    """
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    rounds = []
    for done in range(0, max(deepest, 1), LEVELS):
        blocks = _blocks(nodes, done)
        rounds.append((done, blocks))
        top = F.col(f"level{LEVELS}").cast("string")
        nodes = blocks.select("tree", F.col("block").alias("place"), top.alias("digest"), "depth", F.lit(None).alias("item"))
    roots = nodes.select("tree", "digest")
    above = nodes.select("tree", F.col("place").alias("block"), F.array().cast(_PATH).alias("above"))
    for done, blocks in reversed(rounds):

        def path(node: Column, done: int = done) -> Column:
            at = (node["place"] - F.col("block") * BLOCK).cast("int")
            steps = [
                F.when(F.col("depth") > done + i, F.array(_beside(F.col(f"level{i}"), F.floor(at / FANOUT**i).cast("int")))).otherwise(F.array().cast(_PATH))
                for i in range(LEVELS)
            ]
            return F.concat(*steps, F.col("above"))

        found = F.transform("nodes", lambda n: F.struct(n["place"].alias("place"), n["item"].alias("item"), path(n).alias("path")))
        paths = blocks.join(above, ["tree", "block"]).select("tree", F.explode(found).alias("node")).select("tree", "node.*")
        above = paths.select("tree", F.col("place").alias("block"), F.col("path").alias("above"))
    return roots, paths.select("tree", "item", "path")


def dataset_manifest(
    docs: DataFrame,
    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
    doc_id: str = "doc_id",
    source: str = "source",
    also: tuple[str, ...] = (),
) -> DataFrame:
    """The digest of every document, and its path to the root of the data set.

    Leaves are digests of ``columns`` (:func:`record_digest`); those of one
    source stand by ascending ``doc_id``, rows with equal ids by digest, null
    first.  Sources stand by their bytes, null first.  Returns ``doc_id``,
    ``source``, ``leaf``, ``path``, ``subroot``, ``root`` and the columns named
    in ``also``, one row for each input row, whatever it holds; repeated rows
    are leaves of their own.  ``path`` has the digests left and right of each
    node on the way up, as :func:`folded` takes them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    c = lambda name: F.col(f"`{name}`")
    leaves = docs.select(
        c(source).alias("source"), c(doc_id).alias("doc_id"), record_digest(*map(c, columns)).alias("digest"), F.struct(F.lit(0).alias("_"), *map(c, also)).alias("also")
    )
    numbered = number_rows(leaves, ["source", "doc_id", "digest"], "number", 0)
    # A source is known by the number of its first leaf, so sources are in order.
    trees = numbered.groupBy(F.col("source").alias("of")).agg(F.min("number").alias("tree"), _depth(F.count(F.lit(1))).alias("depth"))
    nodes = numbered.join(trees, F.col("source").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("number") - F.col("tree")).alias("place"), "digest", "depth", F.struct("source", "doc_id", "digest", "also").alias("item")
    )
    subroots, paths = _with_paths(nodes)
    tops = number_rows(subroots, ["tree"], "place", 0)
    depth = _depth(F.lit(tops.count()))
    roots, tops_paths = _with_paths(tops.select(F.lit(0).alias("tree"), "place", "digest", depth.alias("depth"), F.struct("tree", "digest").alias("item")))
    above = tops_paths.join(roots.withColumnRenamed("digest", "root"), "tree").select(
        F.col("item.tree").alias("tree"), F.col("item.digest").alias("subroot"), F.col("path").alias("above"), "root"
    )
    item = F.col("item")
    return paths.join(above, "tree").select(
        item["doc_id"].alias(doc_id),
        item["source"].alias(source),
        item["digest"].alias("leaf"),
        F.concat("path", "above").alias("path"),
        "subroot",
        "root",
        *[item["also"][name].alias(name) for name in also],
    )
