"""Groups of documents that share most of their word sequences.

Documents are sets of shingles (runs of words).  Those with equal sets are one
node.  Circulant MinHash gives each node its signature: one permutation
scatters the shingles over a circle, and a second one, turned a bit further
each time, ranks them again for every coordinate.  Nodes that agree in a band
of coordinates are candidates, and full sets decide.

Candidates are not paired with each other at once.  First each bucket's members
are compared with one of them, which joins groups of copies of any size.  Only
members that are still apart then meet, in blocks, and finer signatures sort
out most of these pairs inside the task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.components import connected_components
from loanbook.llm.words import GOLDEN, blocks, find_words, mixed
from loanbook.sources.storage import ensure_checkpoint_dir

# Coordinates in a band, and the chance to miss a pair at the threshold.
BAND_ROWS, MISS = 4, 1e-5

# Coordinates of the finer signature, of which one bit each is kept, and how
# many standard deviations below the threshold a pair may look and still be
# compared (4.3 miss about as many pairs as the bands do).
SKETCH, DEVIATIONS = 4096, 4.3

# Members of a bucket that meet in one task.
BLOCK = 2048

# Steps by which the second permutation is turned (an odd number).
TURN = 0x9E3779B1


def _ranked(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers (that of MurmurHash3)."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def signatures(shingles: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """``count`` coordinates (rows) of sets that lie one after the other.

    ``first`` has each set's first shingle; none may be empty.
    """
    placed = (shingles >> np.uint64(32)).astype(np.uint32)
    turns = (np.arange(count, dtype=np.uint64) * np.uint64(TURN)).astype(np.uint32)
    out = np.empty((count, len(first)), np.uint32)
    for low in range(0, len(first), 256):  # pieces that stay in the processor's cache
        part = first[low : low + 256]
        end = first[low + 256] if low + 256 < len(first) else len(placed)
        for k, turn in enumerate(turns):
            out[k, low : low + 256] = np.minimum.reduceat(_ranked(placed[part[0] : end] + turn), part - part[0])
    return out


def band_keys(signature: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One number for each set (row) and band (column)."""
    keys = []
    for band in range(len(signature) // rows):
        key = np.full(signature.shape[1], band, np.uint64)
        for row in signature[band * rows : (band + 1) * rows]:
            key = mixed(key * GOLDEN + row)
        keys.append(key.view(np.int64))
    return np.stack(keys, axis=1)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Distinct hashes of ``size`` words in a row; of all words if there are fewer."""
    words = find_words(texts, lower=True)
    whole = np.flatnonzero(words.whole(size))
    hashes = words.windows(size)[whole]
    cuts = np.searchsorted(whole, words.first)
    out = []
    for a, b, low, high in zip(cuts[:-1], cuts[1:], words.first[:-1], words.first[1:], strict=True):
        if a < b:
            out.append(np.unique(hashes[a:b]))
        else:
            short = np.full(1, high - low, np.uint64)
            for h in words.hashes[low:high]:
                short = mixed(short * GOLDEN + h)
            out.append(short[: high - low])
    return out


def _offsets(sets: list[np.ndarray]) -> np.ndarray:
    return np.cumsum([0] + [len(s) for s in sets[:-1]])


def _signed(size: int, bands: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                sets = shingle_sets(part.column("text"), size)
                full = [s for s in sets if len(s)]
                keys = iter(band_keys(signatures(np.concatenate(full), _offsets(full), bands * BAND_ROWS)) if full else ())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("text_key"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                        pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "text_key", "n_shingles", "node", "bands"],
                )

    return signed


def _sketched(size: int, bands: int):
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            # Repeated rows meet in one task; one of them is enough.
            nodes = batch.column("node").to_pylist()
            new = [i for i, node in enumerate(nodes) if node not in seen and not seen.add(node)]
            for part in blocks(batch.take(pa.array(new, pa.int64()))):
                sets = shingle_sets(part.column("text"), size)
                fine = signatures(np.concatenate(sets), _offsets(sets), SKETCH)
                bits = np.packbits((fine & np.uint32(1)).astype(bool), axis=0).T
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("node"),
                        pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                        pa.array([x.tobytes() for x in bits], pa.binary()),
                        pa.array(list(band_keys(fine[: bands * BAND_ROWS])), pa.list_(pa.int64())),
                    ],
                    ["node", "shingles", "sketch", "bands"],
                )

    return sketched


def _likely_pairs(percent: int):
    """Pairs of one block of a bucket that are apart and look similar enough.

    A pair that meets in several buckets counts in the first of its bands.
    """
    differ = (1 - percent / 100) / 2  # as different minima still have equal bits half of the time
    most = SKETCH * differ + DEVIATIONS * math.sqrt(SKETCH * differ * (1 - differ))

    def paired(rows: pa.Table) -> tuple[list, list]:
        nodes, sizes = rows.column("node").to_pylist(), rows.column("size").to_numpy()
        fine = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(len(nodes), -1)
        bands = rows.column("bands").combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        bucket = rows.column("bucket")[0].as_py()
        groups = np.unique(rows.column("component").to_pylist(), return_inverse=True)[1]
        sides = rows.column("side").to_numpy()
        crossing = sides.min() != sides.max()
        a, b = [], []
        for i in range(len(nodes) - 1):
            others = i + 1 + np.flatnonzero((groups[i + 1 :] != groups[i]) & (not crossing or sides[i + 1 :] != sides[i]))
            others = others[100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])]
            others = others[np.bitwise_count(fine[others] ^ fine[i]).sum(axis=1, dtype=np.int64) <= most]
            others = others[bands[i, np.argmax(bands[others] == bands[i], axis=1)] == bucket]
            a += [nodes[i]] * len(others)
            b += [nodes[j] for j in others]
        return a, b

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by block; one may go on in the next batch."""
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            keys = rows.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist()]
            a, b = [], []
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                more = paired(rows.slice(low, high - low))
                a += more[0]
                b += more[1]
            waiting = rows.slice(cuts[-1])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])
        if waiting is not None and waiting.num_rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in paired(waiting)], ["a", "b"])

    return found


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    common = F.size(F.array_intersect("one", "other"))
    union = F.size("one") + F.size("other") - common
    return pairs.distinct().join(one, "a").join(other, "b").filter(100 * common >= percent * union).select("a", "b")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 75, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of near duplicates of each document.

    Words stand between white space, A-Z counts as a-z, and a document is the
    set of its runs of ``size`` words (of all its words if it has fewer).  Two
    documents are linked if they have ``percent`` % or more of the union of
    their sets in common; a pair just at that limit is missed with a
    probability of about ``MISS``, others less often.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (the document has that id), one row for
    each input row.  Without words a document is linked with nothing.  Rows
    without an id belong to groups, but name one only if none of its rows has
    an id; rows that repeat the kept id are kept.
    """
    return _grouped(docs, size, percent, doc_id, text).select("doc_id", "n_shingles", "component_id", "kept")


def _grouped(docs: DataFrame, size: int, percent: int, doc_id: str, text: str) -> DataFrame:
    """:func:`near_duplicate_groups` with the ``text_key`` of each row, and whether it stands for a group without any id."""
    ensure_checkpoint_dir(docs.sparkSession)
    picked = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(f"`{text}`").alias("text_key"), F.col(f"`{text}`").alias("text"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    bands = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))
    rows = picked.mapInArrow(_signed(size, bands), f"doc_id {kind}, text_key long, n_shingles long, node binary, bands array<long>").checkpoint()

    # One node for equal sets, with the row that can tell its text.
    nodes = rows.filter("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("row"), F.first("bands").alias("bands")
    )
    # Most buckets hold one node, so what is shuffled for each bucket is kept short.
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = members.join(shared, "bucket").checkpoint()

    candidates = nodes.join(members.select("node").distinct(), "node", "left_semi")
    sources = candidates.select("node", F.col("row.doc_id").alias("_id"), F.col("row.text_key").alias("_key")).checkpoint().hint("shuffle_hash")
    same = picked["doc_id"].eqNullSafe(sources["_id"]) & (picked["text_key"] == sources["_key"])
    sets = picked.join(sources, same).select("node", "text").mapInArrow(_sketched(size, bands), "node binary, shingles array<long>, sketch binary, bands array<long>").checkpoint()

    pivots = members.groupBy("bucket").agg(F.min("node").alias("a"))
    pairs = members.join(pivots, "bucket").filter(F.col("node") != F.col("a")).select("a", F.col("node").alias("b"))
    grouped = connected_components(_links(pairs, sets, percent))
    apart = _apart(members, grouped).join(sets.select("node", F.size("shingles").cast("long").alias("size"), "sketch", "bands"), "node")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = apart.repartition(partitions, "block").sortWithinPartitions("block").mapInArrow(_likely_pairs(percent), "a binary, b binary")
    links = _links(pairs, sets, percent)
    grouped = connected_components(grouped.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))

    labelled = rows.select("doc_id", "text_key", "n_shingles", "node").join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = labelled.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"), F.min("text_key").alias("least_key"))
    found = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return labelled.join(least, "component", "left").select(
        "doc_id",
        "n_shingles",
        found.alias("component_id"),
        F.col("doc_id").eqNullSafe(found).alias("kept"),
        "text_key",
        (F.col("least").isNull() & (F.col("text_key") == F.col("least_key"))).alias("stands"),
    )


def _apart(members: DataFrame, grouped: DataFrame) -> DataFrame:
    """Members of buckets that hold several groups, dealt out in blocks.

    A large bucket is cut by hash into parts; each pair of parts is a block.
    """
    labelled = members.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed_ones = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high").select("bucket")
    parts = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("node"), parts)
    return (
        labelled.join(mixed_ones, "bucket")
        .select("bucket", "node", "component", own.alias("side"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
        .select("bucket", "node", "component", "side", F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other")).alias("block"))
    )


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, columns unchanged.

    Of a group without any id, one row stays; so do all documents without words.
    """
    grouped = _grouped(docs, size, percent, doc_id, text).filter("kept")
    # All shuffles behind the decision can be cleaned up before texts are shuffled.
    kept = grouped.select("doc_id", F.when(F.col("doc_id").isNull(), F.struct("text_key", F.col("n_shingles") == 0, "stands")).alias("row")).distinct().checkpoint()
    named = kept.filter("doc_id is not null").select(F.col("doc_id").alias("_kept")).hint("shuffle_hash")
    identity = docs[f"`{doc_id}`"]
    out = docs.join(named, identity == named["_kept"], "left_semi")
    unnamed = docs.filter(identity.isNull())
    if unnamed.isEmpty():
        return out
    rows = kept.filter("doc_id is null").select(F.col("row.text_key").alias("_key"), F.col("row.col2").alias("_bare"), F.col("row.stands").alias("_stands"))

    def of(wanted: str) -> DataFrame:
        some = rows.filter(wanted)
        return unnamed.join(some, F.xxhash64(unnamed[f"`{text}`"]) == some["_key"], "left_semi")

    return out.unionByName(of("_bare")).unionByName(of("not _bare and _stands").dropDuplicates([text]))
