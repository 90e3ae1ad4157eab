"""Lines that several documents share: only the first document keeps them.

Hashes of all lines are range-partitioned and sorted by hash, document and
position.  Each partition is then read once, front to back: the first document
of a run of equal hashes keeps the line.  Ranges also cut by document, so a
line found in very many documents is spread over several partitions; a
partition tells how it ends, which settles the run that the next one begins
with.  What comes back are bitmaps of lines, not texts.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.columns import unused
from loanbook.sources.storage import ensure_checkpoint_dir

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# What a partition says about a line: drop it; keep it unless an earlier
# partition holds it too; this is the partition's last run.
DROPPED, LEADING, TRAILING = 0, 1, 2


def _line_hashes(min_chars: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, rows, places = [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary())):
                for place, line in enumerate((text.as_py() or b"").split(b"\n")):
                    key = line.strip(WHITE_SPACE)
                    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
                        continue
                    digests.append(hashlib.blake2b(key.lower(), digest_size=16).digest())
                    rows.append(row)
                    places.append(place)
            pairs = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            of = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), batch.column("doc_id").take(of), batch.column("text_key").take(of), pa.array(places, pa.int32())],
                ["h1", "h2", "doc_id", "text_key", "line"],
            )

    return hashed


def _same(a: pa.Array, b: pa.Array) -> pa.Array:
    """Equal, or both null."""
    return pc.or_(pc.fill_null(pc.equal(a, b), False), pc.and_(pc.is_null(a), pc.is_null(b)))


def _first_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide about the sorted lines of one partition."""
    last = first_run = None  # the row before, with the document that keeps its line; the partition's first hash
    for batch in batches:
        if not batch.num_rows:
            continue
        h1, h2, docs = (batch.column(c) for c in ("h1", "h2", "doc_id"))
        a, b = h1.to_numpy(), h2.to_numpy()
        begins = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
        begins[0] = last is None or (a[0], b[0]) != (last[0], last[1])
        run = np.cumsum(begins)
        keepers = docs.take(pa.array(np.flatnonzero(begins)))
        keepers = pa.concat_arrays([docs.slice(0, 1) if last is None else last[2], keepers])
        keeper = keepers.take(pa.array(run))
        kept = _same(docs, keeper).to_numpy(zero_copy_only=False)
        if first_run is None:
            first_run = (a[0], b[0])
        leading = kept & (a == first_run[0]) & (b == first_run[1])
        said = pa.array(np.where(kept, LEADING, DROPPED).astype(np.int8))
        last = (a[-1], b[-1], keeper.slice(len(keeper) - 1, 1))
        yield pa.RecordBatch.from_arrays([*batch.columns, said], [*batch.schema.names, "said"]).filter(pa.array(~kept | leading))
    if last is not None:
        end = [pa.array([last[0]], pa.int64()), pa.array([last[1]], pa.int64()), last[2], pa.array([0], pa.int64()), pa.array([0], pa.int32()), pa.array([TRAILING], pa.int8())]
        yield pa.RecordBatch.from_arrays(end, ["h1", "h2", "doc_id", "text_key", "line", "said"])


def _as_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for lines in batch.column("lines"):
            keep = np.ones(max(lines.as_py()) // 8 * 8 + 8, bool)
            keep[lines.values.to_numpy()] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(maps, pa.binary())], ["doc_id", "text_key", "keep"])


def keep_bitmaps(docs: DataFrame, min_chars: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Which lines each document keeps: rows of doc_id, text_key and ``keep``.

    Lines end at ``\\n`` and are compared without white space at their ends
    and with A-Z as a-z.  Those of ``min_chars`` code points or more that
    several documents hold stay in the one with the smallest id only, there
    with all their copies.

    ``keep`` is a zlib-compressed bitmap, one bit for each line from the first,
    highest bit of a byte first; lines beyond its end stay.  Documents that lose nothing have no
    row.  Rows with equal ids are one document; rows without an id are one that
    comes after all others.  ``text_key`` (a hash of the text) tells apart
    different texts under one id.  Null texts are empty.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    picked = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(f"`{text}`").alias("text_key"), F.col(f"`{text}`").alias("text"))
    id_type = picked.schema["doc_id"].dataType.simpleString()
    row = f"h1 long, h2 long, doc_id {id_type}, text_key long, line int"
    by = ["h1", "h2", F.col("doc_id").asc_nulls_last()]
    said = (
        picked.mapInArrow(_line_hashes(min_chars), row)
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *by)
        .sortWithinPartitions(*by, "text_key", "line")
        .mapInArrow(_first_documents, f"{row}, said byte")
        .checkpoint()
    )
    # One run for each partition at either end.
    earlier = said.filter(F.col("said") == TRAILING).select("h1", "h2", F.col("doc_id").alias("earlier"))
    before = F.col("earlier").isNotNull() & F.coalesce(F.col("earlier") < F.col("doc_id"), F.lit(True))
    settled = said.filter(F.col("said") == LEADING).join(earlier, ["h1", "h2"]).filter(before).select(*said.columns)
    dropped = said.filter(F.col("said") == DROPPED).unionByName(settled)
    return (
        dropped.groupBy("doc_id", "text_key")
        .agg(F.collect_set("line").alias("lines"))
        .mapInArrow(_as_bitmaps, f"doc_id {id_type}, text_key long, keep binary")
    )


def keep_lines(
    docs: DataFrame, bitmaps: DataFrame, doc_id: str = "doc_id", text: str = "text", n_lines: str = "n_lines", n_dropped: str = "n_dropped"
) -> DataFrame:
    """The documents without the lines that ``bitmaps`` drop.

    Adds ``n_lines`` (before) and ``n_dropped``, replacing columns of these
    names; a text that stays whole is left as it is, null included.
    """
    bitmap = unused(docs, "keep")
    maps = bitmaps.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("keep").alias(bitmap)).hint("shuffle_hash")
    same = docs[f"`{doc_id}`"].eqNullSafe(maps["_id"]) & (F.xxhash64(docs[f"`{text}`"]) == maps["_key"])
    joined = docs.drop(n_lines, n_dropped).join(maps, same, "left").drop(maps["_id"], maps["_key"])
    joined = joined.withColumns({n_lines: F.lit(0).cast("long"), n_dropped: F.lit(0).cast("long")})

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, drops = [], [], []
            for value, keep in zip(batch.column(text).cast(pa.binary()), batch.column(bitmap), strict=True):
                value, keep, dropped = value.as_py(), keep.as_py(), 0
                counts.append((value or b"").count(b"\n") + 1)
                if keep is not None:
                    lines = value.split(b"\n")
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)]
                    stay = np.append(bits.astype(bool), np.ones(len(lines) - len(bits), bool))
                    dropped = len(lines) - int(stay.sum())
                    value = b"\n".join(line for line, s in zip(lines, stay, strict=True) if s)
                texts.append(value)
                drops.append(dropped)
            new = {text: pa.array(texts, pa.binary()).cast(pa.string()), n_lines: pa.array(counts, pa.int64()), n_dropped: pa.array(drops, pa.int64())}
            names = [n for n in batch.schema.names if n != bitmap]
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in names], names)

    return joined.mapInArrow(applied, joined.drop(bitmap).schema)


def without_shared_lines(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents with shared lines in the first of them only.

    Documents of which nothing but white space is left go.  The columns are
    those of ``docs``.
    """
    n_lines, n_dropped = unused(docs, "n_lines"), unused(docs, "n_dropped")
    named = {"doc_id": options["doc_id"]} if "doc_id" in options else {}
    kept = keep_lines(docs, keep_bitmaps(docs, text=text, **options), text=text, n_lines=n_lines, n_dropped=n_dropped, **named)
    left = (F.col(n_dropped) == 0) | F.col(f"`{text}`").rlike(r"[^\x20\x09-\x0D]")
    return kept.filter(left).select(*[F.col(f"`{c}`") for c in docs.columns])
