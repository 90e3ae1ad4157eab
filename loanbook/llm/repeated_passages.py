"""Passages of many words that occur more than once in the corpus.

A window is ``size`` consecutive words of one text, known by its Rabin-Karp
hash.  Spark deals the hashes of all windows out by their leading bits, so
equal windows meet and are counted; those seen twice or more come back to
their texts, where neighbouring ones merge into the longest possible spans.
The larger the corpus, the more parts there are and the longer are the hashes,
so neither the memory of a task nor the chance of a false match grows with it.

Hashes travel packed by the hundred or thousand, a few bytes each, together
with the block of texts they come from.  A block sends each hash once however
often it holds it, so a passage in a third of all texts stays a small group.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from loanbook.llm.columns import unused
from loanbook.llm.words import Words, blocks, find_words

# Bytes of text whose windows travel together.
PACK_BYTES = 8 << 20

# Bytes of text whose windows are counted at a time; this takes about ten times
# as much memory.
PART_BYTES = 64 << 20

# Bytes of a hash that are sent; the part it is sent to stands for the first one.
HASH_BYTES = 7

# Bytes of a second hash are sent too, as many as keep the false matches that
# are to be expected in the whole corpus below this number.
FALSE_MATCHES = 1e-3
SECOND = np.uint64(0xD1342543DE82EF95)


def second_bytes(text_bytes: int, parts: int) -> int:
    """Bytes of the second hash for a corpus with a window for every four bytes or fewer."""
    windows = max(2, text_bytes // 4)
    bits = 2 * math.log2(windows) - 1 - math.log2(FALSE_MATCHES)
    return min(8, max(0, math.ceil((bits - 8 * HASH_BYTES - min(8, math.log2(parts))) / 8)))


def _low_bytes(hashes: np.ndarray, width: int) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _from_low_bytes(data: bytes, n: int, width: int, at: int) -> np.ndarray:
    hashes = np.zeros((n, 8), np.uint8)
    hashes[:, :width] = np.frombuffer(data, np.uint8, n * width, at).reshape(n, width)
    return hashes.view("<u8").ravel()


def _packed(hashes: np.ndarray, second: np.ndarray, more: int, places: np.ndarray) -> bytes:
    """The low bytes of each hash and second hash, then the gaps between ascending places."""
    gaps = np.diff(places, prepend=0)
    wide = int(gaps.max() > 0xFFFF)
    return bytes([wide]) + _low_bytes(hashes, HASH_BYTES) + _low_bytes(second, more) + gaps.astype("<u4" if wide else "<u2").tobytes()


def _unpacked(data: bytes, more: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kind = "<u4" if data[0] else "<u2"
    n = (len(data) - 1) // (HASH_BYTES + more + np.dtype(kind).itemsize)
    gaps = np.frombuffer(data, kind, n, 1 + n * (HASH_BYTES + more))
    return _from_low_bytes(data, n, HASH_BYTES, 1), _from_low_bytes(data, n, more, 1 + n * HASH_BYTES), np.cumsum(gaps, dtype=np.int64).astype(np.uint32)


def _part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Parts of equal width, by the upper 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def _window_hashes(size: int, parts: int, more: int):
    """Rows of (part, block, places, hashes, texts).

    ``hashes`` are windows to be counted; ``texts`` says once for each block
    which texts it has, and ``places`` there are windows that the block itself
    holds repeatedly.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, size=PACK_BYTES):
                words: Words = find_words(block.column("text"), False)
                places = np.flatnonzero(words.whole(size))
                if not len(places):
                    continue
                hashes = words.windows(size)[places]
                second = words.windows(size, SECOND)[places] if more else hashes
                order = np.argsort(hashes, kind="stable")
                ordered = hashes[order]
                new = np.append(True, ordered[1:] != ordered[:-1])
                once = new & np.append(new[1:], True)
                first = np.sort(order[new])
                part = _part_of(hashes[first], parts)
                by_part = np.argsort(part, kind="stable")
                cuts = np.flatnonzero(np.diff(part[by_part])) + 1
                groups = np.split(first[by_part], cuts)
                texts = [
                    {"doc_id": i, "text_key": k, "words": n}
                    for i, k, n in zip(block.column("doc_id").to_pylist(), block.column("text_key").to_pylist(), words.counts().tolist(), strict=True)
                ]
                # The same texts make the same name, also if a lost task is run again.
                name = hashlib.blake2b(repr(texts).encode(), digest_size=12).digest()
                known = np.sort(places[order[~once]]).astype("<u4").tobytes()
                yield pa.RecordBatch.from_pylist(
                    [{"part": int(ordered[0] % np.uint64(parts)), "block": name, "places": known, "texts": texts}]
                    + [{"part": int(part_of), "block": name, "hashes": _packed(hashes[g], second[g], more, places[g])} for part_of, g in zip(part[by_part][np.append(0, cuts)], groups, strict=True)],
                    schema=row_type(block.schema.field("doc_id").type),
                )

    return hashed


def row_type(id_type: pa.DataType) -> pa.Schema:
    texts = pa.list_(pa.struct([("doc_id", id_type), ("text_key", pa.int64()), ("words", pa.int64())]))
    return pa.schema([("part", pa.int32()), ("block", pa.binary()), ("places", pa.binary()), ("hashes", pa.binary()), ("texts", texts)])


def _seen_again(hashes: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Which windows have an equal one among the others."""
    again = np.zeros(len(hashes), bool)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    likely = order[np.append(same, False) | np.append(False, same)]
    likely = likely[np.lexsort((second[likely], hashes[likely]))]
    same = (hashes[likely[1:]] == hashes[likely[:-1]]) & (second[likely[1:]] == second[likely[:-1]])
    if len(likely):
        again[likely] = np.append(same, False) | np.append(False, same)
    return again


def _repeated(more: int, schema: pa.Schema):
    """Of the windows of each part, the places of those that several blocks hold."""

    def found(rows: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        names = [name for name, _ in rows]
        hashes, second, places = zip(*(_unpacked(data, more) for _, data in rows), strict=True)
        cuts = np.cumsum([len(h) for h in hashes])[:-1]
        again = np.split(_seen_again(np.concatenate(hashes), np.concatenate(second)), cuts)
        own = [(name, p[a].astype("<u4").tobytes()) for name, p, a in zip(names, places, again, strict=True) if a.any()]
        return pa.RecordBatch.from_pylist([{"block": name, "places": p} for name, p in own], schema=schema)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by part; one may go on in the next batch."""
        part, rows = None, []
        for batch in batches:
            known = batch.filter(pc.is_valid(batch.column("texts")))
            if known.num_rows:
                yield known.select(schema.names)
            for now, name, data in zip(batch.column("part").to_pylist(), batch.column("block"), batch.column("hashes"), strict=True):
                if now != part and rows:
                    yield found(rows)
                    rows = []
                part = now
                if data.is_valid:
                    rows.append((name.as_py(), data.as_py()))
        if rows:
            yield found(rows)

    return repeated


def _spans(size: int):
    def merged(table: pa.Table) -> pa.Table:
        """The removal spans of every text of one block."""
        places = np.unique(np.concatenate([np.frombuffer(x, "<u4") for x in table.column("places").to_pylist()])).astype(np.int64)
        texts = next((x for x in table.column("texts").to_pylist() if x), [])
        first = np.cumsum([0] + [t["words"] for t in texts])
        found = defaultdict(list)
        text = np.searchsorted(first, places, side="right") - 1
        begins = np.flatnonzero(np.append(True, (np.diff(places) > size) | (np.diff(text) > 0))) if len(places) else []
        for a, b in zip(begins, np.append(begins[1:], len(places)), strict=True) if len(places) else ():
            t = int(text[a])
            found[t].append({"start": int(places[a] - first[t]), "end": int(places[b - 1] - first[t]) + size})
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        ids = table.schema.field("texts").type.value_type.field("doc_id").type
        return pa.table(
            {
                "doc_id": pa.array([texts[t]["doc_id"] for t in found], ids),
                "text_key": pa.array([texts[t]["text_key"] for t in found], pa.int64()),
                "spans": pa.array(list(found.values()), kind),
            }
        )

    return merged


def repeated_spans(docs: DataFrame, size: int = 35, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of words covered by windows that occur more than once.

    Words stand between white space and are compared as they are.  A window
    is repeated if its words also start anywhere else, in the same text too.
    Returns rows of doc_id, text_key (a hash that tells apart different texts
    under one id) and ``spans``: ascending, apart from each other, from word
    ``start`` to ``end`` exclusive.  Texts without repeats have no row; null
    texts and those under ``size`` words never have one.  A row that repeats
    another makes all its windows repeated.  Null ids are fine.

    ``docs`` is read twice, first for the size of its texts.  Its rows must
    come in the same order each time, as those of a stored table do; store or
    checkpoint it first if it is the outcome of a shuffle.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text_bytes = docs.agg(F.sum(F.octet_length(f"`{text}`"))).first()[0] or 0
    parts = max(partitions, math.ceil(text_bytes / PART_BYTES))
    more = second_bytes(text_bytes, parts)
    picked = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(f"`{text}`").alias("text_key"), F.col(f"`{text}`").alias("text"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    ids = to_arrow_type(picked.schema["doc_id"].dataType)
    found = f"block binary, places binary, texts array<struct<doc_id:{kind},text_key:bigint,words:bigint>>"
    return (
        picked.mapInArrow(_window_hashes(size, parts, more), found.replace("places binary", "places binary, hashes binary").replace("block", "part int, block"))
        .repartitionById(partitions, F.col("part") % partitions)
        .sortWithinPartitions("part")
        .mapInArrow(_repeated(more, pa.schema([row_type(ids).field(c) for c in ("block", "places", "texts")])), found)
        .groupBy("block")
        .applyInArrow(_spans(size), f"doc_id {kind}, text_key bigint, spans array<struct<start:bigint,end:bigint>>")
        .groupBy("doc_id", "text_key")
        .agg(F.first("spans").alias("spans"))
    )


def without_spans(docs: DataFrame, spans: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the words in ``spans``, the others joined by one space.

    Adds ``n_words`` (before) and ``n_removed``, replacing columns of these
    names.  A null text becomes an empty one.
    """
    cut_at = unused(docs, "spans")
    own = spans.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias(cut_at)).hint("shuffle_hash")
    same = docs[f"`{doc_id}`"].eqNullSafe(own["_id"]) & (F.xxhash64(docs[f"`{text}`"]) == own["_key"])
    joined = docs.drop("n_words", "n_removed").join(own, same, "left").drop(own["_id"], own["_key"])
    joined = joined.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")})

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, gone = [], [], []
            for value, cuts in zip(batch.column(text).cast(pa.binary()), batch.column(cut_at), strict=True):
                words = (value.as_py() or b"").split()
                counts.append(len(words))
                for cut in reversed(cuts.as_py() or []):
                    del words[cut["start"] : cut["end"]]
                gone.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            new = {text: pa.array(texts, pa.binary()).cast(pa.string()), "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(gone, pa.int64())}
            names = [n for n in batch.schema.names if n != cut_at]
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in names], names)

    return joined.mapInArrow(removed, joined.drop(cut_at).schema)
