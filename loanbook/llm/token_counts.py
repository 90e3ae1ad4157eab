"""Tokens of each section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than encoding the text that a
model sees, and costs more.  Here each text is encoded once; the tokens' spans
are then joined with the sections' spans, both ascending, by binary search.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How byte-level vocabularies of this kind cut a text before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space in runs so long that the pattern above would exhaust the
# regular-expression engine's stack.
LONG_GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")

FIRST, LAST = "first", "last"


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def default_vocabulary() -> str:
    """``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode(encoding, text: str) -> list[int]:
    """Token ids of ``text``; special tokens' names count as ordinary text.

    The pattern makes one piece of a gap but for its last character, which may
    belong to the word behind it, so long gaps are encoded apart.
    """
    if len(text) < 4096 or not (gaps := list(LONG_GAP.finditer(text))):
        return encoding.encode_ordinary(text)
    ids, at = [], 0
    for gap in gaps:
        end = gap.end() - (gap.end() < len(text))
        ids += encoding.encode_ordinary(text[at : gap.start()])
        ids += encoding._encode_single_piece(text[gap.start() : end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def joined_fields(fields: list[str], separator: str = "\n") -> tuple[Column, Column]:
    """One text made of several columns, and the section of each within it.

    A null field is an empty section.  Tokens of the separators belong to no
    section unless they reach into one.
    """
    parts = [F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")) for name in fields]
    start, sections = F.lit(0), []
    for part in parts:
        end = start + F.length(part)
        sections.append(F.struct(start.alias("start"), end.alias("end")))
        start = end + F.lit(len(separator))
    return F.concat_ws(separator, *parts), F.array(*sections)


def _line_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines with their line breaks, so that together they hold every token."""
    ends = np.append(np.flatnonzero(raw == 10) + 1, len(raw))
    return np.append(0, ends[:-1]), ends


def _given_spans(raw: np.ndarray, sections: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Sections in code points as spans of bytes."""
    at = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
    spans = np.array([(s["start"] or 0, s["end"] or 0) if s else (0, 0) for s in sections], np.int64).reshape(-1, 2)
    spans = at[np.clip(spans, 0, len(at) - 1)]
    return spans[:, 0], np.maximum(spans[:, 0], spans[:, 1])


def count_tokens(
    docs: DataFrame,
    vocabulary: str | None = None,
    text: str = "text",
    sections: str | None = None,
    boundary: str = FIRST,
    doc_id: str = "doc_id",
) -> DataFrame:
    """Tokens of each row's text, in all and by section.

    ``sections`` names a column of ``array<struct<start, end>>`` in code
    points, end exclusive; without it, each line is a section.  A token that
    crosses a boundary counts whole, for the section that holds its first byte
    (``boundary="first"``) or its last one (``"last"``), so sections side by
    side add up to the text's tokens.

    Returns ``doc_id``, ``n_tokens`` and ``section_tokens``, one row for each
    input row.  A null text has no tokens and is an empty section; null
    sections are none.  Null and repeated ids and other columns don't matter.
    The vocabulary (a file of fixed size) is read here and sent to the tasks.
    """
    if boundary not in (FIRST, LAST):
        raise ValueError(f"boundary must be {FIRST!r} or {LAST!r}")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary or default_vocabulary()))
    columns = [F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")]
    if sections:
        columns.append(F.col(f"`{sections}`").alias("sections"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks.value, special_tokens={})
        sizes = np.zeros(max(ranks.value.values()) + 1, np.int64)
        for token, rank in ranks.value.items():
            sizes[rank] = len(token)
        for batch in batches:
            totals, by_section = [], []
            for i, value in enumerate(batch.column("text")):
                value = value.as_py()
                raw = np.frombuffer(value.encode(), np.uint8)
                ends = np.cumsum(sizes[encode(encoding, value)])
                marks = np.append(0, ends[:-1]) if boundary == FIRST else ends - 1
                marks = marks[: len(ends)]
                low, high = _given_spans(raw, batch.column("sections")[i].as_py() or []) if sections else _line_spans(raw)
                totals.append(len(ends))
                by_section.append(np.searchsorted(marks, high) - np.searchsorted(marks, low))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(by_section, pa.list_(pa.int64()))],
                ["doc_id", "n_tokens", "section_tokens"],
            )

    picked = docs.select(*columns)
    schema = T.StructType(
        [
            picked.schema["doc_id"],
            T.StructField("n_tokens", T.LongType()),
            T.StructField("section_tokens", T.ArrayType(T.LongType())),
        ]
    )
    return picked.mapInArrow(counted, schema)
