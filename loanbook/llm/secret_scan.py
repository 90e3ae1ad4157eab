"""Credentials in documents: by fixed patterns, and by their inferred format.

The patterns find credentials that a keyword or a fixed prefix gives away.
Those finds are labelled examples of what credentials look like; an automaton
inferred from each kind, and one from ordinary long tokens, then judge every
other long token of the corpus, so a key pasted without its keyword is found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.automata import infer
from loanbook.sources.storage import ensure_checkpoint_dir

# Kinds of credentials in the order in which equal starts are listed.
ASSIGN, ACCESS, HEX, FORMAT = "assign", "access", "hex", "format"
KINDS = (ASSIGN, ACCESS, HEX, FORMAT)

KEYWORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
# As long as the shortest credential of the patterns.  Letters alone in the case of ordinary
# words tell nothing by their format, unless they go on for longer than words do.
LONG_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?![A-Z]?[a-z]{1,15}[.=-]?(?![A-Za-z0-9+/_.=-]))[A-Za-z0-9+/_.=-]{8,}")

_SPAN = "struct<kind:string,start:int,end:int,value:string>"


def pattern_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, secret part) of every fixed pattern, by kind.

    Matches of a kind don't overlap, and a match that turns out too short
    still uses up its characters.
    """
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [(ASSIGN, m.start(), m.end(), m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(ACCESS, m.start(), m.end(), m[0]) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    return found + [(HEX, m.start(), m.end(), m[0]) for m in HEX_RUN.finditer(text)]


def other_tokens(text: str, spans: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
    """Long tokens that touch none of ``spans``."""
    taken = sorted((start, end) for _, start, end, _ in spans)
    out, i, reach = [], 0, 0
    for m in LONG_TOKEN.finditer(text):
        while i < len(taken) and taken[i][0] < m.end():
            reach, i = max(reach, taken[i][1]), i + 1
        if reach <= m.start():
            out.append((FORMAT, m.start(), m.end(), m[0]))
    return out


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
    for batch in batches:
        spans, others = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            found = pattern_spans(text)
            for out, part in ((spans, found), (others, other_tokens(text, found))):
                out.append([dict(zip(("kind", "start", "end", "value"), x, strict=True)) for x in part])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(spans, kind), pa.array(others, kind)], ["doc_id", "spans", "others"]
        )


def _examples(scanned: DataFrame, column: str, limit: int, longest: int) -> dict[str, list[str]]:
    """Up to ``limit`` different values of each kind, those with the least hashes."""
    values = scanned.select(F.explode(column).alias("s")).select("s.kind", "s.value").filter(F.length("value") <= longest).distinct()
    out = {}
    for kind in KINDS:
        rows = values.filter(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(limit).collect()
        if rows:
            out[kind] = [r.value for r in rows]
    return out


def find_secrets(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    examples: int = 1000,
    longest: int = 128,
    min_log_odds: float = 7.0,
) -> DataFrame:
    """Credentials in every text, as spans of code points, end exclusive.

    Returns ``doc_id`` and ``secrets``, an array of (kind, start, end, value)
    by start, then kind in the order of ``KINDS``; one row for each input row.
    Kind ``format`` marks long tokens that no pattern found, but whose format
    is at least e**``min_log_odds`` times as likely for a credential as for an
    ordinary token.  A null text is empty; null and repeated ids and other
    columns don't matter.

    The automata learn from at most ``examples`` different values of each kind
    of up to ``longest`` characters; every token of the corpus is scored.
    Without credentials to learn from, the patterns alone decide.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    picked = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    id_type = picked.schema["doc_id"].dataType.simpleString()
    # Both learning and scoring need the finds, and the texts need one pass only.
    scanned = picked.mapInArrow(_scanned, f"doc_id {id_type}, spans array<{_SPAN}>, others array<{_SPAN}>").checkpoint()
    labelled = _examples(scanned, "spans", examples, longest)
    ordinary = infer(_examples(scanned, "others", examples, longest).get(FORMAT, []))
    formats = [infer(values) for values in labelled.values()]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for spans, others in zip(batch.column("spans"), batch.column("others"), strict=True):
                rows.append(spans.as_py())
                for token in others.as_py():
                    likely = max((f.log_likelihood(token["value"]) for f in formats), default=float("-inf"))
                    if likely - ordinary.log_likelihood(token["value"]) >= min_log_odds:
                        rows[-1].append(token)
                rows[-1].sort(key=lambda s: (s["start"], KINDS.index(s["kind"])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, batch.schema.field("spans").type)], ["doc_id", "secrets"])

    return scanned.mapInArrow(scored, f"doc_id {id_type}, secrets array<{_SPAN}>")
