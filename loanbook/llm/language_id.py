"""Languages of documents, learned from those that are labelled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.byte_gru import Labeller, train
from loanbook.llm.columns import unused
from loanbook.llm.words import blocks

UNDETERMINED = "und"

# Longest piece of a document that the network learns from, and what shorter ones are repeated to, in bytes.
LONGEST, LEAST = 256, 64


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by their id, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _repeated(piece: bytes) -> bytes:
    return piece if len(piece) >= LEAST else b" ".join([piece] * -(-LEAST // len(piece)))


def learn_languages(docs: DataFrame, per_language: int = 2000, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> Labeller | None:
    """A network fitted to labelled documents that aren't held out.

    It sees one piece from a random place of about ``per_language`` documents
    of each language, chosen by hash; this sample alone comes to the driver.
    Shorter texts are repeated up to ``LEAST`` bytes.  None if no text with a
    letter is labelled.
    """
    place = F.xxhash64(F.col(f"`{text}`"), F.lit("place"))
    size = F.octet_length(F.col(f"`{text}`"))
    labelled = docs.filter(F.col(f"`{lang}`").isNotNull() & F.col(f"`{text}`").rlike(r"\p{L}") & ~held_out(F.col(f"`{doc_id}`")))
    piece = F.substring(F.col(f"`{text}`").cast("binary"), F.pmod(place, F.greatest(size - LONGEST, F.lit(0)) + 1).cast("int") + 1, F.lit(LONGEST))
    counts = {r[0]: r[1] for r in labelled.groupBy(F.col(f"`{lang}`").cast("string")).count().collect()}
    if not counts:
        return None
    chance = F.pmod(F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`")), F.lit(1 << 30)) / (1 << 30)
    wanted = F.lit(False)
    for name, n in sorted(counts.items()):
        wanted = wanted | ((F.col(f"`{lang}`") == name) & (chance < per_language / n))
    rows = labelled.filter(wanted).select(F.col(f"`{lang}`").cast("string").alias("lang"), piece.alias("piece"), chance.alias("chance"))
    # The bound holds even if very many rows are alike and so chosen together.
    rows = rows.orderBy("chance", "lang", "piece").limit(2 * per_language * len(counts)).collect()
    rows = sorted((r.lang, _repeated(bytes(r.piece))) for r in rows)
    # Rare languages count as much as common ones.
    by_lang = {name: [p for x, p in rows if x == name] for name in counts}
    if not rows:
        return None
    most = max(map(len, by_lang.values()))
    even = [(name, pieces[i % len(pieces)]) for name, pieces in sorted(by_lang.items()) if pieces for i in range(most)]
    return train([p for _, p in even], [name for name, _ in even])


def predict_languages(docs: DataFrame, model: Labeller | None, text: str = "text", into: str = "language") -> DataFrame:
    """Add ``into``, a struct of ``lang`` and ``score`` (0 to 1), from whole texts.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there is no model.  One row for each input row; a column of
    that name is replaced.
    """
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    has_letter = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.withColumn(into, nothing)
    out = docs.withColumn(into, F.when(has_letter, F.struct(F.lit("").alias("lang"), F.lit(0.0).alias("score"))).otherwise(nothing))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, text, 1 << 20):
                open_ = np.array([x == "" for x in part.column(into).field("lang").to_pylist()])
                texts = [(t.as_py() or "").encode() if o else b"" for t, o in zip(part.column(text), open_, strict=True)]
                chances = model.pooled(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0] + [len(t) for t in texts]))
                best = chances.argmax(axis=1)
                names = [model.labels[b] if o else UNDETERMINED for b, o in zip(best, open_, strict=True)]
                scores = np.where(open_, np.clip(chances.max(axis=1), 0, 1), 0)
                found = pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])
                yield part.set_column(part.schema.get_field_index(into), into, found)

    return out.mapInArrow(predicted, out.schema)


def with_known_language(docs: DataFrame, min_score: float = 0.4, **options) -> DataFrame:
    """The documents whose language can be told, columns unchanged."""
    told = unused(docs, "language")
    found = predict_languages(docs, learn_languages(docs, **options), into=told)
    return found.filter((F.col(f"{told}.lang") != UNDETERMINED) & (F.col(f"{told}.score") >= min_score)).drop(told)
