"""Toxic documents, learned from confirmed ones and from text that nobody has judged.

Unjudged documents aren't clean ones: a share of them, the class prior, is
toxic as well.  The classifier therefore minimises a risk in which that share
of the confirmed documents is taken off the unjudged ones, and which never
falls below zero (non-negative positive-unlabelled learning), so it can't gain
by calling every unjudged document clean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.words import GOLDEN, blocks, find_words, mixed
from loanbook.sources.storage import ensure_checkpoint_dir

# Features are words and beginnings of longer words, of so many bytes; each is known by a number below 2**BITS.
BEGINNINGS = (4, 5, 6, 7, 8)
BITS = 20

# Standard deviations by which a feature must be more frequent in confirmed documents than in all.
LEAST_LEAD = 5


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by their id, whose labels are never read."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of text and feature numbers, kind by kind, repeated where a word is."""
    words = find_words(texts, lower=True)
    text = np.repeat(np.arange(len(texts)), words.counts())
    shift = np.uint64(64 - BITS)
    yield text, (words.hashes >> shift).astype(np.int32)
    eights = np.ndarray(max(0, len(words.buffer) - 7), "<u8", words.buffer, strides=(1,))[words.starts]
    for size in BEGINNINGS:
        longer = words.ends - words.starts > size
        start = eights[longer] & np.uint64((1 << 8 * size) - 1)
        yield text[longer], (mixed(start * GOLDEN + np.uint64(size)) >> shift).astype(np.int32)


def _each_once(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Every feature of each text once, in order of texts; only ``wanted`` ones (a mask) if given."""
    keys = []
    for text, feature in features(texts):
        if wanted is not None:
            inside = wanted[feature]
            text, feature = text[inside], feature[inside]
        keys.append(text.astype(np.int64) << BITS | feature)
    keys = np.unique(np.concatenate(keys))
    return keys >> BITS, keys & ((1 << BITS) - 1)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch):
            text, feature = _each_once(part.column("text"))
            offsets = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(feature.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("confirmed"), lists], ["confirmed", "features"])


@dataclass
class Classifier:
    """Weights of features by number, and a constant."""

    weights: np.ndarray
    constant: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        text, feature = _each_once(texts, self.weights != 0)
        return 1 / (1 + np.exp(-self.constant - np.bincount(text, self.weights[feature], len(texts))))


def train(confirmed: list[np.ndarray], unjudged: list[np.ndarray], size: int, prior: float, steps: int = 200, rate: float = 0.05, shrink: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and constant of a logistic classifier over lists of features below ``size``.

    With the loss of calling the confirmed toxic, a, that of calling them
    clean, b, and that of calling the unjudged clean, u (all means), the risk
    is prior * a + max(0, u - prior * b).  While the second part is below zero
    a step goes up it instead, which undoes overfitting.
    """
    flat = lambda lists: (np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.concatenate([np.zeros(0, int), *lists]).astype(int))
    (of_p, in_p), (of_u, in_u) = flat(confirmed), flat(unjudged)
    n_p, n_u = len(confirmed), len(unjudged)
    w = np.append(np.zeros(size), np.log(prior / (1 - prior)))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z_p, z_u = (np.bincount(of, w[inside], n) + w[-1] for of, inside, n in ((of_p, in_p, n_p), (of_u, in_u, n_u)))
        p, u = 1 / (1 + np.exp(-z_p)), 1 / (1 + np.exp(-z_u))
        above = np.logaddexp(0, z_u).mean() >= prior * np.logaddexp(0, z_p).mean()
        by_p = prior / n_p * (p - 1 - p if above else p)
        by_u = u / n_u if above else -u / n_u
        slope = np.bincount(in_p, by_p[of_p], size) + np.bincount(in_u, by_u[of_u], size) + shrink * w[:-1]
        slope = np.append(slope, by_p.sum() + by_u.sum())
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        w -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1])


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, most_confirmed: int = 4000, most_unjudged: int = 12000, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic"
) -> Classifier | None:
    """A classifier from documents that ``labels`` confirms as toxic (1) and others.

    Nothing is learned from documents that are held out.  The class prior is
    the share of toxic ones among all labels left.  Training takes up to
    ``most_confirmed`` confirmed documents and about ``most_unjudged`` of all
    documents, whose labels aren't looked at, chosen by hash of their ids.
    None without a confirmed document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = F.col(f"`{doc_id}`")
    usable = key.isNotNull() & ~held_out(key)
    chance = F.pmod(F.xxhash64(key, F.lit("toxicity")), F.lit(1 << 30)) / (1 << 30)
    judged = labels.filter(usable).select(key.alias("id"), F.col(f"`{toxic}`").alias("toxic"), chance.alias("chance"))
    prior = judged.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0]
    if not prior:
        return None
    prior = min(prior, 0.99)
    # At most ``most_confirmed`` ids, so they may be broadcast.
    chosen = judged.filter("toxic = 1").groupBy("id").agg(F.min("chance").alias("chance")).orderBy("chance", "id").limit(most_confirmed)
    texts = docs.filter(usable).select(key.alias("id"), F.col(f"`{text}`").alias("text"), chance.alias("chance"))
    # One text for each id, so the bounds hold even if very many rows have the same.
    one = lambda rows, sure: rows.groupBy("id").agg(F.min("text").alias("text")).select("text", F.lit(sure).alias("confirmed"))
    confirmed = one(texts.join(F.broadcast(chosen.select("id")), "id"), True)
    share = most_unjudged / max(1, texts.count())
    sample = confirmed.unionByName(one(texts.filter(F.col("chance") < share), False))
    sample = sample.mapInArrow(_listed, "confirmed boolean, features array<int>").checkpoint(eager=True)
    sizes = {r.confirmed: r["count"] for r in sample.groupBy("confirmed").count().collect()}
    n_p, n_u = sizes.get(True, 0), sizes.get(False, 0)
    if not n_p or not n_u:
        return None
    # Of 2**BITS features at most; some thousands stay.
    counts = sample.select("confirmed", F.explode("features").alias("feature")).groupBy("feature")
    counts = counts.agg(F.count_if("confirmed").alias("p"), F.count_if(~F.col("confirmed")).alias("u"))
    usual = F.col("u") * (n_p / n_u)
    kept = np.array([r.feature for r in counts.filter((F.col("p") - usual) / F.sqrt(usual + 1) >= LEAST_LEAD).select("feature").orderBy("feature").collect()], int)
    place = np.full(1 << BITS, -1, np.int32)
    place[kept] = np.arange(len(kept))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [x[x >= 0] for x in (place[x.values.to_numpy()] for x in batch.column("features"))]
            yield pa.RecordBatch.from_arrays([batch.column("confirmed"), pa.array(lists, pa.list_(pa.int32()))], ["confirmed", "features"])

    rows = sorted((r.confirmed, r.features) for r in sample.mapInArrow(placed, sample.schema).collect())
    weights = np.zeros(1 << BITS)
    weights[kept], constant = train(*([np.array(x, int) for c, x in rows if c == wanted] for wanted in (True, False)), len(kept), prior)
    return Classifier(weights, constant)


def score_toxicity(docs: DataFrame, model: Classifier | None, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add ``into``, how likely each whole text is toxic (0 to 1).

    Null and empty texts get what a text without any known feature gets, and
    all texts 0 without a model.  One row for each input row; a column of that
    name is replaced.
    """
    if model is None:
        return docs.withColumn(into, F.lit(0.0))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(part.column(0)) for part in blocks(batch))]))

    return docs.withColumn(into, scored(F.col(f"`{text}`")))
