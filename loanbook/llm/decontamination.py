"""Passages of benchmark items that occur in documents (Wu-Manber search).

The patterns are runs of consecutive item words.  The search treats words as
its letters: a table says how far the search may jump after seeing a block of
words, since no pattern can end any earlier; where it says 0, the block ends
some patterns, found by the block's hash, and these are compared with the
document word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.words import ALPHANUMERIC, Words, blocks, find_words
from loanbook.sources.storage import ensure_checkpoint_dir

# Words in the blocks that decide about jumps, and bits of the jump table.
BLOCK_WORDS = 3
TABLE_BITS = 20

# Search positions advance side by side, one for each stretch of so many words.
STRETCH = 256

# Benchmark text searched for at a time; its patterns take about fifteen times
# as much memory.
PATTERN_BYTES = 16 << 20


@dataclass
class Patterns:
    """Patterns of one length in words, ordered by the hash of their last block.

    A pattern is the number of its first word among the words of all items, so
    overlapping patterns share their text.  ``items[owner[p] : owner[p + 1]]``
    are the numbers of the items that hold pattern ``p``.
    """

    size: int
    block: int
    jumps: np.ndarray
    last: np.ndarray
    start: np.ndarray
    at: np.ndarray
    owner: np.ndarray
    items: np.ndarray

    def ends(self, hashes: np.ndarray) -> np.ndarray:
        """Where a pattern may start: the jump table says 0 for its last block."""
        shift = np.uint64(64 - TABLE_BITS)
        lead = self.size - self.block
        at = np.arange(lead, max(lead, len(hashes)), STRETCH)
        stop = np.minimum(at + STRETCH, len(hashes))
        found = []
        while len(at):
            jump = self.jumps[hashes[at] >> shift].astype(np.int64)
            found.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        return np.sort(np.concatenate(found)) - lead if found else np.zeros(0, np.int64)

    def occurrences(self, items: Words, words: Words, first_word_of: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(first word, numbers of the items) of every occurrence in ``words``."""
        hashes = words.windows(self.block)
        at = self.ends(hashes)
        ending = hashes[at + self.size - self.block]
        low, high = np.searchsorted(self.last, ending), np.searchsorted(self.last, ending, side="right")
        # Each candidate with each pattern of its bucket; most fail on the first block.
        many = high - low
        at = np.repeat(at, many)
        which = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
        same = (hashes[at] == self.start[which]) & (at + self.size <= first_word_of[at])
        for word, pattern in zip(at[same].tolist(), which[same].tolist(), strict=True):
            begin = self.at[pattern]
            if words.joined(word, word + self.size) == items.joined(begin, begin + self.size):
                yield word, self.items[self.owner[pattern] : self.owner[pattern + 1]]


@dataclass
class Benchmark:
    """Items with their words, and the patterns among these by length."""

    ids: list[str | None]
    words: Words
    patterns: list[Patterns]


def compile_patterns(items: pa.Table, window: int) -> Benchmark:
    """Every run of ``window`` words of the items (columns item_id, text).

    An item with fewer words is one pattern of its own length; lengths are
    searched apart, so short items don't shorten the jumps for the others.
    """
    texts = items.column("text").cast(pa.large_string()).combine_chunks()
    words = find_words(texts, True, ALPHANUMERIC)
    counts = words.counts()
    item = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    patterns = []
    for size in np.unique(np.minimum(counts[counts > 0], window)).tolist():
        if size < window:
            at = words.first[:-1][counts == size]
        else:
            at = np.flatnonzero(words.whole(window))
        patterns.append(_compiled(words, item, at, size))
    return Benchmark(items.column("item_id").to_pylist(), words, patterns)


def _compiled(words: Words, item: np.ndarray, at: np.ndarray, size: int) -> Patterns:
    """``at`` are the first words of all runs, those that repeat others included."""
    block = min(BLOCK_WORDS, size)
    hashes = words.windows(block)
    jumps = np.full(1 << TABLE_BITS, size - block + 1, np.uint8 if size < 256 else np.int32)
    for place in range(size - block + 1):
        np.minimum.at(jumps, hashes[at + place] >> np.uint64(64 - TABLE_BITS), size - block - place)
    # Equal runs are one pattern; should unequal ones share a hash, each stays apart.
    whole = words.windows(size)[at]
    order = np.lexsort((at, whole, hashes[at + size - block]))
    at, whole = at[order], whole[order]
    new = np.append(True, whole[1:] != whole[:-1])
    for i in np.flatnonzero(~new):
        new[i] = words.joined(at[i], at[i] + size) != words.joined(at[i - 1], at[i - 1] + size)
    first = np.flatnonzero(new)
    return Patterns(size, block, jumps, hashes[at[first] + size - block], hashes[at[first]], at[first], np.append(first, len(at)), item[at])


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    into: str = "benchmark",
    pattern_bytes: int = PATTERN_BYTES,
) -> DataFrame:
    """Which words of each document lie in a passage of a benchmark item.

    Words are runs of letters, digits and characters beyond ASCII; A-Z count
    as a-z.  A passage is ``window`` consecutive words of an item, or all its
    words if it has fewer.

    Adds to ``docs`` a column ``into``, a struct of ``n_words``, ``hit_words``
    (ascending numbers of the words inside occurrences, from 0) and
    ``hit_items`` (ids, as strings, of the items found, sorted; null for items
    without id); a column of that name is replaced.  One row for each input
    row.  A null or empty text has no words; null, empty and repeated items
    and an empty benchmark are fine.

    The benchmark is searched for in parts of about ``pattern_bytes``, with a
    checkpoint after each but the last, so a task holds the patterns of one
    part however many items there are.  A text is searched whole, however long.
    """
    nothing = F.struct(
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("hit_words"),
        F.array().cast("array<string>").alias("hit_items"),
    )
    out = docs.withColumn(into, nothing)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // pattern_bytes
    if parts > 1:
        ensure_checkpoint_dir(docs.sparkSession)
    for part in range(parts):
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        sought = docs.sparkSession.sparkContext.broadcast(compile_patterns(chosen.toArrow(), window))
        out = out.mapInArrow(_searcher(sought, text, into), out.schema)
        if part < parts - 1:
            out = out.checkpoint()
    return out


def _searcher(sought, text: str, into: str):
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = sought.value
        for batch in batches:
            for part in blocks(batch, text):
                words = find_words(part.column(text), True, ALPHANUMERIC)
                hit = np.zeros(len(words.hashes), bool)
                _, old_words, old_items = part.column(into).flatten()
                items: dict[int, set] = {}
                ends = np.repeat(words.first[1:], words.counts())
                for group in benchmark.patterns:
                    for word, holders in group.occurrences(benchmark.words, words, ends):
                        hit[word : word + group.size] = True
                        row = int(np.searchsorted(words.first, word, side="right")) - 1
                        items.setdefault(row, set()).update(benchmark.ids[i] for i in holders.tolist())
                numbers, found = [], []
                for row, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
                    own = np.flatnonzero(hit[a:b])
                    before = old_words[row].as_py()
                    numbers.append(np.union1d(own, before).astype(np.int32) if before else own.astype(np.int32))
                    every = items.get(row, set()).union(old_items[row].as_py())
                    found.append(sorted(every, key=lambda x: (x is None, x)))
                found = pa.StructArray.from_arrays(
                    [pa.array(words.counts(), pa.int64()), pa.array(numbers, pa.list_(pa.int32())), pa.array(found, pa.list_(pa.string()))],
                    ["n_words", "hit_words", "hit_items"],
                )
                yield part.set_column(part.schema.get_field_index(into), into, found)

    return searched


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents in which no benchmark passage occurs, columns unchanged."""
    found = benchmark_hits(docs, benchmark, window, into="_benchmark")
    return found.filter(F.size("_benchmark.hit_words") == 0).drop("_benchmark")
