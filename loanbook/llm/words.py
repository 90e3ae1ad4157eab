"""Words of many texts at once: where they lie and 64-bit hashes of them.

The text operators look at every word of the corpus, which a Python loop over
words cannot afford.  Here the texts of one Arrow column stay one byte buffer
and NumPy finds, lower-cases and hashes all of its words together.

Hashes depend on the bytes of a word only, so they agree between tasks, runs
and machines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Odd multipliers of the splitmix64 generator and its last mixing step.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)

# Longer words are hashed one by one, so one endless word costs no extra passes.
LONG_WORD = 256

# Bytes of text handled at a time; temporary arrays take about ten times this.
BLOCK_BYTES = 4 << 20


def _table(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = False
    return table


# Words are what stands between white space ...
SPACED = _table(b" \t\n\x0b\x0c\r")
# ... or runs of a-z, 0-9 and everything beyond ASCII (for lower-cased text).
ALPHANUMERIC = _table(bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122)))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over the whole word (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * MIX_1
    h = (h ^ (h >> np.uint64(27))) * MIX_2
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of consecutive texts.

    ``first[i]`` is the number of the first word of text ``i``; ``first`` has
    one entry more than there are texts.
    """

    buffer: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def joined(self, a: int, b: int) -> bytes:
        """Words ``a`` to ``b`` (exclusive) with one space between."""
        raw = self.buffer
        return b" ".join(raw[s:e].tobytes() for s, e in zip(self.starts[a:b], self.ends[a:b], strict=True))

    def windows(self, size: int, power: np.uint64 = GOLDEN) -> np.ndarray:
        """Polynomial (Rabin-Karp) hashes of ``size`` consecutive words.

        Entry ``i`` covers words ``i`` to ``i + size - 1`` of the block; those
        that :meth:`whole` rejects run into the next text.  Computed by
        doubling, modulo 2**64, and mixed at the end.  Another odd ``power``
        gives independent hashes.
        """
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        piece, piece_size = self.hashes, 1
        out, done = None, 0
        while True:
            if size & piece_size:
                if out is None:
                    out = piece[:n].copy()
                else:
                    out *= power
                    out += piece[done : done + n]
                done += piece_size
            if done == size:
                return mixed(out)
            piece = piece[:-piece_size] * power + piece[piece_size:]
            power = np.uint64(int(power) ** 2 & 0xFFFFFFFFFFFFFFFF)
            piece_size *= 2

    def whole(self, size: int) -> np.ndarray:
        """Which windows of ``size`` words lie inside one text."""
        n = max(0, len(self.hashes) - size + 1)
        last = np.repeat(self.first[1:], self.counts())[:n]
        return np.arange(n) + size <= last


def _hashed(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``buffer`` must go on for eight bytes after the last word."""
    sizes = ends - starts
    h = sizes.astype(np.uint64) * GOLDEN
    eights = np.ndarray(max(0, len(buffer) - 7), "<u8", buffer, strides=(1,))
    short = sizes <= LONG_WORD
    at = np.flatnonzero(short)
    done = 0
    while len(at):
        left = np.minimum(sizes[at] - done, 8).astype(np.uint64)
        value = eights[starts[at] + done] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * left))
        value = (h[at] ^ value) * MIX_1
        h[at] = value ^ (value >> np.uint64(32))
        done += 8
        at = at[sizes[at] > done]
    for i in np.flatnonzero(~short):
        digest = hashlib.blake2b(buffer[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        h[i] = np.uint64(int.from_bytes(digest, "little"))
    return mixed(h)


def find_words(texts: pa.Array, lower: bool, table: np.ndarray = SPACED) -> Words:
    """The words of every text of a string column; a null text has none."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    buffer = np.zeros(len(raw) + 8, np.uint8)
    buffer[: len(raw)] = _LOWER[raw] if lower else raw
    inside = table[buffer]
    inside[len(raw) :] = False
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    edges = inside != before
    # A text that begins right where a word of the text before it ended.
    cut = offsets[1:-1]
    cut = np.unique(cut[inside[cut] & before[cut]])
    at = np.flatnonzero(edges)
    starts, ends = at[0::2], at[1::2]
    if len(cut):
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    return Words(buffer, starts, ends, np.searchsorted(starts, offsets), _hashed(buffer, starts, ends))


def blocks(batch: pa.RecordBatch, text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``size`` bytes of text, one row at least."""
    column = batch.column(text)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1]
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, int(offsets[at]) + size, side="right")) - 1
        end = min(max(end, at + 1), len(column))
        yield batch.slice(at, end - at)
        at = end
