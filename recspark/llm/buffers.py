"""NumPy views of Arrow text columns: UTF-8 bytes, words, hashes of runs.

Texts are handled as one flat byte array per slice of a batch, so the cost per
text is that of a few vector operations and never a Python loop over words.
Every hash here depends on content alone (no seeds drawn at run time), so all
tasks of all jobs agree on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
_MASK = (1 << 64) - 1
_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

# Space and the control characters tab to carriage return end a word.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a 64-bit finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
LOWER_BYTE_VALUES = BYTE_VALUES.copy()
LOWER_BYTE_VALUES[0x41:0x5B] = BYTE_VALUES[0x61:0x7B]


@dataclass
class Texts:
    """Some texts of a batch: rows ``first`` .. ``first + len(starts)``, bytes ``data[starts[i]:ends[i]]``."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column in slices of about ``slice_bytes`` (one longer text is a slice of its own); null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.binary()).cast(pa.large_binary()), b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1)
        base = offsets[at]
        yield Texts(at, data[base : offsets[stop]], offsets[at:stop] - base, offsets[at + 1 : stop + 1] - base)
        at = stop


def gram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash of ``values[i:i+n]`` for every i, built by doubling; shorter by n - 1 than the input."""
    out, width, part, size = None, 0, values, 1
    while n:
        if n & 1:
            if out is None:
                out = part
            else:
                m = len(part) - width
                power = np.uint64(pow(int(BASE), size, 1 << 64))
                out = out[: max(0, m)] * power + part[width:] if m > 0 else out[:0]
            width += size
        n >>= 1
        if n:
            power = np.uint64(pow(int(BASE), size, 1 << 64))
            part = part[:-size] * power + part[size:] if len(part) > size else part[:0]
            size *= 2
    return mix(out)


class _Powers:
    """Powers of the base and of its inverse, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", BASE), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up[:n], cls.down[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[starts[i]:ends[i]]`` for spans of any length, from prefix sums."""
    up, down = _Powers.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each ``values[starts[i]:ends[i]]``, for spans that do not overlap.

    Every value is mixed with its place in the span before the sum is taken, so
    no rearrangement of a text cancels out, as it can in ``span_hashes``.
    """
    lengths = ends - starts
    last = np.cumsum(lengths)
    place = np.arange(last[-1] if len(last) else 0) - np.repeat(last - lengths, lengths)
    mixed = mix(values[place + np.repeat(starts, lengths)] + place.astype(np.uint64) * BASE)
    sums = np.append(np.uint64(0), np.cumsum(mixed))
    return mix(sums[last] - sums[last - lengths] + lengths.astype(np.uint64))


@dataclass
class Words:
    """Words of some texts: byte spans in the slice, hash, and the first word of each text (one more at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def words(texts: Texts, fold_ascii_case: bool = False) -> Words:
    """Split at space, tab, line feed, vertical tab, form feed and carriage return; hash every word."""
    data = texts.data
    space = IS_SPACE[data]
    before = np.ones(len(data), bool)
    before[1:] = space[:-1]
    before[texts.starts[texts.starts < texts.ends]] = True
    starts = np.flatnonzero(before & ~space)
    after = np.ones(len(data), bool)
    after[:-1] = space[1:]
    after[texts.ends[texts.starts < texts.ends] - 1] = True
    ends = np.flatnonzero(after & ~space) + 1
    values = (LOWER_BYTE_VALUES if fold_ascii_case else BYTE_VALUES)[data]
    first = np.searchsorted(starts, np.append(texts.starts, len(data)))
    return Words(starts, ends, text_hashes(values, starts, ends), first)


def per_text(counts_of: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of a 0/1 or numeric array over every text's span."""
    sums = np.zeros(len(counts_of) + 1, np.int64 if counts_of.dtype == bool else counts_of.dtype)
    np.cumsum(counts_of, out=sums[1:])
    return sums[ends] - sums[starts]
