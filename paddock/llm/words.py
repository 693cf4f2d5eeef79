"""Words of many texts at once, as numpy arrays inside a Spark task.

A batch of texts is one byte array plus the offset of each text. Words are byte
spans in it, named by a 64-bit hash, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in groups of about this many bytes, which bounds the
# temporary arrays; a longer text makes a group of its own.
GROUP_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(_BYTES, [32, *range(9, 14)])
#: Everything but ASCII letters and the bytes of non-ASCII characters.
NOT_LETTER = ~(((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128) | (_BYTES >= 128))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix((_BYTES.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))
_BYTE_VALUE_LOWER = _BYTE_VALUE[_LOWER]


def _rounded(size: int) -> int:
    """The next power of two, so that groups of texts share their tables of powers."""
    return 1 << max(size - 1, 1).bit_length()


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base and its inverse, to the powers 0 .. size."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size + 1, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


@dataclass
class Texts:
    """A group of texts: ``data[offset[i]:offset[i + 1]]`` is text ``i``; null is empty."""

    data: np.ndarray
    offset: np.ndarray

    def __len__(self) -> int:
        return len(self.offset) - 1

    def find_words(self, separator: np.ndarray = WHITE_SPACE) -> Words:
        """Longest runs of bytes that are not separators, never across texts."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~separator[self.data]
        cut = np.zeros(len(self.data) + 1, bool)  # a text begins at this byte
        cut[self.offset] = True
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        return Words(start, end, np.searchsorted(start, self.offset))

    def prefix_hash(self, lower: bool = False) -> np.ndarray:
        """Running hash; ``span_hash`` derives from it the hash of any span."""
        value = (_BYTE_VALUE_LOWER if lower else _BYTE_VALUE)[self.data]
        value *= _powers(_rounded(len(value)))[0][:len(value)]
        total = np.zeros(len(value) + 1, np.uint64)
        np.cumsum(value, out=total[1:])
        return total

    def count_in(self, member: np.ndarray) -> np.ndarray:
        """Per text, its bytes that belong to the set ``member`` (256 booleans)."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(member[self.data], out=total[1:])
        return np.diff(total[self.offset])

    def join(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The bytes of the spans ``start .. end`` in turn, a space after each."""
        size = end - start + 1
        first = np.cumsum(size) - size
        at = np.repeat(start - first, size) + np.arange(size.sum())
        out = self.data[np.minimum(at, len(self.data) - 1)]
        out[first + size - 1] = 32
        return out


@dataclass
class Words:
    """Byte spans of words; those of text ``i`` are ``first[i] .. first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def text(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def span_hash(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans ``start .. end``, from ``Texts.prefix_hash``."""
    inverse = _powers(_rounded(len(total) - 1))[1]
    return mix((total[end] - total[start]) * inverse[start])


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each text's words; ``first`` as in ``Words``."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.result_type(values.dtype, np.int64))
    np.cumsum(values, axis=0, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def groups(column: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, Texts]]:
    """Split a string column into groups of texts; yields (first row, texts)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offset = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offset, offset[low] + size, "right")) - 1)
        high = min(high, len(column))
        yield low, Texts(data[offset[low]:offset[high]], offset[low:high + 1] - offset[low])
        low = high
