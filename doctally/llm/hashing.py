"""Words of a text as 64-bit hashes, computed on whole byte arrays.

A text is taken as UTF-8 with A-Z in lower case.  Words are runs of bytes of a
class, so every rule on ASCII characters, with all other characters on one
side, can be stated as a table of 256 flags.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes hashed at a time; bounds the memory that a very long text takes.
_BLOCK = 1 << 20

_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything but ASCII white space.
NOT_SPACE = ~_WHITE
#: Letters and all characters beyond ASCII.
ALPHABETIC = np.array([chr(b).isalpha() or b >= 0x80 for b in range(256)])
#: Digits, letters and all characters beyond ASCII.
ALPHANUMERIC = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_tables = (_powers(_BASE, 1 << 12), _powers(_BASE_INVERSE, 1 << 12))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _tables
    if len(_tables[0]) < n:
        size = 1 << (n - 1).bit_length()
        _tables = (_powers(_BASE, size), _powers(_BASE_INVERSE, size))
    return _tables


def lowered(text: str | None) -> np.ndarray:
    """UTF-8 bytes of ``text`` with A-Z in lower case; null gives none."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)


def word_places(data: np.ndarray, word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of ``word_bytes`` in ``data``, in order."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = word_bytes[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def hashes_at(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for the bytes from each start to its end; places are in order."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, "right")))
        first = starts[i]
        block = data[first : ends[j - 1]]
        up, down = _power_tables(len(block) + 1)
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[block] * up[: len(block)], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - first] - sums[starts[i:j] - first]) * down[starts[i:j] - first]
        i = j
    return mix(out)


def word_hashes(data: np.ndarray, word_bytes: np.ndarray = NOT_SPACE) -> np.ndarray:
    """One 64-bit hash for each maximal run of ``word_bytes`` in ``data``, in order."""
    return hashes_at(data, *word_places(data, word_bytes))


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; a shorter, non-empty text gives one for all its words."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(_BASE) + words[k : k + n])
    return out
