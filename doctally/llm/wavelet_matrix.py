"""A wavelet matrix: a sequence of integers as bit planes that answer questions on it.

Plane k holds bit k (from the highest) of every value, after the values were
sorted, stably, by each higher bit in turn.  Counting ones up to a position
then leads from plane to plane, so a value at a position, the number of times
that a value occurs in a range, and the position of its n-th occurrence are
each found in one step per plane, without decoding the rest.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

_HEAD = np.dtype([("n", "<i8"), ("planes", "<i8")])


@dataclass
class WaveletMatrix:
    """``planes[k]`` has one bit for each of the ``n`` values, packed from the highest bit of each byte."""

    n: int
    planes: list[np.ndarray]
    _ones: dict[int, np.ndarray] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        """The matrix of non-negative ``values``."""
        width = max(1, int(values.max()).bit_length()) if len(values) else 1
        values = values.astype(np.uint16 if width <= 16 else np.uint32)
        planes = []
        for k in reversed(range(width)):
            bits = (values >> k & 1).astype(bool)
            planes.append(np.packbits(bits))
            values = np.concatenate([values[np.flatnonzero(~bits)], values[np.flatnonzero(bits)]])
        return cls(len(values), planes)

    def to_bytes(self) -> bytes:
        head = np.array([(self.n, len(self.planes))], dtype=_HEAD)
        return b"".join([head.tobytes(), *(p.tobytes() for p in self.planes)])

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        n, width = (int(x) for x in np.frombuffer(data, dtype=_HEAD, count=1)[0])
        size = (n + 7) // 8
        planes = np.frombuffer(data, dtype=np.uint8, offset=_HEAD.itemsize, count=size * width).reshape(width, size)
        return cls(n, list(planes))

    def _bits(self, k: int) -> np.ndarray:
        return np.unpackbits(self.planes[k], count=self.n).astype(bool)

    def _counts(self, k: int) -> np.ndarray:
        """Ones before each byte of plane ``k``, and in all of it."""
        if k not in self._ones:
            self._ones[k] = np.concatenate([[0], np.cumsum(np.bitwise_count(self.planes[k]), dtype=np.int64)])
        return self._ones[k]

    def _rank(self, k: int, i: int) -> int:
        """Ones among the first ``i`` bits of plane ``k``."""
        byte, rest = divmod(i, 8)
        extra = int(self.planes[k][byte] >> (8 - rest)).bit_count() if rest else 0
        return int(self._counts(k)[byte]) + extra

    def _select(self, k: int, bit: int, j: int) -> int:
        """Position of the ``j``-th (from 0) bit equal to ``bit`` in plane ``k``."""
        ones = self._counts(k)
        before = ones if bit else np.arange(len(ones)) * 8 - ones
        byte = int(np.searchsorted(before, j, "right")) - 1
        places = np.flatnonzero(np.unpackbits(self.planes[k][byte : byte + 1]) == bit)
        return byte * 8 + int(places[j - int(before[byte])])

    def _zeros(self, k: int) -> int:
        return self.n - int(self._counts(k)[-1])

    def access(self, i: int) -> int:
        """The value at position ``i``."""
        value = 0
        for k in range(len(self.planes)):
            bit = int(self.planes[k][i // 8]) >> (7 - i % 8) & 1
            ones = self._rank(k, i)
            i = self._zeros(k) + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` from positions ``start`` to ``end`` lie after the last plane."""
        if value >> len(self.planes):
            return 0, 0
        for k in range(len(self.planes)):
            low, high = self._rank(k, start), self._rank(k, end)
            if value >> (len(self.planes) - 1 - k) & 1:
                start, end = self._zeros(k) + low, self._zeros(k) + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often ``value`` occurs from position ``start`` up to ``end``."""
        low, high = self._range(value, start, self.n if end is None else end)
        return high - low

    def find(self, value: int, occurrence: int) -> int:
        """Position of the ``occurrence``-th (from 0) ``value``."""
        low, high = self._range(value, 0, self.n)
        if not 0 <= occurrence < high - low:
            raise IndexError(f"value {value} occurs {high - low} times")
        i = low + occurrence
        for k in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - k) & 1
            i = self._select(k, bit, i - self._zeros(k) * bit)
        return i

    def values(self) -> np.ndarray:
        """All values in order."""
        out = np.zeros(self.n, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for shift, k in enumerate(reversed(range(len(self.planes)))):
            bits = self._bits(k)
            zeros = self._zeros(k)
            above = np.empty_like(out)
            above[np.flatnonzero(~bits)] = out[:zeros]
            above[np.flatnonzero(bits)] = out[zeros:] | out.dtype.type(1 << shift)
            out = above
        return out
