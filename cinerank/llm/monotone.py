"""Elias-Fano coding of ascending integers, searched in place."""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

_U = np.uint64
_ONES = _U(0x0101010101010101)
_HIGHS = _U(0x8080808080808080)
_PLACE = np.zeros((256, 8), dtype=np.int64)
for _byte in range(256):
    _set = [bit for bit in range(8) if _byte >> bit & 1]
    _PLACE[_byte, :len(_set)] = _set


def _select(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The place of the set bit with this rank (from 0) in each 64-bit word."""
    counts = words - ((words >> _U(1)) & _U(0x5555555555555555))
    counts = (counts & _U(0x3333333333333333)) + ((counts >> _U(2)) & _U(0x3333333333333333))
    counts = ((counts + (counts >> _U(4))) & _U(0x0F0F0F0F0F0F0F0F)) * _ONES
    passed = ((rank * _ONES | _HIGHS) - counts) & _HIGHS
    byte = (((passed >> _U(7)) * _ONES) >> _U(56)) * _U(8)
    before = ((counts << _U(8)) >> byte) & _U(255)
    return byte.astype(np.int64) + _PLACE[(words >> byte) & _U(255), rank - before]


@dataclass
class Monotone:
    """Ascending distinct 64-bit integers in about 2 + log2(range / count) bits each.

    The low bits of every value lie side by side in ``lower``.  The high bits
    are counted in ``upper``: a 1 for each value and a 0 after each possible
    high part.  ``zeros`` has the number of 0 bits before each word of ``upper``.
    """

    head: np.ndarray  # count, low bits
    lower: np.ndarray
    upper: np.ndarray
    zeros: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Monotone:
        count, most = len(values), int(values[-1]) if len(values) else 0
        bits = max(0, (most // max(1, count)).bit_length() - 1)
        lower = np.zeros(count * bits // 8 + 16, dtype=np.uint8)
        for start in range(0, count * bits and count, 1 << 16):  # 65,536 values fill whole bytes
            part = values[start:start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
            packed = np.packbits(np.unpackbits(part, axis=1, bitorder="little")[:, :bits].reshape(-1), bitorder="little")
            lower[start * bits // 8:start * bits // 8 + len(packed)] = packed
        high = (values >> _U(bits)).astype(np.int64)
        flags = np.zeros(count + (most >> bits) + 1, dtype=np.uint8)
        flags[high + np.arange(count)] = 1
        upper = np.packbits(flags, bitorder="little")
        upper = np.concatenate((upper, np.zeros(-len(upper) % 8, np.uint8))).view("<u8")
        zeros = np.concatenate(([0], np.cumsum(64 - np.bitwise_count(upper).astype(np.int64))[:-1]))
        return cls(np.array([count, bits]), lower, upper, zeros)

    def _low(self, at: np.ndarray) -> np.ndarray:
        bits = int(self.head[1])
        if not bits:
            return np.zeros(len(at), dtype=np.uint64)
        first = at * bits
        words = self.lower[:len(self.lower) // 8 * 8].view("<u8")
        word, shift = first >> 6, (first & 63).astype(np.uint64)
        following = np.where(shift > 0, words[np.minimum(word + 1, len(words) - 1)] << ((_U(64) - shift) & _U(63)), _U(0))
        return ((words[word] >> shift) | following) & _U((1 << bits) - 1)

    def _start(self, high: np.ndarray) -> np.ndarray:
        """How many values have a smaller high part."""
        rank = np.maximum(high - 1, 0)
        word = np.searchsorted(self.zeros, rank, side="right") - 1
        place = word * 64 + _select(~self.upper[word], (rank - self.zeros[word]).astype(np.uint64))
        return np.where(high > 0, place - rank, 0)

    def values(self) -> np.ndarray:
        """All values."""
        count, bits = int(self.head[0]), int(self.head[1])
        high = np.flatnonzero(np.unpackbits(self.upper.view(np.uint8), bitorder="little")) - np.arange(count)
        return (high.astype(np.uint64) << _U(bits)) | self._low(np.arange(count))

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Each wanted value's place, or -1; looks for its successor among the values with its high part."""
        count, bits = int(self.head[0]), int(self.head[1])
        found = np.full(len(wanted), -1, dtype=np.int64)
        high = wanted >> _U(bits)
        inside = np.flatnonzero(high < _U(self.upper.size * 64 - count))  # as many high parts as 0 bits
        high, low = high[inside].astype(np.int64), wanted[inside] & _U((1 << bits) - 1)
        first, end = self._start(high), self._start(high + 1)
        some = first < end
        inside, low, first, end = inside[some], low[some], first[some], end[some]
        stop = end.copy()
        while len(open_ := np.flatnonzero(first < end)):
            middle = (first[open_] + end[open_]) >> 1
            less = self._low(middle) < low[open_]
            first[open_] = np.where(less, middle + 1, first[open_])
            end[open_] = np.where(less, end[open_], middle)
        equal = first < stop
        equal[equal] = self._low(first[equal]) == low[equal]
        found[inside[equal]] = first[equal]
        return found

    def arrays(self) -> dict[str, np.ndarray]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def to_bytes(self) -> list[bytes]:
        """The parts that :meth:`from_bytes` needs to give back all values."""
        return [self.head.tobytes(), self.lower.tobytes(), self.upper.tobytes()]

    @classmethod
    def from_bytes(cls, head: bytes, lower: bytes, upper: bytes) -> Monotone:
        return cls(np.frombuffer(head, np.int64), np.frombuffer(lower, np.uint8), np.frombuffer(upper, "<u8"),
                   np.zeros(0, np.int64))
