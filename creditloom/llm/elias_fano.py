"""Elias-Fano encoding of sorted integers, using about ``2 + log2(mean gap)`` bits per value with random access."""

from dataclasses import dataclass
from typing import BinaryIO, Self

import numpy as np

SAMPLE_INTERVAL = 256


@dataclass(frozen=True)
class EliasFano:
    """A sorted sequence with the low ``low_width`` bits of each value bit-packed and the high bits unary-coded.

    Value ``i`` sets the bit at ``i`` plus its high part. ``samples`` stores the position of every 256th set bit, so a
    lookup scans only a few hundred bits.
    """

    count: int
    low_width: int
    low_bits: np.ndarray
    high_bits: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Encode a non-decreasing sequence of unsigned 64-bit values, with a length between 1 and one billion."""
        values = values.astype(np.uint64)
        low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        low = np.unpackbits(values.astype(">u8").view(np.uint8)).reshape(-1, 64)[
            :, 64 - low_width :
        ]
        set_bits = (values >> low_width).astype(np.int64) + np.arange(len(values))
        high = np.zeros(set_bits[-1] + 1, bool)
        high[set_bits] = True
        return cls(
            len(values),
            low_width,
            np.packbits(low),
            np.packbits(high),
            set_bits[::SAMPLE_INTERVAL].astype("<u4"),
        )

    def select(self, start: int, end: int) -> np.ndarray:
        """Decode only the values at indices ``start`` (inclusive) to ``end`` (exclusive)."""
        block, offset = divmod(start, SAMPLE_INTERVAL)
        next_block = -(-end // SAMPLE_INTERVAL)
        scan_from = int(self.samples[block])
        scan_to = (
            int(self.samples[next_block])
            if next_block < len(self.samples)
            else 8 * len(self.high_bits)
        )
        set_bits = (
            scan_from
            + np.flatnonzero(_unpack_bits(self.high_bits, scan_from, scan_to))[
                offset : offset + end - start
            ]
        )
        high = (set_bits - np.arange(start, end)).astype(np.uint64)

        low = _unpack_bits(
            self.low_bits, start * self.low_width, end * self.low_width
        ).reshape(end - start, self.low_width)
        return high << self.low_width | low @ (
            1 << np.arange(self.low_width, dtype=np.uint64)[::-1]
        )

    def write(self, stream: BinaryIO) -> None:
        """Write a header of 32-bit integers (count, low width and three byte lengths), then the three arrays."""
        arrays = (self.low_bits, self.high_bits, self.samples)
        header = np.array(
            [self.count, self.low_width, *(array.nbytes for array in arrays)], "<u4"
        )
        stream.write(b"".join(part.tobytes() for part in (header, *arrays)))

    @classmethod
    def read(cls, stream: BinaryIO) -> Self:
        """Deserialize a sequence written by :meth:`write`."""
        count, low_width, *sizes = np.frombuffer(stream.read(20), "<u4").tolist()
        arrays = (
            np.frombuffer(stream.read(size), dtype)
            for size, dtype in zip(sizes, ("u1", "u1", "<u4"))
        )
        return cls(count, low_width, *arrays)


def _unpack_bits(packed: np.ndarray, start: int, end: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-end // 8)])[start % 8 :][: end - start]
