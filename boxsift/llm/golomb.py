"""Golomb coding of sorted integers with a power-of-two divisor (Golomb-Rice coding).

Gaps between sorted random hashes follow a geometric distribution, for which Golomb coding is optimal:
n hashes below U take about log2(U / n) + 1.5 bits each.
"""

import math
import struct

import numpy as np

# Value count, followed by the remainder width in bits.
HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode one or more ascending non-negative integers as gap remainders followed by unary gap quotients."""
    gaps = np.diff(values, prepend=0)
    width = round(math.log2(max(1.0, math.log(2) * gaps.mean())))
    remainders = np.unpackbits(
        gaps.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :width]
    stop_positions = np.cumsum((gaps >> width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    return (
        struct.pack(HEADER_FORMAT, len(values), width)
        + np.packbits(np.append(remainders, quotients)).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of `encode` back to the original integers."""
    count, width = struct.unpack_from(HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(HEADER_FORMAT))
    )
    remainders = np.zeros((count, 64), np.uint8)
    remainders[:, :width] = bits[: count * width].reshape(count, width)
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(
        quotients << width | np.packbits(remainders, bitorder="little").view("<i8")
    )
