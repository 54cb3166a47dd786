"""Patched frame-of-reference packing of 32-bit integers.

Values are cut into blocks of 128.  A block stores its minimum and, for each value, the
difference to it in as many bits as most of the block needs; the few larger differences are
exceptions, listed with their positions.  An index of block starts lets a reader unpack any
range without the rest.  Layout, little-endian:

* the number of values (uint32);
* per block, its minimum (uint32) and bit width (uint8);
* per block and once more for the end, the start of its bits and of its exceptions (uint32);
* the packed bits, then the exceptions' positions (uint8) and differences (uint32).
"""

from __future__ import annotations

import numpy as np

BLOCK = 128


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def pack(values: np.ndarray, percentile: float = 0.9) -> bytes:
    """Pack uint32 ``values``; a block's bit width fits this share of its differences."""
    blocks = -(-len(values) // BLOCK)
    filled = np.empty(blocks * BLOCK, np.uint32)
    filled[:len(values)] = values
    filled[len(values):] = values[-1] if len(values) else 0
    filled = filled.reshape(blocks, BLOCK)
    low = filled.min(axis=1) if blocks else np.zeros(0, np.uint32)
    rest = filled - low[:, None]
    usual = min(BLOCK - 1, int(percentile * BLOCK))
    widths = _bit_length(np.partition(rest, usual, axis=1)[:, usual]) if blocks else np.zeros(0, np.int64)
    large = rest.astype(np.uint64) >> widths[:, None].astype(np.uint64) != 0
    positions, differences = np.nonzero(large)[1].astype(np.uint8), rest[large]
    rest[large] = 0
    starts = np.append(0, np.cumsum(widths * (BLOCK // 8)))
    patches = np.append(0, np.cumsum(large.sum(axis=1)))
    bits = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        of_width = np.flatnonzero(widths == width)
        each = np.unpackbits(rest[of_width].astype("<u4").view(np.uint8).reshape(len(of_width), BLOCK, 4)[:, :, :-(-width // 8)],
                             axis=2, bitorder="little")[:, :, :width]
        packed = np.packbits(each.reshape(len(of_width), -1), axis=1, bitorder="little")
        bits[starts[of_width][:, None] + np.arange(packed.shape[1])] = packed
    parts = (np.array([len(values)], "<u4"), low.astype("<u4"), widths.astype(np.uint8), starts.astype("<u4"),
             patches.astype("<u4"), bits, positions, differences.astype("<u4"))
    return b"".join(part.tobytes() for part in parts)


def unpack(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Values ``first`` up to but not including ``last``, reading only the blocks they are in."""
    total = int(np.frombuffer(data, "<u4", 1)[0])
    last = total if last is None else min(last, total)
    blocks, at = -(-total // BLOCK), 4
    if first >= last:
        return np.zeros(0, np.uint32)
    low = np.frombuffer(data, "<u4", blocks, at)
    widths = np.frombuffer(data, np.uint8, blocks, at := at + 4 * blocks)
    starts = np.frombuffer(data, "<u4", blocks + 1, at := at + blocks)
    patches = np.frombuffer(data, "<u4", blocks + 1, at := at + 4 * blocks + 4)
    bits = np.frombuffer(data, np.uint8, int(starts[-1]), at := at + 4 * blocks + 4)
    positions = np.frombuffer(data, np.uint8, int(patches[-1]), at := at + int(starts[-1]))
    differences = np.frombuffer(data, "<u4", int(patches[-1]), at + int(patches[-1]))

    from_block, to_block = first // BLOCK, -(-last // BLOCK)
    out = np.zeros((to_block - from_block, BLOCK), np.uint32)
    wanted = widths[from_block:to_block]
    for width in np.unique(wanted[wanted > 0]).tolist():
        of_width = np.flatnonzero(wanted == width)
        packed = bits[starts[of_width + from_block].astype(np.int64)[:, None] + np.arange(width * BLOCK // 8)]
        whole = 16 if width <= 16 else 32
        each = np.zeros((len(of_width), BLOCK, whole), np.uint8)
        each[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(of_width), BLOCK, width)
        out[of_width] = np.packbits(each, axis=2, bitorder="little").reshape(len(of_width), -1).view(f"<u{whole // 8}")
    a, b = int(patches[from_block]), int(patches[to_block])
    block_of = np.repeat(np.arange(to_block - from_block), np.diff(patches[from_block:to_block + 1].astype(np.int64)))
    out[block_of, positions[a:b]] = differences[a:b]
    out += low[from_block:to_block, None]
    return out.reshape(-1)[first - from_block * BLOCK:last - from_block * BLOCK]
