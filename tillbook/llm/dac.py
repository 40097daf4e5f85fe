"""Encode pages of token ids as directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is split into chunks of bits. Level 0 stores the lowest chunk of every id, level 1 stores
the next chunk of the ids that need more bits, and so on. A continuation bitmap flags the chunks
that continue. A chunk's *rank*, the number of set bits before it, is the index of its continuation
in the next level. Sampled ranks make this lookup constant-time, so random access to any id takes
only a few small reads.

Page layout (little-endian)::

    "DAC1", level count (u32), document count (u64)
    for each level: width in bits (u64), chunk count (u64)
    doc_ids (i64 each), document token offsets (i64 each, document count + 1 entries)
    for each level: bit-packed chunks, least significant bit first; then, except for the last level,
        the continuation bitmap and a rank sample (u64) every RANK_SAMPLE_INTERVAL chunks
"""

import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import sizes_to_offsets

MAGIC = b"DAC1"
RANK_SAMPLE_INTERVAL = 1024
_HEADER_FORMAT = "<4sIQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def find_optimal_widths(ids: np.ndarray) -> list[int]:
    """Find the chunk widths that minimise the encoded size, using dynamic programming."""
    max_bits = max(int(ids.max(initial=0)).bit_length(), 1)
    counts_by_bit = [
        len(ids),
        *(np.count_nonzero(ids >= 1 << bit) for bit in range(1, max_bits)),
    ]
    overhead_bits = 1 + 64 / RANK_SAMPLE_INTERVAL
    best = {}
    for low in reversed(range(max_bits)):
        candidates = [(counts_by_bit[low] * (max_bits - low), [max_bits - low])]
        for high, (cost, widths) in best.items():
            candidates.append(
                (
                    counts_by_bit[low] * (high - low + overhead_bits) + cost,
                    [high - low, *widths],
                )
            )
        best[low] = min(candidates)
    return best[0][1]


def encode_page(doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> bytes:
    """Encode the documents' token ids, a ragged uint32 array, as a page."""
    widths = find_optimal_widths(ids)
    level_headers = []
    sections = [doc_ids.astype("<i8"), offsets.astype("<i8")]
    for level, width in enumerate(widths, 1):
        level_headers.append((width, len(ids)))
        sections.append(_pack_bits(ids & np.uint32((1 << width) - 1), width))
        if level < len(widths):
            continuation_mask = ids >= 1 << width
            bitmap = np.packbits(continuation_mask, bitorder="little")
            ranks = sizes_to_offsets(np.bitwise_count(bitmap))[
                : len(bitmap) : RANK_SAMPLE_INTERVAL // 8
            ]
            sections += [bitmap, ranks.astype("<u8")]
            ids = np.compress(continuation_mask, ids) >> width
    header = struct.pack(_HEADER_FORMAT, MAGIC, len(widths), len(doc_ids))
    return b"".join([header, np.array(level_headers, "<u8").tobytes(), *sections])


class _Level(NamedTuple):
    """A level's bit width and the byte offsets of its sections in the page."""

    width: int
    chunks: int
    bitmap: int
    ranks: int


class Page:
    """Random-access reader for an encoded page, backed by a `read(size, offset)` function."""

    def __init__(self, read: Callable[[int, int], bytes]):
        self._read = read
        magic, num_levels, self._documents = struct.unpack(
            _HEADER_FORMAT, read(_HEADER_BYTES, 0)
        )
        if magic != MAGIC:
            raise ValueError("This is not a page of token ids.")
        self._directory = _HEADER_BYTES + 16 * num_levels
        self._levels = []
        level_offset = self._directory + 8 * (2 * self._documents + 1)
        for width, num_chunks in struct.iter_unpack(
            "<QQ", read(16 * num_levels, _HEADER_BYTES)
        ):
            bitmap_offset = level_offset + width * -(-num_chunks // 8)
            ranks_offset = bitmap_offset + -(-num_chunks // 8)
            self._levels.append(
                _Level(width, level_offset, bitmap_offset, ranks_offset)
            )
            level_offset = ranks_offset + 8 * -(-num_chunks // RANK_SAMPLE_INTERVAL)

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the `doc_ids` and their token offsets."""
        directory = np.frombuffer(
            self._read(8 * (2 * self._documents + 1), self._directory), "<i8"
        )
        return directory[: self._documents], directory[self._documents :]

    def ids(self, start: int, count: int, depth: int = 0) -> np.ndarray:
        """Decode `count` ids from index `start`, using continuation bits to skip other ids."""
        level = self._levels[depth]
        first_group, skip = divmod(start, 8)
        num_groups = -(-(skip + count) // 8)
        selection = slice(skip, skip + count)
        packed = self._read(
            num_groups * level.width, level.chunks + first_group * level.width
        )
        ids = _unpack_bits(packed, level.width)[selection]
        if depth + 1 < len(self._levels):
            bitmap = np.frombuffer(
                self._read(num_groups, level.bitmap + first_group), np.uint8
            )
            continued_indices = np.flatnonzero(
                np.unpackbits(bitmap, bitorder="little").view(bool)[selection]
            )
            if len(continued_indices):
                high_bits = self.ids(
                    self._rank(level, start), len(continued_indices), depth + 1
                )
                ids[continued_indices] |= high_bits << level.width
        return ids

    def _rank(self, level: _Level, position: int) -> int:
        sample_index, remainder = divmod(position, RANK_SAMPLE_INTERVAL)
        base_rank = int.from_bytes(
            self._read(8, level.ranks + 8 * sample_index), "little"
        )
        bitmap = self._read(
            -(-remainder // 8), level.bitmap + sample_index * RANK_SAMPLE_INTERVAL // 8
        )
        return (
            base_rank
            + (int.from_bytes(bitmap, "little") & (1 << remainder) - 1).bit_count()
        )


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    """Bit-pack each group of eight values into `width` bytes."""
    groups = np.append(values, np.zeros(-len(values) % 8, values.dtype)).reshape(-1, 8)
    packed = np.zeros((len(groups), width + 8), np.uint8)
    for lane in range(8):
        byte, bit = divmod(lane * width, 8)
        packed[:, byte : byte + 8].view("<u8")[:, 0] |= (
            groups[:, lane].astype(np.uint64) << bit
        )
    return packed[:, :width].tobytes()


def _unpack_bits(packed: bytes, width: int) -> np.ndarray:
    groups = np.empty((len(packed) // width, 8), np.uint32)
    padded = packed + bytes(width + 8)
    for lane in range(8):
        byte, bit = divmod(lane * width, 8)
        raw_values = np.ndarray(len(groups), "<u8", padded, offset=byte, strides=width)
        groups[:, lane] = raw_values >> bit & (1 << width) - 1
    return groups.ravel()
