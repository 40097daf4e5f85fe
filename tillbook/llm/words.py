"""Vectorised tokenization and word hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import to_ragged_bytes, mix64, sizes_to_offsets, concat_ranges

# Lookup tables of word bytes. Both exclude ASCII whitespace; ALPHANUMERIC also ASCII punctuation.
NON_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])
# Spark regex that matches the same words as NON_SPACE.
NON_SPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Tokenized texts: word k is `data[starts[k]:ends[k]]`; text i starts at word `offsets[i]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=1)
        sizes = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)])
        hashes += sizes.view(np.uint64) * _HASH_MULTIPLIER

        long_word_idx = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_word_idx] - 1) // 8
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        word_idx = np.repeat(long_word_idx, tail_counts)
        tail_blocks = blocks[self.starts[word_idx] + byte_offsets]
        tail_blocks &= _PREFIX_BYTE_MASKS[np.minimum(sizes[word_idx] - byte_offsets, 8)]
        tail_blocks = mix64(tail_blocks ^ mix64(byte_offsets.view(np.uint64)))
        hashes[long_word_idx] += np.add.reduceat(
            tail_blocks, sizes_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def stems(self, max_bytes: int) -> "Words":
        """Return the words truncated to their first `max_bytes` bytes."""
        return self._replace(ends=np.minimum(self.ends, self.starts + max_bytes))


def split_words(texts: pa.Array, word_bytes: np.ndarray = NON_SPACE) -> Words:
    """Split non-null texts into maximal runs of `word_bytes`."""
    data, text_offsets = to_ragged_bytes(texts)
    is_word_byte = word_bytes.take(data)
    # continues_word[i] is true when bytes i - 1 and i belong to the same word.
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words, dropping ASCII punctuation."""
    return split_words(pc.utf8_lower(texts), ALPHANUMERIC)


def ngram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a ragged array of word hashes into a ragged array of n-gram hashes."""
    num_windows = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:num_windows].copy()
    for shift in range(1, n):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[shift : shift + num_windows]
    sizes = np.maximum(np.diff(offsets) - n + 1, 0)
    return mix64(hashes[concat_ranges(offsets[:-1], sizes)]), sizes_to_offsets(sizes)
