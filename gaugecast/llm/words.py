"""Vectorized word splitting and hashing, operating directly on Arrow buffers."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Lookup tables that mark which byte values count as word characters.
NON_SPACE = np.array([not bytes([value]).isspace() for value in range(256)])
ASCII_ALPHANUMERIC = np.array([bytes([value]).isalnum() for value in range(256)])

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word hashes and byte spans for a batch of texts. The words of text `i` are at `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def ngrams(self, size: int) -> np.ndarray:
        """Hash the n-gram of `size` words starting at each word, truncated at the end of its text."""
        remaining = self._words_left()
        ngram_hashes = self.hashes.copy()
        for step in range(1, size):
            np.copyto(
                ngram_hashes[:-step],
                ngram_hashes[:-step] * GOLDEN_RATIO_64 + self.hashes[step:],
                where=remaining[:-step] > step,
            )
        return mix64(ngram_hashes)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `size`-word shingles and their per-text offsets. A shorter text is one shingle."""
        is_shingle_start = self._words_left() >= size
        is_shingle_start[self.bounds[:-1][np.diff(self.bounds) > 0]] = True
        return self.ngrams(size)[is_shingle_start], np.searchsorted(
            np.flatnonzero(is_shingle_start), self.bounds
        )

    def _words_left(self) -> np.ndarray:
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.hashes)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the offsets that delimit the segments."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a flat numeric array at the given element offsets into an Arrow binary array."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def chunk_by_bytes(texts: pa.Array, chunk_bytes: int = 1 << 19) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about `chunk_bytes`, to bound working memory and keep it in the CPU cache."""
    _, offsets = to_bytes_and_offsets(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1,
        )
        yield texts[start:stop]
        start = stop


def split_words(texts: pa.Array, word_bytes: np.ndarray = NON_SPACE) -> TokenizedTexts:
    """Find and hash the maximal runs of word bytes. Positions are byte offsets into the concatenated texts."""
    data, offsets = to_bytes_and_offsets(texts)
    in_word = np.concatenate(([False], word_bytes[data], [False]))
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    return TokenizedTexts(
        _hash_spans(data, starts, ends), starts, ends, np.searchsorted(starts, offsets)
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by summing the hashes of its 8-byte blocks, each mixed with its distance from the span's end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    block_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    block_offsets = np.concatenate(([0], np.cumsum((ends - starts + 7) >> 3)))
    span_ids = offsets_to_segment_ids(block_offsets)
    positions = starts[span_ids] + (
        (np.arange(len(span_ids)) - block_offsets[span_ids]) << 3
    )
    remaining = ends[span_ids] - positions
    blocks = block_view[positions] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
    prefix_sums = np.cumsum(
        mix64(blocks + remaining.view(np.uint64) * GOLDEN_RATIO_64)
    )[block_offsets[1:] - 1]
    return np.diff(prefix_sums, prepend=np.uint64(0))
