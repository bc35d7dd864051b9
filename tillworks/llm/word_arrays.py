"""Flat numpy representation of the words in a batch of texts, for tasks that process every word of a corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two hashes element-wise. The result depends on argument order."""
    return mix64(first * GOLDEN_GAMMA + second)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def window_coverage_mask(start_mask: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions covered by a window of ``width`` starting wherever ``start_mask`` is set."""
    coverage = np.cumsum(start_mask, dtype=np.int32)
    coverage[width:] -= coverage[:-width].copy()
    return coverage > 0


def pack_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive segments of ``values`` into an Arrow binary array, one element per segment."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def iter_slices_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of about ``target_bytes`` of text each, to bound a task's memory usage."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    starts = np.flatnonzero(np.diff(byte_offsets // target_bytes, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


class WordArray:
    """Texts concatenated as UTF-8 in ``content``, with words indexed consecutively across all texts.

    Attributes:
        text_bounds: start byte offset of each text, plus the end offset. Each text is followed by one space.
        starts, ends: start and end byte offsets of each word.
        bounds: index of each text's first word, plus the total word count.
        counts: number of words in each text.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        # Pad the buffer so the last word can be read eight bytes at a time.
        self.content = b" ".join([*encoded, b" " * 8])
        self.bytes = np.frombuffer(self.content, np.uint8)
        self.is_blank = (self.bytes == 0x20) | (
            (self.bytes >= 0x09) & (self.bytes <= 0x0D)
        )
        edges = np.flatnonzero(np.diff(self.is_blank, prepend=True))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.text_bounds = lengths_to_offsets(
            np.array([len(text) + 1 for text in encoded])
        )
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        chunk_counts = (self.ends - self.starts + 7) // 8
        offsets_in_word = 8 * concat_ranges(0, chunk_counts)
        chunk_starts = np.repeat(self.starts, chunk_counts) + offsets_in_word
        chunk_sizes = np.minimum(
            np.repeat(self.ends, chunk_counts) - chunk_starts, 8
        ).astype(np.uint64)
        uint64_view = np.ndarray(len(self.content) - 7, "<u8", self.content, strides=1)
        chunks = uint64_view[chunk_starts] << (64 - 8 * chunk_sizes)
        return np.add.reduceat(
            combine_hashes(offsets_in_word.astype(np.uint64) + chunk_sizes, chunks),
            lengths_to_offsets(chunk_counts)[:-1],
        )

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the words at which a window of ``width`` words can start without overrunning its text."""
        mask = np.ones(self.bounds[-1], bool)
        tail_counts = np.minimum(self.counts, width - 1)
        mask[concat_ranges(self.bounds[1:] - tail_counts, tail_counts)] = False
        return mask

    def per_text(self, word_mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``word_mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(word_mask), self.bounds))

    def bytes_per_text(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``byte_mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), self.text_bounds))


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` words starting at each word. The hash is invalid where the window does not fit."""
    hashes, current_width = word_hashes, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes, np.roll(hashes, -step))
        current_width += step
    return hashes
