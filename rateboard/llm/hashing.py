"""64-bit hashing of words and word n-grams, for use on executors."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Fibonacci hashing multiplier: the odd integer nearest to 2^64 divided by the golden ratio.
# Multiplying by it distributes values evenly.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Hash texts in groups of this size so that the working arrays fit in the CPU cache.
GROUP_BYTES = 2**18

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def iter_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield the texts in a batch lazily to avoid copying them all at once."""
    return (text.as_py() for text in texts)


def iter_text_groups(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Batch whole texts into groups of about `GROUP_BYTES`, preserving order."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def split_and_hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes for all texts, and the word count of each text.

    Splits like `bytes.split()`, but without allocating a Python object per word.
    """
    data = b" ".join([b"", *texts, b" " * 8])
    codes = np.frombuffer(data, np.uint8)
    is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return _hash_spans(data, starts, lengths), np.diff(
        np.searchsorted(starts, text_starts)
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte chunks. `data` must have one chunk of padding after the last span."""
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = _mix_bits(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    tail_starts = np.cumsum(tail_counts) - tail_counts
    span_ids = np.repeat(long_spans, tail_counts)
    chunk_indices = np.arange(1, len(span_ids) + 1) - np.repeat(
        tail_starts, tail_counts
    )
    # The last chunk is aligned to the end of its span, so it may overlap the previous chunk.
    offsets = np.minimum(8 * chunk_indices, lengths[span_ids] - 8)
    tail_hashes = _mix_bits(
        _mix_bits(chunks[starts[span_ids] + offsets]) + offsets.view(np.uint64)
    )
    hashes[long_spans] += np.add.reduceat(tail_hashes, tail_starts)
    return _mix_bits(hashes + lengths.view(np.uint64))


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each value in place. The mapping is bijective, so it adds no collisions."""
    values *= GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    return values


def hash_words(words: list[bytes]) -> np.ndarray:
    """Hash pre-split words. The hashes differ from those of `split_and_hash_words`."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` values. Shorter input returns an empty array."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        window_hashes += hashes[offset : offset + num_windows]
        _mix_bits(window_hashes)
    return window_hashes


def hashes_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to 2^`bits` buckets using their high bits."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)
