"""Text segmentation and caching to avoid re-tokenizing repeated words.

Texts are split into *segments*, mostly single words, at boundaries that no token can span. Words
repeat heavily across a corpus, so each worker caches the tokenization result per segment.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 4 * 2**20
MEMO_BYTES = 40 * 2**20

Built = TypeVar("Built")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


class WorkerTokenizerCache(Generic[Built]):
    """Builds a tokenizer once per Python worker and reuses it, with its cache, across tasks.

    The file is read on the driver and broadcast, so executors do not need a local copy.
    """

    def __init__(self, spark: SparkSession, build: Callable[[bytes], Built], path: str):
        self._build = build
        self._slot = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get(self) -> Built:
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["file"])
        return cache["built"]


def slice_batch(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch at text boundaries into slices of about `SLICE_BYTES` to bound memory use."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
    _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
    for start, count in zip(starts, counts):
        yield texts.slice(start, count)
    # Release unused memory, or the allocator retains it for the lifetime of the worker.
    pa.default_memory_pool().release_unused()


def segment_texts(
    texts: Sequence[bytes], find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Return all segments and per-text offsets: text i has `segments[offsets[i]:offsets[i + 1]]`.

    `find_boundaries` returns a mask over all bytes but the first, true where a segment may start.
    """
    data = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = find_boundaries(np.frombuffer(data, np.uint8))
    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(
        pa.large_string(), len(segment_offsets) - 1, buffers
    )
    return segments, np.searchsorted(segment_offsets, text_offsets)


class SegmentCache:
    """Caches the results of `compute` per segment. The cache is cleared once it exceeds `MEMO_BYTES`.

    Entries are stored in two Arrow arrays, which use a fifth of the memory of a dictionary.
    """

    def __init__(self, compute: Callable[[list[str]], list], kind: pa.DataType):
        self._compute, self._kind = compute, kind
        self._forget()

    def _forget(self) -> None:
        self._known, self._results = pa.array([], pa.large_string()), pa.array(
            [], self._kind
        )

    def look_up(self, segments: pa.Array) -> pa.Array:
        if self._known.nbytes + self._results.nbytes > MEMO_BYTES:
            self._forget()
        encoded = segments.dictionary_encode()
        dictionary_indices = pc.index_in(self._known, value_set=encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dictionary_indices.drop_null()] = np.flatnonzero(
            dictionary_indices.is_valid()
        )
        is_miss = cache_indices < 0
        uncached_segments = encoded.dictionary.filter(is_miss)
        cache_indices[is_miss] = len(self._known) + np.arange(len(uncached_segments))
        new_results = pa.array(self._compute(uncached_segments.to_pylist()), self._kind)
        self._known = pa.concat_arrays([self._known, uncached_segments])
        self._results = pa.concat_arrays([self._results, new_results])
        return self._results.take(cache_indices).take(encoded.indices)
