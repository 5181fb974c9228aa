"""Encode text as token IDs using the `tokenizers` library."""

import json
from collections.abc import Iterator
from itertools import pairwise
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from tokenizers import Tokenizer

from rateboard.llm.columns import WHITESPACE, text_bytes, with_struct_fields
from rateboard.llm.hashing import iter_texts
from rateboard.llm.segments import (
    WorkerTokenizerCache,
    SegmentCache,
    segment_texts,
    slice_batch,
)

SEGMENTS_PER_CALL = 256

# Byte classes. WIDE is the lead byte of a non-ASCII character that cannot be whitespace.
UNSURE, SPACE, BREAK, WIDE, MARK, ALPHANUMERIC = range(6)

_BYTE_CLASSES = np.full(256, UNSURE, np.uint8)
_BYTE_CLASSES[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = WIDE
_BYTE_CLASSES[list(punctuation.encode())] = MARK
_BYTE_CLASSES[list((ascii_letters + digits).encode())] = ALPHANUMERIC
_BYTE_CLASSES[list(WHITESPACE.encode())] = BREAK
_BYTE_CLASSES[ord(" ")] = SPACE


def byte_level_cuts(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level BPE regex splits regardless of context."""
    classes = _BYTE_CLASSES[data]
    before, after = classes[:-1], classes[1:]
    is_boundary = (before == ALPHANUMERIC) & (after == MARK)
    is_boundary |= (before >= MARK) & ((after == SPACE) | (after == BREAK))
    # A space attaches to the next word, including after a two-byte character.
    is_boundary[1:] |= (classes[:-2] == WIDE) & (classes[2:] == SPACE)
    # A single line break between two words is a separate token.
    is_boundary[1:] |= (
        (classes[:-2] >= MARK) & (classes[1:-1] == BREAK) & (classes[2:] >= WIDE)
    )
    return is_boundary


class TextEncoder:
    """Encode text as little-endian token IDs, matching `Tokenizer.encode` without special tokens.

    Special token strings in the input are treated as ordinary text. A plain byte-level tokenizer
    encodes each distinct segment once; other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_segment = _is_plain_byte_level(json.loads(tokenizer_json))
        self._memo = SegmentCache(self._encode_segments, pa.large_binary())
        max_token_id = max(self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_token_id < 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        if not self._by_segment:
            yield from map(self._encode_whole, iter_texts(texts))
            return
        for chunk in slice_batch(texts):
            segments, offsets = segment_texts(chunk.to_pylist(), byte_level_cuts)
            ids_by_text = pa.LargeListArray.from_arrays(
                offsets, self._memo.look_up(segments)
            )
            yield from iter_texts(
                pc.binary_join(ids_by_text, pa.scalar(b"", pa.large_binary()))
            )

    def _encode_whole(self, text: bytes) -> bytes:
        ids = self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        return np.array(ids, self.id_type).tobytes()

    def _encode_segments(self, segments: list[str]) -> list[bytes]:
        encoded = []
        for batch_start in range(0, len(segments), SEGMENTS_PER_CALL):
            batch = segments[batch_start : batch_start + SEGMENTS_PER_CALL]
            tokens = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(tokens.ids, self.id_type).tobytes()
            offsets = (
                np.searchsorted(tokens.word_ids, range(len(batch) + 1))
                * self.id_type.itemsize
            )
            encoded += [ids[start:end] for start, end in pairwise(offsets.tolist())]
        return encoded


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in config["added_tokens"])
    )


def with_encoded_lengths(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, each text's length in a token file, including its end-of-text token."""
    encoder = WorkerTokenizerCache(docs.sparkSession, TextEncoder, tokenizer_path)

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        id_size = encoder.get().id_type.itemsize
        return pa.array(
            [len(ids) // id_size + 1 for ids in encoder.get().encode(texts)], pa.int64()
        )

    return with_struct_fields(
        docs, struct(count_tokens(text_bytes()).alias("n_tokens")), ["n_tokens"]
    )
