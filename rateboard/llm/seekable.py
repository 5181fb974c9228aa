"""Token file I/O in the Zstandard seekable format, with one independent frame per document.

    document frames   little-endian token ids, one frame per document, ordered by doc_id
    id frame          skippable: bytes per token id, null doc_id count, non-null doc_ids
    seek table        skippable: per-frame compressed size, uncompressed size and checksum; footer

Any Zstandard decoder can read the file as a single stream of token ids. `TokenFileReader` reads the
trailing seek table first and decompresses only the requested documents.
"""

import os
import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

# Magic numbers and layouts of the seekable format, and the magic number of the id frame.
ID_FRAME_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
SKIPPABLE_HEADER_FORMAT = "<II"
SEEK_ENTRY_FORMAT = "<III"
FOOTER_FORMAT = "<IBI"
ID_HEADER_FORMAT = "<II"


class CorruptTokenFileError(Exception):
    """Raised when a token file is truncated or corrupted."""


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload


class TokenFileWriter:
    """Appends documents to a stream. Add them in ascending doc_id order, with null ids first."""

    def __init__(self, stream: BinaryIO, id_bytes: int):
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor()
        self._entries = bytearray()
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: bytes) -> None:
        self._add_frame(self._compressor.compress(token_ids), token_ids)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids) // self._id_bytes

    def finish(self) -> None:
        non_null_ids = np.array(
            [doc_id for doc_id in self.doc_ids if doc_id is not None], "<i8"
        )
        header = struct.pack(
            ID_HEADER_FORMAT, self._id_bytes, len(self.doc_ids) - len(non_null_ids)
        )
        self._add_frame(
            _build_skippable_frame(ID_FRAME_MAGIC, header + non_null_ids.tobytes()), b""
        )
        footer = struct.pack(
            FOOTER_FORMAT, len(self.doc_ids) + 1, CHECKSUM_FLAG, FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _add_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            SEEK_ENTRY_FORMAT, len(frame), len(uncompressed), _checksum(uncompressed)
        )


class TokenFileReader:
    """Random-access token file reader. Frame i holds `doc_ids[i]`, at token offset `starts[i]`."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, uncompressed_sizes, self._checksums = (
            self._read_seek_table().T.astype(np.int64)
        )
        self._offsets = np.concatenate([[0], np.cumsum(compressed_sizes)])
        payload = self._read_frame(len(compressed_sizes) - 1)[
            struct.calcsize(SKIPPABLE_HEADER_FORMAT) :
        ]
        id_bytes, n_null_ids = struct.unpack_from(ID_HEADER_FORMAT, payload)
        non_null_ids = np.frombuffer(
            payload, "<i8", offset=struct.calcsize(ID_HEADER_FORMAT)
        )
        self._id_type = np.dtype(f"<u{id_bytes}")
        self.doc_ids: list[int | None] = [None] * n_null_ids + non_null_ids.tolist()
        self.starts: list[int] = (
            (np.cumsum(uncompressed_sizes) - uncompressed_sizes) // id_bytes
        ).tolist()

    def token_ids(self, frame_index: int) -> np.ndarray:
        """Read, decompress and verify one document."""
        try:
            uncompressed = self._decompressor.decompress(self._read_frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        if _checksum(uncompressed) != self._checksums[frame_index]:
            raise CorruptTokenFileError(
                f"frame {frame_index} does not match its checksum"
            )
        return np.frombuffer(uncompressed, self._id_type)

    def _read_frame(self, frame_index: int) -> bytes:
        start, end = self._offsets[frame_index : frame_index + 2].tolist()
        return self._read(start, end)

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptTokenFileError("the file is too short")
        self._stream.seek(start)
        return self._stream.read(end - start)

    def _read_seek_table(self) -> np.ndarray:
        file_size = self._stream.seek(0, os.SEEK_END)
        table_end = file_size - struct.calcsize(FOOTER_FORMAT)
        n_frames, flags, magic = struct.unpack(
            FOOTER_FORMAT, self._read(table_end, file_size)
        )
        if (flags, magic) != (CHECKSUM_FLAG, FOOTER_MAGIC):
            raise CorruptTokenFileError("the file does not end with a seek table")
        table = self._read(
            table_end - n_frames * struct.calcsize(SEEK_ENTRY_FORMAT), table_end
        )
        return np.frombuffer(table, "<u4").reshape(n_frames, 3)
