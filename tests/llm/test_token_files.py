import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rateboard.llm import queries
from rateboard.llm.encoding import TextEncoder
from rateboard.llm.seekable import (
    CorruptTokenFileError,
    TokenFileReader,
    TokenFileWriter,
)
from rateboard.llm.segments import get_tokenizer_path
from rateboard.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    stored_rows,
)
from tests.support.rows import assert_rows_equal, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"a1 .'\n\t\r\x1c\x85\u00a0\u2003\u3000éß×漢💰",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]
FRAMES = {None: [9], 3: list(range(300)), 8: [7, 7, 0]}


@pytest.fixture(scope="module")
def tokenizer_path():
    return get_tokenizer_path(queries.BYTE_LEVEL_TOKENIZER)


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return TextEncoder(Path(tokenizer_path).read_bytes())


@pytest.fixture(scope="module")
def library_ids(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def serialize_token_ids(token_ids):
    return np.array([*token_ids, 0], "<u4").tobytes()


def make_small_file():
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes=2)
    for doc_id, token_ids in FRAMES.items():
        writer.add(doc_id, np.array(token_ids, "<u2").tobytes())
    writer.finish()
    return stream.getvalue()


@settings(max_examples=1000, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=4,
    )
)
def test_segmented_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    encoded = encoder.encode(pa.array([text.encode() for text in texts], pa.binary()))
    assert [
        np.frombuffer(token_bytes, "<u2").tolist() for token_bytes in encoded
    ] == list(map(library_ids, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    text = "It's  A Test,\nreally."
    (token_bytes,) = TextEncoder(Path(path).read_bytes()).encode(
        pa.array([text.encode()])
    )
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(token_bytes, "<u2").tolist() == expected


def test_standard_zstd_decoder_reads_concatenated_token_ids():
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(make_small_file(), read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == sum(FRAMES.values(), [])


def test_corruption_is_isolated_to_affected_frame():
    # Simulate corruption by flipping one bit in the long middle document.
    corrupted = bytearray(make_small_file())
    corrupted[200] ^= 1
    reader = TokenFileReader(io.BytesIO(corrupted))
    assert (reader.doc_ids, reader.starts[:3]) == (list(FRAMES), [0, 1, 301])
    assert reader.token_ids(2).tolist() == FRAMES[8]
    with pytest.raises(CorruptTokenFileError):
        reader.token_ids(1)


@pytest.mark.parametrize("length", [0, 100, -1])
def test_rejects_truncated_file(length):
    with pytest.raises(CorruptTokenFileError):
        TokenFileReader(io.BytesIO(make_small_file()[:length]))


def test_query_matches_reference_tokenizer(spark, sample_dir, library_ids):
    expected, start = [], 0
    for doc_id, text in sorted(stored_rows(sample_dir, "documents", "doc_id", "text")):
        token_ids = library_ids(text)
        expected.append(
            (
                doc_id,
                start,
                len(token_ids) + 1,
                zlib.crc32(serialize_token_ids(token_ids)),
            )
        )
        start += len(token_ids) + 1
    assert collect_sorted_rows(queries.token_files(spark, sample_dir)) == expected


def test_edge_cases_round_trip_in_doc_id_order(
    spark, tmp_path, tokenizer_path, library_ids
):
    output_dir = str(tmp_path / "a corpus")
    write_token_files(
        make_edge_case_documents(spark), output_dir, tokenizer_path, file_tokens=50
    )
    actual = collect_sorted_rows(
        read_token_files(spark, output_dir), "start", "n_tokens", "doc_id", "token_ids"
    )
    expected = [
        (row[0], serialize_token_ids(library_ids(row[1])))
        for row in make_edge_case_rows()
    ]
    assert_rows_equal([row[2:] for row in actual], expected)
    starts, lengths, doc_ids, _ = zip(*actual, strict=True)
    assert starts == tuple(accumulate(lengths[:-1], initial=0))
    assert doc_ids == (None, None, *sorted(doc_ids[2:]))


def test_read_by_doc_id_skips_unrelated_and_orphaned_files(
    spark, tmp_path, tokenizer_path
):
    docs = documents(spark, [(i, generate_text(i, 30)) for i in range(12)])
    write_token_files(docs, str(tmp_path), tokenizer_path, file_tokens=100)
    all_rows = collect_sorted_rows(read_token_files(spark, str(tmp_path)))
    # Simulate an orphaned file from a failed task, then corrupt the first data file.
    (tmp_path / "tokens-99999999-000000-stray.zst").write_bytes(b"half")
    min(tmp_path.glob("*.zst")).write_bytes(b"ruined")
    assert (
        collect_sorted_rows(read_token_files(spark, str(tmp_path), [7, 11, 99]))
        == all_rows[7::4]
    )
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path), [])) == []


def test_empty_input_writes_empty_corpus(spark, tmp_path, tokenizer_path):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_path)
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == []
