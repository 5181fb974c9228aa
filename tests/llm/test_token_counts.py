from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from rateboard.llm import queries, segments
from rateboard.llm.token_counts import (
    SentencePieceCounter,
    UnigramCounter,
    with_unigram_counts,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    stored_rows,
)
from tests.support.rows import assert_rows_equal, collect_sorted_rows

BYTE_PIECES = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]


@pytest.fixture(scope="module")
def model_path():
    return segments.get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library_count(model_path):
    """Return a reference token counter that runs the `tokenizers` Unigram model on the full text."""
    model = SentencePieceProcessor(model_file=model_path)
    piece_ids = [
        i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i))
    ]
    unigram = Unigram(
        [(model.id_to_piece(i), model.get_score(i)) for i in piece_ids], 0, False
    )

    def count_tokens(text):
        tokens = unigram.tokenize(model.normalize(text or ""))
        return sum(
            len(token.value.encode()) if token.id == 0 else 1 for token in tokens
        )

    return count_tokens


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("abé ", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.lists(st.text("abé ?漢", max_size=30), max_size=4),
    st.booleans(),
)
def test_counts_match_reference_with_ties_and_unknown_tokens(
    scores, texts, byte_fallback
):
    pieces = [
        ("<unk>", 0.0),
        *((piece, float(score)) for piece, score in scores.items()),
    ]
    unigram = Unigram(pieces + BYTE_PIECES, 0, byte_fallback)
    counts = UnigramCounter(scores, byte_fallback).count(
        [text.encode() for text in texts]
    )
    assert counts.tolist() == [len(unigram.tokenize(text)) for text in texts]


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1, "b": -1, "cd": -2, "abc": -3, "d": -1}
    assert UnigramCounter(scores, byte_fallback=True).count([b"abcd"]).tolist() == [3]


def test_full_cache_does_not_affect_counts(model_path, library_count, monkeypatch):
    monkeypatch.setattr(segments, "MEMO_BYTES", 0)
    counter = SentencePieceCounter(Path(model_path).read_bytes())
    for text in (generate_text(1, 200), generate_text(2, 200)):
        assert counter.count(pa.array([text.encode()])).tolist() == [
            library_count(text)
        ]


def test_query_counts_tokens_for_every_sample_document(
    spark, sample_dir, library_count
):
    texts = stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = [(doc_id, library_count(text)) for doc_id, text in texts]
    assert_rows_equal(
        collect_sorted_rows(queries.token_counts(spark, sample_dir)), expected
    )


def test_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, model_path, library_count
):
    docs = make_edge_case_documents(spark).withColumnRenamed("n_chars", "n_tokens")
    actual = collect_sorted_rows(
        with_unigram_counts(docs, model_path), "doc_id", "n_tokens", "row"
    )
    assert_rows_equal(
        actual,
        [(row[0], library_count(row[1]), "mine") for row in make_edge_case_rows()],
    )
    assert (
        collect_sorted_rows(with_unigram_counts(documents(spark, []), model_path)) == []
    )
