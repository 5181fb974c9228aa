import zlib

import numpy as np
import pytest

from rateboard.llm import language, queries
from rateboard.llm.language import (
    LanguageModel,
    fit_language_model,
    make_codewords,
    predict_language,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    stored_rows,
)
from tests.support.rows import collect_sorted_rows

# Seven synthetic languages with distinct consonants and shared vowels.
LANGUAGE_SYLLABLES = {
    consonants: [consonant + vowel for consonant in consonants for vowel in "aeo"]
    for consonants in ("bcd", "fgh", "jkl", "mnp", "qrs", "tvw", "xzñ")
}


def make_minimal_model(bit_weights=None):
    codewords = make_codewords(4)
    weights = abs(codewords) if bit_weights is None else bit_weights
    return LanguageModel(tuple("abcd"), codewords, None, weights)


def test_query_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = dict(stored_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = collect_sorted_rows(queries.language_id(spark, sample_dir))
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id in sorted(true_labels)
    ]
    assert [row[:2] for row in predictions] == expected_split and all(
        0 <= row[3] <= 1 for row in predictions
    )
    assert (
        np.mean([true_labels[row[0]] == row[2] for row in predictions if row[1]])
        >= 0.95
    )


@pytest.mark.parametrize("languages", [4, 5, 9, 100])
def test_codewords_meet_minimum_hamming_distance(languages):
    codewords = make_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert distances.min() >= max(3, codewords.shape[1] / 4)


@pytest.mark.parametrize("bit", range(7))
def test_decode_corrects_single_bit_error(bit):
    model = make_minimal_model()
    margins = model.codewords[2] * np.where(np.arange(7) == bit, -1, 1)
    assert model.decode(margins)[0] == "c"


def test_decode_breaks_ties_by_bit_weights_then_language_order():
    model = make_minimal_model()
    differing_bits = np.flatnonzero(model.codewords[0] != model.codewords[1])
    tied_margins = model.codewords[1].copy()
    tied_margins[differing_bits[:2]] *= -1
    assert model.decode(np.zeros(7)) == ("a", 0.25, 0)
    weights = abs(model.codewords)
    weights[1, differing_bits[:2]] = 0.5
    assert (
        make_minimal_model(weights / weights.sum(axis=1, keepdims=True)).decode(
            tied_margins
        )[0]
        == "b"
    )


def test_model_fit_on_sample_identifies_languages_and_flags_mixed_text(spark):
    rows = [
        (i, generate_text(i, 60, LANGUAGE_SYLLABLES[lang]), lang, "")
        for i, lang in enumerate([*LANGUAGE_SYLLABLES] * 40)
    ]
    model = fit_language_model(documents(spark, rows), documents_per_language=15)
    texts = [
        generate_text(999, 40, syllables) for syllables in LANGUAGE_SYLLABLES.values()
    ]
    held_out_df = documents(spark, enumerate([*texts, f"{texts[0]} {texts[1]}"]))
    *monolingual_rows, mixed_row = collect_sorted_rows(
        predict_language(held_out_df, model), "doc_id", "lang_pred", "ambiguous"
    )
    assert monolingual_rows == [
        (i, lang, False) for i, lang in enumerate(LANGUAGE_SYLLABLES)
    ]
    assert mixed_row[1] in ("bcd", "fgh") and mixed_row[2]


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs = make_edge_case_documents(spark)
    predictions = collect_sorted_rows(
        predict_language(docs, fit_language_model(docs)), "text", "lang_pred", "score"
    )
    assert len(predictions) == len(make_edge_case_rows())
    for text, predicted, score in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert predicted in (("de", "en") if has_letter else ("und",))
        assert 0.5 <= score <= 1 if has_letter else score == 0


def test_fit_with_zero_one_and_too_many_languages(spark, monkeypatch):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "word")])
    assert collect_sorted_rows(
        predict_language(single_doc_df, fit_language_model(empty_df)), "lang_pred"
    ) == [("und",)]
    assert collect_sorted_rows(
        predict_language(single_doc_df, fit_language_model(single_doc_df)), "lang_pred"
    ) == [("en",)]
    assert (
        collect_sorted_rows(
            predict_language(empty_df, fit_language_model(single_doc_df))
        )
        == []
    )
    monkeypatch.setattr(language, "MAX_LANGUAGES", 0)
    with pytest.raises(ValueError, match="more than"):
        fit_language_model(single_doc_df)
