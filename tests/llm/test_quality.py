from collections import Counter

import numpy as np
import pytest

from rateboard.llm import queries
from rateboard.llm.quality import (
    BUCKET_BITS,
    fit_log_ratios,
    evaluate_quality,
    ngram_buckets,
    sample_trusted_documents,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    stored_rows,
    split_into_words,
)
from tests.support.rows import assert_rows_equal, collect_sorted_rows, table

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
ZERO_WEIGHTS = np.zeros(2**BUCKET_BITS)


def expected_metrics(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_query_computes_metrics_for_every_sample_document(spark, sample_dir):
    texts = stored_rows(sample_dir, "documents", "doc_id", "text")
    actual = collect_sorted_rows(
        queries.quality_rules(spark, sample_dir), "doc_id", *BASE_METRIC_COLUMNS
    )
    assert_rows_equal(
        actual, [(doc_id, *expected_metrics(text)) for doc_id, text in texts]
    )


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored_df = queries.evaluate_quality_from_labels(
        docs, labels.filter("doc_id % 2 = 0")
    )
    held_out_df = scored_df.filter("NOT base_failed").join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(collect_sorted_rows(held_out_df, "quality", "kept"))
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > 3 * confusion_matrix[0, True]
    )


def test_base_rule_thresholds(spark):
    repeated_text = generate_text(1, 15)
    texts = [
        generate_text(0, 19),
        generate_text(0, 20),
        *(f"{repeated_text} {generate_text(2, n)} {repeated_text}" for n in (70, 69)),
    ]
    texts += ["a " * 9, "a\n a\n\n\na\n<b>"]
    scored_df = evaluate_quality(documents(spark, enumerate(texts)), ZERO_WEIGHTS)
    assert collect_sorted_rows(
        scored_df, "doc_id", "n_repeat_words", "n_dup_lines", "n_symbols", "kept"
    ) == [
        (0, 0, 0, 0, False),
        (1, 0, 0, 0, True),
        (2, 30, 0, 0, True),
        (3, 30, 0, 0, False),
        (4, 9, 0, 0, False),
        (5, 0, 1, 2, False),
    ]


def test_scores_are_mean_log_ratios_and_min_score_is_inclusive(spark):
    texts = [
        generate_text(1, 300),
        generate_text(2, 300),
        generate_text(3, 300).replace(" ", "### "),
    ]
    docs = documents(spark, enumerate(texts))
    log_ratios = fit_log_ratios(
        docs.filter("doc_id = 0"), docs.repartition(3), smoothing=1
    )
    buckets_per_doc = [
        np.concatenate(ngram_buckets([text.encode()])).tolist() for text in texts
    ]
    target_counts = Counter(buckets_per_doc[0])
    raw_counts = Counter(sum(buckets_per_doc, []))
    scale = target_counts.total() / raw_counts.total()
    expected_log_ratios = {
        bucket: np.log((target_counts[bucket] + 1) / (raw_counts[bucket] * scale + 1))
        for bucket in raw_counts
    }
    expected = [
        np.mean([expected_log_ratios[bucket] for bucket in buckets])
        for buckets in buckets_per_doc
    ]
    scores = [
        score
        for _, score in collect_sorted_rows(
            evaluate_quality(docs, log_ratios), "doc_id", "quality_score"
        )
    ]
    assert scores == pytest.approx(expected)
    thresholded_df = evaluate_quality(docs, log_ratios, min_score=scores[1])
    assert collect_sorted_rows(thresholded_df, "doc_id", "kept") == [
        (0, True),
        (1, True),
        (2, False),
    ]


def test_ngrams_and_repeats_do_not_cross_document_boundaries(spark):
    texts = [
        "",
        "a b c d",
        "e f g h",
        None,
        "...",
        "a b c d",
        "e f g h",
        generate_text(1, 30),
        "one",
        " ",
    ]
    log_ratios = np.random.default_rng(0).normal(size=2**BUCKET_BITS)
    log_ratios_per_doc = [
        log_ratios[np.concatenate(ngram_buckets([(text or "").encode()]))]
        for text in texts
    ]
    scored_df = evaluate_quality(
        documents(spark, enumerate(texts)).coalesce(1), log_ratios
    )
    _, repeat_counts, scores = zip(
        *collect_sorted_rows(scored_df, "doc_id", "n_repeat_words", "quality_score")
    )
    assert not any(repeat_counts)
    assert scores == pytest.approx(
        [values.sum() / max(len(values), 1) for values in log_ratios_per_doc]
    )


def test_trusted_sample_excludes_conflicting_labels_and_respects_limit(spark):
    docs = documents(spark, [(doc_id, "text") for doc_id in (*range(6), None)])
    label_rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, 1, 0),
        (3, 0, 0),
        (4, None, 0),
    ]
    labels = table(
        spark, [*label_rows, (None, 1, 0)], "doc_id long, quality int, toxic int"
    )
    assert collect_sorted_rows(sample_trusted_documents(docs, labels), "doc_id") == [
        (0,),
        (1,),
    ]
    assert (
        sample_trusted_documents(
            docs, labels.dropna(subset="doc_id"), max_documents=1
        ).count()
        == 1
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs = make_edge_case_documents(spark)
    scored_df = evaluate_quality(docs, fit_log_ratios(docs, docs))
    expected = [
        (row[0], *expected_metrics(row[1]), not expected_metrics(row[1])[-1], "mine")
        for row in make_edge_case_rows()
    ]
    assert_rows_equal(
        collect_sorted_rows(scored_df, "doc_id", *BASE_METRIC_COLUMNS, "kept", "a.b"),
        expected,
    )


def test_empty_input_yields_zero_log_ratios_and_no_rows(spark):
    empty_df = documents(spark, [])
    assert not fit_log_ratios(empty_df, documents(spark, [(1, "some text")])).any()
    assert (
        collect_sorted_rows(
            evaluate_quality(empty_df, fit_log_ratios(empty_df, empty_df))
        )
        == []
    )
