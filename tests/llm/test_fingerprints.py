import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from rateboard.llm.fingerprints import (
    SKETCH_SCALE,
    merge,
    parse_fingerprint,
    compute_sketch,
    with_fingerprints,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    get_shingles,
)
from tests.support.rows import assert_rows_equal, collect_sorted_rows, table

SPARK_SEED = 42


def expected_sketch(*texts):
    hashes = set()
    for shingle in set().union(
        *(get_shingles(text and text.lower()) for text in texts)
    ):
        digest = SPARK_SEED
        for word in shingle:
            digest = xxh64_intdigest(word, digest)
        hashes.add(digest >> 1)
    return tuple(
        sorted(value for value in hashes if value < 2**63 / SKETCH_SCALE)
        or sorted(hashes)[:1]
    )


def compare_text_pairs(spark, pairs):
    indexed_pairs = [(i, *pair) for i, pair in enumerate(pairs)]
    pairs_df = table(spark, indexed_pairs, "n int, text string, b string")
    return [
        containment
        for _, containment in collect_sorted_rows(
            with_fingerprints(pairs_df, {"b": "b"}), "n", "near_b"
        )
    ]


def test_fingerprints_match_reference_sketch_on_edge_cases(spark):
    expected = [
        (row[0], "".join(f"{value:016x}" for value in expected_sketch(row[1])), "mine")
        for row in make_edge_case_rows()
    ]
    result_df = with_fingerprints(make_edge_case_documents(spark))
    assert_rows_equal(
        collect_sorted_rows(result_df, "doc_id", "fingerprint", "a.b"), expected
    )
    assert collect_sorted_rows(with_fingerprints(documents(spark, []))) == []


def test_containment_between_texts_of_very_different_lengths(spark):
    excerpt = generate_text(1, 600)
    unrelated = generate_text(2, 600)
    long_text = f"{generate_text(3, 20_000)} {excerpt} {generate_text(4, 20_000)}"
    actual = compare_text_pairs(
        spark,
        [
            (excerpt, long_text),
            (f"{excerpt} {unrelated}", long_text),
            (unrelated, long_text),
        ],
    )
    assert actual == [1, pytest.approx(0.5, abs=0.12), 0]
    assert compare_text_pairs(spark, [(long_text, excerpt)]) == [
        pytest.approx(600 / 40_600, rel=0.4)
    ]


def test_short_and_empty_texts_match_only_if_equal_after_normalization(spark):
    pairs = [("a b", "A  b"), ("a b", "a c"), (None, ""), (None, "a"), ("a", None)]
    assert compare_text_pairs(spark, pairs) == [1, 0, 1, 0, 0]


def test_merging_stored_fingerprint_yields_sketch_of_union(spark):
    pairs = [
        (generate_text(1, 300), generate_text(2, 50)),
        ("a", generate_text(1, 300)),
        ("a", "b"),
        ("", "b"),
        ("", ""),
    ]
    fingerprints_df = with_fingerprints(
        table(spark, pairs, "text string, other string")
    )
    merged = merge(parse_fingerprint(col("fingerprint")), compute_sketch(col("other")))
    assert_rows_equal(
        collect_sorted_rows(fingerprints_df.select(merged)),
        [(expected_sketch(*pair),) for pair in pairs],
    )


def test_plan_has_no_python_udf_or_shuffle(spark, capsys):
    with_fingerprints(spark.range(3).withColumn("text", F.hex("id"))).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan and plan.count("split(") == 1
