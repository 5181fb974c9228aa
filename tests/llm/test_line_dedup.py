import duckdb

from rateboard.llm import queries
from rateboard.llm.line_dedup import drop_duplicate_lines
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support.rows import assert_rows_equal, collect_sorted_rows


def assert_equals_sql(spark, data_dir, file_glob):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{file_glob}").create_view("documents")
        expected = collect_sorted_rows(connection.sql(queries.LINE_DEDUP_SQL))
    assert_rows_equal(
        collect_sorted_rows(queries.line_dedup(spark, data_dir)), expected
    )
    assert any(row[2] for row in expected)


def test_query_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_equals_sql(spark, sample_dir, "documents.parquet")


def test_query_matches_reference_sql_on_edge_cases_and_long_documents(spark, tmp_path):
    long_text = "\n".join(f"line number {n % 20_000}" for n in range(30_000))
    duplicates = [(100 + n, *row[1:]) for n, row in enumerate(make_edge_case_rows())]
    rows = [
        *make_edge_case_rows(),
        *duplicates,
        (200, long_text),
        (201, f"own\n{long_text}\n"),
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_equals_sql(spark, str(tmp_path), "documents.parquet/*.parquet")


def test_deduplicates_normalized_lines_across_documents(spark):
    cases = [
        (1, "Ten points\nten points\nnine only\nÉcole libre", None),
        (
            2,
            " TEN POINTS\r\nnine only\nécole libre\n\nten points",
            "nine only\nécole libre\n",
        ),
        (3, "\x0bten points\x0c", ""),
        (4, "only in one id\nonly in one id", None),
        (4, "only in one id\nten points\nend", "only in one id\nend"),
        (None, "only in one id\nten points", "only in one id"),
        (5, None, None),
    ]
    deduped_df = drop_duplicate_lines(
        with_conflicting_columns(documents(spark, [case[:2] for case in cases] * 2))
    )
    expected = [
        (doc_id, text if deduped_text is None else deduped_text, "mine")
        for doc_id, text, deduped_text in cases
    ] * 2
    assert_rows_equal(
        collect_sorted_rows(deduped_df, "doc_id", "text", "positions"), expected
    )


def test_higher_min_documents_threshold_and_empty_input(spark):
    docs = documents(spark, [(1, "a\nb"), (2, "a\nb"), (3, "a")])
    deduped_df = drop_duplicate_lines(docs, min_documents=3, min_key_chars=1)
    expected = [(1, "a\nb", 0), (2, "b", 1), (3, "", 1)]
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "n_dropped") == expected
    assert collect_sorted_rows(drop_duplicate_lines(documents(spark, []))) == []
