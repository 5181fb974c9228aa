from collections import Counter, defaultdict
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from rateboard.llm import queries
from rateboard.llm.packing import SEQUENCE_TOKENS, best_fit, pack_documents
from tests.llm.corpus import with_conflicting_columns
from tests.support.rows import collect_sorted_rows, table

TOKEN_COUNT_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"
LABELS = st.none() | st.integers(0, 4)


def assert_valid_packing(packed_df, doc_lengths, capacity):
    """Assert that every token is packed once, with no gaps or conflicts, and return the bin count."""
    bins, chunk_counts = defaultdict(list), Counter()
    for (
        bin_id,
        bin_offset,
        doc_id,
        source,
        cluster,
        doc_offset,
        size,
    ) in collect_sorted_rows(packed_df):
        assert bin_offset == sum(item[0] for item in bins[bin_id]) <= capacity - size
        assert source is None or source not in [item[1] for item in bins[bin_id]]
        assert cluster is None or cluster not in [item[2] for item in bins[bin_id]]
        bins[bin_id].append((size, source, cluster))
        chunk_counts[doc_id, doc_offset, size] += 1
    assert chunk_counts == Counter(
        (doc_id, start, min(capacity, length - start))
        for doc_id, length in doc_lengths
        for start in range(0, length or 0, capacity)
    )
    return len(bins)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 12), LABELS, LABELS), min_size=1, max_size=40))
def test_best_fit_assigns_each_chunk_to_fullest_compatible_bin(chunks):
    bins = defaultdict(list)
    for chunk, (bin_id, offset) in zip(
        chunks, best_fit(*zip(*chunks), capacity=12), strict=True
    ):
        compatible_loads = {
            candidate_id: sum(item[0] for item in items)
            for candidate_id, items in bins.items()
            if all(
                chunk[i] is None or chunk[i] != item[i]
                for item in items
                for i in (1, 2)
            )
        }
        feasible_loads = {
            candidate_id: load
            for candidate_id, load in compatible_loads.items()
            if load + chunk[0] <= 12
        }
        assert offset == max(feasible_loads.values(), default=0)
        assert (
            feasible_loads[bin_id] == offset if feasible_loads else bin_id not in bins
        )
        bins[bin_id].append(chunk)


def test_sharded_packing_with_source_skew_is_dense_and_order_independent(spark):
    rng = Random(1)
    sources = ["busy"] * 5 + list("abcdefghij")
    rows = [(i, rng.randint(1, 250), rng.choice(sources), i // 2) for i in range(1500)]
    packed_df, packed_reversed_df = (
        pack_documents(
            table(spark, input_rows, TOKEN_COUNT_SCHEMA), capacity=100, shard_pieces=600
        )
        for input_rows in (rows, rows[::-1])
    )
    num_bins = assert_valid_packing(packed_df, [row[:2] for row in rows], 100)
    assert sum(row[1] for row in rows) > 0.96 * 100 * num_bins
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(packed_reversed_df)


def test_handles_edge_cases_and_spreads_duplicates_across_shards(spark):
    edge_case_rows = [
        (1, None, "a", 1),
        (2, 0, "a", 2),
        (3, -5, "a", 3),
        (None, 4, None, None),
    ] * 2
    rows = [*edge_case_rows, (4, 1001, "a", 4), *[(5, 2, None, 5)] * 100]
    packed_df = pack_documents(
        with_conflicting_columns(table(spark, rows, TOKEN_COUNT_SCHEMA)),
        capacity=10,
        shard_pieces=30,
    )
    assert_valid_packing(packed_df, [row[:2] for row in rows], 10)
    duplicates_per_shard = Counter(
        bin_id >> 32
        for (bin_id,) in collect_sorted_rows(packed_df.filter("doc_id = 5"), "bin_id")
    )
    assert max(duplicates_per_shard.values()) <= 15
    assert (
        collect_sorted_rows(pack_documents(table(spark, [], TOKEN_COUNT_SCHEMA))) == []
    )


def test_query_packs_every_token_from_token_files(spark, sample_dir):
    doc_lengths = collect_sorted_rows(
        queries.token_files(spark, sample_dir), "doc_id", "n_tokens"
    )
    assert_valid_packing(
        queries.best_fit_packing(spark, sample_dir), doc_lengths, SEQUENCE_TOKENS
    )
