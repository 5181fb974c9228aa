from collections import Counter, defaultdict
from fractions import Fraction
from itertools import count
from random import Random

import pytest
from xxhash import xxh64_intdigest

from rateboard.llm import queries
from rateboard.llm.mixing import (
    WILDCARD,
    MixtureConfig,
    apply_mixture,
    mix_documents,
    plan_mixture,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support.rows import collect_sorted_rows, table

TOKEN_COUNT_SCHEMA = (
    "doc_id long, domain string, lang string, source string, n_tokens long"
)
SPARK_SEED = 42


def compute_exact_budgets(capacities, budget, get_weight, path=()):
    """Recursively allocate a budget by weight as exact fractions, capping each child at its capacity."""
    if path in capacities:
        return {path: budget}
    child_capacities, allocations = Counter(), {}
    for leaf, capacity in capacities.items():
        if leaf[: len(path)] == path:
            child_capacities[leaf[: len(path) + 1]] += capacity
    while child_capacities:
        budget_per_weight = Fraction(budget) / sum(map(get_weight, child_capacities))
        capped_child = next(
            (
                child
                for child in child_capacities
                if child_capacities[child] < budget_per_weight * get_weight(child)
            ),
            None,
        )
        if capped_child is None:
            allocations |= {
                child: budget_per_weight * get_weight(child)
                for child in child_capacities
            }
            break
        allocations[capped_child] = child_capacities.pop(capped_child)
        budget -= allocations[capped_child]
    subtrees = (
        compute_exact_budgets(capacities, allocation, get_weight, child)
        for child, allocation in allocations.items()
    )
    return {
        leaf: allocation for subtree in subtrees for leaf, allocation in subtree.items()
    }


def take_within_budget(docs, budget, seed):
    def compute_sort_key(epoch, doc_id):
        digest = SPARK_SEED
        for value, num_bytes in ((seed, 4), (epoch, 8), (doc_id, 8)):
            digest = xxh64_intdigest(value.to_bytes(num_bytes, "little"), digest)
        return digest ^ 2**63

    for epoch in count():
        for _, doc_id, n_tokens in sorted(
            (compute_sort_key(epoch, doc[0]), *doc) for doc in docs
        ):
            budget -= n_tokens
            if budget < 0:
                return
            yield doc_id, epoch


def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark):
    rows = [
        (1, "web", "en", "small", 10),
        (2, "web", "en", "large", 1000),
        (3, "web", "de", "only", 30),
        (4, "books", "en", "large", 1000),
        (5, "spam", "en", "large", 1000),
    ]
    config = MixtureConfig({("web",): 3, ("spam",): 0}, total_tokens=400, max_epochs=2)
    assert dict(
        collect_sorted_rows(
            plan_mixture(table(spark, rows, TOKEN_COUNT_SCHEMA), config),
            "leaf",
            "budget",
        )
    ) == {
        ("web", "en", "small"): 20,
        ("web", "en", "large"): 220,
        ("web", "de", "only"): 60,
        ("books", "en", "large"): 100,
    }


@pytest.mark.parametrize(
    ("seed", "broadcasts"), [(0, "10m"), (7, "-1")], indirect=["broadcasts"]
)
def test_each_leaf_samples_in_hash_order_up_to_its_budget(spark, seed, broadcasts):
    rng = Random(seed)
    level_choices = ("wwwwwwwb", "eeeeeedf", "hhhhhxyz")
    rows = [
        (i, *map(rng.choice, level_choices), rng.randint(1, 90)) for i in range(3000)
    ]
    config = MixtureConfig(
        {("w",): 2.5, (WILDCARD, "e"): 4, ("b", WILDCARD, "x"): 2},
        max_epochs=3,
        seed=seed,
    )

    def get_weight(path):
        if len(path) == 3:
            return 2 if path[::2] == ("b", "x") else 1
        return Fraction(5, 2) if path == ("w",) else 4 if path[1:] == ("e",) else 1

    docs_by_leaf = defaultdict(list)
    for doc_id, *leaf, n_tokens in rows:
        docs_by_leaf[tuple(leaf)].append((doc_id, n_tokens))
    capacities = {
        leaf: 3 * sum(n_tokens for _, n_tokens in docs)
        for leaf, docs in docs_by_leaf.items()
    }
    total_tokens = sum(row[-1] for row in rows)

    docs = table(spark, rows, TOKEN_COUNT_SCHEMA)
    plan = plan_mixture(docs, config)
    budgets = dict(collect_sorted_rows(plan, "leaf", "budget"))
    assert sum(budgets.values()) == total_tokens
    assert all(
        abs(budgets[k] - v) < 3
        for k, v in compute_exact_budgets(capacities, total_tokens, get_weight).items()
    )
    expected = [
        sample
        for leaf in docs_by_leaf
        for sample in take_within_budget(docs_by_leaf[leaf], budgets[leaf], seed)
    ]
    assert collect_sorted_rows(
        apply_mixture(docs, plan, config), "doc_id", "epoch"
    ) == sorted(expected)


def test_handles_edge_cases_when_budget_exceeds_available_tokens(spark):
    selected_rows = [
        (None, None, None, None, 5),
        (1, "a", "b", "c", 10**12),
        (2, "a", "b", "c", None),
    ]
    selected_rows += [(3, "a", None, "c", 7)] * 2
    docs = with_conflicting_columns(
        table(spark, [*selected_rows, (4, "a", "b", "empty", -1)], TOKEN_COUNT_SCHEMA)
    )
    mixed_df = mix_documents(docs, MixtureConfig(total_tokens=10**17, max_epochs=2))
    expected = Counter(
        (row[0], epoch, "mine") for row in selected_rows for epoch in (0, 1)
    )
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "epoch", "leaf")) == expected


def test_handles_empty_input_and_rejects_invalid_configs(spark):
    assert (
        collect_sorted_rows(
            mix_documents(table(spark, [], TOKEN_COUNT_SCHEMA), MixtureConfig())
        )
        == []
    )
    for weights in ({("a",): -1}, {("a", "b", "c", "d"): 1}):
        with pytest.raises(ValueError):
            MixtureConfig(weights)


def test_query_downsamples_largest_source(spark, sample_dir):
    source_counts = Counter(
        collect_sorted_rows(
            queries.read_table(spark, sample_dir, "documents"), "source"
        )
    )
    mixed_rows = collect_sorted_rows(
        queries.source_mixing(spark, sample_dir), "doc_id", "epoch", "source"
    )
    ((largest_source, doc_count),) = source_counts.most_common(1)
    assert len(set(mixed_rows)) == len(mixed_rows) and {
        row[1] for row in mixed_rows
    } == {0, 1}
    assert 0 < sum(row[2:] == largest_source for row in mixed_rows) < doc_count
