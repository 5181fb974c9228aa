"""Sample a corpus to match hierarchical mixture weights, such as by domain, language and source.

The token budget is allocated top-down. Each node splits its budget among its children by weight,
capping each child at the tokens its subtree can supply. Any shortfall is redistributed to siblings,
and propagates to an ancestor only when all siblings are also exhausted.

Each leaf orders its documents by a seeded hash that differs per epoch, and takes the longest prefix
of successive epochs that fits its budget. This reduces to a number of full epochs plus a hash
cutoff for the last one, so documents are only filtered and repeated, never sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    coalesce,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.functions import col

from rateboard.operators.salting import join_lookup
from rateboard.session import materialize

WILDCARD = "*"

# Weights are fixed-point integers (millionths), so budgets are exact and sum to the total.
WEIGHT_UNIT = 10**6

# The cutoff search sums tokens by the top 8 bits of the sort key, then the top 24, then all 64.
CUTOFF_SHIFTS = (56, 40, 0)


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a data mixture.

    `levels` lists the columns that define the hierarchy. `weights` maps a node's path to its weight
    relative to its siblings, such as `("web", "en"): 3`. `WILDCARD` matches any name, the first
    matching entry applies, and unmatched nodes default to 1. A weight of 0 excludes a subtree.
    `total_tokens` defaults to the corpus size. No document is used more than `max_epochs` times.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    levels: Sequence[str] = ("domain", "lang", "source")
    total_tokens: int | None = None
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if min([self.max_epochs, self.total_tokens or 0, *self.weights.values()]) < 0:
            raise ValueError(
                "weights, total_tokens and max_epochs must not be negative"
            )
        if not all(1 <= len(path) <= len(self.levels) for path in self.weights):
            raise ValueError(f"a weight's path must have 1 to {len(self.levels)} names")

    def leaf(self) -> Column:
        return array(*(col(level).cast("string") for level in self.levels))

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node at `depth` along `path`."""
        cases = []
        for pattern, weight in self.weights.items():
            if len(pattern) == depth:
                expected = (
                    path[i] if name == WILDCARD else lit(name)
                    for i, name in enumerate(pattern)
                )
                is_match = F.slice(path, 1, depth) == array(*expected).cast(
                    "array<string>"
                )
                cases.append(when(is_match, round(weight * WEIGHT_UNIT)))
        return coalesce(*cases, lit(WEIGHT_UNIT)).cast("long")

    def draw(self, epoch: Column, doc_id: Column) -> Column:
        """Return a document's seeded pseudorandom sort key for an epoch."""
        return xxhash64(lit(self.seed), epoch.cast("long"), doc_id.cast("long"))


def mix_documents(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each row of `docs` once per zero-based `epoch` in which it is sampled.

    `docs` must have `doc_id`, `n_tokens` and the columns in `config.levels`. A leaf never exceeds
    its budget, and falls short by less than the length of its next document. If the total budget
    exceeds what the tree can supply, everything available is used.

    Null is an ordinary value in the hierarchy. Null or negative token counts are treated as 0, and
    leaves with no tokens produce no rows. Documents are never truncated. Rows in a leaf with the
    same ID, including null, share a sort key: all count towards the budget and are sampled
    together. Empty input produces empty output. Other columns pass through, and an existing `epoch`
    column is replaced.
    """
    return apply_mixture(docs, plan_mixture(docs, config), config)


def plan_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute the sampling plan: `tokens`, `budget`, `whole_epochs` and `cut` for each `leaf`."""
    n_tokens = greatest(col("n_tokens").cast("long"), lit(0)).alias("n_tokens")
    doc_lengths = materialize(
        docs.select(config.leaf().alias("leaf"), "doc_id", n_tokens)
    )
    leaves = (
        doc_lengths.groupBy("leaf")
        .agg(F.sum("n_tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    budgets = materialize(
        _compute_leaf_budgets(materialize(leaves), config).withColumns(
            {
                "whole_epochs": expr("budget div tokens"),
                "room": col("budget") % col("tokens"),
            }
        )
    )
    candidates = join_lookup(doc_lengths, budgets, ["leaf"], col("doc_id")).select(
        "leaf",
        "room",
        "n_tokens",
        config.draw(col("whole_epochs"), col("doc_id")).alias("draw"),
    )
    return budgets.drop("room").join(_cuts(candidates), "leaf")


def apply_mixture(docs: DataFrame, plan: DataFrame, config: MixtureConfig) -> DataFrame:
    """Resample rows according to `plan`. Needs `doc_id` and the level columns, not `n_tokens`."""
    keyed_docs = docs.select(config.leaf().alias("leaf"), struct("*").alias("row"))
    in_last_epoch = config.draw(col("whole_epochs"), col("row.doc_id")) < col("cut")
    epochs = (col("whole_epochs") + in_last_epoch.cast("int")).cast("int")
    return (
        join_lookup(keyed_docs, plan, ["leaf"], col("row.doc_id"))
        .select(
            "row",
            explode(when(epochs > 0, sequence(lit(0), epochs - 1))).alias("epoch"),
        )
        .select(col("row").withField("epoch", col("epoch")).alias("row"))
        .select("row.*")
    )


def _compute_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    depths = range(1, len(config.levels) + 1)
    is_included = (
        array_min(array(*(config.weight(col("leaf"), depth) for depth in depths))) > 0
    )
    total = F.sum("tokens") if config.total_tokens is None else lit(config.total_tokens)
    budgets = leaves.groupBy(F.slice("leaf", 1, 0).alias("node")).agg(
        total.alias("budget")
    )
    for depth in depths:
        nodes = (
            leaves.filter(is_included)
            .groupBy(F.slice("leaf", 1, depth).alias("node"))
            .agg(F.sum("tokens").alias("tokens"))
            .withColumns(
                {
                    "parent": F.slice("node", 1, depth - 1),
                    "supply": col("tokens") * config.max_epochs,
                    "weight": config.weight(col("node"), depth),
                }
            )
        )
        parents = budgets.select(
            col("node").alias("parent"), col("budget").alias("to_share")
        )
        budgets = _allocate_sibling_budgets(nodes.join(parents, "parent"))
    return budgets.select(col("node").alias("leaf"), "tokens", "budget")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Add each node's `budget`: its full supply if exhausted, else a weighted share of the rest.

    Siblings are exhausted in ascending order of supply-to-weight ratio. Rounding is applied to
    cumulative shares, so the budgets sum exactly.
    """

    def multiply(left: Column, right: Column) -> Column:
        return left.cast("decimal(19,0)") * right.cast("decimal(18,0)")

    supply, weight = col("supply"), col("weight")
    siblings = Window.partitionBy("parent")
    cumulative = siblings.orderBy(supply / weight, "node").rowsBetween(
        Window.unboundedPreceding, 0
    )
    tokens_left = col("to_share") - F.sum(supply).over(cumulative) + supply
    weight_left = F.sum(weight).over(siblings) - F.sum(weight).over(cumulative) + weight
    nodes = nodes.withColumn(
        "used_up", multiply(supply, weight_left) <= multiply(tokens_left, weight)
    )

    uncapped_weight = when(col("used_up"), 0).otherwise(weight)
    remainder = col("to_share") - F.sum(when(col("used_up"), supply).otherwise(0)).over(
        siblings
    )

    def prorate(weight_sum: Column) -> Column:
        return call_function(
            "div",
            multiply(remainder, weight_sum),
            F.sum(uncapped_weight).over(siblings),
        )

    cum_weight = F.sum(uncapped_weight).over(cumulative)
    budget = when(col("used_up"), supply).otherwise(
        prorate(cum_weight) - prorate(cum_weight - weight)
    )
    return nodes.withColumn("budget", budget)


def _cuts(candidates: DataFrame) -> DataFrame:
    """Find each leaf's cutoff: the lowest `draw` where the cumulative token count exceeds `room`.

    Each pass narrows the search to the bucket containing the cutoff, avoiding a full sort per leaf.
    """
    *coarse_shifts, finest_shift = CUTOFF_SHIFTS
    for shift in coarse_shifts:
        bucketed = _with_bucket(candidates, shift)
        narrowed = join_lookup(
            bucketed.drop("room"),
            _find_cutoff_buckets(bucketed),
            ["bucket"],
            col("draw"),
        )
        candidates = materialize(narrowed)
    cutoff_buckets = _find_cutoff_buckets(_with_bucket(candidates, finest_shift))
    return cutoff_buckets.select("bucket.leaf", col("bucket.prefix").alias("cut"))


def _with_bucket(df: DataFrame, shift: int) -> DataFrame:
    return df.withColumn(
        "bucket", struct("leaf", shiftright("draw", shift).alias("prefix"))
    )


def _find_cutoff_buckets(bucketed: DataFrame) -> DataFrame:
    """Return each leaf's first over-budget `bucket` and the budget remaining before it (`room`)."""
    totals = bucketed.groupBy("bucket", "room").agg(F.sum("n_tokens").alias("n_tokens"))
    cum_tokens = F.sum("n_tokens").over(
        Window.partitionBy("bucket.leaf").orderBy("bucket.prefix")
    )
    bucket_budgets = totals.withColumn(
        "room", col("room") - cum_tokens + col("n_tokens")
    )
    return bucket_budgets.filter(col("room").between(0, col("n_tokens") - 1)).select(
        "bucket", "room"
    )
