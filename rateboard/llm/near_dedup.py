"""Near-duplicate detection using an inverted-index join on MinHash coordinates.

1. Documents with identical shingle sets collapse into one *node*, so exact copies add no work.
2. Each node is indexed under every (coordinate, value) of its signature. Two nodes that collide in
   `min_collisions` coordinates must share a posting list in the *prefix* of both: all their lists
   except the `min_collisions` - 1 longest. Only prefixes are joined (prefix filtering), which
   skips the lists for passages quoted by many different documents.
3. Posting lists are split into *blocks* of bounded size, and each *cell* (a pair of blocks) is a
   unit of work. One task counts collisions; a second verifies the candidates against their full
   shingle sets and returns a spanning forest rather than all pairs (see `signatures`).
4. The first pass compares every block with the first block of its list. This completes short lists
   and connects large near-duplicate clusters in linear time. The second pass compares members
   outside their list's largest component with all remaining blocks, so no connection is missed.
   Only this pass can be superlinear: it costs the number of such members times the list length.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_get,
    bit_or,
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from rateboard.llm.columns import row_key, text_bytes
from rateboard.llm.hashing import iter_texts
from rateboard.llm.signatures import (
    CANDIDATE_SCHEMA,
    CELL_KEY_FIELDS,
    EDGE_SCHEMA,
    SIGNATURE_TYPE,
    SimilarityConfig,
    verify_edges,
    count_collisions,
)
from rateboard.operators.graphs import connected_components
from rateboard.operators.salting import (
    SALT,
    join_salted_aggregates,
    salted,
    aggregate_salted,
    with_group_aggregates,
)
from rateboard.session import materialize, scratch_scope, short_lived_shuffles

# Limits on the expected size of a block, which bound per-task memory.
BLOCK_NODES = 512
BLOCK_SHINGLES = 2**19

POSTING_LIST_KEY = ["coordinate", "value"]


def near_duplicate_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    Text is split into words on ASCII whitespace, with A to Z lowercased. `component_id` is the
    smallest id in a connected component of near duplicates, and that document is `kept`. The
    similarity threshold is inclusive. `block_nodes` affects performance only, not the result.

    Null or blank texts have no shingles and no edges. Long texts are compared without truncation.
    Rows that share an id are each evaluated on their own text, and duplicate rows get the same
    result. A row with a null id forms edges like any other, and is kept only if its component has
    no non-null id. Empty input gives empty output, and other columns are ignored.
    """
    return _compute_dedup_decisions(docs, similarity, block_nodes).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `near_duplicate_components` marks as `kept`, with all their columns.

    Among kept rows with the same id and text, only the first by JSON sort order is retained.
    """
    decisions = (
        _compute_dedup_decisions(docs, similarity, BLOCK_NODES)
        .groupBy("row_key", "kept")
        .count()
    )
    dropped_or_duplicated = materialize(
        decisions.where(~col("kept") | (col("count") > 1))
    )
    rows = docs.select(row_key().alias("row_key"), struct("*").alias("row"))
    unique_rows = rows.join(dropped_or_duplicated, "row_key", "left_anti").select(
        "row.*"
    )
    duplicate_keys = dropped_or_duplicated.where("kept")
    if duplicate_keys.isEmpty():
        return unique_rows
    first_row = min_by("row", to_json("row")).alias("row")
    deduplicated = (
        rows.join(duplicate_keys, "row_key", "left_semi")
        .groupBy("row_key")
        .agg(first_row)
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _compute_dedup_decisions(
    docs: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    @arrow_udf(from_arrow_type(SIGNATURE_TYPE))
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(similarity.sign, iter_texts(texts))), SIGNATURE_TYPE)

    texts = docs.select(row_key().alias("row_key"), text_bytes().alias("text"))
    doc_id = col("row_key.doc_id")
    with short_lived_shuffles(docs.sparkSession), scratch_scope() as keep:
        signatures = materialize(
            texts.select("row_key", inline(array(compute_signatures("text"))))
        )
        nonempty_docs = salted(signatures.where("n_shingles > 0"), "row_key")
        nodes = materialize(_deduplicate_shingle_sets(nonempty_docs))
        components = _find_components(nodes, texts, similarity, block_nodes)
        connected_nodes = with_group_aggregates(
            components.join(nodes.select("node", "first_id"), "node"),
            ["component"],
            F.min("first_id").alias("linked_id"),
        )
        component_ids = nodes.join(
            connected_nodes.select("node", "linked_id"), "node", "left"
        ).select(
            "digest", SALT, coalesce("linked_id", "first_id").alias("component_id")
        )
        empty_docs = signatures.where("n_shingles = 0").withColumn(
            "component_id", doc_id
        )
        assignments = join_salted_aggregates(
            nonempty_docs, component_ids, ["digest"]
        ).unionByName(empty_docs)
        kept = doc_id.eqNullSafe(col("component_id")).alias("kept")
        return keep(
            assignments.select("row_key", doc_id, "n_shingles", "component_id", kept)
        )


def _deduplicate_shingle_sets(nonempty_docs: DataFrame) -> DataFrame:
    """Assign a node id to each distinct shingle set and pick a representative row for it."""
    shingle_sets = aggregate_salted(
        nonempty_docs,
        ["digest"],
        F.min("row_key.doc_id").alias("first_id"),
        F.min("row_key").alias("row_key"),
        first("n_shingles").alias("n_shingles"),
        first("signature").alias("signature"),
    )
    return shingle_sets.withColumn("node", monotonically_increasing_id())


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return the `component` of every `node` that has at least one edge."""
    candidates = materialize(_filter_candidate_nodes(nodes, similarity))
    node_texts = texts.join(candidates.select("row_key", "node"), "row_key").select(
        "node", "text"
    )
    node_texts = materialize(node_texts.dropDuplicates(["node"]))

    def find_edges(members: DataFrame) -> DataFrame:
        cells = _replicate_to_cells(members).join(
            candidates.select("node", "n_shingles", "shared"), "node"
        )
        return materialize(_verify_candidate_pairs(cells, node_texts, similarity))

    prefix = F.slice("shared", 1, size("shared") - similarity.min_collisions + 1)
    # Integer loads sum deterministically, so a retried task assigns the same blocks.
    min_load = lit(BLOCK_SHINGLES // block_nodes)
    load = least(greatest("n_shingles", min_load), lit(BLOCK_SHINGLES))
    postings = candidates.select(
        "node", load.alias("load"), posexplode(prefix).alias("rank", "list")
    ).select("node", "load", "rank", "list.*")
    members = materialize(_assign_blocks(postings))
    edges = find_edges(
        members.withColumns({"label": col("node"), "probe_blocks": lit(1)})
    )
    components = materialize(connected_components(edges))

    remaining_postings = members.where("block > 0").select(*postings.columns)
    if remaining_postings.isEmpty():
        return components
    labelled_postings = remaining_postings.join(components, "node", "left").select(
        *postings.columns, coalesce("component", "node").alias("label")
    )
    second_pass_edges = find_edges(_assign_probe_blocks(materialize(labelled_postings)))
    return materialize(connected_components(second_pass_edges.union(components)))


def _filter_candidate_nodes(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return nodes in at least `min_collisions` shared lists, with those lists sorted rarest first."""
    postings = nodes.select(
        "node",
        pmod(F.hash("node"), lit(64)).alias(SALT),
        posexplode("signature").alias(*POSTING_LIST_KEY),
    )
    # Track each list's salts in a bitmask so this large aggregation needs only fixed-width state.
    list_stats = postings.groupBy(*POSTING_LIST_KEY).agg(
        count("*").alias("length"),
        bit_or(expr(f"shiftleft(1L, {SALT})")).alias("salts"),
    )
    salts = F.filter(lit(list(range(64))), lambda salt: bit_get("salts", salt) == 1)
    shared_lists = list_stats.where("length > 1").select(
        *POSTING_LIST_KEY, "length", explode(salts).alias(SALT)
    )
    rarest_first = sort_array(collect_list(struct("length", *POSTING_LIST_KEY)))
    return (
        postings.join(shared_lists, [*POSTING_LIST_KEY, SALT])
        .groupBy("node")
        .agg(
            transform(rarest_first, lambda entry: entry.dropFields("length")).alias(
                "shared"
            )
        )
        .where(size("shared") >= similarity.min_collisions)
        .join(nodes.select("node", "row_key", "n_shingles"), "node")
    )


def _required_block_count(load: Column) -> Column:
    return ceil(load / BLOCK_SHINGLES)


def _hash_to_block(n_blocks: Column, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "node", *POSTING_LIST_KEY), n_blocks)


def _assign_blocks(postings: DataFrame) -> DataFrame:
    """Hash-partition each posting list into enough `blocks` for its load; drop singleton lists."""
    with_sizes = with_group_aggregates(
        postings,
        POSTING_LIST_KEY,
        count("*").alias("members"),
        _required_block_count(F.sum("load")).alias("blocks"),
    )
    return with_sizes.where("members > 1").withColumn(
        "block", _hash_to_block(col("blocks"), seed=0)
    )


def _assign_probe_blocks(labelled_postings: DataFrame) -> DataFrame:
    """Reassign each list's largest component to its last blocks and the rest to probe blocks."""
    salted_postings = salted(labelled_postings, "node")
    component_loads = aggregate_salted(
        salted_postings, [*POSTING_LIST_KEY, "label"], F.sum("load").alias("load")
    )
    probe_blocks = _required_block_count(F.sum("load") - F.max("load"))
    list_stats = component_loads.groupBy(*POSTING_LIST_KEY).agg(
        F.max(struct("load", "label"))["label"].alias("largest"),
        probe_blocks.alias("probe_blocks"),
        (probe_blocks + _required_block_count(F.max("load"))).alias("blocks"),
    )
    list_stats = list_stats.where("probe_blocks > 0").join(
        aggregate_salted(salted_postings, POSTING_LIST_KEY), POSTING_LIST_KEY
    )
    largest_component_block = col("probe_blocks") + _hash_to_block(
        col("blocks") - col("probe_blocks"), seed=1
    )
    probe_block = _hash_to_block(col("probe_blocks"), seed=1)
    block = when(col("label") == col("largest"), largest_component_block).otherwise(
        probe_block
    )
    return join_salted_aggregates(
        salted_postings, list_stats, POSTING_LIST_KEY
    ).withColumn("block", block)


def _replicate_to_cells(members: DataFrame) -> DataFrame:
    """Replicate members to cells: probe blocks pair with all blocks, others only with probe blocks."""
    is_probe = col("block") < col("probe_blocks")
    n_paired_blocks = when(is_probe, col("blocks")).otherwise(col("probe_blocks"))
    return members.withColumn(
        "met", explode(sequence(lit(0), n_paired_blocks - 1))
    ).select(
        *POSTING_LIST_KEY,
        least("block", "met").alias("low"),
        greatest("block", "met").alias("high"),
        "node",
        "label",
        "rank",
        "block",
    )


def _verify_candidate_pairs(
    cells: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_cell(cell: pa.Table) -> pa.Table:
        return verify_edges(cell, similarity)

    # Most cells have only two or three members, so count collisions for many cells per batch.
    candidates = (
        cells.repartition(*CELL_KEY_FIELDS)
        .sortWithinPartitions(*CELL_KEY_FIELDS, "block", "node")
        .mapInArrow(
            partial(count_collisions, similarity=similarity),
            from_arrow_schema(CANDIDATE_SCHEMA),
        )
    )
    with_texts = candidates.join(node_texts, "node")
    return with_texts.groupBy(*CELL_KEY_FIELDS).applyInArrow(
        verify_cell, from_arrow_schema(EDGE_SCHEMA)
    )
