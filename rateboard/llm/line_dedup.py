"""Deduplicate lines across documents to remove boilerplate such as menus, notices and licences.

Duplicate detection shuffles only line hashes and positions. The full text is shuffled at most once,
in the join with the positions to drop.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    collect_set,
    count_distinct,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.functions import col

from rateboard.llm.columns import (
    WHITESPACE,
    bind_once,
    lower_ascii,
    row_key,
    text_or_empty,
)
from rateboard.operators.salting import join_salted_aggregates, salted, aggregate_salted
from rateboard.session import materialize

MIN_DOCUMENTS = 2
MIN_KEY_CHARS = 10


def drop_duplicate_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_key_chars: int = MIN_KEY_CHARS,
) -> DataFrame:
    """Remove cross-document duplicate lines from `text` and add `n_lines` and `n_dropped`.

    Text is split on line feeds. The deduplication key is the line with surrounding whitespace
    trimmed and ASCII letters lowercased. If a key has at least `min_key_chars` code points and
    occurs in at least `min_documents` documents, its lines are kept only in the document with the
    smallest `doc_id`.

    Null or empty text counts as one empty line and is left unchanged. A text whose lines are all
    dropped becomes empty. Long texts are not truncated. Rows with the same ID count as one
    document, but every row is returned. Rows with a null ID do not count towards `min_documents`,
    but still have duplicate lines removed. Empty input produces empty output. Other columns pass
    through unless an output column of the same name replaces them.
    """
    keyed_docs = docs.select(row_key().alias("row_key"), struct("*").alias("row"))
    drops_df = _find_positions_to_drop(docs, min_documents, min_key_chars)
    lines = split(text_or_empty("row.text"), "\n")
    positions = col("positions")
    text = when(positions.isNull(), col("row.text")).otherwise(
        _remove_lines_at(lines, positions)
    )
    cleaned = (
        col("row")
        .withField("text", text)
        .withField("n_lines", size(lines).cast("long"))
        .withField("n_dropped", coalesce(array_size(positions), lit(0)).cast("long"))
    )
    return (
        keyed_docs.join(drops_df, "row_key", "left")
        .select(cleaned.alias("row"))
        .select("row.*")
    )


def _find_positions_to_drop(
    docs: DataFrame, min_documents: int, min_key_chars: int
) -> DataFrame:
    """Return the `positions` of the lines to drop for each affected `row_key`."""
    keyed_docs = docs.select(row_key().alias("row_key"), "text")
    lines = keyed_docs.select(
        "row_key", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed = btrim("line", lit(WHITESPACE))
    line_hashes = lines.filter(length(trimmed) >= min_key_chars).select(
        "row_key", "position", unhex(md5(lower_ascii(trimmed))).alias("line_hash")
    )
    occurrences = salted(materialize(line_hashes), "row_key", "position")
    doc_id = col("row_key.doc_id")
    duplicates = aggregate_salted(
        occurrences,
        ["line_hash"],
        count_distinct(doc_id).alias("documents"),
        F.min(doc_id).alias("keeper"),
    ).filter(col("documents") >= min_documents)
    return (
        join_salted_aggregates(occurrences, duplicates, ["line_hash"])
        .filter(~doc_id.eqNullSafe(col("keeper")))
        .groupBy("row_key")
        .agg(collect_set("position").alias("positions"))
    )


def _remove_lines_at(lines: Column, positions: Column) -> Column:
    def join_remaining_lines(all_lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(all_lines) - 1), positions)
        return array_join(
            transform(remaining, lambda position: all_lines[position]), "\n"
        )

    return bind_once(lines, join_remaining_lines)
