"""Skew-resistant ordered calculations that split each key's rows across tasks.

A window partitioned only by instrument sends all rows of a hot key to a single task. Here each
key's rows are split into ordered *blocks*. Windows run within each block, and state is carried
forward through one summary row per preceding block. Without keys, Spark warns about an
unpartitioned window; that window contains only the summary rows.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    desc,
    from_json,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.functions import col

from rateboard.functions.times import DAY, time_bucket
from rateboard.session import cached, materialize

BLOCK = "block"

# A series has at most one quote per second, so a weekly block has at most 604,800 rows.
BLOCK_SECONDS = 7 * DAY

# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
ROW_IN_PARTITION_MASK = (1 << 33) - 1


def sort_key(order: Sequence[str]) -> Column:
    """Combine the ordering columns into a single sort key."""
    return col(order[0]) if len(order) == 1 else struct(*order)


def tick(after: Column) -> Column:
    """Build a sort key from `event_time` that puts `after` rows last within each second.

    A single numeric key sorts faster than two columns.
    """
    return unix_seconds("event_time") * 2 + after.cast("int")


def with_time_blocks(rows: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Assign rows to weekly blocks. Cheap, and sufficient when a key has few rows per second."""
    return rows.withColumn(BLOCK, time_bucket(col(time_col), BLOCK_SECONDS))


def with_range_blocks(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows by `order` into similarly sized blocks, even if its values are skewed.

    Range boundaries come from a random sample, so the result is materialized to keep them stable.
    """
    with cached(rows):
        partitioned = rows.repartitionByRange(*order)
        return materialize(partitioned.withColumn(BLOCK, spark_partition_id()))


@dataclass(frozen=True)
class ScanAggregate:
    """A running aggregate over preceding rows, created by the factory functions below."""

    value: Column
    combine: Callable[[str], Column]
    # If set, the result is the value of the last row that meets this condition.
    last_where: Column | None = None


def total(value: Column) -> ScanAggregate:
    """The sum of `value` over the preceding rows."""
    return ScanAggregate(value, F.sum)


def preceding_max(value: Column) -> ScanAggregate:
    """The maximum `value` over the preceding rows."""
    return ScanAggregate(value, F.max)


def preceding_min(value: Column) -> ScanAggregate:
    """The minimum `value` over the preceding rows."""
    return ScanAggregate(value, F.min)


def lag_value(value: Column) -> ScanAggregate:
    """The `value` of the previous row, even if it is null."""
    return ScanAggregate(value, last, lit(True))


def last_non_null(value: Column) -> ScanAggregate:
    """The last non-null `value` among the preceding rows."""
    return ScanAggregate(value, partial(last, ignorenulls=True), value.isNotNull())


def look_back(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookup: DataFrame | None = None,
    **aggregates: ScanAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows of the same key.

    `rows` must have a block column, and `order` must be unique within a key. A key's first row gets
    null. With no keys, the ordering is global. The columns of `lookup`, which must have at most one
    row per key, are added as in a left join, but without shuffling the rows again.
    """
    return _scan(rows, keys, order, aggregates, asc, max_by, lookup)


def look_ahead(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookup: DataFrame | None = None,
    **aggregates: ScanAggregate,
) -> DataFrame:
    """Like `look_back`, but scan in reverse order to aggregate over the following rows."""
    return _scan(rows, keys, order, aggregates, desc, min_by, lookup)


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, ScanAggregate],
    direction: Callable[[str], Column],
    last_by: Callable[[Column, Column], Column],
    lookup: DataFrame | None = None,
) -> DataFrame:
    def aggregate_block(name: str, agg: ScanAggregate) -> Column:
        if agg.last_where is None:
            return agg.combine(name)
        return last_by(col(name), when(agg.last_where, sort_key(order)))

    def aggregate_preceding(
        partition: Sequence[str], ordering: Sequence[Column]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition).orderBy(*ordering)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg.combine(name).over(preceding) for name, agg in aggregates.items()
        }

    with_values = rows.withColumns(
        {name: agg.value for name, agg in aggregates.items()}
    )
    summaries = with_values.groupBy(*keys, BLOCK).agg(
        *(aggregate_block(name, agg).alias(name) for name, agg in aggregates.items())
    )
    # Prepend a seed row to each block, holding the aggregates of all preceding blocks.
    seed_rows = summaries.withColumns(aggregate_preceding(keys, [direction(BLOCK)]))
    if lookup is not None:
        seed_rows = seed_rows.join(lookup, list(keys), "left")
        aggregates = aggregates | {
            name: last_non_null(col(name))
            for name in lookup.columns
            if name not in keys
        }
    seeded = with_values.withColumn("is_row", lit(True)).unionByName(
        seed_rows.withColumn("is_row", lit(False)), allowMissingColumns=True
    )
    scanned = seeded.withColumns(
        aggregate_preceding([*keys, BLOCK], [asc("is_row"), *map(direction, order)])
    )
    return scanned.filter("is_row").drop("is_row")


def with_lag_columns(
    rows: DataFrame, keys: Sequence[str], order: str, **sources: str
) -> DataFrame:
    """Add the previous row's value of each source column in one scan. Requires a block column."""

    def lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {name: lag(source).over(window) for name, source in sources.items()}

    return _with_bounded_window(rows, keys, order, 1, lag_columns)


def with_neighbour_values(
    rows: DataFrame, keys: Sequence[str], order: str, value_col: str, radius: int
) -> DataFrame:
    """Add `surroundings`, an array of `value_col` from the `radius` rows before and after each row.

    Out-of-range offsets yield null. `rows` must have a block column.
    """
    offsets = [offset for offset in range(-radius, radius + 1) if offset]

    def neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "surroundings": array(
                *(lag(value_col, offset).over(window) for offset in offsets)
            )
        }

    return _with_bounded_window(rows, keys, order, radius, neighbour_columns)


def _with_bounded_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    radius: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that depend on rows at most `radius` positions away.

    Rows near a block boundary are computed in a second window, which reads at most 4 * `radius`
    rows per block and reuses the same shuffle output.
    """
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(order)
    key_window = Window.partitionBy(*keys).orderBy(order)

    def is_near_edge(distance: int) -> Column:
        before, after = (
            shift(order, distance).over(block_window) for shift in (lag, lead)
        )
        return before.isNull() | after.isNull()

    flagged = rows.withColumns(
        {"at_edge": is_near_edge(radius), "seen_from_edge": is_near_edge(2 * radius)}
    )
    interior_rows = flagged.withColumns(build_columns(block_window)).filter(
        ~col("at_edge")
    )
    edge_rows = (
        flagged.filter("seen_from_edge")
        .withColumns(build_columns(key_window))
        .filter("at_edge")
    )
    return interior_rows.unionByName(edge_rows).drop("at_edge", "seen_from_edge")


def with_row_numbers(
    rows: DataFrame, order: Sequence[Column], name: str
) -> tuple[DataFrame, int]:
    """Add global 1-based row numbers in the given order; return the DataFrame and its row count.

    The rows are sorted in parallel; only one count per partition is collected to the driver.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    local_index = monotonically_increasing_id().bitwiseAND(ROW_IN_PARTITION_MASK)
    indexed = materialize(
        sorted_rows.withColumns({BLOCK: spark_partition_id(), name: local_index})
    )
    sizes = dict(indexed.groupBy(BLOCK).count().collect())
    blocks = range(max(sizes, default=0))
    offsets = list(accumulate((sizes.get(block, 0) for block in blocks), initial=1))
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col(BLOCK)]
    return indexed.withColumn(name, offset + col(name)).drop(BLOCK), sum(sizes.values())
