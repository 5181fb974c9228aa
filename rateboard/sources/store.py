"""Parquet tables with atomic multi-table commits.

Plain Parquet can neither update a row nor roll back a failed overwrite. A job therefore writes its
rows to new directories, called *segments*, and then adds one small numbered commit file that lists
the segments of every table and the completed runs. Readers use the latest commit, and all written
files are immutable:

    <root>/commits/0000000007.json
    <root>/tables/<table>/<write id>/period=20240217/part-*.parquet
"""

import json
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial
from hashlib import blake2b
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    lit,
    pmod,
    substring_index,
    xxhash64,
    year,
)

from rateboard.operators.keyed import (
    filter_new_rows,
    split_by_bloom_filter,
    semi_join,
    anti_join,
)
from rateboard.session import (
    enable_concurrent_writers,
    materialize,
    scratch_scope,
    short_lived_shuffles,
)
from rateboard.sources.files import Location, ManagedFolder
from rateboard.sources.literals import column_types, empty_table

PERIOD_SETTING = "spark.rateboard.store.period"

COMPRESSION = "zstd"

WRITE_ID_PATTERN = "[0-9a-f]{32}"
PERIOD_PATTERN = "period=[0-9]+"

# A segment's period is a day, YYYYMMDD, or a month, YYYYMM. Rows without a date have period 0.
PERIODS = ("day", "month")
FIRST_DAILY_PERIOD = 1_000_000
UNDATED_PERIOD = 0


@dataclass(frozen=True)
class Table:
    """A table definition. If `dated_by` names a date column, rows are partitioned by day or month.

    If `buckets` is set instead, rows are hash-partitioned on the first key column, and the 1-based
    bucket number is used as the period.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    dated_by: str | None = None
    buckets: int | None = None

    def bucket(self) -> Column:
        return pmod(xxhash64(self.key[0]), lit(self.buckets)) + 1


class WriteConflict(RuntimeError):
    """A concurrent job changed a table that this job used. Nothing was committed; retry the job."""


class Store:
    """A collection of tables under one root directory.

    `period` is the partition granularity of new segments. It defaults to the session's
    `PERIOD_SETTING`, or to a month if that is unset. It only affects the file layout, and a table
    may mix both granularities. `clock` provides the commit timestamps.
    """

    def __init__(self, spark: SparkSession, root: str, period: str | None = None):
        self.period = period or spark.conf.get(PERIOD_SETTING, "month")
        if self.period not in PERIODS:
            raise ValueError(f"period must be one of {PERIODS}, not {self.period!r}")
        self.spark = spark
        self.root = Location(spark, root)
        self.clock: Callable[[], datetime] = partial(datetime.now, UTC)
        self._own: dict[str, ManagedFolder] = {}
        self._seen_commit = 0

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of the current tables, isolated from later commits."""
        return Snapshot(self)

    def existing_snapshot(self) -> "Snapshot":
        """Like `snapshot`, but raise if there are no tables, which catches a mistyped path."""
        snapshot = self.snapshot()
        if not snapshot.tables:
            raise FileNotFoundError(f"there is no store in {self.root.address}")
        return snapshot

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def save(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        with self.transaction() as txn:
            txn.overwrite(table, df)
        return txn.read(table)

    @contextmanager
    def transaction(self, beside_loads: bool = False) -> Iterator["Transaction"]:
        """Open a transaction and commit it if the block exits without an error.

        The commit fails if a concurrent job has changed a table that this one used. A long cleanup
        or compaction would then always conflict with a running stream, so with `beside_loads` the
        commit fails only if both jobs replace the same segment.

        Each step in the block releases its shuffle files when it ends, to limit disk usage.
        """
        txn = Transaction(self, beside_loads)
        try:
            with short_lived_shuffles(self.spark):
                yield txn
            txn.commit()
        finally:
            self._own |= {segment.address: segment for segment in txn.written}

    def commit_file(self, commit_number: int) -> Location:
        return self.root / f"commits/{commit_number:010d}.json"

    def commit_numbers(self) -> list[int]:
        """List the numbers of the retained commits, oldest first."""
        return (self.root / "commits").numbers(suffix=".json")

    def newest_commit(self) -> int:
        """Return the latest commit number.

        Probes forward from the last seen commit, and lists all commits only if that one is missing.
        """
        commit_number = self._seen_commit
        if not self.commit_file(commit_number).exists():
            commit_number = max(self.commit_numbers(), default=0)
        while self.commit_file(commit_number + 1).exists():
            commit_number += 1
        self._seen_commit = commit_number
        return commit_number

    def table_path(self, name: str) -> str:
        return f"{self.root.address}/tables/{name}"

    def segments_on_disk(self) -> Iterator[Location]:
        """Yield the segments of all tables, whether or not a commit references them."""
        tables_dir = self.root / "tables"
        for table_dir in (tables_dir / name for name in tables_dir.names(r"\w+")):
            for write_dir in (
                table_dir / name for name in table_dir.names(WRITE_ID_PATTERN)
            ):
                yield from (
                    write_dir / name for name in write_dir.names(PERIOD_PATTERN)
                )

    def own_segments(self) -> set[str]:
        """Return the paths of the segments written by this instance's finished transactions."""
        return set(self._own)

    def remove_own_segment(self, path: str) -> None:
        self._own[path].remove()
        del self._own[path]


class Snapshot:
    """The tables of a store as of one commit, by default the latest."""

    def __init__(self, store: Store, commit_number: int | None = None):
        self.store = store
        self.number = commit_number or store.newest_commit()
        manifest = (
            json.loads(store.commit_file(self.number).read_text())
            if self.number
            else {}
        )
        self.time = datetime.fromtimestamp(manifest.get("time", 0), UTC)
        self.tables: dict[str, list[str]] = manifest.get("tables", {})
        self.runs: dict[str, int] = manifest.get("runs", {})

    def version(self, table: Table) -> int:
        """Return a hash of the table's segment list, which changes whenever the segments do."""
        return int.from_bytes(
            blake2b(repr(self.segments(table)).encode(), digest_size=8).digest()
        )

    def segment_paths(self) -> Iterator[str]:
        for name, segments in self.tables.items():
            yield from (
                f"{self.store.table_path(name)}/{segment}" for segment in segments
            )

    def exists(self, table: Table) -> bool:
        return table.name in self.tables

    def segments(self, table: Table, days: Collection[date] | None = None) -> list[str]:
        """List the table's segments, pruned to those that may contain `days` if given."""
        segments = self.tables.get(table.name, [])
        if days is None:
            return segments
        periods = {
            UNDATED_PERIOD,
            *map(_daily_period, days),
            *map(_monthly_period, days),
        }
        return [segment for segment in segments if period_of(segment) in periods]

    def segments_between(self, table: Table, start: date, end: date) -> list[str]:
        """List the segments that may contain rows dated from `start` to `end`, inclusive."""

        def overlaps(period: int) -> bool:
            to_period = (
                _daily_period if period >= FIRST_DAILY_PERIOD else _monthly_period
            )
            return period == UNDATED_PERIOD or to_period(start) <= period <= to_period(
                end
            )

        return [
            segment for segment in self.segments(table) if overlaps(period_of(segment))
        ]

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read a table, pruning its segments by `days` if given. A missing table reads as empty."""
        return self.read_segments(table, self.segments(table, days))

    def read_between(
        self, table: Table, start: date, end: date = date.max
    ) -> DataFrame:
        """Read the rows dated from `start` to `end`, inclusive, with partition pruning."""
        df = self.read_segments(table, self.segments_between(table, start, end))
        return df.filter(col(table.dated_by).between(start, end))

    def read_segments(self, table: Table, segments: Collection[str]) -> DataFrame:
        spark = self.store.spark
        if not segments:
            return empty_table(spark, table.schema)
        folder = self.store.table_path(table.name)
        return spark.read.schema(table.schema).parquet(
            *(f"{folder}/{name}" for name in segments)
        )


class Transaction(Snapshot):
    """Pending changes to the `base` snapshot.

    A transaction reads its own writes. Other readers see them only after the commit.
    """

    def __init__(self, store: Store, beside_loads: bool = False):
        self.store = store
        self.base = store.snapshot()
        self.tables, self.runs = dict(self.base.tables), dict(self.base.runs)
        self.written: list[ManagedFolder] = []
        self._beside_loads = beside_loads
        self._used: set[str] = set()
        self._claims: dict[str, int] = {}
        self._lock = Lock()

    def claim(self, run: str, step: int = 0) -> bool:
        """Record that this commit advances `run` to `step`. Return False if already reached."""
        if run in self.runs and self.runs[run] >= step:
            return False
        self.note(run, step)
        return True

    def note(self, name: str, value: int) -> None:
        """Store a value in the commit metadata, for later jobs to read from `runs`."""
        self.runs[name] = self._claims[name] = value

    def segments(self, table: Table, days: Collection[date] | None = None) -> list[str]:
        self._used.add(table.name)
        return super().segments(table, days)

    def create(self, table: Table) -> None:
        """Create the table if it doesn't exist, as one empty Parquet file with its schema."""
        if not self.exists(table):
            unpartitioned_table = Table(table.name, table.schema, table.key)
            self.append(
                unpartitioned_table, empty_table(self.store.spark, table.schema)
            )

    def append(self, table: Table, df: DataFrame, bulk: bool = False) -> None:
        """Append rows without checking for duplicate keys.

        A `bulk` load comes from a scan with large partitions. Each has enough rows for one file per
        month, so the load is shuffled only if the store is partitioned by day.
        """
        partitioned_df = self._filed(
            table, df, gather=not bulk or self.store.period == "day"
        )
        self.swap(table, [], partitioned_df, arranged=True)

    def insert(
        self,
        table: Table,
        df: DataFrame,
        days: Collection[date] | None = None,
        bulk: bool = False,
    ) -> None:
        """Append the rows whose key is not stored yet, pruning the lookup by `days` if given."""
        if self.segments(table, days):
            self.append(table, filter_new_rows(df, self.read(table, days), table.key))
        else:
            self.append(table, df, bulk)

    def overwrite(
        self, table: Table, df: DataFrame, in_time_order: bool = False
    ) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself.

        Set `in_time_order` to skip the shuffle by date if `df` is already partitioned by time.
        """
        partitioned_df = self._filed(table, df, gather=not in_time_order)
        self.swap(table, self.segments(table), partitioned_df, arranged=True)

    def replace(
        self,
        table: Table,
        keys_df: DataFrame,
        df: DataFrame | None = None,
        days: Collection[date] | None = None,
    ) -> None:
        """Delete the rows whose key is in `keys_df` and insert `df`.

        Only segments that contain one of the keys are rewritten. If the keys are known to fall on
        certain `days`, other segments are not scanned. Only keys that match a stored row are used
        in the rewrite, and rows that the Bloom filter rules out are copied without being joined.
        """
        key_cols = table.key
        affected = self.segments(table, days)
        with scratch_scope():
            if affected:
                segment = source_segment().alias("segment")
                stored_df = self.read_segments(table, affected).select(
                    *key_cols, segment
                )
                # Use a sort-merge join: compressed key size is a poor estimate of broadcast memory.
                matched_df = semi_join(
                    split_by_bloom_filter(stored_df, keys_df, key_cols).suspects,
                    keys_df.hint("merge"),
                    key_cols,
                )
                matched_df = materialize(matched_df)
                affected = [
                    row.segment
                    for row in matched_df.select("segment").distinct().collect()
                ]
            if not affected:
                self.swap(table, [], df)
                return
            candidates_df, unmatched_df = split_by_bloom_filter(
                self.read_segments(table, affected), matched_df, key_cols
            )
            merged_df = anti_join(candidates_df, matched_df.hint("merge"), key_cols)
            if df is not None:
                merged_df = merged_df.unionByName(_conform_to_schema(df, table))
            partitioned_df = self._filed(table, unmatched_df, gather=False).unionByName(
                self._filed(table, merged_df)
            )
            self.swap(table, affected, partitioned_df, arranged=True)

    def thin_out(
        self, table: Table, removed: Collection[str], retained_df: DataFrame
    ) -> None:
        """Replace the `removed` segments with their retained rows, without rebalancing."""
        self.swap(
            table, removed, self._filed(table, retained_df, gather=False), arranged=True
        )

    def swap(
        self,
        table: Table,
        removed: Collection[str],
        df: DataFrame | None = None,
        arranged: bool = False,
    ) -> None:
        """Drop the `removed` segments from the table and add `df` as new segments.

        With `arranged`, `df` must already have its `period` column if the table is partitioned, and
        is written without repartitioning.
        """
        added = []
        if df is not None:
            added = self._write(table, df if arranged else self._filed(table, df))
        with self._lock:
            self.tables[table.name] = sorted(
                {*self.segments(table), *added}.difference(removed)
            )

    def _filed(self, table: Table, df: DataFrame, gather: bool = True) -> DataFrame:
        """Conform `df` to the schema and add the `period` column if the table is partitioned.

        `gather` rebalances by date, which splits large days across tasks and coalesces small ones.
        """
        df = _conform_to_schema(df, table)
        if table.buckets:
            return df.withColumn("period", table.bucket()).repartition(
                table.buckets, "period"
            )
        if table.dated_by is None:
            return df
        date_col = table.dated_by
        month = year(date_col) * 100 + F.month(date_col)
        period = (
            month
            if self.store.period == "month"
            else month * 100 + dayofmonth(date_col)
        )
        df = df.hint("rebalance", date_col) if gather else df
        return df.withColumn("period", coalesce(period, lit(UNDATED_PERIOD)))

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        folder = ManagedFolder(self.store.spark, self.store.table_path(table.name))
        columns = [name for name, _ in column_types(table.schema)]
        if "period" in df.columns:
            enable_concurrent_writers(df.sparkSession)
            writer = df.select(*columns, "period").write.partitionBy("period")
            writer.parquet(folder.address, compression=COMPRESSION)
        else:
            writer = df.select(*columns).write
            writer.parquet(
                f"{folder.address}/period={UNDATED_PERIOD}", compression=COMPRESSION
            )
        periods = folder.names(PERIOD_PATTERN)
        self.written += [folder / period for period in periods]
        return [f"{folder.name}/{period}" for period in periods]

    def commit(self) -> None:
        """Commit the changes, rebasing them onto any concurrent commits."""
        if self.tables == self.base.tables and not self._claims:
            return
        while True:
            latest = self.store.snapshot()
            manifest = {
                "time": max(self.store.clock(), latest.time).timestamp(),
                "tables": self._on_top_of(latest),
                "runs": latest.runs | self._claims,
            }
            if self.store.commit_file(latest.number + 1).create_text(
                json.dumps(manifest)
            ):
                return

    def _on_top_of(self, latest: Snapshot) -> dict[str, list[str]]:
        tables = dict(latest.tables)
        for name in self._used:
            base, ours, theirs = (
                set(state.get(name, []))
                for state in (self.base.tables, self.tables, tables)
            )
            removed, added = base - ours, ours - base
            if not (theirs == base or (self._beside_loads and removed <= theirs)):
                raise WriteConflict(f"table {name} changed while this job was running")
            if name in self.tables:
                tables[name] = sorted((theirs - removed) | added)
        return tables


def source_segment() -> Column:
    """Return a column with the name of the segment that each row was read from."""
    return substring_index(substring_index("_metadata.file_path", "/", -3), "/", 2)


def period_of(segment: str) -> int:
    return int(segment.rpartition("=")[2])


def _monthly_period(day: date) -> int:
    return day.year * 100 + day.month


def _daily_period(day: date) -> int:
    return _monthly_period(day) * 100 + day.day


def collect_distinct_dates(df: DataFrame, date_col: str) -> list[date]:
    """Collect a column's distinct non-null dates. Date cardinality is low enough for the driver."""
    return [day for (day,) in df.select(date_col).dropna().distinct().collect()]


def with_adjacent_days(days: Collection[date]) -> set[date]:
    """Return `days` plus the day before and the day after each one."""
    ordinals = {day.toordinal() + offset for day in days for offset in (-1, 0, 1)}
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}


def _conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the table schema. Missing optional columns become null."""
    input_cols = set(df.columns)
    required_cols = {*table.key, table.dated_by} - {None}
    if not required_cols <= input_cols:
        raise ValueError(
            f"rows for table {table.name} lack {sorted(required_cols - input_cols)}"
        )
    return df.selectExpr(
        *(
            f"CAST({name if name in input_cols else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in column_types(table.schema)
        )
    )
