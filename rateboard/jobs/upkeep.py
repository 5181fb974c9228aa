"""Store maintenance: compact small files and vacuum unreferenced ones."""

import heapq
from collections import defaultdict
from datetime import timedelta
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, lit

from rateboard.session import side_by_side
from rateboard.sources.store import Snapshot, Store, Table, period_of, source_segment

TARGET_ROWS_PER_FILE = 10_000_000
RETENTION_PERIOD = timedelta(hours=24)


def compact(store: Store, table: Table, file_rows: int = TARGET_ROWS_PER_FILE) -> None:
    """Compact small files into files of about `file_rows` rows without changing the data.

    A period is compacted if its two smallest files total fewer than `file_rows / 2` rows. Segments
    that contain only large files are left untouched. Each output file is written by a single task
    from whole input files, so no shuffle or sort is needed.
    """
    with store.transaction(beside_loads=True) as txn:
        if not txn.segments(table):
            return

        def merge_files(period: int, paths: list[str]) -> None:
            df = txn.read_segments(table, paths).coalesce(1)
            txn.swap(table, [], df.withColumn("period", lit(period)), arranged=True)

        files_to_compact = _find_files_to_compact(txn.read(table), file_rows)
        with side_by_side(
            store.spark, store.spark.sparkContext.defaultParallelism
        ) as submit:
            for period, files in files_to_compact.items():
                txn.swap(table, {file.segment for file in files})
                for group in _group_small_files(files, file_rows):
                    submit(
                        merge_files,
                        period,
                        sorted(f"{file.segment}/{file.name}" for file in group),
                    )


def _find_files_to_compact(df: DataFrame, file_rows: int) -> dict[int, list[Row]]:
    """Return the `segment`, `name` and `rows` of each file to compact, grouped by period."""
    file_cols = source_segment().alias("segment"), col("_metadata.file_name").alias(
        "name"
    )
    files_by_period = defaultdict(list)
    for file in df.groupBy(*file_cols).agg(count("*").alias("rows")).collect():
        files_by_period[period_of(file.segment)].append(file)
    files_to_compact = {}
    for period, files in files_by_period.items():
        row_counts = sorted(file.rows for file in files)
        if len(row_counts) > 1 and row_counts[0] + row_counts[1] < file_rows / 2:
            segments = {file.segment for file in files if file.rows < file_rows / 2}
            files_to_compact[period] = [
                file for file in files if file.segment in segments
            ]
    return files_to_compact


def _group_small_files(files: list[Row], file_rows: int) -> list[list[Row]]:
    """Bin-pack small files into balanced groups of about `file_rows` rows.

    Each large file gets its own group.
    """
    small_files = [file for file in files if file.rows < file_rows / 2]
    num_groups = max(1, round(sum(file.rows for file in small_files) / file_rows))
    heap = [(0, group_id, []) for group_id in range(num_groups)]
    for file in sorted(small_files, key=lambda file: -file.rows):
        row_count, group_id, smallest_group = heap[0]
        smallest_group.append(file)
        heapq.heapreplace(heap, (row_count + file.rows, group_id, smallest_group))
    return [group for *_, group in heap] + [
        [file] for file in files if file.rows >= file_rows / 2
    ]


def vacuum_segments(store: Store, retention: timedelta = RETENTION_PERIOD) -> list[str]:
    """Delete segments that no snapshot in the `retention` window references; return their paths.

    Only segments written through this `store` instance are deleted, so a long-running job can clean
    up its own output safely. Use `list_expired_paths` to find files left by earlier runs.
    """
    # Read this first, so a job that finishes concurrently is either excluded here or seen as
    # committed below.
    owned_paths = store.own_segments()
    expired_paths = sorted(
        owned_paths - _segment_paths(_get_retained_snapshots(store, retention))
    )
    for path in expired_paths:
        store.remove_own_segment(path)
    return expired_paths


def list_expired_paths(
    store: Store, retention: timedelta = RETENTION_PERIOD
) -> list[str]:
    """List the segments and commit files from any run that are safe to delete.

    Orphaned segments are included once they are older than `retention`, so it must exceed the
    longest job's runtime. Files that the store did not write are never listed.
    """
    snapshots = _get_retained_snapshots(store, retention)
    if not snapshots:
        return []
    referenced_paths = _segment_paths(snapshots)
    cutoff = store.clock() - retention
    unused = (
        folder
        for folder in store.segments_on_disk()
        if folder.address not in referenced_paths
    )
    commits = (
        store.commit_file(n) for n in store.commit_numbers() if n < snapshots[-1].number
    )
    expired = chain(
        (folder for folder in unused if folder.modified() < cutoff), commits
    )
    return [location.address for location in expired]


def _get_retained_snapshots(store: Store, retention: timedelta) -> list[Snapshot]:
    """Return snapshots that were current at any point in the `retention` window, newest first."""
    cutoff, snapshots = store.clock() - retention, []
    version = store.newest_commit()
    while store.commit_file(version).exists() and (
        not snapshots or snapshots[-1].time >= cutoff
    ):
        snapshots.append(Snapshot(store, version))
        version -= 1
    return snapshots


def _segment_paths(snapshots: list[Snapshot]) -> set[str]:
    return {path for snapshot in snapshots for path in snapshot.segment_paths()}
