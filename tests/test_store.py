from datetime import date
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from rateboard.session import (
    MAX_FILE_WRITERS_SETTING,
    materialize,
    scratch_scope,
    side_by_side,
)
from rateboard.sources.files import Location
from rateboard.sources.store import (
    UNDATED_PERIOD,
    Store,
    Table,
    WriteConflict,
    period_of,
)
from tests.support.rows import collect_sorted_rows, table

NOTES = Table("notes", "id int, day date, text string", key=("id",), dated_by="day")
OTHER = Table("other", "id int, day date, text string", key=("id",))
JAN_31 = date(2024, 1, 31)
FEB_1 = date(2024, 2, 1)
FEB_2 = date(2024, 2, 2)


def notes(store, *rows):
    return table(store.spark, rows, NOTES.schema)


def append(store, *rows):
    with store.transaction() as txn:
        txn.append(NOTES, notes(store, *rows))


def test_lists_numbered_files_despite_sequence_gaps(spark, tmp_path):
    for name in ("9.json", "0010.json", "3.json", "11.json.1f.draft", "notes.json"):
        (tmp_path / name).touch()
    assert Location(spark, str(tmp_path)).numbers(suffix=".json") == [3, 9, 10]
    assert Location(spark, str(tmp_path / "absent")).numbers() == []


def test_changes_are_visible_only_after_commit(store):
    append(store, (1, FEB_1, "old"))
    old_snapshot = store.snapshot()
    with store.transaction() as txn:
        txn.overwrite(NOTES, notes(store, (2, FEB_1, "new")))
        assert collect_sorted_rows(txn.read(NOTES), "text") == [("new",)]
        assert collect_sorted_rows(store.read(NOTES), "text") == [("old",)]
    assert collect_sorted_rows(store.read(NOTES), "text") == [("new",)]
    assert collect_sorted_rows(old_snapshot.read(NOTES), "text") == [("old",)]


def test_failed_write_rolls_back_all_tables(store):
    with pytest.raises(ValueError, match="lack"):
        with store.transaction() as txn, side_by_side(store.spark) as submit:
            submit(txn.append, OTHER, notes(store, (1, FEB_1, "a")))
            submit(txn.append, NOTES, notes(store, (1, FEB_1, "a")).drop("id"))
    assert store.snapshot().tables == {}


def test_read_by_date_prunes_partitions(store):
    append(
        Store(store.spark, store.root.address, "month"), (1, JAN_31, ""), (2, FEB_1, "")
    )
    append(store, (3, FEB_1, ""), (4, FEB_2, ""), (5, None, ""))
    snapshot = store.snapshot()
    periods = sorted(map(period_of, snapshot.segments(NOTES, [FEB_2])))
    assert periods == [UNDATED_PERIOD, 202402, 20240202]
    feb_1_df = snapshot.read_between(NOTES, FEB_1, FEB_1)
    assert collect_sorted_rows(feb_1_df, "id") == [(2,), (3,)]
    assert not any(
        "=202401" in path or "=20240202" in path for path in feb_1_df.inputFiles()
    )


def test_replace_rewrites_only_segments_with_matching_keys(store):
    append(store, (1, FEB_1, "a"), (2, FEB_2, "b"))
    untouched_segments = set(store.snapshot().segments(NOTES))
    append(store, (3, FEB_2, "c"), (4, FEB_2, "d"))
    upserts_df = notes(store, (3, FEB_2, "C"), (5, FEB_2, "E"))
    with store.transaction() as txn:
        txn.replace(NOTES, upserts_df, upserts_df)
    assert (
        "".join(text for _, _, text in collect_sorted_rows(store.read(NOTES)))
        == "abCdE"
    )
    segments = set(store.snapshot().segments(NOTES))
    assert untouched_segments < segments and len(segments) == 3


def test_concurrent_transactions_on_different_tables_both_commit(store):
    with store.transaction() as slow_txn:
        slow_txn.claim("slow")
        slow_txn.append(OTHER, notes(store, (1, FEB_1, "a")))
        append(store, (2, FEB_1, "b"))
    snapshot = store.snapshot()
    assert (
        snapshot.read(NOTES).count(),
        snapshot.read(OTHER).count(),
        snapshot.runs,
    ) == (1, 1, {"slow": 0})


def test_concurrent_write_to_same_table_raises_conflict(store):
    with pytest.raises(WriteConflict), store.transaction() as slow_txn:
        slow_txn.insert(NOTES, notes(store, (1, FEB_1, "slow")))
        append(store, (1, FEB_1, "fast"))
    assert collect_sorted_rows(store.read(NOTES), "text") == [("fast",)]


def test_maintenance_allows_concurrent_append_but_conflicts_with_segment_update(store):
    append(store, (1, JAN_31, "old"), (2, FEB_1, "kept"))
    with store.transaction(beside_loads=True) as cleanup_txn:
        cleanup_txn.swap(NOTES, cleanup_txn.segments(NOTES, [JAN_31]))
        append(store, (3, FEB_2, "loaded"))
    assert collect_sorted_rows(store.read(NOTES), "text") == [("kept",), ("loaded",)]

    updates_df = notes(store, (2, FEB_1, "updated"))
    with pytest.raises(WriteConflict), store.transaction(
        beside_loads=True
    ) as compaction_txn:
        compaction_txn.overwrite(NOTES, compaction_txn.read(NOTES))
        with store.transaction() as update_txn:
            update_txn.replace(NOTES, updates_df, updates_df)
    assert collect_sorted_rows(store.read(NOTES), "text") == [("loaded",), ("updated",)]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir in path for path in files)


def test_scratch_scope_removes_only_its_own_intermediate_results(spark):
    def materialize_and_get_path(df):
        return Path(urlsplit(materialize(df).inputFiles()[0]).path)

    outer_path = materialize_and_get_path(spark.range(3))
    with scratch_scope() as retain:
        scoped_path = materialize_and_get_path(spark.range(3))
        retained_df = retain(spark.range(3))
        assert scoped_path.exists()
    assert outer_path.exists() and not scoped_path.exists() and retained_df.count() == 3


@pytest.mark.parametrize(("chosen", "afterwards"), [(None, "32"), ("0", "0")])
def test_write_sets_max_file_writers_only_when_unset(
    spark, tmp_path, chosen, afterwards
):
    session = spark.newSession()
    if chosen:
        session.conf.set(MAX_FILE_WRITERS_SETTING, chosen)
    append(Store(session, str(tmp_path)), (1, FEB_1, "a"))
    assert session.conf.get(MAX_FILE_WRITERS_SETTING) == afterwards
