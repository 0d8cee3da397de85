"""Tests that a store commits batches atomically, so readers never see partial writes."""

import pytest

from tests.support import assert_same_rows, day, dying_after, list_files, write_tables
from wardlake.sources.folders import Folder, glob_paths
from wardlake.sources.store import BATCHES_PER_SUMMARY, Store
from wardlake.tables import LEDGER, PATIENTS

OLD_ROW = ("old.json", day(1))
NEW_ROW = ("new.json", day(2))


@pytest.fixture
def store(spark, tmp_path):
    return Store(
        spark, write_tables(tmp_path / "a store [1], 100% {new}", {LEDGER: [OLD_ROW]})
    )


@pytest.fixture
def new_row(spark):
    return spark.createDataFrame([NEW_ROW], LEDGER.schema)


def test_append_adds_rows_without_changing_earlier_snapshot(spark, store, new_row):
    snapshot = Store(spark, store.path)
    store.append(LEDGER, new_row)
    assert_same_rows(Store(spark, store.path).read(LEDGER), [OLD_ROW, NEW_ROW])
    assert_same_rows(snapshot.read(LEDGER), [OLD_ROW])
    assert_same_rows(store.read_added([LEDGER], since=snapshot)[LEDGER], [NEW_ROW])


def test_replace_accepts_rows_derived_from_same_table(store, new_row):
    store.append(LEDGER, new_row)
    store.replace({LEDGER: store.read(LEDGER).filter("file_name = 'new.json'")})
    store.append(LEDGER, new_row)
    assert_same_rows(store.read(LEDGER), [NEW_ROW, NEW_ROW])


def test_create_tables_preserves_rows_and_is_idempotent(store):
    with pytest.raises(FileNotFoundError, match="patients"):
        store.read(PATIENTS)
    for _ in range(2):
        store.create_tables([PATIENTS, LEDGER])
    assert_same_rows(store.read(PATIENTS), [])
    assert_same_rows(store.read(LEDGER), [OLD_ROW])
    assert len(store.folder.find("batches/*")) == 1


def test_uncommitted_batch_leaves_no_rows_or_marker(spark, store, new_row):
    with dying_after(LEDGER), store.batch("monday") as batch:
        batch.append(LEDGER, new_row)
    reopened = Store(spark, store.path)
    assert_same_rows(reopened.read(LEDGER), [OLD_ROW])
    assert not reopened.has_mark("monday")


def test_commit_from_stale_snapshot_fails(spark, store, new_row):
    stale_store = Store(spark, store.path)
    store.append(LEDGER, new_row)
    with pytest.raises(FileExistsError):
        stale_store.append(LEDGER, new_row)
    assert_same_rows(Store(spark, store.path).read(LEDGER), [OLD_ROW, NEW_ROW])


def test_linked_store_does_not_modify_original(
    spark, store, new_row, tmp_path, tmp_path_factory
):
    files_before = list_files(tmp_path)
    linked = Store(spark, tmp_path_factory.mktemp("linked"))
    linked.link(store, [LEDGER])
    linked.append(LEDGER, new_row)
    assert_same_rows(Store(spark, linked.path).read(LEDGER), [OLD_ROW, NEW_ROW])
    assert list_files(tmp_path) == files_before


def test_obsolete_folders_returns_superseded_and_uncommitted_folders(store, new_row):
    store.append(LEDGER, new_row)
    store.create_tables([PATIENTS])
    store.replace({LEDGER: new_row})
    store.append(LEDGER, new_row)
    with dying_after(LEDGER):
        store.append(LEDGER, new_row)
    superseded, uncommitted = (
        path.removeprefix(store.path) for path in store.obsolete_folders()
    )
    assert superseded == "/batches/0000000001/processed_files.added"
    assert uncommitted.startswith("/staging/")


def test_opening_store_lists_only_latest_batches(spark, store, new_row, monkeypatch):
    store.replace({LEDGER: new_row})
    [pattern] = store.patterns_from_now(LEDGER)
    for batch_index in range(3 * BATCHES_PER_SUMMARY):
        with store.batch(f"busy-{batch_index}" if batch_index else "idle-0"):
            pass
    store.append(LEDGER, new_row)

    listed_paths, original_find = [], Folder.find
    monkeypatch.setattr(
        Folder,
        "find",
        lambda *args: listed_paths.extend(paths := original_find(*args)) or paths,
    )
    reopened = Store(spark, store.path)
    assert len(listed_paths) == 3
    assert reopened.last_batch == store.last_batch
    assert reopened.has_mark("idle-0") and reopened.has_mark(f"busy-{batch_index}")
    assert_same_rows(reopened.read(LEDGER), [NEW_ROW, NEW_ROW])
    assert glob_paths(spark, pattern) == sorted(reopened.locations(LEDGER))
