"""Tests for migration, publishing and full refresh with folder and database targets."""

import re
import uuid
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests import by_hand
from tests.support import (
    RUN_TIME,
    as_tuples,
    assert_same_rows,
    bundle,
    condition,
    day,
    dying_after,
    patient,
    prescription,
    read_table,
    collect_rows,
    run_sql,
    read_reference_sql,
    write_tables,
)
from wardlake.operators.integrity import split_valid
from wardlake.operators.reconcile import compare_daily_counts
from wardlake.operators.records import union_records
from wardlake.plans import trials
from wardlake.plans.ingest import ingest
from wardlake.plans.refresh import refresh
from wardlake.reports.inventory import target_status
from wardlake.reports.quality import validate_tables
from wardlake.session import checkpoint
from wardlake.sources.bundle_sources import FolderSource, RecordedSource
from wardlake.sources.store import Store
from wardlake.tables import (
    CONDITIONS,
    FACT_TABLES,
    LEDGER,
    MEDICATIONS,
    PATIENTS,
    STORED_TABLES,
    SUMMARY_BY_FACT_TABLE,
    SUMMARY_TABLES,
    TARGET_TABLES,
)


@pytest.fixture
def folder(spark, tmp_path):
    return Store(spark, tmp_path / "target")


@pytest.fixture(params=["folder", "database"])
def target(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def stored(spark, awkward_data):
    return Store(spark, awkward_data).read_all(STORED_TABLES)


def early(table_dfs):
    return {
        table: df.filter(col("ingested_at") < day(182))
        for table, df in table_dfs.items()
    }


def assert_target_contains(target, table_dfs):
    assert_same_rows(
        union_records(target.read_all(STORED_TABLES)),
        collect_rows(union_records(table_dfs)),
    )
    for table in FACT_TABLES:
        ids = collect_rows(target.read(table).select("id"))
        assert len(set(ids)) == len(ids)


def test_migration_gate_refuses_then_migrates_then_skips(spark, data):
    def count_rows_with_total(tables):
        counts = {table.name: len(rows) for table, rows in tables.items()}
        return {**counts, "total": sum(counts.values())}

    stored_counts = count_rows_with_total(
        {table: read_table(data, table) for table in STORED_TABLES}
    )
    valid_counts = count_rows_with_total(by_hand.get_valid_rows(data))
    first_status, last_status = (
        ("refused", "skipped") if valid_counts["total"] else ("migrated", "migrated")
    )
    expected = [(1, name, first_status, n, 0) for name, n in stored_counts.items()]
    expected += [(2, name, "migrated", n, n) for name, n in valid_counts.items()]
    expected += [(3, name, last_status, n, n) for name, n in valid_counts.items()]
    assert_same_rows(trials.migration_gate(spark, data), expected)


def test_compares_row_counts_by_utc_day(stored, awkward_data):
    counts = Counter(
        (table.name, row[-1].date())
        for table in STORED_TABLES
        for row in read_table(awkward_data, table)
    )
    expected = [
        (name, date, n, n if date < day(182).date() else 0)
        for (name, date), n in counts.items()
    ]
    assert_same_rows(compare_daily_counts(stored, early(stored)), expected)


def test_full_refresh_matches_running_stages_separately(spark, data, tmp_path):
    original = Store(spark, data)
    loaded_store = original.branch()
    ingest(RecordedSource(original), loaded_store, RUN_TIME)
    valid_rows = by_hand.get_valid_rows(
        write_tables(
            tmp_path / "loaded",
            {t: collect_rows(loaded_store.read(t)) for t in STORED_TABLES},
        )
    )
    tables = {
        table: [(0, *row) if table in FACT_TABLES else row for row in rows]
        for table, rows in valid_rows.items()
    }
    write_tables(
        tmp_path / "kept",
        {**tables, **{table: read_table(data, table) for table in SUMMARY_TABLES}},
    )
    summaries = [
        row[:3]
        for row in as_tuples(
            run_sql(read_reference_sql(trials.publish_aggregates), tmp_path / "kept")
        )
    ]
    row_counts = [
        ("row_counts", table.name, len(rows)) for table, rows in valid_rows.items()
    ]
    assert_same_rows(trials.full_refresh(spark, data), summaries + row_counts)


def test_subsequent_refreshes_migrate_only_new_rows(spark, folder, tmp_path):
    source = FolderSource(spark, str(tmp_path))
    store = Store(spark, tmp_path / "store")
    (tmp_path / "a.json").write_bytes(
        bundle(patient("a"), condition("Gout"), prescription("Salve"))
    )
    with dying_after(CONDITIONS):
        refresh(source, store, folder, day(0))
    assert not any(map(folder.exists, TARGET_TABLES))

    assert refresh(source, store, folder, day(1)).first_migration
    (tmp_path / "b.json").write_bytes(bundle(patient("b"), condition("Gout")))
    for run_time in (day(2), day(3)):
        assert not refresh(source, store, folder, run_time).first_migration
        assert_target_contains(folder, store.read_all(STORED_TABLES))
        assert_same_rows(
            folder.read(SUMMARY_BY_FACT_TABLE[CONDITIONS]), [("Gout", 2, day(1))]
        )


def test_reports_status_of_partially_populated_target(spark, tmp_path):
    write_tables(tmp_path, {PATIENTS: [("p", "male", day(0))], CONDITIONS: []})
    expected = [("patients", True, True, 1), ("conditions", True, False, 0)]
    expected += [("medications", False, False, 0), ("processed_files", False, False, 0)]
    assert_same_rows(target_status(spark, str(tmp_path)), expected)


@pytest.fixture
def growing(spark, tmp_path):
    """Return a small store with orphaned fact rows and a function that appends a batch of rows to it."""
    facts = [("a", "Gout", day(0))] * 50 + [
        (patient_id, "Two\nlines", day(3))
        for patient_id in ("late", "late", "never", None)
    ]
    facts = [(fact_id, *fact) for fact_id, fact in enumerate(facts)]
    tables = {
        PATIENTS: [("a", "male", day(0)), ("", "male", day(0))],
        CONDITIONS: facts,
        MEDICATIONS: facts[:1],
    }
    store = Store(
        spark, write_tables(tmp_path / "store", tables | {LEDGER: [("a.json", day(0))]})
    )

    def append_batch(rows_by_table):
        with store.batch() as batch:
            for table, df in (
                Store(spark, write_tables(tmp_path / uuid.uuid4().hex, rows_by_table))
                .read_all(rows_by_table)
                .items()
            ):
                batch.append(table, df)

    return store, append_batch
