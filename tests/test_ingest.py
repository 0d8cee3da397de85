"""Tests that ingestion loads each valid file exactly once, even when runs are split or interrupted."""

from collections import Counter
from dataclasses import astuple

import pytest

from tests import by_hand
from tests.support import (
    RUN_TIME,
    assert_same_rows,
    bundle,
    condition,
    dying_after,
    patient,
    read_table,
    collect_rows,
    measure_shuffled_rows,
    settings,
    write_tables,
)
from wardlake.operators import keyed
from wardlake.operators.records import union_records
from wardlake.plans import ingest as loader
from wardlake.plans import trials
from wardlake.plans.ingest import (
    LOAD_LOG,
    LOADER_TABLES,
    ingest,
    load_by_day,
    load_deliveries,
    read_rejected_files,
    read_run_log,
)
from wardlake.reports.files import ingest_run_summary
from wardlake.sources.archive import Archive
from wardlake.sources.bundle_sources import FolderSource, RecordedSource, RemoteSource
from wardlake.sources.store import Store
from wardlake.tables import (
    CONDITIONS,
    DELIVERIES,
    FACT_TABLES,
    LEDGER,
    PATIENTS,
    STORED_TABLES,
)


def get_expected_inserts(outcomes):
    rows = [("patients", d.patient_id, d.gender) for d, _, is_new in outcomes if is_new]
    for d in by_hand.loaded(outcomes):
        rows.append(("processed_files", d.file_name, None))
        rows += [
            (table.name, d.patient_id, text)
            for table in FACT_TABLES
            for text in d.texts(table.kind)
        ]
    return [(*row, RUN_TIME) for row in rows]


def snapshot_tables(store):
    return {
        table: Counter(collect_rows(store.read(table).drop("ingested_at", "run_id")))
        for table in LOADER_TABLES
    }


@pytest.fixture(scope="module")
def original(spark, awkward_data):
    return Store(spark, awkward_data)


@pytest.fixture(scope="module")
def after_one_run(original):
    store = original.branch()
    load_deliveries(original.read(DELIVERIES), store, RUN_TIME)
    return snapshot_tables(store)


def test_loads_pending_files(spark, data):
    listed_names = by_hand.get_listed_file_names(data)
    outcomes = by_hand.simulate_store_load(
        data, [d for d in by_hand.deliveries(data) if d.file_name in listed_names]
    )
    assert_same_rows(
        trials.ingest_incremental(spark, data), get_expected_inserts(outcomes)
    )


def test_assigns_fact_ids_in_load_order(spark, data):
    loaded = by_hand.loaded(by_hand.simulate_store_load(data))
    expected = []
    for table in FACT_TABLES:
        first_id = max((row[0] for row in read_table(data, table)), default=0) + 1
        facts = [
            (d.patient_id, text, RUN_TIME)
            for d in loaded
            for text in d.texts(table.kind)
        ]
        expected += [
            (table.kind, fact_id, *fact)
            for fact_id, fact in enumerate(facts, start=first_id)
        ]
    assert_same_rows(trials.append_facts(spark, data), expected)


def test_does_not_shuffle_stored_tables_when_keys_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    for limit_name in ("MAX_PUSHED_KEYS", "MAX_UNHASHED_KEYS", "MAX_BROADCAST_BYTES"):
        monkeypatch.setattr(keyed, limit_name, 0, raising=False)
    store = Store(spark, tmp_path / "store")
    inbox = tmp_path / "inbox"
    n_stored = 100_000
    columns = (
        "concat(id, '.json') AS file_name",
        "string(id) AS patient_id",
        "'male' AS gender",
        "now() AS ingested_at",
    )
    store.replace(
        dict.fromkeys([LEDGER, PATIENTS], spark.range(n_stored).selectExpr(*columns))
    )
    inbox.mkdir()
    patient_ids = {file_id: file_id * 2 // 3 for file_id in range(0, 2 * n_stored, 500)}
    for file_id, patient_id in patient_ids.items():
        (inbox / f"{file_id}.json").write_bytes(bundle(patient(patient_id)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report, n_shuffled = measure_shuffled_rows(
            spark, lambda: ingest(FolderSource(spark, str(inbox)), store, RUN_TIME)
        )
    expected = [
        (f"{file_id}.json", id_ >= n_stored)
        for file_id, id_ in patient_ids.items()
        if file_id >= n_stored
    ]
    assert_same_rows(
        read_run_log(store, report.run_id).select("file_name", "new_patient"), expected
    )
    assert n_shuffled < n_stored / 4


def test_parses_bundles_in_multiple_tasks_per_core_without_leaking_session_conf(
    spark, tmp_path
):
    n_files = 12 * spark.sparkContext.defaultParallelism
    for i in range(n_files):
        write_tables(
            tmp_path, {DELIVERIES: [(i, f"{i}.json", RUN_TIME, bundle(patient("p")))]}
        )
    validated_df = loader.validate_deliveries(Store(spark, tmp_path).read(DELIVERIES))
    rows_per_task = Counter(
        collect_rows(
            validated_df.filter("status = 'ok'").selectExpr("spark_partition_id()")
        )
    )
    assert rows_per_task.total() == n_files and max(rows_per_task.values()) <= 3
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_ingest_reports_counts_archives_files_and_is_idempotent(
    spark, original, awkward_data
):
    store = original.branch()
    report = ingest(RecordedSource(original), store, RUN_TIME)
    assert astuple(report)[1:] == ingest_run_summary(spark, awkward_data).first()[1:]

    pending = by_hand.get_listed_file_names(
        awkward_data
    ) - by_hand.get_ledger_file_names(awkward_data)
    fetched = [d for d in by_hand.deliveries(awkward_data) if d.file_name in pending]
    archived_df = (
        Archive(spark, f"{store.path}/raw")
        .read()
        .select("run_label", "delivery_id", "content")
    )
    assert_same_rows(
        archived_df,
        [("data_process_20250111_Hs00-00", d.delivery_id, d.content) for d in fetched],
    )
    rejected = [
        (d.delivery_id, status)
        for d, status, _ in by_hand.simulate_load(fetched)
        if status not in ("ok", "skipped")
    ]
    assert_same_rows(
        read_rejected_files(store).select("delivery_id", "status"), rejected
    )

    snapshot = Store(spark, store.path)
    rerun_report = ingest(RecordedSource(original), store, RUN_TIME)
    assert (rerun_report.processed, rerun_report.errors, rerun_report.no_patient) == (
        0,
        report.errors,
        report.no_patient,
    )
    assert_same_rows(union_records(store.read_added(STORED_TABLES, since=snapshot)), [])


def test_daily_runs_report_status_and_insert_counts(spark, data):
    expected = []
    for date, outcomes in by_hand.group_by_key(
        by_hand.simulate_store_load(data), lambda o: o[0].arrived_at.date()
    ).items():
        statuses, inserts = Counter(status for _, status, _ in outcomes), Counter(
            row[0] for row in get_expected_inserts(outcomes)
        )
        status_counts = [
            statuses[status] for status in ("skipped", "ok", "no_patient", "error")
        ]
        expected.append(
            (
                date,
                len(outcomes),
                *status_counts,
                inserts["patients"],
                inserts["conditions"],
                inserts["medications"],
            )
        )
    assert_same_rows(trials.ingest_daily_runs(spark, data), expected)


def test_daily_runs_match_single_run(original, after_one_run):
    store = original.branch()
    load_by_day(original.read(DELIVERIES), store)
    assert snapshot_tables(store) == after_one_run


@pytest.mark.parametrize("table", LOADER_TABLES, ids=lambda table: table.name)
def test_restart_after_crash_matches_uninterrupted_run(
    spark, original, after_one_run, table
):
    path = original.branch().path
    with dying_after(table):
        load_deliveries(original.read(DELIVERIES), Store(spark, path), RUN_TIME)
    load_deliveries(original.read(DELIVERIES), Store(spark, path), RUN_TIME)
    assert snapshot_tables(Store(spark, path)) == after_one_run


def test_rows_and_ids_are_stable_after_shuffle_output_loss(
    spark, original, after_one_run, monkeypatch
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    write_files = Store.write_files

    def drop_shuffle_output_and_write(*args):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        write_files(*args)

    monkeypatch.setattr(Store, "write_files", drop_shuffle_output_and_write)
    store = original.branch()
    load_deliveries(original.read_documents(DELIVERIES), store, RUN_TIME)
    assert snapshot_tables(store) == after_one_run


def test_loads_folder_in_file_name_order(spark, awkward_data, tmp_path):
    latest_by_name = {d.file_name: d for d in by_hand.deliveries(awkward_data)}
    folder = tmp_path / "in box"
    (folder / "subfolder.json").mkdir(parents=True)
    (folder / "subfolder.json" / "deep.json").write_bytes(bundle(patient("deep")))
    for name, delivery in latest_by_name.items():
        (folder / name).write_bytes(delivery.content)

    store = Store(spark, tmp_path / "store")
    report = ingest(FolderSource(spark, str(folder)), store, RUN_TIME)
    outcomes = by_hand.simulate_load(
        latest_by_name[name] for name in sorted(latest_by_name)
    )
    assert_same_rows(
        union_records(store.read_all(STORED_TABLES)), get_expected_inserts(outcomes)
    )
    log_df = read_run_log(store, report.run_id).select(
        "file_name", "status", "new_patient", "n_conditions"
    )
    assert_same_rows(
        log_df,
        [
            (d.file_name, status, is_new, len(d.texts("condition")))
            for d, status, is_new in outcomes
        ],
    )


def test_loads_repaired_file_and_skips_modified_processed_file(spark, tmp_path):
    source = FolderSource(spark, str(tmp_path))
    store = Store(spark, tmp_path / "store")
    (tmp_path / "a.json").write_bytes(bundle(patient("a"), condition("First version")))
    (tmp_path / "b.json").write_bytes(b"{")
    ingest(source, store, RUN_TIME)
    (tmp_path / "a.json").write_bytes(bundle(patient("a"), condition("Second version")))
    (tmp_path / "b.json").write_bytes(bundle(patient("b"), condition("Repaired")))
    ingest(source, store, RUN_TIME)
    assert_same_rows(
        store.read(CONDITIONS).drop("ingested_at"),
        [(1, "a", "First version"), (2, "b", "Repaired")],
    )


def test_file_stays_pending_when_fetch_fails(spark, tmp_path):
    (tmp_path / "there.json").write_bytes(bundle(patient("a")))
    listing_df = spark.createDataFrame(
        [("there.json", "file", RUN_TIME), ("gone.json", "file", RUN_TIME)],
        ["name", "type", "listed_at"],
    )
    store = Store(spark, tmp_path / "store")
    report = ingest(RemoteSource(listing_df, f"file://{tmp_path}"), store, RUN_TIME)
    assert (report.pending, report.fetched, report.processed, report.errors) == (
        2,
        1,
        1,
        0,
    )
    assert_same_rows(store.read(LEDGER), [("there.json", RUN_TIME)])
    assert store.read(LOAD_LOG).count() == 1


def test_creates_missing_tables_and_preserves_existing_ones(spark, awkward_data):
    existing = [
        (table.name, len(read_table(awkward_data, table))) for table in STORED_TABLES
    ]
    created = [
        ("aggregated_conditions", 0),
        ("aggregated_medications", 0),
        ("gender_stats", 0),
    ]
    assert_same_rows(trials.create_tables(spark, awkward_data), existing + created)


def test_watch_loads_new_and_repaired_files_and_retries_failed_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(loader, "LISTING_RETRY_PAUSES_SECONDS", (0,))
    folder = tmp_path / "inbox"
    store = Store(spark, tmp_path / "store")
    with pytest.raises(Exception, match="No such file"):
        loader.watch(FolderSource(spark, str(folder)), store)

    later_files = {
        "b.json": bundle(patient("b"), condition("Gout")),
        "c.json": bundle(patient("a")),
        "d.json": b"{}",
    }
    changes_per_poll = [
        {"a.json": bundle(patient("a")), "b.json": b"{"},
        None,
        later_files,
        {},
    ]

    class ScriptedFolderSource(FolderSource):
        def listing(self):
            if (files := changes_per_poll.pop(0)) is None:
                raise ConnectionError("the source is busy")
            for name, content in files.items():
                (folder / name).write_bytes(content)
            return super().listing()

    folder.mkdir()
    loaded = [
        (1, "a.json", "ok", "a", True, 0, 0),
        (2, "b.json", "ok", "b", True, 1, 0),
    ]
    loaded += [(2, "c.json", "ok", "a", False, 0, 0)]
    rejected = [
        (1, "b.json", "error"),
        (2, "d.json", "no_patient"),
        (3, "d.json", "no_patient"),
    ]
    expected = loaded + [(*row, None, False, 0, 0) for row in rejected]
    assert_same_rows(
        loader.watch(ScriptedFolderSource(spark, str(folder)), store), expected
    )
