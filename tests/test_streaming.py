"""Streaming results are independent of row order, micro-batch boundaries and restarts."""

import os
import random
import shutil

import pyarrow.parquet as pq
import pytest

from tests import awkward, by_hand
from tests.support import (
    RUN_TIME,
    assert_matches_sql,
    assert_same_rows,
    bundle,
    day,
    dying_after,
    add_row_ids,
    patient,
    collect_rows,
    get_rows_scanned,
    scanning,
    read_reference_sql,
    write_tables,
)
from wardlake.plans.ingest import load_deliveries, read_rejected_files
from wardlake.plans.upkeep import compact
from wardlake.reports.dashboard import count_by_text, dashboard_dataset
from wardlake.sources.layout import ROWS_PER_PAGE
from wardlake.sources.store import Store
from wardlake.streaming import monitoring, results, summaries
from wardlake.streaming.ingest import stream_ingest
from wardlake.streaming.runner import TriggerConfig, Stream
from wardlake.streaming.waiting import OPEN_HOLDS, HELD_DELIVERIES
from wardlake.tables import (
    CONDITIONS,
    DELIVERIES,
    FACT_TABLES,
    LEDGER,
    LISTING,
    MEDICATIONS,
    PATIENTS,
)

RESULT_TABLES = {
    summaries.stream_dashboard: summaries.DASHBOARD_FIGURES,
    summaries.stream_summary_upsert: summaries.FACT_COUNTS,
    summaries.stream_cohort_genders: summaries.COHORT_GENDERS,
    monitoring.stream_pending_files: monitoring.DOWNLOAD_QUEUE,
    monitoring.stream_fetch_delay: monitoring.FETCH_DELAYS,
    monitoring.stream_ingest_health: monitoring.INGEST_HEALTH,
}


def hour_of_arrival(delivery):
    return delivery.arrived_at.replace(minute=0, second=0, microsecond=0)


def assert_final_result(job, result, folder):
    if job is not monitoring.stream_ingest_health:
        assert_matches_sql(
            result,
            read_reference_sql(
                dashboard_dataset if job is summaries.stream_dashboard else job
            ),
            folder,
        )
        return
    expected = []
    for hour, deliveries in by_hand.group_by_key(
        by_hand.deliveries(folder), hour_of_arrival
    ).items():
        counts = [
            sum(d.status == status for d in deliveries)
            for status in ("ok", "no_patient", "error")
        ]
        n_bytes = sum(len(d.content) for d in deliveries)
        expected.append(
            (hour, len(deliveries), n_bytes, *counts, sum(counts[1:]) / len(deliveries))
        )
    assert_same_rows(result, expected)


def get_expected_loaded_files(folder):
    return [
        (
            d.file_name,
            d.delivery_id,
            d.patient_id,
            is_new,
            len(d.texts("condition")),
            len(d.texts("medication")),
        )
        for d, status, is_new in by_hand.simulate_store_load(folder)
        if status == "ok"
    ]


def crash_after_commit(monkeypatch):
    """Make jobs fail between the store commit and Spark's commit, so that the micro-batch is replayed."""
    original_commit = Store._commit

    def commit_then_fail(store, staged):
        original_commit(store, staged)
        raise RuntimeError("the job died")

    monkeypatch.setattr(Store, "_commit", commit_then_fail)


@pytest.mark.parametrize(
    "job", [summaries.stream_dashboard, monitoring.stream_ingest_health]
)
def test_single_batch_matches_reference(spark, data, job):
    assert_final_result(job, job(spark, data), data)


@pytest.mark.parametrize("job", RESULT_TABLES)
def test_shuffled_batches_match_reference_after_two_crashes(
    spark, awkward_data, job, tmp_path, monkeypatch
):
    source = write_tables(tmp_path / "feed", {LEDGER: awkward.TABLES[LEDGER]})
    output = str(tmp_path / "output")
    tables = {
        table: awkward.TABLES[table]
        for table in (PATIENTS, CONDITIONS, MEDICATIONS, LISTING, DELIVERIES)
    }
    shuffled = {
        table: random.Random(5).sample(rows, len(rows))
        for table, rows in tables.items()
    }

    def write_batch(index):
        write_tables(
            source, {table: rows[index::4] for table, rows in shuffled.items()}
        )

    write_batch(0)
    with dying_after(RESULT_TABLES[job]):
        job(spark, source, output)
    job(spark, source, output)
    write_batch(1)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="the job died"):
        crash_after_commit(patch)
        job(spark, source, output)
    write_batch(2)
    write_batch(3)
    assert_final_result(
        job, job(spark, source, output, TriggerConfig(max_files=1)), awkward_data
    )


def test_ingest_single_batch(spark, data):
    assert_same_rows(stream_ingest(spark, data), get_expected_loaded_files(data))


def test_ingest_multiple_batches_recovers_from_two_crashes(
    spark, awkward_data, tmp_path, monkeypatch
):
    source = str(tmp_path)
    output = Store(spark, awkward_data).branch().path
    rows = sorted(awkward.TABLES[DELIVERIES], key=lambda row: (row[2], row[1], row[0]))
    write_tables(source, {DELIVERIES: rows[:20]})
    with dying_after(CONDITIONS):
        stream_ingest(spark, source, output)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="the job died"):
        crash_after_commit(patch)
        stream_ingest(spark, source, output)
    for batch in (rows[20:45], rows[45:]):
        write_tables(source, {DELIVERIES: batch})
        result = stream_ingest(spark, source, output)

    assert_same_rows(result, get_expected_loaded_files(awkward_data))
    outcomes = by_hand.simulate_store_load(awkward_data)
    rejected = [
        (d.delivery_id, status)
        for d, status, _ in outcomes
        if status in ("error", "no_patient")
    ]
    assert_same_rows(
        read_rejected_files(Store(spark, output)).select("delivery_id", "status"),
        rejected,
    )


def test_dashboard_stays_consistent_after_failed_load_and_compaction(
    spark, awkward_data, tmp_path
):
    deliveries = Store(spark, awkward_data).read(DELIVERIES)
    store = Store(spark, tmp_path / "store")
    output = str(tmp_path / "figures")
    empty_dashboard = [
        ("gender", 1, "male", None),
        ("gender", 2, "female", None),
        ("gender", 3, "other", None),
    ]
    assert_same_rows(
        summaries.stream_dashboard(spark, store.path, output), empty_dashboard
    )
    load_deliveries(deliveries.filter("delivery_id < 5"), store, RUN_TIME)
    summaries.stream_dashboard(spark, store.path, output)
    with dying_after(LEDGER):
        load_deliveries(deliveries, store, RUN_TIME)
    load_deliveries(deliveries, store, RUN_TIME)
    compact(store)
    dashboard_df = summaries.stream_dashboard(spark, store.path, output)
    assert_same_rows(dashboard_df, collect_rows(dashboard_dataset(spark, store.path)))


def test_out_of_order_deliveries_keep_earliest_across_batches_and_restarts(
    spark, tmp_path, monkeypatch
):
    batches = [
        [
            (1, "a.json", day(5), bundle(patient("a"))),
            (2, "c.json", day(4), bundle(patient("shared"))),
        ],
        [
            (3, "first.json", day(0), bundle(patient("first"))),
            (4, "b.json", day(4), bundle(patient("shared"))),
        ],
        [(5, "a.json", day(2), bundle(patient("early")))],
    ]
    for batch in batches:
        source = write_tables(tmp_path / "a feed, 100%", {DELIVERIES: batch})
    earliest = [("first.json", 3, "first", True), ("a.json", 5, "early", True)]
    earliest += [("b.json", 4, "shared", True), ("c.json", 2, "shared", False)]
    expected = [(*row, 0, 0) for row in earliest]
    output = str(tmp_path / "store")
    assert_same_rows(stream_ingest(spark, source), expected)

    with dying_after(LEDGER):
        stream_ingest(spark, source, output, TriggerConfig(max_files=1))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="the job died"):
        crash_after_commit(patch)
        stream_ingest(spark, source, output)
    assert_same_rows(
        stream_ingest(spark, source, output, TriggerConfig(max_files=1)), expected
    )


def test_new_stream_reads_replaced_branched_and_compacted_tables_exactly_once(
    spark, awkward_data, tmp_path
):
    def assert_counts_match(store, output=None):
        counts_df = summaries.stream_summary_upsert(spark, store.path, output).select(
            "kind", "fact_text", "count"
        )
        assert_same_rows(counts_df, collect_rows(count_by_text(spark, store.path)))

    facts = Store(spark, awkward_data).read_all(FACT_TABLES)
    replaced_store = Store(spark, tmp_path / "replaced")
    replaced_store.replace(facts)
    replaced_store.append(CONDITIONS, facts[CONDITIONS])
    assert_counts_match(replaced_store, str(tmp_path / "running"))

    branch = replaced_store.branch()
    branch.append(MEDICATIONS, facts[MEDICATIONS])
    assert_counts_match(branch)

    compact(replaced_store)
    replaced_store.append(MEDICATIONS, facts[MEDICATIONS])
    assert_counts_match(replaced_store, str(tmp_path / "running"))

    def ignore_obsolete(folder, names):
        return [name for name in names if f"file:{folder}/{name}" in obsolete_folders]

    obsolete_folders = replaced_store.obsolete_folders()
    assert obsolete_folders
    assert_counts_match(
        Store(
            spark,
            shutil.copytree(
                tmp_path / "replaced", tmp_path / "tidied", ignore=ignore_obsolete
            ),
        )
    )


@pytest.mark.parametrize(
    "job", [summaries.stream_summary_upsert, summaries.stream_cohort_genders]
)
def test_micro_batch_writes_only_changed_keys_until_compaction(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(results, "FOLD_EVERY", 3)
    table = RESULT_TABLES[job]
    output = str(tmp_path / "output")
    rows = {
        CONDITIONS: add_row_ids(("p", f"Text {n}", day(0)) for n in range(50)),
        MEDICATIONS: [],
    }
    source = write_tables(
        tmp_path / "feed",
        {**rows, PATIENTS: [(patient_id, "male", day(0)) for patient_id in "pqr"]},
    )
    job(spark, source, output)
    for patient_id, n_written in (("q", 1), ("r", 50)):
        before = Store(spark, output)
        write_tables(source, {CONDITIONS: [(0, patient_id, "Text 7", day(1))]})
        assert_final_result(job, job(spark, source, output), source)
        assert (
            Store(spark, output).read_added([table], since=before)[table].count()
            == n_written
        )


def write_backlog(source, days_per_file, first_age=0):
    """Write one file per tuple of days, with modification times that make a stream read them in that order."""
    for offset, days in enumerate(days_per_file, start=first_age):
        write_tables(
            source,
            {
                DELIVERIES: [
                    (n, f"{n}.json", day(n), bundle(patient("same"))) for n in days
                ]
            },
        )
        os.utime(
            latest_file := max(source.rglob("*/*.parquet"), key=os.path.getmtime),
            (10**9 + offset, 10**9 + offset),
        )
    return latest_file


def test_file_deleted_after_listing_does_not_block_deliveries(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "feed"
    original_present = Stream.present
    late_files = []
    write_backlog(source, [(5,)])

    def add_files_then_list(stream, table):
        if not late_files:
            late_files.extend(
                write_backlog(source, [(n,)], first_age=n) for n in (1, 3)
            )
        return original_present(stream, table)

    def run_then_delete_file(stream, *args, run=Stream.run):
        n_batches = run(stream, *args)
        late_files[0].unlink(missing_ok=True)
        return n_batches

    monkeypatch.setattr(Stream, "present", add_files_then_list)
    monkeypatch.setattr(Stream, "run", run_then_delete_file)
    loaded_df = stream_ingest(spark, str(source), str(tmp_path / "store"))
    assert_same_rows(
        loaded_df,
        [("3.json", 3, "same", True, 0, 0), ("5.json", 5, "same", False, 0, 0)],
    )


def test_backlog_is_listed_buffered_and_scanned_for_keys_only_once(
    spark, tmp_path, monkeypatch
):
    # The stream reads the oldest file first. Each file advances the watermark partway through the buffered deliveries.
    write_backlog(source := tmp_path / "feed", [(9, 5, 3, 0), (1, 8), (4, 7), (6,)])
    listings, original_present = [], Stream.present
    monkeypatch.setattr(
        Stream,
        "present",
        lambda stream, table: listings.append(table) or original_present(stream, table),
    )
    with scanning(spark) as scan_metrics:
        loaded_df = stream_ingest(
            spark, str(source), str(tmp_path / "store"), TriggerConfig(max_files=1)
        )
    assert_same_rows(
        loaded_df,
        [(f"{n}.json", n, "same", n == 0, 0, 0) for n in (0, 1, 3, 4, 5, 6, 7, 8, 9)],
    )

    buffered = pq.read_table(
        list(tmp_path.glob(f"store/batches/*/{HELD_DELIVERIES.name}.*/*.parquet"))
    )
    assert sorted(buffered["delivery_id"].to_pylist()) == [3, 5, 7, 8, 9]
    # Each file is read by its own micro-batch. A queued file is also scanned for its keys beforehand.
    assert get_rows_scanned(scan_metrics, DELIVERIES) <= 2 * 9 + 5
    assert listings == [DELIVERIES]
    store = Store(spark, tmp_path / "store")
    assert not store.has_rows(OPEN_HOLDS) and not store.has_rows(HELD_DELIVERIES)


@pytest.mark.parametrize(
    ("job", "history"),
    [
        (monitoring.stream_pending_files, monitoring.DOWNLOAD_QUEUE),
        (monitoring.stream_fetch_delay, monitoring.FILE_EVENTS),
        (summaries.stream_cohort_genders, summaries.COHORT_STATEMENTS),
    ],
)
def test_single_key_micro_batch_prunes_history_scan_and_stays_correct_after_compaction(
    spark, tmp_path, monkeypatch, job, history
):
    def write_batch(names):
        rows = {
            LISTING: [(name, "file", 1, None, day(0)) for name in names],
            DELIVERIES: [],
            LEDGER: [],
        }
        rows |= {
            PATIENTS: [(name, "male", day(0)) for name in names],
            CONDITIONS: [(1, names[0], "Gout", day(0))],
        }
        return write_tables(tmp_path / "feed", rows)

    output = str(tmp_path / "output")
    job(spark, write_batch([f"{n}.json" for n in range(100_000)]), output)
    with scanning(spark) as scan_metrics:
        job(spark, write_batch(["777.json"]), output)
    assert 0 < get_rows_scanned(scan_metrics, history) <= 2 * ROWS_PER_PAGE

    monkeypatch.setattr(results, "FOLD_EVERY", 2)
    source = write_batch(["new.json", "5.json"])
    assert_final_result(job, job(spark, source, output), source)
    assert len(Store(spark, output).locations(history)) == 2
