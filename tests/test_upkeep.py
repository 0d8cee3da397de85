"""Sharding, deduplication of replayed loads and compaction cause no data loss."""

from collections import Counter

from tests import by_hand
from tests.support import assert_same_rows, read_table, collect_rows
from wardlake.plans.upkeep import (
    N_SHARDS,
    compact,
    read_shards,
    replayed_loads,
    shard_by_patient,
)
from wardlake.sources.store import Store
from wardlake.tables import CLINICAL_TABLES, CONDITIONS, FACT_TABLES


def test_each_patient_is_assigned_to_one_shard(spark, data, tmp_path):
    actual = collect_rows(shard_by_patient(spark, data, str(tmp_path)))
    table_counts = [
        Counter(row[-3] for row in read_table(data, table)) for table in CLINICAL_TABLES
    ]
    expected = [
        (patient, *(counts[patient] for counts in table_counts))
        for patient in set().union(*table_counts)
    ]
    assert_same_rows([(row[0], *row[2:]) for row in actual], expected)

    shards = {row[0]: row[1] for row in actual}
    assert set(shards.values()) <= set(range(N_SHARDS))
    if len(shards) >= 100 * N_SHARDS:
        assert max(Counter(shards.values()).values()) <= 2 * len(shards) / N_SHARDS
    for table, df in read_shards(spark, str(tmp_path), 3).items():
        assert_same_rows(
            df.drop("shard"),
            [row for row in read_table(data, table) if shards[row[-3]] == 3],
        )


def test_replayed_loads_are_reported_and_excluded_from_output(spark, data, tmp_path):
    actual_df = replayed_loads(spark, data, str(tmp_path))
    expected_replays = []
    for table in FACT_TABLES:
        rows = sorted(read_table(data, table), key=lambda row: row[3])
        first_load_times = {}
        expected_rows = []
        for (patient_id, load_time), load_rows in by_hand.group_by_key(
            rows, lambda row: (row[1], row[3])
        ).items():
            first_load_time = first_load_times.setdefault(
                (patient_id, *sorted(row[2] for row in load_rows)), load_time
            )
            if patient_id is None or first_load_time == load_time:
                expected_rows += load_rows
            else:
                expected_replays.append(
                    (table.kind, patient_id, load_time, first_load_time, len(load_rows))
                )
        assert_same_rows(Store(spark, tmp_path).read(table), expected_rows)
    assert_same_rows(actual_df, expected_replays)


def test_compaction_preserves_rows_and_reduces_file_count(spark, awkward_data):
    store = Store(spark, awkward_data).branch()
    store.append(CONDITIONS, store.read(CONDITIONS).repartition(5))
    compact(store)
    assert_same_rows(store.read(CONDITIONS), 2 * read_table(awkward_data, CONDITIONS))
    assert len(store.read(CONDITIONS).inputFiles()) == 1


def test_compaction_to_target_size_reports_file_counts_and_is_repeatable(
    spark, sample_data
):
    folder = str(sample_data / "sf0.01")
    store = Store(spark, folder).branch()
    store.replace({CONDITIONS: store.read(CONDITIONS).repartition(20)})
    first, second = (
        compact(store, 200_000).filter("table_name = 'conditions'").first()
        for _ in range(2)
    )
    assert (
        20
        == first.files_before
        > first.files_after
        == second.files_before
        >= second.files_after
        > 1
    )
    assert_same_rows(store.read(CONDITIONS), read_table(folder, CONDITIONS))
    assert store.next_id(CONDITIONS) == max(read_table(folder, CONDITIONS))[0] + 1
