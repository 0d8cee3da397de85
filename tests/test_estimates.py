"""Test that each approximate report stays within its documented error bound."""

from collections import Counter

from tests import by_hand
from tests.support import day, add_row_ids, read_table, collect_rows, write_tables
from wardlake.reports import estimates
from wardlake.sources.store import Store
from wardlake.tables import CONDITIONS, FACT_TABLES, MEDICATIONS, PATIENTS


def assert_close_patient_counts(actual, groups):
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for *key, n_rows, estimate in actual:
        rows = groups[tuple(key)]
        exact_count = len({row[1] for row in rows} - {None})
        assert n_rows == len(rows)
        assert abs(estimate - exact_count) <= 0.05 * exact_count


def assert_heavy_hitters_found(spark, data_dir):
    actual = collect_rows(estimates.approx_frequent_texts(spark, data_dir))
    for table in FACT_TABLES:
        counts = Counter(row[2] for row in read_table(data_dir, table))
        total = counts.total()
        heavy_hitters = {
            text: (estimate, n_rows)
            for kind, text, estimate, n_rows in actual
            if kind == table.kind
        }
        assert {
            text for text, count in counts.items() if count >= 0.005 * total
        } <= set(heavy_hitters)
        for text, (estimate, n_rows) in heavy_hitters.items():
            assert n_rows == total
            assert counts[text] >= 0.004 * total
            assert abs(estimate - counts[text]) <= 0.001 * total


def test_cohort_sizes(spark, data):
    groups = {}
    for table in FACT_TABLES:
        rows_by_text = by_hand.group_by_key(read_table(data, table), lambda row: row[2])
        groups |= {(table.kind, text): rows for text, rows in rows_by_text.items()}
    assert_close_patient_counts(
        collect_rows(estimates.approx_cohort_sizes(spark, data)), groups
    )


def test_patients_by_period(spark, data, tmp_path):
    rows = [
        row
        for table in FACT_TABLES
        for row in read_table(data, table)
        if row[1] is not None
    ]
    rows_by_day = by_hand.group_by_key(rows, lambda row: ("day", f"{row[3]:%Y-%m-%d}"))
    rows_by_month = by_hand.group_by_key(rows, lambda row: ("month", f"{row[3]:%Y-%m}"))
    actual = collect_rows(
        estimates.approx_patients_by_period(spark, data, str(tmp_path))
    )
    assert_close_patient_counts(
        actual,
        rows_by_day
        | rows_by_month
        | by_hand.group_by_key(rows, lambda row: ("all", "all")),
    )
    assert Store(spark, tmp_path).read(estimates.DAILY_PATIENTS).count() == len(
        rows_by_day
    )


def test_frequent_texts(spark, data):
    assert_heavy_hitters_found(spark, data)


def test_frequent_texts_when_long_tail_exceeds_sketch_capacity(spark, tmp_path):
    for part in range(3):
        texts = (
            ["Dominante é 薬"] * 200
            + ["Too rare"] * 159
            + [f"nota {part} nº {n}" for n in range(39_641)]
        )
        write_tables(
            tmp_path,
            {
                CONDITIONS: add_row_ids(("p", text, day(0)) for text in texts),
                MEDICATIONS: [],
            },
        )
    assert_heavy_hitters_found(spark, str(tmp_path))


def test_record_sizes(spark, data):
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(estimates.approx_record_sizes(spark, data))
    }
    for table in FACT_TABLES:
        counts = Counter(
            row[1] for row in read_table(data, table) if row[1] is not None
        )
        for gender, patients in by_hand.group_by_key(
            read_table(data, PATIENTS), lambda row: row[1]
        ).items():
            sizes, previous_estimate = sorted(counts[row[0]] for row in patients), 0
            for percentile in estimates.PERCENTILES:
                n, estimate = actual.pop((table.kind, gender, percentile))
                target_rank = n * percentile / 100
                sizes_within_tolerance = [
                    size
                    for rank, size in enumerate(sizes, start=1)
                    if abs(rank - target_rank) <= 0.005 * n + 1
                ]
                assert n == len(sizes)
                assert previous_estimate <= estimate
                assert estimate in sizes_within_tolerance
                previous_estimate = estimate
    assert not actual
