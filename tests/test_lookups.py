"""Tests that key lookups return all matching rows with every strategy, and that small lookups scan few rows."""

from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests import by_hand
from tests.support import (
    RUN_TIME,
    assert_same_rows,
    bundle,
    condition,
    day,
    patient,
    read_table,
    collect_rows,
    get_rows_scanned,
    scanning,
    write_tables,
)
from wardlake.operators import keyed
from wardlake.plans.ingest import ingest
from wardlake.plans.lookups import (
    arrange_by_key,
    to_keys_df,
    lookup_by_keys,
    lookup_records,
)
from wardlake.sources.bundle_sources import FolderSource
from wardlake.sources.layout import ROWS_PER_PAGE
from wardlake.sources.store import Store
from wardlake.tables import CONDITIONS, LEDGER, PATIENTS, STORED_TABLES


def compute_expected_lookups(folder, file_names, patient_ids):
    for table in STORED_TABLES:
        rows = [
            dict(zip(table.columns, row, strict=True))
            for row in read_table(folder, table)
        ]
        rows_by_key = by_hand.group_by_key(
            rows, lambda row, key_col=table.item: row[key_col]
        )
        for key in set(file_names if table == LEDGER else patient_ids) - {None}:
            for row in rows_by_key.get(key, [{}]):
                yield table.name, key, bool(row), row.get("id"), row.get(
                    table.detail
                ), row.get("ingested_at")


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Return a store of 200,000-row tables and an existing patient ID.

    Each table has four files, each of which spans the full key range.
    """
    df = spark.range(0, 200_000, 1, 4).selectExpr(
        "id",
        "md5(string(id)) AS patient_id",
        "concat(md5(string(id)), '.json') AS file_name",
        *(f"'x' AS {table.detail}" for table in STORED_TABLES if table.detail),
        "timestamp_seconds(0) AS ingested_at",
    )
    store = Store(spark, tmp_path_factory.mktemp("large"))
    store.replace(dict.fromkeys(STORED_TABLES, df))
    return store, df.filter("id = 123456").first().patient_id


def test_looks_up_all_delivered_file_names_and_patient_ids(spark, data):
    file_names = [d.file_name for d in by_hand.deliveries(data)]
    patient_ids = [d.patient_id for d in by_hand.get_accepted_deliveries(data)]
    assert_same_rows(
        lookup_records(spark, data),
        compute_expected_lookups(data, file_names, patient_ids),
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"MAX_PUSHED_KEYS": 0}, {"MAX_PUSHED_KEYS": 0, "MAX_BROADCAST_BYTES": 0}],
)
def test_keys_match_exactly_with_pushdown_broadcast_or_shuffle(
    spark, tmp_path, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(keyed, name, value)
    stored_keys = ["", "a", "a", "a ", "A", "é", "e\N{COMBINING ACUTE ACCENT}"]
    stored_keys += ["it's", "\\", "${x}", "😀", "two\nlines", None]
    rows = {
        PATIENTS: [(key, "male", day(0)) for key in stored_keys],
        LEDGER: [(key, day(0)) for key in stored_keys],
    }
    folder = write_tables(tmp_path, {table: [] for table in STORED_TABLES} | rows)
    arrange_by_key(store := Store(spark, folder))
    file_names = [*stored_keys, "%", "_", "missing"]
    patient_ids = ["a", "é", "", "b"]
    assert_same_rows(
        lookup_by_keys(store, file_names, patient_ids),
        compute_expected_lookups(folder, file_names, patient_ids),
    )


def test_single_file_load_scans_few_pages_and_lookup_returns_old_and_new_rows(
    spark, large, tmp_path
):
    store, existing_id = large[0].branch(), large[1]
    (tmp_path / f"{existing_id}.json").write_bytes(bundle(patient("never loaded")))
    (tmp_path / "8new.json").write_bytes(
        bundle(patient(existing_id), condition("Gout"))
    )
    with scanning(spark) as scan_counts:
        assert (
            ingest(FolderSource(spark, str(tmp_path)), store, RUN_TIME).processed == 1
        )
    for table in (LEDGER, PATIENTS):
        assert 0 < get_rows_scanned(scan_counts, table) <= 2 * ROWS_PER_PAGE
    # The max ID comes from the Parquet footers, so each of the four files yields at most one row.
    assert get_rows_scanned(scan_counts, CONDITIONS) <= 4

    with scanning(spark) as scan_counts:
        actual = collect_rows(
            lookup_by_keys(store, "8new.json", existing_id).select(
                "table_name", "found", "id", "detail"
            )
        )
    expected = [("patients", True, None, "x"), ("medications", True, 123456, "x")]
    expected += [("processed_files", True, None, None)]
    assert_same_rows(
        actual,
        [
            *expected,
            ("conditions", True, 123456, "x"),
            ("conditions", True, 200_000, "Gout"),
        ],
    )
    for table in STORED_TABLES:
        assert 0 < get_rows_scanned(scan_counts, table) <= 3 * ROWS_PER_PAGE


def test_highly_compressible_rows_are_sorted_in_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    sort_bytes = 1 << 20
    text_bytes = 1000
    n_rows = 8000
    monkeypatch.setattr("wardlake.sources.layout.SORT_BYTES", sort_bytes, raising=False)
    rows = [
        (n, f"p{n}" if n % 2 else "hot", "x" * text_bytes, day(0))
        for n in range(n_rows)
    ]
    store = Store(spark, write_tables(tmp_path, {CONDITIONS: rows}))
    arrange_by_key(store, [CONDITIONS], file_bytes=sort_bytes)
    rows_per_file = collect_rows(
        store.read(CONDITIONS).groupBy(col("_metadata.file_path")).count()
    )
    assert max(n for _, n in rows_per_file) * text_bytes < 1.5 * sort_bytes
    assert_same_rows(store.read(CONDITIONS), rows)


def test_bloom_filters_skip_all_rows_for_missing_keys(spark, large):
    with scanning(spark) as scan_counts:
        actual = collect_rows(
            lookup_by_keys(large[0], [f"{n:x} absent.json" for n in range(40)]).select(
                "found"
            )
        )
    assert actual == [(False,)] * 40
    assert scan_counts and get_rows_scanned(scan_counts, LEDGER) == 0


def test_keys_with_common_prefix_scan_only_matching_ledger_range(spark, large):
    store = large[0].branch([LEDGER])
    n_names = 3 * keyed.MAX_PUSHED_KEYS
    batch_df = spark.range(n_names).selectExpr(
        "concat('2025-01-11_é%', id) AS file_name", "now() AS ingested_at", "id"
    )
    store.append(LEDGER, batch_df.filter("id % 2 = 0"))
    with scanning(spark) as scan_counts:
        matches = collect_rows(
            keyed.filter_by_batch_keys(
                store.read(LEDGER), batch_df, "file_name"
            ).select("file_name")
        )
    assert_same_rows(matches, [(f"2025-01-11_é%{n}",) for n in range(0, n_names, 2)])
    # Each of the four large files has one page whose min/max range covers these file names.
    assert 0 < get_rows_scanned(scan_counts, LEDGER) <= len(matches) + 4 * ROWS_PER_PAGE


def test_keys_with_multiple_prefixes_and_outliers_skip_most_ledger_pages(spark, large):
    store = large[0].branch([LEDGER])
    n_names = 3 * keyed.MAX_PUSHED_KEYS
    name_expr = "concat(elt(int(id % 3) + 1, '2024-12-31_', '2025-01-01_', 'lab\\'s ${x}%'), md5(string(id))) AS file_name"
    batch_df = spark.range(n_names).selectExpr(name_expr, "now() AS ingested_at", "id")
    store.append(LEDGER, batch_df.filter("id % 2 = 0"))
    retried_df = to_keys_df(
        spark, [f"{large[1]}.json", "never loaded.json", "z"], "file_name"
    )
    with scanning(spark) as scan_counts:
        matches = keyed.filter_by_batch_keys(
            store.read(LEDGER), keyed.union_all([batch_df, retried_df]), "file_name"
        )
        matches = collect_rows(matches.select("file_name"))
    assert_same_rows(
        matches,
        [
            *collect_rows(batch_df.filter("id % 2 = 0").select("file_name")),
            (f"{large[1]}.json",),
        ],
    )
    # Allow two pages in each of the four large files: one for the date prefixes, one for the previously loaded name.
    assert 0 < get_rows_scanned(scan_counts, LEDGER) <= len(matches) + 8 * ROWS_PER_PAGE


@pytest.mark.parametrize(
    ("max_words", "most_others"), [(keyed.MAX_BROADCAST_WORDS, 3000), (100, 100_000)]
)
def test_key_filter_has_no_false_negatives_even_when_saturated(
    large, monkeypatch, max_words, most_others
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_WORDS", max_words)
    edge_cases_df = large[0].spark.sql(
        "SELECT -2L AS id, explode(array('', 'é', string(X'FF'), NULL)) AS patient_id"
    )
    stored_df = (
        large[0].read(CONDITIONS).select("id", "patient_id").union(edge_cases_df)
    )
    candidates_df = keyed.possible_matches(
        stored_df, stored_df.filter("id % 2 = 0"), "patient_id"
    )
    n_matches, n_false_positives = candidates_df.selectExpr(
        "count_if(id % 2 = 0)", "count_if(id % 2 = 1)"
    ).first()
    assert n_matches == 100_003 and n_false_positives <= most_others


def test_hashed_key_filter_with_common_prefix_skips_other_ledger_pages(spark, large):
    store = large[0].branch([LEDGER])
    n_names = keyed.MAX_UNHASHED_KEYS + 1
    batch_df = spark.range(n_names).selectExpr(
        "concat('2025-01-11_', id) AS file_name", "now() AS ingested_at", "id"
    )
    store.append(LEDGER, batch_df.filter("id % 100 = 0"))
    with scanning(spark) as scan_counts:
        matches = collect_rows(
            keyed.possible_matches(store.read(LEDGER), batch_df, "file_name").select(
                "file_name"
            )
        )
    assert_same_rows(matches, [(f"2025-01-11_{n}",) for n in range(0, n_names, 100)])
    assert 0 < get_rows_scanned(scan_counts, LEDGER) <= len(matches) + 4 * ROWS_PER_PAGE


def test_clustering_range_partitions_files_and_splits_hot_key(spark, large):
    store = large[0].branch([CONDITIONS])
    store.append(
        CONDITIONS,
        store.read(CONDITIONS).selectExpr("* EXCEPT (patient_id)", "'8' AS patient_id"),
    )
    arrange_by_key(store, file_bytes=1 << 20)
    grouped_by_file = (
        store.read(CONDITIONS)
        .select("_metadata.file_path", "patient_id")
        .groupBy("file_path")
    )
    key_ranges = sorted(
        collect_rows(
            grouped_by_file.agg(F.min("patient_id"), F.max("patient_id")).drop(
                "file_path"
            )
        )
    )
    assert all(previous[1] <= current[0] for previous, current in pairwise(key_ranges))
    assert key_ranges.count(("8", "8")) > 1
    assert store.count(CONDITIONS) == 400_000


def test_next_id_uses_footer_statistics_and_falls_back_to_scan(spark, tmp_path):
    for name, has_statistics in (("sound footer", True), ("silent footer", False)):
        (tmp_path / name).mkdir()
        file = tmp_path / name / "conditions.parquet"
        pq.write_table(
            pa.table({"id": range(1000)}), file, write_statistics=has_statistics
        )
        if has_statistics:
            # Deliberately corrupt the row data so that the ID can only come from the footer.
            file.write_bytes(b"PAR1" + bytes(100) + file.read_bytes()[104:])
        assert Store(spark, tmp_path / name).next_id(CONDITIONS) == 1000
    assert SparkSession.active() is spark
