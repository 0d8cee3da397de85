"""Test that downloading and archiving preserve file contents and tolerate missing files."""

import hashlib
import io
import tracemalloc
import urllib.error

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests import by_hand
from tests.support import assert_same_rows, day, write_tables
from wardlake.plans.arrival import download_pending, land_raw_files
from wardlake.sources import fetch
from wardlake.sources.folders import Folder
from wardlake.sources.store import Store
from wardlake.tables import DELIVERIES, LEDGER, LISTING


def get_size_and_sha256(content):
    return len(content), hashlib.sha256(content).hexdigest()


def test_downloads_pending_files(spark, awkward_data, tmp_path):
    source_dir = tmp_path / "host"
    (source_dir / "never delivered.json").mkdir(parents=True)
    (tmp_path / "outside.json").write_bytes(b"{}")
    source_files = {d.file_name: d.content for d in by_hand.deliveries(awkward_data)}
    for name, content in source_files.items():
        (source_dir / name).write_bytes(content)

    store = Store(spark, awkward_data)
    actual_df = download_pending(
        store.read(LISTING),
        store.read(LEDGER),
        str(source_dir),
        Store(spark, tmp_path / "saved"),
    )
    pending = by_hand.get_listed_file_names(
        awkward_data
    ) - by_hand.get_ledger_file_names(awkward_data)
    fetched = [
        (name, True, *get_size_and_sha256(source_files[name]))
        for name in pending & source_files.keys()
    ]
    assert_same_rows(
        actual_df,
        fetched + [(name, False, None, None) for name in pending - source_files.keys()],
    )


@pytest.fixture
def web(monkeypatch):
    """Mock an HTTP server that returns the status codes in ``script`` and records requested URLs in ``asked``."""

    class FakeHttpServer:
        def __init__(self):
            self.script, self.asked = [], []

        def urlopen(self, url, timeout):
            self.asked.append(url)
            if (status := self.script.pop(0)) != 200:
                raise urllib.error.HTTPError(url, status, "refused", None, None)
            return io.BytesIO(b"{}")

    server = FakeHttpServer()
    monkeypatch.setattr("urllib.request.urlopen", server.urlopen)
    monkeypatch.setattr(fetch, "HTTP_RETRY_PAUSES_SECONDS", (0, 0))
    return server


def test_download_url_encodes_file_name_and_retries_transient_errors(web):
    web.script = [503, 429, 200]
    assert fetch.download("https://files.invalid/data/", "José 1%+#.json") == b"{}"
    assert web.asked == ["https://files.invalid/data/Jos%C3%A9%201%25%2B%23.json"] * 3


def test_fetch_includes_subfolder_in_url_and_preserves_file_name(web):
    web.script = [200, 200]
    request_batch = pa.record_batch(
        {"file_name": ["a 1.json", "b.json"], "subfolder": ["2025/é", None]}
    )
    [fetched_batch] = fetch._fetch_batches("https://files.invalid/", [request_batch])
    assert web.asked == [
        "https://files.invalid/2025/%C3%A9/a%201.json",
        "https://files.invalid/b.json",
    ]
    assert fetched_batch["file_name"] == request_batch["file_name"]


def test_download_does_not_retry_missing_file(web):
    web.script = [404, 200]
    with pytest.raises(urllib.error.HTTPError):
        fetch.download("https://files.invalid/data", "a.json")


def test_land_raw_files_is_idempotent(spark, data, tmp_path):
    daily_groups = by_hand.group_by_key(
        by_hand.deliveries(data), lambda d: d.arrived_at.date()
    ).values()
    expected = [
        (
            d.delivery_id,
            d.file_name,
            f"data_process_{group[0].arrived_at:%Y%m%d_Hs%H-%M}",
            *get_size_and_sha256(d.content),
        )
        for group in daily_groups
        for d in group
    ]
    for _ in range(2):
        assert_same_rows(land_raw_files(spark, data, str(tmp_path)), expected)
    assert len(list(tmp_path.glob("run_label=*"))) == len(daily_groups)


def test_late_delivery_reuses_existing_run_label_for_same_day(spark, tmp_path):
    for delivery_id, hour in enumerate((9, 7)):
        data_dir = write_tables(
            tmp_path, {DELIVERIES: [(delivery_id, "a.json", day(0, hours=hour), b"{}")]}
        )
        landed_df = land_raw_files(spark, data_dir, str(tmp_path / "archive"))
    assert_same_rows(
        landed_df.select("run_label"), [("data_process_20240101_Hs09-00",)] * 2
    )


def test_folder_listing_uses_bounded_memory(tmp_path, monkeypatch):
    monkeypatch.setattr(fetch, "FILES_PER_TASK", 10)
    for i in range(5000):
        (tmp_path / f"{i}.json").touch()
    next(fetch._list_entries(f"file:{tmp_path}", [None]))
    tracemalloc.start()
    n_listed = sum(map(len, fetch._list_entries(f"file:{tmp_path}", [None])))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_listed == 5000
    assert peak_bytes < 100_000


def test_fetch_uses_bounded_memory(tmp_path):
    names = [f"{i}.json" for i in range(400)]
    size = 100_000
    for name in names:
        (tmp_path / name).write_bytes(b" " * size)
    request_batch = pa.record_batch({"file_name": names})
    tracemalloc.start()
    fetched_batches = fetch._fetch_batches(f"file:{tmp_path}", [request_batch])
    sizes = [
        content.as_buffer().size
        for batch in fetched_batches
        for content in batch["content"]
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes == [size] * len(names)
    assert peak_bytes < 8 << 20


def test_remote_folder_listing_is_paginated(spark, tmp_path, monkeypatch):
    # Simulate a remote file system with a ViewFS mount table, which only the Hadoop client can read.
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./inbox", tmp_path.as_uri()
    )
    (tmp_path / "empty").mkdir()
    for i in range(25):
        (tmp_path / f"_é {i}%.json").write_bytes(b" " * i)
    n_listed = [0]
    page_sizes = []
    original_entries = Folder.entries
    original_parquet = DataFrameWriter.parquet

    def spy_entries(folder):
        for entry in original_entries(folder):
            n_listed[0] += 1
            yield entry

    def spy_parquet(writer, path):
        page_sizes.append(n_listed[0] - sum(page_sizes))
        original_parquet(writer, path)

    monkeypatch.setattr(fetch, "FILES_PER_TASK", 10)
    monkeypatch.setattr(Folder, "entries", spy_entries)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    listing_df = fetch.list_folder(spark, "viewfs://remote/inbox").drop("listed_at")
    assert_same_rows(
        listing_df.filter("type = 'file'"),
        [(f"_é {n}%.json", "file", n) for n in range(25)],
    )
    assert page_sizes == [10, 10, 6]
    assert_same_rows(fetch.list_folder(spark, "viewfs://remote/inbox/empty"), [])
