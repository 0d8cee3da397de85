"""A folder of Parquet tables with atomic batch commits.

::

    <table>.parquet                  the table's initial rows, if any
    batches/<number>/<table>.added   rows appended by a batch
    batches/<number>/<table>.whole   a full table version that supersedes all earlier ones
    batches/<number>/<table>.link    a full table version, as a list of another store's folders
    batches/<number>/<label>.mark    an idempotency marker that identifies completed work
    batches/<number>/earlier         a checkpoint of the active entries, written every 100 batches
    staging/<random>/                an uncommitted batch, in progress or left by a failed job

A job writes its tables under ``staging/`` and commits by renaming that folder into ``batches/``. Readers ignore
``staging/``, so a job interrupted before the commit leaves no visible changes and can safely be rerun.
Like Spark's streaming checkpoints, this requires an atomic rename and a single writer at a time.
"""

import re
import threading
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlake.session import run_concurrently, new_work_folder
from wardlake.sources.folders import Folder, escape_glob
from wardlake.sources.layout import get_max_id, create_sorted_writer
from wardlake.tables import STORED_TABLES, FactTable, KeyedTable, Table

# Checkpoint interval: opening a store lists at most this many batches, regardless of history length.
BATCHES_PER_SUMMARY = 100


class Store:
    """A view of the tables under ``path`` as of when it was opened, plus this instance's own later commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._entries = self._recent_entries()
        self._commit_lock = threading.Lock()

    @classmethod
    def at_or_new(cls, spark: SparkSession, path: str | None, purpose: str) -> "Store":
        """Open the store at ``path``, or create an empty one in the shared folder if no path is given."""
        return cls(spark, path or new_work_folder(spark, purpose))

    @property
    def path(self) -> str:
        return self.folder.url

    @property
    def last_batch(self) -> int:
        return int(self._entries[-1].split("/")[1]) if self._entries else 0

    def exists(self, table: Table) -> bool:
        return bool(self.locations(table))

    def has_rows(self, table: Table) -> bool:
        rows = scan(self.spark, table, self.locations(table))
        return bool(rows.inputFiles()) and not rows.isEmpty()

    def count(self, table: Table) -> int:
        return self.read(table).count()

    def next_id(self, table: FactTable) -> int:
        """Return the maximum id plus one. Ids increase with each append, so the latest non-empty files hold the max."""
        locations = self.locations(table)
        n_latest = 0
        max_id = None
        while max_id is None and n_latest < len(locations):
            n_latest = 4 * n_latest + 1
            max_id = get_max_id(self.spark, locations[:n_latest])
        return (max_id or 0) + 1

    def has_mark(self, label: str) -> bool:
        """Check whether this marker was committed. In a ``<name>-<number>`` series, query only the latest marker."""
        return any(entry.endswith(f"/{label}.mark") for entry in self._entries)

    def locations(self, table: Table) -> list[str]:
        """Return the files and folders that hold a table's current rows."""
        paths = []
        for entry in reversed(self._entries):
            name, entry_type = _parse_entry_name(entry)
            if name != table.name:
                continue
            if entry_type == "link":
                return paths + self.folder.read_text(entry).splitlines()
            paths.append(f"{self.path}/{entry}")
            if entry_type == "whole":
                return paths
        initial_name = f"{table.name}.parquet"
        return (
            paths + [f"{self.path}/{initial_name}"]
            if self.folder.exists(initial_name)
            else paths
        )

    def obsolete_folders(self) -> list[str]:
        """List superseded table versions and uncommitted batches, safe to delete once no job or stream uses them."""
        history = self.folder.find("batches/*/*.{added,whole,link}")
        obsolete = {*history, *self.folder.find("staging/*")}.difference(
            _filter_active_entries(history)
        )
        return sorted(f"{self.path}/{entry}" for entry in obsolete)

    def read(self, table: Table) -> DataFrame:
        locations = self.locations(table)
        if not locations:
            raise FileNotFoundError(f"The store {self.path} has no table {table.name}.")
        return scan(self.spark, table, locations)

    def read_all[T: Table](self, tables: Iterable[T]) -> dict[T, DataFrame]:
        return {table: self.read(table) for table in tables}

    def read_added[T: Table](
        self, tables: Iterable[T], since: "Store"
    ) -> dict[T, DataFrame]:
        """Read the rows appended after ``since``, which is an earlier view of this store or the store it links to."""
        return {
            table: scan(
                self.spark,
                table,
                sorted(set(self.locations(table)) - set(since.locations(table))),
            )
            for table in tables
        }

    def read_documents(self, table: KeyedTable) -> DataFrame:
        """Read a table with one file per row, repartitioning if needed for parallel parsing."""
        return repartition_if_needed(self.read(table), table.key)

    def patterns_from_now(self, table: Table) -> list[str]:
        """Return glob patterns, one per store, that match a table's current data and all future appends."""
        names_by_root = defaultdict(
            set,
            {
                self.path: {
                    f"{batch_glob}/{table.name}.added"
                    for batch_glob in _batch_globs_after(self.last_batch)
                }
            },
        )
        if not any(
            entry.endswith((f"/{table.name}.whole", f"/{table.name}.link"))
            for entry in self._entries
        ):
            names_by_root[self.path].add(f"{table.name}.parquet")
        for location in self.locations(table):
            root, name = re.fullmatch(
                r"(.*?)/((?:batches/\d{10}/)?[^/]+)", location
            ).groups()
            names_by_root[root].add(name)
        return [
            f"{escape_glob(root)}/{{{','.join(sorted(names))}}}"
            for root, names in names_by_root.items()
        ]

    @contextmanager
    def batch(self, marker: str | None = None) -> Iterator["Batch"]:
        """Stage writes and commit them atomically when the block exits without an error."""
        batch = Batch(self, f"staging/{uuid.uuid4().hex}")
        yield batch
        if marker:
            self.folder.make_folder(f"{batch.name}/{marker}.mark")
        if self.folder.exists(batch.name):
            self._commit(batch.name)

    def create_tables(self, tables: Iterable[Table]) -> None:
        """Create any missing tables as empty tables."""
        with self.batch() as batch:
            for table in tables:
                if not self.exists(table):
                    self.folder.make_folder(f"{batch.name}/{table.name}.added")

    def link(self, source: "Store", tables: Iterable[Table]) -> None:
        """Shallow-clone another store's tables, referencing their current files without copying or modifying them."""
        with self.batch() as batch:
            for table in tables:
                self.folder.write_text(
                    f"{batch.name}/{table.name}.link",
                    "\n".join(source.locations(table)),
                )

    def branch(self, tables: Iterable[Table] = STORED_TABLES) -> "Store":
        """Create a store in the shared folder with shallow clones of the given tables, skipping missing ones."""
        branch_store = Store(self.spark, new_work_folder(self.spark, "branch"))
        branch_store.link(self, filter(self.exists, tables))
        return branch_store

    def append(self, table: Table, rows: DataFrame) -> None:
        with self.batch() as batch:
            batch.append(table, rows)

    def replace(self, versions: Mapping[Table, DataFrame]) -> None:
        """Atomically overwrite several tables. The new rows may be derived from the old ones."""
        with self.batch() as batch:
            run_concurrently(
                self.spark,
                [partial(batch.replace, *version) for version in versions.items()],
            )

    def write_files(self, table: Table, rows: DataFrame, path: str) -> None:
        """Write one table's Parquet files for a batch."""
        create_sorted_writer(table, rows).parquet(path)

    def _commit(self, staging_dir: str) -> None:
        with self._commit_lock:
            batch_dir = _batch_name(self.last_batch + 1)
            if (self.last_batch + 1) % BATCHES_PER_SUMMARY == 0:
                self.folder.write_text(
                    f"{staging_dir}/earlier", "\n".join(self._entries)
                )
            self.folder.rename(staging_dir, batch_dir)
            self._entries = _filter_active_entries(
                self._entries + self.folder.find(f"{batch_dir}/*.*")
            )

    def _recent_entries(self) -> list[str]:
        """Binary-search for the latest checkpoint and return its entries plus those committed since."""

        def is_missing(checkpoint_index: int) -> bool:
            return not self.folder.exists(
                f"{_batch_name(checkpoint_index * BATCHES_PER_SUMMARY)}/earlier"
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return self.folder.find("batches/*/*.*")
        start = (
            bisect_left(range(1, upper_bound), True, key=is_missing)
            * BATCHES_PER_SUMMARY
        )
        globs = ",".join(
            f"{_batch_name(number)}/*.*"
            for number in range(start, start + BATCHES_PER_SUMMARY)
        )
        return self.folder.read_text(
            f"{_batch_name(start)}/earlier"
        ).splitlines() + self.folder.find(f"{{{globs}}}")


class Batch:
    """Staged writes awaiting commit, at most one per table.

    Each write returns a DataFrame over the staged files, which is valid only until the batch is committed.
    """

    def __init__(self, store: Store, name: str):
        self.store = store
        self.name = name

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        return self._write(table, rows, "added")

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        return self._write(table, rows, "whole")

    def _write(self, table: Table, rows: DataFrame, entry_type: str) -> DataFrame:
        path = f"{self.store.path}/{self.name}/{table.name}.{entry_type}"
        self.store.write_files(table, rows, path)
        return scan(self.store.spark, table, [path])


def scan(spark: SparkSession, table: Table, paths: Iterable[str]) -> DataFrame:
    """Read the given Parquet files and folders with the table's declared schema."""
    return spark.read.schema(table.schema).parquet(*map(escape_glob, paths))


def repartition_if_needed(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by its unique ``key`` if it would leave at least half the cores idle.

    Documents compress so well that one file split can take minutes to parse. A scan with enough splits is
    returned unchanged, so large inputs are never shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, key)
        if 2 * rows.rdd.getNumPartitions() <= cores
        else rows
    )


def _batch_name(number: int) -> str:
    return f"batches/{number:010d}"


def _batch_globs_after(number: int) -> list[str]:
    """Return glob patterns that match all batches numbered above ``number``."""
    digits = f"{number:010d}"
    return [
        f"batches/{digits[:index]}[{int(digit) + 1}-9]*"
        for index, digit in enumerate(digits)
        if digit != "9"
    ]


def _filter_active_entries(entries: list[str]) -> list[str]:
    """Drop superseded table versions and keep only the latest marker in each series."""
    active_entries, superseded_series = [], set()
    for entry in reversed(entries):
        name, entry_type = _parse_entry_name(entry)
        series = re.sub(r"-\d+$", "-", name) + ".mark" if entry_type == "mark" else name
        if series not in superseded_series:
            active_entries.append(entry)
        if entry_type != "added":
            superseded_series.add(series)
    return active_entries[::-1]


def _parse_entry_name(entry: str) -> list[str]:
    """Return an entry's name and type, e.g. ``['patients', 'added']`` for ``batches/0000000007/patients.added``."""
    return entry.rpartition("/")[2].rsplit(".", 1)
