"""Sources from which the loader ingests bundle files."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from wardlake.functions.times import run_timestamp
from wardlake.operators.keyed import filter_by_id_bitmap
from wardlake.sources.fetch import fetch_files, list_folder
from wardlake.sources.folders import Folder
from wardlake.sources.store import Store
from wardlake.tables import DELIVERIES, LISTING


class BundleSource(Protocol):
    """Interface for listing bundle files and fetching them by name."""

    def listing(self) -> DataFrame:
        """Return ``(name, type, listed_at)`` for each listed entry. Names may be duplicated."""

    def deliver(self, file_names: DataFrame, run_time: datetime) -> DataFrame:
        """Return ``(delivery_id, file_name, arrived_at, content, error)`` for the given distinct ``file_name`` values.

        A file may be delivered multiple times or not at all. A failed attempt has an error and null content.
        """


@dataclass(frozen=True)
class RecordedSource:
    """Source backed by polls and downloads that another process recorded in ``source_listing`` and ``bundle_files``."""

    store: Store

    def listing(self) -> DataFrame:
        return self.store.read(LISTING)

    def deliver(self, file_names: DataFrame, run_time: datetime) -> DataFrame:
        requested = self.store.read(DELIVERIES).join(
            file_names, "file_name", "left_semi"
        )
        deliveries = filter_by_id_bitmap(
            self.store.read_documents(DELIVERIES), requested, DELIVERIES.key
        )
        return deliveries.selectExpr("*", "string(NULL) AS error")


@dataclass(frozen=True)
class FolderSource:
    """Source backed by the top-level files of a folder that every executor can read."""

    spark: SparkSession
    path: str

    def listing(self) -> DataFrame:
        return list_folder(self.spark, Folder(self.spark, self.path).url)

    def deliver(self, file_names: DataFrame, run_time: datetime) -> DataFrame:
        return _to_deliveries(
            fetch_files(file_names, Folder(self.spark, self.path).url), run_time
        )


@dataclass(frozen=True)
class RemoteSource:
    """Source that fetches files by name from ``base_url``. ``polls`` is the listing, or a callable that refetches it.

    If the host shards its files across subfolders, ``subfolder`` derives each file's subfolder from ``file_name``.
    """

    polls: DataFrame | Callable[[], DataFrame]
    base_url: str
    subfolder: Column | None = None

    def listing(self) -> DataFrame:
        return self.polls if isinstance(self.polls, DataFrame) else self.polls()

    def deliver(self, file_names: DataFrame, run_time: datetime) -> DataFrame:
        return _to_deliveries(
            fetch_files(file_names, self.base_url, subfolder=self.subfolder), run_time
        )


def _to_deliveries(fetched: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``delivery_id`` and ``arrived_at``. A run's files share one arrival time, so they load in name order."""
    return fetched.withColumns(
        {
            "delivery_id": monotonically_increasing_id(),
            "arrived_at": run_timestamp(run_time),
        }
    )
