"""Ingest bundle files into ``patients``, ``conditions``, ``medications`` and the ledger.

Each file is loaded atomically, and each file name only once. A rejected file is not recorded in the ledger, so
every run retries it until a valid version arrives. All writes of a run are committed as one store batch.
"""

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from wardlake.functions.times import run_timestamp, utc_date
from wardlake.operators.bundles import is_bundle_name, saved_verdicts
from wardlake.operators.keyed import first_per_key, possible_matches
from wardlake.operators.listing import (
    get_file_states,
    get_listed_bundles,
    get_pending_files,
    compute_run_totals,
)
from wardlake.operators.loading import (
    LOAD_ORDER,
    new_patients,
    numbered_facts,
    skip_loaded,
)
from wardlake.operators.numbering import sort_and_checkpoint
from wardlake.session import run_concurrently, scratch_table, use_small_splits
from wardlake.sources.archive import Archive, get_daily_first_arrivals
from wardlake.sources.bundle_sources import BundleSource
from wardlake.sources.store import Batch, Store
from wardlake.tables import (
    DELIVERIES,
    FACT_TABLES,
    LEDGER,
    PATIENTS,
    STORED_TABLES,
    FactTable,
    Table,
)

log = logging.getLogger(__name__)

# The outcome of each delivery passed to a run. The status is "ok" if it was loaded, "skipped" if its
# file name had already been loaded, and otherwise "no_patient" or "error", with a reason.
LOAD_LOG = Table(
    "load_log",
    "run_id STRING, delivery_id BIGINT, file_name STRING, arrived_at TIMESTAMP, status STRING, reason STRING, "
    "patient_id STRING, gender STRING, new_patient BOOLEAN, n_conditions BIGINT, n_medications BIGINT, "
    "ingested_at TIMESTAMP",
)
LOADER_TABLES = (*STORED_TABLES, LOAD_LOG)

# The outcome of each pending file in each pass over a watched source.
WATCH_PASSES = Table(
    "passes",
    "pass_no INT, file_name STRING, status STRING, patient_id STRING, new_patient BOOLEAN, n_conditions BIGINT, "
    "n_medications BIGINT",
)
LISTING_RETRY_PAUSES_SECONDS = (5, 30, 120)


@dataclass(frozen=True)
class IngestReport:
    """Counts of a run's pending and fetched files, with the fetched files broken down by outcome."""

    run_id: str
    pending: int
    fetched: int
    processed: int
    errors: int
    no_patient: int


def ingest(source: BundleSource, store: Store, run_time: datetime) -> IngestReport:
    """Fetch, archive and load the source's bundles that are not yet in the ledger."""
    return _load_pending(_list_pending(source, store), source, store, run_time)


def watch(
    source: BundleSource,
    store: Store,
    clock: Callable[[], datetime] = partial(datetime.now, UTC),
) -> DataFrame:
    """Poll and ingest the source until a pass loads nothing, picking up files added or fixed in the meantime.

    Returns one ``WATCH_PASSES`` row per pass and pending file. The status is ``not_fetched`` if the source did not
    serve the file. Otherwise it is the status of the loaded delivery, or of the latest one if none was loaded.
    """
    pass_log_store = Store.at_or_new(store.spark, None, WATCH_PASSES.name)
    not_fetched_defaults = {
        "status": "not_fetched",
        "new_patient": False,
        "n_conditions": 0,
        "n_medications": 0,
    }
    for pass_no in count(1):
        pending = _list_pending(source, store)
        report = _load_pending(pending, source, store, clock())
        attempted = read_run_log(store, report.run_id).filter("status != 'skipped'")
        outcomes = first_per_key(
            attempted, ["file_name"], [desc("arrived_at"), desc("delivery_id")]
        )
        outcomes = pending.join(outcomes, "file_name", "left").fillna(
            not_fetched_defaults
        )
        pass_log_store.append(
            WATCH_PASSES, outcomes.withColumn("pass_no", lit(pass_no))
        )
        if not report.processed:
            break
    return pass_log_store.read(WATCH_PASSES)


def load_deliveries(deliveries: DataFrame, store: Store, run_time: datetime) -> str:
    """Load deliveries in arrival order as one batch, and return the run id."""
    store.create_tables(LOADER_TABLES)
    with store.batch() as batch:
        return load_validated_deliveries(
            validate_deliveries(deliveries), batch, run_time
        )


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Materialize each bundle's status, patient and facts. The raw content is read once and then dropped."""
    with use_small_splits(deliveries.sparkSession):
        return saved_verdicts(
            deliveries.filter(is_bundle_name("file_name")).select(*DELIVERIES.columns)
        )


def load_validated_deliveries(
    validation_results: DataFrame, batch: Batch, run_time: datetime
) -> str:
    """Append the new rows from the materialized output of :func:`validate_deliveries`, and return the run id.

    The ledger and patients are pre-filtered to the incoming file names and ids, so a small run reads little of either.
    """
    store, run_id = batch.store, uuid.uuid4().hex
    prefilter_tasks = [
        partial(possible_matches, store.read(table), validation_results, table.key)
        for table in (LEDGER, PATIENTS)
    ]
    ledger, patients = run_concurrently(store.spark, prefilter_tasks)
    outcomes = sort_and_checkpoint(
        skip_loaded(validation_results, ledger), *LOAD_ORDER
    ).withColumns({"run_id": lit(run_id), "ingested_at": run_timestamp(run_time)})
    accepted = outcomes.filter("status = 'ok'")

    def append_facts(table: FactTable) -> None:
        batch.append(table, numbered_facts(accepted, table, store.next_id(table)))

    fact_writes = [partial(append_facts, table) for table in FACT_TABLES]
    run_concurrently(
        store.spark,
        [partial(_append_patients, batch, outcomes, patients), *fact_writes],
    )
    batch.append(LEDGER, accepted)
    return run_id


def load_by_day(deliveries: DataFrame, store: Store) -> DataFrame:
    """Backfill deliveries with one run per UTC arrival date, oldest first, and return each run's counts.

    Each run is timestamped with the end of its day and sees all writes from earlier runs.
    """
    store.create_tables(LOADER_TABLES)
    bundles = deliveries.filter(is_bundle_name("file_name"))
    run_ids = []
    for first_arrival in get_daily_first_arrivals(bundles):
        start = first_arrival.replace(hour=0, minute=0, second=0)
        end = start + timedelta(days=1)
        daily_bundles = bundles.filter(
            (col("arrived_at") >= start) & (col("arrived_at") < end)
        )
        run_ids.append(load_deliveries(daily_bundles, store, end))
    return (
        read_run_log(store, *run_ids)
        .groupBy(utc_date("arrived_at").alias("run_date"))
        .agg(
            expr("count(*) AS offered"),
            expr("count_if(status = 'skipped') AS skipped"),
            expr("count_if(status = 'ok') AS processed"),
            expr("count_if(status = 'no_patient') AS no_patient"),
            expr("count_if(status = 'error') AS errors"),
            expr("count_if(new_patient) AS new_patients"),
            expr("sum(n_conditions) AS new_conditions"),
            expr("sum(n_medications) AS new_medications"),
        )
    )


def get_raw_archive(store: Store) -> Archive:
    """Return the archive of raw files fetched by the store's ingestion runs."""
    return Archive(store.spark, f"{store.path}/raw")


def read_run_log(store: Store, *run_ids: str) -> DataFrame:
    """Return the load log rows for the given runs."""
    return store.read(LOAD_LOG).filter(col("run_id").isin(list(run_ids)))


def read_rejected_files(store: Store) -> DataFrame:
    """Return every rejected delivery with its status and reason."""
    rejected = store.read(LOAD_LOG).filter("reason IS NOT NULL")
    return rejected.select(
        "delivery_id", "file_name", "status", "reason", "ingested_at"
    )


def _list_pending(source: BundleSource, store: Store) -> DataFrame:
    """List pending files. A failed listing is retried and eventually raises; it is never treated as an empty source."""
    store.create_tables(LOADER_TABLES)

    def list_once() -> DataFrame:
        listed = scratch_table(get_listed_bundles(source.listing()).select("file_name"))
        return scratch_table(
            get_pending_files(
                listed, possible_matches(store.read(LEDGER), listed, "file_name")
            )
        )

    for delay in LISTING_RETRY_PAUSES_SECONDS:
        try:
            return list_once()
        except (OSError, Py4JJavaError, PySparkException) as exc:
            log.warning(
                "Listing the source failed; trying again in %d seconds. %s", delay, exc
            )
            time.sleep(delay)
    return list_once()


def _load_pending(
    pending: DataFrame, source: BundleSource, store: Store, run_time: datetime
) -> IngestReport:
    fetched = (
        get_raw_archive(store)
        .keep_run(source.deliver(pending, run_time), run_time)
        .filter("error IS NULL")
    )
    run_id = load_deliveries(fetched, store, run_time)
    totals = compute_run_totals(
        get_file_states(pending, read_run_log(store, run_id), pending.limit(0))
    ).drop("listed")
    report = IngestReport(run_id, **totals.first().asDict())
    log.info("Loaded into %s: %s", store.path, report)
    return report


def _append_patients(batch: Batch, decided: DataFrame, stored: DataFrame) -> None:
    """Append to the load log, then append the run's new patients from the logged rows."""
    patients_to_insert = new_patients(decided.filter("status = 'ok'"), stored)
    log_entries = decided.join(
        patients_to_insert.selectExpr("delivery_id", "true AS is_new"),
        "delivery_id",
        "left",
    )
    fact_count_exprs = [
        f"bigint(coalesce(array_size(filter(facts, f -> f.kind = '{table.kind}')), 0)) AS n_{table.name}"
        for table in FACT_TABLES
    ]
    logged = batch.append(
        LOAD_LOG,
        log_entries.selectExpr(
            "*", "is_new IS NOT NULL AS new_patient", *fact_count_exprs
        ),
    )
    batch.append(PATIENTS, logged.filter("new_patient"))
