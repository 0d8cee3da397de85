"""Test helpers for building small tables and comparing results."""

import inspect
import json
import re
import time
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from wardlake.sources.store import Store

ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

# Sentinel for a key that is missing from a resource, as opposed to present with a null value.
ABSENT = object()

RUN_TIME = datetime(2025, 1, 11, tzinfo=UTC)


def day(day_index, **offset):
    """Return the UTC timestamp ``day_index`` days after 2024-01-01, plus an optional offset."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day_index, **offset)


def resource(resource_type, **fields):
    present_fields = {
        name: value for name, value in fields.items() if value is not ABSENT
    }
    return {"resource": {"resourceType": resource_type, **present_fields}}


def patient(patient_id, gender="male"):
    return resource("Patient", id=patient_id, gender=gender)


def condition(text, **fields):
    return resource("Condition", code={"text": text}, **fields)


def prescription(text, **fields):
    return resource(
        "MedicationRequest", medicationCodeableConcept={"text": text}, **fields
    )


def bundle(*entries):
    return json.dumps({"entry": entries}, ensure_ascii=False).encode()


def add_row_ids(rows):
    """Prepend a sequential ID, starting at 1, to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]


def write_tables(base_dir, rows_by_table):
    """Append one Parquet file with the given rows to each table under ``base_dir``."""
    for table, rows in rows_by_table.items():
        schema = pa.schema(
            {column: ARROW_TYPES[type_] for column, type_ in table.types.items()}
        )
        table_path = Path(base_dir) / f"{table.name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            [dict(zip(table.columns, row, strict=True)) for row in rows], schema
        )
        pq.write_table(arrow_table, table_path / f"{uuid.uuid4().hex}.parquet")
    return str(base_dir)


def read_table(base_dir, table):
    """Read a plain Parquet table as a list of tuples, without Spark."""
    return as_tuples(pq.read_table(Path(base_dir) / f"{table.name}.parquet"))


def as_tuples(arrow_table):
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def collect_rows(df):
    return as_tuples(df.toArrow())


def assert_same_rows(actual, expected):
    """Assert that a DataFrame or iterable has the expected rows.

    Row order is ignored, duplicate counts must match, and floats are compared with a tolerance.
    """

    def sort_rows(rows):
        return sorted(
            map(tuple, rows),
            key=lambda row: [(value is not None, value) for value in row],
        )

    actual_rows = sort_rows(
        collect_rows(actual) if hasattr(actual, "toArrow") else actual
    )
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual_rows) == len(expected_rows)


def run_sql(sql, base_dir):
    """Run DuckDB SQL with each table under ``base_dir`` registered as a view, and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(base_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def read_reference_sql(query):
    """Read a query's reference SQL from the ``sql`` directory next to its module."""
    return (
        Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    ).read_text(encoding="utf-8")


def assert_matches_sql(df, sql, base_dir):
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(sql, base_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(as_tuples(actual), as_tuples(expected))


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def dying_after(table):
    """Inject a crash right after the files of ``table`` are written, and expect the block to raise it."""
    original_write_files = Store.write_files

    def write_then_crash(store, target_table, df, path):
        original_write_files(store, target_table, df, path)
        if target_table.name == table.name:
            raise SimulatedCrash("the job died")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="the job died"
    ):
        patch.setattr(Store, "write_files", write_then_crash)
        yield


@contextmanager
def settings(spark, values):
    """Override Spark session config values for the duration of the block."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def list_files(directory):
    return sorted(path for path in Path(directory).rglob("*") if path.is_file())


@contextmanager
def scanning(spark):
    """Yield a counter that is populated on exit with the rows read by the block's Parquet scans, keyed by path.

    The counts come from Spark's scan metrics, which exclude skipped row groups and pages.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()

    def get_latest_execution_id():
        listener_bus.waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    first_execution_id = get_latest_execution_id() + 1
    scan_counts = Counter()
    # Disable AQE, which would drop a scan from the final plan if its rows led to an empty result.
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield scan_counts
    deadline = time.monotonic() + 60
    for execution_id in range(first_execution_id, get_latest_execution_id() + 1):
        while status_store.execution(execution_id).get().completionTime().isEmpty():
            assert (
                time.monotonic() < deadline
            ), "Spark has not reported the end of a query."
            time.sleep(0.01)
        plan_dot = status_store.planGraph(execution_id).makeDotFile(
            status_store.executionMetrics(execution_id)
        )
        for n_rows, paths in re.findall(
            r"Scan parquet.*?output rows: ([\d,]+).*?paths\)\[(.*?)\]", plan_dot
        ):
            scan_counts[paths.replace("\\", "")] += int(n_rows.replace(",", ""))


def get_rows_scanned(scan_counts, table):
    """Return the number of rows scanned from ``table``, given the counter from :func:`scanning`."""
    return sum(
        n_rows for paths, n_rows in scan_counts.items() if f"/{table.name}." in paths
    )


def measure_shuffled_rows(spark, action):
    """Run ``action`` and return its result and the number of shuffle records its jobs wrote."""
    sc = spark.sparkContext
    job_group = f"counted-{time.monotonic_ns()}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    get_stage_metrics = spark._jsc.sc().statusStore().lastStageAttempt
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return result, sum(
        get_stage_metrics(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
