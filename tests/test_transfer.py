"""CSV export and bulk load round-trip, and match Python's csv module except for quotes inside a field."""

import csv
import io
import random
import re
from datetime import UTC, datetime
from itertools import pairwise

import pytest

from tests.support import (
    assert_same_rows,
    day,
    dying_after,
    add_row_ids,
    read_table,
    collect_rows,
    write_tables,
)
from wardlake.operators.records import union_records
from wardlake.plans import trials
from wardlake.plans.transfer import (
    EXPORT_LOG,
    TRANSFER_LOG,
    export_csv,
    read_folder_as_export,
    import_csv,
    import_exports,
    load_csv,
)
from wardlake.reports.inventory import sanitize_for_export, scan_table
from wardlake.sources import csv_pieces
from wardlake.sources.store import Store
from wardlake.tables import (
    CONDITIONS,
    EXPORTS,
    LEDGER,
    PATIENTS,
    STORED_TABLES,
    TRANSFERS,
)

TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
VALUE_COLUMN_COUNTS = {table.name: len(table.value_columns) for table in STORED_TABLES}


def format_csv_line(row):
    buffer = io.StringIO()
    fields = [re.sub("[\r\n]", " ", text or "") for text in row[:-1]]
    csv.writer(buffer).writerow([*fields, row[-1].strftime(TIME_FORMAT)])
    return buffer.getvalue().removesuffix("\r\n")


def parse_csv_records(table_name, content):
    """Parse a file into ``(item, detail, ingested_at)`` records, or return None if it should be rejected."""
    try:
        n_columns = VALUE_COLUMN_COUNTS[table_name]
        records = []
        for fields in list(csv.reader(io.StringIO(content, newline=""), strict=True))[
            1:
        ]:
            time = (
                datetime.strptime(fields[-1], TIME_FORMAT).replace(tzinfo=UTC)
                if fields[-1]
                else None
            )
            if len(fields) != n_columns or (
                time and time.strftime(TIME_FORMAT) != fields[-1]
            ):
                return None
            records.append(
                (fields[0] or None, fields[1] or None if n_columns == 3 else None, time)
            )
    except (csv.Error, LookupError, ValueError):
        return None
    return records


def parse_external_csv_records(table_name, content):
    """Parse another store's export character by character, returning the same format as :func:`parse_csv_records`."""
    rows, fields, in_quotes = [], [None], False
    for prev_char, char in pairwise(" " + content):
        if char == '"':
            in_quotes = not in_quotes
            fields[-1] = (fields[-1] or "") + '"' * (in_quotes and prev_char == '"')
        elif in_quotes or char not in ",\r\n":
            fields[-1] = (fields[-1] or "") + char
        elif char == ",":
            fields.append(None)
        elif prev_char + char != "\r\n":
            rows.append(fields)
            fields = [None]
    rows += [fields] * (fields != [None])
    records = []
    for *values, raw_time in rows[1:]:
        try:
            time = (
                None
                if raw_time is None
                else datetime.strptime(raw_time, TIME_FORMAT).replace(tzinfo=UTC)
            )
        except ValueError:
            return None
        if len(values) + 1 != VALUE_COLUMN_COUNTS.get(table_name) or (
            time and time.strftime(TIME_FORMAT) != raw_time
        ):
            return None
        records.append((*[*values, None][:2], time))
    return None if in_quotes or table_name not in VALUE_COLUMN_COUNTS else records


def compute_expected_import(folder):
    files = sorted(read_table(folder, EXPORTS), key=lambda file: (file[1], file[0]))
    parsed = [
        (export_id, name, parse_external_csv_records(name, content))
        for _, export_id, name, content in files
    ]
    failed_ids = {export_id for export_id, _, records in parsed if records is None}
    seen_keys = {
        table.name: {row[0] for row in read_table(folder, table)}
        for table in (PATIENTS, LEDGER)
    }
    for export_id, name, records in parsed:
        for record in [] if export_id in failed_ids else records:
            if (
                name not in seen_keys
                or record[0] is None
                or record[0] not in seen_keys[name]
            ):
                seen_keys.get(name, set()).add(record[0])
                yield name, *record


def test_export_writes_expected_lines_and_headers(spark, data, tmp_path):
    expected = [
        (table.name, format_csv_line(row[-VALUE_COLUMN_COUNTS[table.name] :]))
        for table in STORED_TABLES
        for row in read_table(data, table)
    ]
    assert_same_rows(export_csv(spark, data, str(tmp_path)), expected)
    for table in STORED_TABLES:
        headers = {
            file.read_bytes().partition(b"\r\n")[0]
            for file in (tmp_path / table.name).glob("*.csv")
        }
        assert headers == {",".join(table.value_columns).encode()}


def test_import_round_trips_export_and_rejects_malformed_record(
    spark, awkward_data, tmp_path
):
    export_dir = tmp_path / "export"
    store = Store(spark, tmp_path / "store")
    export_csv(spark, awkward_data, str(export_dir))
    import_csv(str(export_dir), store)
    (export_dir / "patients" / "extra.csv").write_bytes(
        b"patient_id,gender,ingested_at\r\np,male,never\r\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        import_csv(str(export_dir), store)
    assert_same_rows(
        scan_table(spark, store.path),
        collect_rows(sanitize_for_export(spark, awkward_data)),
    )


def test_load_csv_is_atomic_per_file_and_idempotent(spark, data, tmp_path):
    files = {
        (key, name): parse_csv_records(name, content)
        for key, name, content in read_table(data, TRANSFERS)
    }
    expected = [
        (*file, *record) for file, records in files.items() for record in records or []
    ]
    assert_same_rows(load_csv(spark, data, str(tmp_path)), expected)

    store = Store(spark, tmp_path)
    failed_df = store.read(TRANSFER_LOG).filter("reason > ''").drop("reason")
    assert_same_rows(
        failed_df, [file for file, records in files.items() if records is None]
    )
    ids = sorted(row[0] for row in collect_rows(store.read(CONDITIONS)))
    assert ids == list(range(1, len(ids) + 1))
    assert_same_rows(load_csv(spark, data, str(tmp_path)), expected)


def test_file_with_lf_line_endings_is_rejected_instead_of_parsed_as_header(
    spark, tmp_path
):
    content = "file_name,ingested_at\na.json,2024-01-01 00:00:00\n"
    folder = write_tables(tmp_path, {TRANSFERS: [(1, "processed_files", content)]})
    assert_same_rows(load_csv(spark, folder, folder), [])
    assert_same_rows(
        Store(spark, folder).read(TRANSFER_LOG),
        [(1, "processed_files", "line ends are not CRLF")],
    )


def test_quote_inside_field_starts_quoted_section_and_is_dropped(spark, tmp_path):
    content = 'header\r\np,cut 2" x, 3" deep,\r\n"","cut 2"" deep",\r\n'
    loaded_df = load_csv(
        spark, write_tables(tmp_path, {TRANSFERS: [(1, "conditions", content)]})
    )
    assert_same_rows(
        loaded_df.select("item", "detail"),
        [("p", "cut 2 x, 3 deep"), (None, 'cut 2" deep')],
    )


def test_imports_sample_exports(spark, sample_data):
    folder = str(sample_data / "sf0.01")
    assert_same_rows(trials.import_csv(spark, folder), compute_expected_import(folder))


@pytest.mark.parametrize("piece_bytes", [3, csv_pieces.CHUNK_BYTES])
def test_import_is_atomic_per_export_and_idempotent(spark, tmp_path, piece_bytes):
    valid = [
        (
            2,
            "patients",
            'h\nnew,second,\nstored,other,\n,a,\n,b,\n"","",2024-01-01 00:00:00',
        ),
        (1, "patients", "h\rnew,first,\r"),
        (1, "conditions", 'h\r\nnew,"two\r\nlines",\r\nnew,"two\r\nlines",\r\n'),
        (1, "medications", "h"),
    ]
    # Deliberately malformed: blank line, unclosed quote, quoted empty timestamp, invalid date and too few fields.
    malformed = [
        "h\n\np,x,\n",
        'h\np,"x,\n',
        'h\np,x,""\n',
        "h\np,x,2023-02-29 00:00:00\n",
        "h\np,\n",
    ]
    invalid = [
        (n, "conditions", content) for n, content in enumerate(malformed, start=3)
    ] + [(8, "Patients", "h\n")]
    files = add_row_ids(
        valid
        + invalid
        + [(n, "processed_files", f"h\n{n}.json,\n") for n in range(2, 9)]
    )
    existing = {table: [] for table in STORED_TABLES} | {
        PATIENTS: [("stored", "male", day(0))]
    }
    write_tables(
        tmp_path,
        {**existing, CONDITIONS: [(7, "stored", "Gout", day(0))], EXPORTS: files},
    )
    before = Store(spark, tmp_path)
    store = Store(spark, tmp_path)
    with dying_after(CONDITIONS):
        import_exports(store.read(EXPORTS), store, piece_bytes)
    for _ in range(2):
        import_exports(store.read(EXPORTS), store, piece_bytes)

    expected = [("patients", "new", "first", None), ("patients", "", "", day(0))]
    expected += [("patients", None, gender, None) for gender in "ab"]
    expected += [("conditions", "new", "two\r\nlines", None)] * 2 + [
        ("processed_files", "2.json", None, None)
    ]
    assert_same_rows(
        union_records(store.read_added(STORED_TABLES, since=before)), expected
    )
    assert_same_rows(compute_expected_import(tmp_path), expected)
    assert_same_rows(store.read(CONDITIONS).select("id"), [(7,), (8,), (9,)])
    failed_df = store.read(EXPORT_LOG).filter("reason > ''").drop("reason").distinct()
    assert_same_rows(failed_df, [(n, n + 2) for n in range(3, 9)])


def generate_ambiguous_csv(n_records):
    """Generate synthetic CSV whose quoted fields themselves look like records."""
    rng = random.Random(n_records)
    texts = [
        "Goût",
        '"a,b"',
        '"\r\np,x,\n"',
        '""',
        'cut 2" x\r 3"',
        '"say ""no"""',
        '"' + "p,long,\n" * 40 + '"',
    ]
    line_endings = ["\n", "\r\n", "\r"]
    return '"a\nheader"\n' + "".join(
        f"p{n},{rng.choice(texts)},{rng.choice(line_endings)}" for n in range(n_records)
    )


def test_multiline_csv_is_parsed_in_parallel_and_preserves_order(spark, tmp_path):
    content = generate_ambiguous_csv(2000)
    (tmp_path / "conditions-1.csv").write_bytes(content.encode())
    (tmp_path / "patients.csv").touch()
    files = read_folder_as_export(spark, str(tmp_path), 1)
    store = Store(spark, tmp_path / "store")
    assert len(csv_pieces.parse_in_chunks(files, 101).inputFiles()) > 1
    import_exports(files, store, piece_bytes=101)
    assert_same_rows(
        store.read(CONDITIONS),
        add_row_ids(parse_external_csv_records("conditions", content)),
    )


def test_malformed_record_in_any_chunk_rejects_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_pieces, "MAX_PIECE_BYTES", 5000)
    # Deliberately malformed records, keyed by the expected rejection reason.
    malformed = {
        "invalid time": b"p,x,never\n",
        "not UTF-8": b"p,\xff,\n",
        "record too long": b'p,"' + b"x\n" * 3000 + b'",\n',
        "unclosed quote": b'p,"x,\n',
        "wrong number of fields": b"p,x,\n\n",
    }
    for reason, record in malformed.items():
        (tmp_path / f"conditions-{reason}.csv").write_bytes(
            generate_ambiguous_csv(200).encode() + record + b"p,x,\n" * 200
        )
    files = read_folder_as_export(spark, str(tmp_path), 0)
    store = Store(spark, tmp_path / "store")
    import_exports(files.withColumn("export_id", files.file_id), store, piece_bytes=500)
    assert_same_rows(
        store.read(EXPORT_LOG).drop("export_id"),
        add_row_ids((reason,) for reason in malformed),
    )
    assert not store.has_rows(CONDITIONS)
