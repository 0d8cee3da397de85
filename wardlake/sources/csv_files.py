"""Read and write the CSV dialect used to exchange tables between stores.

Files are UTF-8 and comma-delimited, with a header and CRLF line endings. A field is quoted only if it contains a comma
or a quote, quotes are doubled, nothing is trimmed, empty fields are null and timestamps are ``YYYY-MM-DD HH:MM:SS`` UTC.

When whole files are parsed, a quote at any position toggles quoting and is dropped, as in PostgreSQL's ``COPY``.
So ``cut 2" x 3" deep`` loses its quotes unless the field is quoted and they are doubled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    element_at,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from wardlake.functions.times import parse_utc
from wardlake.sources.folders import escape_glob
from wardlake.tables import STORED_TABLES, StoredTable

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\r\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    # By default a first field starting with "#" gets quoted. Use a newline instead, since no field starts with one.
    "comment": "\n",
}

# Match a record with its line ending, and a field with its trailing comma. Quoted sections may contain either.
RECORD_PATTERN = r'(?!\z)((?:[^"\r]++|"[^"]*+"?|\r(?!\n))*+)(?:\r\n|\z)'
ANY_NEWLINE_RECORD_PATTERN = r'(?!\z)((?:[^"\r\n]++|"[^"]*+"?)*+)(?:\r\n?|\n|\z)'
FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'
QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'


def write_csv(rows: DataFrame, table: StoredTable, path: str) -> None:
    """Write a table to a new folder, excluding its id column. Each file starts with a header."""
    rows.select(*table.value_columns).write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, table: StoredTable, path: str) -> DataFrame:
    """Read a folder written by :func:`write_csv`, with files of any size. A malformed record fails the job."""
    schema = ", ".join(
        f"{column} {table.types[column]}" for column in table.value_columns
    )
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(escape_glob(path))


def read_lines(spark: SparkSession, table: StoredTable, path: str) -> DataFrame:
    """Read :func:`write_csv` output as text, without headers. Data lines end in a timestamp, so none equals a header."""
    lines = spark.read.text(escape_glob(path), lineSep="\r\n").toDF("line")
    return lines.filter(col("line") != ",".join(table.value_columns))


def parse_files(files: DataFrame, foreign: bool = False) -> DataFrame:
    """Replace each CSV file's ``content`` with its parsed ``records`` and a failure ``reason`` (null if valid).

    A record is ``(item, detail, ingested_at)``. Each file is validated within its own row, so there is no shuffle.
    Spark's CSV functions are unsuitable here because they accept unclosed quotes.

    Set ``foreign`` for files from external writers: lines may also end in LF or CR, and a quoted empty field is an
    empty string rather than null.
    """
    field_counts = ", ".join(
        f"'{table.name}', {len(table.value_columns)}" for table in STORED_TABLES
    )
    record_pattern = lit(ANY_NEWLINE_RECORD_PATTERN if foreign else RECORD_PATTERN)
    lines = when(col("quotes_close"), regexp_extract_all("content", record_pattern))
    data_lines = F.filter(lines, lambda _, index: index > 0)
    return (
        files.selectExpr(
            "*",
            f"try_element_at(map({field_counts}), table_name) AS width",
            """(octet_length(content) - octet_length(replace(content, '"'))) & 1 = 0 AS quotes_close""",
        )
        .withColumn(
            "fields", transform(data_lines, lambda line: _split_fields(line, foreign))
        )
        .withColumn("typed", transform("fields", _parse_record))
        .selectExpr(
            *(column for column in files.columns if column != "content"),
            "transform(typed, r -> struct(r.item, r.detail, r.ingested_at)) AS records",
            rf"""CASE
                WHEN width IS NULL THEN 'unknown table'
                WHEN NOT is_valid_utf8(content) THEN 'not UTF-8'
                WHEN {not foreign} AND contains(substring_index(content, '\r\n', 1), '\n')
                    THEN 'line ends are not CRLF'
                WHEN NOT quotes_close THEN 'unclosed quote'
                WHEN exists(fields, f -> size(f) != width) THEN 'wrong number of fields'
                WHEN exists(typed, r -> r.has_time AND r.ingested_at IS NULL) THEN 'invalid time'
            END AS reason""",
        )
    )


def _split_fields(line: Column, keep_quoted_empty: bool) -> Column:
    def parse_field(field: Column) -> Column:
        unquoted = replace(
            regexp_replace(field, QUOTED_FIELD_PATTERN, "$1"), lit('""'), lit('"')
        )
        is_null = field == "" if keep_quoted_empty else field.isin("", '""')
        return when(is_null, None).when(field.contains('"'), unquoted).otherwise(field)

    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(FIELD_PATTERN))
    return transform(
        when(line.contains('"'), quoted_fields).otherwise(split(line, ",")), parse_field
    )


def _parse_record(fields: Column) -> Column:
    raw_timestamp = element_at(fields, -1)
    return struct(
        fields[0].alias("item"),
        when(size(fields) > 2, fields[1]).alias("detail"),
        parse_utc(raw_timestamp).alias("ingested_at"),
        raw_timestamp.isNotNull().alias("has_time"),
    )
