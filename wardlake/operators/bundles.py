"""Parse, classify and flatten FHIR bundles in the scan stage, without a shuffle.

Bundles are read as variants. ``from_json`` is unsuitable: it accepts trailing content, coerces numbers to
strings and cannot distinguish a missing key, which is valid, from an explicit null, which invalidates the file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from wardlake.functions.text import clean_text
from wardlake.functions.variants import strict_get
from wardlake.operators.refused import INEXACT_ID_PATTERN, extract_required_json
from wardlake.session import checkpoint
from wardlake.tables import FACT_TABLES, PATIENTS

BUNDLE_SUFFIX = ".json"

# Used when the Patient resource has no gender key.
DEFAULT_GENDER = "unknown"

# (status, reason, SQL predicate) for each rule that rejects a file. The first matching rule applies.
REJECTION_RULES = (
    ("error", "not exactly one UTF-8 JSON document", "NOT is_json"),
    ("error", "the values that are read are too large", "document IS NULL"),
    ("error", "the root is no object", "root IS NULL"),
    (
        "error",
        "entry is no array",
        "root.entry IS NULL AND isnotnull(variant_get(document, '$[0].entry'))",
    ),
    (
        "error",
        "an entry or its resource is no object",
        "array_contains(flaws, 'resource')",
    ),
    ("no_patient", "no resource is a Patient", "patient_pos IS NULL"),
    (
        "error",
        "the patient id is nested",
        "schema_of_variant(patient.id) RLIKE '^(OBJECT|ARRAY)'",
    ),
    (
        "error",
        "the gender is nested",
        "schema_of_variant(patient.gender) RLIKE '^(OBJECT|ARRAY)'",
    ),
    ("error", "the concept of a fact is no object", "array_contains(flaws, 'concept')"),
    ("error", "the text of a fact is no string", "array_contains(flaws, 'text')"),
)


def is_bundle_name(name: str) -> Column:
    """Check whether the file name in the given column has the bundle suffix (case-sensitive)."""
    return col(name).endswith(BUNDLE_SUFFIX)


def parse_documents(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``is_json`` and ``document``, a variant with the file's JSON at ``$[0]``.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is wrapped in an
    array with its own hash as a sentinel: the hash is the second element only if the file has exactly one value.

    Only files that Spark's parser rejects go to a fallback parser, in the same scan. If such a file is valid,
    ``document`` holds the fields that the library reads, or null if the stored fields alone exceed 128 MiB.

    For duplicate keys, the last value is kept. Spark supports this only through a session config, which is set here.
    """
    return _parse_with_fallback(_parse_in_jvm(files))


def _parse_in_jvm(files: DataFrame) -> DataFrame:
    """Parse with Spark, keeping the raw bytes in ``refused`` if parsing fails or an id would lose precision."""
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    passthrough_cols = [column for column in files.columns if column != "content"]
    is_parsable = f"is_valid_utf8(text) AND text NOT RLIKE r'{INEXACT_ID_PATTERN}'"
    return (
        files.selectExpr("*", "string(content) AS text", "xxhash64(content) AS seal")
        .selectExpr(
            "*",
            f"if({is_parsable}, try_parse_json(concat('[', text, ',', seal, ']')), NULL) AS document",
        )
        .selectExpr(
            "*", "try_variant_get(document, '$[1]', 'bigint') <=> seal AS is_json"
        )
        .selectExpr(
            *passthrough_cols,
            "document",
            "is_json",
            "if(is_json, NULL, content) AS refused",
        )
    )


def _parse_with_fallback(parsed: DataFrame) -> DataFrame:
    """Reparse the ``refused`` files with the fallback parser.

    Only ``from_json`` allows raising the string length limit, and only inside a struct.
    """
    fallback_sql = f"""from_json(concat('{{"v":', parts, '}}'), 'v VARIANT', map('maxStringLen', '{2**31 - 1}')).v"""
    return parsed.withColumn("parts", extract_required_json("refused")).selectExpr(
        "* EXCEPT (document, is_json, refused, parts)",
        f"if(is_json, document, {fallback_sql}) AS document",
        "is_json OR parts IS NOT NULL AS is_json",
    )


def parse_bundles(files: DataFrame) -> DataFrame:
    """Validate each file as a whole and extract the fields the loader needs. ``content`` is replaced with:

    * ``status``: ``ok``, ``no_patient`` or ``error``, and a ``reason`` unless it is ``ok``;
    * ``patient_pos``, ``patient_id`` and ``gender`` of the first Patient, to whom all facts are attributed;
    * ``facts``: ``(pos, kind, raw_text)`` of each Condition and MedicationRequest with a non-empty text;
    * ``document`` and ``resources``: the parsed file, for :func:`bundle_entries` and :func:`resources_of_type`.

    The patient columns and ``facts`` are meaningful only where the status is ``ok``.
    """
    return _classify(parse_documents(files))


def saved_verdicts(files: DataFrame) -> DataFrame:
    """Checkpoint the status, patient and facts that :func:`parse_bundles` returns, scanning the files once.

    The patient columns and ``facts`` are null unless the status is ``ok``. Files that Spark's parser rejects are
    reparsed from the checkpoint, so the other files are not buffered in memory while the Python parser runs.
    """
    masked_cols = {
        name: expr(f"if(status = 'ok', {name}, NULL)")
        for name in ("patient_id", "gender", "facts")
    }

    def classify_and_checkpoint(parsed: DataFrame) -> DataFrame:
        return checkpoint(
            _classify(parsed)
            .withColumns(masked_cols)
            .drop("document", "resources", "patient_pos")
        )

    first_pass = classify_and_checkpoint(_parse_in_jvm(files))
    passthrough_cols = [column for column in files.columns if column != "content"]
    unparsed = first_pass.filter("refused IS NOT NULL").selectExpr(
        *passthrough_cols, "NULL AS document", "false AS is_json", "refused"
    )
    return (
        first_pass.filter("refused IS NULL")
        .drop("refused")
        .unionByName(classify_and_checkpoint(_parse_with_fallback(unparsed)))
    )


def _classify(parsed: DataFrame) -> DataFrame:
    rejection_cases = " ".join(
        f"WHEN {predicate} THEN struct('{status}' AS status, '{reason}' AS reason)"
        for status, reason, predicate in REJECTION_RULES
    )
    concept_fields = ", ".join(
        f"{table.concept}: struct<text: string>" for table in FACT_TABLES
    )
    root_sql = strict_get(
        "document",
        "$[0]",
        f"struct<entry: {_entries_schema(f'resourceType: string, {concept_fields}')}>",
    )
    fact_sql = f"struct(pos, {_kind_sql('e.resource')} AS kind, {_raw_text_sql('e.resource')} AS raw_text)"
    patient_sql = _entry_field_sql(
        "patient_pos", "resource", "struct<id: variant, gender: variant>"
    )
    classified = (
        parsed.selectExpr("*", f"{root_sql} AS root")
        .selectExpr(
            "*",
            f"transform(root.entry, (e, pos) -> {_shape_error_sql()}) AS flaws",
            f"filter(transform(root.entry, (e, pos) -> {fact_sql}), fact -> fact.raw_text != '') AS facts",
            "int(nullif(array_position(root.entry.resource.resourceType, 'Patient'), 0) - 1) AS patient_pos",
        )
        .selectExpr("*", f"{patient_sql} AS patient")
        .selectExpr("*", f"CASE {rejection_cases} END AS rejection")
    )
    # Predicate pushdown copies a column's expression into every filter on it, which would parse each file
    # repeatedly. Filters on generator output cannot be pushed down, so inline() acts as an optimizer barrier.
    return classified.selectExpr(
        *(column for column in parsed.columns if column != "is_json"),
        "root.entry.resource AS resources",
        f"""inline(array(struct(
            coalesce(rejection.status, 'ok') AS status,
            rejection.reason AS reason,
            patient_pos,
            string(patient.id) AS patient_id,
            if(patient.gender IS NULL, '{DEFAULT_GENDER}', string(patient.gender)) AS gender,
            facts
        )))""",
    )


def parse_accepted_bundles(files: DataFrame) -> DataFrame:
    """Parse the files with :func:`parse_bundles` and keep those with status ``ok``."""
    return parse_bundles(files).filter("status = 'ok'").drop("status", "reason")


def explode_facts(bundles: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per fact, in document order, with ``pos``, ``kind``, ``raw_text`` and the cleaned ``fact_text``.

    With ``keep_empty``, a bundle without facts produces one row in which these columns are null.
    """
    facts = bundles.selectExpr(
        "* EXCEPT (facts)", "inline_outer(facts)" if keep_empty else "inline(facts)"
    )
    return facts.withColumn("fact_text", clean_text("raw_text"))


def bundle_entries(bundles: DataFrame, fields: str = "id: string") -> DataFrame:
    """Explode accepted bundles into one row per entry, regardless of resource type.

    Adds ``pos``, ``resource_type``, the struct ``resource`` with the given ``fields``, and ``route``: the
    entry's target table, or ``ignored``. Entries routed to a fact table also have a ``kind`` and,
    unless their text is missing or empty, a ``raw_text``.
    """
    route_cases = " ".join(
        f"WHEN kind = '{table.kind}' THEN '{table.name}'" for table in FACT_TABLES
    )
    return (
        bundles.selectExpr(
            "* EXCEPT (document, facts)", f"{_resource_fields_sql(fields)} AS wanted"
        )
        .selectExpr(
            "* EXCEPT (resources, wanted)",
            "posexplode(arrays_zip(resources, wanted)) AS (pos, entry)",
        )
        .selectExpr(
            "* EXCEPT (entry)",
            "entry.resources.resourceType AS resource_type",
            f"{_kind_sql('entry.resources')} AS kind",
            f"nullif({_raw_text_sql('entry.resources')}, '') AS raw_text",
            "entry.wanted AS resource",
        )
        .selectExpr(
            "*",
            f"CASE WHEN pos = patient_pos THEN '{PATIENTS.name}' {route_cases} ELSE 'ignored' END AS route",
        )
    )


def resources_of_type(resource_type: str, fields: str) -> Column:
    """Return a parsed bundle's resources of one type, in order, as an array of structs with the given ``fields``."""
    return expr(
        f"filter({_resource_fields_sql(fields)}, (r, pos) -> resources[pos].resourceType = '{resource_type}')"
    )


def _entries_schema(fields: str) -> str:
    return f"array<struct<resource: struct<{fields}>>>"


def _resource_fields_sql(fields: str) -> str:
    """Build SQL for an array with the given fields of each entry's resource."""
    return f"{strict_get('document', '$[0].entry', _entries_schema(fields))}.resource"


def _kind_sql(resource: str) -> str:
    cases = (
        f"WHEN '{table.resource_type}' THEN '{table.kind}'" for table in FACT_TABLES
    )
    return f"CASE {resource}.resourceType {' '.join(cases)} END"


def _raw_text_sql(resource: str) -> str:
    cases = (
        f"WHEN '{table.resource_type}' THEN {resource}.{table.concept}.text"
        for table in FACT_TABLES
    )
    return f"CASE {resource}.resourceType {' '.join(cases)} END"


def _shape_error_sql() -> str:
    """Build SQL that names the malformed part of the entry ``e`` at ``pos``, or is null if there is none.

    The typed entry holds null for both a missing key and a type mismatch. The variant document is queried
    again only in that rare case, to distinguish the two.
    """

    def is_malformed_sql(path: str) -> str:
        return f"e.{path} IS NULL AND {_entry_field_sql('pos', path, 'variant')} IS NOT NULL"

    fact_cases = " ".join(
        f"""WHEN e.resource.resourceType = '{table.resource_type}' THEN CASE
            WHEN {is_malformed_sql(f"resource.{table.concept}")} THEN 'concept'
            WHEN {is_malformed_sql(f"resource.{table.concept}.text")} THEN 'text'
        END""" for table in FACT_TABLES
    )
    return f"CASE WHEN e IS NULL OR {is_malformed_sql('resource')} THEN 'resource' {fact_cases} END"


def _entry_field_sql(pos: str, path: str, data_type: str) -> str:
    return f"try_variant_get(document, concat('$[0].entry[', {pos}, '].{path}'), '{data_type}')"
