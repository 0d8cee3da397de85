"""Fallback parser for files that Spark's JSON parser rejects.

Most of these files are malformed. However, Spark also rejects long strings, keys and numbers, deep nesting and
documents over 128 MiB, even when the cause is an unused field. Each rejected file is therefore validated in Python,
just as strictly but without these limits, and the fields the library reads are re-serialized in a form Spark accepts.

The result may still be too large, e.g. for a Patient with many photos. In that case attachments are dropped, then, if
necessary, every field the loader does not read. Neither step changes a file's status, patient or facts.
"""

import json
import re
from functools import partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Spark's parser limits on string, key and number length, in UTF-16 code units.
MAX_STRING_UNITS = 20_000_000
MAX_KEY_UNITS = 50_000
MAX_NUMBER_UNITS = 1000
# Spark rounds longer integers, which could make patient ids collide. A file with such an id is treated as rejected.
MAX_EXACT_DIGITS = 38
INEXACT_ID_PATTERN = rf'"id"\s*+:\s*+-?\d{{{MAX_EXACT_DIGITS + 1}}}'
# Values nested this deep are validated, then replaced with an empty array. No field that is read is this deep.
MAX_DEPTH = 200
# Maximum size of a variant, and the maximum overhead per value beyond its JSON text.
MAX_VARIANT_BYTES = 128 << 20
VALUE_OVERHEAD_BYTES = 16
# If the output is too large, longer strings that are not stored are treated as attachments and dropped.
MAX_STRING_CODE_UNITS = 10_000

# Fields the library reads from every resource, and additional fields by type. The first Patient keeps all fields.
COMMON_FIELDS = ("resourceType", "id", "subject", "valueQuantity")
FIELDS_BY_TYPE = {
    "Condition": ("code", "onsetDateTime"),
    "Encounter": ("type", "period"),
    "Medication": ("code",),
    "MedicationRequest": (
        "medicationCodeableConcept",
        "medicationReference",
        "authoredOn",
    ),
    "Observation": ("code", "effectiveDateTime"),
}
# Paths of the values that are stored. These are never dropped, regardless of length.
STORED_PATHS = {
    ("Patient", "id"),
    ("Patient", "gender"),
    ("Condition", "code", "text"),
    ("MedicationRequest", "medicationCodeableConcept", "text"),
}
# The stored paths and their parent objects, whose JSON types determine a file's status.
VALIDATED_PATHS = STORED_PATHS | {path[:2] for path in STORED_PATHS}

STRING_OR_BRACKET = re.compile(
    r'"(?:[^"\\]++|\\.)*+"?|(?P<opens>[\[{])|(?P<closes>[\]}])', re.DOTALL
)


class RawNumber(str):
    """A JSON number preserved as its source text."""


def extract_required_json(content: Column | str) -> Column:
    """Return a file's required fields as a JSON array string, or null unless it is one strict UTF-8 JSON document."""

    @arrow_udf("string")
    def prune_documents(contents: pa.Array) -> pa.Array:
        return pa.array(
            [
                _prune_document(file.as_buffer()) if file.is_valid else None
                for file in contents
            ],
            pa.string(),
        )

    return prune_documents(content)


def _prune_document(content: pa.Buffer) -> str | None:
    """Prune a document to the required fields. A mistyped element becomes null, so it still fails validation."""
    try:
        root = _parse_json(str(content, "utf-8"))
    except ValueError:
        return None
    if not isinstance(root, dict):
        return "[null]"
    if not isinstance(root.get("entry"), list):
        return '[{"entry":null}]' if "entry" in root else "[{}]"
    resources = [
        entry.get("resource", {}) if isinstance(entry, dict) else None
        for entry in root["entry"]
    ]
    for max_units in (MAX_STRING_UNITS, MAX_STRING_CODE_UNITS):
        serialized = _serialize_resources(resources, max_units)
        if (
            len(serialized) + VALUE_OVERHEAD_BYTES * sum(map(serialized.count, ",[{"))
            <= MAX_VARIANT_BYTES
        ):
            return serialized
    return _serialize_resources(
        [
            _prune_for_validation(resource, (_get_resource_type(resource),))
            for resource in resources
        ],
        MAX_STRING_CODE_UNITS,
    )


def _parse_json(text: str) -> object:
    """Parse strict JSON. If the recursion limit is hit, validate deeply nested values separately, innermost first."""
    parse = partial(
        json.loads,
        parse_int=RawNumber,
        parse_float=RawNumber,
        parse_constant=_reject_json_constant,
    )
    try:
        return parse(text)
    except RecursionError:
        fragment_stack, depth, position = [[]], 0, 0
    for token in STRING_OR_BRACKET.finditer(text):
        if token["opens"] and (depth := depth + 1) % MAX_DEPTH == 0:
            fragment_stack[-1].append(text[position : token.start()])
            fragment_stack.append([])
            position = token.start()
        elif (
            token["closes"]
            and (depth := depth - 1) % MAX_DEPTH == MAX_DEPTH - 1
            and len(fragment_stack) > 1
        ):
            parse("".join([*fragment_stack.pop(), text[position : token.end()]]))
            fragment_stack[-1].append("[]")
            position = token.end()
    if len(fragment_stack) > 1:
        raise ValueError("The document is cut off.")
    return parse("".join([*fragment_stack[0], text[position:]]))


def _get_resource_type(resource: object) -> str | None:
    resource_type = resource.get("resourceType") if isinstance(resource, dict) else None
    return resource_type if isinstance(resource_type, str) else None


def _prune_for_validation(value: object, path: tuple) -> object:
    """Prune the value at ``path`` to its resource type and stored fields, preserving the JSON type of invalid ones."""
    if not isinstance(value, dict):
        return [] if isinstance(value, list) else value
    retained_keys = (
        name
        for name in value
        if (*path, name) in VALIDATED_PATHS
        or (name == "resourceType" and len(path) == 1)
    )
    return {
        name: _prune_for_validation(value[name], (*path, name))
        for name in retained_keys
    }


def _serialize_resources(resources: list, max_units: int) -> str:
    first_patient = next(
        (
            resource
            for resource in resources
            if _get_resource_type(resource) == "Patient"
        ),
        None,
    )
    entries = (
        f'{{"resource":{_serialize_resource(resource, first_patient, max_units)}}}'
        for resource in resources
    )
    return f'[{{"entry":[{",".join(entries)}]}}]'


def _serialize_resource(
    resource: object, first_patient: dict | None, max_units: int
) -> str:
    if not isinstance(resource, dict):
        return "null"
    if resource is first_patient:
        return _serialize_value(resource, ("Patient",), max_units)
    resource_type = _get_resource_type(resource)
    required_fields = {
        name: resource[name]
        for name in (*COMMON_FIELDS, *FIELDS_BY_TYPE.get(resource_type, ()))
        if name in resource
    }
    return _serialize_value(
        required_fields,
        (resource_type if resource_type in FIELDS_BY_TYPE else None,),
        max_units,
    )


def _serialize_value(value: object, path: tuple, max_units: int) -> str:
    """Serialize the value at ``path`` to JSON, dropping oversized keys and non-stored strings over ``max_units``."""
    if len(path) >= MAX_DEPTH:
        return "[]"
    if not _fits_utf16_limit(value, max_units) and path not in STORED_PATHS:
        return "null"
    if isinstance(value, list):
        return f"[{','.join(_serialize_value(child, (*path, None), max_units) for child in value)}]"
    if isinstance(value, dict):
        retained_keys = (
            name
            for name, child in value.items()
            if _fits_utf16_limit(child, max_units) or (*path, name) in VALIDATED_PATHS
        )
        retained_keys = (
            name for name in retained_keys if _fits_utf16_limit(name, MAX_KEY_UNITS)
        )
        members = (
            f"{json.dumps(name)}:{_serialize_value(value[name], (*path, name), max_units)}"
            for name in retained_keys
        )
        return f"{{{','.join(members)}}}"
    if not isinstance(value, RawNumber) or (
        len(value) > MAX_NUMBER_UNITS and path[0] == "Patient"
    ):
        return json.dumps(value)
    if path == ("Patient", "id") and len(value.lstrip("-")) > MAX_EXACT_DIGITS:
        return json.dumps(value)
    return (
        value
        if len(value) <= MAX_NUMBER_UNITS
        else repr(float(value)).replace("inf", "1e999")
    )


def _fits_utf16_limit(value: object, max_units: int) -> bool:
    if type(value) is not str or 2 * len(value) <= max_units:
        return True
    return (
        len(value) <= max_units
        and len(value.encode("utf-16-le", "surrogatepass")) <= 2 * max_units
    )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")
