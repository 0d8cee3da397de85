"""Build each patient's clinical timeline, including the dates, measurements and ages that the loader drops."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    lit,
    nullif,
    schema_of_variant,
    when,
)

from wardlake.functions.text import clean_text
from wardlake.functions.times import age_in_years, parse_date_prefix
from wardlake.operators.bundles import (
    parse_accepted_bundles,
    bundle_entries,
    is_bundle_name,
    resources_of_type,
)
from wardlake.operators.keyed import first_per_key, filter_by_id_bitmap
from wardlake.operators.loading import LOAD_ORDER
from wardlake.operators.numbering import number_rows_per_key
from wardlake.session import scratch_table
from wardlake.sources.store import Store
from wardlake.tables import DELIVERIES, Table

TIMELINE = Table(
    "clinical_timeline",
    "delivery_id BIGINT, pos INT, patient_id STRING, event_no BIGINT, resource_type STRING, event_date DATE, "
    "event_text STRING, value DOUBLE, unit STRING, age INT",
    looked_up_by="patient_id",
)

# The resource types treated as events, mapped to their (date, text) field expressions.
EVENT_FIELDS = {
    "Condition": ("resource.onsetDateTime", "resource.code.text"),
    "MedicationRequest": (
        "resource.authoredOn",
        "resource.medicationCodeableConcept.text",
    ),
    "Observation": ("resource.effectiveDateTime", "resource.code.text"),
    "Encounter": ("resource.period.start", "get(resource.type, 0).text"),
}
EVENT_SCHEMA = (
    "onsetDateTime: string, authoredOn: string, effectiveDateTime: string, period: struct<start: string>, "
    "code: struct<text: string>, medicationCodeableConcept: struct<text: string>, type: array<struct<text: string>>, "
    "valueQuantity: struct<value: variant, unit: string>"
)


def clinical_timeline(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Write the timeline of all patients in ``bundle_files`` to the ``output`` store, and return that table."""
    output_store = Store.at_or_new(spark, output, TIMELINE.name)
    output_store.replace(
        {TIMELINE: history(Store(spark, path).read_documents(DELIVERIES))}
    )
    return output_store.read(TIMELINE)


def history(deliveries: DataFrame) -> DataFrame:
    """Return one ``TIMELINE`` row per event in the first accepted delivery of each file name.

    Events are conditions, medication requests, observations and encounters. Dates are taken as written, ignoring the
    time zone. Missing or malformed fields are null, as is ``age`` for events before birth. ``event_no`` numbers a
    patient's events from 1 across files, ordered by date with nulls last; it is null if the patient id is null.
    Each file is parsed once, and only the extracted values are shuffled.
    """
    entries = scratch_table(_entries(deliveries.filter(is_bundle_name("file_name"))))
    first_deliveries = first_per_key(
        entries.filter("resource_type = 'Patient'").select(*LOAD_ORDER),
        ["file_name"],
        LOAD_ORDER,
    )
    events = filter_by_id_bitmap(
        entries.filter("resource_type != 'Patient'"), first_deliveries, DELIVERIES.key
    ).drop(*LOAD_ORDER[:2])
    sort_order = [asc_nulls_last("event_date"), "delivery_id", "pos"]
    return number_rows_per_key(events, "patient_id", sort_order, "event_no").select(
        *TIMELINE.columns
    )


def _entries(deliveries: DataFrame) -> DataFrame:
    """Extract each accepted delivery's events, plus its first Patient so that deliveries without events still appear."""
    birth_date = parse_date_prefix(
        resources_of_type("Patient", "birthDate: string")[0]["birthDate"]
    )
    entries = bundle_entries(
        parse_accepted_bundles(deliveries).withColumn("born", birth_date), EVENT_SCHEMA
    )
    event_date = parse_date_prefix(_event_field_by_type(0))
    quantity = col("resource.valueQuantity.value")
    is_numeric = schema_of_variant(quantity).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return entries.filter(
        col("resource_type").isin(*EVENT_FIELDS) | expr("pos = patient_pos")
    ).select(
        *LOAD_ORDER,
        "pos",
        "patient_id",
        "resource_type",
        event_date.alias("event_date"),
        nullif(clean_text(_event_field_by_type(1)), lit("")).alias("event_text"),
        when(is_numeric, quantity.try_cast("double")).alias("value"),
        "resource.valueQuantity.unit",
        age_in_years(col("born"), event_date).alias("age"),
    )


def _event_field_by_type(field_index: int) -> Column:
    cases = (
        f"WHEN '{resource_type}' THEN {fields[field_index]}"
        for resource_type, fields in EVENT_FIELDS.items()
    )
    return expr(f"CASE resource_type {' '.join(cases)} END")
