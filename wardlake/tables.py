"""Table names and explicit schemas. Schemas are never inferred from data."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Table:
    """A table's name and its schema as a Spark DDL string. Its files are sorted by the lookup key ``looked_up_by``."""

    name: str
    schema: str
    looked_up_by: str | None = field(default=None, kw_only=True)

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split(maxsplit=1) for column in self.schema.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


@dataclass(frozen=True)
class KeyedTable(Table):
    """A table whose first column is its primary key."""

    @property
    def key(self) -> str:
        return self.columns[0]


@dataclass(frozen=True)
class StoredTable(KeyedTable):
    """A table populated by the loader: ``item`` names its entity column and ``detail`` its attribute column."""

    item: str
    detail: str | None

    @property
    def value_columns(self) -> list[str]:
        """All columns except the surrogate key ``id``, which is only meaningful in the store that generated it."""
        return [column for column in self.columns if column != "id"]


@dataclass(frozen=True)
class FactTable(StoredTable):
    """Conditions or medications: one row per bundle entry of ``resource_type`` with a ``concept`` text."""

    kind: str
    resource_type: str
    concept: str


PATIENTS = StoredTable(
    "patients",
    "patient_id STRING, gender STRING, ingested_at TIMESTAMP",
    looked_up_by="patient_id",
    item="patient_id",
    detail="gender",
)
CONDITIONS = FactTable(
    "conditions",
    "id BIGINT, patient_id STRING, condition_text STRING, ingested_at TIMESTAMP",
    looked_up_by="patient_id",
    item="patient_id",
    detail="condition_text",
    kind="condition",
    resource_type="Condition",
    concept="code",
)
MEDICATIONS = FactTable(
    "medications",
    "id BIGINT, patient_id STRING, medication_text STRING, ingested_at TIMESTAMP",
    looked_up_by="patient_id",
    item="patient_id",
    detail="medication_text",
    kind="medication",
    resource_type="MedicationRequest",
    concept="medicationCodeableConcept",
)
LEDGER = StoredTable(
    "processed_files",
    "file_name STRING, ingested_at TIMESTAMP",
    looked_up_by="file_name",
    item="file_name",
    detail=None,
)

FACT_TABLES = (CONDITIONS, MEDICATIONS)
CLINICAL_TABLES = (PATIENTS, *FACT_TABLES)
STORED_TABLES = (*CLINICAL_TABLES, LEDGER)

# The published summary of each clinical table holds the value counts of that table's detail column.
SUMMARY_BY_FACT_TABLE = {
    CONDITIONS: KeyedTable(
        "aggregated_conditions",
        "condition_text STRING, count BIGINT, ingested_at TIMESTAMP",
    ),
    MEDICATIONS: KeyedTable(
        "aggregated_medications",
        "medication_text STRING, count BIGINT, ingested_at TIMESTAMP",
    ),
    PATIENTS: KeyedTable(
        "gender_stats", "gender STRING, count BIGINT, ingested_at TIMESTAMP"
    ),
}
SUMMARY_TABLES = tuple(SUMMARY_BY_FACT_TABLE.values())
TARGET_TABLES = (*STORED_TABLES, *SUMMARY_TABLES)

DELIVERIES = KeyedTable(
    "bundle_files",
    "delivery_id BIGINT, file_name STRING, arrived_at TIMESTAMP, content BINARY",
)
LISTING = Table(
    "source_listing",
    "name STRING, type STRING, size BIGINT, sha STRING, listed_at TIMESTAMP",
)
TRANSFERS = KeyedTable(
    "transfer_files", "transfer_id BIGINT, table_name STRING, content STRING"
)
EXPORTS = KeyedTable(
    "export_files",
    "file_id BIGINT, export_id BIGINT, table_name STRING, content STRING",
)
REQUESTS = Table(
    "drilldown_requests",
    "request_id BIGINT, kind STRING, fact_text STRING, requested_at TIMESTAMP",
)


def get_fact_table(kind: str) -> FactTable:
    """Return the fact table for ``kind``, which must be ``'condition'`` or ``'medication'``."""
    for table in FACT_TABLES:
        if table.kind == kind:
            return table
    raise ValueError(
        f"Unknown kind of fact {kind!r}; expected 'condition' or 'medication'."
    )
