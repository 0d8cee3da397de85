"""Naive row-by-row reference implementations used to verify the Spark jobs."""

import json
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import datetime
from functools import cache

from tests.support import read_table
from wardlake.tables import (
    CONDITIONS,
    DELIVERIES,
    FACT_TABLES,
    LEDGER,
    LISTING,
    PATIENTS,
    STORED_TABLES,
)

FACT_TYPES = {
    "Condition": ("condition", "code"),
    "MedicationRequest": ("medication", "medicationCodeableConcept"),
}


def clean(text):
    return text.translate(str.maketrans("/\\[]", "--()"))


def get_string_at(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, str) else None


@dataclass
class Delivery:
    delivery_id: int
    file_name: str
    arrived_at: datetime
    content: bytes
    status: str = "error"
    resources: list = field(default_factory=list)
    patient_pos: int | None = None
    patient_id: str | None = None
    gender: str | None = None
    facts: list = field(default_factory=list)

    def of_type(self, resource_type):
        return [
            (pos, resource)
            for pos, resource in enumerate(self.resources)
            if resource.get("resourceType") == resource_type
        ]

    def texts(self, kind):
        return [clean(text) for _, fact_kind, text in self.facts if fact_kind == kind]


def _require_type(value, expected_type):
    if not isinstance(value, expected_type):
        raise ValueError(value)
    return value


def classify_delivery(delivery):
    """Set a delivery's status and, if it is valid, its patient fields and ``(pos, kind, raw_text)`` facts."""
    try:
        root = json.loads(
            delivery.content.decode(),
            parse_constant=lambda constant: _require_type(constant, ()),
        )
        entries = _require_type(_require_type(root, dict).get("entry", []), list)
        delivery.resources = [
            _require_type(_require_type(entry, dict).get("resource", {}), dict)
            for entry in entries
        ]
        if not delivery.of_type("Patient"):
            delivery.status = "no_patient"
            return delivery
        patient_pos, patient = delivery.of_type("Patient")[0]
        values = [
            _require_type(value, str | int | None)
            for value in (patient.get("id"), patient.get("gender", "unknown"))
        ]
        facts = [
            (
                pos,
                kind,
                _require_type(
                    _require_type(resource.get(concept, {}), dict).get("text", ""), str
                ),
            )
            for resource_type, (kind, concept) in FACT_TYPES.items()
            for pos, resource in delivery.of_type(resource_type)
        ]
    except ValueError:
        return delivery
    delivery.status, delivery.patient_pos = "ok", patient_pos
    delivery.patient_id, delivery.gender = (
        None if value is None else str(value) for value in values
    )
    delivery.facts = sorted(fact for fact in facts if fact[2])
    return delivery


@cache
def deliveries(folder):
    """Return all deliveries, classified and sorted in load order."""
    classified = (
        classify_delivery(Delivery(*row)) for row in read_table(folder, DELIVERIES)
    )
    return sorted(
        classified,
        key=lambda delivery: (
            delivery.arrived_at,
            delivery.file_name,
            delivery.delivery_id,
        ),
    )


def get_accepted_deliveries(folder):
    return [delivery for delivery in deliveries(folder) if delivery.status == "ok"]


def get_ledger_file_names(folder):
    return {name for name, _ in read_table(folder, LEDGER)}


def get_listed_file_names(folder):
    return {
        name
        for name, kind, *_ in read_table(folder, LISTING)
        if kind == "file" and (name or "").endswith(".json")
    }


def simulate_load(batch, loaded_names=(), known_ids=()):
    """Simulate a sequential load and return ``(delivery, status, is_new_patient)`` for each ``.json`` delivery."""
    seen_names = set(loaded_names)
    seen_ids = set(known_ids)
    outcomes = []
    for delivery in batch:
        if not delivery.file_name.endswith(".json"):
            continue
        status = "skipped" if delivery.file_name in seen_names else delivery.status
        is_new = status == "ok" and (
            delivery.patient_id is None or delivery.patient_id not in seen_ids
        )
        if status == "ok":
            seen_names.add(delivery.file_name)
            seen_ids.add(delivery.patient_id)
        outcomes.append((delivery, status, is_new))
    return outcomes


def simulate_store_load(folder, batch=None):
    known_ids = [row[0] for row in read_table(folder, PATIENTS)]
    return simulate_load(
        deliveries(folder) if batch is None else batch,
        get_ledger_file_names(folder),
        known_ids,
    )


def loaded(outcomes):
    return [delivery for delivery, status, _ in outcomes if status == "ok"]


def get_valid_rows(folder):
    """Return the rows that a migration retains from each stored table, without fact ids."""
    rows = {table: read_table(folder, table) for table in STORED_TABLES}
    patient_ids = {row[0] for row in rows[PATIENTS] if row[0]}
    rows[PATIENTS] = [row for row in rows[PATIENTS] if row[0]]
    for table in FACT_TABLES:
        rows[table] = [row[1:] for row in rows[table] if row[1] in patient_ids]
    return rows


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def get_texts_by_patient(folder, table=CONDITIONS):
    """Map each non-null patient id to its distinct texts."""
    by_patient = group_by_key(read_table(folder, table), lambda row: row[1])
    return {
        patient_id: {row[2] for row in rows}
        for patient_id, rows in by_patient.items()
        if patient_id is not None
    }


def holders(sets_by_key):
    """Build an inverted index from each element to the keys of the sets that contain it."""
    inverted_index = defaultdict(set)
    for key, elements in sets_by_key.items():
        for element in elements:
            inverted_index[element].add(key)
    return dict(inverted_index)


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component = {node: {node} for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            merged = component[a] | component[b]
            component.update(dict.fromkeys(merged, merged))
    return component
