"""Test the delivery reports against a pure-Python reference implementation."""

import hashlib
import json
import re
from collections import Counter

import pytest

from tests import awkward, by_hand
from tests.by_hand import get_accepted_deliveries, clean, group_by_key, get_string_at
from tests.support import RUN_TIME, assert_same_rows, read_table, collect_rows
from wardlake.plans.arrival import QUARANTINE, classify_bundles
from wardlake.reports import audits, extraction, files, identity, previews
from wardlake.sources.store import Store
from wardlake.tables import FACT_TABLES, LEDGER, PATIENTS

TABLE_BY_RESOURCE_TYPE = {"Condition": "conditions", "MedicationRequest": "medications"}


def iter_bundle_entries(data_dir):
    for delivery in get_accepted_deliveries(data_dir):
        for pos, resource in enumerate(delivery.resources):
            resource_type = get_string_at(resource, "resourceType")
            route = (
                "patients"
                if pos == delivery.patient_pos
                else TABLE_BY_RESOURCE_TYPE.get(resource_type, "ignored")
            )
            yield delivery, pos, resource, resource_type, route


def ranking(counts):
    return {
        text: rank
        for rank, text in enumerate(
            sorted(counts, key=lambda text: (-counts[text], text)), start=1
        )
    }


def test_classifies_edge_case_bundles(spark, awkward_data):
    bundles_by_status = {
        "ok": awkward.VALID_BUNDLES,
        "no_patient": awkward.BUNDLES_WITHOUT_PATIENT,
        "error": awkward.MALFORMED_BUNDLES,
    }
    expected = [
        (f"{name}.json", status)
        for status, bundles in bundles_by_status.items()
        for name in bundles
    ]
    first_deliveries_df = classify_bundles(spark, awkward_data).filter(
        f"delivery_id <= {len(expected)}"
    )
    assert_same_rows(first_deliveries_df.select("file_name", "status"), expected)


def test_rejected_deliveries_have_reason_and_are_quarantined(spark, data, tmp_path):
    classified_df = classify_bundles(spark, data, str(tmp_path)).selectExpr(
        "delivery_id", "status", "reason > ''"
    )
    deliveries = by_hand.deliveries(data)
    assert_same_rows(
        classified_df,
        [(d.delivery_id, d.status, d.status != "ok" or None) for d in deliveries],
    )
    quarantine_df = (
        Store(spark, tmp_path)
        .read(QUARANTINE)
        .select("delivery_id", "status", "content")
    )
    assert_same_rows(
        quarantine_df,
        [(d.delivery_id, d.status, d.content) for d in deliveries if d.status != "ok"],
    )


def test_scan_bundles(spark, data):
    def get_validity_and_entry_count(content):
        try:
            root = json.loads(content.decode(), parse_constant=int)
        except ValueError:
            return False, None
        entries = root.get("entry") if isinstance(root, dict) else None
        return True, len(entries) if isinstance(entries, list) else None

    expected = [
        (
            d.delivery_id,
            d.file_name,
            len(d.content),
            *get_validity_and_entry_count(d.content),
        )
        for d in by_hand.deliveries(data)
    ]
    assert_same_rows(extraction.scan_bundles(spark, data), expected)


def test_explode_entries_and_route_resources(spark, data):
    entries = [
        (d.delivery_id, pos, resource_type, get_string_at(resource, "id"), route)
        for d, pos, resource, resource_type, route in iter_bundle_entries(data)
    ]
    assert_same_rows(extraction.explode_entries(spark, data), entries)
    route_counts = Counter((entry[0], entry[-1]) for entry in entries)
    assert_same_rows(
        extraction.route_resources(spark, data),
        [(*key, n) for key, n in route_counts.items()],
    )


def test_bundle_is_attributed_to_first_patient(spark, data):
    expected = [
        (d.delivery_id, d.patient_pos, d.patient_id, d.gender)
        for d in get_accepted_deliveries(data)
    ]
    assert_same_rows(extraction.extract_patients(spark, data), expected)
    actual = {
        (delivery_id, pos): json.loads(text)
        for delivery_id, pos, text in collect_rows(
            extraction.first_patient(spark, data)
        )
    }
    assert actual == {
        (d.delivery_id, d.patient_pos): d.resources[d.patient_pos]
        for d in get_accepted_deliveries(data)
    }


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        ("condition", extraction.extract_conditions),
        ("medication", extraction.extract_medications),
    ],
)
def test_extracted_facts(spark, data, kind, query):
    expected = [
        (d.delivery_id, pos, d.patient_id, clean(text))
        for d in get_accepted_deliveries(data)
        for pos, k, text in d.facts
        if k == kind
    ]
    assert_same_rows(query(spark, data), expected)


def test_raw_and_cleaned_spellings(spark, data):
    facts = [
        (d.delivery_id, *fact)
        for d in get_accepted_deliveries(data)
        for fact in d.facts
    ]
    assert_same_rows(extraction.drop_empty_text(spark, data), facts)
    spellings = [
        (kind, text, clean(text), n)
        for (kind, text), n in Counter(fact[2:] for fact in facts).items()
    ]
    assert_same_rows(extraction.cleaned_texts(spark, data), spellings)
    spelling_groups = group_by_key(spellings, lambda row: (row[0], row[2])).values()
    assert_same_rows(
        audits.merged_spellings(spark, data),
        [row for rows in spelling_groups if len(rows) > 1 for row in rows],
    )


def test_extraction_coverage(spark, data):
    def get_type_and_outcome(entry):
        delivery, pos, resource, resource_type, route = entry
        if route == "patients" or any(pos == fact[0] for fact in delivery.facts):
            return resource_type, "extracted"
        if route == "medications" and "medicationReference" in resource:
            return resource_type, "reference_only"
        if route != "ignored":
            return resource_type, "no_text"
        return resource_type, (
            "later_patient" if resource_type == "Patient" else "other_type"
        )

    expected = [
        (*key, len(entries), len({entry[0].delivery_id for entry in entries}))
        for key, entries in group_by_key(
            iter_bundle_entries(data), get_type_and_outcome
        ).items()
    ]
    assert_same_rows(audits.extraction_coverage(spark, data), expected)


def test_misattributed_facts(spark, data):
    expected = []
    for d in get_accepted_deliveries(data):
        patient_ids = [
            get_string_at(resource, "id") for _, resource in d.of_type("Patient")
        ]
        for pos, kind, _ in d.facts:
            subject = get_string_at(d.resources[pos], "subject", "reference")
            if (
                subject is not None
                and (subject := re.sub("^(urn:uuid:|Patient/)", "", subject))
                != d.patient_id
            ):
                expected.append(
                    (
                        d.delivery_id,
                        pos,
                        kind,
                        d.patient_id,
                        subject,
                        subject in patient_ids,
                    )
                )
    assert_same_rows(audits.misattributed_facts(spark, data), expected)


def test_referenced_medications(spark, data):
    expected = []
    for d in get_accepted_deliveries(data):
        reversed_medications = reversed(d.of_type("Medication"))
        text_by_reference = {
            f"Medication/{resource.get('id')}": get_string_at(resource, "code", "text")
            for _, resource in reversed_medications
        }
        for pos, request in d.of_type("MedicationRequest"):
            reference = get_string_at(request, "medicationReference", "reference")
            if reference is not None and not get_string_at(
                request, "medicationCodeableConcept", "text"
            ):
                expected.append(
                    (
                        d.delivery_id,
                        pos,
                        d.patient_id,
                        clean(text_by_reference.get(reference) or "") or None,
                    )
                )
    assert_same_rows(audits.referenced_medications(spark, data), expected)


def test_gender_conflicts(spark, data):
    stored_pairs = {row[:2] for row in read_table(data, PATIENTS)}
    delivery_counts = Counter(
        (d.patient_id, d.gender) for d in get_accepted_deliveries(data)
    )
    expected = [
        (*pair, pair in stored_pairs, delivery_counts[pair])
        for patient_id, pairs in group_by_key(
            stored_pairs | set(delivery_counts), lambda pair: pair[0]
        ).items()
        if patient_id is not None and len(pairs) > 1
        for pair in pairs
    ]
    assert_same_rows(audits.gender_conflicts(spark, data), expected)


def test_duplicate_bundles(spark, data):
    expected = []
    for content, (first, *duplicates) in group_by_key(
        get_accepted_deliveries(data), lambda d: d.content
    ).items():
        if duplicate_names := {d.file_name for d in duplicates} - {first.file_name}:
            checksum = hashlib.sha256(content).hexdigest()
            expected.append((checksum, first.file_name, first.file_name, 0))
            expected += [
                (checksum, name, first.file_name, len(first.facts))
                for name in duplicate_names
            ]
    assert_same_rows(files.duplicate_bundles(spark, data), expected)


def test_changed_files(spark, data):
    expected = []
    for name, versions in group_by_key(
        get_accepted_deliveries(data), lambda d: d.file_name
    ).items():
        old, new = versions[0], versions[-1]
        if old.content != new.content:
            old_facts, new_facts = (
                Counter((kind, clean(text)) for _, kind, text in d.facts)
                for d in (old, new)
            )
            patient_changed = (old.patient_id, old.gender) != (
                new.patient_id,
                new.gender,
            )
            expected.append(
                (
                    name,
                    old.delivery_id,
                    new.delivery_id,
                    patient_changed,
                    (new_facts - old_facts).total(),
                    (old_facts - new_facts).total(),
                )
            )
    assert_same_rows(files.changed_files(spark, data), expected)


def test_backlog_and_run_summary(spark, data):
    listed_names = by_hand.get_listed_file_names(data)
    ledger_names = by_hand.get_ledger_file_names(data)
    deliveries_by_name = group_by_key(by_hand.deliveries(data), lambda d: d.file_name)
    backlog, outcome_counts = [], Counter()
    for name in listed_names | ledger_names | set(deliveries_by_name):
        statuses = [d.status for d in deliveries_by_name[name]]
        if name in ledger_names or name not in listed_names:
            state = "loaded" if name in ledger_names else "unlisted"
        elif statuses:
            state = "ready" if "ok" in statuses else "rejected"
            outcome_counts["ok" if "ok" in statuses else statuses[-1]] += 1
        else:
            state = "not_fetched"
        backlog.append(
            (
                name,
                name in listed_names,
                len(statuses),
                len(statuses) - statuses.count("ok"),
                state,
            )
        )
    assert_same_rows(files.file_backlog(spark, data), backlog)
    summary = (
        len(listed_names),
        len(listed_names - ledger_names),
        outcome_counts.total(),
        outcome_counts["ok"],
        outcome_counts["error"],
        outcome_counts["no_patient"],
    )
    assert_same_rows(files.ingest_run_summary(spark, data), [summary])


def test_linked_patient_ids(spark, data):
    mentions = {
        (d.file_name, get_string_at(resource, "id"))
        for d in get_accepted_deliveries(data)
        for _, resource in d.of_type("Patient")
    }
    mentions_by_file = group_by_key(
        [mention for mention in mentions if mention[1]], lambda mention: mention[0]
    )
    edges = [
        (a, b)
        for file_mentions in mentions_by_file.values()
        for _, a in file_mentions
        for _, b in file_mentions
    ]
    components = by_hand.find_connected_components({a for a, _ in edges}, edges)
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert_same_rows(identity.linked_patient_ids(spark, data), expected)


def test_top_facts_from_bundles(spark, data):
    loaded = by_hand.loaded(by_hand.simulate_load(by_hand.deliveries(data)))
    expected = []
    for table in FACT_TABLES:
        counts = Counter(text for d in loaded for text in d.texts(table.kind))
        expected += [
            (table.kind, rank, text, counts[text])
            for text, rank in ranking(counts).items()
            if rank <= 10
        ]
    assert_same_rows(previews.top_facts_from_bundles(spark, data), expected)


def test_patient_and_ledger_previews(spark, data):
    outcomes = by_hand.simulate_store_load(data)
    new_patients = [
        (d.patient_id, d.gender, d.file_name) for d, _, is_new in outcomes if is_new
    ]
    assert_same_rows(previews.insert_new_patients(spark, data), new_patients)
    loaded = by_hand.loaded(outcomes)
    ledger = read_table(data, LEDGER) + [(d.file_name, RUN_TIME) for d in loaded]
    assert_same_rows(previews.mark_files_processed(spark, data), ledger)
    latencies = [
        (
            d.file_name,
            d.arrived_at,
            RUN_TIME,
            int((RUN_TIME - d.arrived_at).total_seconds()),
        )
        for d in loaded
    ]
    assert_same_rows(previews.stamp_ingestion_time(spark, data), latencies)


def test_assign_row_ids(spark, data):
    loaded = by_hand.loaded(by_hand.simulate_store_load(data))
    expected = []
    for table in FACT_TABLES:
        first_id = max((row[0] for row in read_table(data, table)), default=0) + 1
        facts = [
            (d.file_name, pos)
            for d in loaded
            for pos, kind, _ in d.facts
            if kind == table.kind
        ]
        expected += [
            (table.kind, row_id, *fact)
            for row_id, fact in enumerate(facts, start=first_id)
        ]
    assert_same_rows(previews.assign_row_ids(spark, data), expected)


def test_dashboard_rank_changes(spark, data):
    loaded = by_hand.loaded(by_hand.simulate_store_load(data))
    expected = []
    for table in FACT_TABLES:
        old_counts = Counter(row[2] for row in read_table(data, table))
        new_counts = old_counts + Counter(
            text for d in loaded for text in d.texts(table.kind)
        )
        old_ranks = ranking(old_counts)
        expected += [
            (
                table.kind,
                text,
                old_counts[text],
                new_counts[text],
                old_ranks.get(text),
                rank,
            )
            for text, rank in ranking(new_counts).items()
            if min(rank, old_ranks.get(text, rank)) <= 10
        ]
    assert_same_rows(previews.dashboard_rank_changes(spark, data), expected)
