"""A small edge-case dataset. All of the data, including the corrupted files, is synthetic."""

import hashlib
import random

from tests.support import (
    ABSENT,
    bundle,
    condition,
    day,
    add_row_ids,
    patient,
    prescription,
    resource,
)
from wardlake.tables import (
    CONDITIONS,
    DELIVERIES,
    LEDGER,
    LISTING,
    MEDICATIONS,
    PATIENTS,
    REQUESTS,
    SUMMARY_BY_FACT_TABLE,
    TRANSFERS,
)

VALID_BUNDLE = bundle(patient("q"), condition("Asthma"))


def medication_request_with_reference(reference, **fields):
    return resource(
        "MedicationRequest", medicationReference={"reference": reference}, **fields
    )


def coded(text, code):
    return resource(
        "Condition",
        code={"text": text, "coding": [{"code": code}, {"code": "ignored"}]},
    )


VALID_BUNDLES = {
    "repeats": bundle(
        patient("p1"),
        *[condition("Asthma")] * 2,
        condition("Otitis [left]"),
        prescription("Syrup 5 MG/ML"),
    ),
    "patient last": bundle(
        condition("Asthma"),
        prescription("Syrup 5 MG\\ML"),
        resource(
            "Observation",
            code={"text": "Asthma"},
            contained=[condition("Nested")["resource"]],
        ),
        patient("n2", "female"),
    ),
    "without texts": bundle(
        patient("n3", ABSENT),
        condition(""),
        resource("Condition"),
        resource("Condition", code={}),
        resource("MedicationRequest", medicationReference=None),
        resource("MedicationRequest"),
        {},
        {"resource": {}},
    ),
    "null gender": bundle(patient("n4", None), condition(" ")),
    "other gender": bundle(patient("p1", "female"), condition("Otitis (left)")),
    "two patients": bundle(
        patient("n5", "Male"),
        patient("n6", ["spoilt"]),
        patient({}, "female"),
        patient(8),
        condition("asthma", subject={"reference": "urn:uuid:n6"}),
        condition("Gout", subject={"reference": "Patient/n5"}),
        condition("Gout", subject={"reference": "Patient/Patient/n5"}),
        prescription("Salve", subject={"reference": "8"}),
        prescription("Salve", subject={"reference": 8}),
        prescription("", subject={"reference": "someone"}),
    ),
    "chained": bundle(patient("n6"), patient("n7"), patient("")),
    "absent id": bundle(patient(ABSENT), condition("x", subject={"reference": ""})),
    "null id": bundle(patient(None)),
    "empty id": bundle(patient("")),
    "integer id": bundle(patient(12345678901234567890123)),
    "other shapes": bundle(
        patient("n8"),
        resource("Observation", code=None),
        resource("Questionnaire", code=[1], id=5),
        resource("condition", code={"text": 5}),
        resource(7, id="seven"),
        resource(None),
        resource("Condition", code={"text": "Gout"}, medicationCodeableConcept=None),
    ),
    "medication references": bundle(
        medication_request_with_reference("Medication/m1"),
        medication_request_with_reference(
            "Medication/m2", medicationCodeableConcept={"text": ""}
        ),
        medication_request_with_reference("Medication/m3"),
        medication_request_with_reference("m1"),
        medication_request_with_reference(1),
        medication_request_with_reference(
            "Medication/m1", medicationCodeableConcept={"text": "Own text"}
        ),
        resource("Medication", id="m1", code={"text": "Drops [eye] 1/2"}),
        resource("Medication", id="m1", code={"text": "Second of its id"}),
        resource("Medication", id="m2", code={"text": 2}),
        resource("Observation", id="m3", code={"text": "No medication"}),
        patient("n9"),
    ),
    "coded": bundle(
        patient("n10"),
        *[coded("Asthma", "45")] * 2,
        coded("Asthma", "11"),
        coded("Gout", 7),
    ),
    "repeated keys": b'{"entry": 1, "entry": [{"resource": {"resourceType": "Patient", "id": {}, "id": "r"}}]}',
    "escapes": b' \r\n{"\\u0065ntry": [{"resource": {"resourceType": "Patient", "id": "\\ud83d\\ude00\\/"}}]}\t\n',
    "escaped type": b'{"entry": [{"resource": {"resourceType": "P\\u0061tient", "id": "e"}}]}',
    "_underscore": bundle(patient("n11"), condition('Line\r\nbreak, "quoted"')),
    ".dot": bundle(patient("n12")),
    "José 100% +a,b's [1]*": bundle(
        patient("n13", "não informado"), prescription("薬")
    ),
}

BUNDLES_WITHOUT_PATIENT = {
    "empty object": b"{}",
    "no entries": bundle(),
    "spoilt fact only": bundle(condition(None)),
    "lower case": bundle(resource("patient", id="q")),
    "other key case": b'{"Entry": [{"resource": {"resourceType": "Patient"}}]}',
}

MALFORMED_BUNDLES = {
    "no bytes": b"",
    "white space": b" \n",
    "cut off": VALID_BUNDLE[:-3],
    "trailing text": VALID_BUNDLE + b" xx",
    "trailing brackets": VALID_BUNDLE + b"]}",
    "trailing element": VALID_BUNDLE + b",1]",
    "two documents": VALID_BUNDLE + VALID_BUNDLE,
    "two values": VALID_BUNDLE + b"," + VALID_BUNDLE,
    "trailing comma": VALID_BUNDLE[:-2] + b",]}",
    "byte order mark": b"\xef\xbb\xbf" + VALID_BUNDLE,
    "invalid byte": VALID_BUNDLE.replace(b"Asthma", b"Asthm\xe9"),
    "control character": VALID_BUNDLE.replace(b"Asthma", b"Ast\thma"),
    "single quotes": VALID_BUNDLE.replace(b'"', b"'"),
    "not a number": VALID_BUNDLE[:-1] + b', "x": NaN}',
    "root array": b"[" + VALID_BUNDLE + b"]",
    "root null": b"null",
    "null entry list": b'{"entry": null}',
    "entry object": b'{"entry": {}}',
    "null element": bundle(patient("q"), None),
    "number element": bundle(5),
    "null resource": bundle(patient("q"), {"resource": None}),
    "array resource": bundle({"resource": []}),
    "object id": bundle(patient({})),
    "array gender": bundle(patient("q", [])),
    "null text": bundle(patient("q"), condition(None)),
    "number text": bundle(patient("q"), prescription(5)),
    "null concept": bundle(patient("q"), resource("Condition", code=None)),
    "string concept": bundle(
        patient("q"), resource("MedicationRequest", medicationCodeableConcept="x")
    ),
}

TEXTS = [
    "Asthma",
    "Gout",
    "Otitis (left)",
    "asthma",
    "Asthma ",
    "Astma",
    " ASTHMA\u00a0",
    "Café spots",
    "Cafe\u0301  spots",
    'Line\r\nbreak, "quoted"',
    'Line  break, "quoted"',
    "NULL",
    " ",
    "",
    "\U0001f600",
    "\uff21",
    "#1\t100%_",
    "long note " * 500,
    "long note " * 250 + "lang note " + "long note " * 249,
]
KNOWN_IDS = [f"p{number}" for number in range(60)]
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "P1",
    "p1 ",
    "#p\n1",
    *(f"orphan{number}" for number in range(7)),
]


def _build_delivery_rows():
    bundles = {**VALID_BUNDLES, **BUNDLES_WITHOUT_PATIENT, **MALFORMED_BUNDLES}
    rows = [
        (f"{name}.json", day(371 + n % 4, hours=n % 3), content)
        for n, (name, content) in enumerate(bundles.items())
    ]
    updated_bundle = bundle(
        patient("p1"),
        condition("Asthma"),
        condition("Otitis (left)"),
        prescription("Asthma"),
    )
    return add_row_ids(
        [
            *rows,
            ("repeats.json", day(375), updated_bundle),
            ("repeats.json", day(375, hours=1), b"broken"),
            ("null id.json", day(375), VALID_BUNDLES["null id"] + b" "),
            ("null gender.json", day(375), bundle(patient("n4"), patient("n5"))),
            ("cut off.json", day(375, hours=23, minutes=59), VALID_BUNDLE),
            ("no bytes.json", day(375), b"{}"),
            ("tie.json", day(372), b"broken"),
            ("tie.json", day(372), VALID_BUNDLE),
            ("tie.json", day(372), b"{}"),
            ("loaded.json", day(371), VALID_BUNDLE),
            ("loaded.json", day(372), b"broken"),
            ("unlisted.json", day(371), bundle(patient("n14"), condition("Gout"))),
            ("upper.JSON", day(370, hours=7, minutes=9), VALID_BUNDLE),
        ]
    )


def _compute_source_hash(content):
    return hashlib.sha1(b"blob %d\0%s" % (len(content), content)).hexdigest()


def _build_listing_rows(deliveries):
    rows = [
        (name, "file", len(content), _compute_source_hash(content), day(371, hours=n))
        for n, (_, name, _, content) in enumerate(deliveries)
        if name != "unlisted.json" and content != b"broken"
    ]
    edge_cases = [
        (None, "file"),
        ("unlisted.json", None),
        ("unlisted.json", "File"),
        ("folder.json", "dir"),
        ("space.json ", "file"),
        ("never delivered.json", "file"),
        ("../outside.json", "file"),
    ]
    return [
        *rows,
        *rows[:5],
        *((name, kind, None, None, day(371)) for name, kind in edge_cases),
    ]


def _build_fact_rows(seed):
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(TEXTS) + 1)]
    rows = [("p0", text, day(n)) for n, text in enumerate(TEXTS * 5)]
    for patient_id in KNOWN_IDS[:55] + EDGE_CASE_IDS:
        texts, load_day = rng.choices(
            TEXTS, weights, k=rng.randint(1, 8)
        ), rng.randrange(360)
        for replay in range(rng.choice([1, 1, 1, 2, 3])):
            rows += [
                (patient_id, text, day(load_day + replay, hours=1))
                for text in rng.sample(texts, len(texts))
            ]
    return add_row_ids(rows)


def _build_patient_rows():
    genders = ["male", "female"] * 5 + ["unknown", None, "", "Male", "fe\nmale"]
    rows = [
        (patient_id, genders[n % len(genders)], day(6 * n, hours=2))
        for n, patient_id in enumerate(KNOWN_IDS)
    ]
    edge_cases = [
        (patient_id, "female", day(3))
        for patient_id in [None] * 6 + ["", " ", "p1 ", "#p\n1"]
    ]
    return [
        *rows,
        rows[0],
        ("p1", "male", day(0)),
        ("p2", None, rows[2][2]),
        *edge_cases,
    ]


def _build_transfer_rows():
    fact_header = "patient_id,condition_text,ingested_at\r\n"
    timestamp = "2024-03-10 02:30:00"
    return add_row_ids(
        [
            (
                "conditions",
                f'{fact_header}a,"x, ""y""",{timestamp}\r\na, NULL ,{timestamp}\r\n,,\r\n,,\r\n"","""",{timestamp}\r\n',
            ),
            (
                "medications",
                f'{fact_header}b,"two\r\nlines",{timestamp}\r\nb,back\\slash,"{timestamp}"',
            ),
            ("patients", f"patient_id,gender,ingested_at\r\n#c,não,{timestamp}\r\n"),
            ("processed_files", f"file_name,ingested_at\r\nf.json,{timestamp}\r\n"),
            ("conditions", fact_header),
            ("conditions", ""),
            ("Conditions", f"{fact_header}a,x,{timestamp}\r\n"),
            ("processed_files", f"{fact_header}a,x,{timestamp}\r\n"),
            *(
                ("conditions", f"{fact_header}a,sound,{timestamp}\r\n{record}\r\n")
                for record in [
                    "",
                    "a,x",
                    f"a,x,{timestamp},",
                    f'a,"x,{timestamp}',
                    "a,x,pending",
                    "a,x,2024-02-30 10:00:00",
                    "a,x,2024-02-03",
                    "a,x,2024-2-3 10:00:00",
                    "a,x,2024-02-03 24:00:00",
                    f"a,x,{timestamp} ",
                ]
            ),
        ]
    )


def _build_request_rows():
    kinds = ["condition", "medication", "Condition", "", None]
    rows = add_row_ids(
        (kind, text, day(372)) for kind in kinds for text in [*TEXTS, "%", None]
    )
    return rows + rows[:3]


TABLES = {
    DELIVERIES: _build_delivery_rows(),
    LISTING: _build_listing_rows(_build_delivery_rows()),
    TRANSFERS: _build_transfer_rows(),
    REQUESTS: _build_request_rows(),
    PATIENTS: _build_patient_rows(),
    CONDITIONS: _build_fact_rows(seed=1),
    MEDICATIONS: _build_fact_rows(seed=2),
    LEDGER: [
        ("loaded.json", day(1)),
        ("old.json", day(200)),
        ("old.json ", day(201)),
        ('a,"b"\r.json', day(364)),
        ("", day(5)),
    ],
    SUMMARY_BY_FACT_TABLE[CONDITIONS]: [
        ("Asthma", 1, day(9)),
        ("Gone", 5, day(9)),
        ("\uff21", 2, day(9)),
    ],
    SUMMARY_BY_FACT_TABLE[MEDICATIONS]: [("Gout", 7, day(9))],
    SUMMARY_BY_FACT_TABLE[PATIENTS]: [
        ("unknown", 4, day(9)),
        ("M", 3, day(9)),
        ("", 1, day(9)),
    ],
}
