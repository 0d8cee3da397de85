"""Test that license notices are detected at the correct offsets and distinguished from similar licenses."""

import json
import random
import textwrap

import pytest

from tests.llm.support import generate_text
from tests.support import assert_same_rows, collect_rows
from wardlake.llm import licenses
from wardlake.llm.license_texts import (
    BSD_GRANT,
    MIT_GRANT,
    TEMPLATES,
    LicenseTemplate,
    load_full_text_templates,
)
from wardlake.llm.licenses import LicenseScanner, detect_licenses
from wardlake.llm.queries import license_notices

SAMPLE_NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "MIT": "Released under the MIT License",
}

# Free-form notices that differ from every template, plus texts that only mention a license.
LICENSES_BY_NOTICE = {
    "This project is licensed under the terms of the MIT license.": ["MIT"],
    "License: MIT": ["MIT"],
    '{"name": "tool", "license": "ISC"}': ["ISC"],
    "Licensed under GPLv3.": ["GPL-3.0"],
    "Distributed under the GNU LGPL v2.1": ["LGPL-2.1"],
    "Released under AGPLv3 or later": ["AGPL-3.0"],
    "Photo: A. Person, CC BY-NC 4.0": ["CC-BY-NC-4.0"],
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0": [
        "CC-BY-SA-4.0"
    ],
    "It is made available under the Apache 2.0 licence.": ["Apache-2.0"],
    "published under a 3-clause BSD licence": ["BSD-3-Clause"],
    "Dual-licensed under MIT or Apache-2.0, at your option.": ["MIT", "Apache-2.0"],
    "Licensed under MIT-0": ["MIT-0"],
    "SPDX-License-Identifier: CC-BY-4.0": ["CC-BY-4.0"],
    "// SPDX-License-Identifier: Unlicense": ["Unlicense"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
    "SPDX-License-Identifier: MIT-0": ["MIT-0"],
    "/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) AND Zlib */": [
        "GPL-2.0",
        "Zlib",
    ],
    "It is compatible with the GNU General Public License, version 2.": [],
    "We compared the MIT License with the Apache License, Version 2.0, and GPLv3.": [],
    "This is no longer licensed under MIT or GPLv2.": [],
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner([*TEMPLATES, *load_full_text_templates()])


def test_detects_notices_in_sample_corpus(spark, corpus, documents):
    results_by_doc_id = {
        row[0]: row[1:] for row in collect_rows(license_notices(spark, corpus))
    }
    assert len(results_by_doc_id) == len(documents)
    for doc in documents:
        license_ids, n_notices, notices = results_by_doc_id[doc["doc_id"]]
        expected = {
            name: notice_text
            for name, notice_text in SAMPLE_NOTICES.items()
            if notice_text in doc["text"]
        }
        assert license_ids == ",".join(expected)
        assert n_notices == sum(map(doc["text"].count, expected.values()))
        assert {
            n["license"]: doc["text"][n["start"] : n["end"]]
            for n in json.loads(notices)
        } == expected


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_detects_template_in_embedded_comment(scanner, template):
    prefix, notice = generate_text(template.text, 300) + "\n# ", "\n# ".join(
        textwrap.wrap(template.text.upper().strip("./"))
    )
    [(name, start, end, saved_bytes, similarity, differences)] = scanner.scan(
        f"{prefix}{notice}\n{generate_text(2, 300)}"
    )
    assert (name, start, end, similarity, differences) == (
        template.license,
        len(prefix),
        len(prefix + notice),
        1,
        [],
    )
    assert saved_bytes > 0


def test_detects_all_templates_when_concatenated(scanner):
    findings = scanner.scan(". ".join(template.text for template in TEMPLATES * 2))
    assert [finding[0] for finding in findings] == [
        template.license for template in TEMPLATES * 2
    ]


@pytest.mark.parametrize("text", LICENSES_BY_NOTICE)
def test_classifies_free_form_notices(scanner, text):
    assert [
        finding[0]
        for finding in scanner.scan(
            f"{generate_text(1, 100)}\n{text}\n{generate_text(2, 100)}"
        )
    ] == LICENSES_BY_NOTICE[text]


@pytest.mark.parametrize(
    "template", load_full_text_templates(), ids=lambda template: template.license
)
def test_full_text_match_ignores_licenses_it_references(scanner, template):
    rewrapped = textwrap.fill(
        template.text[: len(template.text) * 49 // 50].replace(" any ", " all ")
    )
    findings = scanner.scan(f"License: MIT\n{generate_text(1, 100)}\n{rewrapped}")
    assert [finding[0] for finding in findings] == ["MIT", template.license]


def test_verifying_top_candidates_matches_exhaustive_scan(scanner, monkeypatch):
    monkeypatch.setattr(licenses, "WINNERS", len(TEMPLATES))
    monkeypatch.setattr(licenses, "FULL_TEXT_WINNERS", len(TEMPLATES))
    exhaustive_scanner = LicenseScanner([*TEMPLATES, *load_full_text_templates()])
    rng = random.Random(1)
    notices = [*LICENSES_BY_NOTICE, *(template.text for template in TEMPLATES)]
    texts = [
        f"\n{generate_text(n, 5)}\n".join(rng.sample(notices, 1 + n % 5))
        for n in range(100)
    ]
    for text in (
        *texts,
        *(
            template.text
            for template in load_full_text_templates()
            if template.license == "LGPL-2.0"
        ),
    ):
        assert scanner.scan(text) == exhaustive_scanner.scan(text)


def test_reports_diff_for_modified_license(scanner):
    # The license text is modified intentionally.
    [finding] = scanner.scan(
        MIT_GRANT.replace("free of charge, ", "").replace(
            "any person", "any peaceful person"
        )
    )
    assert (finding[0], finding[-1]) == ("MIT", ["-free of charge", "+peaceful"])


@pytest.mark.parametrize(
    "text",
    [
        "She lost her driving license and asked MIT for permission.",
        "This is not licensed under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under the GNU Affero General Public License, version 2.",
        BSD_GRANT[:120],
    ],
)
def test_rejects_false_positives(scanner, text):
    assert scanner.scan(text) == []


def test_edge_cases_and_custom_templates(table):
    custom_templates = [
        LicenseTemplate(
            "House", "Copyright of the house; ask before you copy.", "house ask"
        )
    ]
    texts = [
        None,
        "",
        "copyright " * 20_000,
        custom_templates[0].text,
        custom_templates[0].text,
        f"{generate_text(1, 300_000)} {custom_templates[0].text}",
    ]
    result_df = table([(None, text) for text in texts]).select(
        detect_licenses("text", custom_templates)["license"]
    )
    assert_same_rows(result_df, [([],)] * 3 + [(["House"],)] * 3)
    assert_same_rows(table([]).select(detect_licenses("text")), [])
    with pytest.raises(ValueError, match="never be found"):
        detect_licenses("text", [LicenseTemplate("Mute", "Do as you like.", "like")])
