"""Default templates for license detection: one-line notices, standard headers and full license texts."""

from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license's reference text. A match must contain all ``key_words``, which distinguish similar licenses."""

    license: str
    text: str
    key_words: str


# (SPDX identifier, name used in one-line notices, required keywords).
LICENSE_NAMES = (
    ("MIT", "the MIT License", "MIT"),
    ("MIT-0", "the MIT No Attribution License", "MIT No Attribution"),
    ("ISC", "the ISC License", "ISC"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-2-Clause", "the 2-Clause BSD License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("BSD-3-Clause", "the 3-Clause BSD License", "BSD 3"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("MPL-1.1", "the Mozilla Public License, Version 1.1", "Mozilla 1.1"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0", "Mozilla 2"),
    ("GPL-2.0", "the GNU General Public License, version 2", "General 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "General 3"),
    ("LGPL-2.0", "the GNU Library General Public License, version 2", "Library 2"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "Lesser 2.1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"),
    (
        "GFDL-1.3",
        "the GNU Free Documentation License, version 1.3",
        "Documentation 1.3",
    ),
    ("CC0-1.0", "the CC0 1.0 Universal Public Domain Dedication", "CC0"),
    ("CC0-1.0", "CC0", "CC0"),
    ("Unlicense", "the Unlicense", "Unlicense"),
)
# One-line notices require this phrase or an equivalent. Without it, a license name is only a mention, not a grant.
GRANT_PREFIX = "Licensed under"
# Creative Commons license elements and their valid combinations.
CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
# (SPDX identifier, qualifier before "General", version).
GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.0", "Library", "2"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)

# Grant paragraphs of the standard license headers, in their official wording.
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""


def load_full_text_templates() -> list[LicenseTemplate]:
    """Load the full texts of the long licenses bundled with this package."""
    license_files = sorted(
        files(__package__).joinpath("full_licenses").iterdir(),
        key=lambda file: file.name,
    )
    return [
        LicenseTemplate(
            file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"), ""
        )
        for file in license_files
    ]


def _build_grant_template(spdx_id: str, name: str, keywords: str) -> LicenseTemplate:
    return LicenseTemplate(
        spdx_id, f"{GRANT_PREFIX} {name}", f"{GRANT_PREFIX} {keywords}"
    )


def _build_cc_templates(code: str) -> tuple[LicenseTemplate, ...]:
    """Build the templates for a Creative Commons license.

    The short code with its version is the standard way to mark a work, so it also matches without a grant phrase.
    """
    spdx_id = f"CC-{code}-4.0"
    name = "-".join(CC_ELEMENTS[element] for element in code.split("-"))
    return (
        LicenseTemplate(spdx_id, f"CC {code} 4.0", spdx_id),
        _build_grant_template(spdx_id, f"CC {code} 4.0", spdx_id),
        _build_grant_template(
            spdx_id, f"a Creative Commons {name} 4.0 International License", f"{name} 4"
        ),
        _build_grant_template(spdx_id, f"Creative Commons {name} 4.0", f"{name} 4"),
    )


TEMPLATES = (
    *(_build_grant_template(*entry) for entry in LICENSE_NAMES),
    *(
        _build_grant_template(spdx_id, spdx_id, spdx_id)
        for spdx_id in dict.fromkeys(spdx_id for spdx_id, _, _ in LICENSE_NAMES)
    ),
    *(template for code in CC_LICENSES for template in _build_cc_templates(code)),
    *(
        LicenseTemplate(
            spdx_id, GNU_HEADER.format(*name_parts), " ".join(["General", *name_parts])
        )
        for spdx_id, *name_parts in GNU_LICENSES
    ),
    LicenseTemplate("Apache-2.0", APACHE_HEADER, "Apache 2"),
    LicenseTemplate("MPL-2.0", MPL_HEADER, "Mozilla 2"),
    LicenseTemplate("MIT", MIT_GRANT, "granted restriction"),
    LicenseTemplate("ISC", ISC_GRANT, "granted fee"),
    LicenseTemplate("BSD-2-Clause", BSD_GRANT, "retain reproduce"),
    LicenseTemplate(
        "BSD-3-Clause", f"{BSD_GRANT} {BSD_THIRD_CLAUSE}", "retain reproduce endorse"
    ),
    LicenseTemplate("Unlicense", UNLICENSE_GRANT, "unencumbered"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved", "All rights reserved"
    ),
)
