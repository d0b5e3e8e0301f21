"""Templates for common licenses and license notices, labeled with their SPDX identifiers.

Long licenses are stored verbatim in ``license_texts``. To support another license, add a file to that directory.
"""

from importlib.resources import files
from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license or notice template. A match must contain all ``key_words``, which distinguish similar licenses."""

    license: str
    key_words: str
    text: str


_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""

_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}
General Public License as published by the Free Software Foundation, either version {version} of the License"""

_GNU_LICENSES = {
    "GPL-1.0": ("", "1"),
    "GPL-2.0": ("", "2"),
    "GPL-3.0": ("", "3"),
    "LGPL-2.0": ("Library", "2"),
    "LGPL-2.1": ("Lesser", "2.1"),
    "LGPL-3.0": ("Lesser", "3"),
    "AGPL-3.0": ("Affero", "3"),
}

_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _build_gnu_templates(
    spdx_id: str, variant: str, version: str
) -> list[LicenseTemplate]:
    texts = (
        _GNU.format(kind=variant, version=version),
        f"GNU {variant} General Public License, version {version}",
    )
    alias = f"{spdx_id.partition('-')[0]}v{version}"
    return [
        *(LicenseTemplate(spdx_id, f"GNU {variant} {version}", text) for text in texts),
        LicenseTemplate(spdx_id, alias, f"under {alias}"),
    ]


def _build_cc_templates(code: str, version: str) -> list[LicenseTemplate]:
    spdx_id = f"CC-{code}-{version}"
    terms = " ".join(_CC_TERMS[term] for term in code.split("-"))
    return [
        LicenseTemplate(spdx_id, text, text)
        for text in (f"CC {code} {version}", f"Creative Commons {terms} {version}")
    ]


def _load_full_text_templates() -> list[LicenseTemplate]:
    license_files = sorted(
        (files("betaloom.llm") / "license_texts").iterdir(), key=lambda file: file.name
    )
    return [
        LicenseTemplate(
            file.name.removesuffix(".txt"), "", file.read_text(encoding="utf-8")
        )
        for file in license_files
    ]


_TEXT_TEMPLATES = (
    LicenseTemplate("MIT", "sublicense", _MIT),
    LicenseTemplate("MIT", "MIT License", "under the MIT License"),
    LicenseTemplate("ISC", "fee", _ISC),
    LicenseTemplate("BSD-2-Clause", "Redistribution", _BSD_CONDITIONS),
    LicenseTemplate("BSD-2-Clause", "BSD 2", "BSD 2-Clause License"),
    LicenseTemplate(
        "BSD-3-Clause",
        "Redistribution endorse",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}",
    ),
    LicenseTemplate("BSD-3-Clause", "BSD 3", "BSD 3-Clause License"),
    LicenseTemplate("Apache-2.0", "Apache 2.0", _APACHE),
    LicenseTemplate(
        "Apache-2.0", "Apache 2.0", "under the Apache License, Version 2.0"
    ),
    LicenseTemplate("MPL-2.0", "Mozilla 2.0", _MPL),
    *(
        LicenseTemplate(
            f"MPL-{v}", f"Mozilla {v}", f"Mozilla Public License Version {v}"
        )
        for v in (1.1, 2.0)
    ),
    *(
        LicenseTemplate(
            f"GFDL-{v}",
            f"Documentation {v}",
            f"GNU Free Documentation License, Version {v}",
        )
        for v in (1.2, 1.3)
    ),
    *(
        template
        for spdx_id, (variant, version) in _GNU_LICENSES.items()
        for template in _build_gnu_templates(spdx_id, variant, version)
    ),
    *(
        template
        for code_and_version in product(_CC_LICENSES, _CC_VERSIONS)
        for template in _build_cc_templates(*code_and_version)
    ),
    LicenseTemplate("CC0-1.0", "CC0", "CC0 1.0"),
    LicenseTemplate(
        "Unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
    *_load_full_text_templates(),
)
_LICENSE_IDS = sorted({template.license for template in _TEXT_TEMPLATES})

TEMPLATES = (
    *_TEXT_TEMPLATES,
    *(
        LicenseTemplate(
            spdx_id, f"SPDX {spdx_id}", f"SPDX-License-Identifier: {spdx_id}"
        )
        for spdx_id in _LICENSE_IDS
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."
    ),
)
