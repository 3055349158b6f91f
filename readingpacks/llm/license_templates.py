"""Templates for common license notices and full license texts.

Full texts are stored in ``license_texts``, named by SPDX identifier. To add a license, add a file there.
"""

from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A ``text`` that identifies a ``license``: the full license text if ``is_whole``, otherwise a notice.

    A notice contains a key phrase in square brackets that distinguishes it from similar notices.
    """

    license: str
    text: str
    is_whole: bool = False


# Creative Commons variant codes mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Creative Commons versions mapped to the suffix that follows them in the license name.
_CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# Common SPDX identifiers. Identifiers ending in "-only" or "-or-later" match their base version.
_SPDX_IDENTIFIERS = (
    "0BSD AGPL-3.0 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC0-1.0 EPL-2.0 "
    "GFDL-1.3 GPL-2.0 GPL-3.0 ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 MIT MIT-0 MPL-2.0 Unlicense Zlib"
).split()

# GNU licenses as (SPDX identifier, name, version).
_GNU = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

NOTICES = (
    LicenseTemplate("All-Rights-Reserved", "[All rights reserved]."),
    LicenseTemplate("Apache-2.0", "Licensed under the [Apache License, Version 2.0]."),
    LicenseTemplate(
        "BSD",
        "Redistribution and use in [source and binary forms], with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate("CC0-1.0", "[CC0 1.0 Universal] Public Domain Dedication"),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee] is "
        "hereby granted",
    ),
    LicenseTemplate("MIT", "under the [MIT License]."),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, [free of charge, to any person obtaining] a copy of this software and "
        "associated documentation files",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0].",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is [free and unencumbered software] released into the public domain.",
    ),
    *(
        LicenseTemplate(code, f"SPDX-License-[Identifier: {code}]")
        for code in _SPDX_IDENTIFIERS
    ),
    *(
        LicenseTemplate(f"CC-{code}-{version}", text)
        for code, name in _CREATIVE_COMMONS.items()
        for version, scope in _CREATIVE_COMMONS_VERSIONS.items()
        for text in (
            f"[CC {code} {version}]",
            f"licensed under a Creative [Commons {name} {version}] {scope} License.",
        )
    ),
    *(
        LicenseTemplate(code, f"licensed under the [{name}, version {version}].")
        for code, name, version in _GNU
    ),
    *(
        LicenseTemplate(
            code,
            f"the [{name} as published by the Free Software Foundation, either version {version} of]",
        )
        for code, name, version in _GNU
    ),
)

FULL_TEXTS = tuple(
    sorted(
        LicenseTemplate(
            file.name.removesuffix(".txt"),
            file.read_text(encoding="utf-8"),
            is_whole=True,
        )
        for file in (files(__package__) / "license_texts").iterdir()
    )
)

TEMPLATES = NOTICES + FULL_TEXTS
