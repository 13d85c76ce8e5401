"""Text templates for common public licenses and their notices."""

from dataclasses import dataclass
from importlib import resources


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text or notice and its SPDX id. A match must contain all ``decisive`` words."""

    license: str
    text: str
    decisive: str = ""


# Maps each canonical word to the spelling variants that are normalized to it.
SPELLING_VARIANTS = {
    "license": ["licence"],
    "licensed": ["licenced"],
    "nc": ["NonCommercial", "Non-Commercial"],
    "nd": [
        "NoDerivatives",
        "No Derivatives",
        "NoDerivs",
        "No Derivs",
        "No Derivative Works",
    ],
    "sa": ["ShareAlike", "Share Alike"],
    "lesser": ["Lesser General", "Library General"],
    **{
        version: [
            f"{prefix}{spelling}{suffix}"
            for spelling in (version, version.removesuffix(".0"))
            for prefix in ("", "v", "v. ", "version ")
            for suffix in ("", " International", " Unported", " Generic")
        ]
        for version in ("1.0", "1.1", "1.2", "1.3", "2.0", "2.1", "2.5", "3.0", "4.0")
    },
}
# Words that change which license a passage refers to, or negate it.
QUALIFIERS = "nc nd sa lesser affero advertising non no not"

# The operative texts of short licenses and the standard file headers of long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {variant} General Public License as published by the Free Software Foundation,
either version {version} of the License, or (at your option) any later version."""
_GNU_NOTICE = (
    "Licensed under the GNU {variant} General Public License, version {version}"
)

_GNU_LICENSES = {
    "GPL-2.0": ("", "2"),
    "GPL-3.0": ("", "3"),
    "LGPL-2.0": ("Lesser", "2"),
    "LGPL-2.1": ("Lesser", "2.1"),
    "LGPL-3.0": ("Lesser", "3"),
    "AGPL-3.0": ("Affero", "3"),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("MIT", "Released under the MIT License", "MIT"),
    LicenseTemplate("MIT", "under the terms of the MIT License", "MIT"),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"),
    LicenseTemplate("Unlicense", _UNLICENSE),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache"),
    LicenseTemplate(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache 2"
    ),
    LicenseTemplate("MPL-2.0", _MOZILLA, "Mozilla 2"),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication", "CC0"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *(
        LicenseTemplate(
            spdx_id,
            template.format(variant=variant, version=version),
            f"GNU {variant} {version}",
        )
        for spdx_id, (variant, version) in _GNU_LICENSES.items()
        for template in (_GNU_HEADER, _GNU_NOTICE)
    ),
    *(
        LicenseTemplate(
            f"CC-{short_name}-{version}",
            template.format(terms, version),
            f"{terms} {version}",
        )
        for short_name, full_name in _CREATIVE_COMMONS_TERMS.items()
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
        for terms, template in (
            (short_name, "Licensed under CC {} {}"),
            (full_name, "Creative Commons {} {} License"),
        )
    ),
    # The official full texts of the long licenses.
    *(
        LicenseTemplate(path.name.removesuffix(".txt"), path.read_text("utf-8").strip())
        for path in sorted(
            (resources.files(__package__) / "license_texts").iterdir(), key=str
        )
    ),
)
