"""Reference texts for the license scan: the full text of short licenses, and common license notices."""

from collections.abc import Iterator
from itertools import product

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

_GPL_GRANT = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version.
"""

# Standard texts by SPDX identifier: the full license text, or the standard header for long licenses.
STANDARD_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-2.0": _GPL_GRANT.format(version=2),
    "GPL-3.0": _GPL_GRANT.format(version=3),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "MIT": _MIT,
}

# License families as (SPDX identifier prefix, category, title, versions).
_FAMILIES = (
    ("0BSD", PERMISSIVE, "BSD Zero Clause License", [""]),
    ("AGPL", COPYLEFT, "GNU Affero General Public License", ["3.0"]),
    ("Apache", PERMISSIVE, "Apache License", ["2.0"]),
    ("BSD-2-Clause", PERMISSIVE, "BSD 2-Clause License", [""]),
    ("BSD-3-Clause", PERMISSIVE, "BSD 3-Clause License", [""]),
    ("CC-BY", PERMISSIVE, "Creative Commons Attribution", ["3.0", "4.0"]),
    (
        "CC-BY-NC",
        RESTRICTED,
        "Creative Commons Attribution-NonCommercial",
        ["3.0", "4.0"],
    ),
    (
        "CC-BY-NC-ND",
        RESTRICTED,
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ["3.0", "4.0"],
    ),
    (
        "CC-BY-NC-SA",
        RESTRICTED,
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ["3.0", "4.0"],
    ),
    (
        "CC-BY-ND",
        RESTRICTED,
        "Creative Commons Attribution-NoDerivatives",
        ["3.0", "4.0"],
    ),
    ("CC-BY-SA", COPYLEFT, "Creative Commons Attribution-ShareAlike", ["3.0", "4.0"]),
    ("CC0", PERMISSIVE, "Creative Commons Zero", ["1.0"]),
    ("EPL", COPYLEFT, "Eclipse Public License", ["1.0", "2.0"]),
    ("GPL", COPYLEFT, "GNU General Public License", ["2.0", "3.0"]),
    ("ISC", PERMISSIVE, "ISC License", [""]),
    ("LGPL", COPYLEFT, "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("MIT", PERMISSIVE, "MIT License", [""]),
    ("MPL", COPYLEFT, "Mozilla Public License", ["2.0"]),
)

# The parts of a notice such as "This work is licensed under the terms of the MIT License".
_SUBJECTS = ("", "This work is", "This file is", "This project is", "This software is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "a", "the", "the terms of the")


def _build_name_variants(spdx_prefix: str, title: str, version: str) -> set[str]:
    version_numbers = {version, version.removesuffix(".0")}
    version_labels = (
        [
            f"{prefix} {number}"
            for prefix in ("", "v", "version")
            for number in version_numbers
        ]
        if version
        else [""]
    )
    names = {
        f"{name} {label}" for name in (spdx_prefix, title) for label in version_labels
    } | {f"{spdx_prefix} {version} License"}
    return names | (
        {f"{title} {version} International License"}
        if spdx_prefix.startswith("CC-")
        else set()
    )


def iter_known_license_texts() -> Iterator[tuple[str, str, str]]:
    """Yield (SPDX identifier, category, text) for each known license text and notice variant."""
    yield "LicenseRef-All-Rights-Reserved", RESTRICTED, "All rights reserved."
    for spdx_prefix, category, title, versions in _FAMILIES:
        for version in versions:
            spdx_id = f"{spdx_prefix}-{version}" if version else spdx_prefix
            texts = [
                " ".join(parts)
                for parts in product(
                    _SUBJECTS,
                    _VERBS,
                    _ARTICLES,
                    _build_name_variants(spdx_prefix, title, version),
                )
            ]
            texts += [
                f"SPDX-License-Identifier: {spdx_id}{suffix}"
                for suffix in ("", "-only", "-or-later")
            ]
            if spdx_id in STANDARD_TEXTS:
                headings = ("", title, f"The {title}", f"The {title} ({spdx_prefix})")
                texts += [
                    f"{heading}\n{STANDARD_TEXTS[spdx_id]}" for heading in headings
                ]
            yield from ((spdx_id, category, text) for text in texts)
