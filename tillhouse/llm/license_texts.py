"""Built-in license texts and notices, keyed by SPDX identifier."""

from collections.abc import Iterator

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.

You should have received a copy of the {name} along with this program. If not, see <http://www.gnu.org/licenses/>."""

FULL_TEXTS = {
    "MIT": MIT,
    "ISC": f"{_ISC_GRANT}{_ISC_CONDITION}.\n\n{_ISC_DISCLAIMER}",
    "0BSD": f"{_ISC_GRANT}.\n\n{_ISC_DISCLAIMER}",
    "BSD-2-Clause": f"{_BSD_GRANT}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_GRANT}\n\n{_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
    "Apache-2.0": APACHE_HEADER,
    "MPL-2.0": MOZILLA_HEADER,
    "GPL-3.0-or-later": _GNU_HEADER.format(name="GNU General Public License"),
    "LGPL-3.0-or-later": _GNU_HEADER.format(name="GNU Lesser General Public License"),
    "AGPL-3.0-or-later": _GNU_HEADER.format(name="GNU Affero General Public License"),
}

# Human-readable license names. The SPDX identifier is always accepted as a name too.
_TITLES = {
    "MIT": "MIT License",
    "ISC": "ISC License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "Zlib": "zlib License",
    "Unlicense": "Unlicense",
    "CC0-1.0": "CC0 1.0 Universal",
}
_LICENSE_FAMILIES = {
    "Apache": ("Apache License", ["1.1", "2.0"]),
    "MPL": ("Mozilla Public License", ["1.1", "2.0"]),
    "EPL": ("Eclipse Public License", ["1.0", "2.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "GFDL": ("GNU Free Documentation License", ["1.2", "1.3"]),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_VARIANTS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Content is",
    "Text is",
]
_NOTICE_VERBS = ["licensed", "released", "distributed", "available"]


def _names() -> Iterator[tuple[str, str]]:
    yield from _TITLES.items()
    for family, (title, versions) in _LICENSE_FAMILIES.items():
        endings = (
            {"-only": "", "-or-later": " or later"}
            if title.startswith("GNU")
            else {"": ""}
        )
        for version in versions:
            for number in {version, version.removesuffix(".0")}:
                for name in (
                    prefix + number
                    for prefix in (
                        f"{title}, version ",
                        f"{title} ",
                        f"{title} v",
                        f"{family}v",
                    )
                ):
                    yield from (
                        (f"{family}-{version}{suffix}", name + ending)
                        for suffix, ending in endings.items()
                    )
    for variant in _CREATIVE_COMMONS_VARIANTS:
        terms = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in variant.split("-"))
        for version, scope in {"3.0": "Unported", "4.0": "International"}.items():
            for ending in ("", f" {scope} License"):
                yield f"CC-{variant}-{version}", f"Creative Commons {terms} {version}{ending}"


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` pairs for full texts, with and without a title, and for common one-line notices."""
    for license_id, text in FULL_TEXTS.items():
        title = _TITLES.get(license_id, license_id)
        yield from (
            (license_id, f"{heading}\n\n{text}")
            for heading in ("", title, f"The {title} ({license_id})")
        )
    names = set(_names())
    for license_id in {license_id for license_id, _ in names}:
        names.add((license_id, license_id))
        yield license_id, f"SPDX-License-Identifier: {license_id}"
    for license_id, name in names:
        for article in ("a", "the") if name.startswith("Creative") else ("", "the"):
            for subject in _NOTICE_SUBJECTS:
                yield from (
                    (license_id, f"{subject} {verb} under {article} {name}.")
                    for verb in _NOTICE_VERBS
                )
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    yield "LicenseRef-Public-Domain", "This work is in the public domain."
