"""Reference texts of common licences and notices, keyed by SPDX identifier.

For long licences, this module holds the standard notice, and the ``long_licenses`` directory holds
the full text, one file per identifier. The AGPL and the Creative Commons 4.0 licences have no file
there, so only their notices are detected.
"""

import re
from collections.abc import Iterator
from importlib.resources import files
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Licence names used in one-line notices.
LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0"],
}

# Creative Commons licence names, keyed by abbreviation.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# A one-line notice consists of a subject, a verb, an article and a licence name.
NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
]
NOTICE_VERBS = [
    "licensed under",
    "released under",
    "distributed under",
    "available under",
]
NOTICE_ARTICLES = ["", "a", "the", "the terms of the"]

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License as published by the Free Software Foundation, either
version {version} of the License, or (at your option) any later version."""

LICENSE_TEXTS = {
    "MIT": MIT,
    "ISC": ISC,
    "BSD-2-Clause": BSD.format(third_clause=""),
    "BSD-3-Clause": BSD.format(third_clause=BSD_THIRD_CLAUSE),
    "Apache-2.0": APACHE_NOTICE,
    "MPL-2.0": MOZILLA_NOTICE,
    "GPL-2.0-or-later": GNU_NOTICE.format(kind="General", version=2),
    "GPL-3.0-or-later": GNU_NOTICE.format(kind="General", version=3),
    "LGPL-3.0-or-later": GNU_NOTICE.format(kind="Lesser General", version=3),
    "AGPL-3.0-or-later": GNU_NOTICE.format(kind="Affero General", version=3),
}

# Long licences are often truncated before or after the closing line, or before an appendix.
_END_OF_TERMS_PATTERN = re.compile(
    r"^ *(?:END OF TERMS AND CONDITIONS|(?=ADDENDUM:|(?:Exhibit|EXHIBIT) [AB] -))",
    re.MULTILINE,
)


def iter_long_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license, text)`` for long licences, in full and cut at each end-of-terms marker."""
    for file in sorted((files(__package__) / "long_licenses").iterdir(), key=str):
        text = file.read_text(encoding="utf-8")
        end_offsets = {
            end
            for match in _END_OF_TERMS_PATTERN.finditer(text)
            for end in match.span()
        }
        for end in sorted({*end_offsets, len(text)}):
            yield file.name.removesuffix(".txt"), text[:end]


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield every known ``(license, text)``: one-line notices, and titled and untitled texts."""
    names = dict(LICENSE_NAMES)
    for abbreviation, full_name in CREATIVE_COMMONS.items():
        names[f"CC-{abbreviation}-4.0"] = [
            f"Creative Commons {full_name} 4.0 International License"
        ]
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for license_id in names | LICENSE_TEXTS:
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for parts in product(
            NOTICE_SUBJECTS,
            NOTICE_VERBS,
            NOTICE_ARTICLES,
            [license_id, *names.get(license_id, [])],
        ):
            yield license_id, " ".join(parts)
    for license_id, text in LICENSE_TEXTS.items():
        titles = [""]
        for name in names.get(license_id, []):
            titles += [name, f"The {name}", f"The {name} ({license_id})"]
        for title, rights_notice in product(titles, ["", "All rights reserved."]):
            yield license_id, f"{title}\n{rights_notice}\n{text}"
    yield from iter_long_license_texts()
