"""Default license text and notice templates for license scanning, keyed by SPDX identifier."""

from __future__ import annotations

import re
from importlib.resources import files
from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a license, with an optional regex `condition` that a matching passage must also satisfy.

    Related licenses differ by only a word or two, so a similarity score alone cannot tell them apart. The condition is
    matched from the start of the normalised passage: its words in lower case, each followed by a space.
    """

    license: str
    text: str
    condition: str = ""


# License names as used in one-sentence notices. Phrases in braces must match exactly after normalisation.
_LICENSE_NAMES = {
    "MIT": ("the {MIT License}",),
    "ISC": ("the {ISC License}",),
    "Apache-2.0": ("the {Apache} License, Version {2.0}", "the {Apache 2.0} License"),
    "BSD-2-Clause": ("the {BSD 2-Clause License}",),
    "BSD-3-Clause": ("the {BSD 3-Clause License}",),
    "EPL-1.0": ("the {Eclipse Public} License, version {1.0}",),
    "EPL-2.0": ("the {Eclipse Public} License, version {2.0}",),
    "MPL-1.1": ("the {Mozilla Public} License, version {1.1}",),
    "MPL-2.0": ("the {Mozilla Public} License, version {2.0}",),
    "GPL-1.0": ("the {GNU General Public} License, version {1}",),
    "GPL-2.0": ("the {GNU General Public} License, version {2}",),
    "GPL-3.0": ("the {GNU General Public} License, version {3}",),
    "LGPL-2.0": ("the GNU {Library General Public} License, version {2}",),
    "LGPL-2.1": ("the GNU {Lesser General Public} License, version {2.1}",),
    "LGPL-3.0": ("the GNU {Lesser General Public} License, version {3}",),
    "AGPL-3.0": ("the GNU {Affero General Public} License, version {3}",),
    "GFDL-1.2": ("the GNU {Free Documentation} License, version {1.2}",),
    "GFDL-1.3": ("the GNU {Free Documentation} License, version {1.3}",),
    "CC0-1.0": (
        "{CC0 1.0}",
        "the Creative Commons {CC0 1.0} Universal Public Domain Dedication",
    ),
}
_NO_NEGATION_PATTERN = r"(?!.*\b(not|never|no longer|cannot|neither|nor|\w+n t) )"
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# Creative Commons license elements, codes and versions.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_CODES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# Titles of the long licenses. Those with a file in `license_texts` also get a full-text template.
_TITLES = {
    "AGPL-3.0": "GNU Affero General Public License, Version 3, 19 November 2007",
    "Apache-2.0": "Apache License, Version 2.0, January 2004",
    "Artistic-1.0-Perl": "The Artistic License. Preamble",
    "CC0-1.0": "Creative Commons Legal Code. CC0 1.0 Universal",
    "EPL-1.0": "Eclipse Public License - v 1.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "GFDL-1.2": "GNU Free Documentation License, Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License, Version 1, February 1989",
    "GPL-2.0": "GNU General Public License, Version 2, June 1991",
    "GPL-3.0": "GNU General Public License, Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License, Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License, Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License, Version 3, 29 June 2007",
    "MPL-1.1": "Mozilla Public License, Version 1.1",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
}

# Standard texts of the short licenses, and standard file headers of the long ones.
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
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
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
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}


def build_standard_templates() -> list[Template]:
    """Build the default templates: license texts, titles, headers, one-sentence notices and SPDX tags."""
    names = dict(_LICENSE_NAMES)
    titles = dict(_TITLES)
    for code in _CC_CODES:
        elements = "-".join(_CC_ELEMENTS[element] for element in code.split("-"))
        for version, scope in _CC_VERSIONS.items():
            full_name = f"a Creative Commons {{{elements} {version}}} {scope} License"
            names[f"CC-{code}-{version}"] = (f"{{CC {code} {version}}}", full_name)
            titles[f"CC-{code}-{version}"] = f"{elements} {version} {scope}"

    templates = [
        *_build_short_text_templates(),
        *(_build_exact_template(*title) for title in titles.items()),
    ]
    for file in sorted(
        files(__package__).joinpath("license_texts").iterdir(),
        key=lambda file: file.name,
    ):
        spdx = file.name.removesuffix(".txt")
        templates.append(
            Template(
                spdx, file.read_text("utf-8"), _build_phrase_condition(titles[spdx])
            )
        )
    for spdx, name in ((spdx, name) for spdx in names for name in names[spdx]):
        condition = _NO_NEGATION_PATTERN + _build_phrase_condition(
            *re.findall("{(.*?)}", name)
        )
        templates += (
            Template(spdx, re.sub("[{}]", "", f"{prefix} {name}."), condition)
            for prefix in _NOTICE_PREFIXES
        )
    for spdx in sorted(
        {
            template.license
            for template in templates
            if not template.license.startswith("LicenseRef")
        }
    ):
        suffixes = (
            ("", "-only", "-or-later") if re.match("[AL]?GPL|GFDL", spdx) else ("",)
        )
        templates += (
            _build_exact_template(spdx, f"SPDX-License-Identifier: {spdx}{suffix}")
            for suffix in suffixes
        )
    return templates


def _build_short_text_templates() -> list[Template]:
    gnu_headers = (
        Template(
            spdx,
            _GNU_HEADER.format(name=name, version=version),
            _build_phrase_condition(f"of the {name}", f"version {version}"),
        )
        for spdx, (name, version) in _GNU_LICENSES.items()
    )
    return [
        Template("MIT", _MIT, _build_phrase_condition("permission notice")),
        Template("ISC", _ISC, _build_phrase_condition("permission notice")),
        Template(
            "BSD-2-Clause",
            _BSD.format(third_clause=""),
            r"(?!.*\b(endorse|advertising) )",
        ),
        Template(
            "BSD-3-Clause",
            _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
            r"(?!.*\badvertising ).*\bendorse ",
        ),
        Template(
            "Apache-2.0",
            _APACHE_HEADER,
            _build_phrase_condition("Apache License", "2.0"),
        ),
        *gnu_headers,
        Template(
            "MPL-2.0", _MOZILLA_HEADER, _build_phrase_condition("Mozilla Public", "2.0")
        ),
        Template("Unlicense", _UNLICENSE),
        Template(
            "LicenseRef-All-Rights-Reserved",
            "All rights reserved.",
            _NO_NEGATION_PATTERN,
        ),
    ]


def _build_exact_template(spdx: str, text: str) -> Template:
    return Template(spdx, text, f"{_normalise_phrase(text)}$")


def _build_phrase_condition(*phrases: str) -> str:
    """Build a regex that requires every phrase. A version number must not be part of a longer version number."""
    patterns = []
    for phrase in phrases:
        lookbehind = r"(?<!\b\d )" if phrase[0].isdigit() else ""
        lookahead = (
            "(?![1-9] )"
            if phrase.split()[-1].isdigit() and len(phrase.split()[-1]) == 1
            else ""
        )
        patterns.append(rf"(?=.*?\b{lookbehind}{_normalise_phrase(phrase)}{lookahead})")
    return "".join(patterns)


def _normalise_phrase(phrase: str) -> str:
    return "".join(f"{word} " for word in re.findall("[a-z0-9]+", phrase.lower()))
