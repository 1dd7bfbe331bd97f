"""Default license text and notice templates for license scanning."""

from importlib import resources
from typing import NamedTuple


class Template(NamedTuple):
    """A license text or notice. A match must contain all words in square brackets."""

    license: str
    text: str


# Common names for each license in notices, keyed by SPDX identifier.
_NAMES = {
    "MIT": ["the [MIT License]"],
    "Apache-2.0": ["the [Apache] License, Version [2].0", "the [Apache 2].0 License"],
    "BSD-2-Clause": ["the [BSD 2]-Clause License"],
    "BSD-3-Clause": ["the [BSD 3]-Clause License"],
    "ISC": ["the [ISC License]"],
    "MPL-2.0": ["the [Mozilla] Public License, Version [2].0"],
    "GPL-2.0": ["the [GNU General] Public License, version [2]"],
    "GPL-3.0": ["the [GNU General] Public License, version [3]"],
    "LGPL-3.0": ["the [GNU Lesser] General Public License, version [3]"],
    "AGPL-3.0": ["the [GNU Affero] General Public License, version [3]"],
    "CC0-1.0": ["[CC0] 1.0"],
    "CC-BY-4.0": ["[CC BY 4].0", "a Creative Commons [Attribution 4].0"],
    "CC-BY-SA-4.0": [
        "[CC BY-SA 4].0",
        "a Creative Commons [Attribution-ShareAlike 4].0",
    ],
    "CC-BY-ND-4.0": [
        "[CC BY-ND 4].0",
        "a Creative Commons [Attribution-NoDerivatives 4].0",
    ],
    "CC-BY-NC-4.0": [
        "[CC BY-NC 4].0",
        "a Creative Commons [Attribution-NonCommercial 4].0",
    ],
    "CC-BY-NC-SA-4.0": [
        "[CC BY-NC-SA 4].0",
        "a Creative Commons [Attribution-NonCommercial-ShareAlike 4].0",
    ],
    "CC-BY-NC-ND-4.0": [
        "[CC BY-NC-ND 4].0",
        "a Creative Commons [Attribution-NonCommercial-NoDerivatives 4].0",
    ],
}
_LEAD_INS = ("Licensed under", "Released under", "Distributed under")

_GPL_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the [GNU {kind}General] Public License as published by the Free Software Foundation, either "
    "version [{version}] of the License, or (at your option) any later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# Grant clauses from licenses and their file headers, which are often quoted on their own.
_PASSAGES = [
    Template("All-Rights-Reserved", "[All rights reserved]"),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    Template(
        "Apache-2.0",
        'Licensed under the [Apache] License, Version [2].0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template("BSD-2-Clause", _BSD_CONDITIONS),
    Template(
        "BSD-3-Clause",
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to [endorse] or promote products derived from this software "
        "without specific prior written permission.",
    ),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2].0.",
    ),
    Template("GPL-2.0", _GPL_HEADER.format(kind="", version=2)),
    Template("GPL-3.0", _GPL_HEADER.format(kind="", version=3)),
    Template("LGPL-3.0", _GPL_HEADER.format(kind="Lesser ", version=3)),
    Template("AGPL-3.0", _GPL_HEADER.format(kind="Affero ", version=3)),
    Template(
        "Unlicense",
        "This is free and [unencumbered] software released into the public domain.",
    ),
]

_NO_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING '
    "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
    "NONINFRINGEMENT. IN NO EVENT SHALL THE {parties} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
    "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
    "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS '
    "OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED "
    "AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED "
    "OF THE POSSIBILITY OF SUCH DAMAGE."
)
_GPL_DISCLAIMER = (
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See "
    "the GNU {kind}General Public License for more details. You should have received a copy of the "
    "GNU {kind}General Public License along with this program. If not, {source}."
)
_GPL_SOURCES = (
    "see https://www.gnu.org/licenses",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA "
    "02110-1301 USA",
)
_GPL_KINDS = {
    "GPL-2.0": "",
    "GPL-3.0": "",
    "LGPL-3.0": "Lesser ",
    "AGPL-3.0": "Affero ",
}

# Common variants of the text from each grant clause to the end of the license or header.
_CONTINUATIONS = {
    "MIT": [_NO_WARRANTY.format(parties="AUTHORS OR COPYRIGHT HOLDERS")],
    "Apache-2.0": [
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        'in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License."
    ],
    "BSD-2-Clause": [_BSD_DISCLAIMER],
    "BSD-3-Clause": [_BSD_DISCLAIMER],
    "ISC": [
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO '
        "THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO "
        "EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL "
        "DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
        "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
        "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
    ],
    "MPL-2.0": [
        "If a copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0"
    ],
    **{
        identifier: [
            _GPL_DISCLAIMER.format(kind=kind, source=source) for source in _GPL_SOURCES
        ]
        for identifier, kind in _GPL_KINDS.items()
    },
    "Unlicense": [
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, "
        "either in source code form or as a compiled binary, for any purpose, commercial or "
        "non-commercial, and by any means. In jurisdictions that recognize copyright laws, the "
        "author or authors of this software dedicate any and all copyright interest in the "
        "software to the public domain. We make this dedication for the benefit of the public at "
        "large and to the detriment of our heirs and successors. We intend this dedication to be "
        "an overt act of relinquishment in perpetuity of all present and future rights to this "
        f"software under copyright law. {_NO_WARRANTY.format(parties='AUTHORS')} For more "
        "information, please refer to https://unlicense.org"
    ],
}

# Long licenses are stored verbatim in files named after their SPDX identifier.
_LONG_LICENSES = ("Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0")


def _load_license_variants(identifier: str) -> list[str]:
    """Load the full license text, plus a variant without its how-to-apply appendix, if any."""
    path = resources.files(__package__) / "license_texts" / f"{identifier}.txt"
    text = " ".join(path.read_text(encoding="utf-8").split()).rstrip(">.")
    terms, end_marker, appendix = text.partition("END OF TERMS AND CONDITIONS")
    return [text, terms + end_marker] if appendix else [text]


TEMPLATES = (
    *_PASSAGES,
    *(
        Template(identifier, f"{lead_in} {name}")
        for identifier, names in _NAMES.items()
        for name in names
        for lead_in in _LEAD_INS
    ),
    *(
        Template(identifier, f"{passage} {continuation}")
        for identifier, passage in _PASSAGES
        for continuation in _CONTINUATIONS.get(identifier, [])
    ),
    *(
        Template(name, text)
        for name in _LONG_LICENSES
        for text in _load_license_variants(name)
    ),
)
