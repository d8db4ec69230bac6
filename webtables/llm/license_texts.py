"""Whole license notices, as they stand in files and on pages.

Each is (label, text, names). If `names` is not empty, one of them has to be in the notice
word for word. The first line of a text is its opening.
"""

from __future__ import annotations

from itertools import product

_MIT_OPENING = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction""".replace("\n", " ")
_MIT_RIGHTS = """
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so"""
_MIT_CONDITION = """, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""
_MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_NCSA = (
    _MIT_OPENING.replace("deal in the", "deal with the")
    + _MIT_RIGHTS
    + """, subject to the following conditions:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimers.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimers in the documentation and/or other materials provided with the distribution.
Neither the names of the authors, nor the names of its contributors may be used to endorse or promote products
derived from this Software without specific prior written permission.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
CONTRIBUTORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
WITH THE SOFTWARE."""
)

_BSD_OPENING = """\
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met""".replace("\n", " ")
_BSD_SOURCE_AND_BINARY = """
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ADVERTISING = """
3. All advertising materials mentioning features or use of this software must display the following acknowledgement:
This product includes software developed by the organization."""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_1_1 = """
3. The end-user documentation included with the redistribution, if any, must include the following acknowledgment:
"This product includes software developed by the Apache Software Foundation (http://www.apache.org/)." Alternately,
this acknowledgment may appear in the software itself, if and wherever such third-party acknowledgments normally
appear.
4. The names "Apache" and "Apache Software Foundation" must not be used to endorse or promote products derived from
this software without prior written permission. For written permission, please contact apache@apache.org.
5. Products derived from this software may not be called "Apache", nor may "Apache" appear in their name, without
prior written permission of the Apache Software Foundation."""

_APACHE_2 = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_MPL_2 = """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_ISC = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_UNLICENSE = """\
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form
or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""

_CC0 = """\
To the extent possible under law, the person who associated CC0 with this work has waived all copyright and related or neighboring rights to this work."""

_BOOST = """\
Distributed under the Boost Software License, Version 1.0.
(See accompanying file LICENSE_1_0.txt or copy at https://www.boost.org/LICENSE_1_0.txt)"""

_EPL_2 = """\
This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/"""

#: Labels and how the identifier begins in a line such as "SPDX-License-Identifier: MIT".
_IDENTIFIERS = [
    ("agpl", "AGPL"),
    ("apache-1-1", "Apache-1.1"),
    ("apache-2", "Apache-2.0"),
    ("boost", "BSL-1.0"),
    ("bsd", "BSD"),
    ("cc0", "CC0-1.0"),
    *[(f"cc-by{terms}", f"CC-BY{terms.upper()}-{version}") for terms in ("", "-nc", "-nc-nd", "-nc-sa", "-nd", "-sa") for version in ("3.0", "4.0")],
    ("epl-2", "EPL-2.0"),
    ("gpl", "GPL"),
    ("isc", "ISC"),
    ("lgpl", "LGPL"),
    ("mit", "MIT"),
    ("mit-0", "MIT-0"),
    ("mpl-2", "MPL-2.0"),
    ("ncsa", "NCSA"),
    ("unlicense", "Unlicense"),
]


def _identifier(label: str, identifier: str) -> tuple[str, str, list[str]]:
    line = f"SPDX-License-Identifier: {identifier}"
    return label, line, [line]


def _gnu(name: str, work: str = "program") -> str:
    return f"""\
This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation
either version 3 of the License, or (at your option) any later version.
This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
You should have received a copy of the {name} along with this {work}. If not, see <https://www.gnu.org/licenses/>."""


_SPELLINGS = {
    "NonCommercial": ["noncommercial", "non commercial"],
    "ShareAlike": ["sharealike", "share alike"],
    "NoDerivatives": ["noderivatives", "noderivs", "no derivatives", "no derivs", "no derivative works"],
}


def _creative_commons(label: str, *terms: str) -> list[tuple[str, str, list[str]]]:
    """The notice with these terms in new and old wording.

    What follows the name shows that there are no further terms.
    """
    after = ["1", "2", "3", "4", "license", "international", "unported", "generic"]
    names = [" ".join(["attribution", *words]) for words in product(*(_SPELLINGS[t] for t in terms), after)]
    new, old = (" ".join(["Attribution", *(_SPELLINGS[t][i] for t in terms)]) for i in (0, -1))
    notice = "This work is licensed under a Creative Commons {} License"
    return [
        (label, notice.format(f"{new} 4.0 International"), names),
        (label, notice.format(f"{old} 3.0 United States"), names),
    ]


NOTICES = [
    ("mit", _MIT_OPENING + _MIT_RIGHTS + _MIT_CONDITION + _MIT_DISCLAIMER, []),
    ("mit-0", _MIT_OPENING + _MIT_RIGHTS + _MIT_DISCLAIMER, []),
    ("ncsa", _NCSA, []),
    ("apache-2", _APACHE_2, ["apache license version 2"]),
    ("bsd", _BSD_OPENING + _BSD_SOURCE_AND_BINARY + _BSD_DISCLAIMER, []),
    ("bsd", _BSD_OPENING + _BSD_SOURCE_AND_BINARY + _BSD_ENDORSEMENT + _BSD_DISCLAIMER, []),
    ("bsd", _BSD_OPENING + _BSD_SOURCE_AND_BINARY + _BSD_ADVERTISING + _BSD_ENDORSEMENT + _BSD_DISCLAIMER, []),
    (
        "apache-1-1",
        _BSD_OPENING + _BSD_SOURCE_AND_BINARY + _APACHE_1_1 + _BSD_DISCLAIMER,
        ["apache software foundation"],
    ),
    ("gpl", _gnu("GNU General Public License"), ["gnu general public license"]),
    ("agpl", _gnu("GNU Affero General Public License"), ["gnu affero general public license"]),
    (
        "lgpl",
        _gnu("GNU Lesser General Public License", "library"),
        ["gnu lesser general public license", "gnu library general public license"],
    ),
    ("mpl-2", _MPL_2, ["mozilla public license v 2", "mozilla public license version 2"]),
    *_creative_commons("cc-by"),
    *_creative_commons("cc-by-sa", "ShareAlike"),
    *_creative_commons("cc-by-nd", "NoDerivatives"),
    *_creative_commons("cc-by-nc", "NonCommercial"),
    *_creative_commons("cc-by-nc-sa", "NonCommercial", "ShareAlike"),
    *_creative_commons("cc-by-nc-nd", "NonCommercial", "NoDerivatives"),
    ("isc", _ISC, []),
    ("unlicense", _UNLICENSE, []),
    ("cc0", _CC0, ["cc0"]),
    ("boost", _BOOST, ["boost software license"]),
    ("epl-2", _EPL_2, ["eclipse public license 2", "eclipse public license v2", "eclipse public license v 2"]),
    *[_identifier(*identifier) for identifier in _IDENTIFIERS],
]
