"""Built-in licence catalogue: full texts, standard headers and one-line notices."""

from collections.abc import Iterator
from importlib.resources import files

# Published texts of short licences, without their titles and copyright lines.
MIT = """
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
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{endorsement}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
MIT_NO_ATTRIBUTION = (
    MIT[: MIT.index(", subject to")]
    + ".\n\n"
    + MIT[MIT.index("THE SOFTWARE IS PROVIDED") :]
)
UNLICENSE = """
This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to
the detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity
of all present and future rights to this software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.

For more information, please refer to <https://unlicense.org>
"""
ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution.
"""

# Standard file headers of longer licences.
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
GNU_GRANT = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
GNU_HEADER = GNU_GRANT.format(work="program", name="{name}", version=3) + """
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.

You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>.
"""
MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
BOOST_HEADER = """
Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at
https://www.boost.org/LICENSE_1_0.txt)
"""
GPL, LGPL, AGPL = (
    f"GNU {variant}General Public License" for variant in ("", "Lesser ", "Affero ")
)

# Maps each SPDX identifier to (category, display name, short text or header if available).
# Additional full texts are stored in the ``licence_files`` directory.
SOFTWARE_LICENCES = {
    "MIT": ("permissive", "MIT License", MIT),
    "MIT-0": ("permissive", "MIT No Attribution", MIT_NO_ATTRIBUTION),
    "ISC": ("permissive", "ISC License", ISC.format(condition=ISC_CONDITION)),
    "0BSD": ("permissive", "BSD Zero Clause License", ISC.format(condition="")),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License", BSD.format(endorsement="")),
    "BSD-3-Clause": (
        "permissive",
        "BSD 3-Clause License",
        BSD.format(endorsement=BSD_ENDORSEMENT),
    ),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0", APACHE_HEADER),
    "BSL-1.0": ("permissive", "Boost Software License, Version 1.0", BOOST_HEADER),
    "Zlib": ("permissive", "zlib License", ZLIB),
    "Unlicense": ("public-domain", "Unlicense", UNLICENSE),
    "EPL-2.0": ("copyleft", "Eclipse Public License 2.0", None),
    "MPL-1.1": ("copyleft", "Mozilla Public License 1.1", None),
    "MPL-2.0": ("copyleft", "Mozilla Public License 2.0", MOZILLA_HEADER),
    "GPL-2.0": ("copyleft", f"{GPL}, version 2", None),
    "GPL-3.0": ("copyleft", f"{GPL}, version 3", GNU_HEADER.format(name=GPL)),
    "LGPL-2.1": ("copyleft", f"{LGPL}, version 2.1", None),
    "LGPL-3.0": ("copyleft", f"{LGPL}, version 3", GNU_HEADER.format(name=LGPL)),
    "AGPL-3.0": ("copyleft", f"{AGPL}, version 3", GNU_HEADER.format(name=AGPL)),
    "CC0-1.0": ("public-domain", "CC0 1.0 Universal", None),
}
# Creative Commons licence terms, and the category of each combination.
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
}
CREATIVE_COMMONS_LICENCES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}
# Common prefixes of one-line licence notices.
NOTICE_PREFIXES = [
    f"{subject}{verb} under {connector}"
    for subject in (
        "",
        "This work is ",
        "This project is ",
        "This software is ",
        "This file is ",
    )
    for verb in ("licensed", "released", "distributed", "available")
    for connector in ("", "the ", "the terms of the ")
]
ALL_RIGHTS_RESERVED_ID = "All-Rights-Reserved"
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
BLANK_COPYRIGHT_LINE = "Copyright [yyyy] [name of copyright owner]"


def iter_licence_texts() -> Iterator[tuple[str, str, str]]:
    """Yield ``(licence_id, category, text)`` for every built-in licence text variant."""
    yield ALL_RIGHTS_RESERVED_ID, "proprietary", "All rights reserved."
    for licence_id, (category, name, text) in SOFTWARE_LICENCES.items():
        titles = ["", name, f"The {name}", f"The {name} ({licence_id})"] if text else []
        for variant in [
            *(f"{title}\n{text}" for title in titles),
            *_build_notices(licence_id, [licence_id, name]),
        ]:
            yield licence_id, category, variant
        if name.startswith("GNU"):
            family, _, version = name.partition(", version ")
            for work in ("program", "library", "file"):
                yield licence_id, category, GNU_GRANT.format(
                    work=work, name=family, version=version
                )
            for scope in ("only", "or-later"):
                yield from (
                    (licence_id, category, text)
                    for text in _build_notices(
                        f"{licence_id}-{scope}", [f"{name} {scope}"]
                    )
                )
    for file in files("lapflow.llm").joinpath("licence_files").iterdir():
        if (licence_id := file.name.removesuffix(".txt")) in SOFTWARE_LICENCES:
            for variant in _text_variants(file.read_text(encoding="utf-8")):
                yield licence_id, SOFTWARE_LICENCES[licence_id][0], variant
    for terms, category in CREATIVE_COMMONS_LICENCES.items():
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International")):
            licence_id = f"CC-{terms}-{version}"
            name = f"Creative Commons {'-'.join(CREATIVE_COMMONS_TERMS[term] for term in terms.split('-'))} {version}"
            for variant in _build_notices(
                licence_id,
                [
                    licence_id,
                    name,
                    f"{name} {jurisdiction} License",
                    f"a {name} {jurisdiction} License",
                ],
            ):
                yield licence_id, category, variant


def _text_variants(text: str) -> list[str]:
    """Return a full licence text as published, without its appendix, and without its copyright placeholder.

    The last variant matches copies with a filled-in copyright line, which canonicalisation strips.
    """
    terms, end_marker, _ = text.partition(END_OF_TERMS)
    return list(
        dict.fromkeys(
            [text, terms + end_marker, terms, text.replace(BLANK_COPYRIGHT_LINE, "")]
        )
    )


def _build_notices(licence_id: str, names: list[str]) -> list[str]:
    return [
        f"SPDX-License-Identifier: {licence_id}",
        *(prefix + name for prefix in NOTICE_PREFIXES for name in names),
    ]
