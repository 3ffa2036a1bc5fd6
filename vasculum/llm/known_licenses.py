"""Default license names and texts for license scanning, keyed by SPDX identifier."""

from importlib.resources import files

# A license notice is one of these prefixes followed by a license name.
NOTICE_PREFIXES = (
    "License:",
    "SPDX-License-Identifier:",
    "Licensed under",
    *(
        f"This {subject} is licensed under"
        for subject in ("work", "file", "project", "software", "program", "document")
    ),
)

_GNU_LICENSES = (
    ("GPL", "", "2.0"),
    ("GPL", "", "3.0"),
    ("LGPL", "Lesser ", "2.1"),
    ("LGPL", "Lesser ", "3.0"),
    ("AGPL", "Affero ", "3.0"),
)

# Aliases that notices use for each license, in addition to its SPDX identifier.
LICENSE_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "0BSD": ("Zero-Clause BSD License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0",),
    "Unlicense": (),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    **{
        f"{family}-{version}-{id_suffix}": tuple(
            f"{name}, version {version}{name_suffix}"
            for name in (
                f"GNU {variant}General Public License",
                f"GNU {family}",
                family,
            )
        )
        for family, variant, version in _GNU_LICENSES
        for id_suffix, name_suffix in (("only", ""), ("or-later", " or later"))
    },
    **{
        f"CC-{code}-{version}": (
            f"Creative Commons {terms} {version}",
            f"Creative Commons {terms} {version} {scope} License",
        )
        for code, terms in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for version, scope in (("3.0", "Unported"), ("4.0", "International"))
    },
}

# Standard texts of short licenses and file headers. Several share whole paragraphs.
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
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_PREFIX = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at
"""
_APACHE_HEADER = f"""{_APACHE_PREFIX}
http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

LICENSE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MPL_HEADER,
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# A multi-paragraph source file header is identified by its license grant paragraph.
HEADER_PREFIXES = (
    ("Apache-2.0", _APACHE_PREFIX),
    *(
        (
            f"{family}-{version}-{id_suffix}",
            f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{variant}General Public License as published by the Free Software Foundation, {version_clause}.",
        )
        for family, variant, version in _GNU_LICENSES
        for subject in ("program", "library", "file")
        for version_text in (f"version {version}", f"version {version} of the License")
        for id_suffix, version_clause in (
            ("only", version_text),
            (
                "or-later",
                f"either {version_text}, or (at your option) any later version",
            ),
        )
    ),
)


def load_long_license_texts() -> list[tuple[str, str]]:
    """Load ``(identifier, text)`` pairs from ``license_texts``, with and without each "how to apply" appendix.

    The text of a GNU license does not itself permit later versions, so it uses the ``-only`` identifier.
    """
    texts = []
    for file in (files(__package__) / "license_texts").iterdir():
        full_text = file.read_text(encoding="utf-8")
        terms, end_marker, _ = full_text.partition("END OF TERMS AND CONDITIONS")
        texts += [
            (file.name.removesuffix(".txt"), text)
            for text in {full_text, terms + end_marker, terms}
        ]
    return sorted(texts)
