"""Text templates for common licences and notices, labelled with their SPDX identifiers."""

from pathlib import Path
from typing import NamedTuple


class Template(NamedTuple):
    """A reference text that identifies a licence. A licence may have multiple templates."""

    license: str
    wording: str


def read_templates(directory: str) -> tuple[Template, ...]:
    """Load full licence texts (e.g. the SPDX list) from a local directory, with file names as IDs."""
    paths = sorted(path for path in Path(directory).iterdir() if path.is_file())
    license_ids = (path.name.removesuffix(".txt") for path in paths)
    return tuple(
        map(Template, license_ids, (path.read_text("utf-8") for path in paths))
    )


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. {clause} THIS
SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_NO_ENDORSEMENT_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

# SPDX identifier prefix, name and version of each GNU licence.
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Abbreviations, full names and supported versions of the Creative Commons licences.
_CREATIVE_COMMONS_TERMS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

TEMPLATES = (
    Template("MIT", _MIT),
    Template("MIT", "under the MIT License"),
    Template("MIT", "under the terms of the MIT License"),
    Template("ISC", _ISC),
    Template("ISC", "under the ISC License"),
    Template("BSD-2-Clause", _BSD.format(clause="")),
    Template("BSD-2-Clause", "under the BSD 2-Clause License"),
    Template("BSD-3-Clause", _BSD.format(clause=_BSD_NO_ENDORSEMENT_CLAUSE)),
    Template("BSD-3-Clause", "under the BSD 3-Clause License"),
    Template("Apache-2.0", _APACHE),
    Template("Apache-2.0", "under the Apache License, Version 2.0"),
    Template("MPL-2.0", _MOZILLA),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *(
        template
        for spdx, name, version in _GNU_LICENSES
        for template in (
            Template(f"{spdx}-only", f"under the {name}, version {version}"),
            Template(f"{spdx}-or-later", _GNU.format(name=name, version=version)),
            Template(
                f"{spdx}-or-later", f"under the {name}, version {version} or later"
            ),
        )
    ),
    *(
        Template(f"CC-{abbreviation}-{version}", wording)
        for abbreviation, full_name in _CREATIVE_COMMONS_TERMS
        for version in _CREATIVE_COMMONS_VERSIONS
        for wording in (
            f"licensed under CC {abbreviation} {version}",
            f"licensed under a Creative Commons {full_name} {version}",
        )
    ),
)
