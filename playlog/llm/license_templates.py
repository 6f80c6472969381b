"""Built-in license templates: short notices and the standard text of well-known licenses.

Licenses are keyed by SPDX identifier. For full coverage, pass the SPDX license list to `scan_licenses`.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# License names as they appear in notices.
LICENSE_NAMES = {
    "AGPL-3.0": (
        "the GNU Affero General Public License, version 3",
        "the AGPL, version 3",
    ),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 license"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the New BSD License"),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0",),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "EPL-2.0": ("the Eclipse Public License, version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPL, version 2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPL, version 3"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": (
        "the GNU Lesser General Public License, version 2.1",
        "the LGPL, version 2.1",
    ),
    "LGPL-3.0": (
        "the GNU Lesser General Public License, version 3",
        "the LGPL, version 3",
    ),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "Unlicense": ("the Unlicense",),
}

# Common notice phrasings, with a placeholder for the license name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
)

# The file header recommended by the GNU licenses, and the title of their full texts.
GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""
GNU_TITLE = "{name} Version {version}, {date}"
GNU_LICENSES = (
    (
        "AGPL-3.0",
        "program",
        "GNU Affero General Public License",
        "3",
        "19 November 2007",
    ),
    ("GPL-1.0", "program", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "program", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "program", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "library", "GNU Library General Public License", "2", "June 1991"),
    (
        "LGPL-2.1",
        "library",
        "GNU Lesser General Public License",
        "2.1",
        "February 1999",
    ),
    ("LGPL-3.0", "library", "GNU Lesser General Public License", "3", "29 June 2007"),
)

# Standard text of other licenses, split into paragraphs.
APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at"""
APACHE_DISCLAIMER = """http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed
to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES
OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License."""
BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""
BSD_REFERENCE_NOTICE = "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear in
all copies."""
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions:"""
MIT_CONDITIONS = """The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS
OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)

LICENSE_TEXTS = (
    ("Apache-2.0", APACHE_GRANT),
    ("Apache-2.0", APACHE_GRANT, APACHE_DISCLAIMER),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    ("BSD-2-Clause", BSD_TWO_CLAUSES, BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_TWO_CLAUSES, BSD_THIRD_CLAUSE, BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_REFERENCE_NOTICE),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("ISC", ISC_GRANT),
    ("MIT", MIT_GRANT),
    ("MIT", MIT_GRANT, MIT_CONDITIONS),
    ("MPL-2.0", MPL_HEADER),
    ("Unlicense", UNLICENSE_GRANT),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)


def get_template_texts() -> list[tuple[str, str]]:
    """Return all built-in templates as ``(spdx_id, text)`` pairs."""
    templates = [
        (spdx_id, " ".join(paragraphs)) for spdx_id, *paragraphs in LICENSE_TEXTS
    ]
    for spdx_id, work, name, version, date in GNU_LICENSES:
        fields = {"work": work, "name": name, "version": version, "date": date}
        templates += [
            (spdx_id, template.format(**fields)) for template in (GNU_HEADER, GNU_TITLE)
        ]
    for spdx_id, names in LICENSE_NAMES.items():
        templates.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        templates += [
            (spdx_id, notice.format(name))
            for name in names
            for notice in NOTICE_TEMPLATES
        ]
    return templates


def load_builtin_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with ``license`` and ``text`` columns."""
    templates_json = json.dumps(
        [{"license": spdx_id, "text": text} for spdx_id, text in get_template_texts()]
    )
    rows = from_json(
        lit(templates_json), "array<struct<license: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rows))
