"""Built-in licence reference data: full texts of short licences, and one-line notices."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, from_json, get, lit

# Texts of short licences, by SPDX identifier.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

FULL_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "0BSD": _ISC.format(condition=""),
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "Apache-2.0": _APACHE_HEADER,
}

# SPDX identifier -> (terms, name, version).
LICENSES = {
    "MIT": ("permissive", "MIT License", None),
    "ISC": ("permissive", "ISC License", None),
    "0BSD": ("permissive", "BSD Zero Clause License", None),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License", None),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License", None),
    "Apache-2.0": ("permissive", "Apache License", 2),
    "CC0-1.0": ("permissive", "Creative Commons Zero", 1),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution", 4),
    "CC-BY-SA-4.0": ("copyleft", "Creative Commons Attribution-ShareAlike", 4),
    "MPL-2.0": ("copyleft", "Mozilla Public License", 2),
    "GPL-2.0": ("copyleft", "GNU General Public License", 2),
    "GPL-3.0": ("copyleft", "GNU General Public License", 3),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License", 3),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License", 3),
    "CC-BY-NC-4.0": ("restricted", "Creative Commons Attribution-NonCommercial", 4),
    "CC-BY-ND-4.0": ("restricted", "Creative Commons Attribution-NoDerivatives", 4),
}

# Phrases that precede the licence name in a notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return one row per built-in text variant, with its `license_id`, `terms` and `text`."""
    rows = [
        (license_id, terms, text)
        for license_id, (terms, name, version) in LICENSES.items()
        for text in _iter_text_variants(license_id, name, version)
    ]
    rows.append(
        ("LicenseRef-All-Rights-Reserved", "restricted", "All rights reserved.")
    )
    # Build the table from a single literal so that executors need no Python workers.
    entries = from_json(lit(json.dumps(rows)), "array<array<string>>")
    entries_df = spark.range(1, numPartitions=1).select(explode(entries).alias("entry"))
    columns = ("license_id", "terms", "text")
    return entries_df.select(
        *[get("entry", i).alias(name) for i, name in enumerate(columns)]
    )


def _iter_text_variants(
    license_id: str, name: str, version: int | None
) -> Iterator[str]:
    suffixes = [
        "{}.0",
        "{}.0 International License",
        "v{}",
        "v{}.0",
        "version {}",
        "version {}.0",
    ]
    titles = (
        [f"{name} {suffix.format(version)}" for suffix in suffixes]
        if version
        else [name]
    )
    for prefix, article, title in product(
        _NOTICE_PREFIXES, ("", "a", "the"), [license_id, *titles]
    ):
        yield f"{prefix} {article} {title}"
    yield f"SPDX-License-Identifier: {license_id}"
    if license_id in FULL_TEXTS:
        yield from (FULL_TEXTS[license_id], f"{name}\n{FULL_TEXTS[license_id]}")
