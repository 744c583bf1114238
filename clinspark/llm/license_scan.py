"""Find licence notices in documents, with matched coverage and place.

Word 3-grams of the templates are winnowed into fingerprints, which form an inverted index. The
fingerprints of a document are winnowed the same way, so every run of four shared words is found.
Where they meet, a banded alignment of the template's words with the document's tells how much of
the notice is there and where it begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clinspark.llm.arrow_text import BASE, LOWER, id_and, mix, sliding_min, text_slices, words
from clinspark.llm.decontamination import WORD_BYTES

GRAM = 3
WINNOW = 2
BAND = 8

# Short notices by which works declare their licence, and the full texts of short licences.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished "
        "to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
        "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
        "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3"],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice "
        "appear in all copies. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. "
        "IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION "
        "OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["Licensed under CC0 1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
}

_CONDITIONS = (
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    " 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_NO_ENDORSEMENT = " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
_DISCLAIMER = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND"
    " FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES"
    " (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,"
    " STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
TEMPLATES["BSD"] += [TEMPLATES["BSD"][0] + _CONDITIONS + more + _DISCLAIMER for more in ("", _NO_ENDORSEMENT)]

# Headers that the GNU licences recommend for source files, with and without later versions.
_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the {0}"
_GNU_HEADERS = [
    _GNU + " as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.",
    _GNU + " as published by the Free Software Foundation, version {1} of the License.",
    _GNU + " version {1} as published by the Free Software Foundation.",
]
for _short, _name, _versions in (
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
):
    for _version in _versions:
        TEMPLATES.setdefault(f"{_short}-{_version if '.' in _version else _version + '.0'}", []).extend(h.format(_name, _version) for h in _GNU_HEADERS)

for _short, _name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivs"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs")):
    for _version, _region in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        _full = _name.replace("NoDerivs", "NoDerivatives") if _version == "4.0" else _name
        TEMPLATES[f"CC-{_short}-{_version}"] = [f"Licensed under CC {_short} {_version}", f"licensed under a Creative Commons {_full} {_version} {_region} License"]


def common_templates() -> dict[str, list[str]]:
    """``TEMPLATES`` and the full texts of long licences, without the advice that follows their terms."""
    found = {name: list(texts) for name, texts in TEMPLATES.items()}
    for file in sorted(resources.files("clinspark.llm").joinpath("licenses").iterdir(), key=lambda f: f.name):
        if file.name.endswith(".txt"):
            found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8").split("END OF TERMS AND CONDITIONS")[0])
    return found


def fingerprints(word: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed 3-gram hashes and their first words; grams never cross two texts."""
    if len(word) < GRAM:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    gram = mix((word[:-2] * BASE + word[1:-1]) * BASE + word[2:])
    gram[owner[:-2] != owner[2:]] = np.iinfo(np.uint64).max
    least = sliding_min(np.pad(gram, WINNOW - 1, constant_values=np.iinfo(np.uint64).max), WINNOW)
    chosen = (gram == least[:-1]) | (gram == least[1:])
    at = np.flatnonzero(chosen & (gram != np.iinfo(np.uint64).max))
    return gram[at], at


def band_of(template: list[int] | np.ndarray) -> int:
    """Words that may be added or missing in a notice; few in short ones, or a neighbour would match."""
    return min(BAND, max(1, len(template) // 4))


def align(template: list[int], text: list[int], shift: int) -> tuple[int, int, int]:
    """Most words matched in order within a band around ``shift``; first and last matched word of the text."""
    band = band_of(template)
    best = [(0, 0, 0)] * (2 * band + 2)
    for i, word in enumerate(template):
        row = []
        for k in range(2 * band + 1):
            j = i + shift + k - band
            found = max(best[k + 1], row[-1] if row else (0, 0, 0))
            if 0 <= j < len(text) and text[j] == word:
                matched, first, _ = best[k]
                # Of equal matches, the one that begins last spans the fewest words.
                found = max(found, (matched + 1, first if matched else j, -j))
            row.append(found)
        best = [*row, (0, 0, 0)]
    matched, first, last = max(best)
    return matched, first, -last


def can_match(template: np.ndarray, text: np.ndarray, shift: int) -> int:
    """Words of the template that occur within the band at all; ``align`` matches no more."""
    band = band_of(template)
    if not len(text):
        return 0
    at, found = np.arange(len(template)) + shift, np.zeros(len(template), bool)
    for k in range(-band, band + 1):
        low, high = max(0, -shift - k), min(len(template), len(text) - shift - k)
        if low < high:
            found[low:high] |= text[at[low] + k : at[low] + k + high - low] == template[low:high]
    return int(found.sum())


class LicenseIndex:
    """Templates by fingerprint."""

    def __init__(self, templates: dict[str, list[str]]):
        self.names, self.words = [], []
        found = []
        for name, texts in templates.items():
            for text in texts:
                data = np.frombuffer(text.encode(), np.uint8)
                _, _, word, owner = words(LOWER[data], np.array([0, len(data)]), WORD_BYTES)
                # Every gram is indexed, so that any fingerprint of a document meets its template.
                gram = mix((word[:-2] * BASE + word[1:-1]) * BASE + word[2:])
                found += [(int(g), len(self.names), i) for i, g in enumerate(gram)]
                self.names.append(name)
                self.words.append(word)
        self.entries: dict[int, list[tuple[int, int]]] = {}
        for gram, template, at in found:
            self.entries.setdefault(gram, []).append((template, at))
        self.grams = np.array(sorted(self.entries), np.uint64)

    def scan(self, data: np.ndarray, offsets: np.ndarray, coverage: float) -> Iterator[tuple[int, str, float, int, int]]:
        """Text, licence, share of the notice's words found, first byte and end of every notice."""
        start, end, word, owner = words(LOWER[data], offsets, WORD_BYTES)
        gram, at = fingerprints(word, owner)
        if not len(gram) or not len(self.grams):
            return
        hit = self.grams[np.minimum(np.searchsorted(self.grams, gram), len(self.grams) - 1)] == gram
        notices: dict[int, list[tuple[float, int, int, int, str]]] = {}
        tried = set()
        for g, place in zip(gram[hit].tolist(), at[hit].tolist(), strict=True):
            doc = int(owner[place])
            for template, within in self.entries[g]:
                begin = place - within
                if (template, begin) in tried:
                    continue
                tried.add((template, begin))
                own = self.words[template]
                band = band_of(own)
                low = max(begin - band, int(np.searchsorted(owner, doc)))
                high = min(begin + len(own) + band, int(np.searchsorted(owner, doc, "right")))
                if high - low < coverage * len(own) or can_match(own, word[low:high], begin - low) < coverage * len(own):
                    continue
                matched, first, last = align(own.tolist(), word[low:high].tolist(), begin - low)
                if matched >= coverage * len(own):
                    notices.setdefault(doc, []).append((matched / len(own), matched, low + first, low + last, self.names[template]))
        for doc, found in notices.items():
            taken: list[tuple[int, int]] = []
            # Notices share wording, and full texts hold short ones: the longest match of a place stands.
            for share, _, first, last, name in sorted(found, key=lambda f: (-f[1], -f[0], f[2], f[4])):
                if all(last < a or first > b for a, b in taken):
                    taken.append((first, last))
                    yield doc, name, share, int(start[first] - offsets[doc]), int(end[last] - offsets[doc])


def scan_licenses(documents: DataFrame, templates: dict[str, list[str]] | None = None, coverage: float = 0.85, id_column: str = "doc_id") -> DataFrame:
    """One row for each licence notice in the whole texts.

    Returns the id, ``license``, ``coverage`` (share of the notice's words matched in order) and the
    byte range ``start`` to ``end``. Documents without a notice, null and empty texts have no row;
    repeated rows are reported each. Other columns are ignored. The default is ``common_templates``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(LicenseIndex(common_templates() if templates is None else templates))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            found = sorted(shared.value.scan(data, offsets, coverage), key=lambda f: (f[0], f[3]))
            doc, name, share, start, end = zip(*found, strict=True) if found else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").take(pa.array(doc, pa.int64())), pa.array(name, pa.string()), pa.array(share, pa.float64()), pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                [id_column, "license", "coverage", "start", "end"],
            )

    return documents.select(documents[id_column].alias("id"), documents["text"]).mapInArrow(scan, id_and(documents, id_column, "license string, coverage double, start long, end long"))
