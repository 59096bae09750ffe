"""License texts and notices inside documents, found by how well known wordings compress them.

Every legal cue in the words of a text opens a candidate, whatever the line
breaks.  For each known wording the block that it would cover around the cue is
compressed with the wording as a raw zstandard dictionary.  The wordings are
then compared word by word, those that shrink theirs most first, until none that
is left can match longer; the longest match is reported with every difference,
as long as these are few and none makes it another license.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that license texts and notices contain; line breaks and comment signs may stand between them.
CUE = (
    r"(?i)licen[sc]e|copyright|permission[^a-z0-9]+(?:to[^a-z0-9]+use|is[^a-z0-9]+(?:hereby|granted))|redistribution[^a-z0-9]+and[^a-z0-9]+use"
    r"|public[^a-z0-9]+domain|released[^a-z0-9]+under"
)
#: Missing and added words that a match may have, as a share of the wording's words.
MAX_DIFFERENCE = 0.1
#: Names, or parts of them, that tell licenses apart: a match may neither lack nor add one.
NAMES = frozenset(
    "affero agpl alike apache artistic attribution boost bsd cc0 commercial commons creative derivatives eclipse epl gnu gpl isc later lesser lgpl "
    "mit mozilla mpl noderivatives noderivs noncommercial sharealike unlicense zlib".split()
)
#: Words of further conditions, which a match may not add.
CONDITIONS = frozenset(["advertising", "except", "must", "not", "only", "unless"])
#: Any word right after one of these counts as a name too, such as a version number.
BEFORE_NAMES = frozenset(["gnu", "v", "version"])
#: What follows a match when the text is another license: later versions, or further conditions.
_OR_LATER = r"\+|\W*(?:or|and)\W+(?:\w+\W+){0,6}?(?:later|newer|higher|greater)\b"
CONTINUED = {
    "GPL-2.0-only": _OR_LATER,
    "GPL-3.0-only": _OR_LATER,
    "BSD-2-Clause": r"\W*(?:3|iii|c\)(?!\W*\d)|neither|all\W+advertising|the\W+names?\W+of)(?!\w)",
    "MIT": r"\W*except\W+as\W+contained\W+in\W+this\W+notice\b",
}

_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
    "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)

_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "Software. "
)

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution. "
)

_ENDORSE = "may be used to endorse or promote products derived from this software without specific prior written permission."
_NO_ENDORSEMENT = "Neither the name of the copyright holder nor the names of its contributors " + _ENDORSE

_GNU = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
    "Free Software Foundation, "
)
_ANY_LATER = "either version {} of the License, or (at your option) any later version."

#: Names by which notices call licenses, by SPDX identifier.
CALLED = {
    "MIT": ("MIT License", "MIT"),
    "Apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache 2.0", "Apache-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "ISC": ("ISC License",),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "MPL 2.0"),
    "BSL-1.0": ("Boost Software License", "Boost Software License 1.0", "Boost Software License, Version 1.0"),
    "Zlib": ("zlib License", "zlib/libpng License"),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("CC0 License", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal License"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License v2.0"),
} | {
    f"{short}-{version if '.' in version else version + '.0'}-{'or-later' if later else 'only'}": tuple(
        name.format(version) + later for name in (f"GNU {kind} Public License v{{}}", f"GNU {short} v{{}}", f"GNU {short} version {{}}", f"{short} v{{}}", f"{short}v{{}}", f"{short} {{}}")
    )
    for kind, short, versions in (("General", "GPL", ("2", "3")), ("Lesser General", "LGPL", ("2.1", "3")), ("Affero General", "AGPL", ("3",)))
    for version in versions
    for later in ("", " or later")
}
#: Identifiers that tags in source files name besides those of ``CALLED``.
TAGGED = ("0BSD", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0")
#: First sentences of full license texts.
HEADINGS = (
    ("GPL-2.0-only", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0-only", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1-only", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0-only", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0-only", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("CC0-1.0", "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights"),
)


def _notices() -> Iterator[tuple[str, str]]:
    """Short notices that name a license."""
    for license, names in CALLED.items():
        yield license, f"SPDX-License-Identifier: {license}"
        for name in names:
            if regex.search("(?i)license", name):
                yield license, f"under the {name}"
                yield license, f"under {name}"
            else:
                yield license, f"Licensed under {name}"
                yield license, f"Licensed under the {name}"
                yield license, f"Released under {name}"
                yield license, f"License: {name}"
    for license in TAGGED:
        yield license, f"SPDX-License-Identifier: {license}"


#: Wordings by SPDX identifier: full texts, file headers and short notices.
WORDINGS: tuple[tuple[str, str], ...] = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", _MIT + _WARRANTY),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    ("BSD-2-Clause", _BSD),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("JSON", _MIT + "The Software shall be used for Good, not Evil. " + _WARRANTY),
    (
        "X11",
        _MIT + _WARRANTY + " Except as contained in this notice, the name of the copyright holder shall not be used in advertising or otherwise "
        "to promote the sale, use or other dealings in this Software without prior written authorization from the copyright holder.",
    ),
    ("BSD-3-Clause", _BSD + "3. " + _NO_ENDORSEMENT),
    ("BSD-3-Clause", _BSD + "3. The name of the author " + _ENDORSE.replace("may be", "may not be")),
    (
        "BSD-4-Clause",
        _BSD + "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
        "This product includes software developed by the organization. 4. " + _NO_ENDORSEMENT,
    ),
    ("GPL-2.0-or-later", _GNU.format("program", "General Public License") + _ANY_LATER.format("2")),
    ("LGPL-2.0-or-later", _GNU.format("library", "Library General Public License") + _ANY_LATER.format("2")),
    ("LGPL-2.1-or-later", _GNU.format("library", "Lesser General Public License") + _ANY_LATER.format("2.1")),
    ("LGPL-3.0-or-later", _GNU.format("program", "Lesser General Public License") + _ANY_LATER.format("3")),
    ("AGPL-3.0-or-later", _GNU.format("program", "Affero General Public License") + _ANY_LATER.format("3")),
    ("GPL-2.0-only", _GNU.format("program", "General Public License") + "version 2 of the License."),
    ("GPL-2.0-only", _GNU.format("program", "General Public License version 2").removesuffix(", ") + "."),
    ("GPL-3.0-only", _GNU.format("program", "General Public License") + "version 3 of the License."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-or-later", "This work is licensed under the GNU General Public License, version 2 or later."),
    ("GPL-3.0-or-later", "This work is licensed under the GNU General Public License, version 3 or later."),
    ("GPL-2.0-or-later", "This work is licensed under the GNU General Public License, version 2 or any later version."),
    ("GPL-2.0-or-later", "This work is licensed under the GNU General Public License, version 2, or (at your option) any later version."),
    ("GPL-3.0-or-later", "This work is licensed under the GNU General Public License, version 3 or any later version."),
    ("GPL-3.0-or-later", "This work is licensed under the GNU General Public License, version 3, or (at your option) any later version."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation "
        'covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative '
        "works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    ),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising "
        "from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
        "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
    (
        "CC0-1.0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public "
        "domain worldwide. This software is distributed without any warranty.",
    ),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    *HEADINGS,
    *_notices(),
)

FOUND_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("line", pa.int64()),
        ("license", pa.string()),
        ("reduction", pa.float64()),
        ("missing_words", pa.list_(pa.string())),
        ("added_words", pa.list_(pa.string())),
    ]
)

_word = regex.compile(r"[\p{L}\p{N}][\p{L}\p{N}.\-]*[\p{L}\p{N}]|[\p{L}\p{N}]")
_cue = regex.compile(CUE)
_continued = {license: regex.compile("(?i)" + pattern) for license, pattern in CONTINUED.items()}


class _Words(NamedTuple):
    """Lower-case words of a text, where each starts and ends, and the cues: number and first letters of the word."""

    words: list[str]
    starts: list[int]
    ends: list[int]
    cues: list[tuple[int, str]]


def _read(text: str) -> _Words:
    matches = [(m.group().lower(), *m.span()) for m in _word.finditer(text)]
    words, starts, ends = ([m[k] for m in matches] for k in range(3))
    return _Words(words, starts, ends, [(bisect_right(starts, m.start()) - 1, m.group()[:5].lower()) for m in _cue.finditer(text)])


class _Wording(NamedTuple):
    license: str
    words: list[str]
    distinct: frozenset[str]
    cues: list[tuple[int, str]]
    compressor: object

    @property
    def allowed(self) -> int:
        """Missing and added words that a match may have."""
        return int(len(self.words) * MAX_DIFFERENCE)


@lru_cache(maxsize=1)
def _wordings() -> list[_Wording]:
    import zstandard

    def compressor(words: list[str]):
        return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))

    read = [(license, _read(text)) for license, text in WORDINGS]
    return [_Wording(license, r.words, frozenset(r.words), r.cues, compressor(r.words)) for license, r in read]


class _Match(NamedTuple):
    """Where a wording matches, and the numbers of its words that are missing and of the text's words that are added."""

    begin: int
    end: int
    missing: list[int]
    added: list[int]


def _compare(wording: list[str], words: list[str], first: int, last: int) -> _Match | None:
    """The wording's match within ``words[first:last]``, leaving out common words far from the rest."""
    blocks = [m for m in SequenceMatcher(None, wording, words[first:last], autojunk=False).get_matching_blocks() if m.size]
    # The run of blocks with the most matching words less the words between them.
    best, value, opened = (0, 0, 0), 0, 0
    for k, block in enumerate(blocks):
        gap = block.b - blocks[k - 1].b - blocks[k - 1].size if k else 0
        if value <= gap:
            value, opened, gap = 0, k, 0
        value += block.size - gap
        best = max(best, (value, opened, k + 1), key=lambda b: b[0])
    blocks = blocks[best[1] : best[2]]
    if not blocks:
        return None
    begin, end = first + blocks[0].b, first + blocks[-1].b + blocks[-1].size
    in_wording = {k for m in blocks for k in range(m.a, m.a + m.size)}
    in_words = {first + k for m in blocks for k in range(m.b, m.b + m.size)}
    return _Match(begin, end, [k for k in range(len(wording)) if k not in in_wording], [k for k in range(begin, end) if k not in in_words])


def _is_name(words: list[str], k: int) -> bool:
    return not NAMES.isdisjoint(words[k].split("-")) or (k > 0 and words[k - 1] in BEFORE_NAMES)


def _is_other(wording: _Wording, text: str, read: _Words, match: _Match) -> bool:
    """Whether the differences, or what follows the match, make the text another license."""
    if any(_is_name(wording.words, k) for k in match.missing) or any(_is_name(read.words, k) or read.words[k] in CONDITIONS for k in match.added):
        return True
    return wording.license in _continued and bool(_continued[wording.license].match(text, read.ends[match.end - 1]))


def _closest(text: str, read: _Words, cue: tuple[int, str], first: int) -> tuple[_Wording, float, _Match] | None:
    """The wording that matches longest around a cue, not before word ``first``, with its reduction."""
    import zstandard

    plain, (at, kind), words = zstandard.ZstdCompressor(), cue, read.words
    longest = max(len(w.words) for w in _wordings()) * 2
    near, ranked = set(words[max(first, at - longest) : at + longest]), []
    for wording in _wordings():
        if len(wording.distinct - near) > wording.allowed:
            continue
        for place in {place for place, other in wording.cues if other == kind}:
            begin = at - place
            block = " ".join(words[max(first, begin) : begin + len(wording.words)]).encode()
            ranked.append((1 - len(wording.compressor.compress(block)) / len(plain.compress(block)), begin, wording))
    ranked.sort(key=lambda r: (-r[0], r[1]))
    best, most = None, 0
    for reduction, begin, wording in ranked:
        if len(wording.words) <= most:
            continue
        match = _compare(wording.words, words, max(first, begin - wording.allowed), begin + len(wording.words) + wording.allowed)
        if not match or not match.begin <= at < match.end:
            continue
        differences = len(match.missing) + len(match.added)
        if differences <= wording.allowed and len(wording.words) - differences > most and not _is_other(wording, text, read, match):
            best, most = (wording, reduction, match), len(wording.words) - differences
    return best


def find_licenses(text: str) -> list[dict]:
    """Licenses of one text in order: ``line`` (from 0), ``license``, ``reduction``, ``missing_words`` and ``added_words``."""
    read, found, first = _read(text), [], 0
    for cue in read.cues:
        closest = _closest(text, read, cue, first) if cue[0] >= first else None
        if closest:
            wording, reduction, match = closest
            missing, added = [wording.words[k] for k in match.missing], [read.words[k] for k in match.added]
            line = text.count("\n", 0, read.starts[match.begin])
            found.append({"line": line, "license": wording.license, "reduction": reduction, "missing_words": missing, "added_words": added})
            first = match.end
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [{"doc_id": i} | found for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()) for found in find_licenses(text)]
        yield pa.RecordBatch.from_pylist(rows, FOUND_SCHEMA)


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each license text or notice in the documents.

    ``line`` (from 0) is where it begins, ``license`` its SPDX identifier,
    ``reduction`` the share by which its wording shrank the block, and
    ``missing_words`` and ``added_words`` how the document's words differ from
    it.  Documents without a license, null and empty texts have no row;
    repeated rows are scanned each for itself; other columns are ignored.
    """
    candidates = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).where(F.col("text").rlike(CUE))
    columns = "doc_id bigint, line bigint, license string, reduction double, missing_words array<string>, added_words array<string>"
    return candidates.mapInArrow(_scan, columns)
