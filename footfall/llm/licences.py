"""Licence texts recognised by digest.

A text is brought to a canonical form (lower case, no copyright lines, no punctuation,
one spelling of words that licences write differently) and its digest is looked up among
those of known licences and notices. The whole document is looked up, and each of its
lines, since documents often carry a one-line notice.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tables import read_documents, stored

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions: The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Known texts by their usual short name: full licences, then notices that refer to one.
KNOWN: list[tuple[str, str]] = [
    ("MIT", _MIT_GRANT),
    ("MIT", f"MIT License\n\n{_MIT_GRANT}"),
    ("MIT", f"The MIT License (MIT)\n\n{_MIT_GRANT}"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
            + _ISC_DISCLAIMER),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted. " + _ISC_DISCLAIMER),
    ("BSD-2-Clause", f"{_BSD_GRANT} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_GRANT} {_BSD_NAMES} {_BSD_DISCLAIMER}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
]

# What notices call each licence, besides its short name.
NAMES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "CC0"],
    "Artistic-1.0-Perl": [],
}
for _short, _long, _versions in (
    ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")), ("LGPL", "GNU Library General Public License", ("2.0",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")), ("AGPL", "GNU Affero General Public License", ("3.0",)),
    ("MPL", "Mozilla Public License", ("1.1", "2.0")), ("GFDL", "GNU Free Documentation License", ("1.2", "1.3")),
):
    for _v in _versions:
        NAMES[f"{_short}-{_v}"] = [
            f"{name}{joint}{v}" for v in {_v, _v.removesuffix(".0")} for name in (_long, _short, f"GNU {_short}")
            for joint in (" ", " v", " version ")
        ] + [f"{_short}v{_v.removesuffix('.0')}"]
for _kind, _long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    NAMES[f"CC-{_kind}-4.0"] = [f"Creative Commons {_long} 4.0 International License", f"Creative Commons {_long} 4.0"]


def _notices() -> list[tuple[str, str]]:
    """Each licence named in each usual wording."""
    subjects = ["", *(f"This {s} is " for s in ("work", "software", "project", "program", "library", "file", "code"))]
    wordings = [
        f"{subject}{verb} under {the}" for subject in subjects
        for verb in ("licensed", "released", "distributed", "published", "available") for the in ("", "the ", "the terms of the ")
    ]
    out = [(key, f"SPDX-License-Identifier: {key}{end}") for key in NAMES for end in ("", "-only", "-or-later")]
    return out + [(key, wording + name) for key, names in NAMES.items() for name in (key, *names) for wording in wordings]


def known_texts() -> list[tuple[str, str]]:
    """``KNOWN``, the full texts kept beside this module, and notices. Texts with an appendix
    on how to apply them are also known without it."""
    out = KNOWN + _notices()
    for file in sorted(files("footfall.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        text, end = file.read_text(encoding="utf-8"), "END OF TERMS AND CONDITIONS"
        terms, marked, _ = text.partition(end)
        out += [(file.name.removesuffix(".txt"), t) for t in ([text, terms, terms + end] if marked else [text])]
    return out


# Spellings that mean the same, applied to whole words after punctuation is gone.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "sub license": "sublicense", "sub licence": "sublicense", "non infringement": "noninfringement",
    "merchantibility": "merchantability", "organisation": "organization", "favour": "favor", "whilst": "while",
}
# A line that states who holds the copyright since when. Lines of a wrapped licence may start with
# the same word ("copyright holders be liable"), or with the mark of a list, "(c)".
_COPYRIGHT_LINE = (
    r"(?im)^[ \t]*(?:copyright\b(?=[^\n]*(?:\b[0-9]{4}\b|\(c\)|©)|:?[ \t]+(?-i:[A-Z][a-z]))(?! notice)"
    r"|\(c\)[ \t]*(?:copyright\b|[0-9]{4}\b)|©)[^\n]*$|^[ \t]*all rights reserved\.?[ \t]*$"
)


def canonical(text: Column) -> Column:
    """The form of a text that all its renderings share."""
    out = F.lower(F.regexp_replace(text, _COPYRIGHT_LINE, " "))
    out = F.btrim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))
    any_of = "|".join(SPELLINGS)
    changed = out
    for other, usual in SPELLINGS.items():
        changed = F.regexp_replace(changed, rf"\b{other}\b", usual)
    return F.when(out.rlike(rf"\b(?:{any_of})\b"), changed).otherwise(out)


def find_licences(docs: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """The licences that each of ``docs`` (``doc_id``, ``text``) is or names in a line.

    Returns a row for every row: ``doc_id``, ``digest`` (SHA-256 of the canonical text),
    ``license_id`` (the licence that the whole text is, or null) and ``notices`` (licences
    whose text or notice is a line of it, in order of name, without repeats). A null or
    empty text, or one of copyright lines alone, is no licence. ``known`` lists pairs of
    name and text.
    """
    known = known or known_texts()
    texts = docs.sparkSession.createDataFrame(known, "license_id string, text string")
    # A fixed list of digests, about a megabyte whatever the corpus.
    table = F.broadcast(stored(
        texts.select(F.sha2(canonical(F.col("text")), 256).alias("unit"), "license_id").dropDuplicates(["unit"])
    ))
    text = F.coalesce("text", F.lit(""))
    # A line much longer than every known text cannot match, unless it is mostly space or punctuation.
    longest = 2 * max(len(t) for _, t in known)
    lines = F.filter(
        F.split(text, "\n"),
        lambda line: (F.length(line) >= 3)
        & ((F.length(line) <= longest) | (F.length(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " ")) <= longest)),
    )
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), "doc_id",
            F.sha2(canonical(text), 256).alias("digest"),
            F.transform(lines, lambda line: F.sha2(canonical(line), 256)).alias("lines"),
        )
    )
    notices = (
        rows.select("row", F.explode("lines").alias("unit"))
        .join(table, "unit").groupBy("row").agg(F.array_sort(F.collect_set("license_id")).alias("notices"))
    )
    return (
        rows.drop("lines")
        .join(table.withColumnRenamed("unit", "digest"), "digest", "left")
        .join(notices, "row", "left")
        .select("doc_id", "digest", "license_id", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
    )


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licences in all documents of ``root``."""
    return find_licences(read_documents(spark, root))
