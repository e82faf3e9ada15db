"""Find texts that are a known licence: canonical digests, looked up by a hash join.

Two texts have the same digest if they differ only in letter case, punctuation,
spacing, copyright lines or equivalent spellings (licence and license). The
whole text of a document is looked up, and so is each of its lines, since short
licence notices stand on a line of their own.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: One file for each further licence, named by its id: a title, a blank line and the terms.
TEXTS = Path(__file__).with_name("license_texts")

# Licence id and text: short notices, and full texts without their copyright lines.
KNOWN_LICENSES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("proprietary", "All rights reserved."),
    ("MIT", """MIT License
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """ISC License
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""),
    ("Zlib", """zlib License
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software.
If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution."""),
]

# Titles under which the same terms are found, besides the one in their text.
OTHER_TITLES = {
    "MIT": ["The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["The ISC License", "ISC License (ISC)"],
    "Zlib": ["The zlib License", "zlib/libpng License"],
    "BSD-3-Clause": ["The 3-Clause BSD License", "New BSD License", "The BSD License", "BSD License"],
    "BSD-2-Clause": ["The 2-Clause BSD License", "Simplified BSD License", "The BSD License", "BSD License"],
    "Unlicense": ["The Unlicense", "Unlicense"],
}
# What follows the terms and is often left out.
APPENDIX = re.compile(r"\n\s*(END OF TERMS AND CONDITIONS|Exhibit A - |EXHIBIT A )")

# A copyright line names a holder or a year; terms that are wrapped before "copyright" go on with other words.
COPYRIGHT_LINE = (r"(?m)^[^\w\r\n]*((copyright|\(c\))[^\n]*\d{4}|©|copyright[ \t]*(\(c\)|©)|copyright[ \t]+(?!(holders?|owners?|notices?|"
                  r"laws?|licen[sc]es?|statements?|interests?|permission|disclaimer|protection|treaty|rights?|and|or|on|in|"
                  r"is|of|to|for|as|with|under|that|status|doctrines|line)\b)\w)[^\n]*$")

# Spellings that licence texts use for the same word; the right-hand one counts.
EQUIVALENT_SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "organisation": "organization",
    "acknowledgement": "acknowledgment", "noninfringement": "non infringement", "merchantibility": "merchantability",
    "favour": "favor", "behaviour": "behavior", "judgement": "judgment", "fulfil": "fulfill", "percent": "per cent",
}


def canonical_digest(text: Column) -> Column:
    """SHA-256 of the text in canonical form; null if nothing is left of it."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    words = "|".join(EQUIVALENT_SPELLINGS)
    spelled = text
    for other, usual in EQUIVALENT_SPELLINGS.items():
        spelled = F.regexp_replace(spelled, rf"\b{other}\b", usual)
    text = F.when(text.rlike(rf"\b({words})\b"), spelled).otherwise(text)
    return F.when(text != "", F.sha2(text, 256))


def all_licenses() -> list[tuple[str, str]]:
    """Id and text of every known licence: under each title and none, with and without what follows the terms."""
    found = [(name, text) for name, text in KNOWN_LICENSES if "\n" not in text]
    full = [(name, *text.split("\n", 1)) for name, text in KNOWN_LICENSES if "\n" in text]
    for file in sorted(TEXTS.glob("*.txt")):
        text = file.read_text(encoding="utf-8").strip()
        title, terms = re.split(r"\n\s*\n", text, maxsplit=1)
        full.append((file.stem, "" if file.stem == "Unlicense" else title, text if file.stem == "Unlicense" else terms))
    for name, title, terms in full:
        bodies = {terms, terms.replace("http://", "https://")}
        for body in list(bodies):
            if end := APPENDIX.search(body):
                bodies |= {body[:end.start()], body[:end.end()] if "END" in end[1] else body[:end.start()]}
        for heading in {title, title.replace("http://", "https://"), "", *OTHER_TITLES.get(name, [])}:
            for reserved in ("", "All rights reserved.\n"):
                found += [(name, f"{heading}\n{reserved}{body}") for body in sorted(bodies)]
    return found


def known_digests(spark: SparkSession, licenses: list[tuple[str, str]] | None = None) -> DataFrame:
    """The digest of each known licence; of licences with equal texts the first id in order counts."""
    licenses = all_licenses() if licenses is None else licenses
    known = spark.createDataFrame(licenses, "license string, text string")
    return (known.select(canonical_digest(F.col("text")).alias("digest"), "license").where("digest IS NOT NULL")
            .groupBy("digest").agg(F.min("license").alias("license")))


def scan(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per doc_id: the licence that its whole text is, and the licence notices among its lines.

    ``license`` is null where the text is no known licence, as for null and
    empty texts; ``notices`` is then still filled from the lines. Rows with the
    same doc_id give one row with the findings of all. ``known`` has columns
    digest and license; Spark chooses the join by its size.
    """
    known = known_digests(docs.sparkSession) if known is None else known
    text = F.coalesce("text", F.lit(""))
    units = docs.select("doc_id", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), text.alias("part"))),
        F.transform(F.array_distinct(F.split(text, "\n")), lambda line: F.struct(F.lit(False).alias("whole"),
                                                                                line.alias("part"))))).alias("u"))
    found = units.select("doc_id", "u.whole", canonical_digest(F.col("u.part")).alias("digest")).join(
        known.select("digest", "license"), "digest", "left")
    return found.groupBy("doc_id").agg(
        F.min(F.when(F.col("whole"), F.col("license"))).alias("license"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"))
