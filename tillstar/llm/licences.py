"""Find licence texts and notices by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, copyright
lines and spellings. All of that is normalised away, so that one equality join
on a digest finds every copy, whatever the number of documents or licences.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that mean the same, after lower-casing and with punctuation as spaces.
SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "organisation": "organization", "authoris": "authoriz",
    "favour": "favor", "per cent": "percent", "non commercial": "noncommercial", "copyright holder": "copyright owner",
    "acknowledgement": "acknowledgment", "whilst": "while", "fulfilment": "fulfillment", "merchantib": "merchantab",
    "https": "http",
}

#: A line that names the copyright's owner or year, after lower-casing. Wrapped sentences may start with the word, too.
COPYRIGHT = (
    r"(?m)^[^\p{L}\p{N}\n©(]*(?:copyright\s*(?:©|\(c\)|[<\[{](?:yyyy|year))"
    r"|(?:copyright\b(?! (?:holder|law|licen|notice|owner|treaty))|©|\(c\))(?=[^\n]*[0-9]{4}))[^\n]*$"
)

#: Lines above the text of a short licence, in canonical form: its title, owners without a year, and reserved rights.
HEADER = (
    r"\A(?:\s*+(?:(?:(?:the|mit|expat|x11|isc|zlib|bsd|0bsd|[0-9]|clause|new|old|revised|modified|simplified|software|license)\b ?+)++"
    r"|(?:copyright|©)\b[^\n]*+|all rights reserved ?+)\n)++"
)

#: What differs between copies of one licence, in canonical form on one line: list numbers, names and old addresses.
BLANKS = {
    r"\b[0-9a-c] (?=redistributions |neither the name )": "",
    r"neither the names? of .{1,200}? nor the names? of (?:its|their|any|other) contributors": "neither the name nor contributors",
    r"(?:51 franklin st|59 temple place|675 mass ave)[a-z0-9 ]{1,60}? usa\b ?": "",
}

#: Where the terms of a licence end that has a guide to its use below them.
END = "END OF TERMS AND CONDITIONS"

#: Notices and short licences as their authors publish them.
KNOWN = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
]


def published_licences() -> list[tuple[str, str]]:
    """Licence and text of all known notices and full licences; those with a guide below their terms also without it."""
    known = list(KNOWN)
    for file in files("tillstar.llm").joinpath("licence_texts").iterdir():
        name, text = file.name.removesuffix(".txt").split("_")[0], file.read_text(encoding="utf-8")
        known.append((name, text))
        if END in text:
            known += [(name, text.split(END)[0] + END), (name, text.split(END)[0])]
    return known


def canonical(text: Column) -> Column:
    """Lower case without copyright lines, punctuation and spelling variants; line breaks stay."""
    out = F.regexp_replace(F.lower(text), COPYRIGHT, "")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    for variant, usual in SPELLINGS.items():
        if " " not in variant:
            out = F.replace(out, F.lit(variant), F.lit(usual))
    return out


def _one_line(canonical_text: Column) -> Column:
    """A text without its header and line breaks."""
    out = F.regexp_replace(F.regexp_replace(canonical_text, HEADER, ""), r" ?\n[ \n]*", " ")
    for variant, usual in SPELLINGS.items():
        if " " in variant:  # a line break may have stood inside
            out = F.replace(out, F.lit(variant), F.lit(usual))
    return F.trim(out)


def _digest(line: Column) -> Column:
    """Digest of a text on one line; what differs between copies of a licence doesn't count."""
    same = line
    for pattern, usual in BLANKS.items():
        same = F.regexp_replace(same, pattern, usual)
    # Few texts have anything to blank, and a plain search is much faster than the patterns.
    same = F.when(F.contains(line, F.lit("redistributions")) | F.contains(line, F.lit(" usa")), same).otherwise(line)
    # The join would filter out null digests first, and for that work out all of them twice.
    return F.coalesce(F.sha2(F.trim(same), 256), F.lit(""))


def scan_licences(documents: DataFrame, licences: DataFrame) -> DataFrame:
    """Documents that are, as a whole or in one line, a known licence.

    Args:
        documents: ``doc_id`` and ``text``; other columns are left out. Null
            and empty texts match nothing.
        licences: ``licence`` and its published ``text``; a licence may have
            several texts. Texts that are empty in canonical form are ignored.

    Returns:
        ``doc_id``, ``licence``, ``line`` (from 1, or 0 for the whole text) and
        ``digest``, one row for each match.
    """
    texts = licences.select("licence", _one_line(canonical(F.col("text"))).alias("text")).where("text != ''")
    known = texts.select("licence", _digest(F.col("text")).alias("digest")).distinct()
    lines = documents.select("doc_id", canonical(F.col("text")).alias("text"))
    parts = lines.select("doc_id", F.posexplode(F.concat(F.array("text"), F.split("text", "\n"))).alias("line", "part"))
    whole_is_line = (F.col("line") == 0) & ~F.contains("part", F.lit("\n"))
    found = parts.where(~whole_is_line & (F.length("part") > 0)).select("doc_id", "line", _one_line(F.col("part")).alias("part"))
    found = found.select("doc_id", "line", _digest(F.col("part")).alias("digest"))
    return found.join(known, "digest").select("doc_id", "licence", "line", "digest")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licences and licence notices that the documents carry."""
    return scan_licences(spark.read.parquet(f"{folder}/documents.parquet"), spark.createDataFrame(published_licences(), "licence string, text string"))
