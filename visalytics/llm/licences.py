"""Licence scan: texts that are, as a whole, a known licence or licence notice.

Texts are brought to a canonical form (case, punctuation, copyright lines and
equivalent spellings do not matter), hashed, and joined with the digests of
known licences.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visalytics.llm.line_rules import with_value

#: Spellings that mean the same in a licence: (in lower case, the usual one).
SPELLINGS = [
    ("licence", "license"),
    ("sub-license", "sublicense"),
    ("non-commercial", "noncommercial"),
    ("merchantibility", "merchantability"),
    ("authorisation", "authorization"),
    ("organisation", "organization"),
    ("copyright owner", "copyright holder"),
    ("https:", "http:"),
]

#: What may stand before the words of a licence, in canonical form: its title, and the end of a copyright notice.
TITLE = (
    r"^(?:(?:(?:the )?(?:(?:new |modified |revised |simplified )?bsd|mit|expat|isc)(?: [234] clause)?(?: (?:new|original|or|revised|modified|simplified))* license(?: (?:mit|expat|isc|x11|bsd [234] clause))?"
    r"|(?:the )?apache license(?: version)? 2 0(?: january 2004)?(?: http www apache org licenses)?"
    r"|gnu (?:lesser )?general public license(?: version [0-9 ]+ (?:june|february) [0-9]{4})?"
    r"|mozilla public license(?: version)? 2 0|creative commons legal code|cc0 1 0 universal|the unlicense|all rights reserved) )+"
)

#: Licences of the BSD family name the body that they protect here.
NAMED, UNNAMED = r"neither the names? of (?:[^ ]+ ){1,16}?nor the names of", "neither the name of the copyright holder nor the names of"

#: Where the terms end in licences that go on to say how to apply them.
END = "END OF TERMS AND CONDITIONS"

#: Short notices by SPDX identifier; the texts of whole licences lie in ``licence_texts``.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This project is licensed under the Apache License 2.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MPL-2.0", "This work is licensed under the Mozilla Public License, version 2.0."),
]


def known_licences(spark: SparkSession) -> DataFrame:
    """The catalogue: licence (SPDX identifier) and text.

    Licences that end with advice on applying them are there with and without it.
    """
    texts = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))]
    terms = [(licence, text.partition(END)[0]) for licence, text in texts if END in text]
    ended = [(licence, text + END) for licence, text in terms]
    return spark.createDataFrame([*texts, *terms, *ended, *NOTICES], "licence string, text string")


def canonical(text: Column) -> Column:
    """Lower case, one spelling, no copyright lines, one space for everything but letters and digits.

    Line breaks stay where they are.
    """
    lower = F.lower(text)
    # With a year, with a sign, or alone between blank lines; the terms themselves have lines that begin with the word.
    margin = r"[ \t/*#]*"
    notice = rf"(?m)^{margin}(?:(?:copyright|\(c\)|©)[^\n]*(?:[0-9]{{4}}|yyyy)|copyright[: ]*(?:\(c\)|©)|©)[^\n]*$|(?:\A|(?<=\n\n))copyright [^\n]*(?=\n\s*\n)"
    out = F.when(lower.rlike(r"copyright|\(c\)|©"), F.regexp_replace(lower, notice, " ")).otherwise(lower)
    for spelling, usual in SPELLINGS:
        out = F.replace(out, F.lit(spelling), F.lit(usual))
    return F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Find the known licences that ``docs`` (doc_id, text) consist of or contain as a text of its own.

    A document is looked up as a whole, and so is each block between blank lines
    and each line.  Returns doc_id, licence, scope ("document", "block" or
    "line": the widest that matched) and n_places, one row for each document and
    licence.  Null and empty texts match nothing; neither do texts that are
    only a copyright line.  Other columns of ``docs`` are ignored.  ``known``
    (licence, text) is a catalogue of licences, small enough for each executor.
    """

    def digest(form: Column) -> Column:
        """The digest of a text in canonical form, wherever its lines break and whether or not it has its title."""
        words = F.regexp_replace(F.trim(F.regexp_replace(form, r"[ \n]+", " ")), TITLE, "")
        words = F.regexp_replace(words, NAMED, UNNAMED)
        return F.when(words != "", F.sha2(words, 256))

    digests = known.select("licence", digest(canonical(F.col("text"))).alias("digest")).distinct()

    def parts(form: Column, scope: str, pattern: str) -> Column:
        found = F.when(form.rlike(pattern), F.split(form, pattern)).otherwise(F.array().cast("array<string>"))
        return F.transform(found, lambda part: F.struct(F.lit(scope).alias("scope"), digest(part).alias("digest")))

    def units(form: Column) -> Column:
        whole = F.array(F.struct(F.lit("document").alias("scope"), digest(form).alias("digest")))
        return F.concat(whole, parts(form, "block", r"\n ?\n"), parts(form, "line", r"\n"))

    texts = docs.where("text is not null").select("doc_id", F.inline(with_value(canonical(F.col("text")), units)))
    found = texts.join(F.broadcast(digests), "digest")
    widest = F.min(F.when(F.col("scope") == "document", 1).when(F.col("scope") == "block", 2).otherwise(3))
    scopes = ("document", "block", "line")
    places = found.groupBy("doc_id", "licence").agg(widest.alias("widest"), *[F.count_if(F.col("scope") == s).alias(s) for s in scopes])
    return places.select("doc_id", "licence", F.element_at(F.array(*map(F.lit, scopes)), F.col("widest")).alias("scope"), F.greatest(*scopes).alias("n_places"))
