"""Quality rules, line by line first: drop failing lines, then documents that lose too much.

Everything is a column expression on the document's own row: no shuffle, and no
Python at run time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visalytics.llm.texts import unused

#: Space and U+0009 to U+000D separate words.
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Phrases of page furniture: a line with one of them is not prose.
BOILERPLATE = [
    # English
    "all rights reserved", "accept cookies", "click here", "cookie policy", "enable javascript", "log in to",
    "lorem ipsum", "powered by", "privacy policy", "read more", "share this", "sign up for", "skip to content",
    "subscribe to", "terms of service", "terms of use",
    # German
    "alle rechte vorbehalten", "cookies akzeptieren", "datenschutzerklärung", "hier klicken", "jetzt anmelden",
    "mehr erfahren", "nutzungsbedingungen", "zum inhalt springen",
    # French
    "accepter les cookies", "aller au contenu", "cliquez ici", "conditions d'utilisation", "lire la suite",
    "politique de confidentialité", "tous droits réservés",
    # Spanish
    "aceptar cookies", "haga clic aquí", "leer más", "política de privacidad", "saltar al contenido",
    "todos los derechos reservados", "términos de uso",
]


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once per row however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def words_in_repeated_windows(words: Column) -> Column:
    """How many words lie in windows of ``WINDOW`` words that occur twice or more in the text."""

    def covered(hashes: Column) -> Column:
        """Sort the windows by hash: those beside an equal one repeat.  Then join their stretches of words."""
        windows = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(all_: Column) -> Column:
            beside = lambda w, k: F.coalesce(F.get(all_, k - 1)["h"] == w["h"], F.lit(False)) | F.coalesce(F.get(all_, k + 1)["h"] == w["h"], F.lit(False))
            return F.array_sort(F.transform(F.filter(all_, beside), lambda w: w["i"]))

        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
        step = lambda seen, i: F.struct(i.alias("last"), (seen["n"] + F.least(F.lit(WINDOW), i - seen["last"])).alias("n"))
        return F.aggregate(with_value(windows, repeats), start, step, lambda seen: seen["n"])

    def joined(codes: Column, distance: int) -> Column:
        """Hashes of each element with the one ``distance`` further on."""
        return with_value(codes, lambda c: F.zip_with(c, F.slice(c, distance + 1, F.size(c)), lambda x, y: F.xxhash64(x, y)))

    def repeated(codes: Column) -> Column:
        hashes = F.slice(joined(joined(joined(codes, 1), 2), 4), 1, F.size(codes) - WINDOW + 1)
        return with_value(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)))

    hashed = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) < WINDOW, F.lit(0).cast("long")).otherwise(with_value(hashed, repeated))


def is_prose(line: Column) -> Column:
    """Whether a line passes the rules; a blank line does."""
    words = F.filter(F.split(line, SPACES), lambda word: word != "")

    def passes(found: Column) -> Column:
        n = F.size(found)
        fragment = (n < 6) & ~line.rlike(r"[.!?:;…。！？][\"'”’»)\]]*\s*$")
        navigation = count_of(line, "|»›•") >= F.greatest(F.lit(2), n / 5)
        symbols = count_of(line, SYMBOLS) * 10 > F.length(line)
        shouting = (n >= 3) & (F.upper(line) == line) & (F.lower(line) != line)
        repetition = (n >= 8) & (F.size(F.array_distinct(found)) * 3 < n)
        furniture = with_value(F.lower(line), lambda low: reduce(or_, [F.contains(low, F.lit(phrase)) for phrase in BOILERPLATE]))
        return (n == 0) | ~(fragment | navigation | symbols | shouting | repetition | furniture)

    return with_value(words, passes)


def apply_line_rules(docs: DataFrame, max_loss: float = 0.5) -> DataFrame:
    """Judge every whole text of ``docs`` (text, any other columns) line by line.

    Adds clean_text (the text without failing lines), the counts n_words,
    word_chars, n_symbols, n_dup_lines and n_repeat_words, base_failed (under 20
    words, or over 30 % of them in repeated 8-word windows) and kept: false if
    base_failed, or if the failing lines hold more than ``max_loss`` of the
    characters.  Columns of these names in ``docs`` are replaced.  A null text
    counts as empty, and is not kept.
    """
    names = ["clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    docs = docs.drop(*names)
    counted = unused(docs, "counted")
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda word: word != "")
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    clean = F.array_join(F.filter(F.split(text, "\n"), is_prose), "\n")

    counts = [
        clean.alias("clean_text"),
        with_value(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), words_in_repeated_windows(w).alias("repeated"))).alias(counted),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        count_of(text, SYMBOLS).alias("n_symbols"),
        with_value(filled, lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")).alias("n_dup_lines"),
    ]
    # A generator row is worked out once, whatever the columns after it refer to.
    judged = docs.select("*", F.inline(F.array(F.struct(*counts))))
    judged = judged.select(*docs.columns, "clean_text", F.col(f"{counted}.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", F.col(f"{counted}.repeated").alias("n_repeat_words"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    left = F.length(F.translate("clean_text", " \t\n\x0b\f\r", ""))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (left >= (1 - max_loss) * F.col("word_chars")))
