"""Column expressions for cleaning scraped and spreadsheet text.

Every function maps Column -> Column and stays inside whole-stage codegen;
none of them calls Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from visalytics import constants as C

_MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_year(c) -> Column:
    """First run of four digits as an INT; NULL when there is none."""
    digits = F.regexp_extract(_col(c), r"([0-9]{4})", 1)
    return F.when(digits != "", digits.cast("int"))


def plain_number(c, to: str = "double") -> Column:
    """A cell that is a plain decimal number, cast to ``to``; anything else is NULL.

    Thousands separators, 'n/a', blanks and surrounding text all give NULL.
    """
    text = _col(c)
    ok = text.rlike(r"^-?[0-9]+(\.[0-9]+)?$")
    as_double = text.try_cast("double")
    return F.when(ok, as_double if to == "double" else as_double.cast(to))


def title_case(c) -> Column:
    """Title case at Unicode word boundaries ('GUINEA-BISSAU' -> 'Guinea-Bissau').

    The UNICODE collation makes initcap split words the ICU way: hyphens and
    brackets start a new word, an apostrophe between letters does not.
    """
    return F.collate(F.initcap(F.collate(_col(c), "UNICODE")), "UTF8_BINARY")


def strip_brackets(c) -> Column:
    """Remove (), [], {} and <> groups with their contents, squeeze spaces, trim."""
    out = F.regexp_replace(_col(c), r"\([^)]*\)|\[[^\]]*\]|\{[^}]*\}|<[^>]*>", "")
    out = F.regexp_replace(out, r"\s+", " ")
    return F.trim(out)


def parse_day_month_year(c) -> Column:
    """'1 May 2004' or '3 Sep 1991' (any case) to a DATE; NULL when invalid."""
    text = F.trim(_col(c))
    pattern = r"^([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})$"
    day = F.regexp_extract(text, pattern, 1)
    month_name = F.lower(F.regexp_extract(text, pattern, 2))
    year = F.regexp_extract(text, pattern, 3)
    month = F.lit(None).cast("int")
    for number, name in reversed(list(enumerate(_MONTHS, start=1))):
        month = F.when((month_name == name) | (month_name == name[:3]), F.lit(number)).otherwise(month)
    iso = F.concat_ws("-", year, month.cast("string"), day)
    return F.when(text.rlike(pattern) & month.isNotNull(), F.try_to_date(iso, "yyyy-M-d"))


def replace_first_token(c, token: str, replacement: str) -> Column:
    """Replace the first whole-word ``token`` (e.g. 'D' -> 'DEU'); NULL stays NULL."""
    return F.regexp_replace(_col(c), rf"(?s)^(.*?)\b{token}\b", rf"$1{replacement}")


def visa_line(c) -> Column:
    """First run of non-newline characters directly followed by a newline."""
    return F.regexp_substr(_col(c), F.lit(r"[^\n]+(?=\n)"))


def passport_line(c) -> Column:
    """First run of non-newline characters directly preceded by a newline."""
    return F.regexp_substr(_col(c), F.lit(r"(?<=\n)[^\n]+"))


def _contains_any(text: Column, phrases: Sequence[str]) -> Column:
    cond = F.lit(False)
    for phrase in phrases:
        cond = cond | F.contains(text, F.lit(phrase))
    return cond


def classify_waiver(c) -> Column:
    """0 when a visa is needed, 1 when waived, NULL when no rule matches.

    The 'needed' phrases are tested first over the whole text, so a text with
    both kinds of phrase gives 0.
    """
    text = _col(c)
    return (
        F.when(_contains_any(text, C.VISA_REQUIRED_PHRASES), F.lit(0))
        .when(F.contains(text, F.lit(C.VISA_NOT_REQUIRED_PHRASE)), F.lit(1))
        .otherwise(F.lit(None))
        .cast("int")
    )


def rate_band(c, cuts: Sequence[float] = C.RATE_CUTS) -> Column:
    """1-based index of left-closed bins at ``cuts``; NULL stays NULL.

    Written as literal comparisons so that 0.3 lands in band 4 exactly.
    """
    x = _col(c)
    band = F.lit(len(cuts) + 1)
    for i in range(len(cuts), 0, -1):
        band = F.when(x < F.lit(cuts[i - 1]), F.lit(i)).otherwise(band)
    return F.when(x.isNotNull(), band).cast("int")


def percent_label(c) -> Column:
    """A share as a percentage with at most six decimals and no trailing zeros (0.2137 -> '21.37%')."""
    digits = (_col(c) * 100).cast("decimal(38,6)").cast("string")
    return F.concat(F.regexp_replace(digits, r"\.?0+$", ""), F.lit("%"))


def class_label(c, labels: Sequence[str] = C.MAP_LABELS) -> Column:
    """Integer class 1..n to its legend label."""
    mapping = F.create_map(*[v for i, lab in enumerate(labels, start=1) for v in (F.lit(i), F.lit(lab))])
    return F.try_element_at(mapping, _col(c))


def is_code(c) -> Column:
    """True when the value is exactly three upper-case letters A-Z."""
    return F.coalesce(_col(c).rlike(r"^[A-Z]{3}$"), F.lit(False))


def in_list_never_null(c, values: Sequence) -> Column:
    """Membership in a literal list that is FALSE (not NULL) for a NULL value."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))
