"""Personal data: fixed patterns first, then identifiers that stand in the same contexts.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
They are the seeds of a bootstrap: the word before an identifier is a lexical
pattern, and patterns and identifiers form a graph.  A pattern is as sure as the
identifiers that it introduces, an identifier as sure as its best pattern.  After
a few passes, sure patterns reveal identifiers that no fixed pattern matches.

Everything is DataFrame operations; no Python runs on the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visalytics.llm.line_rules import with_value
from visalytics.llm.texts import unused
from visalytics.sources.storage import stored

KINDS = ("email", "ip", "card", "phone")

# A match can begin after the previous one or where its run of characters
# begins; a later start in the same run would fail in the same way.  Possessive
# repeats keep Java's matcher from recursing on very long runs.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?+[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

#: Groups of digits with a space, bracket, dot, hyphen or slash between them, as in
#: (555) 123-4567 or 020 7946 0958; the first may be that of a bank account, as in DE89 or GB29 NWBK.
GROUPS = r"(?:\([0-9]++|[A-Z]{2}[0-9]{2} [A-Z]{4}(?= [0-9])|[A-Z]{0,3}+[0-9]++)(?:\)?+[ ./-]?+\(?+[0-9]++(?![\p{L}\p{M}_@:%])){1,8}+(?![^\s\"'<>|(),;\p{L}@]*+[\p{L}@])"

#: A word, then a phone number, groups of digits or another token with a digit.
#: A bracket around the first of several groups belongs to the number.
TOKEN = r"[^\s\"'<>|()]"
LEAD = r"(?<![\p{L}_-])\p{L}[\p{L}_-]*+(?:[\s:=#\"']|\((?![0-9]++\)[ ./-]?+[0-9]))++"
MENTION = LEAD + r"(?:" + PHONE + r"|" + GROUPS + r"|(?=[^\s\"'<>|()0-9]*+[0-9])" + TOKEN + r"++)"

#: Characters in a stretch of text, within which mentions are compared with spans.
STRETCH = 256

SPAN = "array<struct<begin:int,finish:int,value:string>>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The checksum of card numbers, over a string of digits."""
    reverse = F.split(F.reverse(number), "")

    def worth(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * (place % 2 + 1)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    each = F.transform(F.filter(reverse, lambda digit: digit != ""), worth)
    return F.aggregate(each, F.lit(0), lambda total, digit: total + digit) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        small = lambda part: with_value(F.ltrim(part, F.lit("0")), lambda n: (F.length(n) < 3) | ((F.length(n) == 3) & (n <= "255")))
        return F.forall(F.split(value, r"\."), small)
    if kind == "card":
        return with_value(digits(value), lambda n: F.length(n).between(13, 19) & passes_luhn(n))
    if kind == "phone":
        return F.length(digits(value)).between(9, 15)
    return F.lit(True)


def in_groups(items: Column) -> Column:
    """An array cut into arrays, of about the square root of its length each.

    A text may hold a great many identifiers.  Work that grows with the square of
    an array's length is done on the groups, and then on the list of groups.
    """
    return with_value(F.ceil(F.sqrt(F.size(items))).cast("int"), lambda width: F.transform(F.sequence(F.lit(0), F.size(items) - 1, width), lambda at: F.slice(items, at + 1, width)))


def running(numbers: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each element of a filled array of whole numbers joined with all before it, as a running sum or maximum."""

    def simple(group: Column, start: Column) -> Column:
        step = lambda seen, x: with_value(join(seen["last"], x), lambda y: F.struct(y.alias("last"), F.concat(seen["all"], F.array(y)).alias("all")))
        return F.aggregate(group, F.struct(start.alias("last"), F.array().cast("array<int>").alias("all")), step, lambda seen: seen["all"])

    def joined(groups: Column) -> Column:
        totals = F.transform(groups, lambda group: F.aggregate(group, F.lit(0), join))
        before = F.concat(F.array(F.lit(0)), simple(totals, F.lit(0)))
        return with_value(before, lambda starts: F.flatten(F.transform(groups, lambda group, k: simple(group, F.get(starts, k)))))

    return with_value(in_groups(numbers), joined)


def matches(text: Column, pattern: str, keep: Callable[[Column], Column]) -> Column:
    """Where ``pattern`` matches (leftmost, non-overlapping) and ``keep(value)`` holds: positions in characters."""

    def located(found: Column) -> Column:
        lengths = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found, lambda gap, value: F.length(gap) + F.length(value))
        ends = with_value(lengths, lambda each: running(each, lambda a, b: a + b))
        spans = F.zip_with(found, ends, lambda value, end: F.struct((end - F.length(value)).alias("begin"), end.alias("finish"), value.alias("value")))
        return F.when(F.size(found) == 0, F.array().cast(SPAN)).otherwise(F.filter(spans, lambda span: keep(span["value"])))

    return with_value(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def pattern_spans(text: Column) -> Column:
    """All spans of the fixed patterns: array of (kind, begin, finish, value), by kind and then place."""
    none = F.array().cast(SPAN)
    # The cheap tests only skip texts in which the pattern cannot match.
    possible = {"email": F.contains(text, F.lit("@")), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike(r"[0-9](?:[ -]?[0-9]){12}"), "phone": F.contains(text, F.lit("+"))}

    def spans_of(kind: str, pattern: str) -> Column:
        spans = F.when(possible[kind], matches(text, pattern, lambda value: _valid(kind, value))).otherwise(none)
        return F.transform(spans, lambda span: F.struct(F.lit(kind).alias("kind"), span["begin"].alias("begin"), span["finish"].alias("finish"), span["value"].alias("value")))

    return F.concat(*map(spans_of, KINDS, (EMAIL, IP, CARD, PHONE)))


def mentions_of(text: Column) -> Column:
    """Numbers in groups, and tokens, with five digits or more after a word: array of (word, begin, finish, value)."""

    def described(found: Column) -> Column:
        def after(lead: Column) -> Column:
            value = F.regexp_replace(F.substr(found["value"], F.length(lead) + 1), r"[.,;:!?]+$", "")
            word = F.lower(F.regexp_extract(lead, r"^[\p{L}_-]+", 0))
            begin = found["begin"] + F.length(lead)
            return with_value(value, lambda v: F.struct(word.alias("word"), begin.alias("begin"), (begin + F.length(v)).alias("finish"), v.alias("value")))

        return with_value(F.regexp_extract(found["value"], LEAD, 0), after)

    found = matches(text, MENTION, lambda value: F.length(digits(value)) >= 5)
    return F.transform(F.when(text.rlike("[0-9]"), found).otherwise(F.array().cast(SPAN)), described)


def with_kinds(mentions: DataFrame, spans: DataFrame) -> DataFrame:
    """Add to mentions (doc_id, mark, word, begin, finish, value) the kind of the span that each meets, if any.

    Both tables are joined on the stretches of text that their rows touch, so a
    text's mentions are not compared with all its spans.
    """
    stretch = F.explode(F.expr(f"sequence(begin div {STRETCH}, (finish - 1) div {STRETCH})")).alias("stretch")
    places = mentions.select("doc_id", "mark", "begin", "finish", stretch).distinct()
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    covered = spans.select(F.col("doc_id").alias("d"), F.col("mark").alias("m"), F.struct(order.alias("order"), "kind").alias("of_kind"), F.col("begin").alias("b"), F.col("finish").alias("f"), stretch.alias("s"))
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("mark") == F.col("m")) & (F.col("stretch") == F.col("s"))
    met = places.join(covered, same & (F.col("b") < F.col("finish")) & (F.col("f") > F.col("begin")))
    first = met.groupBy(F.col("doc_id").alias("d"), F.col("mark").alias("m"), F.col("begin").alias("b")).agg(F.min("of_kind")["kind"].alias("kind"))
    return mentions.join(first, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("mark") == F.col("m")) & (F.col("begin") == F.col("b")), "left").drop("d", "m", "b")


def learn_contexts(mentions: DataFrame, passes: int = 3, min_seeds: int = 5, min_sure: float = 0.8) -> DataFrame:
    """Words that reliably introduce one kind of identifier: word, kind, sure.

    ``mentions`` has word, value and kind (null where no fixed pattern matched).
    A pattern's confidence is the mean score of its distinct identifiers, with
    one failure added; a new identifier's score is that of its best pattern.
    Only patterns with ``min_seeds`` distinct seeds or more count.
    """
    graph = stored(mentions.groupBy("word", "value").agg(F.max("kind").alias("kind")), "contexts")
    scores = graph.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    sizes = graph.groupBy("word").agg(F.count("*").alias("n"))
    seeds = graph.where("kind is not null").groupBy("word", "kind").agg(F.count("*").alias("seeds")).where(F.col("seeds") >= min_seeds)
    patterns = None
    for number in range(passes):
        total = graph.select("word", "value").join(scores, "value").groupBy("word", "kind").agg(F.sum("score").alias("total"))
        patterns = total.join(seeds, ["word", "kind"]).join(sizes, "word").select("word", "kind", (F.col("total") / (F.col("n") + 1)).alias("sure"))
        patterns = stored(patterns, "patterns")
        if number + 1 < passes:
            new = graph.where("kind is null").select("word", "value").join(patterns, "word").groupBy("value", "kind").agg(F.max("sure").alias("score"))
            scores = graph.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct().unionByName(new)
    best = F.max(F.struct("sure", "kind")).alias("best")
    return patterns.where(F.col("sure") >= min_sure).groupBy("word").agg(best).select("word", "best.kind", "best.sure")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text of ``docs`` (doc_id, text): doc_id, mark, spans, found.

    ``spans`` holds what the fixed patterns match, ``found`` the identifiers
    that sure contexts reveal; neither overlaps the other.  Both are arrays of
    (kind, begin, finish, value) with positions in characters, the end
    exclusive, ordered by kind (email, ip, card, phone) and place.  A null or
    empty text has none.  ``mark`` is a hash of the text: with doc_id, which may
    be null or repeated, it tells which text the positions belong to.  One row
    per row of ``docs``, whose other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.select("doc_id", "text", F.explode(F.array(pattern_spans(F.col("text")))).alias("spans"))
    marked = stored(rows.select("doc_id", F.xxhash64("text").alias("mark"), "spans", mentions_of(F.col("text")).alias("mentions")), "spans")

    of_text = ["doc_id", "mark"]
    mentions = stored(with_kinds(marked.select(*of_text, F.inline("mentions")), marked.select(*of_text, F.inline("spans"))), "mentions")
    contexts = learn_contexts(mentions)
    shown = mentions.where("kind is null").drop("kind").join(contexts, "word")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    row = F.struct(order.alias("order"), "begin", "finish", "kind", "value")
    more = shown.groupBy(F.col("doc_id").alias("d"), F.col("mark").alias("m")).agg(F.array_sort(F.collect_set(row)).alias("found"))
    joined = marked.join(more, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("mark") == F.col("m")), "left")
    tidy = F.transform("found", lambda span: F.struct(span["kind"].alias("kind"), span["begin"].alias("begin"), span["finish"].alias("finish"), span["value"].alias("value")))
    return joined.select(*of_text, "spans", F.coalesce(tidy, F.filter("spans", lambda span: F.lit(False))).alias("found"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each stretch that ``spans`` (begin, finish, kind; sorted, not empty) cover replaced by the kind of its first span."""

    def cut(ends: Column) -> Column:
        """Spans that begin a stretch, each with the end of the stretch before it."""
        each = F.transform(spans, lambda span, k: F.struct(F.when(k == 0, 0).otherwise(F.get(ends, k - 1)).alias("after"), span["begin"].alias("begin"), span["kind"].alias("kind")))
        tail = F.substr(text, F.element_at(ends, -1) + 1)
        return F.concat(with_value(F.filter(each, lambda span: span["begin"] >= span["after"]), replaced), tail)

    def replaced(starts: Column) -> Column:
        def of_group(group: Column) -> Column:
            first = F.get(group, F.lit(0))["after"]
            part = F.substr(text, first + 1, F.element_at(group, -1)["begin"] - first)
            each = lambda own: F.transform(group, lambda s: F.concat(F.substr(own, s["after"] - first + 1, s["begin"] - s["after"]), F.lit("<"), s["kind"], F.lit(">")))
            return F.array_join(with_value(part, each), "")

        return F.array_join(F.transform(in_groups(starts), of_group), "")

    return with_value(running(F.transform(spans, lambda span: span["finish"]), lambda a, b: F.greatest(a, b)), cut)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``docs`` (doc_id, text, any other columns) by its kind, as in ``<email>``.

    Returns the columns of ``docs``.  Spans that overlap are replaced together,
    by the kind of the first.  A null text stays null, and a text without
    personal data stays as it is.  doc_id may be null or repeated.
    """
    of_doc, of_mark, marks = (unused(docs, name) for name in ("of_doc", "of_mark", "marks"))
    every = F.array_sort(F.transform(F.concat("spans", "found"), lambda s: F.struct(s["begin"].alias("begin"), s["finish"].alias("finish"), s["kind"].alias("kind"))))
    spans = find_personal_data(docs).select(F.col("doc_id").alias(of_doc), F.col("mark").alias(of_mark), every.alias(marks))
    spans = spans.where(F.size(marks) > 0).groupBy(of_doc, of_mark).agg(F.any_value(marks).alias(marks))
    joined = docs.join(spans, F.col("doc_id").eqNullSafe(F.col(of_doc)) & (F.xxhash64("text") == F.col(of_mark)), "left")
    return joined.withColumn("text", F.when(F.col(marks).isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col(marks)))).select(*docs.columns)
