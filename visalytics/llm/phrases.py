"""Phrases whose words stand together more often than their parts suggest.

Counts are kept in acyclic automata: a state stands for a phrase, the arc into it
for the phrase's last word, and its weight for how often the phrase occurs.  Each
slice of the corpus builds its own from its sorted phrases, one for each range of
first words, so that a task holds few phrases at once.  The automata are cut into
prefix ranges, and those of each range are united by adding up weights.

Most phrases are rare, and a phrase is no more frequent than the word pairs in it.
So pairs are counted first, and each slice is told which of its own pairs are
frequent in the whole corpus; only runs of those enter its automata.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visalytics.llm.texts import bytes_of, text_slices
from visalytics.sources.storage import LARGE_ROWS, stored

#: Words in the longest phrase.
LONGEST = 5
#: Counted pairs, or states of automata, that one task adds up at once.
GROUP = 2_000_000
#: Text in a slice; a longer text is taken in parts, between two pieces.
PART_BYTES = 4 << 20
#: Places of a slice whose phrases are listed at once; those that begin with the same word stay together.
PLACES = 100_000
#: States of each slice that are looked at to lay out the prefix ranges.
SAMPLED = 256

# What a byte is: part of a word (0), a space or tab (1), or the end of a piece (2).
_KIND = np.zeros(256, np.uint8)
_KIND[[32, 9]] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
_PIECE_ENDS = re.compile(r"[.,;:!?\n\x0b\x0c\r]")

_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first * _M1 + second) * _M2
    return mixed ^ (mixed >> np.uint64(32))


def _parts(texts: list[str | None]) -> Iterator[str]:
    """The texts; those of more than ``PART_BYTES`` characters cut where a piece ends."""
    for text in texts:
        at, text = 0, text or ""
        while len(text) - at > PART_BYTES:
            end = _PIECE_ENDS.search(text, at + PART_BYTES)
            if end is None:
                break
            yield text[at : end.end()]
            at = end.end()
        yield text[at:] if at else text


def words_in_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, A-Z in lower case, and whether each begins a piece.

    Pieces end at ``.,;:!?``, at U+000A to U+000D, and with their text.
    """
    data, bounds = bytes_of(pc.ascii_lower(texts))
    kind = _KIND[np.frombuffer(data, np.uint8)]
    inside = np.zeros(len(kind) + 1, bool)
    inside[:-1] = kind == 0
    after_space = np.concatenate(([True], ~inside[:-1]))
    # A text begins a word of its own, even if the one before it ends with a letter.
    after_space[bounds] = True
    starts = np.nonzero(inside & after_space)[0]
    stops = np.nonzero(np.concatenate(([False], inside[:-1])) & (~inside | after_space))[0]
    edges = np.stack((starts, stops), axis=1).reshape(-1)
    spans = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges), [None, pa.py_buffer(np.append(edges, edges[-1:]).astype(np.int64)), pa.py_buffer(data)])
    words = spans.take(pa.array(np.arange(0, len(edges), 2)))
    piece = np.searchsorted(np.nonzero(kind == 2)[0], starts) + np.searchsorted(bounds, starts, side="right")
    return words, np.concatenate(([True], piece[1:] != piece[:-1]))[: len(starts)]


def _coded_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice: its different words, and its text as their numbers, with -1 between pieces.

    A word's code is a hash of the word and its language.  Words are numbered in
    the order of their codes.
    """
    for batch in text_slices(batches, size=PART_BYTES):
        langs, words, codes, counts, numbers, begins = [], [], [], [], [], []
        for lang in pc.unique(batch.column("lang")).to_pylist():
            texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
            if pc.max(pc.binary_length(texts)).as_py() > PART_BYTES:
                texts = pa.array(_parts(texts.to_pylist()), pa.large_string())
            found, first = words_in_pieces(texts)
            coded = found.dictionary_encode()
            different = coded.dictionary.to_pylist()
            numbers.append(coded.indices.to_numpy().astype(np.int64) + len(words))
            begins.append(first)
            counts.append(np.bincount(coded.indices.to_numpy(), minlength=len(different)))
            seed = xxhash.xxh3_64_intdigest(lang.encode())
            codes += [xxhash.xxh3_64_intdigest(word, seed) for word in different]
            langs += [lang] * len(different)
            words += different
        number, begin = np.concatenate(numbers), np.concatenate(begins)
        if not len(number):
            continue
        code = np.array(codes, np.uint64)
        order = np.argsort(code)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        text = np.insert(place[number], np.nonzero(begin)[0], -1).astype(np.int32)
        listed = [pa.array([langs[k] for k in order]), pa.array([words[k] for k in order], pa.binary()).cast(pa.string()), pa.array(code[order].view(np.int64)), pa.array(np.concatenate(counts)[order])]
        columns = [pa.ListArray.from_arrays(pa.array([0, len(order)], pa.int32()), column) for column in listed]
        yield pa.RecordBatch.from_arrays([pa.array([text.tobytes()]), *columns], names=["text", "langs", "words", "codes", "counts"])


def _coded_texts(slices: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number, text and word codes of each slice."""
    for number, text, codes in zip(*(slices.column(name) for name in ("slice", "text", "codes"))):
        yield number.as_py(), np.frombuffer(text.as_buffer(), np.int32), codes.values.to_numpy().view(np.uint64)


def _pair_counts(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """The word pairs of each slice and their counts, dealt to groups by hash."""
    for batch in batches:
        for number, text, codes in _coded_texts(batch):
            inner = (text[:-1] >= 0) & (text[1:] >= 0)
            pairs, counts = np.unique(text[:-1][inner].astype(np.int64) * len(codes) + text[1:][inner], return_counts=True)
            hashes = _pair_hashes(codes[pairs // len(codes)], codes[pairs % len(codes)])
            group = (hashes >> np.uint64(20)) % np.uint64(groups)
            order = np.argsort(group, kind="stable")
            cuts = np.nonzero(np.diff(group[order], prepend=-1, append=groups).astype(bool))[0] if len(order) else np.zeros(0, np.int64)
            spans = list(zip(cuts, cuts[1:]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([int(group[order[a]]) for a, _ in spans], pa.int32()),
                    pa.array([number] * len(spans), pa.int64()),
                    pa.array([hashes[order[a:b]].tobytes() for a, b in spans], pa.binary()),
                    pa.array([counts[order[a:b]].astype(np.uint32).tobytes() for a, b in spans], pa.binary()),
                ],
                names=["group", "slice", "pairs", "counts"],
            )


def _frequent_pairs(table: pa.Table, min_count: int) -> pa.Table:
    """Tell each slice which of its pairs are frequent in all slices together."""
    pairs = [np.frombuffer(p, np.uint64) for p in table.column("pairs").to_pylist()]
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in table.column("counts").to_pylist()])
    _, which = np.unique(np.concatenate(pairs), return_inverse=True)
    frequent = (np.bincount(which, weights=counts) >= min_count)[which]
    cuts = np.cumsum([len(p) for p in pairs])[:-1]
    kept = [p[keep].tobytes() for p, keep in zip(pairs, np.split(frequent, cuts))]
    return pa.table([table.column("slice"), pa.array(kept, pa.binary())], names=["slice", "pairs"]).filter(pc.greater(pc.binary_length(pa.array(kept, pa.binary())), 0))


_AUTOMATON = "depths binary, labels binary, weights binary, sampled array<long>"


def _prefix_keys(paths: np.ndarray) -> np.ndarray:
    """A number for each phrase that never falls from one phrase to the next in sorted order."""
    bits = (16, 16, 16, 8, 8)
    key = np.zeros(len(paths), np.uint64)
    for column, width in enumerate(bits):
        key = (key << np.uint64(width)) | (paths[:, column] >> np.uint64(64 - width))
    return (key ^ np.uint64(1 << 63)).view(np.int64)


def build_automaton(paths: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """States of the automaton of sorted phrases (codes, 0 after the last word), each after the state it comes from.

    Returns each state's depth, the word on the arc into it, and its weight.
    States that only lead to others have weight 0.
    """
    length = (paths > 0).sum(axis=1)
    same = np.cumprod(paths[1:] == paths[:-1], axis=1).sum(axis=1)
    known = np.concatenate(([0], np.minimum(same, length[:-1]))) if len(paths) else length
    new = np.maximum(length - known, 0)
    row = np.repeat(np.arange(len(paths)), new)
    depth = np.repeat(known, new) + np.arange(len(row)) - np.repeat(np.cumsum(new) - new, new)
    last = depth + 1 == length[row]
    return (depth + 1).astype(np.int8), paths[row, depth], np.where(last, weights[row], 0).astype(np.uint32)


def read_automaton(depths: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``build_automaton``."""
    paths = np.zeros((len(depths), LONGEST), np.uint64)
    for column in range(LONGEST):
        latest = np.maximum.accumulate(np.where(depths == column + 1, np.arange(len(depths)), -1))
        inside = depths > column
        paths[inside, column] = labels[latest[inside]]
    return paths[weights > 0], weights[weights > 0]


def _slice_automata(slices: pa.Table, replies: pa.Table, places: int = PLACES) -> pa.Table:
    """The automata of a slice, one for each range of first words: all phrases of two words or more in which every pair is frequent."""
    out = []
    for _, text, codes in _coded_texts(slices) if replies.num_rows else []:
        frequent = np.sort(np.concatenate([np.frombuffer(p, np.uint64) for p in replies.column("pairs").to_pylist()]))
        hashes = _pair_hashes(codes[text[:-1]], codes[text[1:]])
        at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        joined = (text[:-1] >= 0) & (text[1:] >= 0) & (frequent[at] == hashes)
        begins = np.nonzero(joined)[0]
        begins = begins[np.argsort(text[begins], kind="stable")]
        first_words = text[begins]
        cuts = np.unique(np.searchsorted(first_words, first_words[places::places]))
        apart = max(1, len(begins) * (LONGEST - 1) // SAMPLED)
        for start in np.split(begins, cuts[cuts > 0]):
            every, weight = _phrases_from(start, text, codes, joined)
            depths, labels, weight = build_automaton(every, weight)
            out.append((depths.tobytes(), labels.tobytes(), weight.tobytes(), _prefix_keys(every[::apart]).tolist()))
    kinds = [pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    return pa.table([pa.array([row[k] for row in out], kind) for k, kind in enumerate(kinds)], names=["depths", "labels", "weights", "sampled"])


def _phrases_from(start: np.ndarray, text: np.ndarray, codes: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different phrases that begin at the places ``start``, sorted, and how often each does."""
    # Phrases grow by a word at a time; sorted phrases of one length give the numbers for the next.
    number = text[start].astype(np.int64)
    paths, weights = [], []
    for length in range(2, LONGEST + 1):
        _, first, number, counts = np.unique(number * len(codes) + text[start + length - 1], return_index=True, return_inverse=True, return_counts=True)
        path = np.zeros((len(first), LONGEST), np.uint64)
        path[:, :length] = codes[text[start[first][:, None] + np.arange(length)]]
        paths.append(path)
        weights.append(counts)
        more = (start + length - 1 < len(joined)) & joined[np.minimum(start + length - 1, len(joined) - 1)]
        start, number = start[more], number[more]
    every, weight = np.concatenate(paths), np.concatenate(weights)
    order = np.lexsort(every.T[::-1])
    return every[order], weight[order]


def _read(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return read_automaton(np.frombuffer(row["depths"], np.int8), np.frombuffer(row["labels"], np.uint64), np.frombuffer(row["weights"], np.uint32))


def _cut_automata(batches: Iterator[pa.RecordBatch], cuts: list[int]) -> Iterator[pa.RecordBatch]:
    """Cut automata into those of each prefix range."""
    for batch in batches:
        for k in range(batch.num_rows):
            paths, weights = _read(batch.slice(k, 1).to_pylist()[0])
            at = [0, *np.searchsorted(_prefix_keys(paths), cuts).tolist(), len(paths)]
            spans = [(number, a, b) for number, (a, b) in enumerate(zip(at, at[1:])) if a < b]
            parts = [[x.tobytes() for x in build_automaton(paths[a:b], weights[a:b])] for _, a, b in spans]
            columns = [pa.array([part[k] for part in parts], pa.binary()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([pa.array([number for number, _, _ in spans], pa.int32()), *columns], names=["range", "depths", "labels", "weights"])


def _united(table: pa.Table, min_count: int) -> pa.Table:
    """Unite the automata of a prefix range and list their frequent phrases."""
    read = [_read(row) for row in table.to_pylist()]
    paths, weights = np.concatenate([p for p, _ in read]), np.concatenate([w for _, w in read]).astype(np.int64)
    del read
    order = np.lexsort(paths.T[::-1])
    paths, weights = paths[order], weights[order]
    first = np.nonzero(np.concatenate(([True], (paths[1:] != paths[:-1]).any(axis=1))))[0]
    total = np.add.reduceat(weights, first)
    paths, total = paths[first][total >= min_count], total[total >= min_count]
    length = (paths > 0).sum(axis=1)
    flat = pa.array(paths[paths > 0].view(np.int64))
    return pa.table([pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(length))), pa.int32()), flat), pa.array(total)], names=["path", "held"])


def count_phrases(docs: DataFrame, min_count: int = 100) -> tuple[DataFrame, DataFrame]:
    """Count the words, and the phrases of two to five words that occur ``min_count`` times or more.

    Returns the words (lang, word, code, held) and the phrases (path: the codes
    of their words, held).  Codes are 64-bit hashes of word and language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    coded = texts.mapInArrow(_coded_slices, "text binary, langs array<string>, words array<string>, codes array<long>, counts array<long>")
    slices = stored(coded.withColumn("slice", F.monotonically_increasing_id()), "slices", **LARGE_ROWS)
    each = slices.select(F.inline(F.arrays_zip("langs", "words", "codes", "counts")))
    words = stored(each.toDF("lang", "word", "code", "held").groupBy("lang", "word", "code").agg(F.sum("held").alias("held")), "words")

    total = words.agg(F.sum("held")).first()[0] or 0
    groups = total // GROUP + 1
    pairs = slices.select("slice", "text", "codes").mapInArrow(lambda it: _pair_counts(it, groups), "group int, slice long, pairs binary, counts binary")
    replies = pairs.groupBy("group").applyInArrow(lambda table: _frequent_pairs(table, min_count), "slice long, pairs binary")
    told = slices.select("slice", "text", "codes").groupBy("slice").cogroup(replies.groupBy("slice"))
    automata = stored(told.applyInArrow(lambda texts, pairs: _slice_automata(texts, pairs), _AUTOMATON), "automata", **LARGE_ROWS)

    ranges = (automata.agg(F.sum(F.length("depths"))).first()[0] or 0) // GROUP + 1
    shares = [k / ranges for k in range(1, ranges)]
    keys = automata.select(F.explode("sampled").alias("key"))
    cuts = keys.agg(F.percentile_approx("key", shares, max(10_000, 10 * ranges))).first()[0] if shares else []
    parts = automata.drop("sampled").mapInArrow(lambda it: _cut_automata(it, cuts), "range int, depths binary, labels binary, weights binary")
    phrases = parts.groupBy("range").applyInArrow(lambda table: _united(table, min_count), "path array<long>, held long")
    return words, stored(phrases, "phrases")


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together, from all of ``docs`` (lang, text).

    Phrases have two to five words and at least ``min_count`` occurrences.  For
    each way to cut a phrase in two, its score is 1000 times its count times the
    number of all words, over the product of the counts of both parts, rounded
    down; the lowest one counts.  Phrases that only occur inside one longer
    phrase are left out.  Returns lang, rank, phrase, a (its count), l and r (those
    of its parts), n (all words of the language) and score.

    A null language is ``und``; null and empty texts have no words.  Repeated
    rows count each time.  Other columns are ignored.
    """
    words, phrases = count_phrases(docs, min_count)
    sizes = words.groupBy("lang").agg(F.sum("held").alias("n"))
    # Words are the states at depth one.  A phrase runs through the states of its first parts, and its other parts run through theirs.
    states = words.where(F.col("held") >= min_count).select(F.array("code").alias("part"), F.col("held").alias("part_held")).unionByName(phrases.select(F.col("path").alias("part"), F.col("held").alias("part_held")))
    cuts = F.sequence(F.lit(1), F.size("path") - 1)
    halves = phrases.select("path", "held", F.explode(cuts).alias("k")).select("path", "held", "k", F.inline(F.expr("array(struct(true as first, slice(path, 1, k) as part), struct(false as first, slice(path, k + 1, size(path) - k) as part))")))
    known = stored(halves.join(states, "part"), "parts")

    # A phrase with a longer one of the same count has one that is longer by a single word.
    inside = known.where((F.size("part") == F.size("path") - 1) & (F.size("part") > 1) & (F.col("held") == F.col("part_held"))).select(F.col("part").alias("path")).distinct()
    sides = known.groupBy("path", "held", "k").agg(F.max(F.when(F.col("first"), F.col("part_held"))).alias("l"), F.max(F.when(~F.col("first"), F.col("part_held"))).alias("r"))
    cut = sides.join(inside, "path", "left_anti")

    spelled = cut.select("path").distinct().select("path", F.posexplode("path").alias("at", "code")).join(words.select("code", "lang", "word"), "code")
    spelled = spelled.groupBy("path").agg(F.first("lang").alias("lang"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    exact = F.expr("cast((cast(1000 as decimal(4, 0)) * cast(held as decimal(16, 0)) * cast(n as decimal(16, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0))) as long)")
    scored = cut.join(spelled, "path").join(sizes, "lang").withColumn("score", exact)
    lowest = scored.groupBy("lang", "phrase", F.col("held").alias("a"), "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    flat = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = flat.withColumn("rank", place).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
