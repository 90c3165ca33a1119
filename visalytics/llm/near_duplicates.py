"""Near-duplicate documents: tensored MinHash banding, confirmed on full shingle sets.

A document is the set of its word shingles.  Documents with equal sets form one
class, and only one document of each class is compared.  MinHash values are
computed for two small collections of bands; every pair (band of the first,
band of the second) is a table key.  ``bands``\\ :sup:`2` tables thus need only
``2 * bands * rows`` MinHash values instead of ``2 * bands**2 * rows``.

Candidates are confirmed on the whole sets.  A table bucket is never expanded
into rows for all its pairs.  Each document is first compared with the pivot
that it meets in most of its buckets.  Buckets that then still hold several
components are compared in full, in blocks of bounded size whose tasks return
no more than one link per document.  There, parity sketches first rule out the
documents that cannot have a partner; only the others bring their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalytics.llm.texts import text_slices, words_of
from visalytics.operators.components import connected_components
from visalytics.sources.storage import stored

#: Bands in each of the two collections, and MinHash values in a band.  At a
#: similarity of 0.85 a pair shares a table with probability 0.999.
BANDS, ROWS = 8, 3

_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_SEEDS = np.random.default_rng(20240229).integers(1, 1 << 63, size=(2 * BANDS * ROWS, 2), dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all output bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the ``size``-word shingles of each text (repeats included), and their bounds.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.  ASCII letters count as lower case.
    """
    words, bounds = words_of(pc.ascii_lower(texts))
    coded = words.dictionary_encode()
    of_word = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    codes = of_word[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
    n_words = np.diff(bounds)
    n_shingles = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    ends = np.cumsum(n_shingles)
    first = np.repeat(bounds[:-1] - (ends - n_shingles), n_shingles) + np.arange(ends[-1] if len(ends) else 0)
    length = np.repeat(np.minimum(n_words, size), n_shingles)
    hashes = length.astype(np.uint64)
    for k in range(size):
        here = k < length
        word = np.where(here, codes[np.minimum(first + k, max(len(codes) - 1, 0))], 0) if len(codes) else hashes
        hashes = np.where(here, _mix(hashes * _M1 + word), hashes)
    return hashes, np.concatenate(([0], ends))


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        hashes, bounds = shingle_hashes(batch.column("text"), size)
        sets = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
        filled = np.diff(bounds) > 0
        bands = np.zeros((2 * BANDS, batch.num_rows), np.uint64)
        if filled.any():
            starts = bounds[:-1][filled]
            for k, (flip, factor) in enumerate(_SEEDS):
                least = np.minimum.reduceat((hashes ^ flip) * factor, starts)
                bands[k // ROWS, filled] = _mix(bands[k // ROWS, filled] * _M1 + least)
        flat = pa.array(np.ascontiguousarray(bands.T).reshape(-1).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * 2 * BANDS, pa.int32()), flat),
            ],
            names=["doc_id", "n_shingles", "set_digest", "bands"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        hashes, bounds = shingle_hashes(batch.column("text"), size)
        sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
        sketches = [parity_sketch(s.view(np.uint64)).tobytes() for s in sets]
        columns = [batch.column("doc_id"), batch.column("pivot"), pa.array(sets, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "pivot", "shingles", "sketch"])


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """One bit for each hash place: whether an odd number of the set's hashes falls there.

    A shingle that only one of two sets holds flips one bit, so sketches never
    differ in more bits than the sets differ in shingles.  There are four to
    eight bits for each shingle; folding halves a sketch.
    """
    size = 64 << max(0, int(len(hashes) // 16).bit_length())
    odd = np.bincount((hashes % np.uint64(size)).astype(np.int64), minlength=size) % 2 == 1
    return np.packbits(odd, bitorder="little").view(np.uint64)


def _possible(table: pa.Table, percent: int) -> pa.Table:
    """Members of a block with a partner in another component that their sketches do not rule out."""
    sizes, component = table.column("n_shingles").to_numpy(), table.column("component").to_numpy()
    sketches = [np.frombuffer(s, np.uint64) for s in table.column("sketch").to_pylist()]
    width = np.array([len(s) for s in sketches])
    some = np.zeros(len(sizes), bool)
    for words in np.unique(width):
        # Linked sets differ in size by less than a factor of two.
        mine, near = np.nonzero(width == words)[0], np.nonzero((width == words) | (width == 2 * words))[0]
        folded = np.stack([sketches[k] if width[k] == words else sketches[k][:words] ^ sketches[k][words:] for k in near])
        for k in mine:
            total = sizes[k] + sizes[near]
            apart = np.bitwise_count(folded ^ sketches[k]).sum(axis=1, dtype=np.int64)
            open_ = (component[near] != component[k]) & (apart * (100 + percent) <= (100 - percent) * total)
            some[k] |= open_.any()
            some[near[open_]] = True
    return table.select(["bucket", "block_a", "block_b", "rep"]).filter(pa.array(some))


def _block_links(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect the linked documents of one block: each one with the first of its group."""
    table = table.sort_by("rep")
    reps = table.column("rep").to_numpy()
    sets = table.column("shingles").combine_chunks()
    sizes = np.diff(sets.offsets.to_numpy()).astype(np.int64)
    owner = np.repeat(np.arange(len(reps)), sizes)
    _, code, seen = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = seen[code] > 1
    owner, code = owner[shared], (np.cumsum(seen > 1) - 1)[code[shared]]
    common = np.zeros((len(reps), len(reps)), np.float32)
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, 4096):
        a, b = np.searchsorted(code, (start, start + 4096))
        holds = np.zeros((len(reps), 4096), np.float32)
        holds[owner[a:b], code[a:b] - start] = 1
        common += holds @ holds.T
    linked = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - common.astype(np.int64))
    np.fill_diagonal(linked, True)
    label, before = np.arange(len(reps)), None
    while before is None or (label != before).any():
        before = label
        label = np.where(linked, label[None, :], len(reps)).min(axis=1)
    moved = label != np.arange(len(reps))
    return pa.table({"src": reps[label[moved]], "dst": reps[moved]}, schema=pa.schema([("src", pa.int64()), ("dst", pa.int64())]))


def _in_blocks(members: DataFrame, max_rows: int = 724, max_shingles: int = 1 << 21) -> DataFrame:
    """Deal the members of each bucket to blocks, and send each to every pair of blocks it belongs to."""
    size = members.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("m"))
    blocks = F.greatest(F.ceil(F.col("n") / max_rows), F.ceil(F.col("m") / max_shingles)).cast("int")
    dealt = members.join(size.select("bucket", blocks.alias("blocks")), "bucket").withColumn("own", F.expr("int(pmod(xxhash64(rep), blocks))"))
    other = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return other.select("bucket", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"), "rep", "n_shingles", "component")


def near_duplicate_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that are linked by near-duplicate pairs.

    Two documents are linked when their sets of ``size``-word shingles share at
    least ``percent`` (above 50) hundredths of their union.  Returns doc_id, n_shingles
    (size of the set), component_id (smallest doc_id reachable over links, its
    own included) and kept (doc_id = component_id), one row per document.

    A text with fewer than ``size`` words has its whole word sequence as one
    shingle.  A null text, and one without words, has an empty set and links
    with nothing.  Other columns of ``docs`` are ignored.
    """
    if percent <= 50:
        raise ValueError("near duplicates share more than half of their shingles")
    texts = docs.select("doc_id", "text")
    signed = stored(texts.mapInArrow(lambda it: _signatures(it, size), "doc_id long, n_shingles long, set_digest binary, bands array<long>"), "signatures")
    filled = signed.where("n_shingles > 0")
    classes = stored(filled.groupBy("set_digest").agg(F.min("doc_id").alias("rep")), "classes")
    reps = filled.join(classes, (filled["set_digest"] == classes["set_digest"]) & (filled["doc_id"] == classes["rep"])).select("rep", "n_shingles", "bands")

    # Documents that share a table key share both of its bands: a count of single bands leaves few pairs to form.
    values = reps.select("rep", "n_shingles", F.posexplode("bands").alias("band", "value"))
    common = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").select("value")
    halves = [F.collect_list(F.when(half, F.col("value"))) for half in (F.col("band") < BANDS, F.col("band") >= BANDS)]
    held = stored(values.join(common, "value").groupBy("rep", "n_shingles").agg(halves[0].alias("a"), halves[1].alias("b")), "shared-bands")
    keys = held.select("rep", "n_shingles", "b", F.explode("a").alias("a")).select("rep", "n_shingles", "a", F.explode("b").alias("b"))
    keys = keys.select("rep", "n_shingles", F.xxhash64("a", "b").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    met = stored(keys.join(shared, "key"), "met")
    # Most near copies meet in many tables: buckets with the same members count once.
    same = [F.count("*").alias("n"), F.min("rep").alias("pivot"), F.bit_xor(F.xxhash64("rep")).alias("x"), F.bit_xor(F.xxhash64("rep", F.lit(1))).alias("y")]
    buckets = met.groupBy("key").agg(*same).groupBy("n", "pivot", "x", "y").agg(F.min("key").alias("key"), F.count("*").alias("tables"))
    members = stored(met.join(buckets.select("key", "pivot", "tables"), "key").select(F.col("key").alias("bucket"), "pivot", "tables", "rep", "n_shingles"), "members")

    # Each set is stored with the pivot it goes to, so that it moves once.
    nearby = members.groupBy("rep", "pivot").agg(F.sum("tables").alias("tables"))
    best = F.max_by("pivot", F.when(F.col("rep") != F.col("pivot"), F.struct("tables", -F.col("pivot"))))
    nearest = stored(nearby.groupBy("rep").agg(best.alias("pivot")), "nearest")
    wanted = nearest.withColumnRenamed("rep", "doc_id")
    sets = texts.join(wanted, "doc_id").mapInArrow(lambda it: _shingle_sets(it, size), "doc_id long, pivot long, shingles array<long>, sketch binary")
    sketched = stored(sets, "shingles")
    sets = sketched.select("doc_id", "shingles")

    pivots = sets.join(nearest.select(F.col("pivot").alias("doc_id")).distinct(), "doc_id", "left_semi").toDF("pivot", "other")
    pairs = sketched.where("pivot is not null").select(F.col("doc_id").alias("rep"), "pivot", F.col("shingles").alias("own")).join(pivots, "pivot")
    pairs = pairs.withColumn("common", F.size(F.array_intersect("own", "other")))
    links = stored(pairs.where(F.expr(f"100 * common >= {percent} * (size(own) + size(other) - common)")).select(F.col("pivot").alias("src"), F.col("rep").alias("dst")), "links")

    first = connected_components(links)
    labelled = members.join(first, members["rep"] == first["node"], "left").select("bucket", "rep", "n_shingles", F.coalesce("component", "rep").alias("component"))
    labelled = stored(labelled, "labelled")
    open_buckets = labelled.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("bucket")
    blocks = _in_blocks(labelled.join(open_buckets, "bucket"))
    place = ["bucket", "block_a", "block_b"]
    brief = blocks.join(sketched.select(F.col("doc_id").alias("rep"), "sketch"), "rep")
    possible = brief.groupBy(*place).applyInArrow(lambda table: _possible(table, percent), "bucket long, block_a int, block_b int, rep long")
    full = stored(possible, "possible").join(sets.toDF("rep", "shingles"), "rep")
    more = full.groupBy(*place).applyInArrow(lambda table: _block_links(table, percent), "src long, dst long")

    second = connected_components(links.unionByName(stored(more, "more-links")))
    found = classes.join(second, classes["rep"] == second["node"], "left").select("set_digest", F.coalesce("component", "rep").alias("component"))
    out = signed.join(found, "set_digest", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
    return out.withColumn("kept", F.col("doc_id") == F.col("component_id"))
