"""Lines that many documents share: keep them in one document, drop them from the others.

Lines are counted by 128-bit hashes.  The hashes found in several documents are
dealt to shards, and each shard becomes a minimal perfect hash with compact
arrays beside it: a fingerprint, the number of documents and the document that
keeps the line.  Documents send only their line hashes to the shards and probe
those arrays; texts are never joined with lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalytics.llm.texts import text_slices, unused
from visalytics.sources.storage import stored

#: Lines per shard of the index, and probing lines per task group.
SHARD_LINES, GROUP_LINES = 8192, 16384

_FACTORS = np.random.default_rng(31).integers(1, 1 << 63, size=(64, 2), dtype=np.uint64) | np.uint64(1)


def _line_hashes(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """For each document the numbers and 128-bit key hashes (two halves) of its lines that are long enough."""
    for batch in text_slices(batches):
        lines = pc.split_pattern(pc.fill_null(batch.column("text"), "").cast(pa.large_string()), "\n")
        bounds = lines.offsets.to_numpy() - lines.offsets[0].as_py()
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        at = np.nonzero(pc.greater_equal(pc.utf8_length(keys), min_chars).to_numpy(zero_copy_only=False))[0]
        digests = b"".join(map(xxhash.xxh3_128_digest, keys.take(pa.array(at)).to_pylist()))
        halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
        ends = np.searchsorted(at, bounds)
        number = at - np.repeat(bounds[:-1], np.diff(ends))
        ends = pa.array(ends, pa.int32())
        columns = [number.astype(np.int32), np.ascontiguousarray(halves[:, 0]), np.ascontiguousarray(halves[:, 1])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.ListArray.from_arrays(ends, pa.array(c)) for c in columns)],
            names=["doc_id", "number", "high", "low"],
        )


def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (high ^ (low >> np.uint64(32))) * _FACTORS[level % 64, 0] + low * _FACTORS[level % 64, 1]
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(20)) % np.uint64(size)


def build_index(high: np.ndarray, low: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Minimal perfect hash of distinct keys: level sizes, one bit per place, and each key's slot.

    A key takes the first level where it has a place for itself; its slot is the
    number of places taken before it.
    """
    sizes, bits, place = [], [], np.zeros(len(high), np.int64)
    left, start = np.arange(len(high)), 0
    while len(left):
        size = len(left) * 3 // 2 + 1
        at = _places(high[left], low[left], len(sizes), size).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        place[left[alone[at]]] = start + at[alone[at]]
        left = left[~alone[at]]
        sizes.append(size)
        bits.append(alone)
        start += size
    taken = np.concatenate(bits) if bits else np.zeros(0, bool)
    return sizes, taken, (np.cumsum(taken) - 1)[place] if len(place) else place


def probe_index(sizes: list[int], taken: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The slot of each key; a key that was not indexed gets any slot or -1."""
    rank, slot, start = np.cumsum(taken) - 1, np.full(len(high), -1), 0
    left = np.arange(len(high))
    for level, size in enumerate(sizes):
        at = start + _places(high[left], low[left], level, size).astype(np.int64)
        slot[left[taken[at]]] = rank[at[taken[at]]]
        left = left[~taken[at]]
        start += size
    return slot


_INDEX = "shard int, sizes array<int>, taken binary, fingerprints binary, counts binary, keepers binary"


def _shard_arrays(table: pa.Table) -> pa.Table:
    high, low = (table.column(c).to_numpy().view(np.uint64) for c in ("high", "low"))
    sizes, taken, slot = build_index(high, low)
    arrays = []
    for values in (low, table.column("n_docs").to_numpy(), table.column("keeper").to_numpy()):
        ordered = np.empty_like(values)
        ordered[slot] = values
        arrays.append(ordered.tobytes())
    row = [table.column("shard")[0].as_py(), sizes, np.packbits(taken).tobytes(), *arrays]
    kinds = [pa.int32(), pa.list_(pa.int32()), *[pa.binary()] * 4]
    return pa.table([pa.array([v], k) for v, k in zip(row, kinds)], names=["shard", "sizes", "taken", "fingerprints", "counts", "keepers"])


def _probe(lines: pa.Table, index: pa.Table, min_docs: int) -> pa.Table:
    """Numbers of the lines to drop, by document."""
    found = lines.slice(0, 0)
    if lines.num_rows and index.num_rows:
        shard = index.to_pylist()[0]
        taken = np.unpackbits(np.frombuffer(shard["taken"], np.uint8))[: sum(shard["sizes"])].astype(bool)
        high, low = (lines.column(c).to_numpy().view(np.uint64) for c in ("high", "low"))
        slot = probe_index(shard["sizes"], taken, high, low)
        known = (slot >= 0) & (np.frombuffer(shard["fingerprints"], np.uint64)[slot] == low)
        common = np.frombuffer(shard["counts"], np.int64)[slot] >= min_docs
        elsewhere = np.frombuffer(shard["keepers"], np.int64)[slot] != lines.column("doc_id").to_numpy()
        found = lines.filter(pa.array(known & common & elsewhere))
    return found.select(["doc_id", "number"])


def _without_lines(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    at = names.index("text")
    for batch in text_slices(batches):
        texts, counts, dropped = [], [], []
        for text, numbers in zip(batch.column("text").to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
            text = text or ""
            counts.append(text.count("\n") + 1)
            dropped.append(len(numbers or ()))
            if numbers:
                gone = set(numbers)
                text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)
            texts.append(text)
        columns = batch.columns[:-1]
        columns[at] = pa.array(texts, pa.string())
        yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())], names=[*names, "n_lines", "n_dropped"])


def deal_lines(lines: DataFrame, shards: int, group_lines: int) -> tuple[DataFrame, DataFrame]:
    """Deal lines (doc_id, and arrays number, high, low) to groups of about ``group_lines`` for probing.

    Returns the single lines with shard and salt, and the number of salts of
    each shard.  A shard has as many as its own lines need, so a line that much
    of the corpus holds is spread over many groups.
    """
    shard = F.expr(f"int(pmod(high, {shards}))").alias("shard")
    held = lines.select(F.explode("high").alias("high")).groupBy(shard).agg(F.count("*").alias("held"))
    salts = stored(held.select("shard", F.expr(f"int(held div {group_lines} + 1)").alias("salts")), "salts")
    probes = lines.select("doc_id", F.explode(F.arrays_zip("number", "high", "low")).alias("line")).select("doc_id", "line.*", F.expr(f"int(pmod(line.high, {shards}))").alias("shard"))
    dealt = probes.join(salts, "shard").withColumn("salt", F.expr("int(pmod(xxhash64(doc_id, number), salts))"))
    return dealt.select("doc_id", "number", "high", "low", "shard", "salt"), salts


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents hold, but for the document with the largest doc_id.

    Lines count as equal when they agree after stripping space and U+0009 to
    U+000D at both ends and lower-casing ASCII letters; shorter ones than
    ``min_chars`` characters always stay.  The keeping document keeps all its
    copies of the line.

    Returns the columns of ``docs`` (doc_id: long, text, any others) with the
    remaining text, plus n_lines (before dropping) and n_dropped; columns of
    these two names in ``docs`` are replaced.  A null or empty text is one empty
    line.  Rows without a doc_id are returned whole and do not count.  Repeated
    rows with one doc_id count as one document.
    """
    docs = docs.drop("n_lines", "n_dropped")
    known = docs.select("doc_id", "text").where("doc_id is not null")
    lines = stored(known.mapInArrow(lambda it: _line_hashes(it, min_chars), "doc_id long, number array<int>, high array<long>, low array<long>"), "lines")

    each = lines.select("doc_id", F.explode(F.array_distinct(F.arrays_zip("high", "low"))).alias("key")).select("doc_id", "key.high", "key.low").distinct()
    counted = each.groupBy("high", "low").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
    shared = stored(counted.where("n_docs > 1"), "shared-lines")

    shards = shared.count() // SHARD_LINES + 1
    shard = F.expr(f"int(pmod(high, {shards}))")
    index = stored(shared.withColumn("shard", shard).groupBy("shard").applyInArrow(_shard_arrays, _INDEX), "line-index")

    probes, salts = deal_lines(lines, shards, GROUP_LINES)
    copies = index.join(salts, "shard").select(*index.columns, F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"))
    hits = probes.groupBy("shard", "salt").cogroup(copies.groupBy("shard", "salt")).applyInArrow(lambda a, b: _probe(a, b, min_docs), "doc_id long, number int")
    dropped = hits.distinct().groupBy("doc_id").agg(F.collect_list("number").alias("numbers"))

    of_doc, numbers = unused(docs, "of_doc"), unused(docs, "numbers")
    joined = docs.join(dropped.toDF(of_doc, numbers), F.col("doc_id") == F.col(of_doc), "left").drop(of_doc)
    schema = docs.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    names = docs.columns
    return joined.mapInArrow(lambda it: _without_lines(it, names), schema)
