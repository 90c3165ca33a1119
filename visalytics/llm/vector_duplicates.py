"""Near-duplicate embeddings: iterative quantisation, multi-index Hamming tables, exact rerank.

Rotations learned on a bounded sample turn vectors into balanced binary codes.
The codes are cut into substrings, each the key of one table; vectors that
agree in a substring meet in a bucket.  There, the first bits of their codes are
compared, and only vectors with a close partner bring their original values for
the exact cosine.  Tasks return counts and spanning links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalytics.operators.components import connected_components
from visalytics.sources.storage import stored

#: Vectors that the rotations are learned on, and wanted chance to meet at the threshold.
SAMPLE, RECALL = 20_000, 0.98
#: Pairs of each kind that the codes are measured on, and rotations for the first measurement.
PAIRS, FIRST_ROTATIONS = 4000, 8
#: Bits in the shortest and the longest substring, and bits of a code that travel with a vector to every table.
LEAST_BITS, MOST_BITS, HEAD_BITS = 4, 24, 256
#: Moving a vector to a table takes about as long as comparing so many pairs of codes.
MOVE = 1000
#: Principal axes that rotations turn.
AXES = 128
BLOCK = 1024


def learn_rotation(sample: np.ndarray, seed: int, passes: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Iterative quantisation: centre and projection whose signs are balanced bits close to the data."""
    centre = sample.mean(axis=0)
    axes = np.linalg.eigh((sample - centre).T @ (sample - centre))[1][:, -AXES:]
    projected = (sample - centre) @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1], axes.shape[1])))
    for _ in range(passes):
        left, _, right = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    return centre, axes @ rotation


def partners(sample: np.ndarray, threshold: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Sampled unit vectors, and for each a made-up one whose cosine with it is ``threshold``.

    Half of them differ in any direction, half as the sampled vectors differ among themselves.
    """
    rng = np.random.default_rng(seed)
    own = sample[rng.integers(len(sample), size=2 * PAIRS)]
    away = rng.normal(size=own.shape)
    away[PAIRS:] = sample[rng.integers(len(sample), size=PAIRS)] - sample[rng.integers(len(sample), size=PAIRS)]
    away -= (away * own).sum(axis=1, keepdims=True) * own
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    cosine = min(1.0, threshold)
    return own, cosine * own + math.sqrt(1 - cosine**2) * away


def chance_meetings(codes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For 0, 1, 2, ... bits the share of same-label pairs of sampled vectors that agree in so many bits.

    Vectors of one label can be alike, so their buckets are larger than those of
    random codes.  Where the sample is too small to tell, another bit halves it.
    """
    pairs_in = lambda groups: float((np.unique(groups, return_counts=True)[1].astype(float) ** 2).sum() - len(groups))
    same = max(pairs_in(labels), 1.0)
    strings = range(0, codes.shape[1] - MOST_BITS + 1, MOST_BITS)
    share = [1.0]
    for bits in range(1, MOST_BITS + 1):
        powers = 1 << np.arange(bits)
        found = np.mean([pairs_in(codes[:, at : at + bits] @ powers + (labels << MOST_BITS)) for at in strings]) / same
        share.append(max(found, share[-1] / 2))
    return np.array(share)


def table_shape(n_vectors: int, apart: np.ndarray, meetings: np.ndarray) -> tuple[int, int]:
    """Bits in a substring, and tables, so that partners meet with the chance ``RECALL``.

    ``apart`` holds the share of bits in which each pair of partners differs,
    ``meetings`` the share of other vectors in a bucket, by bits.  More bits keep
    buckets small but need more tables, and every vector moves to every table.
    """
    best = (math.inf, 1, 1)
    for bits in range(LEAST_BITS, MOST_BITS + 1):
        miss = 1 - (1 - np.minimum(apart, 0.6)) ** bits
        work, tables = MOVE + n_vectors * meetings[bits], 1
        while tables * work < best[0] and (miss**tables).mean() > 1 - RECALL:
            tables += 1 + tables // 16
        best = min(best, (tables * work, bits, tables))
    return best[1:]


def head_length(bits: int) -> int:
    """Substrings in the first ``HEAD_BITS`` bits of a code.  A code has at least so many, also with fewer tables."""
    return HEAD_BITS // bits


def learn_codes(sample: np.ndarray, n_vectors: int, threshold: float, labels: np.ndarray | None = None) -> tuple[list[tuple[np.ndarray, np.ndarray]], int, int, int]:
    """Rotations, bits, tables, and the most bits in which the first bits of partners at the threshold differ.

    All are measured on partners of sampled vectors: how far centring turns two
    vectors apart depends on what the vectors have in common.  Rotations fit the
    vectors they are learned on too well, so others are kept for measuring.
    """
    measured = np.arange(len(sample)) % 5 == 1
    own, other = partners(sample[measured], threshold, seed=11)
    labels = np.zeros(len(sample), np.int64) if labels is None else np.unique(labels, return_inverse=True)[1]
    sample, labels = sample[~measured], labels[~measured]
    rotations = [learn_rotation(sample, seed) for seed in range(FIRST_ROTATIONS)]
    differ = _bits(own, rotations) != _bits(other, rotations)
    apart = differ.mean(axis=1)
    bits_of_sample = _bits(sample, rotations)
    if bits_of_sample.shape[1] < MOST_BITS:
        bits_of_sample = np.tile(bits_of_sample, -(-MOST_BITS // bits_of_sample.shape[1]))
    meetings = chance_meetings(bits_of_sample, labels)
    bits, tables = max((table_shape(n_vectors, half, meetings) for half in (apart[:PAIRS], apart[PAIRS:])), key=lambda shape: shape[1])
    planned = tables
    while True:
        while differ.shape[1] < bits * max(tables, head_length(bits)):
            rotations.append(learn_rotation(sample, len(rotations)))
            differ = np.hstack([differ, _bits(own, rotations[-1:]) != _bits(other, rotations[-1:])])
        met = (~differ[:, : bits * tables].reshape(2 * PAIRS, tables, bits).any(axis=2)).any(axis=1)
        # With one bit, only partners that no real vectors are like never meet.
        if min(met[:PAIRS].mean(), met[PAIRS:].mean()) >= RECALL or (bits == 1 and tables >= 64):
            return rotations, bits, tables, int(differ[:, : bits * head_length(bits)].sum(axis=1).max())
        tables += 1 + tables // 16
        if bits > 1 and tables > 2 * planned + 8:
            bits, tables = bits - 1, planned


def _matrix(column: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as unit rows in double precision, padded with zeros."""
    rows = column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()
    out = np.zeros((len(rows), width))
    for k, row in enumerate(rows):
        out[k, : len(row)] = row
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _bits(vectors: np.ndarray, rotations: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    return np.hstack([(vectors - centre) @ projection >= 0 for centre, projection in rotations])


def _substrings(vectors: np.ndarray, rotations: list[tuple[np.ndarray, np.ndarray]], bits: int, length: int) -> np.ndarray:
    code = _bits(vectors, rotations)[:, : bits * length]
    return code.reshape(len(vectors), length, bits) @ (1 << np.arange(bits)).astype(np.int64)


def _undecided(block: pa.Table, codes: np.ndarray, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the pairs that this block decides on: no earlier table, and no other block, has them."""
    own, table = block.column("own").to_numpy(), block.column("table_no")[0].as_py()
    open_ = (own[one] != own[other]) | (block.column("block_a")[0].as_py() == block.column("block_b")[0].as_py())
    for earlier in range(min(table, codes.shape[1])):
        one, other = one[open_], other[open_]
        open_ = codes[one, earlier] != codes[other, earlier]
    return one[open_], other[open_]


def _packed(codes: np.ndarray, bits: int) -> np.ndarray:
    """The substrings of each vector side by side in 64-bit words."""
    flat = ((codes[:, :, None] >> np.arange(bits)) & 1).astype(np.uint8).reshape(len(codes), -1)
    return np.packbits(np.pad(flat, ((0, 0), (0, -flat.shape[1] % 64))), axis=1).view(np.uint64)


def _close(block: pa.Table, bits: int, most_apart: int) -> pa.Table:
    """Members with a partner whose first bits differ in ``most_apart`` places or fewer, unless it is known from an earlier table or block."""
    codes = np.stack(block.column("head").to_numpy()).astype(np.int64)
    apart = np.zeros((len(codes), len(codes)), np.uint16)
    for word in _packed(codes, bits).T:
        apart += np.bitwise_count(word[:, None] ^ word[None, :])
    one, other = _undecided(block, codes, *np.nonzero(np.triu(apart <= most_apart, 1)))
    near = np.zeros(len(codes), bool)
    near[one] = near[other] = True
    return block.select(["bucket", "table_no", "rep", "block_a", "block_b", "own"]).filter(pa.array(near))


def _links(block: pa.Table, width: int, threshold: float) -> pa.Table:
    """Exact links: for each member their number, counting copies, and the first member it is connected to."""
    block = block.sort_by("rep")
    codes = np.stack(block.column("codes").to_numpy()).astype(np.int64)
    vectors = _matrix(block.column("embedding"), width)
    one, other = _undecided(block, codes, *np.nonzero(np.triu(vectors @ vectors.T >= threshold, 1)))
    linked = np.eye(len(codes), dtype=bool)
    linked[one, other] = linked[other, one] = True
    copies, reps = block.column("copies").to_numpy(), block.column("rep").to_numpy()
    counts = linked @ copies - copies
    label, before = np.arange(len(reps)), None
    while before is None or (label != before).any():
        before = label
        label = np.where(linked, label[None, :], len(reps)).min(axis=1)
    some = counts > 0
    return pa.table({"rep": reps[some], "links": counts[some], "first": reps[label[some]]})


def _in_blocks(members: DataFrame) -> DataFrame:
    """Drop buckets of one; deal large ones to blocks and each member to all pairs of blocks with its own."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    dealt = members.join(sizes.select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "bucket")
    dealt = dealt.withColumn("own", F.expr("int(pmod(xxhash64(rep), blocks))")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumn("block_a", F.least("own", "other")).withColumn("block_b", F.greatest("own", "other")).drop("blocks", "other")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold``.

    ``vectors`` has vec_id, embedding and label.  Returns vec_id, n_links (other
    vectors linked directly), component_id (smallest vec_id reachable over
    links, its own included) and kept (vec_id = component_id), one row per row.

    Vectors without label, of different lengths, null, empty or zero, and those
    with null or non-finite components link with nothing.  Pairs found are exact
    (double precision); a pair at the threshold is found with probability
    ``RECALL``, closer pairs more often.  Equal vectors always link.
    """
    valid = F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "embedding", "label").where(valid)
    classes = stored(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "vectors")
    shape = classes.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    width = shape["width"] or 1

    drawn = classes.where(F.expr(f"pmod(xxhash64(rep, 5), 1000000) < {math.ceil(1e6 * min(1.0, SAMPLE / max(shape['n'], 1)))}")).select("embedding", "label")
    sample, of_label = zip(*drawn.collect() or [((), 0)])
    rotations, bits, tables, most_apart = [], 1, 0, 0
    if len(sample) > 1:
        rotations, bits, tables, most_apart = learn_codes(_matrix(pa.array(sample, pa.list_(pa.float64())), width), largest, threshold, np.array(of_label))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and tables:
                codes = _substrings(_matrix(batch.column("embedding"), width), rotations, bits, max(tables, head_length(bits)))
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(list(codes.astype(np.int32)), pa.list_(pa.int32()))], names=["rep", "label", "size", "codes"])

    coded = classes.select("rep", "label", F.size("embedding").alias("size"), "embedding").mapInArrow(encode, "rep long, label int, size int, codes array<int>")
    classes_coded = stored(coded, "codes")
    members = classes_coded.select("*", F.slice("codes", 1, head_length(bits)).alias("head"), F.posexplode(F.slice("codes", 1, tables)).alias("table_no", "code"))
    members = members.select(F.xxhash64("label", "size", "table_no", "code").alias("bucket"), "table_no", "rep", "head")

    place = "bucket long, table_no int, rep long, block_a int, block_b int, own int"
    close = _in_blocks(members).groupBy("bucket", "block_a", "block_b").applyInArrow(lambda block: _close(block, bits, most_apart), place)
    close = stored(close, "close").join(classes_coded.select("rep", "codes"), "rep").join(classes.select("rep", "embedding", "copies"), "rep")
    links = close.groupBy("bucket", "block_a", "block_b").applyInArrow(lambda block: _links(block, width, threshold), "rep long, links long, first long")
    links = stored(links, "vector-links")

    components = connected_components(links.select(F.col("first").alias("src"), F.col("rep").alias("dst")))
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    known = classes.join(counts, "rep", "left").join(components.withColumnRenamed("node", "rep"), "rep", "left")
    known = known.select(F.col("label").alias("of_label"), F.col("embedding").alias("of_embedding"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "rep").alias("component"))
    same = valid & (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of_embedding"))
    out = vectors.select("vec_id", "embedding", "label").join(known, same, "left")
    out = out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))
