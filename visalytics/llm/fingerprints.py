"""Similarity digests of texts: improbable byte windows, kept in chains of Bloom filters.

Every window of ``WIDTH`` bytes has an entropy.  The rarer its entropy is in the
corpus, the more the window tells about its text.  Windows that are the rarest of
many neighbourhoods become features, and each text inserts its features into a
chain of small Bloom filters.  Texts are alike as far as their filters share more
bits than chance explains.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalytics.llm.texts import bytes_of, text_slices

#: Bytes in a window, and windows in a neighbourhood.
WIDTH = 32
#: A window is a feature if it is the rarest of at least so many neighbourhoods.
POPULAR = 8
#: Classes of entropy, from 0 to 5 bits a byte.
CLASSES = 1024
#: Bits of a filter, bits that a feature sets, and features that fill a filter.
BITS, HASHES, FEATURES = 2048, 5, 160
#: Windows of less than a bit a byte, such as runs of spaces, say nothing about a text.
WEAK = CLASSES // 5
#: Texts of fewer bytes, and those without a feature, take all their windows of ``SHORT`` bytes.
BRIEF, SHORT = 4 * WIDTH, 8
#: Share of the possible overlap beyond chance that still counts as chance.
NOISE = 0.1
#: Bytes whose windows are looked at together; neighbourhoods reach beyond them.
SEGMENT = 1 << 20
#: Characters of text that are put in order together, and the greatest number of
#: such buckets: beyond it they grow.  A task sorts a bucket on disk if it must.
BUCKET_CHARS, BUCKETS = 32_000_000, 8192

# count * log2(count) for the bytes of a window, in whole numbers so that equal windows agree exactly.
_SPREAD = np.round(np.arange(WIDTH + 1) * np.log2(np.maximum(np.arange(WIDTH + 1), 1)) * 1e6).astype(np.int64)
_FINISH = np.uint64(0xBF58476D1CE4E5B9)
_MIX = np.random.default_rng(64).integers(1, 1 << 63, size=(2, WIDTH // 8), dtype=np.uint64) | np.uint64(1)


def _entropy_class(spread: np.ndarray) -> np.ndarray:
    """Class of a window's entropy, from the sum of count * log2(count) over its bytes."""
    return ((_SPREAD[WIDTH] - spread) * (CLASSES - 1) // _SPREAD[WIDTH]).astype(np.int64)


def _block_classes(data: np.ndarray) -> np.ndarray:
    """Entropy classes of the windows that lie side by side in ``data``."""
    blocks = data[: len(data) // WIDTH * WIDTH].reshape(-1, WIDTH).astype(np.int64)
    number = np.arange(len(blocks))[:, None] * 256
    counts = np.bincount((blocks + number).reshape(-1), minlength=256 * len(blocks))
    return _entropy_class(_SPREAD[counts].reshape(-1, 256).sum(axis=1))


def _window_classes(data: np.ndarray) -> np.ndarray:
    """Entropy classes of all ``len(data) - WIDTH + 1`` windows.

    From one window to the next, one byte leaves and one enters.  How often each
    occurs nearby is seen in the sorted list of the byte's places.
    """
    n, reach = len(data), WIDTH - 1
    order = np.argsort(data, kind="stable").astype(np.int32)
    place = data[order] * np.int32(n + 2 * WIDTH) + order
    earlier, later = np.ones(n, np.int8), np.ones(n, np.int8)
    # Places that have a k-th equal byte before them in reach are among those that have one fewer.
    near = np.nonzero(place[1:] - place[:-1] <= reach)[0].astype(np.int32) + 1
    for k in range(1, WIDTH):
        earlier[near] += 1
        later[near - k] += 1
        near = near[near > k]
        near = near[place[near] - place[near - k - 1] <= reach]
        if not len(near):
            break
    before, after = np.empty(n, np.int8), np.empty(n, np.int8)
    before[order], after[order] = earlier, later
    leaving, entering = after[: n - WIDTH], before[WIDTH:]
    change = _SPREAD[leaving - 1] - _SPREAD[leaving] + _SPREAD[entering] - _SPREAD[entering - 1]
    first = _SPREAD[np.bincount(data[:WIDTH], minlength=256)].sum()
    return _entropy_class(np.concatenate(([first], first + np.cumsum(change))))


def _rarest_of_many(rank: np.ndarray) -> np.ndarray:
    """Places that have the smallest ``rank`` in at least ``POPULAR`` of the stretches of ``WIDTH`` places.

    Of equal ranks in a stretch the first counts.  Negative ranks never do.
    """
    n = len(rank)
    size = -(-(n + 2 * WIDTH) // WIDTH) * WIDTH
    keys = np.full(size, np.iinfo(np.int64).max)
    inner = keys[WIDTH : WIDTH + n]
    inner[:] = np.where(rank < 0, np.iinfo(np.int64).max, (rank << 32) + np.arange(n))
    blocks = keys.reshape(-1, WIDTH)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    least = np.minimum(behind[: size - WIDTH + 1], ahead[WIDTH - 1 :])
    least = least[least < np.iinfo(np.int64).max] & 0xFFFFFFFF
    return np.nonzero(np.bincount(least, minlength=n) >= POPULAR)[0]


def features_of(data: bytes, bounds: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``data`` of the features of all texts, and a 64-bit hash of each."""
    whole = np.frombuffer(data, np.uint8)
    places = []
    for core in range(0, len(whole), SEGMENT):
        low, high = max(0, core - 3 * WIDTH), min(len(whole), core + SEGMENT + 3 * WIDTH)
        if high - low < WIDTH:
            continue
        entropy = _window_classes(whole[low:high])
        rank = np.where(entropy < WEAK, -1, rarity[entropy])
        at = np.arange(low, low + len(rank))
        end = bounds[np.searchsorted(bounds, at, side="right")]
        chosen = _rarest_of_many(np.where(at + WIDTH <= end, rank, -1)) + low
        places.append(chosen[(chosen >= core) & (chosen < core + SEGMENT)])
    at = np.concatenate(places) if places else np.zeros(0, np.int64)
    if not len(at):
        return at, np.zeros(0, np.uint64)
    windows = np.lib.stride_tricks.sliding_window_view(whole, WIDTH)[at].view("<u8")
    mixed = windows * _MIX[0]
    mixed = ((mixed ^ (mixed >> np.uint64(31))) * _MIX[1]).sum(axis=1, dtype=np.uint64)
    return at, (mixed ^ (mixed >> np.uint64(29))) * _FINISH


def short_features(data: bytes) -> np.ndarray:
    """Hashes of the different windows of ``SHORT`` bytes; a text with fewer bytes is one window."""
    whole = np.frombuffer(data.ljust(SHORT, b"\0"), np.uint8)
    windows = np.unique(np.lib.stride_tricks.sliding_window_view(whole, SHORT).copy().view("<u8"))
    mixed = (windows ^ (windows >> np.uint64(31))) * _MIX[0, 0]
    return (mixed ^ (mixed >> np.uint64(29))) * _FINISH


class Digest:
    """A text's chain of filters, and the number of its features."""

    def __init__(self, filters: np.ndarray, features: int):
        self.filters, self.features = filters, features

    def __str__(self) -> str:
        return f"{self.features}:{base64.b64encode(self.filters.tobytes()).decode()}"

    def held(self) -> np.ndarray:
        """Features in each filter."""
        held = np.full(len(self.filters), FEATURES)
        held[-1:] = self.features - FEATURES * (len(held) - 1)
        return held


def digests_of(texts: pa.Array, rarity: np.ndarray) -> list[Digest]:
    """Digests of whole texts.  An empty one has no features."""
    data, bounds = bytes_of(texts)
    at, hashes = features_of(data, bounds, rarity)
    ends = np.searchsorted(at, bounds)
    out = []
    for k, (a, b) in enumerate(zip(ends, ends[1:])):
        length = bounds[k + 1] - bounds[k]
        if length and (a == b or length < BRIEF):
            found = short_features(data[bounds[k] : bounds[k + 1]])
        else:
            # A repeated feature counts once, where it first stands.
            found = hashes[a:b][np.sort(np.unique(hashes[a:b], return_index=True)[1])]
        bits = np.zeros((-(-len(found) // FEATURES), BITS), bool)
        for k_hash in range(HASHES):
            bits[np.arange(len(found)) // FEATURES, (found >> np.uint64(11 * k_hash)) % np.uint64(BITS)] = True
        out.append(Digest(np.packbits(bits, axis=1), len(found)))
    return out


def likeness(a: Digest, b: Digest) -> float:
    """How alike two digests are, from 0 to 1.

    Each filter of the shorter digest is held against its best match in the
    longer one; filters count by their features.  Overlap that chance explains
    is worth nothing, the greatest possible overlap 1.
    """
    if not a.features or not b.features:
        return float(a.features == b.features)
    if (len(a.filters), a.features) > (len(b.filters), b.features):
        a, b = b, a
    held_a, held_b = a.held(), b.held()
    set_a, set_b = (np.bitwise_count(d.filters).sum(axis=1, dtype=np.int64) for d in (a, b))
    clear = (1 - 1 / BITS) ** (HASHES * held_b)
    wide = np.unpackbits(b.filters, axis=1).astype(np.float32).T if len(b.filters) > 8 else None
    total = 0.0
    for k, held in enumerate(held_a):
        if wide is None:
            shared = np.bitwise_count(a.filters[k] & b.filters).sum(axis=1, dtype=np.int64)
        else:
            shared = np.unpackbits(a.filters[k]).astype(np.float32) @ wide
        most = np.minimum(set_a[k], set_b)
        alone = (1 - 1 / BITS) ** (HASHES * held)
        chance = np.minimum(BITS * (1 - alone) * (1 - clear), most)
        floor = chance + NOISE * (most - chance)
        best = np.where(shared >= most, 1.0, (shared - floor) / np.maximum(most - floor, 1e-9)).max()
        total += held * min(max(float(best), 0.0), 1.0)
    return total / a.features


def learn_rarity(docs: DataFrame) -> list[int]:
    """Rank of each entropy class, the rarest first, over all texts of ``docs`` (text).

    Every byte counts once, in windows that lie side by side.  Keep the ranks to
    compare digests of texts that arrive later.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CLASSES, np.int64)
        for batch in text_slices(batches):
            data = np.frombuffer(bytes_of(batch.column("text"))[0], np.uint8)
            for at in range(0, len(data), SEGMENT):
                counts += np.bincount(_block_classes(data[at : at + SEGMENT]), minlength=CLASSES)
        some = np.nonzero(counts)[0]
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(counts[some], pa.int64())], names=["class", "n"])

    rows = docs.select("text").mapInArrow(counted, "class int, n long").groupBy("class").agg(F.sum("n").alias("n")).collect()
    held = {row["class"]: row["n"] for row in rows}
    order = sorted(range(CLASSES), key=lambda k: (held.get(k, 0), k))
    return np.argsort(order).tolist()


def fingerprint_texts(docs: DataFrame, rarity: list[int]) -> DataFrame:
    """Add the column fingerprint to ``docs`` (text, any other columns); a column of this name is replaced.

    Equal texts have equal fingerprints.  Null and empty texts have that of the
    empty text.
    """
    docs = docs.drop("fingerprint")
    ranks = np.array(rarity)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(map(str, digests_of(batch.column("text"), ranks)), pa.string())], names=[*batch.schema.names, "fingerprint"])

    return docs.mapInArrow(digested, docs.withColumn("fingerprint", F.lit("")).schema)


def in_order(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (doc_id: long, text) dealt to buckets in order of doc_id, then text: doc_id, text, ahead.

    Each partition holds whole buckets, one after the other and in order.  A
    bucket ends with a copy of the row that begins the next one, marked
    ``ahead``; the last bucket ends with the very first row.  Nulls come first.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"))
    buckets = min((keyed.agg(F.sum(F.length("text"))).first()[0] or 0) // BUCKET_CHARS + 1, BUCKETS)
    cuts = keyed.approxQuantile("key", [k / buckets for k in range(1, buckets)], 0.1 / buckets) if buckets > 1 else []
    bucket = F.size(F.filter(F.lit(np.array(cuts, np.int64)), lambda cut: cut <= F.col("key")))
    firsts = sorted((row["first"], row["bucket"]) for row in keyed.groupBy(bucket.alias("bucket")).agg(F.min("key").alias("first")).collect())
    begins, before = np.array([first for first, _ in firsts], np.int64), np.roll(np.array([number for _, number in firsts], np.int32), 1)
    wanted = F.get(F.lit(before), F.array_position(F.lit(begins), F.col("key")).cast("int") - 1)
    own, copy = F.struct(bucket.alias("bucket"), F.lit(False).alias("ahead")), F.struct(wanted.alias("bucket"), F.lit(True).alias("ahead"))
    dealt = keyed.select("*", F.inline(F.filter(F.array(own, copy), lambda place: place["bucket"].isNotNull())))
    return dealt.repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket", "ahead", "key", "text").select("doc_id", "text", "ahead")


def try_edits(docs: DataFrame, rarity: list[int]) -> DataFrame:
    """Show how well fingerprints tell an edited text from another one, for every row of ``docs`` (doc_id: long, text).

    The second half of each text is replaced by the beginning of the next one,
    in order of doc_id; the last text is followed by the first.  Returns doc_id,
    text, edited, fingerprint, edited_fingerprint, near_edited and near_next:
    the likeness to the edited and to the next text.  A null text is empty.
    Repeated rows are ordered by text.  A single text is its own next.  Other
    columns are ignored.
    """
    ranks = np.array(rarity)

    def tried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in text_slices(batches):
            rows += zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), batch.column("ahead").to_pylist())
            own = [k for k, row in enumerate(rows[:-1]) if not row[2]]
            edited = [rows[k][1][: len(rows[k][1]) - len(rows[k][1]) // 2] + rows[k + 1][1][: len(rows[k][1]) // 2] for k in own]
            plain, changed = (digests_of(pa.array(texts, pa.large_string()), ranks) for texts in ([row[1] for row in rows], edited))
            columns = [
                pa.array([rows[k][0] for k in own], pa.int64()),
                pa.array([rows[k][1] for k in own], pa.string()),
                pa.array(edited, pa.string()),
                pa.array([str(plain[k]) for k in own], pa.string()),
                pa.array(map(str, changed), pa.string()),
                pa.array([likeness(plain[k], other) for k, other in zip(own, changed)], pa.float64()),
                pa.array([likeness(plain[k], plain[k + 1]) for k in own], pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
            rows = rows[-1:]

    schema = "doc_id long, text string, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_order(docs).mapInArrow(tried, schema)
