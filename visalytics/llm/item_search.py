"""Lexical search in reverse: rank all documents for each of a given set of items.

The items, not the documents, are indexed: for each term, the items that hold it.
The index of a block of items is broadcast, and the documents stream past it.
Each task keeps the best documents of every item in a heap of fixed size, and the
heaps are merged at the end.  Documents are never shuffled.
"""

from __future__ import annotations

import heapq
import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visalytics.llm.texts import bytes_of, text_slices, texts_from, words_of

#: Characters of item text in one index: bounds what is broadcast at once.
BLOCK_CHARS = 4_000_000

#: Scores (documents times items) that a task holds at once.
CELLS = 2_000_000

# Letters and digits of ASCII, and all other characters, make up terms.
_KEPT = (string.ascii_letters + string.digits).encode()
_SPLIT = bytes(b if b > 127 or b in _KEPT else 32 for b in range(256)).translate(bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode()))


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts in one flat array, and where each text's terms begin and end.

    A term is a run of ASCII letters, ASCII digits and characters beyond ASCII,
    with A-Z in lower case.
    """
    data, bounds = bytes_of(texts)
    return words_of(texts_from(data.translate(_SPLIT), bounds))


@dataclass
class ItemIndex:
    """For each term, the numbers of the items that hold it, once for each occurrence."""

    item_ids: list
    terms: pa.Array
    starts: np.ndarray
    items: np.ndarray


def index_items(items: list[tuple[int, str | None]]) -> ItemIndex:
    flat, bounds = terms_of(pa.array([text for _, text in items], pa.string()))
    coded = flat.dictionary_encode()
    number = coded.indices.to_numpy()
    order = np.argsort(number, kind="stable")
    holders = np.repeat(np.arange(len(items)), np.diff(bounds))[order]
    starts = np.searchsorted(number[order], np.arange(len(coded.dictionary) + 1))
    return ItemIndex([item_id for item_id, _ in items], coded.dictionary, starts, holders)


def _counted(batch: pa.RecordBatch, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each document; then document, term and count wherever it holds an indexed term."""
    flat, bounds = terms_of(batch.column("text"))
    known = pc.fill_null(pc.index_in(flat, value_set=terms), -1).to_numpy().astype(np.int64)
    document = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
    places, counts = np.unique((document * len(terms) + known)[known >= 0], return_counts=True)
    return np.diff(bounds), places // max(len(terms), 1), places % max(len(terms), 1), counts


def _statistics(batches: Iterator[pa.RecordBatch], terms: pa.Array) -> Iterator[pa.RecordBatch]:
    """Documents that hold each term; as terms -1 and -2, documents with any term, and all their terms."""
    held, documents, total = np.zeros(len(terms), np.int64), 0, 0
    for batch in text_slices(batches):
        length, _, term, _ = _counted(batch, terms)
        held += np.bincount(term, minlength=len(terms))
        documents += int((length > 0).sum())
        total += int(length.sum())
    some = np.nonzero(held)[0]
    yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *some.tolist()], pa.int32()), pa.array([documents, total, *held[some].tolist()], pa.int64())], names=["term", "held"])


def _best(batches: Iterator[pa.RecordBatch], index: ItemIndex, weights: np.ndarray, documents: int, total: int, top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of each item among those that a task reads."""
    heaps: list[list[tuple[int, int]]] = [[] for _ in index.item_ids]
    step = max(1, CELLS // len(heaps))
    for batch in text_slices(batches):
        # In ascending order of doc_id, so that a stable sort by score breaks ties.
        batch = batch.sort_by("doc_id")
        ids = batch.column("doc_id").to_pylist()
        length, document, term, count = _counted(batch, index.terms)
        damping = np.array([25 + 75 * n * documents // max(total, 1) for n in length.tolist()], np.int64)
        worth = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * damping[document]))
        for first in range(0, batch.num_rows, step):
            a, b = np.searchsorted(document, (first, first + step))
            holders = index.starts[term[a:b] + 1] - index.starts[term[a:b]]
            ends = np.cumsum(holders)
            at = np.repeat(index.starts[term[a:b]] - (ends - holders), holders) + np.arange(ends[-1] if len(ends) else 0)
            width = min(step, batch.num_rows - first)
            scores = np.zeros((len(heaps), width), np.int64)
            np.add.at(scores.reshape(-1), index.items[at] * width + np.repeat(document[a:b] - first, holders), np.repeat(worth[a:b], holders))
            leading = np.argsort(-scores, axis=1, kind="stable")[:, :top]
            for item, heap in enumerate(heaps):
                for row in leading[item].tolist():
                    entry = (int(scores[item, row]), -ids[first + row])
                    if not entry[0] or (len(heap) == top and entry <= heap[0]):
                        break
                    (heapq.heappush if len(heap) < top else heapq.heapreplace)(heap, entry)
    found = [(item_id, -doc, score) for item_id, heap in zip(index.item_ids, heaps) for score, doc in heap]
    yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in found], pa.int64()) for k in range(3)], names=["item_id", "doc_id", "score"])


def search_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id: long, text) for each of ``items`` (item_id: long, text).

    Returns item_id, rank (from 1), doc_id and score, which is above 0.  A
    document's score sums, over the item's terms with their repeats, the term's
    rarity times a count that levels off, sooner in short documents (BM25 in
    whole numbers).  Equal scores are ranked by doc_id.

    Null and empty texts hold no term: such items have no rows, and such
    documents are not ranked and do not count in the statistics.  Neither do
    documents without a doc_id.  Rows of ``items`` with one item_id are one item
    with the terms of all their different texts.  Repeated rows of ``docs`` are
    separate documents.  Other columns are ignored.

    The documents are read twice for each block of items, of ``BLOCK_CHARS``
    characters of text; a longer item is a block of its own.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    items = items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    schema = "item_id long, doc_id long, score long"
    found = [spark.createDataFrame([], schema)]
    for block in range(blocks):
        rows = items.where(F.expr(f"pmod(xxhash64(item_id), {blocks}) = {block}")).collect()
        index = index_items([(row["item_id"], row["text"]) for row in rows])
        if not len(index.terms):
            continue
        shared = spark.sparkContext.broadcast(index)
        counted = texts.mapInArrow(lambda it, shared=shared: _statistics(it, shared.value.terms), "term int, held long")
        held = {row["term"]: row["held"] for row in counted.groupBy("term").agg(F.sum("held").alias("held")).collect()}
        documents, total = held.get(-1, 0), held.get(-2, 0)
        rarity = [math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(term, 0) + 1))) for term in range(len(index.terms))]
        weights = np.array(rarity, np.int64)
        found.append(texts.mapInArrow(lambda it, shared=shared, weights=weights, n=documents, total=total: _best(it, shared.value, weights, n, total, top), schema))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", place).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")
