"""Packing tokenised documents into training sequences of a fixed length.

Best-fit decreasing needs only the number of pieces of each length, and there
are at most as many lengths as tokens in a sequence.  So the plan is made from
that histogram, whatever the size of the corpus, as runs of slots.  Each piece
then takes the slot that the plan gives to its rank among pieces of its length.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from visalytics.llm.texts import text_slices

#: Pieces of one length that a task ranks at once.
RANKED_TOGETHER = 1024

#: The pre-token pattern of byte-level BPE vocabularies.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


#: Runs of white space on which tiktoken's matcher runs out of stack.
LONG_SPACE = re.compile(r"\s{20000}")


def byte_symbols() -> dict[int, str]:
    """The printable character that byte-level BPE vocabularies write for each byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


@functools.lru_cache(maxsize=1)
def load_encoder(path: str):
    """A function text -> token ids (uint32) for a ``tokenizers`` JSON file.

    No special tokens are added; those that stand in a text get their ids.  A
    worker process keeps the function for its next tasks.

    Plain byte-level BPE files, whose ids follow the order of their merges, are
    run by tiktoken, which gives the same ids about four times as fast.  Texts with
    very long runs of white space are left to the tokenizers library.
    """
    # Read only when a text needs it: both libraries' tables take much memory.
    tokenizer = functools.cache(lambda: Tokenizer.from_file(path))
    slow = lambda text: np.array(tokenizer().encode(text, add_special_tokens=False).ids, np.uint32)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    plain = model.get("type", "BPE") == "BPE" and before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True)
    if plain and not spec.get("normalizer") and not model.get("dropout"):
        to_byte = {symbol: byte for byte, symbol in byte_symbols().items()}
        added = spec.get("added_tokens", [])
        special = {t["content"]: t["id"] for t in added}
        ranks = {bytes(map(to_byte.__getitem__, piece)): i for piece, i in model["vocab"].items() if piece not in special}
        joined = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in model["merges"]]
        order = [model["vocab"][piece] for piece in joined]
        exact = not any(t.get("lstrip") or t.get("rstrip") or t.get("single_word") for t in added)
        if exact and order == sorted(order) and len(ranks) == 256 + len(set(order)):
            encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
            return lambda text: slow(text) if LONG_SPACE.search(text) else encoding.encode_to_numpy(text, allowed_special="all")
    return slow


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = load_encoder(path)
    for batch in text_slices(batches):
        source, piece, start, length, ids = [], [], [], [], []
        for k, text in enumerate(batch.column("text").to_pylist()):
            tokens = np.append(encode(text or ""), end_id).astype("<u4")
            first = len(tokens) % capacity or capacity
            cuts = [0, *range(first, len(tokens) + 1, capacity)]
            for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                source.append(k)
                piece.append(number)
                start.append(a)
                length.append(b - a)
                ids.append(tokens[a:b].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(source, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
            names=["doc_id", "piece", "start", "length", "ids"],
        )


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those longer than ``capacity`` tokens.

    Returns doc_id, piece (from 0), start (tokens before it), length and ids
    (little-endian unsigned 32-bit).  Only the first piece of a cut document is
    shorter than ``capacity``.  A null text counts as empty and gives ``end_id``
    alone.  Other columns of ``docs`` are ignored.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(lambda it: _pieces(it, tokenizer_path, capacity, end_id), schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns runs (length, first rank, number of pieces, first sequence, offset):
    the pieces of that length with ranks from the first on go to consecutive
    sequences, each at the same offset.
    """
    runs, room, filled, sequences = [], {}, 0, 0  # room: free tokens -> runs of sequences (first, number)

    def put(free: int, first: int, number: int) -> None:
        nonlocal filled
        if free and number:
            room.setdefault(free, []).append((first, number))
            filled |= 1 << free

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fitting = filled >> length
            if not fitting:
                break
            free = length + (fitting & -fitting).bit_length() - 1
            first, number = room[free].pop()
            if not room[free]:
                filled &= ~(1 << free)
            used = min(left, number)
            runs.append((length, rank, used, first, capacity - free))
            put(free, first + used, number - used)
            put(free - length, first, used)
            rank, left = rank + used, left - used
        each = capacity // length
        for number, held in ((left // each, each), (1, left % each)):
            if number and held:
                for k in range(held):
                    runs.append((length, rank, number, sequences, k * length))
                    rank += number
                put(capacity - held * length, sequences, number)
                sequences += number
    return runs


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece (doc_id, piece, length, ...) a sequence_id and its offset there.

    ``pieces`` is read several times and must give the same rows each time: pass
    a stored table.  Lengths lie between 1 and ``capacity``.  Offsets have no
    gaps.  Equal (doc_id, piece) pairs are separate pieces.
    """
    spark = pieces.sparkSession
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = plan_sequences(histogram, capacity)
    # Both tables below are bounded by the number of lengths, not by the corpus.
    plan = spark.createDataFrame(runs, "of_length long, first_rank long, number long, first_sequence long, offset long")
    groups = spark.createDataFrame([(k, n // RANKED_TOGETHER + 1) for k, n in histogram.items()], "length long, groups long")

    dealt = pieces.join(F.broadcast(groups), "length").withColumn("group", F.expr("pmod(xxhash64(doc_id, piece, 7), groups)"))
    if "start" in pieces.columns:
        order = ["doc_id", "piece", "start"]
    else:
        order = ["doc_id", "piece"]
    sizes = dealt.groupBy("length", "group").agg(F.count("*").alias("held"))
    before = F.sum("held").over(Window.partitionBy("length").orderBy("group")) - F.col("held")
    starts = sizes.select("length", "group", before.alias("before"))
    ranked = dealt.withColumn("within", F.row_number().over(Window.partitionBy("length", "group").orderBy(*order)) - 1)
    ranked = ranked.join(starts, ["length", "group"]).withColumn("rank", F.col("before") + F.col("within"))
    slot = (F.col("length") == F.col("of_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("number"))
    placed = ranked.join(F.broadcast(plan), slot)
    return placed.select(*pieces.columns, (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The token ids of each sequence (little-endian unsigned 32-bit), from placed pieces with their ids."""
    parts = placed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.expr("aggregate(parts, cast('' as binary), (all, part) -> all || part.ids)").alias("ids"))
