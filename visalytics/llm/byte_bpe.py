"""Byte-level BPE through sentencepiece, from a vocabulary file of byte ranks.

The sentencepiece model is written directly from the ranks: every token becomes
a piece of byte symbols whose score is its negative rank, so that the best-scored
merge is the one of lowest rank, and normalisation is the identity.  Each
pre-token is encoded separately.  Decoding looks up the bytes of each id.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame

from visalytics.llm.packing import SPLIT_PATTERN, byte_symbols
from visalytics.llm.texts import text_slices

#: Pre-tokens whose ids a worker remembers.
REMEMBERED = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: one base64 token and its rank in each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: an integer, a 32-bit float or bytes."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model; the piece of rank k has id k + 1, after the unknown piece."""
    symbols = byte_symbols()
    pieces = [_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))]
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        text = "".join(map(symbols.__getitem__, token)).encode()
        pieces.append(_field(1, _field(1, text) + _field(2, -float(rank)) + _field(3, 1)))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, 0) + b"".join(_field(k, (1 << 64) - 1) for k in (41, 42, 43))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normaliser)


class ByteBpe:
    """Encoder and decoder for one rank file and split pattern."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        self.ranks = read_ranks(path)
        self.ids = np.array(sorted(self.ranks.values()), np.int32)
        self.split = regex.compile(pattern).findall
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.ranks))
        symbols = byte_symbols()
        self.symbols = {chr(byte): symbol for byte, symbol in symbols.items()}
        self.table = str.maketrans(self.symbols)
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode pre-tokens that were not met before; one that is itself a token has that id alone."""
        raw = [word.encode() for word in words]
        coded = self.model.encode([b.decode("latin-1").translate(self.table) for b in raw])
        for word, token, pieces in zip(words, raw, coded):
            rank = self.ranks.get(token)
            found = np.array([rank], np.int32) if rank is not None else self.ids[np.array(pieces) - 1]
            self.known[word] = found.tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        split = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = {word for words in split for word in words if word not in self.known}
        self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every text: doc_id, ids (array<int>).

    No special tokens are added or recognised.  A null or empty text has no
    ids.  Other columns of ``docs`` are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks_path, pattern)
        for batch in text_slices(batches):
            coded = bpe.encode([text or "" for text in batch.column("text").to_pylist()])
            ends = np.cumsum([0, *map(len, coded)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The bytes that token ids stand for: doc_id, ids, decoded (binary).  Null ids give no bytes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = {rank: token for token, rank in read_ranks(ranks_path).items()}
        tokens = pa.array([by_id.get(k) for k in range(max(by_id) + 1)], pa.large_binary())
        for batch in batches:
            ids = batch.column("ids")
            bounds = ids.offsets.to_numpy()
            found = tokens.take(ids.values.slice(bounds[0], bounds[-1] - bounds[0]))
            # The tokens lie one after another in memory: a text is a stretch of them.
            ends = np.concatenate(([0], np.cumsum(pc.binary_length(found).to_numpy(zero_copy_only=False), dtype=np.int64)))
            places = pa.py_buffer(ends[bounds - bounds[0]].astype(np.int64).tobytes())
            texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, places, found.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
