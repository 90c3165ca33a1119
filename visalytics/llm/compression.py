"""Compressed sizes of texts under raw-content zstandard dictionaries."""

from __future__ import annotations

import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes that are compressed together, so that the dictionary counts throughout a long text.
CHUNK_BYTES = 2048


def labelled_excerpts(docs: DataFrame, labelled: DataFrame, per_label: int, chars: int) -> dict[object, tuple[int, list[str]]]:
    """For each label of ``labelled`` (doc_id, label): its number of rows, and excerpts of ``per_label`` of its texts.

    The sample is drawn by a hash of doc_id and is the same in each run.  Ids
    are drawn first: at most ``per_label`` for each label are then looked up in
    ``docs`` (doc_id, text), so no other text is shuffled, and only this bounded
    sample reaches the driver.  Labels are few and not null.
    """
    counts = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if not counts:
        return {}
    # Rows with a small enough hash are ranked, not all rows.
    limit = F.lit(0)
    for value, count in counts.items():
        limit = F.when(F.col("label") == F.lit(value), F.lit(int(min(1.0, 2 * (per_label + 10) / count) * (1 << 30)))).otherwise(limit)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1 << 30))
    drawn = labelled.select("doc_id", "label", draw.alias("draw")).where(F.col("draw") < limit).distinct()
    ranked = drawn.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy("draw", "doc_id"))).where(F.col("rank") <= per_label)
    found = docs.select("doc_id", F.substring("text", 1, chars).alias("excerpt")).join(F.broadcast(ranked), "doc_id")
    out = {label: (count, []) for label, count in counts.items()}
    for row in found.groupBy("label", "rank").agg(F.min("excerpt").alias("excerpt")).orderBy("label", "rank").collect():
        out[row["label"]][1].append(row["excerpt"] or "")
    return out


def dictionary_compressor(content: bytes, parameters: zstandard.ZstdCompressionParameters) -> zstandard.ZstdCompressor:
    """A compressor whose raw-content dictionary is ``content``."""
    if len(content) < 8:
        return zstandard.ZstdCompressor(compression_params=parameters)
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=parameters)


def compressed_size(compressor: zstandard.ZstdCompressor, text: bytes, chunk: int = CHUNK_BYTES) -> int:
    """Compressed bytes of the whole text, chunk by chunk."""
    return sum(len(compressor.compress(text[k : k + chunk])) for k in range(0, len(text) or 1, chunk))
