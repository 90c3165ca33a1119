"""A corpus ready for training: clean, without repeats or personal data, packed into sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  It is written
as Parquet and read again before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visalytics.llm.line_rules import apply_line_rules
from visalytics.llm.near_duplicates import near_duplicate_components
from visalytics.llm.packing import place_pieces, token_pieces
from visalytics.llm.personal_data import mask_personal_data
from visalytics.llm.queries import tokenizer_file
from visalytics.llm.repeated_lines import drop_repeated_lines
from visalytics.session import Tables
from visalytics.sources.storage import stored


def with_size(docs: DataFrame) -> DataFrame:
    """Bring n_chars in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop failing lines, and the documents that the rules reject."""
    judged = apply_line_rules(docs).where("kept")
    return with_size(judged.withColumn("text", F.col("clean_text")).select(*docs.columns))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave lines that several documents share in one document only."""
    return with_size(drop_repeated_lines(docs).select(*docs.columns))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = near_duplicate_components(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    return with_size(mask_personal_data(docs))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences of 2048 tokens.

    Each piece comes with its token ids, its sequence_id and its offset there.
    """
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), capacity=2048, end_id=0)
    return place_pieces(stored(pieces.withColumn("ids_crc32", F.crc32("ids")), "pieces"), capacity=2048)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("MinHash near-dedup", near_dedup),
    ("PII", personal_data),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = Tables(spark, data_dir).documents
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
