"""The corpus operators applied to the tables of a data folder, with production parameters.

Each function takes (spark, data_dir); ``data_dir`` holds ``documents``,
``labels`` and ``embeddings`` as Parquet.  Tokenizer files come from the folder
in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visalytics.llm.byte_bpe import decode_ids, encode_texts
from visalytics.llm.fingerprints import learn_rarity, try_edits
from visalytics.llm.item_search import search_documents
from visalytics.llm.language import identify_languages, learn_languages
from visalytics.llm.licences import known_licences, scan_licences
from visalytics.llm.line_rules import apply_line_rules
from visalytics.llm.near_duplicates import near_duplicate_components
from visalytics.llm.packing import place_pieces, token_pieces
from visalytics.llm.personal_data import KINDS, find_personal_data
from visalytics.llm.phrases import collocations
from visalytics.llm.quality_score import learn_quality, score_quality
from visalytics.llm.repeated_lines import drop_repeated_lines
from visalytics.llm.vector_duplicates import near_duplicate_vectors
from visalytics.session import Tables
from visalytics.sources.storage import stored


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A fifth of the documents, by a hash of doc_id: models never learn from them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = Tables(spark, data_dir).documents
    languages = learn_languages(docs.where(~held_out()))
    found = identify_languages(docs, languages)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return near_duplicate_vectors(Tables(spark, data_dir).embeddings, 0.93)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents that are not held out."""
    tables = Tables(spark, data_dir)
    docs = tables.documents.select("doc_id", "text")
    model = learn_quality(docs.where(~held_out()), tables.labels)
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = apply_line_rules(Tables(spark, data_dir).documents.select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every tokenised document lies in the packed training sequences."""
    pieces = token_pieces(Tables(spark, data_dir).documents, tokenizer_file("byte_bpe_50k.json"), capacity=2048, end_id=0)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return place_pieces(stored(pieces, "pieces"), capacity=2048)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences and licence notices in every document."""
    return scan_licences(Tables(spark, data_dir).documents, known_licences(spark))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = decode_ids(encode_texts(Tables(spark, data_dir).documents, ranks), ranks)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(Tables(spark, data_dir).documents)

    def places(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["finish"])))

    rank = {kind: k for k, kind in enumerate(KINDS)}
    number = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
    ordered = F.array_sort(F.transform(F.concat("spans", "found"), lambda s: F.struct(number[s["kind"]].alias("k"), s["begin"].alias("begin"), s["finish"].alias("finish"), s["kind"].alias("kind"))))
    every = F.when(F.size("found") == 0, places(F.col("spans"))).otherwise(places(ordered))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == F.lit(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(places(F.col("spans")), 256).alias("base_sha256"), every.alias("spans"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, similarity of 0.85 or more."""
    return near_duplicate_components(Tables(spark, data_dir).documents, size=3, percent=85)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document when shared lines stay in one document only."""
    left = drop_repeated_lines(Tables(spark, data_dir).documents.select("doc_id", "text"), min_chars=20, min_docs=3)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how alike it is to that of an edited copy and of the next document."""
    docs = Tables(spark, data_dir).documents
    tried = try_edits(docs, learn_rarity(docs))
    return tried.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most, by rarity, with each benchmark item."""
    tables = Tables(spark, data_dir)
    return search_documents(tables.documents, tables.benchmark, top=10)


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations(Tables(spark, data_dir).documents, min_count=100, top=2000)
