"""Language identification by compression: the language whose text helps most to compress a text.

Each language gets a raw-content zstandard dictionary of sample text.  A text
is compressed with each of them, and the smallest result names the language.
Case, digits and punctuation are removed first, so that only the letters count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalytics.llm.compression import compressed_size, dictionary_compressor, labelled_excerpts
from visalytics.llm.texts import text_slices

UNDETERMINED = "und"
DICTIONARY_BYTES = 1 << 16

#: Greedy matching finds matches of four letters at moderate cost.
PARAMETERS = {"strategy": zstandard.STRATEGY_GREEDY, "min_match": 4, "search_log": 2, "window_log": 17, "hash_log": 15, "chain_log": 15, "write_content_size": 0}


def letters_only(texts: pa.Array) -> pa.Array:
    """Lower-case letters, with one space for each run of other characters."""
    return pc.utf8_lower(pc.replace_substring_regex(pc.fill_null(texts, ""), r"[^\p{L}]+", " "))


def learn_languages(labelled: DataFrame, texts_per_language: int = 200) -> dict[str, bytes]:
    """A dictionary for each language of ``labelled`` (doc_id, text, lang), the most frequent language first.

    Rows without text or language are left out.  The sample is bounded:
    ``texts_per_language`` texts, of which 2,000 characters each.
    """
    usable = labelled.where("text is not null and lang is not null").select("doc_id", F.col("lang").alias("label"))
    samples = labelled_excerpts(labelled, usable, texts_per_language, 2000)
    frequent = sorted(samples, key=lambda lang: (-samples[lang][0], lang))
    return {lang: "".join(letters_only(pa.array(samples[lang][1], pa.string())).to_pylist()).encode()[:DICTIONARY_BYTES] for lang in frequent}


def identify_languages(docs: DataFrame, languages: dict[str, bytes], min_margin: float = 0.02) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred, score, accepted.

    ``lang_pred`` is the language with the smallest compressed size; among equal
    sizes, the more frequent one in training.  ``score`` (0 to 1) is its share
    when each further byte makes a language less likely.  ``accepted`` is false
    when the runner-up needs less than ``min_margin`` more bytes: such narrow
    decisions should not be relied on.

    A text that is null or has no letter is ``und`` with score 0 and not
    accepted; so is every text when there are no languages.  Other columns of
    ``docs`` are ignored.
    """
    names = list(languages)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters = zstandard.ZstdCompressionParameters(**PARAMETERS)
        compressors = [dictionary_compressor(content, parameters) for content in languages.values()]
        for batch in text_slices(batches):
            found, scores, accepted = [], [], []
            for text in letters_only(batch.column("text")).to_pylist():
                if not names or not text.strip():
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    accepted.append(False)
                    continue
                raw = text.encode()
                sizes = np.array([compressed_size(c, raw) for c in compressors], float)
                best = int(sizes.argmin())
                others = np.delete(sizes, best)
                found.append(names[best])
                scores.append(float(1 / np.exp((sizes[best] - sizes) / 4).sum()))
                accepted.append(bool(not len(others) or others.min() - sizes[best] >= min_margin * sizes[best]))
            columns = [batch.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "accepted"])

    return docs.select("doc_id", "text").mapInArrow(classify, "doc_id long, lang_pred string, score double, accepted boolean")
