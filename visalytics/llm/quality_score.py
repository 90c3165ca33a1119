"""Text quality by compression: does good or bad sample text help more to compress a text?

Two raw-content zstandard dictionaries hold labelled good and bad text.  The
difference of the two compressed sizes, relative to the size of the text, becomes
a probability through a logistic curve fitted on other labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalytics.llm.compression import compressed_size, dictionary_compressor, labelled_excerpts
from visalytics.llm.texts import text_slices

DICTIONARY_BYTES = 1 << 18
#: A dictionary takes a short excerpt from the start and one from the middle of many different texts.
EXCERPT_CHARS = 200
#: Share of the sampled texts that the dictionaries may take; the others serve the calibration.
IN_DICTIONARIES = 0.7


class QualityModel(NamedTuple):
    """Good and bad dictionary, and the calibration: log-odds at no difference, and their rise with it."""

    good: bytes
    bad: bytes
    level: float
    slope: float


def _differences(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """How much less each text takes with the good dictionary than with the bad one, as a share of its size."""
    parameters = zstandard.ZstdCompressionParameters.from_level(9, write_content_size=0, window_log=19)
    compressors = [dictionary_compressor(content, parameters) for content in (good, bad)]
    rows = []
    for text in texts:
        raw = (text or "").encode()
        a, b = (compressed_size(c, raw, 1024) for c in compressors)
        rows.append((b - a) / (len(raw) + 20))
    return np.array(rows, float)


def _calibrate(differences: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Logistic regression on the difference alone, by Newton steps with a small ridge."""
    spread = float(differences.std()) + 1e-9
    x = np.column_stack([np.ones(len(differences)), differences / spread])

    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, x @ w).sum() - good @ (x @ w) + 0.05 * w @ w)

    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (good - p) - 0.1 * weights)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0]), float(weights[1]) / spread


def learn_quality(docs: DataFrame, labels: DataFrame, texts_per_label: int = 2000) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and their ``labels`` (doc_id, quality: 1 good, 0 bad).

    The sample is bounded: ``texts_per_label`` texts of each label, of which the
    dictionaries take excerpts.  The calibration fits other texts than those in
    the dictionaries.  Rows without text or label are left out.  Without usable
    rows, every score is 0.5; with one label only, scores lean to that label.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    usable = docs.where("text is not null").select("doc_id").join(known, "doc_id")
    sample = labelled_excerpts(docs, usable, texts_per_label, 1 << 16)
    contents, rest = {}, []
    for label in (1, 0):
        texts, size, excerpts = sample.get(label, (0, []))[1], 0, []
        for text in texts[: int(len(texts) * IN_DICTIONARIES)]:
            if size >= DICTIONARY_BYTES:
                break
            excerpts.append(text if len(text) <= 2 * EXCERPT_CHARS else text[:EXCERPT_CHARS] + "\n" + text[len(text) // 2 :][:EXCERPT_CHARS])
            size += len(excerpts[-1].encode())
        contents[label] = "\n".join(excerpts).encode()[:DICTIONARY_BYTES]
        rest.append(texts[len(excerpts) :])
    differences = _differences([*rest[0], *rest[1]], contents[1], contents[0])
    if not len(differences):
        return QualityModel(contents[1], contents[0], 0.0, 0.0)
    level, slope = _calibrate(differences, np.repeat([1.0, 0.0], [len(rest[0]), len(rest[1])]))
    if rest[0] and rest[1]:
        # Each label counts by its share of all labelled rows, not of the sample.
        level += float(np.log(sample[1][0] / sample[0][0]) - np.log(len(rest[0]) / len(rest[1])))
    return QualityModel(contents[1], contents[0], level, slope)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The probability that each whole text is good: doc_id, score (0 to 1).

    A null text is scored like an empty one.  Other columns of ``docs`` are
    ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            x = _differences(batch.column("text").to_pylist(), model.good, model.bad)
            p = 1 / (1 + np.exp(-np.clip(model.level + model.slope * x, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p, pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
