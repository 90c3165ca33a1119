"""Near-duplicate vectors and connected components against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from visalytics.llm.vector_duplicates import _substrings, head_length, learn_codes, near_duplicate_vectors
from visalytics.sources.storage import stored


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 32))
    vectors = [centres[k % 40] + rng.normal(size=32) * 0.12 for k in range(400)]
    rows = [(k, [float(x) for x in v], k % 2) for k, v in enumerate(vectors)]
    # Odd rows: copies, another scale, no label, null, empty, zero, non-finite, null component, another length.
    rows += [(400, rows[0][1], 0), (401, [2 * x for x in rows[0][1]], 0), (402, rows[0][1], None), (403, None, 0), (404, [], 0)]
    rows += [(405, [0.0] * 32, 0), (406, [float("nan")] * 32, 0), (407, [float("inf")] * 32, 0), (408, [None] * 32, 0), (409, [1.0, 2.0], 0), (410, [1.0, 2.0], 0)]
    frame = stored(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), "vectors")
    found = {row["vec_id"]: (row["n_links"], row["component_id"]) for row in near_duplicate_vectors(frame).collect()}

    usable = {k: np.array(v) / np.linalg.norm(v) for k, v, label in rows if label is not None and (k < 402 or k > 408)}
    labels = {k: label for k, _, label in rows}
    near = lambda a, b: a != b and labels[a] == labels[b] and len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] >= 0.93
    links = {a: [b for b in usable if near(a, b)] for a in usable}
    total = sum(map(len, links.values()))
    assert 0.97 * total <= sum(n for n, _ in found.values()) <= total
    assert all(n <= len(links.get(k, [])) for k, (n, _) in found.items())
    assert found[409] == (1, 409) and found[410] == (1, 409)
    assert all(found[k] == (0, k) for k in range(402, 409))
    assert found[400][1] == found[0][1] == found[401][1]


def with_common_mean(rng, n: int, cosine: float) -> np.ndarray:
    """Unit vectors of 64 dimensions, two of which have that cosine on average."""
    own = rng.normal(size=(n, 64))
    own *= np.sqrt(1 - cosine) / np.linalg.norm(own, axis=1, keepdims=True)
    own[:, 0] += np.sqrt(cosine)
    return own / np.linalg.norm(own, axis=1, keepdims=True)


def pairs_at(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    away = rng.normal(size=vectors.shape)
    away -= (away * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * away / np.linalg.norm(away, axis=1, keepdims=True)


def test_vectors_with_a_strong_common_mean(spark):
    rng = np.random.default_rng(5)
    vectors = with_common_mean(rng, 1500, 0.7)
    rows = [(k, v.tolist(), 0) for k, v in enumerate(np.vstack([vectors, pairs_at(rng, vectors, 0.94)]))]
    frame = stored(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), "vectors")
    found = {row["vec_id"]: row["component_id"] for row in near_duplicate_vectors(frame).collect()}
    assert sum(found[k] == found[k + 1500] for k in range(1500)) >= 0.97 * 1500


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.8])
def test_codes_of_partners_meet(cosine):
    """Tables for 100,000 vectors, on pairs that the codes were not measured on."""
    rng = np.random.default_rng(6)
    rotations, bits, tables, most_apart = learn_codes(with_common_mean(rng, 3000, cosine), 100_000, 0.93)
    vectors = with_common_mean(rng, 2000, cosine)
    one, other = (_substrings(v, rotations, bits, max(tables, head_length(bits))) for v in (vectors, pairs_at(rng, vectors, 0.93)))
    apart = np.bitwise_count(one ^ other)[:, : head_length(bits)].sum(axis=1)
    assert bits > 5 and ((one == other)[:, :tables].any(axis=1) & (apart <= most_apart)).mean() >= 0.96


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
