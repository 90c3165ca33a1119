"""Phrases, fingerprints and item search on small documents that the tests make up, against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from visalytics.llm import fingerprints, item_search, phrases
from visalytics.llm.queries import document_fingerprints
from visalytics.sources.storage import LARGE_ROWS, stored

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Invented texts with nulls, blanks, repeats, other scripts and clashing column names.
CHOICE = np.random.default_rng(5)
WORDS = ["red", "Blue", "green", "über", "日本", "a b", "x-y", "42", "the", "of", "\x7f"]
TEXTS = [None, "", " \t\n ", ".", "one", "new York City. New york city!", "New York city, NEW YORK CITY\nnew\tyork", *(" ".join(CHOICE.choice(WORDS, 60)) + CHOICE.choice([".", "", "\n"]) for _ in range(60)), "york " * 500]
LANGS = [None, "en", "de"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * 3, text, LANGS[k % 3], "r", -1, True) for k, text in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, rank string, key int, ahead boolean")
    return stored(frame.repartition(5), "search-docs")


def brute_phrases(rows, min_count: int, top: int) -> list:
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, held in counts.items():
        frequent = {p: a for p, a in held.items() if len(p) > 1 and a >= min_count}
        inner = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= held[p[i : i + k]]}
        found = []
        for p in frequent.keys() - inner:
            score, _, l, r = min((1000 * held[p] * sizes[lang] // (held[p[:k]] * held[p[k:]]), k, held[p[:k]], held[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -held[p], " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("min_count", "top", "group"), [(3, 50, 2_000_000), (2, 10_000, 40)])
def test_collocations(docs, monkeypatch, min_count, top, group):
    """The second case spreads the counts over many groups and prefix ranges."""
    monkeypatch.setattr(phrases, "GROUP", group)
    found = sorted(tuple(row) for row in phrases.collocations(docs, min_count, top).collect())
    assert found == brute_phrases([(LANGS[k % 3], text) for k, text in enumerate(TEXTS)], min_count, top)
    assert phrases.collocations(docs.where("false")).count() == 0


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "PART_BYTES", 10)
    text = "one two three four. five six, seven eight nine ten eleven"
    parts = list(phrases._parts([text, None, "short"]))
    assert parts == ["one two three four.", " five six, seven eight nine ten eleven", "", "short"]


def test_automaton_round_trip():
    paths = np.unique(CHOICE.integers(1, 4, (200, 5)).astype(np.uint64) * np.tri(5, dtype=np.uint64)[CHOICE.integers(1, 5, 200)], axis=0)
    weights = np.arange(1, len(paths) + 1)
    depths, labels, held = phrases.build_automaton(paths, weights)
    back, again = phrases.read_automaton(depths, labels, held)
    assert (back == paths).all() and (again == weights).all()
    assert len(depths) == len({tuple(p[:k]) for p in paths.tolist() for k in range(1, 6) if p[k - 1]})


def test_phrases_of_a_slice_are_listed_in_parts():
    """All phrases are found once, however few places are looked at together."""
    codes = np.sort(CHOICE.integers(1, 1 << 62, 12).astype(np.uint64))
    text = CHOICE.integers(-1, 12, 3000).astype(np.int32)
    pairs = phrases._pair_hashes(np.repeat(codes, 12), np.tile(codes, 12))[::2]
    slices = pa.table([pa.array([0]), pa.array([text.tobytes()]), pa.array([codes.view(np.int64)])], names=["slice", "text", "codes"])
    replies = pa.table([pa.array([0]), pa.array([pairs.tobytes()])], names=["slice", "pairs"])
    whole, parts = (phrases._slice_automata(slices, replies, places).to_pylist() for places in (10_000, 100))
    assert len(whole) == 1 and len(parts) > 5
    assert max(len(row["depths"]) for row in parts) < len(whole[0]["depths"]) / 4
    for k, expected in enumerate(phrases._read(whole[0])):
        assert (np.concatenate([phrases._read(row)[k] for row in parts]) == expected).all()


def test_large_rows_are_stored_in_small_groups(spark):
    """Tasks that write or read rows of megabytes hold a few of them, not a whole file."""
    rows = spark.range(0, 40, 1, 1).selectExpr("id", "cast(concat_ws('', transform(sequence(1, 40000), k -> sha2(cast(k * 41 + id as string), 256))) as binary) as held")
    path = stored(rows, "large-rows", **LARGE_ROWS).inputFiles()[0].removeprefix("file://")
    held = pq.ParquetFile(path).metadata
    assert held.num_rows == 40
    assert max(held.row_group(k).total_byte_size for k in range(held.num_row_groups)) < 24 << 20


def brute_search(texts: dict, items: dict, top: int) -> list:
    terms = {k: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER)) for k, t in texts.items()}
    n_docs, total = sum(map(bool, terms.values())), sum(map(len, terms.values()))
    df = Counter(t for found in terms.values() for t in set(found))
    out = []
    for item, text in items.items():
        scores = []
        for doc, found in terms.items():
            tf, m = Counter(found), 25 + 75 * len(found) * n_docs // total
            wanted = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1000000000 * tf[t] // (1000 * tf[t] + 8 * m)) for t in wanted), doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("cells", [2_000_000, 100])
def test_item_search(spark, docs, monkeypatch, cells):
    """The second case indexes the items in several blocks."""
    monkeypatch.setattr(item_search, "BLOCK_CHARS", cells)
    items = {1: "New York, new york", 2: "the red 42 日本", 3: None, 4: "", 5: "unheard", 6: "Über x the of", 7: "blue " * 30}
    frame = spark.createDataFrame([(k, text, 0) for k, text in items.items()], "item_id long, text string, doc_id int")
    found = sorted(tuple(row) for row in item_search.search_documents(docs, frame, 7).collect())
    assert found == brute_search({k * 3: text for k, text in enumerate(TEXTS)}, items, 7)
    assert item_search.search_documents(docs.where("false"), frame).count() == 0
    assert item_search.search_documents(docs, frame.where("false")).count() == 0


@pytest.mark.parametrize("most", [8192, 3])
def test_edits(docs, monkeypatch, most):
    """Every text meets its successor, also where one bucket ends and the next begins."""
    monkeypatch.setattr(fingerprints, "BUCKET_CHARS", 2000)
    monkeypatch.setattr(fingerprints, "BUCKETS", most)
    rarity = fingerprints.learn_rarity(docs)
    found = {row["doc_id"]: row for row in fingerprints.try_edits(docs, rarity).collect()}
    texts = [text or "" for text in TEXTS]
    assert sorted(found) == [3 * k for k in range(len(texts))]
    for k, text in enumerate(texts):
        following = texts[(k + 1) % len(texts)]
        row = found[3 * k]
        assert (row["text"], row["edited"]) == (text, text[: len(text) - len(text) // 2] + following[: len(text) // 2])
        assert 0 <= row["near_next"] <= 1 and (row["near_next"] == 1 or text != following)
        if len(text) > 200:
            assert row["near_edited"] > row["near_next"]
    assert np.mean([row["near_edited"] for row in found.values() if len(row["text"]) > 200]) > 0.3
    prints = {row["fingerprint"] for row in found.values()}
    assert len(prints) == len(set(texts))
    assert fingerprints.try_edits(docs.where("false"), rarity).count() == 0
    again = fingerprints.fingerprint_texts(docs, rarity)
    assert {row["doc_id"]: row["fingerprint"] for row in again.collect()} == {k: row["fingerprint"] for k, row in found.items()}
    assert again.columns == [*docs.columns, "fingerprint"]


def test_window_entropy():
    data = CHOICE.integers(97, 105, 700).astype(np.uint8)
    spread = [sum(int(fingerprints._SPREAD[n]) for n in Counter(data[k : k + fingerprints.WIDTH].tolist()).values()) for k in range(len(data) - fingerprints.WIDTH + 1)]
    assert (fingerprints._window_classes(data) == fingerprints._entropy_class(np.array(spread))).all()


def test_features_do_not_depend_on_place(monkeypatch):
    """A text has the same features alone, among others, and where segments end inside it."""
    rarity = np.arange(fingerprints.CLASSES)[::-1].copy()
    text = "".join(CHOICE.choice(list("abcdefgh ijkl"), 5000))
    alone = str(fingerprints.digests_of(pa.array([text]), rarity)[0])
    monkeypatch.setattr(fingerprints, "SEGMENT", 700)
    assert str(fingerprints.digests_of(pa.array(["before", text, None, text]), rarity)[3]) == alone


def test_sample_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = document_fingerprints(spark, folder).collect()
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit(""))).collect())
    order = sorted(texts)
    after = dict(zip(order, [*order[1:], order[0]]))
    assert {row["doc_id"]: (row["n_chars"], row["edited_sha256"]) for row in rows} == {
        k: (len(t), hashlib.sha256((t[: len(t) - len(t) // 2] + texts[after[k]][: len(t) // 2]).encode()).hexdigest()) for k, t in texts.items()
    }
    assert sum(row["near_edited"] > row["near_next"] for row in rows) > 0.95 * len(rows)
