"""Corpus operators on small documents that the tests make up, against brute-force versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import zlib
from collections import defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from visalytics.llm import byte_bpe, language, licences, line_rules, near_duplicates, packing, personal_data, quality_score, repeated_lines
from visalytics.llm import queries
from visalytics.sources.storage import stored

SPACES = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PROSE = " ".join(f"word{k} follows sentence number {k * 7}." for k in range(40))

# Invented texts: nulls, blanks, repeats, ties, near copies, made-up personal data and a very long text.
TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "One",
    "two words",
    PROSE,
    PROSE,
    PROSE.replace("word20 ", "other "),
    PROSE.replace("word3 ", "x ").replace("word30 ", "y "),
    "A line that several documents share.\nfirst\nA line that several documents share.",
    "  a LINE that several documents share.\t\nsecond",
    "A line that several documents share.\nÜber naïve 日本語 \U0001f469‍\U0001f467",
    "same same same same same same same same same same same same same same same same same same same same same same",
    "Write to ann@example.org or 10.0.0.255, call +1 (555) 010-9999, pay 4111 1111 1111 1111. Not 1.2.3.256.",
    "a@b.com.x_y@z.w 1.2.3.4.5.6.7.8 <|endoftext|>",
    "long " * 60000 + "\nend",
    "Copyright (c) 2020 Someone\n\nReleased under the MIT Licence",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "en", f"s{k}", -1, True) for k, text in enumerate(TEXTS)]
    # Extra columns, some with the names of results.
    return stored(spark.createDataFrame(rows, "doc_id long, text string, lang string, n_lines string, n_words int, kept boolean"), "docs")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def rows_of(frame) -> dict:
    return {row["doc_id"]: row for row in frame.collect()}


def shingles(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def components(texts: dict, size: int, percent: int) -> dict:
    sets = {k: shingles(text, size) for k, text in texts.items()}
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates(docs, empty, size, percent):
    found = rows_of(near_duplicates.near_duplicate_components(docs, size, percent))
    assert {k: row["component_id"] for k, row in found.items()} == components(dict(enumerate(TEXTS)), size, percent)
    assert {k: row["n_shingles"] for k, row in found.items()} == {k: len(shingles(t, size)) for k, t in enumerate(TEXTS)}
    assert near_duplicates.near_duplicate_components(empty).count() == 0


def test_near_copies_linked_only_through_others(spark):
    """A chain in which each text is near the next, but the ends are far apart."""
    words = [f"w{k}" for k in range(300)]
    texts = {k: " ".join(words[k * 8 : k * 8 + 150]) for k in range(12)}
    frame = stored(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "chain")
    found = rows_of(near_duplicates.near_duplicate_components(frame, 3, 85))
    assert {k: row["component_id"] for k, row in found.items()} == components(texts, 3, 85) == dict.fromkeys(texts, 0)


def test_shared_lines(docs, empty):
    key = lambda line: line.strip(SPACES).translate(LOWER)
    holders = defaultdict(set)
    for k, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            holders[key(line)].add(k)
    gone = lambda k, line: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and max(holders[key(line)]) != k
    found = rows_of(repeated_lines.drop_repeated_lines(docs))
    for k, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        left = [line for line in lines if not gone(k, line)]
        assert (found[k]["text"], found[k]["n_lines"], found[k]["n_dropped"]) == ("\n".join(left), len(lines), len(lines) - len(left))
        assert found[k]["lang"] == "en"
    assert found[10]["n_dropped"] == 2
    assert repeated_lines.drop_repeated_lines(empty).count() == 0


def test_repeated_rows_count_as_one_document(spark):
    line = "A line that only two documents share."
    frame = stored(spark.createDataFrame([(1, line), (1, line), (2, line)], "doc_id long, text string"), "repeated")
    assert [row["n_dropped"] for row in repeated_lines.drop_repeated_lines(frame).collect()] == [0, 0, 0]


def test_a_very_common_line_is_dealt_to_many_groups(spark):
    """A third of all lines is one line; the others are spread over ten shards."""
    lines = spark.range(6000).selectExpr("id as doc_id", "array(0, 1, 2) as number", "array(7L, id, id * 31) as high", "array(7L, id, id) as low")
    probes, salts = repeated_lines.deal_lines(lines, 10, 500)
    sizes = [row["count"] for row in probes.groupBy("shard", "salt").count().collect()]
    assert sum(sizes) == 18000 and max(sizes) < 2 * 500
    assert salts.agg(F.min("salts")).first()[0] < 4 < salts.agg(F.max("salts")).first()[0]


def test_packing(docs, empty):
    path = queries.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = stored(packing.token_pieces(docs, path, 512), "pieces")
    placed = packing.place_pieces(pieces, 512).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for row in sorted(placed, key=lambda row: (row["doc_id"], row["piece"])):
        values = list(memoryview(bytes(row["ids"])).cast("I"))
        assert len(values) == row["length"] and row["start"] == len(ids[row["doc_id"]]) and (row["piece"] == 0 or row["length"] == 512)
        ids[row["doc_id"]] += values
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert ids == {k: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for k, text in enumerate(TEXTS)}
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 512
    total = sum(map(len, ids.values()))
    assert len(sequences) <= -(-total // 512) + 1
    whole = packing.packed_sequences(packing.place_pieces(pieces, 512))
    assert whole.agg(F.sum(F.length("ids"))).first()[0] == 4 * total
    assert packing.place_pieces(packing.token_pieces(empty, path)).count() == 0


def test_pipeline_yields_token_ids(spark, docs):
    """The sequences can be built from the last stage's result, and hold every text."""
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    placed = stored(corpus_pipeline.packing(spark, docs, ""), "placed")
    sequences = {row["sequence_id"]: bytes(row["ids"]) for row in packing.packed_sequences(placed).collect()}
    found = defaultdict(list)
    for row in sorted(placed.drop("ids").collect(), key=lambda row: (row["doc_id"], row["piece"])):
        found[row["doc_id"]] += memoryview(sequences[row["sequence_id"]]).cast("I")[row["offset"] : row["offset"] + row["length"]]
    assert found == {k: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for k, text in enumerate(TEXTS)}


def test_byte_bpe(docs):
    path = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("test", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    for k, row in rows_of(byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path)).items():
        assert row["ids"] == plain.encode_ordinary(TEXTS[k] or "")
        assert bytes(row["decoded"]).decode() == (TEXTS[k] or "")


def test_line_rule_counts(docs, empty):
    found = rows_of(line_rules.apply_line_rules(docs))
    for k, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = defaultdict(list)
        for at in range(len(words) - 7):
            windows[tuple(words[at : at + 8])].append(at)
        covered = {at + i for places in windows.values() if len(places) > 1 for at in places for i in range(8)}
        lines = [line for line in (text or "").split("\n") if line.strip(SPACES)]
        row = found[k]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert found[6]["kept"] and found[6]["clean_text"] == PROSE
    assert line_rules.apply_line_rules(empty).count() == 0


def test_lines_that_fail(spark):
    good = "This sentence has enough ordinary words to count as prose here."
    bad = ["Home | News | About | Contact", "BUY NOW AND SAVE!!", "Menu", "We use tools. Read our Privacy Policy today, dear reader.", "go go go go go go go go go go."]
    text = "\n".join([good, *bad, good.replace("This", "That"), good.replace("This", "Another")])
    row = line_rules.apply_line_rules(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["clean_text"].split("\n") == [good, good.replace("This", "That"), good.replace("This", "Another")]


def test_personal_data(docs, empty):
    found = rows_of(personal_data.find_personal_data(docs))
    spans = {k: [(s["kind"], s["value"]) for s in row["spans"]] for k, row in found.items() if row["spans"]}
    assert spans == {
        14: [("email", "ann@example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")],
        15: [("email", "a@b.com.x"), ("email", "_y@z.w"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")],
    }
    for k, row in found.items():
        assert all((TEXTS[k] or "")[s["begin"] : s["finish"]] == s["value"] for s in row["spans"])
    masked = rows_of(personal_data.mask_personal_data(docs))
    assert masked[14]["text"] == "Write to <email> or <ip>, call <phone>, pay <card>. Not 1.2.3.256."
    assert masked[0]["text"] is None and masked[6]["text"] == PROSE
    assert personal_data.mask_personal_data(empty).count() == 0


def test_sure_contexts_reveal_identifiers(spark):
    """Addresses made up for the test: "mailbox" always introduces one, "the" does not."""
    texts = [f"mailbox u{k}{k}5{k}12@example.org the {k}8{k}712{k}" for k in range(10, 19)]
    frame = spark.createDataFrame(list(enumerate([*texts, "mailbox AB-1234567, the 1234567"])), "doc_id long, text string")
    found = rows_of(personal_data.find_personal_data(frame))
    assert [(s["kind"], s["value"]) for s in found[9]["found"]] == [("email", "AB-1234567")]
    assert not any(found[k]["found"] for k in range(9))


def test_sure_contexts_reveal_grouped_numbers(spark):
    """Numbers made up for the test: "Phone" always introduces one."""
    national = ["(555) 123-4567", "020 7946 0958", "(020) 7946 0958", "555.123.4567", "01 23 45 67 89", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "12345678"]
    seeds = [f"Phone: +1 555 010 {k}" for k in range(1000, 1060)]
    frame = spark.createDataFrame(list(enumerate([*(f"Phone: {n}, or write. Room 12 345 b" for n in national), *seeds])), "doc_id long, text string")
    found = rows_of(personal_data.find_personal_data(frame))
    assert [[s["value"] for s in found[k]["found"]] for k in range(len(national))] == [[n] for n in national]
    masked = rows_of(personal_data.mask_personal_data(frame))
    assert {masked[k]["text"] for k in range(len(national))} == {"Phone: <phone>, or write. Room 12 345 b"}


def test_licences(docs, spark):
    known = licences.known_licences(spark)
    found = {(row["doc_id"], row["licence"], row["scope"]) for row in licences.scan_licences(docs, known).collect()}
    assert found == {(17, "MIT", "document")}
    mit = known.where("licence = 'MIT' and text like 'Permission%'").first()["text"]
    changed = "Copyright 1999 A. Body\n" + mit.upper().replace("\n", "  ").replace("SUBLICENSE", "sub-licence")
    texts = spark.createDataFrame([(1, changed), (2, mit + " and more"), (3, None)], "doc_id long, text string")
    assert [(row["doc_id"], row["licence"]) for row in licences.scan_licences(texts, known).collect()] == [(1, "MIT")]


def test_whole_licence_files(spark):
    """Licence files as projects have them: with title, copyright line and, for some, without the closing advice."""
    text = {row["licence"]: row["text"] for row in licences.known_licences(spark).orderBy(F.length("text")).collect()}
    owner = "Copyright (c) 2021 Some Body\n"
    files = [
        ("MIT", "MIT License\n\n" + owner + "\n" + text["MIT"]),
        ("MIT", "The MIT License (MIT)\n\n" + owner + "\n" + text["MIT"]),
        ("ISC", "ISC License\n\n" + owner + "\n" + text["ISC"]),
        ("BSD-2-Clause", "BSD 2-Clause License\n\n" + owner + "All rights reserved.\n\n" + text["BSD-2-Clause"]),
        ("BSD-3-Clause", "BSD 3-Clause License\n\n" + owner + "All rights reserved.\n\n" + text["BSD-3-Clause"].replace("the copyright holder nor", "Some Body nor")),
        ("Apache-2.0", text["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2021 Some Body")),
        ("Apache-2.0", text["Apache-2.0"].partition("APPENDIX")[0]),
        ("GPL-3.0-only", text["GPL-3.0-only"].partition("How to Apply")[0]),
        *((name, text[name]) for name in ("GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0", "Unlicense")),
    ]
    frame = spark.createDataFrame([(k, file) for k, (_, file) in enumerate(files)], "doc_id long, text string")
    found = licences.scan_licences(frame, licences.known_licences(spark)).where("scope = 'document'").collect()
    assert sorted((row["doc_id"], row["licence"]) for row in found) == [(k, name) for k, (name, _) in enumerate(files)]


def test_learned_models(spark, data_root):
    """Held-out accuracy on the sample tables; defined results without text, labels or rows."""
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    languages = queries.document_languages(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert languages.where("lang = lang_pred").count() >= 0.97 * languages.count()
    scored = queries.document_quality(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert scored.where("predicted = quality").count() >= 0.95 * scored.count()

    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !"), (4, "x")], "doc_id long, text string")
    found = rows_of(language.identify_languages(odd, {"aa": b"some words of text", "bb": b"other words there"}))
    assert [found[k]["lang_pred"] for k in (1, 2, 3)] == ["und"] * 3 and found[4]["lang_pred"] == "aa"
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string, quality int")
    assert language.learn_languages(nothing) == {}
    assert {row["score"] for row in quality_score.score_quality(odd, quality_score.learn_quality(nothing, nothing)).collect()} == {0.5}


def brute_spans(text: str) -> list:
    """Fixed patterns as plain regular expressions."""
    luhn = lambda n: sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(n))) % 10 == 0
    only = lambda value: re.sub("[^0-9]", "", value)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) < 256 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(only(v)) <= 19 and luhn(only(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(only(v)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, text) if valid(m.group())]


def test_personal_data_equals_plain_patterns(spark):
    """Made-up scraps of identifiers in random order, with enough of them to be handled in groups."""
    scraps = ["a@b.c", "é", "@x.y.z", "10.2.3.4", ".255", " 256.1.1.1", "4111 1111 1111 1111", "5500-0000-0000-0004", "+1 (555) 010-9999", " ", "7", "id ", "\n", "日本 "]
    draw = random.Random(3)
    texts = ["".join(draw.choices(scraps, k=size)) for size in (1, 5, 20, 20, 50, 50, 100, 400, 3000)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for k, row in rows_of(personal_data.find_personal_data(frame)).items():
        assert [(s["kind"], s["begin"], s["finish"]) for s in row["spans"]] == brute_spans(texts[k])


def test_masking_never_depends_on_ids(spark):
    """Texts without an id, texts that share one, and columns with the names of helpers."""
    rows = [(None, "mail a@b.org", 1, 2), (None, "and 10.0.0.1 too", 1, 2), (7, "x@y.org", 1, 2), (7, "nothing", 1, 2), (7, "x@y.org", 1, 2), (8, None, 1, 2)]
    masked = personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string, marks int, of_doc int"))
    assert sorted(map(str, (row["text"] for row in masked.collect()))) == ["<email>", "<email>", "None", "and <ip> too", "mail <email>", "nothing"]
    assert masked.columns == ["doc_id", "text", "marks", "of_doc"]


def test_long_white_space(spark):
    path = queries.tokenizer_file("byte_bpe_50k.json")
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 30_000]
    pieces = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    found = {row["doc_id"]: row["n"] for row in pieces.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    assert found == {k: len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids) + 1 for k, text in enumerate(texts)}


def test_copyright_lines_without_a_year(spark):
    known = licences.known_licences(spark)
    mit = known.where("licence = 'MIT' and text like 'Permission%'").first()["text"]
    owners = ["Copyright (c) Some Company, Inc. and its affiliates.", "Copyright Some Company", "© Some Company", "Copyright: (c) Some Body <body@example.org>"]
    frame = spark.createDataFrame([(k, f"MIT License\n\n{owner}\n\n{mit}") for k, owner in enumerate(owners)], "doc_id long, text string")
    assert {(row["doc_id"], row["licence"], row["scope"]) for row in licences.scan_licences(frame, known).collect()} == {(k, "MIT", "document") for k in range(len(owners))}


def test_digests_of_queries(spark, docs, tmp_path):
    """The hashed columns, from the definition of each."""
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    for row in queries.packed_documents(spark, str(tmp_path)).collect():
        ids = [*tokenizer.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids, 0][row["start"] : row["start"] + row["length"]]
        assert row["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
    path = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("test", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    for k, row in rows_of(queries.document_tokens(spark, str(tmp_path))).items():
        ids = plain.encode_ordinary(TEXTS[k] or "")
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (len(ids), sha(",".join(map(str, ids))), sha(TEXTS[k] or ""))
    for k, row in rows_of(queries.document_personal_data(spark, str(tmp_path))).items():
        spans = ",".join(f"{kind}:{begin}:{end}" for kind, begin, end in brute_spans(TEXTS[k] or ""))
        assert (row["base_sha256"], row["spans"]) == (sha(spans), spans)
        assert row["n_ip"] == spans.count("ip:") and row["n_email"] == spans.count("email:")
    left = rows_of(repeated_lines.drop_repeated_lines(docs))
    assert {k: row["kept_sha256"] for k, row in rows_of(queries.documents_without_repeated_lines(spark, str(tmp_path))).items()} == {k: sha(row["text"]) for k, row in left.items()}
    for k, row in rows_of(queries.document_rules(spark, str(tmp_path))).items():
        assert row["n_symbols"] == sum((TEXTS[k] or "").count(c) for c in "#*$%&|<>")


def test_whole_pipeline(spark, docs, tmp_path):
    """Documents with columns that helpers are named after run through all stages; each sequence is filled without gaps."""
    extra = {name: F.lit(1) for name in ("words", "counted", "marks", "of_doc", "numbers")}
    docs.withColumns(extra).withColumn("n_chars", F.length("text").cast("long")).write.parquet(f"{tmp_path}/documents.parquet")
    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row["doc_id"] for row in placed} == {6}
    held = sorted((row["sequence_id"], row["offset"], row["length"]) for row in placed)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(held, held[1:])) and held[0][1] == 0
    ids = b"".join(bytes(row["ids"]) for row in sorted(placed, key=lambda row: row["start"]))
    assert Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json")).decode(list(memoryview(ids).cast("I"))[:-1]) == PROSE


def test_tokenizer_folder_is_a_setting():
    assert queries.tokenizer_file("x") == os.path.join(os.environ["TOKENIZER_DIR"], "x")
