"""Each operator against a plain version over rows that hold every odd case."""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from logtally.llm import (bpe, components, exact, language, licenses, mixing, passages, quality, scoring, simhash,
                          token_files)
from logtally.llm.jobs import id_remainder, tokenizer_file
from logtally.session import new_work_folder
from tests.llm.helpers import SCHEMA, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows(odd_docs):
    return [(r.doc_id, r.text or "") for r in odd_docs.collect()]


def test_quality_measures(odd_docs, rows):
    expected = []
    for doc_id, text in rows:
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        number = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if number[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), len(repeated),
                         len(words) < 50 or 100 * len(repeated) > 50 * len(words)))
    found = quality.judge(odd_docs).collect()
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)[:7]) for r in found)
    assert not any(r.kept and r.base_failed for r in found)
    assert all(r.kept for r in found if r.doc_id in (1, 2, 3, 10))


def test_perplexity_bands_reject_noise(spark):
    noise = " ".join(digest(str(i)) for i in range(120))
    docs = spark.createDataFrame([(i, prose(i, 100), "en", "a", 1) for i in range(60)] + [(99, noise, "en", "a", 1)], SCHEMA)
    assert [r.doc_id for r in quality.judge(docs).where("NOT kept").collect()] == [99]


def test_bands_tell_junk_from_clean_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    judged = quality.judge(spark.read.parquet(os.path.join(folder, "documents.parquet"))).where("NOT base_failed")
    share = {r.quality: r.share for r in judged.join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.95 and share[0] < 0.7


def test_every_language_has_its_own_model(spark):
    # Made-up languages: the same invented prose, each with its letters moved on by another distance.
    rows = [(100 * k + i, "".join(chr(0x400 + 32 * k + ord(c) % 32) if c.isalpha() else c for c in prose(i, 60)),
             f"l{k:02}", "a", 1) for k in range(40) for i in range(5 if k < 39 else 4)]
    found = quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    bits = defaultdict(dict)
    for r in found:
        bits[r.doc_id % 100][r.doc_id // 100] = r.bits_per_character
    alone = {r.doc_id % 100: r.bits_per_character for r in quality.judge(
        spark.createDataFrame([row for row in rows if row[2] == "l39"], SCHEMA)).collect()}
    assert all(math.isclose(bits[i][39], value, rel_tol=1e-6) for i, value in alone.items())


def test_kneser_ney_probabilities_sum_to_one():
    rng, bits = np.random.default_rng(3), quality.BITS
    signs = np.array([97, 98, 0x4E2D, 0x6587, 0x1F600, 0xE9])
    grams = np.unique(rng.choice(signs, (80, 3)) @ np.array([1 << 2 * bits, 1 << bits, 1]))
    model = quality.KneserNey(grams, np.arange(len(grams)) % 6 + 1)
    for before in [*(grams >> bits), 5 << bits | 97, 5 << bits | 6]:
        own = np.unique(grams & quality.LAST)
        assert math.isclose(np.exp2(model.score(before << bits | own)).sum(), 1, abs_tol=1e-3)


def test_characters_of_every_width():
    words = ["", "aé漢😀", "\x7f\x80߿ࠀ￿\U00010000\U0010ffff", "x"]
    points, first = quality.characters(next(quality.texts.slices(pa.array(words))))
    assert points.tolist() == [ord(c) for word in words for c in word]
    assert np.diff(first).tolist() == [len(word) for word in words]


def test_chinese_junk_is_told_from_clean_texts(spark):
    # Made-up sentences of common two-character words; the junk has the same characters in random order.
    rng = np.random.default_rng(5)
    words = ["我们", "今天", "学习", "中文", "老师", "学生", "喜欢", "看书", "北京", "天气", "很好", "朋友", "一起", "吃饭"]
    clean = [" ".join("".join(rng.choice(words, 4)) for _ in range(60)) for _ in range(60)]
    junk = ["".join(rng.permutation(list(text))) for text in clean[:3]]
    junk = [" ".join(text.replace(" ", "")[i:i + 8] for i in range(0, 480, 8)) for text in junk]
    docs = spark.createDataFrame([(i, text, "zh", "a", 1) for i, text in enumerate(clean + junk)], SCHEMA)
    assert sorted(r.doc_id for r in quality.judge(docs).where("NOT kept").collect()) == [60, 61, 62]


def test_licenses_ignore_case_spelling_and_copyright_lines(spark, odd_docs):
    mit = next(text for name, text in licenses.KNOWN_LICENSES if name == "MIT" and len(text) > 500)
    docs = spark.createDataFrame([(1, "Copyright (c) 2020 A. Writer\n" + mit.upper().replace("LICENSE", "licence")),
                                  (2, mit + " and more"), (3, "Some text.\nall RIGHTS reserved")], "doc_id long, text string")
    found = {r.doc_id: (r.license, r.notices) for r in licenses.scan(docs).collect()}
    assert found[1][0] == "MIT" and found[2][0] is None and found[3] == (None, ["proprietary"])
    found = {r.doc_id: r.license for r in licenses.scan(odd_docs).collect()}
    assert found == {r.doc_id: "MIT" if r.doc_id == 13 else None for r in odd_docs.collect()}


def test_full_texts_of_common_licenses_are_known(spark):
    files = sorted(licenses.TEXTS.glob("*.txt"))
    rows = [(file.stem, file.read_text(encoding="utf-8")) for file in files]
    mit = next(text for name, text in licenses.KNOWN_LICENSES if name == "MIT" and "\n" in text).split("\n", 1)[1]
    bsd = dict(rows)["BSD-3-Clause"].split("\n\n", 1)[1]
    rows += [("MIT", f"The MIT License (MIT)\n\n{holder}\n\n{mit.replace(' COPYRIGHT', chr(10) + 'COPYRIGHT')}")
             for holder in ("Copyright (c) The Authors", "Copyright The Authors", "Copyright 2020 The Authors")]
    rows += [("BSD-3-Clause", "Copyright (c) The Authors\nAll rights reserved.\n\n" + bsd),
             ("Apache-2.0", dict(rows)["Apache-2.0"].split("END OF TERMS")[0])]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.license for r in licenses.scan(docs).collect()}
    assert [found[i] for i in range(len(rows))] == [name for name, _ in rows]
    assert {"Apache-2.0", "BSD-2-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "Unlicense"} <= set(found.values())


@pytest.mark.parametrize("counters", [1, 3, 10_000])
def test_exact_copies(odd_docs, rows, counters):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text].append(doc_id)
    found = exact.copy_groups(odd_docs, counters).collect()
    assert len(found) == len(rows)
    by_text = defaultdict(list)
    for r in found:
        by_text[r.text_sha256].append(r)
    for text, ids in groups.items():
        own = by_text[digest(text)]
        last = max((i for i in ids if i is not None), default=None)
        assert {(r.keep_id, r.group_size) for r in own} == {(last, len(ids))}
        assert [r.doc_id for r in own if r.kept] == [last]
    assert exact.keep_one(odd_docs, counters).count() == len(groups)


@pytest.mark.parametrize("window", [5, 13, 30])
def test_repeated_passages(odd_docs, rows, window):
    first: dict = {}
    split = [(-1 if i is None else i, WORD.findall(text)) for i, text in rows]
    for key, words in sorted(split):
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k:k + window]), key)
    expected = []
    for key, words in split:
        gone = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k:k + window])] < key
                for j in range(window)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected.append((None if key < 0 else key, len(words), len(gone), digest(kept)))
    found = passages.remove_repeated(odd_docs, window).collect()
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in found)


def test_tokens_agree_with_the_library(spark, odd_docs, rows):
    library = Tokenizer.from_file(tokenizer_file())
    expected, stored, start = [], [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        ids = library.encode(text, add_special_tokens=False).ids
        expected.append((doc_id, len(ids), digest(",".join(map(str, ids))),
                         digest(library.decode(ids, skip_special_tokens=False))))
        stored.append((doc_id, start, ids + [2]))
        start += len(ids) + 1
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in bpe.round_trip(odd_docs, tokenizer_file()).collect())
    path = new_work_folder(spark, "tokens")
    token_files.write_tokens(odd_docs, tokenizer_file(), path)
    assert sorted(map(repr, stored)) == sorted(repr(tuple(r)) for r in token_files.read_tokens(spark, path).collect())
    sums = [(i, at, len(ids), crc32(np.array(ids, "<u4").tobytes())) for i, at, ids in stored]
    assert sorted(map(repr, sums)) == sorted(repr(tuple(r)) for r in token_files.read_checksums(spark, path).collect())


def test_packed_ids_of_every_size():
    ids = np.concatenate([np.arange(70_000), np.zeros(5, int), [1, 1, 1]]).astype(np.uint32)
    assert (token_files.unpack(*token_files.pack(ids), len(ids)) == ids).all()


def test_schedule_stays_within_a_block():
    shares = mixing.integer_shares([5, 3, 1, 0.2, 0.01], 97)
    slots = mixing.schedule(shares)
    assert sorted(s for own in slots for s in own) == list(range(97))
    for share, own in zip(shares, slots):
        for t in range(98):
            assert abs(sum(s < t for s in own) - t * share / 97) < 1


def test_schedule_keeps_to_the_given_weights():
    weights = np.array([1 / 3, *[2 / 57] * 19])
    slots = mixing.schedule(mixing.integer_shares(weights.tolist(), 1 << 50), 20_000)
    for weight, own in zip(weights / weights.sum(), slots):
        before = np.searchsorted(own, np.arange(20_001))
        assert np.abs(before - np.arange(20_001) * weight).max() < 1.001


def test_every_source_has_its_own_weight(spark):
    docs = spark.range(9000).selectExpr("id AS doc_id", "CONCAT('s', id % 300) AS source")
    weights = {f"s{i}": 1 + i % 3 for i in range(300)}
    number = Counter(r.source for r in mixing.positions(docs, weights=weights, block=1).collect())
    for source, weight in weights.items():
        assert number[source] >= 30 and abs(number[source] / sum(number.values()) * 600 / weight - 1) < 0.1


def test_mix_keeps_every_document(spark, odd_docs):
    placed = mixing.positions(odd_docs, block=2, period=64).collect()
    assert {(r.doc_id, r.source) for r in placed} == {(r.doc_id, r.source) for r in odd_docs.collect()}
    assert [r.slot for r in placed] == sorted(r.slot for r in placed)
    docs = spark.range(4000).selectExpr("id AS doc_id", "IF(id % 4 = 0, 'a', 'b') AS source")
    number = Counter(r.source for r in mixing.positions(docs, weights={"a": 1, "b": 1}, block=10).collect())
    assert number["b"] >= 3000 and abs(number["a"] / number["b"] - 1) < 0.1


def test_model_scores(spark, odd_docs, rows):
    split = [(i, WORD.findall(lower(text)) + [None], i is not None and crc32(str(i).encode()) % 7 == 2) for i, text in rows]
    counts = Counter(w for _, words, out in split if not out for w in words)
    total = sum(counts.values())
    expected = sorted((repr((i, out, len(words), sum(w in counts for w in words), total)),
                       sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
                      for i, words, out in split)
    found = scoring.score_documents(odd_docs, id_remainder(7, 2), common=8, filter_bits=1 << 20).collect()
    got = sorted((repr(tuple(r)[:5]), r.base_score) for r in found)
    assert [e[0] for e in expected] == [g[0] for g in got]
    assert np.allclose([e[1] for e in expected], [g[1] for g in got])
    assert all(r.score < 0 for r in found)
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


def test_filter_holds_every_ngram_in_any_number_of_parts(spark):
    grams = np.random.default_rng(8).integers(-1 << 63, 1 << 63, 150_000)
    number = np.arange(len(grams)) % 3 + 1
    counts = spark.createDataFrame(pa.table({"gram": grams, "n": number}))
    whole, cut = scoring.build_filter(counts, 1 << 29), scoring.build_filter(counts, 1 << 20)
    assert len(whole.parts) == 1 and len(cut.parts) > 1
    steps = whole.steps(grams.view(np.uint64))
    assert (steps >= scoring.steps_of(number)).all() and (steps == cut.steps(grams.view(np.uint64))).all()
    others = np.random.default_rng(9).integers(0, 1 << 63, 100_000).astype(np.uint64)
    assert (whole.steps(others) > 0).mean() < 0.05


def test_pairs_seen_once_raise_the_score(spark):
    docs = spark.createDataFrame([(1, "one two three four five six"), (2, "seven eight nine ten"),
                                  (3, "one two three four five six"), (4, "six one five two four three")],
                                 "doc_id long, text string")
    for bits in (1 << 18, 1 << 29):
        found = {r.doc_id: r.score for r in scoring.score_documents(docs, "doc_id > 2", filter_bits=bits).collect()}
        assert found[3] > found[4] + 1


def brute_fingerprint(text):
    words = lower(text).encode().split()
    if not words:
        return 0
    hashes = [xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_near_copies(odd_docs, rows):
    prints = [(i, brute_fingerprint(text)) for i, text in rows]
    group = list(range(len(rows)))
    for a, (_, x) in enumerate(prints):
        for b, (_, y) in enumerate(prints):
            if (x ^ y).bit_count() <= 4:
                group = [group[a] if g == group[b] else g for g in group]
    least = {g: min(i for (i, _), own in zip(prints, group) if own == g and i is not None) if any(
        i is not None for (i, _), own in zip(prints, group) if own == g) else None for g in group}
    expected = [(i, f"{x:016x}", least[g]) for (i, x), g in zip(prints, group)]
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in simhash.group_near_copies(odd_docs).collect())


def test_anchors_meet_all_pairs_within_the_distance():
    rng = np.random.default_rng(5)
    for distance in (3, 4, 5):
        for _ in range(60):
            a = rng.integers(0, 1 << 63, dtype=np.uint64)
            b = a ^ np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, distance, replace=False).astype(np.uint64))
            homes = {int(x) for anchor, _, home in simhash.anchors(np.array([a]), distance) for x in anchor[home]}
            assert homes & {int(x) for anchor, _, _ in simhash.anchors(np.array([b]), distance) for x in anchor}


def test_crowded_anchors_lose_no_link(spark):
    # Made-up fingerprints: chains of near copies, all close together in two of the three parts.
    rng = np.random.default_rng(6)
    prints = [0]
    for i in range(150):
        prints.append(prints[-1] ^ sum(1 << int(bit) for bit in rng.choice(20, 2 + i % 4, replace=False)))
    table = spark.createDataFrame([(p,) for p in set(prints)], "print long")
    want = {frozenset((a, b)) for a in set(prints) for b in set(prints) if a != b and (a ^ b).bit_count() <= 4}
    for crowd in (20, 1 << 16):
        links = simhash.link(table, 4, crowd).collect()
        assert {frozenset((r.a, r.b)) for r in links if (r.a ^ r.b).bit_count() <= 4} <= want
        roots = {r.node: r.root for r in components.connect(spark.createDataFrame(links, "a long, b long")).collect()}
        group = {p: p for p in set(prints)}
        for pair in want:
            a, b = pair
            group = {p: group[b] if g == group[a] else g for p, g in group.items()}
        least = {g: min(p for p, own in group.items() if own == g) for g in set(group.values())}
        assert {p: roots.get(p, p) for p in group} == {p: least[g] for p, g in group.items()}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).selectExpr("id AS a", "id + 1 AS b").union(spark.sql("SELECT 100L, 101L"))
    found = {r.node: r.root for r in components.connect(links).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def test_languages_of_held_out_texts(spark, odd_docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")
    docs = spark.read.parquet(folder)
    found = language.identify(docs, id_remainder(4, 2), sample=120).join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.9 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in language.identify(odd_docs, "doc_id = 1", sample=10).collect()}
    assert odd[5] == odd[6] == odd[7] == "und" and odd[9] in ("en", "de")


def test_rare_languages_are_learned_among_many_copies(spark):
    rows = [(i, prose(i % 300 if i % 3 else 0, 30), "en") for i in range(3000)] + [(5000, "ωμέγα άλφα βήτα " * 9, "el")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    texts = language.training_texts(docs, 50, 100).collect()
    assert Counter(r.lang for r in texts) == {"en": 50, "el": 1}
    assert len({r.text for r in texts}) == 51


def test_languages_without_spaces_are_told_by_whole_clauses():
    # Made-up clauses of two invented languages; only the letters inside them differ.
    rng = np.random.default_rng(4)
    inside = {"x": "山川田日月火水木金土", "y": "春夏秋冬東西南北上下"}
    clauses = [("一二" + "".join(rng.choice(list(inside[k]), 12)) + "三四五。", k) for _ in range(150) for k in inside]
    field = language.train([text for text, _ in clauses[:200]], [k for _, k in clauses[:200]])
    shares = field.shares(next(language.texts.slices(pa.array([text for text, _ in clauses[200:]]))))
    assert [field.languages[i] for i in shares.argmax(1)] == [k for _, k in clauses[200:]]


def stored_checksums(docs):
    path = new_work_folder(docs.sparkSession, "tokens")
    token_files.write_tokens(docs, tokenizer_file(), path)
    return token_files.read_checksums(docs.sparkSession, path)


OPERATORS = {
    "quality": quality.judge, "licenses": licenses.scan, "exact": exact.copy_groups, "passages": passages.remove_repeated,
    "mixing": mixing.positions, "near copies": simhash.group_near_copies,
    "scores": lambda docs: scoring.score_documents(docs, "doc_id = 1", filter_bits=1 << 20),
    "languages": lambda docs: language.identify(docs, "doc_id = 1", sample=10),
    "bpe": lambda docs: bpe.round_trip(docs, tokenizer_file()), "stored tokens": stored_checksums,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_and_clashing_columns(odd_docs, name):
    assert OPERATORS[name](odd_docs.limit(0)).count() == 0
    names = ("id", "key", "digest", "kept", "size", "print", "row", "pool", "marks", "m", "doc", "ids", "n")
    extra = odd_docs.where("doc_id IN (1, 3, 5)").withColumns({c: F.lit("x") for c in names})
    assert {r.doc_id for r in OPERATORS[name](extra).collect()} == {1, 3, 5}


def test_pipeline_stages(spark, odd_docs):
    docs = odd_docs.withColumns({c: F.lit("x") for c in ("id", "digest", "m", "doc", "size", "print", "pool", "tie", "slot")})
    for start in (docs.limit(0), docs):
        left = start
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, left, "")
            assert left.columns == start.columns
        assert corpus_pipeline.STAGES[-1][1](spark, left, "").columns == ["doc_id", "ids"]
        ids = {r.doc_id for r in left.collect()}
    assert ids == {None, 2, 3, 4, 9} or ids == {None, 2, 3, 4, 9, 10}


def test_remembered_pieces_give_the_librarys_ids():
    # Made-up texts with white space of all kinds, a special token inside words, and signs of several bytes.
    texts = ["", "   ", "a<|endoftext|>b  <|endoftext|> c", " x\u3000y \u00e9 \u00fc\U0001f600 z", "a\tb\r\n c\x85d \x85 e",
             "d\x1c e \x1cf   g\n\n  h", "don't  stop don't", "word " * 3000, "a\x00b \x00 c "]
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    want = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for _ in range(2):
        assert [ids.tolist() for ids in encoder.encode(texts)] == want


def test_words_are_encoded_once_whatever_punctuation_follows():
    # Made-up texts; "User:" is an added token of the second tokenizer only.
    with open(tokenizer_file(), encoding="utf-8") as file:
        definition = json.load(file)
    texts = [f" one{marks} señor's\nÜber{marks} x<|endoftext|>. it's, User: me" for marks in (*".,!?;#'", "..", "?!")]
    for added in ([], [definition["added_tokens"][0] | {"id": 60000, "content": "User:"}]):
        own = json.dumps(definition | {"added_tokens": definition["added_tokens"] + added})
        encoder, plain = token_files.Encoder(own), Tokenizer.from_str(own)
        assert [ids.tolist() for ids in encoder.encode(texts)] == [
            plain.encode(text, add_special_tokens=False).ids for text in texts]
        assert added or len([piece for piece in encoder.known if "one" in piece]) == 1


def test_words_are_merged_once_whatever_signs_follow(monkeypatch):
    # Made-up texts: words before signs of all kinds, then random signs, encoded with little remembered.
    with open(tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    texts = [f" one{marks} two's" for marks in [*".,!?;:)-", "...", "?!", ".\n"]]
    rng = np.random.default_rng(5)
    signs = [*"abcXYZéßñ×÷_'-.,!0١9 \n\t\r", "́", "\x1c", "\x85", "　", "—", "漢", "😀", "'s", "'ll", "ing", " the", "<|endoftext|>"]
    odd = ["".join(rng.choice(signs, 60)) for _ in range(400)] + ["ab" * 3000]
    for remembered in (1000, 3):
        monkeypatch.setattr(bpe, "REMEMBERED", remembered)
        coder = bpe.BytePairCoder(definition)
        for text in texts:
            assert list(coder.encode(text)) == library.encode(text, add_special_tokens=False).ids
        assert remembered == 3 or [piece for piece in coder.known if "one" in piece] == [" one"]
        for text in odd:
            ids = library.encode(text, add_special_tokens=False).ids
            assert list(coder.encode(text)) == ids
            assert coder.decode(ids) == library.decode(ids, skip_special_tokens=False)
