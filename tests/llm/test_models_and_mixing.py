"""Models, licences and the mixed order: probabilities, odd texts and deviation by document."""

from __future__ import annotations

import itertools
import re
from collections import Counter
from hashlib import sha256
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm import language, licenses, mixing, scoring, texts
from tests.llm.helpers import SCHEMA, prose


def test_a_million_blank_lines_hold_up_no_licence_scan(spark):
    docs = spark.createDataFrame([(1, "\n" * 1_000_000 + "Released under the MIT licence"), (2, "(" * 300_000)],
                                 "doc_id long, text string")
    assert {r.doc_id: r.license for r in licenses.scan(docs).collect()} == {1: "MIT", 2: None}


def plain_form(text):
    text = re.sub(licenses.COPYRIGHT_LINE, " ", text.lower())
    words = re.sub(r"[\W_]+", " ", text).split()
    return " ".join(licenses.EQUIVALENT_SPELLINGS.get(word, word) for word in words)


def test_licences_equal_a_search_of_all_known_texts(spark):
    known = {}
    for name, text in sorted(licenses.all_licenses(), reverse=True):
        known[plain_form(text)] = name
    rows = [(i, text) for i, (_, text) in enumerate(licenses.all_licenses()[::9])]
    rows += [(1000 + i, f"{text}\n\nCopyright (c) 2001 Somebody\nmore") for i, text in rows[:40]]
    want = {i: (known.get(plain_form(text)),
                sorted({known[form] for line in text.split("\n") if (form := plain_form(line)) in known})) for i, text in rows}
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.license, r.notices) for r in found} == want


def test_forward_backward_equals_all_paths():
    rng = np.random.default_rng(3)
    scores, moves, first = rng.normal(size=(9, 3)), rng.normal(size=(3, 3)), np.array([0, 4, 5, 9])
    likely, moved = language.forward_backward(scores, first, moves)
    want, want_moved = np.zeros((9, 3)), np.zeros((3, 3))
    for a, b in zip(first, first[1:]):
        paths = list(itertools.product(range(3), repeat=b - a))
        weights = np.exp([sum(scores[a + i, k] for i, k in enumerate(path)) + sum(moves[i, k] for i, k in zip(path, path[1:]))
                          for path in paths])
        for path, share in zip(paths, weights / weights.sum()):
            for i, k in enumerate(path):
                want[a + i, k] += share
            for i, k in zip(path, path[1:]):
                want_moved[i, k] += share
    assert np.allclose(likely, want) and np.allclose(moved, want_moved)


def test_long_texts_are_learned_from_beginning_to_end(spark):
    text = "".join(f"{i:06} " for i in range(10_000))
    found = spark.createDataFrame([(text,), (text[:500],)], "t string").select(language.spread_runs(F.col("t"), 2000)).collect()
    assert found[1][0] == text[:500] and len(found[0][0]) == 2000 + language.RUNS - 1
    numbers = [int(n) for n in re.findall(r"\b\d{6}\b", found[0][0])]
    assert numbers[0] == 0 and numbers[-1] == 9999 and max(np.diff(numbers)) < 600


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame([(i, prose(i, 200), "en", "a", 1) for i in range(60)], SCHEMA)
    counts = docs.select("text").mapInArrow(scoring.count_grams, "gram long, pair boolean, n long").groupBy(
        "gram", "pair").agg(F.sum("n").alias("n")).cache()
    return counts, scoring.fit(counts, 1 << 29)[0]


def test_probabilities_of_seen_and_unseen_words_sum_to_one(model):
    counts, model = model
    words = np.array([r.gram for r in counts.where("NOT pair").collect()], np.int64).view(np.uint64)
    new = texts.mix(np.arange(5, dtype=np.uint64))
    for before in [*words[:5], new[0]]:
        follow = np.stack([np.full(len(words) + 1, before), np.append(words, new[1])], 1).ravel()
        chances = 10 ** model.score(follow)[1::2]
        assert abs(chances[:-1].sum() + model.unseen_words * chances[-1] - 1) < 0.1


def test_random_letters_score_below_prose(spark):
    noise = [(100 + i, " ".join(sha256(f"{i} {k}".encode()).hexdigest()[:7] for k in range(100)), "en", "a", 1) for i in range(5)]
    docs = spark.createDataFrame([(i, prose(i, 100), "en", "a", 1) for i in range(80)] + noise, SCHEMA)
    found = {r.doc_id: r.score / r.n_tokens for r in scoring.score_documents(docs, "doc_id >= 70").collect()}
    assert max(found[i] for i in range(100, 105)) < min(found[i] for i in range(70, 80)) - 0.5


def test_texts_learned_twice_score_apart(spark):
    rows = [(i, prose(i, 100), "en", "a", 1) for i in range(300)]
    docs = spark.createDataFrame(rows + [(1000 + i, text, *rest) for i, text, *rest in rows[:30]], SCHEMA)
    found = {r.doc_id: r.score / r.n_tokens for r in scoring.score_documents(docs, "false").collect()}
    once = np.array([found[i] for i in range(30, 300)])
    assert np.mean([found[i] > np.quantile(once, 0.9) for i in range(30)]) > 0.8


def test_the_prior_leaves_new_pairs_their_share():
    numbers, held = np.array([1.0, 10.0, 1000.0]), np.array([50.0, 200.0, 5000.0])
    prior = scoring.prior_strength(numbers, held, 0.3)
    assert abs((held * prior / (numbers + prior)).sum() / held.sum() - 0.3) < 0.001


def test_every_prefix_of_the_mix_is_within_a_block_of_the_weights(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'a' WHEN id % 3 = 1 THEN 'b' "
                                                          "ELSE CONCAT('s', id % 7) END AS source")
    weights = {"a": 3, "b": 3, **{f"s{i}": 1 for i in range(7)}}
    placed = mixing.positions(docs, weights=weights, block=16).collect()
    sizes = Counter((r.source, r.epoch, r.slot) for r in placed)
    assert set(sizes.values()) <= {15, 16} and {r.doc_id for r in placed} == set(range(30_000))
    taken, total = Counter(), 0
    for slot, group in itertools.groupby(placed, key=lambda r: r.slot):
        own = Counter(r.source for r in group)
        assert len(own) == 1
        taken.update(own)
        total += sum(own.values())
        # Blocks of 15 and 16 documents move all shares by a sixteenth at most over the slots of one block.
        assert all(abs(taken[s] - w / 13 * total) < 17 + total * 0.002 for s, w in weights.items())


def test_hopeless_weights_are_an_error(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "IF(id % 2 = 0, 'a', 'b') AS source")
    with pytest.raises(ValueError, match="blocks"):
        mixing.positions(docs, weights={"a": 1, "b": 0.0001})


def test_missing_ngrams_cost_two_bits_each():
    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, places):
            Counted.read += len(places)
            return np.asarray(self)[places]

    rng = np.random.default_rng(3)
    bits = rng.integers(0, 256, 3 * scoring.SEGMENT // 8, np.uint8)
    grams = rng.integers(0, 1 << 63, 20_000).astype(np.uint64)
    found = scoring.Filter([SimpleNamespace(value=bits.view(Counted))], 3, 3).steps(grams)
    assert Counted.read < 2.2 * len(grams)
    for gram, steps in zip(grams[:2000], found):
        for step in range(1, steps + 2):
            first = texts.mix(np.array([gram]) + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64)))
            places = (first + (texts.mix(first) | np.uint64(1)) * np.arange(6, dtype=np.uint64)) % np.uint64(scoring.SEGMENT)
            places += (gram >> np.uint64(1)) % np.uint64(3) * np.uint64(scoring.SEGMENT)
            held = all(bits[p >> 3] >> (p & 7) & 1 for p in places.tolist())
            assert held == (step <= steps)
