"""Moved middles, rank files and phrases, each against a plain version over rows that hold every odd case."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from logtally.llm import byte_ranks, infill, phrases
from logtally.llm.bpe import SPLIT
from tests.llm.helpers import SCHEMA, prose


def digest(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def infilled(doc_id, text, rate=100):
    """Form, lines, characters of prefix and middle, and output of one text, by its definition."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    name = digest(f"7:{'' if doc_id is None else doc_id}")
    h = [int(name[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return "plain", len(lines), None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return "spm", len(lines), len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(lines), len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def lined_docs(spark, odd_docs):
    rng = random.Random(5)
    rows = [(i, "".join(rng.choice(["a b", "\n", "\n\n", "é漢", "\r\n", "<P", "S>", "x" * 40]) for _ in range(rng.randrange(60))),
             "en", "a", 1) for i in range(100, 180)]
    rows += [(200, "a <M> b\nc", "en", "a", 1), (200, "other text\nof the same id\n", "en", "a", 1), (201, "漢" * 200_000, "en", "a", 1),
             (202, "ends with <", "en", "a", 1)]
    return odd_docs.union(spark.createDataFrame(rows, SCHEMA))


@pytest.mark.parametrize("rate", [100, 40])
def test_middles_are_moved_and_restored(lined_docs, rate):
    pieces = infill.output_pieces(lined_docs, rate=rate)
    want, texts = [], []
    for r in lined_docs.collect():
        form, n, prefix, middle, output = infilled(r.doc_id, r.text or "", rate)
        want.append((r.doc_id, n, form, prefix, middle, digest(output), digest(r.text or "")))
        texts.append((r.doc_id, form, output))
    assert sorted(map(repr, (tuple(r) for r in infill.digests(pieces).collect()))) == sorted(map(repr, want))
    assert {form for _, form, _ in texts} == {"plain", "psm", "spm"}
    copies = Counter(texts)
    found = Counter(tuple(r) for r in infill.output_texts(pieces).collect())
    assert found == copies


def test_long_lines_are_cut_between_characters():
    text = ("é漢😀" * 50 + "\nab\n").encode()
    pieces = list(infill.cut_lines(text, 0, len(text), size=11))
    assert b"".join(pieces) == text and max(map(len, pieces)) <= 11
    assert "".join(piece.decode() for piece in pieces) == text.decode()


def test_pieces_are_shuffled_once(odd_docs):
    plan = infill.digests(infill.output_pieces(odd_docs.coalesce(1)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1 and plan.count("Sort ") == 2 and "Sort [" in plan


@pytest.fixture(scope="module")
def ranks():
    return byte_ranks.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("ranks", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})


def test_rank_tokens_equal_the_librarys(odd_docs, ranks, library):
    want = []
    for r in odd_docs.collect():
        ids = library.encode_ordinary(r.text or "")
        want.append((r.doc_id, len(ids), digest(",".join(map(str, ids))), digest(r.text or "")))
    found = byte_ranks.round_trip(odd_docs, ranks)
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in found.collect())


def test_rank_tokens_of_random_signs(ranks, library, monkeypatch):
    rng = random.Random(1)
    signs = "ab cde  \n\t'srvmé漢字😀12 <|>\x1c\x85\u3000 Z"
    texts = ["".join(rng.choices(signs, k=rng.randrange(80))) for _ in range(2000)] + ["", "x" * 5000, "é" * 999]
    coder, want = byte_ranks.RankCoder(ranks), [library.encode_ordinary(text) for text in texts]
    for part in (byte_ranks.PART, 50, 1):
        monkeypatch.setattr(byte_ranks, "PART", part)
        assert coder.encode(texts).to_pylist() == want
    assert [data.decode() for data in coder.decode(coder.encode(texts)).to_pylist()] == texts


def test_perfect_hash_gives_each_key_its_slot():
    for size in (1, 2, 1000, 30_000):
        keys = np.random.default_rng(size).integers(0, 1 << 63, size, dtype=np.uint64)
        assert sorted(byte_ranks.PerfectHash(keys)(keys)) == list(range(size))
    with pytest.raises(ValueError):
        byte_ranks.PerfectHash(np.zeros(2, np.uint64))


def plain_phrases(rows, least, top):
    counts, total, out = Counter(), Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    within = Counter()
    for (lang, *words), f in counts.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                within[lang, *words[i:i + k]] = max(within[lang, *words[i:i + k]], f if f >= least else 0)
    for (lang, *words), a in counts.items():
        if len(words) > 1 and a >= least and within[lang, *words] < a:
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            value, _, left, right = min((1000 * a * total[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            out.append((lang, -value, -a, " ".join(words).encode(), left, right))
    ranks = Counter()
    for lang, value, a, phrase, left, right in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], phrase.decode(), -a, left, right, total[lang], -value


@pytest.mark.parametrize("least, bits", [(3, phrases.FILTER_BITS), (3, 32), (20, 1 << 10)])
def test_phrases_equal_plain_counts(spark, odd_docs, least, bits):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice(["New York ", "a", " b ", "of the day ", ", ", "Ü.", "\u00a0x ", "it ", "\t", "\n"])
                        for _ in range(200)), rng.choice(["en", "de", None]), "a", 1) for i in range(50)]
    docs = odd_docs.union(spark.createDataFrame(rows, SCHEMA))
    want = list(plain_phrases([(r.lang, r.text) for r in docs.collect()], least, 40))
    found = sorted((tuple(r) for r in phrases.find_phrases(docs, least, 40, filter_bits=bits).collect()), key=lambda r: r[:2])
    assert found == sorted(want, key=lambda r: r[:2]) and len(found) > 40


def test_scores_beyond_64_bits_are_exact(spark):
    a, n, left, right = 3_000_000_000_017, 90_000_000_000_000_011, 7_000_000_000_003, 5_000_000_000_021
    row = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long")
    found = row.select(phrases.association(*map(F.col, "anlr"))).first()[0]
    assert found == 1000 * a * n // (left * right)


def test_empty_tables_and_clashing_columns(odd_docs, ranks):
    names = ("source", "place", "piece", "form", "ids", "decoded", "n", "w1", "hash", "words", "phrase", "rank", "section")
    extra = odd_docs.withColumns({c: F.lit("x") for c in names if c != "source"})
    for run in (lambda docs: infill.digests(infill.output_pieces(docs)), lambda docs: byte_ranks.round_trip(docs, ranks),
                lambda docs: byte_ranks.encode_documents(docs, ranks), lambda docs: phrases.find_phrases(docs, 2)):
        assert run(odd_docs.limit(0)).count() == 0
        assert run(extra).count() > 0
