"""Quality rules: text statistics and the perplexity of an n-gram model per language.

The model is a modified Kneser-Ney trigram model over the characters of the text,
whose trigrams Spark counts in all documents. Each order is an array of n-gram hashes
in order, with the scores beside it, in which all characters of many texts are looked
up together. A document is rejected if its bits per character lie outside its
language's band, which follows from the quartiles over all different documents that
pass the base rules.

Documents are scored in parts of one language each. The trigram counts of the
language come first in each part, so a task holds one model at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm import texts
from logtally.llm.storage import keep

#: An n-gram is the code points of its characters, 21 bits each.
BITS = 21
LAST = (1 << BITS) - 1
#: Stands before a text; no character has this code point.
START = LAST
#: Characters scored for each copy of a model, besides so many for each trigram in it.
PART_CHARACTERS, PER_TRIGRAM = 1 << 23, 50
#: Trigrams in a row.
CHUNK = 1 << 16
GRAMS = "array<struct<gram: bigint, n: bigint>>"
MEASURES = ("n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, "
            "base_failed: boolean, bits_per_character: double")
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def characters(part: texts.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, and where each text begins among them."""
    first = (part.data & 0xC0) != 0x80
    place = np.flatnonzero(first)
    points = part.data[place].astype(np.int64)
    wide = np.flatnonzero(points >= 0x80)
    lead, rest = points[wide], np.append(part.data, np.zeros(3, np.uint8)).astype(np.int64)
    one, two, three = (rest[place[wide] + i] & 0x3F for i in (1, 2, 3))
    points[wide] = np.select([lead < 0xE0, lead < 0xF0], [(lead & 0x1F) << 6 | one, (lead & 0x0F) << 12 | one << 6 | two],
                             (lead & 0x07) << 18 | one << 12 | two << 6 | three)
    return points, np.searchsorted(place, part.offsets)


def trigrams(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each character with the two before it, as one number."""
    before, earlier = np.full_like(points, START), np.full_like(points, START)
    before[1:], earlier[2:] = points[:-1], points[:-2]
    starts = offsets[:-1][np.diff(offsets) > 0]
    before[starts] = earlier[starts] = START
    earlier[starts[starts + 1 < len(points)] + 1] = START
    return earlier << 2 * BITS | before << BITS | points


class Scores:
    """Values of n-grams, found by hash in one sorted array."""

    def __init__(self, grams: np.ndarray, values: np.ndarray):
        hashes = texts.mix(grams.astype(np.uint64))
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], values[order].astype(np.float32)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each n-gram, and whether it has one."""
        if not len(self.hashes):
            return np.zeros(len(grams), np.float32), np.zeros(len(grams), bool)
        hashes = texts.mix(grams.astype(np.uint64))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.values[at], self.hashes[at] == hashes


class KneserNey:
    """Interpolated modified Kneser-Ney trigrams; ``orders`` holds the scores of n-grams and what contexts leave, as log2."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        pairs, pair_counts = np.unique(grams & (1 << 2 * BITS) - 1, return_counts=True)
        singles, single_counts = np.unique(pairs & LAST, return_counts=True)
        self.even = -np.log2(max(1, len(singles)))
        self.orders: list[tuple[Scores, Scores]] = []
        for found, number in ((singles, single_counts), (pairs, pair_counts), (grams, counts)):
            cut = self.discounts(number)[np.minimum(number, 3)]
            contexts, context = np.unique(found >> BITS, return_inverse=True)
            total = np.bincount(context, number, len(contexts))
            left = np.bincount(context, cut, len(contexts)) / total
            shorter = np.exp2(self.score(found & (1 << BITS * len(self.orders)) - 1))
            chance = (number - cut) / total[context] + left[context] * shorter
            self.orders.append((Scores(found, np.log2(chance)), Scores(contexts, np.log2(left))))

    @staticmethod
    def discounts(counts: np.ndarray) -> np.ndarray:
        """What to take off counts of 1, 2 and more, from how often counts of 1 to 4 occur."""
        n = np.maximum(np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5], 1)
        share = n[0] / (n[0] + 2 * n[1])
        cuts = [i - (i + 1) * share * n[i] / n[i - 1] for i in (1, 2, 3)]
        return np.array([0, *(np.clip(cut, 0.1 * i, 0.9 * i) for i, cut in enumerate(cuts, 1))])

    def score(self, grams: np.ndarray) -> np.ndarray:
        """log2 of the chance of each n-gram's last character after the others, by the longest order that there is."""
        result, missing = np.zeros(len(grams)), np.arange(len(grams))
        for order in range(len(self.orders), 0, -1):
            known, contexts = self.orders[order - 1]
            value, found = known.find(grams)
            result[missing[found]] += value[found]
            missing, grams = missing[~found], grams[~found]
            left, follows = contexts.find(grams >> BITS)
            result[missing] += np.where(follows, left, 0)
            grams = grams & (1 << BITS * (order - 1)) - 1
        result[missing] += self.even
        return result


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(language, gram, n), counted within a slice of the texts."""
    for batch in batches:
        languages = batch.column("language").dictionary_encode()
        codes = languages.indices.to_numpy()
        for part in texts.slices(batch.column("text")):
            points, offsets = characters(part)
            own = np.repeat(codes[part.first_row:part.first_row + len(offsets) - 1], np.diff(offsets))
            counted = pa.table({"language": own, "gram": trigrams(points, offsets)}).group_by(
                ["language", "gram"], use_threads=False).aggregate([([], "count_all")])
            yield from pa.table([languages.dictionary.take(counted["language"]), counted["gram"], counted["count_all"]],
                                ["language", "gram", "n"]).to_batches()


def measure(part: texts.Texts, model: KneserNey) -> dict[str, np.ndarray]:
    """The statistics of each text, all in the model's language."""
    data, offsets = part.data, part.offsets
    words = texts.split_words(part)
    n_words = np.diff(words.first)
    letters = ~texts.SPACE[data] & ((data & 0xC0) != 0x80)

    rows = words.rows().astype(np.uint64)
    hash_spans = texts.span_hasher(data)
    hashes = hash_spans(words.start, words.end)
    begins = np.flatnonzero(texts.within_rows(words, 3))
    windows = texts.hash_windows(hashes, 3)[begins] if len(begins) else np.zeros(0, np.uint64)
    again = begins[texts.repeats(texts.mix(windows + rows[begins]))[0]]
    repeated = np.zeros(len(hashes), bool)
    for i in range(3):
        repeated[again + i] = True

    breaks = np.union1d(np.flatnonzero(data == 0x0A) + 1, offsets)
    start, end = breaks[:-1], breaks[1:]
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    line_row = np.searchsorted(offsets, start, "right") - 1
    end = end - (data[end - 1] == 0x0A)
    line_keys = hash_spans(start, end) + texts.mix(line_row.astype(np.uint64))
    dup_lines = np.bincount(line_row[texts.repeats(line_keys)[1]], minlength=len(n_words))

    n_repeat = texts.count_marked(repeated, words.first)
    points, first = characters(part)
    total = np.concatenate([[0], np.cumsum(model.score(trigrams(points, first)))])
    return {"n_words": n_words, "word_chars": texts.count_marked(letters, offsets),
            "n_symbols": texts.count_marked(SYMBOLS[data], offsets), "n_dup_lines": dup_lines,
            "n_repeat_words": n_repeat, "base_failed": (n_words < 50) | (100 * n_repeat > 50 * n_words),
            "bits_per_character": -np.diff(total[first]) / np.maximum(np.diff(first), 1)}


def measure_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Measure documents with the model whose counts come before them."""
    model, language, counts = None, None, []
    for batch in batches:
        is_count = batch.column("grams").is_valid().to_numpy(zero_copy_only=False)
        code = batch.column("language").dictionary_encode().indices.to_numpy()
        changes = np.flatnonzero((is_count[1:] != is_count[:-1]) | (code[1:] != code[:-1])) + 1
        for start, end in pairwise([0, *changes.tolist(), len(batch)] if len(batch) else []):
            rows = batch.slice(start, end - start)
            if (own := rows.column("language")[0].as_py()) != language:
                model, language, counts = None, own, []
            if is_count[start]:
                if model is None:
                    counts.append(rows.column("grams").flatten())
                continue
            if model is None:
                found = [pa.array([], pa.struct({"gram": pa.int64(), "n": pa.int64()})), *counts]
                gram, n = (np.concatenate([pc.struct_field(chunk, c).to_numpy() for chunk in found]) for c in ("gram", "n"))
                model, counts = KneserNey(gram, n), []
            parts = [measure(part, model) for part in texts.slices(pc.struct_field(rows.column("doc"), "text"))]
            measures = pa.StructArray.from_arrays([np.concatenate([part[name] for part in parts]) for name in parts[0]],
                                                  names=list(parts[0]))
            yield pa.RecordBatch.from_arrays([rows.column("doc"), rows.column("language"), measures],
                                             ["doc", "language", "m"])


def measured(docs: DataFrame) -> DataFrame:
    """Each document in a struct ``doc`` with its ``language`` ('' for null) and its measures ``m``."""
    language = F.coalesce("lang", F.lit(""))
    counted = docs.select(language.alias("language"), "text").mapInArrow(count_trigrams, "language string, gram long, n long")
    counts = keep(counted.groupBy("language", "gram").agg(F.sum("n").alias("n")), "trigrams")
    sizes = counts.groupBy("language").agg(
        F.ceil(F.sum("n") / (PART_CHARACTERS + PER_TRIGRAM * F.count("*"))).alias("parts"),
        F.ceil(F.count("*") / CHUNK).alias("chunks"))

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), language.alias("language"))
    part = F.coalesce(F.pmod(F.xxhash64("doc.doc_id"), "parts"), F.lit(0))
    dealt = rows.join(F.broadcast(sizes), "language", "left").select(
        "language", part.alias("part"), F.lit(None).cast(GRAMS).alias("grams"), "doc")
    chunked = counts.join(F.broadcast(sizes), "language").groupBy(
        "language", "parts", F.pmod(F.hash("gram"), "chunks").alias("chunk")).agg(
        F.collect_list(F.struct("gram", "n")).alias("grams"))
    leading = chunked.select("language", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "grams",
                             F.lit(None).cast(rows.schema["doc"].dataType).alias("doc"))
    ordered = leading.union(dealt).repartition("language", "part").sortWithinPartitions(
        "language", "part", F.col("doc").isNotNull())
    return ordered.mapInArrow(measure_parts, f"doc {rows.schema['doc'].dataType.simpleString()}, language string, "
                                             f"m struct<{MEASURES}>")


def with_verdict(rows: DataFrame, spread: float = 3.0) -> DataFrame:
    """Add ``kept``: did the document pass the base rules, and does its perplexity lie in its language's band?

    A band reaches ``spread`` times the distance between the quartiles beyond
    them. Equal values count once, so that many copies of a text don't narrow it.
    """
    bits: Column = F.col("m.bits_per_character")
    quartiles = rows.where("NOT m.base_failed").select("language", bits.alias("bits")).distinct().groupBy("language").agg(
        F.percentile_approx("bits", [0.25, 0.75], 10_000).alias("q"))
    margin = spread * (F.col("q")[1] - F.col("q")[0])
    bands = quartiles.select("language", (F.col("q")[0] - margin).alias("low"), (F.col("q")[1] + margin).alias("high"))
    inside = F.coalesce(bits.between(F.col("low"), F.col("high")), F.lit(False))
    return rows.join(F.broadcast(bands), "language", "left").withColumn("kept", ~F.col("m.base_failed") & inside)


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: its statistics and whether it is kept.

    A null or empty text has no words and is rejected. Documents of null language
    share a model. Repeated rows are judged alike; an empty table gives none.
    """
    rows = measured(docs.select("doc_id", "lang", "text")).select("doc.doc_id", "language", "m")
    return with_verdict(keep(rows, "measures")).select("doc_id", "m.*", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they are."""
    return with_verdict(keep(measured(docs), "measures")).where("kept").select("doc.*")
