"""Score texts with a language model whose n-gram counts lie in a Bloom filter.

The filter holds no counts, only members: an n-gram of count c is entered once
for every step of a logarithmic scale up to c. Probing step by step until one is
missing gives the count to within a factor. The filter holds every n-gram and
grows with their number. It is broadcast in parts of bounded size, which a task
reads in turn if there are several. Probabilities of word pairs are smoothed with
those of single words (a Dirichlet prior): the more often the first word was seen,
the more the pair counts. The words seen once tell how likely an unseen word is
(Good and Turing), and with those seen twice how many such words there are (Chao);
the pairs seen once tell how strong the prior has to be.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm import texts
from logtally.llm.storage import keep

END = texts.mix(np.array([2], np.uint64))[0]
STEP = 1.5
PROBES = 6
#: Bits of a segment, and how many of its bits an entry needs so that it stays about half empty.
SEGMENT, ENTRY = 1 << 18, PROBES / 0.7
#: Bytes of text for which each part of a filter is read once.
PART_SLICE = 1 << 23


class Filter(NamedTuple):
    """Bits in segments; all bits of an n-gram lie in one, so that each segment is built by itself.

    ``parts`` are broadcast arrays with the bits of ``width`` segments each.
    """

    parts: list[Broadcast]
    segments: int
    width: int

    @staticmethod
    def places(grams: np.ndarray, step: int) -> Iterator[np.ndarray]:
        """The bits, within its segment, that stand for each n-gram at a step of the scale, one for all at a time.

        Send back which n-grams are still of interest; the others are left out from then on.
        """
        place = texts.mix(grams + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64)))
        stride = texts.mix(place) | np.uint64(1)
        for _ in range(PROBES):
            kept = yield (place & np.uint64(SEGMENT - 1)).view(np.int64)
            if kept is not None:
                place, stride = place[kept], stride[kept]
            place = place + stride

    def steps(self, grams: np.ndarray) -> np.ndarray:
        """How many steps of the scale each n-gram is entered for."""
        segment = ((grams >> np.uint64(1)) % np.uint64(self.segments)).astype(np.int64)
        # One segment after the other, which the processor's cache holds.
        order = np.argsort(segment.astype(np.uint16) if self.segments <= 1 << 16 else segment, kind="stable")
        grams, (part, base) = grams[order], np.divmod(segment[order], self.width)
        base *= SEGMENT
        found = np.zeros(len(grams), np.int64)
        for i, shared in enumerate(self.parts):
            bits, alive, step = shared.value, np.flatnonzero(part == i), 1
            while len(alive):
                # Most n-grams that are missing are out after a bit or two.
                places, kept = self.places(grams[alive], step), None
                for _ in range(PROBES):
                    place = base[alive] + places.send(kept)
                    kept = np.flatnonzero(bits[place >> 3] >> (place & 7).astype(np.uint8) & 1)
                    alive = alive[kept]
                found[order[alive]] = step
                step += 1
            if len(self.parts) > 1:
                # A broadcast remembers its value; a task holds one part at a time.
                vars(shared).pop("_value", None)
        return found


def steps_of(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64)


def scale_step(n: str) -> Column:
    return F.floor(F.log(n) / F.log(F.lit(STEP)) + 1e-9) + 1


def counts_of(steps: np.ndarray) -> np.ndarray:
    """The middle of the counts that end at a step; 0 for none."""
    each = np.arange(steps.max(initial=0) + 1.0)
    low, high = np.ceil(STEP ** (each - 1) - 1e-9), np.ceil(STEP ** each - 1e-9) - 1
    return np.where(each > 0, np.sqrt(low * np.maximum(high, low)), 0.0)[steps]


def tokens(part: texts.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and where each text begins."""
    words = texts.split_words(part)
    hashes = texts.hash_words(part, words, fold_case=True)
    return np.insert(hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def pairs(found: np.ndarray) -> np.ndarray:
    """The hash of each token with the one before it; a text begins after the end of another."""
    before = np.concatenate([[END], found])[:-1] if len(found) else found
    return texts.mix(before * np.uint64(3) + found)


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, pair, n) of single words and word pairs, combined over a batch.

    Pairs are hashed once more for the filter, so that they don't meet single words.
    """
    for batch in batches:
        found = np.concatenate([np.zeros(0, np.uint64), *(tokens(part)[0] for part in texts.slices(batch.column("text")))])
        for is_pair, grams in ((False, found), (True, pairs(found))):
            own, number = np.unique(grams, return_counts=True)
            own = texts.mix(own) if is_pair else own
            yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(np.full(len(own), is_pair)),
                                              pa.array(number)], ["gram", "pair", "n"])


def build_filter(counts: DataFrame, part_bits: int) -> Filter:
    """A filter of all n-grams, in parts of at most ``part_bits`` bits (one segment at least)."""
    context = counts.sparkSession.sparkContext
    entries = counts.agg(F.coalesce(F.sum(scale_step("n")), F.lit(0))).first()[0]
    segments, width = int(entries * ENTRY) // SEGMENT + 1, max(1, part_bits // SEGMENT)

    def segment(rows: pa.Table) -> pa.Table:
        grams, steps = rows["gram"].to_numpy().view(np.uint64), steps_of(rows["n"].to_numpy())
        bits = np.zeros(SEGMENT, bool)
        for s in range(1, steps.max() + 1):
            for place in Filter.places(grams[steps >= s], s):
                bits[place] = True
        return pa.table({"segment": rows["segment"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    home = F.pmod(F.shiftrightunsigned("gram", 1), F.lit(segments)).cast("long")
    built = keep(counts.select("gram", "n", home.alias("segment")).groupBy("segment").applyInArrow(
        segment, "segment long, bits binary"), "filter")
    parts = []
    for first in range(0, segments, width):
        bits = np.zeros((min(width, segments - first), SEGMENT // 8), np.uint8)
        for row in built.where(F.col("segment").between(first, first + width - 1)).toLocalIterator():
            bits[row.segment - first] = np.frombuffer(row.bits, np.uint8)
        parts.append(context.broadcast(bits.reshape(-1)))
    return Filter(parts, segments, width)


class Model(NamedTuple):
    """``total`` is the sum of the filter's counts of single words; ``unseen`` the share of all words never seen.

    That share is divided among ``unseen_words``, the number of words that may still turn up.
    Single words weigh as much as ``prior`` occurrences of the word before.
    """

    filter: Filter
    total: float
    unseen: float
    unseen_words: float
    prior: float

    def score(self, found: np.ndarray) -> np.ndarray:
        """log10 of each token's probability after the one before it."""
        own, where = np.unique(found, return_inverse=True)
        together, at = np.unique(pairs(found), return_inverse=True)
        steps = self.filter.steps(np.concatenate([own, texts.mix(together)]))
        number, joint = counts_of(steps[:len(own)]), counts_of(steps[len(own):])[at]
        single = np.where(number > 0, number / self.total * (1 - self.unseen),
                          self.unseen / self.unseen_words)[where]
        before = np.concatenate([[0.0], number[where][:-1]])
        before[0] = number[np.searchsorted(own, END)]
        return np.log10((np.minimum(joint, before) + self.prior * single) / (before + self.prior))


def prior_strength(numbers: np.ndarray, held: np.ndarray, new_pairs: float) -> float:
    """The prior with which the share ``new_pairs`` of all tokens is left to single words.

    ``held`` tokens are of words seen ``numbers`` times.
    """
    low, high = 1e-3, 1e12
    while high / low > 1.001:
        middle = (low * high) ** 0.5
        if (held * middle / (numbers + middle)).sum() < new_pairs * held.sum():
            low = middle
        else:
            high = middle
    return low


def fit(counts: DataFrame, filter_bits: int) -> tuple[Model, int, int]:
    """The model of the counts (gram, pair, n), the number of all tokens and that of different ones."""
    # Steps 1 and 2 of the scale hold what was seen once and twice; a count of 64 bits has 108 steps at most.
    steps = counts.groupBy("pair", scale_step("n").cast("int").alias("step")).agg(
        F.count("*").alias("size"), F.sum("n").alias("n")).collect()
    by_step = {row.step: row.size for row in steps if not row.pair}
    distinct, once, twice = sum(by_step.values()), by_step.get(1, 0), by_step.get(2, 0)
    total = sum(row.n for row in steps if not row.pair)
    numbers = counts_of(np.array(list(by_step), np.int64))
    held = numbers * np.array(list(by_step.values()), np.int64)
    pairs_once = sum(row.size for row in steps if row.pair and row.step == 1)
    # In a small corpus nearly all pairs are new; a quarter of the weight stays with them even so.
    prior = prior_strength(numbers, held, min(pairs_once / max(total, 1), 0.75))
    model = Model(build_filter(counts.select("gram", "n"), filter_bits), max(held.sum(), 1.0),
                  max(once, 1) / (total + 1), max(1.0, once * (once - 1) / (2 * (twice + 1))), prior)
    return model, total, distinct


def score_documents(docs: DataFrame, held_out: str, common: int = 1 << 20, filter_bits: int = 1 << 29) -> DataFrame:
    """One row per document with the model's score and that of single-word counts plus one.

    ``held_out`` is an SQL condition; the model learns from all other documents.
    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score (both log10). Null and empty texts are the end token alone; long texts
    are scored whole. The counts of the ``common`` most frequent words are broadcast;
    others, which are rare by then, are joined. ``filter_bits`` bounds what is
    broadcast of the filter at a time, not the filter. Repeated rows give equal rows.
    """
    spark = docs.sparkSession
    out = F.coalesce(F.expr(held_out), F.lit(False))
    learnt = docs.where(~out).select("text").mapInArrow(count_grams, "gram long, pair boolean, n long")
    counts = keep(learnt.groupBy("gram", "pair").agg(F.sum("n").alias("n")), "ngram-counts")
    words = counts.where("NOT pair").select("gram", "n")
    model, total, distinct = fit(counts, filter_bits)
    frequent = words.where(F.col("n") * common > total).toPandas().astype("int64").sort_values("gram")
    known = spark.sparkContext.broadcast((frequent["gram"].to_numpy(), frequent["n"].to_numpy()))
    slice_bytes = texts.SLICE_BYTES if len(model.filter.parts) == 1 else PART_SLICE

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, numbers = known.value
        for batch in batches:
            for part in texts.slices(batch.column("text"), slice_bytes):
                found, first = tokens(part)
                signed = found.view(np.int64)
                place = np.minimum(np.searchsorted(grams, signed), max(len(grams) - 1, 0))
                common_word = grams[place] == signed if len(grams) else np.zeros(len(found), bool)
                base = np.zeros(len(found))
                base[common_word] = np.log10(numbers[place[common_word]] + 1.0)
                rare = np.concatenate([[0], np.cumsum(~common_word)])[first]
                size = len(first) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first_row, size),
                     batch.column("held_out").slice(part.first_row, size), pa.array(np.diff(first)),
                     pa.array(texts.count_marked(common_word, first)), pa.array(np.add.reduceat(base, first[:-1])),
                     pa.array(np.add.reduceat(model.score(found), first[:-1])),
                     pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(signed[~common_word]))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base", "score", "rare"])

    rows = docs.select("doc_id", out.alias("held_out"), "text").mapInArrow(
        scored, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, "
                "rare array<long>")
    rows = keep(rows.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = rows.select("row", F.explode("rare").alias("gram")).join(words, "gram").groupBy("row").agg(
        F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    return rows.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))
         - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"), "score")
