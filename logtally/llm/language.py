"""Identify languages word by word with a linear-chain conditional random field.

Words have features: their first and last letters, all letter triples and
letters beyond ASCII inside them, and the word itself if the training texts hold
it often enough (the lexicon). So a clause without spaces counts as a whole. Learned transitions between neighbouring words let a text switch
languages. The forward-backward algorithm gives each word's probability for each
language; a document's language is the one with most words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm import texts

BUCKETS = 1 << 16
SLICE_BYTES = 1 << 22
#: Words in a training sequence, made of runs from different documents.
SEQUENCE, RUN = 60, 20
#: Runs taken from a long text; parts in which the training texts of a language are chosen.
RUNS, PARTS = 20, 64


class Features(NamedTuple):
    """Buckets of features: a row of ``fixed`` for each word (0 for none), and any number of ``inner`` ones.

    ``word`` is the word of each inner feature.
    """

    fixed: np.ndarray
    inner: np.ndarray
    word: np.ndarray

    def reorder(self, order: np.ndarray) -> Features:
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return Features(self.fixed[order], self.inner, place[self.word])


def features(part: texts.Texts, words: texts.Words, lexicon: np.ndarray) -> Features:
    """Each word's affixes and lexicon entry, and the letter triples and letters beyond ASCII inside it."""
    start, end, hash_spans = words.start, words.end, texts.span_hasher(part.data, fold_case=True)
    letters = np.append(np.flatnonzero((part.data & 0xC0) != 0x80), len(part.data))
    first, last = np.searchsorted(letters, start), np.searchsorted(letters, end)

    def buckets(begin: np.ndarray, stop: np.ndarray, kind: int) -> np.ndarray:
        hashes = texts.mix(hash_spans(letters[begin], letters[stop]) + np.uint64(kind))
        return np.where(stop > begin, hashes % np.uint64(BUCKETS - 1) + np.uint64(1), 0).astype(np.int32)

    columns = [buckets(first, np.minimum(first + n, last), n) for n in (1, 2, 3)]
    columns += [buckets(np.maximum(last - n, first), last, n + 3) for n in (1, 2, 3)]
    own = hash_spans(start, end)
    columns.append(np.where(np.isin(own, lexicon), own % np.uint64(BUCKETS - 1) + np.uint64(1), 0).astype(np.int32))

    size = last - first
    word = np.repeat(np.arange(len(start)), size)
    at = np.arange(len(word)) + np.repeat(first - np.cumsum(size) + size, size)
    triple = (at > first[word]) & (at + 3 <= last[word])
    wide = part.data[letters[at]] >= 0x80
    return Features(np.stack(columns, 1), np.concatenate([buckets(at[triple], at[triple] + 3, 7),
                                                          buckets(at[wide], at[wide] + 1, 8)]),
                    np.concatenate([word[triple], word[wide]]))


def forward_backward(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability for each label, and the expected number of moves between labels.

    Sequence i holds the words from first[i] up to first[i + 1]. All sequences
    advance together, longest first, so that one step is one array operation.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = first[:-1][order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    alive = np.searchsorted(-sizes, -np.arange(longest), "left")
    emit, step = np.exp(scores - scores.max(1, keepdims=True)), np.exp(moves)
    ahead, behind = np.empty_like(emit), np.empty_like(emit)
    state = np.ones((len(sizes), len(moves)))
    for t in range(longest):
        at = begins[:alive[t]] + t
        state = (state[:alive[t]] @ step if t else state[:alive[t]]) * emit[at]
        state /= state.sum(1, keepdims=True)
        ahead[at] = state
    state = np.ones((len(sizes), len(moves)))
    for t in range(longest - 1, -1, -1):
        at = begins[:alive[t]] + t
        now = state[:alive[t]]
        behind[at] = now
        now = (emit[at] * now) @ step.T
        state[:alive[t]] = now / now.sum(1, keepdims=True)
    likely = ahead * behind
    likely /= likely.sum(1, keepdims=True)
    inner = np.setdiff1d(np.arange(len(scores)), first[:-1])
    after = emit[inner] * behind[inner]
    norm = np.einsum("ni,ij,nj->n", ahead[inner - 1], step, after)
    return likely, step * (ahead[inner - 1].T @ (after / norm[:, None]))


class Field(NamedTuple):
    """A trained field: weights of features and of moves between languages."""

    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def word_scores(self, found: Features) -> np.ndarray:
        total = np.stack([np.bincount(found.word, own[found.inner], len(found.fixed)) for own in self.weights.T], 1)
        for column in found.fixed.T:
            total += self.weights[column]
        return total

    def shares(self, part: texts.Texts) -> np.ndarray:
        """For each text the share of each language among its words; equal shares without words."""
        words = texts.split_words(part)
        sizes = np.diff(words.first)
        total = np.full((len(sizes), len(self.languages)), 1 / len(self.languages))
        filled = np.flatnonzero(sizes)
        if len(filled):
            first = np.append(words.first[filled], words.first[-1])
            likely, _ = forward_backward(self.word_scores(features(part, words, self.lexicon)), first, self.moves)
            total[filled] = np.add.reduceat(likely, first[:-1]) / sizes[filled][:, None]
        return total


def train(sample: list[str], labels: list[str], rounds: int = 40) -> Field:
    """Fit the field to texts in one language each.

    Runs of words from different texts are put together, so that moves between
    languages are seen too. Weights follow the gradient of the conditional
    likelihood with steps that shrink by feature.
    """
    languages = sorted(set(labels))
    part = next(texts.slices(pa.array(sample), 1 << 40))
    words = texts.split_words(part)
    own, number = np.unique(texts.hash_words(part, words, fold_case=True), return_counts=True)
    lexicon = own[number >= 5]
    found = features(part, words, lexicon)
    truth = np.searchsorted(languages, labels)[words.rows()]
    runs = np.array_split(np.arange(len(truth)), np.arange(RUN, len(truth), RUN))
    mixed = np.concatenate([runs[i] for i in np.random.default_rng(1).permutation(len(runs))])
    found, truth = found.reorder(mixed), truth[mixed]
    first = np.append(np.arange(0, len(truth), SEQUENCE), len(truth))
    n = len(languages)
    field = Field(languages, lexicon, np.zeros((BUCKETS, n)), np.zeros((n, n)))
    seen = np.zeros((n, n))
    inner = np.setdiff1d(np.arange(len(truth)), first[:-1])
    np.add.at(seen, (truth[inner - 1], truth[inner]), 1)
    weight_size, move_size = np.full((BUCKETS, n), 1e-3), np.full((n, n), 1e-3)
    for _ in range(rounds):
        likely, moved = forward_backward(field.word_scores(found), first, field.moves)
        miss = -likely
        miss[np.arange(len(truth)), truth] += 1
        slope = np.stack([sum((np.bincount(column, own, BUCKETS) for column in found.fixed.T),
                              np.bincount(found.inner, own[found.word], BUCKETS)) for own in miss.T], 1)
        slope -= 0.5 * field.weights
        weight_size += slope ** 2
        field.weights[:] += 0.2 * slope / np.sqrt(weight_size)
        slope = seen - moved - 0.5 * field.moves
        move_size += slope ** 2
        field.moves[:] += 0.2 * slope / np.sqrt(move_size)
    return field


def spread_runs(text: Column, longest: int) -> Column:
    """The text, or of a longer one evenly spaced runs from its beginning to its end, ``longest`` characters together."""
    size = longest // RUNS
    step = (F.length(text) - size) / (RUNS - 1)
    runs = F.transform(F.sequence(F.lit(0), F.lit(RUNS - 1)), lambda i: F.substr(text, (1 + i * step).cast("int"), F.lit(size)))
    return F.when(F.length(text) <= longest, text).otherwise(F.array_join(runs, " "))


def training_texts(docs: DataFrame, sample: int, longest: int) -> DataFrame:
    """Up to ``sample`` different texts of each language, chosen by a hash; see :func:`spread_runs` for long ones."""
    labelled = docs.select("lang", "text").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("h", F.xxhash64("text"))
    # The first of each part are found before those of all, so that one language is not left to one task.
    chosen = labelled.select("lang", "h", F.pmod("h", F.lit(PARTS)).alias("part")).distinct()
    for by in (["lang", "part"], ["lang"]):
        chosen = (chosen.withColumn("place", F.row_number().over(Window.partitionBy(*by).orderBy("h")))
                  .where(F.col("place") <= sample).drop("place"))
    return (labelled.join(F.broadcast(chosen.drop("part")), ["lang", "h"]).groupBy("lang", "h")
            .agg(F.min(spread_runs(F.col("text"), longest)).alias("text")))


def identify(docs: DataFrame, held_out: str, sample: int = 200, longest: int = 20_000) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score, the language's share of the words.

    ``held_out`` is an SQL condition. The field is trained on up to ``sample``
    different texts of every language among the other documents, however rare it
    is; of a text beyond ``longest`` characters, runs from all over it count. Texts that are null or have no
    letter are ``und`` with score 0, as are all if there is nothing to learn
    from. Repeated rows give equal rows.
    """
    out = F.coalesce(F.expr(held_out), F.lit(False))
    rows = training_texts(docs.where(~out), sample, longest).orderBy("h", "lang").collect()
    base = docs.select("doc_id", out.alias("held_out"), "text")
    if not rows:
        return base.select("doc_id", "held_out", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    field = docs.sparkSession.sparkContext.broadcast(train([row.text for row in rows], [row.lang for row in rows]))

    @F.arrow_udf("lang_pred string, score double")
    def predicted(text: pa.Array) -> pa.Array:
        shares = np.concatenate([field.value.shares(part) for part in texts.slices(text, SLICE_BYTES)])
        best = shares.argmax(1)
        return pa.StructArray.from_arrays([pa.array(np.array(field.value.languages, object)[best], pa.string()),
                                           pa.array(np.clip(shares.max(1), 0, 1))], ["lang_pred", "score"])

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return base.select("doc_id", "held_out", known.alias("known"), predicted("text").alias("p")).select(
        "doc_id", "held_out", F.when(F.col("known"), F.col("p.lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("known"), F.col("p.score")).otherwise(0.0).alias("score"))
