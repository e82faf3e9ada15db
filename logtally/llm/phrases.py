"""Phrases whose words occur together more often than apart, for each language.

Only the longest windows are counted: each word leads a window of the words after
it in its piece of text, five in all, padded where the piece ends. Rolling these
counts up over ever shorter prefixes gives the count of every phrase of one to five
words, so that no length needs a pass of its own.

A phrase is no more frequent than any pair of words in it. So pairs are counted
first, by hash, and a window also ends where a pair is too rare to be in a phrase
that counts. Which hashes are frequent is noted in a table of a fixed number of bits:
a shared bit only keeps a window longer than it need be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm import texts
from logtally.llm.storage import keep

LONGEST = 5
COLUMNS = [f"w{i}" for i in range(1, LONGEST + 1)]
# 16 MB: room for the frequent pairs of some 100 GB of text; beyond it, windows are cut less often.
FILTER_BITS = 1 << 27
# Hashes gathered before they are counted in a task, and the bits of a hash that are counted.
GATHERED, COUNTED_BITS = 1 << 22, np.uint64((1 << 40) - 1)
# Parts over which the phrases of one language are dealt to meet its number of words.
PARTS = 64

# A-Z in lower case; signs that end a piece of text as line feeds.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_FOLD[[*b".,;:!?\n\x0b\x0c\r"]] = 0x0A


class Pieces:
    """The words of some texts, with their hashes; ``joined[i]`` tells whether word i + 1 follows word i in one piece."""

    def __init__(self, part: texts.Texts):
        part = part._replace(data=_FOLD[part.data])
        self.data, self.words = part.data, texts.split_words(part)
        self.hashes = texts.hash_words(part, self.words)
        breaks = np.concatenate([[0], np.cumsum(part.data == 0x0A)])[self.words.start]
        self.rows = self.words.rows()
        self.joined = (breaks[1:] == breaks[:-1]) & (self.rows[1:] == self.rows[:-1])
        self.pairs = texts.hash_windows(self.hashes, 2)

    def strings(self) -> pa.Array:
        """The words, without the bytes between them."""
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[self.words.start] += 1
        inside[self.words.end] -= 1
        ends = np.concatenate([[0], np.cumsum(self.words.end - self.words.start)]).astype(np.int32)
        kept = self.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
        return pa.Array.from_buffers(pa.string(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(kept)])


def _count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the hash of each word and of each pair of neighbours occurs, counted within a few batches."""
    gathered, size = [], 0

    def counted() -> pa.RecordBatch:
        hashes, n = np.unique(np.concatenate([np.empty(0, np.uint64), *gathered]) & COUNTED_BITS, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["hash", "n"])

    for batch in batches:
        for part in texts.slices(batch.column("text")):
            pieces = Pieces(part)
            gathered += [pieces.hashes, pieces.pairs[pieces.joined]]
            size += 2 * len(pieces.hashes)
            if size > GATHERED:
                yield counted()
                gathered, size = [], 0
    yield counted()


def frequent_bits(docs: DataFrame, least: int, bits: int) -> np.ndarray:
    """A table with a bit set for every word and pair that occurs at least so often; its size is fixed."""
    frequent = keep(docs.select("text").mapInArrow(_count_hashes, "hash long, n long")
                    .groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "frequent")
    words = (frequent.select(F.pmod("hash", F.lit(bits)).alias("bit")).groupBy(F.shiftright("bit", 5).alias("place"))
             .agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit & 31 AS INT))")).alias("bits"))).toArrow()
    table = np.zeros(bits // 32, np.uint32)
    table[words["place"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return table


def windows(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """Windows led by each word, counted: lang, w1 to w5 and n; a null column is padding.

    Words too rare for any phrase count in a row of padding alone, so that the sum of n is the number of words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def frequent(hashes: np.ndarray) -> np.ndarray:
        place = (hashes & COUNTED_BITS).view(np.int64) % (32 * len(shared.value))
        return (shared.value[place >> 5] >> (place & 31).astype(np.uint32)) & np.uint32(1) != 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang")
            for part in texts.slices(batch.column("text")):
                pieces = Pieces(part)
                words, size = pieces.strings().dictionary_encode(), len(pieces.hashes)
                codes, joined = words.indices.to_numpy(), np.zeros(size + LONGEST, bool)
                joined[:max(0, size - 1)] = pieces.joined & frequent(pieces.pairs)
                codes = np.append(codes, np.zeros(LONGEST, codes.dtype))
                lang = langs.slice(part.first_row, len(part.offsets) - 1).dictionary_encode()
                columns, inside = {"lang": lang.indices.take(pa.array(pieces.rows))}, frequent(pieces.hashes)
                for i, name in enumerate(COLUMNS):
                    columns[name] = pa.array(codes[i:i + size], mask=~inside)
                    inside = inside & joined[i:i + size]
                counted = pa.table(columns).group_by(["lang", *COLUMNS]).aggregate([([], "count_all")])
                yield from pa.table(
                    [lang.dictionary.take(counted["lang"]), *[words.dictionary.take(counted[c]) for c in COLUMNS],
                     counted["count_all"]], ["lang", *COLUMNS, "n"]).to_batches()

    columns = ", ".join(f"{c} string" for c in COLUMNS)
    return (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
            .mapInArrow(count, f"lang string, {columns}, n long")
            .groupBy("lang", *COLUMNS).agg(F.sum("n").alias("n")))


def phrase_counts(windows: DataFrame, least: int) -> DataFrame:
    """Every phrase of one to five words that occurs ``least`` times: lang, phrase, words, n; words is 0 for all words."""
    # The grouping id has a bit set for each column that is rolled up: 0 for five words, 31 for none.
    words = F.lit(LONGEST) - F.bit_count(F.grouping_id())
    return (windows.rollup("lang", *COLUMNS).agg(F.sum("n").alias("n"), words.alias("words"))
            .where(F.col("lang").isNotNull() & (F.size(F.array_compact(F.array(*COLUMNS))) == F.col("words"))
                   & ((F.col("n") >= least) | (F.col("words") == 0)))
            .select("lang", F.concat_ws(" ", *COLUMNS).alias("phrase"), "words", "n"))


def association(a: Column, n: Column, l: Column, r: Column) -> Column:
    """floor(1000 * a * n / (l * r)) in whole numbers of up to 38 digits."""
    a, n, l, r = (c.cast("decimal(19,0)") for c in (a, n, l, r))
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * a * n, l * r)


def score(counts: DataFrame) -> DataFrame:
    """Phrases of two words and more with their weakest cut: lang, phrase, words, a, l, r, n, score."""
    totals = counts.where("words = 0").select("lang", F.col("n").alias("total"),
                                              F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    known = counts.where("words > 0")
    first = known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    cuts = (known.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumns({"first": F.expr("substring_index(phrase, ' ', k)"),
                          "rest": F.expr("substring_index(phrase, ' ', k - words)"),
                          "part": F.pmod(F.hash("phrase"), F.lit(PARTS))}))
    scored = (cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(totals, ["lang", "part"])
              .withColumn("score", association(F.col("n"), F.col("total"), F.col("l"), F.col("r"))))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return (scored.groupBy("lang", "phrase", "words", F.col("n").alias("a"), F.col("total").alias("n")).agg(weakest)
            .select("lang", "phrase", "words", "a", "cut.l", "cut.r", "n", "cut.score"))


def inside_longer(counts: DataFrame) -> DataFrame:
    """The phrases within longer ones and the count of the most frequent of these: lang, phrase, longer."""
    parts = counts.where("words > 2").withColumn("parts", F.split("phrase", " "))
    inner = F.expr("""explode(flatten(transform(sequence(2, words - 1), size ->
        transform(sequence(1, words - size + 1), start -> array_join(slice(parts, start, size), ' ')))))""")
    return parts.select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def find_phrases(docs: DataFrame, least: int = 100, top: int = 2000, share: int = 100,
                 filter_bits: int = FILTER_BITS) -> DataFrame:
    """The phrases of two to five words that hold together best, ``top`` for each language.

    Returns lang, rank, phrase, a, l, r, n, score: a phrase occurs a times among n words
    of its language (at least ``least`` times), and its parts l and r times where the cut
    between them scores lowest. Phrases are left out of which ``share`` percent or more
    lie within one longer phrase. Words compare without regard to the case of A-Z; null
    texts have none, and a null language is ``und``. Repeated rows count each time. An
    empty table gives no rows. Columns other than lang and text are not read.
    """
    docs = docs.select("lang", "text")
    counted = keep(windows(docs, frequent_bits(docs, least, filter_bits)), "windows")
    counts = keep(phrase_counts(counted, least), "phrases")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (score(counts).join(inside_longer(counts), ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a")))
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
