"""Remove passages that an earlier document has too, found by windows of doubling length.

A long window can only be repeated if the shorter windows in it are. The first
level looks at short windows, and of those only at one in each long window: the
one with the least hash, which is the same in every copy. Each level then
extends what was repeated to twice the length (less an overlap, where the wanted
length is no power of two), until the wanted length is reached; documents
without repeated windows are not read again. Short windows are compared by a
64-bit hash, those of the wanted length by another 32 bits too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm import texts
from logtally.llm.storage import keep
from logtally.llm.texts import Texts, Words

SHORTEST = 8
NO_ID = -(1 << 63)
#: Gives windows of the wanted length their second hash.
SECOND_FACTOR = 0xD6E8FEB86659FD93


def lengths(wanted: int) -> list[int]:
    """Window lengths from short to long, each at most twice the one before: 7 and 13 for 13."""
    ladder = [wanted]
    while ladder[0] > SHORTEST:
        ladder.insert(0, (ladder[0] + 1) // 2)
    return ladder


def chosen(hashes: np.ndarray, words: Words, short: int, long: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the long windows, for each the start of its short window with the least hash, and the short hashes."""
    windows = texts.hash_windows(hashes, short)
    starts = np.flatnonzero(texts.within_rows(words, long))
    least = starts.copy()
    for i in range(1, long - short + 1):
        closer = windows[starts + i] < windows[least]
        least[closer] = starts[closer] + i
    return starts, least, windows


def per_slice(find: Callable[[Texts, Words, np.ndarray, list], tuple[np.ndarray, ...]], marked: bool):
    """A function for ``mapInArrow`` that emits (key, hash) for what ``find`` finds: rows and hashes, one or two each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for part in texts.slices(batch.column("text")):
                words = texts.split_words(part)
                hashes = texts.hash_words(part, words)
                size = len(part.offsets) - 1
                marks = batch.column("marks").slice(part.first_row, size) if marked else None
                rows, *found = find(part, words, hashes, marks)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[part.first_row + rows]), *[pa.array(own.view(f"i{own.itemsize}")) for own in found]],
                    ["key", "hash", "second_hash"][:1 + len(found)])

    return run


def keyed(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One value for a row and a hash, to look up pairs of them."""
    return texts.mix(hashes + texts.mix(rows.astype(np.uint64)))


def marked_keys(marks: pa.Array) -> np.ndarray:
    """Sorted ``keyed`` values of the hashes listed for each row."""
    counts = np.nan_to_num(marks.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    return np.sort(keyed(np.repeat(np.arange(len(marks)), counts), marks.flatten().to_numpy().view(np.uint64)))


def is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def first_windows(short: int, long: int):
    def find(part, words, hashes, marks):
        _, least, windows = chosen(hashes, words, short, long)
        least = np.unique(least)
        return words.rows()[least], windows[least]

    return per_slice(find, marked=False)


def longer_windows(short: int, long: int, first: bool, last: bool):
    """Windows of ``long`` words whose short windows are marked: the chosen one after the first level, else both ends.

    At the last level they get a second hash.
    """

    def find(part, words, hashes, marks):
        starts, least, windows = chosen(hashes, words, short, long)
        rows, known = words.rows(), marked_keys(marks)
        if first:
            starts = starts[is_in(keyed(rows[least], windows[least]), known)]
        else:
            ends = starts + long - short
            starts = starts[is_in(keyed(rows[starts], windows[starts]), known)
                            & is_in(keyed(rows[ends], windows[ends]), known)]
        found = [texts.hash_windows(hashes, long)[starts]]
        if last:
            found.append((texts.hash_windows(hashes, long, SECOND_FACTOR)[starts] >> np.uint64(32)).astype(np.uint32))
        return rows[starts], *found

    return per_slice(find, marked=True)


def marks_of(windows: DataFrame, last: bool) -> DataFrame:
    """For each document its windows that another document has too; at the last level, an earlier one.

    The windows are written once, instead of being sought again for each side of
    the join. Their owners are written before they are joined, so that Spark can
    split the join where very many documents share a window.
    """
    windows = keep(windows, "windows")
    same = windows.drop("key").columns
    owners = windows.groupBy(*same).agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    shared = windows.join(keep(owners.drop("high"), "shared-windows"), same)
    marks = (shared.where("low < key") if last else shared).groupBy("key").agg(F.collect_set("hash").alias("marks"))
    return keep(marks, "repeated-windows")


def remove_repeated(docs: DataFrame, window: int = 13) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and SHA-256 of the kept words joined by spaces.

    A word is removed if a window of ``window`` words over it also occurs in a
    document with a smaller doc_id. Windows are judged on the input. Null and
    empty texts have no words; a long text is read whole, at once. Other columns
    are ignored, whatever their names, and an empty table gives an empty result.
    Rows that share a doc_id count as one document, and a null doc_id as the smallest.
    """
    return cleaned(docs, window).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def cleaned(docs: DataFrame, window: int) -> DataFrame:
    """doc_id, n_words, n_removed and ``kept``, the words that are left joined by spaces."""
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    ladder = lengths(window)
    if len(ladder) == 1:
        ladder = [window, window]
    found = rows.mapInArrow(first_windows(*ladder[:2]), "key long, hash long")
    for level, (short, long) in enumerate(zip(ladder, ladder[1:])):
        candidates = rows.join(marks_of(found, last=False), "key", "left").where(F.size("marks") > 0)
        last = level == len(ladder) - 2
        found = candidates.mapInArrow(longer_windows(short, long, level == 0, last),
                                      "key long, hash long" + ", second_hash int" * last)
    repeated = rows.join(marks_of(found, last=True), "key", "left")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch.column("text")):
                size = len(part.offsets) - 1
                words = texts.split_words(part)
                hashes = texts.hash_words(part, words)
                starts = np.flatnonzero(texts.within_rows(words, window))
                known = marked_keys(batch.column("marks").slice(part.first_row, size))
                starts = starts[is_in(keyed(words.rows()[starts], texts.hash_windows(hashes, window)[starts]), known)]
                change = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + window, -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = []
                for row in range(size):
                    own = part.data[part.offsets[row]:part.offsets[row + 1]].tobytes().split()
                    left = ~gone[words.first[row]:words.first[row + 1]]
                    kept.append(b" ".join(own if left.all() else [own[i] for i in np.flatnonzero(left)]).decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(part.first_row, size), pa.array(np.diff(words.first)),
                     pa.array(texts.count_marked(gone, words.first)), pa.array(kept, pa.string())],
                    ["key", "n_words", "n_removed", "kept"])

    done = repeated.mapInArrow(clean, "key long, n_words long, n_removed long, kept string")
    return done.select(F.nullif("key", F.lit(NO_ID)).alias("doc_id"), "n_words", "n_removed", "kept")
