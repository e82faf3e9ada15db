"""Fill-in-the-middle: move the middle of a document behind its prefix and suffix.

A document is cut into lines; its prefix and suffix end and begin at two of them,
drawn from a hash of its id. The text is never rebuilt as one value: it travels as
pieces of whole lines, keyed by document and place in the output. One shuffle
brings a document's pieces together in output order, so that they are digested or
written as they stream by. Restoring reads the markers in that stream, gives each
piece its place in the source text and sorts again, without another shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PREFIX, SUFFIX, MIDDLE = MARKERS = b"<P>", b"<S>", b"<M>"
# Output order of the sections prefix, middle and suffix, by form.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
SECTION_MARKERS = (PREFIX, MIDDLE, SUFFIX)
# Bytes of a piece, unless one line is longer.
PIECE = 1 << 16
DETAILS = "form string, n long, prefix_chars long, middle_chars long"
PIECES = f"doc_id long, source binary, {DETAILS}, place int, last boolean, piece binary"
# Rows handled at a time.
GROUP = 64


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers from the hash of the id; a null id counts as empty text."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4)]


def cut_lines(text: bytes, start: int, end: int, size: int = PIECE) -> Iterator[bytes]:
    """The bytes from start to end in pieces of whole lines; only a line longer than ``size`` is cut, between characters."""
    while end - start > size:
        cut = text.rfind(b"\n", start, start + size) + 1
        if not cut:
            cut = start + size
            while text[cut] & 0xC0 == 0x80:
                cut -= 1
        yield text[start:cut]
        start = cut
    yield text[start:end]


def count_characters(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def arrange(doc_id: int | None, text: bytes, seed: int, rate: int, spm_rate: int) -> tuple[tuple, list[bytes]]:
    """Form, lines, characters of prefix and middle, and the output in pieces; a marker stands only at a piece's start."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x0A) + 1
    if text and not text.endswith(b"\n"):
        ends = np.append(ends, len(text))
    n = len(ends)
    first, second, chance, order = draws(doc_id, seed)
    if not text or chance % 100 >= rate or any(marker in text for marker in MARKERS):
        return ("plain", n, None, None), list(cut_lines(text, 0, len(text)))
    low, high = (int(ends[k - 1]) if k else 0 for k in sorted((first % (n + 1), second % (n + 1))))
    form = "spm" if order % 100 < spm_rate else "psm"
    pieces = []
    for section in ORDERS[form]:
        start, end = ((0, low), (low, high), (high, len(text)))[section]
        head, *rest = cut_lines(text, start, end)
        pieces += [SECTION_MARKERS[section] + head, *rest]
    return (form, n, count_characters(text[:low]), count_characters(text[low:high])), pieces


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def output_pieces(docs: DataFrame, seed: int = 7, rate: int = 100, spm_rate: int = 50) -> DataFrame:
    """The output of every document in pieces: doc_id, source, form, n, prefix_chars, middle_chars, place, last, piece.

    All pieces of a document lie in one partition, in order of ``place``; joined
    they are its output. ``rate`` percent of the documents are changed, and of these
    ``spm_rate`` percent begin with the suffix. Null and empty texts, and texts that
    hold a marker, stay plain. ``source``, the digest of the text, tells apart different
    documents of one id; equal rows each give their pieces, one beside the other.
    An empty table gives no pieces. Columns other than doc_id and text are not read.
    """
    schema = to_arrow_schema(StructType.fromDDL(PIECES))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), GROUP):
                ids, texts = batch.slice(start, GROUP).columns
                rows = []
                for doc_id, text in zip(ids.to_pylist(), texts.cast(pa.large_binary()).to_pylist()):
                    details, pieces = arrange(doc_id, text or b"", seed, rate, spm_rate)
                    source = sha256(text or b"").digest()
                    rows += [(doc_id, source, *details, place, place == len(pieces) - 1, piece)
                             for place, piece in enumerate(pieces)]
                yield _batch(rows, schema)

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)
            .repartition("doc_id", "source").sortWithinPartitions("doc_id", "source", "place"))


def _stream(frame: DataFrame, columns: str, reader: Callable[[], Callable[..., list[tuple]]]) -> DataFrame:
    """Pass each partition's rows in order to a function made for it, and return the rows that it gives for each."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = reader()
        for batch in batches:
            for start in range(0, len(batch), GROUP):
                rows = zip(*(column.to_pylist() for column in batch.slice(start, GROUP).columns))
                yield _batch([made for row in rows for made in read(*row)], schema)

    return frame.mapInArrow(streamed, columns)


def output_texts(pieces: DataFrame) -> DataFrame:
    """The pieces of :func:`output_pieces` joined to one row per document: doc_id, form, text."""
    def reader():
        parts = {}

        def read(doc_id, source, form, n, prefix_chars, middle_chars, place, last, piece):
            if not place:
                parts.clear()
            parts[place] = piece
            return [(doc_id, form, b"".join(parts.values()))] if last else []
        return read

    return _stream(pieces, "doc_id long, form string, text binary", reader).withColumn("text", F.col("text").cast("string"))


def source_pieces(pieces: DataFrame) -> DataFrame:
    """Give the output's pieces their place in the source text, and follow each document by a row with the output's digest.

    Only the markers in the output and its form are used. ``section`` is 0 for the
    prefix, 1 for the middle, 2 for the suffix and 3 for the row of the digest, one for
    each copy of the document. Sorted by section and place, the pieces are the source text.
    """
    def reader():
        document, digest, section, latest = None, None, 0, -1

        def read(doc_id, source, form, n, prefix_chars, middle_chars, place, last, piece):
            nonlocal document, digest, section, latest
            if document != (doc_id, source):
                document, digest, section, latest = (doc_id, source), sha256(), 0, -1
            key, details, rows = (doc_id, source), (form, n, prefix_chars, middle_chars), []
            if place != latest:
                latest = place
                digest.update(piece)
                if form != "plain" and piece[:3] in MARKERS:
                    section, piece = SECTION_MARKERS.index(piece[:3]), piece[3:]
                rows.append((*key, section, place, piece, *details, None))
            if last:
                rows.append((*key, 3, 0, None, *details, digest.hexdigest()))
            return rows
        return read

    return _stream(pieces, f"doc_id long, source binary, section int, place int, piece binary, {DETAILS}, "
                           "output_sha256 string", reader)


def digests(pieces: DataFrame) -> DataFrame:
    """One row per document: doc_id, n, form, prefix_chars, middle_chars and the SHA-256 of output and restored text.

    Takes the pieces of :func:`output_pieces`. However long a document is, a task holds a few of its pieces at a time.
    """
    def reader():
        document, digest = None, None

        def read(doc_id, source, section, place, piece, form, n, prefix_chars, middle_chars, output_sha256):
            nonlocal document, digest
            if document != (doc_id, source):
                document, digest = (doc_id, source), sha256()
            if section < 3:
                digest.update(piece)
                return []
            return [(doc_id, n, form, prefix_chars, middle_chars, output_sha256, digest.hexdigest())]
        return read

    return _stream(source_pieces(pieces).sortWithinPartitions("doc_id", "source", "section", "place"),
                   "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, "
                   "restored_sha256 string", reader)
