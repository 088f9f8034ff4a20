"""Fill-in-the-middle examples: documents cut at line ends, with the middle moved to the end.

Where a document's cuts lie depends on how many lines it has.  A rolling hash divides texts
into chunks that depend on their content alone, so copied passages give the same chunks.  A
worker keeps a summary of each chunk it has seen, its line ends and characters, under the
chunk's bytes; a shared chunk is compared with the stored bytes and never counted again.
Added up, the summaries give a document's lines, and name the one chunk that holds a cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.llm.textbytes import Texts, byte_sums, powers, slices
from gridloss.sources.tables import read_table

SEED = "7"
# Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

WINDOW_BYTES = 32
# A chunk ends where the top bits of the hash are 0: after about 2 KB.
TOP_BITS = 11
LEAST_CHUNK = 256
# Bytes of chunks whose summaries a worker remembers.
REMEMBERED_BYTES = 1 << 26

_NOT_FIRST = bytes(range(0x80, 0xC0))  # bytes that continue a UTF-8 character
_INVERSE = pow(0x9E3779B97F4A7C15, -1, 1 << 64)


def count_characters(data: bytes) -> int:
    """Code points that start in ``data``, which may end inside one."""
    return len(data.translate(None, _NOT_FIRST))


def chunk_ends(texts: Texts) -> np.ndarray:
    """Places in ``texts`` at which a chunk may end, by the bytes before them."""
    if len(texts.data) < WINDOW_BYTES:
        return np.zeros(0, np.int64)
    sums = byte_sums(texts.data)
    hashes = (sums[WINDOW_BYTES:] - sums[:-WINDOW_BYTES]) * powers(_INVERSE, len(sums))[: len(sums) - WINDOW_BYTES]
    return np.flatnonzero(hashes >> np.uint64(64 - TOP_BITS) == 0) + WINDOW_BYTES


class ChunkCounts:
    """Line ends and characters of chunks, remembered by their content."""

    def __init__(self):
        self._known: dict[bytes, tuple[int, int]] = {}
        self._held = 0

    def of(self, chunk: bytes) -> tuple[int, int]:
        counts = self._known.get(chunk)
        if counts is None:
            if self._held > REMEMBERED_BYTES:
                self._known.clear()
                self._held = 0
            counts = self._known[chunk] = (chunk.count(b"\n"), count_characters(chunk))
            self._held += len(chunk)
        return counts


class Lines:
    """A document as chunks, with the line ends and characters up to each of them."""

    def __init__(self, text: bytes, ends: list[int], counts: ChunkCounts):
        self.text = text
        self.starts = [0, *ends]
        found = [counts.of(text[a:b]) for a, b in zip(self.starts, [*ends, len(text)])]
        self._newlines = [0, *accumulate(n for n, _ in found)]
        self._characters = [0, *accumulate(c for _, c in found)]
        #: Lines of the text; the last may lack its line end.
        self.n = self._newlines[-1] + (bool(text) and not text.endswith(b"\n"))

    def cut(self, lines: int) -> tuple[int, int]:
        """Bytes and characters of the first ``lines`` lines."""
        if not lines:
            return 0, 0
        if lines >= self.n:
            return len(self.text), self._characters[-1]
        chunk = int(np.searchsorted(self._newlines, lines)) - 1
        at = start = self.starts[chunk]
        for _ in range(lines - self._newlines[chunk]):
            at = self.text.index(b"\n", at) + 1
        return at, self._characters[chunk] + count_characters(self.text[start:at])


def _spaced(ends: np.ndarray, start: int, end: int) -> list[int]:
    """The chunk ends inside a document, from its start, at least ``LEAST_CHUNK`` apart."""
    kept, inside = [], ends[np.searchsorted(ends, start) : np.searchsorted(ends, end)]
    i = np.searchsorted(inside, start + LEAST_CHUNK)
    while i < len(inside):
        kept.append(int(inside[i]) - start)
        i = np.searchsorted(inside, inside[i] + LEAST_CHUNK)
    return kept


def fill_in_middle(
    docs: DataFrame, rate: int = 100, spm_share: int = 50, seed: str = SEED, marks: tuple[str, str, str] = MARKS
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``n`` is the number of lines.  ``rate`` percent of the documents are cut at two line
    ends; of these, ``spm_share`` percent put the suffix first (form 'spm'), the others the
    prefix ('psm').  What happens to a document depends on ``seed`` and its id alone, so rows
    that repeat an id and a text have the same output.  All other documents stay as they are
    (form 'plain', no character counts), and so do empty and NULL texts and texts that hold
    one of the ``marks``.  Rows without an id are treated alike.  Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    source = docs.select(
        "doc_id", "text", number(0).alias("a"), number(1).alias("b"),
        (number(2) % 100 < rate).alias("cut"), (number(3) % 100 < spm_share).alias("suffix_first"),
    )
    p, s, m = (mark.encode() for mark in marks)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts()
        for batch in batches:
            for texts in slices(batch.column("text")):
                rows = batch.slice(texts.row, len(texts.offsets) - 1)
                ends, data = chunk_ends(texts), texts.data.tobytes()
                draws = zip(*(rows.column(c).to_pylist() for c in ("a", "b", "cut", "suffix_first")))
                out = []
                for start, end, (a, b, cut, suffix_first) in zip(texts.offsets, texts.offsets[1:], draws):
                    text = data[start:end]
                    lines = Lines(text, _spaced(ends, start, end), counts)
                    if not text or not cut or p in text or s in text or m in text:
                        out.append((lines.n, "plain", None, None, text))
                        continue
                    first, last = sorted((a % (lines.n + 1), b % (lines.n + 1)))
                    (i, before), (j, until) = lines.cut(first), lines.cut(last)
                    parts = (s, text[j:], p, text[:i]) if suffix_first else (p, text[:i], s, text[j:])
                    out.append((lines.n, "spm" if suffix_first else "psm", before, until - before, b"".join([*parts, m, text[i:j]])))
                types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
                names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], names)

    schema = docs.select("doc_id").schema.add("n", "long").add("form", "string")
    schema = schema.add("prefix_chars", "long").add("middle_chars", "long").add("output", "string")
    return source.mapInArrow(transform, schema)


def original_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``."""
    parts = F.split(output, "|".join(re.escape(m) for m in marks), -1)
    part = lambda i: F.get(parts, F.lit(i))
    return (
        F.when(form == "psm", F.concat(part(1), part(3), part(2)))
        .when(form == "spm", F.concat(part(2), part(3), part(1)))
        .otherwise(output)
    )


def middle_filling_report(spark: SparkSession, root: str) -> DataFrame:
    """Cuts of every document, with digests of the output and of the text rebuilt from it."""
    return fill_in_middle(read_table(spark, root, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
