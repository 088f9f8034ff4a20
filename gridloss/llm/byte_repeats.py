"""Removal of byte strings that an earlier document already holds.

The core is an enhanced suffix array: sorted suffixes with the length of the prefix each
shares with its neighbour.  Scanning it with a stack gives the tree of common-prefix
intervals.  An interval whose occurrences are preceded by different bytes cannot be
extended to the left: it is a maximal repeat, and the interval lists all its occurrences.

A suffix array of a whole corpus has no place to live, so text is thinned out first:

1. Every window of ``size`` bytes is represented by its seed with the lowest hash.
   Consecutive windows with the same seed form a stretch.  Only stretches whose seed
   occurs again go on.
2. Equal windows have equal seeds, so stretches meet by seed.  There, stretches with the
   same bytes are settled by their smallest document, and the suffix array is built over
   what is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridloss.llm.repeats import GATHERED, Corpus, joined, pack_answers, packed_rows, packed_table, sliding
from gridloss.llm.textbytes import SLICE_BYTES, Texts, byte_sums, slices, span_hash, window_owner
from gridloss.sources.tables import read_table

REPEAT_BYTES = 50
SEED_BYTES = 20
# Suffixes sorted at a time.
SUFFIXES = 1 << 15

_STRETCHES = "bucket int, doc binary, at binary, weight binary, text binary"
_SPANS = "home int, doc binary, at binary, weight binary"


class Stretches(NamedTuple):
    """Runs of windows with one lowest seed: first window, number of windows, text and seed hash."""

    starts: np.ndarray
    counts: np.ndarray
    owner: np.ndarray
    seeds: np.ndarray


def find_stretches(texts: Texts, size: int, seed: int) -> Stretches | None:
    windows, owner = window_owner(texts.offsets, size)
    if not len(windows):
        return None
    sums = byte_sums(texts.data)
    at = np.arange(len(texts.data) - seed + 1)
    hashes = span_hash(sums, at, at + seed)
    # The position in the low bits makes the first of equal seeds the lowest one.
    bits = np.uint64(max(22, len(hashes).bit_length()))
    lowest = sliding(hashes >> bits << bits | at.astype(np.uint64), size - seed + 1, np.minimum)
    chosen = (lowest[windows] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(chosen), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return Stretches(windows[first], np.diff(np.r_[first, len(chosen)]), owner[first], hashes[chosen[first]])


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of all spans, one after the other."""
    ends = np.cumsum(lengths)
    return data[np.arange(int(lengths.sum())) + np.repeat(starts - ends + lengths, lengths)]


def common_prefix_intervals(shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Intervals (first, last, length) of suffixes whose common prefix has ``least`` bytes or more.

    ``shared[i]`` is the prefix length that sorted suffixes i - 1 and i have in common.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*shared.tolist(), 0]):
        first = i - 1
        while stack and stack[-1][1] > length:
            first, depth = stack.pop()
            yield first, i - 1, depth
        if length >= least and (not stack or stack[-1][1] < length):
            stack.append((first, length))


def maximal_repeats(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, begins: np.ndarray, least: int
                    ) -> Iterator[tuple[np.ndarray, int]]:
    """Maximal repeats of ``least`` bytes or more: the suffixes that have it, and its length.

    Suffix i is ``data[starts[i]:ends[i]]`` in a text that begins at ``begins[i]``.  What
    precedes a text differs from everything.
    """
    if len(starts) < 2:
        return
    width = -(-int((ends - starts).max()) // 8) * 8
    at = starts[:, None] + np.arange(width)
    rows = np.where(at < ends[:, None], data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8)
    order = np.lexsort(rows.view(">u8").T[::-1])
    rows, lengths = rows[order], (ends - starts)[order]
    differ = rows[1:] != rows[:-1]
    same = np.where(differ.any(1), differ.argmax(1), width)
    shared = np.r_[0, np.minimum(same, np.minimum(lengths[1:], lengths[:-1]))]
    before = np.where(starts > begins, data[starts - 1].astype(np.int64), -1 - np.arange(len(starts)))[order]
    # changes[j] - changes[i] > 0 if the preceding byte is not the same from i to j.
    changes = np.cumsum(np.r_[0, before[1:] != before[:-1]])
    for first, last, length in common_prefix_intervals(shared, least):
        if changes[last] > changes[first]:
            yield order[first : last + 1], length


class Bucket(NamedTuple):
    """Stretches that may share windows: where each stands and the hash of its bytes, and every distinct text once."""

    docs: np.ndarray
    ats: np.ndarray
    whole: np.ndarray
    texts: np.ndarray
    keys: np.ndarray
    counts: np.ndarray


def _few(lengths: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive items with about ``most`` bytes together."""
    ends = np.cumsum(lengths)
    cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(most, int(ends[-1]) if len(ends) else 0, most)), len(ends)])
    return (slice(a, b) for a, b in zip(cuts[:-1], cuts[1:]))


def gather_bucket(pieces: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], size: int) -> Bucket:
    """Stretches from pieces of (documents, positions, window counts, text); copies of a text are let go at once."""
    seen = np.zeros(0, np.uint64)
    places, texts, kept = [], [], []
    for docs, ats, counts, data in pieces:
        lengths = counts + size - 1
        ends = np.cumsum(lengths)
        whole = span_hash(byte_sums(data), ends - lengths, ends)
        places.append((docs, ats, whole))
        keys, first = np.unique(whole, return_index=True)
        fresh = first[~np.isin(keys, seen, assume_unique=True)]
        seen = np.concatenate([seen, whole[fresh]])
        texts.append(_gather(data, (ends - lengths)[fresh], lengths[fresh]))
        kept.append(counts[fresh])
    return Bucket(*map(np.concatenate, zip(*places)), np.concatenate(texts), seen, np.concatenate(kept))


def _repeated_windows(data: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that occur more than once, equal ones together, and where each such group begins."""
    lengths = counts + size - 1
    hashes = []
    for some in _few(lengths, SLICE_BYTES):
        at = int(lengths[: some.start].sum())
        part = data[at : at + int(lengths[some].sum())]
        windows, _ = window_owner(np.r_[0, np.cumsum(lengths[some])], size)
        hashes.append(span_hash(byte_sums(part), windows, windows + size))
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    same = hashes[1:] == hashes[:-1]
    again = np.r_[False, same] | np.r_[same, False]
    return order[again], np.flatnonzero(~np.r_[False, same][again])


def _parts(edges: np.ndarray, most: int) -> Iterator[tuple[int, int, bool]]:
    """Groups between ``edges`` in runs of up to ``most`` items; a larger group is cut (True)."""
    at = 0
    while at < len(edges) - 1:
        begin = int(edges[at])
        to = int(np.searchsorted(edges, begin + most, "right")) - 1
        if to > at:
            yield begin, int(edges[to]), False
        else:
            to = at + 1
            yield begin, int(edges[to]), True
        at = to


def repeated_in_earlier(bucket: Bucket, size: int, most: int = SUFFIXES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans (documents, positions, lengths) of stretches that a document with a smaller id holds.

    Suffixes are sorted up to ``most`` at a time.  Those that begin with the same window stay
    together, and all repeats lie among them.  If they are too many, each part of them also
    gets the suffix of the earliest document, from which the others lose their bytes.
    """
    docs, ats, whole, data, keys, counts = bucket
    # Copies of a whole text: all but those in its earliest document go.
    order = np.lexsort((docs, whole))
    docs, ats, whole = docs[order], ats[order], whole[order]
    first = np.flatnonzero(np.r_[True, whole[1:] != whole[:-1]])
    text = np.argsort(keys)
    earliest = np.repeat(docs[first], np.diff(np.r_[first, len(docs)]))
    copied = docs > earliest
    lengths = counts + size - 1
    owner = np.repeat(text, np.diff(np.r_[first, len(docs)]))
    found = [(docs[copied], ats[copied], lengths[owner[copied]])]

    holder = np.empty(len(keys), np.int64)
    holder[text] = docs[first]
    begins = np.cumsum(lengths) - lengths
    before = np.cumsum(counts) - counts
    windows, groups = _repeated_windows(data, counts, size)
    parts = list(_parts(np.r_[groups, len(windows)], most))
    cut = np.zeros(int(counts.sum()) + 1, bool)
    for a, b, large in parts:
        cut[windows[a:b] + 1] = large
    spans = []
    for a, b, large in parts:
        of = np.searchsorted(before, windows[a:b], "right") - 1
        starts = begins[of] + windows[a:b] - before[of]
        # A repeat that continues one among too many suffixes is reported from here on.
        opens = np.where(cut[windows[a:b]], starts, begins[of])
        pieces = [np.arange(b - a)]
        if large:
            least = int(np.argmin(holder[of]))
            opens[least] = starts[least]
            pieces = [np.r_[least, np.setdiff1d(np.arange(i, min(i + most, b - a)), least)] for i in range(0, b - a, most)]
        for some in pieces:
            s, o = starts[some], of[some]
            for at, length in maximal_repeats(data, s, begins[o] + lengths[o], opens[some], size):
                held = holder[o[at]]
                at = at[held > held.min()]
                if len(at):
                    # One place more per text keeps spans of neighbours apart.
                    spans.append((s[at] + o[at], s[at] + o[at] + length))
    if spans:
        starts, ends = map(np.concatenate, zip(*spans))
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], np.maximum.accumulate(ends[order])
        run = np.flatnonzero(np.r_[True, starts[1:] > ends[:-1]])
        starts, ends = starts[run], ends[np.r_[run[1:], len(ends)] - 1]
        apart = begins + np.arange(len(begins))
        of = np.searchsorted(apart, starts, "right") - 1
        # Each span counts wherever the earliest document has that text.
        left = np.flatnonzero(~copied)
        rank = np.empty(len(keys), np.int64)
        rank[text] = np.arange(len(keys))
        low, high = (np.searchsorted(left, np.r_[first, len(docs)][rank[of] + i]) for i in (0, 1))
        times = high - low
        place = left[np.arange(int(times.sum())) + np.repeat(low - np.cumsum(times) + times, times)]
        found.append((docs[place], ats[place] + np.repeat(starts - apart[of], times), np.repeat(ends - starts, times)))
    return tuple(map(np.concatenate, zip(*found)))


def earlier_spans(corpus: Corpus, size: int, seed: int) -> DataFrame:
    """Spans of every document that are covered by strings of ``size`` bytes of earlier documents."""
    buckets, homes = corpus.buckets, corpus.homes

    def seeds(batch: pa.RecordBatch) -> Iterator[tuple]:
        ids = batch.column("doc_id").to_numpy()
        for texts in slices(batch.column("text")):
            if found := find_stretches(texts, size, seed):
                at = found.starts - texts.offsets[found.owner]
                yield found.seeds, ids[texts.row + found.owner], at.astype(np.int32)

    def stretches(table: pa.Table, repeated: list[np.ndarray]) -> pa.Table:
        parts = []
        for batch in table.to_batches():
            ids = batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)
            for texts in slices(batch.column("text")):
                if found := find_stretches(texts, size, seed):
                    some = repeated[texts.row : texts.row + len(texts.offsets) - 1]
                    alive = np.concatenate([a + at for a, at in zip(texts.offsets, some)])
                    live = np.isin(found.starts, alive)
                    starts, counts, owner, hashes = (x[live] for x in found)
                    to = (hashes % np.uint64(buckets)).astype(np.int32)
                    order = np.argsort(to, kind="stable")
                    lengths = (counts + size - 1)[order]
                    text = _gather(texts.data, starts[order], lengths)
                    cuts = np.r_[0, np.cumsum(lengths)]
                    packed = packed_table("bucket", to, {
                        "doc": ids[texts.row + owner], "at": starts - texts.offsets[owner], "weight": counts})
                    rows = np.r_[0, np.cumsum([len(w.as_py()) for w in packed.column("weight")])].astype(int)
                    blobs = [pa.compress(text[cuts[a] : cuts[b]].tobytes(), "zstd", asbytes=True) for a, b in zip(rows[:-1], rows[1:])]
                    parts.append(packed.append_column("text", pa.array(blobs, pa.binary())))
            repeated = repeated[len(batch) :]
        empty = pa.table({"bucket": pa.array([], pa.int32()), **{n: pa.array([], pa.binary()) for n in ("doc", "at", "weight", "text")}})
        return pa.concat_tables([empty, *parts])

    def unpacked(rows: Iterator[dict]) -> Iterator[tuple]:
        held, bytes_held = [], 0
        for row in rows:
            counts = joined([row], "weight").astype(np.int64)
            length = int(counts.sum()) + len(counts) * (size - 1)
            text = np.frombuffer(pa.decompress(row["text"], length, "zstd", asbytes=True), np.uint8)
            held.append((joined([row], "doc"), joined([row], "at").astype(np.int64), counts, text))
            bytes_held += length
            if bytes_held >= SLICE_BYTES:
                yield tuple(map(np.concatenate, zip(*held)))
                held, bytes_held = [], 0
        if held:
            yield tuple(map(np.concatenate, zip(*held)))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, spans = [], 0
        for _, group in groupby(packed_rows(batches), lambda r: r["bucket"]):
            held.append(repeated_in_earlier(gather_bucket(unpacked(group), size), size))
            spans += len(held[-1][0])
            if spans >= GATHERED:
                yield from pack_answers(homes, *map(np.concatenate, zip(*held))).to_batches()
                held, spans = [], 0
        if spans:
            yield from pack_answers(homes, *map(np.concatenate, zip(*held))).to_batches()

    near = corpus.revisit(corpus.settle(corpus.announce(seeds), screen=True), stretches, _STRETCHES)
    return near.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(settle, _SPANS)


def remove_earlier_bytes(docs: DataFrame, size: int = REPEAT_BYTES, digest: bool = False) -> DataFrame:
    """Documents without the bytes of any ``size``-byte string that an earlier document holds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts are UTF-8
    bytes, matches never cross documents, and strings are judged on the texts as given.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept``, the remaining bytes; with ``digest``, their SHA-256 as ``kept_sha256`` instead.

    NULL and empty texts have no bytes.  Rows without an id keep their text and count for no
    other row.  Rows that repeat an id are one document: they lose what either would lose,
    but not what only they share.  ``size`` must lie between 20 and 128.
    """
    corpus = Corpus(docs)

    def removed(table: pa.Table, spans: list[np.ndarray], lengths: list[np.ndarray]) -> pa.Table:
        rows = []
        for text, ats, sizes in zip(table.column("text"), spans, lengths):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            edges = np.zeros(len(data) + 2, np.int64)
            np.add.at(edges, np.minimum(ats, len(data)), 1)
            np.add.at(edges, np.minimum(ats + sizes, len(data)), -1)
            gone = np.cumsum(edges)[: len(data)] > 0
            kept = data[~gone].tobytes()
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest() if digest else kept))
        counts = list(zip(*rows))
        last = pa.array(counts[3], pa.string() if digest else pa.binary())
        return pa.table({"doc_id": table.column("doc_id"), **{
            n: pa.array(c, pa.int64()) for n, c in zip(("n_bytes", "n_removed", "n_spans"), counts)}, name: last})

    name, kind = ("kept_sha256", "string") if digest else ("kept", "binary")
    return corpus.revisit(earlier_spans(corpus, size, min(SEED_BYTES, size)), removed,
                          f"doc_id long, n_bytes long, n_removed long, n_spans long, {name} {kind}", sized=True)


def byte_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, how many stand in earlier documents, and what is left."""
    return remove_earlier_bytes(read_table(spark, root, "documents"), digest=True)
