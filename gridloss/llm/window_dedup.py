"""Removal of word passages that stand in more than one place.

Level-wise doubling: the corpus is searched for repeated windows of half the length first.
Only where such a window is repeated is it extended to twice its length, and these longer
windows are searched in turn.  Most text is unique and drops out at the first level.

At the first level not every half-length window is looked up.  Each full window stands for
itself by the half with the lowest hash, which is the same wherever the window stands; so
about one position in ten is announced and no repeat is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridloss.llm.repeats import PACKED, Corpus, chosen_seeds, lowest_seeds, pack_positions
from gridloss.llm.textbytes import Texts, Words, find_words, prefix_sums, slices, span_hash, word_hashes
from gridloss.sources.tables import read_table

WINDOW_WORDS = 35


def _levels(texts: Texts, size: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray] | None:
    """Words, sums of their hashes, seeds of half the window, and each window's lowest seed."""
    words = find_words(texts)
    if len(words.starts) < size:
        return None
    sums = prefix_sums(word_hashes(texts.data, words))
    half = (size + 1) // 2
    starts = np.arange(len(words.starts) - half + 1)
    seeds = span_hash(sums, starts, starts + half)
    return words, sums, seeds, lowest_seeds(seeds, words.first, size, half)


def _positions(at: np.ndarray, first: np.ndarray, row: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document ids of word positions, and the positions within their documents."""
    owner = np.searchsorted(first, at, "right") - 1
    return ids[row + owner], (at - first[owner]).astype(np.int32)


def repeated_windows(corpus: Corpus, size: int) -> DataFrame:
    """Answers for all windows of ``size`` words whose word sequence also starts elsewhere."""

    def halves(batch: pa.RecordBatch) -> Iterator[tuple]:
        ids = batch.column("doc_id").to_numpy()
        for texts in slices(batch.column("text")):
            if level := _levels(texts, size):
                words, _, seeds, low = level
                at = chosen_seeds(seeds, low)
                yield seeds[at], *_positions(at, words.first, texts.row, ids)

    buckets = corpus.buckets

    def wholes(table: pa.Table, repeated: list[np.ndarray]) -> pa.Table:
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32))]
        for batch in table.to_batches():
            ids = batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)
            for texts in slices(batch.column("text")):
                if not (level := _levels(texts, size)):
                    continue
                words, sums, seeds, low = level
                alive = [words.first[i] + at for i, at in enumerate(repeated[texts.row : texts.row + len(texts.offsets) - 1])]
                alive = np.concatenate(alive)
                keys = np.unique(seeds[alive[alive < len(seeds)]])
                if len(keys):
                    near = np.minimum(np.searchsorted(keys, low), len(keys) - 1)
                    at = np.flatnonzero((keys[near] == low) & (low != 0))
                    found.append((span_hash(sums, at, at + size), *_positions(at, words.first, texts.row, ids)))
            repeated = repeated[len(batch) :]
        return pack_positions(*map(np.concatenate, zip(*found)), buckets)

    longer = corpus.revisit(corpus.settle(corpus.announce(halves), screen=True), wholes, PACKED)
    return corpus.settle(longer)


def _kept(texts: Texts, windows: list[np.ndarray], size: int) -> tuple[list[int], list[int], list[bytes]]:
    """Per text: its words, how many are covered by ``windows``, and the others joined by spaces."""
    words = find_words(texts)
    n = len(words.starts)
    edges = np.zeros(n + size + 1, np.int64)
    for first, end, at in zip(words.first, words.first[1:], windows):
        at = first + at[at <= end - first - size]
        np.add.at(edges, at, 1)
        np.add.at(edges, at + size, -1)
    keep = np.cumsum(edges)[:n] == 0
    data, starts, ends = texts.data.tobytes(), words.starts.tolist(), words.ends.tolist()
    gone = np.r_[0, np.cumsum(~keep)][words.first]
    kept = [
        b" ".join([data[starts[i] : ends[i]] for i in (np.flatnonzero(keep[a:b]) + a).tolist()])
        for a, b in zip(words.first[:-1], words.first[1:])
    ]
    return np.diff(words.first).tolist(), np.diff(gone).tolist(), kept


def remove_repeated_windows(docs: DataFrame, size: int = WINDOW_WORDS, digest: bool = False) -> DataFrame:
    """Documents without the words of any ``size``-word window that also starts elsewhere.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are runs
    without white space (space and the bytes 0x09 to 0x0D) and are compared as they are.
    Both places of a repeat lose it, within one document too; windows are judged on the
    texts as given.  Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept
    words joined by one space; with ``digest``, their SHA-256 as ``kept_sha256`` instead.

    NULL and empty texts have no words.  A repeated row is a repeat of its whole text.  Rows
    without an id keep their text and count for no other row.  Ids are expected to name one
    text; rows that share an id lose the words that either of them would lose.
    """
    corpus = Corpus(docs)

    def removed(table: pa.Table, windows: list[np.ndarray]) -> pa.Table:
        counts, gone, kept = [], [], []
        for batch in table.to_batches():
            for texts in slices(batch.column("text")):
                some = _kept(texts, windows[texts.row : texts.row + len(texts.offsets) - 1], size)
                for whole, part in zip((counts, gone, kept), some):
                    whole += part
            windows = windows[len(batch) :]
        last = [hashlib.sha256(k).hexdigest() for k in kept] if digest else [k.decode() for k in kept]
        return pa.table({"doc_id": table.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                         "n_removed": pa.array(gone, pa.int64()), name: pa.array(last, pa.string())})

    name = "kept_sha256" if digest else "text"
    return corpus.revisit(
        repeated_windows(corpus, size), removed, f"doc_id long, n_words long, n_removed long, {name} string"
    )


def window_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many stand in repeated 35-word passages, and what is left."""
    return remove_repeated_windows(read_table(spark, root, "documents"), digest=True)
