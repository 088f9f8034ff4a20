"""A language model of word pairs, with interpolated modified Kneser-Ney smoothing.

Spark counts words and pairs of neighbours over the training texts.  Pairs are counted in
their tasks first, then meet by their first word; the pairs of very common first words are
spread over all tasks.  The counts are stored in the session's work area as files of sorted
hashes, each a few million long, which workers map into memory to look words and pairs up.
The work area must therefore be a folder that workers can open, such as a network drive.

A token is a word in lower case (A-Z only) or the end of a document; the word before a
document's first is the end of another.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.llm.textbytes import Texts, find_words, lower_ascii, mix, slices, word_hashes
from gridloss.plans.workspace import new_run_folder
from gridloss.sources.tables import read_table

END = np.uint64(0xC3A5C85C97CB3127)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PREFIX = np.uint64(0xFFFF << 48)
# Tokens that a task counts before it passes the counts on.
COUNTED_TOKENS = 1 << 22
# Bytes of text whose tokens are found at once.
TOKEN_BYTES = 1 << 19
# Tokens behind one file of pairs, and words in one file of words, on average.
FILE_TOKENS = 1 << 22
FILE_WORDS = 1 << 20
# Pairs that start with a word as common as this are spread over all files.
COMMON_WORD = FILE_TOKENS // 4


class Model(NamedTuple):
    """Where the counts are, and what holds for all of them."""

    path: str
    tokens: int
    words: int
    word_bits: int
    pair_bits: int
    common: np.ndarray
    discounts: np.ndarray
    unknown: float


def local_folder(path: str) -> str:
    """``path`` as workers open it; an error if it is in a store that only Spark reaches."""
    parts = urlsplit(path)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"language models need a work area that workers can open as a folder, not {path}")
    return parts.path


def tokens_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, in order, and how many each text has."""
    data = lower_ascii(texts.data)
    words = find_words(texts)
    return np.insert(word_hashes(data, words), words.first[1:], END), np.diff(words.first) + 1


def pair_keys(first: np.ndarray, second: np.ndarray, common: np.ndarray) -> np.ndarray:
    """A hash of each pair.  Pairs with the same first word have the same top bits, common words aside."""
    pairs = mix(first * _FACTOR + second)
    keys = (first & _PREFIX) | (pairs >> np.uint64(16))
    if len(common):
        spread = common[np.minimum(np.searchsorted(common, first), len(common) - 1)] == first
        keys[spread] = pairs[spread]
    return keys


def add_up(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the sum of their counts, and where each stands in ``keys``."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else np.zeros(0, int)
    sums = np.diff(np.append(starts, len(keys))) if counts is None else np.add.reduceat(counts[order], starts) if len(keys) else counts
    return ordered[starts], sums, order[starts]


def by_range(rows: Sequence[Sequence[np.ndarray]], bits: int = 0) -> Iterator[list[np.ndarray]]:
    """The columns of all ``rows`` together, for one range of keys after another.

    The first column holds the keys, whose top ``bits`` are the same.  Only the rows of one
    range are copied at a time, so work on them takes a small part of the memory of all.
    """
    ranges = [((row[0] << np.uint64(bits)) >> np.uint64(60)).astype(np.uint8) for row in rows]
    for i in range(16):
        places = [np.flatnonzero(r == i) for r in ranges]
        yield [np.concatenate([c[at] for c, at in zip(column, places)]) for column in zip(*rows)]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Token hashes of whole texts, several million at a time, each array with the end before its first text."""
    held, size = [], 0
    for batch in batches:
        for texts in slices(batch.column("text"), TOKEN_BYTES):
            held.append(np.append(END, tokens_of(texts)[0]))
            size += len(held[-1])
            if size >= COUNTED_TOKENS:
                yield held
                held, size = [], 0
    if held:
        yield held


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _shard(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def _bits(items: int, each: int, most: int = 16) -> int:
    return min(max(1, math.ceil(math.log2(max(items / each, 1)))), most)


def save_table(folder: str, shard: int, keys: np.ndarray, values: np.ndarray) -> None:
    """Store sorted keys with their values; a repeated task replaces the files by the same ones."""
    os.makedirs(folder, exist_ok=True)
    for name, array in (("values", values), ("keys", keys)):
        part = f"{folder}/{uuid.uuid4().hex}.part"
        with open(part, "wb") as f:
            np.save(f, array)
        os.replace(part, f"{folder}/{shard}.{name}.npy")


@lru_cache(1024)
def _open_table(folder: str, shard: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.load(f"{folder}/{shard}.{name}.npy", mmap_mode="r") for name in ("keys", "values"))


def look_up(folder: str, bits: int, keys: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` values of each key in the files of ``folder``; zeros for unknown keys."""
    found = np.zeros((len(keys), width))
    order = np.argsort(keys)
    ordered = keys[order]
    edges = np.searchsorted(_shard(ordered, bits), np.arange((1 << bits) + 1))
    for shard in np.flatnonzero(np.diff(edges)):
        some = slice(edges[shard], edges[shard + 1])
        known, values = _open_table(folder, int(shard))
        if len(known):
            at = np.minimum(np.searchsorted(known, ordered[some]), len(known) - 1)
            hit = known[at] == ordered[some]
            found[order[some][hit]] = values[at[hit]]
    return found


def discounts(counts: list[int]) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many items occur 1, 2, 3 and 4 times.

    Where a number is missing, as in small corpora, every count loses a half.
    """
    if not all(counts):
        return np.array([0, 0.5, 0.5, 0.5])
    n1, n2, n3, n4 = counts
    y = n1 / (n1 + 2 * n2)
    raw = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.clip(raw, [0, 0.05, 0.05, 0.05], [0, 1, 2, 3])


def _store(df: DataFrame, path: str) -> DataFrame:
    """``df`` written and read back; what its shuffles left on disk is freed at once."""
    spark, name = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(name, before) if before is not None else spark.conf.unset(name)
    return spark.read.schema(df.schema).parquet(path)


def train(docs: DataFrame) -> Model:
    """Count the ``text`` of every row; NULL and empty texts hold their end alone."""
    spark, path = docs.sparkSession, new_run_folder(docs.sparkSession, "language_model")
    folder, texts = local_folder(path), docs.select("text")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            for (tokens,) in by_range([(tokens[1:],) for tokens in block]):
                words, n, _ = add_up(tokens)
                yield pa.RecordBatch.from_arrays([_signed(words), pa.array(n)], ["word", "n"])

    counted = texts.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = _store(counted, f"{path}/words")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    frequent = words.where(F.col("n") >= COMMON_WORD).select("word").toPandas()["word"]
    common = np.sort(frequent.to_numpy(np.int64).view(np.uint64))
    pair_bits, word_bits = _bits(size.tokens, FILE_TOKENS), _bits(size.words, FILE_WORDS)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            neighbours = [(t[:-1], t[1:]) for t in block]
            rows = [(pair_keys(before, after, common), before, after) for before, after in neighbours]
            for part, (keys, before, after) in enumerate(by_range(rows)):
                keys, n, at = add_up(keys)
                first, second, shard = before[at], after[at], _shard(keys, pair_bits)
                # Equal first words side by side take little room in the shuffle.
                order = np.lexsort((first, shard))
                columns = [x[order] for x in (first, second, n.astype(np.uint32))]
                # All shards of this range, so that those without pairs have a file too.
                here = np.arange((part << pair_bits) // 16, (((part + 1) << pair_bits) - 1) // 16 + 1)
                edges = np.searchsorted(shard, [*here, here[-1] + 1])
                for i, start, end in zip(here, edges[:-1], edges[1:]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([i]), *(pa.array([c[start:end].tobytes()], pa.binary()) for c in columns)], ["shard", "first", "second", "n"]
                    )

    def merge_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, shard = [], 0
        for batch in batches:
            shard = batch["shard"][0].as_py()
            for cells in zip(*(batch[name] for name in ("first", "second", "n"))):
                first, second, n = (np.frombuffer(c.as_buffer(), kind) for c, kind in zip(cells, ("u8", "u8", "u4")))
                rows.append((pair_keys(first, second, common), first, second, n))
        saved = []
        for keys, first, second, n in by_range(rows, pair_bits):
            keys, n, at = add_up(keys, n.astype(np.int64))
            saved.append((keys, np.minimum(n, 2**32 - 1).astype(np.uint32)))
            followed, _, _ = add_up(first[at])
            rank = np.searchsorted(followed, first[at])
            after = [np.bincount(rank[some], minlength=len(followed)) for some in (n == 1, n == 2, n > 2)]
            following, before, _ = add_up(second[at])
            # Per first word: pairs seen once, twice and more often; per second word: pairs; in all: pairs by count, without a word.
            none = np.zeros(len(following), np.int64)
            columns = [np.concatenate(c) for c in zip([*after, np.zeros(len(followed), np.int64)], [none, none, none, before])]
            total = [int((n == i).sum()) for i in (1, 2, 3, 4)]
            word = pa.concat_arrays([_signed(followed), _signed(following), pa.array([None], pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [word, *(pa.array(np.append(c, t)) for c, t in zip(columns, total))], ["word", "once", "twice", "more", "before"]
            )
        rows.clear()
        keys, n = map(np.concatenate, zip(*saved))
        save_table(f"{folder}/pairs", shard, keys, n[:, None])

    schema = "word long, once long, twice long, more long, before long"
    pairs = texts.mapInArrow(count_pairs, "shard long, first binary, second binary, n binary")
    merged = pairs.groupBy("shard").applyInArrow(merge_pairs, schema).groupBy("word").agg(
        *[F.sum(c).alias(c) for c in ("once", "twice", "more", "before")]
    )
    stats = _store(merged, f"{path}/stats")
    total = stats.where("word is null").first()
    off = discounts(list(total)[1:] if total else [0])
    kinds = stats.where("word is not null").agg(
        F.coalesce(F.sum("before"), F.lit(0)), *[F.count_if(F.col("before") == i) for i in (1, 2, 3, 4)], F.count_if(F.col("before") > 2)
    ).first()
    n_pairs, more = kinds[0], kinds[5]
    word_off = discounts(list(kinds)[1:5])
    left = (word_off[1] * kinds[1] + word_off[2] * kinds[2] + word_off[3] * more) / n_pairs if n_pairs else 1.0
    unknown = left / (size.words + 1)

    def save_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            hashes, n, once, twice, many, before = (batch[c].to_numpy() for c in ("word", "n", "once", "twice", "more", "before"))
            alone = (before - word_off[np.minimum(before, 3)]) / n_pairs + unknown
            back = (off[1] * once + off[2] * twice + off[3] * many) / n
            # A copy, since the batch's own memory goes with it.
            parts.append((hashes.astype(np.uint64), np.stack([n, alone, back], 1)))
        hashes, values = map(np.concatenate, zip(*parts))
        parts.clear()
        order = np.argsort(hashes)
        shard = int(_shard(hashes[:1], word_bits)[0])
        save_table(f"{folder}/words_by_hash", shard, hashes[order], values[order])
        yield pa.RecordBatch.from_arrays([pa.array([shard])], ["shard"])

    shard = F.shiftrightunsigned("word", 64 - word_bits).alias("shard")
    saved = words.join(stats, "word").groupBy(shard).applyInArrow(save_words, "shard long")
    done = {r.shard for r in saved.collect()}
    for empty in {*range(1 << word_bits)} - done:
        save_table(f"{folder}/words_by_hash", empty, np.zeros(0, np.uint64), np.zeros((0, 3)))
    if not size.tokens:
        for empty in range(1 << pair_bits):
            save_table(f"{folder}/pairs", empty, np.zeros(0, np.uint64), np.zeros((0, 1), np.uint32))
    return Model(folder, size.tokens, size.words, word_bits, pair_bits, common, off, unknown)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Log-probabilities (base 10) of every row's ``text``, its end included.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that the training texts hold),
    ``base_score`` (each word by itself, counts plus one) and ``score`` (this model).  A
    text's perplexity is 10 to the power of ``-score / n_tokens``.  NULL texts are empty;
    repeated rows have the same scores; other columns are ignored.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                tokens, sizes = tokens_of(texts)
                owner, n_docs = np.repeat(np.arange(len(sizes)), sizes), len(sizes)
                n, alone, back = look_up(f"{model.path}/words_by_hash", model.word_bits, np.append(END, tokens), 3).T
                pairs = look_up(f"{model.path}/pairs", model.pair_bits, pair_keys(np.append(END, tokens[:-1]), tokens, model.common), 1)[:, 0]
                known, before, share = n[1:] > 0, n[:-1], np.where(n > 0, back, 1)[:-1]
                kept = pairs - model.discounts[np.minimum(pairs, 3).astype(int)]
                chance = kept / np.maximum(before, 1) + share * np.where(known, alone[1:], model.unknown)
                base = np.log10((n[1:] + 1) / (model.tokens + model.words + 1))
                totals = [np.bincount(owner, x, n_docs) for x in (known, base, np.log10(chance))]
                rows = batch.column("doc_id").slice(texts.row, n_docs)
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array(sizes), pa.array(totals[0].astype(np.int64)), pa.array(totals[1]), pa.array(totals[2])],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"],
                )

    schema = docs.select("doc_id").schema.add("n_tokens", "long").add("n_known", "long").add("base_score", "double").add("score", "double")
    return docs.select("doc_id", "text").mapInArrow(scored, schema)


def held_out() -> Column:
    """Rows to keep out of training: about one in seven, by their id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model of those not held out."""
    docs = read_table(spark, root, "documents")
    model = train(docs.where(~held_out()))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )
