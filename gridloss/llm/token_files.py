"""Token-id files: documents in ascending id order, each shard a wavelet matrix.

The files are a Parquet dataset with one row per shard: the documents it holds, their
token counts, and the bit planes of the shard's ids.  Spark's writer commits them, so a
task that is repeated after a lost executor leaves no partial file.  A shard can be read,
counted and searched on its own (:class:`~gridloss.llm.wavelet.WaveletMatrix`).

Columns: ``part`` and ``seq`` (the order of the shards), ``doc_ids``, ``n_tokens`` (per
document, the end id included), ``n`` (ids in the shard) and ``planes``.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from array import array
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloss.llm.textbytes import slices
from gridloss.llm.wavelet import WaveletMatrix, build_planes
from gridloss.plans.workspace import new_run_folder
from gridloss.sources.tables import read_table

SHARD_TOKENS = 1 << 21
END_ID = 1
# Bytes of text whose distinct words are looked up together.
ENCODED_BYTES = 1 << 22
# Distinct words whose ids a worker remembers, and parts of words.
REMEMBERED_WORDS = 200_000
REMEMBERED_PARTS = 300_000

# Splits into runs of letters, single digits and runs of signs; contractions begin with an apostrophe.
LETTER_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_SHARDS = "part int, seq int, doc_ids array<long>, n_tokens array<int>, n long, planes array<binary>"


def plain_word_splitter(definition: str) -> regex.Pattern | None:
    """How the tokenizer of this definition splits a lower-case word of Latin letters.

    None unless it lower-cases, splits by one pattern and then spells each part in bytes;
    only then can parts be looked up one by one.
    """
    parts = json.loads(definition)
    normal = (parts["normalizer"] or {}).get("normalizers", [])
    split = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
    if [n["type"] for n in normal] != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in split] != ["Split", "ByteLevel"]:
        return None
    if split[0]["behavior"] != "Removed" or not split[0]["invert"] or split[1]["use_regex"] or split[1]["add_prefix_space"]:
        return None
    return regex.compile(split[0]["pattern"]["Regex"])


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in vocabularies spelled in bytes.

    Visible Latin-1 characters stand for themselves, all others for letters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class IdRuns(NamedTuple):
    """The ids of many strings, one string after the other, and how many each has."""

    ids: np.ndarray
    sizes: np.ndarray

    def take(self, at: np.ndarray) -> IdRuns:
        """The ids of the strings at the given places."""
        sizes = self.sizes[at]
        ends = np.cumsum(sizes, dtype=np.int64)
        n = int(ends[-1]) if len(ends) else 0
        place = np.int32 if max(n, len(self.ids)) < 1 << 31 else np.int64
        shifts = (np.cumsum(self.sizes, dtype=np.int64) - self.sizes)[at]
        shifts -= ends - sizes
        places = np.repeat(shifts.astype(place), sizes)
        places += np.arange(n, dtype=place)
        return IdRuns(self.ids[places], sizes)

    def grouped(self, counts: np.ndarray) -> IdRuns:
        """The same ids as those of longer strings, made of so many strings each."""
        ends = np.concatenate([[0], np.cumsum(self.sizes, dtype=np.int64)])
        return IdRuns(self.ids, np.diff(ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]))

    def followed_by(self, other: IdRuns) -> IdRuns:
        return IdRuns(*map(np.concatenate, zip(self, other)))


class RecentIds:
    """The ids of the strings met last, ``most`` at most; those of others are learned.

    Strings and ids stand in flat arrays, which take a small part of a dictionary's memory.
    """

    def __init__(self, most: int, learn: Callable[[list[str]], IdRuns]):
        self._most = most
        self._learn = learn
        self._strings = pa.array([], pa.large_string())
        self._runs = learn([])

    def __len__(self) -> int:
        return len(self._strings)

    def find(self, strings: pa.Array) -> IdRuns:
        """The ids of ``strings``, which are distinct."""
        at = pc.fill_null(pc.index_in(strings, self._strings), -1).to_numpy().astype(np.int64)
        older = np.ones(len(self), bool)
        older[at[at >= 0]] = False
        new = np.flatnonzero(at < 0)
        at[new] = len(self) + np.arange(len(new))
        unknown = strings.take(pa.array(new))
        runs = self._runs.followed_by(self._learn(unknown.to_pylist()))
        kept = np.concatenate([at, np.flatnonzero(older)])[: self._most]
        self._strings = pa.concat_arrays([self._strings, unknown]).take(pa.array(kept))
        self._runs = runs.take(kept)
        return runs.take(at)


class WordTokenizer:
    """Encodes texts word by word, remembering the ids of recent words and of their parts.

    Splitting at spaces and line breaks is only right for tokenizers that never join
    characters across white space; others encode each text as a whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        self._encode = tokenizer.encode_batch_fast
        self._model = tokenizer.model
        #: Ids are held in 16 bits where they fit.
        self.kind = "<u2" if max(tokenizer.get_vocab().values(), default=0) < 1 << 16 else "<u4"
        self._splitter = plain_word_splitter(definition)
        self._letter_runs = self._splitter is not None and self._splitter.pattern == LETTER_RUNS
        self._letters = byte_letters()
        added = [regex.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        # Words of other characters, or with a token that is no ordinary text, are encoded as a whole.
        self._other = regex.compile("|".join([r"[^ -~\u00A1-\u012F\u0131-\u017F\u2010-\u2027]", *added]))
        self._parts = RecentIds(REMEMBERED_PARTS, self._learn_parts)
        self._words = RecentIds(REMEMBERED_WORDS, self._learn_words)
        whole, *words = self._ids(["Ab, c'd 12", "Ab,", "c'd", "12"])
        self.by_word = whole == b"".join(words)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.kind).tobytes() for e in self._encode(texts, add_special_tokens=False)]

    def _runs(self, ids: list[bytes]) -> IdRuns:
        known = np.frombuffer(b"".join(ids), self.kind)
        return IdRuns(known, np.fromiter(map(len, ids), np.int32, len(ids)) // known.itemsize)

    def _learn_parts(self, parts: list[str]) -> IdRuns:
        """The ids of parts of words, as the tokenizer's model gives them."""
        spelled = (p if p.isascii() else p.encode().decode("latin-1").translate(self._letters) for p in parts)
        ids, sizes = array("I"), array("i")
        for tokens in map(self._model.tokenize, spelled):
            ids.extend([t.id for t in tokens])
            sizes.append(len(tokens))
        return IdRuns(np.array(ids, self.kind), np.array(sizes, np.int32))

    def _split(self, word: str) -> list[str]:
        """The parts of a word that is split by the pattern."""
        word = word.lower()
        if self._letter_runs:
            # Most words are letters, perhaps with signs behind them.
            if word.isalpha():
                return [word]
            letters = word.rstrip(string.punctuation)
            if letters.isalpha():
                return [letters, word[len(letters):]]
        return self._splitter.findall(word)

    def _learn_words(self, words: list[str]) -> IdRuns:
        if self._splitter is None:
            return self._runs(self._ids(words))
        whole = np.zeros(len(words), bool)
        if self._other.search(" ".join(words)):
            whole[:] = [self._other.search(w) is not None for w in words]
        parts = [[] if w else self._split(word) for word, w in zip(words, whole.tolist())]
        coded = pa.array(chain.from_iterable(parts), pa.large_string()).dictionary_encode()
        runs = self._parts.find(coded.dictionary).take(coded.indices.to_numpy()).grouped(list(map(len, parts)))
        if not whole.any():
            return runs
        at = np.arange(len(words))
        at[whole] = len(words) + np.arange(whole.sum())
        return runs.followed_by(self._runs(self._ids([words[i] for i in np.flatnonzero(whole)]))).take(at)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian numbers of the type ``kind``; NULL is an empty text.

        Each distinct word is looked up once; its ids are then copied to wherever it stands.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.by_word:
            return self._ids(texts.to_pylist())
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        counts, coded = pc.list_value_length(split).to_numpy(), split.flatten().dictionary_encode()
        del split
        tokens, sizes = self._words.find(coded.dictionary).take(coded.indices.to_numpy()).grouped(counts)
        ends = np.cumsum(sizes)
        return [tokens[a:b].tobytes() for a, b in zip(ends - sizes, ends)]


_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    key = hash(definition)
    if key not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _tokenizers.clear()
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: WordTokenizer) -> Iterator[tuple[int | None, bytes]]:
    """Each row's id and the ids of its text."""
    for batch in batches:
        for t in slices(batch.column("text"), ENCODED_BYTES):
            some = batch.slice(t.row, len(t.offsets) - 1)
            yield from zip(some.column("doc_id").to_pylist(), tokenizer.encode(some.column("text")))


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encode ``text`` of every row of ``docs`` and write the ids to ``path``.

    Each document's ids are followed by ``end_id``.  NULL and empty texts hold the end id
    alone.  Documents stand in ascending ``doc_id`` order, NULL ids first; rows that repeat
    an id are kept, side by side.  A document is never split: one longer than
    ``shard_tokens`` has a shard of its own.  An empty table writes no shard.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, seq = _tokenizer(shared.value), TaskContext.get().partitionId(), 0
        ids, sizes, texts = [], [], []

        def row() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(texts), kind)
            width = max(int(tokens.max()).bit_length(), 1)
            planes = build_planes(tokens, width)
            return pa.RecordBatch.from_pylist(
                [{"part": part, "seq": seq, "doc_ids": ids, "n_tokens": sizes, "n": len(tokens), "planes": planes}],
                pa.schema([("part", pa.int32()), ("seq", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                           ("n_tokens", pa.list_(pa.int32())), ("n", pa.int64()), ("planes", pa.list_(pa.binary()))]),
            )

        kind = tokenizer.kind if end_id < 1 << 16 else "<u4"
        end, held = np.array([end_id], kind).tobytes(), 0
        for doc_id, tokens in _encoded(batches, tokenizer):
            if kind != tokenizer.kind:
                tokens = np.frombuffer(tokens, tokenizer.kind).astype(kind).tobytes()
            size = len(tokens) // len(end) + 1
            if held and held + size > shard_tokens:
                yield row()
                ids, sizes, texts, held, seq = [], [], [], 0, seq + 1
            ids.append(doc_id)
            sizes.append(size)
            texts.append(tokens + end)
            held += size
        # Workers stay for later tasks, of other jobs as well, and would keep what the texts took.
        pa.default_memory_pool().release_unused()
        if held:
            yield row()

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(shards, _SHARDS)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files at ``path``: where its ids start, how many, and their crc32.

    Every shard is decoded from its planes.  ``start`` counts the ids of all documents
    before it: a running sum over the writing tasks (one row each), over the shards of a
    task, and over the documents of a shard.
    """
    stored = spark.read.schema(_SHARDS).parquet(path)
    parts = stored.groupBy("part").agg(F.sum("n").alias("n"))
    part_start = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    shard_start = F.sum("n").over(Window.partitionBy("part").orderBy("seq")) - F.col("n")
    starts = (
        stored.select("part", "seq", "n")
        .select("part", "seq", shard_start.alias("in_part"))
        .join(parts.select("part", part_start.alias("before")), "part")
        .select("part", "seq", (F.col("before") + F.col("in_part")).alias("before"))
    )

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                ids = WaveletMatrix(shard["planes"], shard["n"]).decode().astype("<u4")
                ends = np.cumsum(shard["n_tokens"], dtype=np.int64)
                starts = ends - shard["n_tokens"]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, shard["part"], np.int32)), pa.array(np.full(n, shard["seq"], np.int32)),
                     pa.array(shard["doc_ids"], pa.int64()), pa.array(starts), pa.array(shard["n_tokens"], pa.int64()),
                     pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())],
                    ["part", "seq", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    rows = stored.select("part", "seq", "doc_ids", "n_tokens", "n", "planes").mapInArrow(
        decoded, "part int, seq int, doc_id long, start long, n_tokens long, ids_crc32 long"
    )
    return rows.join(starts, ["part", "seq"]).select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def store_tokens(docs: DataFrame, tokenizer_file: str | None = None, path: str | None = None) -> DataFrame:
    """Write ``docs`` to token files and read them back; the column ``files`` says where they are.

    They go to ``path``, which must not exist, or to a new folder in the session's work area.
    """
    spark = docs.sparkSession
    path = path or new_run_folder(spark, "token_files")
    default = os.path.join(os.environ.get("TOKENIZER_DIR", "."), "word_bpe_49k.json")
    write_token_files(docs, path, tokenizer_file or default)
    return read_token_files(spark, path).withColumn("files", F.lit(path))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents, read back as one row per document."""
    return store_tokens(read_table(spark, root, "documents"))
