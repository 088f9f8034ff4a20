"""Documents linked by the Jaccard similarity of their word n-grams.

The overlap of two documents is an entry of the product of the document by n-gram
incidence matrix with its transpose.  Only a few blocks of that product can hold links, and
these are found first:

Columns are dealt into so many parts that two similar documents cannot differ in all of
them.  Documents that agree in a whole part are candidates for each other; everything else
has too little overlap for its sizes.  N-grams that very many documents hold are left out of
the parts where a document has enough others, or all documents with a well-known passage
would become candidates.  Candidate groups are multiplied block by block: a
block of rows meets another one, overlap counts are added up over blocks of columns, and
pairs below the bound that follows from their sizes are discarded.

Documents with the same n-grams are one row of the matrix.  A block of the product returns
each row's linked group, not its pairs, so large groups of near copies stay small results.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.llm.components import components
from gridloss.llm.repeats import joined, packed_rows, packed_table
from gridloss.llm.textbytes import Texts, find_words, lower_ascii, mix, prefix_sums, slices, span_hash, window_owner, word_hashes
from gridloss.plans.workspace import new_run_folder
from gridloss.sources.tables import read_table

BLOCK_ROWS = 1024
BLOCK_COLUMNS = 4096
# Rows of small candidate groups that one task group multiplies.
ROWS_PER_GROUP = 512

# Joined sides with at most so many small rows are broadcast; larger ones are shuffled.
BROADCAST_ROWS = 1_000_000

# N-grams are counted in so many slots, which travel in blocks.  A slot is common if it
# is filled once in so many documents beyond the average, and at least so often.
SLOT_BITS = 22
SLOT_BLOCKS = 64
COMMON_ONE_IN = 2500
COMMON_LEAST = 8

_DESCRIBED = "bucket int, key binary, doc binary, at binary"

# Up to so many parts, agreement in an empty part is followed up too: documents with the same
# empty part are dealt anew among themselves, up to so many times.  With more parts,
# documents similar enough agree in several, and the odds that none of those holds an n-gram
# are those of a hash collision.
FEW_PARTS = 32
DEALT_ANEW = 4

# Besides part keys by bucket, rows with these bucket numbers (or the number of buckets,
# for links found inside a slice) describe documents.
_INFO = -1


def ngrams(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams with A-Z in lower case, and the text each stands in.

    A text with fewer than ``size`` words has one n-gram, all its words; without words, none.
    """
    words = find_words(texts)
    sums = prefix_sums(word_hashes(lower_ascii(texts.data), words))
    starts, owner = window_owner(words.first, size)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    hashes = np.concatenate([span_hash(sums, starts, starts + size), span_hash(sums, words.first[short], words.first[short + 1])])
    return hashes, np.concatenate([owner, short])


def ngram_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct :func:`ngrams`, and where each text's begin."""
    hashes, owner = ngrams(texts, size)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts.offsets)))


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes + np.uint64(0x51ED27)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def common_slots(texts: DataFrame, size: int) -> np.ndarray:
    """Which slots hold n-grams of very many documents, as packed bits.

    The counts have a fixed size for each task, and the result has one for all of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, docs = np.zeros(1 << SLOT_BITS, np.int32), 0
        for batch in batches:
            docs += len(batch)
            for t in slices(batch.column("text")):
                np.add.at(seen, _slots(ngrams(t, size)[0]), 1)
        if docs:
            kind = np.min_scalar_type(seen.max())
            counts = [zlib.compress(block.tobytes(), 1) for block in seen.astype(kind).reshape(SLOT_BLOCKS, -1)]
            yield pa.RecordBatch.from_pydict(
                {"block": pa.array(range(SLOT_BLOCKS), pa.int32()), "docs": pa.array([docs] * SLOT_BLOCKS, pa.int64()),
                 "kind": [kind.str] * SLOT_BLOCKS, "counts": pa.array(counts, pa.binary())}
            )

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        docs: dict[int, int] = {}
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.frombuffer(zlib.decompress(row["counts"]), row["kind"]).astype(np.int64)
                sums[row["block"]] = sums.get(row["block"], 0) + counts
                docs[row["block"]] = docs.get(row["block"], 0) + row["docs"]
        bits = [np.packbits(c >= c.mean() + max(docs[b] / COMMON_ONE_IN, COMMON_LEAST)).tobytes() for b, c in sums.items()]
        yield pa.RecordBatch.from_pydict({"block": pa.array(list(sums), pa.int32()), "bits": pa.array(bits, pa.binary())})

    counted = texts.select("text").mapInArrow(count, "block int, docs long, kind string, counts binary")
    common = np.zeros((SLOT_BLOCKS, (1 << SLOT_BITS) // SLOT_BLOCKS // 8), np.uint8)
    for block, bits in counted.repartition("block").mapInArrow(choose, "block int, bits binary").collect():
        common[block] = np.frombuffer(bits, np.uint8)
    return common.ravel()


def _part_keys(
    hashes: np.ndarray, first: np.ndarray, docs: np.ndarray, counts: np.ndarray, names: np.ndarray, times: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of ``docs`` for the parts that their n-grams are dealt into, and whose they are.

    Each document has its own number of parts and the name of the group it is compared in.
    """
    sizes = np.diff(first)[docs]
    owner = np.repeat(np.arange(len(docs)), sizes)
    held = hashes[np.arange(len(owner)) + np.repeat(first[docs] - np.cumsum(sizes) + sizes, sizes)]
    offset = np.cumsum(counts) - counts
    salt = np.uint64(0xD6E8FEB86659FD93 >> times)
    at = offset[owner] + (mix(held ^ salt) % counts[owner].astype(np.uint64)).astype(np.int64)
    sums = np.zeros(int(counts.sum()), np.uint64)
    filled = np.zeros(len(sums), bool)
    np.add.at(sums, at, mix(held + np.uint64(0xA5A5)))
    filled[at] = True
    owner = np.repeat(np.arange(len(docs)), counts)
    names = mix(names[owner] + (np.arange(len(sums)) - offset[owner]).astype(np.uint64))
    empty = ~filled & (counts[owner] <= FEW_PARTS)
    used = filled | empty if times == DEALT_ANEW else filled
    yield mix(sums ^ names)[used], docs[owner[used]]
    if times < DEALT_ANEW and empty.any():
        owner = owner[empty]
        yield from _part_keys(hashes, first, docs[owner], counts[owner], names[empty], times + 1)


class Parts:
    """How columns are dealt so that similar documents agree in at least one part.

    Sizes fall into bands so wide that linked documents lie in the same or the next band.
    A band's documents are keyed together with either neighbour.  ``percent`` is the least
    similarity: documents of at most n n-grams each then differ in at most
    2n (100 - percent) / (100 + percent) of them.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self._step = -math.log(percent / 100) * 1.001

    def bands(self, sizes: np.ndarray) -> np.ndarray:
        return np.floor(np.log(np.maximum(sizes, 1)) / self._step + 1e-9).astype(np.int64)

    def band(self, size: Column) -> Column:
        """:meth:`bands` of a column."""
        return F.floor(F.log(size.cast("double")) / self._step + 1e-9)

    def parts(self, bands: np.ndarray) -> np.ndarray:
        """One part more than there can be differences, or fewer for large documents.

        There, differences often share a part: dealt at random over k parts, d of them leave
        k exp(-d / k) parts alone on average.  With 28 of those, the odds that none is left
        are those of a hash collision.
        """
        largest = np.exp((bands + 1) * self._step) * 1.0001 + 1
        differences = np.floor(2 * largest * (100 - self.percent) / (100 + self.percent))
        some = np.geomspace(28, 1e12, 4000)
        enough = np.interp(differences, some * np.log(some / 28), some) * 1.001 + 1
        return np.minimum(differences + 1, np.ceil(enough)).astype(np.int64)

    def keys(self, hashes: np.ndarray, first: np.ndarray, common: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Keys of parts for both bands of every document, and whose they are.

        ``common`` marks n-grams to leave out.  Documents made of them for the most part
        are keyed with all n-grams instead.  Shares of linked documents differ by less than
        1 - percent / 100, so documents within half of that around the middle get both kinds
        of keys, and linked ones always have one kind in common.  Few parts hold all n-grams.
        """
        sizes = np.diff(first)
        held = np.concatenate([[0], np.cumsum(common)])[first]
        share = np.diff(held) / np.maximum(sizes, 1)
        margin = (1 - self.percent / 100) / 2 + 1e-6
        for shift in (0, 1):
            bands = self.bands(sizes) + shift
            parts = self.parts(bands)
            few = parts <= FEW_PARTS
            names = mix(2 * bands.astype(np.uint64))
            docs = np.flatnonzero((sizes > 0) & (few | (share >= 0.5 - margin)))
            yield from _part_keys(hashes, first, docs, parts[docs], names[docs])
            docs = np.flatnonzero((sizes > 0) & ~few & (share <= 0.5 + margin))
            yield from _part_keys(hashes[~common], first - held, docs, parts[docs], ~names[docs])


def _stars(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of equal keys to the first document of each, and which entries are first."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    hubs = docs[np.flatnonzero(new)][np.cumsum(new) - 1] if len(docs) else docs
    links = np.unique(np.column_stack([hubs, docs])[hubs != docs], axis=0)
    once = order[new]
    # In the order of their documents, ids compress well.
    once.sort()
    return links, once


def _describe(texts: Texts, ids: np.ndarray, size: int, parts: Parts, buckets: int, common: np.ndarray) -> pa.Table:
    """Everything the join needs to know of a slice: sizes, set hashes, part keys and links inside it."""
    hashes, first = ngram_sets(texts, size)
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    whole = np.zeros((2, len(sizes)), np.uint64)
    for i, salt in enumerate((0x1234567, 0x89ABCDE)):
        np.add.at(whole[i], owner, mix(hashes ^ np.uint64(salt)))
    keys, docs = map(np.concatenate, zip(*parts.keys(hashes, first, common[_slots(hashes)])))
    docs = ids[docs]
    links, once = _stars(keys, docs)
    keys, docs = keys[once], docs[once]
    to = np.concatenate([(keys % np.uint64(buckets)).astype(np.int32), np.full(len(links), buckets, np.int32),
                         np.full(2 * len(ids), _INFO, np.int32)])
    info = np.concatenate([whole[0], whole[1]])
    # Half of a part's key is enough to find candidates, which are compared in any case.
    key = np.concatenate([keys >> np.uint64(32), links[:, 1].astype(np.uint64), info])
    doc = np.concatenate([docs, links[:, 0], ids, ids])
    at = np.concatenate([np.zeros(len(to) - 2 * len(ids), np.int32), sizes, sizes]).astype(np.int32)
    parts_only = to >= 0
    parts_only &= to < buckets
    halves = packed_table("bucket", to[parts_only], {"half": key[parts_only], "doc": doc[parts_only]})
    others = packed_table("bucket", to[~parts_only], {"key": key[~parts_only], "doc": doc[~parts_only], "at": at[~parts_only]})
    return pa.concat_tables([halves.rename_columns(["bucket", "key", "doc"]).append_column("at", pa.array([b""] * len(halves))), others])


def _multiply(rows: list[np.ndarray], percent: int) -> np.ndarray:
    """Group label of each row, a sorted set of columns, after linking similar rows."""
    sizes = np.array([len(row) for row in rows])
    columns, counts = np.unique(np.concatenate(rows), return_counts=True)
    columns = columns[counts > 1]
    overlap = np.zeros((len(rows), len(rows)), np.float32)
    for low in range(0, len(columns), BLOCK_COLUMNS):
        block = columns[low : low + BLOCK_COLUMNS]
        incidence = np.zeros((len(rows), len(block)), np.float32)
        for i, row in enumerate(rows):
            some = row[np.searchsorted(row, block[0]) : np.searchsorted(row, block[-1], "right")]
            at = np.searchsorted(block, some)
            incidence[i, at[block[at] == some]] = 1
        overlap += incidence @ incidence.T
    linked = overlap.astype(np.int64) * (100 + percent) >= percent * (sizes[:, None] + sizes[None, :])
    labels = np.arange(len(rows))
    while True:
        new = np.where(linked, labels[None, :], len(rows)).min(1)
        new = np.minimum(new, labels)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by sharing ``percent`` of the n-grams of both.

    ``docs`` needs ``doc_id`` and ``text``; n-grams have ``size`` words, compared with A-Z
    in lower case.  Returns one row per row of ``docs``: ``doc_id``, ``n_ngrams`` (distinct)
    and ``component_id``, the smallest id that its links reach, its own included.

    Texts with fewer words are one n-gram.  NULL and empty texts have none and link with
    nothing, as do rows without an id, whose component is NULL.  Rows that repeat an id are
    one document with the n-grams of each.
    """
    spark = docs.sparkSession
    path = new_run_folder(spark, "ngram_join")
    parts = Parts(percent)
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    common_bits = spark.sparkContext.broadcast(common_slots(texts, size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.unpackbits(common_bits.value).astype(bool)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for t in slices(batch.column("text")):
                yield from _describe(t, ids[t.row : t.row + len(t.offsets) - 1], size, parts, buckets, common).to_batches()

    texts.where("doc_id is not null").mapInArrow(describe, _DESCRIBED).write.parquet(f"{path}/described")
    described = spark.read.schema(_DESCRIBED).parquet(f"{path}/described")

    def info(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in packed_rows(batches):
            keys, ids, sizes = (joined([row], n) for n in ("key", "doc", "at"))
            n = len(ids) // 2
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[:n]), pa.array(sizes[:n]), pa.array(keys[:n].view(np.int64)), pa.array(keys[n:].view(np.int64))],
                ["doc_id", "n_ngrams", "h1", "h2"],
            )

    sets = described.where(F.col("bucket") == _INFO).mapInArrow(info, "doc_id long, n_ngrams int, h1 long, h2 long")
    owners = sets.where("n_ngrams > 0").groupBy("h1", "h2", "n_ngrams").agg(F.min("doc_id").alias("owner"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(packed_rows(batches), lambda r: r["bucket"]):
            rows = list(group)
            found = _stars(joined(rows, "key", np.uint32), joined(rows, "doc"))[0]
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    def ready(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in packed_rows(batches):
            ends = [pa.array(joined([row], "doc")), pa.array(joined([row], "key").view(np.int64))]
            yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    # Links inside a slice are known already; other keys meet in their bucket.
    local = described.where(F.col("bucket") == buckets).mapInArrow(ready, "a long, b long")
    met = described.where(f"bucket >= 0 and bucket < {buckets}").repartition("bucket").sortWithinPartitions("bucket")
    candidates = components(local.union(met.mapInArrow(links, "a long, b long")))

    members = (
        candidates.select(F.col("component").alias("cluster"), F.col("node").alias("doc_id"))
        .join(owners.select(F.col("owner").alias("doc_id"), "n_ngrams"), "doc_id")
        # Only neighbouring size bands can be linked, so a group falls into one for each pair.
        .select(F.explode(F.array(parts.band(F.col("n_ngrams")), parts.band(F.col("n_ngrams")) + 1)).alias("band"), "cluster", "doc_id")
        .select(F.xxhash64("cluster", "band").alias("cluster"), "doc_id")
    )
    members.write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")
    clusters = members.groupBy("cluster").count().where("count > 1")
    groups = max(1, members.count() // ROWS_PER_GROUP)

    blocks = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = (
        members.join(clusters, "cluster").select("cluster", "doc_id", blocks.alias("blocks"))
        .select("cluster", "doc_id", "blocks", own.alias("own"), other)
        .select("cluster", "doc_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "blocks")
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(groups)))
                    .otherwise(F.xxhash64("cluster", "i", "j")))
    )

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in slices(batch.column("text")):
                hashes, first = ngram_sets(t, size)
                sets = [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                some = batch.slice(t.row, len(sets))
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), some.column("places"), pa.array(sets, pa.binary())], ["doc_id", "places", "ngrams"]
                )

    place = "struct<task:long,cluster:long,i:int,j:int>"
    dealt.groupBy("doc_id").agg(
        F.collect_list(F.struct("task", "cluster", "i", "j").cast(place)).alias("places")
    ).write.parquet(f"{path}/places")
    places = spark.read.parquet(f"{path}/places")
    n_places = places.select(F.sum(F.size("places"))).first()[0] or 0
    row_sets = (
        texts.join(F.broadcast(places) if n_places <= BROADCAST_ROWS else places, "doc_id").select("doc_id", "places", "text")
        .mapInArrow(shingled, f"doc_id long, places array<{place}>, ngrams binary")
        .select("doc_id", "ngrams", F.explode("places").alias("place"))
        .select("place.*", "doc_id", "ngrams")
    )

    def product(table: pa.Table) -> pa.Table:
        found = [np.zeros((0, 2), np.int64)]
        rows = sorted(table.select(["cluster", "i", "j", "doc_id", "ngrams"]).to_pylist(),
                      key=lambda r: (r["cluster"], r["i"], r["j"], r["doc_id"]))
        for _, group in groupby(rows, lambda r: (r["cluster"], r["i"], r["j"])):
            group = list(group)
            if len(group) > 1:
                ids = np.array([r["doc_id"] for r in group])
                incidence = [np.frombuffer(r["ngrams"], np.uint64) for r in group]
                labels = _multiply(incidence, percent)
                found.append(np.column_stack([ids[labels], ids])[ids[labels] != ids])
        links = np.concatenate(found)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    similar = components(row_sets.groupBy("task").applyInArrow(product, "a long, b long"))
    classes = (
        owners.join(similar.select(F.col("node").alias("owner"), "component"), "owner", "left")
        .select("h1", "h2", "n_ngrams", F.coalesce("component", "owner").alias("component_id"))
    )
    found = sets.join(classes, ["h1", "h2", "n_ngrams"], "left").select(
        "doc_id", F.col("n_ngrams").cast("long").alias("n_ngrams"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
    nameless = texts.where("doc_id is null").select(
        "doc_id", F.lit(0).cast("long").alias("n_ngrams"), F.lit(None).cast("long").alias("component_id")
    )
    return found.union(nameless)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its distinct three-word shingles and its group at 90 % similarity."""
    return similar_documents(read_table(spark, root, "documents"), size=3, percent=90).withColumnRenamed("n_ngrams", "n_shingles")
