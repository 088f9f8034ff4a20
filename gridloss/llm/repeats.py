"""Which positions of a corpus carry content that stands elsewhere too.

A position is announced by a 64-bit key of its content.  Keys travel in packed arrays to
the task that owns them, and that task tells the documents whose keys were met before.

Each sending task settles its own repeats first and forwards a key once, so content shared
by a third of all documents costs the owner one entry per task, not one per document.
Answers are dealt by document into small groups of documents ("homes"), where texts and
answers meet again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloss.llm.textbytes import mix, window_owner

# A home holds so many documents, or so many bytes of text if they are long, on average.
DOCS_PER_HOME = 400
BYTES_PER_HOME = 1 << 24
# Positions gathered before they are packed and passed on.
GATHERED = 1_000_000

PACKED = "bucket int, key binary, doc binary, at binary, weight binary"
ANSWERS = "home int, doc binary, at binary"
_TYPES = {"key": np.uint64, "half": np.uint32, "doc": np.int64, "at": np.int32, "weight": np.uint8}

# An announced position: alone so far, repeated already, or only passed on as an answer.
_ONCE, _AGAIN, _ANSWER = 1, 2, 0


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: len(values) - width + span], values[width - span :]) if span < width else values


def lowest_seeds(seeds: np.ndarray, first: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Per window of ``size`` units: the lowest hash of its seeds (runs of ``seed`` units).

    Windows that would cross from one text to the next get 0.  Equal windows have equal
    lowest seeds, so a window can only be repeated if that seed is.
    """
    low = sliding(seeds, size - seed + 1, np.minimum)
    inside = np.zeros(len(low), bool)
    inside[window_owner(first, size)[0]] = True
    return np.where(inside, low, np.uint64(0))


def chosen_seeds(seeds: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Positions whose seed is the lowest of some window."""
    width = len(seeds) - len(low) + 1
    edge = np.zeros(width - 1, np.uint64)
    top = sliding(np.concatenate([edge, low, edge]), width, np.maximum)
    return np.flatnonzero((top == seeds) & (top != 0))


def _cut(labels: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Runs of equal values in sorted ``labels``."""
    if len(labels):
        edges = np.r_[0, np.flatnonzero(labels[1:] != labels[:-1]) + 1, len(labels)]
        for a, b in zip(edges[:-1], edges[1:]):
            yield int(labels[a]), slice(a, b)


def packed_table(label: str, labels: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row per label, with its values of each column packed into an array."""
    order = np.argsort(labels, kind="stable")
    labels = labels[order]
    columns = {n: c[order].astype(_TYPES[n], copy=False) for n, c in columns.items()}
    runs = list(_cut(labels))
    arrays = {n: pa.array([c[s].tobytes() for _, s in runs], pa.binary()) for n, c in columns.items()}
    return pa.table({label: pa.array([x for x, _ in runs], pa.int32()), **arrays})


def pack_positions(keys: np.ndarray, docs: np.ndarray, ats: np.ndarray, buckets: int, screen: bool = False) -> pa.Table:
    """Announce positions; those repeated among themselves are settled here.

    To ``screen`` positions that will be looked at again, half of each key is enough.

    Entries keep the order of their documents, in which ids and positions compress well.
    """
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    group = np.cumsum(new) - 1
    alone = np.bincount(group)[group] == 1 if len(keys) else new
    weight = np.empty(len(keys), np.uint8)
    weight[order] = np.where(alone, _ONCE, np.where(new, _AGAIN, _ANSWER))
    to = np.where(weight == _ANSWER, mix(docs.astype(np.uint64)), keys) % np.uint64(buckets)
    short = {"half": keys >> np.uint64(32)} if screen else {"key": keys}
    columns = short | {"doc": docs, "at": ats, "weight": weight}
    return packed_table("bucket", to.astype(np.int32), columns).rename_columns(["bucket", "key", "doc", "at", "weight"])


def joined(rows: Iterable[dict], name: str, kind: type | None = None) -> np.ndarray:
    return np.frombuffer(b"".join(r[name] for r in rows), kind or _TYPES[name])


def packed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows of packed arrays, a few at a time."""
    return (r for b in batches for i in range(0, len(b), 64) for r in b.slice(i, 64).to_pylist())


def doc_home(doc_id: Column, homes: int) -> Column:
    return F.pmod(doc_id.bitwiseXOR(F.shiftright(doc_id, 13)), F.lit(homes)).cast("int")


def _doc_home(docs: np.ndarray, homes: int) -> np.ndarray:
    """The same number as :func:`doc_home`."""
    return ((docs ^ (docs >> 13)) % homes).astype(np.int32)


def pack_answers(homes: int, docs: np.ndarray, ats: np.ndarray, sizes: np.ndarray | None = None) -> pa.Table:
    """Positions, and sizes if given, packed for the homes of their documents."""
    columns = {"doc": docs, "at": ats} | ({} if sizes is None else {"weight": sizes})
    return packed_table("home", _doc_home(docs, homes), columns)


def _prime(n: int) -> int:
    """The next prime, so that ids at regular steps are still dealt evenly."""
    while any(n % d == 0 for d in range(2, int(n**0.5) + 1)):
        n += 1
    return n


class Corpus:
    """Documents with ids, dealt into homes, and the exchange of announced positions."""

    def __init__(self, docs: DataFrame, buckets: int | None = None):
        """``docs`` needs ``doc_id`` and ``text``.  Rows without an id are never announced."""
        session = docs.sparkSession
        self.buckets = buckets or 8 * int(session.conf.get("spark.sql.shuffle.partitions"))
        count, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
        self.homes = _prime(max(2, count // DOCS_PER_HOME, size // BYTES_PER_HOME))
        self.docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def announce(self, positions: Callable[[pa.RecordBatch], Iterator[tuple]]) -> DataFrame:
        """Send (keys, doc ids, positions) that ``positions`` finds in batches of documents, for screening."""
        buckets = self.buckets

        def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for found in (f for b in batches for f in positions(b)):
                held.append(found)
                size += len(found[0])
                if size >= GATHERED:
                    yield from pack_positions(*map(np.concatenate, zip(*held)), buckets, True).to_batches()
                    held, size = [], 0
            if size:
                yield from pack_positions(*map(np.concatenate, zip(*held)), buckets, True).to_batches()

        return self.docs.where("doc_id is not null").mapInArrow(sent, PACKED)

    def settle(self, packed: DataFrame, screen: bool = False) -> DataFrame:
        """Answers for all announced positions whose key was announced more than once.

        A ``screen`` compares half keys and lets a few others through.
        """
        homes, kind = self.homes, np.uint32 if screen else np.uint64

        def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for _, group in groupby(packed_rows(batches), lambda r: r["bucket"]):
                rows = list(group)
                keys = joined(rows, "key", kind)
                docs, ats, weight = (joined(rows, n) for n in ("doc", "at", "weight"))
                again = weight != _ONCE
                counted = np.flatnonzero(weight != _ANSWER)
                if len(counted):
                    order = counted[np.argsort(keys[counted], kind="stable")]
                    new = np.r_[True, keys[order][1:] != keys[order][:-1]]
                    total = np.add.reduceat(weight[order].astype(np.int64), np.flatnonzero(new))
                    again[order] |= total[np.cumsum(new) - 1] > 1
                held.append((docs[again], ats[again]))
                size += int(again.sum())
                if size >= GATHERED:
                    yield from pack_answers(homes, *map(np.concatenate, zip(*held))).to_batches()
                    held, size = [], 0
            if size:
                yield from pack_answers(homes, *map(np.concatenate, zip(*held))).to_batches()

        return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(answer, ANSWERS)

    def revisit(self, answers: DataFrame, work: Callable[..., pa.Table], schema: str, sized: bool = False) -> DataFrame:
        """Bring texts and answers together.

        ``work`` gets a group of documents, a list of each one's positions and, if the
        answers are ``sized``, a list of their sizes.
        """
        own = doc_home(F.col("doc_id"), self.homes)
        home = F.coalesce(own, F.pmod(F.xxhash64("text"), F.lit(self.homes)).cast("int")).alias("home")

        def meet(table: pa.Table, found: pa.Table) -> pa.Table:
            names = ["doc", "at", "weight"] if sized else ["doc", "at"]
            rows = found.select(names).to_pylist()
            docs, *values = (joined(rows, n) for n in names)
            order = np.argsort(docs, kind="stable")
            docs, values = docs[order], [v[order] for v in values]
            ids = table.column("doc_id").to_pylist()
            spans = [(0, 0) if i is None else np.searchsorted(docs, [i, i + 1]) for i in ids]
            return work(table, *([v[a:b] for a, b in spans] for v in values))

        return (
            self.docs.select(home, "doc_id", "text").groupBy("home").cogroup(answers.groupBy("home"))
            .applyInArrow(meet, schema)
        )
