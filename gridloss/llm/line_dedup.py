"""Line deduplication: lines that several documents share stay in one document only.

Normalised lines are exploded and hashed, the documents of each hash are counted, lines
over the threshold are dropped from every document but the one with the smallest id, and
the remaining lines are put back in their order.

Only hashes, ids and positions are shuffled for the counting.  A document names each of
its keys once, so the count needs no distinct step and is combined inside each task
before the shuffle: a line that stands in a third of all documents costs one row per
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.sources.tables import read_table

# White space stripped from both ends of a line key: space and the bytes 0x09 to 0x0D.
KEY_MARGIN = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(KEY_MARGIN)), UPPER, UPPER.lower())


def _key_hash(key: Column) -> list[Column]:
    """128 bits as two numbers from different seeds."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(7), key).alias("h2")]


def dedup_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 10) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` documents share.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, whatever their
    names.  Returns ``doc_id``, ``text`` (the kept lines joined by newlines), ``n_lines``
    (before dropping) and ``n_dropped``.

    Keys shorter than ``min_chars`` code points are never dropped.  The document with the
    smallest id keeps its lines, repeats inside it included.  A NULL or empty text is one
    empty line.  Rows that repeat a ``doc_id`` are treated as copies of one document: they
    keep or lose the same lines.  Rows without a ``doc_id`` take no part in the counting
    and keep all their lines.  An empty table gives an empty table.
    """
    lines = docs.select("doc_id", F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"))
    keys = (
        lines.where("doc_id is not null")
        .select("doc_id", F.explode(F.array_distinct(F.transform("lines", line_key))).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", *_key_hash(F.col("key")))
    )
    shared = (
        keys.groupBy("h1", "h2")
        .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n_docs"))
        .where((F.col("n_docs") >= min_docs) & (F.col("owner") < F.col("last")))
        .select("h1", "h2", "owner")
    )
    positions = (
        lines.where("doc_id is not null")
        .select("doc_id", F.posexplode("lines").alias("pos", "line"))
        .select("doc_id", "pos", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "pos", *_key_hash(F.col("key")))
    )
    dropped = (
        positions.join(shared, ["h1", "h2"])
        .where(F.col("doc_id") != F.col("owner"))
        .groupBy("doc_id")
        .agg(F.collect_set("pos").alias("gone"))
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("gone", F.array().cast("array<int>")))
    return (
        lines.join(dropped, "doc_id", "left")
        .select("doc_id", "lines", F.size("lines").alias("n_lines"), kept.alias("kept"))
        .select(
            "doc_id",
            F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n").alias("text"),
            F.col("n_lines").cast("long").alias("n_lines"),
            (F.col("n_lines") - F.size("kept")).cast("long").alias("n_dropped"),
        )
    )


def line_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many other documents already hold, and what is left."""
    return dedup_lines(read_table(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
