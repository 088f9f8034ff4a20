"""A Merkle tree over a dataset: proves for each row that it is the one that was recorded.

Rows are leaves, grouped (by language, say) and in order of their ids.  Eight neighbours
have one parent, whose digest covers theirs, up to one node per group; the groups' nodes
are joined in the same way below one root.  The tree is stored level by level as rows that
name their parent.  A recursive query then climbs from the leaves to the root: on each level
it appends the digests of the siblings, and works out the parent's digest anew from the
digest of the row as it is now.  Leaves with one parent share all further siblings and climb
together, in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloss.plans.workspace import new_run_folder
from gridloss.sources.tables import read_table

FANOUT = 8
# Node numbers leave room for so many levels below each group's node, and as many above.
_LEVELS = 32

CLIMB_SQL = """
WITH RECURSIVE climb (run, parent, slot, proof, folded) AS (
  SELECT node, parent, slot, CAST('' AS BINARY), folded FROM {runs}
  UNION ALL
  SELECT c.run, n.parent, n.slot,
         c.proof || unhex(array_join(filter(n.children, (h, i) -> i <> c.slot), '')),
         transform(c.folded, f -> sha2(array_join(transform(n.children, (h, i) -> if(i = c.slot, f, h)), ''), 256))
  FROM climb c JOIN {nodes} n ON n.node = c.parent
)
SELECT run, proof, folded FROM climb WHERE parent IS NULL
"""


def row_hash(*columns: Column) -> Column:
    """SHA-256 (hex) of a row's values: each as its length in bytes, ':' and its text; '-' if NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]), 256)


def _joined(hashes: Column) -> Column:
    return F.sha2(F.array_join(hashes, ""), 256)


def _parent(level: int, above: Column) -> list[Column]:
    """Number of a node's parent and the node's place below it, or what ``above`` says for a tree's top."""
    span = FANOUT ** (level % _LEVELS + 1)
    number = (F.col("tree") + F.floor(F.col("pos") / FANOUT) * span) * 2 * _LEVELS + level + 1
    return [
        F.when(F.col("count") > 1, number).otherwise(above).cast("long").alias("parent"),
        F.when(F.col("count") > 1, F.col("pos") % FANOUT).otherwise(F.col("tree_no") % FANOUT).cast("int").alias("slot"),
    ]


def _grow(nodes: DataFrame, level: int, above: Column, path: str) -> None:
    """Store the levels above ``nodes`` until each tree has one node.

    ``nodes`` has ``tree`` (number of its first leaf), ``tree_no``, ``pos`` (place in its
    level), ``count`` (nodes of the tree's level), ``node`` and ``hash``.
    """
    spark, names = nodes.sparkSession, ["tree", "tree_no", "pos", "count", "node", "hash"]
    while (nodes.agg(F.max("count")).first()[0] or 1) > 1:
        level += 1
        merged = (
            nodes.where("count > 1")
            .groupBy("tree", "tree_no", F.floor(F.col("pos") / FANOUT).alias("pos"), F.ceil(F.col("count") / FANOUT).alias("count"))
            .agg(F.sort_array(F.collect_list(F.struct("pos", "hash", "node"))).alias("c"))
            .select("tree", "tree_no", "pos", "count", (F.col("c")[0]["node"] + 1).alias("node"),
                    F.col("c.hash").alias("children"), _joined(F.col("c.hash")).alias("hash"))
        )
        merged.select("*", *_parent(level, above)).write.parquet(f"{path}/level={level}")
        nodes = spark.read.parquet(f"{path}/level={level}").select(*names)


def prove_rows(rows: DataFrame) -> DataFrame:
    """Record a dataset and check every row against the record.

    ``rows``: ``group`` and ``key`` (ascending, NULL first, place a leaf), ``leaf`` (digest
    recorded for the row) and ``found`` (digest of the row as it is now).  Returns ``key`` as
    text, ``leaf``, ``subroot`` (of the group), ``root``, ``proof`` (digests of all siblings
    up to the root, joined) and ``folded_root`` (the root that follows from ``found``).  Rows
    that repeat a key are leaves of their own.  An empty dataset has no root and gives no rows.
    """
    spark, path = rows.sparkSession, new_run_folder(rows.sparkSession, "dataset_manifest")
    rows.select("group", "key", "leaf", "found").write.parquet(f"{path}/hashed")
    order = [F.asc_nulls_first(c) for c in ("group", "key", "leaf", "found")]
    # Ranges of rows are sorted side by side.  The rows of a range are numbered without gaps.
    (
        spark.read.parquet(f"{path}/hashed").repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{path}/sorted")
    )
    leaves = spark.read.parquet(f"{path}/sorted").withColumn("range", F.shiftright("at", 33))
    # One row per range and group: where its leaves start among all, and which are the group's.
    parts = leaves.groupBy("group", "range").agg(F.min("at").alias("first_at"), F.count(F.lit(1)).alias("n"))
    parts = parts.withColumn("before", F.sum("n").over(Window.orderBy("first_at")) - F.col("n"))
    trees = parts.groupBy("group").agg(F.min("before").alias("tree"), F.sum("n").alias("leaves"))
    trees = trees.withColumn("tree_no", F.row_number().over(Window.orderBy("tree")).cast("long") - 1)
    parts.alias("p").join(trees.alias("t"), F.expr("p.group <=> t.group")).select(
        "p.group", "range", "first_at", "before", "tree", "tree_no", "leaves"
    ).write.parquet(f"{path}/parts")
    parts = spark.read.parquet(f"{path}/parts")
    n_trees = parts.agg(F.coalesce(F.max("tree_no") + 1, F.lit(0))).first()[0]
    above = F.when(F.lit(n_trees > 1), F.floor(F.col("tree_no") / FANOUT) * FANOUT * 2 * _LEVELS + _LEVELS + 1)

    placed = leaves.alias("l").join(parts.alias("p"), F.expr("l.range = p.range AND l.group <=> p.group")).select(
        "tree", "tree_no", "leaves", (F.col("at") - F.col("first_at") + F.col("before") - F.col("tree")).alias("pos"),
        F.struct(F.col("l.key").cast("string").alias("key"), "leaf", "found").alias("row"),
    )
    runs = (
        placed.groupBy("tree", "tree_no", F.floor(F.col("pos") / FANOUT).alias("pos"), F.ceil(F.col("leaves") / FANOUT).alias("count"))
        .agg(F.sort_array(F.collect_list(F.struct("pos", "row"))).alias("c"))
        .select("tree", "tree_no", "pos", "count", F.col("c.row").alias("rows"))
        .withColumn("children", F.col("rows.leaf"))
    )
    lone = (F.col("count") == 1) & (F.size("rows") == 1)
    refold = F.transform("rows", lambda r, i: _joined(F.transform("children", lambda h, j: F.when(i == j, r["found"]).otherwise(h))))
    runs = runs.select(
        "*", ((F.col("tree") + F.col("pos") * FANOUT) * 2 * _LEVELS + 1).alias("node"),
        F.when(lone, F.col("children")[0]).otherwise(_joined(F.col("children"))).alias("hash"),
        F.when(lone, F.col("rows.found")).otherwise(refold).alias("folded"),
    )
    runs.select("*", *_parent(1, above)).write.parquet(f"{path}/nodes/level=1")
    runs = spark.read.parquet(f"{path}/nodes/level=1")

    names = ["tree", "tree_no", "pos", "count", "node", "hash"]
    _grow(runs.select(*names), 1, above, f"{path}/nodes")
    stored = spark.read.option("mergeSchema", "true").parquet(f"{path}/nodes")
    subroots = stored.where("count = 1").select("tree", "tree_no", F.col("hash").alias("subroot"))
    tops = subroots.select(
        F.lit(0).cast("long").alias("tree"), F.lit(0).cast("long").alias("tree_no"), F.col("tree_no").alias("pos"),
        F.lit(n_trees).cast("long").alias("count"), (F.col("tree_no") * 2 * _LEVELS + _LEVELS).alias("node"), F.col("subroot").alias("hash"),
    )
    _grow(tops, _LEVELS, F.lit(None), f"{path}/nodes")
    nodes = spark.read.option("mergeSchema", "true").parquet(f"{path}/nodes")
    root = nodes.where("parent IS NULL").select("hash").first()

    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit, None)
    spark.conf.set(limit, "-1")
    try:
        climbed = spark.sql(CLIMB_SQL, runs=runs, nodes=nodes.where("level > 1").select("node", "parent", "slot", "children"))
        climbed.write.parquet(f"{path}/climbed")
    finally:
        spark.conf.set(limit, before) if before is not None else spark.conf.unset(limit)
    climbed = spark.read.parquet(f"{path}/climbed")

    member = runs.select("node", "tree", "children", "rows").join(climbed, F.col("run") == F.col("node")).join(subroots, "tree")
    member = member.select("*", F.posexplode("rows").alias("i", "row"))
    near = F.array_join(F.filter("children", lambda h, j: j != F.col("i")), "")
    return member.select(
        "row.key", "row.leaf", "subroot", F.lit(root.hash if root else None).cast("string").alias("root"),
        F.concat(near, F.lower(F.hex("proof"))).alias("proof"), F.get("folded", F.col("i")).alias("folded_root"),
    )


CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def manifest_report(spark: SparkSession, root: str) -> DataFrame:
    """Proof of every document, a third of which are checked with their text in lower case.

    Only documents that this changes fail their check.
    """
    docs = read_table(spark, root, "documents")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaf = row_hash(*values, F.col("text"))
    other = row_hash(*values, F.translate("text", CAPITALS, CAPITALS.lower()))
    rows = docs.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), leaf.alias("leaf"), F.when(altered, other).alias("found"))
    proofs = prove_rows(rows.withColumn("found", F.coalesce("found", "leaf")))
    return proofs.select(
        F.col("key").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "leaf", "subroot", "root",
        F.sha2("proof", 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
