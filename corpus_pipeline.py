"""From raw documents to token files: the stages of a training corpus.

Each stage reads what the one before it wrote.  :func:`run` applies them to the
``documents`` table of a folder and returns the index of the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.llm.decontamination import find_contamination
from gridloss.llm.mixing import WEIGHTS, label_domain, mix_to_weights
from gridloss.llm.ngram_join import similar_documents
from gridloss.llm.quality import fit_quality, score_quality
from gridloss.llm.token_files import store_tokens
from gridloss.plans.workspace import new_run_folder
from gridloss.sources.tables import read_table

# Scores at or above this are never rejected, wherever the labelled rows set the cut.
SURE_SCORE = 0.3


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score as high as the labelled rows worth keeping, however many do not."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    cut = min(model.cut, SURE_SCORE)
    return score_quality(docs, model, "__quality").where(F.col("__quality") >= cut).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    groups = similar_documents(docs, size=5, percent=80)
    spare = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(spare, "doc_id", "left_anti").select(docs.columns)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many copies of each document as its rate asks for; toxic text goes."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", label_domain().alias("domain"))
    copies = mix_to_weights(docs, labels, WEIGHTS | {"toxic": 0.0}).where("copies <> 1").select("doc_id", "copies")
    mixed = docs.join(copies.withColumnRenamed("copies", "__copies"), "doc_id", "left")
    times = F.array_repeat(F.lit(1), F.coalesce("__copies", F.lit(1)))
    return mixed.withColumn("__copy", F.explode(times)).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents, read back: where they are, and where each document's ids start."""
    return store_tokens(docs)


STAGES = [
    ("quality", keep_quality),
    ("near_copies", keep_one_of_each),
    ("decontamination", drop_benchmarks),
    ("mixing", mix_domains),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    path = new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{i}_{name}")
        docs = spark.read.parquet(f"{path}/{i}_{name}")
    return docs
