"""Preparing a training corpus: stages from raw documents to a mix of sources.

Each stage takes (spark, docs, sf_dir), where docs has the columns of documents.parquet and
sf_dir holds the labels and the benchmark, and returns the documents it keeps. run() writes
each stage's result to the shared work folder and reads it back for the next, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm import decontamination, mixture, secrets, similarity, toxicity
from grantscope.session import scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the toxicity model rejects."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    Documents are told apart by id and text, so different texts can share an id. Repeated
    rows stay once, rows without an id all.
    """
    key = F.xxhash64(docs["doc_id"], docs["text"])
    named = docs.filter(docs["doc_id"].isNotNull())
    ids = named.select(key.alias("key"), F.col("doc_id").alias("id")).groupBy("key", "id").agg(F.count("*").alias("n"))
    groups = similarity.near_duplicates(named.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    found = groups.distinct().join(ids, "key").checkpoint()
    first = found.groupBy("component_id").agg(F.min(F.struct("id", "key")).alias("first")).select("first.key")
    copies = found.join(first, "key", "left_anti").select("key", "id")
    repeated = found.filter("n > 1").join(first, "key", "left_semi").select("key", "id")

    def rows(listed: DataFrame, how: str) -> DataFrame:
        return docs.join(listed, (key == listed["key"]) & (docs["doc_id"] == listed["id"]), how)

    kept = rows(copies.unionByName(repeated), "left_anti")
    if repeated.isEmpty():  # as when ids are unique: no need to shuffle the texts again
        return kept
    return kept.unionByName(rows(repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold most of a benchmark item."""
    return decontamination.without_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts; every document stays."""
    redacted = secrets.redact_secrets(docs, secrets.train(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``, how often it holds each.

    Adds size and taken, in words, and copies, in place of columns of these names. Rows that
    share an id are taken alike.
    """
    added = ["size", "taken", "copies"]
    taken = mixture.mix_sources(docs).groupBy(F.col("doc_id").alias("doc_id")).agg(*[F.max(c).alias(c) for c in added])
    worded = docs.drop(*added).filter(F.col("text").rlike(mixture.WORD))
    return worded.join(taken.filter("taken > 0"), worded["doc_id"].eqNullSafe(taken["doc_id"])).drop(taken["doc_id"])


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of sf_dir after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
