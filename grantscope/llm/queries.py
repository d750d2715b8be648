"""One function per result over a corpus folder: (spark, root) -> DataFrame.

``root`` holds documents.parquet, labels.parquet, benchmark.parquet, pages.parquet and embeddings.parquet.
Every query covers its whole table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm import byte_bpe, decontamination, mixture, page_text, personal_data, quality, repeats, similarity, spans, toxicity, url_filter, vector_codes
from grantscope.session import checkpoint_root


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of a benchmark item, with the share of the item they cover."""
    return decontamination.benchmark_matches(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with set source weights takes."""
    mixed = mixture.mix_sources(_read(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the quality measurements and whether the strict policy keeps it."""
    return quality.ledger(_read(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("base")).alias("base_failed"), quality.passes("strict").alias("kept"), "failed",
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document, a toxicity score learned from labels outside the held-out quarter."""
    docs = _read(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = toxicity.fit(docs, _read(spark, root, "labels").filter(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the smallest id of the near-duplicates it belongs to."""
    return similarity.near_duplicates(_read(spark, root, "documents"))


def personal_data_findings(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the personal data in its text: counts by kind and the list of spans."""
    found = personal_data.find_personal_data(_read(spark, root, "documents"))
    return found.select(
        "doc_id",
        *(spans.counted(kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(spans.listed("filter(findings, x -> x.fixed)"), 256).alias("base_sha256"),
        spans.listed("findings").alias("spans"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per page, whether its url is allowed, by path rules and the list of blocked hosts."""
    return url_filter.judge_urls(_read(spark, root, "pages"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    return page_text.extract_text(_read(spark, root, "pages"))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much of its text repeats elsewhere, and a digest of what is left."""
    return repeats.remove_repeats(_read(spark, root, "documents"))


def token_digests(spark: SparkSession, root: str, vocabulary: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """Per document, digests of its token ids and of the text decoded from them.

    ``vocabulary`` is a file in the folder that the environment variable TOKENIZER_DIR names.
    """
    known = byte_bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary))
    tokens = byte_bpe.decode(byte_bpe.encode(_read(spark, root, "documents"), known), known)
    return tokens.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def vector_code_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per vector, its code and how far off it is, with the total of its label."""
    vectors = _read(spark, root, "embeddings").select("vec_id", "label", "embedding")
    codebooks = vector_codes.learn_codebooks(vectors)
    checkpoint_root(spark)
    codes = vector_codes.encode(vectors, codebooks).checkpoint()
    labels = codes.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, codes["label"].eqNullSafe(labels["group"])).select(
        "vec_id", F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "").alias("code"),
        "error", "label_error", F.lit(digest).alias("codebooks_sha256"),
    )
