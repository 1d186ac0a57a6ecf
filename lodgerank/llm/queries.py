"""Ready-to-run corpus jobs over a folder of Parquet tables.

Each job applies one operator with its production parameters to the whole
``documents`` table and returns the operator's result in a compact form.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgerank.llm import (
    exact_dedup,
    license_scan,
    ngram_join,
    quality,
    retrieval_packing,
    sampled_shards,
    simhash,
    source_mix,
    surrogates,
    token_planes,
    toxicity,
    whitening,
)
from lodgerank.sources.files import new_work_dir


def word_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token planes, read them back, and digest each
    document's ids: doc_id, start, n_tokens, ids_crc32."""
    path = new_work_dir(spark, "token-planes")
    token_planes.write_tokens(documents(spark, sf_dir), path, word_tokenizer())
    return token_planes.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_related_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 ids, related ones
    together; one row per piece, its ids digested as ids_crc32."""
    pieces = retrieval_packing.pack_related(documents(spark, sf_dir), word_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def byte_balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents into eight shards of nearly equal bytes."""
    docs = documents(spark, sf_dir).withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return sampled_shards.assign_shards(docs, 8, keep=("text_crc32",)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents whose texts are equal without white space, and which one stays."""
    return exact_dedup.exact_duplicates(documents(spark, sf_dir))


def mixed_source_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a 5:2:1 mix of all sources takes, and the
    output shards that drew it."""
    return source_mix.plan_mix(documents(spark, sf_dir), keep=("doc_id",)).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (F.size("draws") * F.col("size")).alias("taken"),
        F.col("draws.shard").alias("shards"),
    )


def near_copy_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share 85% of their four-word n-grams, and
    how many others each document links with."""
    return ngram_join.similar_texts(documents(spark, sf_dir), n=4, percent=85, count_links=True).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth of the labels is held out for measuring."""
    remainder = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = toxicity.score_toxicity(documents(spark, sf_dir), labels, allowed=remainder != 0)
    return scored.select("doc_id", F.coalesce(remainder == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, probability of good quality and verdict for all documents."""
    return quality.judge_quality(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))


def documents_with_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their personal data replaced by surrogates.  The key is
    the environment's SURROGATE_KEY; without it, every run draws a new one."""
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    return surrogates.replace_personal_data(documents(spark, sf_dir), secret=key)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence that each document carries, if any."""
    return license_scan.scan_licenses(documents(spark, sf_dir))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings along their four leading components, each with variance 1."""
    return whitening.whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents whose fingerprints differ in three bits at most."""
    return simhash.near_copies(documents(spark, sf_dir))
