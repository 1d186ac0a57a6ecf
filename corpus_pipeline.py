"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Each stage writes a table that the next
one reads, so a restart or a lost executor never repeats finished stages; all
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgerank.llm.exact_dedup import without_exact_duplicates
from lodgerank.llm.ngram_join import without_near_copies
from lodgerank.llm.queries import word_tokenizer
from lodgerank.llm.retrieval_packing import pack_related
from lodgerank.llm.source_mix import mixed_documents
from lodgerank.llm.toxicity import without_toxic
from lodgerank.sources.files import new_work_dir


def _whole_texts_in_python(spark: SparkSession) -> None:
    """Hand Python tasks few documents at once: these carry their whole texts, and
    Spark's usual 10,000 rows would fill an executor's memory outside its heap."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as the labels beside the documents mark them."""
    _whole_texts_in_python(spark)
    return without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those that differ in white space at most."""
    return without_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word n-grams."""
    _whole_texts_in_python(spark)
    return without_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source as often as its weight asks for."""
    return mixed_documents(docs).select("document.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill training sequences with related documents."""
    _whole_texts_in_python(spark)
    return pack_related(docs, word_tokenizer())


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``; the packed pieces."""
    docs, path = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
