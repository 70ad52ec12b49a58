"""From crawled documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those
that it keeps, with the same columns; the last returns the packed pieces.
Between stages the documents are written as Parquet and read again, so a lost
executor costs the current stage's work only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm import decontaminate, packing, pu_quality, secret_scan, simhash
from mentionflow.llm.columns import row_key, unused
from mentionflow.llm.storage import read, stored
from mentionflow.llm.tokenizers import tokenizer_path
from mentionflow.session import job_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = pu_quality.learn(docs, read(spark, sf_dir, "labels"))
    return docs.where(pu_quality.scores(F.col("text"), model) >= pu_quality.THRESHOLD)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Rows without an id come last in that order, and of equal rows one stays.
    """
    key = unused(docs, "_key")
    keyed = docs.withColumn(key, row_key("doc_id", "text"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", key).alias("place")
    groups = simhash.near_duplicates(keyed.select(place, "text"), 4, 4, job_dir(spark, "one-of-each"), id_col="place")
    first = groups.where("place = component_id").select(f"place.{key}")
    return keyed.dropDuplicates([key]).join(first, key, "left_semi").select(docs.columns)


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontaminate.without_leaks(docs, read(spark, sf_dir, "benchmark"), job_dir(spark, "no-benchmarks"))


def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the credentials in them blotted out."""
    return secret_scan.without_secrets(docs, job_dir(spark, "no-secrets"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), 4096, job_dir(spark, "sequences"))


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", no_benchmarks),
    ("secret scan", no_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the stored documents through all stages."""
    docs, folder = read(spark, sf_dir, "documents"), job_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), folder, f"stage-{i}")
    return docs
