"""Token counts of documents, kept in a cache that grows with new texts.

Counting tokens costs far more than hashing a text. So counts are stored by
the digest of the text and of the tokenizer's file; a run looks its texts up
there, encodes each distinct one that is missing once, and appends it.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.storage import read, stored
from mentionflow.llm.tokenizers import byte_counts, tokenizer_path
from mentionflow.session import job_dir

CACHE = "digest string, tokenizer string, n_tokens bigint"


def _encoded(texts: DataFrame, tokenizer: str) -> DataFrame:
    """``digest`` and ``n_tokens`` for rows of ``digest`` and ``text``."""

    def run(batches):
        for batch in batches:
            count = byte_counts(tokenizer).count
            found = [count(x.as_py()) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(found, pa.int64())], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(run, "digest string, n_tokens bigint")


def count_tokens(
    docs: DataFrame, tokenizer: str, cache: str, folder: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``n_bytes`` and ``n_tokens`` for every row of ``docs``.

    ``tokenizer`` is the file of a byte-level tokenizer that every worker can
    open, ``cache`` the folder of the stored counts, made if it is new. A byte-level
    tokenizer tells any two texts apart, so the digest is of the whole text as
    it is; only null is normalised, to the empty text, which has no tokens.
    Repeated rows and ids each keep their row.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(Path(tokenizer).read_bytes()).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col), F.sha2(text, 256).alias("digest"), text.alias("text"))
    sizes = stored(texts.select(id_col, "digest", F.octet_length("text").cast("bigint").alias("n_bytes")), folder, "sizes")

    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)
    counted = lambda: (
        spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    )
    missing = texts.select("digest", "text").dropDuplicates(["digest"]).join(counted(), "digest", "left_anti")
    new = _encoded(missing, tokenizer).select("digest", F.lit(version).alias("tokenizer"), "n_tokens")
    new.write.mode("append").parquet(cache)
    return sizes.join(counted(), "digest").select(id_col, "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, root: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens.

    ``cache`` names the folder of counts to use and extend; without it the run
    starts one of its own.
    """
    folder = job_dir(spark, "token-counts")
    path = tokenizer_path("byte_bpe_50k.json")
    found = count_tokens(read(spark, root, "documents"), path, cache or f"{folder}/cache", folder)
    return found.withColumn("over_limit", F.col("n_tokens") > 512)
