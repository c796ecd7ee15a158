"""Token counts from a cache keyed by digests of content and tokenizer.

Only texts that the cache does not hold are encoded, each distinct text once; their
counts are appended to the cache, where later runs find them.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlens.llm.batches import with_text_columns
from lendlens.llm.tokenizing import encoder

CACHE = "tokenizer string, digest binary, n_tokens long"


def tokenizer_digest(spec: bytes) -> str:
    """Names a tokenizer by its file's content and the library's version."""
    import tokenizers

    return hashlib.sha256(spec + tokenizers.__version__.encode()).hexdigest()


def count_tokens(spark: SparkSession, documents: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row of ``documents`` (doc_id, text).

    ``cache`` is a folder that all executors reach; it is made if it is missing and
    serves any number of tokenizers. A null text counts as an empty one; repeated rows
    give repeated results. Other columns are not used.
    """
    with open(tokenizer_file, "rb") as f:
        raw = f.read()
    spec, version = raw.decode("utf-8"), tokenizer_digest(raw)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256))
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)
    stored = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
    # Copies are put together before the shuffle, so a text with very many of them stays one row.
    misses = (texts.select("text", digest.alias("digest")).dropDuplicates(["digest"])
              .join(stored.select("digest"), "digest", "left_anti"))
    counted = with_text_columns(misses, "text", [T.StructField("n_tokens", T.LongType())],
                                lambda batch: [[n for i in range(0, len(batch), 500) for n in encoder(spec).counts(batch[i:i + 500])]])
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)
    # Two jobs may have counted the same text at the same time.
    known = (spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
             .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    rows = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), digest.alias("digest"))
    return rows.join(known, "digest").select("doc_id", "n_bytes", "n_tokens")
