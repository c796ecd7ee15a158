"""Training corpus pipeline: from raw documents to packed sequences.

Each stage takes (spark, documents, data folder) and returns a DataFrame. ``run``
writes each result as Parquet in the shared checkpoint folder and reads it back as
the next stage's documents, so a lost executor repeats one stage at most.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from lendlens.llm.decontamination import remove_passages
from lendlens.llm.near_dedup import drop_near_duplicates
from lendlens.llm.packing import pack_documents
from lendlens.llm.pseudonyms import pseudonymise
from lendlens.llm.queries import DEMO_KEY
from lendlens.llm.tokenizing import tokenizer_path
from lendlens.llm.toxicity import score_toxicity
from lendlens.session import shared_dir
from lendlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under one half."""
    return score_toxicity(docs, read_table(spark, sf_dir, "labels")).where("score < 0.5").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def drop_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return remove_passages(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data under pseudonyms."""
    return pseudonymise(docs, DEMO_KEY).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 4096 tokens."""
    shared_dir(spark)
    return pack_documents(docs, tokenizer_path(None, "word_bpe_49k.json"))


STAGES = [("toxicity", drop_toxic), ("near_dedup", drop_copies), ("decontamination", drop_test_passages),
          ("pseudonyms", hide_personal_data), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents in ``sf_dir``."""
    folder = f"{shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
