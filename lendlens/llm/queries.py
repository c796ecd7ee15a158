"""Corpus jobs over the tables of a data folder: documents, pages, labels and benchmark."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.context_mixing import score_texts
from lendlens.llm.decontamination import hit_words, mark_passages
from lendlens.llm.filter_audit import filter_interactions
from lendlens.llm.near_dedup import near_duplicates
from lendlens.llm.packing import pack_documents
from lendlens.llm.pseudonyms import pseudonymise
from lendlens.llm.ranked_search import best_documents
from lendlens.llm.tokenizing import tokenizer_path
from lendlens.llm.token_counts import count_tokens
from lendlens.llm.toxicity import score_toxicity
from lendlens.session import shared_dir
from lendlens.sources.tables import read_table

#: Names the permutation of pseudonyms; production jobs pass their own secret.
DEMO_KEY = "not a secret: replace in production"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(documents, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str = DEMO_KEY) -> DataFrame:
    """Every document with its personal data under pseudonyms."""
    return pseudonymise(read_table(spark, data_dir, "documents"), key).select("doc_id", "text", "n_replaced")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the words and items that it shares with the benchmark."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_passages(documents, read_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.col("hit_items").cast("array<string>")), ",")
    n_hit = hit_words("hit_runs")
    return marked.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                         F.sha2(names, 256).alias("items_sha256"), (F.size("hit_runs") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicates of every document: 4-word shingles, up to 4 differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, radius=4)


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    shared_dir(spark)
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(tokenizers, "word_bpe_49k.json"))


def token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None, cache: str | None = None) -> DataFrame:
    """Tokens of every document; ``cache`` keeps counts from run to run, else each run has its own."""
    cache = cache or f"{shared_dir(spark).rstrip('/')}/token-counts-{uuid.uuid4().hex}"
    counts = count_tokens(spark, read_table(spark, data_dir, "documents"), tokenizer_path(tokenizers, "byte_bpe_50k.json"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    documents = read_table(spark, data_dir, "documents")
    scores = score_texts(documents, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes", "bits_per_byte")


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filter_interactions(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), 10)
