"""CLI wrappers for the text operators. Each takes Parquet paths and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.llm import line_dedup, preferences
from tastemill.llm.decontamination import find_contamination
from tastemill.llm.documents import document_texts
from tastemill.llm.language import fit_language_model
from tastemill.llm.near_duplicates import near_duplicate_groups
from tastemill.llm.nearest import nearest_neighbors
from tastemill.llm.packing import assemble_sequences, split_documents, place_pieces
from tastemill.llm.quality import fit_quality_model
from tastemill.llm.token_files import write_token_files
from tastemill.llm.url_lists import evaluate_captures


def identify_languages(spark: SparkSession, documents: str, labelled: str) -> DataFrame:
    """Identify each document's language with a model trained on a table of text and lang."""
    prediction = (
        fit_language_model(spark.read.parquet(labelled)).identify("text").alias("found")
    )
    identified = document_texts(spark.read.parquet(documents)).select(
        "doc_id", prediction
    )
    return identified.select("doc_id", "found.*")


def score_quality(spark: SparkSession, documents: str, labels: str) -> DataFrame:
    """Train on quality labels and predict the probability that each document is high quality."""
    docs = spark.read.parquet(documents)
    model = fit_quality_model(docs, spark.read.parquet(labels))
    return document_texts(docs).select("doc_id", model.score("text").alias("score"))


def judge_urls(spark: SparkSession, captures: str, entries: str) -> DataFrame:
    """Evaluate each capture against the URL list entries that were active at fetch time."""
    return evaluate_captures(spark.read.parquet(captures), spark.read.parquet(entries))


def dedupe_lines(
    spark: SparkSession, documents: str, min_similarity: float = 0.8
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line."""
    return line_dedup.dedupe_lines(
        spark.read.parquet(documents), min_similarity=min_similarity
    )


def near_duplicates(
    spark: SparkSession, documents: str, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return near_duplicate_groups(
        spark.read.parquet(documents), shingle_words, threshold
    )


def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, threshold: float = 0.8
) -> DataFrame:
    """Detect benchmark contamination in documents."""
    tables = spark.read.parquet(documents), spark.read.parquet(benchmark)
    return find_contamination(*tables, threshold=threshold)


def nearest(spark: SparkSession, vectors: str, queries: str, k: int = 5) -> DataFrame:
    """Find each query's nearest vectors by cosine similarity."""
    return nearest_neighbors(
        spark.read.parquet(vectors), spark.read.parquet(queries), k
    )


def format_preferences(spark: SparkSession, pairs: str, tokenizer: str) -> DataFrame:
    """Convert chosen and rejected conversations into a prompt and two masked completions."""
    return preferences.format_preferences(spark.read.parquet(pairs), tokenizer)


def write_tokens(
    spark: SparkSession, documents: str, output: str, tokenizer: str, end_id: int
) -> DataFrame:
    """Tokenize documents into a new folder of Simple-8b shards."""
    return write_token_files(spark.read.parquet(documents), output, tokenizer, end_id)


def pack(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    pad_id: int = 0,
    window: int = 2048,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    pieces = split_documents(spark.read.parquet(documents), tokenizer, end_id, window)
    return assemble_sequences(place_pieces(pieces, window), pad_id, window)


COMMANDS = [
    identify_languages,
    score_quality,
    judge_urls,
    dedupe_lines,
    near_duplicates,
    decontaminate,
    nearest,
    format_preferences,
    write_tokens,
    pack,
]
