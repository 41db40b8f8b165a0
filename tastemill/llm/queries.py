"""Predefined queries over the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.decontamination import find_contamination
from tastemill.llm.documents import document_texts
from tastemill.llm.language import fit_language_model
from tastemill.llm.near_duplicates import near_duplicate_groups
from tastemill.llm.nearest import nearest_neighbors
from tastemill.llm.packing import split_documents, place_pieces
from tastemill.llm.quality import fit_quality_model
from tastemill.llm.token_files import read_token_files, write_token_files
from tastemill.plans.scratch import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _has_remainder(3, 1)
    model = fit_quality_model(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = document_texts(docs_df).select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains benchmark items."""
    docs_df = read_table(spark, data_dir, "documents")
    return find_contamination(docs_df, read_table(spark, data_dir, "benchmark"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back and return each document's offset, length and checksum."""
    output_dir = scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, WORD_TOKENIZER, end_id=2
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of each embedding whose id is a multiple of 50."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbors(
        embeddings_df, embeddings_df.filter(F.col("vec_id") % 50 == 0), k=5
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences; return each one's position and checksum."""
    chunks_df = split_documents(
        read_table(spark, data_dir, "documents"), WORD_TOKENIZER, end_id=1
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return place_pieces(
        chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 over three-word shingles."""
    docs_df = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs_df, shingle_words=3, threshold=0.85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _has_remainder(4, 2)
    model = fit_language_model(docs_df.filter(~is_held_out))
    predictions_df = document_texts(docs_df).select(
        "doc_id", model.identify("text").alias("found")
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.bits_per_byte",
    )


def _has_remainder(divisor: int, remainder: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % divisor == remainder
