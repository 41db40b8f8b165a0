"""A compression-based quality classifier, using dictionaries trained on good and bad examples."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.sampling import hash_bucket
from tastemill.llm.documents import document_texts, sample_passages, sanitize_text
from tastemill.plans.ranking import top_k
from tastemill.plans.scratch import materialize

# Compress in blocks, or back-references within a long text would outweigh the trained dictionary.
BLOCK_BYTES = 2048
COMPRESSION_LEVEL = 3
FOLDS = 3
# Segment and d-mer sizes for the dictionary trainer; setting both skips its parameter search.
COVER_PARAMS = {"k": 200, "d": 8}


@dataclass(frozen=True)
class Dictionaries:
    """A Zstandard dictionary for bad text and one for good text."""

    bad: bytes
    good: bytes

    def margins(self, texts: list[bytes]) -> np.ndarray:
        """Return ``(bad - good) / (bad + good)`` of each text's compressed sizes; 0 if empty."""
        bad = _compressed_sizes(texts, self.bad)
        good = _compressed_sizes(texts, self.good)
        return (bad - good) / np.maximum(bad + good, 1)


@dataclass(frozen=True)
class QualityModel:
    """Pairs of dictionaries, each with the slope and intercept that map margins to log odds."""

    pairs: list[Dictionaries]
    calibrations: list[tuple[float, float]]

    def score(self, text: Column | str) -> Column:
        """Return the probability that each full text is good. Null or empty texts have margin 0."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            text_bytes = texts.cast(pa.large_binary()).to_pylist()
            log_odds = [
                slope * pair.margins(text_bytes) + intercept
                for pair, (slope, intercept) in zip(self.pairs, self.calibrations)
            ]
            return pa.array(_sigmoid(np.mean(log_odds, axis=0)))

        return quality_score(sanitize_text(text))


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_rows: int = 2000,
    dictionary_bytes: int = 112_640,
) -> QualityModel:
    """Fit a model on at most ``sample_rows`` documents per ``quality`` (0 or 1) in ``labels_df``.

    The sample is split into folds by text hash. For each fold, dictionaries are trained on the
    other folds and their margins are calibrated on the held-out fold, with each class reweighted to
    its share before sampling. The score averages the folds' log odds.

    Labels that are null, are neither 0 nor 1, conflict or match no document are dropped; repeated
    labels are deduplicated. With only one class, all scores are biased toward it, and with no
    labels they are 0.5. Other columns are ignored.
    """
    texts_df = document_texts(docs_df)
    valid_labels = labels_df.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.avg("quality").alias("label")).filter(
        F.col("label").isin(0, 1)
    )
    valid_labels = valid_labels.select("doc_id", F.col("label").cast("int"))
    valid_labels = materialize(valid_labels.join(texts_df, "doc_id", "left_semi"))
    label_counts = dict(valid_labels.groupBy("label").count().collect())
    sampled_labels_df = top_k(
        valid_labels, "label", [F.xxhash64("doc_id"), "doc_id"], sample_rows
    )
    sample_df = texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
    sample_df = materialize(sample_df.withColumn("fold", hash_bucket(FOLDS, "text")))

    pairs = _train_dictionary_pairs(sample_df, sample_rows, dictionary_bytes)
    folds, labels, margins = _held_out_margins(sample_df, pairs)
    weights = np.array(
        [max(label_counts.get(label, 0) / sample_rows, 1) for label in (0, 1)]
    )[labels]
    calibrations = [
        fit_sigmoid(
            margins[folds == fold], labels[folds == fold], weights[folds == fold]
        )
        for fold in range(FOLDS)
    ]
    return QualityModel(pairs, calibrations)


def fit_sigmoid(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Return the slope and intercept of a weighted logistic fit to smoothed labels (Platt, 1999)."""
    n_good = labels.sum()
    targets = np.where(
        labels == 1, (n_good + 1) / (n_good + 2), 1 / (len(labels) - n_good + 2)
    )
    features = np.column_stack([margins, np.ones(len(margins))])

    def loss(coefs: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        )

    coefs = np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(features @ coefs)
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (targets - probs)))
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs += step
        if np.abs(step).max() < 1e-9:
            break
    return float(coefs[0]), float(coefs[1])


def _train_dictionary_pairs(
    sample_df: DataFrame, blocks_per_label: int, size: int
) -> list[Dictionaries]:
    """Train a pair for each fold on at most ``blocks_per_label`` out-of-fold blocks per label."""
    strata_df = sample_df.select(F.struct("label", "fold").alias("label"), "text")
    passages = sorted(
        sample_passages(
            strata_df, max(blocks_per_label // FOLDS, 1), BLOCK_BYTES
        ).collect()
    )

    def get_blocks(label: int, held_out_fold: int) -> list[bytes]:
        return [
            passage.encode()
            for stratum, _, passage in passages
            if stratum.label == label and stratum.fold != held_out_fold
        ]

    return [
        Dictionaries(
            _train_dictionary(get_blocks(0, fold), size),
            _train_dictionary(get_blocks(1, fold), size),
        )
        for fold in range(FOLDS)
    ]


def _train_dictionary(blocks: list[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw blocks if there are too few for the trainer."""
    try:
        return zstandard.train_dictionary(
            size, blocks, level=COMPRESSION_LEVEL, **COVER_PARAMS
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:size]


def _held_out_margins(
    sample_df: DataFrame, pairs: list[Dictionaries]
) -> list[np.ndarray]:
    """Return the fold, label and out-of-fold margin of each sampled text."""

    def compute_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, pair in enumerate(pairs):
                held_out = batch.filter(batch["fold"].to_numpy() == fold)
                margins = pair.margins(
                    held_out["text"].cast(pa.large_binary()).to_pylist()
                )
                yield held_out.select(["fold", "label"]).append_column(
                    "margin", pa.array(margins)
                )

    margins_table = sample_df.mapInArrow(
        compute_margins, "fold int, label int, margin double"
    ).toArrow()
    sorted_table = margins_table.sort_by(
        [(name, "ascending") for name in margins_table.column_names]
    )
    return [column.to_numpy() for column in sorted_table.columns]


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    ).compress
    sizes = (
        sum(
            len(compress(text[i : i + BLOCK_BYTES]))
            for i in range(0, len(text), BLOCK_BYTES)
        )
        for text in texts
    )
    return np.fromiter(sizes, np.int64, len(texts))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
