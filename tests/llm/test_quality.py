"""Tests for the compression-based quality classifier: held-out scoring and calibration."""

import random

import numpy as np
import pytest

from tastemill.llm.quality import fit_quality_model, fit_sigmoid
from tests.llm.texts import create_documents_df, prose
from tests.support import create_df, collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed, n_words):
    """Generate low-quality synthetic text by appending symbols to each word."""
    rng = random.Random(str(seed))
    return " ".join(
        word + rng.choice("*$#%") * 3 for word in prose(seed, n_words).split()
    )


def scores(spark, model, texts):
    texts_df = create_df(spark, enumerate(texts), "id long, text string")
    return [
        score for _, score in collect_tuples(texts_df.select("id", model.score("text")))
    ]


def test_scores_unseen_texts_on_full_content(spark):
    texts = {n: (junk if n % 4 == 0 else prose)(n, 30 + 3 * n) for n in range(120)}
    labels = [(n, int(n % 4 != 0)) for n in texts]
    labels += [labels[0], (1, 0), (2, None), (3, 7), (None, 1), (999, 0), (200, 1)]
    docs_df = create_documents_df(spark, [*texts.items(), (200, None)])
    model = fit_quality_model(
        docs_df, create_df(spark, labels, LABELS_SCHEMA), sample_rows=60
    )

    high_quality = [prose(("new", n), n) for n in (25, 300, 30_000)]
    low_quality = [junk(("new", n), n) for n in (25, 300)] + [
        f"{prose(0, 500)} {junk(0, 20_000)}"
    ]
    *text_scores, null_score, empty_score = scores(
        spark, model, [*high_quality, *low_quality, None, ""]
    )
    assert min(text_scores[:3]) > 0.8 and max(text_scores[3:]) < 0.3
    assert 0 < null_score == empty_score < 1


def test_single_class_training_biases_scores_toward_that_class(spark):
    docs_df = create_documents_df(spark, [(n, prose(n, 20)) for n in range(12)])
    model = fit_quality_model(
        docs_df, create_df(spark, [(n, 1) for n in range(12)], LABELS_SCHEMA)
    )
    assert all(0.5 < score < 1 for score in scores(spark, model, [junk(0, 50), None]))


def test_scores_default_to_half_without_labels(spark, no_documents):
    model = fit_quality_model(no_documents, create_df(spark, [], LABELS_SCHEMA))
    assert scores(spark, model, ["text", None]) == [0.5, 0.5]
    assert scores(spark, model, []) == []


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 0.05, 20_000)
    labels = (rng.random(len(margins)) < 1 / (1 + np.exp(-(40 * margins + 1)))).astype(
        int
    )
    assert fit_sigmoid(margins, labels, np.ones(len(labels))) == pytest.approx(
        (40, 1), rel=0.06
    )
    _, intercept = fit_sigmoid(margins, labels, 1.0 + labels)
    assert intercept == pytest.approx(1 + np.log(2), rel=0.06)
