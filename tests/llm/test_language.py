"""Test cross parsing against substring search, and language identification on held-out text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm.language import fit_language_model
from tastemill.llm.ragged import Ragged
from tastemill.llm.suffix_automaton import SEGMENT_BYTES, Segments, SuffixAutomaton
from tests.llm.texts import SYLLABLES, create_documents_df, prose
from tests.support import create_df, collect_dict

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def count_phrases_brute_force(text, sample):
    count = 0
    for start in range(0, len(text), SEGMENT_BYTES):
        remaining = text[start : start + SEGMENT_BYTES]
        while remaining:
            length = 1
            while length < len(remaining) and remaining[: length + 1] in sample:
                length += 1
            remaining, count = remaining[length:], count + 1
    return count


def identify(spark, model, texts):
    df = create_df(spark, enumerate(texts), "id long, text string")
    predictions = collect_dict(
        df.withColumn("found", model.identify("text")), "found", "id"
    )
    return [predictions[i] for i in range(len(texts))]


@settings(deadline=None, database=None, max_examples=60)
@given(st.text("abé", max_size=60), st.lists(st.text("abéz", max_size=40), max_size=4))
def test_automaton_phrase_counts_match_brute_force(sample, texts):
    texts = [*texts, sample * 30]
    segments = Segments.cut(Ragged.of_bytes(pa.array(texts)))
    counts = SuffixAutomaton.build(sample.encode()).count_phrases(segments)
    assert counts.tolist() == [
        count_phrases_brute_force(text.encode(), sample.encode()) for text in texts
    ]


def test_identifies_held_out_texts_with_imbalanced_training_data(spark):
    labelled = [(prose(n, 80, lang), lang) for lang in SYLLABLES for n in range(3)]
    labelled += [(prose(("more", n), 200), "aa") for n in range(40)]
    labelled += [
        ("x", "tiny"),
        (None, "dd"),
        ("1 2 3", "ee"),
        (prose(0, 50, "bb"), None),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(labelled)]
    model = fit_language_model(
        create_documents_df(spark, rows, LABELLED_SCHEMA), sample_chars=2**14
    )
    assert list(model.automata) == ["aa", "bb", "cc", "tiny"]
    assert model.automata["aa"].text_bytes < 1.01 * 2**14

    held_out = [
        (prose(("new", n), n, lang), lang) for lang in SYLLABLES for n in (5, 40, 3000)
    ]
    held_out.append((prose(1, 30, "bb").upper().replace(" ", "!! "), "bb"))
    held_out.append((f"{prose(2, 1000, 'aa')} {prose(2, 20_000, 'cc')}", "cc"))
    edge_cases = [None, "", "12 + 34 = 46", "αβγδ εζηθ ικλμ"]
    *predictions, null, empty, digits, greek = identify(
        spark, model, [text for text, _ in held_out] + edge_cases
    )
    assert [row.lang for row in predictions] == [lang for _, lang in held_out]
    assert all(0.9 < row.score <= 1 for row in predictions)
    assert null == empty == digits == ("und", 0.0, None)
    assert greek.bits_per_byte > max(row.bits_per_byte for row in predictions)


def test_breaks_ties_alphabetically_by_language(spark):
    model = fit_language_model(
        create_df(spark, [(1, "same", "y"), (2, "same", "x")], LABELLED_SCHEMA)
    )
    assert identify(spark, model, ["same"])[0][:2] == ("x", pytest.approx(0.5))


def test_returns_undetermined_without_training_data(spark):
    model = fit_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert identify(spark, model, ["words"]) == [("und", 0.0, None)]
    assert identify(spark, model, []) == []
