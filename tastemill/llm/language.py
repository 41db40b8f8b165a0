"""Language identification by cross-parsing entropy against labelled text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.documents import sample_passages, text_slices, sanitize_text
from tastemill.llm.ragged import Ragged
from tastemill.llm.suffix_automaton import Segments, SuffixAutomaton
from tastemill.llm.words import LETTERS, normalize

UNDETERMINED = "und"
HAS_LETTER = r"\p{L}"
MAX_LANGUAGES = 200
PASSAGE_CHARS = 128
PARSE_BYTES = 4 * 2**20
# Fixed cost per phrase, on top of its offset. Without it, a tiny sample would have near-zero cost.
PHRASE_BITS = 8


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton of sample text per language, ordered by language name."""

    automata: dict[str, SuffixAutomaton]

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang``, ``score`` and ``bits_per_byte`` for each full text.

        The lowercased words are greedily parsed into the longest phrases found in each language's
        sample. The phrase count is weighted by the bits needed to reference that sample, and the
        lowest-cost language is selected, with ties broken by name. ``score`` is its confidence,
        from 0 to 1, relative to the other known languages. ``bits_per_byte`` estimates the cross
        entropy, which is high for text in an unknown language.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages.
        """

        @F.arrow_udf("lang string, score double, bits_per_byte double")
        def identify_language(texts: pa.Array) -> pa.Array:
            slices = text_slices(texts, PARSE_BYTES)
            return pa.concat_arrays(
                [self._identify(texts[chunk_slice]) for chunk_slice in slices]
            )

        return identify_language(sanitize_text(text))

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        entropies = np.full(len(texts), np.nan)
        valid_indices = np.flatnonzero(pc.match_substring_regex(texts, HAS_LETTER))
        if self.automata and len(valid_indices):
            normalized_bytes = Ragged.of_bytes(
                normalize(texts.take(valid_indices), LETTERS)
            )
            segments = Segments.cut(normalized_bytes)
            automata = self.automata.values()
            phrase_costs = PHRASE_BITS + np.log2(
                [[1 + automaton.text_bytes] for automaton in automata]
            )
            bits = phrase_costs * [
                automaton.count_phrases(segments) for automaton in automata
            ]
            langs[valid_indices] = np.array(list(self.automata), object)[
                bits.argmin(axis=0)
            ]
            scores[valid_indices] = _top_language_probability(bits / phrase_costs.max())
            entropies[valid_indices] = bits.min(axis=0) / np.maximum(
                normalized_bytes.sizes, 1
            )
        columns = [
            pa.array(langs, pa.string()),
            scores,
            pa.array(entropies, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "bits_per_byte"])


def fit_language_model(labelled: DataFrame, sample_chars: int = 2**16) -> LanguageModel:
    """Fit a model on at most ``sample_chars`` characters of ``text`` per ``lang``.

    The sample is drawn from as many distinct texts as possible, so duplicates add no weight. Rows
    with a null language or no letters are skipped, and other columns are ignored. At most
    ``MAX_LANGUAGES`` languages are allowed, so model size is bounded regardless of input size.
    """
    labelled = labelled.where(F.col("lang").isNotNull())
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    texts = labelled.select(
        F.col("lang").cast("string").alias("label"), sanitize_text().alias("text")
    )
    texts = texts.where(F.col("text").rlike(HAS_LETTER))
    passages = sample_passages(
        texts, max(sample_chars // PASSAGE_CHARS, 1), PASSAGE_CHARS
    )

    def build_automaton(sample: pa.Table) -> pa.Table:
        words = normalize(sample.sort_by("rank")["passage"].combine_chunks(), LETTERS)
        automaton = SuffixAutomaton.build(" ".join(words.to_pylist()).encode())
        serialized = {
            "edges": [automaton.edges.tobytes()],
            "text_bytes": [automaton.text_bytes],
        }
        return pa.table({"lang": sample["label"][:1], **serialized})

    schema = "lang string, edges binary, text_bytes long"
    automata = passages.groupBy("label").applyInArrow(build_automaton, schema)
    return LanguageModel(
        {
            lang: SuffixAutomaton(
                np.frombuffer(edges, np.int32).reshape(-1, 3), text_bytes
            )
            for lang, edges, text_bytes in sorted(automata.collect())
        }
    )


def _top_language_probability(phrase_counts: np.ndarray) -> np.ndarray:
    """Return each text's top softmax probability over its negated phrase counts.

    Counts are scaled by the sampling noise (square root) of the lowest count.
    """
    min_counts = phrase_counts.min(axis=0)
    return 1 / np.exp(
        2 * (min_counts - phrase_counts) / np.sqrt(np.maximum(min_counts, 1))
    ).sum(axis=0)
