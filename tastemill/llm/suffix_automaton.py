"""Suffix automata (Blumer et al., 1985) and vectorized cross parsing of text batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tastemill.llm.ragged import Ragged, ranges

# Segment size for vectorized parsing. Each segment starts a new phrase.
SEGMENT_BYTES = 512
# This byte never occurs in valid UTF-8.
PADDING = 0xFF


@dataclass(frozen=True)
class SuffixAutomaton:
    """Minimal automaton whose paths from state 0 match exactly the substrings of a text.

    ``edges`` has one (state, byte, next state) row per transition, at most three per input byte.
    """

    edges: np.ndarray
    text_bytes: int

    @classmethod
    def build(cls, text: bytes) -> SuffixAutomaton:
        """Build the automaton for ``text`` in linear time."""
        transitions = [{}]
        suffix_links = [-1]
        lengths = [0]
        last = 0
        for byte in text:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = transitions[state][byte]
            if lengths[target] > lengths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                lengths.append(lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = clone
                    state = suffix_links[state]
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(np.array(edges, np.int32).reshape(-1, 3), len(text))

    def count_phrases(self, segments: Segments) -> np.ndarray:
        """Count the phrases in each text's longest-match cross parse (Ziv and Merhav, 1993).

        A byte that does not occur in the automaton's text counts as one phrase.
        """
        symbols, table = self._parsing_table()
        n_symbols = table.shape[1]
        table *= n_symbols
        row_offsets = np.zeros(segments.columns.shape[1], np.int32)
        phrase_counts = np.zeros(len(row_offsets), np.int16)
        for column in segments.columns:
            row_offsets = table.take(row_offsets + symbols.take(column))
            phrase_counts += row_offsets < (n_symbols - 1) * n_symbols
        return Ragged(phrase_counts, segments.offsets).sums()

    def _parsing_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the byte-to-symbol mapping and the transition table, indexed by row and symbol.

        Symbol 0 represents unknown bytes and the last symbol is padding. The table starts with one
        restart row per non-padding symbol, followed by the automaton's states. A missing edge leads
        to its symbol's restart row, which marks a new phrase. Padding leads to state 0, so it is
        not counted.
        """
        states, labels, targets = self.edges.T
        is_known = np.bincount(labels, minlength=256) > 0
        symbols = (np.cumsum(is_known) * is_known).astype(np.int32)
        symbols[PADDING] = root_row = is_known.sum() + 1
        n_rows = root_row + targets.max(initial=0) + 1
        table = np.tile(np.arange(root_row + 1, dtype=np.int32), (n_rows, 1))
        table[root_row + states, symbols[labels]] = root_row + targets
        table[1:root_row] = table[table[root_row, 1:root_row]]
        return symbols, table


@dataclass(frozen=True)
class Segments:
    """Texts split into padded segments. ``columns[i]`` holds byte ``i`` of every segment."""

    columns: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(cls, texts: Ragged) -> Segments:
        """Split each text into segments, independently of the other texts in the batch."""
        segment_counts = -(-texts.sizes // SEGMENT_BYTES)
        segment_indices = ranges(0, segment_counts)
        remaining = (
            np.repeat(texts.sizes, segment_counts)
            - SEGMENT_BYTES * segment_indices.values
        )
        rows = np.full((len(remaining), SEGMENT_BYTES), PADDING, np.uint8)
        rows[np.arange(SEGMENT_BYTES) < remaining[:, None]] = texts.values
        return cls(np.ascontiguousarray(rows.T), segment_indices.offsets)
