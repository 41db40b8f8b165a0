"""Synthetic text, edge-case rows and reference implementations shared across tests."""

from __future__ import annotations

import random
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from tastemill.llm.tokenization import read_tokenizer
from tests.support import create_df

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# All prose in these tests is generated from the syllables of three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to vu wa ke li mo na pu".split(),
    "bb": "sch ber ung keit ach ein ver tz pf gü lich hö".split(),
    "cc": "да ру ко ми ст ва не по жи лу".split(),
}

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = [
    "id",
    "group",
    "rank",
    "score",
    "count",
    "first",
    "kept",
    "label",
    "start",
    "row",
]


def prose(seed: object, n_words: int, lang: str = "aa") -> str:
    """Generate random text that is deterministic for a given seed."""
    rng = random.Random(f"{seed}:{lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = prose(rng.random(), 1)
    return " ".join(words)


def create_documents_df(spark, rows, schema: str = "doc_id long, text string"):
    """Create a DataFrame, adding conflicting columns, a duplicate first row and a null-id row."""
    rows = list(rows)
    edge_case_rows = [rows[0], (None, *rows[0][1:])] if rows else []
    extra_fields = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    return create_df(
        spark,
        [(*row, *CONFLICTING_COLUMNS) for row in rows + edge_case_rows],
        schema + extra_fields,
    )


def find_connected_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    labels = {node: node for node in nodes}
    for left, right in combinations(nodes, 2):
        if labels[left] != labels[right] and has_edge(left, right):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def levenshtein(source: str, target: str) -> int:
    """Compute the edit distance with the standard dynamic programming algorithm."""
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            substitution_cost = previous_row[j] + (source_char != target_char)
            row.append(min(row[-1] + 1, previous_row[j + 1] + 1, substitution_cost))
    return row[-1]


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    """Load the unmodified reference tokenizer from its file."""
    return Tokenizer.from_str(read_tokenizer(name))


def encode_text(text: str | None, name: str = WORD_TOKENIZER) -> list[int]:
    """Return the token ids of the full text using the reference tokenizer."""
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids
