"""Tests for parity with the reference tokenizer, and for Simple-8b and token file round trips."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import simple8b, tokenization
from tastemill.llm.token_files import Shard, read_token_files, write_token_files
from tests.llm.texts import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    create_documents_df,
    encode_text,
    prose,
)
from tests.support import collect_tuples

TEXT_FRAGMENTS = [
    *"aB ~~\n\t'sé1.,?",
    "́",
    "\xa0",
    "\x1c",
    "\x85",
    "İ",
    "Σ",
    "文",
    "<|endoftext|>",
    "\0",
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def encoder(request):
    return request.param, tokenization.TextEncoder(
        tokenization.read_tokenizer(request.param)
    )


def greedy_selectors(values):
    selectors, offset = [], 0
    while offset < len(values):
        block = values[
            offset : (offset // simple8b.BLOCK_VALUES + 1) * simple8b.BLOCK_VALUES
        ]
        valid_selectors = (
            selector
            for selector, (count, width) in enumerate(
                zip(simple8b.COUNTS, simple8b.WIDTHS)
            )
            if selector and count <= len(block) and max(block[:count]) < 2**width
        )
        selectors.append(next(valid_selectors, simple8b.ESCAPE))
        offset += simple8b.COUNTS[selectors[-1]]
    return selectors


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_token_ids_match_reference_tokenizer(encoder, texts):
    name, encoder = encoder
    assert encoder.is_wordwise == (name == WORD_TOKENIZER)
    actual = encoder.encode(pa.array(texts), 70_000).to_lists().to_pylist()
    assert actual == [[*encode_text(text, name), 70_000] for text in texts]


def test_token_ids_are_correct_after_word_cache_eviction(encoder, monkeypatch):
    monkeypatch.setattr(tokenization, "MAX_KNOWN_WORDS", 200)
    name, encoder = encoder
    for text in (prose(seed, 150) for seed in range(5)):
        assert encoder.encode(pa.array([text]), 2).values.tolist() == [
            *encode_text(text, name),
            2,
        ]


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(1, 400)), max_size=10), st.data()
)
def test_simple8b_packs_greedily_and_decodes_any_range(runs, data):
    rng = np.random.default_rng(0)
    chunks = [
        rng.integers(0, 2**width, count, np.uint64) for width, count in [(0, 0), *runs]
    ]
    values = np.concatenate(chunks)
    values = values.astype(np.min_scalar_type(values.max(initial=0)))
    packed = simple8b.encode(values)
    assert (packed.words >> 60).tolist() == greedy_selectors(values.tolist())
    start, end = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    np.testing.assert_array_equal(packed.decode(0, len(values)), values)
    np.testing.assert_array_equal(packed.decode(start, end), values[start:end])


def test_simple8b_word_layout():
    packed = simple8b.encode(np.array([1, 2, 40_000, 2**63, 2**60, 7], np.uint64))
    assert packed.words.tolist() == [
        13 << 60 | 40_000 << 40 | 2 << 20 | 1,
        0,
        1,
        15 << 60 | 7,
    ]
    assert packed.escapes.tolist() == [2**63, 2**60]
    assert packed.block_offsets.tolist() == [0, 4]


def test_token_files_contain_all_documents_in_order(spark, tmp_path):
    texts = [
        *(prose(n, 9 * n) for n in range(40)),
        None,
        " ",
        prose("long", 20_000),
        "a ~ b",
    ]
    texts = dict(
        sorted(((index * 37) % 101 - 50, text) for index, text in enumerate(texts))
    )
    encoded_docs = [[*encode_text(text), 2] for text in texts.values()]
    output_dir = tmp_path / "token files"
    docs_df = create_documents_df(spark, reversed(texts.items()))
    manifest_df = write_token_files(
        docs_df, str(output_dir), WORD_TOKENIZER, 2, shard_tokens=1000
    )

    offsets = accumulate(map(len, encoded_docs), initial=0)
    assert collect_tuples(read_token_files(spark, str(output_dir))) == [
        (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for doc_id, offset, token_ids in zip(texts, offsets, encoded_docs)
    ]
    files = sorted(output_dir.glob("*.s8b"))
    assert [name for _, name in collect_tuples(manifest_df, "start", "file")] == [
        file.name for file in files
    ]
    shards = [Shard.from_bytes(file.read_bytes()) for file in files]
    assert np.concatenate([shard.doc_ids for shard in shards]).tolist() == list(texts)
    assert all(shard.doc_offsets[-2] < 1000 for shard in shards)
    with pytest.raises(ValueError):
        Shard.from_bytes(files[0].read_bytes()[:-8])
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), WORD_TOKENIZER, 2)


def test_empty_input_writes_no_shards(spark, no_documents, tmp_path):
    assert (
        collect_tuples(
            write_token_files(no_documents, str(tmp_path / "none"), WORD_TOKENIZER, 2)
        )
        == []
    )
    assert collect_tuples(read_token_files(spark, str(tmp_path / "none"))) == []
