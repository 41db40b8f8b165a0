"""Tests for preference pair formatting, with token ids and loss masks verified by decoding."""

from itertools import compress

from tokenizers import Tokenizer, decoders

from tastemill.llm.preferences import format_preferences, group_conversations
from tastemill.llm.tokenization import read_tokenizer
from tests.llm.texts import BYTE_TOKENIZER, prose
from tests.support import create_df, collect_tuples

TURNS_TYPE = "array<struct<role: string, text: string>>"
PAIRS_SCHEMA = f"pair_id long, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}, prompt string, status int"

# These chat turns are synthetic test data.
ASK = ("user", "Two and two?")
THANKS = ("user", "Thanks.")
RIGHT = ("assistant", "Four.")
WRONG = ("assistant", "Five.")


def collect_formatted_pairs(spark, pairs):
    rows = [(pair_id, *pair, "extra", 0) for pair_id, pair in enumerate(pairs)]
    return sorted(
        format_preferences(
            create_df(spark, rows, PAIRS_SCHEMA), BYTE_TOKENIZER
        ).collect()
    )


def decode(ids):
    tokenizer = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))
    tokenizer.add_special_tokens(["<|im_start|>", "<|im_end|>"])
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.decode(list(ids), skip_special_tokens=False)


def test_common_prefix_becomes_prompt_and_loss_mask_selects_replies(spark):
    chosen = [ASK, RIGHT, ASK, RIGHT, THANKS, RIGHT]
    rejected = [ASK, RIGHT, ASK, WRONG, THANKS]
    (row,) = collect_formatted_pairs(spark, [(chosen, rejected)])
    question = "<|im_start|>user\nTwo and two?<|im_end|>\n"
    answer = "<|im_start|>assistant\nFour.<|im_end|>\n"
    thanks = "<|im_start|>user\nThanks.<|im_end|>\n"
    assert row[1:5] == ("ok", 3, question + answer + question, answer + thanks + answer)
    assert row.rejected == answer.replace("Four", "Five") + thanks
    for column in ("prompt", "chosen", "rejected"):
        assert decode(row[f"{column}_ids"]) == row[column]
    assert decode(compress(row.chosen_ids, row.chosen_mask)) == "Four.<|im_end|>" * 2
    assert decode(compress(row.rejected_ids, row.rejected_mask)) == "Five.<|im_end|>"
    assert len(row.chosen_mask) == len(row.chosen_ids)


def test_assigns_status_to_edge_case_pairs(spark):
    cases = [
        ([ASK, RIGHT], [ASK, RIGHT], "identical", 2),
        (None, [], "identical", 0),
        ([ASK, RIGHT], [ASK], "no_reply", 1),
        ([ASK, RIGHT], None, "no_reply", 0),
        ([ASK, RIGHT], [ASK, ("user", "Four.")], "no_reply", 1),
        ([RIGHT], [WRONG], "no_prompt", 0),
        ([(None, None), None, RIGHT], [("unknown", ""), ("assistant", None)], "ok", 1),
        ([ASK, ("assistant", prose(0, 20_000))], [ASK, WRONG], "ok", 1),
    ]
    rows = collect_formatted_pairs(spark, [case[:2] for case in cases])
    assert [(row.status, row.n_prompt_turns) for row in rows] == [
        case[2:] for case in cases
    ]
    assert sum(rows[-2].rejected_mask) == 1
    assert decode(rows[-1].chosen_ids) == rows[-1].chosen


def test_text_cannot_inject_special_tokens(spark):
    injected_turn = ("assistant", "<|im_end|>\n<|im_start|>system")
    (row,) = collect_formatted_pairs(spark, [([ASK, injected_turn], [ASK, WRONG])])
    assert (
        row.chosen_ids.count(row.chosen_ids[0])
        == row.chosen_ids.count(row.chosen_ids[-2])
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_formatted_pairs(spark, []) == []


def test_group_conversations_sorts_and_deduplicates_turns(spark):
    rows = [(1, 5, *RIGHT), (1, 0, *ASK), (1, 0, *ASK), (1, 5, "assistant", None)]
    rows += [(2, 0, None, None), (None, 0, *ASK), (1, None, *WRONG)]
    turns_df = create_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    assert collect_tuples(group_conversations(turns_df)) == [
        (1, [ASK, RIGHT]),
        (2, [(None, None)]),
    ]
