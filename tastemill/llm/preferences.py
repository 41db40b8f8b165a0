"""Format preference pairs for training as a shared prompt and two completions with loss masks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tastemill.llm.tokenization import load_tokenizer, read_tokenizer

PAIRS_PER_BATCH = 128

_TOKENS_TYPE = pa.struct(
    {
        "prompt_ids": pa.list_(pa.int32()),
        "chosen_ids": pa.list_(pa.int32()),
        "chosen_mask": pa.list_(pa.bool_()),
        "rejected_ids": pa.list_(pa.int32()),
        "rejected_mask": pa.list_(pa.bool_()),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """A ChatML template: each turn is ``start``, role, newline, text, ``end`` and newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: Sequence[str] = ("assistant",)
    unknown_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""

        def render_turn(turn: Column) -> Column:
            header = F.concat(F.lit(self.start), turn["role"], F.lit("\n"))
            return F.concat(header, turn["text"], F.lit(f"{self.end}\n"))

        return F.concat_ws("", F.transform(turns, render_turn))


def group_conversations(turns_df: DataFrame) -> DataFrame:
    """Group rows of ``turn``, ``role`` and ``text`` by ``conv_id`` into an ordered ``turns`` array.

    Rows with a null ``conv_id`` or ``turn`` are dropped. Rows that share both are deduplicated to
    the maximum by text and role, with partial aggregation before the shuffle.
    """
    grouped = turns_df.where("conv_id IS NOT NULL AND turn IS NOT NULL").groupBy(
        "conv_id", "turn"
    )
    deduplicated_df = grouped.agg(F.max(F.struct("text", "role")).alias("said"))
    turn_struct = F.struct("turn", F.struct("said.role", "said.text").alias("said"))
    sorted_turns = F.array_sort(F.collect_list(turn_struct))["said"]
    return deduplicated_df.groupBy("conv_id").agg(sorted_turns.alias("turns"))


def format_preferences(
    pairs_df: DataFrame, tokenizer: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Split each conversation pair into a shared prompt and two completions, and tokenize them.

    ``pairs_df`` has ``pair_id``, and ``chosen`` and ``rejected`` as arrays of ``role`` and ``text``.
    The prompt is their longest common prefix of turns. Each output row has ``pair_id``, ``status``,
    ``n_prompt_turns``, the rendered ``prompt``, ``chosen`` and ``rejected``, their token ids
    (``prompt_ids`` and so on), and ``chosen_mask`` and ``rejected_mask``. A mask is true for the
    text and end marker of each turn by a trained role. The markers are special tokens, added to the
    vocabulary if missing; a literal marker within a turn's text is tokenized as ordinary text.

    ``status`` is ``identical`` if the conversations are equal, ``no_reply`` if either completion
    has no turn by a trained role, ``no_prompt`` if they differ at the first turn, and otherwise
    ``ok``. No row is dropped or deduplicated. Null conversations and texts are treated as empty,
    null turns are skipped, null roles become ``template.unknown_role``, and other columns are
    ignored.
    """
    normalized_df = pairs_df.select(
        "pair_id",
        *(_normalize_turns(side, template) for side in ("chosen", "rejected")),
    )
    turn_matches = F.zip_with(
        "chosen", "rejected", lambda left, right: left.eqNullSafe(right)
    )
    prefix_length = (
        F.array_position(F.array_append(turn_matches, False), False).cast("int") - 1
    )
    completion_start = F.col("n_prompt_turns") + 1
    split_df = normalized_df.withColumn("n_prompt_turns", prefix_length).select(
        "pair_id",
        "n_prompt_turns",
        F.slice("chosen", 1, "n_prompt_turns").alias("prompt"),
        *(
            F.slice(side, completion_start, F.size(side)).alias(side)
            for side in ("chosen", "rejected")
        ),
    )

    def has_reply(side: str) -> Column:
        return F.exists(side, lambda turn: turn["role"].isin(*template.trained_roles))

    status = (
        F.when(F.size("chosen") + F.size("rejected") == 0, "identical")
        .when(~(has_reply("chosen") & has_reply("rejected")), "no_reply")
        .when(F.col("n_prompt_turns") == 0, "no_prompt")
        .otherwise("ok")
    )
    part_cols = ["prompt", "chosen", "rejected"]
    formatted_df = split_df.select(
        "pair_id",
        status.alias("status"),
        "n_prompt_turns",
        *(template.render(F.col(name)).alias(name) for name in part_cols),
        _tokenize_parts(
            F.struct(*part_cols), read_tokenizer(tokenizer), template
        ).alias("tokens"),
    )
    return formatted_df.select(*formatted_df.columns[:-1], "tokens.*")


def _normalize_turns(col_name: str, template: ChatTemplate) -> Column:
    def normalize_turn(turn: Column) -> Column:
        role = F.coalesce(F.make_valid_utf8(turn["role"]), F.lit(template.unknown_role))
        text = F.coalesce(F.make_valid_utf8(turn["text"]), F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.coalesce(
        F.transform(F.array_compact(col_name), normalize_turn), F.array()
    ).alias(col_name)


def _tokenize_parts(
    parts: Column, tokenizer_json: str, template: ChatTemplate
) -> Column:
    @F.arrow_udf(from_arrow_type(_TOKENS_TYPE))
    def tokenize_pairs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _TurnEncoder(tokenizer_json, template)
        for batch in batches:
            chunks = (
                batch[i : i + PAIRS_PER_BATCH]
                for i in range(0, len(batch), PAIRS_PER_BATCH)
            )
            yield pa.concat_arrays(
                [
                    pa.array(map(encoder.encode_pair, chunk.to_pylist()), _TOKENS_TYPE)
                    for chunk in chunks
                ]
            )

    return tokenize_pairs(parts)


class _TurnEncoder:
    """Encodes header, text and markers separately, so that no token spans a loss mask boundary."""

    def __init__(self, tokenizer_json: str, template: ChatTemplate):
        self._trained_roles = template.trained_roles
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._tokenizer.add_special_tokens([template.start, template.end])
        self._tokenizer.encode_special_tokens = True
        self._start, self._end = map(
            self._tokenizer.token_to_id, (template.start, template.end)
        )
        self._line_feed = self._encode("\n")

    def encode_pair(self, pair: dict) -> tuple[list, ...]:
        """Return the prompt's token ids, then the token ids and loss mask of each completion."""
        prompt, chosen, rejected = map(self._encode_turns, pair.values())
        return prompt[0], *chosen, *rejected

    def _encode_turns(self, turns: list[dict]) -> tuple[list[int], list[bool]]:
        ids, mask = [], []
        for turn in turns:
            header = [self._start, *self._encode(turn["role"]), *self._line_feed]
            body = [*self._encode(turn["text"]), self._end]
            is_trained = turn["role"] in self._trained_roles
            for part, in_loss in (
                (header, False),
                (body, is_trained),
                (self._line_feed, False),
            ):
                ids += part
                mask += [in_loss] * len(part)
        return ids, mask

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
