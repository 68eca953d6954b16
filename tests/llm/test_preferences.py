import random
from itertools import takewhile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm import plain
from touchline.llm.byte_bpe import ByteBpeTokenizer
from touchline.llm.preferences import (
    SIDES,
    ChatTemplate,
    format_preferences,
    build_token_mask,
)
from touchline.llm.word_encoder import get_tokenizer_path

# All conversations in this file are synthetic test data.
PROMPT_TURNS = [("system", "Be brief."), ("user", "Hi 😀")]


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return table(spark, rows[::-1])


def table(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def render_turns(turns):
    return "".join(
        f"<|im_start|>{role}\n{text or ''}<|im_end|>\n" for role, text in turns
    )


def get_masked_texts(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


@pytest.mark.parametrize("turns_per_segment", [3, 1024])
def test_random_pairs_match_reference_formatting(spark, turns_per_segment):
    rng = random.Random(0)

    def generate_turns():
        texts = rng.choices(plain.EDGE_CASE_TEXTS[1:9], k=rng.randrange(7))
        return [(rng.choice(["user", "assistant"]), text) for text in texts]

    shared_turns = {
        conv_id: (generate_turns(), generate_turns()) for conv_id in range(120)
    }
    shared_turns[0] = [("assistant", plain.EDGE_CASE_TEXTS[-2])], []
    sides = [
        {
            conv_id: [*prefix, *generate_turns()[:2], *suffix]
            for conv_id, (prefix, suffix) in shared_turns.items()
        }
        for _ in SIDES
    ]
    rows = sorted(
        format_preferences(
            *(create_turns_df(spark, side) for side in sides),
            ChatTemplate(),
            turns_per_segment,
        ).collect()
    )
    for conv_id in shared_turns:
        segments, pair = [row for row in rows if row.conv_id == conv_id], [
            side[conv_id] for side in sides
        ]
        prefix_length = len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)))
        )
        responses = [
            [
                f"{text}<|im_end|>"
                for role, text in turns[prefix_length:]
                if role == "assistant"
            ]
            for turns in pair
        ]
        assert len(segments) == -(-max(map(len, pair)) // turns_per_segment)
        assert "".join(row.prompt for row in segments) == render_turns(
            pair[0][:prefix_length]
        )
        assert sum(row.n_prompt_turns for row in segments) == prefix_length
        assert all(row.is_trainable == all(responses) for row in segments)
        for side, turns, expected in zip(SIDES, pair, responses):
            assert "".join(row[side] for row in segments) == render_turns(
                turns[prefix_length:]
            )
            assert [
                text for row in segments for text in get_masked_texts(row, side)
            ] == expected


def test_formatting_handles_nulls_duplicates_ties_and_column_conflicts(spark):
    shared_rows = [
        (None, None, None, None),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
    ]
    chosen = table(
        spark,
        [*shared_rows, (None, 1, "assistant", "yes"), (2, 0, "assistant", "alone")],
    )
    rejected = table(spark, [*shared_rows, (None, 1, "assistant", None)])
    conflicting_df = chosen.withColumns(
        {"chosen": lit(1), "segment": lit(1), "pair": lit(1)}
    )
    rows = {
        row.conv_id: row
        for row in format_preferences(conflicting_df, rejected).collect()
    }
    assert rows[None].prompt == render_turns(
        [("unknown", ""), ("user", "a"), ("user", "b")]
    )
    assert [get_masked_texts(rows[None], side) for side in SIDES] == [
        ["yes<|im_end|>"],
        ["<|im_end|>"],
    ]
    assert (rows[2].prompt, rows[2].rejected, rows[2].is_trainable) == ("", "", False)
    assert format_preferences(chosen.limit(0), rejected.limit(0)).isEmpty()


def test_token_mask_selects_response_tokens_with_custom_template(spark):
    chosen = create_turns_df(
        spark,
        {
            1: [
                *PROMPT_TURNS,
                ("assistant", "Héllo"),
                ("user", "More"),
                ("assistant", "Bye"),
            ]
        },
    )
    rejected = create_turns_df(spark, {1: [*PROMPT_TURNS, ("assistant", "No")]})
    pairs = format_preferences(chosen, rejected, ChatTemplate("## ", ":\n", "</s>"))
    assert pairs.first().prompt == "## system:\nBe brief.</s>\n## user:\nHi 😀</s>\n"
    bpe = ByteBpeTokenizer.from_json(get_tokenizer_path("byte_bpe_50k.json"))
    loss_mask = build_token_mask(col("starts"), col("ends"), col("chosen_mask"))
    target_tokens = bpe.encode(pairs, "chosen").select(
        F.filter("ids", lambda _, i: loss_mask[i]).alias("ids")
    )
    assert bpe.decode(target_tokens).first().text == "Héllo</s>Bye</s>"
