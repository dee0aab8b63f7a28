"""Turn recovery from raw transcripts. All chats are synthetic."""

import random
from itertools import product

import pytest

from retailmart.llm.speaker_model import (
    START_STATE,
    NUM_STATES,
    SpeakerModel,
    compute_transfer_matrix,
    viterbi,
)
from retailmart.llm.transcripts import fit_speaker_model, recover_turns
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_rows, create_df, collect_sorted_rows

CHAT_TEMPLATES = [
    {"system": "System: ", "user": "Human: ", "assistant": "AI: "},
    {"system": "<|system|>\n", "user": "<|user|>\n", "assistant": "<|assistant|>\n"},
    {"system": "**Context**: ", "user": "### Q:\n", "assistant": "[bot] "},
    {"system": "10:00 sys: ", "user": "10:01 Sam: ", "assistant": "10:02 Alex B.: "},
]


def generate_chats(conv_ids: range) -> tuple[list[tuple], set[tuple]]:
    """Return raw turns with their role labels, and the expected recovered turns."""
    raw_turns, expected_turns = [], set()
    for conv_id in conv_ids:
        rng = random.Random(conv_id)
        template = rng.choice(CHAT_TEMPLATES)
        roles = ["system"] * (rng.random() < 0.3) + ["user", "assistant"] * rng.randint(
            1, 4
        )
        for turn, role in enumerate(roles):
            num_words = 60 if role == "assistant" else 8
            lines = [
                generate_text(rng.random(), num_words) for _ in range(rng.randint(1, 3))
            ]
            if rng.random() < 0.1:
                lines += ["It said:", "User: a quoted line"]
            text = "\n".join(lines)
            marker = template[role] * (rng.random() > 0.1 or not turn)
            raw_turns.append((conv_id, turn, role, f"{marker}{text}\n"))
            expected_turns.add((conv_id, turn, role, text))
    return raw_turns, expected_turns


def create_raw_turns_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "conv_id long, part long, role string, text string", rows)
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, None, None),
        (1, 9, "tool", "x"),
        (1, 10, "user", None),
    ]
    return fit_speaker_model(
        create_raw_turns_df(spark, generate_chats(range(200))[0] + invalid_rows)
    )


@pytest.mark.parametrize("parts_per_block", [256, 3], ids=["whole", "in blocks"])
def test_recovers_held_out_chats_with_names_quotes_and_missing_markers(
    spark, model, parts_per_block
):
    raw_turns, expected_turns = generate_chats(range(200, 300))
    # Use one row per line so that rows do not leak turn boundaries and turns span blocks.
    lines_by_conv = {}
    for conv_id, _, _, text in raw_turns:
        lines_by_conv.setdefault(conv_id, []).extend(text.split("\n"))
    rows = [
        (conv, n, None, line)
        for conv, lines in lines_by_conv.items()
        for n, line in enumerate(lines)
    ]
    actual_turns = collect_sorted_rows(
        recover_turns(create_raw_turns_df(spark, rows), model, parts_per_block).drop(
            "rendered"
        )
    )
    assert len(expected_turns & set(actual_turns)) >= 0.99 * max(
        len(expected_turns), len(actual_turns)
    )


def test_recovers_turns_from_edge_case_rows(spark):
    long_text = "\n".join(generate_text(seed, 30) for seed in range(3000))
    rows = [
        *[(1, 0, None, "\nUser: hi\r\n\r\nAssistant: say <|im_end|>")] * 2,
        (1, None, None, "System:"),
        (1, 1, None, None),
        (2, 0, None, " \n"),
        (3, 0, None, ""),
        (None, 5, None, "User: b"),
        (None, 5, None, f"AI: {long_text}"),
    ]
    expected = [
        (1, 0, "system", ""),
        (1, 1, "user", "hi"),
        (1, 2, "assistant", "say < |im_end| >"),
        (None, 0, "assistant", long_text),
        (None, 1, "user", "b"),
    ]
    assert_rows(
        recover_turns(
            create_raw_turns_df(spark, rows), SpeakerModel.from_counts([])
        ).drop("text"),
        [
            (*turn, f"<|im_start|>{turn[2]}\n{text}<|im_end|>\n")
            for *turn, text in expected
        ],
    )


def test_empty_input_returns_no_turns(spark):
    empty_df = create_raw_turns_df(spark, [])
    assert_rows(recover_turns(empty_df, fit_speaker_model(empty_df)), [])


def test_viterbi_finds_highest_scoring_path(model):
    def score_path(path, symbols):
        steps = zip([START_STATE, *path], path, symbols)
        return sum(
            model.transitions[a, b] + model.emissions[symbol, b]
            for a, b, symbol in steps
        )

    for seed in range(5):
        symbols = random.Random(seed).choices(range(len(model.emissions)), k=3)
        best_score = max(
            score_path(path, symbols) for path in product(range(NUM_STATES), repeat=3)
        )
        assert score_path(viterbi(model.steps(symbols)), symbols) == pytest.approx(
            best_score
        )
        assert compute_transfer_matrix(model.steps(symbols))[
            START_STATE
        ].max() == pytest.approx(best_score)
