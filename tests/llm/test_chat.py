"""Tests for chat rendering and loss masks under perspective rotation. All turns are synthetic."""

from tokenizers import Tokenizer

from corkboard.llm.chat import rotate_perspectives, tokenize_examples
from corkboard.llm.tokenizing import read_tokenizer_definition
from tests.llm.samples import records, text
from tests.support import make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
END_OF_TURN_TOKEN = "<|im_end|>"


def trained(example: dict) -> list[str]:
    return [
        example["text"][span["start"] : span["end"]] for span in example["loss_spans"]
    ]


def test_each_participant_is_the_assistant_once(spark):
    messages = [
        ("system", "Be brief"),
        ("ann", "Hi 😀"),
        ("bo", "Yo"),
        ("cy", "\nHm"),
        ("ann", "Bye"),
    ]
    turns_df = make_df(
        spark, [(7, i, *turn) for i, turn in enumerate(messages)][::-1], TURNS_SCHEMA
    )
    results = records(tokenize_examples(rotate_perspectives(turns_df)), "assistant")
    turn_counts = [(row["assistant"], row["n_turns"]) for row in results]
    assert turn_counts == [("ann", 5), ("bo", 5), ("cy", 5)]
    assert results[1]["text"] == (
        f"<|im_start|>system\nBe brief{END_OF_TURN_TOKEN}\n"
        f"<|im_start|>user name=ann\nHi 😀{END_OF_TURN_TOKEN}\n"
        f"<|im_start|>assistant\nYo{END_OF_TURN_TOKEN}\n"
        f"<|im_start|>user name=cy\n\nHm{END_OF_TURN_TOKEN}\n"
        f"<|im_start|>user name=ann\nBye{END_OF_TURN_TOKEN}\n"
    )
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for row in results:
        assistant_turns = [
            content + END_OF_TURN_TOKEN
            for speaker, content in messages
            if speaker == row["assistant"]
        ]
        loss_tokens = [
            token
            for token, has_loss in zip(row["input_ids"], row["loss_mask"], strict=True)
            if has_loss
        ]
        assert trained(row) == assistant_turns and tokenizer.decode(
            loss_tokens
        ) == "".join(assistant_turns)
        assert tokenizer.decode(row["input_ids"]) == row["text"]


def test_splits_long_conversation_into_parts(spark, salting):
    rows = [(1, i // 2 * 1000, "user", str(i), "ab"[i % 2]) for i in range(50)]
    turns_df = make_df(
        spark, [*rows, (2, 0, "user", "x", "a")], f"{TURNS_SCHEMA}, nick string"
    )
    results = records(
        rotate_perspectives(turns_df, speaker="nick", max_turns=8), "part"
    )
    speaker_b_parts = [
        row for row in results if (row["conv_id"], row["assistant"]) == (1, "b")
    ]
    assert [row["n_turns"] for row in speaker_b_parts] == [8] * 6 + [2] and len(
        results
    ) == 15
    assert [span for row in speaker_b_parts for span in trained(row)] == [
        f"{i}{END_OF_TURN_TOKEN}" for i in range(1, 50, 2)
    ]


def test_later_parts_start_with_context_excluded_from_loss(spark, salting):
    # Each synthetic turn is the speaker's initial followed by a number.
    messages = "s0 a1 b1 s1 a2 b2 a3 b3 s2 s3 s4 a4 s5 s6 s7".split()
    rows = [
        (1, i, {"s": "system"}.get(message[0], message[0]), message)
        for i, message in enumerate(messages)
    ]
    examples_df = rotate_perspectives(
        make_df(spark, rows * 2, TURNS_SCHEMA), max_turns=3, context_turns=1
    )
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    actual = {}
    for row in records(tokenize_examples(examples_df), "part"):
        rendered_turns = " ".join(
            line.removesuffix(END_OF_TURN_TOKEN)
            for line in row["text"].splitlines()[1::2]
        )
        loss_tokens = [
            token
            for token, has_loss in zip(row["input_ids"], row["loss_mask"], strict=True)
            if has_loss
        ]
        assert tokenizer.decode(loss_tokens) == "".join(trained(row))
        loss_turns = " ".join(trained(row)).replace(END_OF_TURN_TOKEN, "")
        actual[row["part"], row["assistant"]] = (
            rendered_turns,
            loss_turns,
            row["n_turns"],
        )
    assert actual == {
        (0, "a"): ("s0 a1 b1 s1 a2", "a1 a2", 5),
        (0, "b"): ("s0 a1 b1 s1 a2", "b1", 5),
        (1, "a"): ("s0 s1 a2 b2 a3 b3 s2 s3 s4", "a3", 6),
        (1, "b"): ("s0 s1 a2 b2 a3 b3 s2 s3 s4", "b2 b3", 6),
        (2, "a"): ("s0 s1 b3 s2 s3 s4 a4 s5 s6 s7", "a4", 4),
    }


def test_reply_past_default_turn_limit_keeps_system_prompt_and_previous_turn(spark):
    rows = [(None, i, "ab"[i % 2] if i else "system", f"turn {i}") for i in range(514)]
    last_part = records(
        rotate_perspectives(make_df(spark, rows, TURNS_SCHEMA)), "part"
    )[-1]
    assert last_part["part"] == 1 and last_part["text"].startswith(
        f"<|im_start|>system\nturn 0{END_OF_TURN_TOKEN}"
    )
    assert f"turn 512{END_OF_TURN_TOKEN}" in last_part["text"] and trained(
        last_part
    ) == [f"turn 513{END_OF_TURN_TOKEN}"]


def test_handles_edge_case_rows(spark):
    long_text = text(0, 50_000)
    rows = [
        *[(1, 0, "a", "twice")] * 2,
        (1, None, "a", long_text),
        (1, 1, "a", None),
        (None, 0, None, f"x{END_OF_TURN_TOKEN}"),
        (None, 1, " ", "y"),
        (2, 0, "system", "alone"),
        (3, 0, f"b\n{END_OF_TURN_TOKEN}", ""),
    ]
    schema = f"{TURNS_SCHEMA}, speaker int, assistant int, row_position int"
    turns_df = make_df(spark, [(*row, 0, 0, 0) for row in rows], schema)
    results = records(rotate_perspectives(turns_df), "conv_id")
    assert [(row["conv_id"], row["assistant"], trained(row)) for row in results] == [
        (
            1,
            "a",
            [
                f"twice{END_OF_TURN_TOKEN}",
                END_OF_TURN_TOKEN,
                long_text + END_OF_TURN_TOKEN,
            ],
        ),
        (3, "b < |im_end| >", [END_OF_TURN_TOKEN]),
        (
            None,
            "unknown",
            [f"x< |im_end| >{END_OF_TURN_TOKEN}", f"y{END_OF_TURN_TOKEN}"],
        ),
    ]
    assert (
        tokenize_examples(rotate_perspectives(make_df(spark, [], TURNS_SCHEMA))).count()
        == 0
    )
