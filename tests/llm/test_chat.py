"""Test chat windowing against a reference implementation, and the formatting round trip. All turns are synthetic."""

import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length

from platterwatch.llm.chat import (
    CONTROL_STRINGS,
    END,
    ESCAPE,
    TEXT,
    TOKENS_PER_TURN,
    TURN,
    ChatSettings,
    audit_chats,
    escape,
    format_chats,
    unescape,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import LONG_TEXT, make_documents_df, table

ADVERSARIAL_FRAGMENTS = [
    *CONTROL_STRINGS,
    TURN,
    TEXT,
    END,
    ESCAPE,
    "<",
    "|",
    "[",
    "s>",
    "\n",
    "\U0001f4be",
    "$1",
    "\\",
    "a",
]


def create_conversations_df(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def random_adversarial_text(rng: random.Random) -> str:
    return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(9)))


def reference_windows(
    turns: list[tuple[str, str]], settings: ChatSettings
) -> list[tuple]:
    """Return each window's text, token count, repeated turn count and loss targets, at one token per character."""

    def count_tokens(indices: list[int]) -> int:
        return sum(len(turns[i][1]) + TOKENS_PER_TURN for i in indices)

    def get_context_indices(start: int, end: int) -> list[int]:
        return [i for i in range(start) if turns[i][0] == "system"][:1] + list(
            range(start, end)
        )

    windows = []
    for index in range(len(turns)):
        if (
            index % 2**settings.section_bits
            and count_tokens([*windows[-1][0], *windows[-1][1], index])
            <= settings.budget
        ):
            windows[-1][1].append(index)
            continue
        candidate_starts = range(max(index - settings.history_turns, 0), index)
        valid_starts = (
            start
            for start in candidate_starts
            if count_tokens(list(range(start, index))) <= settings.history_tokens
        )
        start = next(
            (
                start
                for start in valid_starts
                if count_tokens([*get_context_indices(start, index), index])
                <= settings.budget
            ),
            index,
        )
        windows.append((get_context_indices(start, index), [index]))
    return [
        (
            "".join(
                f"{TURN}{turns[i][0]}{TEXT}{turns[i][1]}{END}"
                for i in context_indices + new_indices
            ),
            count_tokens(context_indices + new_indices),
            len(context_indices),
            [turns[i][1] for i in new_indices if turns[i][0] == "assistant"],
        )
        for context_indices, new_indices in windows
    ]


def expected_digests(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


@pytest.mark.parametrize(("section_bits", "history_turns"), [(8, 2), (3, 3), (8, 0)])
def test_windows_match_reference_implementation(spark, section_bits, history_turns):
    rng, chats = random.Random(1), []
    for conv_id in range(25):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * rng.randint(1, 20)
        chats.append(
            [
                (role, rng.choice("aé\U0001f4be") * rng.choice([0, 5, 12, 20, 30, 150]))
                for role in roles
            ]
        )
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(chats)
        for turn, message in enumerate(turns)
    ]
    settings = ChatSettings(100, history_turns, 40, section_bits, length)
    windows_df = format_chats(
        create_conversations_df(spark, rng.sample(rows, len(rows))), settings
    )
    actual = [
        (
            row.text,
            row.n_tokens,
            row.repeated,
            [row.text[start : start + size] for start, size in row.loss_spans],
        )
        for row in windows_df.orderBy("conv_id", "section", "window").collect()
    ]
    assert actual == [
        window for turns in chats for window in reference_windows(turns, settings)
    ]


def test_escape_removes_control_strings_and_round_trips(spark):
    rng = random.Random(2)
    escaped_col = escape(col("text"))
    docs_df = make_documents_df(
        spark, [(n, random_adversarial_text(rng)) for n in range(500)]
    )
    for text, escaped, restored in docs_df.select(
        "text", escaped_col, unescape(escaped_col)
    ).collect():
        assert restored == text and not any(
            control in escaped for control in CONTROL_STRINGS
        )


def test_audit_recovers_each_turn_and_loss_target_exactly_once(spark):
    rng = random.Random(3)
    long_chat = [
        (
            rng.choice(["system", "user", "assistant", random_adversarial_text(rng)]),
            random_adversarial_text(rng),
        )
        for _ in range(900)
    ]
    rows = [(1, turn - 300, *message) for turn, message in enumerate(long_chat)]
    rows += [
        (2, None, "assistant", "last"),
        (2, 5, None, None),
        (2, 1, "user", "b"),
        (2, 1, "user", "a"),
    ]
    rows += [(2, 3, "assistant", "twice")] * 2 + [(3, -(2**63), "assistant", LONG_TEXT)]
    rows += [(None, 0, "system", "rules"), (None, 10**9, "user", "")]
    chat_with_ties = [
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "twice")] * 2,
        ("", ""),
        ("assistant", "last"),
    ]
    expected = {
        1: long_chat,
        2: chat_with_ties,
        3: [("assistant", LONG_TEXT)],
        None: [("system", "rules"), ("user", "")],
    }

    audit_df = audit_chats(
        format_chats(create_conversations_df(spark, rows), ChatSettings(budget=120))
    )
    assert collect_sorted_rows(audit_df.drop("formatted_chars")) == [
        expected_digests(*conversation) for conversation in expected.items()
    ]


def test_empty_input_returns_no_windows(spark):
    assert audit_chats(format_chats(create_conversations_df(spark, []))).isEmpty()
