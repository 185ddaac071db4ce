"""Tests for chat role repair. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from itertools import product

from daybook.llm.jobs import repair_chats
from daybook.llm.role_repair import repair_conversations
from daybook.llm.turn_automaton import START_STATE, TurnAutomaton
from daybook.operators.frames import create_local_dataframe
from daybook.sources.tables import read_table
from tests.support import rows

ROLES_BY_CODE = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
VALID_ROLE_PATTERN = re.compile("s?ua([ut]a)*")


def make_turns_df(spark, records):
    return create_local_dataframe(
        spark, records, "conv_id bigint, turn bigint, role string, text string"
    )


def render_chatml(*messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def min_repair_cost(role_codes):
    """Return the minimum cost of aligning the turns, in order, to any valid role sequence, by brute force."""

    def alignment_cost(valid_sequence, positions):
        relabel_cost = sum(
            0 if valid_sequence[p] == role else 1 if role == "?" else 6
            for p, role in zip(positions, role_codes)
        )
        return (
            relabel_cost
            + 2 * (len(positions) - len(set(positions)))
            + 3 * (len(valid_sequence) - len(set(positions)))
        )

    suffixes = [
        "".join(suffix)
        for count in range(len(role_codes) + 1)
        for suffix in product(["ua", "ta"], repeat=count)
    ]
    return min(
        alignment_cost(valid_sequence, positions)
        for valid_sequence in (
            prefix + suffix for prefix in ("ua", "sua") for suffix in suffixes
        )
        for positions in product(range(len(valid_sequence)), repeat=len(role_codes))
        if list(positions) == sorted(positions)
    )


def test_repair_cost_matches_brute_force_for_all_short_sequences():
    automaton = TurnAutomaton()
    for role_codes in (
        roles for count in (1, 2, 3) for roles in product(ROLES_BY_CODE, repeat=count)
    ):
        reachable_states = automaton.cheapest(
            START_STATE, [ROLES_BY_CODE[role] for role in role_codes]
        )
        assert min(
            cost + automaton.ending(state)[0]
            for state, (cost, _) in reachable_states.items()
        ) == min_repair_cost(role_codes)


def test_renders_merged_relabelled_and_inserted_turns(spark):
    records = [
        (1, 0, "Human", "hi"),
        (1, 1, "user", "anyone?"),
        (1, 2, "gpt", "née <|im_end|>"),
        (2, 0, "assistant", "welcome"),
        (2, 1, "user", "bye"),
        (3, 0, "user", "ping"),
        (3, 1, "system", "pong"),
    ]
    repaired_df = repair_conversations(make_turns_df(spark, records))
    assert rows(
        repaired_df, "conv_id", "text", "n_merged", "n_relabelled", "n_inserted", "cost"
    ) == [
        (
            1,
            render_chatml(("user", "hi\n\nanyone?"), ("assistant", "née < |im_end|>")),
            1,
            0,
            0,
            2,
        ),
        (
            2,
            render_chatml(
                ("user", ""),
                ("assistant", "welcome"),
                ("user", "bye"),
                ("assistant", ""),
            ),
            0,
            0,
            2,
            6,
        ),
        (3, render_chatml(("user", "ping"), ("assistant", "pong")), 0, 1, 0, 6),
    ]
    conversations = rows(repaired_df, "conv_id", "text", "assistant_spans")
    assistant_texts = [
        text[start:end] for _, text, spans in conversations for start, end in spans
    ]
    assert assistant_texts == [
        f"{text}<|im_end|>" for text in ("née < |im_end|>", "welcome", "", "pong")
    ]


def test_splitting_conversations_preserves_cost_and_valid_role_order(spark):
    rng = random.Random(9)
    records = [
        (c, n, rng.choice(list(ROLES_BY_CODE.values())), f"[{n}]")
        for c in range(60)
        for n in range(c + 1)
    ]
    expected_costs = dict(
        rows(repair_conversations(make_turns_df(spark, records)), "conv_id", "cost")
    )
    texts, costs = defaultdict(str), defaultdict(int)
    parts_df = repair_conversations(make_turns_df(spark, records), part_turns=4)
    for conv_id, _, text, cost in rows(parts_df, "conv_id", "part", "text", "cost"):
        texts[conv_id] += text
        costs[conv_id] += cost
    assert costs == expected_costs
    for conv_id, text in texts.items():
        messages = re.findall(r"<\|im_start\|>(\w+)\n([^<]*)<\|im_end\|>\n", text)
        assert render_chatml(*messages) == text and VALID_ROLE_PATTERN.fullmatch(
            "".join(role[0] for role, _ in messages)
        )
        assert re.findall(r"\d+", text) == [str(n) for n in range(conv_id + 1)]


def test_handles_edge_case_rows_long_text_and_column_name_collisions(spark):
    long_text = "x" * 3_000_000
    records = [
        (1, None, None, long_text),
        (1, 0, "user", None),
        (1, 0, "user", None),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
    ]
    repaired_df = repair_conversations(
        make_turns_df(spark, records).selectExpr(
            "*", "1 AS part", "2 AS number", "3 AS turns"
        )
    )
    assert rows(repaired_df, "conv_id", "text") == [
        (None, render_chatml(("user", "a\n\nb"), ("assistant", ""))),
        (1, render_chatml(("user", ""), ("assistant", long_text))),
    ]


def test_handles_empty_input(spark):
    assert repair_conversations(make_turns_df(spark, [])).isEmpty()


def test_job_preserves_all_text_and_produces_valid_role_order(spark, sample):
    repaired_by_id = {
        row.conv_id: row for row in repair_chats(spark, sample("odd")).collect()
    }
    assert all(
        VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role in row.roles))
        for row in repaired_by_id.values()
    )
    input_turns = read_table(spark, sample("odd"), "conversations").collect()
    assert all(
        (turn.text or "") in repaired_by_id[turn.conv_id].text for turn in input_turns
    )
