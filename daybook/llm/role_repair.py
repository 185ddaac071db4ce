"""Repair the role order in chat logs at minimum cost, and render them as ChatML.

A conversation may be too long for one task, so it is split into parts. Each part is summarised by a matrix of
minimum costs between every pair of automaton states. Dynamic programming over those small matrices selects
the states at the part boundaries, and the parts are then repaired and rendered independently. The total cost
equals that of repairing the conversation without splitting it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from daybook.functions.sql import map_codes
from daybook.llm.corpus import drop_stored_tables, store
from daybook.llm.turn_automaton import START_STATE, TurnAutomaton
from daybook.operators.frames import project, summarize
from daybook.operators.ordered import add_row_numbers

TURNS_PER_PART = 1_000

# Alternative role names used by chat datasets, mapped to the canonical names.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "function": "tool",
}

# ChatML turn delimiters.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"

_RENDERED_SCHEMA = """
    part bigint, text string, roles array<string>, assistant_spans array<struct<start: bigint, end: bigint>>,
    n_turns bigint, n_merged bigint, n_relabelled bigint, n_inserted bigint, cost bigint
"""


def repair_conversations(
    turns: DataFrame,
    automaton: TurnAutomaton = TurnAutomaton(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render conversations, returning one row per ``conv_id`` and ``part`` of up to ``part_turns`` turns.

    Most conversations have only part 0. Concatenating the parts' ``text`` in order gives the rendered
    conversation. ``roles`` lists the roles of the turns that start in a part, and ``assistant_spans`` gives
    the code point ranges in it to compute the loss on. The remaining columns hold the edit counts and ``cost``.

    Turns are ordered by ``turn`` with nulls last, and ties are broken by role and text. Exact duplicate rows
    are removed. A null text is treated as empty, a null role is inferred, and rows with a null ``conv_id`` form
    one conversation. ChatML delimiters inside a text are escaped with a space, and texts are never truncated.
    Other columns are ignored, and empty input produces empty output.
    """
    normalised_role_sql = "lower(trim(role))"
    canonical_role_sql = f"coalesce({map_codes(normalised_role_sql, ROLE_ALIASES)}, {normalised_role_sql})"
    deduplicated_df = store(
        project(
            turns, "conv_id", "turn", role=canonical_role_sql, text="coalesce(text, '')"
        ).distinct()
    )
    numbered_df = add_row_numbers(
        deduplicated_df, ["conv_id"], ["turn IS NULL", "turn", "role", "text"], "number"
    )
    parts = store(
        summarize(
            project(numbered_df, "*", part=f"(number - 1) DIV {part_turns}"),
            ["conv_id", "part"],
            turns="sort_array(collect_list(struct(number, role, text)))",
        )
    )
    drop_stored_tables(deduplicated_df)

    boundary_states_df = _plan_boundary_states(
        parts.where(f"part > 0 OR size(turns) = {part_turns}"), automaton
    )
    planned_df = parts.join(
        boundary_states_df,
        expr("conv_id <=> long_conv_id AND part = long_part"),
        "left",
    )
    schema = StructType(
        [parts.schema["conv_id"], *StructType.fromDDL(_RENDERED_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                rows = [
                    _repair_part(automaton, part)
                    for part in batch.slice(start, 512).to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return planned_df.mapInArrow(render_batches, schema)


def _plan_boundary_states(parts: DataFrame, automaton: TurnAutomaton) -> DataFrame:
    """Return each part's ``entry`` and ``exit`` states in its conversation's minimum-cost repair, and a ``last`` flag."""
    states = automaton.states

    @arrow_udf("array<double>")
    def compute_cost_matrices(role_lists: pa.Array) -> pa.Array:
        cost_matrices = []
        for roles in role_lists.to_pylist():
            repairs_per_entry = (
                automaton.cheapest(entry_state, roles) for entry_state in states
            )
            cost_matrices.append(
                [
                    repairs[state][0] if state in repairs else math.inf
                    for repairs in repairs_per_entry
                    for state in states
                ]
            )
        return pa.array(cost_matrices, pa.list_(pa.float64()))

    def find_min_cost_path(part_costs: pa.Table) -> pa.Table:
        part_costs = part_costs.sort_by("part")
        cost_matrices = (
            part_costs["costs"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(states), len(states))
        )
        costs = np.where(np.array(states) == START_STATE, 0.0, math.inf)
        backpointers = []
        for cost_matrix in cost_matrices:
            candidate_costs = costs[:, None] + cost_matrix
            backpointers.append(candidate_costs.argmin(axis=0))
            costs = candidate_costs.min(axis=0)
        path = [np.argmin(costs + [automaton.ending(state)[0] for state in states])]
        for predecessors in reversed(backpointers):
            path.append(predecessors[path[-1]])
        state_names = [states[state_index] for state_index in reversed(path)]
        is_last = np.arange(len(cost_matrices)) == len(cost_matrices) - 1
        join_keys = {
            "long_conv_id": part_costs["conv_id"],
            "long_part": part_costs["part"],
        }
        return pa.table(
            join_keys
            | {"entry": state_names[:-1], "exit": state_names[1:], "last": is_last}
        )

    key_field = StructField("long_conv_id", parts.schema["conv_id"].dataType)
    schema = StructType(
        [
            key_field,
            *StructType.fromDDL(
                "long_part bigint, entry string, exit string, last boolean"
            ),
        ]
    )
    part_costs_df = parts.select(
        "conv_id", "part", compute_cost_matrices("turns.role").alias("costs")
    )
    return part_costs_df.groupBy("conv_id").applyInArrow(find_min_cost_path, schema)


def _repair_part(automaton: TurnAutomaton, part: dict) -> dict:
    """Repair and render one part. A part without boundary states is a complete conversation."""
    entry_state = part["entry"] or START_STATE
    is_last = part["last"] is not False
    repairs = automaton.cheapest(entry_state, [turn["role"] for turn in part["turns"]])
    exit_state = part["exit"] or min(
        repairs, key=lambda state: repairs[state][0] + automaton.ending(state)[0]
    )
    cost, edits = repairs[exit_state]
    closing_cost, closing_roles = automaton.ending(exit_state) if is_last else (0, ())

    builder = _ChatMLBuilder(entry_state)
    for turn, edit in zip(part["turns"], edits):
        if edit.action == "merge":
            builder.say("\n\n" if turn["text"] else "")
        else:
            builder.open(*edit.inserted, edit.role)
        builder.say(
            turn["text"]
            .replace(OPEN, OPEN.replace("<", "< "))
            .replace(CLOSE, CLOSE.replace("<", "< "))
        )
    if is_last:
        builder.open(*closing_roles)
        builder.close()

    action_counts = Counter(edit.action for edit in edits)
    return {
        "conv_id": part["conv_id"],
        "part": part["part"],
        "text": "".join(builder.pieces),
        "roles": builder.roles,
        "assistant_spans": builder.assistant_spans,
        "n_turns": len(edits),
        "n_merged": action_counts["merge"],
        "n_relabelled": action_counts["relabel"],
        "n_inserted": len(closing_roles) + sum(len(edit.inserted) for edit in edits),
        "cost": cost + closing_cost,
    }


class _ChatMLBuilder:
    """Build ChatML incrementally. A turn stays open until the next one starts, since the next part may continue it."""

    def __init__(self, speaker: str) -> None:
        self.pieces: list[str] = []
        self.roles: list[str] = []
        self.assistant_spans: list[tuple[int, int]] = []
        self._speaker, self._length = speaker, 0

    def open(self, *roles: str) -> None:
        for role in roles:
            self.close()
            self._write(f"{OPEN}{role}\n")
            self.roles.append(role)
            self._speaker = role

    def say(self, text: str) -> None:
        start = self._length
        self._write(text)
        if self._speaker == "assistant" and text:
            if self.assistant_spans and self.assistant_spans[-1][1] == start:
                start = self.assistant_spans.pop()[0]
            self.assistant_spans.append((start, self._length))

    def close(self) -> None:
        if self._speaker != START_STATE:
            self.say(CLOSE)
            self._write("\n")

    def _write(self, text: str) -> None:
        self.pieces.append(text)
        self._length += len(text)
