"""A state machine for valid chat role sequences, and the minimum-cost edits that repair an invalid one."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

START_STATE = "start"

# The roles that may follow each role.
CHAT_TRANSITIONS = {
    START_STATE: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}


class TurnEdit(NamedTuple):
    """An edit to one turn: prepend empty turns for the ``inserted`` roles, then assign the turn to ``role``."""

    cost: int
    action: str
    inserted: tuple[str, ...]
    role: str


@dataclass(frozen=True)
class TurnAutomaton:
    """A state machine whose state is the role of the previous turn.

    Conversations begin in ``START_STATE`` and must end in a ``final`` state. Merging a turn into one with
    a different role also incurs the relabelling cost. A missing or unknown role carries no information
    about the speaker, so assigning one costs only ``guess_cost``.
    """

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: CHAT_TRANSITIONS
    )
    final: Sequence[str] = ("assistant",)
    merge_cost: int = 2
    insert_cost: int = 3
    relabel_cost: int = 6
    guess_cost: int = 1

    @cached_property
    def states(self) -> list[str]:
        return list(self.follows)

    def cheapest(
        self, entry_state: str, roles: Sequence[str | None]
    ) -> dict[str, tuple[int, list[TurnEdit]]]:
        """Return the minimum cost and one edit per turn for each end state reachable from ``entry_state``.

        Ties go to the first edit found, so the result is deterministic.
        """
        costs, backpointers = {entry_state: 0}, []
        for role in roles:
            best: dict[str, tuple[int, str, TurnEdit]] = {}
            for state, cost in costs.items():
                for edit in self._edits[
                    state,
                    role if role in self.follows and role != START_STATE else None,
                ]:
                    if edit.role not in best or cost + edit.cost < best[edit.role][0]:
                        best[edit.role] = (cost + edit.cost, state, edit)
            costs = {state: step[0] for state, step in best.items()}
            backpointers.append(best)

        def backtrack(state: str) -> list[TurnEdit]:
            edits = []
            for best in reversed(backpointers):
                _, state, edit = best[state]
                edits.append(edit)
            return edits[::-1]

        return {state: (cost, backtrack(state)) for state, cost in costs.items()}

    def ending(self, state: str) -> tuple[float, tuple[str, ...]]:
        """Return the cost and roles of the empty turns needed to reach a final state from ``state``."""
        if state in self.final:
            return 0, ()
        paths = [
            path for role, path in self._routes[state].items() if role in self.final
        ]
        return (self.insert_cost * len(paths[0]), paths[0]) if paths else (math.inf, ())

    @cached_property
    def _routes(self) -> dict[str, dict[str, tuple[str, ...]]]:
        """The shortest valid path from each state to each reachable role, in breadth-first order."""
        paths = {}
        for state in self.follows:
            shortest = paths[state] = {}
            queue = [(role,) for role in self.follows[state]]
            for path in queue:
                if path[-1] not in shortest:
                    shortest[path[-1]] = path
                    queue += [(*path, role) for role in self.follows[path[-1]]]
        return paths

    @cached_property
    def _edits(self) -> dict[tuple[str, str | None], list[TurnEdit]]:
        roles = [None, *self.follows]
        return {
            (state, role): list(self._options(state, role))
            for state in self.follows
            for role in roles
        }

    def _options(self, state: str, original_role: str | None) -> Iterator[TurnEdit]:
        def get_role_cost(role: str) -> int:
            return (
                0
                if role == original_role
                else self.guess_cost if original_role is None else self.relabel_cost
            )

        for role, path in self._routes[state].items():
            cost = get_role_cost(role) + self.insert_cost * (len(path) - 1)
            yield TurnEdit(
                cost, "keep" if role == original_role else "relabel", path[:-1], role
            )
        if state != START_STATE:
            yield TurnEdit(get_role_cost(state) + self.merge_cost, "merge", (), state)
