"""Minimum-cost edits that make conversation roles alternate, using dynamic programming with square-root checkpointing.

A conversation is well formed if its role initials match ``(s?(ua)+)?``. A four-state automaton recognizes this
pattern, and a cost vector holds the minimum remaining cost from each state.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# A turn's kind is the 1-based index of its role initial in this string (0 if absent), plus any applicable bit flags.
ROLE_INITIALS = "sua"
TRUNCATED, UNUSABLE = 4, 8

Vector = tuple[float, ...]

# The expected role and next state, indexed by state. A state's number equals the code of the role that leads to it.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_STATE_AFTER_EXPECTED_ROLE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_ACCEPTING_STATES = (START, AFTER_ASSISTANT)


class Edit(NamedTuple):
    """One repair operation and its resulting state. ``letter`` is D (delete), I (insert), K (keep) or R (rerole)."""

    letter: str
    cost: int
    state: int
    new_role: str | None = None


@dataclass(frozen=True)
class Costs:
    """Positive integer edit costs. Keeping a turn is free, but retaining a truncated turn adds ``truncated``."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if not all(isinstance(cost, int) and cost > 0 for cost in astuple(self)):
            raise ValueError("Costs must be positive whole numbers.")

    def at_end(self) -> Vector:
        """Return the cost vector after the last turn, where only insertions can complete the conversation."""
        return 0, 2 * self.insert, self.insert, 0

    def before(self, kinds: Sequence[int], suffix_costs: Vector) -> Vector:
        """Return the cost vector before a sequence of turns, given the vector ``suffix_costs`` after it."""
        for kind in reversed(kinds):
            min_costs = [
                min(
                    edit.cost + suffix_costs[edit.state]
                    for edit in self._choices(kind, state)
                )
                for state in STATES
            ]
            # Every insertion leads to one of the two alternating states, so finalize their costs first.
            for state in reversed(STATES):
                min_costs[state] = min(
                    min_costs[state],
                    self.insert + min_costs[_STATE_AFTER_EXPECTED_ROLE[state]],
                )
            suffix_costs = tuple(min_costs)
        return suffix_costs

    def crossing(self, kinds: Sequence[int]) -> list[Vector]:
        """Return the transition cost matrix for a sequence of turns, indexed by end state and then start state."""
        return [
            self.before(
                kinds, tuple(0 if state == end else math.inf for state in STATES)
            )
            for end in STATES
        ]

    def edits(
        self, kinds: Sequence[int], state: int, suffix_costs: Vector
    ) -> Iterator[Edit]:
        """Yield the minimum-cost edit sequence from ``state``, breaking ties lexicographically by edit letter.

        The backward pass checkpoints one cost vector per block of about sqrt(n) turns. The forward pass recomputes
        the vectors one block at a time, and always takes the first edit that preserves the optimal total cost.
        """
        block_size = math.isqrt(len(kinds)) + 1
        block_starts = range(0, len(kinds), block_size)
        checkpoints = [suffix_costs]
        for start in reversed(block_starts[1:]):
            checkpoints.append(
                self.before(kinds[start : start + block_size], checkpoints[-1])
            )

        for start in block_starts:
            block, cost_vectors = kinds[start : start + block_size], [checkpoints.pop()]
            for kind in reversed(block):
                cost_vectors.append(self.before([kind], cost_vectors[-1]))
            for kind in block:
                min_costs, letter = cost_vectors.pop(), "I"
                while letter == "I":
                    optimal_edits = [
                        e
                        for e in self._choices(kind, state)
                        if e.cost + cost_vectors[-1][e.state] == min_costs[state]
                    ]
                    optimal_edits += [
                        e
                        for e in [self._insertion(state)]
                        if e.cost + min_costs[e.state] == min_costs[state]
                    ]
                    yield (edit := min(optimal_edits))
                    letter, state = edit.letter, edit.state

    def closing(self, state: int) -> Iterator[Edit]:
        """Yield the insertions needed to complete a conversation that ends in ``state``."""
        while state not in _ACCEPTING_STATES:
            yield (edit := self._insertion(state))
            state = edit.state

    def _insertion(self, state: int) -> Edit:
        return Edit(
            "I", self.insert, _STATE_AFTER_EXPECTED_ROLE[state], _EXPECTED_ROLE[state]
        )

    def _choices(self, kind: int, state: int) -> Iterator[Edit]:
        """Yield the candidate edits that consume a turn."""
        yield Edit("D", self.delete, state)
        if not kind & UNUSABLE:
            role_code = kind & ~TRUNCATED
            truncation_cost = self.truncated if kind & TRUNCATED else 0
            if role_code == _STATE_AFTER_EXPECTED_ROLE[state] or (state, role_code) == (
                START,
                AFTER_SYSTEM,
            ):
                yield Edit("K", truncation_cost, role_code)
            yield Edit(
                "R",
                self.rerole + truncation_cost,
                _STATE_AFTER_EXPECTED_ROLE[state],
                _EXPECTED_ROLE[state],
            )
