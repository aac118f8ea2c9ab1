"""Synthetic chat turns and a reference repair implementation that searches over full edit scripts."""

import hashlib
import heapq
import random
import re
from itertools import pairwise

from tickerloom.llm.turn_edits import Costs

ROLES = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
TEXTS = [
    "Hi.",
    "Why?",
    "No!\n ",
    "and then",
    "Fine.\xa0",
    "",
    " \t\x0b",
    None,
    "😀?",
    "a:b\nuser:c.",
]
_VALID_PREFIX_PATTERN = re.compile(r"s?(ua)*u?")
_WELL_FORMED_PATTERN = re.compile(r"(s?(ua)+)?")


def make_random_turns(seed, conv_id, n_turns):
    rng = random.Random(seed)
    turn_numbers = [None, *range(-2, 2 * n_turns)]
    texts = [
        *TEXTS,
        *(f"Line {i}{rng.choice(['.', '.', '!', ''])}" for i in range(3 * n_turns)),
    ]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(ROLES), rng.choice(texts))
        for _ in range(n_turns)
    ]


def find_min_cost_repair(rows, defects, costs):
    """Return the cost, edit script and repaired rows of the minimum-cost repair, using best-first search."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, edit_script, index, role_initials, repaired = heapq.heappop(queue)
        if index == len(rows) and _WELL_FORMED_PATTERN.fullmatch(role_initials):
            return cost, edit_script, list(repaired)
        if (index, role_initials[-1:]) in visited:
            continue
        visited.add((index, role_initials[-1:]))
        edits = [("I", costs.insert, 0, (role, "")) for role in ("user", "assistant")]
        if index < len(rows):
            heapq.heappush(
                queue,
                (
                    cost + costs.delete,
                    edit_script + "D",
                    index + 1,
                    role_initials,
                    repaired,
                ),
            )
            if defects[index] in (None, "truncated"):
                truncation_cost = costs.truncated * bool(defects[index])
                edits.append(("K", truncation_cost, 1, rows[index]))
                edits += [
                    ("R", costs.rerole + truncation_cost, 1, (role, rows[index][1]))
                    for role in ("user", "assistant")
                ]
        for op, edit_cost, step, row in edits:
            if row[0] and _VALID_PREFIX_PATTERN.fullmatch(
                next_initials := role_initials + row[0][0]
            ):
                heapq.heappush(
                    queue,
                    (
                        cost + edit_cost,
                        edit_script + op,
                        index + step,
                        next_initials,
                        (*repaired, row),
                    ),
                )


def reference_repair(turns, costs=Costs()):
    """Return one conversation's expected report row (without its ID) and its repaired (role, text) pairs."""
    filled_turns = [
        (turn, " " if role is None else role, " " if text is None else text)
        for _, turn, role, text in turns
    ]
    rows = [
        row[1:]
        for row in sorted(
            filled_turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
    ]
    defects = []
    for index, row in enumerate(rows):
        non_space_chars = re.findall(r"[^\x20\x09-\x0D]", row[1])
        checks = {
            "blank": not non_space_chars,
            "duplicate": row in rows[:index],
            "truncated": non_space_chars and non_space_chars[-1] not in ".!?",
        }
        defects.append(
            next((name for name, has_defect in checks.items() if has_defect), None)
        )
    turn_numbers = {row[0] for row in filled_turns} - {None}
    n_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    cost, edit_script, repaired = find_min_cost_repair(rows, defects, costs)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (
        n_missing_turns,
        *map(defects.count, ("blank", "duplicate", "truncated")),
        n_invalid_transitions,
        cost,
        edit_script,
        digest,
    ), repaired
