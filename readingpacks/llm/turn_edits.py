"""Per-turn edit sequences for each transition in the conversation grammar's state machine.

A well-formed conversation is either empty or an optional system turn followed by user/assistant turn pairs.
Roles are encoded by their initials. A turn's edit sequence consists of any insertions before it, the operation on the
turn itself and, for the last turn, any insertions that complete the conversation. It depends only on the turn's *kind*.
"""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from readingpacks.llm.least_paths import NO_ARC_COST

# Costs to delete, insert or keep a turn or reassign its role, and the penalty for not deleting a truncated turn.
EDIT_COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATION_COST = 3

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# After the last turn, every accepting state maps to this one.
END = START

ROLE_CODES = ("s", "u", "a", "other")
TURN_CONDITIONS = ("sound", "truncated", "unusable")
TURN_KINDS = tuple(product(ROLE_CODES, TURN_CONDITIONS, (False, True)))

_STATE_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
# A third consecutive insertion would only return to the state reached by the first.
_INSERTIONS = ("", "I", "II")


class EditTable(NamedTuple):
    """The minimum-cost ``edits`` per (turn kind, source state, target state), with ties broken by ASCII order.

    ``labels`` ranks the edit sequences in ASCII order, and ``roles`` holds the role assigned by each edit, if any.
    """

    costs: np.ndarray
    labels: np.ndarray
    edits: pa.Array
    roles: pa.Array


def _enumerate_transitions(
    role_code: str, condition: str, is_last: bool, from_state: int
) -> Iterator[tuple[int, str, list, int]]:
    """Yield the cost, edits, assigned roles and target state of each valid edit sequence for a turn."""
    allowed_ops = "D" if condition == "unusable" else "DKR"
    for edits in map(
        "".join, product(_INSERTIONS, allowed_ops, _INSERTIONS if is_last else [""])
    ):
        state, roles = from_state, []
        for edit in edits:
            role = (
                ("assistant" if state == AFTER_USER else "user")
                if edit in "IR"
                else None
            )
            roles.append(role)
            if edit != "D":
                state = _STATE_TRANSITIONS.get((state, role[0] if role else role_code))
        if state in ((START, AFTER_ASSISTANT) if is_last else STATES):
            penalty = (
                TRUNCATION_COST if condition == "truncated" and "D" not in edits else 0
            )
            yield sum(map(EDIT_COSTS.get, edits)) + penalty, edits, roles, (
                END if is_last else state
            )


def build_edit_table() -> EditTable:
    """Build the edit lookup table. ``edits`` and ``roles`` are flattened in the row-major order of ``costs``."""
    best = {key: (NO_ARC_COST, "", []) for key in product(TURN_KINDS, STATES, STATES)}
    for kind, from_state in product(TURN_KINDS, STATES):
        for cost, edits, roles, to_state in _enumerate_transitions(*kind, from_state):
            best[kind, from_state, to_state] = min(
                best[kind, from_state, to_state], (cost, edits, roles)
            )
    costs, edits, roles = zip(*best.values())
    shape = (len(TURN_KINDS), len(STATES), len(STATES))
    labels = np.unique(edits, return_inverse=True)[1].reshape(shape)
    return EditTable(
        np.reshape(costs, shape),
        labels,
        pa.array(edits),
        pa.array(roles, pa.list_(pa.string())),
    )
