"""Pure-Python reference implementation of conversation repair, using uniform-cost search over edit sequences."""

import heapq
import re
from hashlib import sha256
from itertools import pairwise

from tests.support import group_rows

WELL_FORMED = re.compile("(s?(ua)+)?")
COMPLETABLE = re.compile("s?(ua)*u?")


def find_turn_errors(turns: list[tuple[str, str]]) -> list[str | None]:
    """Return the first validation error for each (role, text) turn, or ``None`` if the turn is valid."""
    errors, seen = [], set()
    for turn in turns:
        text = turn[1].rstrip(" \t\n\v\f\r")
        checks = {
            "blank": not text,
            "duplicate": turn in seen,
            "truncated": not text.endswith(tuple(".!?")),
        }
        errors.append(
            next((error for error, applies in checks.items() if applies), None)
        )
        seen.add(turn)
    return errors


def find_min_cost_repair(turns: list[tuple[str, str]]) -> tuple[int, str, list]:
    """Return the cost, audit string and turns of the cheapest well-formed repair, breaking ties by audit string."""
    errors = find_turn_errors(turns)
    heap = [(0, "", 0, [])]
    visited = set()
    while True:
        cost, audit, n_processed, repaired = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not COMPLETABLE.fullmatch(role_initials)
            or (n_processed, role_initials[-1:]) in visited
        ):
            continue
        if n_processed == len(turns) and WELL_FORMED.fullmatch(role_initials):
            return cost, audit, repaired
        visited.add((n_processed, role_initials[-1:]))
        edits = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if n_processed < len(turns):
            edits.append((4, "D", 1, []))
            if errors[n_processed] in (None, "truncated"):
                penalty = 3 * bool(errors[n_processed])
                edits.append((penalty, "K", 1, [turns[n_processed]]))
                edits += [
                    (penalty + 3, "R", 1, [(role, turns[n_processed][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit_code, n_consumed, new_turns in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    n_processed + n_consumed,
                    repaired + new_turns,
                ),
            )


def expected_repair_report(rows: list[dict]) -> dict:
    """Compute the expected repair report values, keyed by conversation ID."""
    report = {}
    for conv_id, conv_rows in group_rows(rows, "conv_id").items():
        filled_rows = (
            [
                row["turn"],
                *(" " if row[name] is None else row[name] for name in ("role", "text")),
            ]
            for row in conv_rows
        )
        turns = [
            (role, text)
            for _, role, text in sorted(
                filled_rows, key=lambda row: (row[0] is not None, row)
            )
        ]
        turn_numbers = {row["turn"] for row in conv_rows} - {None}
        errors = find_turn_errors(turns)
        cost, audit, repaired = find_min_cost_repair(turns)
        report[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(errors.count, ("blank", "duplicate", "truncated")),
            sum(
                prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
                for prev, curr in pairwise(turns)
            ),
            cost,
            audit,
            sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        )
    return report
