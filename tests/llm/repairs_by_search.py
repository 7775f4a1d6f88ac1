"""Brute-force conversation repair over edit scripts, used as a reference implementation for the operator."""

import re
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise

VALID_ROLES_PATTERN = re.compile(r"(s?(ua)+)?")
VALID_PREFIX_PATTERN = re.compile(r"s?(ua)*u?")


def find_turn_errors(turns: list[tuple]) -> list[str | None]:
    errors = []
    for index, (role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            errors.append("blank")
        elif (role, text) in turns[:index]:
            errors.append("duplicate")
        else:
            errors.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return errors


def find_min_cost_repair(turns: list[tuple]) -> tuple[int, str, tuple]:
    """Search edit scripts in (cost, audit) order and return the first that produces a valid conversation."""
    errors = find_turn_errors(turns)
    heap = [(0, "", ())]
    while True:
        cost, audit, repaired = heappop(heap)
        index, role_codes = len(audit.replace("I", "")), "".join(
            (role or "?")[0] for role, _ in repaired
        )
        if index == len(turns) and VALID_ROLES_PATTERN.fullmatch(role_codes):
            return cost, audit, repaired
        if not VALID_PREFIX_PATTERN.fullmatch(role_codes):
            continue
        edits = [(3, "I", [(role, "")]) for role in ("user", "assistant")]
        if index < len(turns):
            edits.append((4, "D", []))
        if index < len(turns) and errors[index] in (None, "truncated"):
            penalty = 3 if errors[index] else 0
            edits.append((penalty, "K", [turns[index]]))
            edits += [
                (3 + penalty, "R", [(role, turns[index][1])])
                for role in ("user", "assistant")
            ]
        for edit_cost, edit_code, new_turns in edits:
            heappush(
                heap, (cost + edit_cost, audit + edit_code, (*repaired, *new_turns))
            )


def compute_expected_audit(rows: list[tuple]) -> dict:
    """Return the expected audit record for one conversation, given its (turn, role, text) rows."""
    normalized = [(turn, role or "", text or "") for turn, role, text in rows]
    turns = [
        row[1:]
        for row in sorted(
            normalized, key=lambda row: (row[0] is not None, row[0] or 0, row[1:])
        )
    ]
    turn_numbers = {row[0] for row in rows} - {None}
    errors = find_turn_errors(turns)
    cost, audit, repaired = find_min_cost_repair(turns)
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{error: errors.count(error) for error in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    }
