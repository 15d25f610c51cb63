"""Pure-Python reference implementation of conversation repair."""

import re
from collections import defaultdict
from functools import cache
from hashlib import sha256
from itertools import pairwise

from tests.llm.corpora import split_words


def find_turn_errors(rows: list[tuple]) -> list[str | None]:
    errors, seen = [], set()
    for _, role, text in rows:
        words = split_words(text)
        truncation_error = "truncated" if words and words[-1][-1] not in ".!?" else None
        errors.append(
            "blank"
            if not words
            else "duplicate" if (role, text) in seen else truncation_error
        )
        seen.add((role, text))
    return errors


def find_min_cost_repair(
    rows: list[tuple], role_pattern: str, roles: tuple[str, ...], merge: bool
) -> tuple[int, str, tuple]:
    """Search all edits for the minimum-cost repair. With ``merge``, keep only the best candidate per last role."""

    @cache
    def is_valid_prefix(initials: str) -> bool:
        return any(
            re.fullmatch(role_pattern, initials + suffix) for suffix in ("", "a", "ua")
        )

    def extend_candidates(candidates: list[tuple], edits: list[tuple]) -> list[tuple]:
        return [
            (
                cost + edit_cost,
                audit + edit_code,
                initials + "".join(role[:1] or "?" for role, _ in added),
                turns + added,
            )
            for cost, audit, initials, turns in candidates
            for edit_cost, edit_code, added in edits
            if not added or is_valid_prefix(initials + (added[0][0][:1] or "?"))
        ]

    def add_insertions(candidates: list[tuple]) -> list[tuple]:
        inserts = [(2, "I", ((role, ""),)) for role in roles]
        with_one_insert = extend_candidates(candidates, inserts)
        return (
            candidates + with_one_insert + extend_candidates(with_one_insert, inserts)
        )

    candidates = [(0, "", "", ())]
    for (_, role, text), error in zip(rows, find_turn_errors(rows), strict=True):
        edits, penalty = [(3, "D", ())], int(error == "truncated")
        if error in (None, "truncated"):
            edits += [
                (penalty, "K", ((role, text),)),
                *((2 + penalty, "R", ((new_role, text),)) for new_role in roles),
            ]
        candidates = extend_candidates(add_insertions(candidates), edits)
        if merge:
            candidates = list(
                {
                    candidate[2][-1:]: candidate
                    for candidate in sorted(candidates, reverse=True)
                }.values()
            )
    cost, audit, _, turns = min(
        candidate
        for candidate in add_insertions(candidates)
        if re.fullmatch(role_pattern, candidate[2])
    )
    return cost, audit, turns


def expected_audits(
    turns: list[tuple],
    role_pattern: str = "(s?(ua)+)?",
    roles: tuple[str, ...] = ("user", "assistant"),
):
    """Yield the expected ``audit_repairs`` rows. Conversations of up to four rows are searched exhaustively."""
    rows_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in turns:
        rows_by_conv_id[conv_id].append((turn, role or "", text or ""))
    for conv_id, rows in rows_by_conv_id.items():
        rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        turn_numbers = {turn for turn, _, _ in rows} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        error_counts = map(
            find_turn_errors(rows).count, ("blank", "duplicate", "truncated")
        )
        illegal_count = sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(rows)
        )
        cost, audit, repaired = find_min_cost_repair(
            rows, role_pattern, roles, merge=len(rows) > 4
        )
        yield conv_id, gaps, *error_counts, illegal_count, cost, audit, sha256(
            "\n".join(map(":".join, repaired)).encode()
        ).hexdigest()
