"""Brute-force reference implementations used to verify the operators."""

import hashlib
from collections import defaultdict
from functools import cache
from itertools import pairwise


def spelling_variants(counts: dict[str, int], dominance: int = 5) -> list[dict]:
    """Find words at edit distance 1 by trying every single-character edit at every position."""
    alphabet, matches = set("".join(counts)), {}
    for word, count in counts.items():
        candidates = {
            word[:pos] + letter + word[pos + skip :]
            for pos in range(len(word) + 1)
            for letter in ("", *alphabet)
            for skip in (0, 1)
        }
        neighbours = (candidates & counts.keys()) - {word}
        best = min(
            neighbours,
            key=lambda neighbour: (-counts[neighbour], neighbour),
            default=None,
        )
        matches[word] = len(neighbours), (
            best if best and counts[best] >= dominance * count else None
        )

    def find_root(word: str) -> str:
        return find_root(matches[word][1]) if matches[word][1] else word

    return [
        dict(
            word=word,
            form=form,
            root=find_root(word),
            n=counts[word],
            n_near=num_neighbours,
        )
        | {"form_n": counts.get(form)}
        for word, (num_neighbours, form) in matches.items()
    ]


def repair_summaries(rows) -> list[dict]:
    """Return a repair summary for each conversation in ``(conv_id, turn, role, text)`` rows."""
    conversations = defaultdict(list)
    for conv_id, turn, *role_and_text in rows:
        conversations[conv_id].append(
            (turn, *(" " if value is None else value for value in role_and_text))
        )
    return [
        {"conv_id": conv_id, **repair_summary(conv_rows)}
        for conv_id, conv_rows in conversations.items()
    ]


def repair_summary(rows: list[tuple]) -> dict:
    """Summarise a conversation's minimum-cost repair by trying every edit at every position.

    ``prev_role`` is the first letter of the last role written to the output.
    """
    rows, faults, seen = (
        sorted(rows, key=lambda row: (row[0] is not None, *row)),
        [],
        set(),
    )
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        fault_checks = dict(
            blank=not last_char,
            duplicate=(role, text) in seen,
            truncated=last_char not in ".!?",
        )
        faults.append(
            next((name for name, has_fault in fault_checks.items() if has_fault), None)
        )
        seen.add((role, text))

    @cache
    def find_best_repair(pos: int, prev_role: str, num_inserted: int) -> tuple:
        allowed_initials = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}[
            prev_role
        ]
        roles = [role for role in ("user", "assistant") if role[0] in allowed_initials]
        transitions = [(5, "I", role, "") for role in roles if num_inserted < 3]
        if pos < len(rows):
            (_, original_role, text), penalty = rows[pos], 5 * (
                faults[pos] == "truncated"
            )
            transitions.append((2, "D", None, None))
            if faults[pos] not in ("blank", "duplicate"):
                transitions += [(1 + penalty, "R", role, text) for role in roles]
                transitions += [(penalty, "K", original_role, text)] * (
                    original_role[:1] in allowed_initials
                )
        candidates = (
            [(0, "", ())] if pos == len(rows) and prev_role in ("", "a") else []
        )
        for edit_cost, edit, role, text in transitions:
            is_insert = edit == "I"
            cost, audit, lines = find_best_repair(
                pos + 1 - is_insert,
                (role or prev_role)[:1],
                is_insert * (num_inserted + 1),
            )
            candidates.append(
                (
                    edit_cost + cost,
                    edit + audit,
                    (f"{role}:{text}",) * bool(role) + lines,
                )
            )
        return min(candidates, default=(float("inf"), "", ()))

    for pos in range(len(rows), -1, -1):
        for prev_role in ("", *"sua"):
            find_best_repair(pos, prev_role, 0)
    cost, audit, lines = find_best_repair(0, "", 0)
    turns = {row[0] for row in rows} - {None}
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }
