"""Synthetic test conversations and reference implementations of the conversation operators."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise, product

from pyspark.sql import DataFrame

from linkloom.llm.repair_tables import EditCosts
from tests.support import table

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
WHITESPACE = " \t\n\x0b\x0c\r"
VALID_ROLES_PATTERN = re.compile("(s?(ua)+)?")


def turn_table(rows) -> DataFrame:
    return table(rows, TURN_SCHEMA)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def group_sorted_turns(
    rows, tie=lambda role, text: (role, text)
) -> dict[int, list[tuple]]:
    """Return each conversation's sorted ``(turn, role, text)``, with null role or text as empty."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            grouped[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(turns, key=lambda t: (t[0] is not None, t[0], tie(*t[1:])))
        for conv_id, turns in grouped.items()
    }


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Build the prefix trie of the conversations and return one tuple per node.

    Each is ``(conv_id, depth, parent, members, children, leaves, saved bytes, digest)``, where the
    digest is the SHA-256 of the ids of the conversations that end at the node.
    """
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_bytes = defaultdict(int)
    for node in filter(None, members):
        child_counts[node[:-1]] += 1
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_bytes[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    return {
        (
            *(ids[0], len(node), members[node[:-1]][0] if node else None, len(ids)),
            *(child_counts[node], leaf_counts[node], saved_bytes[node]),
            sha256(",".join(str(c) for c in ids if len(conversations[c]) == len(node))),
        )
        for node, ids in members.items()
    }


def reference_faults(turns: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in turns:
        stripped = text.strip(WHITESPACE)
        if not stripped:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def brute_force_repair(
    role_initials: str, faults: list, costs: EditCosts
) -> tuple[int, str]:
    """Find the minimum-cost valid edit script by enumerating all turn edits and insertions."""
    inserts = [
        (len(r) * costs.insert, "I" * len(r), r) for r in ("", "u", "a", "ua", "au")
    ]
    choices = [inserts]
    for initial, fault in zip(role_initials, faults):
        edits, penalty = [(costs.delete, "D", "")], costs.truncated * (
            fault == "truncated"
        )
        if fault in (None, "truncated"):
            edits += [
                (penalty, "K", initial),
                *((penalty + costs.rerole, "R", role) for role in "ua"),
            ]
        choices += [edits, inserts]
    scripts = (tuple(zip(*script)) for script in product(*choices))
    return min(
        (sum(c), "".join(a))
        for c, a, r in scripts
        if VALID_ROLES_PATTERN.fullmatch("".join(r))
    )


def reference_repair(
    turns: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Return the cost, edit script and repaired ``(role, text)`` turns, by memoized recursion."""
    faults = reference_faults(turns)

    @cache
    def solve(index: int, prev_role: str, num_inserted: int) -> tuple:
        def apply_edit(cost: int, edit: str, rows: tuple, *next_state) -> tuple:
            rest = solve(*next_state)
            return cost + rest[0], edit + rest[1], rows + rest[2]

        expected_role = "assistant" if prev_role == "u" else "user"
        candidates = [(float("inf"), "", ())]
        if num_inserted < 2:
            candidates.append(
                apply_edit(
                    costs.insert,
                    "I",
                    ((expected_role, ""),),
                    index,
                    expected_role[0],
                    num_inserted + 1,
                )
            )
        if index == len(turns):
            return (0, "", ()) if prev_role in "^a" else min(candidates)
        (_, role, text), penalty = turns[index], costs.truncated * (
            faults[index] == "truncated"
        )
        candidates.append(apply_edit(costs.delete, "D", (), index + 1, prev_role, 0))
        if faults[index] in (None, "truncated"):
            candidates.append(
                apply_edit(
                    penalty + costs.rerole,
                    "R",
                    ((expected_role, text),),
                    index + 1,
                    expected_role[0],
                    0,
                )
            )
            if prev_role + role[:1] in ("^s", "^u", "su", "ua", "au"):
                candidates.append(
                    apply_edit(penalty, "K", ((role, text),), index + 1, role[0], 0)
                )
        return min(candidates)

    # Warm the cache from the last turn backwards to keep the recursion shallow.
    for index, prev_role in product(reversed(range(len(turns))), "^sua"):
        solve(index, prev_role, 0)
    return solve(0, "^", 0)


def reference_report(turns: list[tuple], costs: EditCosts = EditCosts()) -> tuple:
    """Return ``(gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256)``."""
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    faults, (cost, audit, repaired) = reference_faults(turns), reference_repair(
        turns, costs
    )
    role_transitions = [a[:1] + b[:1] for (_, a, _), (_, b, _) in pairwise(turns)]
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(pair not in ("su", "ua", "au") for pair in role_transitions),
        cost,
        audit,
        sha256("\n".join(f"{role}:{text}" for role, text in repaired)),
    )


def make_dirty_turns(seed: int, lengths: list[int]) -> list[tuple]:
    """Generate shuffled turns with gaps, ties, nulls, duplicates, wrong roles and negative ids."""
    rng, rows = random.Random(seed), []

    def perturb(default, *alternatives):
        return rng.choice(alternatives) if rng.random() < 0.25 else default

    for conv_id, length in enumerate(lengths, -7):
        for n in range(length):
            role = perturb(
                ["user", "assistant"][n % 2],
                "system",
                "user",
                "agent",
                "User",
                "",
                None,
            )
            text = perturb(
                f"Said {n}.", f"Cut {n}", "Again!", f"Für {n}? \n", "\xa0", " \t", None
            )
            rows += [(conv_id, perturb(n, n, n, n + 3, None), role, text)] * perturb(
                1, 1, 1, 2
            )
    return rng.sample(rows, len(rows))
