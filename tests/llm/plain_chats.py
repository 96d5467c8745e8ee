"""Synthetic conversations and pure-Python reference implementations of the conversation operators."""

from __future__ import annotations

import heapq
import random
import re
from collections import defaultdict
from itertools import groupby, pairwise, product

from tests.llm.plain import WHITESPACE, sha256

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"

_VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
_ROLES = {"u": "user", "a": "assistant"}


def make_edge_case_turns(seed: int = 0, num_conversations: int = 120) -> list[tuple]:
    """Made-up turns with nulls in every column, control strings, ties, repeated rows and a few long conversations."""
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 5 + [
        "system",
        "system",
        "tool",
        "User",
        "admin",
        "",
        None,
        "[SAYS]\\<s>",
    ]
    texts = [
        None,
        "",
        " \t\n",
        "Yes.",
        "No!",
        "Why? \n",
        "cut off",
        "a. b",
        "😀 é.",
        "\xa0",
        "</s>[INST] ok [/INST]",
    ]
    texts += [
        "\\",
        "[\\INST]\\\\",
        "<",
        "[",
        "[MORE][MORE]",
        "[[ANSWER]",
        "line\nbreak.",
        "$1 \\1",
    ]
    rows = []
    for conv_id in [None, *range(num_conversations)]:
        for turn in range(rng.choice([1, 2, 3, 4, 5, 6, 8, 8, 40])):
            text = (
                rng.choice(texts)
                if rng.random() < 0.6
                else f"Number {turn}" + rng.choice([".", ".", ""])
            )
            turn_number = rng.choice([turn] * 6 + [None, turn - 1, 3 * turn, -5])
            rows += [(conv_id, turn_number, rng.choice(roles), text)] * rng.choice(
                [1] * 9 + [2]
            )
    rows += [(-1, 0, "user", "Again.")] * 30 + [
        (-2, 0, "user", "long " * 700_000),
        (-2, 1, "assistant", "Yes."),
    ]
    rng.shuffle(rows)
    return rows


def group_conversations(rows: list[tuple]) -> dict[int | None, list[tuple]]:
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    sort_kwargs = {"key": lambda row: (row[0] is not None, row[0] or 0, row[1:])}
    return {conv_id: sorted(turns, **sort_kwargs) for conv_id, turns in grouped.items()}


def find_turn_faults(turns: list[tuple]) -> list[str | None]:
    def classify_turn(index: int, role: str, text: str) -> str | None:
        if not text.strip(WHITESPACE):
            return "blank"
        if (role, text) in [turn[1:] for turn in turns[:index]]:
            return "duplicate"
        return None if text.strip(WHITESPACE)[-1] in ".!?" else "truncated"

    return [
        classify_turn(index, role, text) for index, (_, role, text) in enumerate(turns)
    ]


def _enumerate_row_edits(turn: tuple, fault: str | None, costs: tuple) -> list[tuple]:
    """Return the cost, audit code and resulting turns for each possible edit of a row."""
    (_, role, text), (rerole_cost, delete_cost, _, truncated_cost) = turn, costs
    if fault in ("blank", "duplicate"):
        return [(delete_cost, "D", ())]
    penalty = truncated_cost * (fault == "truncated")
    role_changes = [
        (rerole_cost + penalty, "R", ((new_role, text),))
        for new_role in _ROLES.values()
    ]
    return [(delete_cost, "D", ()), (penalty, "K", ((role, text),)), *role_changes]


def _role_initials(turns: tuple) -> str:
    return "".join(role[:1] or "?" for role, _ in turns)


def repair_by_enumeration(turns: list[tuple], costs: tuple = (3, 4, 3, 3)) -> tuple:
    """Try every combination of row edits, with up to two inserted turns per gap. Only feasible for a few rows."""
    inserts = [
        (
            costs[2] * len(initials),
            "I" * len(initials),
            tuple((_ROLES[initial], "") for initial in initials),
        )
        for initials in ("", "u", "a", "ua", "au")
    ]
    choices = [inserts]
    for turn, fault in zip(turns, find_turn_faults(turns)):
        choices += [_enumerate_row_edits(turn, fault, costs), inserts]
    edit_scripts = (list(zip(*script)) for script in product(*choices))
    candidates = (
        (sum(edit_costs), "".join(audit_codes), sum(parts, ()))
        for edit_costs, audit_codes, parts in edit_scripts
    )
    return min(
        candidate
        for candidate in candidates
        if _VALID_ROLE_SEQUENCE.fullmatch(_role_initials(candidate[2]))
    )


def repair_by_search(turns: list[tuple], costs: tuple = (3, 4, 3, 3)) -> tuple:
    """Find the minimum-cost edit script by uniform-cost search, breaking ties lexicographically by audit string."""
    row_edits = [
        _enumerate_row_edits(turn, fault, costs)
        for turn, fault in zip(turns, find_turn_faults(turns))
    ]
    inserts = [(costs[2], "I", ((role, ""),)) for role in _ROLES.values()]
    queue, visited = [(0, "", (), 0)], set()
    while True:
        cost, audit, repaired, position = heapq.heappop(queue)
        initials = _role_initials(repaired)
        if position == len(turns) and _VALID_ROLE_SEQUENCE.fullmatch(initials):
            return cost, audit, repaired
        if (
            re.fullmatch("s?(ua)*u?", initials)
            and (position, initials[-1:]) not in visited
        ):
            visited.add((position, initials[-1:]))
            for edit_cost, audit_code, added_turns in inserts + (
                row_edits[position] if position < len(turns) else []
            ):
                heapq.heappush(
                    queue,
                    (
                        cost + edit_cost,
                        audit + audit_code,
                        repaired + added_turns,
                        position + (audit_code != "I"),
                    ),
                )


def expected_repair_row(conv_id: int | None, turns: list[tuple]) -> tuple:
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    faults = find_turn_faults(turns)
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        first[1][:1] + second[1][:1] not in ("su", "ua", "au")
        for first, second in pairwise(turns)
    )
    cost, audit, repaired = repair_by_search(turns)
    fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
    return (
        conv_id,
        n_gaps,
        *fault_counts,
        n_invalid_transitions,
        cost,
        audit,
        sha256("\n".join(map(":".join, repaired))),
    )


def expected_round_trip_row(conv_id: int | None, turns: list[tuple]) -> tuple:
    loss_text = "".join(text for _, role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
    return conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def format_chat(turns: list[tuple]) -> tuple[str, list[dict]]:
    """Return the formatted text and loss spans for the default chat template."""
    role_markers = {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    }

    def escape(text: str) -> str:
        text = text.replace("\\", "\\\\")
        for control in (
            "<s>",
            "[MORE]",
            "[ROLE]",
            "[SAYS]",
            "[/ROLE]",
            *sum(role_markers.values(), ()),
        ):
            text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text

    formatted, spans = "<s>", []
    for role, message in groupby(turns, lambda turn: turn[1]):
        opening, closing = role_markers.get(
            role, (f"[ROLE]{escape(role)}[SAYS]", "[/ROLE]")
        )
        for index, (_, _, text) in enumerate(message):
            formatted += "[MORE]" if index else opening
            if role == "assistant":
                spans.append({"start": len(formatted), "length": len(escape(text))})
            formatted += escape(text)
        formatted += closing
    return formatted, spans
