"""Repair of damaged conversations by the cheapest edits.

A conversation is sound when its roles follow each other as (system) user assistant user
assistant ..., no message is blank or repeats an earlier one, and none breaks off. An edit keeps a
message (K), gives it another role (R), deletes it (D) or inserts an empty one (I).

The choice is a shortest path through a graph without cycles: a node is a message together with the role
last seen, an edge is an edit. A path's weight is one big integer. Its high digits are the cost; its low digits,
of fixed width, spell the edits from left to right, with zeros after the last. The smallest integer is
therefore the cheapest list of edits, and among equally cheap ones the first in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cost of each edit, and of leaving a message in that breaks off.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
BROKEN_OFF = 3
#: Edits in ASCII order; their places are the digits of a weight, and 0 stands for the end.
_DIGITS = {letter: digit for digit, letter in enumerate(sorted(COSTS), 1)}
_BITS = 3
#: Places in a conversation: nothing yet, after system, after user, after assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The place that each role leads to, by its initial, where it may stand.
_LEADS = {_START: {"s": _SYSTEM, "u": _USER}, _SYSTEM: {"u": _USER}, _USER: {"a": _ASSISTANT}, _ASSISTANT: {"u": _USER}}
#: The only role that an edit can put at each place, and where it leads.
_FILLER = {_START: ("user", _USER), _SYSTEM: ("user", _USER), _USER: ("assistant", _ASSISTANT), _ASSISTANT: ("user", _USER)}
_SPACE = " \t\n\x0b\x0c\r"

RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")


def message_faults(roles: Sequence[str], texts: Sequence[str]) -> list[str]:
    """Each message's first fault: 'blank', 'duplicate', 'truncated' or ''."""
    faults, seen = [], set()
    for message in zip(roles, texts):
        words = message[1].strip(_SPACE)
        faults.append("blank" if not words else "duplicate" if message in seen
                      else "" if words[-1] in ".!?" else "truncated")
        seen.add(message)
    return faults


def cheapest_edits(roles: Sequence[str], faults: Sequence[str]) -> tuple[int, str]:
    """Cost and letters of the edits that make the conversation sound."""
    # At most two insertions stand between two messages: a third would only come back to the same place.
    width = _BITS * (3 * len(roles) + 2)
    letters = (1 << width) - 1
    closed = 10 * (len(roles) + 2) << width

    def edit(letter: str, rest: int, extra: int = 0) -> int:
        """The weight of ``rest`` with one more edit before it."""
        cost = (rest >> width) + COSTS[letter] + extra
        return cost << width | _DIGITS[letter] << width - _BITS | (rest & letters) >> _BITS

    def with_insertions(weights: list[int]) -> list[int]:
        best = weights
        for _ in range(2):
            best = [min(weights[place], edit("I", best[_FILLER[place][1]])) for place in _FILLER]
        return best

    rest = with_insertions([0, closed, closed, 0])
    for role, fault in zip(reversed(roles), reversed(faults)):
        weights = [edit("D", rest[place]) for place in _FILLER]
        if fault not in ("blank", "duplicate"):
            extra = BROKEN_OFF if fault else 0
            for place, (_, led) in _FILLER.items():
                weights[place] = min(weights[place], edit("R", rest[led], extra))
                if role[:1] in _LEADS[place]:
                    weights[place] = min(weights[place], edit("K", rest[_LEADS[place][role[:1]]], extra))
        rest = with_insertions(weights)
    name = {digit: letter for letter, digit in _DIGITS.items()}
    digits = (rest[_START] >> shift & 7 for shift in range(width - _BITS, -1, -_BITS))
    return rest[_START] >> width, "".join(name[d] for d in digits if d)


def apply_edits(audit: str, roles: Sequence[str], texts: Sequence[str]) -> list[dict[str, str]]:
    """The messages after the edits; the letters alone decide every new role."""
    place, messages, out = _START, iter(zip(roles, texts)), []
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(messages)
        if letter == "D":
            continue
        if letter != "K":
            role = _FILLER[place][0]
        place = _LEADS[place][role[:1]]
        out.append({"role": role, "text": text})
    return out


def _repaired(turns: Sequence[int | None], roles: Sequence[str | None], texts: Sequence[str | None]) -> tuple:
    roles, texts = [r or "" for r in roles], [t or "" for t in texts]
    known = {int(t) for t in turns if t is not None and t == t}
    faults = message_faults(roles, texts)
    cost, audit = cheapest_edits(roles, faults)
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (max(known) - min(known) + 1 - len(known) if known else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal, cost, audit, apply_edits(audit, roles, texts))


def repair_conversation(messages: Column) -> Column:
    """Faults, edits and repaired messages of a conversation.

    ``messages`` is an array of structs with turn, role and text. They are taken by turn, those
    without one first, then by role and text. ``gaps`` counts the missing turn numbers, ``blank``,
    ``duplicate`` and ``truncated`` the messages by first fault, ``illegal`` the neighbours whose roles cannot
    follow each other. A null role or text counts as empty; a null or empty array is sound. Only the order of the
    roles' initials counts. A conversation is one value, as in training, so it must fit into a row.
    """

    @F.pandas_udf(RESULT)
    def repair(turns: pd.Series, roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_repaired, turns, roles, texts), columns=[c.split()[0] for c in RESULT.split(", ")[:8]])

    ordered = F.array_sort(F.coalesce(messages, F.array().cast("array<struct<turn: bigint, role: string, text: string>>")))
    return repair(ordered["turn"].cast("array<double>"), ordered["role"], ordered["text"])
