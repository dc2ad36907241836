"""Align a run of turns to the alternating role grammar ``(s?(ua)+)?`` at least cost.

A run is given as one letter per turn: ``s``, ``u``, ``a`` or ``o`` (another role), upper-case if the text is
truncated, and ``x`` if the turn must go.  Its edits are Keep (0), Rerole to user or assistant (2), Delete (3) and
Insert of an empty user or assistant turn (2); a truncated turn that stays costs 1 more.

The grammar has one string of each length from a given phase, so the Wagner-Fischer table of turns against remaining
letters serves all lengths at once.  A first alignment without shifts gives the incumbent cost; cells so far off the
diagonal that shifts alone would cost more are left out (Ukkonen's band).  Each length with the least cost is traced
through the table, always by the first possible edit in alphabetical order, and the first audit in order wins.
"""

from __future__ import annotations

from functools import lru_cache

#: Phases of the grammar: nothing said yet, or the role of the last turn.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: What closes a conversation after its last turn: inserted turns that complete a pair.
CLOSING = {BEGIN: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
_NEVER = 1 << 30


def next_role(phase: int) -> str:
    return "a" if phase == USER else "u"


def _stay_cost(turn: str, wanted: str) -> int:
    """Cost of the turn as one with the ``wanted`` role."""
    return _NEVER if turn == "x" else REROLE * (turn.lower() != wanted) + TRUNCATED * turn.isupper()


def _incumbent(turns: str, phase: int) -> int:
    """Cost of an alignment that inserts nothing, and of the two insertions that reach any other phase."""
    cost = 2 * INSERT
    for turn in turns:
        if turn == "x":
            cost += DELETE
        else:
            cost += _stay_cost(turn, next_role(phase))
            phase = ASSISTANT if phase == USER else USER
    return cost


def _trace(turns: str, table: list[dict[int, int]], at: int, left: int, last: str) -> str:
    """The first audit in alphabetical order among the cheapest alignments of ``turns[at:]`` to ``left`` letters."""
    audit = []
    while at < len(turns):
        cost, after = table[at][left], table[at + 1]
        if cost == DELETE + after.get(left, _NEVER):
            audit.append("D")
            at += 1
        elif cost == INSERT + table[at].get(left - 1, _NEVER):
            audit.append("I")
            left -= 1
        else:
            audit.append("K" if turns[at].lower() == _letter(left, last) else "R")
            at, left = at + 1, left - 1
    return "".join(audit)


def _letter(left: int, last: str) -> str:
    """The next letter of an alternating string that has ``left`` letters to go and ends with ``last``."""
    return last if left % 2 else "ua"[last == "u"]


def _table(turns: str, last: str, incumbent: int) -> list[dict[int, int]]:
    """Cost of ``turns[i:]`` against each feasible number of letters to go; nothing is inserted after the last turn."""
    table = [{0: 0}]
    for at in range(len(turns) - 1, -1, -1):
        after, row, rest = table[-1], {}, len(turns) - at
        for left in range(max(0, rest - incumbent // DELETE), rest + incumbent // INSERT + 1):
            cost = min(DELETE + after.get(left, _NEVER), INSERT + row.get(left - 1, _NEVER))
            if left:
                cost = min(cost, _stay_cost(turns[at], _letter(left, last)) + after.get(left - 1, _NEVER))
            if cost < _NEVER:
                row[left] = cost
        table.append(row)
    return table[::-1]


@lru_cache(maxsize=1 << 16)
def align(turns: str, phases: tuple[int, ...] = (BEGIN,)) -> list[tuple[int, int, int, str]]:
    """``(phase before, phase after, cost, audit)``: the cheapest alignment between each two phases that it can join.

    Each audit ends with the last turn's own edit.  So none is the beginning of another, and the best audit of a longer
    conversation is made of best audits of its runs.
    """
    incumbent = max(_incumbent(turns, phase) for phase in phases)
    everything = (DELETE * len(turns), "D" * len(turns))
    # A system turn can only be kept, as the first turn that stays.
    opened = [(DELETE * k + TRUNCATED * turn.isupper(), k) for k, turn in enumerate(turns) if turn in "sS"]
    found = []
    for phase in phases:
        if phase in (BEGIN, SYSTEM):
            found.append((phase, phase, *everything))
    if BEGIN in phases and opened:
        found.append((BEGIN, SYSTEM, *min((cost + DELETE * (len(turns) - k - 1), "D" * k + "K" + "D" * (len(turns) - k - 1))
                                          for cost, k in opened)))
    for end, last in ((USER, "u"), (ASSISTANT, "a")):
        table = _table(turns, last, incumbent)
        for phase in phases:
            starts = [(cost, 0, left) for left, cost in table[0].items()
                      if (_letter(left, last) == next_role(phase) if left else phase == end)]
            if phase == BEGIN:
                starts += [(before + cost, k + 1, left) for before, k in opened for left, cost in table[k + 1].items()
                           if left and _letter(left, last) == "u"]
            if starts:
                least = min(starts)[0]
                found.append((phase, end, least, min(
                    ("D" * (at - 1) + "K" if at else "") + _trace(turns, table, at, left, last)
                    for cost, at, left in starts if cost == least)))
    return found
