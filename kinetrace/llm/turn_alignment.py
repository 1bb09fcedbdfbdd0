"""Find the minimum-cost edits that make a short run of turns match the role grammar ``(s?(ua)+)?``.

A run is a string with one role code per turn: ``s``, ``u``, ``a`` or ``o`` for any other role, in upper case if
the turn is truncated, and ``x`` if it must be deleted. It is aligned to targets of every feasible length using
the Wagner-Fischer (1974) edit distance algorithm, banded by the best cost found so far (Ukkonen, 1985).

A run may be part of a longer conversation. It then transitions from one grammar state to another, and
any insertion after its last turn is deferred to the next run.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
FORCED_DELETE = "x"

# A state is the last role code emitted, START before the first turn, or END after the last.
START, END = "^", "$"
_STATES = START + "sua"


class Repair(NamedTuple):
    """A cost, an edit script (``audit``) and the resulting role codes (``target``). The best repair sorts first.

    The edit script has one letter per operation: K (keep), R (change role), D (delete) or I (insert).
    """

    cost: int
    audit: str
    target: str


class Transition(NamedTuple):
    """The cost of moving from state ``before`` to state ``after`` across one or more runs."""

    before: str
    after: str
    cost: int


def best_repair(run: str, before: str = START, after: str = END) -> Repair | None:
    """Return the minimum-cost repair between two states, or None. Ties are broken by ``audit`` in ASCII order."""
    forced_cost = DELETE * run.count(FORCED_DELETE)
    num_usable = len(run) - run.count(FORCED_DELETE)
    # Deleting every turn and inserting one exchange gives an upper bound on the cost, if a repair exists.
    best = None
    upper_bound = DELETE * len(run) + 2 * INSERT
    for length in sorted(
        range(num_usable + upper_bound // INSERT + 1),
        key=lambda length: _gap_cost(length - num_usable),
    ):
        if forced_cost + _gap_cost(length - num_usable) > upper_bound:
            break
        for target in _generate_targets(
            before, after, length, has_system="s" in run.lower()
        ):
            slack = (upper_bound - forced_cost - _gap_cost(length - num_usable)) // (
                INSERT + DELETE
            )
            candidate = align(run, target, slack, may_append=after == END)
            if candidate and candidate.cost <= upper_bound:
                best = min(best or candidate, candidate)
                upper_bound = best.cost
    return best


def align(run: str, target: str, slack: int, may_append: bool = True) -> Repair | None:
    """Return the best repair from ``run`` to ``target`` within a band of ``slack`` around the required diagonals.

    The DP table holds the cost from each cell to the end. Tracing from the start and breaking cost ties
    by operation letter therefore gives the lexicographically smallest edit script.
    """
    usable_counts = list(accumulate((turn != FORCED_DELETE for turn in run), initial=0))
    length_diff = len(target) - usable_counts[-1]
    end_cell = (len(run), len(target))
    table = {end_cell: (0, "")}
    unreachable = (math.inf, "")
    for row in range(len(run) if may_append else len(run) - 1, -1, -1):
        low = usable_counts[row] + min(length_diff, 0) - slack
        high = usable_counts[row] + max(length_diff, 0) + slack
        for column in range(
            min(high, len(target) - (row == len(run))), max(low, 0) - 1, -1
        ):
            edits = [
                (table.get((row + 1, column), unreachable)[0] + DELETE, "D"),
                (table.get((row, column + 1), unreachable)[0] + INSERT, "I"),
            ]
            if match := _MATCH_EDITS.get(
                run[row : row + 1] + target[column : column + 1]
            ):
                edits.append(
                    (
                        table.get((row + 1, column + 1), unreachable)[0] + match[0],
                        match[1],
                    )
                )
            table[row, column] = min(edits)
    if table.get((0, 0), unreachable)[0] == math.inf:
        return None
    row, column, edit_script = 0, 0, ""
    while (row, column) != end_cell:
        edit_script += table[row, column][1]
        row = row + (edit_script[-1] != "I")
        column = column + (edit_script[-1] != "D")
    return Repair(table[0, 0][0], edit_script, target)


def passages_of(run: str, is_first: bool, is_last: bool) -> list[Transition]:
    """Return the feasible state transitions for one run of a longer conversation, sorted by edit script."""
    state_pairs = (
        (before, after)
        for before in (START if is_first else _STATES)
        for after in (END if is_last else _STATES)
    )
    repairs = sorted(
        (repair.audit, *pair, repair.cost)
        for pair in state_pairs
        if (repair := best_repair(run, *pair))
    )
    return [Transition(*repair[1:]) for repair in repairs]


def chain_transitions(
    segments: Sequence[Sequence[Transition]],
) -> dict[Transition, str]:
    """Map each minimum-cost path through consecutive segments to its state sequence, ordered by edit script.

    Within a segment, no edit script is a prefix of another, so the first segment in which two paths
    differ determines their order.
    """
    paths = {Transition(state, state, 0): state for state in _STATES}
    for segment in segments:
        best: dict[tuple[str, str], tuple[int, int, str]] = {}
        extensions = (
            (path, step, states)
            for path, states in paths.items()
            for step in segment
            if step.before == path.after
        )
        for rank, (path, step, states) in enumerate(extensions):
            candidate = path.cost + step.cost, rank, states + step.after
            best[path.before, step.after] = min(
                best.get((path.before, step.after), candidate), candidate
            )
        ranked_paths = sorted(best.items(), key=lambda item: item[1][1])
        paths = {
            Transition(*state_pair, cost): states
            for state_pair, (cost, _, states) in ranked_paths
        }
    return paths


def _gap_cost(length_diff: int) -> int:
    return INSERT * length_diff if length_diff > 0 else -DELETE * length_diff


def _generate_targets(
    before: str, after: str, length: int, has_system: bool
) -> Iterator[str]:
    """Yield the valid role sequences of the given length that transition from ``before`` to ``after``."""
    alternating = ("au" if before == "u" else "ua") * length
    for prefix in ("", "s") if before == START and has_system and length else ("",):
        target = (prefix + alternating)[:length]
        if (target[-1:] or before) in (START + "a" if after == END else after):
            yield target


# Cost and edit operation for matching a turn to a target role. Only a system turn can match ``s``.
_MATCH_EDITS = {
    turn + target_role: (TRUNCATED * turn.isupper() + cost, edit)
    for turn in "suaoSUAO"
    for target_role in "sua"
    for cost, edit in [(0, "K") if turn.lower() == target_role else (REROLE, "R")]
    if edit == "K" or target_role != "s"
}
