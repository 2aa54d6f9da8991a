"""Find the minimum-cost edits that make a role sequence valid, using generalized LR (GLR) parsing.

    Conversation -> (empty) | Dialogue
    Dialogue     -> Exchange | s Exchange | Dialogue Exchange
    Exchange     -> u a

The grammar itself has no conflicts, but edits introduce them: a turn may be shifted unchanged,
shifted with another role or skipped, and a role may be shifted without consuming a turn. All of
these parses advance together on one graph-structured stack.

The input is a *shape* string with one character per turn: the role's initial (``o`` for any other
role), uppercase if the turn is truncated, or ``MUST_DELETE``.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import NamedTuple

MUST_DELETE = "-"
# The roles that an edit may assign, keyed by initial.
NEW_ROLES = {"u": "user", "a": "assistant"}

# The LR(0) table: per state, the next state for each symbol, or the rule (head, length) to reduce.
_TRANSITIONS = {
    0: {"s": 1, "u": 2, "E": 4, "D": 6},
    1: {"u": 2, "E": 5},
    2: {"a": 3},
    6: {"u": 2, "E": 7},
}
_REDUCTIONS = {3: ("E", 2), 4: ("D", 1), 5: ("D", 2), 7: ("D", 2)}
_ACCEPTING_STATES = (0, 6)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit; ``truncated`` is added for a truncated turn that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        # This class is serialized to executors, so it cannot depend on code outside this subpackage.
        if not isinstance(self.insert, int) or self.insert < 1:
            raise ValueError(f"insert must be a positive integer, not {self.insert!r}")
        if min(asdict(self).values()) < 0:
            raise ValueError(f"costs cannot be negative: {self}")


class Edits(NamedTuple):
    """An edit script: its cost, edit initials and shifted role initials. Smaller tuples are better."""

    cost: int = 0
    audit: str = ""
    roles: str = ""

    def then(self, cost: int, edit: str, role: str) -> "Edits":
        """Return a copy with one edit appended."""
        return Edits(self.cost + cost, self.audit + edit, self.roles + role)


class Node(NamedTuple):
    """A state on the stack. Parses that have forked share the nodes below the fork."""

    state: int
    below: "Node | None"


_STACK_BOTTOM = Node(0, None)
_BEFORE_EXCHANGE = (_STACK_BOTTOM, Node(1, _STACK_BOTTOM), Node(6, _STACK_BOTTOM))
# Left recursion bounds the stack depth, so these are the only possible stacks between turns.
STACKS = (*_BEFORE_EXCHANGE, *(Node(2, below) for below in _BEFORE_EXCHANGE))
START, ACCEPTED = 0, len(STACKS)


class _StackFrontier:
    """The parses at one input position. Equal top states are merged and link to each predecessor."""

    def __init__(self) -> None:
        self._links: dict[int, dict[Node | None, Edits]] = {}

    def __iter__(self) -> Iterator[tuple[Node, Edits]]:
        for state, links in self._links.items():
            for below, edits in links.items():
                yield Node(state, below), edits

    def merge(self, top: Node, edits: Edits) -> bool:
        """Add a parse, unless one with the same top and link has an equal or lower ``(cost, audit)``."""
        links = self._links.setdefault(top.state, {})
        if top.below in links and links[top.below] <= edits:
            return False
        links[top.below] = edits
        return True

    def insert_turns(self, cost: int) -> None:
        """Shift roles without consuming a turn until no parse improves."""
        worklist = list(self)
        while worklist:
            top, edits = worklist.pop()
            for role in NEW_ROLES.keys() & _TRANSITIONS[top.state]:
                parse = _shift_reduce(top, role), edits.then(cost, "I", role)
                if self.merge(*parse):
                    worklist.append(parse)


def cheapest_edits(shape: str, entry: int, costs: EditCosts) -> dict[int, Edits]:
    """Return the minimum-cost edits from ``STACKS[entry]`` to each reachable stack and ``ACCEPTED``.

    Only the edits for ``ACCEPTED`` may end in insertions. As a result, no stack's audit string is a
    prefix of another's, and appending further edits preserves their relative order.
    """
    frontier = _StackFrontier()
    frontier.merge(STACKS[entry], Edits())
    for turn in shape:
        frontier.insert_turns(costs.insert)
        frontier = _read(frontier, turn, costs)
    exits = {STACKS.index(top): edits for top, edits in frontier}
    frontier.insert_turns(costs.insert)
    return exits | {
        ACCEPTED: min(
            edits for top, edits in frontier if top.state in _ACCEPTING_STATES
        )
    }


def _read(frontier: _StackFrontier, turn: str, costs: EditCosts) -> _StackFrontier:
    next_frontier = _StackFrontier()
    penalty = costs.truncated * turn.isupper()
    for top, edits in frontier:
        next_frontier.merge(top, edits.then(costs.delete, "D", MUST_DELETE))
        for role in _TRANSITIONS[top.state] if turn != MUST_DELETE else ():
            if role == turn.lower():
                next_frontier.merge(
                    _shift_reduce(top, role), edits.then(penalty, "K", role)
                )
            elif role in NEW_ROLES:
                next_frontier.merge(
                    _shift_reduce(top, role),
                    edits.then(penalty + costs.rerole, "R", role),
                )
    return next_frontier


def _shift_reduce(top: Node, symbol: str) -> Node:
    """Push a symbol, and reduce every rule that it completes."""
    top = Node(_TRANSITIONS[top.state][symbol], top)
    if top.state not in _REDUCTIONS:
        return top
    head, length = _REDUCTIONS[top.state]
    for _ in range(length):
        top = top.below
    return _shift_reduce(top, head)
