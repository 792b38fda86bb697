"""Weighted CYK parsing of conversation turns, where each derivation represents a repair.

A well-formed conversation has role initials matching ``(s?(ua)+)?``. The grammar is in Chomsky
normal form, and each nonterminal is named after the first and last role it derives:

    xy -> xp qy      where role q may follow role p
    xy -> xy --  |  -- xy,    -- -> -- --
    xx -> a turn kept as x  |  a turn reassigned to role x  |  no turn, by inserting x
    -- -> a deleted turn

For each nonterminal, a chart cell stores the minimum cost of deriving its span and the
lexicographically smallest audit string (edit sequence) at that cost. Equal-cost audit strings for
a span are never prefixes of each other, so concatenating the smallest ones for two spans gives the
smallest one for the combined span.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

KEEP, REROLE, DELETE, INSERT = "KRDI"
ROLES = {"u": "user", "a": "assistant"}
NEXT_ROLE = {"s": "u", "u": "a", "a": "u"}

EMPTY_SYMBOL = "--"
_PHRASES = ("ss", "su", "sa", "uu", "ua", "au", "aa")
_START_SYMBOLS = (EMPTY_SYMBOL, "ua", "sa")
_BINARY_RULES = (
    *(
        (x[0] + y[1], x, y)
        for x in _PHRASES
        for y in _PHRASES
        if NEXT_ROLE[x[1]] == y[0]
    ),
    *((phrase, phrase, EMPTY_SYMBOL) for phrase in _PHRASES),
    *((phrase, EMPTY_SYMBOL, phrase) for phrase in (*_PHRASES, EMPTY_SYMBOL)),
)

_CHART_TURNS = 8
_MAX_CACHED_SPANS = 20_000

# A turn as a terminal symbol: its role initial and whether it is truncated, or None for a turn
# that must be deleted.
Terminal = tuple[str, bool] | None
# Cost, audit string, and the nonterminal chosen for each marked subspan.
Derivation = tuple[int, str, str]
Cell = dict[str, Derivation]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free, but retaining a truncated turn adds a penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("an edit must cost at least 1, and truncation at least 0")


class Chart:
    """Memoized CYK chart. Spans with identical terminals share a cell, even across conversations."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._cells: dict[tuple[Terminal, ...], Cell] = {}
        self._insertions = {role + role: (costs.insert, INSERT, "") for role in ROLES}

    def parse(self, terminals: Sequence[Terminal]) -> Cell:
        """Parse one or more turns and return the cell for the full span.

        Runs full CYK within chunks of ``_CHART_TURNS`` turns, then merges the chunks pairwise,
        which keeps the number of cells linear.
        """
        starts = range(0, len(terminals), _CHART_TURNS)
        return join_spans(
            [self._fill(tuple(terminals[i : i + _CHART_TURNS])) for i in starts]
        )

    def _fill(self, chunk: tuple[Terminal, ...]) -> Cell:
        cells = self._cells
        if chunk in cells:
            return cells[chunk]
        if len(cells) > _MAX_CACHED_SPANS:
            cells.clear()
        for length in range(1, len(chunk) + 1):
            for start in range(len(chunk) - length + 1):
                span = chunk[start : start + length]
                if span not in cells:
                    cell = self._lexical(span[0]) if length == 1 else {}
                    for split in range(1, length):
                        _combine(cells[span[:split]], cells[span[split:]], cell)
                    cells[span] = self._closed(cell)
        return cells[chunk]

    def _lexical(self, terminal: Terminal) -> Cell:
        cell = {EMPTY_SYMBOL: (self._costs.delete, DELETE, "")}
        if terminal is not None:
            initial, truncated = terminal
            penalty = self._costs.truncated * truncated
            cell |= {
                role + role: (self._costs.rerole + penalty, REROLE, "")
                for role in ROLES
            }
            if initial in NEXT_ROLE:
                cell[initial + initial] = (penalty, KEEP, "")
        return cell

    def _closed(self, cell: Cell) -> Cell:
        """Apply insertions at either end of the span until no nonterminal improves."""
        while _combine(self._insertions, cell, cell) | _combine(
            cell, self._insertions, cell
        ):
            pass
        return cell


def join_spans(cells: Sequence[Cell]) -> Cell:
    """Merge the cells of adjacent spans pairwise into a single cell.

    Adjacent spans interact only through their nonterminals, so a repair can be split at any turn.
    A single split therefore gives the same cell as all splits, already closed under insertion.
    """
    while len(cells) > 1:
        merged = [{} for _ in cells[1::2]]
        for left, right, cell in zip(cells[::2], cells[1::2], merged):
            _combine(left, right, cell)
        cells = [*merged, *cells[2 * len(merged) :]]
    return cells[0]


def marked(cell: Cell) -> Cell:
    """Return a copy of ``cell`` tagged so that parent derivations record the nonterminal used."""
    return {symbol: (cost, audit, symbol) for symbol, (cost, audit, _) in cell.items()}


def best_start_symbol(cell: Cell) -> str:
    """Return the start symbol of the lowest-cost repair of a whole conversation."""
    return min((symbol for symbol in _START_SYMBOLS if symbol in cell), key=cell.get)


def iter_role_initials(nonterminal: str) -> Iterator[str]:
    """Yield role initials in turn order indefinitely, from the nonterminal's first role, if any."""
    initial = nonterminal[0]
    while initial in NEXT_ROLE:
        yield initial
        initial = NEXT_ROLE[initial]


def _combine(left: Cell, right: Cell, cell: Cell) -> bool:
    """Update ``cell`` with each binary rule over two adjacent cells. Return whether it improved."""
    improved = False
    for head, left_symbol, right_symbol in _BINARY_RULES:
        if left_symbol in left and right_symbol in right:
            prefix = left[left_symbol]
            suffix = right[right_symbol]
            derivation = (
                prefix[0] + suffix[0],
                prefix[1] + suffix[1],
                prefix[2] + suffix[2],
            )
            if head not in cell or derivation < cell[head]:
                cell[head], improved = derivation, True
    return improved
