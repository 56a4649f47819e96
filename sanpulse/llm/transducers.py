"""Finite-state transducers over sets of marks, their composition, and the heaviest path.

A symbol is a set of marks, held as bits. A machine is a table: for each state
its arcs, of which the first that fits a symbol is taken. An arc fits if the
symbol has any of its marks (or if it names none); it adds marks to the symbol
and leads to one or several states, or to none, which ends the path. A machine
may begin in several states: each is a guess that the rest of the input has to
bear out, since a path counts only if it ends in a final state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    any_of: int
    adds: int
    to: tuple[str, ...]


class Machine(NamedTuple):
    starts: tuple[str, ...]
    finals: frozenset[str]
    arcs: dict[str, tuple[Arc, ...]]

    def step(self, state: str, symbol: int) -> tuple[int, tuple[str, ...]]:
        """The symbol with the marks that the state adds, and the states that follow."""
        for any_of, adds, to in self.arcs[state]:
            if not any_of or symbol & any_of:
                return symbol | adds, to
        return symbol, ()


class Composed(NamedTuple):
    """A chain of machines as one table: (state, symbol) to the symbols written and the states that follow."""

    starts: tuple[int, ...]
    finals: frozenset[int]
    arcs: dict[tuple[int, int], tuple[tuple[int, int], ...]]

    def heaviest(self, symbols: Iterable[int], weigh: Callable[[int, int], float]) -> tuple[float, list[tuple[int, int]]]:
        """The weight of the heaviest accepted path, and the places and symbols written there that weigh anything.

        weigh: the weight of a written symbol at its place in the input, 0 or more.
        """
        live: dict[int, tuple[float, tuple | None]] = dict.fromkeys(self.starts, (0.0, None))
        for at, symbol in enumerate(symbols):
            after: dict[int, tuple[float, tuple | None]] = {}
            for state, (weight, trace) in live.items():
                for written, to in self.arcs.get((state, symbol), ()):
                    own = weigh(written, at)
                    total = weight + own
                    if to not in after or total > after[to][0]:
                        after[to] = total, (trace, at, written) if own else trace
            live = after
        weight, trace = max((live[state] for state in live if state in self.finals), key=lambda path: path[0], default=(0.0, None))
        path = []
        while trace:
            trace, at, written = trace
            path.append((at, written))
        return weight, path[::-1]


def compose(machines: Sequence[Machine], alphabet: Iterable[int]) -> Composed:
    """One machine that reads a symbol and writes what the last of the chain writes, each reading what the one before has written.

    Only states that can be reached, and from which a final state can be, are kept.
    """
    alphabet = sorted(set(alphabet))
    starts: list[tuple[str, ...]] = [()]
    for machine in machines:
        starts = [(*state, own) for state in starts for own in machine.starts]
    arcs: dict[tuple[str, ...], dict[int, tuple[int, list[tuple[str, ...]]]]] = {}
    waiting = list(starts)
    while waiting:
        if (state := waiting.pop()) in arcs:
            continue
        arcs[state] = {}
        for symbol in alphabet:
            written, following = symbol, [()]
            for machine, own in zip(machines, state, strict=True):
                written, to = machine.step(own, written)
                following = [(*before, after) for before in following for after in to]
            arcs[state][symbol] = written, following
            waiting += following
    ends = {state for state in arcs if all(own in machine.finals for machine, own in zip(machines, state, strict=True))}
    useful: set[tuple[str, ...]] = set()
    found = ends
    while found:
        useful |= found
        found = {state for state, own in arcs.items() if state not in useful and any(to in useful for _, following in own.values() for to in following)}
    number = {state: i for i, state in enumerate(sorted(useful))}
    table = {(number[state], symbol): tuple((written, number[to]) for to in following if to in useful) for state in useful for symbol, (written, following) in arcs[state].items()}
    return Composed(tuple(number[state] for state in starts if state in useful), frozenset(number[state] for state in ends), table)
