"""Deterministic weighted finite-state transducers, whose weights multiply along a path."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition on an input symbol: the next state, the output symbol and the weight."""

    state: Hashable
    output: Hashable
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A start state and a transition function that maps each (state, symbol) to one arc."""

    start: Hashable
    arc: Callable[[Hashable, Hashable], Arc]

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to `other`. Its states are pairs."""

        def transition(states: tuple, symbol: Hashable) -> Arc:
            first_arc = self.arc(states[0], symbol)
            second_arc = other.arc(states[1], first_arc.output)
            return Arc(
                (first_arc.state, second_arc.state),
                second_arc.output,
                first_arc.weight * second_arc.weight,
            )

        return Transducer((self.start, other.start), transition)

    def table(self, alphabet: Sequence[Hashable]) -> list[list[Arc]]:
        """Build the `[state][symbol]` transition table for reachable states; the start is 0."""
        states = [self.start]
        state_ids = {self.start: 0}
        transitions = []
        while len(transitions) < len(states):
            arcs = [self.arc(states[len(transitions)], symbol) for symbol in alphabet]
            for arc in arcs:
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            transitions.append(
                [arc._replace(state=state_ids[arc.state]) for arc in arcs]
            )
        return transitions
