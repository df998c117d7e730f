"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable, Iterator

# Transition function: (state, input symbol) -> (next state, output symbol, weight).
Step = Callable[[Hashable, str], tuple[Hashable, str, float]]


class Transducer:
    """A transducer stored as a table of arcs for all states reachable from ``start`` via ``step``."""

    def __init__(self, start: Hashable, step: Step, alphabet: Iterable[str]):
        self.alphabet = tuple(alphabet)
        self.arcs: list[dict[str, tuple[int, str, float]]] = []
        states = [start]
        while len(self.arcs) < len(states):
            outgoing_arcs = {}
            for symbol in self.alphabet:
                next_state, output, weight = step(states[len(self.arcs)], symbol)
                if next_state not in states:
                    states.append(next_state)
                outgoing_arcs[symbol] = states.index(next_state), output, weight
            self.arcs.append(outgoing_arcs)

    def then(self, second: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output into ``second`` and multiplying their weights."""

        def step(
            state: tuple[int, int], symbol: str
        ) -> tuple[tuple[int, int], str, float]:
            first_state, first_output, first_weight = self.arcs[state[0]][symbol]
            second_state, output, second_weight = second.arcs[state[1]][first_output]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((0, 0), step, self.alphabet)

    def run(self, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
        """Yield the output symbol and weight of the arc taken for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
