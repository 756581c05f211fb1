"""A suffix automaton for parsing texts into substrings of a reference text."""

from dataclasses import dataclass

import numpy as np

from tickertone.llm.batches import segment_sums

# This byte never occurs in valid UTF-8, so it matches nothing and ends a phrase.
_SEPARATOR_BYTE = 0xFF
_STEPS_PER_LANE = 1024


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton whose transitions are stored as three parallel arrays.

    State 0 is the initial state. There are fewer than 3 transitions per reference byte.
    """

    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, reference: bytes) -> "SuffixAutomaton":
        """Build the automaton with the online algorithm of Blumer et al. (1985)."""
        transitions: list[dict[int, int]] = [{}]
        suffix_links, max_lengths, last = [-1], [0], 0
        for byte in reference:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte], state = last, suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = transitions[state][byte]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte], state = clone, suffix_links[state]
        edges = [
            (state, *edge)
            for state, out in enumerate(transitions)
            for edge in out.items()
        ]
        return cls(*np.array(edges, np.int32).reshape(-1, 3).T)


class PhraseParser:
    """Greedily parses texts into the longest substrings of the reference (Ziv and Merhav, 1993).

    The automaton is expanded into a dense transition table, where a byte with no transition starts
    a new phrase. The first rows represent a phrase that has just started with a given symbol, so
    phrase boundaries can be derived from the states. Symbol 0 is any byte not in the reference.
    """

    def __init__(self, automaton: SuffixAutomaton):
        alphabet = np.unique(automaton.labels)
        self._width = width = len(alphabet) + 1
        self._symbols = np.zeros(256, np.uint8)
        self._symbols[alphabet] = np.arange(1, width)
        n_rows = width + automaton.targets.max(initial=0) + 1
        table = np.tile(np.arange(width, dtype=np.int32) * width, (n_rows, 1))
        targets = (width + automaton.targets) * width
        table[width + automaton.sources, self._symbols[automaton.labels]] = targets
        table[:width] = table[table[width] // width]
        self._table = table.ravel()

    def count_phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the phrases in each text. A byte not in the reference counts as one phrase."""
        stream = (
            np.insert(data, offsets[1:], _SEPARATOR_BYTE)
            .tobytes()
            .translate(self._symbols.tobytes())
        )
        symbols = np.pad(
            np.frombuffer(stream, np.uint8), (0, -len(stream) % _STEPS_PER_LANE)
        )
        states = self._walk(symbols.reshape(-1, _STEPS_PER_LANE).T.copy())
        is_phrase_start = (states < self._width**2).T.ravel()[: len(stream)]
        return segment_sums(is_phrase_start, offsets + np.arange(len(offsets))) - 1

    def _walk(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol of a stream laid out column by column.

        A vectorized pass runs all columns from the initial state. Each column is then rerun from
        the previous column's true final state until both passes agree, which takes a few phrases.
        """
        table = self._table
        states = np.empty(symbols.shape, np.int32)
        state = np.int32(0)
        for step, row in enumerate(symbols):
            state = table.take(state + row, out=states[step], mode="wrap")
        for lane in range(1, symbols.shape[1]):
            state = states.item(-1, lane - 1)
            for step in range(len(symbols)):
                state = table.item(state + symbols.item(step, lane))
                if state == states.item(step, lane):
                    break
                states[step, lane] = state
        return states
