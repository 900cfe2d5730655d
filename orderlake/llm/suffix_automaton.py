"""A suffix automaton over words (Blumer et al., "The Smallest Automaton Recognizing the Subwords
of a Text", 1985). Construction and matching both take linear time.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field


@dataclass
class SuffixAutomaton:
    """Recognizes every word-level substring of the passages added to it.

    A state represents the substrings that share a set of end positions. For each state, ``moves``
    holds its transitions, ``lengths`` the length of its longest substring, and ``links`` its suffix
    link: the state of the longest suffix that also ends at other positions.
    """

    moves: list[dict] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])
    last: int = 0

    def add(self, words: Iterable[bytes]) -> list[int]:
        """Add a passage and return the length of the longest previously seen suffix at each word."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        last = self.last
        separator = len(transitions)
        match_lengths = []
        for word in (separator, *words):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            while (
                state >= 0
                and (next_state := transitions[state].setdefault(word, last)) == last
            ):
                state = links[state]
            if state >= 0:
                is_continuous = lengths[next_state] == lengths[state] + 1
                links[last] = (
                    next_state
                    if is_continuous
                    else self._split(state, word, next_state)
                )
            match_lengths.append(lengths[links[last]])
        self.last = last
        return match_lengths[1:]

    def matching_statistics(self, words: Iterable[bytes]) -> list[int]:
        """Return the length of the longest match in any added passage that ends at each word."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        state = length = 0
        match_lengths = []
        for word in words:
            while not (next_state := transitions[state].get(word, 0)) and state:
                state = links[state]
                length = lengths[state]
            state = next_state
            length = length + 1 if next_state else 0
            match_lengths.append(length)
        return match_lengths

    def _split(self, state: int, word: bytes, next_state: int) -> int:
        """Clone ``next_state`` for its shorter substrings, which have gained an end position."""
        clone = len(self.moves)
        self.moves.append(self.moves[next_state].copy())
        self.links.append(self.links[next_state])
        self.lengths.append(self.lengths[state] + 1)
        self.links[next_state] = clone
        while state >= 0 and self.moves[state][word] == next_state:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone
