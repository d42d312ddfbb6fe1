"""A generalized suffix automaton (Blumer et al. 1987) over the words of many test items.

It accepts every word sequence that occurs in an item, has at most two states per word, and finds
the longest match that ends at each word of a stream in constant time per word.
"""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

Words = Sequence[Hashable]

_ROOT, _NONE = 0, -1


class Automaton(NamedTuple):
    """A suffix automaton in plain state-indexed lists and dicts that any worker can unpickle.

    A *window* is an n-gram of an item's words, or the entire item if it is shorter. Each state
    represents at most one window: ``windows`` holds its length and item ids, and ``nearest`` maps
    every state to the first such state along its suffix links.
    """

    moves: list[dict]
    links: list[int]
    lengths: list[int]
    windows: dict[int, tuple[int, set]]
    nearest: list[int]

    @classmethod
    def of(
        cls, items: Iterable[tuple[Hashable, Words]], window_size: int
    ) -> "Automaton":
        """Build an automaton from ``(item_id, words)`` pairs, skipping empty items."""
        items = [(item_id, words) for item_id, words in items if words]
        automaton = cls([{}], [_NONE], [0], {}, [])
        for _, words in items:
            state = _ROOT
            for word in words:
                state = automaton._extend(state, word)
        for item_id, words in items:
            automaton._mark_windows(item_id, words, min(window_size, len(words)))
        automaton._link_windows()
        return automaton

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, state)`` for every occurrence of a window in ``words``."""
        transitions, links, lengths, windows, nearest = self
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            if state := transitions[state].get(word, _ROOT):
                match_length += 1
            window_state = nearest[state]
            while window_state:
                if (n_words := windows[window_state][0]) <= match_length:
                    yield end - n_words, end, window_state
                window_state = nearest[links[window_state]]

    def _extend(self, last_state: int, word: Hashable) -> int:
        """Extend the item prefix at ``last_state`` by ``word`` and return the resulting state."""
        if word in self.moves[last_state]:
            return self._exact_state(last_state, word)
        new_state = self._add({}, _ROOT, self.lengths[last_state] + 1)
        state = last_state
        while state != _NONE and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state != _NONE:
            self.links[new_state] = self._exact_state(state, word)
        return new_state

    def _exact_state(self, state: int, word: Hashable) -> int:
        """Return the target of ``word`` from ``state``, cloning it if longer sequences reach it."""
        target = self.moves[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state != _NONE and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict, suffix_link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _mark_windows(self, item_id: Hashable, words: Words, n_words: int) -> None:
        state = _ROOT
        for end, word in enumerate(words, 1):
            state = self.moves[state][word]
            while self.lengths[self.links[state]] >= n_words:
                state = self.links[state]
            if end >= n_words:
                self.windows.setdefault(state, (n_words, set()))[1].add(item_id)

    def _link_windows(self) -> None:
        self.nearest.extend([_ROOT] * len(self.moves))
        for state in sorted(range(1, len(self.moves)), key=self.lengths.__getitem__):
            inherited = self.nearest[self.links[state]]
            self.nearest[state] = state if state in self.windows else inherited
