"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1987)."""

from collections.abc import Sequence

from ordermill.llm.spans import Span


class SuffixAutomaton:
    """Accepts every contiguous word sequence of any item, using at most two states per word.

    A window is `window` consecutive words of an item, or the entire item if it is shorter.
    """

    def __init__(self, items: Sequence[tuple[str | None, list[bytes]]], window: int):
        self._window = window
        self._edges: list[dict[bytes, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

        self._items: dict[int, set[str | None]] = {}
        window_sizes = {}
        for item_id, words in items:
            size, state = min(window, len(words)), 0
            for end, word in enumerate(words, 1):
                state = self._edges[state][word]
                while self._lengths[self._links[state]] >= size:
                    state = self._links[state]
                if end >= size:
                    window_sizes[state] = size
                    self._items.setdefault(state, set()).add(item_id)

        # For each state, store (size, state) for every window that is a suffix of its longest string.
        self._windows: list[tuple[tuple[int, int], ...]] = [()] * len(self._edges)
        for state in sorted(range(1, len(self._edges)), key=self._lengths.__getitem__):
            state_windows = (
                ((window_sizes[state], state),) if state in window_sizes else ()
            )
            self._windows[state] = state_windows + self._windows[self._links[state]]

    def scan(self, words: list[bytes]) -> tuple[int, list[Span], set[str | None]]:
        """Return the longest match length, the spans of the matched windows and their item ids.

        Only matches that contain a full window count.
        """
        edges = self._edges
        links = self._links
        lengths = self._lengths
        windows = self._windows
        state = match_length = max_length = 0
        spans, matched_states = [], set()
        for end, word in enumerate(words, 1):
            while state and word not in edges[state]:
                state = links[state]
                match_length = lengths[state]
            state = edges[state].get(word, 0)
            if state:
                match_length += 1
                for size, window_state in windows[state]:
                    if size <= match_length:
                        max_length = max(
                            max_length, match_length if size == self._window else size
                        )
                        spans.append((end - size, end))
                        matched_states.add(window_state)
        return max_length, spans, set().union(*map(self._items.get, matched_states))

    def _extend(self, state: int, word: bytes) -> int:
        """Get or create the state for the longest string of `state` followed by `word`."""
        if word in self._edges[state]:
            return self._exact_successor(state, word)
        new_state = self._add_state(self._lengths[state] + 1, 0, {})
        while state >= 0 and word not in self._edges[state]:
            self._edges[state][word] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the successor of `state`, cloning it first if it also represents longer strings."""
        target = self._edges[state][word]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(length, self._links[target], dict(self._edges[target]))
        self._links[target] = clone
        while state >= 0 and self._edges[state].get(word) == target:
            self._edges[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(self, length: int, suffix_link: int, edges: dict[bytes, int]) -> int:
        self._edges.append(edges)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._edges) - 1
