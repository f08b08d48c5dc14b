"""Fuzzy lexicon lookup using a Levenshtein automaton over a trie."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

_MAX_CACHED_STATES = 50_000


class Match(NamedTuple):
    """The closest term to a word, with its edit distance."""

    edits: int
    term: str


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance allowed for a term.

    Short terms must match exactly, because a single edit often yields a different valid word.
    """
    return 0 if len(term) < 5 else 1 if len(term) < 7 else 2


class _TrieNode:
    """A trie node. `budget` is the maximum edit distance allowed by any term in its subtree."""

    def __init__(self) -> None:
        self.children: dict[str, _TrieNode] = {}
        self.term: str | None = None
        self.budget = 0


class _AutomatonState:
    """The automaton's state after consuming a prefix of the input.

    `reached` maps each reachable trie node to its minimum edit distance. `swapping` holds pending
    transpositions as (expected next character, target node, edit distance) tuples.
    """

    def __init__(
        self,
        reached: dict[_TrieNode, int],
        swapping: frozenset[tuple[str, _TrieNode, int]],
    ):
        self.reached, self.swapping = reached, swapping
        self.moves: dict[str, _AutomatonState | None] = {}
        candidates = (
            Match(edits, node.term) for node, edits in reached.items() if node.term
        )
        self.match = min(
            (m for m in candidates if m.edits <= allowed_edits(m.term)), default=None
        )


class FuzzyLexicon:
    """The intersection of a Levenshtein automaton with a trie of terms.

    The DFA is built lazily, so once its states are cached a lookup costs one transition per
    character, regardless of the number of terms. An edit is an insertion, deletion, substitution
    or transposition of adjacent characters.
    """

    def __init__(self, terms: Iterable[str]):
        self._root = _TrieNode()
        for term in terms:
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            path[-1].term = term
            for node in path:
                node.budget = max(node.budget, allowed_edits(term))
        self._forget_states()

    def match(self, word: str) -> Match | None:
        """Return the closest term within its edit limit, or None. Ties break lexicographically."""
        state = self._start
        for char in word:
            if char not in state.moves:
                state.moves[char] = self._move(state, char)
            state = state.moves[char]
            if state is None:
                return None
        return state.match

    def _forget_states(self) -> None:
        self._states: dict[tuple, _AutomatonState] = {}
        self._start = self._state([(self._root, 0)], frozenset())

    def _move(self, state: _AutomatonState, char: str) -> _AutomatonState | None:
        if len(self._states) > _MAX_CACHED_STATES:
            self._forget_states()
        frontier = [
            (node, edits)
            for expected_char, node, edits in state.swapping
            if expected_char == char
        ]
        transpositions = set()
        for node, edits in state.reached.items():
            if char in node.children:
                frontier.append((node.children[char], edits))
            if edits < node.budget:
                frontier.append((node, edits + 1))
                for child_char, child in node.children.items():
                    frontier.append((child, edits + 1))
                    if char in child.children:
                        transpositions.add(
                            (child_char, child.children[char], edits + 1)
                        )
        return self._state(frontier, frozenset(transpositions))

    def _state(
        self, frontier: list[tuple[_TrieNode, int]], transpositions: frozenset
    ) -> _AutomatonState | None:
        """Get or create the state for the epsilon closure of `frontier` (term character deletions)."""
        reached: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < reached.get(node, node.budget + 1):
                reached[node] = edits
                if edits < node.budget:
                    frontier.extend(
                        (child, edits + 1) for child in node.children.values()
                    )
        if not reached and not transpositions:
            return None
        cache_key = (frozenset(reached.items()), transpositions)
        if cache_key not in self._states:
            self._states[cache_key] = _AutomatonState(reached, transpositions)
        return self._states[cache_key]
